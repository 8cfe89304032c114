"""Near duplicates by SimHash, found through the bit counts of fingerprint segments.

A fingerprint of 64 bits is cut into 32 segments of two bits. The counts of set bits, one
per segment, place it in a space of 32 dimensions where the Manhattan distance of two
fingerprints never exceeds the number of bits in which they differ. The dimensions form
three blocks. If two fingerprints differ in at most four bits, then some block has distance
zero or one. So each fingerprint looks, per block, into its own grid cell and the cells one
step up; what it meets there is verified by the exact number of differing bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.corpus import map_texts, read_documents
from eventfold.operators.graph import components
from eventfold.session import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: First bit and number of two-bit segments of each of the three blocks.
BLOCKS = ((0, 11), (22, 11), (44, 10))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) < shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:len(words) - shingle_words].tolist()]
        digest, seed = xxhash.xxh64_intdigest, HASH_SEED
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist(), strict=True)]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every document, the fingerprint as a signed long."""
    def prints(texts: list[str]) -> dict[str, pa.Array]:
        made = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
        return {"fingerprint": pa.array(made.view(np.int64))}

    return map_texts(documents, prints, "fingerprint long")


def links(distinct: DataFrame) -> DataFrame:
    """``src, dst``: distinct fingerprints that differ in at most ``MAX_BITS`` bits, each pair once."""
    # Counts in two-bit lanes: one bit set gives 01, both give 10.
    even = F.lit(0x5555555555555555)
    next_bit = F.shiftrightunsigned("fingerprint", 1)
    one = F.col("fingerprint").bitwiseXOR(next_bit).bitwiseAND(even)
    both = F.col("fingerprint").bitwiseAND(next_bit).bitwiseAND(even)
    points = distinct.select("fingerprint", one.bitwiseOR(F.shiftleft(both, 1)).alias("counts"))

    def cell(first: int, lanes: int):
        return F.shiftrightunsigned("counts", first).bitwiseAND(F.lit((1 << 2 * lanes) - 1))

    own = F.array(*[F.struct(F.lit(i).alias("block"), cell(*b).alias("cell")) for i, b in enumerate(BLOCKS)])
    up = []
    for i, (first, lanes) in enumerate(BLOCKS):
        for lane in range(lanes):
            full = F.shiftrightunsigned("counts", first + 2 * lane).bitwiseAND(F.lit(3)) == 2
            up.append(F.when(~full, F.struct(F.lit(i).alias("block"), (cell(first, lanes) + F.lit(1 << 2 * lane)).alias("cell"))))
    here = points.select(F.col("fingerprint").alias("dst"), F.inline(own))
    same = points.select(F.col("fingerprint").alias("src"), F.lit(True).alias("own"), F.inline(own))
    above = points.select(F.col("fingerprint").alias("src"), F.lit(False).alias("own"), F.inline(F.filter(F.array(*up), lambda c: c.isNotNull())))
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= MAX_BITS
    once = ~F.col("own") | (F.col("src") < F.col("dst"))
    found = same.unionByName(above).join(here, ["block", "cell"]).where(near & once)
    return found.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest ``doc_id`` that links lead to.

    Equal fingerprints are one point, so copies make no links. Documents without words
    share the fingerprint 0 and are linked like all others.
    """
    prints = checkpointed(fingerprints(documents, shingle_words))
    points = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = checkpointed(links(points))
    ends = linked.select(F.col("src").alias("id")).union(linked.select("dst")).distinct()
    parts = components(ends, linked).select(F.col("id").alias("fingerprint"), "component")
    placed = points.join(parts, "fingerprint", "left")
    placed = placed.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = placed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group, with all its columns.

    An id that several rows carry goes only if none of them stays; rows without id stay.
    """
    groups = near_duplicate_groups(documents, shingle_words)
    stays = F.col("doc_id").eqNullSafe(F.col("component_id"))
    dropped = groups.groupBy("doc_id").agg(F.bool_or(stays).alias("stays")).where("not stays").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = near_duplicate_groups(read_documents(spark, base_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


__all__ = ["fingerprint", "fingerprints", "links", "near_duplicate_groups", "near_duplicates", "without_near_duplicates"]
