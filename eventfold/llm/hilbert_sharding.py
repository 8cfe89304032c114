"""Shards along a Hilbert curve, so that files can be skipped by any of several columns.

Language, source and size are quantised into equally filled steps. A Hilbert curve runs
through the grid of steps without jumps, so a run of documents along it covers a narrow
range in every dimension at once. The run is cut into shards of equal row counts.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfold.llm.corpus import read_documents, text_or_empty
from eventfold.session import checkpointed

SHARDS = 16
BITS = 8  # steps per dimension: 2 ** BITS


def curve_index(steps: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of points with whole coordinates below ``2 ** bits``.

    ``steps`` has a row per point and a column per dimension. The coordinates are turned
    level by level into the curve's own axes, then into a Gray code, whose bits interleave.
    """
    axes = steps.astype(np.int64).T.copy()
    for level in reversed(range(1, bits)):
        bit, below = 1 << level, (1 << level) - 1
        for axis in axes:
            inside = (axis & bit) != 0
            swap = np.where(inside, 0, (axes[0] ^ axis) & below)
            axis ^= swap
            axes[0] ^= np.where(inside, below, swap)
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in reversed(range(1, bits)):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turn
    index = np.zeros_like(turn)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | axis >> level & 1
    return index


def value_places(rows: DataFrame, column: str) -> DataFrame:
    """``value, place``: for each value of a column, the number of rows with a smaller one.

    Nulls come first. The values are sorted in parts, whose totals add up to the places.
    """
    counts = rows.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count("*").alias("_rows"))
    ordered = checkpointed(counts.orderBy("value")).withColumn("_part", F.spark_partition_id())
    inside = Window.partitionBy("_part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.withColumn("_place", F.coalesce(F.sum("_rows").over(inside), F.lit(0)))
    starts = _part_starts(ordered.groupBy("_part").agg(F.sum("_rows")))
    return placed.join(starts, "_part").select("value", (F.col("_before") + F.col("_place")).cast("double").alias("place"))


def _part_starts(sizes: DataFrame) -> DataFrame:
    """``_part, _before``: the rows in all parts before each one. There is one row per partition."""
    before, starts = 0, []
    for part, size in sorted(map(tuple, sizes.collect())):
        starts.append((part, before))
        before += size
    return F.broadcast(sizes.sparkSession.createDataFrame(starts, "_part int, _before long"))


def with_curve(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``curve``, their place on the curve through the given columns; null is the lowest value.

    Texts count by their whole value: it is replaced by its place among all rows.
    """
    placed, numbers = rows, []
    for i, column in enumerate(columns):
        if rows.schema[column].dataType.typeName() == "string":
            places = value_places(rows, column).select(F.col("value").alias(f"_value{i}"), F.col("place").alias(f"_place{i}"))
            placed = placed.join(places, F.col(f"`{column}`").eqNullSafe(F.col(f"_value{i}")), "left")
            numbers.append(F.col(f"_place{i}"))
        else:
            numbers.append(F.coalesce(F.col(f"`{column}`").cast("double"), F.lit(-1.0)))
    shares = [i / 2 ** BITS for i in range(1, 2 ** BITS)]
    cuts = placed.agg(*[F.percentile_approx(n, shares).alias(f"cuts{i}") for i, n in enumerate(numbers)]).first()
    edges = [np.unique(c or []) for c in cuts]

    @F.pandas_udf("long")
    def position(*values: pd.Series) -> pd.Series:
        steps = [np.searchsorted(e, v.to_numpy(), side="left") for e, v in zip(edges, values, strict=True)]
        return pd.Series(curve_index(np.stack(steps, 1)))

    return placed.select(*[F.col(f"`{c}`") for c in rows.columns], position(*numbers).alias("curve"))


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 in the given order, without one task seeing all."""
    ordered = checkpointed(rows.orderBy(*order)).withColumns(
        {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
    return ordered.join(_part_starts(ordered.groupBy("_part").count()), "_part").withColumn("rank", F.col("_before") + F.col("_place")).drop("_part", "_place", "_before")


def assign_shards(documents: DataFrame, columns: list[str], shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: runs of the curve with row counts at most one apart.

    Documents at one point of the curve are in the order of a hash of their id, so a source
    that holds a third of the corpus still spreads over tasks and shards.
    """
    sized = documents.select("doc_id", (F.octet_length(text_or_empty()) + F.lit(1)).cast("long").alias("size"),
                             F.crc32(text_or_empty().cast("binary")).alias("text_crc32"), F.xxhash64("doc_id").alias("hash"),
                             *[F.col(c).alias(f"by_{c}") for c in columns])
    rows = with_curve(sized, [*[f"by_{c}" for c in columns], "size"])
    rows = ranked(rows, ["curve", "hash", "doc_id", "text_crc32", "size"])
    total = max(1, rows.count())
    rows = rows.withColumn("shard", F.expr(f"cast(rank * {shards} div {total} as int)"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return rows.select("doc_id", "size", "text_crc32", "shard", (F.col("rank") - first).alias("slot"))


def write_along_curve(documents: DataFrame, columns: list[str], path: str, files: int) -> None:
    """Writes the documents as ``files`` Parquet files, each a run of the curve."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                            F.xxhash64("doc_id").alias("hash"), *[F.col(c).alias(f"by_{c}") for c in columns])
    placed = with_curve(rows, [f"by_{c}" for c in columns])
    runs = placed.repartitionByRange(files, "curve", "hash").sortWithinPartitions("curve", "hash")
    runs.select("row.*").write.parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and its slot there, by language, source and size."""
    placed = assign_shards(read_documents(spark, base_dir), ["lang", "source"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


__all__ = ["assign_shards", "curve_index", "document_shards", "ranked", "value_places", "with_curve", "write_along_curve"]
