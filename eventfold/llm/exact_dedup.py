"""Exact duplicates, found without sending a large group of copies to one task.

Copies are combined three times, each time by their whole text: first where they were
read, then in groups of digest and salt, then over all salts of a digest. A text that a
third of the corpus repeats thus reaches the last step as one row per salt. The digest only
deals rows out; texts that share a digest stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfold.llm.corpus import read_documents, text_or_empty
from eventfold.session import checkpointed

SALTS = 8


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def _combined(documents: DataFrame, winner: Column, best, digest) -> DataFrame:
    """``digest, text, winner, size``, one row per distinct text.

    ``best`` aggregates winners: of rows, then of salts.
    """
    salted = documents.select(text_or_empty().alias("text"), winner.alias("winner"),
                              F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
    salted = salted.withColumn("digest", digest(F.col("text")))
    # Grouping by the text combines copies within each input partition before the shuffle.
    by_salt = salted.groupBy("digest", "salt", "text").agg(best("winner").alias("winner"), F.count("*").alias("size"))
    return (by_salt.repartition("digest").groupBy("digest", "text")
            .agg(best("winner").alias("winner"), F.sum("size").alias("size")))


def duplicate_groups(documents: DataFrame, digest=sha256) -> DataFrame:
    """``doc_id, digest, keep_id, group_size, kept`` for every document.

    Of equal texts the largest ``doc_id`` stays; a null id loses to all others. A row that
    is repeated with its id counts in ``group_size``, and its copies are marked alike.
    """
    groups = _combined(documents, F.col("doc_id"), F.max, digest)
    groups = groups.withColumn("texts", F.count("*").over(Window.partitionBy("digest")))
    groups = checkpointed(groups.select("digest", "winner", "size", F.when(F.col("texts") > 1, F.col("text")).alias("text")))
    ids = documents.select("doc_id", digest(text_or_empty()).alias("digest"))
    found = _marked(ids.join(groups.where("text is null").drop("text"), "digest"))
    shared = groups.where("text is not null")  # distinct texts with one digest
    if not shared.isEmpty():
        whole = documents.select("doc_id", text_or_empty().alias("text"))
        found = found.unionByName(_marked(whole.withColumn("digest", digest(F.col("text"))).join(shared, ["digest", "text"])))
    return found


def _marked(joined: DataFrame) -> DataFrame:
    return joined.select("doc_id", "digest", F.col("winner").alias("keep_id"), F.col("size").alias("group_size"),
                         F.col("doc_id").eqNullSafe(F.col("winner")).alias("kept"))


def without_duplicates(documents: DataFrame) -> DataFrame:
    """One row per distinct text, with all columns of the row that stays; null texts become empty."""
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    row = F.struct(F.struct("doc_id").alias("rank"), F.struct(*others).alias("row"))

    def best(column: str) -> Column:
        return F.max_by(F.col(column), F.col(column)["rank"])

    kept = _combined(documents, row, best, sha256)
    return kept.select(*[F.col("text") if c == "text" else F.col("winner")["row"][c].alias(c) for c in documents.columns])


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one of them stays."""
    groups = duplicate_groups(read_documents(spark, base_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


__all__ = ["duplicate_groups", "exact_duplicates", "sha256", "without_duplicates"]
