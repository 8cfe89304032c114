"""Reading the document tables, labelled samples, and texts inside Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOLD_OUT_FOLDS = 3
HELD_OUT_FOLD = 1


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table of a dataset folder."""
    return spark.read.parquet(os.path.join(base_dir, "documents.parquet"))


def text_or_empty(column: str = "text"):
    """A text column in which null reads as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def held_out(doc_id: str = "doc_id"):
    """True for the third of all documents that no model may learn from."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % HOLD_OUT_FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    max_chars: int) -> list[tuple[str, int]]:
    """At most ``per_class`` (text, label) pairs of each class, none of them held out.

    The sample is the same for the same tables: rows are taken in the order of a hash of
    their id. Texts over ``max_chars`` are left out of training, which bounds the driver's
    memory; they are scored like all others.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = None
    for value in (0, 1):
        some = known.where(F.col("_label") == value).orderBy(*order).limit(per_class)
        picked = some if picked is None else picked.unionByName(some)
    rows = (documents.select("doc_id", text_or_empty().alias("_text"))
            .where(F.char_length("_text") <= max_chars)
            .join(F.broadcast(picked), "doc_id")  # at most 2 * per_class rows
            .select("doc_id", "_text", "_label").toPandas())
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    return list(zip(rows["_text"].tolist(), rows["_label"].tolist(), strict=True))


def map_texts(documents: DataFrame, function: Callable[[list[str]], dict[str, list]], schema: str,
              rows: int | None = None) -> DataFrame:
    """One row per document: its ``doc_id`` and the columns that ``function`` makes of the texts.

    ``function`` gets the texts of one Arrow batch, or of ``rows`` rows of it at a time, and
    returns a list per column of ``schema``, which is Spark DDL without ``doc_id``. Documents
    stay where they were read.
    """
    narrow = documents.select("doc_id", text_or_empty().alias("text"))
    id_type = narrow.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(i, rows or len(b)) for b in batches for i in range(0, len(b), rows or len(b)))
        for batch in parts:
            made = function(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(x if isinstance(x, pa.Array) else pa.array(x)
                                                                for x in made.values())], ["doc_id", *made])

    return narrow.mapInArrow(run, f"doc_id {id_type}, {schema}")


__all__ = ["held_out", "labelled_sample", "map_texts", "read_documents", "text_or_empty"]
