"""From raw documents to packed training sequences.

Toxic documents go first, then copies, then all but one of each group of near duplicates.
What stays loses its personal data and is packed. Each stage reads what the one before it
has written, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventfold.llm import disclosure, exact_dedup, near_dedup, packing, toxicity
from eventfold.llm.corpus import read_documents
from eventfold.session import ensure_checkpoint_dir
from eventfold.storage import discard


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity limit; the model learns from the labelled documents of ``sf_dir``."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    return toxicity.without_toxic(docs, toxicity.fit(read_documents(spark, sf_dir), labels))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of linked fingerprints."""
    return near_dedup.without_near_duplicates(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without personal data and the terms that give it away."""
    return disclosure.sanitised(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their ids and places in training sequences."""
    return packing.pack_plain(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a dataset folder.

    Results of inner stages lie in a new folder under the shared checkpoint folder, each
    until the next one is written.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/pipeline-{uuid.uuid4()}"
    docs, written = read_documents(spark, sf_dir), None
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{name}")
        if written:
            discard(spark, written)
        docs, written = spark.read.parquet(path), path
    return STAGES[-1][1](spark, docs, sf_dir)
