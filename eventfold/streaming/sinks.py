"""Sinks: topic folders, Avro containers, keyed changelogs and merged tables.

Offline, a topic is a Parquet folder in the broker envelope; with a broker,
``kafka_sink_options`` gives the matching Kafka sink settings.  Writers that
run per micro-batch (``foreachBatch``) write a folder named after the batch
id, so replaying a batch after a failure overwrites instead of duplicating.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold import storage
from eventfold.operators.payloads import split

logger = logging.getLogger(__name__)

#: Shuffled bytes of records that one task writes to topics. It sorts them by topic, and in memory they are many times larger.
TOPIC_TASK_BYTES = "12m"
PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def envelope(df: DataFrame, topic: str | None = None) -> DataFrame:
    """Shape key/value rows for a topic: text becomes UTF-8 bytes, topic added."""
    cols = [F.col("key").cast("binary").alias("key") if "key" in df.columns else F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    elif "topic" in df.columns:
        cols.append(F.col("topic"))
    return df.select(*cols)


def topic_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes each record to the topic in its ``topic`` column.

    A repeated batch replaces its own records in all topics, so none is lost or published
    twice. For a stored log, call it once with batch 0. Records of a busy topic are written
    by several tasks.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        usual = conf.get(PARTITION_BYTES)
        conf.set(PARTITION_BYTES, TOPIC_TASK_BYTES)
        try:
            (batch.hint("rebalance", "topic").write.mode("overwrite").partitionBy("topic")
                  .parquet(storage.join(path, f"batch_id={batch_id}")))
        finally:
            conf.set(PARTITION_BYTES, usual)
    return write


def read_topics(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All topics published by :func:`topic_writer`; ``schema`` is that of its records."""
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path)


def publish_partitioned(keyed: DataFrame, path: str, partitions: int, order_by: list[str],
                        compression: str = "lz4") -> None:
    """Write records to ``partitions`` files by key hash, each key's records in source order.

    ``repartition(n, key)`` places a key in exactly one output partition
    (the same ``pmod(hash(key), n)`` reported as ``out_partition``), and the
    sort within each partition keeps a key's records in order.
    """
    (keyed.repartition(partitions, "key").sortWithinPartitions(*order_by)
          .select("key", "value", "out_partition")
          .write.mode("overwrite").option("compression", compression).parquet(path))


def write_avro(df: DataFrame, path: str, schema: str | None = None) -> None:
    """Self-describing Avro container files (schema embedded in every file).

    ``schema`` is the Avro schema as JSON; by default it follows the columns, all nullable.
    """
    df.write.mode("overwrite").format(AVRO_FORMAT).options(**{"avroSchema": schema} if schema else {}).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def changelog_writer(path: str, keys: list[str]):
    """A ``foreachBatch`` function publishing each batch's changed rows as JSON keyed by ``keys``.

    Batch ``n`` is written to ``<path>/batch_id=n`` with overwrite, so a
    replayed batch replaces its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        key = F.to_json(F.struct(*keys)) if len(keys) > 1 else F.col(keys[0]).cast("string")
        out = batch.select(key.alias("key"), F.to_json(F.struct(*batch.columns)).alias("value"))
        out.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
    return write


def read_changelog(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The current table behind a changelog folder: the last record per key wins."""
    from eventfold.operators.keyed import latest_by_key
    log = spark.read.parquet(path)
    rows = log.select("batch_id", F.monotonically_increasing_id().alias("_seq"),
                      F.from_json("value", schema).alias("r")).select("batch_id", "_seq", "r.*")
    cols = [c for c in rows.columns if c not in ("batch_id", "_seq") and c not in keys]
    return latest_by_key(rows, keys, ["batch_id", "_seq"], cols)


def split_writer(path: str, rejected_path: str, rejected: Column):
    """A ``foreachBatch`` function that writes rows for which ``rejected`` is true apart from all others.

    Both outputs have a folder per batch, which a replayed batch replaces. The number of
    rejected rows is logged and returned. For a stored table, call it once with batch 0.
    """
    def write(batch: DataFrame, batch_id: int) -> int:
        flagged = batch.withColumn("_rejected", F.coalesce(rejected, F.lit(False))).persist()
        for rows, folder in zip(split(flagged, "_rejected"), (path, rejected_path), strict=True):
            rows.drop("_rejected").write.mode("overwrite").parquet(storage.join(folder, f"batch_id={batch_id}"))
        count = flagged.where("_rejected").count()
        flagged.unpersist()
        logger.info("batch %d: %d rejected records", batch_id, count)
        return count
    return write


def table_writer(path: str, keys: list[str]):
    """A ``foreachBatch`` function that merges each batch's rows into the keyed table under ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_snapshot(batch.sparkSession, batch, path, keys)
    return write


def replace_snapshot(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Make ``rows`` the next version of the table under ``path``; readers see the old one until it is complete."""
    version = _latest_version(spark, path) + 1
    rows.write.mode("overwrite").parquet(storage.join(path, f"version={version:06d}"))
    storage.write_text(spark, storage.join(path, "_CURRENT"), str(version))


def merge_snapshot(spark: SparkSession, updates: DataFrame, path: str, keys: list[str]) -> int:
    """Merge rows into a keyed table stored as numbered versions under ``path``.

    Rows whose key is new or whose values changed replace the stored ones;
    rows are never removed.  A refresh with no changes writes nothing, and
    re-applying the same refresh changes nothing.  Returns the number of
    changed rows.  Each version is written to a new folder and becomes
    current only once complete, so a failed write leaves the last version.
    """
    current = current_snapshot(spark, path)
    changed = (updates if current is None else updates.exceptAll(current.select(*updates.columns))).persist()
    n = changed.count()
    if current is None:
        replace_snapshot(spark, changed, path)
    elif n:
        replace_snapshot(spark, current.join(changed.select(*keys), keys, "left_anti").unionByName(changed), path)
    changed.unpersist()
    return n


def _latest_version(spark: SparkSession, path: str) -> int:
    text = storage.read_text(spark, storage.join(path, "_CURRENT"))
    return int(text.strip()) if text else 0


def current_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a table written by :func:`merge_snapshot`, or None."""
    v = _latest_version(spark, path)
    if v == 0:
        return None
    return spark.read.parquet(storage.join(path, f"version={v:06d}"))


def batch_writer(path: str, rows: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``rows(batch)`` to the batch's own folder, which a repeated batch replaces."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows(batch).write.mode("overwrite").parquet(storage.join(path, f"batch_id={batch_id}"))
    return write


def milestone_writer(path: str, keys: list[str], every: int = 100) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that reports when the records consumed per key pass a multiple of ``every``.

    ``reports`` has a row per key and milestone. ``totals`` has the records per key after each
    batch; the next batch starts from there, so a repeated batch gives the same reports again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, totals = batch.sparkSession, storage.join(path, "totals")
        done = [int(name.partition("=")[2]) for name in storage.list_names(spark, totals) if name.startswith("batch_id=")]
        last = max((i for i in done if i < batch_id), default=None)
        counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("new")).select(*keys, F.lit(0).cast("bigint").alias("before"), "new")
        if last is not None:
            before = spark.read.parquet(storage.join(totals, f"batch_id={last}"))
            counts = counts.unionByName(before.select(*keys, F.col("consumed").alias("before"), F.lit(0).cast("bigint").alias("new")))
        after = counts.groupBy(*keys).agg(F.sum("before").alias("before"), F.sum(F.col("before") + F.col("new")).alias("consumed")).persist()
        first, end = (F.floor(F.col(c) / every) for c in ("before", "consumed"))
        passed = after.where(end > first).select(*keys, F.explode(F.sequence((first + 1) * every, end * every, F.lit(every).cast("bigint"))).alias("milestone"))
        passed.write.mode("overwrite").parquet(storage.join(path, "reports", f"batch_id={batch_id}"))
        after.select(*keys, "consumed").write.mode("overwrite").parquet(storage.join(totals, f"batch_id={batch_id}"))
        after.unpersist()
    return write


def kafka_sink_options(topic: str | None, checkpoint: str, servers: str = "localhost:9092") -> dict[str, str]:
    """Settings for ``writeStream.format("kafka")`` matching the offline sink."""
    opts = {"kafka.bootstrap.servers": servers, "checkpointLocation": checkpoint}
    if topic:
        opts["topic"] = topic
    return opts


__all__ = ["envelope", "topic_writer", "read_topics", "publish_partitioned", "write_avro", "read_avro", "changelog_writer",
           "read_changelog", "split_writer", "table_writer", "batch_writer", "milestone_writer", "replace_snapshot", "merge_snapshot", "current_snapshot", "kafka_sink_options"]
