"""Topic logs stored in the broker envelope.

A log is a Parquet dataset with the columns of Spark's Kafka source
(``key, value, topic, partition, offset, timestamp``).  The same functions
return a batch DataFrame for replays and a streaming DataFrame for live
runs; with a broker, ``kafka_options`` gives the equivalent Kafka source
options.

A record may be delivered more than once; copies repeat every column.
:func:`drop_copies` keeps one row per ``(topic, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.schemas import ENVELOPE, RECORD_ID


def read_log(spark: SparkSession, path: str, *, streaming: bool = False,
             topics: list[str] | None = None, topic_pattern: str | None = None,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic log, optionally restricted to some topics.

    ``topic_pattern`` must match the whole topic name, as a broker's
    pattern subscription does.  The topic filter is a plain predicate, so
    it reaches the Parquet scan (and prunes ``topic=`` folders when the log
    is partitioned by topic).
    """
    if streaming:
        reader = spark.readStream.schema(ENVELOPE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(path)
    else:
        df = spark.read.parquet(path)
    cond = topic_filter(topics, topic_pattern)
    return df.where(cond) if cond is not None else df


def topic_filter(topics: list[str] | None = None, topic_pattern: str | None = None) -> Column | None:
    """Predicate selecting a topic list and/or a whole-name pattern."""
    cond = None
    if topics:
        cond = F.col("topic").isin(list(topics))
    if topic_pattern:
        pat = F.col("topic").rlike(whole_name(topic_pattern))
        cond = pat if cond is None else (cond | pat)
    return cond


def whole_name(pattern: str) -> str:
    """Anchor a regular expression so it must match the entire text."""
    body = pattern
    if body.startswith("^"):
        body = body[1:]
    if body.endswith("$") and not body.endswith("\\$"):
        body = body[:-1]
    return f"^(?:{body})$"


def drop_copies(df: DataFrame, watermark: str | None = None) -> DataFrame:
    """Keep each record once, identified by ``(topic, partition, offset)``.

    In batch this is one shuffle on the record id, which spreads evenly
    because offsets are distinct.  Records are dealt out before copies are
    looked for: they are sorted for that, and a task that reads a large part
    of a log would have to hold all of it.  On a stream, ``watermark`` (a delay such
    as ``"1 hour"``) is how long an id is remembered after it has arrived;
    without it the state keeps every id.  The delay counts from arrival, not
    from the broker's timestamp, so old records are never taken for late ones.
    """
    if df.isStreaming and watermark:
        arrived = df.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", watermark)
        return arrived.dropDuplicatesWithinWatermark(RECORD_ID).drop("_arrived")
    return (df if df.isStreaming else df.repartition(*RECORD_ID)).dropDuplicates(RECORD_ID)


def once_in_time(df: DataFrame, delay: str) -> DataFrame:
    """A stream's records once each, with a watermark on the envelope time.

    For jobs that match records by time. An id is forgotten, and an older record dropped, when
    the stream is more than ``delay`` past it.
    """
    return df.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(RECORD_ID)


def kafka_options(topics: list[str] | None = None, topic_pattern: str | None = None,
                  start: str = "earliest", max_per_batch: int | None = None) -> dict[str, str]:
    """Options for ``format("kafka")`` that mirror the offline arguments."""
    opts: dict[str, str] = {"startingOffsets": start}
    if topics:
        opts["subscribe"] = ",".join(topics)
    elif topic_pattern:
        opts["subscribePattern"] = whole_name(topic_pattern)[1:-1]
    if max_per_batch:
        opts["maxOffsetsPerTrigger"] = str(max_per_batch)
    return opts


def positions_after(df: DataFrame, marks: DataFrame) -> DataFrame:
    """Records past a saved position per ``(topic, partition)``.

    ``marks`` holds ``topic, partition, offset`` of the last record already
    taken; partitions without a mark are read from their start.
    """
    m = marks.select("topic", "partition", F.col("offset").alias("_mark"))
    return (df.join(m, ["topic", "partition"], "left")
              .where(F.col("_mark").isNull() | (F.col("offset") > F.col("_mark")))
              .drop("_mark"))


def latest_positions(df: DataFrame) -> DataFrame:
    """The last offset of every ``(topic, partition)``: where 'latest' starts."""
    return df.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))


__all__ = ["read_log", "drop_copies", "once_in_time", "topic_filter", "whole_name", "kafka_options",
           "positions_after", "latest_positions", "RECORD_ID"]
