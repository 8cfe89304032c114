"""Jobs over whole topic logs: statistics, replays, milestones and frequent keys."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators.keyed import milestones
from eventfold.schemas import RECORD_ID
from eventfold.sources.logs import drop_copies, latest_positions, positions_after, read_log
from eventfold.sources.tables import log, prepare

LOG_TABLES = ["turnstile_log", "arrival_log", "weather_log", "change_log", "score_log", "app_log"]


def partition_stats(raw: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct records, rows, offset and time ranges, null values.

    Copies are first folded per record id (a shuffle spread evenly by
    offset), then a small aggregate per partition follows.
    """
    per_record = raw.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1"),
        F.max(F.col("value").isNull().cast("int")).alias("_null"))
    return per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_rows").cast("bigint").alias("rows"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("_t0").alias("first_ts"), F.max("_t1").alias("last_ts"),
        F.sum("_null").cast("bigint").alias("null_values"))


def heavy_hitters(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of their topic's keyed records, with exact counts.

    Counting is one aggregation with a map-side combine, so a hot key is
    reduced in every task before the shuffle; exact counts never overcount.
    """
    keyed = records.where(F.col("key").isNotNull())
    counts = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("est_count"))
    totals = keyed.groupBy("topic").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(totals, "topic").where(F.col("est_count") >= F.col("_n") * F.lit(min_share))
                  .select("topic", F.col("key").cast("string").alias("key"), "est_count"))


def replay(spark: SparkSession, path: str, start: str = "earliest", marks: DataFrame | None = None) -> DataFrame:
    """Records from a start position: ``earliest`` (all), ``latest`` (none present now),
    or after saved ``marks`` (``topic, partition, offset`` last taken)."""
    raw = read_log(spark, path)
    if marks is not None:
        raw = positions_after(raw, marks)
    elif start == "latest":
        raw = positions_after(raw, latest_positions(raw))
    return drop_copies(raw)


# ------------------------------------------------------------ jobs over a dataset folder

def topic_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    frames = [log(spark, base_dir, t).select(*RECORD_ID, "timestamp", "value") for t in LOG_TABLES]
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    return partition_stats(allrows)


def consumed_milestones(spark: SparkSession, base_dir: str, every: int = 100) -> DataFrame:
    return milestones(drop_copies(log(spark, base_dir, "app_log")), ["topic"], every)


def topic_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_hitters(drop_copies(log(spark, base_dir, "app_log")))


def topic_replay_from_position(spark: SparkSession, base_dir: str, start: str = "earliest") -> DataFrame:
    prepare(spark)
    return replay(spark, os.path.join(base_dir, "score_log.parquet"), start).select("partition", "offset", "value")


# ------------------------------------------------------------ DuckDB SQL stating the same results over the raw tables

_ALL_LOGS_SQL = " UNION ALL ".join(
    f'SELECT topic, "partition", "offset", "timestamp", value FROM {t}' for t in LOG_TABLES)

# Records, rows, offset and time ranges and null values per topic partition.
TOPIC_STATS_SQL = f"""
SELECT topic, "partition", count(DISTINCT "offset") AS records, count(*) AS rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       timezone('UTC', min("timestamp")) AS first_ts, timezone('UTC', max("timestamp")) AS last_ts,
       count(DISTINCT CASE WHEN value IS NULL THEN "offset" END) AS null_values
FROM ({_ALL_LOGS_SQL}) GROUP BY topic, "partition"
"""

# Records consumed per application topic and milestones of 100 passed.
CONSUMED_MILESTONES_SQL = """
SELECT topic, count(*) AS consumed, count(*) // 100 AS milestones
FROM (SELECT DISTINCT topic, "partition", "offset" FROM app_log) GROUP BY topic
"""

# Keys with at least 1% of their topic's keyed records.
HEAVY_HITTERS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM app_log WHERE key IS NOT NULL),
c AS (SELECT topic, key, count(*) AS n FROM r GROUP BY topic, key),
t AS (SELECT topic, count(*) AS total FROM r GROUP BY topic)
SELECT c.topic, try(decode(c.key)) AS key, c.n AS est_count FROM c JOIN t USING (topic) WHERE c.n >= 0.01 * t.total
"""

# Every score record once, from the earliest position.
REPLAY_FROM_EARLIEST_SQL = """
SELECT "partition", "offset", value FROM (SELECT DISTINCT topic, "partition", "offset", value FROM score_log)
"""
