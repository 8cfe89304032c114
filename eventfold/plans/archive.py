"""Archiving the Avro feeds: one typed table per writer schema, and what did not decode.

Records are told apart by the schema id they carry, not by their topic, so a topic may change
its schema or mix several.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold import schemas as S
from eventfold import storage
from eventfold.functions.avro import decode_by_schema
from eventfold.session import scratch_folder
from eventfold.sources.logs import drop_copies
from eventfold.sources.tables import log

#: Writer schemas of the record values, by id.
VALUE_SCHEMAS = {S.TURNSTILE_VALUE_ID: S.TURNSTILE_VALUE, S.ARRIVAL_VALUE_ID: S.ARRIVAL_VALUE,
                 S.WEATHER_VALUE_ID: S.WEATHER_VALUE}
#: Schemas of keys that hold the event time.
TIME_KEY_IDS = [S.TURNSTILE_KEY_ID, S.ARRIVAL_KEY_ID]
REJECTED = "rejected"


def decode_feeds(records: DataFrame, schemas: dict[int, list] | None = None) -> DataFrame:
    """Each record with its schema id, event time, typed value and, if it does not decode, the reason."""
    return decode_by_schema(records, "value", schemas or VALUE_SCHEMAS, event_time=("key", TIME_KEY_IDS))


def archive_writer(path: str, schemas: dict[int, list] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that archives distinct records under ``path``.

    Table ``schema=<id>`` has a row per decoded record. ``rejected`` keeps the bytes of the
    others, with the reason. Each batch has a folder of its own in every table, which a
    repeated batch replaces. For a stored log, call it once with batch 0.
    """
    schemas = schemas or VALUE_SCHEMAS

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_feeds(batch, schemas).persist()
        good = F.col("reason").isNull()
        tables = {f"schema={i}": decoded.where(good & (F.col("schema_id") == i))
                                        .select(*S.LOG_ORDER, "event_time", f"schema_{i}.*") for i in schemas}
        tables[REJECTED] = decoded.where(~good).select(*S.LOG_ORDER, "schema_id", "reason", "key", "value")
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(storage.join(path, name, f"batch_id={batch_id}"))
        decoded.unpersist()
    return write


def archived(spark: SparkSession, path: str, schema_id: int) -> DataFrame:
    """The archived records of one schema."""
    return spark.read.parquet(storage.join(path, f"schema={schema_id}"))


def rejected(spark: SparkSession, path: str) -> DataFrame:
    """Records that could not be archived."""
    return spark.read.parquet(storage.join(path, REJECTED))


def archive_report(spark: SparkSession, path: str, schema_ids: list[int] | None = None) -> DataFrame:
    """Archived and rejected records per topic and schema id, counted in the archive itself."""
    parts = [archived(spark, path, i).select("topic", F.lit(i).cast("bigint").alias("schema_id"), F.lit(True).alias("good"))
             for i in schema_ids or VALUE_SCHEMAS]
    parts.append(rejected(spark, path).select("topic", "schema_id", F.lit(False).alias("good")))
    return reduce(DataFrame.unionByName, parts).groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("good").alias("archived"), F.count_if(~F.col("good")).alias("rejected"))


def transit_feed_archive(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Archive the turnstile, arrival and weather logs, and report what was archived."""
    path = path or scratch_folder(spark, "archive")
    feeds = [log(spark, base_dir, name) for name in ("turnstile_log", "arrival_log", "weather_log")]
    archive_writer(path)(drop_copies(reduce(DataFrame.unionByName, feeds)), 0)
    return archive_report(spark, path)


# ------------------------------------------------------------ DuckDB SQL stating the same results over the raw tables

# Distinct records per topic and schema id; the archive must hold or reject each of them.
FEED_RECORDS_SQL = """
WITH r AS (SELECT * FROM turnstile_log UNION ALL SELECT * FROM arrival_log UNION ALL SELECT * FROM weather_log),
d AS (SELECT DISTINCT topic, "partition", "offset", hex(value) AS h FROM r)
SELECT topic, CASE WHEN length(h) >= 10 AND h[1:2] = '00' THEN CAST('0x' || h[3:10] AS BIGINT) END AS schema_id,
       count(*) AS records
FROM d GROUP BY ALL
"""
