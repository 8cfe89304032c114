"""Weather readings: the current reading, seasons, batches and effects on ridership."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfold import schemas as S
from eventfold import storage
from eventfold.functions import avro
from eventfold.functions import json as J
from eventfold.functions.text import humanize
from eventfold.functions.time import hour_of_week, season
from eventfold.operators.joins import events_before, latest_before
from eventfold.operators.payloads import pack_records, unpack_records
from eventfold.operators.sequences import with_next
from eventfold.plans.transit import entries
from eventfold.session import scratch_folder
from eventfold.sources.logs import drop_copies
from eventfold.sources.tables import log
from eventfold.streaming.sinks import split_writer

# Shown when no reading has been decoded yet.
DEFAULT_TEMPERATURE, DEFAULT_STATUS = 70, "Sunny"
# The status other effects are measured against.
BASELINE_STATUS = "sunny"
WEATHER_TOPIC = "metro.weather.v1"


def decode_weather(raw: DataFrame) -> DataFrame:
    """One row per weather record with ``temperature`` (float), ``status`` and ``reason``."""
    from eventfold.plans.transit import _decoded
    decode = lambda df: avro.decode_frame(df, "value", S.WEATHER_VALUE_ID, S.WEATHER_VALUE)
    return _decoded(raw, decode, [*S.LOG_ORDER, "temperature", "status", "reason"])


def readings(raw: DataFrame) -> DataFrame:
    return decode_weather(raw).where(F.col("reason").isNull()).drop("reason")


def current(rd: DataFrame) -> DataFrame:
    """One row: the newest reading, temperature truncated toward zero, readable status."""
    newest = rd.agg(F.max_by(F.struct("temperature", "status"), F.struct(*S.LOG_ORDER)).alias("w"))
    return newest.select(
        F.coalesce(F.col("w.temperature").try_cast("int"), F.lit(DEFAULT_TEMPERATURE)).alias("temperature"),
        F.when(F.col("w").isNull(), F.lit(DEFAULT_STATUS)).otherwise(humanize(F.col("w.status"))).alias("status"))


def season_summary(rd: DataFrame) -> DataFrame:
    """Readings, temperature range and most frequent status per season bucket."""
    r = rd.withColumn("season", season(F.month("timestamp"))).withColumn("t", F.col("temperature").cast("double"))
    stats = r.groupBy("season").agg(F.count(F.lit(1)).alias("readings"), F.min("t").alias("min_temp"),
                                    F.max("t").alias("max_temp"), F.avg("t").alias("avg_temp"))
    # Most frequent status, ties to the alphabetically first.
    top = (r.groupBy("season", "status").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("season").agg(F.min_by("status", F.struct(-F.col("n"), F.col("status"))).alias("top_status")))
    return stats.join(top, "season")


def status_at(times: DataFrame, rd: DataFrame, time_col: str) -> DataFrame:
    """Each row of ``times`` with the status of the reading current at ``time_col``."""
    return latest_before(times, rd, left_time=time_col, right_time="timestamp", right_order=S.LOG_ORDER,
                         right_cols=["status"])


def entries_per_status(ent: DataFrame, rd: DataFrame) -> DataFrame:
    """Entries while each status was current; null for those before the first reading.

    A reading holds until the next one. The entries in that time are those before its end less
    those before its start.
    """
    e = ent.where(F.col("event_time").isNotNull()).select("event_time")
    bounds = with_next(rd.select(*S.LOG_ORDER, "status"), [], S.LOG_ORDER, ["timestamp"])
    end = F.coalesce("next_timestamp", F.lit("9999-12-31").cast("timestamp"))
    points = bounds.select("status", F.inline(F.array(
        F.struct(F.col("timestamp").alias("event_time"), F.lit(-1).alias("sign")), F.struct(end.alias("event_time"), F.lit(1).alias("sign")))))
    first = rd.agg(F.coalesce(F.min("timestamp"), F.lit("9999-12-31").cast("timestamp")).alias("event_time"))
    points = points.unionByName(first.select(F.lit(None).cast("string").alias("status"), "event_time", F.lit(1).alias("sign")))
    counted = events_before(points, e, "event_time").groupBy("status").agg(F.sum(F.col("before") * F.col("sign")).alias("entries"))
    return counted.where(F.col("entries") > 0)


def hours_of_year(spark: SparkSession, year: int) -> DataFrame:
    """Every UTC hour start of ``year`` (8760 or 8784 rows)."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(f"{year}-01-01 00:00:00").cast("timestamp"), F.lit(f"{year}-12-31 23:00:00").cast("timestamp"),
        F.expr("INTERVAL 1 HOUR"))).alias("hour_start")).repartition(16)


def weather_effect(spark: SparkSession, ent: DataFrame, rd: DataFrame, year: int = 2026) -> DataFrame:
    """OLS effect of each weather status on hourly entries, with hour-of-week fixed effects.

    Uses the Frisch-Waugh-Lovell theorem: demeaning y and the status
    indicators within each hour-of-week bucket removes the 168 bucket
    effects, leaving a k x k system (k = statuses other than the baseline)
    whose sums of products are computed by one Spark aggregate.
    """
    hours = hours_of_year(spark, year)
    y = (ent.where(F.col("event_time").isNotNull())
            .groupBy(F.date_trunc("hour", "event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("y")))
    h = hours.join(y, "hour_start", "left").withColumn("y", F.coalesce("y", F.lit(0)).cast("double"))
    h = status_at(h, rd, "hour_start").where(F.col("status").isNotNull())
    statuses = [r["status"] for r in
                h.select("status").distinct().where(F.col("status") != BASELINE_STATUS).orderBy("status").collect()]
    if not statuses:
        return spark.createDataFrame([], "status STRING, effect DOUBLE, n_hours BIGINT")
    h = h.withColumn("how", hour_of_week(F.col("hour_start")))
    w = Window.partitionBy("how")
    cols = {"y": F.col("y")}
    for i, s in enumerate(statuses):
        cols[f"x{i}"] = (F.col("status") == s).cast("double")
    dm = h.select("status", *[(c - F.avg(c).over(w)).alias(k) for k, c in cols.items()])
    k = len(statuses)
    sums = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"xx{i}_{j}") for i in range(k) for j in range(k)]
    sums += [F.sum(F.col(f"x{i}") * F.col("y")).alias(f"xy{i}") for i in range(k)]
    sums += [F.count_if(F.col("status") == s).alias(f"n{i}") for i, s in enumerate(statuses)]
    row = dm.agg(*sums).first()
    xtx = np.array([[row[f"xx{i}_{j}"] for j in range(k)] for i in range(k)], dtype=float)
    xty = np.array([row[f"xy{i}"] for i in range(k)], dtype=float)
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    out = [(s, float(beta[i]), int(row[f"n{i}"])) for i, s in enumerate(statuses)]
    return spark.createDataFrame(out, "status STRING, effect DOUBLE, n_hours BIGINT")


def batch_payloads(rd: DataFrame, n: int = 10) -> DataFrame:
    """Readings packed per partition into JSON batches of at most ``n`` records."""
    record = F.struct(F.col("temperature").alias("temperature"), F.col("status").alias("status"))
    return pack_records(rd, n, "partition", "offset", record, value_schema=S.WEATHER_VALUE_SCHEMA_JSON)


def unpack_batches(batches: DataFrame) -> DataFrame:
    """One row per reading of each posted batch."""
    rows = unpack_records(batches.select("partition", "offset", "value"), S.WEATHER_BATCH)
    return rows.select("partition", "offset", "idx", F.col("_r.value.temperature").alias("temperature"),
                       F.col("_r.value.status").alias("status"))


def proxied_readings(batches: DataFrame) -> DataFrame:
    """Each reading of the posted batches as a framed Avro record of the weather topic.

    A reading without a number as temperature or a text as status, or too large for a float,
    has no ``value``. The rest of its batch is not affected.
    """
    records = F.try_variant_get(J.variant(J.text(F.col("value"))), "$.records", "array<variant>")
    rows = batches.select("partition", "offset", F.posexplode(records).alias("idx", "_r"))
    reading = F.try_variant_get("_r", "$.value", "variant")
    rows = rows.select("partition", "offset", F.col("idx").cast("int").alias("idx"), F.col("_r").cast("string").alias("posted"),
                       J.number_field(reading, "temperature").alias("temperature"), J.string_field(reading, "status").alias("status"))
    fits = F.col("status").isNotNull() & (F.abs(F.col("temperature").cast("float")) < float("inf"))
    return rows.select("partition", "offset", "idx", F.lit(WEATHER_TOPIC).alias("topic"), "posted",
                       avro.encode_frame(S.WEATHER_KEY_ID, S.WEATHER_KEY).alias("key"),
                       F.when(fits, avro.encode_frame(S.WEATHER_VALUE_ID, S.WEATHER_VALUE)).alias("value"))


# ------------------------------------------------------------ jobs over a dataset folder

def current_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return current(readings(log(spark, base_dir, "weather_log")))


def weather_season_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_summary(readings(log(spark, base_dir, "weather_log")))


def entries_by_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return entries_per_status(entries(log(spark, base_dir, "turnstile_log")), readings(log(spark, base_dir, "weather_log")))


def entries_weather_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_effect(spark, entries(log(spark, base_dir, "turnstile_log")), readings(log(spark, base_dir, "weather_log")))


def weather_batches_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch_payloads(readings(log(spark, base_dir, "weather_log")))


def weather_proxy_publish(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Publish posted readings to the weather topic, others apart, and return what was published."""
    path = path or scratch_folder(spark, "weather_proxy")
    raw = log(spark, base_dir, "app_log", topics=["proxy.weather.batches"])
    published = storage.join(path, "published")
    split_writer(published, storage.join(path, "rejected"), F.col("value").isNull())(proxied_readings(drop_copies(raw)), 0)
    return spark.read.parquet(published).select("partition", "offset", "idx", "key", "value")


def weather_batches_unpack(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = log(spark, base_dir, "app_log", topics=["proxy.weather.batches"])
    return unpack_batches(drop_copies(raw))


# ------------------------------------------------------------ DuckDB SQL stating the same results over the raw tables

# One row per reading of every distinct weather batch record.
BATCHES_UNPACK_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", try(decode(value)) AS v
           FROM app_log WHERE topic = 'proxy.weather.batches'),
a AS (SELECT "partition", "offset", v, try(json_array_length(v, '$.records')) AS n FROM r),
e AS (SELECT "partition", "offset", v, unnest(range(CAST(n AS BIGINT))) AS i FROM a WHERE n > 0)
SELECT "partition", "offset", CAST(i AS INTEGER) AS idx,
       try(CAST(json_extract(v, '$.records[' || i || '].value.temperature') AS DOUBLE)) AS temperature,
       try(json_extract_string(v, '$.records[' || i || '].value.status')) AS status
FROM e
"""
