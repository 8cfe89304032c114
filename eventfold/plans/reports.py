"""What riders and operators ask of the transit feeds: waiting times, arrivals ahead and daily figures."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold import storage
from eventfold.operators.joins import latest_before
from eventfold.operators.keyed import latest_by_key
from eventfold.operators.sequences import seconds_between, with_previous
from eventfold.plans.transit import BROKEN_DOWN, direction_ab, entries, moves
from eventfold.plans.weather import readings
from eventfold.schemas import RECORD_ID
from eventfold.session import checkpointed, scratch_folder
from eventfold.sources.tables import log

# Status of a train that takes riders.
IN_SERVICE = "in_service"
# The order of a train's arrivals.
ARRIVAL_ORDER = ["event_time", *RECORD_ID]
#: A record of any feed, as far as the daily report needs it.
DAY_RECORD = "topic STRING, partition INT, offset BIGINT, feed STRING, station_id INT, train_id STRING, broken BOOLEAN, temperature FLOAT, day DATE"
STATION_DAY = ("station_id INT, entries BIGINT, arrivals BIGINT, trains BIGINT, broken_down BIGINT, "
               "min_temperature FLOAT, max_temperature FLOAT, day DATE")


# ------------------------------------------------------------ waiting times

def rider_waits(ent: DataFrame, mv: DataFrame, long_wait_s: int = 600) -> DataFrame:
    """Per line and station, how long riders wait for the next train there, whichever way it goes.

    Riders of one instant are counted together, so a day at a busy station has a bounded
    number of rows.
    """
    by = ["line", "station_id"]
    # Run backwards, the next train is the last one before.
    backwards = F.timestamp_micros(-F.unix_micros("event_time"))
    riders = ent.where(F.col("event_time").isNotNull()).select(*by, backwards.alias("entered"))
    trains = mv.where(F.col("event_time").isNotNull() & (F.col("train_status") == IN_SERVICE)).select(*by, backwards.alias("left"))
    met = latest_before(riders, trains, left_time="entered", right_time="left", right_order=["left"], right_cols=["left"], by=by,
                        bucket="day", count="n")
    wait = F.unix_micros("entered") - F.unix_micros("left")
    served = F.sum(F.when(wait.isNotNull(), F.col("n")).otherwise(0))
    return met.groupBy(*by).agg(
        F.sum("n").alias("entries"), served.alias("served"),
        (F.sum((wait * F.col("n")).cast("decimal(38,0)")).cast("double") / F.when(served > 0, served) / 1e6).alias("avg_wait_s"),
        (F.max(wait) / 1e6).alias("max_wait_s"),
        F.sum(F.when(wait > long_wait_s * 1_000_000, F.col("n")).otherwise(0)).alias("long_waits"))


# ------------------------------------------------------------ arrivals ahead

def platform_steps(mv: DataFrame, max_seconds: int = 3600) -> DataFrame:
    """For each platform, the one that most trips from it lead to and their median time."""
    stop = ["station_id", "direction"]
    m = mv.withColumn("direction", direction_ab(F.col("direction")))
    m = with_previous(m, ["train_id"], ARRIVAL_ORDER, ["line", *stop, "event_time"], prefix="from_")
    trips = m.withColumn("seconds", seconds_between(F.col("event_time"), F.col("from_event_time"))).where(
        (F.col("line") == F.col("from_line")) & (F.col("prev_station_id") == F.col("from_station_id"))
        & F.col("seconds").between(0, max_seconds))
    start = ["line", "from_station_id", "from_direction"]
    pairs = trips.groupBy(*start, *stop).agg(F.count(F.lit(1)).alias("n"), F.median("seconds").alias("seconds"))
    most = F.min_by(F.struct(*stop, "seconds"), F.struct(-F.col("n"), *stop))
    return pairs.groupBy(*start).agg(most.alias("to")).select(*start, "to.*")


def _walks(steps: pd.DataFrame) -> pd.DataFrame:
    """Every platform that is reached from each platform of one line, until one would repeat."""
    follows = {(r.from_station_id, r.from_direction): ((r.station_id, r.direction), r.seconds) for r in steps.itertuples()}
    rows = []
    for start in follows:
        at, total, seen = start, 0.0, {start}
        while at in follows and follows[at][0] not in seen:
            at, seconds = follows[at]
            total += seconds
            rows.append((steps.line.iloc[0], *start, *at, len(seen), total))
            seen.add(at)
    return pd.DataFrame(rows, columns=["line", "from_station_id", "from_direction", "station_id", "direction", "stops_ahead", "in_seconds"])


def arrival_predictions(mv: DataFrame) -> DataFrame:
    """When each running train will reach the platforms ahead of it.

    The way ahead is worked out once for each platform of the network, a few hundred to a
    line, and then joined to the trains.
    """
    walks = platform_steps(mv).groupBy("line").applyInPandas(
        _walks, "line STRING, from_station_id INT, from_direction STRING, station_id INT, direction STRING, stops_ahead INT, in_seconds DOUBLE")
    last = latest_by_key(mv, ["train_id"], ARRIVAL_ORDER, ["line", "station_id", "direction", "train_status", "event_time"])
    running = last.where(F.col("train_status") == IN_SERVICE).select(
        "train_id", "line", F.col("station_id").alias("from_station_id"), direction_ab(F.col("direction")).alias("from_direction"),
        F.col("event_time").alias("last_seen_at"))
    return running.join(walks, ["line", "from_station_id", "from_direction"]).select(
        "train_id", "line", "station_id", "direction", "stops_ahead", "last_seen_at", "in_seconds")


# ------------------------------------------------------------ daily figures

def day_records(turnstile: DataFrame, arrivals: DataFrame, weather: DataFrame) -> DataFrame:
    """The records of the three feeds with the day they count for."""
    happened = F.to_date("event_time").alias("day")
    riders = entries(turnstile).where("event_time IS NOT NULL").select(*RECORD_ID, F.lit("entry").alias("feed"), "station_id", happened)
    trains = moves(arrivals).where("event_time IS NOT NULL").select(
        *RECORD_ID, F.lit("arrival").alias("feed"), "station_id", "train_id", (F.col("train_status") == BROKEN_DOWN).alias("broken"), happened)
    read = readings(weather).where(~F.isnan("temperature")).select(
        *RECORD_ID, F.lit("weather").alias("feed"), "temperature", F.to_date("timestamp").alias("day"))
    return riders.unionByName(trains, allowMissingColumns=True).unionByName(read, allowMissingColumns=True)


def station_days(records: DataFrame) -> DataFrame:
    """Riders, trains and weather per day and station."""
    once = records.dropDuplicates(RECORD_ID)
    count = lambda which, name: F.count_if(which).alias(name)
    per_train = once.where("feed != 'weather'").groupBy("day", "station_id", "train_id").agg(
        count(F.col("feed") == "entry", "entries"), count(F.col("feed") == "arrival", "arrivals"), count(F.col("broken"), "broken_down"))
    stations = per_train.groupBy("day", "station_id").agg(
        F.sum("entries").alias("entries"), F.sum("arrivals").alias("arrivals"), F.count("train_id").alias("trains"),
        F.sum("broken_down").alias("broken_down"))
    weather = once.where("feed = 'weather'").groupBy("day").agg(
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
    return stations.join(weather, "day", "left")


def daily_report_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the daily report of :func:`day_records` under ``path``.

    Records are stored by day. A batch works out anew the days that it has records for, however
    long ago they were, and replaces them in the report. Other days are not read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, records = batch.sparkSession, storage.join(path, "records")
        added = storage.join(records, f"batch_id={batch_id}")
        batch.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(added)
        days = spark.read.schema(DAY_RECORD).parquet(added).select("day").distinct()
        known = spark.read.schema(f"{DAY_RECORD}, batch_id BIGINT").parquet(records)
        report = station_days(known.join(days, "day", "left_semi"))
        (report.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("day").parquet(storage.join(path, "report")))
    return write


def daily_report(spark: SparkSession, path: str) -> DataFrame:
    """The report stored by :func:`daily_report_writer`."""
    return spark.read.schema(STATION_DAY).parquet(storage.join(path, "report")).select(
        "day", "station_id", "entries", "arrivals", "trains", "broken_down", "min_temperature", "max_temperature")


# ------------------------------------------------------------ jobs over a dataset folder

def rider_wait_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long riders wait at each station for the next train of their line."""
    return rider_waits(entries(log(spark, base_dir, "turnstile_log")), moves(log(spark, base_dir, "arrival_log")))


def train_arrival_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """When every running train will reach each platform ahead of it."""
    mv = moves(log(spark, base_dir, "arrival_log")).where(F.col("event_time").isNotNull())
    return arrival_predictions(checkpointed(mv.drop("timestamp", "reason", "prev_direction")))


def station_daily_report(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The stored daily report per station of riders, trains and weather."""
    path = path or scratch_folder(spark, "daily_report")
    feeds = (log(spark, base_dir, name) for name in ("turnstile_log", "arrival_log", "weather_log"))
    daily_report_writer(path)(day_records(*feeds), 0)
    return daily_report(spark, path)


__all__ = ["arrival_predictions", "daily_report", "daily_report_writer", "day_records", "platform_steps", "rider_wait_times",
           "rider_waits", "station_daily_report", "station_days", "train_arrival_predictions"]
