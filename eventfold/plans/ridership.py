"""Expected ridership and how actual entries compare with it.

The expectation is deterministic: a station's day rides (weekday,
Saturday or Sunday average of its earliest seed month, rounded half to
even) times the hour's share of daily rides, split evenly over the steps of
the hour and floored.  Grids of stations x time steps are generated per
station with ``sequence`` in two levels (days, then hours and steps), so
the work spreads over many tasks and no cross join is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfold.functions.time import day_rides, hour_of_week
from eventfold.operators.keyed import first_by_key
from eventfold.plans.transit import entries
from eventfold.sources.tables import log, table

YEAR_START, YEAR_END = "2026-01-01 00:00:00", "2027-01-01 00:00:00"
STEP_MINUTES = 5
FORECAST_FROM = "2026-12-18 00:00:00"


def seeded_stations(stops: DataFrame, seed: DataFrame) -> DataFrame:
    """Stations of the network with their earliest seed month's ride averages."""
    s = seed.withColumn("_month", F.to_date("month_beginning", "MM/dd/yyyy"))
    first = first_by_key(s, ["station_id"], ["_month", "month_beginning"],
                         ["avg_weekday_rides", "avg_saturday_rides", "avg_sunday_holiday_rides"])
    ids = stops.select("station_id").distinct()
    return ids.join(first, "station_id")


def _days(start: str, end: str) -> Column:
    return F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1))


def hourly_expected(stations: DataFrame, curve: DataFrame, start: str = YEAR_START, end: str = YEAR_END,
                    step_minutes: int = STEP_MINUTES, partitions: int = 64) -> DataFrame:
    """Expected entries per station, hour and step (``step_entries``; the hour holds 60/step steps)."""
    steps_per_hour = 60 // step_minutes
    days = (stations.select("*", F.explode(_days(start, end)).alias("day"))
                    .repartition(partitions, "station_id", "day"))
    hours = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    hours = hours.withColumn("hour_start", F.col("day").cast("timestamp") + F.make_interval(hours=F.col("hour")))
    ratio = curve.select("hour", "ridership_ratio")
    hours = hours.join(ratio, "hour", "left")
    rides = F.bround(day_rides(F.col("hour_start"), F.col("avg_weekday_rides"), F.col("avg_saturday_rides"),
                               F.col("avg_sunday_holiday_rides")), 0)
    per_step = F.floor(rides * F.col("ridership_ratio") / F.lit(steps_per_hour)).cast("bigint")
    return hours.select("station_id", "hour_start", per_step.alias("step_entries"))


def expected_steps(stations: DataFrame, curve: DataFrame, step_minutes: int = STEP_MINUTES, **kw) -> DataFrame:
    """One row per station and step start."""
    h = hourly_expected(stations, curve, step_minutes=step_minutes, **kw)
    steps = F.sequence(F.lit(0), F.lit(60 // step_minutes - 1))
    return h.select("station_id", F.explode(steps).alias("_k"), "hour_start", "step_entries").select(
        "station_id", (F.col("hour_start") + F.make_interval(mins=F.col("_k") * step_minutes)).alias("step_start"),
        F.col("step_entries").alias("entries"))


def expand_entries(expected: DataFrame) -> DataFrame:
    """One identical event row per expected entry; zero or null gives none."""
    n = F.coalesce(F.col("entries"), F.lit(0)).cast("int")
    return (expected.where(n > 0)
                    .select("station_id", "step_start", F.explode(F.array_repeat(F.lit(1), n)).alias("_one"))
                    .drop("_one"))


def hourly_actual(ent: DataFrame) -> DataFrame:
    return (ent.where(F.col("event_time").isNotNull())
               .groupBy(F.col("station_id").cast("bigint").alias("station_id"),
                        F.date_trunc("hour", "event_time").alias("hour_start"))
               .agg(F.count(F.lit(1)).alias("actual")))


def deviation(stations: DataFrame, curve: DataFrame, ent: DataFrame) -> DataFrame:
    """Actual against expected entries per station and hour."""
    h = hourly_expected(stations, curve)
    expected = (F.col("step_entries") * F.lit(60 // STEP_MINUTES)).alias("expected")
    e = h.select("station_id", "hour_start", expected)
    joined = e.join(hourly_actual(ent), ["station_id", "hour_start"], "left")
    return joined.select("station_id", "hour_start", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
                         "expected", (F.coalesce("actual", F.lit(0)) - F.col("expected")).alias("deviation"))


def station_hours(stops: DataFrame, ent: DataFrame, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Entries for every network station and every hour in [start, end), zeros included."""
    ids = stops.select("station_id").distinct()
    days = ids.select("station_id", F.explode(_days(start, end)).alias("day")).repartition(64, "station_id", "day")
    hours = days.select("station_id", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"))
    grid = hours.select("station_id",
                        (F.col("day").cast("timestamp") + F.make_interval(hours=F.col("_h"))).alias("hour_start"))
    return (grid.join(hourly_actual(ent), ["station_id", "hour_start"], "left")
                .select("station_id", "hour_start", F.coalesce("actual", F.lit(0)).cast("bigint").alias("entries")))


def anomalies(grid: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Station-hours more than ``z_limit`` population standard deviations from their hour-of-week mean."""
    w = Window.partitionBy("station_id", "_how")
    g = grid.withColumn("_how", hour_of_week(F.col("hour_start")))
    g = g.withColumn("mean", F.avg("entries").over(w)).withColumn("std", F.stddev_pop("entries").over(w))
    z = (F.col("entries") - F.col("mean")) / F.col("std")
    return (g.where(F.col("std") > 0).withColumn("z", z).where(F.abs(F.col("z")) > z_limit)
             .select("station_id", "hour_start", "entries", "mean", "std", "z"))


def forecast(grid: DataFrame, cutoff: str = FORECAST_FROM) -> DataFrame:
    """Hourly forecast per station for every hour from ``cutoff`` on.

    The prediction is the median of the station's entries in the same hour
    of the week over all training hours.  Hourly counts are small and
    skewed, and the median is the point forecast that minimises absolute
    error; it is never negative.  Each (station, hour-of-week) group holds
    one value per training week, so the exact median is cheap.
    """
    cut = F.lit(cutoff).cast("timestamp")
    g = grid.withColumn("_how", hour_of_week(F.col("hour_start")))
    level = (g.where(F.col("hour_start") < cut)
              .groupBy("station_id", "_how").agg(F.median("entries").alias("_med")))
    target = g.where(F.col("hour_start") >= cut).select("station_id", "hour_start", "_how")
    return (target.join(level, ["station_id", "_how"], "left")
                  .select("station_id", "hour_start",
                          F.greatest(F.lit(0.0), F.coalesce("_med", F.lit(0.0))).cast("double").alias("predicted")))


# ------------------------------------------------------------ jobs over a dataset folder

def _stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return seeded_stations(table(spark, base_dir, "stops"), table(spark, base_dir, "ridership_seed"))


def expected_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    return expected_steps(_stations(spark, base_dir), table(spark, base_dir, "ridership_curve"))


def simulated_entry_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return expand_entries(expected_ridership(spark, base_dir))


def ridership_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    return deviation(_stations(spark, base_dir), table(spark, base_dir, "ridership_curve"),
                     entries(log(spark, base_dir, "turnstile_log")))


def station_hour_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomalies(station_hours(table(spark, base_dir, "stops"), entries(log(spark, base_dir, "turnstile_log"))))


def station_entry_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast(station_hours(table(spark, base_dir, "stops"), entries(log(spark, base_dir, "turnstile_log"))))
