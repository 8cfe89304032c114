"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month numbers of each season bucket (1 = January).
WINTER_MONTHS = [10, 11, 12, 1, 2, 3]
SUMMER_MONTHS = [6, 7, 8]
# The years 1 and 9999 in epoch milliseconds.
FIRST_MILLI = -62135596800000
LAST_MILLI = 253402300799999
INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def season(month: Column) -> Column:
    """winter (October to March), summer (June to August), else neither."""
    return (F.when(month.isin(*WINTER_MONTHS), F.lit("winter"))
             .when(month.isin(*SUMMER_MONTHS), F.lit("summer"))
             .otherwise(F.lit("neither")))


def weekday(ts: Column) -> Column:
    """Day of the week with Monday as 0."""
    return F.weekday(ts)


def hour_of_week(ts: Column) -> Column:
    """0..167: Monday 00:00 is 0."""
    return F.weekday(ts) * 24 + F.hour(ts)


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def day_rides(ts: Column, weekday_rides: Column, saturday_rides: Column, sunday_rides: Column) -> Column:
    """The ride average that applies on the day of ``ts``."""
    wd = F.weekday(ts)
    return F.when(wd < 5, weekday_rides).when(wd == 5, saturday_rides).otherwise(sunday_rides)


def instant(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; null outside the years 1 to 9999."""
    return F.when(millis.between(FIRST_MILLI, LAST_MILLI), F.timestamp_millis(millis))


def parse_instant(text: Column) -> Column:
    """An ISO-8601 instant as a timestamp, else null.

    Seconds and their decimals may be absent; the zone (``Z``, ``+02``, ``+0200`` or
    ``+02:00``) may not.
    """
    full = F.regexp_replace(text, r"(T\d{2}:\d{2})([Z+-])", "$1:00$2")
    full = F.regexp_replace(full, r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.when(text.rlike(INSTANT), full.try_cast("timestamp"))


__all__ = ["season", "weekday", "hour_of_week", "hour_start", "day_rides", "instant", "parse_instant",
           "WINTER_MONTHS", "SUMMER_MONTHS"]
