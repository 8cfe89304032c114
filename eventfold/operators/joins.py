"""Joins between feeds and with dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_streams(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                 within: tuple[str, str, str] | None = None) -> DataFrame:
    """Inner equi-join of two feeds; duplicates multiply, both keys are kept.

    ``within=(left_time, right_time, "1 hour")`` adds a symmetric time bound
    so a stream can drop state older than the bound (both inputs need a
    watermark on those columns).
    """
    cond = F.col(left_key) == F.col(right_key)
    if within:
        lt, rt, span = within
        cond = cond & (F.col(lt) >= F.col(rt) - F.expr(f"INTERVAL {span}")) & \
            (F.col(lt) <= F.col(rt) + F.expr(f"INTERVAL {span}"))
    return left.join(right, cond, "inner")


def flag_known(events: DataFrame, dim: DataFrame, keys: list[str], name: str = "known") -> DataFrame:
    """Add a boolean: does the event's key exist in ``dim``?"""
    d = dim.select(*keys).distinct().withColumn(name, F.lit(True))
    return events.join(d, keys, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def latest_before(left: DataFrame, right: DataFrame, *, left_time: str, right_time: str,
                  right_order: list[str], right_cols: list[str], by: list[str] | None = None,
                  bucket: str = "hour", count: str | None = None) -> DataFrame:
    """As-of join: each left row takes the right row of the same ``by`` key
    that is last in ``right_order`` among rows with ``right_time <= left_time``.

    No right row before it gives nulls.  Both sides are cut into time
    buckets: inside a ``(by, bucket)`` partition one sorted pass with
    ``last(..., ignorenulls)`` finds the match; a left row whose bucket has
    no earlier right row takes the last right row of the key's preceding
    buckets from a per-bucket summary.  No key or global window puts all
    rows in one task, and no pairs are formed.

    ``right_order`` must start with ``right_time``.  Choose a ``bucket`` that
    holds several rows of a usual key, or the summary has as many rows as the
    feed.  With ``count``, left rows that are alike are returned as one, with
    their number in that column.
    """
    by, b = by or [], "_asof_bucket"
    part, cut = [*by, b], F.date_trunc(bucket, left_time).alias(b)
    # Keys are compared by equality, so a null key matches nothing.
    for k in by:
        right = right.where(F.col(k).isNotNull())
    ties = {f"_tie{i}": F.col(c) for i, c in enumerate(right_order[1:])}
    r = right.select(*by, F.col(right_time).alias(left_time), F.struct(*right_cols).alias("_r"), *[c.alias(t) for t, c in ties.items()])

    # In each bucket of the left side, the last right row of the buckets before it.
    last = r.groupBy(*by, cut).agg(F.max_by("_r", F.struct(left_time, *ties)).alias("_r")).where(F.col(b).isNotNull())
    buckets = left.select(*by, cut).distinct().unionByName(last, allowMissingColumns=True)
    prior = Window.partitionBy(*by).orderBy(b, F.col("_r").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.withColumn("_carry", F.last("_r", ignorenulls=True).over(prior)).where(F.col("_r").isNull()).drop("_r")

    if count:
        left, r = left.groupBy(*left.columns).agg(F.count(F.lit(1)).alias(count)), r.distinct()
    both = left.unionByName(r, allowMissingColumns=True).select("*", cut)
    # Right rows sort before left rows at the same time ("at or before").
    inside = Window.partitionBy(*part).orderBy(left_time, F.col("_r").isNull(), *ties).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_m", F.last("_r", ignorenulls=True).over(inside)).where(F.col("_r").isNull())
    out = found.join(carry, part, "left").withColumn("_match", F.coalesce("_m", "_carry"))
    return out.select(*left.columns, *[F.col("_match")[c].alias(c) for c in right_cols])


def events_before(points: DataFrame, events: DataFrame, time: str, by: list[str] | None = None,
                  name: str = "before", few_points: bool = False) -> DataFrame:
    """Each point with the number of events of its ``by`` key at an earlier ``time``.

    The difference of two such counts is the number of events in an interval, so intervals may
    overlap and no pairs are formed. Hours before that of the point count as a whole. Of its own
    hour, events are first counted per instant. Then running totals are taken inside ``(by, hour)``,
    which has a bounded number of milliseconds however many events there are. A null key matches
    nothing.

    With ``few_points``, instants in hours without a point are left out before they are dealt
    out. That pays if most hours have none.
    """
    by, hour = by or [], F.date_trunc("hour", time).alias("_hour")
    part, known = [*by, "_hour"], F.lit(True)
    for key in by:
        events, known = events.where(F.col(key).isNotNull()), known & F.col(key).isNotNull()
    asked = points.select(*by, time, hour, F.struct(*points.columns).alias("_point"))
    hours = asked.select(*part).distinct()

    counts = events.groupBy(*by, time).agg(F.count(F.lit(1)).alias("_n")).select(*by, time, hour, "_n")
    if few_points:
        counts = counts.join(hours, part, "left_semi")
    both = asked.unionByName(counts, allowMissingColumns=True)
    # At the same instant points come first: only earlier events count.
    inside = Window.partitionBy(*part).orderBy(time, F.col("_point").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0))).where(F.col("_point").isNotNull())

    totals = events.groupBy(*by, hour).agg(F.count(F.lit(1)).alias("_n")).unionByName(hours, allowMissingColumns=True)
    before = Window.partitionBy(*by).orderBy("_hour", F.col("_n").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(*part, "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier")).where(F.col("_n").isNull())
    found = placed.join(earlier.drop("_n"), part, "left")
    count = F.when(known, F.col("_inside") + F.col("_earlier")).otherwise(0)
    return found.withColumn(name, count).select("_point.*", name)


__all__ = ["join_streams", "events_before", "flag_known", "latest_before"]
