"""Per-key sequences: previous rows, gaps, sessions and route layouts.

Spark's ``lag`` over ``Window.partitionBy(key)`` sends all rows of a key to
one task.  A key may hold a large share of a feed (a busy station, a
monitoring customer), so :func:`with_previous` splits every key's sequence
into time buckets: ``lag`` runs inside ``(key, bucket)`` partitions, each
headed by a copy of the last row of the key's preceding non-empty bucket.
The result equals the plain window but no task holds more than one
key-bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_carry(data: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join the per-bucket carry on its keys; a null key is a group of its own, as in a window."""
    c = carry.select(*[F.col(k).alias("_c_" + k) for k in keys],
                     *[F.col(x) for x in carry.columns if x not in keys])
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col("_c_" + k))
        cond = eq if cond is None else cond & eq
    return data.join(c, cond, "left").drop(*["_c_" + k for k in keys])


def with_previous(df: DataFrame, keys: list[str], order_by: list[str], cols: list[str],
                  bucket: str = "day", prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the previous row of the same key.

    ``order_by`` must start with a timestamp column and be a total order.
    The first row of a key gets nulls.
    """
    b, order = "_bucket", F.struct(*order_by)
    data = df.withColumn(b, F.date_trunc(bucket, F.col(order_by[0])))

    # The last row of every (key, bucket) is repeated at the head of the key's next bucket.
    needed = [c for c in dict.fromkeys([*order_by, *cols]) if c not in keys]
    last = data.groupBy(*keys, b).agg(F.max_by(F.struct(*needed), order).alias("_last"))
    following = F.lead(b).over(Window.partitionBy(*keys).orderBy(b))
    repeated = last.select(*keys, following.alias(b), "_last.*", F.lit(True).alias("_repeated")).where(F.col(b).isNotNull())

    inner = Window.partitionBy(*keys, b).orderBy(*order_by)
    both = data.unionByName(repeated, allowMissingColumns=True)
    prev = both.withColumn("_lag", F.lag(F.struct(*cols)).over(inner)).where(F.col("_repeated").isNull())
    return prev.select(*df.columns, *[F.col("_lag")[c].alias(prefix + c) for c in cols])


def with_next(df: DataFrame, keys: list[str], order_by: list[str], cols: list[str],
              bucket: str = "day", prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the next row of the same key (null on the last).

    The mirror of :func:`with_previous`: ``lead`` inside ``(key, bucket)``
    partitions, and the last row of a bucket takes the first row of the
    key's following non-empty bucket from a per-bucket summary.
    """
    time_col = order_by[0]
    b = "_bucket"
    data = df.withColumn(b, F.date_trunc(bucket, F.col(time_col)))
    inner = Window.partitionBy(*keys, b).orderBy(*order_by)
    payload = F.struct(*[F.col(c) for c in cols])
    data = data.withColumn("_lead", F.lead(payload).over(inner))
    first = data.groupBy(*keys, b).agg(F.min_by(payload, F.struct(*[F.col(c) for c in order_by])).alias("_first"))
    per_key = Window.partitionBy(*keys).orderBy(b)
    carry = first.select(*keys, b, F.lead("_first").over(per_key).alias("_carry"))
    joined = _join_carry(data, carry, [*keys, b])
    nxt = F.coalesce(F.col("_lead"), F.col("_carry"))
    return joined.select(*df.columns, *[nxt[c].alias(prefix + c) for c in cols])


def sessions(df: DataFrame, keys: list[str], time_col: str, gap_seconds: int,
             order_by: list[str] | None = None) -> DataFrame:
    """Number each row's session: a new one starts after a gap longer than ``gap_seconds``.

    Adds ``session_start`` (the start time of the row's session).  Sessions
    are found with :func:`with_previous`, then each row takes the latest
    session start at or before it, again bucket by bucket.
    """
    order_by = order_by or [time_col]
    prev = with_previous(df, keys, order_by, [time_col], prefix="_prev_")
    gap = seconds_between(F.col(time_col), F.col("_prev_" + time_col))
    flagged = prev.withColumn("_new", F.col("_prev_" + time_col).isNull() | (gap > gap_seconds))
    flagged = flagged.withColumn("_start", F.when(F.col("_new"), F.col(time_col)))
    filled = carry_forward(flagged, keys, order_by, "_start")
    return filled.withColumnRenamed("_start", "session_start").drop("_prev_" + time_col, "_new")


def carry_forward(df: DataFrame, keys: list[str], order_by: list[str], col: str, bucket: str = "day") -> DataFrame:
    """Fill nulls in ``col`` with the last non-null value before it in the key's order."""
    time_col = order_by[0]
    b = "_cbucket"
    data = df.withColumn(b, F.date_trunc(bucket, F.col(time_col)))
    inner = Window.partitionBy(*keys, b).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.withColumn("_in", F.last(col, ignorenulls=True).over(inner))
    # Null in a bucket without any value, which then needs the carry of earlier ones.
    order = F.when(F.col(col).isNotNull(), F.struct(*order_by))
    last = data.groupBy(*keys, b).agg(F.max_by(col, order).alias("_lastv"))
    full = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*keys, b, F.last("_lastv", ignorenulls=True).over(full).alias("_cv"))
    joined = _join_carry(data, carry, [*keys, b])
    return joined.withColumn(col, F.coalesce(F.col("_in"), F.col("_cv"))).drop("_in", "_cv", b)


def gaps(df: DataFrame, keys: list[str], time_col: str, order_by: list[str] | None = None) -> DataFrame:
    """Seconds between consecutive rows of each key (``gap_s``; null on the first)."""
    order_by = order_by or [time_col]
    prev = with_previous(df, keys, order_by, [time_col], prefix="_prev_")
    return prev.withColumn("gap_s", seconds_between(F.col(time_col), F.col("_prev_" + time_col))
                           ).drop("_prev_" + time_col)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6


__all__ = ["with_previous", "with_next", "sessions", "carry_forward", "gaps", "seconds_between"]
