"""Keyed tables and counts.

All of these are hash aggregations with a partial (map-side) step, so a hot
key is reduced inside every map task before the shuffle and never lands on
one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_by_key(df: DataFrame, keys: list[str], order_by: list[str], cols: list[str] | None = None) -> DataFrame:
    """Upsert table: per key, the row that is last in ``order_by``.

    ``order_by`` must be a total order (end it with a record id), so the
    winner does not depend on how rows are split into tasks or batches.  A
    field absent in the winning row stays null; older values do not leak in.
    """
    cols = cols if cols is not None else [c for c in df.columns if c not in keys]
    win = F.max_by(F.struct(*_cols(cols)), F.struct(*_cols(order_by))).alias("_w")
    return df.groupBy(*keys).agg(win).select(*keys, *[F.col("_w." + c).alias(c) for c in cols])


def first_by_key(df: DataFrame, keys: list[str], order_by: list[str], cols: list[str] | None = None) -> DataFrame:
    """Per key, the row that is first in ``order_by``."""
    cols = cols if cols is not None else [c for c in df.columns if c not in keys]
    win = F.min_by(F.struct(*_cols(cols)), F.struct(*_cols(order_by))).alias("_w")
    return df.groupBy(*keys).agg(win).select(*keys, *[F.col("_w." + c).alias(c) for c in cols])


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Running count per key (update mode on a stream)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def milestones(df: DataFrame, keys: list[str], every: int = 100) -> DataFrame:
    """Records consumed per key and how many multiples of ``every`` were passed."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("consumed"))
    return counted.withColumn("milestones", F.floor(F.col("consumed") / F.lit(every)).cast("bigint"))


def median_by(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """The exact median of ``value`` per key, the mean of the two middle values if their number is even.

    Equal values are counted first, so a task sorts the distinct values of a key and holds none
    of them.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select("*", F.sum("_n").over(upto).alias("_last"), F.sum("_n").over(Window.partitionBy(*keys)).alias("_all"))
    covers = lambda rank: (F.col("_last") >= rank) & (F.col("_last") - F.col("_n") < rank)
    low, high = (F.floor((F.col("_all") + i) / 2) for i in (1, 2))
    return ranked.groupBy(*keys).agg(
        ((F.max(F.when(covers(low), F.col(value))) + F.max(F.when(covers(high), F.col(value)))) / 2).alias(name))


def count_containing(df: DataFrame, col: str, needles: list[str], label: str = "letter",
                     name: str = "lines") -> DataFrame:
    """Rows whose ``col`` contains each needle (case-sensitive), in one scan.

    One global aggregate of ``count_if`` per needle, then the counts are
    turned into one row per needle; needles never found give 0.
    """
    aggs = [F.count_if(F.col(col).contains(n)).alias(f"_n{i}") for i, n in enumerate(needles)]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias(label), F.col(f"_n{i}").alias(name)) for i, n in enumerate(needles)])
    return wide.select(F.inline(pairs))


__all__ = ["latest_by_key", "first_by_key", "count_by", "milestones", "median_by", "count_containing"]
