"""Payload jobs: JSON records, change events, contracts and record batches.

Each function converts a whole DataFrame of records on the executors; none
is a per-row codec called from the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.functions import json as J
from eventfold.functions.text import base64_text, utf8_text

# The change event as written on the wire.  Only the spelling zSetEntries
# is declared: the feed also carries a second array, zsetEntries, whose
# name differs only by case, and JSON field matching is case-sensitive.
CHANGE_EVENT = "key STRING, zSetEntries ARRAY<STRUCT<element: STRING, score: DOUBLE>>"


def change_members(df: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per member of each change event's ``zSetEntries``.

    Adds ``entity`` (the base64 key as text), ``position`` (0-based),
    ``member_score`` and ``element_json`` (the member as text, null if the
    base64 or UTF-8 is invalid).  Records that are not JSON, or have no or
    an empty array, give no rows.
    """
    ev = J.parse(F.col(value_col), CHANGE_EVENT)
    exploded = df.withColumn("_ev", ev).select(
        *[c for c in df.columns if c != value_col],
        base64_text(F.col("_ev.key")).alias("entity"),
        F.posexplode(F.col("_ev.zSetEntries")).alias("position", "_m"),
    )
    return exploded.select(
        *[c for c in exploded.columns if c not in ("_m",)],
        F.col("_m.score").alias("member_score"),
        base64_text(F.col("_m.element")).alias("element_json"),
    ).withColumn("position", F.col("position").cast("int"))


def first_member(df: DataFrame, schema: str, value_col: str = "value", into: str = "member") -> DataFrame:
    """Decode the first member of each change event against ``schema``.

    Only member 0 is read and the entity key is ignored; members of other
    entities simply lack the requested fields.  A record without members
    gets a null struct.
    """
    ev = J.parse(F.col(value_col), CHANGE_EVENT)
    element = F.get(ev["zSetEntries"], 0)["element"]
    return df.withColumn(into, J.parse_text(base64_text(element), schema))


def enforce_contract(df: DataFrame, required: list[str], value_col: str = "value") -> DataFrame:
    """Check JSON records for required top-level keys.

    Adds ``rejected`` and ``missing_key``: a value that is not one JSON
    object is rejected with a null ``missing_key``; otherwise the first
    required key (in the given order) that is absent.  A key present with a
    null value passes.  Names are case-sensitive.
    """
    text = utf8_text(F.col(value_col))
    v = J.variant(text)
    is_obj = J.is_object(v)
    missing = None
    for k in required:
        cond = ~J.has_key(v, k)
        missing = F.when(cond, F.lit(k)) if missing is None else missing.when(cond, F.lit(k))
    out = df.withColumn("_v", v).withColumn("_obj", is_obj)
    out = out.withColumn("missing_key", F.when(F.col("_obj"), missing))
    out = out.withColumn("rejected", ~F.col("_obj") | F.col("missing_key").isNotNull())
    return out


def split(df: DataFrame, flag: str = "rejected") -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows) by a boolean column."""
    return df.where(~F.col(flag)), df.where(F.col(flag))


def pack_records(df: DataFrame, n: int, partition_col: str, offset_col: str, record: Column,
                 value_schema: str | None = None) -> DataFrame:
    """Group consecutive records of each partition into batches of at most ``n``.

    Batch ``floor(offset / n)`` of a partition holds its records in offset
    order as ``{"value": ...}`` elements of a ``records`` array, with the
    optional ``value_schema`` text.  Each batch is one small group (at most
    ``n`` rows), so no task collects an unbounded list.
    """
    batch = F.floor(F.col(offset_col) / F.lit(n)).cast("bigint")
    grouped = (df.withColumn("batch", batch)
                 .groupBy(partition_col, "batch")
                 .agg(F.sort_array(F.collect_list(F.struct(F.col(offset_col).alias("o"), record.alias("value"))))
                      .alias("_recs")))
    records = F.transform("_recs", lambda r: F.struct(r["value"].alias("value")))
    fields = [F.lit(value_schema).alias("value_schema")] if value_schema is not None else []
    payload = F.to_json(F.struct(*fields, records.alias("records")))
    return grouped.select(partition_col, "batch", F.size("_recs").cast("int").alias("n_records"),
                          payload.alias("payload"))


def unpack_records(df: DataFrame, schema: str, value_col: str = "value") -> DataFrame:
    """One row per element of each batch's ``records`` array, with ``idx``."""
    parsed = J.parse(F.col(value_col), schema)
    return (df.withColumn("_b", parsed)
              .select(*[c for c in df.columns if c != value_col],
                      F.posexplode(F.col("_b.records")).alias("idx", "_r"))
              .withColumn("idx", F.col("idx").cast("int")))


__all__ = ["change_members", "first_member", "enforce_contract", "split",
           "pack_records", "unpack_records", "CHANGE_EVENT"]
