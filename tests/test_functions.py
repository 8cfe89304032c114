"""Column helpers on rows built here, odd ones included."""

import datetime as dt
import random
import struct

import numpy as np
from pyspark.sql import functions as F

from eventfold.functions import avro
from eventfold.functions import json as J
from eventfold.functions import text as T
from eventfold.functions import time as TM


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_slug_and_humanize(spark):
    names = [("Café Row",), ("St. Brigid's/Canal",), ("Elm-Yard East",), (None,)]
    assert one(spark, T.slug(F.col("s")), names, "s STRING") == \
        ["café_row", "st._brigids_and_canal", "elm_yard_east", None]
    statuses = [("partly_cloudy",), ("",), ("SUNNY",), ("a__b",)]
    assert one(spark, T.humanize(F.col("s")), statuses, "s STRING") == ["Partly Cloudy", "", "Sunny", "A  B"]


def test_base64_is_strict(spark):
    rows = [("YWJj",), ("YWJ",), ("Y!!=",), ("",), (None,), ("/w==",)]
    got = one(spark, T.base64_bytes(F.col("s")), rows, "s STRING")
    assert got == [bytearray(b"abc"), None, None, bytearray(b""), None, bytearray(b"\xff")]
    # Valid base64 of bytes that are not UTF-8 gives no text.
    assert one(spark, T.base64_text(F.col("s")), [("/w==",), ("aGk=",)], "s STRING") == [None, "hi"]


def test_birth_year_first_flag_and_codes(spark):
    assert one(spark, T.birth_year(F.col("s")), [("1990-01-02",), ("19570527",), ("-x",)], "s STRING") == \
        ["1990", "19570527", ""]
    rows = [(True, True, False), (False, False, False), (False, True, True), (None, False, True)]
    flag = T.first_flag([("red", F.col("r")), ("blue", F.col("b")), ("green", F.col("g"))], "green")
    assert one(spark, flag, rows, "r BOOLEAN, b BOOLEAN, g BOOLEAN") == ["red", "green", "blue", "green"]
    codes = T.map_codes(F.col("s"), {"blue": "#1E90FF"}, "0xFFFFFF")
    assert one(spark, codes, [("blue",), ("Blue",)], "s STRING") == ["#1E90FF", "0xFFFFFF"]
    assert one(spark, T.format_id(F.col("s"), F.col("n")), [("blue", 7)], "s STRING, n INT") == ["BL007"]


def test_seasons_and_instants(spark):
    months = [(m,) for m in range(1, 13)]
    assert one(spark, TM.season(F.col("m")), months, "m INT") == \
        ["winter"] * 3 + ["neither"] * 2 + ["summer"] * 3 + ["neither"] + ["winter"] * 3
    rows = [("2026-01-01T03:42:56.439Z",), ("2026-01-01T03:42:56+02:00",), ("2026-01-01",), ("nope",), (None,)]
    got = one(spark, TM.parse_instant(F.col("s")), rows, "s STRING")
    assert got[:2] == [dt.datetime(2026, 1, 1, 3, 42, 56, 439000), dt.datetime(2026, 1, 1, 1, 42, 56)]
    assert got[2:] == [None, None, None]


def test_strict_json_fields(spark):
    rows = [('{"c":"x","s":1.5}',), ('{"c":5,"s":"1.5"}',), ('{"s":null}',), ('[1]',), ('{"c":',)]
    v = J.variant(F.col("t"))
    df = spark.createDataFrame(rows, "t STRING").select(
        J.is_object(v).alias("obj"), J.string_field(v, "c").alias("c"), J.number_field(v, "s").alias("s"),
        J.has_key(v, "s").alias("has_s"))
    assert [tuple(r) for r in df.collect()] == [
        (True, "x", 1.5, True), (True, None, None, True), (True, None, None, True),
        (False, None, None, False), (False, None, None, False)]


def test_floats_are_encoded_to_the_nearest(spark):
    choose = random.Random(4)
    values = [0.0, -0.0, 5e-324, 1.4e-45, 7e-46, 3.4028235677973366e38, 3.5e38, -1e-40, float("inf"), 70.1, None]
    values += [struct.unpack("<d", choose.getrandbits(64).to_bytes(8, "little"))[0] for _ in range(2000)]
    values = [v for v in values if v is None or v == v]
    found = spark.createDataFrame([(v,) for v in values], "v double").select("v", avro.ieee(F.col("v"), "float"), avro.ieee(F.col("v"), "double"))
    with np.errstate(over="ignore"):
        for v, single, double in found.collect():
            assert (single, double) == ((None, None) if v is None else (np.float32(v).tobytes(), struct.pack("<d", v)))
