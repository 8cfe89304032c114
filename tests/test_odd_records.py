"""Records that are late, malformed or out of range. All of them are made up for these tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventfold import storage
from eventfold.functions.time import instant, parse_instant
from eventfold.operators.graph import components, hops_from
from eventfold.plans import ingest, risk
from eventfold.schemas import ENVELOPE
from eventfold.streaming import jobs


def records(spark, values, topic="t", start=0, hours=0):
    at = dt.datetime(2026, 5, 1, 12) - dt.timedelta(hours=hours)
    return spark.createDataFrame([(None, bytearray(v.encode()), topic, 0, start + i, at + dt.timedelta(seconds=i))
                                  for i, v in enumerate(values)], ENVELOPE)


def test_relay_keeps_records_that_arrive_long_after_newer_ones(spark):
    tmp = tempfile.mkdtemp(prefix="late-")
    src, out = os.path.join(tmp, "in"), os.path.join(tmp, "out")
    for start, hours in ((0, 0), (20, 50), (20, 50)):  # the second delivery is old, the third repeats it
        records(spark, [f"v{i}" for i in range(20)], start=start, hours=hours).write.mode("append").parquet(src)
        jobs.dedup_stream(spark, src, out, "late", checkpoint=os.path.join(tmp, "ckpt"),
                          trigger={"availableNow": True}).awaitTermination()
    assert sorted(r.offset for r in spark.read.parquet(out).select("offset").collect()) == list(range(40))


def test_capped_replay_rejects_files_over_the_cap(spark):
    with pytest.raises(ValueError):
        jobs.capped_replay(spark, "unused", "unused", cap=10, rows_per_file=11)


ENDED_EARLY = ['{"customer":"a","score":1},0]', '{"customer":"a","score":1},0],[', '{"customer":"a","score":1},"x"]', '{"customer":"a","score":1}]',
               '{"customer":"a","score":1},', '{"customer":"a","score":1,"score":2}']


def test_text_that_closes_the_value_early_is_no_json(spark):
    rows = risk.decode_scores(records(spark, ENDED_EARLY)).collect()
    assert {tuple(r) for r in rows} == {(None, None)}
    assert all(r.rejected for r in risk.validate_scores(records(spark, ENDED_EARLY)).collect())


ODD_SCORES = ['{"customer":"a","score":1.5}', '{"customer":"a","score":"NaN"}', '{"customer":5,"score":2}',
              '{"customer":"a","score":3} rest', '{"customer":"a","score":3}{"customer":"b"}', '{"customer":"a","score":4}\n', '[1]', '']


def test_scores_are_read_strictly(spark):
    rows = risk.decode_scores(records(spark, ODD_SCORES), with_time=True).orderBy("offset").collect()
    assert [(r.customer, r.score) for r in rows] == [("a", 1.5), ("a", None), (None, 2.0), (None, None), (None, None), ("a", 4.0),
                                                      (None, None), (None, None)]
    checked = risk.validate_scores(records(spark, ODD_SCORES)).orderBy("offset").collect()
    assert [r.rejected for r in checked] == [False, True, True, True, True, False, True, True]


def test_instants(spark):
    texts = ["2026-01-01T03:42Z", "2026-01-01T03:42:01+02", "2026-01-01T03:42:01.123456789Z", "2026-01-01T03:42:01-0130",
             "2026-01-01", "2026-01-01T03:42:01", "2026-13-01T03:42:01Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_micros(parse_instant(F.col("t"))).alias("u")).collect()
    day = 1767225600_000000
    assert [r.u for r in rows] == [day + 13320_000000, day + 6121_000000, day + 13321_123456, day + 18721_000000, None, None, None]
    far = spark.range(1).select(instant(F.lit(1 << 62)).alias("far"), instant(F.lit(0)).alias("near")).first()
    assert far.far is None and far.near is not None


def test_names_are_trimmed_of_all_white_space(spark):
    rows = spark.createDataFrame([("\ta\n", "eur", 1), ("a", " EUR", 2)], "username string, currency string, amount int")
    assert [tuple(r) for r in ingest.clean_totals(rows).collect()] == [("a", "EUR", 2, 3)]


def test_long_chains_are_followed_to_their_end(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(230)], "src long, dst long").coalesce(1)
    nodes = spark.range(232).coalesce(1)
    found = dict(components(nodes, edges).collect())
    assert {found[i] for i in range(231)} == {0} and found[231] == 231
    assert hops_from(spark.range(1), edges.where("src < 12")).agg(F.max("hops")).first()[0] == 12


def test_marker_is_replaced(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="marker-"), "version")
    for text in ("1", "2"):
        storage.write_text(spark, path, text)
        assert storage.read_text(spark, path) == text
