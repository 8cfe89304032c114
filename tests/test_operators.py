"""Skew-safe operators equal their plain whole-key window forms on rows built here."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventfold.operators.joins import latest_before
from eventfold.operators.keyed import latest_by_key
from eventfold.operators.sequences import carry_forward, with_next, with_previous
from eventfold.sources.logs import drop_copies


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        # One hot key holds most rows and spans many days; some keys are null.
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        t = t0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))
        rows.append((key, t, i, rnd.choice([None, rnd.randrange(100)])))
    return rows


def test_with_previous_and_next_equal_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "k STRING, t TIMESTAMP, id INT, v INT")
    w = Window.partitionBy("k").orderBy("t", "id")
    plain = df.select("id", F.lag("v").over(w).alias("pv"), F.lead("v").over(w).alias("nv"),
                      F.lag("id").over(w).alias("pid"), F.lead("id").over(w).alias("nid"))
    prev = with_previous(df, ["k"], ["t", "id"], ["v", "id"], prefix="p_")
    nxt = with_next(df, ["k"], ["t", "id"], ["v", "id"], prefix="n_")
    got = prev.join(nxt.select("id", "n_v", "n_id"), "id").select("id", "p_v", "n_v", "p_id", "n_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_carry_forward_equals_plain_window(spark):
    df = spark.createDataFrame(_rows(11), "k STRING, t TIMESTAMP, id INT, v INT")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = df.select("id", F.last("v", ignorenulls=True).over(w).alias("v"))
    got = carry_forward(df, ["k"], ["t", "id"], "v").select("id", "v")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_sequences_with_missing_times(spark):
    rows = [(k, None if i % 7 == 0 else t, i, v) for k, t, i, v in _rows(5, 150)]
    df = spark.createDataFrame(rows, "k STRING, t TIMESTAMP, id INT, v INT")
    w = Window.partitionBy("k").orderBy("t", "id")
    plain = df.select("id", F.lag("v").over(w), F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    prev = with_previous(df, ["k"], ["t", "id"], ["v"]).select("id", "prev_v")
    filled = carry_forward(df, ["k"], ["t", "id"], "v").select("id", "v")
    assert sorted(map(tuple, prev.join(filled, "id").collect())) == sorted(map(tuple, plain.collect()))
    assert with_previous(df.limit(0), ["k"], ["t", "id"], ["v"]).isEmpty()


def test_previous_row_needs_no_join(spark):
    df = spark.createDataFrame(_rows(5, 50), "k STRING, t TIMESTAMP, id INT, v INT")
    plan = with_previous(df, ["k"], ["t", "id"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_latest_before_equals_brute_force(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 2, 1)
    left = [(rnd.choice(["u1", "u2", "hot", "hot", None]), t0 + dt.timedelta(minutes=rnd.randrange(5000)), i)
            for i in range(300)]
    right = [(rnd.choice(["u1", "hot", "hot", None]), t0 + dt.timedelta(minutes=rnd.randrange(5000)), j, f"s{j}")
             for j in range(120)]
    L = spark.createDataFrame(left, "k STRING, t TIMESTAMP, id INT")
    R = spark.createDataFrame(right, "k STRING, rt TIMESTAMP, rid INT, s STRING")
    got = {r["id"]: r["s"] for r in latest_before(L, R, left_time="t", right_time="rt", right_order=["rt", "rid"],
                                                   right_cols=["s"], by=["k"]).collect()}
    for k, t, i in left:
        cands = [(rt, rid, s) for rk, rt, rid, s in right if k is not None and rk == k and rt <= t]
        assert got[i] == (max(cands)[2] if cands else None), i
    assert len(got) == len(left)


def test_alike_rows_are_matched_once(spark):
    rnd = random.Random(9)
    # Made up for the test: few different times, some missing, and days without a right row.
    at = lambda: rnd.choice([None, *(dt.datetime(2026, 2, d, h) for d in (1, 2, 5, 9) for h in (3, 4))])
    left = [(rnd.choice(["a", "b", None]), at()) for _ in range(200)]
    right = [(rnd.choice(["a", "c", None]), t) for t in (at() for _ in range(12)) if t is None or t.day in (2, 5)]
    L, R = spark.createDataFrame(left, "k STRING, t TIMESTAMP"), spark.createDataFrame(right, "k STRING, rt TIMESTAMP")
    how = dict(left_time="t", right_time="rt", right_order=["rt"], right_cols=["rt"], by=["k"])
    each = Counter(map(tuple, latest_before(L, R, **how).collect()))
    assert {(k, t): rt for k, t, rt in each} == {(k, t): max((rt for rk, rt in right if k and rk == k and rt and t and rt <= t), default=None) for k, t in left}
    counted = latest_before(L, R, **how, bucket="day", count="n").collect()
    assert {(r.k, r.t, r.rt): r.n for r in counted} == each and len(counted) == len(each)
    assert latest_before(L.limit(0), R, **how, count="n").isEmpty()
    assert {r.rt for r in latest_before(L, R.limit(0), **how, count="n").collect()} == {None}


def test_latest_by_key_keeps_absent_fields_null(spark):
    rows = [("t1", 1, "x", 5), ("t1", 2, None, None), ("t2", 1, "y", 7)]
    df = spark.createDataFrame(rows, "k STRING, o INT, a STRING, b INT")
    got = {r["k"]: (r["a"], r["b"]) for r in latest_by_key(df, ["k"], ["o"]).collect()}
    assert got == {"t1": (None, None), "t2": ("y", 7)}


def test_copies_are_looked_for_after_records_are_dealt_out(spark):
    """A task that reads a large part of a log must not sort all of it."""
    rows = [("t", 0, i % 5, bytes([i % 5])) for i in range(10)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    once = drop_copies(log)
    after_shuffle, before_shuffle = once._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
    assert sorted(r.offset for r in once.collect()) == list(range(5))
