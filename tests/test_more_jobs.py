"""Remaining jobs: simple transit folds, merges, Avro files, attribute maps, daily summaries, anomalies."""

import datetime as dt
import os
import statistics
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventfold.plans import ridership, risk, transit
from eventfold.streaming.sinks import current_snapshot, merge_snapshot
from tests import brute, brute_more as B
from tests.compare import data_dir


def test_simple_transit_folds(spark):
    base = data_dir("odd")
    ent = B.decoded_entries(base)
    by_line = defaultdict(int)
    for e in ent:
        by_line[(e["station_id"], e["line"])] += 1
    got = {(r["station_id"], r["line"]): r["entries"]
           for r in transit.turnstile_counts_by_station_line(spark, base).collect()}
    assert got == dict(by_line)

    counts = brute.turnstile_summary(base)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["rank"], r["station_id"], r["entries"]) for r in transit.top_stations_by_entries(spark, base).collect()]
    assert sorted(got) == [(i + 1, s, n) for i, (s, n) in enumerate(top)]

    windows = defaultdict(int)
    for e in ent:
        if e["event_time"] is not None and e["event_time"] >= e["timestamp"] - dt.timedelta(hours=2):
            windows[(e["station_id"], e["event_time"].replace(minute=0, second=0, microsecond=0))] += 1
    got = {(r["station_id"], r["window_start"]): r["entries"]
           for r in transit.turnstile_hourly_windows(spark, base).collect()}
    assert got == dict(windows)

    routed = {(r["topic"], r["partition"], r["offset"]): r["route"]
              for r in transit.transit_message_routing(spark, base).collect()}
    want = {}
    for a in B.decoded_arrivals(base):
        if a["line"] in ("blue", "green", "red") and a["topic"].startswith("metro.station.arrivals."):
            want[(a["topic"], a["partition"], a["offset"])] = "arrival"
    for e in ent:
        if e["line"] in ("blue", "green", "red") and e["topic"] == "metro.turnstile.entries.v1":
            want[(e["topic"], e["partition"], e["offset"])] = "turnstile"
    assert routed == want

    merged = transit.transit_feed_merge(spark, base)
    feeds = {r["feed"]: r["count"] for r in merged.groupBy("feed").count().collect()}
    stations = len({r["station_id"] for r in brute.load(base, "stops")})
    assert feeds == {"station": stations, "arrival": len(B.decoded_arrivals(base)), "turnstile": len(ent)}


def test_topic_per_station_and_latest_train(spark):
    base = data_dir("odd")
    out = {(r["topic"], r["partition"], r["offset"]): r["out_topic"]
           for r in transit.turnstile_topic_per_station(spark, base).collect()}
    for e in B.decoded_entries(base):
        s = e["station_name"].lower().replace("/", "_and_").replace(" ", "_").replace("-", "_").replace("'", "")
        assert out[(e["topic"], e["partition"], e["offset"])] == "metro.station.entries." + s
    last = {}
    for a in B.decoded_arrivals(base):
        k = (a["timestamp"], a["topic"], a["partition"], a["offset"])
        if a["train_id"] not in last or k > last[a["train_id"]][0]:
            last[a["train_id"]] = (k, (a["line"], a["station_id"], a["direction"], a["train_status"], a["timestamp"]))
    got = {r["train_id"]: (r["line"], r["station_id"], r["direction"], r["train_status"], r["seen_at"])
           for r in transit.train_latest_status(spark, base).collect()}
    assert got == {k: v[1] for k, v in last.items()}


def test_arrival_station_check_flags_board_keys(spark):
    base = data_dir("odd")
    stops = brute.load(base, "stops")
    keys = {("red" if s["red"] else "blue" if s["blue"] else "green", s["station_id"]) for s in stops}
    rows = transit.arrival_station_check(spark, base).collect()
    assert len(rows) == len(B.decoded_arrivals(base))
    for r in rows:
        assert r["known"] == ((r["line"], r["station_id"]) in keys)


def test_board_merge_is_idempotent(spark):
    base = data_dir("sf0.001")
    board = transit.status_board_job(spark, base)
    path = os.path.join(tempfile.mkdtemp(prefix="board-"), "table")
    first = merge_snapshot(spark, board, path, ["line", "station_id"])
    assert first == board.count()
    assert merge_snapshot(spark, board, path, ["line", "station_id"]) == 0
    stored = sorted(tuple(r) for r in current_snapshot(spark, path).collect())
    assert stored == sorted(tuple(r) for r in board.collect())
    merged = sorted(tuple(r) for r in transit.board_snapshot_merge(spark, base).collect())
    assert merged == stored


def test_daily_risk_summary(spark):
    base = data_dir("sf0.01")
    acc = defaultdict(list)
    for r in brute.once(brute.load(base, "score_log")):
        v = B._json(B._text(r["value"]))
        if not isinstance(v, dict):
            continue
        c, s, d = v.get("customer"), v.get("score"), v.get("riskDate")
        if not isinstance(c, str) or not isinstance(s, (int, float)) or isinstance(s, bool) or not isinstance(d, str):
            continue
        try:
            t = dt.datetime.fromisoformat(d.replace("Z", "+00:00"))
        except ValueError:
            continue
        if t.tzinfo is None:
            continue
        acc[(c, t.astimezone(dt.timezone.utc).date())].append(float(s))
    got = {(r["customer"], r["day"]): (r["n_scores"], r["min_score"], r["max_score"], r["avg_score"])
           for r in risk.daily_risk_summary(spark, base).collect()}
    assert got.keys() == acc.keys()
    for k, xs in acc.items():
        assert got[k][:3] == (len(xs), min(xs), max(xs))
        assert got[k][3] == pytest.approx(statistics.fmean(xs))


def test_station_hour_anomalies(spark):
    base = data_dir("sf0.001")
    stations = sorted({r["station_id"] for r in brute.load(base, "stops")})
    counts = defaultdict(int)
    for e in B.decoded_entries(base):
        if e["event_time"] is not None and e["event_time"].year == 2026:
            counts[(e["station_id"], e["event_time"].replace(minute=0, second=0, microsecond=0))] += 1
    hours = [dt.datetime(2026, 1, 1) + dt.timedelta(hours=h) for h in range(365 * 24)]
    want = {}
    for s in stations:
        buckets = defaultdict(list)
        for h in hours:
            buckets[(h.weekday(), h.hour)].append((h, counts.get((s, h), 0)))
        for xs in buckets.values():
            vals = [v for _, v in xs]
            mean, std = statistics.fmean(vals), statistics.pstdev(vals)
            if std > 0:
                for h, v in xs:
                    z = (v - mean) / std
                    if abs(z) > 3:
                        want[(s, h)] = z
    got = {(r["station_id"], r["hour_start"]): r["z"] for r in ridership.station_hour_anomalies(spark, base).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k])


def test_ridership_deviation_sums_expected_steps(spark):
    base = data_dir("sf0.001")
    dev = ridership.ridership_deviation(spark, base)
    steps = ridership.expected_ridership(spark, base)
    hourly = (steps.groupBy("station_id", F.date_trunc("hour", "step_start").alias("hour_start"))
                   .agg(F.sum("entries").alias("e"), F.count_if(F.col("entries").isNull()).alias("nulls")))
    j = dev.join(hourly, ["station_id", "hour_start"], "full")
    # An hour with a null step (a day without a ride average) has a null expectation.
    bad = j.where((F.col("expected").isNull() != (F.col("nulls") > 0))
                  | ((F.col("nulls") == 0) & (F.col("expected") != F.col("e")))
                  | (F.col("deviation") != F.col("actual") - F.col("expected")))
    assert bad.count() == 0
    actual = dev.agg(F.sum("actual")).first()[0]
    seeded = {r["station_id"] for r in dev.select("station_id").distinct().collect()}
    assert actual == sum(1 for e in B.decoded_entries(base) if e["event_time"] is not None
                         and e["event_time"].year == 2026 and e["station_id"] in seeded)


def test_simulated_events_expand_counts(spark):
    rows = [(1, dt.datetime(2026, 1, 1, 0, 0), 3), (1, dt.datetime(2026, 1, 1, 0, 5), 0),
            (2, dt.datetime(2026, 1, 1, 0, 0), None), (2, dt.datetime(2026, 1, 1, 0, 5), 1)]
    df = spark.createDataFrame(rows, "station_id BIGINT, step_start TIMESTAMP, entries BIGINT")
    out = sorted(tuple(r) for r in ridership.expand_entries(df).collect())
    assert out == [(1, dt.datetime(2026, 1, 1, 0, 0))] * 3 + [(2, dt.datetime(2026, 1, 1, 0, 5))]
