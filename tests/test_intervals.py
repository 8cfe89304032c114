"""Events counted in intervals, shortest paths and medians against brute force."""

import datetime as dt
import heapq
import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventfold.operators.graph import shortest_paths
from eventfold.operators.joins import events_before
from eventfold.operators.keyed import median_by
from eventfold.plans import network, transit
from tests import brute_more
from tests.compare import data_dir


def test_events_in_overlapping_intervals(spark):
    choose = random.Random(7)
    start = dt.datetime(2026, 1, 1)
    # Made up for the test: half of all events lie in one hour, many at the same instant.
    at = lambda: start + dt.timedelta(minutes=choose.choice([choose.randrange(60), choose.randrange(3000)]))
    events = [(choose.choice(["a", "b", None]), at()) for _ in range(3000)]
    spans = [(i, choose.choice(["a", "b", "c", None]), *sorted((at(), at()))) for i in range(300)]
    frame = spark.createDataFrame(events, "k string, t timestamp")
    points = spark.createDataFrame(spans, "id int, k string, first timestamp, last timestamp").select("id", "k", F.inline(F.array(
        F.struct(F.col("first").alias("t"), F.lit(-1).alias("sign")), F.struct(F.col("last").alias("t"), F.lit(1).alias("sign")))))
    total = F.sum(F.col("before") * F.col("sign"))
    found = dict(map(tuple, events_before(points, frame, "t", ["k"]).groupBy("id").agg(total).collect()))
    assert found == {i: sum(k is not None and e == k and first <= t < last for e, t in events) for i, k, first, last in spans}
    found = dict(map(tuple, events_before(points, frame, "t").groupBy("id").agg(total).collect()))
    assert found == {i: sum(first <= t < last for _, t in events) for i, _, first, last in spans}


@pytest.mark.parametrize("few_points", [False, True])
def test_events_before_odd_points(spark, few_points):
    at = lambda minute: None if minute is None else dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)
    # Made up for the test: no key, no time, a point that comes twice, hours without events.
    events = [(k, at(m)) for k, m in [("a", 5), ("a", 5), ("a", 70), ("a", None), ("b", 5), (None, 5), (None, None)]]
    asked = [("a", 5), ("a", 6), ("a", 6), ("a", 65), ("a", 600), ("a", None), ("b", 600), ("c", 600), (None, 600), (None, None)]
    points = spark.createDataFrame([(k, at(m)) for k, m in asked], "k string, t timestamp")
    found = events_before(points, spark.createDataFrame(events, "k string, t timestamp"), "t", ["k"], few_points=few_points)
    # An event without a time comes before all others; a point without one has no count.
    want = [1, 3, 3, 3, 4, None, 1, 0, 0, 0]
    assert Counter(map(tuple, found.collect())) == Counter((k, at(m), n) for (k, m), n in zip(asked, want, strict=True))
    nothing = spark.createDataFrame([], "k string, t timestamp")
    assert {r.before for r in events_before(points.where("t IS NOT NULL"), nothing, "t", ["k"], few_points=few_points).collect()} == {0}


def test_events_are_dealt_out_by_instant_only_in_the_hours_asked_for(spark):
    at = lambda hour: dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)
    events = spark.createDataFrame([("a", at(i / 10)) for i in range(1000)], "k string, t timestamp")
    found = events_before(spark.createDataFrame([("a", at(50.05))], "k string, t timestamp"), events, "t", ["k"], few_points=True)
    assert [r.before for r in found.collect()] == [501]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan
    assert len(re.findall(r"Exchange hashpartitioning\(k#\d+, t#\d+, \d+\)", plan.split("Initial Plan")[-1])) == 1


def dijkstra(edges, source):
    best, waiting = {}, [(0, source)]
    while waiting:
        cost, at = heapq.heappop(waiting)
        if at not in best:
            best[at] = cost
            for a, b, c in edges:
                if a == at:
                    heapq.heappush(waiting, (cost + c, b))
    return {(source, v): cost for v, cost in best.items() if v != source}


@pytest.mark.parametrize("seed", range(3))
def test_shortest_paths_equal_dijkstra(spark, seed):
    choose = random.Random(seed)
    edges = [(choose.randrange(25), choose.randrange(25), choose.randrange(50)) for _ in range(45)]
    edges += [(100 + i, 101 + i, 1) for i in range(12)]  # a long line
    want = {}
    for source in {a for a, _, _ in edges}:
        want |= dijkstra(edges, source)
    found = shortest_paths(spark.createDataFrame(edges, "src int, dst int, cost long")).collect()
    assert {(r.src, r.dst): r.cost for r in found} == want and len(found) == len(want)


def test_journey_times_never_exceed_a_direct_link(spark):
    segments = transit.segment_travel_times(spark, data_dir("sf0.001"))
    found = {(r.from_station, r.to_station): r.seconds for r in network.journey_times(segments).collect()}
    direct = [(r.from_station, r.to_station, r.median_s) for r in segments.collect()]
    assert all(found[a, b] <= s + 1e-9 for a, b, s in direct if a != b)
    source = direct[0][0]
    assert {p: s for p, s in found.items() if p[0] == source} == pytest.approx(dijkstra(direct, source))


def test_median_by(spark):
    choose = random.Random(1)
    rows = [(k, choose.choice([None, *range(20)])) for k in "abc" for _ in range(choose.randrange(3, 60))] + [("d", 2.0), ("e", None)]
    rows = [(k, None if v is None else float(v)) for k, v in rows]
    found = dict(map(tuple, median_by(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()))
    values = {k: [v for other, v in rows if other == k and v is not None] for k, _ in rows}
    assert found == {k: statistics.median(v) for k, v in values.items() if v}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_breakdowns_and_their_riders(spark, folder):
    base = data_dir(folder)
    entries = [(d["line"], d["event_time"]) for d in brute_more.decoded_entries(base) if d["event_time"]]
    trains = {}
    for d in brute_more.decoded_arrivals(base):
        if d["event_time"]:
            trains.setdefault(d["train_id"], []).append(d)
    want = {}
    for arrivals in trains.values():
        run = None
        for d in sorted(arrivals, key=lambda d: (d["event_time"], d["topic"], d["partition"], d["offset"])):
            if d["train_status"] == "broken_down":
                run = run or [d, 0, None]
                run[1] += 1
                want[d["topic"], d["partition"], d["offset"]] = run
                if run[1] > 1:
                    del want[d["topic"], d["partition"], d["offset"]]
            elif run:
                run[2], run = d["event_time"], None
    found = {(r.topic, r.partition, r.offset): r for r in transit.breakdown_rider_impact(spark, base).collect()}
    assert found.keys() == want.keys() and want
    for key, (first, count, end) in want.items():
        riders = sum(line == first["line"] and first["event_time"] <= t < end for line, t in entries) if end else None
        r = found[key]
        assert (r.train_id, r.line, r.started_at, r.ended_at, r.arrivals, r.riders) == (
            first["train_id"], first["line"], first["event_time"], end, count, riders)
