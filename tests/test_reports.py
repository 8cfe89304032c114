"""Changelogs, stored histories and reports against plain Python, however the feeds are delivered."""

import bisect
import datetime as dt
import json
import math
import os
import random
import re
import statistics
from collections import Counter, defaultdict

import pytest

from eventfold.plans import changelogs, reports, risk, transit
from eventfold.sources.tables import table
from eventfold.streaming import jobs
from tests import brute_more as B
from tests.brute import load, once
from tests.compare import data_dir
from tests.test_live_jobs import NOW, deliver, folder, rows
from tests.test_streaming import split_log

FOLDERS = ["sf0.001", "odd"]


def batches(spark, base, name, parts, seed):
    """The log's records in any order, a tenth of them delivered once more."""
    log = table(spark, base, name).collect()
    choose = random.Random(seed)
    log += choose.sample(log, len(log) // 10)
    choose.shuffle(log)
    schema = table(spark, base, name).schema
    return [spark.createDataFrame(log[i::parts], schema) for i in range(parts)]


@pytest.mark.parametrize("name", FOLDERS)
def test_board_replayed_from_its_changelogs(spark, name):
    base = data_dir(name)
    want = rows(transit.status_board_job(spark, base))
    assert rows(changelogs.board_changelog_replay(spark, base)) == want


def test_board_replayed_from_live_changelogs(spark):
    base = data_dir("sf0.001")
    for job, log, out in ((jobs.slot_occupancy_stream, "arrival_log", "slots"), (jobs.turnstile_summary_stream, "turnstile_log", "counts")):
        source, ckpt, path = folder(log), folder("ckpt"), folder(out)
        deliver(lambda: job(spark, source, path, checkpoint=ckpt, max_files=1, trigger=NOW), (source, split_log(base, log, 4, 8)))
        slots, counts = (path, None) if out == "slots" else (slots, path)
    assert rows(changelogs.replayed_board(table(spark, base, "stops"), slots, counts)) == rows(transit.status_board_job(spark, base))


def test_station_changelog_takes_new_stops_only(spark):
    stops, path = table(spark, data_dir("odd"), "stops"), folder("stations")
    first = stops.agg({"stop_id": "avg"}).first()[0]
    for known in (stops.where(f"stop_id < {first}"), stops, stops):
        changelogs.publish_new_stops(spark, known, path)
        assert rows(changelogs.published_stations(spark, path)) == rows(transit.stations(known))
    assert spark.read.parquet(path).select("batch_id").distinct().count() == 2


@pytest.mark.parametrize("name", FOLDERS)
def test_profile_history_for_any_delivery(spark, name):
    base, path = data_dir(name), folder("history")
    parts = batches(spark, base, "change_log", 3, 4)
    for number in (0, 1, 1, 2):  # a batch is repeated after a failure
        risk.profile_history_writer(path)(parts[number], number)
    assert rows(risk.profile_history(spark, path)) == Counter(B.profile_history(base))


def test_profile_history_in_order(spark):
    base, source, path, ckpt = data_dir("sf0.001"), folder("source"), folder("history"), folder("ckpt")
    from tests.test_live_jobs import by_time
    deliver(lambda: jobs.profile_history_stream(spark, source, path, checkpoint=ckpt, max_files=1, trigger=NOW),
            (source, by_time(base, "change_log", 4)))
    assert rows(risk.profile_history(spark, path)) == Counter(B.profile_history(base))


def naive_audit(tests, scores):
    want = {}
    for customer in tests.keys() | scores.keys():
        ended, given = sorted(tests.get(customer, [])), scores.get(customer, [])
        slots = [(t, ended[i + 1] if i + 1 < len(ended) else math.inf) for i, t in enumerate(ended)][3:]
        missing = sum(not any(a <= s < b for s in given) for a, b in slots)
        early = sum(len(ended) < 4 or s < ended[3] for s in given)
        want[customer] = (len(ended), len(given), len(slots), missing, early)
    return want


def test_score_audit(spark):
    choose = random.Random(5)
    # Made up for the test: few different times, so that many tests and scores coincide.
    tests = [(choose.choice("abcd"), choose.choice([29, 30, 31]), choose.choice([None, *range(1000, 1040)])) for _ in range(90)]
    scores = [(choose.choice("bcde"), choose.randrange(990, 1050)) for _ in range(60)]
    at = lambda ms: dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)
    found = risk.audit_scores(spark.createDataFrame(tests, "customer string, totalSteps long, stopTime long"),
                              spark.createDataFrame([(c, at(ms)) for c, ms in scores], "customer string, scored_at timestamp"))
    valid, given = defaultdict(list), defaultdict(list)
    for customer, steps, stop in tests:
        if steps >= 30 and stop is not None:
            valid[customer].append(stop)
    for customer, ms in scores:
        given[customer].append(ms)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == naive_audit(valid, given)


@pytest.mark.parametrize("name", FOLDERS)
def test_score_audit_of_the_feeds(spark, name):
    base = data_dir(name)
    tests, scores = defaultdict(list), defaultdict(list)
    for r in risk.change_feed_all_members(spark, base).where("entity = 'StepTest'").collect():
        member = B._json(r.element_json)
        whole = lambda key: type(member.get(key)) is int
        if isinstance(member, dict) and isinstance(member.get("customer"), str) and all(map(whole, ("testTime", "totalSteps", "stopTime"))):
            if member["totalSteps"] >= 30:
                tests[member["customer"]].append(member["stopTime"])
    for r in risk.dated_scores(risk.known_scores(table(spark, base, "score_log"))).collect():
        scores[r.customer].append(r.scored_at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    found = {r[0]: tuple(r)[1:] for r in risk.risk_score_audit(spark, base).collect()}
    assert found == naive_audit(tests, scores) and found


@pytest.mark.parametrize("name", FOLDERS)
def test_rider_waits(spark, name):
    base = data_dir(name)
    trains, waits = defaultdict(list), defaultdict(list)
    for d in B.decoded_arrivals(base):
        if d["event_time"] and d["train_status"] == "in_service":
            trains[d["line"], d["station_id"]].append(d["event_time"])
    for times in trains.values():
        times.sort()
    for d in B.decoded_entries(base):
        if d["event_time"]:
            times = trains[d["line"], d["station_id"]]
            at = bisect.bisect_left(times, d["event_time"])
            waits[d["line"], d["station_id"]].append((times[at] - d["event_time"]).total_seconds() if at < len(times) else None)
    found = {(r.line, r.station_id): tuple(r)[2:] for r in reports.rider_wait_times(spark, base).collect()}
    assert found.keys() == waits.keys() and waits
    for key, all_waits in waits.items():
        served = [w for w in all_waits if w is not None]
        want = (len(all_waits), len(served), statistics.fmean(served) if served else None, max(served, default=None), sum(w > 600 for w in served))
        assert found[key] == pytest.approx(want)


def test_riders_are_dealt_out_by_instant_once(spark):
    at = dt.datetime(2026, 1, 1, 8)
    ent = spark.createDataFrame([("red", 1, at)] * 3, "line string, station_id int, event_time timestamp")
    mv = spark.createDataFrame([("red", 1, at + dt.timedelta(minutes=11), "in_service")] * 2,
                               "line string, station_id int, event_time timestamp, train_status string")
    found = reports.rider_waits(ent, mv)
    assert [tuple(r) for r in found.collect()] == [("red", 1, 3, 3, 660.0, 660.0, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert len(re.findall(r"Exchange hashpartitioning\(line#\d+, station_id#\d+, entered#\d+, \d+\)", plan)) == 1


@pytest.mark.parametrize("name", FOLDERS)
def test_arrival_predictions(spark, name):
    base = data_dir(name)
    side = lambda d: "a" if d["direction"] == "a" else "b"
    trains, trips = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for d in B.decoded_arrivals(base):
        if d["event_time"]:
            trains[d["train_id"]].append(d)
    for arrivals in trains.values():
        arrivals.sort(key=lambda d: (d["event_time"], d["topic"], d["partition"], d["offset"]))
        for a, b in zip(arrivals, arrivals[1:]):
            seconds = (b["event_time"] - a["event_time"]).total_seconds()
            if a["line"] == b["line"] and b["prev_station_id"] == a["station_id"] and 0 <= seconds <= 3600:
                trips[a["line"], a["station_id"], side(a)][b["station_id"], side(b)].append(seconds)
    want = {}
    for train, arrivals in trains.items():
        last = arrivals[-1]
        at, total, seen = (last["line"], last["station_id"], side(last)), 0, set()
        while last["train_status"] == "in_service" and at in trips:
            seen.add(at)
            (station, direction), times = min(trips[at].items(), key=lambda item: (-len(item[1]), item[0]))
            at, total = (at[0], station, direction), total + statistics.median(times)
            if at in seen:
                break
            want[train, *at] = (len(seen), last["event_time"], pytest.approx(total))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in reports.train_arrival_predictions(spark, base).collect()}
    assert found == want and want


def naive_days(base):
    days = defaultdict(lambda: [0, 0, set(), 0])
    for d in B.decoded_entries(base):
        if d["event_time"]:
            days[d["event_time"].date(), d["station_id"]][0] += 1
    for d in B.decoded_arrivals(base):
        if d["event_time"]:
            day = days[d["event_time"].date(), d["station_id"]]
            day[1] += 1
            day[2].add(d["train_id"])
            day[3] += d["train_status"] == "broken_down"
    weather = defaultdict(list)
    for r in B.readings(base):
        if not math.isnan(r["temperature"]):
            weather[r["timestamp"].date()].append(r["temperature"])
    return Counter((day, station, entries, arrivals, len(trains), broken, min(weather[day], default=None), max(weather[day], default=None))
                   for (day, station), (entries, arrivals, trains, broken) in days.items())


@pytest.mark.parametrize("name", FOLDERS)
def test_daily_report(spark, name):
    assert rows(reports.station_daily_report(spark, data_dir(name))) == naive_days(data_dir(name))


def test_daily_report_corrects_earlier_days(spark):
    base, path, ckpt = data_dir("odd"), folder("report"), folder("ckpt")
    feeds = [(folder(name), split_log(base, name, 4, 9)) for name in ("turnstile_log", "arrival_log", "weather_log")]
    deliver(lambda: jobs.daily_report_stream(spark, *(source for source, _ in feeds), path, checkpoint=ckpt, max_files=2, trigger=NOW), *feeds)
    assert rows(reports.daily_report(spark, path)) == naive_days(base)
