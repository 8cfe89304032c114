"""Weather, ridership, network and publishing jobs against independent computations."""

import datetime as dt
import json
import math
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventfold.plans import network, ridership, risk, transit, weather
from tests import brute, brute_more as B
from tests.compare import data_dir


def test_season_summary(spark):
    base = data_dir("sf0.01")
    rd = B.readings(base)
    by = defaultdict(list)
    for r in rd:
        m = r["timestamp"].month
        s = "winter" if m in (10, 11, 12, 1, 2, 3) else "summer" if m in (6, 7, 8) else "neither"
        by[s].append(r)
    got = {r["season"]: r for r in weather.weather_season_summary(spark, base).collect()}
    assert got.keys() == by.keys()
    for s, xs in by.items():
        temps = [x["temperature"] for x in xs]
        counts = defaultdict(int)
        for x in xs:
            counts[x["status"]] += 1
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        g = got[s]
        assert (g["readings"], g["top_status"]) == (len(xs), top)
        assert (g["min_temp"], g["max_temp"]) == pytest.approx((min(temps), max(temps)))
        assert g["avg_temp"] == pytest.approx(sum(temps) / len(temps))


def test_weather_effect_matches_full_ols(spark):
    base = data_dir("sf0.01")
    rd = B.readings(base)
    times = [r["timestamp"] for r in rd]
    import bisect
    y = defaultdict(int)
    for e in B.decoded_entries(base):
        if e["event_time"] is not None:
            y[e["event_time"].replace(minute=0, second=0, microsecond=0)] += 1
    rows = []
    t = dt.datetime(2026, 1, 1)
    while t.year == 2026:
        i = bisect.bisect_right(times, t)
        if i:
            rows.append((t, rd[i - 1]["status"], y.get(t, 0)))
        t += dt.timedelta(hours=1)
    statuses = sorted({s for _, s, _ in rows} - {"sunny"})
    X = np.zeros((len(rows), 168 + len(statuses)))
    for n, (t, s, _) in enumerate(rows):
        X[n, t.weekday() * 24 + t.hour] = 1
        if s in statuses:
            X[n, 168 + statuses.index(s)] = 1
    beta = np.linalg.lstsq(X, np.array([v for *_, v in rows], dtype=float), rcond=None)[0]
    got = {r["status"]: (r["effect"], r["n_hours"]) for r in weather.entries_weather_effect(spark, base).collect()}
    assert sorted(got) == statuses
    for i, s in enumerate(statuses):
        assert got[s][0] == pytest.approx(beta[168 + i], abs=1e-6)
        assert got[s][1] == sum(1 for _, x, _ in rows if x == s)


def test_batches_pack_unpacks_to_every_reading(spark):
    base = data_dir("odd")
    packed = weather.weather_batches_pack(spark, base).collect()
    seen = []
    for r in packed:
        body = json.loads(r["payload"])
        assert json.loads(body["value_schema"])["fields"][0]["name"] == "temperature"
        assert len(body["records"]) == r["n_records"] <= 10
        seen += [(r["partition"], rec["value"]["status"]) for rec in body["records"]]
    want = [(x["key"][2], x["status"]) for x in sorted(B.readings(base), key=lambda x: (x["key"][2], x["key"][3]))]
    assert sorted(seen) == sorted(want)


def test_expected_ridership_spot_values(spark):
    base = data_dir("sf0.001")
    exp = ridership.expected_ridership(spark, base)
    seed = {}
    for r in brute.load(base, "ridership_seed"):
        m = dt.datetime.strptime(r["month_beginning"], "%m/%d/%Y")
        if r["station_id"] not in seed or m < seed[r["station_id"]][0]:
            seed[r["station_id"]] = (m, r)
    curve = {r["hour"]: r["ridership_ratio"] for r in brute.load(base, "ridership_curve")}
    stations = {r["station_id"] for r in brute.load(base, "stops")} & set(seed)
    assert exp.count() == len(stations) * 365 * 288
    sample = exp.where(F.minute("step_start").isin(0, 35) & (F.dayofmonth("step_start") == 7)).collect()
    assert sample
    for r in sample:
        s = seed[r["station_id"]][1]
        t = r["step_start"]
        rides = [s["avg_weekday_rides"]] * 5 + [s["avg_saturday_rides"], s["avg_sunday_holiday_rides"]]
        day = rides[t.weekday()]
        want = None if day is None else math.floor(round(day) * curve[t.hour] / 12)
        assert r["entries"] == want


def test_forecast_beats_seasonal_naive(spark):
    base = data_dir("sf0.01")
    pred = ridership.station_entry_forecast(spark, base)
    grid = ridership.station_hours(spark.read.parquet(f"{base}/stops.parquet"),
                                   transit.entries(spark.read.parquet(f"{base}/turnstile_log.parquet")))
    naive = grid.select("station_id", (F.col("hour_start") + F.expr("INTERVAL 7 DAYS")).alias("hour_start"),
                        F.col("entries").alias("naive"))
    j = pred.join(grid, ["station_id", "hour_start"]).join(naive, ["station_id", "hour_start"])
    row = j.agg(F.sum(F.abs(F.col("predicted") - F.col("entries"))).alias("m"),
                F.sum(F.abs(F.col("naive") - F.col("entries"))).alias("n"), F.count("*").alias("c"),
                F.min("predicted").alias("lo")).first()
    assert row["c"] == pred.count() == 160 * 14 * 24
    assert row["lo"] >= 0 and row["m"] <= 0.85 * row["n"]


def test_hops_match_bfs(spark):
    base = data_dir("sf0.001")
    adj = defaultdict(set)
    for a in B.decoded_arrivals(base):
        if a["prev_station_id"] is not None and a["prev_station_id"] != a["station_id"]:
            adj[a["station_id"]].add(a["prev_station_id"])
            adj[a["prev_station_id"]].add(a["station_id"])
    counts = brute.turnstile_summary(base)
    src = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    dist, q = {src: 0}, deque([src])
    while q:
        x = q.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    got = {r["station_id"]: r["hops"] for r in network.hops_from_busiest_station(spark, base).collect()}
    assert got == dist


def test_late_record_report(spark):
    base = data_dir("odd")
    want = {}
    for name, kid in (("turnstile_log", 1), ("arrival_log", 3)):
        for r in brute.once(brute.load(base, name)):
            ms = brute.event_ms(r["key"], kid)
            if ms is None:
                continue
            lag = (r["timestamp"] - (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms))).total_seconds()
            n, late, mx = want.get(r["topic"], (0, 0, -math.inf))
            want[r["topic"]] = (n + 1, late + (lag > 3600), max(mx, lag))
    got = {r["topic"]: (r["records"], r["late_records"], r["max_lag_s"])
           for r in transit.late_record_report(spark, base).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][:2] == want[k][:2] and got[k][2] == pytest.approx(want[k][2])


def test_percentiles_and_distinct_within_bounds(spark):
    base = data_dir("sf0.01")
    scores = defaultdict(list)
    custs = defaultdict(set)
    for r in brute.once(brute.load(base, "score_log")):
        v = B._json(B._text(r["value"]))
        if not isinstance(v, dict):
            continue
        day = r["timestamp"].date()
        s = v.get("score")
        if isinstance(s, (int, float)) and not isinstance(s, bool):
            scores[day].append(float(s))
        if isinstance(v.get("customer"), str):
            custs[day].add(v["customer"])
    for r in risk.score_percentiles_daily(spark, base).collect():
        xs = sorted(scores[r["day"]])
        assert r["n"] == len(xs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and min(abs(k - q * len(xs)) for k in ranks) <= 0.01 * len(xs) + 1
    for r in risk.distinct_customers_daily(spark, base).collect():
        assert abs(r["customers"] - len(custs[r["day"]])) <= 0.05 * len(custs[r["day"]])


def test_within_hour_join_on_made_up_rows(spark):
    import base64
    from eventfold import schemas as S

    def change(email, birth):
        # A made-up customer record for the test.
        el = base64.b64encode(json.dumps({"customerName": "X", "email": email, "birthDay": birth}).encode()).decode()
        return json.dumps({"key": base64.b64encode(b"Customer").decode(), "zSetEntries": [{"element": el, "score": 0.0}]})

    t0 = dt.datetime(2026, 5, 1, 12, 0, 0)
    changes = [(None, change("a@x.test", "1990-01-02").encode(), "redis-server", 0, 0, t0)]
    scores = [(None, json.dumps({"customer": "a@x.test", "score": s}).encode(), "risk-score-events", 0, i, t)
              for i, (s, t) in enumerate([(1.0, t0 + dt.timedelta(minutes=60)), (2.0, t0 - dt.timedelta(minutes=59)),
                                          (3.0, t0 + dt.timedelta(minutes=61)), (4.0, t0 - dt.timedelta(hours=3))])]
    c = spark.createDataFrame(changes, S.ENVELOPE)
    s = spark.createDataFrame(scores, S.ENVELOPE)
    got = sorted(r["score"] for r in risk.join_birth_years_within(c, s).collect())
    assert got == [1.0, 2.0]
    assert sorted(r["score"] for r in risk.join_birth_years(risk.decode_birth_years(c),
                                                             risk.decode_scores(s)).collect()) == [1.0, 2.0, 3.0, 4.0]
