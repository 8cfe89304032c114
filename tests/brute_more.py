"""More plain-Python versions of the jobs, record by record over the raw tables."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import statistics
from collections import defaultdict

from tests.brute import ARRIVAL, TURNSTILE, WEATHER, decode, event_ms, load, once

EPOCH = dt.datetime(1970, 1, 1)


def _text(b):
    if b is None:
        return None
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _b64(s):
    if not isinstance(s, str):
        return None
    try:
        return _text(base64.b64decode(s, validate=True))
    except (binascii.Error, ValueError):
        return None


def _json(s):
    if s is None:
        return None
    try:
        return json.loads(s)
    except ValueError:
        return None


def first_member(value) -> dict | None:
    v = _json(_text(value))
    if not isinstance(v, dict):
        return None
    entries = v.get("zSetEntries")
    if not isinstance(entries, list) or not entries or not isinstance(entries[0], dict):
        return None
    m = _json(_b64(entries[0].get("element")))
    return m if isinstance(m, dict) else None


def profile_history(base):
    recs = []
    for r in once(load(base, "change_log")):
        m = first_member(r["value"])
        if m and m.get("email") is not None:
            recs.append(((r["timestamp"], r["topic"], r["partition"], r["offset"]), r, m))
    recs.sort(key=lambda x: x[0])
    by = defaultdict(list)
    for k, r, m in recs:
        by[m["email"]].append((r, m))
    out = []
    for email, seq in by.items():
        versions, prev = [], None
        for r, m in seq:
            vals = (m.get("customerName"), m.get("phone"), m.get("birthDay"))
            if prev is None or vals != prev:
                versions.append([email, *vals, r["timestamp"], None, r["partition"], r["offset"]])
            prev = vals
        for i in range(len(versions) - 1):
            versions[i][5] = versions[i + 1][4]
        out += [tuple(v) for v in versions]
    return out


def malformed_split(base):
    out = {}
    for r in once(load(base, "score_log")):
        raw = r["value"]
        t = _text(raw)
        v = None
        ok = False
        if t is not None:
            try:
                v = json.loads(t)
                ok = isinstance(v, dict)
            except ValueError:
                ok = False
        if ok:
            c, s = v.get("customer"), v.get("score")
            if c is not None and not isinstance(c, str):
                ok = False
            if s is not None and (isinstance(s, bool) or not isinstance(s, (int, float))):
                ok = False
        if ok:
            rd = v.get("riskDate")
            out[(r["partition"], r["offset"])] = (v.get("customer"), None if v.get("score") is None else float(v["score"]),
                                                  rd if rd is None or isinstance(rd, str) else json.dumps(rd), False, None)
        else:
            out[(r["partition"], r["offset"])] = (None, None, None, True,
                                                  None if raw is None else raw.decode("utf-8", "replace"))
    return out


def step_tests(base):
    acc = defaultdict(list)
    for r in once(load(base, "change_log")):
        v = _json(_text(r["value"]))
        if not isinstance(v, dict) or _b64(v.get("key")) != "StepTest":
            continue
        for m in v.get("zSetEntries") or []:
            e = _json(_b64(m.get("element") if isinstance(m, dict) else None))
            if not isinstance(e, dict):
                continue
            c, tt, ts = e.get("customer"), e.get("testTime"), e.get("totalSteps")
            if not isinstance(c, str) or not isinstance(tt, int) or isinstance(tt, bool) or not isinstance(ts, int):
                continue
            st = e.get("startTime")
            acc[c].append((tt, st if isinstance(st, int) and not isinstance(st, bool) else None))
    out = {}
    for c, xs in acc.items():
        starts = [s for _, s in xs if s is not None]
        out[c] = (len(xs), statistics.fmean(t for t, _ in xs), min(t for t, _ in xs), max(t for t, _ in xs),
                  EPOCH + dt.timedelta(milliseconds=max(starts)) if starts else None)
    return out


def decoded_arrivals(base):
    out = []
    for r in once(load(base, "arrival_log")):
        d, reason = decode(r["value"], 4, ARRIVAL)
        if d:
            ms = event_ms(r["key"], 3)
            d = dict(d, topic=r["topic"], partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"],
                     event_time=EPOCH + dt.timedelta(milliseconds=ms) if ms is not None else None)
            out.append(d)
    return out


def decoded_entries(base):
    out = []
    for r in once(load(base, "turnstile_log")):
        d, reason = decode(r["value"], 2, TURNSTILE)
        if d:
            ms = event_ms(r["key"], 1)
            out.append(dict(d, key=r["key"], topic=r["topic"], partition=r["partition"], offset=r["offset"],
                            timestamp=r["timestamp"],
                            event_time=EPOCH + dt.timedelta(milliseconds=ms) if ms is not None else None))
    return out


def table_counts(base):
    last = {}
    for e in decoded_entries(base):
        k = (e["timestamp"], e["topic"], e["partition"], e["offset"])
        if e["key"] not in last or k > last[e["key"]][0]:
            last[e["key"]] = (k, e["station_id"])
    counts = defaultdict(int)
    for _, sid in last.values():
        counts[sid] += 1
    return dict(counts)


def _secs(a, b):
    return (a - b).total_seconds()


def travel_times(base):
    by = defaultdict(list)
    for a in decoded_arrivals(base):
        if a["event_time"] is not None:
            by[a["train_id"]].append(a)
    seg = defaultdict(list)
    for tid, xs in by.items():
        xs.sort(key=lambda a: (a["event_time"], a["topic"], a["partition"], a["offset"]))
        for p, c in zip(xs, xs[1:]):
            if c["prev_station_id"] == p["station_id"]:
                s = _secs(c["event_time"], p["event_time"])
                if 0 <= s <= 3600:
                    seg[(c["line"], p["station_id"], c["station_id"])].append(s)
    return {k: (len(v), min(v), max(v), statistics.median(v)) for k, v in seg.items()}


def headways(base):
    by = defaultdict(list)
    for a in decoded_arrivals(base):
        if a["event_time"] is not None:
            by[(a["line"], a["station_id"], "a" if a["direction"] == "a" else "b")].append(a["event_time"])
    out = {}
    for k, ts in by.items():
        ts.sort()
        gaps = [_secs(b, a) for a, b in zip(ts, ts[1:])]
        if gaps:
            out[k] = (len(gaps), statistics.fmean(gaps), max(gaps))
    return out


def trips(base):
    by = defaultdict(list)
    for a in decoded_arrivals(base):
        if a["event_time"] is not None:
            by[a["train_id"]].append(a)
    out = {}
    for tid, xs in by.items():
        xs.sort(key=lambda a: a["event_time"])
        cur = [xs[0]]
        for p, c in zip(xs, xs[1:]):
            if _secs(c["event_time"], p["event_time"]) > 1800:
                out[(tid, cur[0]["event_time"])] = (cur[-1]["event_time"], len(cur), len({a["station_id"] for a in cur}))
                cur = []
            cur.append(c)
        out[(tid, cur[0]["event_time"])] = (cur[-1]["event_time"], len(cur), len({a["station_id"] for a in cur}))
    return out


def readings(base):
    out = []
    for r in once(load(base, "weather_log")):
        d, _ = decode(r["value"], 6, WEATHER)
        if d:
            out.append(dict(d, key=(r["timestamp"], r["topic"], r["partition"], r["offset"]), timestamp=r["timestamp"]))
    return sorted(out, key=lambda x: x["key"])


def entries_by_weather(base):
    rd = readings(base)
    times = [r["timestamp"] for r in rd]
    import bisect
    counts = defaultdict(int)
    for e in decoded_entries(base):
        if e["event_time"] is None:
            continue
        i = bisect.bisect_right(times, e["event_time"])
        counts[rd[i - 1]["status"] if i else None] += 1
    return dict(counts)


def components(base):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in decoded_arrivals(base):
        for s in (a["station_id"], a["prev_station_id"]):
            if s is not None:
                parent.setdefault(s, s)
        if a["prev_station_id"] is not None:
            x, y = find(a["station_id"]), find(a["prev_station_id"])
            if x != y:
                parent[max(x, y)] = min(x, y)
    groups = defaultdict(list)
    for s in parent:
        groups[find(s)].append(s)
    return {s: (min(g), len(g)) for g in groups.values() for s in g}


def visit_contract(base):
    out = {}
    for r in once([x for x in load(base, "app_log") if x["topic"] == "site.visits"]):
        t = _text(r["value"])
        v = _json(t)
        if not isinstance(v, dict):
            out[(r["partition"], r["offset"])] = (None, None, None, True, None, t)
            continue
        missing = next((k for k in ("email", "uri", "timestamp") if k not in v), None)
        if missing:
            out[(r["partition"], r["offset"])] = (None, None, None, True, missing, t)
        else:
            s = lambda x: x if x is None or isinstance(x, str) else json.dumps(x)
            out[(r["partition"], r["offset"])] = (s(v["email"]), s(v["uri"]), s(v["timestamp"]), False, None, None)
    return out
