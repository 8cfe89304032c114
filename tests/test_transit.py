"""Transit jobs against sequential Python folds, and hand-made edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventfold import schemas as S
from eventfold.functions import avro
from eventfold.plans import transit, weather
from tests import brute
from tests.compare import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_turnstile_summary_matches_fold(spark, folder):
    base = data_dir(folder)
    got = {r["STATION_ID"]: r["COUNT"] for r in transit.turnstile_summary(spark, base).collect()}
    assert got == brute.turnstile_summary(base)


@pytest.mark.parametrize("folder", FOLDERS)
def test_turnstile_decode_reasons_match_fold(spark, folder):
    base = data_dir(folder)
    got = {}
    for r in transit.turnstile_avro_decode(spark, base).collect():
        got[(r["topic"], r["partition"], r["offset"])] = (r["reason"], r["station_id"], r["station_name"], r["line"],
                                                          r["event_time"])
    want = {}
    for r in brute.once(brute.load(base, "turnstile_log")):
        d, reason = brute.decode(r["value"], 2, brute.TURNSTILE)
        ms = brute.event_ms(r["key"], 1)
        t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms) if ms is not None else None
        want[(r["topic"], r["partition"], r["offset"])] = (
            reason, d and d["station_id"], d and d["station_name"], d and d["line"], t)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrival_decode_matches_fold(spark, folder):
    base = data_dir(folder)
    got = {(r["topic"], r["partition"], r["offset"]): (r["reason"], r["prev_station_id"], r["prev_direction"])
           for r in transit.arrival_avro_decode(spark, base).collect()}
    want = {}
    for r in brute.once(brute.load(base, "arrival_log")):
        d, reason = brute.decode(r["value"], 4, brute.ARRIVAL)
        want[(r["topic"], r["partition"], r["offset"])] = (reason, d and d["prev_station_id"], d and d["prev_direction"])
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_slot_occupancy_matches_sequential_fold(spark, folder):
    base = data_dir(folder)
    got = {(r["line"], r["station_id"], r["direction"]): r["train_id"]
           for r in transit.train_slot_occupancy(spark, base).collect()}
    assert got == brute.slot_occupancy(base)


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_weather_matches_fold(spark, folder):
    base = data_dir(folder)
    row = weather.current_weather(spark, base).first()
    assert (row["temperature"], row["status"]) == brute.current_weather(base)


@pytest.mark.parametrize("folder", FOLDERS)
def test_encode_is_exact_inverse(spark, folder):
    base = data_dir(folder)
    enc = transit.turnstile_avro_encode(spark, base).alias("e")
    raw = spark.read.parquet(f"{base}/turnstile_log.parquet").dropDuplicates(S.RECORD_ID).alias("r")
    j = enc.join(raw, ["topic", "partition", "offset"])
    assert j.where((F.col("e.key") != F.col("r.key")) | (F.col("e.value") != F.col("r.value"))).count() == 0
    assert j.count() == enc.count() > 0


def _arrival_rows(moves):
    """Envelope rows of hand-made arrivals (made up for the test)."""
    base = dt.datetime(2026, 3, 1, 8, 0, 0)
    rows = []
    for i, m in enumerate(moves):
        rec = {"station_id": m[0], "train_id": m[1], "direction": m[2], "line": m[3], "train_status": "in_service",
               "prev_station_id": m[4], "prev_direction": m[5]}
        t = base + dt.timedelta(minutes=i)
        key = brute.encode(3, [("ms", "long")], {"ms": int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)})
        rows.append((key, brute.encode(4, brute.ARRIVAL, rec), "metro.station.arrivals.x", 0, i, t))
    return rows


def test_slot_rules_on_edge_cases(spark):
    moves = [
        (1, "T1", "a", "blue", None, None),     # no previous slot
        (2, "T1", "a", "blue", 1, None),        # only one previous field: nothing cleared
        (2, "T2", "b", "blue", 1, "a"),         # clears (blue, 1, a) although T1 is elsewhere
        (3, "T3", "x", "blue", 2, "A"),         # odd directions mean b: clears (blue, 2, b)
        (99, "T4", "a", "blue", 2, "a"),        # unknown destination: the clear still stands
        (5, "T5", "a", "Blue", None, None),     # another line by exact text
    ]
    df = spark.createDataFrame(_arrival_rows(moves), S.ENVELOPE)
    got = {(r["line"], r["station_id"], r["direction"]): r["train_id"]
           for r in transit.slot_occupancy(transit.moves(df)).collect()}
    assert got == {("blue", 3, "b"): "T3", ("blue", 99, "a"): "T4", ("Blue", 5, "a"): "T5"}


def test_decoder_rejects_malformed_frames(spark):
    good = brute.encode(2, brute.TURNSTILE, {"station_id": -7, "station_name": "Café Row", "line": "blue"})
    rows = [
        (good, None),
        (None, "null_value"),
        (b"\x00\x00\x00\x00\x63" + good[5:], "unknown_schema"),
        (b"\x01" + good[1:], "unknown_schema"),
        (good[:-1], "bad_body"),                        # one byte short
        (good + b"\x00", "bad_body"),                   # a byte left over
        (good[:5] + b"\x02\x04\xff\xfe" + good[-5:], "bad_body"),  # invalid UTF-8 (made up for the test)
    ]
    df = spark.createDataFrame([(v, i) for i, (v, _) in enumerate(rows)], "value BINARY, i INT")
    out = {r["i"]: r for r in avro.decode_frame(df, "value", 2, S.TURNSTILE_VALUE).collect()}
    for i, (_, reason) in enumerate(rows):
        assert out[i]["reason"] == reason, i
    assert (out[0]["station_id"], out[0]["station_name"], out[0]["line"]) == (-7, "Café Row", "blue")
    assert out[4]["station_id"] is None


def test_float_decoding_is_exact(spark):
    vals = [0.0, -0.0, 1.5, -3.7, 70.25, 3.4028234663852886e38, 1e-45, 123456.789]
    df = spark.createDataFrame([(brute.encode(6, brute.WEATHER, {"temperature": v, "status": "sunny"}),) for v in vals],
                               "value BINARY")
    got = [r["temperature"] for r in avro.decode_frame(df, "value", 6, S.WEATHER_VALUE).collect()]
    want = [brute.decode(brute.encode(6, brute.WEATHER, {"temperature": v, "status": "s"}), 6, brute.WEATHER)[0]["temperature"]
            for v in vals]
    assert got == pytest.approx(want, rel=1e-7)
    assert [int(g) for g in got][4] == 70


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_board_shape(spark, folder):
    base = data_dir(folder)
    board = transit.status_board_job(spark, base)
    rows = board.collect()
    keys = [(r["line"], r["station_id"]) for r in rows]
    assert len(keys) == len(set(keys))
    slots = brute.slot_occupancy(base)
    counts = brute.turnstile_summary(base)
    for r in rows:
        assert r["train_a"] == slots.get((r["line"], r["station_id"], "a"), "---")
        assert r["train_b"] == slots.get((r["line"], r["station_id"], "b"), "---")
        assert r["entries"] == counts.get(r["station_id"], 0)
    ordered = transit.board_display_order(spark, base).orderBy("position").collect()
    assert [r["position"] for r in ordered] == list(range(1, len(rows) + 1))
