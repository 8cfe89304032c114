"""Slot occupancy equals a sequential fold for random move sequences (hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventfold import schemas as S
from eventfold.plans import transit
from tests import brute

STATIONS = st.integers(min_value=1, max_value=4)
DIRS = st.sampled_from(["a", "b", "x"])
MOVE = st.tuples(STATIONS, st.sampled_from(["T1", "T2", "T3"]), DIRS, st.sampled_from(["blue", "red"]),
                 st.one_of(st.none(), STATIONS), st.one_of(st.none(), DIRS))


def fold(moves):
    slots = {}
    ab = lambda d: "a" if d == "a" else "b"
    for station, train, direction, line, prev_station, prev_dir in moves:
        if prev_station is not None and prev_dir is not None:
            slots.pop((line, prev_station, ab(prev_dir)), None)
        slots[(line, station, ab(direction))] = train
    return slots


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(MOVE, min_size=1, max_size=25), st.integers(min_value=0, max_value=3))
def test_slots_equal_fold(spark, moves, same_time_every):
    t0 = dt.datetime(2026, 4, 1)
    rows = []
    for i, (station, train, direction, line, prev_station, prev_dir) in enumerate(moves):
        # Moves made up for the test; some share an envelope time and are ordered by offset.
        t = t0 + dt.timedelta(seconds=i if not same_time_every else i // (same_time_every + 1))
        rec = {"station_id": station, "train_id": train, "direction": direction, "line": line,
               "train_status": "in_service", "prev_station_id": prev_station, "prev_direction": prev_dir}
        rows.append((brute.encode(3, [("ms", "long")], {"ms": i}), brute.encode(4, brute.ARRIVAL, rec),
                     "metro.station.arrivals.p", 0, i, t))
    df = spark.createDataFrame(rows, S.ENVELOPE)
    got = {(r["line"], r["station_id"], r["direction"]): r["train_id"]
           for r in transit.slot_occupancy(transit.moves(df)).collect()}
    assert got == fold(moves)
