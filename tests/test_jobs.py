"""Jobs without DuckDB SQL, against plain-Python versions over the same tables."""

import pytest

from eventfold.plans import network, risk, transit, weather
from tests import brute_more as B
from tests.compare import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_history(spark, folder):
    base = data_dir(folder)
    got = sorted(tuple(r) for r in risk.customer_profile_history(spark, base).collect())
    assert got == sorted(B.profile_history(base))


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_malformed_split(spark, folder):
    base = data_dir(folder)
    got = {(r["partition"], r["offset"]): (r["customer"], r["score"], r["riskDate"], r["rejected"], r["raw"])
           for r in risk.score_malformed_split(spark, base).collect()}
    assert got == B.malformed_split(base)


@pytest.mark.parametrize("folder", FOLDERS)
def test_step_test_summary(spark, folder):
    base = data_dir(folder)
    got = {r["customer"]: (r["tests"], r["avg_test_ms"], r["min_test_ms"], r["max_test_ms"], r["last_test_at"])
           for r in risk.step_test_summary(spark, base).collect()}
    want = B.step_tests(base)
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0] and got[k][2:] == want[k][2:]
        assert got[k][1] == pytest.approx(want[k][1])


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_count(spark, folder):
    base = data_dir(folder)
    got = {r["STATION_ID"]: r["COUNT"] for r in transit.turnstile_table_count(spark, base).collect()}
    assert got == B.table_counts(base)


@pytest.mark.parametrize("folder", FOLDERS)
def test_travel_times(spark, folder):
    base = data_dir(folder)
    got = {(r["line"], r["from_station"], r["to_station"]): (r["n"], r["min_s"], r["max_s"], r["median_s"])
           for r in transit.segment_travel_times(spark, base).collect()}
    want = B.travel_times(base)
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k])


@pytest.mark.parametrize("folder", FOLDERS)
def test_headways(spark, folder):
    base = data_dir(folder)
    got = {(r["line"], r["station_id"], r["direction"]): (r["n_gaps"], r["avg_headway_s"], r["max_headway_s"])
           for r in transit.arrival_headways(spark, base).collect()}
    want = B.headways(base)
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k])


@pytest.mark.parametrize("folder", FOLDERS)
def test_trips(spark, folder):
    base = data_dir(folder)
    got = {(r["train_id"], r["trip_start"]): (r["trip_end"], r["arrivals"], r["stations"])
           for r in transit.train_trips(spark, base).collect()}
    assert got == B.trips(base)


@pytest.mark.parametrize("folder", FOLDERS)
def test_entries_by_weather(spark, folder):
    base = data_dir(folder)
    got = {r["status"]: r["entries"] for r in weather.entries_by_weather(spark, base).collect()}
    assert got == B.entries_by_weather(base)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_network_components(spark, folder):
    base = data_dir(folder)
    got = {r["station_id"]: (r["component"], r["size"])
           for r in network.station_network_components(spark, base).collect()}
    assert got == B.components(base)
