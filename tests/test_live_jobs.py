"""Live jobs that keep state: equal to batch over several deliveries and a restart."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventfold.plans import archive, risk, topics, transit
from eventfold.streaming import jobs
from eventfold.streaming.sinks import milestone_writer, read_topics
from tests import brute
from tests.compare import data_dir, duckdb_frame
from tests.test_streaming import multiset, split_log, write_parts

NOW = {"availableNow": True}


def folder(name):
    return os.path.join(tempfile.mkdtemp(prefix="live-"), name)


def by_time(base, name, parts):
    """The log cut into deliveries that follow each other in time."""
    table = pq.read_table(os.path.join(base, f"{name}.parquet")).sort_by("timestamp")
    step = -(-table.num_rows // parts)
    return [table.slice(i, step) for i in range(0, table.num_rows, step)]


def deliver(run, *feeds):
    """Run a query over the first half of each feed's deliveries, then again over the rest."""
    count = len(feeds[0][1])
    for first, last in ((0, count // 2), (count // 2, count)):
        for path, parts in feeds:
            write_parts(path, parts[first:last], first)
        run().awaitTermination()


def rows(frame):
    return multiset(map(tuple, frame.collect()))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_bounded_risk_join(spark, name):
    base, changes, scores, out, ckpt = data_dir(name), folder("changes"), folder("scores"), folder("out"), folder("ckpt")
    end = pa.array([dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)])
    feeds = []
    for path, log in ((changes, "change_log"), (scores, "score_log")):
        parts = by_time(base, log, 4)
        last = parts[-1].slice(0, 1)  # made up for the test: a record years later, which lets state be dropped
        at = last.schema.get_field_index("timestamp")
        feeds.append((path, [*parts, last.set_column(at, last.schema.field(at), end.cast(last.schema.field(at).type))]))
    deliver(lambda: jobs.risk_join_within_stream(spark, changes, scores, out, checkpoint=ckpt, max_files=1, trigger=NOW), *feeds)
    found = spark.read.parquet(out).select(*jobs.JOINED_RISK)
    assert rows(found) == rows(risk.risk_join_within_hour(spark, base))


def test_bounded_join_drops_old_state(spark):
    base, changes, scores = data_dir("sf0.001"), folder("changes"), folder("scores")
    write_parts(changes, by_time(base, "change_log", 5))
    write_parts(scores, by_time(base, "score_log", 5))
    query = jobs.risk_join_within_stream(spark, changes, scores, folder("out"), checkpoint=folder("ckpt"), max_files=1, trigger=NOW)
    query.awaitTermination()
    kept = [operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]]
    total = sum(pq.read_table(os.path.join(base, f"{log}.parquet")).num_rows for log in ("change_log", "score_log"))
    assert sum(kept) < total / 4


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_table_count_moves_replaced_rows(spark, name):
    base, source, out, ckpt = data_dir(name), folder("source"), folder("out"), folder("ckpt")
    parts = split_log(base, "turnstile_log", 4, 3)
    deliver(lambda: jobs.table_count_stream(spark, source, out, checkpoint=ckpt, max_files=1, trigger=NOW), (source, parts))
    assert rows(jobs.table_counts(spark, out)) == rows(transit.turnstile_table_count(spark, base))


def arrival(train, minute, offset, second=0):
    """Made up for the test: a train stops at station ``offset % 3``."""
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute, seconds=second)
    value = {"station_id": offset % 3, "train_id": train, "direction": "a", "line": "blue", "train_status": "in_service",
             "prev_station_id": None, "prev_direction": None}
    key = brute.encode(3, [("timestamp", "long")], {"timestamp": int(at.timestamp() * 1000)})
    return key, brute.encode(4, brute.ARRIVAL, value), "metro.station.arrivals.x", 0, offset, at


def test_trips_end_after_more_than_half_an_hour(spark):
    stops = [("A", 0), ("A", 30), ("A", 61), ("B", 5), ("B", 65), ("A", 91), ("A", 92)]
    late = [("B", 34)]  # reported last, but joins the trip it belongs to
    records = [arrival(t, m, i, second=1 if (t, m) == ("B", 65) else 0) for i, (t, m) in enumerate(stops + late)]
    source, out, ckpt = folder("source"), folder("out"), folder("ckpt")
    frames = [spark.createDataFrame(part, jobs_schema()) for part in (records[:4], records[4:], [arrival("end", 10**5, 99)], [arrival("end", 10**5, 100)])]
    for frame in frames:
        frame.coalesce(1).write.mode("append").parquet(source)
        jobs.trips_stream(spark, source, out, checkpoint=ckpt, trigger=NOW).awaitTermination()
    log = frames[0].unionByName(frames[1])
    want = transit.trips(transit.moves(log)).select("train_id", "trip_start", "trip_end", "arrivals", "stations")
    found = spark.read.parquet(out).select(*want.columns)
    assert rows(found) == rows(want) and found.count() == 4


def jobs_schema():
    from eventfold.schemas import ENVELOPE
    return ENVELOPE


def test_each_hundredth_record_is_reported_once(spark):
    base, source, out, ckpt = data_dir("odd"), folder("source"), folder("out"), folder("ckpt")
    deliver(lambda: jobs.milestone_stream(spark, source, out, checkpoint=ckpt, max_files=1, trigger=NOW),
            (source, split_log(base, "app_log", 6, 5)))
    reports = spark.read.parquet(os.path.join(out, "reports"))
    want = {(r.topic, 100 * (i + 1)): 1 for r in topics.consumed_milestones(spark, base).collect() for i in range(r.milestones)}
    assert rows(reports.select("topic", "milestone")) == want


def test_repeated_batch_repeats_its_milestones(spark):
    out = folder("out")
    write = milestone_writer(out, ["k"], every=10)
    batches = [spark.createDataFrame([(k,) for k in text], "k string") for text in ("a" * 25 + "b", "a" * 5 + "b" * 9, "b")]
    for number in (0, 1, 1, 2):
        write(batches[number], number)
    found = spark.read.parquet(os.path.join(out, "reports"))
    assert rows(found.select("k", "milestone", "batch_id")) == {("a", 10, 0): 1, ("a", 20, 0): 1, ("a", 30, 1): 1, ("b", 10, 1): 1}


def test_station_topics_hold_each_entry_once_after_a_restart(spark):
    base, source, out, ckpt = data_dir("odd"), folder("source"), folder("topics"), folder("ckpt")
    deliver(lambda: jobs.station_topics_stream(spark, source, out, checkpoint=ckpt, max_files=2, trigger=NOW),
            (source, split_log(base, "turnstile_log", 4, 6)))
    published = read_topics(spark, out, transit.STATION_RECORD)
    ent = transit.entries(spark.read.parquet(os.path.join(base, "turnstile_log.parquet")))
    report = transit.check_station_topics(ent, published)
    assert rows(report) == rows(transit.station_topic_entry_counts(spark, base))
    assert report.where("lost > 0 OR repeated > 0").isEmpty()
    assert report.agg(F.sum("entries")).first()[0] == ent.count()
    # Records that are missing or published twice are noticed.
    some = published.where("source_offset % 2 = 0")
    broken = transit.check_station_topics(ent, some.unionByName(some)).agg(F.sum("lost"), F.sum("repeated")).first()
    assert tuple(broken) == (ent.where("offset % 2 = 1").count(), ent.where("offset % 2 = 0").count())


def test_archive_of_mixed_schemas(spark):
    """All feeds on one topic, delivered in parts."""
    base, source, out, ckpt = data_dir("odd"), folder("source"), folder("archive"), folder("ckpt")
    merged = pa.concat_tables(pq.read_table(os.path.join(base, f"{name}.parquet")).slice(0, 3000)
                              for name in ("turnstile_log", "arrival_log", "weather_log"))
    ids: dict[tuple, int] = {}
    for r in merged.select(["topic", "partition", "offset"]).to_pylist():
        ids.setdefault(tuple(r.values()), len(ids))
    offsets = [ids[tuple(r.values())] for r in merged.select(["topic", "partition", "offset"]).to_pylist()]
    for name, values in (("topic", ["mixed"] * len(merged)), ("offset", offsets)):
        at = merged.schema.get_field_index(name)
        merged = merged.set_column(at, merged.schema.field(at), pa.array(values, merged.schema.field(at).type))
    mixed = merged.take(pa.array([i for k in range(4) for i in range(k, len(merged), 4)]))
    deliver(lambda: jobs.archive_stream(spark, source, out, checkpoint=ckpt, max_files=1, trigger=NOW),
            (source, [mixed.slice(i, 2500) for i in range(0, len(mixed), 2500)]))
    distinct = {(r["partition"], r["offset"]): r for r in mixed.to_pylist()}
    fields = {2: brute.TURNSTILE, 4: brute.ARRIVAL, 6: brute.WEATHER}
    for schema_id, names in fields.items():
        want = {}
        for position, record in distinct.items():
            decoded = brute.decode(record["value"], schema_id, names)[0]
            if decoded:
                want[position] = decoded
        found = {(r.partition, r.offset): r.asDict() for r in archive.archived(spark, out, schema_id).collect()}
        assert found.keys() == want.keys() and want
        assert {p: {n: found[p][n] for n in record} for p, record in want.items()} == want
    report = {r.schema_id: (r.archived, r.rejected) for r in archive.archive_report(spark, out).collect()}
    assert sum(a + b for a, b in report.values()) == len(distinct)
    assert archive.archived(spark, out, 2).groupBy("partition", "offset").count().where("count > 1").isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_archive_report_covers_every_distinct_record(spark, name):
    report = archive.transit_feed_archive(spark, data_dir(name)).toPandas()
    assert (report.archived + report.rejected == report.records).all()
    want = duckdb_frame(data_dir(name), archive.FEED_RECORDS_SQL)
    key = lambda frame: {(t, None if i != i else int(i)): n for t, i, n in zip(frame.topic, frame.schema_id.astype(float), frame.records, strict=True)}
    assert key(report) == key(want)
