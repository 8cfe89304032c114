"""Streams give the batch result, whatever the batch split, and survive a restart."""

import json
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventfold.plans import risk, transit
from eventfold.sources.logs import RECORD_ID
from eventfold.streaming import jobs
from eventfold.streaming.sinks import read_changelog
from tests.compare import data_dir


def split_log(base: str, name: str, parts: int, seed: int) -> list[pa.Table]:
    """The log's rows in shuffled order, cut into ``parts`` tables."""
    t = pq.read_table(os.path.join(base, f"{name}.parquet"))
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    t = t.take(pa.array(idx))
    step = -(-t.num_rows // parts)
    return [t.slice(i, step) for i in range(0, t.num_rows, step)]


def write_parts(folder: str, tables: list[pa.Table], start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, t in enumerate(tables, start):
        pq.write_table(t, os.path.join(folder, f"part-{i:04d}.parquet"))


def multiset(rows):
    out = {}
    for r in rows:
        out[r] = out.get(r, 0) + 1
    return out


def joined_rows(spark, out):
    vals = [json.loads(bytes(r["value"]).decode()) for r in spark.read.parquet(out).collect()]
    return multiset(tuple(v.get(k) for k in jobs.JOINED_RISK) for v in vals)


def test_risk_join_stream_equals_batch_and_resumes(spark):
    base = data_dir("sf0.001")
    tmp = tempfile.mkdtemp(prefix="risk-stream-")
    changes, scores = os.path.join(tmp, "changes"), os.path.join(tmp, "scores")
    c_parts, s_parts = split_log(base, "change_log", 4, 1), split_log(base, "score_log", 4, 2)
    write_parts(changes, c_parts[:2])
    write_parts(scores, s_parts[:2])
    out, ckpt = os.path.join(tmp, "out"), os.path.join(tmp, "ckpt")
    jobs.risk_join_stream(spark, changes, scores, out, name="risk_join_a", checkpoint=ckpt, max_files=1,
                          trigger={"availableNow": True}).awaitTermination()
    # More deliveries arrive after the stop; the restarted query picks up from its checkpoint.
    write_parts(changes, c_parts[2:], start=2)
    write_parts(scores, s_parts[2:], start=2)
    jobs.risk_join_stream(spark, changes, scores, out, name="risk_join_b", checkpoint=ckpt, max_files=1,
                          trigger={"availableNow": True}).awaitTermination()
    batch = risk.risk_with_birth_year(spark, base).collect()
    assert joined_rows(spark, out) == multiset(tuple(r) for r in batch)


def test_turnstile_summary_stream_equals_batch(spark):
    base = data_dir("odd")
    tmp = tempfile.mkdtemp(prefix="summary-stream-")
    src = os.path.join(tmp, "src")
    write_parts(src, split_log(base, "turnstile_log", 5, 3))
    log = os.path.join(tmp, "changelog")
    jobs.turnstile_summary_stream(spark, src, log, checkpoint=os.path.join(tmp, "ckpt"), max_files=1,
                                  trigger={"availableNow": True}).awaitTermination()
    table = read_changelog(spark, log, "STATION_ID INT, COUNT BIGINT", ["STATION_ID"])
    got = {r["STATION_ID"]: r["COUNT"] for r in table.collect()}
    want = {r["STATION_ID"]: r["COUNT"] for r in transit.turnstile_summary(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("seed", [5, 6])
def test_slot_occupancy_stream_equals_batch_for_any_split(spark, seed):
    base = data_dir("sf0.001")
    tmp = tempfile.mkdtemp(prefix="slots-stream-")
    src = os.path.join(tmp, "src")
    write_parts(src, split_log(base, "arrival_log", 4, seed))
    log = os.path.join(tmp, "changelog")
    jobs.slot_occupancy_stream(spark, src, log, checkpoint=os.path.join(tmp, "ckpt"), max_files=1,
                               trigger={"availableNow": True}).awaitTermination()
    table = read_changelog(spark, log, "line STRING, station_id INT, direction STRING, train_id STRING",
                           ["line", "station_id", "direction"])
    got = {(r["line"], r["station_id"], r["direction"]): r["train_id"]
           for r in table.where(F.col("train_id").isNotNull()).collect()}
    want = {(r["line"], r["station_id"], r["direction"]): r["train_id"]
            for r in transit.train_slot_occupancy(spark, base).collect()}
    assert got == want


def test_capped_replay_never_exceeds_cap(spark):
    base = data_dir("sf0.001")
    tmp = tempfile.mkdtemp(prefix="replay-")
    src = os.path.join(tmp, "src")
    spark.read.parquet(os.path.join(base, "turnstile_log.parquet")).write.option("maxRecordsPerFile", 100) \
        .parquet(src)
    out = os.path.join(tmp, "out")
    q = jobs.capped_replay(spark, src, out, cap=500, rows_per_file=100, checkpoint=os.path.join(tmp, "ckpt"))
    q.awaitTermination()
    sizes = [p["numInputRows"] for p in q.recentProgress]
    assert sizes and max(sizes) <= 500
    got = spark.read.parquet(out)
    want = spark.read.parquet(os.path.join(base, "turnstile_log.parquet")).dropDuplicates(RECORD_ID)
    assert got.count() == want.count()
    assert got.select(*RECORD_ID).distinct().count() == want.count()


def test_replay_from_latest_skips_existing_records(spark):
    base = data_dir("sf0.001")
    tmp = tempfile.mkdtemp(prefix="replay-latest-")
    src = os.path.join(tmp, "src")
    parts = split_log(base, "score_log", 3, 4)
    write_parts(src, parts[:2])
    out, ckpt = os.path.join(tmp, "out"), os.path.join(tmp, "ckpt")
    jobs.replay_stream(spark, src, out, "replay_latest", start="latest", checkpoint=ckpt,
                       trigger={"availableNow": True}).awaitTermination()
    assert not os.path.exists(out) or spark.read.parquet(out).count() == 0
    # Records of the third delivery sit above the saved marks only where offsets are new.
    later = parts[2]
    write_parts(src, [later], start=2)
    jobs.replay_stream(spark, src, out, "replay_latest", start="latest", checkpoint=ckpt,
                       trigger={"availableNow": True}).awaitTermination()
    marks = {}
    for t in parts[:2]:
        for r in t.to_pylist():
            k = (r["topic"], r["partition"])
            marks[k] = max(marks.get(k, -1), r["offset"])
    want = {(r["topic"], r["partition"], r["offset"]) for r in later.to_pylist()
            if r["offset"] > marks.get((r["topic"], r["partition"]), -1)}
    got = {(r["topic"], r["partition"], r["offset"]) for r in spark.read.parquet(out).collect()}
    assert got == want
    # A fresh checkpoint from the earliest position replays every record.
    out2 = os.path.join(tmp, "out2")
    jobs.replay_stream(spark, src, out2, "replay_all", start="earliest", checkpoint=os.path.join(tmp, "ckpt2"),
                       trigger={"availableNow": True}).awaitTermination()
    assert spark.read.parquet(out2).count() == len({(r["topic"], r["partition"], r["offset"])
                                                     for t in parts for r in t.to_pylist()})
