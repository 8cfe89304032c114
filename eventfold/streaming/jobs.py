"""Live versions of the main jobs as checkpointed Structured Streaming queries.

The DataFrame functions of ``eventfold.plans`` are reused unchanged on
streaming inputs; this module only adds what a stream needs: a source per
topic folder, watermarks where state must stay bounded, and a sink.
Offline topic folders hold Parquet files in the broker envelope; each new
file is one delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventfold.operators.joins import join_streams
from eventfold.plans import reports, risk, transit
from eventfold.plans.archive import archive_writer
from eventfold.schemas import LOG_ORDER
from eventfold.sources.logs import drop_copies, once_in_time, read_log
from eventfold.streaming.runner import start
from eventfold.streaming.sinks import (
    batch_writer,
    changelog_writer,
    current_snapshot,
    milestone_writer,
    replace_snapshot,
    split_writer,
    table_writer,
    topic_writer,
)

JOINED_RISK = ["email", "birthYear", "customer", "score"]


def _src(spark: SparkSession, path: str, max_files: int | None, topics: list[str] | None = None) -> DataFrame:
    return read_log(spark, path, streaming=True, topics=topics, max_files_per_trigger=max_files)


def risk_join_stream(spark: SparkSession, change_path: str, score_path: str, out_path: str, name: str = "risk_join",
                     checkpoint: str | None = None, max_files: int | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publish every score joined to its customer's birth year as keyless JSON records.

    The join has no time bound, as the batch job: both sides are kept in
    the state store, so a customer change matches scores that arrive much
    later and the rows do not depend on how the feeds interleave.
    """
    by = risk.decode_birth_years(_src(spark, change_path, max_files))
    sc = risk.decode_scores(_src(spark, score_path, max_files))
    joined = risk.join_birth_years(by, sc)
    out = joined.select(F.lit(None).cast("binary").alias("key"),
                        F.to_json(F.struct(*JOINED_RISK)).cast("binary").alias("value"))
    return start(out, name, path=out_path, checkpoint=checkpoint, trigger=trigger)


def risk_join_within_stream(spark: SparkSession, change_path: str, score_path: str, out_path: str,
                            name: str = "risk_join_within", within: str = "1 hour", delay: str = "1 hour",
                            checkpoint: str | None = None, max_files: int | None = None,
                            trigger: dict | None = None) -> StreamingQuery:
    """Join scores to changes that arrived at most ``within`` before or after them.

    A row is kept only until both feeds are so far past it that nothing can match it any more.
    ``delay`` must cover how far records arrive out of order.
    """
    changes = risk.read_birth_years(once_in_time(_src(spark, change_path, max_files), delay)).select(
        "email", "birthYear", F.col("timestamp").alias("changed_at"))
    scores = risk.read_scores(once_in_time(_src(spark, score_path, max_files), delay)).where("customer IS NOT NULL").select(
        "customer", "score", F.col("timestamp").alias("scored_at"))
    joined = join_streams(changes, scores, "email", "customer", within=("changed_at", "scored_at", within))
    return start(joined.select(*JOINED_RISK), name, path=out_path, checkpoint=checkpoint, trigger=trigger)


def table_count_stream(spark: SparkSession, turnstile_path: str, out_path: str, name: str = "table_count",
                       checkpoint: str | None = None, max_files: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Count entries per station with the feed read as a table: a repeated key moves its count.

    Each batch writes how the counts change; :func:`table_counts` adds the changes up. The state
    holds a key's records. Keys are times in milliseconds, so only a few records share one.
    """
    ent = transit.entries(_src(spark, turnstile_path, max_files), keep_raw=True)
    record = F.struct(F.struct(*LOG_ORDER).alias("record"), "station_id", F.current_timestamp().alias("arrived"))
    table = ent.select("key", record.alias("record")).groupBy("key").agg(F.collect_list("record").alias("records"))
    return start(table, name, output_mode="update", checkpoint=checkpoint, trigger=trigger,
                 foreach_batch=batch_writer(out_path, transit.moved_counts))


def table_counts(spark: SparkSession, path: str) -> DataFrame:
    """The current counts behind :func:`table_count_stream`."""
    changes = spark.read.schema("station_id INT, change BIGINT, batch_id BIGINT").parquet(path)
    counts = changes.groupBy(F.col("station_id").alias("STATION_ID")).agg(F.sum("change").alias("COUNT"))
    return counts.where(F.col("COUNT") > 0)


def trips_stream(spark: SparkSession, arrival_path: str, out_path: str, name: str = "trips", idle: str = "30 minutes",
                 delay: str = "49 hours", checkpoint: str | None = None, max_files: int | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Write each train's trip once it has been idle for longer than ``idle``.

    ``delay`` is how late an arrival may be reported and still count.
    """
    mv = transit.moves(_src(spark, arrival_path, max_files)).where("event_time IS NOT NULL").withWatermark("event_time", delay)
    # A window ends before its last instant; an arrival after exactly the idle time still belongs to the trip.
    trips = mv.groupBy("train_id", F.session_window("event_time", f"{idle} 1 microsecond")).agg(
        F.min("event_time").alias("trip_start"), F.max("event_time").alias("trip_end"), F.count(F.lit(1)).alias("arrivals"),
        F.size(F.collect_set("station_id")).cast("bigint").alias("stations"))  # a train has few stations
    return start(trips.drop("session_window"), name, path=out_path, checkpoint=checkpoint, trigger=trigger)


def milestone_stream(spark: SparkSession, log_path: str, out_path: str, name: str = "milestones", every: int = 100,
                     checkpoint: str | None = None, max_files: int | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Report each time that the records consumed from a topic pass a multiple of ``every``."""
    return start(drop_copies(_src(spark, log_path, max_files)), name, checkpoint=checkpoint, trigger=trigger,
                 foreach_batch=milestone_writer(out_path, ["topic"], every))


def archive_stream(spark: SparkSession, log_path: str, archive_path: str, name: str = "archive",
                   checkpoint: str | None = None, max_files: int | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Archive Avro records as they arrive, a typed table per schema."""
    return start(drop_copies(_src(spark, log_path, max_files)), name, checkpoint=checkpoint, trigger=trigger,
                 foreach_batch=archive_writer(archive_path))


def profile_history_stream(spark: SparkSession, change_path: str, history_path: str, name: str = "profile_history",
                           checkpoint: str | None = None, max_files: int | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the stored history of customer profiles up to date."""
    return start(_src(spark, change_path, max_files), name, checkpoint=checkpoint, trigger=trigger,
                 foreach_batch=risk.profile_history_writer(history_path))


def daily_report_stream(spark: SparkSession, turnstile_path: str, arrival_path: str, weather_path: str, report_path: str,
                        name: str = "daily_report", checkpoint: str | None = None, max_files: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the stored daily report per station up to date; late records correct the days they belong to."""
    feeds = (_src(spark, path, max_files) for path in (turnstile_path, arrival_path, weather_path))
    return start(reports.day_records(*feeds), name, checkpoint=checkpoint, trigger=trigger,
                 foreach_batch=reports.daily_report_writer(report_path))


def station_topics_stream(spark: SparkSession, turnstile_path: str, topics_path: str, name: str = "station_topics",
                          checkpoint: str | None = None, max_files: int | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Publish each rider entry to the topic of its station."""
    records = transit.station_records(transit.entries(_src(spark, turnstile_path, max_files)))
    return start(records, name, checkpoint=checkpoint, trigger=trigger, foreach_batch=topic_writer(topics_path))


def turnstile_summary_stream(spark: SparkSession, turnstile_path: str, changelog_path: str,
                             name: str = "turnstile_summary", checkpoint: str | None = None,
                             max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Entries per station as a running count, publishing changed counts as JSON keyed by station."""
    counts = transit.station_counts(transit.entries(_src(spark, turnstile_path, max_files)))
    return start(counts, name, output_mode="update", checkpoint=checkpoint, trigger=trigger,
                 foreach_batch=changelog_writer(changelog_path, ["STATION_ID"]))


def slot_occupancy_stream(spark: SparkSession, arrival_path: str, changelog_path: str,
                          name: str = "slot_occupancy", checkpoint: str | None = None,
                          max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Last write per platform slot as streaming state; changed slots go to a changelog.

    A cleared slot is published with a null ``train_id``, so the table read
    back from the changelog drops it.
    """
    last = transit.last_slot_writes(transit.moves(_src(spark, arrival_path, max_files)))
    return start(last, name, output_mode="update", checkpoint=checkpoint, trigger=trigger,
                 foreach_batch=changelog_writer(changelog_path, transit.SLOT))


def board_table_streams(spark: SparkSession, turnstile_path: str, arrival_path: str, tables_path: str,
                        name: str = "board", checkpoint: str | None = None, max_files: int | None = None,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the two small tables behind the board, entries per station and trains per slot, up to date."""
    counts = transit.station_counts(transit.entries(_src(spark, turnstile_path, max_files)))
    slots = transit.last_slot_writes(transit.moves(_src(spark, arrival_path, max_files)))
    return [start(df, f"{name}_{table}", output_mode="update", trigger=trigger,
                  checkpoint=checkpoint and f"{checkpoint}/{table}",
                  foreach_batch=table_writer(f"{tables_path}/{table}", keys))
            for df, table, keys in ((counts, "counts", ["STATION_ID"]), (slots, "slots", transit.SLOT))]


def refresh_board(spark: SparkSession, stops: DataFrame, tables_path: str, board_path: str) -> DataFrame:
    """Replace the stored status board by one built from the tables of :func:`board_table_streams`.

    The tables have a row per station or slot, so a refresh costs the same however long the
    feeds are. Call it as often as the board must be renewed, from one place only.
    """
    counts = current_snapshot(spark, f"{tables_path}/counts")
    slots = current_snapshot(spark, f"{tables_path}/slots")
    if counts is None:
        counts = spark.createDataFrame([], "STATION_ID INT, COUNT BIGINT")
    if slots is None:
        slots = spark.createDataFrame([], "line STRING, station_id INT, direction STRING, train_id STRING")
    replace_snapshot(spark, transit.status_board(stops, slots.where(F.col("train_id").isNotNull()), counts), board_path)
    return current_snapshot(spark, board_path)


def checked_stream(rows: DataFrame, rejected: Column, path: str, rejected_path: str, name: str,
                   checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Write a stream of checked rows, those that ``rejected`` marks into an output of their own."""
    return start(rows, name, checkpoint=checkpoint, trigger=trigger,
                 foreach_batch=split_writer(path, rejected_path, rejected))


def hourly_windows_stream(spark: SparkSession, turnstile_path: str, out_path: str, name: str = "hourly_windows",
                          checkpoint: str | None = None, max_files: int | None = None,
                          delay: str = "3 hours", trigger: dict | None = None) -> StreamingQuery:
    """Entries per station and event-time hour, each window written once it is final.

    Records more than two hours behind their envelope time are dropped by a
    per-record rule (so the result does not depend on batch boundaries);
    the watermark ``delay`` must exceed those two hours plus the envelope
    disorder, so no kept record is ever behind the watermark.
    """
    ent = transit.entries(_src(spark, turnstile_path, max_files)).where(F.col("event_time").isNotNull())
    late = F.col("event_time") < F.col("timestamp") - F.expr("INTERVAL 2 HOURS")
    kept = ent.where(~late).withWatermark("event_time", delay)
    counts = (kept.groupBy("station_id", F.window("event_time", "1 hour"))
                  .agg(F.count(F.lit(1)).alias("entries"))
                  .select("station_id", F.col("window.start").alias("window_start"), "entries"))
    return start(counts, name, path=out_path, checkpoint=checkpoint, trigger=trigger, output_mode="append")


def capped_replay(spark: SparkSession, path: str, out_path: str, cap: int, rows_per_file: int,
                  name: str = "capped_replay", checkpoint: str | None = None) -> StreamingQuery:
    """Replay a topic folder with at most ``cap`` records per micro-batch.

    The file source limits batches by files, so the folder must hold files
    of at most ``rows_per_file`` records (write it with ``maxRecordsPerFile``);
    then ``cap // rows_per_file`` files per batch never exceed the cap.
    With a broker the same limit is ``maxOffsetsPerTrigger``.
    """
    if rows_per_file > cap:
        raise ValueError(f"a file of {rows_per_file} records exceeds the cap of {cap}")
    files = cap // rows_per_file
    src = read_log(spark, path, streaming=True, max_files_per_trigger=files)
    out = drop_copies(src).select("topic", "partition", "offset", "value")
    return start(out, name, path=out_path, checkpoint=checkpoint, trigger={"availableNow": True})


# ------------------------------------------------------------ application topics and ingest

def relay_stream(spark: SparkSession, log_path: str, topic: str, out_path: str, out_topic: str,
                 name: str, view: str | None = None, checkpoint: str | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Pass one topic's records through as text to another topic.

    With ``view`` the records are exposed under that SQL name and selected
    with ``SELECT key, value`` first.  Each relay has its own checkpoint.
    """
    from eventfold.plans.apps import as_text, view_query
    from eventfold.streaming.sinks import envelope
    rows = as_text(drop_copies(_src(spark, log_path, None, [topic]), watermark="1 hour"))
    if view:
        rows = view_query(rows, "SELECT key, value FROM {view}", view)
    return start(envelope(rows, out_topic), name, path=out_path, checkpoint=checkpoint, trigger=trigger)


def preview_stream(spark: SparkSession, log_path: str, topic: str, name: str, sink: str = "console",
                   checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Show a topic's records as text while they arrive (``console``, or ``memory`` as table ``name``)."""
    from eventfold.plans.apps import as_text
    rows = as_text(drop_copies(_src(spark, log_path, None, [topic]), watermark="1 hour"))
    return start(rows, name, sink=sink, checkpoint=checkpoint, trigger=trigger)


def visit_counts_stream(spark: SparkSession, log_path: str, name: str = "atm_visit_counts", sink: str = "memory",
                        checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Running visit counts per (ATM, location), emitted in update mode.

    A streaming aggregation cannot count distinct values, so the state is
    exact per (ATM, location) pair; :func:`visit_totals` turns the current
    pairs into visits and distinct locations per ATM.
    """
    from eventfold.plans.apps import as_text
    rows = as_text(drop_copies(_src(spark, log_path, None, ["bank.atm-visits"]))).where(F.col("key").isNotNull())
    per_pair = rows.groupBy(F.col("key").alias("atm"), F.col("value").alias("location")).agg(
        F.count(F.lit(1)).alias("n"))
    return start(per_pair, name, sink=sink, output_mode="update", checkpoint=checkpoint, trigger=trigger)


def visit_totals(pairs: DataFrame) -> DataFrame:
    """Visits and distinct non-null locations per ATM from the per-pair counts."""
    return pairs.groupBy("atm").agg(F.sum("n").alias("visits"), F.count("location").alias("locations"))


def upsert_stream(df: DataFrame, keys: list[str], order_by: list[str], changelog_path: str, name: str,
                  checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``df`` as an upsert table keyed by ``keys`` (last in ``order_by`` wins) and publish changes."""
    from eventfold.operators.keyed import latest_by_key
    table = latest_by_key(df, keys, order_by)
    return start(table, name, output_mode="update", checkpoint=checkpoint, trigger=trigger,
                 foreach_batch=changelog_writer(changelog_path, keys))


def dedup_stream(spark: SparkSession, log_path: str, out_path: str, name: str, delay: str = "1 hour",
                 checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Each record once; an id is remembered for ``delay`` after it has arrived."""
    rows = drop_copies(_src(spark, log_path, None), watermark=delay)
    return start(rows, name, path=out_path, checkpoint=checkpoint, trigger=trigger)


def log_files_stream(spark: SparkSession, folder: str, out_path: str, name: str = "log_ingest",
                     topic: str = "server.logs", checkpoint: str | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publish every line of each new finished log file once, in line order, as a keyless text record."""
    from eventfold.sources.files import read_log_files
    lines = read_log_files(spark, folder, streaming=True)
    out = lines.select("path", "line_no", F.lit(topic).alias("topic"), "value")
    return start(out, name, path=out_path, checkpoint=checkpoint, trigger=trigger)


def replay_stream(spark: SparkSession, log_path: str, out_path: str, name: str, start: str = "earliest",
                  checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Read a topic folder from its earliest or latest position.

    The start position applies only to a query without saved progress.
    For ``latest``, the last offset of every partition present at the first
    start is saved next to the checkpoint and only later records are read;
    a restart keeps both its progress and those marks.  A new checkpoint
    forces a full replay from the chosen start.
    """
    from eventfold import storage
    from eventfold.session import stream_checkpoint
    from eventfold.sources.logs import latest_positions, positions_after
    ckpt = checkpoint or stream_checkpoint(spark, name)
    src = _src(spark, log_path, None)
    if start == "latest":
        marks_path = storage.join(ckpt + "_start", "marks")
        if not storage.exists(spark, marks_path):
            latest_positions(read_log(spark, log_path)).write.mode("overwrite").parquet(marks_path)
        src = positions_after(src, spark.read.parquet(marks_path))
    out = drop_copies(src).select("topic", "partition", "offset", "value")
    return _start_to(out, name, out_path, ckpt, trigger)


def _start_to(df: DataFrame, name: str, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    # ``start`` is shadowed by the start-position argument inside replay_stream.
    return start(df, name, path=path, checkpoint=checkpoint, trigger=trigger)


__all__ = ["board_table_streams", "refresh_board", "checked_stream", "risk_join_stream", "risk_join_within_stream", "table_count_stream",
           "table_counts", "trips_stream", "milestone_stream", "archive_stream", "profile_history_stream", "daily_report_stream", "station_topics_stream", "turnstile_summary_stream", "slot_occupancy_stream", "hourly_windows_stream",
           "capped_replay", "relay_stream", "preview_stream", "visit_counts_stream", "visit_totals", "upsert_stream",
           "dedup_stream", "log_files_stream", "replay_stream"]
