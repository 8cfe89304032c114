"""Transit status: turnstile entries, train arrivals and the stops table.

Turnstile and arrival topics carry registry-framed Avro; the stops table is
the network (one row per platform stop).  The decoders here return one row
per record (copies removed), with a ``reason`` for records that do not
decode; the jobs below fold them into counts, slot tables and the board.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfold import schemas as S
from eventfold.functions import avro
from eventfold.functions.text import first_flag, map_codes, slug
from eventfold.operators.joins import events_before, flag_known
from eventfold.operators.keyed import count_by, latest_by_key
from eventfold.operators.sequences import carry_forward, seconds_between, sessions, with_previous
from eventfold.session import checkpointed, scratch_folder
from eventfold.sources.logs import drop_copies, read_log
from eventfold.sources.tables import log, table
from eventfold.streaming.sinks import current_snapshot, merge_snapshot, read_topics, topic_writer

# Line colours shown on the board.
LINE_COLORS = {"blue": "#1E90FF", "green": "#32CD32", "red": "#DC143C"}
# Display order of lines on the board.
LINE_ORDER = ["blue", "green", "red"]
# Topics of the transit feeds.
TURNSTILE_TOPIC = "metro.turnstile.entries.v1"
ARRIVAL_TOPIC_PREFIX = "metro.station.arrivals."
STATION_ENTRY_TOPIC_PREFIX = "metro.station.entries."
RIDER_LINES = ["blue", "green", "red"]
# Status of a train that does not run.
BROKEN_DOWN = "broken_down"
# What identifies a platform slot.
SLOT = ["line", "station_id", "direction"]


# ------------------------------------------------------------ decoding

def _decoded(raw: DataFrame, decode, cols: list[str]) -> DataFrame:
    """Keep each record once, then decode, so decoding runs over the whole width of the shuffle."""
    return decode(drop_copies(raw)).select(*cols)


def decode_turnstile(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One row per turnstile record: envelope position, event time, decoded fields, reason."""
    def decode(df):
        return avro.decode_frame(df, "value", S.TURNSTILE_VALUE_ID, S.TURNSTILE_VALUE, event_time=("key", S.TURNSTILE_KEY_ID))
    cols = ["topic", "partition", "offset", "timestamp", "event_time", "station_id", "station_name", "line", "reason"]
    return _decoded(raw, decode, cols + (["key", "value"] if keep_raw else []))


def decode_arrivals(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One row per arrival record, with the nullable previous slot."""
    def decode(df):
        return avro.decode_frame(df, "value", S.ARRIVAL_VALUE_ID, S.ARRIVAL_VALUE, event_time=("key", S.ARRIVAL_KEY_ID))
    fields = [name for name, _ in S.ARRIVAL_VALUE]
    cols = ["topic", "partition", "offset", "timestamp", "event_time", *fields, "reason"]
    return _decoded(raw, decode, cols + (["key", "value"] if keep_raw else []))


def entries(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Decoded turnstile entries only (reason null)."""
    return decode_turnstile(raw, keep_raw).where(F.col("reason").isNull())


def moves(raw: DataFrame) -> DataFrame:
    """Decoded arrivals only (reason null)."""
    return decode_arrivals(raw).where(F.col("reason").isNull())


def quarantine(decoded: DataFrame) -> DataFrame:
    """Records that did not decode, with their raw bytes (decode with ``keep_raw``)."""
    return decoded.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "key", "value")


def direction_ab(c: Column) -> Column:
    """Any direction other than exactly ``a`` means ``b``."""
    return F.when(c == "a", F.lit("a")).otherwise(F.lit("b"))


# ------------------------------------------------------------ counts

def station_counts(ent: DataFrame) -> DataFrame:
    """``STATION_ID, COUNT``: decoded entries per station over all lines."""
    return count_by(ent, ["station_id"], "COUNT").select(F.col("station_id").alias("STATION_ID"), "COUNT")


def station_table_counts(ent: DataFrame) -> DataFrame:
    """Counts over the feed as a table keyed by message key: a repeated key replaces its row."""
    standing = latest_by_key(ent, ["key"], S.LOG_ORDER, ["station_id"])
    return station_counts(standing)


def moved_counts(records: DataFrame) -> DataFrame:
    """How counts of the keyed table change: -1 at the station a key has left, 1 at its new one.

    ``records`` has a row per key, with all its records so far as an array of structs of
    ``record`` (in ``LOG_ORDER``), ``station_id`` and ``arrived``. The latest arrivals are new;
    before them, the last of the others stood.
    """
    newest = F.array_max(F.transform("records", lambda r: r["arrived"]))
    before = F.array_max(F.filter("records", lambda r: r["arrived"] < newest))["station_id"]
    now = F.array_max("records")["station_id"]
    changes = F.array(F.struct(before.alias("station_id"), F.lit(-1).alias("change")),
                      F.struct(now.alias("station_id"), F.lit(1).alias("change")))
    rows = records.select(F.inline(changes)).where(F.col("station_id").isNotNull())
    return rows.groupBy("station_id").agg(F.sum("change").alias("change")).where(F.col("change") != 0)


def station_line_counts(ent: DataFrame) -> DataFrame:
    return count_by(ent, ["station_id", "line"], "entries")


def hourly_windows(ent: DataFrame, late_after: str = "2 hours") -> tuple[DataFrame, DataFrame]:
    """(entries per station and event-time hour, late records per station).

    A record is late when its event time is more than ``late_after`` before
    its envelope timestamp.
    """
    e = ent.where(F.col("event_time").isNotNull())
    late = F.col("event_time") < F.col("timestamp") - F.expr(f"INTERVAL {late_after}")
    kept = e.where(~late)
    counts = (kept.groupBy("station_id", F.window("event_time", "1 hour").start.alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("entries")))
    late_counts = e.where(late).groupBy("station_id").agg(F.count(F.lit(1)).alias("late_records"))
    return counts, late_counts


def top_stations(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with most entries, ties by id; a top-k report."""
    top = summary.orderBy(F.col("COUNT").desc(), F.col("STATION_ID").asc()).limit(k)
    w = Window.orderBy(F.col("COUNT").desc(), F.col("STATION_ID").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col("STATION_ID").alias("station_id"), F.col("COUNT").alias("entries"))


# ------------------------------------------------------------ stations

def stop_lines(stops: DataFrame, otherwise: str | None = "green") -> Column:
    """A stop's line: its first true flag in the order red, blue, green."""
    return first_flag([("red", F.col("red")), ("blue", F.col("blue")), ("green", F.col("green"))], otherwise)


def stations(stops: DataFrame) -> DataFrame:
    """One labelled row per station, from its stop with the largest stop_id."""
    labelled = stops.withColumn("line", stop_lines(stops))
    return latest_by_key(labelled, ["station_id"], ["stop_id"], ["station_name", "order", "line"]).select(
        "station_id", "station_name", "order", "line")


def board_stations(stops: DataFrame) -> DataFrame:
    """One row per (first-flag line, station) with name and order of its largest stop."""
    labelled = stops.withColumn("line", stop_lines(stops))
    return latest_by_key(labelled, ["line", "station_id"], ["stop_id"], ["station_name", "order"])


def line_membership(stops: DataFrame) -> DataFrame:
    """Every stop on every line whose flag is set (none for no flag)."""
    unpivoted = stops.select("stop_id", "station_id", F.inline(F.array(
        *[F.struct(F.lit(l).alias("line"), F.col(l).alias("_on")) for l in ["blue", "green", "red"]])))
    return unpivoted.where(F.col("_on")).select("stop_id", "station_id", "line")


def route_layout(stops: DataFrame) -> DataFrame:
    """Per line, each station's position and its neighbours in directions a and b."""
    m = line_membership(stops).join(stops.select("stop_id", "order"), "stop_id")
    per_station = m.groupBy("line", "station_id").agg(F.min("order").alias("order"))
    w = Window.partitionBy("line").orderBy(F.col("order").asc_nulls_last(), F.col("station_id"))
    return per_station.select(
        "line", "station_id", F.row_number().over(w).cast("int").alias("position"),
        F.lag("station_id").over(w).alias("prev_station_id"),
        F.lead("station_id").over(w).alias("next_station_id"))


def first_seen_route(stops: DataFrame) -> DataFrame:
    """Per line, distinct stations in first-seen order of their stops."""
    m = line_membership(stops).join(stops.select("stop_id", "order", "stop_name"), "stop_id")
    firsts = (m.groupBy("line", "station_id")
               .agg(F.min_by(F.struct("stop_id", "stop_name", "order"),
                             F.struct(F.coalesce(F.col("order").isNull(), F.lit(False)), "order", "stop_id"))
                    .alias("_f")))
    w = Window.partitionBy("line").orderBy(F.col("_f.order").asc_nulls_last(), F.col("_f.stop_id"))
    return firsts.select("line", "station_id", F.row_number().over(w).cast("int").alias("seq"),
                         F.col("_f.stop_id").alias("first_stop_id"), F.col("_f.stop_name").alias("station_name"))


# ------------------------------------------------------------ slots and board

def slot_writes(mv: DataFrame) -> DataFrame:
    """Each move as up to two slot writes: clear the previous slot (phase 0), then set (phase 1)."""
    clear = F.when(F.col("prev_station_id").isNotNull() & F.col("prev_direction").isNotNull(),
                   F.struct(F.col("prev_station_id").alias("station_id"),
                            direction_ab(F.col("prev_direction")).alias("direction"),
                            F.lit(None).cast("string").alias("train_id"), F.lit(0).alias("phase")))
    put = F.struct(F.col("station_id").alias("station_id"), direction_ab(F.col("direction")).alias("direction"),
                   F.col("train_id").alias("train_id"), F.lit(1).alias("phase"))
    writes = F.filter(F.array(clear, put), lambda w: w.isNotNull())
    return mv.select("line", *S.LOG_ORDER, F.inline(writes))


def last_slot_writes(mv: DataFrame) -> DataFrame:
    """The last write of each slot; a cleared slot has no ``train_id``."""
    return latest_by_key(slot_writes(mv), SLOT, [*S.LOG_ORDER, "phase"], ["train_id"])


def slot_occupancy(mv: DataFrame) -> DataFrame:
    """Train holding each (line, station, direction) slot: the slot's last write, if it is a set."""
    return last_slot_writes(mv).where(F.col("train_id").isNotNull())


def status_board(stops: DataFrame, slots: DataFrame, summary: DataFrame) -> DataFrame:
    """The board: per (line, station) colour, name, trains per direction and entries."""
    st = board_stations(stops)
    trains = slots.groupBy("line", "station_id").agg(
        F.max(F.when(F.col("direction") == "a", F.col("train_id"))).alias("train_a"),
        F.max(F.when(F.col("direction") == "b", F.col("train_id"))).alias("train_b"))
    counts = summary.select(F.col("STATION_ID").cast("bigint").alias("station_id"), F.col("COUNT").alias("entries"))
    board = (st.join(trains, ["line", "station_id"], "left")
               .join(counts, ["station_id"], "left"))
    return board.select(
        "line", map_codes(F.col("line"), LINE_COLORS).alias("color_code"), "station_id", "station_name", "order",
        F.coalesce("train_a", F.lit("---")).alias("train_a"), F.coalesce("train_b", F.lit("---")).alias("train_b"),
        F.coalesce("entries", F.lit(0).cast("bigint")).alias("entries"))


def display_order(board: DataFrame) -> DataFrame:
    """Board rows with their 1-based display position (blue, green, red; then order, station)."""
    rank = F.array_position(F.array(*[F.lit(x) for x in LINE_ORDER]), F.col("line"))
    # The board has one row per network station, so one ordered window is small.
    w = Window.orderBy(rank, F.col("order").asc_nulls_last(), F.col("station_id"))
    return board.withColumn("position", F.row_number().over(w).cast("int"))


# ------------------------------------------------------------ trains

def latest_train_status(mv: DataFrame) -> DataFrame:
    last = latest_by_key(mv, ["train_id"], S.LOG_ORDER, ["line", "station_id", "direction", "train_status", "timestamp"])
    return last.withColumnRenamed("timestamp", "seen_at")


def travel_times(mv: DataFrame, max_seconds: float = 3600.0) -> DataFrame:
    """Segment travel times from consecutive arrivals of each train."""
    order = ["event_time", "topic", "partition", "offset"]
    m = mv.where(F.col("event_time").isNotNull())
    prev = with_previous(m, ["train_id"], order, ["station_id", "event_time"], prefix="_p_")
    trips = (prev.where(F.col("prev_station_id") == F.col("_p_station_id"))
                 .withColumn("seconds", seconds_between(F.col("event_time"), F.col("_p_event_time")))
                 .where((F.col("seconds") >= 0) & (F.col("seconds") <= max_seconds)))
    return (trips.groupBy("line", F.col("_p_station_id").alias("from_station"), F.col("station_id").alias("to_station"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("seconds").alias("min_s"), F.max("seconds").alias("max_s"),
                      F.median("seconds").alias("median_s")))


def headways(mv: DataFrame) -> DataFrame:
    """Time between successive arrivals per platform (line, station, direction)."""
    m = (mv.where(F.col("event_time").isNotNull())
           .withColumn("direction", direction_ab(F.col("direction"))))
    keys = ["line", "station_id", "direction"]
    prev = with_previous(m, keys, ["event_time", "topic", "partition", "offset"], ["event_time"], prefix="_p_")
    gaps = prev.where(F.col("_p_event_time").isNotNull()).withColumn(
        "gap", seconds_between(F.col("event_time"), F.col("_p_event_time")))
    return gaps.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_gaps"), F.avg("gap").alias("avg_headway_s"),
                                   F.max("gap").alias("max_headway_s"))


def trips(mv: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Each train's arrivals split into trips at idle gaps over ``idle_seconds``."""
    m = mv.where(F.col("event_time").isNotNull())
    s = sessions(m, ["train_id"], "event_time", idle_seconds, order_by=["event_time", "topic", "partition", "offset"])
    return (s.groupBy("train_id", "session_start")
             .agg(F.min("event_time").alias("trip_start"), F.max("event_time").alias("trip_end"),
                  F.count(F.lit(1)).alias("arrivals"), F.count_distinct("station_id").alias("stations"))
             .drop("session_start"))


def breakdowns(mv: DataFrame) -> DataFrame:
    """Each unbroken run of a train's arrivals with the status ``broken_down``.

    ``ended_at`` is the train's next arrival after the run, null while there is none.
    """
    order = ["event_time", "topic", "partition", "offset"]
    m = with_previous(mv.where(F.col("event_time").isNotNull()), ["train_id"], order, ["train_status"], prefix="_p_")
    broken = F.col("train_status") == BROKEN_DOWN
    was = F.coalesce(F.col("_p_train_status") == BROKEN_DOWN, F.lit(False))
    # Only the arrivals of a run and the one after it are of use from here on.
    m = m.withColumn("_start", F.when(broken & ~was, F.struct(*order, "line"))).where(broken | was)
    runs = carry_forward(m, ["train_id"], order, "_start")
    found = runs.groupBy("train_id", "_start").agg(F.count_if(broken).alias("arrivals"),
                                                   F.max(F.when(~broken, F.col("event_time"))).alias("ended_at"))
    return found.select("_start.topic", "_start.partition", "_start.offset", "train_id", "_start.line",
                        F.col("_start.event_time").alias("started_at"), "ended_at", "arrivals")


def riders_meanwhile(stops: DataFrame, ent: DataFrame) -> DataFrame:
    """Breakdowns with the number of riders who entered on their line before they ended."""
    times = F.array(F.struct(F.col("started_at").alias("event_time"), F.lit(-1).alias("sign")),
                    F.struct(F.col("ended_at").alias("event_time"), F.lit(1).alias("sign")))
    points = stops.select(*stops.columns, F.inline(times))
    entered = ent.where(F.col("event_time").isNotNull()).select("line", "event_time")
    counted = events_before(points, entered, "event_time", ["line"], few_points=True)
    riders = F.when(F.col("ended_at").isNotNull(), F.sum(F.col("before") * F.col("sign")))
    return counted.groupBy(*stops.columns).agg(riders.alias("riders"))


# ------------------------------------------------------------ merge, routing, fan-out

def merge_feeds(station_rows: DataFrame, arrivals: DataFrame, turnstile: DataFrame) -> DataFrame:
    """Union of the three differently shaped feeds by column name."""
    cols = ["feed", "topic", "partition", "offset", "station_id", "station_name", "line", "train_id", "direction"]
    st = station_rows.select(F.lit("station").alias("feed"), F.col("station_id").cast("bigint"), "station_name", "line")
    ar = arrivals.select(F.lit("arrival").alias("feed"), "topic", "partition", "offset",
                         F.col("station_id").cast("bigint"), "line", "train_id", "direction")
    tu = turnstile.select(F.lit("turnstile").alias("feed"), "topic", "partition", "offset",
                          F.col("station_id").cast("bigint"), "station_name", "line")
    merged = st.unionByName(ar, allowMissingColumns=True).unionByName(tu, allowMissingColumns=True)
    return merged.select(*cols)


def route_messages(arrivals: DataFrame, turnstile: DataFrame) -> DataFrame:
    """Route by topic, then keep only the rider lines; everything else is discarded."""
    both = (arrivals.select("topic", "partition", "offset", "line", "station_id")
            .unionByName(turnstile.select("topic", "partition", "offset", "line", "station_id")))
    route = (F.when(F.col("topic").startswith(ARRIVAL_TOPIC_PREFIX), F.lit("arrival"))
              .when(F.col("topic") == TURNSTILE_TOPIC, F.lit("turnstile")))
    return (both.withColumn("route", route)
                .where(F.col("route").isNotNull() & F.col("line").isin(*RIDER_LINES))
                .select("topic", "partition", "offset", "route", "line", "station_id"))


def per_station_topics(ent: DataFrame) -> DataFrame:
    """Each entry with the topic named after its station and its re-encoded Avro frame."""
    return ent.select("topic", "partition", "offset",
                      F.concat(F.lit(STATION_ENTRY_TOPIC_PREFIX), slug(F.col("station_name"))).alias("out_topic"),
                      "station_id", "line",
                      avro.encode_frame(S.TURNSTILE_VALUE_ID, S.TURNSTILE_VALUE).alias("value"))


#: A record of a per-station topic: the Avro frame, and which record it was made of.
STATION_RECORD = "source_topic STRING, source_partition INT, source_offset BIGINT, value BINARY, topic STRING"


def station_records(ent: DataFrame) -> DataFrame:
    """Entries as records of their per-station topics."""
    return per_station_topics(ent).select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), "value", F.col("out_topic").alias("topic"))


def check_station_topics(ent: DataFrame, published: DataFrame) -> DataFrame:
    """Entries and stations per published topic, and entries that are missing there or repeated."""
    source = ["source_topic", "source_partition", "source_offset"]
    found = avro.decode_frame(published, "value", S.TURNSTILE_VALUE_ID, S.TURNSTILE_VALUE).select(
        "topic", *source, "station_id", F.lit(1).alias("copies"))
    wanted = station_records(ent).select("topic", *source, F.lit(None).cast("int").alias("station_id"), F.lit(0).alias("copies"))
    # Nearly every record is a group of its own, so counting before the shuffle would only fill memory.
    parts = int(ent.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_record = found.unionByName(wanted).repartition(parts, "topic", *source).groupBy("topic", *source).agg(
        F.sum("copies").alias("copies"), F.max("station_id").alias("station_id"))
    return per_record.groupBy(F.col("topic").alias("out_topic")).agg(
        F.sum("copies").alias("entries"), F.count_distinct("station_id").alias("stations"),
        F.count_if(F.col("copies") == 0).alias("lost"),
        F.sum(F.greatest(F.col("copies") - 1, F.lit(0))).alias("repeated"))


def encode_entries(ent: DataFrame) -> DataFrame:
    """Typed entries back to framed Avro keys and values."""
    e = ent.where(F.col("event_time").isNotNull())
    return e.select("topic", "partition", "offset",
                    avro.encode_frame(S.TURNSTILE_KEY_ID, [("ms", "long")], {"ms": F.unix_millis("event_time")})
                    .alias("key"),
                    avro.encode_frame(S.TURNSTILE_VALUE_ID, S.TURNSTILE_VALUE).alias("value"))


def lag_report(turnstile_raw: DataFrame, arrival_raw: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per topic: records whose key decodes, those more than ``late_seconds`` behind, largest lag."""
    t = avro.decode_event_time(turnstile_raw.select(*S.RECORD_ID, "timestamp", "key"), "key", S.TURNSTILE_KEY_ID)
    a = avro.decode_event_time(arrival_raw.select(*S.RECORD_ID, "timestamp", "key"), "key", S.ARRIVAL_KEY_ID)
    both = drop_copies(t.drop("key").unionByName(a.drop("key"))).where(F.col("event_time").isNotNull())
    lag = seconds_between(F.col("timestamp"), F.col("event_time"))
    return (both.withColumn("lag", lag).groupBy("topic")
                .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("lag") > late_seconds).alias("late_records"),
                     F.max("lag").alias("max_lag_s")))


# ------------------------------------------------------------ jobs over a dataset folder

def turnstile_avro_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed turnstile rows with a reason for records that do not decode."""
    return decode_turnstile(log(spark, base_dir, "turnstile_log")).select(
        "topic", "partition", "offset", "event_time", "station_id", "station_name", "line", "reason")


def arrival_avro_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed arrival rows with a reason for records that do not decode."""
    return decode_arrivals(log(spark, base_dir, "arrival_log")).drop("timestamp")


def turnstile_avro_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded entries encoded again as framed Avro keys and values."""
    return encode_entries(entries(log(spark, base_dir, "turnstile_log")))


def turnstile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries per station over all lines."""
    return station_counts(entries(log(spark, base_dir, "turnstile_log")))


def turnstile_table_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries per station with the feed read as a table keyed by message key."""
    raw = log(spark, base_dir, "turnstile_log")
    decode = lambda df: avro.decode_frame(df, "value", S.TURNSTILE_VALUE_ID, S.TURNSTILE_VALUE)
    ent = _decoded(raw, decode, ["key", *S.LOG_ORDER, "station_id", "reason"]).where(F.col("reason").isNull())
    return station_table_counts(ent)


def turnstile_counts_by_station_line(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_line_counts(entries(log(spark, base_dir, "turnstile_log")))


def turnstile_hourly_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries per station and event-time hour, late records left out."""
    return hourly_windows(entries(log(spark, base_dir, "turnstile_log")))[0]


def top_stations_by_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_stations(turnstile_summary(spark, base_dir))


def redelivered_record_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each turnstile record once with its number of copies."""
    raw = log(spark, base_dir, "turnstile_log")
    return (raw.groupBy(*S.RECORD_ID)
               .agg(F.any_value("key").alias("key"), F.any_value("value").alias("value"),
                    F.any_value("timestamp").alias("timestamp"), F.count(F.lit(1)).cast("int").alias("copies"))
               .select("key", "value", "topic", "partition", "offset", "timestamp", "copies"))


def rate_limited_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rider-entry topic, every record once (batch form of the capped replay)."""
    return drop_copies(log(spark, base_dir, "turnstile_log")).select("topic", "partition", "offset", "value")


def turnstile_topic_per_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_station_topics(entries(log(spark, base_dir, "turnstile_log"))).drop("value")


def stop_line_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_membership(table(spark, base_dir, "stops"))


def station_route_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_layout(table(spark, base_dir, "stops"))


def route_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_seen_route(table(spark, base_dir, "stops"))


def train_slot_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return slot_occupancy(moves(log(spark, base_dir, "arrival_log"))).select(
        "line", "station_id", "direction", "train_id")


def status_board_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The status board from stops, arrivals and entries."""
    return status_board(table(spark, base_dir, "stops"), train_slot_occupancy(spark, base_dir),
                        turnstile_summary(spark, base_dir))


def board_display_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return display_order(status_board_job(spark, base_dir))


def arrival_station_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded arrivals flagged known when (line, station) is on the board."""
    mv = moves(log(spark, base_dir, "arrival_log")).drop("timestamp", "event_time", "reason")
    keys = board_stations(table(spark, base_dir, "stops")).select("line", "station_id")
    return flag_known(mv, keys, ["line", "station_id"]).select(
        "topic", "partition", "offset", "station_id", "train_id", "direction", "line", "train_status",
        "prev_station_id", "prev_direction", "known")


def train_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_train_status(moves(log(spark, base_dir, "arrival_log")))


def _timed_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals with an event time, decoded once for jobs that read them several times."""
    mv = moves(log(spark, base_dir, "arrival_log")).where(F.col("event_time").isNotNull())
    return checkpointed(mv.drop("timestamp", "reason", "train_status", "prev_direction"))


def segment_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return travel_times(_timed_moves(spark, base_dir))


def arrival_headways(spark: SparkSession, base_dir: str) -> DataFrame:
    return headways(_timed_moves(spark, base_dir))


def train_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips(_timed_moves(spark, base_dir))


def transit_feed_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_feeds(stations(table(spark, base_dir, "stops")), moves(log(spark, base_dir, "arrival_log")),
                       entries(log(spark, base_dir, "turnstile_log")))


def transit_message_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_messages(moves(log(spark, base_dir, "arrival_log")), entries(log(spark, base_dir, "turnstile_log")))


def station_topic_entry_counts(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Publish every entry to the topic of its station, and compare the written topics with the source."""
    path = path or scratch_folder(spark, "station_topics")
    ent = entries(log(spark, base_dir, "turnstile_log"))
    topic_writer(path)(station_records(ent), 0)
    return check_station_topics(ent, read_topics(spark, path, STATION_RECORD))


def breakdown_rider_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every train breakdown with the riders who entered stations of its line meanwhile."""
    mv = moves(log(spark, base_dir, "arrival_log")).select(*S.RECORD_ID, "event_time", "train_id", "line", "train_status")
    mv = checkpointed(mv)  # read several times
    return riders_meanwhile(checkpointed(breakdowns(mv)), entries(log(spark, base_dir, "turnstile_log")))


def late_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return lag_report(log(spark, base_dir, "turnstile_log"), log(spark, base_dir, "arrival_log"))


def arrival_topics_by_pattern(spark: SparkSession, base_dir: str,
                              pattern: str = r"^metro\.station\.arrivals\..*$") -> DataFrame:
    """Records of every arrival topic whose whole name matches ``pattern``."""
    raw = read_log(spark, os.path.join(base_dir, "arrival_log.parquet"), topic_pattern=pattern)
    return drop_copies(raw).select("topic", "partition", "offset", "timestamp", "value")


def _label_arrivals(batches):
    """A caller-side function: readable labels for station arrivals (pandas, per batch)."""
    for b in batches:
        status = b["train_status"].fillna("").str.replace("_", " ").str.title()
        place = b["station_name"].fillna("unknown station")
        b = b.assign(label=b["line"].fillna("").str.upper() + " " + b["train_id"].fillna("") + " " + status + " at " + place)
        yield b[["station_id", "topic", "partition", "offset", "train_id", "line", "label"]]


def station_stream_user_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals with their station's name, re-keyed by station and passed through a caller's own pandas function."""
    from eventfold.streaming.runner import process
    mv = moves(log(spark, base_dir, "arrival_log")).select(
        "station_id", "topic", "partition", "offset", "train_id", "line", "train_status")
    mv = mv.join(stations(table(spark, base_dir, "stops")).select("station_id", "station_name"), "station_id", "left")
    schema = ("station_id INT, topic STRING, partition INT, offset BIGINT, train_id STRING, line STRING, "
              "label STRING")
    return process(mv, _label_arrivals, schema, by=["station_id"], spread=["partition", "offset"])


def board_snapshot_merge(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge the current board into a stored table keyed by (line, station_id) and return that table.

    Changed rows replace stored ones, no row is ever removed, and a refresh
    without changes writes nothing.  Without ``target`` a fresh table under
    the session's checkpoint folder is used.
    """
    path = target or scratch_folder(spark, "tables")
    merge_snapshot(spark, status_board_job(spark, base_dir), path, ["line", "station_id"])
    return current_snapshot(spark, path)


# ------------------------------------------------------------ DuckDB SQL stating the same results over the raw tables

# One row per station from its largest stop, labelled by first true flag.
STATION_TABLE_SQL = """
SELECT station_id, station_name, "order",
       CASE WHEN red THEN 'red' WHEN blue THEN 'blue' ELSE 'green' END AS line
FROM stops
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY stop_id DESC) = 1
"""

_MEMBERSHIP_SQL = """
SELECT stop_id, station_id, 'blue' AS line, "order", stop_name FROM stops WHERE blue
UNION ALL SELECT stop_id, station_id, 'green', "order", stop_name FROM stops WHERE green
UNION ALL SELECT stop_id, station_id, 'red', "order", stop_name FROM stops WHERE red
"""

# Every stop on every line whose flag is set.
STOP_LINE_MEMBERSHIP_SQL = f"SELECT stop_id, station_id, line FROM ({_MEMBERSHIP_SQL})"

# Position and neighbours of each station along each line.
ROUTE_NEIGHBOURS_SQL = f"""
WITH s AS (SELECT line, station_id, min("order") AS o FROM ({_MEMBERSHIP_SQL}) GROUP BY line, station_id)
SELECT line, station_id, CAST(row_number() OVER w AS INTEGER) AS position,
       lag(station_id) OVER w AS prev_station_id, lead(station_id) OVER w AS next_station_id
FROM s WINDOW w AS (PARTITION BY line ORDER BY o NULLS LAST, station_id)
"""

# Distinct stations of each line in first-seen order of their stops.
ROUTE_FIRST_SEEN_SQL = f"""
WITH f AS (SELECT * FROM ({_MEMBERSHIP_SQL})
           QUALIFY row_number() OVER (PARTITION BY line, station_id ORDER BY "order" NULLS LAST, stop_id) = 1)
SELECT line, station_id,
       CAST(row_number() OVER (PARTITION BY line ORDER BY "order" NULLS LAST, stop_id) AS INTEGER) AS seq,
       stop_id AS first_stop_id, stop_name AS station_name
FROM f
"""

# Each record of the rider-entry log once, with its number of copies.
REDELIVERED_SQL = """
SELECT any_value(key) AS key, any_value(value) AS value, topic, "partition", "offset",
       timezone('UTC', any_value("timestamp")) AS "timestamp", CAST(count(*) AS INTEGER) AS copies
FROM turnstile_log GROUP BY topic, "partition", "offset"
"""

# Every rider-entry record once.
REPLAY_SQL = 'SELECT DISTINCT topic, "partition", "offset", value FROM turnstile_log'

# Records of every arrival topic whose whole name matches the pattern.
ARRIVAL_TOPICS_SQL = """
SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value
FROM arrival_log WHERE regexp_full_match(topic, 'metro\\.station\\.arrivals\\..*')
"""
