"""Tables published as keyed changelogs, and the status board rebuilt from them.

A changelog holds JSON records, and the last one of a key is its current row. A consumer that
starts anew reads the changelog and needs none of the raw feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold import storage
from eventfold.plans import transit
from eventfold.plans.ingest import increment
from eventfold.session import scratch_folder
from eventfold.sources.tables import log, table
from eventfold.streaming.sinks import changelog_writer, read_changelog

STATION_ROW = "station_id BIGINT, station_name STRING, `order` INT, line STRING"
SLOT_ROW = "line STRING, station_id INT, direction STRING, train_id STRING"
COUNT_ROW = "STATION_ID INT, COUNT BIGINT"


def publish_new_stops(spark: SparkSession, stops: DataFrame, path: str) -> None:
    """Publish the stations of all stops whose id is above those published before.

    A batch is named after its largest stop id. One that was cut off does not count, so its
    stops are published again, and the later records win.
    """
    batches = [name for name in storage.list_names(spark, path) if name.startswith("batch_id=")]
    done = [int(name.partition("=")[2]) for name in batches if storage.exists(spark, storage.join(path, name, "_SUCCESS"))]
    mark, upto = max(done, default=None), stops.agg(F.max("stop_id")).first()[0]
    if upto is not None and (mark is None or upto > mark):
        changelog_writer(path, ["station_id"])(transit.stations(increment(stops, "stop_id", mark, upto)), upto)


def published_stations(spark: SparkSession, path: str) -> DataFrame:
    """The station table behind the changelog of :func:`publish_new_stops`."""
    return read_changelog(spark, path, STATION_ROW, ["station_id"])


def replayed_board(stops: DataFrame, slots_path: str, counts_path: str) -> DataFrame:
    """The status board with trains and entries from their changelogs alone.

    The changelogs are those of the live jobs ``slot_occupancy_stream`` and
    ``turnstile_summary_stream``. A slot that was cleared last has no train.
    """
    spark = stops.sparkSession
    slots = read_changelog(spark, slots_path, SLOT_ROW, transit.SLOT).where(F.col("train_id").isNotNull())
    return transit.status_board(stops, slots, read_changelog(spark, counts_path, COUNT_ROW, ["STATION_ID"]))


# ------------------------------------------------------------ jobs over a dataset folder

def station_table(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """One labelled row per station, published as a changelog and read back from it."""
    path = path or scratch_folder(spark, "station_changelog")
    publish_new_stops(spark, table(spark, base_dir, "stops"), path)
    return published_stations(spark, path)


def board_changelog_replay(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Publish the changes of slots and counts, and rebuild the status board from what was published."""
    path = path or scratch_folder(spark, "board_changelogs")
    slots_path, counts_path = storage.join(path, "slots"), storage.join(path, "counts")
    slots = transit.last_slot_writes(transit.moves(log(spark, base_dir, "arrival_log")))
    changelog_writer(slots_path, transit.SLOT)(slots, 0)
    changelog_writer(counts_path, ["STATION_ID"])(transit.turnstile_summary(spark, base_dir), 0)
    return replayed_board(table(spark, base_dir, "stops"), slots_path, counts_path)


__all__ = ["board_changelog_replay", "publish_new_stops", "published_stations", "replayed_board", "station_table"]
