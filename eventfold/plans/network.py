"""The station network as trains actually run it, learned from arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfold.operators.graph import components, hops_from, list_ranks, shortest_paths
from eventfold.plans.transit import direction_ab, moves, segment_travel_times, top_stations, turnstile_summary
from eventfold.session import checkpointed
from eventfold.sources.tables import log


def links(mv: DataFrame) -> DataFrame:
    """Distinct observed links between consecutive stations (undirected, any line)."""
    e = mv.where(F.col("prev_station_id").isNotNull()).select(
        F.least("prev_station_id", "station_id").alias("src"), F.greatest("prev_station_id", "station_id").alias("dst"))
    return e.distinct()


def link_vertices(mv: DataFrame) -> DataFrame:
    ids = mv.select(F.col("station_id").alias("id")).unionByName(
        mv.where(F.col("prev_station_id").isNotNull()).select(F.col("prev_station_id").alias("id")))
    return ids.distinct()


def observed_pairs(mv: DataFrame) -> DataFrame:
    """Distinct (station, previous station) pairs, computed once and checkpointed.

    Links and stations are both derived from this small table, so the
    arrival feed is decoded a single time.
    """
    return checkpointed(mv.select("station_id", "prev_station_id").distinct())


def network_components(mv: DataFrame) -> DataFrame:
    """Each station with its component (smallest reachable id) and the component's size."""
    pairs = observed_pairs(mv)
    labels = components(link_vertices(pairs), links(pairs))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").cast("int").alias("station_id"),
                                                  F.col("component").cast("int").alias("component"), "size")


def hops(mv: DataFrame, source: DataFrame) -> DataFrame:
    """Hop distance of every station reachable from the source station."""
    d = hops_from(source, links(observed_pairs(mv)))
    return d.select(F.col("id").cast("int").alias("station_id"), F.col("hops").cast("int").alias("hops"))


def learned_routes(mv: DataFrame) -> DataFrame:
    """Each line's station order rebuilt from train moves alone.

    A move that keeps its direction says which station follows which:
    travelling ``b``, the new station follows the previous one; travelling
    ``a``, it precedes it.  Per line and station the most observed
    follower is ``next_station_id`` (ties to the smaller id) and the most
    observed predecessor ``prev_station_id``.  ``position`` is the place in
    the order of distance from the line's end.  Where a line branches, the
    station that its predecessor mostly leads to comes first; stations on a
    loop come last.  So every station of a line has a position of its own.
    """
    m = mv.where(F.col("prev_station_id").isNotNull() & F.col("prev_direction").isNotNull()
                 & (direction_ab(F.col("direction")) == direction_ab(F.col("prev_direction"))))
    b = direction_ab(F.col("direction")) == "b"
    follows = m.select("line",
                       F.when(b, F.col("prev_station_id")).otherwise(F.col("station_id")).alias("from_station"),
                       F.when(b, F.col("station_id")).otherwise(F.col("prev_station_id")).alias("to_station"))
    follows = follows.where(F.col("from_station") != F.col("to_station"))
    counts = follows.groupBy("line", "from_station", "to_station").agg(F.count(F.lit(1)).alias("n"))
    counts = checkpointed(counts)  # the feed is decoded once
    nxt = counts.groupBy("line", F.col("from_station").alias("station_id")).agg(
        F.max_by("to_station", F.struct("n", -F.col("to_station"))).alias("next_station_id"))
    prv = counts.groupBy("line", F.col("to_station").alias("station_id")).agg(
        F.max_by("from_station", F.struct("n", -F.col("from_station"))).alias("prev_station_id"))
    stations = nxt.select("line", "station_id").unionByName(prv.select("line", "station_id")).distinct()
    table = stations.join(nxt, ["line", "station_id"], "left").join(prv, ["line", "station_id"], "left")
    # Rank stations from the line ends along prev_station_id by pointer doubling.
    ranks = list_ranks(table, ["line"], "station_id", "prev_station_id")
    main = nxt.select("line", F.col("station_id").alias("prev_station_id"), F.col("next_station_id").alias("_main"))
    order = Window.partitionBy("line").orderBy(  # the stations of a line, not its moves
        F.col("rank").asc_nulls_last(), F.coalesce(F.col("_main") != F.col("station_id"), F.lit(False)), "station_id")
    return (table.join(ranks, ["line", "station_id"], "left").join(main, ["line", "prev_station_id"], "left")
            .select("line", "station_id", F.row_number().over(order).alias("position"), "prev_station_id", "next_station_id"))


def journey_times(segments: DataFrame) -> DataFrame:
    """The least time between every two stations with a connection, changing lines at will.

    ``segments`` has the typical time of each link. Times are added in microseconds, so they
    stay exact.
    """
    links = segments.select(F.col("from_station").alias("src"), F.col("to_station").alias("dst"),
                            F.round(F.col("median_s") * 1e6).cast("bigint").alias("cost"))
    return shortest_paths(links).select(F.col("src").cast("int").alias("from_station"), F.col("dst").cast("int").alias("to_station"),
                                        (F.col("cost") / 1e6).alias("seconds"))


# ------------------------------------------------------------ jobs over a dataset folder

def journey_time_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortest typical travel time between every two stations."""
    return journey_times(segment_travel_times(spark, base_dir))


def station_network_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return network_components(moves(log(spark, base_dir, "arrival_log")))


def hops_from_busiest_station(spark: SparkSession, base_dir: str) -> DataFrame:
    busiest = top_stations(turnstile_summary(spark, base_dir), 1).select(F.col("station_id").alias("id"))
    return hops(moves(log(spark, base_dir, "arrival_log")), busiest)


def route_from_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return learned_routes(moves(log(spark, base_dir, "arrival_log")))
