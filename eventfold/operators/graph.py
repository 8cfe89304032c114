"""Graph jobs over edge DataFrames: connected components, hop distances
and ranks along linked lists.

All iterate joins until nothing changes.  Each round's result is written
with a reliable ``checkpoint()`` under the session's checkpoint folder,
which keeps the plan from growing with the number of rounds (a round reads
the previous one twice, so an unchecked plan would double every round) and
lets a lost executor recompute only the current round.  The only values
brought to the driver are per-round counts.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.session import checkpointed


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, distinct, without self loops."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest vertex id reachable from each vertex.

    Each round, every vertex points to its smallest neighbour if that is smaller than
    itself. All vertices that lead to one root become a single vertex, and edges within it
    vanish, so even a dense group of vertices is read about once. Rounds go on until no
    edge is left.
    """
    labels = vertices.select("id", F.col("id").alias("component")).distinct()
    e = checkpointed(_between(edges.select("src", "dst")))
    while not e.isEmpty():
        both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        roots = _roots(both.groupBy("src").agg(F.min("dst").alias("dst"))
                       .select(F.col("src").alias("id"), F.least("src", "dst").alias("root")))
        labels = checkpointed(labels.join(roots.withColumnRenamed("id", "component"), "component", "left")
                              .select("id", F.coalesce("root", "component").alias("component")))
        e = checkpointed(_between(e.join(roots.select(F.col("id").alias("src"), F.col("root").alias("a")), "src")
                                  .join(roots.select(F.col("id").alias("dst"), F.col("root").alias("b")), "dst")
                                  .select(F.col("a").alias("src"), F.col("b").alias("dst"))))
    return labels


def _between(edges: DataFrame) -> DataFrame:
    """Distinct edges between different vertices, from the smaller to the larger."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())


def _roots(pointers: DataFrame) -> DataFrame:
    """``id, root``: where pointers to smaller ids lead in the end; each pass doubles the distance."""
    while True:
        further = pointers.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = F.coalesce(F.col("next"), F.col("root"))
        passed = checkpointed(pointers.join(further, "root", "left")
                              .select("id", moved.alias("root"), (moved != F.col("root")).alias("moved")))
        pointers = passed.select("id", "root")
        if passed.where("moved").isEmpty():
            return pointers


def hops_from(source: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, hops``: least number of edges from the source vertex (breadth-first).

    Each round writes the vertices reached so far; it ends when a round adds none.
    """
    e = checkpointed(undirected(edges))
    dist = source.select("id", F.lit(0).alias("hops")).distinct()
    step = 0
    while True:
        step += 1
        reached = (dist.where(F.col("hops") == step - 1).join(e, F.col("id") == e["src"])
                   .select(F.col("dst").alias("id"), F.lit(step).alias("hops")))
        dist = checkpointed(dist.unionByName(reached).groupBy("id").agg(F.min("hops").alias("hops")))
        if dist.where(F.col("hops") == step).isEmpty():
            return dist


def shortest_paths(edges: DataFrame) -> DataFrame:
    """``src, dst, cost``: the least total cost from each vertex to every other one it can reach.

    ``edges`` are directed and have whole, non-negative costs. Each round joins the paths found
    so far end to end, so paths of up to ``2**n`` edges are known after ``n`` rounds. It ends
    when no path has become cheaper.
    """
    different = F.col("src") != F.col("dst")
    paths = checkpointed(edges.where(different).groupBy("src", "dst").agg(F.min("cost").alias("cost")))
    while True:
        first = paths.select("src", F.col("dst").alias("via"), F.col("cost").alias("a"))
        second = paths.select(F.col("src").alias("via"), "dst", F.col("cost").alias("b"))
        longer = first.join(second, "via").where(different).select("src", "dst", (F.col("a") + F.col("b")).alias("cost"))
        known = paths.withColumn("known", F.col("cost"))
        found = checkpointed(known.unionByName(longer, allowMissingColumns=True).groupBy("src", "dst")
                             .agg(F.min("cost").alias("cost"), F.max("known").alias("known")))
        paths = found.drop("known")
        if found.where(F.col("known").isNull() | (F.col("cost") < F.col("known"))).isEmpty():
            return paths


def list_ranks(nodes: DataFrame, keys: list[str], node: str, prev: str) -> DataFrame:
    """Distance of every node from the head of its list, by pointer doubling.

    ``prev`` points to the node before (null at a head).  Each round adds the
    predecessor's distance and jumps the pointer to the predecessor's
    predecessor, so a list of n nodes takes about log2(n) rounds.  Returns
    ``keys, node, rank`` with heads at rank 1; nodes on a cycle get no rank.
    """
    state = nodes.select(*keys, node, F.col(prev).alias("_p"),
                         F.when(F.col(prev).isNull(), F.lit(0)).otherwise(F.lit(1)).alias("_d"))
    state = checkpointed(state)
    total = state.count()
    for step in itertools.count(1):
        look = state.select(*keys, F.col(node).alias("_p"), F.col("_p").alias("_pp"), F.col("_d").alias("_pd"))
        nxt = (state.join(look, [*keys, "_p"], "left")
                    .select(*keys, node,
                            F.when(F.col("_p").isNull(), F.lit(None)).otherwise(F.col("_pp")).alias("_p"),
                            (F.col("_d") + F.coalesce(F.col("_pd"), F.lit(0))).alias("_d")))
        nxt = checkpointed(nxt)
        open_ = nxt.where(F.col("_p").isNotNull()).count()
        state = nxt
        if open_ == 0 or step > 64 or (2 ** step) > 4 * total:
            break
    return state.where(F.col("_p").isNull()).select(*keys, node, (F.col("_d") + 1).cast("int").alias("rank"))


__all__ = ["components", "hops_from", "list_ranks", "shortest_paths", "undirected"]
