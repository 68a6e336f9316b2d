"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for each node of the edges ``(a, b)``: columns node, component.

    Each round joins every node to its neighbour with the lowest priority and
    contracts the edges. Priorities are hashes that change with the round, so
    chains shrink by a constant share however their ids are ordered, and a node
    with very many edges costs no more than its edges. Loops, repeated edges
    and edges with a null end are ignored; nodes without edges are not returned.
    """
    edges = edges.select("a", "b").where("a <> b").distinct()
    edges = materialize(edges, "edges")
    labels = materialize(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node")), "labels")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.union(edges.select("b", "a"))
        lowest = F.min(F.struct(F.xxhash64(F.col("b"), F.lit(turn)).alias("priority"), F.col("b").alias("to")))
        own = F.struct(F.xxhash64(F.col("a"), F.lit(turn)), F.col("a"))
        parents = both.groupBy("a").agg(lowest.alias("low")).select("a", F.least("low", own.cast("struct<priority:bigint,to:bigint>"))["to"].alias("to"))
        parents = materialize(parents, "parents")
        at, to = parents.select(F.col("a").alias("at"), "to"), parents.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        labels = materialize(labels.join(at, "at", "left").select("node", F.coalesce("to", "at").alias("at")), "labels")
        moved = edges.join(parents, "a").join(to, "b").where("to <> to_b")
        edges = materialize(moved.select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b")).distinct(), "edges")
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")
