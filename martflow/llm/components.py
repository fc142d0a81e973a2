"""Connected components of large graphs kept as edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``: long).

    Alternating stars: each round points all larger neighbours of a node at its
    smallest neighbour, then all smaller ones, so paths halve and hubs with very many
    neighbours are only ever grouped by a minimum and split by the join. Every round
    is a written table. Loops are allowed; an edge to itself keeps a lone node."""
    loops = edges.where("a = b").select(F.col("a").alias("node"))
    state = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "edges")
    before = None
    while (now := state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != before:
        before = now
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = materialize(both.where("b > a").join(least, "a")
                            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        state = materialize(large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .unionByName(least.withColumnRenamed("least", "b")).distinct(), "edges")
    return (state.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(state.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .unionByName(loops.join(state, loops.node == state.a, "left_anti").select("node", F.col("node").alias("component")))
            .distinct())
