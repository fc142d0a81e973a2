"""Count how many groups hold each pair of members; the work grows with the rows, not with the square of a group.

Pairs of small groups are written out and counted. Those of a large group are not, as most of them are in no
other group: a pair of a small group looks up the large groups that hold both members, and pairs
that are frequent in large groups alone are found in blocks. For every two blocks of members, a task gets what each
large group has in them and adds it up in one matrix of block size, and only the frequent cells leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.session import materialize

BLOCK_MEMBERS = 1000
GROUPS_PER_TASK = 20_000
SMALL_GROUP = 50


def _count_pairs(part: pa.Table) -> pa.Table:
    lo, hi, least = part["lo"][0].as_py(), part["hi"][0].as_py(), part["least"][0].as_py()
    first, second = part["first"].combine_chunks(), part["second"].combine_chunks()
    size = lambda places: int(places.values.to_numpy().max(initial=-1)) + 1
    counts = np.zeros((size(first), size(second)), np.int64)
    bounds_a, bounds_b = first.offsets.to_numpy(), second.offsets.to_numpy()
    a, b = first.values.to_numpy(), second.values.to_numpy()
    for i in range(len(part)):
        counts[np.ix_(a[bounds_a[i]:bounds_a[i + 1]], b[bounds_b[i]:bounds_b[i + 1]])] += 1
    if lo == hi:
        counts = np.triu(counts, 1)
    at, other = np.nonzero(counts >= least)
    fill = lambda value: pa.array(np.full(len(at), value, np.int32))
    return pa.table({"lo": fill(lo), "hi": fill(hi), "at": pa.array(at.astype(np.int32)),
                     "other": pa.array(other.astype(np.int32)), "n": pa.array(counts[at, other])})


def _pairs_in_large_groups(rows: DataFrame, groups: int, min_groups: int, block_members: int) -> DataFrame:
    """``a``, ``b`` and ``together`` of the pairs in at least ``min_groups`` of the ``groups`` in ``rows`` (``g``, ``m``)."""
    frequent = materialize(rows.groupBy("m").count().where(F.col("count") >= min_groups).select("m"), "pair-members")
    blocks = max(1, -(-frequent.count() // block_members))
    block = F.pmod(F.xxhash64("m"), F.lit(blocks)).cast("int")
    place = (F.row_number().over(Window.partitionBy("block").orderBy("m")) - 1).cast("int")
    places = materialize(frequent.withColumn("block", block).withColumn("place", place), "pair-places")
    held = (rows.join(places, "m").groupBy("g", "block").agg(F.collect_list("place").alias("places"))
            .groupBy("g").agg(F.collect_list(F.struct("block", "places")).alias("held")))
    tasks = max(1, groups // GROUPS_PER_TASK)
    # The counts of several tasks are summed, so then a pair that is rare in one of them still matters.
    least = min_groups if tasks == 1 else 1
    both = (held.select("g", F.explode("held").alias("x"), "held").select("g", "x", F.explode("held").alias("y"))
            .where("x.block <= y.block")
            .select(F.col("x.block").alias("lo"), F.col("y.block").alias("hi"), F.pmod(F.xxhash64("g"), F.lit(tasks)).alias("task"),
                    F.lit(least).alias("least"), F.col("x.places").alias("first"), F.col("y.places").alias("second")))
    counted = (both.groupBy("lo", "hi", "task").applyInArrow(_count_pairs, "lo int, hi int, at int, other int, n bigint")
               .groupBy("lo", "hi", "at", "other").agg(F.sum("n").alias("together")).where(F.col("together") >= min_groups))
    named = lambda name, b, p: places.select(F.col("m").alias(name), F.col("block").alias(b), F.col("place").alias(p))
    return (counted.join(named("x", "lo", "at"), ["lo", "at"]).join(named("y", "hi", "other"), ["hi", "other"])
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "together"))


def pairs_together(rows: DataFrame, group: str, member: str, min_groups: int, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """``a``, ``b`` (members, ``a`` first in byte order) and ``together``, the groups that hold both, if at least ``min_groups``.

    Repeated rows count once."""
    groups = materialize(rows.select(F.col(group).alias("g"), F.col(member).alias("m")).where("g is not null and m is not null")
                         .repartition("g").groupBy("g").agg(F.sort_array(F.collect_set("m")).alias("ms"))
                         .where(F.size("ms") > 1), "pair-groups")
    pairs = (groups.where(F.size("ms") <= SMALL_GROUP).select("ms", F.posexplode("ms").alias("at", "a"))
             .select("a", F.explode(F.slice("ms", F.col("at") + 2, F.size("ms"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
    large = groups.where(F.size("ms") > SMALL_GROUP).select("g", F.explode("ms").alias("m"))
    n_large = groups.where(F.size("ms") > SMALL_GROUP).count()
    if n_large:
        holding = materialize(large.groupBy("m").agg(F.collect_list("g").alias("gs")), "pair-large-groups")
        held_by = lambda name: holding.select(F.col("m").alias(name), F.col("gs").alias(f"gs_{name}"))
        shared = F.size(F.array_intersect("gs_a", "gs_b"))
        pairs = (pairs.where(F.col("together") >= min_groups - n_large)
                 .join(held_by("a"), "a", "left").join(held_by("b"), "b", "left")
                 .select("a", "b", (F.col("together") + F.when(F.col("gs_a").isNotNull() & F.col("gs_b").isNotNull(), shared)
                                    .otherwise(0)).alias("together")))
    pairs = pairs.where(F.col("together") >= min_groups)
    if n_large < min_groups:
        return pairs
    # A pair found both ways has its whole count from the small groups' side, which is the larger one.
    return (pairs.unionByName(_pairs_in_large_groups(large, n_large, min_groups, block_members))
            .groupBy("a", "b").agg(F.max("together").alias("together")))
