"""Data-quality operators: ordered rules, the first failing message, and the
exception log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Message of the first rule whose failing condition holds, else NULL.

    ``rules`` pairs a message with a boolean Column that is true when the row
    fails the rule. The rules are tried in order, so a row that breaks several
    is reported once, under the first."""
    expr = None
    for message, failing in rules:
        cond = F.coalesce(failing, F.lit(True))
        expr = F.when(cond, F.lit(message)) if expr is None else expr.when(cond, F.lit(message))
    return expr.otherwise(F.lit(None).cast("string"))


def number_copies(df: DataFrame, out: str = "copy_no", chunk: int = 100_000) -> DataFrame:
    """Give identical rows the ordinals 1..n without sorting a group into one task.

    Identical rows are first collapsed into one row with a count (map-side
    partial aggregation, so a group of copies that holds a third of the data
    never travels whole). The ordinals are then regenerated in chunks of at
    most ``chunk`` rows, each chunk in its own task. Because copies are equal
    in every column, the result is the same multiset on every rerun."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = counted.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                       F.floor((F.col("_copies") - 1) / chunk).cast("long"))))
    spread = chunks.repartition(F.xxhash64(*cols, "_chunk"))
    first = F.col("_chunk") * chunk + 1
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk)
    return spread.withColumn(out, F.explode(F.sequence(first, last))).drop("_copies", "_chunk")
