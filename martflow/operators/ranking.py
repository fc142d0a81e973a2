"""Exact global ranks without a single-partition sort.

``count_smaller`` gives every row the number of rows with a strictly smaller
value. A plain ``rank()`` over an unpartitioned window would sort all rows in
one task. Here rows are first collapsed to distinct values with their counts
(map-side, so a value shared by a third of the rows becomes one row), the
distinct values are cut into ranges at approximate quantiles, ranges are
ranked independently in parallel, and a prefix sum over the range totals
(one row per range, at most ``ranges`` rows) stitches them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_smaller(df: DataFrame, value: str, out: str, ranges: int = 256) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose ``value`` is strictly smaller (NULLs ignored)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = counts.select(F.col(value).cast("double").alias("_v")).approxQuantile("_v", probs, 0.001)
    cuts = sorted(set(c for c in cuts if c is not None))
    as_double = F.col(value).cast("double")
    if cuts:
        bounds = F.array(*[F.lit(float(c)) for c in cuts])
        range_id = F.size(F.filter(bounds, lambda b: b < as_double))
    else:
        range_id = F.lit(0)
    counts = counts.withColumn("_range", range_id)
    in_range = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_below_in_range", F.coalesce(F.sum("_cnt").over(in_range), F.lit(0)))
    totals = counts.groupBy("_range").agg(F.sum("_cnt").alias("_range_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset"))
    ranked = (counts.join(F.broadcast(offsets), "_range", "inner")
              .select(value, (F.col("_offset") + F.col("_below_in_range")).cast("bigint").alias(out)))
    return df.join(ranked, value, "left")
