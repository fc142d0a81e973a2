"""Surrogate keys that are unique, stable and assigned without a global sort.

A key is ``seq * BUCKETS + bucket``: ``bucket`` is a hash of the business key
and ``seq`` counts the versions created in that bucket, in creation order.
Each bucket numbers its own rows, so numbering is spread over as many tasks as
there are buckets, and a later batch only needs the largest ``seq`` per bucket
of the existing table (at most ``BUCKETS`` rows) to continue. Two keys never
collide: the bucket is ``sk % BUCKETS`` and the sequence is ``sk div BUCKETS``.
Numbering a batch of new rows in creation order gives the same keys as
numbering them run by run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def key_bucket(key: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS))


#: Rows of one bucket that a single task takes in its stride.
CROWD = 200_000


def crowded_buckets(rows: DataFrame, key: str) -> list[int]:
    """The buckets with a key that holds a large share of ``rows``: more than a 64th of them each, so they are few."""
    found = rows.where(F.col(key).isNotNull()).groupBy(key_bucket(key).alias("_bucket")).count().collect()
    least = max(CROWD, sum(n for _, n in found) / 64)
    return sorted(bucket for bucket, n in found if n > least)


def assign_surrogate_keys(new_rows: DataFrame, key: str, order_by: Sequence[str], sk: str,
                          existing: DataFrame | None = None) -> DataFrame:
    """Add column ``sk`` to ``new_rows``, continuing after the keys in ``existing``.

    ``order_by`` must order the new rows of one business key uniquely (for
    example the run that created a version)."""
    rows = new_rows.withColumn("_bucket", key_bucket(key))
    seq = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by, key))
    rows = rows.withColumn("_seq", seq)
    if existing is not None:
        base = (existing.select(F.pmod(F.col(sk), F.lit(BUCKETS)).alias("_bucket"),
                                F.call_function("div", F.col(sk), F.lit(BUCKETS)).alias("_base"))
                .groupBy("_bucket").agg(F.max("_base").alias("_base")))
        # At most BUCKETS rows, so broadcasting it is bounded.
        rows = rows.join(F.broadcast(base), "_bucket", "left")
        start = F.coalesce(F.col("_base"), F.lit(0))
    else:
        start = F.lit(0)
    return (rows.withColumn(sk, ((start + F.col("_seq")) * BUCKETS + F.col("_bucket")).cast("bigint"))
            .drop("_bucket", "_seq", "_base"))
