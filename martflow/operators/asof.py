"""Point-in-time lookups: which version or value of a key held at a given run.

Spark has no as-of join, so it is composed from an equi-join on the key plus a
range condition on validity intervals. A hot key (a kiosk account with a tenth
of all events) would land in one task, so the rows of such keys stay where they
are, and their few versions are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.keys import crowded_buckets, key_bucket


def version_at(df: DataFrame, key: str, at: str, versions: DataFrame, version_key: str,
               take: Sequence[str], valid_from: str = "_from_run", valid_to: str = "_to_run",
               crowded: Sequence[int] | None = None) -> DataFrame:
    """Add the columns ``take`` of the version of ``df[key]`` valid at ``df[at]``.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to``
    (exclusive, NULL while current). Rows with no valid version get NULLs.
    ``crowded`` names the key buckets with a hot key; if it is not given, the rows are counted first."""
    crowded = crowded_buckets(df, key) if crowded is None else crowded
    v = versions.select(F.col(version_key).alias("_vk"), F.col(valid_from).alias("_vf"),
                        F.col(valid_to).alias("_vt"), *take)
    cond = ((F.col(key) == F.col("_vk")) & (F.col("_vf") <= F.col(at))
            & (F.col("_vt").isNull() | (F.col("_vt") > F.col(at))))
    if not crowded:
        return df.join(v, cond, "left").drop("_vk", "_vf", "_vt")
    hot = key_bucket(key).isin(crowded)
    found = df.where(~hot).join(v, cond, "left").unionByName(
        df.where(hot).join(F.broadcast(v.where(key_bucket("_vk").isin(crowded))), cond, "left"))
    return found.drop("_vk", "_vf", "_vt")


def intervals(history: DataFrame, key: str, at: str, valid_from: str = "_from_run",
              valid_to: str = "_to_run") -> DataFrame:
    """Turn a per-key change history (one row per change time) into validity intervals."""
    w = Window.partitionBy(key).orderBy(valid_from)
    return (history.withColumnRenamed(at, valid_from)
            .withColumn(valid_to, F.lead(valid_from).over(w)))
