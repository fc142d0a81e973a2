"""How far customers get through a sequence of activity types within some days.

Only events between a first step and the end of its time limit matter to it. So events
are cut into periods as long as the limit, and each period is searched together
with the next one: a customer with a large share of all events is many small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.columns import normalized_type, pct

STEPS = ("page_view", "add_to_cart", "checkout_start", "purchase")


def activity_funnel(activity: DataFrame, steps: tuple[str, ...] = STEPS, days: int = 7) -> DataFrame:
    """``month``, ``step``, ``activity_type``, ``customers`` and ``reached_pct`` for each month with a first step.

    A customer reaches a step if the steps up to it follow a first step in order, the last
    within ``days`` x 24 hours; other events may lie between, and steps may share one time.
    Rows without a customer or time are left out."""
    if len(set(steps)) < len(steps):
        raise ValueError("each activity type can be one step only")
    events = (activity.select("customer_id", normalized_type("activity_type").alias("type"), "activity_time")
              .where(F.col("type").isin(*steps) & F.col("customer_id").isNotNull() & F.col("activity_time").isNotNull())
              .withColumn("own", F.floor(F.unix_date(F.to_date("activity_time")) / days))
              # A first step is only looked at in its own period; later steps may also end what began in the one before.
              .withColumn("period", F.explode(F.when(F.col("type") == steps[0], F.array("own"))
                                              .otherwise(F.array("own", F.col("own") - 1)))))
    # Latest first, so each frame holds the events from this one's time on, equal times included.
    later = (Window.partitionBy("customer_id", "period").orderBy(F.desc("activity_time"))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    # done_k: when step k is first complete, for an event that is one of the steps before it.
    last = len(steps) - 1
    for at in range(last - 1, -1, -1):
        following = F.col("type") == steps[at + 1]
        done = {f"done_{at + 1}": F.min(F.when(following, F.col("activity_time"))).over(later)}
        done |= {f"done_{k}": F.min(F.when(following, F.col(f"done_{k}"))).over(later) for k in range(at + 2, last + 1)}
        events = events.withColumns(done)
    limit = F.col("activity_time") + F.make_dt_interval(F.lit(days))
    reached = sum((F.when(F.col(f"done_{k}") <= limit, 1).otherwise(0) for k in range(1, last + 1)), F.lit(1))
    best = (events.where((F.col("type") == steps[0]) & (F.col("period") == F.col("own")))
            .groupBy("customer_id", F.trunc("activity_time", "month").alias("month")).agg(F.max(reached).alias("reached")))
    counts = best.groupBy("month").agg(*[F.count(F.when(F.col("reached") > k, 1)).alias(f"n_{k}") for k in range(last + 1)])
    rows = F.array(*[F.struct(F.lit(k + 1).alias("step"), F.lit(name).alias("activity_type"), F.col(f"n_{k}").alias("customers"))
                     for k, name in enumerate(steps)])
    return (counts.select("month", "n_0", F.explode(rows).alias("row"))
            .select("month", "row.*", pct(F.col("row.customers"), F.col("n_0")).alias("reached_pct")))
