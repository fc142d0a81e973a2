"""The daily customer snapshot accumulated over every run.

After each run the curated job computes the snapshot for the run's day and
upserts it on (customer_sk, snapshot_date): a later run on the same day
overwrites the rows of versions still current and adds rows for new versions,
while rows of versions closed that day stay. The accumulated table therefore
holds, for every run day ``d`` and every customer version current after some
run of ``d``, the measures as of the last such run.

Computing that run by run would repeat the whole summary hundreds of times.
Here every measure is a per-version series that only changes at runs:

* orders: +1 at the run an order first reaches the version's sales;
* spend: the change of ``quantity x price`` of each of the version's items at
  every run where its quantity or its product's price changes;
* last order date and last activity: running maxima.

Events are first aggregated per (version, run), so a version's series has at
most one row per run whatever its volume. Running sums and maxima over that
series hold until the version's next change. Each row of the series is
written out for the days of that span, so the rows of the snapshot, by far
the largest table here, are made where they are written and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.columns import money_ratio, run_date
from martflow.operators.asof import intervals
from martflow.plans.curated import SUMMARY_COLUMNS, activity_keys, churn_flag, sales_keys
from martflow.plans.validation import RUN, ValidationResult
from martflow.session import materialize


def run_starts(v: ValidationResult) -> DataFrame:
    """Every run that had rows in any feed."""
    return v.runs()


def _runs_by_day(v: ValidationResult) -> DataFrame:
    """One row per run day with its sorted runs: bounded by the calendar, not the data."""
    return (run_starts(v).groupBy(run_date(RUN).alias("_day"))
            .agg(F.sort_array(F.collect_list(RUN)).alias("_runs")))


def _spend_deltas(v: ValidationResult, keys: DataFrame) -> DataFrame:
    """Per (customer_sk, run): change of the version's re-priced sales value at that run.

    A change of quantity counts at the price of its run, and again, by the difference, at every later change of the price."""
    by_item = Window.partitionBy("order_item_id").orderBy(RUN)
    changes = v.history("order_items").select(
        "order_item_id", F.col(RUN).alias("_at"),
        (F.col("quantity") - F.coalesce(F.lag("quantity").over(by_item), F.lit(0))).alias("_d_quantity"))
    bought = (keys.select("order_item_id", "customer_sk", "product_id").join(changes, "order_item_id", "inner")
              .where("_d_quantity != 0").groupBy("customer_sk", "product_id", "_at").agg(F.sum("_d_quantity").alias("_d_quantity")))
    by_product = Window.partitionBy("product_id").orderBy("_from_run")
    prices = (intervals(v.history("products").select("product_id", RUN, "price"), "product_id", RUN)
              .withColumn("_d_price", F.col("price") - F.coalesce(F.lag("price").over(by_product), F.lit(0))))
    later = F.col("_from_run") > F.col("_at")
    valued = (bought.join(prices, "product_id", "inner")
              .where(F.when(later, F.col("_d_price") != 0).otherwise(F.col("_to_run").isNull() | (F.col("_to_run") > F.col("_at")))))
    value = F.col("_d_quantity") * F.when(later, F.col("_d_price")).otherwise(F.col("price"))
    return (valued.groupBy("customer_sk", F.when(later, F.col("_from_run")).otherwise(F.col("_at")).alias(RUN))
            .agg(F.sum(value).alias("_d_spend")))


def version_series(v: ValidationResult, dim_c: DataFrame, dim_p: DataFrame,
                   keys: DataFrame | None = None, act_keys: DataFrame | None = None) -> DataFrame:
    """Per (customer_sk, run) with a change: running orders, spend, last order date, last activity, and the next such run.

    The run that opened the version has a row too, with NULLs if nothing was known yet.

    ``keys`` and ``act_keys`` are the stored sales and activity keys when the
    caller already has them."""
    keys = sales_keys(v, dim_c, dim_p) if keys is None else keys
    first_order = (keys.groupBy("customer_sk", "order_id").agg(F.min(RUN).alias(RUN))
                   .groupBy("customer_sk", RUN).agg(F.count(F.lit(1)).alias("_d_orders")))
    order_dates = keys.groupBy("customer_sk", RUN).agg(F.max("order_date").alias("_max_order"))
    act_keys = activity_keys(v, dim_c) if act_keys is None else act_keys
    acts = act_keys.groupBy("customer_sk", RUN).agg(F.max("activity_time").alias("_max_act"))
    spend = _spend_deltas(v, keys)
    cols = {"_d_orders": "bigint", "_d_spend": "decimal(22,2)", "_max_order": "date", "_max_act": "timestamp_ntz"}

    def widen(df: DataFrame) -> DataFrame:
        return df.select("customer_sk", RUN, *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()])

    merged = (widen(first_order).unionByName(widen(order_dates)).unionByName(widen(acts)).unionByName(widen(spend))
              .unionByName(widen(dim_c.select("customer_sk", F.col("_from_run").alias(RUN))))
              .groupBy("customer_sk", RUN).agg(F.sum("_d_orders").alias("_d_orders"),
                                               F.sum("_d_spend").alias("_d_spend"),
                                               F.max("_max_order").alias("_max_order"),
                                               F.max("_max_act").alias("_max_act")))
    upto = Window.partitionBy("customer_sk").orderBy(RUN).rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    return merged.select(
        "customer_sk", RUN,
        F.sum("_d_orders").over(upto).alias("_orders"),
        F.sum("_d_spend").over(upto).alias("_spent"),
        F.max("_max_order").over(upto).alias("_last_order"),
        F.max("_max_act").over(upto).alias("_last_act"),
        F.lead(RUN).over(Window.partitionBy("customer_sk").orderBy(RUN)).alias("_next"))


def _spans(series: DataFrame, dim_c: DataFrame, days: DataFrame) -> DataFrame:
    """The series with its versions, and the first and last day (``_start``, ``_end``) after whose last run each row holds.

    A version closed by the first run of a day has no row on that day."""
    closing = F.broadcast(days.select(F.col("_day").alias("_closing"), F.element_at("_runs", 1).alias("_first_run")))
    bounds = F.broadcast(days.agg(F.min("_day").alias("_first_day"), F.max("_day").alias("_last_day")))
    versions = (dim_c.select("customer_sk", "customer_id", "signup_date", "_to_run")
                .join(closing, run_date("_to_run") == F.col("_closing"), "left"))
    closed = F.when(F.col("_first_run") < F.col("_to_run"), run_date("_to_run")).otherwise(F.date_sub(run_date("_to_run"), 1))
    current = lambda run: F.col("_to_run").isNull() | (F.col(run) < F.col("_to_run"))
    end = F.when(F.col("_next").isNotNull() & current("_next"), F.date_sub(run_date("_next"), 1)).otherwise(closed)
    return (series.join(versions, "customer_sk", "inner").where(current(RUN)).crossJoin(bounds)
            .withColumn("_start", F.greatest(run_date(RUN), F.col("_first_day")))
            .withColumn("_end", F.least(end, F.col("_last_day"))).where("_start <= _end"))


def accumulated_snapshots(v: ValidationResult, dim_c: DataFrame, dim_p: DataFrame,
                          only_days: list[str] | None = None, from_day: str | None = None,
                          keys: DataFrame | None = None, act_keys: DataFrame | None = None) -> DataFrame:
    """The snapshot table after all runs, one row per (customer_sk, snapshot_date).

    Rows of a day are final once the day's last run is done, so an
    incremental refresh passes ``from_day`` (its first run's day) and keeps
    the earlier days from the table it wrote before. A report on some days
    passes ``only_days``."""
    days = _runs_by_day(v)
    if only_days is not None:
        days = days.where(F.col("_day").isin([F.lit(d).cast("date") for d in only_days]))
    if from_day is not None:
        days = days.where(F.col("_day") >= F.lit(from_day).cast("date"))
    days = materialize(days, "days")
    spans = _spans(version_series(v, dim_c, dim_p, keys, act_keys), dim_c, days)
    orders = F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint")
    spent = F.coalesce(F.col("_spent"), F.lit(0)).cast("decimal(12,2)")
    avg: Column = F.when(orders == 0, F.lit(0).cast("decimal(12,2)")).otherwise(money_ratio(spent, orders))
    # All that does not depend on the day is worked out before the rows of the days are written out.
    measured = spans.select(
        "customer_sk", "customer_id", orders.alias("total_orders"), spent.alias("total_spent"),
        F.col("_last_order").alias("last_order_date"), avg.alias("avg_order_value"),
        F.coalesce(F.to_date("_last_act"), "_last_order", "signup_date").alias("_seen"), "_start", "_end")
    filled = (measured.withColumn("snapshot_date", F.explode(F.sequence("_start", "_end")))
              .join(F.broadcast(days.select(F.col("_day").alias("snapshot_date"))), "snapshot_date", "left_semi"))
    seen = F.col("_seen")
    return filled.withColumn("churn_flag", churn_flag(seen, seen, seen, F.col("snapshot_date"))).select(*SUMMARY_COLUMNS)
