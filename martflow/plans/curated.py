"""Curated layer: type-2 dimensions, the calendar, facts and the daily customer snapshot.

After every validation run the curated job refreshes the dimensions, then the
facts, then that day's customer snapshot. Like the validated layer, these
functions take the outcome of many runs at once and produce what run-by-run
refreshing would have produced:

* a dimension version opens in every run where the key's validated tracked
  columns differ (NULL-safe) from the version current before the run, and
  closes at the run that opens the next one;
* a fact row is created in the run its source row was first validated, with
  the surrogate keys of the versions current after that run (a point-in-time
  lookup); re-priced facts take the prices after the last run.

Every dimension keeps two lineage columns, ``_from_run`` and ``_to_run``, the
run starts that opened and closed the version; the public projections drop
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.feeds import CUSTOMERS, LOAD_TS, PRODUCTS
from martflow.functions.columns import money_ratio, run_date
from martflow.operators.asof import intervals, version_at
from martflow.operators.keys import assign_surrogate_keys, crowded_buckets
from martflow.plans.validation import RUN, ValidationResult

HISTORY_COLUMNS = ("effective_start_date", "effective_end_date", "is_current")
DIM_CUSTOMER_COLUMNS = ("customer_sk", "customer_id", "name", "city", "signup_date") + HISTORY_COLUMNS
DIM_PRODUCT_COLUMNS = ("product_sk", "product_id", "product_name", "category", "price") + HISTORY_COLUMNS
FACT_SALES_COLUMNS = ("order_item_id", "order_id", "customer_sk", "product_sk", "date_id", "order_date",
                      "quantity", "total_amount")
FACT_ACTIVITY_COLUMNS = ("activity_id", "customer_sk", "activity_type", "activity_time")
SUMMARY_COLUMNS = ("customer_sk", "customer_id", "snapshot_date", "total_orders", "total_spent",
                   "last_order_date", "avg_order_value", "churn_flag")


def _same(columns: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def scd2(history: DataFrame, key: str, tracked: Sequence[str], copied: Sequence[str], sk: str,
         current: DataFrame | None = None) -> DataFrame:
    """Type-2 versions from a per-run validated history.

    ``history`` has one row per key and run with the validated columns after
    that run. ``current`` is the dimension before the batch (with lineage
    columns) or None. Returns the whole dimension after the batch."""
    by_run = Window.partitionBy(key).orderBy(RUN)
    h = history.select(key, RUN, *copied)
    for c in tracked:
        h = h.withColumn(f"_p_{c}", F.lag(c).over(by_run))
    h = h.withColumn("_first", F.row_number().over(by_run) == 1)
    if current is not None:
        cur = current.where(F.col("is_current")).select(key, *[F.col(c).alias(f"_c_{c}") for c in tracked],
                                                        F.lit(True).alias("_has_current"))
        h = h.join(cur, key, "left")
        first_changed = F.col("_has_current").isNull() | ~_same(tracked, "_c_", "")
    else:
        first_changed = F.lit(True)
    opens = h.where(F.when(F.col("_first"), first_changed).otherwise(~_same(tracked, "_p_", "")))
    new_versions = intervals(opens.select(key, RUN, *copied), key, RUN)
    new_versions = assign_surrogate_keys(new_versions, key, ["_from_run"], sk, current)
    new_versions = new_versions.select(sk, key, *copied, "_from_run", "_to_run")
    if current is not None:
        first_open = new_versions.groupBy(key).agg(F.min("_from_run").alias("_close_at"))
        old = (current.select(sk, key, *copied, "_from_run", "_to_run")
               .join(first_open, key, "left")
               .withColumn("_to_run", F.when(F.col("_to_run").isNull(), F.col("_close_at"))
                           .otherwise(F.col("_to_run")))
               .drop("_close_at"))
        versions = old.unionByName(new_versions)
    else:
        versions = new_versions
    return versions.select(
        sk, key, *copied,
        run_date("_from_run").alias("effective_start_date"),
        run_date("_to_run").alias("effective_end_date"),
        F.col("_to_run").isNull().alias("is_current"),
        "_from_run", "_to_run")


def dim_customer(v: ValidationResult, current: DataFrame | None = None) -> DataFrame:
    """Customer versions, tracked on name and city; signup_date is copied, not tracked."""
    return scd2(v.history(CUSTOMERS.name), "customer_id", ("name", "city"),
                ("name", "city", "signup_date"), "customer_sk", current)


def dim_product(v: ValidationResult, current: DataFrame | None = None) -> DataFrame:
    """Product versions, tracked on product_name, category and price."""
    return scd2(v.history(PRODUCTS.name), "product_id", ("product_name", "category", "price"),
                ("product_name", "category", "price"), "product_sk", current)


def dim_date(spark: SparkSession, start: str = "2020-01-01", days: int = 3650) -> DataFrame:
    """Calendar of ``days`` consecutive days from ``start``, with three-letter day and month names."""
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("date_id")).select(
        "date_id",
        F.dayofmonth("date_id").alias("day"),
        F.month("date_id").alias("month"),
        F.year("date_id").alias("year"),
        F.quarter("date_id").alias("quarter"),
        F.weekofyear("date_id").alias("week"),
        F.date_format("date_id", "EEE").alias("day_name"),
        F.date_format("date_id", "MMM").alias("month_name"),
        F.dayofweek("date_id").isin(1, 7).alias("is_weekend"))


def _inserted(v: ValidationResult, feed: str) -> DataFrame:
    """The validated row of each key as of the run that inserted it, with that run."""
    return v.history(feed).where(F.col("_new")).drop("_new", "_last")


def _inserted_now(v: ValidationResult, feed: str, key: str, updated: str) -> DataFrame:
    """As :func:`_inserted`, but with the column ``updated`` as of the last run.

    Most keys came in one run only, and their rows are taken as they are."""
    rows = v.history(feed)
    latest = rows.where(F.col("_last") & ~F.col("_new")).select(key, updated)
    again = rows.where(F.col("_new") & ~F.col("_last")).drop(updated).join(latest, key, "inner")
    return rows.where(F.col("_new") & F.col("_last")).unionByName(again).drop("_new", "_last")


def sales_keys(v: ValidationResult, dim_c: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Keys fixed when an order item first enters the sales fact, with the inserting run.

    The customer and product versions are those current after the run that
    first validated the item. Quantity and amount are those after the last run of ``v``."""
    orders = v.table("orders").select("order_id", "customer_id", "order_date")
    prices = v.table("products").select("product_id", F.col("price").alias("_price"))
    new = _inserted_now(v, "order_items", "order_item_id", "quantity").select(
        "order_item_id", "order_id", "product_id", "quantity", RUN)
    new = version_at(new, "product_id", RUN, dim_p.join(prices, "product_id", "inner"), "product_id", ["product_sk", "_price"],
                     crowded=crowded_buckets(v.history("order_items"), "product_id"))
    new = version_at(new.join(orders, "order_id", "inner"), "customer_id", RUN, dim_c, "customer_id", ["customer_sk"],
                     crowded=crowded_buckets(orders, "customer_id"))
    return new.where(F.col("customer_sk").isNotNull() & F.col("product_sk").isNotNull()).select(
        "order_item_id", "order_id", "customer_sk", "product_sk", "product_id",
        F.col("order_date").alias("date_id"), "order_date", RUN, "quantity",
        (F.col("quantity") * F.col("_price")).cast("decimal(12,2)").alias("total_amount"))


def fact_sales(v: ValidationResult, dim_c: DataFrame, dim_p: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Sales per order item, re-priced at the latest validated product price.

    Items take the customer and product versions current after the run
    that first validated them; stored ``keys`` are taken as they are. Quantity and amount always come from the latest validated item
    and price."""
    if keys is None:
        return sales_keys(v, dim_c, dim_p).select(*FACT_SALES_COLUMNS)
    items = v.table("order_items").select("order_item_id", "quantity", "product_id")
    prices = v.table("products").select("product_id", "price")
    keys = keys.select(*FACT_SALES_COLUMNS[:6])
    priced = (items.join(prices, "product_id", "inner")
              .select("order_item_id", "quantity",
                      (F.col("quantity") * F.col("price")).cast("decimal(12,2)").alias("total_amount")))
    return keys.join(priced, "order_item_id", "inner").select(*FACT_SALES_COLUMNS)


def activity_keys(v: ValidationResult, dim_c: DataFrame) -> DataFrame:
    """Customer version and inserting run of every validated activity, with its type after the last run of ``v``."""
    new = _inserted_now(v, "user_activity", "activity_id", "activity_type").select(
        "activity_id", "customer_id", "activity_type", "activity_time", RUN)
    new = version_at(new, "customer_id", RUN, dim_c, "customer_id", ["customer_sk"],
                     crowded=crowded_buckets(v.history("user_activity"), "customer_id"))
    return new.where(F.col("customer_sk").isNotNull()).select(*FACT_ACTIVITY_COLUMNS, RUN)


def fact_customer_activity(v: ValidationResult, dim_c: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Activity linked to the customer version current when it was first loaded."""
    if keys is None:
        return activity_keys(v, dim_c).select(*FACT_ACTIVITY_COLUMNS)
    acts = v.table("user_activity").select("activity_id", "activity_type", "activity_time")
    return keys.select("activity_id", "customer_sk").join(acts, "activity_id", "inner").select(*FACT_ACTIVITY_COLUMNS)


def churn_flag(last_activity_date: Column, last_order_date: Column, signup_date: Column,
               as_of: Column, days: int = 90) -> Column:
    """'Yes' when the first non-NULL of the three dates is more than ``days`` before as_of."""
    recency = F.coalesce(last_activity_date, last_order_date, signup_date)
    return F.when(F.datediff(as_of, recency) > days, F.lit("Yes")).otherwise(F.lit("No"))


def customer_summary(dim_c: DataFrame, sales: DataFrame, activity: DataFrame, as_of: str) -> DataFrame:
    """Snapshot per current customer version for one day; facts match on customer_sk only."""
    as_of_col = F.lit(as_of).cast("date")
    per_sales = sales.groupBy("customer_sk").agg(
        F.count_distinct("order_id").alias("_orders"),
        F.sum("total_amount").alias("_spent"),
        F.max("order_date").alias("last_order_date"))
    per_act = activity.groupBy("customer_sk").agg(F.max("activity_time").alias("_last_activity"))
    cur = dim_c.where(F.col("is_current")).select("customer_sk", "customer_id", "signup_date")
    joined = cur.join(per_sales, "customer_sk", "left").join(per_act, "customer_sk", "left")
    orders = F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint")
    spent = F.coalesce(F.col("_spent"), F.lit(0)).cast("decimal(12,2)")
    return joined.select(
        "customer_sk", "customer_id", as_of_col.alias("snapshot_date"),
        orders.alias("total_orders"), spent.alias("total_spent"), "last_order_date",
        F.when(orders == 0, F.lit(0).cast("decimal(12,2)")).otherwise(money_ratio(spent, orders))
        .alias("avg_order_value"),
        churn_flag(F.to_date("_last_activity"), F.col("last_order_date"), F.col("signup_date"), as_of_col)
        .alias("churn_flag"))


def dim_product_type1(v: ValidationResult, current: DataFrame | None = None) -> DataFrame:
    """One row per validated product with a stable surrogate key; attributes overwritten in place."""
    firsts = _inserted(v, "products").select("product_id", RUN)
    if current is not None:
        firsts = firsts.join(current.select("product_id"), "product_id", "left_anti")
    keyed = assign_surrogate_keys(firsts, "product_id", [RUN], "product_sk", current)
    keys = keyed.select("product_id", "product_sk")
    if current is not None:
        keys = current.select("product_id", "product_sk").unionByName(keys)
    return (v.table("products").join(keys, "product_id", "inner")
            .select("product_sk", "product_id", "product_name", "category", "price",
                    F.col(LOAD_TS).alias("load_ts")))


def fact_orders_insert_only(v: ValidationResult, dim_c: DataFrame) -> DataFrame:
    """Order headers with the amount validated in the run that inserted them, and that run."""
    new = _inserted(v, "orders").select("order_id", "customer_id", "order_date", "total_amount", RUN)
    new = version_at(new, "customer_id", RUN, dim_c, "customer_id", ["customer_sk"])
    return new.where(F.col("customer_sk").isNotNull()).select(
        "order_id", "customer_sk", "order_date", "total_amount", F.col("order_date").alias("order_day"), RUN)


def price_intervals(products: DataFrame) -> DataFrame:
    """Validated price of each product per interval of runs, from the product history."""
    return intervals(products.select("product_id", RUN, "price"), "product_id", RUN)


def fact_order_items_first_price(v: ValidationResult, dim_t1: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Order items priced at the product price current in the run that inserted them, and that run.

    ``products`` is the whole product history, if ``v`` has only a later part of it."""
    new = _inserted(v, "order_items").select("order_item_id", "order_id", "product_id", "quantity", RUN)
    prices = price_intervals(v.history("products") if products is None else products)
    new = version_at(new, "product_id", RUN, prices, "product_id", ["price"])
    return (new.join(dim_t1.select("product_id", "product_sk"), "product_id", "inner")
            .where(F.col("price").isNotNull())
            .select("order_item_id", "order_id", "product_sk", "quantity",
                    (F.col("quantity") * F.col("price")).cast("decimal(12,2)").alias("item_total"), RUN))


def fact_user_activity_dated(v: ValidationResult, dim_c: DataFrame) -> DataFrame:
    """Activity with its calendar date and the customer version current in the run that inserted it, and that run."""
    new = _inserted(v, "user_activity").select("activity_id", "customer_id", "activity_type",
                                               "activity_time", RUN)
    new = version_at(new, "customer_id", RUN, dim_c, "customer_id", ["customer_sk"])
    return new.where(F.col("customer_sk").isNotNull()).select(
        "activity_id", "customer_sk", "activity_type", "activity_time",
        F.to_date("activity_time").alias("activity_date"), RUN)


def customer_360(dim_c: DataFrame, orders: DataFrame, activity: DataFrame, as_of: str) -> DataFrame:
    """Per current customer version: identity, orders, spend, last order, activity count.

    Orders and activity are aggregated separately before the joins, so spend is
    never multiplied by the number of activities."""
    per_order = orders.groupBy("customer_sk").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_amount").cast("decimal(12,2)").alias("total_spend"),
        F.max("order_date").alias("last_order_date"))
    per_act = activity.groupBy("customer_sk").agg(F.count_distinct("activity_id").alias("total_activities"))
    cur = dim_c.where(F.col("is_current")).select("customer_sk", "customer_id", "name", "city")
    return (cur.join(per_order, "customer_sk", "left").join(per_act, "customer_sk", "left")
            .select("customer_sk", "customer_id", "name", "city",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    "total_spend", "last_order_date",
                    F.coalesce("total_activities", F.lit(0)).cast("bigint").alias("total_activities"),
                    F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")).alias("days_since_last_order")))
