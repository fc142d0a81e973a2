"""KPI views and sales reports over the curated layer.

Each function returns a lazy DataFrame; :func:`publish` registers them as
temporary views for SQL readers. Aggregations run before any join with a
dimension or the calendar, and windows only ever run over aggregated rows
(months, categories, segments), so no window sees unaggregated facts in one
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.columns import money_ratio, pct


def monthly_revenue_growth(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Month-over-month revenue growth, newest month first.

    The previous month is the closest earlier month with sales. The calendar
    has one row per day, so broadcasting it is bounded by its length."""
    per_day = sales.groupBy("date_id").agg(F.sum("total_amount").alias("_rev"))
    cal = F.broadcast(calendar.select("date_id", "year", "month", "month_name"))
    monthly = (per_day.join(cal, "date_id", "inner")
               .groupBy("year", "month", "month_name")
               .agg(F.sum("_rev").cast("decimal(22,2)").alias("monthly_revenue")))
    w = Window.orderBy("year", "month")
    prev = F.lag("monthly_revenue").over(w)
    with_prev = monthly.withColumn("prev_month_revenue", prev)
    growth = F.when(F.col("prev_month_revenue").isNull() | (F.col("prev_month_revenue") == 0), F.lit(None)) \
        .otherwise((F.col("monthly_revenue") - F.col("prev_month_revenue")).cast("double")
                   / F.col("prev_month_revenue").cast("double") * 100.0)
    return (with_prev.withColumn("mom_growth_percentage", growth.cast("double"))
            .orderBy(F.col("year").desc(), F.col("month").desc())
            .select("year", "month_name", "monthly_revenue", "prev_month_revenue", "mom_growth_percentage"))


def _day(snapshots: DataFrame, as_of: str) -> DataFrame:
    return snapshots.where(F.col("snapshot_date") == F.lit(as_of).cast("date"))


def churn_rate(snapshots: DataFrame, as_of: str) -> DataFrame:
    """One row: churned and total customers of the day's snapshot and their ratio."""
    day = _day(snapshots, as_of)
    agg = day.agg(F.count_if(F.col("churn_flag") == "Yes").alias("churned_customers"),
                  F.count(F.lit(1)).alias("total_customers"))
    return agg.select(F.col("churned_customers").cast("bigint"), F.col("total_customers").cast("bigint"),
                      pct(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_pct"))


def churn_rate_trend(snapshots: DataFrame) -> DataFrame:
    """Churn rate for every snapshot day."""
    agg = snapshots.groupBy("snapshot_date").agg(
        F.count_if(F.col("churn_flag") == "Yes").alias("churned_customers"),
        F.count(F.lit(1)).alias("total_customers"))
    return agg.select("snapshot_date", F.col("churned_customers").cast("bigint"),
                      F.col("total_customers").cast("bigint"),
                      pct(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_pct"))


def segment_of(vip_spend=1000, vip_orders=5, high_spend=500) -> F.Column:
    spent, orders = F.col("total_spent"), F.col("total_orders")
    return (F.when((spent >= vip_spend) & (orders >= vip_orders), F.lit("VIP"))
            .when(spent >= high_spend, F.lit("High Value"))
            .when(orders > 1, F.lit("Active Regular"))
            .when(orders == 1, F.lit("One-Time Buyer"))
            .otherwise(F.lit("Prospect")))


def customer_segments(snapshots: DataFrame, as_of: str, vip_spend=1000, vip_orders=5,
                      high_spend=500) -> DataFrame:
    """Customers, revenue and mean lifetime value per segment of the day's snapshot."""
    day = _day(snapshots, as_of).withColumn("customer_segment", segment_of(vip_spend, vip_orders, high_spend))
    agg = day.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("total_customers_in_bucket"),
        F.sum("total_spent").cast("decimal(22,2)").alias("total_segment_revenue"))
    return (agg.select("customer_segment", F.col("total_customers_in_bucket").cast("bigint"),
                       "total_segment_revenue",
                       money_ratio(F.col("total_segment_revenue"), F.col("total_customers_in_bucket"), 16)
                       .alias("avg_cltv_per_customer"))
            .orderBy(F.col("total_segment_revenue").desc()))


def segment_migration(snapshots: DataFrame, from_date: str, to_date: str, vip_spend=1000, vip_orders=5,
                      high_spend=500) -> DataFrame:
    """Customers per (segment on from_date, segment on to_date), matched on customer_sk."""
    seg = segment_of(vip_spend, vip_orders, high_spend)
    a = _day(snapshots, from_date).select("customer_sk", seg.alias("from_segment"))
    b = _day(snapshots, to_date).select("customer_sk", seg.alias("to_segment"))
    return (a.join(b, "customer_sk", "inner").groupBy("from_segment", "to_segment")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))


def customer_value_tiers(snapshots: DataFrame, as_of: str, high=1000, medium=250) -> DataFrame:
    """High / Medium / Low tier of every snapshot row of the day by spend."""
    spent = F.col("total_spent")
    tier = F.when(spent >= high, F.lit("High")).when(spent >= medium, F.lit("Medium")).otherwise(F.lit("Low"))
    return _day(snapshots, as_of).select("customer_sk", "customer_id", "total_spent", tier.alias("value_tier"))


def category_aov(sales: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Revenue, distinct orders and average order value per category of the version sold."""
    joined = sales.join(dim_p.select("product_sk", "category"), "product_sk", "inner")
    agg = joined.groupBy("category").agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_unique_orders"))
    return (agg.select("category", "total_revenue", F.col("total_unique_orders").cast("bigint"),
                       money_ratio(F.col("total_revenue"), F.col("total_unique_orders"), 16).alias("category_aov"))
            .orderBy(F.col("category_aov").desc()))


def engagement_rate(activity: DataFrame, dim_c: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """One row: customers with recent activity against the current customer base."""
    since = F.date_sub(F.lit(as_of).cast("date"), int(days))
    active = (activity.where(F.to_date("activity_time") >= since)
              .agg(F.count_distinct("customer_sk").alias("customers_with_activity_this_month")))
    base = dim_c.where(F.col("is_current")).agg(F.count(F.lit(1)).alias("total_active_customer_base"))
    return active.crossJoin(base).select(
        F.col("customers_with_activity_this_month").cast("bigint"),
        F.col("total_active_customer_base").cast("bigint"),
        pct(F.col("customers_with_activity_this_month"), F.col("total_active_customer_base"))
        .alias("user_engagement_rate_pct"))


def top_customers_by_revenue(sales: DataFrame, dim_c: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue over all their versions."""
    per_sk = sales.groupBy("customer_sk").agg(F.sum("total_amount").alias("_rev"))
    per_customer = (per_sk.join(dim_c.select("customer_sk", "customer_id"), "customer_sk", "inner")
                    .groupBy("customer_id").agg(F.sum("_rev").cast("decimal(22,2)").alias("revenue")))
    top = per_customer.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "customer_id", "revenue")


def _by_category(sales: DataFrame, dim_p: DataFrame) -> DataFrame:
    return sales.join(dim_p.select("product_sk", "category"), "product_sk", "inner")


def popular_categories(sales: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Categories ranked by units sold, ties sharing a rank."""
    agg = _by_category(sales, dim_p).groupBy("category").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
    return agg.withColumn("category_rank", F.rank().over(Window.orderBy(F.col("units_sold").desc())).cast("int"))


def daily_category_revenue(sales: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per order day and category."""
    return _by_category(sales, dim_p).groupBy("order_date", "category").agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").cast("bigint").alias("orders"))


def city_revenue(sales: DataFrame, dim_c: DataFrame) -> DataFrame:
    """Revenue, buyers and orders per city of the customer version each sale was loaded with."""
    joined = sales.join(dim_c.select("customer_sk", "customer_id", "city"), "customer_sk", "inner")
    return joined.groupBy("city").agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("customer_id").cast("bigint").alias("buyers"),
        F.count_distinct("order_id").cast("bigint").alias("orders"))


def revenue_calendar_rollup(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue and distinct orders by month with quarter, year and grand subtotals."""
    cal = F.broadcast(calendar.select("date_id", "year", "quarter", "month"))
    joined = sales.join(cal, "date_id", "inner")
    agg = joined.rollup("year", "quarter", "month").agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.grouping_id("year", "quarter", "month").alias("_g"))
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").otherwise("total"))
    return agg.select("year", "quarter", "month", level.alias("level"), "revenue", "orders")


def weekday_weekend_revenue(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue per day name with the weekend flag and mean revenue per selling day."""
    per_day = sales.groupBy("date_id").agg(F.sum("total_amount").alias("_rev"))
    cal = F.broadcast(calendar.select("date_id", "day_name", "is_weekend"))
    agg = per_day.join(cal, "date_id", "inner").groupBy("day_name", "is_weekend").agg(
        F.sum("_rev").cast("decimal(22,2)").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("selling_days"))
    return agg.select("day_name", "is_weekend", "revenue", "selling_days",
                      money_ratio(F.col("revenue"), F.col("selling_days"), 22).alias("avg_daily_revenue"))


def publish(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    """Register KPI DataFrames as temporary views for SQL readers."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
