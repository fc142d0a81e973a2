"""Rule-based anomaly detection over the validated layer.

Every rule returns ``rule_name, business_key, anomaly_desc``. Thresholds are
strict and compare exactly: ``x > factor * mean`` is evaluated as
``x * n > factor * total`` in decimal arithmetic, so the mean is never rounded.
The one-row totals are broadcast, which is always safe because they hold a
single row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.columns import money_text

HIT_COLUMNS = ("rule_name", "business_key", "anomaly_desc")
HIT_TABLE_COLUMNS = HIT_COLUMNS + ("detected_at",)


def _factor(factor) -> F.Column:
    return F.lit(Decimal(str(factor)))


def _above_mean(per_key: DataFrame, value: str, factor) -> DataFrame:
    """Rows of ``per_key`` whose ``value`` exceeds factor times the mean over all rows."""
    totals = per_key.agg(F.sum(value).alias("_total"), F.count(F.lit(1)).alias("_n"))
    joined = per_key.crossJoin(F.broadcast(totals))
    return joined.where(F.col(value) * F.col("_n") > _factor(factor) * F.col("_total")).drop("_total", "_n")


def sales_spike_days(orders: DataFrame, factor=2) -> DataFrame:
    """Days whose order revenue exceeds ``factor`` times the mean daily revenue of days with orders."""
    daily = orders.groupBy("order_date").agg(F.sum("total_amount").alias("_revenue"))
    return _above_mean(daily, "_revenue", factor).select(
        F.lit("SALES_SPIKE").alias("rule_name"),
        F.date_format("order_date", "yyyy-MM-dd").alias("business_key"),
        F.concat(F.lit("High daily sales: "), money_text("_revenue")).alias("anomaly_desc"))


def high_spender_customers(orders: DataFrame, factor=3) -> DataFrame:
    """Customers whose order total exceeds ``factor`` times the mean total of customers who ordered."""
    totals = orders.groupBy("customer_id").agg(F.sum("total_amount").alias("_total_spent"))
    return _above_mean(totals, "_total_spent", factor).select(
        F.lit("HIGH_SPENDER").alias("rule_name"),
        F.col("customer_id").alias("business_key"),
        F.concat(F.lit("Customer spent unusually high: "), money_text("_total_spent")).alias("anomaly_desc"))


def _since(as_of: str, days: int) -> F.Column:
    return F.date_sub(F.lit(as_of).cast("date"), int(days))


def inactive_customers(customers: DataFrame, orders: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Validated customers with no order dated on or after ``as_of - days``."""
    recent = orders.where(F.col("order_date") >= _since(as_of, days)).select("customer_id")
    return customers.join(recent, "customer_id", "left_anti").select(
        F.lit("INACTIVE_CUSTOMER").alias("rule_name"),
        F.col("customer_id").alias("business_key"),
        F.lit("No activity in last 30 days").alias("anomaly_desc"))


def order_value_outliers(orders: DataFrame, factor=3) -> DataFrame:
    """Orders whose amount exceeds ``factor`` times the mean order amount (the order included)."""
    return _above_mean(orders.select("order_id", "total_amount"), "total_amount", factor).select(
        F.lit("ORDER_OUTLIER").alias("rule_name"),
        F.col("order_id").alias("business_key"),
        F.concat(F.lit("High order value: "), money_text("total_amount")).alias("anomaly_desc"))


def products_without_recent_sales(products: DataFrame, items: DataFrame, orders: DataFrame,
                                  as_of: str, days: int = 30) -> DataFrame:
    """Validated products in no validated order dated on or after ``as_of - days``."""
    recent = orders.where(F.col("order_date") >= _since(as_of, days)).select("order_id")
    sold = items.join(recent, "order_id", "left_semi").select("product_id")
    return products.join(sold, "product_id", "left_anti").select(
        F.lit("PRODUCT_NO_SALES").alias("rule_name"),
        F.col("product_id").alias("business_key"),
        F.lit("No sales in last 30 days").alias("anomaly_desc"))


def low_activity_customers(activity: DataFrame, min_events: int = 2) -> DataFrame:
    """Customers with fewer than ``min_events`` validated activity rows (only customers with some)."""
    counts = activity.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_events"))
    return counts.where(F.col("_events") < min_events).select(
        F.lit("LOW_ACTIVITY").alias("rule_name"),
        F.col("customer_id").alias("business_key"),
        F.lit("Very low activity count").alias("anomaly_desc"))


def anomaly_scan(tables: dict[str, DataFrame], as_of: str, run_ts: str) -> DataFrame:
    """All six rules with default thresholds, stamped with the detection time."""
    c, p, o = tables["customers"], tables["products"], tables["orders"]
    i, a = tables["order_items"], tables["user_activity"]
    hits = (sales_spike_days(o)
            .unionByName(high_spender_customers(o))
            .unionByName(inactive_customers(c, o, as_of))
            .unionByName(order_value_outliers(o))
            .unionByName(products_without_recent_sales(p, i, o, as_of))
            .unionByName(low_activity_customers(a)))
    return hits.withColumn("detected_at", F.lit(run_ts).cast("timestamp_ntz"))
