"""Named jobs of the engine: each takes a session and a folder of raw tables and
returns a DataFrame with the job's published columns.

Defaults follow the pipeline's settings: ``as_of`` is the last day of loads,
runs are 5-minute windows of the load time, thresholds are the rule defaults.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.feeds import BY_NAME
from martflow.functions.columns import mask_initial, pct
from martflow.operators.pairs import pairs_together
from martflow.plans import (analytics, anomalies, churn_model, curated, funnel, kpis, lifetime_value, recovery, reports,
                            restatement, revenue_forecast)
from martflow.plans import customer_360 as customer_360_job
from martflow.plans import value_clusters as clusters
from martflow.plans.warehouse import Warehouse
from martflow.plans.validation import RUN
from martflow.session import materialize, work_dir
from martflow.sources.feeds import read_feeds, read_landed_lines

AS_OF = "2024-06-30"
RUN_TS = "2024-06-30 23:59:59"


def _public(df: DataFrame, columns) -> DataFrame:
    return df.select(*columns)


# ---- validated layer ---------------------------------------------------------------

def _validated(feed: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        wh = Warehouse.for_tables(spark, root, feed)
        return _public(wh.table(feed), BY_NAME[feed].validated_columns)
    job.__name__ = f"validated_{feed}"
    job.__doc__ = f"Validated {feed} table after the last run."
    return job


validate_customers = _validated("customers")
validate_products = _validated("products")
validate_orders = _validated("orders")
validate_order_items = _validated("order_items")
validate_activity = _validated("user_activity")


def validated_customers_as_of_run(spark: SparkSession, root: str, cutoff: str = "2024-03-31 23:59:59") -> DataFrame:
    """The validated customer table as it stood after the last run starting at or before ``cutoff``."""
    wh = Warehouse(spark, root, ("customers",), cutoff=cutoff)
    return _public(wh.table("customers"), BY_NAME["customers"].validated_columns)


def dq_exception_log(spark: SparkSession, root: str) -> DataFrame:
    """One log row per rejected raw row of the five feeds."""
    return Warehouse.open(spark, root).validated.rejects()


def data_quality_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run and feed: rows read and rejected, keys merged and inserted."""
    return Warehouse.open(spark, root).validated.run_report()


def dq_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows and distinct keys per recorded day, feed and message, to watch feed health."""
    return reports.dq_reject_summary(Warehouse.open(spark, root).validated.rejects())


def late_parent_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Child rows rejected for a missing parent that was validated in a later run."""
    return reports.late_parent_rejects(Warehouse.open(spark, root).validated)


def order_amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each validated order's header amount against its items at current prices."""
    wh = Warehouse.for_tables(spark, root, "order_items")
    return reports.order_amount_reconciliation(wh.table("orders"), wh.table("order_items"), wh.table("products"))


def reprocess_rejected_records(spark: SparkSession, root: str) -> DataFrame:
    """Orders, items and activity that were rejected only because their parent arrived later, added to the validated tables."""
    v = Warehouse.open(spark, root).validated
    tables = {name: v.table(name) for name in BY_NAME}
    found = recovery.recover(recovery.rejected_rows(v), tables)
    completed = recovery.with_recovered(tables, found)
    for name in found:
        materialize(completed[name], f"completed-{name}")
    return recovery.recovery_report(found)


# ---- raw feed reports ------------------------------------------------------------

def raw_feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, blanks and distinct values per raw feed column, to watch source quality."""
    return reports.raw_feed_profile(read_feeds(spark, root))


def repeated_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Business keys that arrive more than once, with versions, files and load span."""
    return reports.repeated_key_report(read_feeds(spark, root))


def activity_load_latency(spark: SparkSession, root: str) -> DataFrame:
    """How late activity reaches the platform, per load day."""
    return reports.activity_load_latency(read_feeds(spark, root, ("user_activity",))["user_activity"])


# ---- anomalies ---------------------------------------------------------------------

def sales_spike_days(spark: SparkSession, root: str, factor=2) -> DataFrame:
    """Days whose order revenue exceeds ``factor`` times the mean daily revenue."""
    return anomalies.sales_spike_days(Warehouse.for_tables(spark, root, "orders").table("orders"), factor)


def high_spender_customers(spark: SparkSession, root: str, factor=3) -> DataFrame:
    """Customers whose order total exceeds ``factor`` times the mean customer total."""
    return anomalies.high_spender_customers(Warehouse.for_tables(spark, root, "orders").table("orders"), factor)


def inactive_customers(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Validated customers with no order dated in the last ``days`` days (churn risk)."""
    wh = Warehouse.for_tables(spark, root, "orders")
    return anomalies.inactive_customers(wh.table("customers"), wh.table("orders"), as_of, days)


def order_value_outliers(spark: SparkSession, root: str, factor=3) -> DataFrame:
    """Orders whose amount exceeds ``factor`` times the mean order amount."""
    return anomalies.order_value_outliers(Warehouse.for_tables(spark, root, "orders").table("orders"), factor)


def products_without_recent_sales(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Validated products in no order dated in the last ``days`` days."""
    wh = Warehouse.for_tables(spark, root, "order_items")
    return anomalies.products_without_recent_sales(wh.table("products"), wh.table("order_items"),
                                                   wh.table("orders"), as_of, days)


def low_activity_customers(spark: SparkSession, root: str, min_events: int = 2) -> DataFrame:
    """Customers with fewer than ``min_events`` activity events over all time."""
    wh = Warehouse.for_tables(spark, root, "user_activity")
    return anomalies.low_activity_customers(wh.table("user_activity"), min_events)


def anomaly_scan(spark: SparkSession, root: str, as_of: str = AS_OF, run_ts: str = RUN_TS) -> DataFrame:
    """All six anomaly rules with default thresholds, stamped with the detection time."""
    wh = Warehouse.open(spark, root)
    tables = {n: wh.table(n) for n in BY_NAME}
    return anomalies.anomaly_scan(tables, as_of, run_ts)


# ---- curated layer -----------------------------------------------------------------

def dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 customer dimension: a version per change of name or city."""
    return _public(Warehouse.open(spark, root).dim_customer, curated.DIM_CUSTOMER_COLUMNS)


def dim_product_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 product dimension: a version per change of name, category or price."""
    return _public(Warehouse.open(spark, root).dim_product, curated.DIM_PRODUCT_COLUMNS)


def masked_customer_dimension(spark: SparkSession, root: str, role: str = "ANALYST") -> DataFrame:
    """The customer dimension as a non-admin reader sees it: names masked to their first character."""
    dim = _public(Warehouse.open(spark, root).dim_customer, curated.DIM_CUSTOMER_COLUMNS)
    if role.upper() == "ADMIN":
        return dim
    return dim.withColumn("name", mask_initial("name"))


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per order item with the versions current at first load, re-priced at current prices."""
    wh = Warehouse.for_tables(spark, root, "order_items")
    return wh.fact_sales


def fact_customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Validated activity with the customer version current at first load."""
    return Warehouse.for_tables(spark, root, "user_activity").fact_customer_activity


def customer_daily_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Snapshot per current customer version for ``as_of``: orders, spend, churn flag."""
    return _public(Warehouse.open(spark, root).summary(as_of), curated.SUMMARY_COLUMNS)


def dim_product_type1(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension overwritten in place, one stable surrogate key per product."""
    return Warehouse.open(spark, root).dim_product_type1


def fact_orders_insert_only(spark: SparkSession, root: str) -> DataFrame:
    """Order headers inserted once, keeping the amount first validated."""
    return Warehouse.for_tables(spark, root, "orders").fact_orders.drop(RUN)


def fact_order_items_first_price(spark: SparkSession, root: str) -> DataFrame:
    """Order items inserted once, priced at the product price of their first load."""
    return Warehouse.for_tables(spark, root, "order_items").fact_order_items.drop(RUN)


def fact_user_activity_dated(spark: SparkSession, root: str) -> DataFrame:
    """Activity inserted once, with its calendar date."""
    return Warehouse.for_tables(spark, root, "user_activity").fact_user_activity.drop(RUN)


def customer_360(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per current customer: identity, orders, spend, last order, activity count, recency."""
    wh = Warehouse.open(spark, root)
    return curated.customer_360(wh.dim_customer, wh.fact_orders, wh.fact_user_activity, as_of)


def customer_360_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The customer-360 job over all runs: what each added to the stored tables, and the totals after it."""
    return customer_360_job.refresh(Warehouse.open(spark, root).validated, spark, work_dir(spark, "customer-360"))


def customer_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded change of a customer's name or city, from the type-2 history."""
    return reports.customer_change_log(Warehouse.open(spark, root).dim_customer)


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price and category changes of products with the relative price change."""
    return reports.product_price_changes(Warehouse.open(spark, root).dim_product)


def build_layers(spark: SparkSession, root: str) -> "Warehouse":
    """Build and store every layer of ``root`` (validated, dimensions, facts, snapshots) now."""
    wh = Warehouse.open(spark, root)
    for layer in ("dim_customer", "dim_product", "fact_sales", "fact_customer_activity", "snapshots"):
        getattr(wh, layer)
    return wh


def curated_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The customer snapshot table after every run's curated refresh."""
    return Warehouse.open(spark, root).snapshots


def churn_rate(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Share of churned customers in the snapshot of ``as_of``."""
    return kpis.churn_rate(Warehouse.open(spark, root).snapshots_of(as_of), as_of)


def churn_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate for every snapshot day."""
    return kpis.churn_rate_trend(Warehouse.open(spark, root).snapshots)


def customer_segments(spark: SparkSession, root: str, as_of: str = AS_OF, vip_spend=1000, vip_orders=5,
                      high_spend=500) -> DataFrame:
    """Customers, revenue and mean lifetime value per value segment on ``as_of``."""
    day = Warehouse.open(spark, root).snapshots_of(as_of)
    return kpis.customer_segments(day, as_of, vip_spend, vip_orders, high_spend)


def segment_migration(spark: SparkSession, root: str, from_date: str = "2024-05-31",
                      to_date: str = AS_OF) -> DataFrame:
    """Customers moving between value segments from ``from_date`` to ``to_date``."""
    return kpis.segment_migration(Warehouse.open(spark, root).snapshots_of(from_date, to_date), from_date, to_date)


def customer_value_tiers(spark: SparkSession, root: str, as_of: str = AS_OF, high=1000, medium=250) -> DataFrame:
    """High, Medium and Low spend tier of every snapshot row on ``as_of``."""
    return kpis.customer_value_tiers(Warehouse.open(spark, root).snapshots_of(as_of), as_of, high, medium)


# ---- KPIs over the sales fact --------------------------------------------------------

def _sales(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.for_tables(spark, root, "order_items")


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue growth from the sales fact, newest month first."""
    wh = _sales(spark, root)
    return kpis.monthly_revenue_growth(wh.fact_sales, wh.dim_date)


def category_aov(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, distinct orders and average order value per product category."""
    wh = _sales(spark, root)
    return kpis.category_aov(wh.fact_sales, wh.dim_product)


def top_customers_by_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest sales revenue over all their versions."""
    wh = _sales(spark, root)
    return kpis.top_customers_by_revenue(wh.fact_sales, wh.dim_customer, n)


def popular_categories(spark: SparkSession, root: str) -> DataFrame:
    """Product categories ranked by units sold."""
    wh = _sales(spark, root)
    return kpis.popular_categories(wh.fact_sales, wh.dim_product)


def daily_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, units and orders per product category."""
    wh = _sales(spark, root)
    return kpis.daily_category_revenue(wh.fact_sales, wh.dim_product)


def city_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, buyers and orders per city of the customer version each sale was loaded with."""
    wh = _sales(spark, root)
    return kpis.city_revenue(wh.fact_sales, wh.dim_customer)


def revenue_calendar_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by year, quarter and month with subtotals."""
    wh = _sales(spark, root)
    return kpis.revenue_calendar_rollup(wh.fact_sales, wh.dim_date)


def weekday_weekend_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per day of week with the weekend flag and mean per selling day."""
    wh = _sales(spark, root)
    return kpis.weekday_weekend_revenue(wh.fact_sales, wh.dim_date)


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue as first reported and now, split into late sales and revaluation."""
    wh = _sales(spark, root)
    return restatement.revenue_restatement(wh.validated, wh.sales_keys, wh.fact_sales)


def product_co_purchase_pairs(spark: SparkSession, root: str, min_orders: int = 3) -> DataFrame:
    """Pairs of products in at least ``min_orders`` common orders, whatever the orders' size, with their support."""
    items = Warehouse.for_tables(spark, root, "order_items").table("order_items").select("order_id", "product_id")
    orders = items.agg(F.count_distinct("order_id").alias("orders"))
    return (pairs_together(items, "order_id", "product_id", min_orders).crossJoin(F.broadcast(orders))
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("together").alias("orders_together"),
                    pct(F.col("together"), F.col("orders"), 4).alias("support_pct")))


def engagement_rate(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Share of the current customer base with activity in the last ``days`` days."""
    wh = Warehouse.for_tables(spark, root, "user_activity")
    return kpis.engagement_rate(wh.fact_customer_activity, wh.dim_customer, as_of, days)


def publish_kpi_views(spark: SparkSession, root: str, as_of: str = AS_OF) -> list[str]:
    """Register the KPI jobs of ``root`` as temporary views for SQL readers; returns the view names."""
    views = {
        "monthly_revenue_growth": monthly_revenue_growth(spark, root),
        "churn_rate": churn_rate(spark, root, as_of),
        "customer_segments": customer_segments(spark, root, as_of),
        "category_aov": category_aov(spark, root),
        "engagement_rate": engagement_rate(spark, root, as_of),
        "masked_customer_dimension": masked_customer_dimension(spark, root),
    }
    kpis.publish(spark, views)
    return sorted(views)


# ---- analytics on the validated layer -------------------------------------------------

def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each sign-up month cohort ordering k months later."""
    wh = Warehouse.for_tables(spark, root, "orders")
    return analytics.signup_cohort_retention(wh.table("customers"), wh.table("orders"))


def rfm_scores(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer with orders."""
    return analytics.rfm_scores(Warehouse.for_tables(spark, root, "orders").table("orders"), as_of)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of buyers who already bought in an earlier month."""
    return analytics.repeat_purchase_rate(Warehouse.for_tables(spark, root, "orders").table("orders"))


def signup_to_first_order(spark: SparkSession, root: str) -> DataFrame:
    """Days from sign-up to first order per validated customer who ordered."""
    wh = Warehouse.for_tables(spark, root, "orders")
    return analytics.signup_to_first_order(wh.table("customers"), wh.table("orders"))


def cart_to_order_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of add-to-cart events followed by an order within seven days."""
    wh = Warehouse.open(spark, root)
    return analytics.cart_to_order_conversion(wh.table("user_activity"), wh.table("orders"))


def activity_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly customers that get from viewing pages to the cart, the checkout and a purchase within a week."""
    return funnel.activity_funnel(Warehouse.for_tables(spark, root, "user_activity").table("user_activity"))


def churn_propensity_model(spark: SparkSession, root: str, cutoff: str = "2024-03-31") -> DataFrame:
    """Probability of 90 silent days after ``cutoff`` for held-out customers, from a model trained on the others."""
    wh = Warehouse.for_tables(spark, root, "customers", "orders", "user_activity")
    return churn_model.churn_scores(spark, wh.table("customers"), wh.table("orders"), wh.table("user_activity"), cutoff,
                                    work_dir(spark, "churn-model"))


def customer_lifetime_value_prediction(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Expected orders and spend of every customer in the 180 days after ``as_of``, learned from the 180 days up to it."""
    wh = Warehouse.for_tables(spark, root, "orders")
    before = str(date.fromisoformat(as_of) - timedelta(days=lifetime_value.PERIOD_DAYS))
    known, now = [lifetime_value.purchase_histories(wh.table("customers"), wh.table("orders"), day) for day in (before, as_of)]
    return lifetime_value.predict(lifetime_value.fit(materialize(known, "histories")), now)


def customer_value_clusters(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Every customer's spend, orders, recency and activity, and the behavioural segment that they fall into."""
    wh = Warehouse.for_tables(spark, root, "customers", "orders", "user_activity")
    return clusters.value_clusters(
        clusters.customer_behaviour(wh.table("customers"), wh.table("orders"), wh.table("user_activity"), as_of))


def monthly_revenue_forecast(spark: SparkSession, root: str, as_of: str = AS_OF, months: int = 3) -> DataFrame:
    """Expected revenue per category of the ``months`` after ``as_of``."""
    return revenue_forecast.forecast(daily_category_revenue(spark, root), as_of, months)


def activity_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each customer's activity with no gap over ``gap_minutes``."""
    wh = Warehouse.for_tables(spark, root, "user_activity")
    return analytics.activity_sessions(wh.table("user_activity"), gap_minutes)


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active customers per day (HyperLogLog++)."""
    wh = Warehouse.for_tables(spark, root, "user_activity")
    return analytics.approx_daily_active_customers(wh.table("user_activity"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per month."""
    return analytics.approx_order_value_quantiles(Warehouse.for_tables(spark, root, "orders").table("orders"))


def approx_top_products(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Top ``n`` products by units sold."""
    return analytics.approx_top_products(Warehouse.for_tables(spark, root, "order_items").table("order_items"), n)


# ---- landing ----------------------------------------------------------------------




# ---- streaming jobs, run to completion over the current files -------------------------------

def _run_stream(spark: SparkSession, name: str, start, read, source: DataFrame) -> DataFrame:
    from martflow.session import materialize, work_dir
    base = work_dir(spark, name)
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    query = start(source, out, checkpoint)
    query.awaitTermination()
    return read(spark, out)
