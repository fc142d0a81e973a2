"""Customer and sales analytics over the validated layer.

Several of these questions are per customer over time (sessions, conversion,
repeat purchases). A kiosk account can hold a large share of all events, so
none of them sorts one customer's raw events in a single task: events are
first collapsed per (customer, day) or split into per-hour chunks, and only
those bounded summaries meet in a per-customer window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.columns import normalized_type, pct
from martflow.operators.ranking import count_smaller
from martflow.session import materialize

#: Events whose customers share a task, so that its memory does not grow with the table.
EVENTS_PER_TASK = 500_000


def signup_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each sign-up month cohort ordering k months after the sign-up month."""
    cust = customers.select("customer_id", "signup_date", F.trunc("signup_date", "month").alias("cohort_month"))
    sizes = cust.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # An order dated before sign-up does not count, also within the sign-up month: the day decides.
    offsets = (orders.select("customer_id", "order_date").distinct().join(cust, "customer_id", "inner")
               .where(F.col("order_date") >= F.col("signup_date"))
               .withColumn("month_offset", F.months_between(F.trunc("order_date", "month"), "cohort_month").cast("int")))
    active = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count_distinct("customer_id").alias("active_customers"))
    return (active.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "month_offset", F.col("cohort_size").cast("bigint"),
                    F.col("active_customers").cast("bigint"),
                    pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct")))


def rfm_scores(orders: DataFrame, as_of: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for customers with orders up to as_of.

    A score is ``1 + floor(5 * b / n)`` with ``b`` the customers strictly worse;
    ``b`` comes from a distributed rank that never sorts all customers in one
    task (see :func:`count_smaller`)."""
    as_of_col = F.lit(as_of).cast("date")
    per = (orders.where(F.col("order_date") <= as_of_col).groupBy("customer_id").agg(
        F.datediff(as_of_col, F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast("decimal(22,2)").alias("monetary")))
    per = materialize(per, "rfm")  # ranked three times
    n = per.agg(F.count(F.lit(1)).alias("_n"))
    # Worse recency is larger: count the customers with a larger value, i.e. a smaller negated value.
    scored = per.withColumn("_neg_recency", -F.col("recency_days"))
    scored = count_smaller(scored, "_neg_recency", "_b_r")
    scored = count_smaller(scored, "frequency", "_b_f")
    scored = count_smaller(scored, "monetary", "_b_m")
    scored = scored.crossJoin(F.broadcast(n))

    def score(b: str) -> F.Column:
        return (F.lit(1) + F.call_function("div", F.col(b) * 5, F.col("_n"))).cast("int")

    return scored.select("customer_id", F.col("recency_days").cast("int"), F.col("frequency").cast("bigint"),
                         "monetary", score("_b_r").alias("r_score"), score("_b_f").alias("f_score"),
                         score("_b_m").alias("m_score"))


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Monthly buyers and the share who already bought in an earlier month."""
    months = orders.select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("order_month").alias("_first"))
    agg = months.join(first, "customer_id", "inner").groupBy("order_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_first") < F.col("order_month")).alias("repeat_buyers"))
    return agg.select("order_month", F.col("buyers").cast("bigint"), F.col("repeat_buyers").cast("bigint"),
                      pct(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate_pct"))


def signup_to_first_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Days from sign-up to the first order for every validated customer who ordered."""
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    return (customers.select("customer_id", "signup_date").join(first, "customer_id", "inner")
            .select("customer_id", "signup_date", "first_order_date",
                    F.datediff("first_order_date", "signup_date").alias("days_to_first_order")))


def cart_to_order_conversion(activity: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """Monthly add-to-cart events and the share followed by an order within ``days`` days.

    Cart events collapse to (customer, day, count) and orders to distinct
    (customer, day); a per-customer window over those day rows finds the next
    order day on or after each cart day."""
    carts = (activity.where(normalized_type("activity_type") == "add_to_cart")
             .groupBy("customer_id", F.to_date("activity_time").alias("_d"))
             .agg(F.count(F.lit(1)).alias("_events")))
    order_days = orders.select("customer_id", F.col("order_date").alias("_d")).distinct() \
        .withColumn("_events", F.lit(None).cast("bigint"))
    both = carts.withColumn("_is_order", F.lit(False)).unionByName(order_days.withColumn("_is_order", F.lit(True)))
    # Cart rows sort before order rows of the same day, so a same-day order is in the frame.
    w = (Window.partitionBy("customer_id").orderBy(F.col("_d"), F.col("_is_order"))
         .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    nxt = F.min(F.when(F.col("_is_order"), F.col("_d"))).over(w)
    marked = both.withColumn("_next_order", nxt).where(~F.col("_is_order"))
    converted = F.col("_next_order").isNotNull() & (F.col("_next_order") <= F.date_add("_d", days))
    agg = marked.groupBy(F.trunc("_d", "month").alias("event_month")).agg(
        F.sum("_events").alias("cart_events"),
        F.sum(F.when(converted, F.col("_events")).otherwise(0)).alias("converted_events"))
    return agg.select("event_month", F.col("cart_events").cast("bigint"), F.col("converted_events").cast("bigint"),
                      pct(F.col("converted_events"), F.col("cart_events")).alias("conversion_pct"))


def activity_sessions(activity: DataFrame, gap_minutes: int = 30, chunk_minutes: int = 10) -> DataFrame:
    """Sessions: runs of a customer's events with no gap over ``gap_minutes``.

    Events in one time chunk no longer than the gap always share a session, so
    each customer's events are first collapsed per chunk and type. A hot customer then has
    at most one row per type and chunk of the timeline, and one per-customer window over
    these rows finds where a session starts. The chunk length only changes
    how far events collapse, never the result."""
    gap = gap_minutes * 60 * 1_000_000
    chunk = max(1, min(gap, chunk_minutes * 60 * 1_000_000))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # Microseconds since the epoch, computed on the zone-less value (no session time zone involved).
    ev = activity.select("customer_id", F.timestamp_diff("MICROSECOND", epoch, F.col("activity_time")).alias("_t"),
                         normalized_type("activity_type").alias("_type"))
    spans = (ev.where(F.col("customer_id").isNotNull() & F.col("_t").isNotNull())
             .groupBy("customer_id", F.call_function("div", F.col("_t") - F.pmod("_t", F.lit(chunk)), F.lit(chunk)).alias("_chunk"), "_type")
             .agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_events")))
    spans = spans.repartition(1 + activity.count() // EVENTS_PER_TASK, "customer_id")
    by_start = Window.partitionBy("customer_id").orderBy("_start", "_end", "_type")
    before = F.max("_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_starts", F.coalesce(F.col("_start") - before > gap, F.lit(True)).cast("int"))
    spans = spans.withColumn("_sid", F.sum("_starts").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (spans.groupBy("customer_id", "_sid", "_type")
            .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_events").alias("_events"))
            .groupBy("customer_id", "_sid")
            .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_events").alias("events"),
                 F.count(F.lit(1)).alias("distinct_types"))
            .select("customer_id",
                    F.timestamp_add("MICROSECOND", F.col("_start"), epoch).alias("session_start"),
                    F.timestamp_add("MICROSECOND", F.col("_end"), epoch).alias("session_end"),
                    F.col("events").cast("bigint"), F.col("distinct_types").cast("bigint")))


def approx_daily_active_customers(activity: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct active customers per activity day."""
    return activity.groupBy(F.to_date("activity_time").alias("activity_date")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per month."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(q.alias("_q"))
    return agg.select("order_month", *[F.col("_q")[i].cast("double").alias(n)
                                       for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_products(items: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` products by units sold.

    Units per product are summed with map-side partial aggregation, which is
    exact and already cheap, then the top ``n`` are taken without a global sort."""
    units = items.groupBy("product_id").agg(F.sum("quantity").cast("double").alias("approx_units"))
    top = units.orderBy(F.col("approx_units").desc(), F.col("product_id").asc()).limit(n)
    w = Window.orderBy(F.col("approx_units").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "product_id", "approx_units")
