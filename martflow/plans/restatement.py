"""How each month's revenue changed after it was first reported.

A month is reported after the first run that starts once the month is over. The sales fact is
re-priced in every run, so its value at the report is put together from the quantity and the price that
were valid then. The fact itself is not replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.asof import intervals, version_at
from martflow.operators.keys import crowded_buckets
from martflow.plans.curated import price_intervals
from martflow.plans.validation import RUN, ValidationResult

MONEY = "decimal(22,2)"


def month_reports(sales: DataFrame, runs: DataFrame) -> DataFrame:
    """``month`` and ``_report``, the run after which it is reported; NULL if no run follows the month."""
    months = sales.select(F.trunc("order_date", "month").alias("month")).distinct()
    over = F.add_months("month", 1).cast("timestamp_ntz")
    # Months and runs are both bounded by the calendar.
    return months.join(F.broadcast(runs), F.col(RUN) >= over, "left").groupBy("month").agg(F.min(RUN).alias("_report"))


def revenue_restatement(v: ValidationResult, keys: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue of each month as reported and now, split into late sales and revaluation of known ones.

    ``keys`` are the sales keys with the run that added each sale, ``sales`` is the current fact."""
    runs = v.runs("customers", "products", "orders", "order_items").distinct()
    reports = month_reports(sales, runs)
    placed = (keys.select("order_item_id", "product_id", F.trunc("order_date", "month").alias("month"), RUN)
              .join(F.broadcast(reports), "month"))
    known = placed.where(F.col(RUN) <= F.col("_report"))
    quantities = intervals(v.history("order_items").select("order_item_id", RUN, "quantity"), "order_item_id", RUN)
    known = version_at(known.drop(RUN), "order_item_id", "_report", quantities, "order_item_id", ["quantity"], crowded=())
    known = version_at(known, "product_id", "_report", price_intervals(v.history("products")), "product_id", ["price"],
                       crowded=crowded_buckets(keys, "product_id"))
    reported = known.groupBy("month").agg(
        F.sum((F.col("quantity") * F.col("price")).cast("decimal(12,2)")).alias("_reported"))
    late = F.when(F.col(RUN) > F.col("_report"), F.col("total_amount"))
    current = (sales.select("order_item_id", "total_amount").join(placed, "order_item_id")
               .groupBy("month", "_report").agg(F.sum("total_amount").alias("_current"), F.sum(late).alias("_late")))
    is_reported = F.col("_report").isNotNull()
    zero = F.lit(0).cast(MONEY)
    amount = lambda c: F.when(is_reported, F.coalesce(F.col(c).cast(MONEY), zero))
    return current.join(reported, "month", "left").select(
        "month", amount("_reported").alias("reported_revenue"), F.col("_current").cast(MONEY).alias("current_revenue"),
        amount("_late").alias("late_revenue"),
        (F.col("_current") - amount("_late") - amount("_reported")).cast(MONEY).alias("revaluation"))
