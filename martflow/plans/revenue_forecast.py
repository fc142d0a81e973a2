"""Revenue of the next months per category, by exponential smoothing.

A single category's months jump too much to show a trend, so the trend is taken from the
revenue of all categories together, and each category gets its smoothed share of that.
Months become one short array per series, bounded by the calendar, over which level and
trend are folded. Smoothing weights are those with the least error when every known month
is forecast from the months before it.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.session import materialize

LEVEL_WEIGHTS = (0.2, 0.4, 0.6, 0.8, 1.0)
TREND_WEIGHTS = (0.0, 0.2, 0.4, 0.6, 0.8)
DAMPING = 0.9


def monthly_series(daily: DataFrame, as_of: str) -> DataFrame:
    """``category``, ``last_month`` and ``revenues``: one number per month from the category's first sale to the last
    month that is over by ``as_of``; a month without sales counts as 0."""
    last = F.add_months(F.trunc(F.date_add(F.lit(as_of).cast("date"), 1), "month"), -1)
    months = (daily.withColumn("month", F.trunc("order_date", "month")).where(F.col("month") <= last)
              .groupBy("category", "month").agg(F.sum("revenue").cast("double").alias("revenue"))
              .groupBy("category").agg(F.min("month").alias("first"),
                                       F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("known")))
    calendar = F.sequence("first", last, F.expr("interval 1 month"))
    return months.select("category", last.alias("last_month"),
                         F.transform(calendar, lambda m: F.coalesce(F.try_element_at("known", m), F.lit(0.0))).alias("revenues"))


def _smoothed(values: Column, weights: Column) -> Column:
    """Level and trend after the last month, and the summed error of each month's forecast from the months before it."""
    def state(level, trend, error):
        return F.struct(level.alias("level"), trend.alias("trend"), error.alias("error"))

    def step(was, value):
        trend = was.trend * DAMPING
        expected = was.level + trend
        level = expected + weights.level * (value - expected)
        return state(level, trend + weights.trend * (level - was.level - trend), was.error + F.abs(value - expected))

    return F.aggregate(F.slice(values, 2, F.size(values)), state(values[0], F.lit(0.0), F.lit(0.0)), step)


def _fitted(series: DataFrame, trend_weights: tuple[float, ...]) -> DataFrame:
    """``series`` with ``now``: the smoothed state of its ``values``, by the weights that suit all rows best."""
    weights = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(trend).alias("trend"))
                        for level, trend in product(LEVEL_WEIGHTS, trend_weights)])
    tried = series.withColumn("weights", F.explode(weights))
    best = (tried.groupBy("weights").agg(F.sum(_smoothed(F.col("values"), F.col("weights")).error).alias("error"))
            .agg(F.min(F.struct("error", "weights")).weights.alias("weights")))
    return series.crossJoin(F.broadcast(best)).withColumn("now", _smoothed(F.col("values"), F.col("weights"))).drop("weights")


def forecast(daily: DataFrame, as_of: str, months: int = 3) -> DataFrame:
    """``category``, ``month`` and ``expected_revenue`` (never below 0) of the ``months`` after ``as_of``.

    ``daily`` holds ``order_date``, ``category`` and ``revenue``. Rows without a date are left out, those without a
    category are a category of their own. With only one known month, the forecast repeats it."""
    daily = materialize(daily.select("order_date", "category", "revenue"), "daily-revenue")
    whole = monthly_series(daily.withColumn("category", F.lit("all")), as_of).select(F.col("revenues").alias("values"))
    ahead = F.array(*[F.struct(F.lit(n).alias("months"), F.lit(sum(DAMPING ** i for i in range(1, n + 1))).alias("trends"))
                      for n in range(1, months + 1)])
    total = _fitted(whole, TREND_WEIGHTS).select("values", "now", F.explode(ahead).alias("ahead")).select(
        "ahead.months", F.greatest(F.col("now.level") + F.col("now.trend") * F.col("ahead.trends"), F.lit(0.0)).alias("total"))
    # Both arrays end with the same month.
    earlier = F.size("values") - F.size("revenues")
    share = F.transform("revenues", lambda revenue, i: F.coalesce(F.try_divide(revenue, F.col("values")[i + earlier]), F.lit(0.0)))
    shares = _fitted(monthly_series(daily, as_of).crossJoin(F.broadcast(whole))
                     .select("category", "last_month", share.alias("values")), (0.0,))
    # One row per month to forecast.
    return shares.crossJoin(F.broadcast(total)).select(
        "category", F.add_months("last_month", F.col("months")).alias("month"),
        (F.col("now.level") * F.col("total")).cast("decimal(22,2)").alias("expected_revenue"))
