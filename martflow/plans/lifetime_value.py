"""Each customer's spend in the next 180 days, from the orders of the 180 days before.

Orders are first added up per customer. A Poisson regression over these histories predicts
how many orders follow, and a customer's own order value is drawn towards that of all
customers, the more so the fewer orders they have. Both are learned one period earlier,
where it is known what followed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 180
RECENT_DAYS = (30, 90)
FEATURES = ("tenure", "recency", "orders", *[f"orders_{days}" for days in RECENT_DAYS])


@dataclass
class SpendModel:
    order_counts: PipelineModel
    mean_value: float
    #: How many orders of a customer's own weigh as much as the mean of all customers.
    mean_weight: float


def purchase_histories(customers: DataFrame, orders: DataFrame, cutoff: str) -> DataFrame:
    """One row per customer who signed up by ``cutoff`` or has no sign-up date: orders and spend of the period before
    (``orders``, ``spend``) and after it (``next_orders``, ``next_spend``), with the model's features."""
    end = F.lit(cutoff).cast("date")
    age, amount = F.date_diff(end, "order_date"), F.col("total_amount").cast("double")
    past, after = (age >= 0) & (age < PERIOD_DAYS), (age < 0) & (age >= -PERIOD_DAYS)
    count = lambda rows: F.count(F.when(rows, 1)).cast("double")
    total = lambda rows, value: F.sum(F.when(rows, value))
    history = orders.groupBy("customer_id").agg(
        count(past).alias("orders"), total(past, amount).alias("spend"), total(past, amount * amount).alias("squares"),
        F.min(F.when(past, age)).cast("double").alias("age"),
        *[count(past & (age < days)).alias(f"orders_{days}") for days in RECENT_DAYS],
        count(after).alias("next_orders"), total(after, amount).alias("next_spend"))
    known = customers.where(F.coalesce(F.col("signup_date") <= end, F.lit(True)))
    tenure = F.least(F.coalesce(F.date_diff(end, "signup_date"), F.lit(PERIOD_DAYS)), F.lit(PERIOD_DAYS)).cast("double")
    return (known.select("customer_id", tenure.alias("tenure")).join(history, "customer_id", "left")
            .withColumn("recency", F.coalesce("age", F.lit(float(PERIOD_DAYS)))).drop("age").fillna(0.0))


def fit(histories: DataFrame) -> SpendModel:
    """Learn from histories whose next period is over."""
    spread = F.when(F.col("orders") > 0, F.col("squares") - F.col("spend") ** 2 / F.col("orders"))
    sums = histories.agg(F.sum("orders").alias("orders"), F.sum("spend").alias("spend"), F.sum("squares").alias("squares"),
                         F.sum(spread).alias("within"), F.sum(F.greatest(F.col("orders") - 1, F.lit(0.0))).alias("repeats"),
                         F.sum("next_orders").alias("next_orders")).first()
    if not sums.orders or not sums.next_orders:
        raise ValueError("no orders to learn from in one of the two periods")
    mean = sums.spend / sums.orders
    within = sums.within / sums.repeats if sums.repeats else 0.0
    between = max(sums.squares / sums.orders - mean ** 2 - within, within / 1000, 1e-9)
    logs = [F.log1p(name).alias(f"log_{name}") for name in FEATURES]
    counts = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{name}" for name in FEATURES], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="next_orders", regParam=0.01,
                                    predictionCol="expected_orders")])
    return SpendModel(counts.fit(histories.select("next_orders", *logs)), mean, within / between)


def predict(model: SpendModel, histories: DataFrame) -> DataFrame:
    """``customer_id``, ``expected_orders``, ``expected_order_value`` and ``predicted_spend`` of every row."""
    logs = [F.log1p(name).alias(f"log_{name}") for name in FEATURES]
    own = F.try_divide(F.col("spend") + model.mean_value * model.mean_weight, F.col("orders") + model.mean_weight)
    scored = model.order_counts.transform(
        histories.select("customer_id", F.coalesce(own, F.lit(model.mean_value)).alias("expected_order_value"), *logs))
    return scored.select("customer_id", "expected_orders", "expected_order_value",
                         (F.col("expected_orders") * F.col("expected_order_value")).alias("predicted_spend"))
