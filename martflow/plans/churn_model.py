"""Probability that a customer goes silent: no order and no activity in the days after a cutoff.

Orders and events are first added up per customer, so a customer with very many of
them is one row like any other; a logistic regression is then fitted on all customers
that are not held out. Features see nothing dated after the cutoff, and the label sees
only what comes after it.

The folder of a trained model holds the fitted Spark pipeline (``model``), its cutoff and
feature list (``settings.json``) and the scores of held-out customers (``scores``).
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.session import materialize
from martflow.sources import fs

SILENT_DAYS = 90
RECENT_DAYS = (14, 30, 90)
FEATURES = ("tenure", "order_recency", "event_recency", "spend",
            *[f"{kind}_{days}" for kind in ("orders", "events") for days in (*RECENT_DAYS, "all")])


def _history(rows: DataFrame, day: Column, kind: str, cutoff: Column, *sums: Column) -> DataFrame:
    """Per customer: days since the last row up to ``cutoff``, rows in recent days, and whether any row follows soon after."""
    age = F.date_diff(cutoff, day)
    return rows.groupBy("customer_id").agg(
        F.min(F.when(age >= 0, age)).alias(f"{kind}_age"),
        *[F.count(F.when((age >= 0) & (age < days), 1)).alias(f"{kind}s_{days}") for days in RECENT_DAYS],
        F.count(F.when(age >= 0, 1)).alias(f"{kind}s_all"),
        F.coalesce(F.bool_or((age < 0) & (age >= -SILENT_DAYS)), F.lit(False)).alias(f"{kind}_after"), *sums)


def customer_examples(customers: DataFrame, orders: DataFrame, activity: DataFrame, cutoff: str) -> DataFrame:
    """``customer_id``, :data:`FEATURES` and ``label`` (1.0: silent after ``cutoff``) of every customer signed up by then."""
    end = F.lit(cutoff).cast("date")
    spend = F.sum(F.when(F.col("order_date") <= end, F.col("total_amount"))).cast("double").alias("spend")
    rows = (customers.where(F.col("signup_date") <= end).select("customer_id", F.date_diff(end, "signup_date").alias("tenure"))
            .join(_history(orders, F.col("order_date"), "order", end, spend), "customer_id", "left")
            .join(_history(activity, F.to_date("activity_time"), "event", end), "customer_id", "left"))
    value = {"order_recency": F.coalesce("order_age", "tenure"), "event_recency": F.coalesce("event_age", "tenure")}
    scaled = [F.log1p(F.greatest(F.coalesce(value.get(name, F.col(name)), F.lit(0)), F.lit(0)).cast("double")).alias(name)
              for name in FEATURES]
    active = F.coalesce("order_after", F.lit(False)) | F.coalesce("event_after", F.lit(False))
    return rows.select("customer_id", *scaled, F.when(active, 0.0).otherwise(1.0).alias("label"))


def held_out(customer_id: str = "customer_id") -> Column:
    """Whether a customer's hash lies in the lowest fifth."""
    return F.crc32(customer_id) < (1 << 32) // 5


def train(examples: DataFrame, folder: str, cutoff: str) -> PipelineModel:
    """Fit the model on all ``examples`` that are not held out, and save it in ``folder``."""
    known = examples.where(~held_out())
    if known.isEmpty():
        raise ValueError(f"no customer signed up by {cutoff} to learn from")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                             LogisticRegression(regParam=0.01, maxIter=50)]).fit(known)
    model.write().overwrite().save(f"{folder}/model")
    settings = {"cutoff": cutoff, "silent_days": SILENT_DAYS, "features": FEATURES}
    fs.write_text(examples.sparkSession, f"{folder}/settings.json", json.dumps(settings))
    return model


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """``customer_id`` and ``churn_probability`` of every row."""
    return model.transform(examples).select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def churn_scores(spark: SparkSession, customers: DataFrame, orders: DataFrame, activity: DataFrame, cutoff: str,
                 folder: str) -> DataFrame:
    """Train on four fifths of the customers; the written scores of the others."""
    examples = materialize(customer_examples(customers, orders, activity, cutoff), "churn-examples")
    score(train(examples, folder, cutoff), examples.where(held_out())).write.mode("overwrite").parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")
