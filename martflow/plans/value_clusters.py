"""Behavioural segments: k-means over spend, orders, recency and activity of every customer.

The four measures are added up per customer, put on a logarithmic scale and divided by their
spread. Of several starts the tightest clustering is taken, so the segments don't hang on one
random draw, and clusters are numbered by spend, so their numbers keep their meaning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import materialize

MEASURES = ("spend", "orders", "recency_days", "events")
LONGEST_RECENCY = 365


def customer_behaviour(customers: DataFrame, orders: DataFrame, activity: DataFrame, as_of: str) -> DataFrame:
    """``customer_id`` and :data:`MEASURES` up to ``as_of`` of every customer; ``recency_days`` counts from the last order
    and is 365 at most, also without any order."""
    end = F.lit(as_of).cast("date")
    bought = orders.where(F.col("order_date") <= end).groupBy("customer_id").agg(
        F.sum("total_amount").alias("spend"), F.count("*").alias("orders"), F.max("order_date").alias("last_order"))
    acted = activity.where(F.to_date("activity_time") <= end).groupBy("customer_id").agg(F.count("*").alias("events"))
    recency = F.least(F.coalesce(F.date_diff(end, "last_order"), F.lit(LONGEST_RECENCY)), F.lit(LONGEST_RECENCY))
    return (customers.select("customer_id").join(bought, "customer_id", "left").join(acted, "customer_id", "left")
            .select("customer_id", F.coalesce("spend", F.lit(0)).cast("decimal(22,2)").alias("spend"),
                    F.coalesce("orders", F.lit(0)).alias("orders"), recency.alias("recency_days"),
                    F.coalesce("events", F.lit(0)).alias("events")))


def value_clusters(behaviour: DataFrame, clusters: int = 5, starts: int = 12, seed: int = 1) -> DataFrame:
    """``behaviour`` with ``value_cluster``, from 1 for the customers who spend most.

    There are fewer clusters if fewer customers differ."""
    behaviour = materialize(behaviour, "behaviour")
    unlike = behaviour.select(*MEASURES).distinct().limit(clusters).count()
    if unlike < 2:
        return behaviour.withColumn("value_cluster", F.lit(1))
    logs = [F.log1p(F.greatest(F.col(name), F.lit(0)).cast("double")).alias(f"log_{name}") for name in MEASURES]
    scaler = Pipeline(stages=[VectorAssembler(inputCols=[f"log_{name}" for name in MEASURES], outputCol="logs"),
                              StandardScaler(inputCol="logs", outputCol="features")])
    rows = behaviour.select("*", *logs)
    points = scaler.fit(rows).transform(rows).select(*behaviour.columns, "features")
    models = [KMeans(k=unlike, seed=seed * starts + i, maxIter=100, tol=1e-6).fit(points) for i in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    spend = [center[0] for center in best.clusterCenters()]
    number = {cluster: i + 1 for i, cluster in enumerate(sorted(range(len(spend)), key=lambda c: -spend[c]))}
    numbers = F.array(*[F.lit(number[cluster]) for cluster in range(len(spend))])
    return best.transform(points).select(*behaviour.columns, numbers[F.col("prediction")].alias("value_cluster"))


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """One row per cluster: its customers and the mean of each measure."""
    return clustered.groupBy("value_cluster").agg(
        F.count("*").alias("customers"), *[F.avg(name).cast("double").alias(f"mean_{name}") for name in MEASURES])
