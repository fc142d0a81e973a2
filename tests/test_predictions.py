"""Value clusters, lifetime value and revenue forecasts: small exact cases, and quality on held-out customers and months."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow import queries as Q
from martflow.plans import lifetime_value, revenue_forecast, value_clusters
from martflow.plans.churn_model import held_out
from martflow.plans.warehouse import Warehouse

ORDERS = "customer_id string, order_date date, total_amount decimal(10,2)"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def tables(spark, folder):
    wh = Warehouse.for_tables(spark, folder, "customers", "orders", "user_activity")
    return [wh.table(name) for name in ("customers", "orders", "user_activity")]


def test_series_fill_months_without_sales_and_end_with_the_last_whole_month(spark):
    daily = spark.createDataFrame(
        [(date(2024, 1, 5), "a", Decimal(10)), (date(2024, 1, 9), "a", Decimal(5)), (date(2024, 3, 1), "a", Decimal(7)),
         (date(2024, 4, 2), "a", Decimal(99)), (date(2024, 3, 31), None, Decimal(4)), (None, "a", Decimal(50))],
        "order_date date, category string, revenue decimal(22,2)")
    series = lambda as_of: {r.category: r.revenues for r in revenue_forecast.monthly_series(daily, as_of).collect()}
    assert series("2024-04-29") == {"a": [15, 0, 7], None: [4]}
    assert series("2024-04-30") == {"a": [15, 0, 7, 99], None: [4, 0]}
    assert series("2023-12-31") == {}
    assert revenue_forecast.forecast(daily, "2023-12-31").count() == 0


def test_steady_revenue_goes_on_and_growing_revenue_grows(spark):
    def expected(revenue):
        rows = [(date(2024, m, 1), name, Decimal(share * revenue(m))) for m in range(1, 7) for name, share in (("a", 1), (None, 3))]
        daily = spark.createDataFrame(rows, "order_date date, category string, revenue decimal(22,2)")
        return {(r.category, r.month.month): float(r.expected_revenue)
                for r in revenue_forecast.forecast(daily, "2024-06-30", 2).collect()}

    assert expected(lambda month: 100) == {("a", 7): 100, ("a", 8): 100, (None, 7): 300, (None, 8): 300}
    growing = expected(lambda month: 100 * month)
    assert 600 < growing["a", 7] < growing["a", 8] < 800
    assert growing[None, 7] == pytest.approx(3 * growing["a", 7], abs=0.02)


def test_forecast_beats_repeating_the_last_month(spark, folder):
    daily = Q.daily_category_revenue(spark, folder).cache()
    errors = [0.0, 0.0]
    for before, after in (("2024-03-31", "2024-04-30"), ("2024-04-30", "2024-05-31"), ("2024-05-31", "2024-06-30")):
        last, actual = [{r.category: r.revenues[-1] for r in revenue_forecast.monthly_series(daily, day).collect()}
                        for day in (before, after)]
        for row in revenue_forecast.forecast(daily, before, 1).collect():
            errors[0] += abs(float(row.expected_revenue) - actual[row.category])
            errors[1] += abs(last[row.category] - actual[row.category])
    assert errors[0] < errors[1]


def test_histories_split_orders_at_the_cutoff(spark):
    customers = spark.createDataFrame([("a", date(2023, 1, 1)), ("b", None), ("c", date(2024, 1, 2))], "customer_id string, signup_date date")
    orders = spark.createDataFrame(
        [("a", date(2024, 1, 1), Decimal(10)), ("a", date(2023, 12, 1), Decimal(30)), ("a", date(2024, 1, 2), Decimal(5)),
         ("a", date(2023, 7, 5), Decimal(1000)), ("a", date(2024, 6, 30), Decimal(1000))], ORDERS)
    rows = {r.customer_id: r for r in lifetime_value.purchase_histories(customers, orders, "2024-01-01").collect()}
    assert rows.keys() == {"a", "b"}
    a, b = rows["a"], rows["b"]
    assert (a.orders, a.spend, a.orders_30, a.orders_90, a.recency, a.tenure, a.next_orders, a.next_spend) == (2, 40, 1, 2, 0, 180, 1, 5)
    assert (b.orders, b.spend, b.recency, b.next_orders) == (0, 0, 180, 0)
    with pytest.raises(ValueError, match="to learn from"):
        lifetime_value.fit(lifetime_value.purchase_histories(customers, orders.limit(0), "2024-01-01"))


def test_predicted_spend_beats_repeating_the_last_period(tables):
    histories = lifetime_value.purchase_histories(*tables[:2], "2024-01-02").cache()
    predicted = lifetime_value.predict(lifetime_value.fit(histories.where(~held_out())), histories.where(held_out()))
    squared = lambda guess: F.sum((F.col(guess) - F.col("next_spend")) ** 2)
    error, repeated = predicted.join(histories, "customer_id").agg(squared("predicted_spend"), squared("spend")).first()
    assert 0 < error < repeated


def test_every_customer_has_a_predicted_spend(spark, folder, tables):
    got = Q.customer_lifetime_value_prediction(spark, folder)
    signed_up = tables[0].where("signup_date <= '2024-06-30' or signup_date is null")
    assert got.count() == got.select("customer_id").distinct().count() == signed_up.count()
    assert got.where("predicted_spend >= 0 and expected_orders >= 0").count() == got.count()


def test_behaviour_of_customers_with_and_without_orders(spark):
    customers = spark.createDataFrame([("a",), ("b",)], "customer_id string")
    orders = spark.createDataFrame([("a", date(2024, 6, 1), Decimal(3)), ("a", date(2024, 7, 1), Decimal(9))], ORDERS)
    events = spark.createDataFrame([("b", datetime(2024, 6, 30, 23)), ("b", datetime(2024, 7, 1))], "customer_id string, activity_time timestamp_ntz")
    behaviour = value_clusters.customer_behaviour(customers, orders, events, "2024-06-30")
    assert sorted(map(tuple, behaviour.collect())) == [("a", 3, 1, 29, 0), ("b", 0, 0, 365, 1)]
    assert value_clusters.value_clusters(behaviour.where("false")).count() == 0
    assert {r.value_cluster for r in value_clusters.value_clusters(behaviour).collect()} == {1, 2}


def test_clusters_do_not_depend_on_the_seed(tables):
    behaviour = value_clusters.customer_behaviour(*tables, "2024-06-30")
    one, other = [value_clusters.value_clusters(behaviour, seed=seed) for seed in (1, 2)]
    both = one.join(other.select("customer_id", F.col("value_cluster").alias("other")), "customer_id")
    assert both.where("value_cluster = other").count() >= 0.95 * behaviour.count()
    profiles = value_clusters.cluster_profiles(one).orderBy("value_cluster").collect()
    assert [p.value_cluster for p in profiles] == [1, 2, 3, 4, 5]
    assert sum(p.customers for p in profiles) == behaviour.count()
    assert profiles[0].mean_spend == max(p.mean_spend for p in profiles)
