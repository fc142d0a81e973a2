"""Approximate jobs stay within their stated bounds of the exact answers."""

import os

import pytest

from martflow import queries as Q
from martflow.plans.validation import validate_batch
from martflow.sources.feeds import read_feeds


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    v = validate_batch(read_feeds(spark, root))
    exact = {n: v.table(n).toPandas() for n in ("orders", "order_items", "user_activity")}
    return root, exact


def test_daily_active_customers_within_three_percent(spark, tables):
    root, exact = tables
    acts = exact["user_activity"]
    truth = acts.groupby(acts["activity_time"].dt.date)["customer_id"].nunique()
    got = {r.activity_date: r.active_customers for r in Q.approx_daily_active_customers(spark, root).collect()}
    assert set(got) == set(truth.index)
    for day, n in truth.items():
        assert abs(got[day] - n) <= 0.03 * n


def test_order_value_quantiles_within_rank_bound(spark, tables):
    root, exact = tables
    orders = exact["orders"]
    months = orders.groupby(orders["order_date"].map(lambda d: d.replace(day=1)))
    got = {r.order_month: r for r in Q.approx_order_value_quantiles(spark, root).collect()}
    assert set(got) == set(months.groups)
    for month, g in months:
        amounts = sorted(float(a) for a in g["total_amount"])
        n = len(amounts)
        for q, value in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            assert value in amounts
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_top_products_cover_the_leaders(spark, tables):
    root, exact = tables
    items = exact["order_items"]
    units = items.groupby("product_id")["quantity"].sum().sort_values(ascending=False)
    total = units.sum()
    got = Q.approx_top_products(spark, root).collect()
    assert [r.rank_no for r in got] == list(range(1, min(20, len(units)) + 1))
    listed = {r.product_id: r.approx_units for r in got}
    for pid, value in listed.items():
        assert abs(value - units[pid]) <= 0.001 * total
    twentieth = units.iloc[min(20, len(units)) - 1]
    for pid, u in units.items():
        if u > twentieth + 0.002 * total:
            assert pid in listed
