"""Dimensions, facts and the daily snapshot equal literal run-by-run refreshing."""

import datetime as dt
from collections import Counter

import pytest

from martflow.plans import curated
from martflow.plans.validation import validate_batch
from martflow.sources.feeds import read_feeds
from tests.helpers import model_for


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    root = small_dir if request.param == "small" else odd_dir
    model = model_for(root)
    v = validate_batch(read_feeds(spark, root))
    dim_c = curated.dim_customer(v).cache()
    dim_p = curated.dim_product(v).cache()
    return model, v, dim_c, dim_p


def _version_ids(rows, sk, key):
    return {r[sk]: (r[key], r["_from_run"]) for r in rows}


def test_dimensions_match_model(case):
    model, _, dim_c, dim_p = case
    for dim, mdim, key, cols in ((dim_c, model.dim_customer, "customer_id", ("name", "city", "signup_date")),
                                 (dim_p, model.dim_product, "product_id", ("product_name", "category", "price"))):
        got = Counter((r[key], r["_from_run"], r["_to_run"], r["effective_start_date"], r["effective_end_date"],
                       r["is_current"]) + tuple(r[c] for c in cols) for r in dim.collect())
        exp = Counter((v["key"], v["from_run"], v["to_run"], v["effective_start_date"], v["effective_end_date"],
                       v["is_current"]) + tuple(v[c] for c in cols) for v in mdim)
        assert got == exp
        sks = [r[0] for r in dim.select(dim.columns[0]).collect()]
        assert len(sks) == len(set(sks))


def test_fact_sales_match_model(case):
    model, v, dim_c, dim_p = case
    cmap = _version_ids(dim_c.collect(), "customer_sk", "customer_id")
    pmap = _version_ids(dim_p.collect(), "product_sk", "product_id")
    mc = {x["sk"]: (x["key"], x["from_run"]) for x in model.dim_customer}
    mp = {x["sk"]: (x["key"], x["from_run"]) for x in model.dim_product}
    got = Counter((r.order_item_id, r.order_id, cmap[r.customer_sk], pmap[r.product_sk], r.date_id, r.order_date,
                   r.quantity, r.total_amount) for r in curated.fact_sales(v, dim_c, dim_p).collect())
    exp = Counter((f["order_item_id"], f["order_id"], mc[f["customer_sk"]], mp[f["product_sk"]], f["date_id"],
                   f["order_date"], f["quantity"], f["total_amount"]) for f in model.fact_sales.values())
    assert got == exp


def test_fact_activity_and_summary_match_model(case):
    model, v, dim_c, dim_p = case
    cmap = _version_ids(dim_c.collect(), "customer_sk", "customer_id")
    mc = {x["sk"]: (x["key"], x["from_run"]) for x in model.dim_customer}
    acts = curated.fact_customer_activity(v, dim_c)
    got = Counter((r.activity_id, cmap[r.customer_sk], r.activity_type, r.activity_time) for r in acts.collect())
    exp = Counter((a["activity_id"], mc[a["customer_sk"]], a["activity_type"], a["activity_time"])
                  for a in model.fact_activity.values())
    assert got == exp
    summary = curated.customer_summary(dim_c, curated.fact_sales(v, dim_c, dim_p), acts, "2024-06-30")
    got = Counter((cmap[r.customer_sk], r.customer_id, r.snapshot_date, r.total_orders, r.total_spent,
                   r.last_order_date, r.avg_order_value, r.churn_flag) for r in summary.collect())
    exp = Counter((mc[r["customer_sk"]], r["customer_id"], r["snapshot_date"], r["total_orders"], r["total_spent"],
                   r["last_order_date"], r["avg_order_value"], r["churn_flag"])
                  for r in model.summary(dt.date(2024, 6, 30)))
    assert got == exp


def test_accumulated_snapshots_match_model(case):
    from martflow.plans.snapshots import accumulated_snapshots
    model, v, dim_c, dim_p = case
    cmap = _version_ids(dim_c.collect(), "customer_sk", "customer_id")
    mc = {x["sk"]: (x["key"], x["from_run"]) for x in model.dim_customer}
    got = Counter((cmap[r.customer_sk], r.customer_id, r.snapshot_date, r.total_orders, r.total_spent,
                   r.last_order_date, r.avg_order_value, r.churn_flag)
                  for r in accumulated_snapshots(v, dim_c, dim_p).collect())
    exp = Counter((mc[r["customer_sk"]], r["customer_id"], r["snapshot_date"], r["total_orders"], r["total_spent"],
                   r["last_order_date"], r["avg_order_value"], r["churn_flag"]) for r in model.snapshots.values())
    assert sum(got.values()) == sum(exp.values())
    assert got == exp
