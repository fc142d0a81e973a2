"""Type-1 product dimension, insert-only facts and customer 360 equal run-by-run refreshing."""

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
    cmap = {r.customer_sk: (r.customer_id, r._from_run) for r in dim_c.collect()}
    mc = {x["sk"]: (x["key"], x["from_run"]) for x in model.dim_customer}
    return model, v, dim_c, cmap, mc


def test_type1_dimension_equals_validated_products(case):
    model, v, *_ = case
    t1 = curated.dim_product_type1(v).collect()
    assert len({r.product_sk for r in t1}) == len(t1)
    got = Counter((r.product_id, r.product_name, r.category, r.price, r.load_ts) for r in t1)
    exp = Counter((k, p["product_name"], p["category"], p["price"], p["_load_timestamp"])
                  for k, p in model.valid["products"].items())
    assert got == exp


def test_insert_only_facts(case):
    model, v, dim_c, cmap, mc = case
    orders = curated.fact_orders_insert_only(v, dim_c).collect()
    assert Counter((r.order_id, cmap[r.customer_sk], r.order_date, r.total_amount, r.order_day) for r in orders) == \
        Counter((o["order_id"], mc[o["customer_sk"]], o["order_date"], o["total_amount"], o["order_day"])
                for o in model.fact_orders.values())
    t1 = curated.dim_product_type1(v)
    psk = {r.product_sk: r.product_id for r in t1.collect()}
    items = curated.fact_order_items_first_price(v, t1).collect()
    assert Counter((r.order_item_id, r.order_id, psk[r.product_sk], r.quantity, r.item_total) for r in items) == \
        Counter((i["order_item_id"], i["order_id"], i["product_id"], i["quantity"], i["item_total"])
                for i in model.fact_items.values())
    acts = curated.fact_user_activity_dated(v, dim_c).collect()
    assert Counter((r.activity_id, cmap[r.customer_sk], r.activity_type, r.activity_time, r.activity_date)
                   for r in acts) == \
        Counter((a["activity_id"], mc[a["customer_sk"]], a["activity_type"], a["activity_time"], a["activity_date"])
                for a in model.fact_dated_activity.values())


def test_customer_360_counts_separately(case):
    model, v, dim_c, cmap, mc = case
    as_of = dt.date(2024, 6, 30)
    c360 = curated.customer_360(dim_c, curated.fact_orders_insert_only(v, dim_c),
                                curated.fact_user_activity_dated(v, dim_c), "2024-06-30").collect()
    exp = []
    for ver in model.dim_customer:
        if not ver["is_current"]:
            continue
        sk = ver["sk"]
        os_ = [o for o in model.fact_orders.values() if o["customer_sk"] == sk]
        acts = [a for a in model.fact_dated_activity.values() if a["customer_sk"] == sk]
        last = max((o["order_date"] for o in os_), default=None)
        exp.append(((ver["key"], ver["from_run"]), ver["key"], ver["name"], ver["city"], len(os_),
                    sum(o["total_amount"] for o in os_) if os_ else None, last, len(acts),
                    (as_of - last).days if last else None))
    got = [(cmap[r.customer_sk], r.customer_id, r.name, r.city, r.total_orders, r.total_spend, r.last_order_date,
            r.total_activities, r.days_since_last_order) for r in c360]
    assert Counter(got) == Counter(exp)
