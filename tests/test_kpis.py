"""Snapshot KPIs and the anomaly scan against values counted from the run-by-run model, not from the library's tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from martflow import queries as Q
from martflow.plans.analytics import signup_cohort_retention
from tests.helpers import model_for

DAY, NO_SNAPSHOT = "2024-06-30", "2019-01-01"


@pytest.fixture(scope="module")
def days(small_dir):
    out = defaultdict(dict)
    for (sk, day), row in model_for(small_dir).snapshots.items():
        out[str(day)][sk] = row
    return out


def segment(row):
    spent, orders = row["total_spent"], row["total_orders"]
    if spent >= 1000 and orders >= 5:
        return "VIP"
    if spent >= 500:
        return "High Value"
    return "Active Regular" if orders > 1 else "One-Time Buyer" if orders else "Prospect"


def percent(part, whole):
    return (Decimal(100) * part / whole).quantize(Decimal("0.01"), ROUND_HALF_UP) if whole else None


def as_percent(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def test_churn(spark, small_dir, days):
    expect = {day: (sum(r["churn_flag"] == "Yes" for r in rows.values()), len(rows)) for day, rows in days.items()}
    trend = {str(r.snapshot_date): (r.churned_customers, r.total_customers) for r in Q.churn_rate_trend(spark, small_dir).collect()}
    assert trend == expect
    row = Q.churn_rate(spark, small_dir, DAY).first()
    assert (row[0], row[1], as_percent(row[2])) == (*expect[DAY], percent(*expect[DAY]))
    assert tuple(Q.churn_rate(spark, small_dir, NO_SNAPSHOT).first()) == (0, 0, None)


def test_segments_and_tiers(spark, small_dir, days):
    spent = defaultdict(list)
    for row in days[DAY].values():
        spent[segment(row)].append(row["total_spent"])
    got = {r[0]: (r[1], r[2]) for r in Q.customer_segments(spark, small_dir, DAY).collect()}
    assert got == {name: (len(s), sum(s)) for name, s in spent.items()}
    assert Q.customer_segments(spark, small_dir, NO_SNAPSHOT).count() == 0
    tiers = Counter((r.customer_id, r.value_tier) for r in Q.customer_value_tiers(spark, small_dir, DAY).collect())
    name = lambda s: "High" if s >= 1000 else "Medium" if s >= 250 else "Low"
    assert tiers == Counter((r["customer_id"], name(r["total_spent"])) for r in days[DAY].values())


def test_segment_migration(spark, small_dir, days):
    before, after = days["2024-05-31"], days[DAY]
    expect = Counter((segment(before[sk]), segment(after[sk])) for sk in before.keys() & after.keys())
    got = {(r[0], r[1]): r[2] for r in Q.segment_migration(spark, small_dir, "2024-05-31", DAY).collect()}
    assert got == dict(expect)


def test_engagement(spark, small_dir):
    model = model_for(small_dir)
    since = dt.date(2024, 6, 30) - dt.timedelta(days=30)
    active = len({a["customer_sk"] for a in model.fact_activity.values() if a["activity_time"].date() >= since})
    base = sum(v["is_current"] for v in model.dim_customer)
    row = Q.engagement_rate(spark, small_dir, DAY).first()
    assert (row[0], row[1], as_percent(row[2])) == (active, base, percent(active, base))


def test_orders_before_sign_up_do_not_count(spark):
    day = dt.date
    customers = spark.createDataFrame([("a", day(2024, 1, 20)), ("b", day(2024, 1, 5))], "customer_id string, signup_date date")
    orders = spark.createDataFrame([("a", day(2024, 1, 10)), ("a", day(2024, 2, 1)), ("b", day(2024, 1, 5))],
                                   "customer_id string, order_date date")
    got = {(r.month_offset, r.active_customers) for r in signup_cohort_retention(customers, orders).collect()}
    assert got == {(0, 1), (1, 1)}
