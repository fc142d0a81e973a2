"""Jobs do only the work that they need: which feeds are validated, and what Spark has to shuffle."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from martflow.feeds import USER_ACTIVITY
from martflow.operators import keys
from martflow.operators.keys import crowded_buckets
from martflow.operators.membership import marks_of, may_be_marked
from martflow.plans import analytics, warehouse
from martflow.plans.funnel import activity_funnel
from martflow.plans.snapshots import accumulated_snapshots
from martflow.plans.validation import history


def plan(df) -> str:
    """The physical plan, last step first."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_passing_rows_are_not_sorted_before_they_are_dealt_out(spark, small_dir):
    labelled = warehouse.Warehouse(spark, small_dir).validated_for("user_activity").feeds["user_activity"].labelled
    steps = plan(history(labelled, USER_ACTIVITY))
    assert "Exchange" in steps and "Sort" not in steps[steps.rindex("Exchange hashpartitioning"):]


def test_rows_are_dealt_out_once_for_their_history(spark, small_dir):
    labelled = warehouse.Warehouse(spark, small_dir).validated_for("user_activity").feeds["user_activity"].labelled
    assert plan(history(labelled, USER_ACTIVITY)).count("Exchange hashpartitioning") == 1


def test_hot_keys_stay_spread_and_give_the_same_facts(spark, small_dir, monkeypatch):
    def facts():
        wh = warehouse.Warehouse(spark, small_dir)
        return [sorted(map(tuple, df.collect()), key=str) for df in (wh.sales_keys, wh.activity_keys, wh.table("user_activity"))]

    plain = facts()
    acts = warehouse.Warehouse(spark, small_dir).table("user_activity")
    assert not crowded_buckets(acts, "customer_id")
    monkeypatch.setattr(keys, "CROWD", 0)
    assert 0 < len(crowded_buckets(acts, "customer_id")) < 64
    assert facts() == plain and all(plain)


def test_only_needed_feeds_are_validated(spark, small_dir, monkeypatch):
    validated = []
    validate = warehouse.validate_batch
    monkeypatch.setattr(warehouse, "validate_batch", lambda raw, **known: validated.extend(raw) or validate(raw, **known))
    wh = warehouse.Warehouse(spark, small_dir)
    assert wh.fact_orders.count() > 0
    assert sorted(validated) == ["customers", "orders"]
    assert wh.table("user_activity").count() > 0
    assert sorted(validated) == ["customers", "orders", "user_activity"]


def test_rows_stay_where_they_are_while_their_parents_are_checked(spark, small_dir):
    feeds = warehouse.Warehouse(spark, small_dir).validated.feeds
    assert all("Exchange hashpartitioning" not in plan(result.labelled) for result in feeds.values())


def test_only_rows_with_doubtful_references_are_shuffled_for_many_late_parents(spark, small_dir):
    feeds = warehouse.Warehouse(spark, small_dir).validated.feeds
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("orders", "order_items", "user_activity"):
            steps = plan(feeds[name].labelled)
            settled = steps[:steps.index("FileScan")]
            assert "Union" in settled and "Exchange hashpartitioning" not in settled, name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_marks_find_every_member(spark):
    members = spark.range(0, 3000, 3).select(F.col("id").cast("string").alias("k"))
    rows = spark.range(3000).select(F.col("id").cast("string").alias("ref")).unionByName(spark.sql("select string(null) ref"))
    marked = may_be_marked(rows, "ref", marks_of(members, "k"), "found").where("found")
    assert marked.where("ref % 3 = 0").count() == 1000 and marked.count() < 1010


def test_snapshot_rows_are_not_shuffled(spark, small_dir):
    wh = warehouse.Warehouse(spark, small_dir)
    steps = plan(accumulated_snapshots(wh.validated, wh.dim_customer, wh.dim_product, keys=wh.sales_keys, act_keys=wh.activity_keys))
    assert "Exchange hashpartitioning" not in steps[:steps.index("Generate explode(sequence(")]


def test_report_on_one_day_writes_the_snapshot_of_that_day(spark, small_dir):
    wh = warehouse.Warehouse(spark, small_dir)
    day = wh.snapshots_of("2024-06-30")
    assert "snapshots" not in vars(wh)
    rows = sorted(map(tuple, day.collect()), key=str)
    assert rows and rows == sorted(map(tuple, wh.snapshots.where("snapshot_date = '2024-06-30'").collect()), key=str)


def test_sessions_deal_out_events_twice_in_parts_of_bounded_size(spark, small_dir, monkeypatch):
    acts = warehouse.Warehouse(spark, small_dir).table("user_activity")
    monkeypatch.setattr(analytics, "EVENTS_PER_TASK", acts.count() // 20)
    steps = plan(analytics.activity_sessions(acts))
    assert steps.count("Exchange hashpartitioning") == 2 and ", 21), REPARTITION_BY_NUM" in steps


def test_funnel_deals_out_events_once(spark, small_dir):
    acts = warehouse.Warehouse(spark, small_dir).table("user_activity")
    steps = plan(activity_funnel(acts))
    assert "Exchange" not in steps[steps.rindex("Generate explode("):]
