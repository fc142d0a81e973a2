"""Spark jobs agree with their DuckDB reference SQL on the small and the odd tables."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from martflow.oracle import reference_sql

TABLES = ("customer_feed", "product_feed", "order_feed", "order_item_feed", "activity_feed", "landed_lines")


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def duck_rows(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("chunk", [1, 7, 60, 100000])
def test_sessions_do_not_depend_on_chunk_length(spark, small_dir, chunk):
    from martflow.plans.analytics import activity_sessions
    from martflow.plans.validation import validate_batch
    from martflow.sources.feeds import read_feeds
    acts = validate_batch(read_feeds(spark, small_dir, ("customers", "user_activity"))).table("user_activity")
    root = small_dir
    expected = Counter(duck_rows(root, reference_sql()["activity_sessions"]))
    got = Counter(tuple(_norm(v) for v in r) for r in activity_sessions(acts, 30, chunk).collect())
    assert got == expected
