"""Shared test helpers: reading raw feed rows as Python dicts and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from functools import lru_cache

import pyarrow.parquet as pq

from tests.replay_model import FEED_COLUMNS

TABLES = {"customers": "customer_feed", "products": "product_feed", "orders": "order_feed",
          "order_items": "order_item_feed", "user_activity": "activity_feed"}


def feed_rows(root: str) -> dict[str, list[dict]]:
    """All raw rows of the five feeds, read straight from Parquet (no Spark involved)."""
    out = {}
    for feed, table in TABLES.items():
        cols = list(FEED_COLUMNS[feed]) + ["_load_timestamp", "_source_file"]
        out[feed] = pq.read_table(os.path.join(root, f"{table}.parquet"), columns=cols).to_pylist()
    return out


def as_multiset(rows, columns) -> Counter:
    return Counter(tuple(r[c] for c in columns) for r in rows)


def spark_rows(df, columns=None) -> list[dict]:
    columns = columns or df.columns
    return [r.asDict() for r in df.select(*columns).collect()]


@lru_cache(maxsize=None)
def model_for(root: str):
    """The run-by-run model of a folder, built once per test session."""
    from tests.replay_model import replay
    return replay(feed_rows(root))
