"""Readers for the raw feed tables and the landed-lines table.

A raw table is append-only Parquet with the four business columns and the load
columns. Only the needed columns are selected, so Parquet column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martflow.feeds import FEEDS, LOAD_TS, SOURCE_FILE, Feed


def table_path(root: str, table: str) -> str:
    return os.path.join(root, f"{table}.parquet")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Batch scan of one Parquet table under ``root``."""
    return spark.read.parquet(table_path(root, table))


def read_feed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """The raw rows of one feed with exactly the raw columns, in a fixed order."""
    df = read_table(spark, root, feed.table)
    return df.select(*feed.columns, LOAD_TS, SOURCE_FILE)


def read_feeds(spark: SparkSession, root: str, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Raw rows of the named feeds (all five by default), keyed by feed name."""
    return {f.name: read_feed(spark, root, f) for f in FEEDS if names is None or f.name in names}


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of landed, not yet loaded files: file_path, landed_at, line_number, line."""
    return read_table(spark, root, "landed_lines").select("file_path", "landed_at", "line_number", "line")
