"""Recover child rows that were rejected only because their parent arrived later.

All rejected rows are checked again by the same rules, now against all validated parents. Orders go
first, and those recovered count as parents of order items. A row whose key is validated already is left
alone, so recovery never changes a validated row, and a second pass finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.feeds import BY_NAME, LOAD_TS, SOURCE_FILE
from martflow.plans.validation import AVAIL, ERROR, ValidationResult, earliest, label
from martflow.session import materialize

CHILDREN = ("orders", "order_items", "user_activity")
COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "total_amount", "quantity", "activity_type", "activity_time")


def recover(rejected: dict[str, DataFrame], tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each child feed, the winning row of every key that can be validated now.

    ``rejected`` holds raw rows of the child feeds, ``tables`` the validated tables of all feeds."""
    keys = {name: table.select(BY_NAME[name].key) for name, table in tables.items()}
    found = {}
    for name in CHILDREN:
        feed = BY_NAME[name]
        parents = {p: keys[p].withColumn(AVAIL, earliest()) for p in feed.parents}
        passing = (label(rejected[name], feed, parents).where(F.col(ERROR).isNull())
                   .join(keys[name], feed.key, "left_anti"))
        winner = F.max(F.struct(LOAD_TS, SOURCE_FILE, *feed.payload)).alias("_w")
        rows = passing.groupBy(feed.key).agg(winner).select(feed.key, *[f"_w.{c}" for c in feed.validated_columns[1:]])
        found[name] = materialize(rows, f"recovered-{name}")
        keys[name] = keys[name].unionByName(found[name].select(feed.key))
    return found


def with_recovered(tables: dict[str, DataFrame], found: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The validated tables with the recovered rows whose keys they lack, so adding them twice changes nothing."""
    return tables | {name: tables[name].unionByName(rows.join(tables[name], BY_NAME[name].key, "left_anti"))
                     for name, rows in found.items()}


def rejected_rows(v: ValidationResult) -> dict[str, DataFrame]:
    return {name: v.feeds[name].labelled.where(F.col(ERROR).isNotNull()).select(*BY_NAME[name].columns, LOAD_TS, SOURCE_FILE)
            for name in CHILDREN}


def recovery_report(found: dict[str, DataFrame]) -> DataFrame:
    """One row per recovered key with the values of all feeds' columns; those that its feed lacks are NULL."""
    types = {c: t for name in CHILDREN for c, t in zip(BY_NAME[name].columns, BY_NAME[name].types)}
    out = None
    for name, rows in found.items():
        part = rows.select(F.lit(name).alias("source_table"), F.col(BY_NAME[name].key).alias("business_key"),
                           *[(F.col(c) if c in rows.columns else F.lit(None)).cast(types[c]).alias(c) for c in COLUMNS], LOAD_TS)
        out = part if out is None else out.unionByName(part)
    return out
