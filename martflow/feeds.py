"""The five retail feeds: their columns, keys, quality rules and merge behaviour.

Every feed is one CSV layout with four business columns. The raw tables add the
load columns ``_load_timestamp`` and ``_source_file``. The validated tables keep
the four business columns plus ``_load_timestamp``, one row per business key.

The data-quality rules are listed in evaluation order; a rejected row is logged
with the message of the first rule it fails. The message texts are part of the
exception log's published format and are stated here together, as text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.functions.columns import is_blank

LOAD_TS = "_load_timestamp"
SOURCE_FILE = "_source_file"


@dataclass(frozen=True)
class ForeignKey:
    """A reference from a child column to the key of an already validated parent feed."""

    column: str
    parent: str  # parent feed name
    message: str


@dataclass(frozen=True)
class Feed:
    """Static description of one feed."""

    name: str                      # source_table name in logs and reports
    table: str                     # raw table name
    columns: tuple[str, ...]       # business columns in CSV order; the first is the key
    types: tuple[T.DataType, ...]
    error_type: str
    row_rules: tuple[tuple[str, str, str], ...]  # (message, column, kind) in order, before foreign keys
    foreign_keys: tuple[ForeignKey, ...] = ()
    update_columns: tuple[str, ...] = ()         # columns a later winner overwrites
    upper_columns: tuple[str, ...] = ()          # upper-cased on insert and update
    parents: tuple[str, ...] = field(default=())

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def payload(self) -> tuple[str, ...]:
        """Business columns after the key, the last tie-breakers of the winner choice."""
        return self.columns[1:]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in zip(self.columns, self.types)])

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [
            T.StructField(LOAD_TS, T.TimestampNTZType(), True),
            T.StructField(SOURCE_FILE, T.StringType(), True),
        ])

    @property
    def validated_columns(self) -> tuple[str, ...]:
        return self.columns + (LOAD_TS,)

    def rule_failure(self, rule: tuple[str, str, str]) -> Column:
        message, column, kind = rule
        c = F.col(column)
        if kind == "null":
            return c.isNull()
        if kind == "blank":
            return is_blank(c)
        if kind == "positive":
            return c.isNull() | (c <= 0)
        raise ValueError(f"unknown rule kind {kind}")


MONEY = T.DecimalType(10, 2)

CUSTOMERS = Feed(
    name="customers",
    table="customer_feed",
    columns=("customer_id", "name", "city", "signup_date"),
    types=(T.StringType(), T.StringType(), T.StringType(), T.DateType()),
    error_type="NULL/VALUE",
    # Rule messages of the customer feed, in evaluation order.
    row_rules=(
        ("Missing customer_id", "customer_id", "null"),
        ("Missing or empty full_name", "name", "blank"),
        ("Missing or empty city", "city", "blank"),
        ("Missing signup_date", "signup_date", "null"),
    ),
    update_columns=("name", "city", "signup_date", LOAD_TS),
    upper_columns=("city",),
)

PRODUCTS = Feed(
    name="products",
    table="product_feed",
    columns=("product_id", "product_name", "category", "price"),
    types=(T.StringType(), T.StringType(), T.StringType(), MONEY),
    error_type="NULL/VALUE",
    # Rule messages of the product feed, in evaluation order.
    row_rules=(
        ("Missing product_id", "product_id", "null"),
        ("Missing product_name", "product_name", "blank"),
        ("Missing category", "category", "blank"),
        ("Price is NULL or <= 0", "price", "positive"),
    ),
    update_columns=("price", "category"),
    upper_columns=("category",),
)

ORDERS = Feed(
    name="orders",
    table="order_feed",
    columns=("order_id", "customer_id", "order_date", "total_amount"),
    types=(T.StringType(), T.StringType(), T.DateType(), MONEY),
    error_type="NULL/REFERENCE/VALUE",
    # Rule messages of the order feed, in evaluation order (the reference check is last).
    row_rules=(
        ("Missing order_id", "order_id", "null"),
        ("Missing order_date", "order_date", "null"),
        ("total_amount is NULL or <= 0", "total_amount", "positive"),
    ),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id is NULL or Invalid FK"),),
    update_columns=("total_amount",),
    parents=("customers",),
)

ORDER_ITEMS = Feed(
    name="order_items",
    table="order_item_feed",
    columns=("order_item_id", "order_id", "product_id", "quantity"),
    types=(T.StringType(), T.StringType(), T.StringType(), T.LongType()),
    error_type="NULL/REFERENCE/VALUE",
    # Rule messages of the order-item feed, in evaluation order.
    row_rules=(
        ("Missing order_item_id", "order_item_id", "null"),
        ("quantity is NULL or <= 0", "quantity", "positive"),
    ),
    foreign_keys=(
        ForeignKey("order_id", "orders", "order_id is NULL or Invalid FK"),
        ForeignKey("product_id", "products", "product_id is NULL or Invalid FK"),
    ),
    update_columns=("quantity",),
    parents=("orders", "products"),
)

USER_ACTIVITY = Feed(
    name="user_activity",
    table="activity_feed",
    columns=("activity_id", "customer_id", "activity_type", "activity_time"),
    types=(T.StringType(), T.StringType(), T.StringType(), T.TimestampNTZType()),
    error_type="NULL/REFERENCE/VALUE",
    # Rule messages of the user-activity feed, in evaluation order.
    row_rules=(
        ("Missing activity_id", "activity_id", "null"),
        ("Missing activity_type", "activity_type", "blank"),
        ("Missing activity_time", "activity_time", "null"),
    ),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id is NULL or Invalid FK"),),
    update_columns=("activity_type",),
    parents=("customers",),
)

# Parent-first processing order within a run.
FEEDS: tuple[Feed, ...] = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, USER_ACTIVITY)
BY_NAME = {f.name: f for f in FEEDS}
