"""All layers derived from one folder of raw feed tables.

``Warehouse(spark, root)`` replays every run found in the raw tables under
``root`` through the validated and curated layers. Each layer is built on
first use and written to the shared checkpoint folder, and later jobs read
the written tables, the way reports read a stored warehouse instead of
re-running the pipeline. :meth:`Warehouse.open` returns one warehouse per
session and folder, rebuilt whenever the raw files change (their count, size
or modification time).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martflow.plans import curated
from martflow.plans.snapshots import accumulated_snapshots
from martflow.session import materialize
from martflow.plans.validation import FeedResult, ValidationResult, restrict_to_runs, validate_batch
from martflow.sources.feeds import read_feeds

# Feeds each validated table depends on (itself and its parents).
NEEDS = {
    "customers": ("customers",),
    "products": ("products",),
    "orders": ("customers", "orders"),
    "order_items": ("customers", "products", "orders", "order_items"),
    "user_activity": ("customers", "user_activity"),
}


_OPEN: dict[tuple, "Warehouse"] = {}


class Warehouse:
    @classmethod
    def open(cls, spark: SparkSession, root: str, cutoff: str | None = None) -> "Warehouse":
        """The session's warehouse for ``root``, shared by all jobs while the raw files are unchanged."""
        from martflow.feeds import FEEDS
        from martflow.sources import fs
        from martflow.sources.feeds import table_path
        print_key = tuple(fs.signature(spark, table_path(root, f.table)) for f in FEEDS)
        key = (id(spark), spark.sparkContext.applicationId, root, cutoff, print_key)
        if key not in _OPEN:
            _OPEN[key] = cls(spark, root, None, cutoff)
        return _OPEN[key]

    def __init__(self, spark: SparkSession, root: str, feeds: tuple[str, ...] | None = None,
                 cutoff: str | None = None):
        self.spark = spark
        self.root = root
        self.feeds = feeds
        self.cutoff = cutoff
        self._done: dict[str, FeedResult] = {}
        self._days: dict[tuple[str, ...], DataFrame] = {}

    @classmethod
    def for_tables(cls, spark: SparkSession, root: str, *tables: str) -> "Warehouse":
        """The shared warehouse of ``root``; ``tables`` names the validated tables the caller reads."""
        unknown = [t for t in tables if t not in NEEDS]
        if unknown:
            raise ValueError(f"unknown validated tables {unknown}")
        return cls.open(spark, root)

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        raw = read_feeds(self.spark, self.root, self.feeds)
        return restrict_to_runs(raw, self.cutoff) if self.cutoff else raw

    @cached_property
    def validated(self) -> ValidationResult:
        return self.validated_for(*self.raw)

    def validated_for(self, *tables: str) -> ValidationResult:
        """The validated feeds that ``tables`` depend on; each feed is validated once, when a job first needs it."""
        needed = {feed for table in tables for feed in NEEDS[table]}
        raw = {name: self.raw[name] for name in needed - self._done.keys()}
        if raw:
            self._done = validate_batch(raw, done=self._done).feeds
        return ValidationResult({name: self._done[name] for name in NEEDS if name in needed})

    def table(self, name: str) -> DataFrame:
        return self.validated_for(name).table(name)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return materialize(curated.dim_customer(self.validated_for("customers")))

    @cached_property
    def dim_product(self) -> DataFrame:
        return materialize(curated.dim_product(self.validated_for("products")))

    @cached_property
    def dim_date(self) -> DataFrame:
        return curated.dim_date(self.spark)

    @cached_property
    def sales_keys(self) -> DataFrame:
        """Every sale with its keys and inserting run, shared by the sales fact and the snapshot."""
        return materialize(curated.sales_keys(self.validated_for("order_items"), self.dim_customer, self.dim_product))

    @cached_property
    def activity_keys(self) -> DataFrame:
        """Every activity with its customer version and inserting run, shared like the sales keys."""
        return materialize(curated.activity_keys(self.validated_for("user_activity"), self.dim_customer))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.sales_keys.select(*curated.FACT_SALES_COLUMNS)

    @cached_property
    def fact_customer_activity(self) -> DataFrame:
        return self.activity_keys.select(*curated.FACT_ACTIVITY_COLUMNS)

    @cached_property
    def dim_product_type1(self) -> DataFrame:
        return curated.dim_product_type1(self.validated_for("products"))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return curated.fact_orders_insert_only(self.validated_for("orders"), self.dim_customer)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return curated.fact_order_items_first_price(self.validated_for("order_items"), self.dim_product_type1)

    @cached_property
    def fact_user_activity(self) -> DataFrame:
        return curated.fact_user_activity_dated(self.validated_for("user_activity"), self.dim_customer)

    @cached_property
    def snapshots(self) -> DataFrame:
        """The daily customer snapshot table accumulated over every run."""
        return materialize(accumulated_snapshots(self.validated, self.dim_customer, self.dim_product,
                                                 keys=self.sales_keys, act_keys=self.activity_keys))

    def snapshots_of(self, *days: str) -> DataFrame:
        """Rows of the accumulated snapshot table for the given days; until the whole table is needed, only they are written."""
        from pyspark.sql import functions as F
        if "snapshots" in vars(self):
            return self.snapshots.where(F.col("snapshot_date").isin([F.lit(d).cast("date") for d in days]))
        if days not in self._days:
            self._days[days] = materialize(accumulated_snapshots(
                self.validated, self.dim_customer, self.dim_product, only_days=list(days),
                keys=self.sales_keys, act_keys=self.activity_keys), "snapshot-days")
        return self._days[days]

    def summary(self, as_of: str) -> DataFrame:
        return curated.customer_summary(self.dim_customer, self.fact_sales, self.fact_customer_activity, as_of)
