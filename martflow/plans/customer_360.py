"""The customer-360 job: dimensions, insert-only facts and the customer 360 table, kept from run to run.

Each refresh takes up the runs that are not done yet, any number of them at once, and leaves the
tables that refreshing after every run would have left: both dimensions are written before
the facts read them, the facts take only rows that they do not have, and the customer 360 table
is replaced. The report of the runs is written last. A refresh that failed has none,
so the next one starts at the same run and writes the same files again; without new runs nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.operators.stored import BATCH, BUCKETS, StoredTable, bucket_of
from martflow.plans import curated
from martflow.plans.validation import RUN, ValidationResult
from martflow.session import materialize
from martflow.sources import fs

KEYS = {"dim_customer": "customer_id", "dim_product": "product_id", "fact_orders": "order_id",
        "fact_order_items": "order_item_id", "fact_user_activity": "activity_id"}
SPEND = "decimal(22,2)"
REPORT = {"run_start": "timestamp_ntz", "customer_versions_added": "bigint", "products_added": "bigint",
          "orders_added": "bigint", "items_added": "bigint", "activities_added": "bigint", "customers": "bigint",
          "total_orders": "bigint", "total_spend": SPEND, "total_activities": "bigint"}


def stored_tables(spark: SparkSession, base: str, buckets: int = BUCKETS) -> dict[str, StoredTable]:
    return {name: StoredTable(spark, f"{base}/{name}", bucket_of(key, buckets)) for name, key in KEYS.items()}


def read_reports(spark: SparkSession, base: str) -> DataFrame | None:
    """One row per finished run."""
    path = f"{base}/reports"
    return spark.read.parquet(path) if fs.exists(spark, path) else None


def refresh(v: ValidationResult, spark: SparkSession, base: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the tables under ``base`` up to the last run of ``v``; returns the report of all runs.

    ``v`` holds the validated history of all runs, of which only the part since the last refresh is read,
    but for product prices."""
    tables = stored_tables(spark, base, buckets)
    reports = read_reports(spark, base)
    done = previous = None
    if reports is not None:
        done, previous = reports.agg(F.max("run_start"), F.max(BATCH)).first()
    runs = materialize(v.runs(), "runs")
    last_run = runs.agg(F.max(RUN)).first()[0]
    if last_run is None or (done is not None and last_run <= done):
        return spark.createDataFrame([], ", ".join(map(" ".join, REPORT.items()))) if reports is None else reports.select(*REPORT)
    batch = 0 if previous is None else previous + 1
    recent = v.since(done)

    def current(name: str, feed: str) -> DataFrame | None:
        return tables[name].read(previous, tables[name].parts_of(recent.history(feed)))

    def now(name: str, rows: DataFrame) -> DataFrame:
        stored = tables[name].read(batch)
        return rows if stored is None else stored  # without files, the new rows were none

    dim_c = curated.dim_customer(recent, current("dim_customer", "customers"))
    dim_p = curated.dim_product_type1(recent, current("dim_product", "products"))
    tables["dim_customer"].replace(dim_c, batch, previous)
    tables["dim_product"].replace(dim_p, batch, previous)
    dim_c, dim_p = now("dim_customer", dim_c), now("dim_product", dim_p)
    facts = {"fact_orders": curated.fact_orders_insert_only(recent, dim_c),
             "fact_order_items": curated.fact_order_items_first_price(recent, dim_p, v.history("products")),
             "fact_user_activity": curated.fact_user_activity_dated(recent, dim_c)}
    for name, rows in facts.items():
        tables[name].insert_missing(rows, KEYS[name], batch, previous)
        facts[name] = now(name, rows)
    c360 = curated.customer_360(dim_c, facts["fact_orders"], facts["fact_user_activity"], str(last_run.date()))
    c360.write.mode("overwrite").parquet(f"{base}/customer_360/{BATCH}={batch}")
    report = run_report(runs, dim_c, v.history("products"), facts)
    if done is not None:
        report = report.where(F.col("run_start") > F.lit(done))
    report.coalesce(1).write.mode("overwrite").parquet(f"{base}/reports/{BATCH}={batch}")
    return read_reports(spark, base).select(*REPORT)


def run_report(runs: DataFrame, dim_c: DataFrame, products: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Per run: rows added to each table, and the totals of the customer 360 table after it.

    That table counts the facts of current customer versions, so a version's facts count from the run that
    added them to the run that closes the version. Both are summed per run, and running sums over the runs
    give the totals."""
    added = {"customer_versions_added": dim_c.select(F.col("_from_run").alias(RUN)),
             "products_added": products.where("_new").select(RUN), "orders_added": facts["fact_orders"].select(RUN),
             "items_added": facts["fact_order_items"].select(RUN), "activities_added": facts["fact_user_activity"].select(RUN)}
    changes = {"customers": "bigint", "total_orders": "bigint", "total_spend": SPEND, "total_activities": "bigint"}
    columns = dict.fromkeys(added, "bigint") | changes

    def events(rows: DataFrame, **values) -> DataFrame:
        return rows.groupBy(RUN).agg(*[F.sum(values.get(c, F.lit(None))).cast(kind).alias(c) for c, kind in columns.items()])

    one = F.lit(1)
    versions = dim_c.select("customer_sk", "_to_run")
    orders = facts["fact_orders"].groupBy("customer_sk", RUN).agg(F.count(one).alias("n"), F.sum("total_amount").alias("spend"))
    activity = facts["fact_user_activity"].groupBy("customer_sk", RUN).agg(F.count(one).alias("n"))
    closing = lambda rows: rows.join(versions.where("_to_run is not null"), "customer_sk").drop(RUN).withColumnRenamed("_to_run", RUN)
    n, spend = F.col("n"), F.col("spend")
    parts = [events(rows, **{name: one}) for name, rows in added.items()] + [
        events(added["customer_versions_added"], customers=one),
        events(dim_c.where("_to_run is not null").select(F.col("_to_run").alias(RUN)), customers=-one),
        events(orders, total_orders=n, total_spend=spend), events(closing(orders), total_orders=-n, total_spend=-spend),
        events(activity, total_activities=n), events(closing(activity), total_activities=-n)]
    every = runs.select(RUN, *[F.lit(None).cast(kind).alias(c) for c, kind in columns.items()])
    for part in parts:
        every = every.unionByName(part)
    # One row per run from here on: the calendar bounds their number.
    per_run = every.groupBy(RUN).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in columns.items()])
    so_far = Window.orderBy(RUN).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_run.select(F.col(RUN).alias("run_start"), *added,
                          *[F.sum(c).over(so_far).cast(kind).alias(c) for c, kind in changes.items()])
