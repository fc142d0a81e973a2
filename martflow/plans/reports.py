"""Operational reports: source quality, reject trends, change logs and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.feeds import BY_NAME, FEEDS, LOAD_TS, SOURCE_FILE
from martflow.functions.columns import pct_change, run_end
from martflow.plans.validation import AVAIL, ERROR, RUN, ValidationResult


def raw_feed_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values per feed and column.

    Columns are unpivoted to (column, value) pairs and deduplicated per pair
    before counting, so each distinct count is a two-stage aggregation that
    pre-aggregates map-side instead of one large ``count(DISTINCT ...)``."""
    out = None
    for feed in FEEDS:
        df = raw[feed.name]
        fields = [(c, df.schema[c].dataType) for c in (*feed.columns, LOAD_TS, SOURCE_FILE)]
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                     F.lit(isinstance(t, T.StringType)).alias("is_text"))
            for c, t in fields])).alias("p")).select("p.*")
        per_value = pairs.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("_n"))
        blank = F.col("is_text") & F.col("value").isNotNull() & (F.trim("value") == "")
        prof = per_value.groupBy("column_name").agg(
            F.sum("_n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
            F.sum(F.when(blank, F.col("_n")).otherwise(0)).alias("blanks"),
            F.count("value").alias("distinct_values"))
        prof = prof.select(F.lit(feed.table).alias("feed"), "column_name",
                           *[F.col(c).cast("bigint").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")])
        out = prof if out is None else out.unionByName(prof)
    return out


def repeated_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Business keys that arrive more than once, with versions, files and load span."""
    out = None
    for feed in FEEDS:
        df = raw[feed.name].where(F.col(feed.key).isNotNull())
        per_record = df.groupBy(*feed.columns).agg(
            F.count(F.lit(1)).alias("_n"), F.min(LOAD_TS).alias("_first"), F.max(LOAD_TS).alias("_last"))
        per_key = per_record.groupBy(feed.key).agg(
            F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_records"),
            F.min("_first").alias("first_load"), F.max("_last").alias("last_load"))
        files = (df.groupBy(feed.key, SOURCE_FILE).agg(F.count(F.lit(1)).alias("_f"))
                 .groupBy(feed.key).agg(F.count(F.lit(1)).alias("file_count")))
        rep = (per_key.where(F.col("row_count") > 1).join(files, feed.key, "inner")
               .select(F.lit(feed.name).alias("feed"), F.col(feed.key).alias("business_key"),
                       F.col("row_count").cast("bigint"), F.col("distinct_records").cast("bigint"),
                       F.col("file_count").cast("bigint"), "first_load", "last_load"))
        out = rep if out is None else out.unionByName(rep)
    return out


def activity_load_latency(activity: DataFrame) -> DataFrame:
    """Per load day: rows, rows with an event time, rows loaded over 24 hours late, largest lag."""
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("activity_time"), F.col(LOAD_TS))
    agg = activity.groupBy(F.to_date(LOAD_TS).alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("activity_time").alias("timed_rows"),
        F.count_if(lag_micros > 24 * 3600 * 1_000_000).alias("late_rows"),
        F.max(lag_micros).alias("_max_lag"))
    day_micros = 24 * 3600 * 1_000_000
    max_days = F.floor(F.col("_max_lag") / F.lit(day_micros))
    return agg.select("load_day", F.col("rows").cast("bigint"), F.col("timed_rows").cast("bigint"),
                      F.col("late_rows").cast("bigint"), max_days.cast("bigint").alias("max_lag_days"))


def dq_reject_summary(log: DataFrame) -> DataFrame:
    """Rejected rows and distinct keys per recorded day, feed and message."""
    return log.groupBy(F.to_date("recorded_at").alias("reject_day"), "source_table", "error_message").agg(
        F.count(F.lit(1)).cast("bigint").alias("rejected_rows"),
        F.count_distinct("business_key").cast("bigint").alias("distinct_keys"))


def late_parent_rejects(v: ValidationResult) -> DataFrame:
    """Child rows rejected for a missing parent that was validated in a later run."""
    out = None
    for feed in FEEDS:
        if feed.name not in v.feeds or not feed.foreign_keys:
            continue
        labelled = v.feeds[feed.name].labelled
        for fk in feed.foreign_keys:
            parent = BY_NAME[fk.parent]
            avail = v.feeds[fk.parent].avail.select(F.col(parent.key).alias("parent_key"),
                                                    F.col(AVAIL).alias("_parent_run"))
            rows = (labelled.where((F.col(ERROR) == fk.message) & F.col(fk.column).isNotNull())
                    .select(F.col(feed.key).cast("string").alias("business_key"),
                            F.col(fk.column).alias("parent_key"), RUN))
            late = (rows.join(avail, "parent_key", "inner").where(F.col("_parent_run") > F.col(RUN))
                    .select(F.lit(feed.name).alias("source_table"), "business_key", "parent_key",
                            run_end(RUN).alias("rejected_at"), run_end("_parent_run").alias("parent_validated_at")))
            out = late if out is None else out.unionByName(late)
    return out


def _versions_in_order(dim: DataFrame, key: str) -> Window:
    return Window.partitionBy(key).orderBy("_from_run")


def customer_change_log(dim_c: DataFrame) -> DataFrame:
    """Every change of a customer's name or city, from the type-2 history."""
    w = _versions_in_order(dim_c, "customer_id")
    h = (dim_c.withColumn("old_name", F.lag("name").over(w)).withColumn("old_city", F.lag("city").over(w))
         .withColumn("_n", F.row_number().over(w)))
    return h.where(F.col("_n") > 1).select(
        "customer_id", F.col("effective_start_date").alias("change_date"),
        "old_name", F.col("name").alias("new_name"), "old_city", F.col("city").alias("new_city"),
        (~F.col("old_name").eqNullSafe(F.col("name"))).alias("name_changed"),
        (~F.col("old_city").eqNullSafe(F.col("city"))).alias("city_changed"))


def product_price_changes(dim_p: DataFrame) -> DataFrame:
    """Price and category changes from the type-2 product history."""
    w = _versions_in_order(dim_p, "product_id")
    h = (dim_p.withColumn("old_price", F.lag("price").over(w)).withColumn("old_category", F.lag("category").over(w))
         .withColumn("_n", F.row_number().over(w)))
    return h.where(F.col("_n") > 1).select(
        "product_id", F.col("effective_start_date").alias("change_date"),
        "old_price", F.col("price").alias("new_price"), "old_category", F.col("category").alias("new_category"),
        pct_change(F.col("price"), F.col("old_price")).alias("pct_change"))


def order_amount_reconciliation(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each validated order's header amount against its items at current prices."""
    valued = (items.join(products.select("product_id", "price"), "product_id", "inner")
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"),
                                       F.sum(F.col("quantity") * F.col("price")).alias("_value")))
    item_count = F.coalesce(F.col("_items"), F.lit(0)).cast("bigint")
    item_total = F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(22,2)")
    diff = (F.col("total_amount") - item_total).cast("decimal(22,2)")
    joined = orders.select("order_id", "total_amount").join(valued, "order_id", "left")
    return joined.select(
        "order_id", F.col("total_amount").alias("header_amount"), item_count.alias("item_count"),
        item_total.alias("item_total"), diff.alias("difference"),
        F.when(item_count == 0, "NO_ITEMS").when(diff == 0, "MATCH").otherwise("MISMATCH").alias("status"))
