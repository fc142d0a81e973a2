"""Validated layer: rule checks, rejects, dedupe and upsert of the five feeds.

Raw rows are grouped into *runs*: the rows whose ``_load_timestamp`` falls in
one 5-minute window form one run, and runs are processed in time order. Within
a run the feeds go parent first (customers, products, orders, order items,
activity), so a child sees the parents merged in the same run.

Processing hundreds of runs one after another would mean hundreds of Spark
jobs. Instead, :func:`validate_batch` takes rows of any number of runs at once
and returns exactly the tables that run-by-run processing would leave behind:

* a foreign key is valid for a child row when the parent key was validated in
  the same or an earlier run, so each parent contributes one row
  ``(key, _avail)`` = its first run with a passing row, and the check is a
  left join with the references that came too early plus a comparison of run starts;
* the winner of a run for a key is the maximum of a struct (load time, source
  file, business columns); rows are dealt out once, by key, but those of a key that
  holds a large share of them are spread over its runs first and leave one row each;
* the validated row after a run takes the columns a merge never updates from
  the key's first winner (or from the table already validated before the
  batch) and the updated columns from the run's winner.

The same function drives the incremental job: there ``state`` holds the tables
validated by earlier batches and ``raw`` the rows that arrived since.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.feeds import BY_NAME, FEEDS, LOAD_TS, SOURCE_FILE, Feed
from martflow.functions.columns import run_end, run_start
from martflow.operators.keys import crowded_buckets, key_bucket
from martflow.operators.membership import marks_of, may_be_marked
from martflow.operators.quality import first_failure, number_copies
from martflow.session import materialize

RUN = "_run"          # start of the run window (timestamp_ntz)
ERROR = "_error"      # first failing rule message, NULL for passing rows
AVAIL = "_avail"      # first run in which a key is validated


def earliest() -> Column:
    """Availability of keys validated by an earlier batch: before any run."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")


def never() -> Column:
    """Availability of keys that no run validates: after any run."""
    return F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")


JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd"}

EXCEPTION_LOG_COLUMNS = ("error_id", "source_table", "business_key", "error_type",
                         "error_message", "rejected_record", "recorded_at")


@dataclass
class FeedResult:
    """Outputs of one feed for a batch of runs."""

    feed: Feed
    labelled: DataFrame   # raw rows with RUN and ERROR
    history: DataFrame    # one row per (key, run with a winner): the validated row after that run
    table: DataFrame      # validated table after the batch
    avail: DataFrame      # key, AVAIL: first run the key is valid (EARLIEST for earlier batches)
    arrived: DataFrame | None = None   # RUN of each raw row, read without checking the rows

    def rejects(self) -> DataFrame:
        return exception_log(self.labelled, self.feed)

    def run_report(self) -> DataFrame:
        return run_report(self)


@dataclass
class ValidationResult:
    feeds: dict[str, FeedResult]
    stored_runs: DataFrame | None = None   # runs of all batches, when the history comes from storage

    def runs(self, *feeds: str) -> DataFrame:
        """Every run that had rows in any feed, or in one of ``feeds``."""
        if self.stored_runs is not None and not feeds:
            return self.stored_runs
        out = None
        for fr in [self.feeds[name] for name in feeds or self.feeds]:
            runs = fr.arrived.distinct()
            out = runs if out is None else out.unionByName(runs)
        return out.distinct()

    def since(self, run: datetime | None) -> ValidationResult:
        """The same tables with only the history after ``run``."""
        if run is None:
            return self
        return ValidationResult({name: replace(fr, history=fr.history.where(F.col(RUN) > F.lit(run)))
                                 for name, fr in self.feeds.items()}, self.stored_runs)

    def table(self, name: str) -> DataFrame:
        return self.feeds[name].table

    def history(self, name: str) -> DataFrame:
        return self.feeds[name].history

    def rejects(self) -> DataFrame:
        logs = [r.rejects() for r in self.feeds.values()]
        out = logs[0]
        for other in logs[1:]:
            out = out.unionByName(other)
        return out

    def run_report(self) -> DataFrame:
        reports = [r.run_report() for r in self.feeds.values()]
        out = reports[0]
        for other in reports[1:]:
            out = out.unionByName(other)
        return out


def late_parents(rows: DataFrame, column: str, avail: DataFrame, key: str, out: str) -> DataFrame:
    """References in ``column`` that came before their parent was valid: ``_ref`` and in ``out`` the parent's first run, or never.

    References are collapsed to their first run before the join, and only the few that came too early are kept."""
    refs = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ref")).agg(F.min(RUN).alias("_first_ref"))
    return (refs.join(avail.select(F.col(key).alias("_ref"), AVAIL), "_ref", "left")
            .where(F.col(AVAIL).isNull() | (F.col(AVAIL) > F.col("_first_ref")))
            .select("_ref", F.coalesce(AVAIL, never()).alias(out)))


def label(raw: DataFrame, feed: Feed, avails: dict[str, DataFrame]) -> DataFrame:
    """Raw rows with their run and the message of the first failing rule.

    A foreign key is checked against the parent's availability (``key,
    _avail``). The references that came before their parent are found first and stored. Only
    rows that may hold one of them are joined with them, so all others stay where they are, however many references there are.
    NULL references are replaced by a per-row hash for that join, so they spread should it need a
    shuffle; the rule still tests the original column for NULL."""
    df = raw.select(*feed.columns, LOAD_TS, SOURCE_FILE).withColumn(RUN, run_start(LOAD_TS))
    rules: list[tuple[str, Column]] = [(rule[0], feed.rule_failure(rule)) for rule in feed.row_rules]
    checks = []
    for i, fk in enumerate(feed.foreign_keys):
        marker = f"_fk_avail_{i}"
        checks.append((fk.column, marker, materialize(
            late_parents(df, fk.column, avails[fk.parent], BY_NAME[fk.parent].key, marker), "late-parents")))
        rules.append((fk.message, F.col(fk.column).isNull() | F.coalesce(F.col(marker) > F.col(RUN), F.lit(False))))
    if checks:
        columns, doubtful = df.columns, F.lit(False)
        for column, marker, late in checks:
            df = may_be_marked(df, column, materialize(marks_of(late, "_ref"), "marks"), f"{marker}_set")
            doubtful = doubtful | F.col(f"{marker}_set")
        settled = df.where(~doubtful).select(*columns, *[F.lit(None).cast("timestamp_ntz").alias(marker) for _, marker, _ in checks])
        df = df.where(doubtful).select(*columns)
        for column, marker, late in checks:
            probe = F.coalesce(F.col(column), F.concat(F.lit("\u0000"), F.xxhash64(*feed.columns, LOAD_TS, SOURCE_FILE).cast("string")))
            df = df.withColumn("_ref", probe).join(late, "_ref", "left").drop("_ref")
        df = settled.unionByName(df)
    return df.withColumn(ERROR, first_failure(rules)).drop(*[marker for _, marker, _ in checks])


def _standardize(feed: Feed, column: str, value: Column) -> Column:
    return F.upper(value) if column in feed.upper_columns else value


def history(labelled: DataFrame, feed: Feed, state: DataFrame | None = None, crowded: Sequence[int] = ()) -> DataFrame:
    """The validated row of each key after every run in which the key had a passing row.

    Columns: the validated columns, RUN, ``_new`` (the key was inserted in this
    run) and ``_last`` (this is the key's last run of the batch). ``crowded`` names the key buckets with a hot key."""
    key = feed.key
    fields = [LOAD_TS, SOURCE_FILE, *feed.payload]

    def winners_of(rows: DataFrame, *dealt_by: str) -> DataFrame:
        # Dealt out before they are aggregated: a maximum of structs is found by sorting, and a
        # shuffled part is small enough to sort in memory, while a part of the raw files may not be.
        return (rows.repartition(*dealt_by).groupBy(key, RUN).agg(F.max(F.struct(*fields)).alias("_w"))
                .select(key, RUN, *[F.col(f"_w.{c}").alias(c) for c in fields]))

    passing = labelled.where(F.col(ERROR).isNull()).select(key, RUN, *fields)
    if crowded:
        hot = key_bucket(key).isin(list(crowded))
        passing = passing.where(~hot).unionByName(winners_of(passing.where(hot), key, RUN))
    winners = winners_of(passing, key).drop(SOURCE_FILE)
    by_run = Window.partitionBy(key).orderBy(RUN)
    kept = [c for c in feed.validated_columns[1:] if c not in feed.update_columns]
    h = winners.select("*", *[F.first(c).over(by_run).alias(f"_first_{c}") for c in kept],
                       (F.row_number().over(by_run) == 1).alias("_is_first"),
                       F.lead(RUN).over(by_run).isNull().alias("_last"))
    if state is not None:
        prior = state.select(key, *[F.col(c).alias(f"_s_{c}") for c in feed.validated_columns[1:]],
                             F.lit(True).alias("_in_state"))
        h = h.join(prior, key, "left")
        in_state = F.coalesce(F.col("_in_state"), F.lit(False))
    else:
        in_state = F.lit(False)
    cols = [F.col(key)]
    for c in feed.validated_columns[1:]:
        if c in feed.update_columns:
            value = _standardize(feed, c, F.col(c))
        else:
            inserted = _standardize(feed, c, F.col(f"_first_{c}"))
            value = F.when(in_state, F.col(f"_s_{c}")).otherwise(inserted) if state is not None else inserted
        cols.append(value.alias(c))
    return h.select(*cols, F.col(RUN), ((~in_state) & F.col("_is_first")).alias("_new"), F.col("_last"))


def validate_feed(raw: DataFrame, feed: Feed, avails: dict[str, DataFrame],
                  state: DataFrame | None = None) -> FeedResult:
    labelled = label(raw, feed, avails)
    hist = materialize(history(labelled, feed, state, crowded_buckets(raw, feed.key)))
    latest = hist.where(F.col("_last")).select(*feed.validated_columns)
    if state is None:
        table = latest
    else:
        table = (state.select(*feed.validated_columns)
                 .join(latest.select(feed.key), feed.key, "left_anti")
                 .unionByName(latest))
    avail = hist.where(F.col("_new")).select(feed.key, F.col(RUN).alias(AVAIL))
    if state is not None:
        avail = state.select(feed.key, earliest().alias(AVAIL)).unionByName(avail)
    return FeedResult(feed, labelled, hist, table, avail, raw.select(run_start(LOAD_TS).alias(RUN)))


def validate_batch(raw: dict[str, DataFrame], state: dict[str, DataFrame] | None = None,
                   done: dict[str, FeedResult] | None = None) -> ValidationResult:
    """Validate the rows of one or more runs for the feeds present in ``raw``.

    Feeds are taken parent first. A feed's parents must be in ``raw`` or in
    ``state`` (the tables validated by earlier batches), or in ``done`` (feeds of
    this batch that are validated already, which the result includes)."""
    state = state or {}
    results: dict[str, FeedResult] = dict(done or {})
    avails: dict[str, DataFrame] = {name: result.avail for name, result in results.items()}
    for feed in FEEDS:
        if feed.name not in raw:
            if feed.name in state and feed.name not in results:
                avails[feed.name] = state[feed.name].select(feed.key, earliest().alias(AVAIL))
            continue
        missing = [p for p in feed.parents if p not in avails]
        if missing:
            raise ValueError(f"{feed.name} needs its parent feeds {missing}")
        result = validate_feed(raw[feed.name], feed, avails, state.get(feed.name))
        results[feed.name] = result
        avails[feed.name] = result.avail
    return ValidationResult(results)


def exception_log(labelled: DataFrame, feed: Feed) -> DataFrame:
    """One log row per rejected raw row.

    ``error_id`` is a hash of the run, feed, record, source file and load time
    plus the ordinal among identical rejected rows, so a rerun of a run writes
    the same ids."""
    rejected = labelled.where(F.col(ERROR).isNotNull()).select(
        F.lit(feed.name).alias("source_table"),
        F.col(feed.key).cast("string").alias("business_key"),
        F.lit(feed.error_type).alias("error_type"),
        F.col(ERROR).alias("error_message"),
        F.to_json(F.struct(*feed.columns), JSON_OPTIONS).alias("rejected_record"),
        run_end(RUN).alias("recorded_at"),
        F.col(SOURCE_FILE), F.col(LOAD_TS))
    numbered = number_copies(rejected, "_copy")
    digest = F.sha2(F.concat_ws("\u001f", "source_table", F.col("recorded_at").cast("string"),
                                "error_message", "rejected_record", SOURCE_FILE,
                                F.col(LOAD_TS).cast("string")), 256)
    return numbered.select(F.concat(F.substring(digest, 1, 32), F.lit("-"), F.col("_copy").cast("string"))
                           .alias("error_id"), *EXCEPTION_LOG_COLUMNS[1:])


def run_report(result: FeedResult) -> DataFrame:
    """Per run of the feed: rows read and rejected, keys merged and newly inserted."""
    rows = result.arrived.groupBy(RUN).agg(F.count(F.lit(1)).alias("rows_read"))
    rejected = result.labelled.where(F.col(ERROR).isNotNull()).groupBy(RUN).agg(F.count(F.lit(1)).alias("rows_rejected"))
    merged = result.history.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("keys_merged"),
        F.count_if(F.col("_new")).alias("keys_inserted"))
    return (rows.join(rejected, RUN, "left").join(merged, RUN, "left")
            .select(F.col(RUN).alias("run_start"), F.lit(result.feed.name).alias("source_table"),
                    "rows_read", F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
                    F.coalesce("keys_merged", F.lit(0)).cast("bigint").alias("keys_merged"),
                    F.coalesce("keys_inserted", F.lit(0)).cast("bigint").alias("keys_inserted")))


def run_cutoff_bound(cutoff: str) -> str:
    """Exclusive upper bound on ``_load_timestamp`` for the runs starting at or before ``cutoff``."""
    ts = datetime.fromisoformat(cutoff)
    start = ts.replace(second=0, microsecond=0, minute=ts.minute - ts.minute % 5)
    return (start + timedelta(minutes=5)).isoformat(sep=" ")


def restrict_to_runs(raw: dict[str, DataFrame], cutoff: str) -> dict[str, DataFrame]:
    """Rows of the runs whose window starts at or before ``cutoff``.

    The test is a plain bound on ``_load_timestamp``, so it is pushed down to
    the Parquet scan."""
    bound = F.lit(run_cutoff_bound(cutoff)).cast("timestamp_ntz")
    return {name: df.where(F.col(LOAD_TS) < bound) for name, df in raw.items()}
