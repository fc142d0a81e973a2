"""The many-runs-at-once validation equals literal run-by-run processing."""

import pytest

from martflow.feeds import FEEDS
from martflow.plans.validation import restrict_to_runs, validate_batch
from martflow.sources.feeds import read_feeds
from tests.helpers import as_multiset, feed_rows, spark_rows
from tests.replay_model import replay


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    root = small_dir if request.param == "small" else odd_dir
    model = replay(feed_rows(root), curated=False)
    result = validate_batch(read_feeds(spark, root))
    return model, result


def test_validated_tables_match_model(case):
    model, result = case
    for feed in FEEDS:
        cols = list(feed.validated_columns)
        expected = [dict(v, **{feed.key: k}) for k, v in model.valid[feed.name].items()]
        got = spark_rows(result.table(feed.name), cols)
        assert as_multiset(got, cols) == as_multiset(expected, cols), feed.name


def test_rejects_match_model(case):
    model, result = case
    got = result.rejects().select("source_table", "business_key", "error_message").collect()
    expected = [(f, None if k is None else str(k), m) for _, f, k, m, _ in model.rejects]
    from collections import Counter
    assert Counter(tuple(r) for r in got) == Counter(expected)


def test_run_report_matches_model(case):
    model, result = case
    got = {tuple(r) for r in result.run_report().collect()}
    assert got == set(model.report)


def test_valid_plus_rejected_is_input(case):
    _, result = case
    for name, fr in result.feeds.items():
        total = fr.labelled.count()
        passing = fr.labelled.where("_error IS NULL").count()
        assert passing + fr.rejects().count() == total, name


def test_error_ids_unique_and_stable(spark, small_dir):
    log1 = validate_batch(read_feeds(spark, small_dir)).rejects()
    log2 = validate_batch(read_feeds(spark, small_dir)).rejects()
    ids1 = [r.error_id for r in log1.select("error_id").collect()]
    assert len(ids1) == len(set(ids1))
    assert set(ids1) == {r.error_id for r in log2.select("error_id").collect()}


def test_cutoff_equals_model_prefix(spark, small_dir):
    import datetime as dt
    cutoff = "2024-03-31 23:59:59"
    model = replay(feed_rows(small_dir), curated=False, cutoff=dt.datetime(2024, 3, 31, 23, 59, 59))
    result = validate_batch(restrict_to_runs(read_feeds(spark, small_dir, ("customers",)), cutoff))
    cols = ["customer_id", "name", "city", "signup_date", "_load_timestamp"]
    expected = [dict(v, customer_id=k) for k, v in model.valid["customers"].items()]
    assert as_multiset(spark_rows(result.table("customers"), cols), cols) == as_multiset(expected, cols)


def test_incremental_batches_equal_one_batch(spark, small_dir):
    raw = read_feeds(spark, small_dir)
    split = "2024-03-15 00:00:00"
    first = validate_batch({n: df.where(f"_load_timestamp < '{split}'") for n, df in raw.items()})
    state = {n: first.table(n) for n in first.feeds}
    second = validate_batch({n: df.where(f"_load_timestamp >= '{split}'") for n, df in raw.items()}, state)
    whole = validate_batch(raw)
    for feed in FEEDS:
        cols = list(feed.validated_columns)
        assert as_multiset(spark_rows(second.table(feed.name), cols), cols) == \
            as_multiset(spark_rows(whole.table(feed.name), cols), cols), feed.name


def test_pair_path_equals_broadcast_path(spark, odd_dir):
    """With broadcasts off, foreign keys go through the (reference, run) pair join; results must not change."""
    raw = read_feeds(spark, odd_dir)
    expected = {n: as_multiset(spark_rows(validate_batch(raw).table(n)), list(f.validated_columns))
                for n, f in ((f.name, f) for f in FEEDS)}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = validate_batch(raw)
        for f in FEEDS:
            assert as_multiset(spark_rows(result.table(f.name)), list(f.validated_columns)) == expected[f.name]
        assert result.rejects().count() == validate_batch(raw).rejects().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_late_parent_rejects_match_model(spark, odd_dir):
    import datetime as dt
    from collections import Counter

    from martflow.plans.reports import late_parent_rejects
    model = replay(feed_rows(odd_dir), curated=False)
    parent_of = {"customer_id is NULL or Invalid FK": ("customer_id", "customers"),
                 "order_id is NULL or Invalid FK": ("order_id", "orders"),
                 "product_id is NULL or Invalid FK": ("product_id", "products")}
    five = dt.timedelta(minutes=5)
    expected = Counter()
    for run, feed, key, message, row in model.rejects:
        if message not in parent_of:
            continue
        column, parent = parent_of[message]
        first = model.first_run[parent].get(row[column])
        if row[column] is not None and first is not None and first > run:
            expected[(feed, key, row[column], run + five, first + five)] += 1
    got = Counter(tuple(r) for r in late_parent_rejects(validate_batch(read_feeds(spark, odd_dir))).collect())
    assert got == expected and sum(expected.values()) > 0


def test_rejected_record_parses_back(spark, odd_dir):
    from collections import Counter

    from pyspark.sql import functions as F

    from martflow.plans.validation import ERROR, JSON_OPTIONS
    result = validate_batch(read_feeds(spark, odd_dir))
    for feed in FEEDS:
        fr = result.feeds[feed.name]
        log = fr.rejects().where(F.col("source_table") == feed.name)
        parsed = log.select(F.from_json("rejected_record", feed.schema, JSON_OPTIONS).alias("r")).select("r.*")
        original = fr.labelled.where(F.col(ERROR).isNotNull()).select(*feed.columns)
        assert Counter(map(tuple, parsed.collect())) == Counter(map(tuple, original.collect())), feed.name
