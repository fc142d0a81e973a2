"""Laws of the type-2 dimensions and the surrogate keys."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martflow.operators.keys import assign_surrogate_keys
from martflow.operators.quality import number_copies
from martflow.operators.ranking import count_smaller
from martflow.plans import curated
from martflow.plans.validation import validate_batch
from martflow.sources.feeds import read_feeds

SPLIT = "2024-03-15 00:00:00"


@pytest.fixture(scope="module", params=["small", "odd"])
def raw(request, spark, small_dir, odd_dir):
    return read_feeds(spark, small_dir if request.param == "small" else odd_dir, ("customers", "products"))


def _versions(dim, key):
    out = defaultdict(list)
    for r in dim.collect():
        out[r[key]].append(r)
    return out


@pytest.mark.parametrize("which", ["customer", "product"])
def test_one_current_version_and_no_overlap(raw, which):
    v = validate_batch(raw)
    dim = curated.dim_customer(v) if which == "customer" else curated.dim_product(v)
    key = f"{which}_id"
    validated = {r[0] for r in v.table(f"{which}s").select(key).collect()}
    versions = _versions(dim, key)
    assert set(versions) == validated
    for k, vs in versions.items():
        assert sum(1 for x in vs if x.is_current) == 1, k
        vs = sorted(vs, key=lambda x: x._from_run)
        for a, b in zip(vs, vs[1:]):
            assert a._to_run == b._from_run and a.effective_end_date == b.effective_start_date
        assert vs[-1]._to_run is None


@pytest.mark.parametrize("which", ["customer", "product"])
def test_surrogate_keys_stable_across_batches(raw, which):
    build = curated.dim_customer if which == "customer" else curated.dim_product
    sk = f"{which}_sk"
    whole = build(validate_batch(raw))
    first_raw = {n: df.where(F.col("_load_timestamp") < SPLIT) for n, df in raw.items()}
    second_raw = {n: df.where(F.col("_load_timestamp") >= SPLIT) for n, df in raw.items()}
    v1 = validate_batch(first_raw)
    dim1 = build(v1).cache()
    v2 = validate_batch(second_raw, {n: v1.table(n) for n in v1.feeds})
    dim2 = build(v2, dim1)
    cols = [sk, f"{which}_id", "_from_run", "_to_run", "is_current"]
    assert sorted(map(tuple, whole.select(*cols).collect()), key=str) == \
        sorted(map(tuple, dim2.select(*cols).collect()), key=str)
    keys = [r[0] for r in whole.select(sk).collect()]
    assert len(keys) == len(set(keys))
    earlier = {r[sk]: (r[f"{which}_id"], r["_from_run"]) for r in dim1.collect()}
    later = {r[sk]: (r[f"{which}_id"], r["_from_run"]) for r in dim2.collect()}
    assert all(later[k] == v for k, v in earlier.items())


def test_surrogate_keys_unique_and_independent_of_partitioning(spark):
    rows = [(f"k{i % 97}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, version int")
    a = assign_surrogate_keys(df.repartition(1), "key", ["version"], "sk")
    b = assign_surrogate_keys(df.repartition(13), "key", ["version"], "sk")
    ka = {(r.key, r.version): r.sk for r in a.collect()}
    kb = {(r.key, r.version): r.sk for r in b.collect()}
    assert ka == kb and len(set(ka.values())) == len(ka)


def test_number_copies_gives_each_copy_its_own_ordinal(spark):
    rows = [("hot", 1)] * 2500 + [("cold", 2)] * 3 + [("one", 3)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = number_copies(df, "n", chunk=100).collect()
    by_key = defaultdict(list)
    for r in got:
        by_key[r.k].append(r.n)
    assert sorted(by_key["hot"]) == list(range(1, 2501))
    assert sorted(by_key["cold"]) == [1, 2, 3] and by_key["one"] == [1]


def test_count_smaller_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    values = [rnd.choice([None, rnd.randint(0, 50), rnd.randint(0, 5)]) for _ in range(2000)] + [7] * 700
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.b for r in count_smaller(df, "v", "b", ranges=16).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        assert got[i] == (None if v is None else sum(1 for w in present if w < v))
