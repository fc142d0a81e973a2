"""Pairs counted in blocks equal counting the pairs of every group."""

import random
from collections import Counter
from itertools import combinations

import pytest

from martflow.operators import pairs


@pytest.mark.parametrize("block_members", [7, 1000])
def test_pairs_equal_brute_force(spark, monkeypatch, block_members):
    monkeypatch.setattr(pairs, "GROUPS_PER_TASK", 100)
    rng = random.Random(7)
    groups = {f"g{i}": {f"m{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randint(1, 6))} for i in range(400)}
    groups["all"] = {f"m{i}" for i in range(200)}
    rows = [(g, m) for g, members in groups.items() for m in members] * 2 + [(None, "m1"), ("g1", None)]
    counts = Counter(pair for members in groups.values() for pair in combinations(sorted(members), 2))
    table = spark.createDataFrame(rows, "g string, m string")
    for least in (1, 3):
        found = pairs.pairs_together(table, "g", "m", least, block_members).collect()
        assert {(r.a, r.b): r.together for r in found} == {p: n for p, n in counts.items() if n >= least}
        assert len(found) == len({(r.a, r.b) for r in found})
    assert pairs.pairs_together(table.limit(0), "g", "m", 1).count() == 0


def test_pairs_of_one_large_group_are_not_written_out(spark, monkeypatch):
    rows = [("all", f"m{i}") for i in range(300)] + [(g, m) for g in ("g1", "g2") for m in ("m1", "m2")]
    monkeypatch.setattr(pairs, "_pairs_in_large_groups", None)  # not called: one large group has no frequent pair of its own
    found = pairs.pairs_together(spark.createDataFrame(rows, "g string, m string"), "g", "m", 3)
    assert [tuple(r) for r in found.collect()] == [("m1", "m2", 3)]


def test_pairs_of_large_groups_alone(spark):
    rows = [(f"g{k}", f"m{i}") for k in range(3) for i in range(k, 60)] + [("few", "m0"), ("few", "m59")]
    found = pairs.pairs_together(spark.createDataFrame(rows, "g string, m string"), "g", "m", 3, block_members=20).collect()
    assert {(r.a, r.b): r.together for r in found} == {p: 3 for p in combinations(sorted(f"m{i}" for i in range(2, 60)), 2)}
