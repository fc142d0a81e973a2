import itertools
import math
import random

import pytest

from martflow.llm import decontaminate
from martflow.llm.decontaminate import MASKS, MIN_EQUAL, OVERLAP, SHORTEST, find_passages

ITEMS = "item_id long, text string"


@pytest.mark.parametrize("most_broadcast", [1_000_000, 0])
def test_passages_are_found_with_words_replaced(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(decontaminate, "MOST_BROADCAST_SEEDS", most_broadcast)
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, words(rng.randint(18, 50))) for i in range(30)]
    docs, expected = [], set()
    for i in range(120):
        text = words(rng.randint(0, 300))
        if i % 3 == 0:
            number, passage = rng.choice(items)
            passage = [w if k % 9 != 4 else "replaced" for k, w in enumerate(passage)]
            at = rng.randint(0, len(text))
            text[at:at] = [w.upper() + "," for w in passage]
            expected.add((i, number))
        docs.append((i, " ".join(text), "clash"))
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string, words string"),
                          spark.createDataFrame([(i, " ".join(w)) for i, w in [*items, items[0]]] + [(None, "x " * 30), (99, None)], ITEMS))
    assert {(r.doc_id, item) for r in found.collect() for item in r.benchmark_items} == expected


def test_passages_are_found_wherever_words_are_replaced(spark):
    """Every 4th or 5th word, or random ones, in whole items and in 20 words out of a longer item; one word more is too many."""
    rng = random.Random(3)
    items, docs, expected = [], [], set()
    for i in range(240):
        item = [f"i{i}w{k}" for k in range(rng.choice((12, 15, 20, 20, 27, 45)))]
        size = min(len(item), OVERLAP)
        at = rng.randint(0, len(item) - size)
        most = size - math.ceil(MIN_EQUAL * size)
        gone = {0: range(3, size, 4), 1: range(4, size, 5)}.get(i % 4, rng.sample(range(size), most + (i % 4 == 3)))
        passage = ["replaced" if k in gone else word for k, word in enumerate(item[at:at + size])]
        items.append((i, " ".join(item)))
        docs.append((i, " ".join(["before"] * rng.randint(0, 9) + passage + ["after"] * rng.randint(0, 9))))
        expected |= {(i, i)} if len(gone) <= most else set()
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, ITEMS))
    assert {(r.doc_id, item) for r in found.collect() for item in r.benchmark_items} == expected


@pytest.mark.parametrize("size", range(SHORTEST, OVERLAP + 1))
def test_a_mask_fits_however_words_are_replaced(size):
    placed = [{at + i for i, counts in enumerate(mask) if counts == "1"}
              for mask in MASKS for at in range(size - len(mask) + 1)]
    for gone in itertools.combinations(range(size), size - math.ceil(MIN_EQUAL * size)):
        assert any(counting.isdisjoint(gone) for counting in placed)


def test_odd_rows(spark, odd_docs, no_docs, odd_texts):
    items = spark.createDataFrame([(1, odd_texts[5]), (2, "too short")], ITEMS)
    rows = find_passages(odd_docs, items).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id for r in rows if r.benchmark_items} == {5, 6, 7, 8, 9, None}
    assert find_passages(no_docs, items).count() == 0
    assert all(r.benchmark_items == [] for r in find_passages(odd_docs, items.limit(0)).collect())
