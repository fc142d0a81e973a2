import random

import pytest

from martflow.llm import ngram_join
from martflow.llm.components import components
from martflow.llm.ngram_join import choose_bands, plausible_links, similar_documents


def grams(text):
    words = (text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [grams(text) for _, text in rows]
    linked = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) / len(a | b) >= 0.8] for i, a in enumerate(sets)]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - reached
            reached |= new
            todo += new
        ids = [rows[j][0] for j in reached if rows[j][0] is not None]
        out.append((doc_id, min(ids) if ids else None, len(linked[i])))
    return sorted(out, key=str)


def found(docs):
    return sorted([(r.doc_id, r.class_id, r.n_links) for r in similar_documents(docs).collect()], key=str)


def test_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    assert found(odd_docs) == brute_force(rows)
    assert found(no_docs) == []


@pytest.mark.parametrize("block", [1000, 7])
def test_chains_and_large_groups(spark, monkeypatch, block):
    """Texts that drift word by word are linked in chains; small blocks deal one group over many tasks."""
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", block)
    rng, rows = random.Random(8), []
    for group in range(4):
        words = [f"g{group}w{k}" for k in range(150)]
        for _ in range(15):
            words[rng.randrange(150)] = f"n{len(rows)}"
            rows += [(len(rows), " ".join(words))] * rng.choice((1, 1, 2))
    rows = [(i, text) for i, (_, text) in enumerate(rows)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == brute_force(rows)


@pytest.mark.parametrize("block", [1000, 2])
def test_similar_texts_are_linked_although_the_smallest_of_their_band_is_unlike_them(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", block)
    kinds = {1: b"a", 2: b"b", 3: b"c", 4: b"b", 5: b"c", 6: b"b", 7: b"a"}
    texts = spark.createDataFrame([(node, [50], bytearray(kind * 20)) for node, kind in kinds.items()],
                                  "node long, bands array<long>, sketch binary")
    assert dict(map(tuple, components(plausible_links(texts, 0.55)).collect())) == {1: 1, 7: 1, 2: 2, 4: 2, 6: 2, 3: 3, 5: 3}


def test_bands_reach_the_wanted_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999
    assert 1 - (1 - 0.4 ** rows) ** bands <= 0.05


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (7, 7), (301, 300)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 300: 300, 301: 300}
