import pytest

from martflow.llm import substring_dedup
from martflow.llm.substring_dedup import remove_repeats, shorter_lengths


def brute_force(rows, size=20):
    last = 1 << 62
    split = [(last if d is None else d, (t or "").encode().split()) for d, t in rows]
    first = {}
    for doc, words in split:
        for i in range(len(words) - size + 1):
            key = tuple(words[i:i + size])
            first[key] = min(first.get(key, (doc, i)), (doc, i))
    out = []
    for (doc_id, _), (doc, words) in zip(rows, split):
        gone = {i + k for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] < (doc, i) for k in range(size)}
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [8 << 20, 500])
def test_odd_rows(odd_docs, no_docs, monkeypatch, block):
    """Small blocks make documents meet their copies in other blocks."""
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block)
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, remove_repeats(odd_docs.repartition(5)).collect()), key=str) == brute_force(rows)
    assert remove_repeats(no_docs).count() == 0


def test_lengths_double_up_to_the_window():
    assert (shorter_lengths(20), shorter_lengths(50), shorter_lengths(7)) == ([5, 10], [6, 12, 25], [])


@pytest.mark.parametrize("size", [7, 25])
def test_other_windows(odd_docs, size):
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, remove_repeats(odd_docs, size).collect()), key=str) == brute_force(rows, size)


def test_the_search_ends_once_nothing_repeats(spark, monkeypatch):
    """Where texts share phrases of five words only, ten words are compared and whole windows are not."""
    searched, real = [], substring_dedup._per_block
    monkeypatch.setattr(substring_dedup, "_per_block", lambda rows, name: searched.append(name) or real(rows, name))
    for shared, levels in ((0, ["repeated"]), (5, ["repeated"] * 2)):
        searched.clear()
        phrase = lambda j: " ".join(f"p{j}{letter}" for letter in "abcde"[:shared])
        texts = [(doc, " ".join(f"{phrase(j)} w{doc}x{j}" for j in range(60))) for doc in range(3)]
        out = remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
        assert [r.n_removed for r in out] == [0, 0, 0] and searched == levels
