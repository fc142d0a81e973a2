import re
from collections import Counter

import numpy as np

from martflow.llm.quality_rules import judge, learn_rules, text_statistics


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, repeated_lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(covered))


def test_statistics_match_a_plain_count(odd_docs):
    rows = text_statistics(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counted(row.text)


def test_rules_find_the_thresholds_that_separate():
    rng = np.random.default_rng(1)
    values = {"a": rng.random(2000), "b": rng.random(2000), "noise": rng.random(2000)}
    bad = (values["a"] > 0.8) | ((values["b"] < 0.2) & (values["a"] > 0.5))
    rules = learn_rules(values, bad)
    caught = np.zeros(2000, bool)
    for rule in rules:
        met = np.ones(2000, bool)
        for condition in rule:
            met &= condition.holds(values)
        caught |= met
    assert (caught == bad).mean() > 0.97
    assert not learn_rules(values, np.zeros(2000, bool))


def test_junk_goes_and_clean_text_stays(spark, odd_docs, no_docs):
    rows = [(i, " ".join(f"w{i}x{k}" + ("###" if i % 4 == 0 else "") for k in range(60))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 400, 2)] + [(None, 1), (1, None)],
                                   "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge(docs, labels).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in range(400))
    assert judge(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert judge(no_docs, labels).count() == 0
