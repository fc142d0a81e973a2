import hashlib
import random

from martflow.llm.periodic_runs import collapse_runs, run_report


def brute_force(words, min_words=6, min_periods=4):
    """Every stretch that repeats with a period, unless a smaller period explains it too."""
    found = set()
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(min_words, min_periods * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return sorted(found), " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_texts():
    rng = random.Random(5)
    for i in range(400):
        words = [rng.choice("abcde"[:1 + i % 5]) for _ in range(rng.randint(0, 50))]
        if words and i % 2:
            start, period = rng.randrange(len(words)), rng.randint(1, 8)
            words = words[:start] + [words[min(start + k % period, len(words) - 1)] for k in range(rng.randint(4, 60))] + words[start:]
        yield " ".join(words)


def test_runs_equal_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(looping_texts())), "doc_id long, text string")
    texts = dict(docs.collect())
    for limits in ((6, 4), (5, 2), (12, 3)):
        for row in collapse_runs(docs, *limits).collect():
            assert ([tuple(r) for r in row.runs], row.text) == brute_force(texts[row.doc_id].split(), *limits)


def test_odd_rows(odd_docs, no_docs):
    texts = {r.words: r.text for r in odd_docs.collect()}
    rows = collapse_runs(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        if len(texts[row.words] or "") < 20_000:
            words = [word.decode() for word in (texts[row.words] or "").encode().split()]
            assert ([tuple(r) for r in row.runs], row.text) == brute_force(words)
    assert collapse_runs(no_docs).count() == run_report(no_docs).count() == 0


def test_report_names_the_strongest_run(spark):
    text = "x a b a b a b a b a y c c c c c c c z d d d d d d d"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "loop " * 100_000)], "doc_id long, text string")
    loops, empty, long = sorted(run_report(docs).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert loops[:6] == (1, 3, 11, 7, 1, 7000)
    assert loops.runs_sha256 == digest("1,9,2\n11,7,1\n19,7,1\n") and loops.collapsed_sha256 == digest("x a b y c z d")
    assert empty == (2, 0, None, None, None, None, digest(""), digest(""))
    assert long[:6] == (3, 1, 0, 100_000, 1, 100_000_000) and long.collapsed_sha256 == digest("loop")
