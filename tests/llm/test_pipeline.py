import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(12)
    prose = lambda n: " ".join(f"w{rng.randrange(5000)}x" for _ in range(n))
    clean = {i: prose(120) for i in range(200)}
    junk = {i: " ".join(f"{w}###" for w in prose(120).split()) for i in range(200, 260)}
    copies = {300 + i: clean[i] for i in range(20)} | {320 + i: clean[i].replace(" ", " \t", 3) + " end" for i in range(20)}
    item = prose(40)
    leaks = {400 + i: f"{prose(50)} {item} {prose(50)}" for i in range(10)}
    texts = clean | junk | copies | leaks | {500: None, 501: ""}
    docs = [(i, f"{t}\nall rights reserved" if t and i < 60 else t, "en", f"site{i % 30}", len(t or "")) for i, t in texts.items()]
    docs.append(docs[0])
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in clean), 0) for i in [*clean, *junk]], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(clean)
    assert all(r.token_ids for r in rows)


CLASHING = ("kept", "class_id", "component", "benchmark_items", "line", "site", "n_words", "hash", "label", "count", "token_ids")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A few labels and one benchmark item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(5, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, None), (None, "nothing of this kind is in any text " * 3)],
                          "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=lambda value: value if isinstance(value, str) else "")
def test_stages_take_odd_rows_other_columns_and_no_rows(spark, tables, odd_docs, no_docs, name, stage):
    other = lambda docs: docs.select("*", *[F.lit("mine").alias(column) for column in CLASHING])
    assert stage(spark, other(no_docs), tables).count() == 0
    docs = other(odd_docs)
    result = stage(spark, docs, tables)
    rows = result.collect()
    ids = Counter(row.doc_id for row in rows)
    everything = Counter(row.doc_id for row in docs.select("doc_id").collect())
    if name == "BPE encoding":
        assert ids == everything and all((row.token_ids == []) == (row.doc_id in (0, 1, 2)) for row in rows)
        return
    assert result.columns == docs.columns and all(row[column] == "mine" for row in rows for column in CLASHING)
    if name == "quality rules":
        assert ids.keys().isdisjoint(range(5)) and ids[5] == 2 and ids[None] == 1
    elif name == "n-gram Jaccard join":
        assert ids == Counter(set(everything) - {6, 7, 8})
    else:
        assert ids == everything
