import pytest

from martflow.llm import line_dedup


@pytest.fixture(params=[10_000, -1], ids=["lines sent to the tasks", "lines joined"])
def remove_boilerplate(request):
    return lambda docs: line_dedup.remove_boilerplate(docs, max_listed=request.param)


def test_lines_on_many_sites_go_from_all_but_the_first_document(spark, remove_boilerplate):
    """``limit`` lines stand on exactly as many sites as the threshold, ``below`` lines on one fewer."""
    rows = []
    for i in range(60):
        lines = [f"own line {i}", "  all rights reserved "] + ["at the limit"] * (i < 10) + ["below"] * (i < 9) + ["", "one site"]
        rows.append((i, f"site{i}" if i < 50 else None, "\n".join(lines)))
    rows += [(100 + i, f"site{i}", "an article\nthat sites copy whole") for i in range(30)]
    rows[59:59] = [rows[3]]
    out = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert len(out) == len(rows)
    for r in out:
        original = next(t for d, _, t in rows if d == r.doc_id)
        gone = {"all rights reserved", "at the limit", "one site"} if 0 < r.doc_id < 60 else set()
        expected = [line for line in original.split("\n") if line.strip() not in gone]
        assert r.text == "\n".join(expected)
        assert r.n_removed_lines == original.count("\n") + 1 - len(expected)


def test_sites_and_texts_are_counted_apart(spark, remove_boilerplate):
    """Every text also stands on one site that holds copies of all; a line must reach both thresholds."""
    rows = []
    for i in range(12):
        text = f"page {i}\nnotice" + "\nfew texts" * (i < 9)
        rows += [(len(rows) + k, site, text) for k, site in enumerate(("a copy of all", f"site{i}", f"mirror{i}"))]
    rows += [(100 + i, f"site{i % 9}", f"story {i}\nfew sites") for i in range(30)]
    out = {r.doc_id: r.text for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert out == {i: text.replace("\nnotice", "") if i else text for i, _, text in rows}


def test_odd_rows(odd_docs, no_docs, remove_boilerplate):
    before = {(r.doc_id, r.text) for r in odd_docs.collect()}
    assert {(r.doc_id, r.text) for r in remove_boilerplate(odd_docs).collect()} == before
    assert remove_boilerplate(no_docs).count() == 0
