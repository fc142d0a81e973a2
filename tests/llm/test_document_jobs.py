"""Every job over a table folder, in a session that leaves Arrow conversion off, as Spark does by default."""

import hashlib
import os
import zlib

import pytest

from martflow.llm import (bpe, byte_bpe, decontaminate, html_text, language_id, line_dedup, ngram_join, periodic_runs,
                          quality_model, quality_rules, substring_dedup, vector_codes, warc)

KEY = "spark.sql.execution.arrow.pyspark.enabled"


@pytest.fixture(scope="module")
def run(spark, small_dir):
    """Runs a job over the smallest folder; returns its rows by their first column, and the texts by document."""
    before = spark.conf.get(KEY)
    spark.conf.set(KEY, "false")
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}

    def rows_of(job, table="documents"):
        found = job(spark, small_dir)
        rows = {row[0]: row for row in found.collect()}
        if table:
            ids = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
            assert set(rows) == {r[0] for r in ids.select(ids.columns[0]).collect()}
        return rows, found.columns

    yield rows_of, texts
    spark.conf.set(KEY, before)


def sha(text) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_models_hold_their_fold_out(run):
    rows_of, texts = run
    rows, columns = rows_of(quality_model.document_quality_scores)
    assert columns == ["doc_id", "held_out", "score", "predicted"]
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in rows.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())
    rows, columns = rows_of(language_id.document_languages)
    assert columns == ["doc_id", "held_out", "lang_pred", "score"]
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in rows.items())
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, texts[i] or ""))) for i, r in rows.items())


def test_digests_of_tokens(run):
    rows_of, texts = run
    for job in (bpe.document_tokens, byte_bpe.document_byte_tokens):
        rows, columns = rows_of(job)
        assert columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        assert all((r.n_tokens == 0) == (r.ids_sha256 == sha("")) for r in rows.values())
    assert all(r.decoded_sha256 == sha(texts[i]) for i, r in rows.items())


def test_word_counts_and_kept_words(run):
    rows_of, texts = run
    rules, columns = rows_of(quality_rules.document_quality_rules)
    assert columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    cut, columns = rows_of(substring_dedup.documents_without_repeats)
    assert columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    runs, columns = rows_of(periodic_runs.document_runs)
    assert columns == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    for i, text in texts.items():
        words = (text or "").encode().split()
        assert rules[i].n_words == cut[i].n_words == len(words)
        whole = hashlib.sha256(b" ".join(words)).hexdigest()
        assert (cut[i].kept_sha256 == whole) == (cut[i].n_removed == 0)
        assert (runs[i].collapsed_sha256 == whole) == (runs[i].n_runs == 0)


def test_copies_leaks_and_lines(run):
    rows_of, texts = run
    classes, _ = rows_of(ngram_join.document_similarity_classes)
    by_text = {}
    for i, text in texts.items():
        if text and len(text.split()) >= 5:
            assert by_text.setdefault(text, classes[i].class_id) == classes[i].class_id
    rows_of(decontaminate.contaminated_documents, None)
    lines, _ = rows_of(line_dedup.documents_without_boilerplate)
    assert all((r.text or "").count("\n") <= (texts[i] or "").count("\n") for i, r in lines.items())


def test_pages_and_vectors(run, spark, small_dir):
    rows_of, _ = run
    html = {r.page_id: r.html for r in spark.read.parquet(os.path.join(small_dir, "pages.parquet")).collect()}
    rows, columns = rows_of(warc.archived_pages, "pages")
    assert columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert all(r.payload_digest == sha(html[i]) and r.payload_bytes == len((html[i] or "").encode()) for i, r in rows.items())
    rows_of(html_text.page_text, "pages")
    rows, columns = rows_of(vector_codes.embedding_codes, None)
    assert columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert rows and all(len(r.code) == 16 for r in rows.values()) and len({r.codebooks_sha256 for r in rows.values()}) == 1
