"""Cleans a corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, in the columns of
``documents``, and its result is written before the next one reads it; the last stage
returns the encoded documents. Stages work on the whole table. Further columns of the
documents stay as they are, whatever their names, and an empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import bpe, decontaminate, line_dedup, ngram_join, quality_rules
from martflow.session import materialize

VOCABULARY_FILE = "word_bpe_49k.json"


def _set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all other columns in one, where no result of an operator can take their names."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the base checks or the learned quality rules reject.

    Texts that are NULL or short of 20 words go; rows without ``doc_id`` are judged like others."""
    judged = quality_rules.judge(_set_aside(docs), spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.where("kept").select("doc_id", "text", "others.*").select(docs.columns)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out the lines that many sites repeat; every document stays, also without text or ``doc_id``."""
    cleaned = line_dedup.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate class, once if its row is repeated.

    Rows without ``doc_id`` can't be told apart and stay."""
    classes = materialize(ngram_join.similar_documents(docs), "similar")
    others = classes.where("class_id <> doc_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(others, "doc_id", "left_anti")
    if not classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text"])  # shuffles all texts once more, so only if a row is repeated
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; documents without text stay."""
    found = decontaminate.find_passages(_set_aside(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("benchmark_items") == 0).select("doc_id", "text", "others.*").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and ``token_ids`` of every document; no text gives no tokens."""
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
