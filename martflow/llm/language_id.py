"""Language identification with sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character bigrams and trigrams. Document
frequencies come from all documents that may be learned from; the weights are fitted on
a bounded sample of them, by follow-the-regularised-leader with an elastic-net penalty,
which leaves most weights at exactly zero. A temperature fitted on rows kept aside turns
scores into honest probabilities.

Defined cases: a NULL text or one without letters is ``und`` with score 0, as is every
text if there is nothing to learn from; documents with a NULL ``doc_id`` are predicted but
not learned from; one output row per input row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.labels import labelled_sample
from martflow.llm.sparse import Row, collect_rows, counted, fold, unit
from martflow.llm.words import bound_batches, pieces

BUCKETS = 1 << 15
UNKNOWN = "und"
FOLDS, HELD_OUT = 4, 2
MAX_SAMPLE = 5000


def letter_table() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def character_ngrams(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all bigrams and trigrams, and where each text's begin. Runs of other characters count as one space."""
    points = [np.frombuffer(f" {t or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4") for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in points])])
    point = np.concatenate(points) if points else np.empty(0, np.uint32)
    point = np.where(letters[point], point, np.uint32(32))
    keep = np.ones(len(point), bool)
    keep[1:] = (point[1:] != 32) | (point[:-1] != 32)
    keep[bounds[:-1]] = True
    bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
    point = point[keep]
    following = np.append(point[1:], np.uint32(0))
    following[bounds[1:] - 1] = 0  # nothing follows the last character of a text
    second = np.append(following[1:], np.uint32(0))
    second[bounds[1:] - 1] = 0
    two = point * np.uint32(0x9E3779B1) + following * np.uint32(0x85EBCA77)
    three = two * np.uint32(0xC2B2AE3D) + second * np.uint32(0x27D4EB2F)
    grams = np.empty(2 * len(two), np.int64)
    grams[0::2], grams[1::2] = two >> np.uint32(17), three >> np.uint32(17)
    return grams, 2 * bounds


def _features(texts: list[str | None], letters: np.ndarray) -> Iterator[Row]:
    """Counts of each text; a text without letters has none."""
    grams, bounds = character_ngrams(texts, letters)
    for (at, counts), length in zip(counted(grams, bounds, BUCKETS), np.diff(bounds)):
        yield (at, counts) if length > 4 else (at[:0], counts[:0])


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Logarithm of how rare each bucket is among all of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, having, texts = letter_table(), np.zeros(BUCKETS, np.int64), 0
        for piece in pieces(batches):
            for at, _ in _features(piece.column("text").to_pylist(), letters):
                having[at] += 1
                texts += 1
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS + 1), "n": np.append(having, texts)})

    counts = docs.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    n = np.zeros(BUCKETS + 1)
    for bucket, having in counts.collect():  # one row per bucket
        n[bucket] = having
    return np.log((1 + n[-1]) / (1 + n[:-1])) + 1


def fit_leader(rows: list[Row], labels: np.ndarray, classes: int, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01,
               epochs: int = 3, seed: int = 5) -> np.ndarray:
    """Weights (buckets x classes) by follow-the-regularised-leader on the multinomial log loss."""
    total, squares = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            w = weights(total[at], squares[at])
            error = probabilities(value @ w)
            error[labels[i]] -= 1
            gradient = np.outer(value, error)
            more = squares[at] + gradient ** 2
            total[at] += gradient - (np.sqrt(more) - np.sqrt(squares[at])) / rate * w
            squares[at] = more
    return weights(total, squares)


def probabilities(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of scores under which rows that were not learned from are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)
    right = np.arange(len(labels)), labels
    losses = [-np.log(probabilities(scores / t)[right] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    rarity: np.ndarray
    temperature: float = 1.0

    def vector(self, row: Row) -> Row:
        at, counts = row
        return at, unit((1 + np.log(counts)) * self.rarity[at])


def fit(docs: DataFrame, max_sample: int = MAX_SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``: frequencies from every row, weights from ``max_sample`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for piece in pieces(batches):
            rows = list(_features(piece.column("text").to_pylist(), letters))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("lang"), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.list_(pa.float32()))], names=["doc_id", "label", "at", "value"])

    bound_batches(docs.sparkSession)
    docs = docs.where("lang is not null and doc_id is not null").select(F.col("doc_id").cast("long"), "text", "lang")
    sample = labelled_sample(docs, docs.select("doc_id", "lang"), "lang", max_sample).select("doc_id", "lang", "text")
    rows, names = collect_rows(sample.mapInArrow(run, "doc_id bigint, label string, at array<int>, value array<float>"))
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.ones(BUCKETS))
    model = LanguageModel(languages, np.zeros((BUCKETS, len(languages))), inverse_frequencies(docs))
    labels = np.array([languages.index(name) for name in names])
    for i, row in enumerate(rows):  # in place: the sample is the largest thing that the driver holds
        at, value = model.vector(row)
        rows[i] = at, value.astype(np.float32)
    aside = np.arange(len(rows)) % 5 == 0
    model.weights = fit_leader([r for r, out in zip(rows, aside) if not out], labels[~aside], len(languages))
    scores = np.array([value @ model.weights[at] for at, value in (r for r, out in zip(rows, aside) if out)])
    model.temperature = fit_temperature(scores, labels[aside])
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score`` in place of ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for piece in pieces(batches):
            language, score = [], []
            for row in _features(piece.column("text").to_pylist(), letters):
                if len(row[0]) and model.languages:
                    at, value = model.vector(row)
                    chance = probabilities(value @ model.weights[at] / model.temperature)
                    language.append(model.languages[int(chance.argmax())])
                    score.append(float(chance.max()))
                else:
                    language.append(UNKNOWN)
                    score.append(0.0)
            yield pa.RecordBatch.from_arrays([piece.column(n) for n in names] + [pa.array(language, pa.string()), pa.array(score, pa.float64())],
                                             names=[*names, "lang_pred", "score"])

    bound_batches(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    names = [c for c in docs.columns if c != "text"]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, schema + "lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold of documents is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(False))
    model = fit(docs.where(~held_out))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
