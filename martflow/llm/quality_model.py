"""Document quality scored by a factorisation machine.

A text is a sparse vector of three kinds of features: hashed words, levels of structure
statistics, and the level of the recorded length. Each feature has a weight and a short
factor vector; the product of two factor vectors is the weight of that pair. All pairs
are summed in linear time, as half the square of the sum minus the sum of squares.

The model is fitted on a bounded sample of labelled documents and scores whole texts.

Defined cases: a NULL or empty text is scored by its structure alone; a NULL length has
a level of its own; documents with a NULL ``doc_id`` are scored but not learned from;
without labels every score is 0.5; one output row per input row.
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
from martflow.llm.words import bound_batches, per_text_sums, pieces, split_words

WORD_BUCKETS = 1 << 14
LEVELS = 12
STATISTICS = ("words", "word length", "symbols", "marks", "digits", "capitals", "distinct words", "recorded length")
FEATURES = WORD_BUCKETS + LEVELS * len(STATISTICS)
FACTORS = 8
FOLDS, HELD_OUT = 3, 1
MAX_SAMPLE = 8000

_KINDS = {"symbols": b"#*$%&|<>@^~_=+{}[]\\/", "marks": b"!?.,;:", "digits": b"0123456789",
          "capitals": bytes(range(65, 91))}


def _levels(statistic: np.ndarray, is_share: bool) -> np.ndarray:
    """Shares in steps that are finer near zero, sizes in powers of three."""
    level = np.ceil(np.sqrt(np.clip(statistic, 0, 1)) * (LEVELS - 1)) if is_share else np.log1p(statistic) / np.log(3)
    return np.clip(level, 0, LEVELS - 1).astype(np.int64)


def features(piece: pa.RecordBatch) -> Iterator[Row]:
    """Feature row of each document: its ``text`` and ``length``."""
    words = split_words(piece.column("text"))
    hashes, n = words.hashes(), words.per_text()
    size = np.maximum(np.diff(words.offsets), 1)
    recorded = piece.column("length").to_numpy(zero_copy_only=False).astype(np.float64)
    levels = [_levels(n, False), _levels(size / np.maximum(n, 1), False)]
    for kind in _KINDS.values():
        is_kind = np.zeros(256, bool)
        is_kind[list(kind)] = True
        levels.append(_levels(per_text_sums(is_kind[words.data], words.offsets) / size, True))
    distinct = [len(np.unique(hashes[a:b])) / max(b - a, 1) for a, b in zip(words.first[:-1], words.first[1:])]
    levels.append(_levels(np.array(distinct), True))
    levels.append(np.where(np.isnan(recorded), LEVELS - 1, _levels(np.nan_to_num(np.maximum(recorded, 0)), False)))
    structure = np.array(levels).T + WORD_BUCKETS + LEVELS * np.arange(len(STATISTICS))
    buckets = (hashes >> np.uint64(50)).astype(np.int64)
    for (at, counts), own in zip(counted(buckets, words.first, WORD_BUCKETS), structure):
        yield np.concatenate([at, own]), np.concatenate([unit(np.log1p(counts)), np.full(len(own), 0.5)])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, row: Row) -> float:
        at, value = row
        scaled = value[:, None] * self.factors[at]
        total = scaled.sum(axis=0)
        logit = self.bias + value @ self.weights[at] + 0.5 * (total @ total - (scaled * scaled).sum())
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit_machine(rows: list[Row], good: np.ndarray, rate: float = 0.1, penalty: float = 1e-4, epochs: int = 6,
                seed: int = 11) -> FactorisationMachine:
    """Stochastic gradient descent on the log loss with a step per feature; both labels weigh the same in total."""
    random = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(FEATURES), random.normal(0, 0.05, (FEATURES, FACTORS)))
    if good.all() or not good.any():
        model.bias = 0.0 if not len(good) else 5.0 if good.all() else -5.0
        model.factors[:] = 0
        return model
    weigh = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    seen_w, seen_f = np.full(FEATURES, 1e-2), np.full((FEATURES, FACTORS), 1e-2)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            at, value = rows[i]
            error = (model.score(rows[i]) - good[i]) * weigh[i]
            own = model.factors[at]
            total = value @ own
            step_w = error * value + penalty * model.weights[at]
            step_f = error * value[:, None] * (total - value[:, None] * own) + penalty * own
            seen_w[at] += step_w ** 2
            seen_f[at] += step_f ** 2
            model.weights[at] -= rate * step_w / np.sqrt(seen_w[at])
            model.factors[at] -= rate * step_f / np.sqrt(seen_f[at])
            model.bias -= 0.01 * error
    return model


def fit(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> FactorisationMachine:
    """Learn ``labels.quality`` from at most ``max_sample`` labelled documents (``doc_id``, ``text``, ``length``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows = list(features(piece))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("quality"), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.list_(pa.float32()))], names=["doc_id", "label", "at", "value"])

    bound_batches(docs.sparkSession)
    sample = labelled_sample(docs, labels, "quality", max_sample).select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text", "length")
    rows, label = collect_rows(sample.mapInArrow(run, "doc_id bigint, label int, at array<int>, value array<float>"))
    return fit_machine(rows, label == 1)


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with ``score``, the chance of good quality, in place of ``text`` and ``length``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            scores = pa.array([model.score(row) for row in features(piece)], pa.float64())
            yield pa.RecordBatch.from_arrays([piece.column(n) for n in names] + [scores], names=[*names, "score"])

    bound_batches(docs.sparkSession)
    docs = docs.drop("score")
    names = [c for c in docs.columns if c not in ("text", "length")]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in names)
    return docs.mapInArrow(run, schema + "score double")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of documents is never learned from."""
    held_out = F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(False))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", held_out.alias("held_out"), "text", F.col("n_chars").cast("double").alias("length"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = score(docs, fit(docs, labels))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
