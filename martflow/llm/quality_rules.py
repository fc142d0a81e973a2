"""Quality rules learned as an ordered decision list.

:func:`text_statistics` measures every document. :func:`learn_rules` reads
labelled measurements and covers the bad documents one rule at a time: each rule
grows as a conjunction of thresholds on one part of the rows, is pruned on the
other part, and the rows it catches are taken out before the next one.
:func:`first_rule` turns the list into one conditional Spark expression, so
applying it costs no Python.

Defined cases: a NULL or empty text has no words and fails the base checks; rows
with a NULL ``doc_id`` and repeated rows are measured like any other, one output
row per input row; without labels there are no learned rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.labels import labelled_sample
from martflow.llm.words import (bound_batches, join_hashes, mix, per_text_sums, pieces, split_words,
                                window_hashes)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
              "n_marks")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: What rules may test: a share or mean made of two statistics.
MEASURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS.encode())] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?")] = True


def _repeated_lines(text: str | None) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    return len(lines), len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray, words) -> np.ndarray:
    """Marks the words covered by a window that its own text holds more than once."""
    text = words.text_of_word()
    window = window_hashes(hashes, REPEAT_WINDOW)
    at = np.flatnonzero(words.left_in_text()[:len(window)] >= REPEAT_WINDOW)
    key = join_hashes(mix(text[at].astype(np.uint64)), window[at])
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    found = np.zeros(len(at), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    change = np.zeros(len(hashes) + 1, np.int64)
    change[at[found]] += 1
    change[at[found] + REPEAT_WINDOW] -= 1
    return np.cumsum(change[:-1]) > 0


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        texts = piece.column("text")
        words = split_words(texts)
        data, bounds = words.data, words.offsets
        inside = np.zeros(len(data) + 1, np.int8)
        inside[words.start] += 1
        inside[words.end] -= 1
        character = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80)
        lines = np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
        out = {
            "n_words": words.per_text(),
            "word_chars": per_text_sums(character, bounds),
            "n_symbols": per_text_sums(_SYMBOL[data], bounds),
            "n_dup_lines": lines[:, 1],
            "n_repeat_words": per_text_sums(_repeated_words(words.hashes(), words), words.first),
            "n_lines": lines[:, 0],
            "n_capitals": per_text_sums((data >= 65) & (data <= 90), bounds),
            "n_marks": per_text_sums(_MARK[data], bounds),
        }
        kept = [name for name in piece.schema.names if name not in out]
        yield pa.RecordBatch.from_arrays([piece.column(n) for n in kept] + [pa.array(out[n], pa.int64()) for n in STATISTICS],
                                         names=kept + list(STATISTICS))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of :data:`STATISTICS`; input columns of the same names are replaced."""
    bound_batches(docs.sparkSession)
    kept = docs.drop(*STATISTICS)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
                       + [f"{name} bigint" for name in STATISTICS])
    return kept.mapInArrow(_measure, schema)


def base_failed() -> Column:
    """Too short, or mostly repeated passages."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def measure(name: str) -> Column:
    part, whole = MEASURES[name]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.measure] >= self.threshold if self.above else values[self.measure] < self.threshold

    def column(self) -> Column:
        return measure(self.measure) >= self.threshold if self.above else measure(self.measure) < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _caught(rule: Rule, values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(values)
    return rows


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, most: int) -> Rule:
    """Add the threshold with the best information gain until no good document is caught."""
    rule: Rule = ()
    while len(rule) < most and (rows & ~bad).any() and (rows & bad).any():
        before = np.log2((rows & bad).sum() / rows.sum())
        best, gain = None, 0.0
        for name, column in values.items():
            cuts = np.unique(np.quantile(column[rows], np.linspace(0, 1, 65)))
            for threshold in (cuts[1:] + cuts[:-1]) / 2:
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    left = rows & condition.holds(values)
                    hit = (left & bad).sum()
                    if hit and (worth := hit * (np.log2(hit / left.sum()) - before)) > gain:
                        best, gain = condition, worth
        if best is None:
            break
        rule, rows = (*rule, best), rows & best.holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Drop last conditions for as long as the rule is worth no less on rows it was not grown on."""
    def worth(some: Rule) -> float:
        caught = _caught(some, values, rows)
        return ((caught & bad).sum() - (caught & ~bad).sum()) / max(1, caught.sum())

    while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
        rule = rule[:-1]
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95, min_caught: int = 5,
                max_conditions: int = 3, max_rules: int = 20, seed: int = 7) -> list[Rule]:
    """Ordered rules that each catch bad rows; a rule must hold ``min_precision`` on rows kept aside for pruning."""
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    aside = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    while len(rules) < max_rules and (left & bad).sum() >= min_caught:
        rule = _grow(values, bad, left & ~aside, max_conditions)
        if not rule:
            break
        rule = _prune(rule, values, bad, left & aside)
        caught = _caught(rule, values, left)
        checked = caught & aside
        if ((caught & bad).sum() < min_caught or (caught & bad).sum() < min_precision * caught.sum()
                or (checked & bad).sum() < min_precision * checked.sum()):
            break
        rules.append(rule)
        left &= ~caught
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The first rule that a row meets, as text; NULL if none."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column()
        out = F.when(met, F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def judge(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``docs`` with their statistics, ``base_failed``, the learned ``rule`` they meet and ``kept``.

    Rules are learned from at most ``max_labelled`` documents with a quality label
    (those whose ``doc_id`` hashes lowest); every document is judged."""
    sample = text_statistics(labelled_sample(docs, labels, "quality", max_labelled).select("text", "quality"))
    rows = (sample.where(~base_failed()).select("quality", *[measure(m).alias(m) for m in MEASURES]).toPandas())
    rules = learn_rules({m: rows[m].to_numpy(float) for m in MEASURES}, rows["quality"].to_numpy() == 0)
    return (text_statistics(docs)
            .withColumns({"base_failed": base_failed(), "rule": first_rule(rules)})
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts they were judged by."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    judged = judge(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")
