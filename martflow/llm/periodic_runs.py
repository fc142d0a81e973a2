"""Find and collapse runs of words that repeat with a period, such as looping text.

A run is a stretch of consecutive words in which words that are one period apart are equal, at
least four periods and six words long, that no neighbouring word extends. Its period is the
smallest that it has.

The suffixes of each text are sorted, and neighbours in that order are united by descending
length of their common prefix. Each class of suffixes keeps its positions in order. Where a union
makes two positions neighbours that are no further apart than the common prefix is long, the
text repeats from the first to the second: a run of that period starts there, unless the word
before belongs to it too. Every run is found once, at its first word. Smaller classes are moved
into larger ones, so a text of n words takes about n log n steps, also if it is one long run.

Suffixes whose first words occur only once in their text leave the sort early, and texts without
a repeat as long as the shortest run needs are done then. Texts are handled in pieces of a few
megabytes; a longer text is a piece of its own.

Defined cases: a NULL or empty text has no words and no runs; one output row per input row.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.words import Words, bound_batches, pieces, split_words

MIN_WORDS, MIN_PERIODS = 6, 4
BLOCK = 1024
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Positions:
    """An ordered set of positions: one integer of bits for each block that has any, and the numbers of these blocks."""

    def __init__(self, position: int):
        number, bit = divmod(position, BLOCK)
        self.blocks, self.numbers, self.size = {number: 1 << bit}, [number], 1

    def __iter__(self) -> Iterator[int]:
        for number in self.numbers:
            bits = self.blocks[number]
            while bits:
                low = bits & -bits
                yield number * BLOCK + low.bit_length() - 1
                bits ^= low

    def add(self, position: int) -> None:
        number, bit = divmod(position, BLOCK)
        if number not in self.blocks:
            insort(self.numbers, number)
        self.blocks[number] = self.blocks.get(number, 0) | 1 << bit
        self.size += 1

    def neighbours(self, position: int) -> tuple[int | None, int | None]:
        """The positions before and after one that is in the set."""
        number, bit = divmod(position, BLOCK)
        below, above = self.blocks[number] & ((1 << bit) - 1), self.blocks[number] >> (bit + 1)
        before = after = None
        if below:
            before = number * BLOCK + below.bit_length() - 1
        elif at := bisect_left(self.numbers, number):
            other = self.numbers[at - 1]
            before = other * BLOCK + self.blocks[other].bit_length() - 1
        if above:
            after = position + (above & -above).bit_length()
        elif (at := bisect_left(self.numbers, number) + 1) < len(self.numbers):
            other = self.numbers[at]
            after = other * BLOCK + (self.blocks[other] & -self.blocks[other]).bit_length() - 1
        return before, after


def common_prefixes(words: list[int], order: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in ``order``.

    In the order of the text, the next suffix shares at most one word less, so nothing is compared twice."""
    previous = [-1] * len(words)
    for before, at in zip(order, order[1:]):
        previous[at] = before
    shared, length, end = [0] * len(words), 0, len(words)
    for at, before in enumerate(previous):
        if before < 0:
            length = 0
            continue
        limit = end - max(at, before)
        while length < limit and words[at + length] == words[before + length]:
            length += 1
        shared[at] = length
        length -= length > 0
    return [shared[at] for at in order]


def shortest_repeat(min_words: int, min_periods: int) -> int:
    """How many words a run repeats at least, which is its length without one period."""
    return min(max(min_words, min_periods * period) - period for period in range(1, min_words + 1))


def runs_of(words: list[int], order: list[int], min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of a text, from its sorted suffixes."""
    shared = np.array(common_prefixes(words, order))
    shortest = shortest_repeat(min_words, min_periods)
    edges = np.flatnonzero(shared >= shortest)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent: dict[int, int] = {}
    classes: dict[int, Positions] = {}
    runs = []

    def root(slot: int) -> int:
        while (above := parent.setdefault(slot, slot)) != slot:
            parent[slot] = parent[above]
            slot = above
        return slot

    for prefix, level in groupby(zip(shared[edges].tolist(), edges.tolist()), itemgetter(0)):
        came_from: dict[int, int] = {}
        for _, edge in level:
            small, large = root(edge - 1), root(edge)
            for slot in (small, large):
                if slot not in classes:
                    classes[slot] = Positions(order[slot])
            if classes[small].size > classes[large].size:
                small, large = large, small
            parent[small] = large
            for position in classes.pop(small):
                came_from.setdefault(position, small)
                classes[large].add(position)
        for position, origin in came_from.items():
            before, after = classes[root(origin)].neighbours(position)
            for first, second in ((before, position), (position, after)):
                if first is None or second is None or came_from.get(first) == came_from.get(second):
                    continue  # the two were neighbours before
                period = second - first
                if (period <= prefix and prefix + period >= max(min_words, min_periods * period)
                        and (first == 0 or words[first - 1] != words[second - 1])):
                    runs.append((first, prefix + period, period))
    return sorted(set(runs))


def sorted_suffixes(words: Words, repeated: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of all texts in order, text by text, by doubling the length that they are compared on.

    Also returns a number for each word, and marks the texts in which ``repeated`` words or more in a row may occur twice."""
    text = words.text_of_word()
    _, word = np.unique(words.hashes(), return_inverse=True)
    n = len(word)
    key = text * (int(word.max(initial=0)) + 1) + word
    left = words.left_in_text()
    order = np.argsort(key, kind="stable")
    rank = np.zeros(n, np.int64)
    may_repeat = np.ones(len(words.first) - 1, bool)
    slots, keys, width = np.arange(n), key[order], 1
    while len(slots):
        # ``slots`` are the places in ``order`` whose suffix is not told apart yet; equal keys stand together.
        new = np.ones(len(slots), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = slots[new][np.cumsum(new) - 1]
        rank[order[slots]] = first
        alone = new & np.append(new[1:], True)
        slots, first = slots[~alone], first[~alone]
        at = order[slots]
        if width <= repeated:
            may_repeat = np.zeros_like(may_repeat)
            may_repeat[text[at]] = True
        beyond = np.where(left[at] > width, rank[np.minimum(at + width, n - 1)] + 1, 0)
        keys = first * (n + 1) + beyond
        by_key = np.argsort(keys, kind="stable")
        order[slots] = at[by_key]
        keys = keys[by_key]
        width *= 2
    return order, word, may_repeat


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``docs`` with ``runs``, ordered by start and period, and in ``text`` the words that stay, joined by spaces.

    Of every run, the first period stays; a word that any run repeats goes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column("text"))
            order, word, may_repeat = sorted_suffixes(words, shortest_repeat(min_words, min_periods))
            runs, texts = [], []
            for i, text in enumerate(piece.column("text").to_pylist()):
                start, end = int(words.first[i]), int(words.first[i + 1])
                found = (runs_of(word[start:end].tolist(), (order[start:end] - start).tolist(), min_words, min_periods)
                         if may_repeat[i] else [])
                kept = (text or "").encode().split()
                if found:
                    change = np.zeros(end - start + 1, np.int64)
                    for first, length, period in found:
                        change[first + period] += 1
                        change[first + length] -= 1
                    kept = compress(kept, np.cumsum(change[:-1]) == 0)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [piece.column(n) for n in names]
                + [pa.array(texts, pa.string()), pa.array(runs, pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")])))],
                names=[*names, "text", "runs"])

    bound_batches(docs.sparkSession)
    docs = docs.drop("runs")
    names = [c for c in docs.columns if c != "text"]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, f"{schema}text string, runs {RUNS}")


def strongest(runs: Column) -> Column:
    """The run with the most periods, exactly compared; of equal ones the first, then the one of the smallest period."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.try_element_at(runs, F.lit(1)),
                       lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    best = F.col("best")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs.select("doc_id", "text")).withColumn("best", strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(F.try_divide(1000 * best["length"], best["period"])).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The run report of every document as it stands."""
    return run_report(spark.read.parquet(f"{folder}/documents.parquet"))
