"""Words of a column of texts as numpy arrays, for use inside Arrow-batched tasks.

A word is a run of bytes other than space and the controls 0x09-0x0D. The
functions here work on whole Arrow arrays at a time: texts stay one flat UTF-8
buffer, words are start and end offsets into it, and hashing reads eight bytes
of every word at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 16 << 20
PIECE_BYTES = 4 << 20

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes, so a run of very long texts never fills a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that nearby inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring runs of words from the hashes of each; order matters."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``max_bytes`` of text; a longer text is a piece of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(sizes):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


@dataclass
class Words:
    """Words of several texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text())

    def left_in_text(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.per_text()) - np.arange(len(self.start))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        length = self.end - self.start
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", buffer=padded, strides=(1,))
        out = mix(length.astype(np.uint64) + np.uint64(1))
        at, done = np.arange(len(length)), 0
        while len(at):
            part = eight[self.start[at] + done] & _LOW_BYTES[np.minimum(length[at] - done, 8)]
            out[at] = join_hashes(out[at], part)
            done += 8
            at = at[length[at] > done]
        return out


def per_text_sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between neighbouring ``bounds``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def split_words(texts: pa.Array) -> Words:
    """Words of an Arrow string array; NULL counts as an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    word = ~SEPARATOR[data]
    before, after = np.zeros_like(word), np.zeros_like(word)
    before[1:], after[:-1] = word[:-1], word[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(word & ~before)
    end = np.flatnonzero(word & ~after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all full runs of ``size`` neighbouring words, put together from runs of doubling length."""
    count = max(0, len(words) - size + 1)
    out, done = None, 0
    power, width = words, 1
    while count and done < size:
        if size & width:
            out = power[:count] if out is None else join_hashes(out, power[done:done + count])
            done += width
        if done < size:
            power, width = join_hashes(power[:-width], power[width:]), width * 2
    return words[:0] if out is None else out
