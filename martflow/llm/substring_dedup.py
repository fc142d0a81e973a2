"""Remove passages that documents repeat, word for word.

A passage is a window of 20 words that also starts earlier: in a document with a smaller
``doc_id``, or further up in the same one. Windows are found by doubling: runs of 5 words are
compared first, where those repeat runs of 10 words, and where those repeat whole windows.
The search ends as soon as no window is left.

Texts are packed into blocks of a few megabytes, written once. For each length a block
sends one row for each distinct run of its remaining windows, however often it occurs there,
and Spark finds the runs that repeat. A shorter length needs only the smallest run
within each window, since equal windows have equal smallest runs. So the rows of a length are
at most the words of the input, and a passage on a third of all pages is one row a block.

Defined cases: a NULL or empty text has no words; documents shorter than a window stay
whole; a NULL ``doc_id`` counts as later than all others; rows that share a ``doc_id`` count as
one document, so a repeated row does not remove the other. Windows are told apart by 64-bit hashes.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.words import Words, bound_batches, pieces, split_words, window_hashes
from martflow.session import materialize

WINDOW = 20
#: No shorter runs are compared: they repeat everywhere.
SHORTEST = 5
BLOCK_BYTES = 8 << 20
LAST = np.iinfo(np.int64).max


def shorter_lengths(window: int) -> list[int]:
    """The lengths compared before whole windows, each about half of the next."""
    lengths = []
    while window >= 2 * SHORTEST:
        window //= 2
        lengths.insert(0, window)
    return lengths


def pack(docs: DataFrame) -> DataFrame:
    """Blocks of documents: a random ``block`` number and the compressed ``content``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng()
        held, size = [], 0

        def written() -> pa.RecordBatch:
            out = io.BytesIO()
            with pa.ipc.new_stream(out, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                for part in held:
                    stream.write_batch(part)
            return pa.RecordBatch.from_pydict({"block": [int(random.integers(LAST))], "content": [out.getvalue()]})

        for piece in pieces(batches):
            more = pc.sum(pc.binary_length(piece.column("text"))).as_py() or 0
            if held and size + more > BLOCK_BYTES:
                yield written()
                held, size = [], 0
            held.append(piece)
            size += more
        if held:
            yield written()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "block bigint, content binary")


class Block:
    """Words of the documents of one block, and the windows that are still candidates."""

    def __init__(self, content: bytes, window: int):
        self.docs = pa.ipc.open_stream(content).read_all().combine_chunks()
        self.window = window
        self.texts = self.docs["text"].combine_chunks() if len(self.docs) else pa.array([], pa.string())
        self.words: Words = split_words(self.texts)
        self.hashes = self.words.hashes()
        self.full = np.flatnonzero(self.words.left_in_text() >= window)

    def smallest_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The smallest hash of ``length`` words within each candidate, and where it first stands."""
        runs = window_hashes(self.hashes, length)
        at, seen, places = np.arange(len(runs)), 1, self.window - length + 1
        while seen < places:
            step = min(seen, places - seen)
            left, right = at[:-step], at[step:]
            at = np.where(runs[right] < runs[left], right, left)
            seen += step
        at = at[self.full]
        return runs[at], at

    def distinct_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct smallest runs of all candidates, and which of them stand at two places."""
        hashes, at = self.smallest_runs(length)
        order = np.lexsort((at, hashes))
        hashes, at = hashes[order], at[order]
        new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
        return hashes[new], at[new] != at[np.append(new[1:], len(at))[:len(new)] - 1]

    def keep(self, length: int, repeated: np.ndarray) -> None:
        """Drop the candidates whose smallest run is not ``repeated``."""
        self.full = self.full[np.isin(self.smallest_runs(length)[0], repeated)]

    def whole_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, document and start of each candidate, and the number of the earliest one in this block equal to it."""
        hashes = window_hashes(self.hashes, self.window)[self.full]
        text = np.searchsorted(self.words.first, self.full, "right") - 1
        doc, start = pc.fill_null(self.docs["doc_id"], LAST).to_numpy()[text], self.full - self.words.first[text]
        order = np.lexsort((start, doc, hashes))
        new = np.append(True, hashes[order[1:]] != hashes[order[:-1]])[:len(order)]
        first = np.empty(len(order), np.int64)
        first[order] = order[new][np.cumsum(new) - 1]
        return hashes, doc, start, first

    def repeated_words(self, elsewhere: np.ndarray) -> np.ndarray:
        """Marks the words covered by a window that starts earlier in this block, or ``elsewhere``."""
        hashes, doc, start, first = self.whole_windows()
        gone = self.full[(doc != doc[first]) | (start != start[first]) | np.isin(hashes, elsewhere)]
        change = np.zeros(len(self.hashes) + 1, np.int64)
        change[gone] += 1
        change[gone + self.window] -= 1
        return np.cumsum(change[:-1]) > 0


def _hashes(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", np.uint64)


def _packed(group: pa.Table) -> pa.Table:
    return pa.table({"block": group["block"][:1], "hashes": pa.array([group["hash"].to_numpy().tobytes()], pa.binary())})


def _per_block(rows: DataFrame, name: str) -> DataFrame:
    """The hashes of each block in one value: never more than the words of the block."""
    packed = rows.select("block", "hash").groupBy("block").applyInArrow(_packed, "block bigint, hashes binary")
    return materialize(packed.withColumnRenamed("hashes", name), name)


def _each_block(blocks: DataFrame, window: int, length: int | None, result: Callable[[Block, dict], pa.RecordBatch],
                schema: str) -> DataFrame:
    """``result`` of every block, after its windows without a ``repeated`` run of ``length`` words are dropped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row["content"], window)
                if length:
                    block.keep(length, _hashes(row["repeated"]))
                yield result(block, row)

    return blocks.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that stay, of every document."""
    bound_batches(docs.sparkSession)
    blocks = materialize(pack(docs), "blocks")
    same_hash = Window.partitionBy("hash")

    def cut(block: Block, row: dict) -> pa.RecordBatch:
        gone, first = block.repeated_words(_hashes(row.get("elsewhere"))), block.words.first
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
        texts = []
        for i, text in enumerate(block.texts.to_pylist()):
            words = (text or "").encode().split()
            texts.append(b" ".join(compress(words, ~gone[first[i]:first[i + 1]]) if removed[i] else words).decode())
        return pa.RecordBatch.from_arrays(
            [block.docs["doc_id"].combine_chunks(), pa.array(block.words.per_text(), pa.int64()),
             pa.array(removed, pa.int64()), pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    def windows(block: Block, row: dict) -> pa.RecordBatch:
        hashes, doc, start, first = block.whole_windows()
        own = np.unique(first)
        return pa.RecordBatch.from_pydict({"hash": hashes[own].view(np.int64), "block": np.full(len(own), row["block"]),
                                           "doc": doc[own], "start": start[own]})

    known, before = blocks, None
    for length in shorter_lengths(window):
        def runs(block: Block, row: dict, length: int = length) -> pa.RecordBatch:
            hashes, again = block.distinct_runs(length)
            return pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "block": np.full(len(hashes), row["block"]),
                                               "again": again})

        found = _each_block(known, window, before, runs, "hash bigint, block bigint, again boolean")
        repeated = _per_block(found.withColumn("blocks", F.count("*").over(same_hash)).where("again or blocks > 1"), "repeated")
        known, before = blocks.join(repeated, "block", "left"), length
        if repeated.isEmpty():
            break
    else:
        found = _each_block(known, window, before, windows, "hash bigint, block bigint, doc bigint, start bigint")
        place = F.struct("doc", "start")
        known = known.join(_per_block(found.withColumn("first", F.min(place).over(same_hash)).where(place != F.col("first")),
                                      "elsewhere"), "block", "left")
    return _each_block(known, window, before, cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, with a digest of the words that no earlier passage repeats."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
