"""Byte-level byte-pair encoding of whole texts with a given file of ranks, and decoding.

A text is cut into words by the split pattern, and each word is encoded without replaying its
merges. Two neighbouring tokens fit if merging the bytes of both gives just these two back; a
row of tokens is the encoding of a word exactly if all its neighbours fit. So the encoder walks
through a word with the longest token at each place, takes a shorter one where that does not fit
its neighbour, and steps back where none does. A place that it stepped back from is never tried
again, because the start of a word has only one encoding: the time is linear in the word.

The longest token at each place comes from an Aho-Corasick automaton of the vocabulary. It works
on characters, so bytes are mapped to the Latin-1 characters of the same number.

The file of ranks holds one token a line, in base 64, and its rank, which is its id. The driver
reads it once and ships its content, so executors need no copy.

Defined cases: a NULL text counts as empty and an empty text has no tokens; there are no special
tokens, so their names are ordinary text; one output row per input row, whatever its ``doc_id``.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.words import bound_batches, pieces

#: Contractions, letters, digits and other signs, each with a space before it, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words, in bytes, and pairs of tokens that a task remembers before it starts afresh.
REMEMBERED_BYTES, REMEMBERED_PAIRS = 16 << 20, 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


class Encoder:
    """Encodes texts within one task."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.find_words = regex.compile(split).findall
        self.backwards = ahocorasick.Automaton()
        for token in ranks:
            self.backwards.add_word(token[::-1].decode("latin-1"), len(token))
        self.backwards.make_automaton()
        self.fitting: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[bytes, int], list[bytes]] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.bytes = 0

    def encode(self, text: str | None) -> list[int]:
        words = self.find_words(text or "")
        if self.bytes > REMEMBERED_BYTES:
            self.known, self.bytes = {}, 0
        if len(self.fitting) > REMEMBERED_PAIRS:
            self.fitting = {}
        for word in words:
            if word not in self.known:
                self.known[word] = self.encode_word(word.encode())
                self.bytes += len(word)
        return list(chain.from_iterable(map(self.known.__getitem__, words)))

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        if word in self.ranks:
            return (self.ranks[word],)
        longest = self.longest_tokens(word)
        ids: list[int] = []
        given_up = bytearray(len(word) + 1)
        at, size = 0, longest[0]
        while at < len(word):
            while size:
                token = self.ranks.get(word[at:at + size])
                if token is not None and not given_up[at + size] and (not ids or self.fit(ids[-1], token)):
                    break
                size -= 1
            if size:
                ids.append(token)
                at += size
                size = longest[at]
            else:
                given_up[at] = True
                size = len(self.tokens[ids.pop()])
                at -= size
                size -= 1
        return tuple(ids)

    def longest_tokens(self, word: bytes) -> list[int]:
        """Length of the longest token that starts at each byte: the longest that ends there, read backwards."""
        longest = [0] * (len(word) + 1)
        last = len(word) - 1
        for end, size in self.backwards.iter(word[::-1].decode("latin-1")):
            if size > longest[last - end]:
                longest[last - end] = size
        return longest

    def fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives the two tokens.

        Follows the tokens on both sides of the border from single bytes up: they must never be
        merged with each other, so another merge of one of them must always come first."""
        pair = left, right
        if pair in self.fitting:
            return self.fitting[pair]
        before, after = self.edge(self.tokens[left], 1), self.edge(self.tokens[right], 0)
        never, i, j = len(self.ranks), 1, 1
        while True:
            across = self.ranks.get(before[i - 1] + after[j - 1], never)
            own = self.ranks[before[i]] if i < len(before) else never
            other = self.ranks[after[j]] if j < len(after) else never
            if across < own and across <= other and across < never:  # of equal pairs, the first is merged first
                fits = False
                break
            if own == other == never:
                fits = True
                break
            i, j = (i + 1, j) if own <= other else (i, j + 1)
        self.fitting[pair] = fits
        return fits

    def edge(self, token: bytes, side: int) -> list[bytes]:
        """What stands at the start (side 0) or end (1) of a token while it is merged from single bytes."""
        if (token, side) not in self.edges:
            self.edges[token, side] = ([] if len(token) == 1 else self.edge(self.halves(token)[side], side)) + [token]
        return self.edges[token, side]

    def halves(self, token: bytes) -> list[bytes]:
        """The last two parts of a token: the neighbours whose union ranks lowest are merged, the first such pair of them."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


def _lists(flat: np.ndarray, lengths: np.ndarray, values: pa.Array | None = None) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(flat) if values is None else values)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for piece in pieces(batches):
            rows = [np.array(encoder.encode(text), np.int32) for text in piece.column("text").to_pylist()]
            ids = _lists(np.concatenate([np.empty(0, np.int32), *rows]), np.array([len(r) for r in rows], np.int64))
            yield pa.RecordBatch.from_arrays([piece.column(n) for n in names] + [ids], names=[*names, "token_ids"])

    bound_batches(docs.sparkSession)
    docs = docs.drop("token_ids")
    names = [c for c in docs.columns if c != "text"]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, schema + "token_ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``token_ids`` stand for; NULL ids count as none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (1 + max(ranks.values(), default=-1))
        for token, rank in ranks.items():
            tokens[rank] = token
        tokens = pa.array(tokens, pa.binary())
        for batch in batches:
            ids = batch.column("token_ids")
            lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            joined = pc.binary_join(_lists(None, lengths, tokens.take(ids.flatten())), b"")
            yield pa.RecordBatch.from_arrays([*batch.columns, joined], names=[*batch.schema.names, "decoded"])

    bound_batches(encoded.sparkSession)
    encoded = encoded.drop("decoded")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in encoded.schema)
    return encoded.mapInArrow(run, schema + "decoded binary")


def document_byte_tokens(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded bytes."""
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
