"""Byte-pair encoding and decoding of whole texts with a given vocabulary file.

The distinct words of a partition are encoded together. An index maps every
mergeable pair to all the places where it occurs in them; pairs are then merged in
ascending rank, each at all its places at once, and the places next to a merge are
entered under the pairs that it made. Words met before are looked up.

The vocabulary file is the JSON format of the ``tokenizers`` library: byte-level BPE
with a word-end suffix, on lower-cased NFC text. The driver reads it once and ships
its content, so executors need no copy.

Defined cases: a NULL text counts as empty and an empty text has no tokens; special
tokens written out in a text become their own ids, as in that library; one output row
per input row, whatever its ``doc_id``.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.words import bound_batches, pieces

#: Encoded words that a task remembers before it starts afresh, in characters.
REMEMBERED_CHARACTERS = 16 << 20
GONE = -1


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@dataclass
class Vocabulary:
    tokens: list[str]
    #: (left id, right id) -> (rank, id of the merged token)
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]
    split: str
    suffix: str

    @staticmethod
    def read(path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = [""] * (1 + max([*ids.values(), *special.values()]))
        for token, i in [*ids.items(), *special.items()]:
            tokens[i] = token
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        split = next(p["pattern"]["Regex"] for p in content["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        return Vocabulary(tokens, merges, special, split, suffix)


class Encoder:
    """Encodes texts within one task."""

    def __init__(self, vocabulary: Vocabulary):
        self.merges = vocabulary.merges
        self.special = vocabulary.special
        self.find_words = regex.compile(vocabulary.split).findall
        self.find_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        ids = {token: i for i, token in enumerate(vocabulary.tokens)}
        characters = byte_characters()
        self.inner = [ids[c] for c in characters]
        self.last = [ids[c + vocabulary.suffix] for c in characters]
        self.known: dict[str, tuple[int, ...]] = {}
        self.characters = 0

    def words(self, text: str | None) -> list[str]:
        """Words of the normalised text; a special token stays whole, marked by a leading NUL."""
        text = text or ""
        if not self.find_special or not self.find_special.search(text):
            return self._plain_words(text)
        out, done = [], 0
        for match in self.find_special.finditer(text):
            out += self._plain_words(text[done:match.start()])
            out.append("\0" + match[0])
            done = match.end()
        return out + self._plain_words(text[done:])

    def _plain_words(self, text: str) -> list[str]:
        # Each character is lower-cased by itself: a capital sigma has one small form, wherever it stands.
        return self.find_words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str | None]) -> list[Iterable[int]]:
        if self.characters > REMEMBERED_CHARACTERS:
            self.known, self.characters = {}, 0
        split = [self.words(text) for text in texts]
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        self.characters += sum(map(len, new))
        marked = {"\0" + token: (i,) for token, i in self.special.items()}
        plain = [word for word in new if word not in marked]
        self.known |= marked | dict(zip(plain, self.merge(plain)))
        return [chain.from_iterable(map(self.known.__getitem__, words)) for words in split]

    def merge(self, words: list[str]) -> list[tuple[int, ...]]:
        """Token ids of each word, through an index from pairs to their places in all words."""
        symbols: list[int] = []
        ends = []
        for word in words:
            encoded = word.encode()
            symbols += [self.inner[b] for b in encoded[:-1]]
            symbols.append(self.last[encoded[-1]])
            ends.append(len(symbols))
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        for end in ends:
            after[end - 1] = GONE
            if end < len(symbols):
                before[end] = GONE

        merge_of = self.merges.get
        places: dict[int, list[int]] = {}
        made_of: dict[int, tuple[int, int, int]] = {}
        for at, following in enumerate(after):
            if following != GONE and (merge := merge_of((symbols[at], symbols[following]))):
                if merge[0] not in places:
                    places[merge[0]] = []
                    made_of[merge[0]] = (symbols[at], symbols[following], merge[1])
                places[merge[0]].append(at)

        ranks = list(places)
        heapify(ranks)
        while ranks:
            rank = heappop(ranks)
            left, right, made = made_of[rank]
            for at in sorted(places.pop(rank)):
                following = after[at]
                if symbols[at] != left or following == GONE or symbols[following] != right:
                    continue  # another merge has taken one of the two meanwhile
                symbols[at], symbols[following] = made, GONE
                after[at] = beyond = after[following]
                if beyond != GONE:
                    before[beyond] = at
                for a, b in ((before[at], at), (at, beyond)):
                    if a != GONE and b != GONE and (merge := merge_of((symbols[a], symbols[b]))):
                        if merge[0] not in places:
                            places[merge[0]] = []
                            made_of[merge[0]] = (symbols[a], symbols[b], merge[1])
                            heappush(ranks, merge[0])
                        places[merge[0]].append(a)

        return [tuple([s for s in symbols[start:end] if s != GONE]) for start, end in zip([0, *ends], ends)]


def _list_of_ids(rows: list[Iterable[int]]) -> pa.Array:
    parts = [np.fromiter(row, np.int32) for row in rows]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts) if parts else np.empty(0, np.int32))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for piece in pieces(batches):
            ids = _list_of_ids(encoder.encode(piece.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([piece.column(n) for n in names] + [ids], names=[*names, "token_ids"])

    bound_batches(docs.sparkSession)
    docs = docs.drop("token_ids")
    names = [c for c in docs.columns if c != "text"]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, schema + "token_ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of ``token_ids``, word-end marks included, joined by spaces."""
    tokens = vocabulary.tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array(tokens)
        for batch in batches:
            ids = batch.column("token_ids")
            lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            joined = pc.binary_join(pa.ListArray.from_arrays(offsets, strings.take(ids.flatten())), " ")
            yield pa.RecordBatch.from_arrays([*batch.columns, joined], names=[*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in encoded.schema)
    return encoded.mapInArrow(run, schema + "decoded string")


def document_tokens(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary = Vocabulary.read(path)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
