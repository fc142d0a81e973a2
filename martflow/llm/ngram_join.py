"""Similarity self-join of documents on their sets of word n-grams.

1. Every text gets MinHash values of its n-grams, cut into bands. Band and row counts
   follow from the wanted recall at the threshold (:func:`choose_bands`).
2. Equal texts count once. Texts that agree in a band are linked to the smallest of
   them, and a link is kept if all MinHash values together do not speak against it.
   If they do for any text of a band, all texts of that band are compared with each other.
   Linked texts form families: the sets within which pairs are worth verifying.
3. Every pair within a family is verified on the full n-gram sets. A family that is
   large in texts or bytes is dealt over blocks, and each pair of blocks is a group
   of its own, so no task holds more than two blocks; pairs are counted, not written.
4. Classes are the connected components of the verified links.

Defined cases: a text of fewer words than ``n`` is one n-gram; a NULL text or one
without words is similar to nothing; a NULL ``doc_id`` takes part and gets a row;
repeated rows are copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.components import components
from martflow.llm.words import Words, bound_batches, join_hashes, mix, pieces, split_words, window_hashes
from martflow.session import materialize

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.999
#: How far below the threshold the MinHash estimate of a linked pair may lie; over eight standard deviations.
ESTIMATE_MARGIN = 0.25
BLOCK_TEXTS = 1000
BLOCK_BYTES = 8 << 20


def choose_bands(threshold: float, recall: float, chance: float = 0.05) -> tuple[int, int]:
    """The fewest (bands, rows) that find a pair at ``threshold`` with probability ``recall``, and one at half of it
    with probability ``chance`` at most."""
    rows = 1
    while True:
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if 1 - (1 - (threshold / 2) ** rows) ** bands <= chance:
            return bands, rows
        rows += 1


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of all texts, and where each text's begin (one entry more than texts)."""
    hashes, length = words.hashes(), words.per_text()
    full = window_hashes(hashes, n)
    inside = words.left_in_text()[:len(full)] >= n
    counts = np.maximum(length - n + 1, 0)
    short = np.flatnonzero((length > 0) & (length < n))
    if not len(short):
        return full[inside], np.concatenate([[0], np.cumsum(counts)])
    whole = np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        has = length[short] > k
        whole[has] = join_hashes(whole[has], hashes[words.first[short[has]] + k])
    out = np.insert(full[inside], np.concatenate([[0], np.cumsum(counts)])[short], whole)
    counts[short] = 1
    return out, np.concatenate([[0], np.cumsum(counts)])


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``node`` (hash of the text), its bytes, MinHash ``bands`` and one byte of every value (``sketch``)."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            grams, first = ngrams(split_words(piece.column("text")), n)
            has = np.flatnonzero(np.diff(first))
            least = np.zeros((len(has), bands * rows), np.uint32)
            if len(has):
                small = (grams >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(factors):
                    least[:, k] = np.minimum.reduceat(small * factor, first[has])
            keys = np.tile(mix(np.arange(bands, dtype=np.uint64)), (len(has), 1))
            for row in range(rows):
                keys = join_hashes(keys, least[:, row::rows].astype(np.uint64))
            offsets = np.arange(0, keys.size + 1, bands, dtype=np.int32)
            sketch = [row.tobytes() for row in (least >> np.uint32(8)).astype(np.uint8)]
            piece = piece.take(pa.array(has))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("node"), piece.column("n_bytes"),
                 pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64)), pa.array(sketch, pa.binary())],
                names=["doc_id", "node", "n_bytes", "bands", "sketch"])

    bound_batches(docs.sparkSession)
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("node"),
                        F.octet_length("text").cast("long").alias("n_bytes"), "text")
    return keyed.mapInArrow(run, "doc_id bigint, node bigint, n_bytes bigint, bands array<bigint>, sketch binary")


def _compared(links: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``links`` with ``alike``: whether both texts agree in at least the share ``least`` of all MinHash values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (_sketches(batch.column(c)) for c in ("sketch_a", "sketch_b"))
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array((a == b).mean(axis=1) >= least)],
                                                 names=["a", "b", "alike"])

    side = lambda end: texts.select(F.col("node").alias(end), F.col("sketch").alias(f"sketch_{end}"))
    return links.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a bigint, b bigint, alike boolean")


def _sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _linker(least: float):
    """Links that join all texts of a group which reach each other through texts that are alike."""
    def run(group: pa.Table) -> pa.Table:
        node, sketch = group["node"].to_numpy(), _sketches(group["sketch"])
        a, b, left, reached = [], [], np.arange(len(node)), []
        while len(left):
            if not reached:
                reached, left = [left[0]], left[1:]
            at = reached.pop()
            alike = (sketch[left] == sketch[at]).mean(axis=1) >= least
            a.append(node[left[alike]])
            b.append(np.full(alike.sum(), node[at]))
            reached += left[alike].tolist()
            left = left[~alike]
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})
    return run


def plausible_links(texts: DataFrame, least: float) -> DataFrame:
    """Links (``a``, ``b``) that join any two texts which agree in a band and in the share ``least`` of all MinHash values."""
    banded = texts.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    agreeing = materialize(banded.join(hubs, "band").select("band", "n", F.col("node").alias("a"), "b"), "agreeing")
    links = materialize(_compared(agreeing.where("a <> b").select("a", "b").distinct(), texts, least), "compared")
    mixed = agreeing.where("n > 2").join(links.where("not alike"), ["a", "b"]).select("band").distinct()
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    placed = (agreeing.join(mixed, "band").select("band", F.col("a").alias("node"), blocks.alias("blocks"))
              .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("band", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), "node"))
    within = (placed.join(texts.select("node", "sketch"), "node").groupBy("band", "lo", "hi")
              .applyInArrow(_linker(least), "a bigint, b bigint"))
    return links.where("alike").select("a", "b").unionByName(within)


def _common_grams(owner: np.ndarray, grams: np.ndarray, texts: int) -> np.ndarray:
    """How many n-grams each pair of texts has in common; ``owner`` is the text of each gram."""
    common = np.zeros((texts, texts), np.float32)
    _, gram, count = np.unique(grams, return_inverse=True, return_counts=True)
    shared = count[gram] > 1
    owner, gram = owner[shared], gram[shared]
    gram = np.unique(gram, return_inverse=True)[1]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    width = 4096
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        low, high = np.searchsorted(gram, (start, start + width))
        has = np.zeros((texts, width), np.float32)
        has[owner[low:high], gram[low:high] - start] = 1
        rows = np.unique(owner[low:high])
        common[np.ix_(rows, rows)] += has[rows] @ has[rows].T
    return common


def _verifier(n: int, threshold: float):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node = group["node"].to_numpy()
        keep = np.sort(np.unique(node, return_index=True)[1])  # repeated rows hold the same text
        group, node = group.take(pa.array(keep)), node[keep]
        grams, first = ngrams(split_words(group["text"].combine_chunks()), n)
        texts = len(node)
        owner = np.repeat(np.arange(texts), np.diff(first))
        order = np.lexsort((grams, owner))
        owner, grams = owner[order], grams[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        owner, grams = owner[new], grams[new]
        size = np.bincount(owner, minlength=texts).astype(np.float32)
        common = _common_grams(owner, grams, texts)
        similar = common >= np.float32(threshold) * (size[:, None] + size[None, :] - common) - np.float32(1e-3)
        np.fill_diagonal(similar, False)
        label = np.arange(texts)
        while True:  # smallest text that each one reaches
            reached = np.minimum(label, np.where(similar, label[None, :], texts).min(axis=1, initial=texts))
            reached = reached[reached]
            if (reached == label).all():
                break
            label = reached
        block, lo, hi = group["block"].to_numpy(), group["lo"][0].as_py(), group["hi"][0].as_py()
        if lo != hi:  # pairs within a block are counted where the block meets itself
            similar &= block[:, None] != block[None, :]
        links = similar @ group["copies"].to_numpy().astype(np.float64)
        return pa.table({"a": node, "b": node[label], "links": np.rint(links).astype(np.int64)})
    return run


def verified_links(docs: DataFrame, texts: DataFrame, families: DataFrame, n: int, threshold: float) -> DataFrame:
    """For each text of a family: a text that it reaches through links (``b``), and how many documents it links to."""
    members = families.join(texts.select("node", "first_doc", "copies", "n_bytes"), "node")
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int")
    members = members.join(sizes, "component").withColumn("block", block)
    source = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("node"), "text")
    same = source.node.eqNullSafe(members.node) & source.doc_id.eqNullSafe(members.first_doc)
    placed = (source.join(members, same).drop(source.node)
              .select("component", "node", "copies", "text", "block",
                      F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("component", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"),
                      "block", "node", "copies", "text"))
    return (placed.groupBy("component", "lo", "hi")
            .applyInArrow(_verifier(n, threshold), "a bigint, b bigint, links bigint"))


def similar_documents(docs: DataFrame, n: int = NGRAM, threshold: float = THRESHOLD,
                      recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (smallest ``doc_id`` it is linked to, directly or through others,
    itself included), ``n_links`` (other documents at ``threshold`` or above, copies included) and ``n_copies``."""
    bands, rows = choose_bands(threshold, recall)
    signed = materialize(signatures(docs, n, bands, rows), "signatures")
    texts = materialize(signed.groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.min("n_bytes").alias("n_bytes"),
        F.min("bands").alias("bands"), F.min("sketch").alias("sketch")), "texts")

    families = materialize(components(plausible_links(texts, threshold - ESTIMATE_MARGIN)), "families")

    verified = materialize(verified_links(docs, texts, families, n, threshold), "links")
    links = verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = materialize(components(verified.where("a <> b").select("a", "b")), "classes")
    ids = classes.join(texts.select("node", "first_doc"), "node").groupBy("component").agg(
        F.min("first_doc").alias("linked_doc"))
    # Written, so that the join below is one that Spark can split where a text has very many copies.
    found = (texts.select("node", "first_doc", "copies").join(links, "node", "left")
             .join(classes.join(ids, "component").select("node", "linked_doc"), "node", "left")
             .select("node", F.coalesce("linked_doc", "first_doc").alias("class_id"), "copies",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    own = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("node"))
    return own.join(materialize(found, "found"), "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("copies", F.lit(1)).alias("n_copies"))


def document_similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of similar documents for every document."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
