"""Find passages of benchmark items in training documents, also with words replaced.

Texts are compared as sequences of lower-cased words without punctuation. A spaced
seed hashes the words of a window under a mask that leaves some positions out, so
words replaced at those positions do not matter. Windows of both sides are hashed at
every word, and the masks are chosen so that each passage with enough equal words has
a seed in common, whichever words are replaced. Around each hit the words of both
texts are then compared one by one, in every stretch that may hold the passage.

Only DataFrame functions are used. Seeds of a benchmark of proven small size are
broadcast; beyond that size both sides are joined by hash.

Defined cases: a NULL text has no words; items and documents of fewer than 12 words are
not compared; copies of a text share one result; repeated benchmark items are reported
once; items with a NULL ``item_id`` are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.columns import with_value
from martflow.session import materialize

#: 1: the word counts; 0: any word may stand there. However a quarter of the words of a passage of ``SHORTEST`` to
#: ``OVERLAP`` words is replaced, one of the masks fits somewhere.
MASKS = ("111011", "11010011", "1100001011", "110100000011")
SHORTEST = 12
#: Words that are compared at a time, and the share of them that must be equal.
OVERLAP = 20
MIN_EQUAL = 0.75
MOST_BROADCAST_SEEDS = 1_000_000


def word_hashes(text: str) -> Column:
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def with_seeds(texts: DataFrame) -> DataFrame:
    """A row for every mask at every word of column ``words``: ``at`` and ``seed``.

    Positions are generated first and hashed as plain rows, which Spark compiles; it would
    interpret the same hashes inside an array function. The outer form keeps Spark from filtering on the
    size of the generated array beforehand, which would compute the words twice. Long masks reach past the
    last word, where they hash fewer words; the comparison sorts such hits out."""
    starts = F.when(F.size("words") >= SHORTEST, F.sequence(F.lit(0), F.size("words") - len(MASKS[0])))
    placed = texts.withColumn("at", F.explode_outer(starts)).where("at is not null")
    under = lambda mask: [F.get("words", F.col("at") + i) for i, counts in enumerate(mask) if counts == "1"]
    return placed.withColumn("seed", F.explode(F.array(*[F.xxhash64(F.lit(k), *under(mask)) for k, mask in enumerate(MASKS)])))


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """``seed``, and for each the item, the item words to compare (``expected``, with the key ``stretch``) and how far
    before the window they start.

    They hold every run of ``OVERLAP`` words around the window. Windows that start near each other share them."""
    items = benchmark.where("item_id is not null").select("item_id", word_hashes("text").alias("words")).distinct()
    first = F.col("at") - F.col("at") % OVERLAP
    start = F.greatest(F.lit(0), first - (OVERLAP - len(MASKS[0])))
    return (with_seeds(items).select("item_id", "seed", (F.col("at") - start).alias("before"),
                                     F.slice("words", start + 1, first + 2 * OVERLAP - start).alias("expected"))
            .withColumn("stretch", F.xxhash64("item_id", "expected")))


def holds_passage() -> Column:
    """Whether enough words are equal in any run of ``OVERLAP`` words of ``expected`` (or all of them, if fewer).

    Its first word stands at ``shift`` in ``around``."""
    equal = F.zip_with("expected", F.sequence(F.lit(0), F.size("expected") - 1),
                       lambda word, i: F.get("around", F.col("shift") + i) == word)
    length = F.least(F.lit(OVERLAP), F.size("expected"))
    enough = lambda run: F.size(F.filter(run, lambda same: same)) >= F.ceil(MIN_EQUAL * length)
    return with_value(equal, lambda equal: F.exists(F.sequence(F.lit(0), F.size(equal) - length),
                                                    lambda first: enough(F.slice(equal, first + 1, length))))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``benchmark_items``: the items of which each document holds a passage (empty if none)."""
    sought = materialize(benchmark_seeds(benchmark), "seeds")
    seeds = sought.select("seed", "stretch", "before").distinct()
    stretches = sought.select("stretch", "item_id", "expected").distinct()
    hashed = docs.select(F.xxhash64("text").alias("text_hash"), word_hashes("text").alias("words"))
    start = (F.col("at") - F.col("before")).alias("start")
    if sought.count() <= MOST_BROADCAST_SEEDS:
        hits = (with_seeds(hashed).join(F.broadcast(seeds), "seed").select("text_hash", "words", "stretch", start)
                .join(F.broadcast(stretches), "stretch"))
    else:  # windows are shuffled, so they go without the words of their text
        hits = (with_seeds(hashed).select("text_hash", "at", "seed").join(seeds, "seed")
                .select("text_hash", "stretch", start).distinct().join(stretches, "stretch").join(hashed, "text_hash"))
    around = F.slice("words", F.greatest(F.col("start"), F.lit(0)) + 1, F.size("expected"))
    hits = hits.select("text_hash", "item_id", "expected", around.alias("around"), F.least("start", F.lit(0)).alias("shift"))
    # Not a filter: Spark would make that a condition of the join, which it then no longer compiles.
    found = (hits.groupBy("text_hash").agg(F.collect_set(F.when(holds_passage(), F.col("item_id"))).alias("items"))
             .where(F.size("items") > 0).select("text_hash", F.array_sort("items").alias("items")))
    # Written, so that the join is one that Spark can split where a text has very many copies.
    return (docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash"))
            .join(materialize(found, "found"), "text_hash", "left")
            .select(F.col("doc").withField("benchmark_items", F.coalesce("items", F.array().cast("array<bigint>"))).alias("doc"))
            .select("doc.*"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage."""
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("benchmark_items").alias("item_id"))
