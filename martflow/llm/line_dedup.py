"""Remove lines that many sites repeat: notices, licences, navigation.

Each line hash gets HyperLogLog sketches of the sites and of the different texts that carry
it. Sketches merge by aggregation, so a line on a third of all pages is summed up before it
is shuffled. Estimates near the threshold are replaced by exact counts.

A line goes only if both counts reach the threshold, so copies of an article do not turn its
lines into boilerplate, however many sites hold them. The document with the smallest ``doc_id`` keeps its line: no
content is lost altogether. Only DataFrame functions are used.

Defined cases: lines are compared without surrounding white space, and blank lines stay;
a NULL source is no site; a NULL text stays NULL; a document made of boilerplate alone
keeps its row with an empty text; repeated rows are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from martflow.llm.columns import with_value
from martflow.session import WrittenTables

MIN_SITES = 10
#: The longest list of lines that is sent to the tasks.
MAX_LISTED = 10_000
SKETCH_BITS = 12
#: Four standard errors of a sketch with 2**12 registers.
ESTIMATE_ERROR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.regexp_replace(line, r"^\s+|\s+$", ""))


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def site_lines(docs: DataFrame) -> DataFrame:
    """One row for each line hash of each distinct text on each site: ``line``, ``text_hash``, ``site`` and smallest ``doc_id``."""
    hashes = F.array_distinct(F.transform(F.filter(lines_of(F.col("text")), lambda line: F.trim(line) != ""), line_hash))
    return (docs.select("doc_id", F.col("source").alias("site"), F.xxhash64("text").alias("text_hash"),
                        F.explode_outer(hashes).alias("line"))
            .where("line is not null")
            .groupBy("line", "text_hash", "site").agg(F.min("doc_id").alias("doc_id")))


def boilerplate(lines: DataFrame, min_sites: int, tables: WrittenTables) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites and in as many distinct texts, with the smallest document that has each."""
    estimate = lambda column: F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS))
    spread = (lines.groupBy("line").agg(F.least(estimate("site"), estimate("text_hash")).alias("estimate"),
                                        F.min("doc_id").alias("first_doc"))
              .where(F.col("estimate") >= min_sites * (1 - ESTIMATE_ERROR) - 1))
    spread = tables.write(spread, "spread")
    near = F.col("estimate") <= min_sites * (1 + ESTIMATE_ERROR) + 1
    exact = (lines.join(spread.where(near), "line").groupBy("line", "first_doc")
             .agg(F.least(F.count_distinct("site"), F.count_distinct("text_hash")).alias("n"))
             .where(F.col("n") >= min_sites))
    return tables.write(spread.where(~near).select("line", "first_doc").unionByName(exact.select("line", "first_doc")),
                        "boilerplate")


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, max_listed: int = MAX_LISTED) -> DataFrame:
    """``docs`` without the lines found on ``min_sites`` sites or more and in as many texts, and ``n_removed_lines``.

    Up to ``max_listed`` such lines are sent to the tasks, which filter the texts where they lie. More are joined to
    the texts; the result is the same."""
    tables = WrittenTables(docs.sparkSession)
    lines = tables.write(site_lines(docs), "lines")
    found = boilerplate(lines, min_sites, tables)
    if found.count() <= max_listed:
        listed = found.collect()
        tables.remove(lines)
        return _without_listed(docs, listed)
    removed = (lines.select("line", "text_hash").join(found, "line")
               .groupBy("text_hash").agg(F.collect_set(F.struct("line", "first_doc")).alias("removed")))
    # ``removed`` is written, so that the join is one that Spark can split where a text has very many copies.
    here = F.filter("removed", lambda r: ~r["first_doc"].eqNullSafe(F.col("doc.doc_id")))
    kept = with_value(F.transform(here, lambda r: r["line"]),
                      lambda gone: F.filter(lines_of(F.col("doc.text")), lambda line: ~F.array_contains(gone, line_hash(line))))
    return _with_kept(docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash"))
                      .join(tables.write(removed, "removed"), "text_hash", "left")
                      .withColumn("kept", F.when(F.col("removed").isNotNull(), kept)))


def _without_listed(docs: DataFrame, listed: list[Row]) -> DataFrame:
    """Filter the texts by a list of lines, each with the document that keeps it."""
    gone = [row.line for row in listed]
    keepers = [row.first_doc for row in listed]
    docs = docs.select(F.struct("*").alias("doc"))
    if not gone:
        return _with_kept(docs.withColumn("kept", F.lit(None).cast("array<string>")))
    # Few documents keep a line of their own; only they look up which one.
    own = F.when(F.coalesce(F.col("doc.doc_id").isin(keepers), F.col("doc.doc_id").isNull()),
                 F.transform(F.filter(F.array(*[F.struct(F.lit(row.line).alias("line"), F.lit(row.first_doc).alias("doc"))
                                                for row in listed]), lambda r: r["doc"].eqNullSafe(F.col("doc.doc_id"))),
                             lambda r: r["line"])).otherwise(F.array().cast("array<bigint>"))
    kept = with_value(own, lambda mine: F.filter(lines_of(F.col("doc.text")), lambda line: with_value(
        line_hash(line), lambda h: ~h.isin(gone) | F.array_contains(mine, h))))
    return _with_kept(docs.withColumn("kept", F.when(F.col("doc.text").isNotNull(), kept)))


def _with_kept(docs: DataFrame) -> DataFrame:
    """The columns of ``doc`` with the lines ``kept`` as text, or the whole text where that is NULL."""
    removed = F.size(lines_of(F.col("doc.text"))) - F.size("kept")
    return docs.select(F.col("doc").withField("text", F.coalesce(F.array_join("kept", "\n"), F.col("doc.text")))
                       .withField("n_removed_lines", F.coalesce(removed, F.lit(0))).alias("doc")).select("doc.*")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites repeat."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return remove_boilerplate(docs)
