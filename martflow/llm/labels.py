"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Documents with a non-NULL ``label``, at most ``max_rows`` of them, those whose ``doc_id`` hashes lowest.

    A document that was labelled more than once takes its smallest label. The
    label rows are cut down first, so only their bounded list meets the documents."""
    order = F.xxhash64("doc_id")
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias(label))
              .orderBy(order, "doc_id").limit(max_rows))
    return docs.drop(label).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
