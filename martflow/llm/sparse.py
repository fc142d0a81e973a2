"""Sparse feature rows of texts, for models that are fitted on a bounded sample and applied in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Row = tuple[np.ndarray, np.ndarray]


def counted(buckets: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[Row]:
    """For each text, the buckets that occur between its bounds and how often."""
    for start, end in zip(bounds[:-1], bounds[1:]):
        counts = np.bincount(buckets[start:end], minlength=size)
        at = np.flatnonzero(counts)
        yield at, counts[at].astype(np.float64)


def unit(values: np.ndarray) -> np.ndarray:
    length = np.sqrt(values @ values)
    return values / length if length else values


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by its ``doc_id``; NULL without one."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def collect_rows(sample: DataFrame) -> tuple[list[Row], np.ndarray]:
    """Feature rows (``at``, ``value``) and ``label`` of a bounded sample, in an order that does not depend on the run.

    The rows are slices of two flat arrays, whatever the session's Arrow settings are."""
    table = sample.toArrow().sort_by("doc_id").combine_chunks()

    def slices(name: str) -> list[np.ndarray]:
        lists = table[name].combine_chunks()
        flat, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
        return [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    return list(zip(slices("at"), slices("value"))), table["label"].to_numpy()
