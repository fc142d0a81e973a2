"""Compress vectors to one small code per part, with codebooks learned from all of them.

Components are rounded down to multiples of 1/4096, so all arithmetic is on integers and the result
does not depend on how the rows are spread. A vector is cut into equal parts, and each part position
has a codebook. Every round gives each part its nearest entry and then moves each entry to the mean of
its parts.

Few entries need to be looked at after the first round. With each part, a written table keeps its
closest entries, an ordered lower bound on the distance of each, and one outer bound for all others.
When entries move, the bounds shrink by as much. Entries whose bound exceeds the exact distance of the
first one can't be nearer; the others are compared exactly, and where the outer bound fails, all are.
How many entries are kept adapts to how many were compared. Bounds are integers rounded to
the safe side, so the outcome is that of comparing everything.

A round reads and writes the vectors where they lie. Only sums per entry are shuffled, and only the
codebooks reach the driver; both have a fixed size.

Defined cases: rows whose vector is NULL, has a component that is NULL, not finite or 32,768 or more in
size, or is of another length than most are left out, and so are vectors that can't be cut into equal
parts; of equal distances the first entry wins; an entry without parts stays; codebooks have fewer entries if there are fewer vectors; rows
with the same ``vec_id`` are rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.words import bound_batches
from martflow.session import WrittenTables

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
LARGEST = 32768
#: The share of parts that the kept entries should be enough for.
COVERED = 0.99


def whole_vectors(vectors: DataFrame, positions: int) -> DataFrame:
    """``vec_id``, ``label`` and the integer components ``whole`` of every usable vector."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # NaN counts as larger
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)
                           & (F.size("embedding") % positions == 0) & usable)
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length")
    most = lengths.first()
    return usable.where(F.size("embedding") == (most.length if most else 0)).select("vec_id", "label", whole.alias("whole"))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as one row of integers each."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    rows = rows.reshape(len(rows), -1) if rows.size else rows.reshape(len(rows), 0)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()).cast(kind))


def _root_below(squares: np.ndarray) -> np.ndarray:
    """The largest integers whose squares do not exceed ``squares``."""
    root = np.floor(np.sqrt(squares.astype(np.float64))).astype(np.int64)
    root -= root * root > squares
    return root


@dataclass
class Nearest:
    """For each vector's part at one position: the closest entries, and lower bounds on their and all others' distances."""

    entries: np.ndarray  # vectors x kept
    bounds: np.ndarray   # vectors x (kept + 1), ascending; the last one holds for every entry not kept

    @staticmethod
    def compare_all(part: np.ndarray, codebook: np.ndarray, kept: int) -> Nearest:
        squares = ((part[:, None, :] - codebook[None, :, :]) ** 2).sum(axis=2)
        order = np.argsort(squares, axis=1, kind="stable")
        bounds = _root_below(np.take_along_axis(squares, order, axis=1)[:, :kept + 1])
        if bounds.shape[1] <= kept:  # every entry is kept: there are no others
            bounds = np.pad(bounds, ((0, 0), (0, 1)), constant_values=1 << 30)
        return Nearest(order[:, :kept], bounds)

    def moved(self, part: np.ndarray, codebook: np.ndarray, moves: np.ndarray, keep: int) -> tuple[Nearest, np.ndarray]:
        """The nearest entries after each entry moved by at most ``moves``, and how many each part needed besides its first."""
        kept = self.entries.shape[1]
        bounds = self.bounds - np.append(moves[self.entries], np.full((len(part), 1), moves.max()), axis=1)
        bounds = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]
        own = ((part - codebook[self.entries[:, 0]]) ** 2).sum(axis=1)
        unsure = (bounds[:, 1:] <= 0) | (bounds[:, 1:] ** 2 <= own[:, None])
        needed = unsure.sum(axis=1)
        entries = self.entries.copy()
        bounds[:, 0] = np.minimum(_root_below(own), bounds[:, 1])
        some = np.flatnonzero((needed > 0) & (needed < kept))
        if len(some):
            most = int(needed[some].max()) + 1
            near = entries[some, :most]
            squares = ((part[some, None, :] - codebook[near]) ** 2).sum(axis=2)
            order = np.lexsort((near, squares), axis=1)
            entries[some, :most] = np.take_along_axis(near, order, axis=1)
            exact = _root_below(np.take_along_axis(squares, order, axis=1))
            bounds[some, :most] = np.minimum(exact, bounds[some, most, None])
        out = Nearest(entries[:, :keep], bounds[:, :keep + 1])
        every = np.flatnonzero(needed >= kept)
        if len(every):
            fresh = Nearest.compare_all(part[every], codebook, keep)
            out.entries[every], out.bounds[every] = fresh.entries, fresh.bounds
        return out, needed


def assign(vectors: DataFrame, codebooks: np.ndarray, moves: np.ndarray | None, kept: int, keep: int) -> DataFrame:
    """``vectors`` with ``near``, ``bounds`` and ``needed`` brought up to date with ``codebooks`` (position x entry x component)."""
    positions, entries, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _rows(batch.column("whole"), positions * size).reshape(-1, positions, size)
            if moves is not None:
                near = _rows(batch.column("near"), positions * kept).reshape(-1, positions, kept)
                bounds = _rows(batch.column("bounds"), positions * (kept + 1)).reshape(-1, positions, kept + 1)
            found, needed = [], np.full((len(whole), positions), entries)
            for p in range(positions):
                if moves is None:
                    found.append(Nearest.compare_all(whole[:, p], codebooks[p], keep))
                else:
                    now, needed[:, p] = Nearest(near[:, p], bounds[:, p]).moved(whole[:, p], codebooks[p], moves[p], keep)
                    found.append(now)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in ("vec_id", "label", "whole")),
                 _lists(np.stack([f.entries for f in found], axis=1), pa.int8()),
                 _lists(np.stack([f.bounds for f in found], axis=1), pa.int32()), _lists(needed, pa.int8())],
                names=["vec_id", "label", "whole", "near", "bounds", "needed"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, whole array<int>, "
                                   "near array<tinyint>, bounds array<int>, needed array<tinyint>")


def entry_sums(assigned: DataFrame, positions: int, entries: int, size: int, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count and componentwise sum of each entry's parts, and how many parts needed 0, 1, 2... entries besides their first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((positions, entries, size + 1), np.int64)
        needs = np.zeros(entries + 1, np.int64)
        for batch in batches:
            whole = _rows(batch.column("whole"), positions * size).reshape(-1, positions, size)
            near = _rows(batch.column("near"), positions * kept).reshape(-1, positions, kept)[:, :, 0]
            needs += np.bincount(_rows(batch.column("needed"), positions).ravel(), minlength=entries + 1)
            for p in range(positions):
                total[p, :, 0] += np.bincount(near[:, p], minlength=entries)
                np.add.at(total[p, :, 1:], near[:, p], whole[:, p])
        flat = np.concatenate([total.ravel(), needs])
        yield pa.RecordBatch.from_pydict({"slot": np.arange(len(flat)), "n": flat})

    sums = (assigned.select("whole", "near", "needed").mapInArrow(run, "slot bigint, n bigint")
            .groupBy("slot").agg(F.sum("n").alias("n")).orderBy("slot"))
    flat = np.array([row.n for row in sums.collect()], np.int64)  # one row per entry and component
    total = flat[:-entries - 1].reshape(positions, entries, size + 1)
    return total[:, :, 0], total[:, :, 1:], flat[-entries - 1:]


def compress(vectors: DataFrame, positions: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``codes`` (one entry number per part) and ``error`` of every usable vector, and the codebooks.

    Codebooks start from the vectors with the smallest ``vec_id``. ``error`` is the squared distance to the
    coded vector, in units of 1/4096."""
    spark = vectors.sparkSession
    bound_batches(spark)
    tables = WrittenTables(spark)
    whole = whole_vectors(vectors, positions)
    first = np.array([r.whole for r in whole.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).collect()], np.int64)
    if not first.size:
        return whole.select("vec_id", "label", F.array().cast("array<tinyint>").alias("codes"), F.lit(0).cast("long").alias("error")), \
            np.zeros((positions, 0, 0), np.int64)
    entries, size = len(first), first.shape[1] // positions
    codebooks = first.reshape(entries, positions, size).transpose(1, 0, 2)
    kept, moves, table = max(1, entries // 4), None, whole
    least = max(1, entries // 8)
    keep = kept
    for _ in range(rounds):
        new = tables.write(assign(table, codebooks, moves, kept, keep), "vector-codes")
        tables.remove(table)
        table, kept = new, keep
        counts, sums, needs = entry_sums(table, positions, entries, size, kept)
        if moves is not None:
            enough = int(np.searchsorted(np.cumsum(needs), COVERED * needs.sum())) + 1
            keep = min(kept, max(least, enough))
        moved = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], codebooks)
        moves = _root_below(((moved - codebooks) ** 2).sum(axis=2))
        moves += moves * moves < ((moved - codebooks) ** 2).sum(axis=2)
        codebooks = moved
    new = tables.write(coded(assign(table, codebooks, moves, kept, keep), codebooks), "vector-codes")
    tables.remove(table)
    return new, codebooks


def coded(assigned: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The first of each part's nearest entries as ``codes``, and the ``error`` that they leave."""
    positions, _, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _rows(batch.column("whole"), positions * size).reshape(-1, positions, size)
            near = _rows(batch.column("near"), len(batch) and len(batch.column("near").flatten()) // len(batch))
            codes = near.reshape(len(batch), positions, -1)[:, :, 0] if len(batch) else np.zeros((0, positions), np.int64)
            error = ((whole - codebooks[np.arange(positions), codes]) ** 2).sum(axis=(1, 2))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), _lists(codes, pa.int8()),
                                              pa.array(error, pa.int64())], names=["vec_id", "label", "codes", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in assigned.schema}
    return assigned.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, codes array<tinyint>, error bigint")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    codes, codebooks = compress(vectors)
    per_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    per_label = WrittenTables(spark).write(per_label, "label-errors")
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c.cast("long")), 2, "0"))), "")
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))
