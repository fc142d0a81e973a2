import random

import numpy as np

from martflow.llm.vector_codes import compress

SCHEMA = "vec_id long, embedding array<float>, label string, whole int"


def brute_force(rows, positions, entries, rounds):
    """Every part is compared with every entry in every round."""
    whole = np.array([np.floor(np.float32(v) * 4096) for _, v, _ in rows], np.int64).reshape(len(rows), positions, -1)
    codebooks = whole[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        squares = ((whole[:, :, None] - codebooks[None]) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        for p in range(positions if left else 0):
            for e in set(codes[:, p].tolist()):
                own = whole[codes[:, p] == e, p]
                codebooks[p, e] = own.sum(axis=0) // len(own)
    return [(i, c, e) for (i, _, _), c, e in zip(rows, codes.tolist(), squares.min(axis=2).sum(axis=1).tolist())], codebooks


def test_equals_comparing_everything(spark):
    """Clusters, ties and equal vectors; unusable vectors are left out."""
    rng = random.Random(2)
    centres = [[rng.uniform(-1, 1) for _ in range(12)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.1 if i % 3 else 0) for x in rng.choice(centres)], rng.choice("ab")) for i in range(700)]
    rows += [(700 + i, [float(i % 2)] * 12, "c") for i in range(40)]
    odd = [(-1, None, "a"), (-2, [0.5] * 11 + [None], "a"), (-3, [float("nan")] * 12, None), (-4, [float("inf")] * 12, "a"),
           (-5, [], "a"), (-6, [0.5] * 7, "a"), (-7, [1e9] * 12, "a"), (-8, [0.5] * 8, "a")]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], SCHEMA).repartition(5)
    for positions, entries, rounds in ((4, 16, 6), (3, 5, 9), (1, 1, 2)):
        codes, codebooks = compress(table, positions, entries, rounds)
        expected, expected_codebooks = brute_force(rows, positions, entries, rounds)
        assert sorted((r.vec_id, list(r.codes), r.error) for r in codes.collect()) == expected
        assert (codebooks == expected_codebooks).all()


def test_few_and_no_vectors(spark):
    rows = [(2, [0.25] * 8, None, 1), (2, [0.25] * 8, None, 1), (None, [0.5] * 8, "a", None)]
    codes, codebooks = compress(spark.createDataFrame(rows, SCHEMA))
    assert codebooks.shape == (8, 3, 1)
    assert sorted((r.codes[0], r.error) for r in codes.collect()) == [(0, 0), (0, 0), (2, 0)]
    codes, codebooks = compress(spark.createDataFrame([], SCHEMA))
    assert codes.columns == ["vec_id", "label", "codes", "error"] and codes.count() == 0 and codebooks.size == 0
