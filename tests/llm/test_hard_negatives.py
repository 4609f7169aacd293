import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import hard_negatives
from fleetscope.llm.hard_negatives import MultiIndex, codebook, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def expected(rows, positives=5, negatives=3):
    """Every anchor compared with every row."""
    usable = {}
    for key, label, vector in rows:
        if key is None or label is None or not vector or any(x is None or not np.isfinite(x) for x in vector):
            continue
        row = (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector])
        usable[key] = min(row, usable.get(key, row))
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % 50:
            continue
        others = sorted((-sum(a * b for a, b in zip(vector, v)), k, mark) for k, (mark, v) in usable.items() if k != anchor and len(v) == len(vector))
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            near = [o for o in others if o[2] != label and -50 * score <= -100 * o[0] <= -95 * score][:negatives]
            out += [(anchor, positive, rank, n, -score, -s) for rank, (s, n, _) in enumerate(near, 1)]
    return sorted(out)


def found(spark, rows, **options):
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as key", "2 as rank", "3 as length")
    return sorted(tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 50 == 0, **options).collect())


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_comparing_all_rows(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(0, 12, 900)] + spread * rng.normal(size=(900, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[300:420] = vectors[300]  # many copies, so scores tie
    rows = [(i, int(rng.integers(0, 4)) if i % 3 else 1, [float(x) for x in v]) for i, v in enumerate(vectors)]
    got = found(spark, rows, shard_numbers=1_600, batch_rows=7, codewords=6)
    assert got and got == expected(rows)


def test_odd_rows(spark):
    good = [(i, i % 2, [1.0, 0.1 * i, -0.5]) for i in range(0, 12)]
    odd = [(50, None, [1.0, 1.0, 1.0]), (51, 1, None), (52, 1, []), (None, 1, [1.0, 1.0, 1.0]), (100, 1, [1.0, None, 0.0]),
           (150, 1, [float("nan"), 0.0, 0.0]), (200, 0, [float("inf"), 0.0, 0.0]), (250, 0, [0.0, 0.0, 0.0]), (300, 1, [1.0]), (301, 1, [0.5]), (302, 0, [0.4]),
           (350, 7, [1.0, 0.3, 0.2]), (0, 1, [0.9, 0.2, 0.1]), (0, 0, [1.0, 0.0, -0.5])]
    got = found(spark, good + odd)
    assert got and got == expected(good + odd)
    assert found(spark, []) == [] and found(spark, [(1, 1, [1.0])]) == []


def test_search_stops_early_and_stays_exact():
    rng = np.random.default_rng(8)
    centres = 2_000 * rng.normal(size=(40, 6))
    vectors = np.floor(centres[rng.integers(0, 40, 6_000)] + 10 * rng.normal(size=(6_000, 6)))
    index = MultiIndex(np.arange(6_000), np.zeros(6_000, dtype=int), vectors, (codebook(vectors[:, :3], 16), codebook(vectors[:, 3:], 16)))
    visited = []
    cells = index.cells
    index.cells = lambda query: (visited.append(c) or c for c in cells(query))
    places, scores = index.search(index.vectors[0], index.parts(0, same=True), hard_negatives.ANY_SCORE, 5)[0]
    assert scores.tolist() == sorted((vectors @ index.vectors[0].astype(float)).tolist(), reverse=True)[:5]
    bounds = [b for b, _ in visited]
    assert bounds == sorted(bounds, reverse=True) and len(visited) < len(list(cells(index.vectors[0]))) / 2
