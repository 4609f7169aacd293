"""Silhouettes of airlines against a comparison of all pairs."""

import random

import pytest

from fleetscope.operators.segment import ZCOLS
from fleetscope.operators.separation import cluster_separation


def separation(spark, points):
    clusters = spark.createDataFrame([(name, c) for name, c, _ in points], "airline_name string, cluster int")
    scaled = spark.createDataFrame([(name, *z) for name, _, z in points], "airline_name string, " + ", ".join(f"{z} double" for z in ZCOLS))
    return {r.airline_name: tuple(r)[1:] for r in cluster_separation(clusters, scaled).collect()}


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    points = [(f"a{i}", c, [rng.gauss(c, 1) for _ in ZCOLS]) for i, c in enumerate([0] * 9 + [1] * 7 + [2])]
    points += [("copy", 0, points[0][2]), *[(f"same{i}", 3, [0.1, 0.7, -0.3, 9.0]) for i in range(3)]]
    got = separation(spark, points)
    for name, cluster, z in points:
        means = {}
        for c in range(4):
            d = [sum((a - b) ** 2 for a, b in zip(z, other, strict=True)) for n, k, other in points if k == c and n != name]
            means[c] = sum(d) / len(d) if d else None
        own = means.pop(cluster)
        nearest = min(means, key=means.get)
        silhouette = 0.0 if own is None else (means[nearest] - own) / max(own, means[nearest])
        assert got[name][:2] == (cluster, nearest)
        assert got[name][2] == (None if own is None else pytest.approx(own, abs=1e-12))
        assert got[name][3:] == pytest.approx((means[nearest], silhouette))
    assert got["same0"][2] == 0.0
    assert got["a0"] == got["copy"]


def test_one_cluster_has_no_next_one(spark):
    got = separation(spark, [("a", 0, [0.0] * 4), ("b", 0, [1.0] * 4)])
    assert got == {"a": (0, None, 4.0, None, None), "b": (0, None, 4.0, None, None)}
    assert separation(spark, [("a", 0, [0.0] * 4)]) == {"a": (0, None, None, None, None)}
    same = [("a", 0, [1.0] * 4), ("b", 0, [1.0] * 4), ("c", 1, [1.0] * 4)]
    assert separation(spark, same)["a"] == (0, 1, 0.0, 0.0, 0.0)
