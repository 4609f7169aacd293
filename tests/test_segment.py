import math
import random

import numpy as np
from pyspark.sql import functions as F

from fleetscope.operators import segment

Z = list(segment.ZCOLS)


def z_table(spark, n=120, seed=3, dup=0):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        c = i % 3
        rows.append((f"air{i:03d}", *[rnd.gauss(3.0 * c, 0.5) for _ in range(4)]))
    for j in range(dup):  # a hot vector shared by many airlines
        rows.append((f"dup{j:03d}", 0.0, 0.0, 0.0, 0.0))
    return spark.createDataFrame(rows, "airline_name string, " + ", ".join(f"{c} double" for c in Z))


def test_standardize_population_deviation(spark):
    scores = spark.createDataFrame([("a", 1, 2, 0.5), ("b", 3, 2, float("nan")), ("c", 5, 2, None)],
                                   "airline_name string, fleet_size long, diversity_score long, modernity_index double")
    z, stats = segment.scaled_airline_features(scores)
    got = {r.airline_name: r for r in z.collect()}
    assert math.isclose(got["a"].z_fleet_size, -math.sqrt(1.5), rel_tol=1e-12)
    assert got["a"].z_diversity_score == 0.0
    assert got["b"].z_modernity_index == got["b"].z_new_gen_share
    assert {r.feature for r in stats.collect()} == set(segment.FEATURES)


def test_kmeans_partition_is_stable_and_ordered(spark):
    z = z_table(spark)
    assigned, centres = segment.kmeans_clusters(z, k=3, starts=3, seed=1)
    pts = assigned.select("cluster", *Z).collect()
    X = np.array([[r[c] for c in Z] for r in pts])
    lab = np.array([r.cluster for r in pts])
    assert sorted(set(lab)) == [0, 1, 2]
    for j in range(3):
        assert np.allclose(X[lab == j].mean(axis=0), centres[j], atol=1e-9)
    d = ((X[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(X)), lab] <= d.min(axis=1) + 1e-9)
    assert list(centres[:, 0]) == sorted(centres[:, 0])


def test_elbow_k1_exact_and_non_increasing_bound(spark):
    scores = spark.createDataFrame([(f"a{i}", i % 7 + 1, i % 3 + 1, (i % 5) / 5.0) for i in range(40)],
                                   "airline_name string, fleet_size long, diversity_score long, modernity_index double")
    z, _ = segment.scaled_airline_features(scores)
    curve = {r.k: r.inertia for r in segment.elbow_curve(z, ks=range(1, 4), starts=2).collect()}
    assert curve[1] == 40 * 4
    assert all(0 <= curve[k] <= curve[1] for k in curve)


def test_holdout_split_quotas(spark):
    rows = [(f"a{i}", 0) for i in range(50)] + [(f"b{i}", 1) for i in range(3)] + [("c0", 2)] + [(f"d{i}", 3) for i in range(2)]
    df = spark.createDataFrame(rows, "airline_name string, cluster int")
    split = segment.cluster_holdout_split(df, 0.2, 42)
    got = split.groupBy("cluster").agg(F.count_if("is_test").alias("t"), F.count("*").alias("n")).collect()
    per = {r.cluster: (r.t, r.n) for r in got}
    assert sum(t for t, _ in per.values()) == math.ceil(0.2 * 56)
    assert all(t <= n - 1 for t, n in per.values() if n >= 2)
    again = segment.cluster_holdout_split(df.repartition(7), 0.2, 42)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def brute_force_knn(train, queries, k):
    out = {}
    for qname, qv in queries.items():
        ds = sorted((sum((a - b) ** 2 for a, b in zip(qv, tv)), tname, lab) for tname, (tv, lab) in train.items())
        votes = {}
        for _, _, lab in ds[:k]:
            votes[lab] = votes.get(lab, 0) + 1
        out[qname] = min(votes, key=lambda lab: (-votes[lab], lab))
    return out


def test_knn_matches_brute_force_with_ties_and_hot_vectors(spark):
    z = z_table(spark, n=150, seed=5, dup=25)
    rows = z.collect()
    rnd = random.Random(9)
    labelled = [(r.airline_name, rnd.randrange(3), [r[c] for c in Z]) for r in rows]
    train_rows = labelled[::2]
    test_rows = labelled[1::2]
    train = spark.createDataFrame([(n, lab, *v) for n, lab, v in train_rows],
                                  "airline_name string, cluster int, " + ", ".join(f"{c} double" for c in Z))
    queries = spark.createDataFrame([(n, *v) for n, _, v in test_rows],
                                    "airline_name string, " + ", ".join(f"{c} double" for c in Z))
    got = {r.airline_name: r.prediction for r in segment.knn_predict(train, queries, "airline_name", 5).collect()}
    want = brute_force_knn({n: (v, lab) for n, lab, v in train_rows}, {n: v for n, _, v in test_rows}, 5)
    assert got == want


def test_knn_is_exact_beside_a_far_outlier(spark):
    rng = np.random.default_rng(11)
    points = rng.normal(size=(900, 4))
    points[0] = 1e4  # one airline far from all others must not coarsen the search
    rows = [(f"a{i:03d}", int(i % 4), *map(float, p)) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "airline_name string, cluster int, " + ", ".join(f"{z} double" for z in segment.ZCOLS))
    train, queries = df.where("airline_name < 'a700'"), df.where("airline_name >= 'a700'").drop("cluster")
    got = {r.airline_name: r.prediction for r in segment.knn_predict(train, queries, "airline_name", 5).collect()}
    want = brute_force_knn({r[0]: (r[2:], r[1]) for r in rows[:700]}, {r[0]: r[2:] for r in rows[700:]}, 5)
    assert got == want


def test_median_cuts_bound_every_leaf():
    points = np.random.default_rng(5).normal(size=(1000, 4))
    points[:400, 0] = 0.0
    points[0] = 1e6
    leaves = segment.leaf_of(points, segment.median_cuts(points, 16))
    assert np.bincount(leaves).max() <= 16


def test_confusion_matrix_has_full_grid(spark):
    preds = spark.createDataFrame([("a", 0, 0), ("b", 0, 2), ("c", 2, 2)], "airline_name string, label int, prediction int")
    cm = {(r.label, r.prediction): r["count"] for r in segment.knn_confusion_matrix(preds).collect()}
    assert cm == {(0, 0): 1, (0, 2): 1, (2, 0): 0, (2, 2): 1}
    acc = segment.knn_accuracy(preds).first()
    assert (acc.test_rows, acc.correct) == (3, 2)


def test_pca_components_orthonormal_and_uncorrelated(spark):
    z = z_table(spark, n=90)
    comps = segment.pca_components(z)
    assert np.allclose(comps @ comps.T, np.eye(2), atol=1e-9)
    proj = segment.pca_projection(z).select("pca_1", "pca_2").collect()
    P = np.array([[r.pca_1, r.pca_2] for r in proj])
    X = np.array([[r[c] for c in Z] for r in z.collect()])
    Xc = X - X.mean(axis=0)
    assert np.allclose(P - P.mean(axis=0), Xc @ comps.T, atol=1e-9)
    assert abs(np.cov((P - P.mean(axis=0)).T)[0, 1]) < 1e-9


def test_one_pass_adds_up_the_clusters_of_all_runs(spark):
    x = np.random.default_rng(4).normal(size=(500, 4))
    z = spark.createDataFrame([(f"a{i}", *map(float, v)) for i, v in enumerate(x)], "airline_name string, " + ", ".join(f"{c} double" for c in segment.ZCOLS))
    centres = {0: x[:2], 3: x[5:10]}
    got = {(r["run"], r["cluster"]): [r["n"], r["sse"], *(r[c] for c in segment.ZCOLS)] for r in segment._lloyd_sums(z, centres)}
    assert len(got) == 7
    for run, c in centres.items():
        d = ((x[:, None] - c) ** 2).sum(2)
        for j in range(len(c)):
            mine = d.argmin(1) == j
            assert np.allclose(got[run, j], [mine.sum(), d[mine, j].sum(), *x[mine].sum(0)])


def test_kmeans_steps_weigh_each_distinct_vector_once(spark):
    z = z_table(spark, n=60, dup=40)
    points = segment._weighted_points(z)
    assert points.count() == 61
    assert points.where("weight = 40").count() == 1
    centres = {0: np.zeros((1, 4)), 1: np.array([[0.0] * 4, [3.0] * 4])}
    for all_rows, distinct in zip(segment._lloyd_sums(z, centres), segment._lloyd_sums(points, centres), strict=True):
        assert np.allclose(list(all_rows.values()), list(distinct.values()))


def test_elbow_counts_every_airline_of_a_shared_vector(spark):
    z = spark.createDataFrame([(f"a{i}", v, 0.0, 0.0, 0.0) for i, v in enumerate([0.0] * 8 + [1.0] * 2 + [9.0])],
                              "airline_name string, " + ", ".join(f"{c} double" for c in Z))
    curve = {r.k: r.inertia for r in segment.elbow_curve(z, ks=range(1, 4)).collect()}
    assert math.isclose(curve[2], 8 * 0.2**2 + 2 * 0.8**2)
    assert curve[3] == 0.0
