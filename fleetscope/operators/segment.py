"""Airline segmentation: standardisation, K-means, elbow curve, hold-out split, k-NN and PCA.

Design notes

* Only small, bounded results reach the driver: per-feature statistics
  (4 means and 4 deviations), K-means centres (k x 4), per-cluster counts,
  the 4 x 4 covariance matrix, and histogram counts for the split. Every
  per-airline computation is a DataFrame job.
* K-means runs all starts (and, for the elbow curve, all k) together: every
  k-means++ seeding step and every Lloyd step is one pass over the airlines
  that serves all runs. The winner is polished until the partition is stable (every airline at its nearest
  centre, every centre the mean of its members).
* k-NN is exact without an all-pairs join. Training points are deduplicated
  by vector (keeping the k smallest names per vector, which is all a query can
  ever use) and cut at medians into small leaves, wherever they crowd. Each
  query vector searches its own leaf, then only the leaves whose bounds lie
  within the distance of its k-th neighbour so far.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.numeric import safe_double

# The functions that run in Python workers are shipped by value, so that
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ("fleet_size", "diversity_score", "modernity_index", "new_gen_share")
ZCOLS = tuple(f"z_{f}" for f in FEATURES)


# --- Features and scaling -----------------------------------------------------

def feature_matrix(scores: DataFrame, key: str = "airline_name") -> DataFrame:
    """The four segmentation features, nulls and NaN as 0; a missing new_gen_share copies the index."""
    index = safe_double("modernity_index", 0.0)
    share = safe_double("new_gen_share") if "new_gen_share" in scores.columns else None
    return scores.select(
        key,
        safe_double("fleet_size", 0.0).alias("fleet_size"),
        safe_double("diversity_score", 0.0).alias("diversity_score"),
        index.alias("modernity_index"),
        (F.coalesce(share, index) if share is not None else index).alias("new_gen_share"),
    )


def scaler_stats(features: DataFrame) -> DataFrame:
    """One row per feature: its mean and population standard deviation over all rows."""
    agg = features.agg(*[F.avg(f).alias(f"m_{f}") for f in FEATURES],
                       *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES])
    stack = ", ".join(f"'{f}', m_{f}, s_{f}" for f in FEATURES)
    return agg.selectExpr(f"stack({len(FEATURES)}, {stack}) as (feature, mean, std)")


def _stats_dict(stats: DataFrame) -> dict[str, tuple[float, float]]:
    rows = stats.collect()  # one row per feature
    return {r["feature"]: (float(r["mean"] or 0.0), float(r["std"] or 0.0)) for r in rows}


def standardize(features: DataFrame, stats: dict[str, tuple[float, float]], key: str = "airline_name") -> DataFrame:
    """z = (x - mean) / std per feature; 0 where the deviation is 0."""
    cols = []
    for f, z in zip(FEATURES, ZCOLS):
        mean, std = stats[f]
        cols.append(((F.col(f) - F.lit(mean)) / F.lit(std)).alias(z) if std > 0 else F.lit(0.0).alias(z))
    return features.select(key, *cols)


def scaled_airline_features(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standardised features of all scored airlines, and the scaler table used.

    The feature table is materialised once, so the statistics pass and the
    scaling pass do not both recompute the fleet aggregation.
    """
    feats = _checkpointed(feature_matrix(scores))
    stats = _checkpointed(scaler_stats(feats))
    return standardize(feats, _stats_dict(stats)), stats


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate as a Parquet table in the shared checkpoint folder.

    The table is computed once, written, and read back, which cuts its
    lineage; a lost executor re-reads the files instead of recomputing.
    """
    from fleetscope.session import fresh_dir

    path = fresh_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# --- K-means ---------------------------------------------------------------

# Once no centre moves by more than this, no airline is nearer another centre by more than 1e-9.
STILL = 4e-10


def _sq_dist(centre: np.ndarray) -> Column:
    terms = [(F.col(z) - F.lit(float(c))) * (F.col(z) - F.lit(float(c))) for z, c in zip(ZCOLS, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def _assign(z: DataFrame, centres: np.ndarray) -> DataFrame:
    """Nearest centre per row (ties to the lowest index) and its squared distance."""
    d = [_sq_dist(c) for c in centres]
    best = F.least(*d) if len(d) > 1 else d[0]
    cluster = None
    for j in range(len(d) - 1, -1, -1):
        cluster = F.when(d[j] == F.col("_best"), F.lit(j)).otherwise(cluster if cluster is not None else F.lit(-1))
    return z.withColumn("_best", best).withColumn("cluster", cluster.cast("int")).withColumnRenamed("_best", "_d2")


def _cluster_means(assigned: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    rows = assigned.groupBy("cluster").agg(F.count("*").alias("n"), *[F.avg(z).alias(z) for z in ZCOLS]).collect()
    means = np.full((k, len(ZCOLS)), np.nan)
    counts = np.zeros(k, dtype=np.int64)
    for r in rows:
        means[r["cluster"]] = [r[z] for z in ZCOLS]
        counts[r["cluster"]] = r["n"]
    return means, counts


def polish_partition(z: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, DataFrame]:
    """Lloyd steps until stable; empty clusters are re-seeded with the farthest point."""
    k = len(centres)
    centres = np.array(centres, dtype=float)
    while True:
        assigned = _assign(z, centres)
        means, counts = _cluster_means(assigned, k)
        empty = np.where(counts == 0)[0]
        if len(empty):
            # Re-seed each empty cluster with one of the points farthest from their centres.
            far = assigned.where(F.col("_d2") > 0).orderBy(F.col("_d2").desc(), *ZCOLS).limit(len(empty)).collect()
            if not far:
                return centres, assigned  # fewer distinct points than clusters
            centres = np.where(np.isnan(means), centres, means)
            for j, r in zip(empty, far):
                centres[j] = [r[c] for c in ZCOLS]
            continue
        if np.allclose(means, centres, rtol=0, atol=STILL):
            return centres, assigned
        centres = means


def _uniform(seed: int, *parts) -> Column:
    """A deterministic uniform draw in (0, 1) from a seeded hash of ``parts``."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (F.abs(h % F.lit(1 << 52)) + F.lit(1)).cast("double") / F.lit(float((1 << 52) + 2))


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to every centre."""
    return sum((x[:, i, None] - centres[:, i]) ** 2 for i in range(x.shape[1]))


def _weighted_points(z: DataFrame) -> DataFrame:
    """Every distinct vector with its number of airlines, dealt over all cores.

    Airlines with equal vectors always share a cluster, so Lloyd steps need no more.
    """
    points = z.groupBy(*ZCOLS).agg(F.count("*").cast("double").alias("weight"))
    return _dealt(points, *ZCOLS)


def _dealt(df: DataFrame, *key: str) -> DataFrame:
    """``df`` stored in as many parts as there are cores, for steps that go over it many times."""
    return _checkpointed(df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key))


def _seed_picks(z: DataFrame, centres: dict[int, np.ndarray], step: int, seed: int) -> dict[int, list[float]]:
    """The next k-means++ centre of every run: a seeded race that an airline wins in proportion to its squared distance."""
    runs = sorted(centres)
    draws = F.transform(F.array(*[F.lit(r) for r in runs]), lambda r: _uniform(seed, r, F.lit(step), F.col("airline_name")))

    def winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in batches:
            x = np.column_stack([batch[c].to_numpy() for c in ZCOLS])
            drawn = batch["draws"].flatten().to_numpy().reshape(len(x), len(runs)) if len(x) else np.zeros((0, len(runs)))
            for i, r in enumerate(runs):
                time = drawn[:, i]
                if len(centres[r]):
                    d2 = _distances(x, centres[r]).min(1)
                    time = np.where(d2 > 0, -np.log(time) / np.where(d2 > 0, d2, 1), np.inf)
                if len(x) and time.min() < best.get(r, (np.inf,))[0]:
                    best[r] = (float(time.min()), x[time.argmin()].tolist())
        yield pa.RecordBatch.from_pydict({"run": pa.array(best, pa.int32()), "time": pa.array([t for t, _ in best.values()], pa.float64()),
                                          "point": pa.array([p for _, p in best.values()], pa.list_(pa.float64()))})

    found = z.select(*ZCOLS, draws.alias("draws")).mapInArrow(winners, "run int, time double, point array<double>")
    return {r["run"]: list(r["point"]) for r in found.groupBy("run").agg(F.min_by("point", "time").alias("point")).collect()}


def _lloyd_sums(points: DataFrame, centres: dict[int, np.ndarray]) -> list[dict]:
    """For every run and filled cluster: its airlines, their summed squared distances and their sum.

    Every task adds up its points for all runs and hands only these sums to the driver.
    Points without a ``weight`` are one airline each.
    """
    weight = F.col("weight") if "weight" in points.columns else F.lit(1.0).alias("weight")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {r: np.zeros((len(c), 2 + len(ZCOLS))) for r, c in centres.items()}
        for batch in batches:
            x, weight = np.column_stack([batch[c].to_numpy() for c in ZCOLS]), batch["weight"].to_numpy()
            for r, c in centres.items():
                d = _distances(x, c)
                cluster = d.argmin(1)
                columns = [np.ones(len(x)), d[np.arange(len(x)), cluster], *x.T]
                total[r] += np.column_stack([np.bincount(cluster, weights=weight * w, minlength=len(c)) for w in columns])
        yield pa.RecordBatch.from_pydict({"run": pa.array(total, pa.int32()),
                                          "sums": pa.array([t.ravel().tolist() for t in total.values()], pa.list_(pa.float64()))})

    sums = {r: np.zeros((len(c), 2 + len(ZCOLS))) for r, c in centres.items()}
    for row in points.select(*ZCOLS, weight).mapInArrow(add, "run int, sums array<double>").collect():
        sums[row["run"]] += np.reshape(row["sums"], sums[row["run"]].shape)
    names = ("run", "cluster", "n", "sse", *ZCOLS)
    return [dict(zip(names, (r, j, *t))) for r, total in sums.items() for j, t in enumerate(total.tolist()) if t[0]]


def kmeans_multi(z: DataFrame, points: DataFrame, ks: list[int], starts: int = 10, seed: int = 42,
                 tol: float = 1e-3, initial: dict[int, np.ndarray] | None = None) -> dict[int, tuple[float, np.ndarray]]:
    """Best-of-``starts`` K-means for every k in ``ks``, all fits advancing together.

    Every (k, start) pair is a "run". Each k-means++ seeding step is one pass
    over the airlines ``z``, each Lloyd step one over ``points``, their distinct
    vectors with a ``weight``. In both every task serves all runs, and of a Lloyd
    step it hands on only sums per cluster. Returns, per k, the lowest
    within-cluster sum of squares and its centres.

    A run stops once no centre moves by more than ``tol``; with ``tol=0`` it
    stops only at a fixed point. ``initial`` (k -> centres) skips seeding and
    runs one refinement per k from the given centres.
    """
    if initial is not None:
        ks, starts = sorted(initial), 1
    runs = [(r, k, s) for r, (k, s) in enumerate((k, s) for k in ks for s in range(starts))]
    if not runs:
        return {}
    k_of = {r: k for r, k, _ in runs}
    if initial is not None:
        centres = {r: np.array(initial[k], dtype=float) for r, k, _ in runs}
    else:
        # k-means++ seeding: the first centre uniformly, then each next one with
        # probability proportional to the squared distance to the chosen ones.
        centres = {r: np.zeros((0, len(ZCOLS))) for r in k_of}
        for step in range(max(ks)):
            active = {r: c for r, c in centres.items() if k_of[r] > step}
            got = _seed_picks(z, active, step, seed)
            for r, c in active.items():
                centres[r] = np.vstack([c, got[r] if r in got else c[0]])
    # Lloyd steps for all unconverged runs at once.
    cost: dict[int, float] = {}
    active = set(centres)
    while active:
        new = {r: centres[r].copy() for r in active}
        sse: dict[int, float] = {r: 0.0 for r in active}
        for row in _lloyd_sums(points, {r: centres[r] for r in sorted(active)}):
            new[row["run"]][row["cluster"]] = [row[c] / row["n"] for c in ZCOLS]
            sse[row["run"]] += row["sse"]
        for r in list(active):
            # Each step lowers the cost until the partition is stable, so every run ends.
            settled = sse[r] >= cost.get(r, np.inf) * (1 - 1e-13)
            cost[r] = sse[r]
            if settled or np.max(np.abs(new[r] - centres[r])) <= max(tol, STILL):
                active.discard(r)
            centres[r] = new[r]
    best: dict[int, tuple[float, np.ndarray]] = {}
    for r, k, _ in runs:
        if k not in best or cost[r] < best[k][0]:
            best[k] = (cost[r], centres[r])
    return best


def _order_centres(centres: np.ndarray) -> np.ndarray:
    """Number clusters by ascending centroid z_fleet_size (other coordinates break ties)."""
    order = sorted(range(len(centres)), key=lambda j: tuple(centres[j]))
    return centres[order]


def kmeans_clusters(z: DataFrame, k: int = 4, starts: int = 10, seed: int = 42) -> tuple[DataFrame, np.ndarray]:
    """Airline -> cluster for the best of ``starts`` K-means fits, polished to a stable partition."""
    z = _dealt(z, "airline_name")
    distinct = z.select(*ZCOLS).distinct().limit(k).count()
    kk = max(1, min(k, distinct))
    if kk == 1:
        centres = np.array([[r[c] for c in ZCOLS] for r in z.agg(*[F.avg(c).alias(c) for c in ZCOLS]).collect()])
    else:
        points = _weighted_points(z)
        _, centres = kmeans_multi(z, points, [kk], starts, seed)[kk]
        _, centres = kmeans_multi(z, points, [], initial={kk: centres}, tol=0.0)[kk]
    centres, _ = polish_partition(z, centres)
    centres = _order_centres(centres)
    return _assign(z, centres).drop("_d2"), centres


def elbow_curve(z: DataFrame, ks=range(1, 10), starts: int = 10, seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares for each k; k = 1 is n times the number of non-constant features."""
    z = _dealt(z, "airline_name")
    spark = z.sparkSession
    stats = z.agg(F.count("*").alias("n"), *[F.max(F.abs(c)).alias(c) for c in ZCOLS]).first()
    n = int(stats["n"])
    nonconstant = sum(1 for c in ZCOLS if (stats[c] or 0.0) > 0.0)
    distinct = z.select(*ZCOLS).distinct().limit(max(ks) + 1).count()
    fitted = [k for k in ks if k > 1 and n > 0 and distinct > k]
    stable: dict[int, float] = {}
    best = {}
    if fitted:
        points = _weighted_points(z)
        best = kmeans_multi(z, points, fitted, starts, seed)
        # Refine every k's winner to a fixed point in one set of passes; one more shows which are stable.
        best = kmeans_multi(z, points, [], initial={k: c for k, (_, c) in best.items()}, tol=0.0)
        sums = _lloyd_sums(points, {k: c for k, (_, c) in best.items()})
        for k, (_, centres) in best.items():
            mine = [row for row in sums if row["run"] == k]
            if len(mine) == k and np.allclose([[row[c] / row["n"] for c in ZCOLS] for row in mine], centres, rtol=0, atol=STILL):
                stable[k] = sum(row["sse"] for row in mine)
    rows = []
    for k in ks:
        if k == 1 or n == 0:
            inertia = float(n * nonconstant)
        elif k not in best:
            inertia = 0.0
        elif k in stable:
            inertia = stable[k]
        else:
            _, assigned = polish_partition(z, best[k][1])
            inertia = float(assigned.agg(F.sum("_d2")).first()[0] or 0.0)
        rows.append((int(k), inertia))
    return spark.createDataFrame(rows, "k int, inertia double")


# --- Stratified hold-out split -------------------------------------------------

def _quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Per-class test counts: proportional shares of ceil(share * n) by largest remainder."""
    n = sum(counts.values())
    total = math.ceil(Fraction(str(test_share)) * n) if n else 0
    cap = {c: (m - 1 if m >= 2 else m) for c, m in counts.items()}
    exact = {c: Fraction(total * m, n) for c, m in counts.items()} if n else {}
    q = {c: min(int(math.floor(v)), cap[c]) for c, v in exact.items()}
    order = sorted(counts, key=lambda c: (-(exact[c] - math.floor(exact[c])), c))
    short = total - sum(q.values())
    while short > 0 and any(q[c] < cap[c] for c in counts):
        for c in order:
            if short and q[c] < cap[c]:
                q[c] += 1
                short -= 1
    return q


def cluster_holdout_split(clusters: DataFrame, test_share: float = 0.2, seed: int = 42,
                          key: str = "airline_name", label: str = "cluster", bucket_bits: int = 12) -> DataFrame:
    """Seeded, class-proportional split: ``is_test`` for ceil(share * n) rows, spread by class.

    Within a class, rows are taken in order of a seeded hash of the key. The
    cut-off is found from a histogram of hash buckets, so only the rows of one
    bucket per class are ranked; no class is ever gathered in one task.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    df = clusters.select(key, label).withColumn("_h", h).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - bucket_bits).cast("int"))
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count("*").alias("n")).collect()}
    quotas = _quotas(counts, test_share)
    hist = df.groupBy(label, "_b").agg(F.count("*").alias("n")).collect()
    by_class: dict[int, list[tuple[int, int]]] = {}
    for r in hist:
        by_class.setdefault(r[label], []).append((r["_b"], r["n"]))
    cut_bucket, cut_need = {}, {}
    for c, buckets in by_class.items():
        need = quotas.get(c, 0)
        cut_bucket[c], cut_need[c] = None, 0
        for b, m in sorted(buckets):
            if need <= 0:
                break
            if m >= need:
                cut_bucket[c], cut_need[c] = b, need
                need = 0
                break
            need -= m
        if cut_bucket[c] is None:
            cut_bucket[c] = -(1 << 31)
    cb = F.create_map(*[x for c in cut_bucket for x in (F.lit(c), F.lit(cut_bucket[c]))]) if cut_bucket else None
    cn = F.create_map(*[x for c in cut_need for x in (F.lit(c), F.lit(cut_need[c]))]) if cut_need else None
    if cb is None:
        return df.select(key, label, F.lit(False).alias("is_test"))
    boundary = F.element_at(cb, F.col(label))
    need = F.element_at(cn, F.col(label))
    w = Window.partitionBy(label, "_b").orderBy("_h", key)
    in_boundary = df.where(F.col("_b") == boundary).withColumn("_r", F.row_number().over(w))
    in_boundary = in_boundary.select(key, label, (F.col("_r") <= need).alias("is_test"))
    rest = df.where(F.col("_b") != boundary).select(key, label, (F.col("_b") < boundary).alias("is_test"))
    return rest.unionByName(in_boundary)


# --- k nearest neighbours -------------------------------------------------------

# Training vectors that place the cuts between leaves; every vector is then searched.
CUT_SAMPLE = 100_000


def median_cuts(points: np.ndarray, leaf_rows: int) -> np.ndarray:
    """A tree that halves the points at the median of their widest axis until a leaf holds at most ``leaf_rows``.

    One row per node: axis (-1 for a leaf), cut, node below the cut, node at or above it.
    """
    nodes, pending = [(-1, 0.0, 0, 0)], [(0, points)]
    while pending:
        at, p = pending.pop()
        if len(p) <= leaf_rows or not np.ptp(p, axis=0).any():
            continue
        axis = int(np.argmax(np.ptp(p, axis=0)))
        x = p[:, axis]
        cut = max(float(np.median(x)), float(x[x > x.min()].min()))
        nodes[at] = (axis, cut, len(nodes), len(nodes) + 1)
        pending += [(len(nodes), p[x < cut]), (len(nodes) + 1, p[x >= cut])]
        nodes += [(-1, 0.0, 0, 0)] * 2
    return np.array(nodes)


def leaf_of(x: np.ndarray, tree: np.ndarray) -> np.ndarray:
    """The leaf that each vector falls in."""
    at = np.zeros(len(x), dtype=np.int64)
    while (inner := np.flatnonzero(tree[at, 0] >= 0)).size:
        axis, cut, below, above = tree[at[inner]].T
        at[inner] = np.where(x[inner, axis.astype(int)] < cut, below, above)
    return at


def _nearest(queries: DataFrame, train: DataFrame, kk: int) -> DataFrame:
    """The kk nearest training rows of every query vector among those of the leaves it visits."""
    points = train.select("_leaf", "_t_name", "_t_label", *[F.col(z).alias(f"_t{z}") for z in ZCOLS])
    d2 = sum(((F.col(z) - F.col(f"_t{z}")) * (F.col(z) - F.col(f"_t{z}")) for z in ZCOLS[1:]),
             (F.col(ZCOLS[0]) - F.col(f"_t{ZCOLS[0]}")) * (F.col(ZCOLS[0]) - F.col(f"_t{ZCOLS[0]}")))
    return _k_smallest(queries.join(points, "_leaf").select("_qid", "_t_name", "_t_label", d2.alias("_d2")), kk)


def _k_smallest(found: DataFrame, kk: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("_qid").orderBy("_d2", "_t_name"))
    return found.withColumn("_r", rank).where(F.col("_r") <= kk).drop("_r")


def knn_neighbours(train: DataFrame, queries: DataFrame, k: int = 5, approximate: bool = False) -> DataFrame:
    """The k nearest training rows of every distinct query vector.

    ``train`` has airline_name, cluster and z columns; ``queries`` has z
    columns. Returns ``_qid`` (a struct of the query vector), the neighbour's
    label and its distance. Exact unless ``approximate``, which visits only
    leaves within half the distance of the k-th neighbour found first.
    """
    spark = train.sparkSession
    tr = train.select(F.col("airline_name").alias("_t_name"), F.col("cluster").alias("_t_label"), *ZCOLS)
    # No query ever needs more than k rows of one identical vector: keep the k smallest names.
    tr = _checkpointed(tr.withColumn("_r", F.row_number().over(Window.partitionBy(*ZCOLS).orderBy("_t_name"))).where(
        F.col("_r") <= k))
    n, distinct = tr.agg(F.count("*"), F.count_if(F.col("_r") == 1)).first()
    if n == 0:
        return spark.createDataFrame([], "_qid struct<z_fleet_size:double,z_diversity_score:double,"
                                         "z_modernity_index:double,z_new_gen_share:double>, _t_label int, _d2 double")
    kk = min(k, n)
    sample = tr.where(F.col("_r") == 1).select(*ZCOLS).orderBy(F.xxhash64(*ZCOLS)).limit(CUT_SAMPLE).toPandas().to_numpy()
    # A query scans the bounds of all leaves and the rows of a few: both stay near the root of the table's size.
    leaf_rows = max(16, math.isqrt(distinct) // 3)
    tree = median_cuts(sample, max(1, leaf_rows * len(sample) // distinct))

    @F.pandas_udf("long")
    def leaf(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(np.column_stack([a, b, c, d]), tree))

    tr = _checkpointed(tr.withColumn("_leaf", leaf(*ZCOLS)))
    bounds = tr.groupBy("_leaf").agg(*[F.min(z).alias(f"lo{z}") for z in ZCOLS], *[F.max(z).alias(f"hi{z}") for z in ZCOLS]).toPandas()
    leaves, low, high = (bounds[c].to_numpy() for c in ("_leaf", [f"lo{z}" for z in ZCOLS], [f"hi{z}" for z in ZCOLS]))

    @F.pandas_udf("array<long>")
    def other_leaves(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series, home: pd.Series, reach: pd.Series) -> pd.Series:
        def within(x: np.ndarray, own: int, limit: float) -> np.ndarray:
            gap = np.maximum(np.maximum(low - x, x - high), 0.0)
            # Added up in the order of the distances themselves, so that rounding cannot hide a leaf.
            near = gap[:, 0] ** 2 + gap[:, 1] ** 2 + gap[:, 2] ** 2 + gap[:, 3] ** 2 <= limit
            return leaves[near & (leaves != own)]
        return pd.Series([within(*q) for q in zip(np.column_stack([a, b, c, d]), home, reach)], dtype=object)

    qv = _checkpointed(queries.select(*ZCOLS).distinct().withColumns({"_qid": F.struct(*ZCOLS), "_leaf": leaf(*ZCOLS)}))
    first = _checkpointed(_nearest(qv, tr, kk))
    reach = first.groupBy("_qid").agg(F.when(F.count("*") >= kk, F.max("_d2")).alias("_reach"))
    limit = F.coalesce(F.col("_reach") / (4 if approximate else 1), F.lit(math.inf))
    visits = qv.join(reach, "_qid", "left").withColumn("_leaf", F.explode(other_leaves(*ZCOLS, "_leaf", limit)))
    found = first.unionByName(_nearest(visits, tr, kk))
    return _checkpointed(_k_smallest(found, kk).select("_qid", "_t_label", "_d2"))


def knn_vote(neighbours: DataFrame) -> DataFrame:
    """Majority label per query vector; a tied vote goes to the smallest label."""
    votes = neighbours.groupBy("_qid", "_t_label").agg(F.count("*").alias("_v"))
    return votes.groupBy("_qid").agg(
        F.max(F.struct(F.col("_v"), (-F.col("_t_label")).alias("_neg"))).alias("_w")
    ).select("_qid", (-F.col("_w._neg")).cast("int").alias("prediction"))


def knn_predict(train: DataFrame, queries: DataFrame, key: str, k: int = 5, approximate: bool = False) -> DataFrame:
    """Predicted label per query row (``key`` plus z columns); equal vectors get equal predictions."""
    votes = knn_vote(knn_neighbours(train, queries, k, approximate))
    q = queries.withColumn("_qid", F.struct(*ZCOLS))
    return q.join(votes, "_qid", "left").select(key, "prediction")


def knn_holdout_predictions(split: DataFrame, z: DataFrame, k: int = 5, approximate: bool = False) -> DataFrame:
    """Cluster of each test airline predicted from its k nearest training airlines."""
    zs = split.join(z, "airline_name")
    train = zs.where(~F.col("is_test")).select("airline_name", "cluster", *ZCOLS)
    test = zs.where(F.col("is_test")).select("airline_name", F.col("cluster").alias("label"), *ZCOLS)
    pred = knn_predict(train, test.drop("label"), "airline_name", k, approximate)
    return test.select("airline_name", "label").join(pred, "airline_name").select(
        "airline_name", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    )


def knn_accuracy(predictions: DataFrame) -> DataFrame:
    """Test rows, correct predictions and their share (null without test rows)."""
    agg = predictions.agg(F.count("*").alias("test_rows"),
                          F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    return agg.withColumn("accuracy", F.col("correct") / F.nullif(F.col("test_rows"), F.lit(0)))


def knn_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Counts per (label, prediction) over the sorted label set, zeros included."""
    labels = sorted({r[0] for r in predictions.select("label").union(predictions.select("prediction"))
                    .where(F.col("label").isNotNull()).distinct().collect()})
    counts = predictions.groupBy("label", "prediction").agg(F.count("*").alias("count"))
    grid = predictions.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(int(v)) for v in labels] or [F.lit(None).cast("int")])).alias("label")
    ).withColumn("prediction", F.explode(F.array(*[F.lit(int(v)) for v in labels] or [F.lit(None).cast("int")])))
    grid = grid.where(F.col("label").isNotNull())
    return grid.join(counts, ["label", "prediction"], "left").select(
        F.col("label").cast("int"), F.col("prediction").cast("int"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


# --- PCA ---------------------------------------------------------------------

def pca_components(z: DataFrame, n_components: int = 2) -> np.ndarray:
    """Top principal components of the z columns from a distributed covariance aggregate."""
    pairs = [(i, j) for i in range(len(ZCOLS)) for j in range(i, len(ZCOLS))]
    row = z.agg(*[F.covar_pop(ZCOLS[i], ZCOLS[j]).alias(f"c{i}{j}") for i, j in pairs]).first()
    cov = np.zeros((len(ZCOLS), len(ZCOLS)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = float(row[f"c{i}{j}"] or 0.0)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")[:n_components]
    comps = vecs[:, order].T
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    return comps


def pca_projection(z: DataFrame, n_components: int = 2) -> DataFrame:
    """Scores on the first principal components of the standardised features."""
    comps = pca_components(z, n_components)
    cols = []
    for m, comp in enumerate(comps, start=1):
        expr = None
        for zc, w in zip(ZCOLS, comp):
            term = F.col(zc) * F.lit(float(w))
            expr = term if expr is None else expr + term
        cols.append(expr.alias(f"pca_{m}"))
    return z.select("airline_name", *cols)


# --- Scoring new profiles ---------------------------------------------------------

def profile_features(profiles: DataFrame) -> DataFrame:
    """Profile features: null/NaN measures as 0; a null/NaN new_gen_share takes the index. No clipping."""
    index = safe_double("modernity_index", 0.0)
    return profiles.select(
        "profile_id",
        safe_double("fleet_size", 0.0).alias("fleet_size"),
        safe_double("diversity_score", 0.0).alias("diversity_score"),
        index.alias("modernity_index"),
        F.coalesce(safe_double("new_gen_share"), index).alias("new_gen_share"),
    )


def score_profiles(profiles: DataFrame, stats: DataFrame, train: DataFrame, k: int = 5) -> DataFrame:
    """Assign profiles to clusters with the stored scaler and the stored k-NN training points."""
    z = standardize(profile_features(profiles), _stats_dict(stats), key="profile_id")
    return knn_predict(train, z, "profile_id", k).select("profile_id", F.col("prediction").alias("cluster"))
