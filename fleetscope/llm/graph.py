"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.steps import store
from fleetscope.session import fresh_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) for every node that has an edge; the component is named by its smallest node.

    Alternates two steps until no edge changes: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows, so that each component becomes a star within a logarithmic number of rounds. A step is a
    minimum per node, which Spark combines before the shuffle, and a join whose other side may hold a hot node many
    times. Each round is written to the shared folder. Edges with a null end and loops join nothing.
    """
    folder = fresh_dir(edges.sparkSession, "components")
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v")))

    current, before, turn = store(pairs.distinct(), f"{folder}/0"), None, 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                current.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        before, turn = state, turn + 1
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        current = store(small.select("e.*").where("u > v").distinct(), f"{folder}/{turn}")


def merge_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as (a[i], b[i]) do, one for each node but the first of its group."""
    nodes, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = which[: len(a)], which[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[i], root[j])
        after = root.copy()
        for end in (i, j, root[i], root[j]):
            np.minimum.at(after, end, least)
        after = after[after]
        if np.array_equal(after, root):
            break
        root = after
    rest = root != np.arange(len(nodes))
    return nodes[rest], nodes[root[rest]]
