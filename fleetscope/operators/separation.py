"""How clearly the airlines of each cluster are separated from the next cluster."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetscope.operators.segment import ZCOLS


def _mean_distance(members: Row) -> Column:
    """Mean squared distance of a row's z vector to those of all members of a cluster.

    It is the squared distance to their mean plus their variance, so no two airlines need to meet.
    """
    parts = [(F.col(z) - F.lit(members[f"mean_{z}"])) * (F.col(z) - F.lit(members[f"mean_{z}"])) + F.lit(members[f"var_{z}"]) for z in ZCOLS]
    return reduce(add, parts)


def cluster_separation(clusters: DataFrame, scaled: DataFrame) -> DataFrame:
    """Silhouette of every airline, from mean squared distances of its z vector to whole clusters.

    ``own_distance`` leaves out the airline itself and is null for one alone in its cluster. With a single cluster,
    ``nearest_cluster``, ``other_distance`` and ``silhouette`` are null. Only one row per cluster reaches the driver.
    """
    points = clusters.select("airline_name", "cluster").join(scaled, "airline_name")
    # Rounding must not part equal values, so a feature that is the same for all members has exactly that mean.
    same = lambda z: F.min(z) == F.max(z)
    members = points.groupBy("cluster").agg(
        F.count("*").alias("n"),
        *[F.when(same(z), F.min(z)).otherwise(F.avg(z)).alias(f"mean_{z}") for z in ZCOLS],
        *[F.when(same(z), F.lit(0.0)).otherwise(F.var_pop(z)).alias(f"var_{z}") for z in ZCOLS],
    ).orderBy("cluster").collect()

    own, other = F.lit(None).cast("double"), []
    for m in members:
        here = F.col("cluster") == m["cluster"]
        if m["n"] > 1:
            own = F.when(here, _mean_distance(m) * F.lit(m["n"] / (m["n"] - 1))).otherwise(own)
        other.append(F.when(~here, F.struct(_mean_distance(m).alias("distance"), F.lit(m["cluster"]).alias("cluster"))))
    nearest = F.array_min(F.array(*other)) if len(members) > 1 else F.lit(None).cast("struct<distance: double, cluster: int>")

    larger = F.greatest("own_distance", "other_distance")
    silhouette = F.when(F.col("nearest_cluster").isNull(), F.lit(None).cast("double")).when(
        F.col("own_distance").isNull() | (larger == 0), F.lit(0.0)).otherwise((F.col("other_distance") - F.col("own_distance")) / larger)
    return points.withColumns({"own_distance": own, "_nearest": nearest}).select(
        "airline_name", "cluster", F.col("_nearest.cluster").alias("nearest_cluster"), "own_distance",
        F.col("_nearest.distance").alias("other_distance")).withColumn("silhouette", silhouette)
