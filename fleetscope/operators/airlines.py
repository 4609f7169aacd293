"""Per-airline features, scores and the dashboard's selection queries.

These follow the feature path of the workload, which differs from the report
views: years are not range-checked, rows without geography are dropped, an
airline's country and region come from its first row, and the modernity
index is an unrounded 0-to-1 share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.numeric import clip, safe_double
from fleetscope.functions.text import strip_column
from fleetscope.operators.clean import require_columns
from fleetscope.operators.ranking import global_rank, with_rank

FEATURE_COLUMNS = (
    "airline_name", "country", "region", "avg_entry_year", "modern_count_2015", "modern_count_2010",
    "diversity_score", "fleet_size", "pct_modern_2015", "pct_modern_2010", "modernity_index",
)


def feature_eligible(enriched: DataFrame) -> DataFrame:
    """Trim names and geography; keep rows with a year and a non-blank country and region."""
    require_columns(enriched, ["airline_name", "country", "region", "entry_year"], "airline features input")
    df = enriched.withColumns({c: strip_column(c) for c in ("airline_name", "country", "region")})
    return df.where(
        F.col("entry_year").isNotNull()
        & F.col("country").isNotNull() & (F.col("country") != "")
        & F.col("region").isNotNull() & (F.col("region") != "")
    )


def airline_features(enriched: DataFrame) -> DataFrame:
    """One row per airline: first country and region, mean year, modern counts and shares, diversity, size, index.

    The first row is the first registered row in row_id order, else the first
    unregistered one. One aggregation computes everything; hot airlines are
    combined map-side.
    """
    df = feature_eligible(enriched).where(F.col("airline_name").isNotNull())
    first_key = F.struct(F.col("registration").isNull().alias("_no_reg"), F.col("row_id"), F.col("region"))
    y = F.col("entry_year")
    agg = df.groupBy("airline_name").agg(
        F.min_by(F.struct("country", "region"), first_key).alias("_first"),
        F.avg(y.cast("double")).alias("avg_entry_year"),
        F.count_if(y >= 2015).alias("modern_count_2015"),
        F.count_if(y >= 2010).alias("modern_count_2010"),
        F.count_distinct("aircraft_type").alias("diversity_score"),
        F.count("*").alias("fleet_size"),
    )
    out = agg.select(
        "airline_name", F.col("_first.country").alias("country"), F.col("_first.region").alias("region"),
        "avg_entry_year", "modern_count_2015", "modern_count_2010", "diversity_score", "fleet_size",
        (F.col("modern_count_2015") * 100 / F.col("fleet_size")).alias("pct_modern_2015"),
        (F.col("modern_count_2010") * 100 / F.col("fleet_size")).alias("pct_modern_2010"),
    )
    return out.withColumn("modernity_index", clip(F.col("pct_modern_2015") / 100, 0.0, 1.0)).select(*FEATURE_COLUMNS)


def airline_scores(features: DataFrame, min_fleet: int = 5) -> DataFrame:
    """Features of airlines with at least ``min_fleet`` aircraft; the index made safe (0 for null/NaN, clipped)."""
    require_columns(features, ["fleet_size", "modernity_index"], "airline scores input")
    return features.where(F.col("fleet_size") >= min_fleet).withColumn(
        "modernity_index", clip(safe_double("modernity_index", 0.0), 0.0, 1.0)
    )


def filter_airlines(scores: DataFrame, regions: Sequence[str] | None = None, min_fleet: int = 5) -> DataFrame:
    """Airlines in the chosen regions (default: every non-null region) with at least ``min_fleet`` aircraft."""
    cond = F.col("fleet_size") >= min_fleet
    if regions is None:
        cond = cond & F.col("region").isNotNull()
    else:
        cond = cond & F.col("region").isin(*list(regions)) if regions else F.lit(False)
    return scores.where(cond).select("airline_name", "region", "fleet_size", "diversity_score", "modernity_index")


def fleet_kpis(selection: DataFrame) -> DataFrame:
    """Headline figures of a selection; exactly one row, even when empty."""
    return selection.agg(
        F.count("*").alias("airlines"),
        F.avg("modernity_index").alias("mean_modernity_index"),
        F.coalesce(F.avg("fleet_size").cast("long"), F.lit(0).cast("long")).alias("mean_fleet_size"),
    )


def region_mean_index(selection: DataFrame) -> DataFrame:
    """Unweighted mean index per region (each airline once), ascending."""
    agg = selection.groupBy("region").agg(
        F.count("*").alias("airlines"), F.avg("modernity_index").alias("modernity_index")
    )
    return with_rank(agg, [F.col("modernity_index").asc(), F.col("region").asc()])


def most_modern_airline(selection: DataFrame) -> DataFrame:
    """The airline with the highest index; ties go to the smallest name."""
    return selection.orderBy(F.col("modernity_index").desc(), F.col("airline_name").asc()).limit(1).select(
        "airline_name", "modernity_index"
    )


def airline_listing(selection: DataFrame, clusters: DataFrame) -> DataFrame:
    """The detailed list: selected airlines with their cluster, most modern first."""
    joined = selection.join(clusters.select("airline_name", "cluster"), "airline_name", "left").select(
        "airline_name", "region", "fleet_size", "modernity_index",
        F.col("modernity_index").alias("new_gen_share"), "cluster",
    )
    ranked = global_rank(joined, [F.col("modernity_index").desc(), F.col("airline_name").asc()])
    return ranked.select("rank", "airline_name", "region", "fleet_size", "modernity_index", "new_gen_share", "cluster")


def cluster_profiles(clusters: DataFrame) -> DataFrame:
    """Plain means of the four features per cluster, over all clustered airlines."""
    return clusters.where(F.col("cluster") >= 0).groupBy("cluster").agg(
        F.count("*").alias("airlines"),
        F.avg(F.col("fleet_size").cast("double")).alias("fleet_size"),
        F.avg(F.col("diversity_score").cast("double")).alias("diversity_score"),
        F.avg("modernity_index").alias("modernity_index"),
        F.avg("new_gen_share").alias("new_gen_share"),
    )


def cluster_map_points(selection: DataFrame, pca: DataFrame, clusters: DataFrame) -> DataFrame:
    """Cluster-map points of the selection: PCA coordinates, cluster and fleet size."""
    j = selection.select("airline_name", "fleet_size").join(pca, "airline_name").join(
        clusters.select("airline_name", "cluster"), "airline_name"
    )
    return j.where((F.col("cluster") >= 0) & F.col("pca_1").isNotNull() & F.col("pca_2").isNotNull()).select(
        "airline_name", "pca_1", "pca_2", "fleet_size", "cluster"
    )
