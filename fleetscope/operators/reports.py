"""Modernity report views over the enriched fleet.

Each view is a DataFrame function that Catalyst inlines into its callers.
Aggregates are plain group-bys (partial aggregation before the shuffle, so
hot airlines or types are pre-combined on every partition) and every rounded
figure is computed from integer counts and sums with exact arithmetic.

A row stands for one aircraft, or for as many as its column ``aircraft`` says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.numeric import exact_mean, exact_pct, floor_div, pct_hundredths, round_half_even_ratio
from fleetscope.functions.rules import aircraft_category, commercial_oem, estimated_entry_year
from fleetscope.functions.text import strip_ws
from fleetscope.operators.ranking import top_k, with_rank

MODERN_THRESHOLDS = (2015, 2010)
FIRST_VALID_YEAR = 1900
BASE_COLUMNS = (
    "row_id", "airline_name", "country", "region", "aircraft_type", "registration", "total_fleet_size", "manufacturer", "model_key",
)


def current_year() -> int:
    return _dt.datetime.now(_dt.timezone.utc).year


def _valid_year(col, as_of_year: int):
    return F.when(col.between(FIRST_VALID_YEAR, as_of_year), col).cast("int")


def with_valid_years(enriched: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Entry years outside 1900..as_of_year blanked, no row dropped."""
    return enriched.withColumn("entry_year", _valid_year(F.col("entry_year"), as_of_year or current_year()))


def fleet_base(enriched: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Reporting base: one row per aircraft, with a valid entry year or none."""
    return with_valid_years(enriched, as_of_year).select(*BASE_COLUMNS, "entry_year")


def _aircraft(df: DataFrame) -> Column:
    """How many aircraft a row stands for."""
    return F.col("aircraft") if "aircraft" in df.columns else F.lit(1).cast("long")


def _aircraft_where(df: DataFrame, condition: Column) -> Column:
    """Number of aircraft in the rows that meet the condition."""
    return F.sum(F.when(condition, _aircraft(df)).otherwise(0))


def _modernity(base: DataFrame, *labels: Column | str) -> DataFrame:
    """Per label, over rows with a year: count, exact mean year, and count and share at each threshold."""
    y, n = F.col("entry_year"), F.col("aircraft_count")
    out = base.where(y.isNotNull()).groupBy(*labels).agg(
        F.sum(_aircraft(base)).alias("aircraft_count"),
        F.sum(y.cast("long") * _aircraft(base)).alias("_year_sum"),
        *[_aircraft_where(base, y >= t).alias(f"modern_count_{t}") for t in MODERN_THRESHOLDS],
    ).withColumn("avg_entry_year", exact_mean("_year_sum", n, 4))
    for t in MODERN_THRESHOLDS:
        out = out.withColumn(f"pct_modern_{t}", exact_pct(f"modern_count_{t}", n))
    return out.drop("_year_sum")


def modernity_by_airline(base: DataFrame) -> DataFrame:
    """Per (airline, region, country), over rows with a valid year: count, mean year, modern counts and shares."""
    return _modernity(base, "airline_name", "region", "country").select(
        "airline_name", "region", "country", "aircraft_count", "avg_entry_year",
        "modern_count_2015", "pct_modern_2015", "modern_count_2010", "pct_modern_2010",
    )


def modernity_by_region(base: DataFrame) -> DataFrame:
    """Per region (null included), weighted by aircraft: count, mean year, modern shares."""
    return _modernity(base, "region").select(
        "region", "aircraft_count", "avg_entry_year", "pct_modern_2015", "pct_modern_2010"
    )


def with_category(base: DataFrame) -> DataFrame:
    return base.withColumn("aircraft_category", aircraft_category("model_key", "manufacturer"))


def modernity_by_category(base: DataFrame) -> DataFrame:
    """The region measures per rule-based aircraft category."""
    return _modernity(with_category(base), "aircraft_category").select(
        "aircraft_category", "aircraft_count", "avg_entry_year", "pct_modern_2015", "pct_modern_2010"
    )


def with_estimated_years(enriched: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Real year where valid, a family estimate from the model key, and the year to use."""
    real = _valid_year(F.col("entry_year"), as_of_year or current_year())
    est = estimated_entry_year("model_key")
    return enriched.withColumns({"entry_year_real": real, "entry_year_est": est, "entry_year_used": F.coalesce(real, est).cast("int")})


def fleet_base_estimated(enriched: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Reporting base with the three years of ``with_estimated_years``."""
    return with_estimated_years(enriched, as_of_year).select(*BASE_COLUMNS, "entry_year_real", "entry_year_est", "entry_year_used")


def fleet_base_estimated_by_category(estimated: DataFrame) -> DataFrame:
    """The category measures with an estimated entry year where the real one is missing."""
    return modernity_by_category(estimated.withColumn("entry_year", F.col("entry_year_used")))


def modernity_by_oem(estimated: DataFrame) -> DataFrame:
    """Per major commercial maker: all aircraft, those with a used year, and modern shares of the latter."""
    y = F.col("entry_year_used")
    agg = estimated.withColumn("oem", commercial_oem("manufacturer")).where(F.col("oem").isNotNull()).groupBy(
        "oem"
    ).agg(
        F.sum(_aircraft(estimated)).alias("aircraft_count_total"),
        _aircraft_where(estimated, y.isNotNull()).alias("aircraft_with_year"),
        *[_aircraft_where(estimated, y >= t).alias(f"_hits_{t}") for t in MODERN_THRESHOLDS],
    )
    return agg.select(
        "oem", "aircraft_count_total", "aircraft_with_year",
        *[exact_pct(f"_hits_{t}", "aircraft_with_year").alias(f"pct_modern_{t}") for t in MODERN_THRESHOLDS],
    )


def oem_coverage(by_oem: DataFrame) -> DataFrame:
    """Maker report plus the share of aircraft with a used year, rounded half to even."""
    return by_oem.withColumn(
        "coverage_pct", round_half_even_ratio(F.col("aircraft_with_year") * 100, F.col("aircraft_count_total"), 2)
    )


def modernity_score_by_airline(by_airline: DataFrame, min_count: int = 10) -> DataFrame:
    """Score per group with at least ``min_count`` dated aircraft: pct_2015 + 0.5 * pct_2010, on rounded shares."""
    h15 = pct_hundredths("modern_count_2015", "aircraft_count")
    h10 = pct_hundredths("modern_count_2010", "aircraft_count")
    score = floor_div(h15 * 2 + h10 + 1, F.lit(2)) / F.lit(100)
    return by_airline.where(F.col("aircraft_count") >= min_count).select(
        "airline_name", "region", "country", "aircraft_count", "avg_entry_year",
        "pct_modern_2015", "pct_modern_2010", score.alias("modernity_score"),
    )


def top_airlines_by_score(scores: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` groups with the highest score; ties by airline, region, country (nulls first)."""
    order = [F.col("modernity_score").desc(), F.col("airline_name").asc_nulls_first(),
             F.col("region").asc_nulls_first(), F.col("country").asc_nulls_first()]
    return top_k(scores, order, n).select(
        "rank", "airline_name", "region", "country", "aircraft_count", "modernity_score"
    )


def report_rankings(by_region: DataFrame, by_category: DataFrame, by_oem: DataFrame) -> DataFrame:
    """Control rankings: regions by mean year, categories by count, makers by total; each descending."""
    parts = [
        by_region.select(F.lit("region").alias("report"), F.col("region").alias("label"),
                         F.col("avg_entry_year").cast("double").alias("value")),
        by_category.select(F.lit("category").alias("report"), F.col("aircraft_category").alias("label"),
                           F.col("aircraft_count").cast("double").alias("value")),
        by_oem.select(F.lit("oem").alias("report"), F.col("oem").alias("label"),
                      F.col("aircraft_count_total").cast("double").alias("value")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return with_rank(stacked, [F.col("value").desc_nulls_last(), F.col("label").asc_nulls_last()],
                     partition=["report"])


def bar_series(df: DataFrame, series: str, label: str, value: str) -> DataFrame:
    """One chart series: non-blank labels with non-null values, descending; empty if all values are zero."""
    rows = df.select(
        F.lit(series).alias("series"), F.col(label).alias("label"), F.col(value).cast("double").alias("value")
    ).where(F.col("label").isNotNull() & (strip_ws("label") != "") & F.col("value").isNotNull())
    flagged = rows.withColumn("_any", F.max(F.col("value") != 0).over(_whole_series()))
    ranked = with_rank(flagged.where(F.col("_any")), [F.col("value").desc(), F.col("label").asc()],
                       partition=["series"])
    return ranked.select("series", "label", "value", "rank")


def _whole_series():
    from pyspark.sql import Window

    return Window.partitionBy("series")


def report_bar_series(by_region: DataFrame, by_category: DataFrame, by_oem: DataFrame,
                      coverage: DataFrame) -> DataFrame:
    """The four report bar-chart series."""
    a = bar_series(by_region, "region_pct_2015", "region", "pct_modern_2015")
    b = bar_series(by_category, "category_count", "aircraft_category", "aircraft_count")
    c = bar_series(by_oem, "oem_total", "oem", "aircraft_count_total")
    d = bar_series(coverage, "oem_coverage", "oem", "coverage_pct")
    return a.unionByName(b).unionByName(c).unionByName(d)


def score_scatter_points(scores: DataFrame) -> DataFrame:
    """Score-versus-size points: aircraft count (x) against modernity score (y)."""
    return scores.where(F.col("aircraft_count").isNotNull() & F.col("modernity_score").isNotNull()).select(
        "airline_name", "region", "country",
        F.col("aircraft_count").cast("double").alias("x"), F.col("modernity_score").cast("double").alias("y"),
    )


def drop_blank_labels(df: DataFrame, label: str) -> DataFrame:
    """Remove report rows whose label is null or blank after trimming."""
    return df.where(F.col(label).isNotNull() & (strip_ws(label) != ""))
