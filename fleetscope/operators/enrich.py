"""Enrichment of the clean fleet with model, year and region.

The fleet is the only large input. It is joined to two small dimensions:
the per-type lookup result (one row per distinct designator) and the
countries (one row per distinct spelling and region). Both joins are plain
left equi-joins, which lets adaptive execution broadcast the dimension once
its real size is known and fall back to a skew-aware sort-merge join
otherwise. Filters on the fleet's own columns reach its scan, as country names
are normalised in the dimension and not per aircraft.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import fold_key, normalize_key, strip_ws
from fleetscope.operators.clean import require_columns
from fleetscope.operators.ranking import global_rank
from fleetscope.operators.segment import _checkpointed

ENRICHED_COLUMNS = (
    "row_id", "airline_name", "country", "region", "aircraft_type", "registration", "msn", "total_fleet_size",
    "cleaned_at", "model_key", "model_name", "manufacturer", "entry_year",
)


def country_region_dimension(mapping: DataFrame) -> DataFrame:
    """Tidy the country-to-region map: normalised country, trimmed region, distinct pairs.

    ``regions_for_country`` counts the distinct regions of each country, so a
    value above 1 flags a conflicting key.
    """
    country_col = next((c for c in ("country", "pays", "Country", "COUNTRY") if c in mapping.columns), None)
    require_columns(mapping, [country_col or "country", "region"], "country-to-region map")
    pairs = mapping.select(
        normalize_key(F.col(country_col)).alias("country"), strip_ws("region").alias("region")
    ).where(
        F.col("country").isNotNull() & (F.col("country") != "") & F.col("region").isNotNull() & (F.col("region") != "")
    ).distinct()
    per_country = pairs.groupBy("country").agg(F.count("*").cast("int").alias("regions_for_country"))
    return pairs.join(per_country, "country")


def conflicting_countries(dimension: DataFrame) -> DataFrame:
    """Countries the map assigns to more than one region."""
    return dimension.where(F.col("regions_for_country") > 1).select("country", "region").orderBy("country", "region")


def attach_models(clean: DataFrame, models: DataFrame) -> DataFrame:
    """Left join on the exact designator, adding model name, maker and entry year."""
    dim = models.select("aircraft_type", "model_name", "manufacturer", "entry_year")
    return clean.join(dim, "aircraft_type", "left")


def country_places(spellings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each distinct ``country`` of ``spellings`` as ``spelling``, with its normalised ``country`` and each of its regions."""
    distinct = spellings.where("country is not null").select(F.col("country").alias("spelling")).distinct()
    regions = mapping.select(F.col("country").alias("_mapped"), "region")
    named = distinct.withColumn("country", normalize_key("spelling"))
    return named.join(regions, named["country"] == regions["_mapped"], "left").drop("_mapped")


def attach_region(fleet: DataFrame, places: DataFrame) -> DataFrame:
    """Replace the country by its normalised name and add the region; a country with several regions yields several rows."""
    return fleet.withColumnRenamed("country", "spelling").join(places, "spelling", "left").drop("spelling")


def enrich_fleet(clean: DataFrame, models: DataFrame, dimension: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """Clean fleet + per-type model metadata + region.

    ``model_key`` is the designator and ``manufacturer`` stays null because no
    source supplies it. Columns that ``clean`` was made without are left out.
    ``places`` are the ``country_places`` of all its countries, if the caller
    has them; else they are worked out from ``clean``.
    """
    with_models = attach_models(clean, models).withColumn("model_key", F.col("aircraft_type"))
    if places is None:
        # Stored first: a join with a table of known size need not shuffle the fleet by country, where a few hold most rows.
        places = _checkpointed(country_places(clean.select("country"), dimension))
    located = attach_region(with_models, places).withColumn("manufacturer", F.col("manufacturer").cast("string"))
    return located.select([c for c in (*ENRICHED_COLUMNS, "aircraft") if c in located.columns])


def enrich_groups(clean: DataFrame, models: DataFrame, dimension: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """The enriched fleet as groups of one airline, country and type; ``aircraft`` is the size of each.

    Reports that only count need no more, and models, countries and regions are then looked up per group.
    """
    groups = clean.groupBy("airline_name", "country", "aircraft_type").agg(F.count("*").alias("aircraft"))
    return enrich_fleet(groups, models, dimension, places)


def unmapped_countries(enriched: DataFrame) -> DataFrame:
    """Countries without a region, with their aircraft rows, most rows first."""
    counts = enriched.where(F.col("region").isNull() & F.col("country").isNotNull()).groupBy("country").agg(
        F.count("*").alias("rows")
    )
    return global_rank(counts, [F.col("rows").desc(), F.col("country").asc()]).select("country", "rows", "rank")


def region_map_repairs(unmapped: DataFrame, dimension: DataFrame) -> DataFrame:
    """Mapped countries, with their regions, that an unmapped one misses only by letter case or accents."""
    mapped = dimension.select(F.col("country").alias("mapped_country"), "region", fold_key("country").alias("_folded"))
    return unmapped.withColumn("_folded", fold_key("country")).join(mapped, "_folded").select("country", "mapped_country", "region", "rows")
