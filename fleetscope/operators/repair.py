"""Repairs of enriched aircraft rows that lack a year or a region although other rows or tables settle it.

Each repair adds values where there were none and keeps all others, so repairing a repaired fleet changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators import enrich
from fleetscope.operators.segment import _checkpointed


def repair_types(fleet: DataFrame, types: DataFrame) -> DataFrame:
    """Give rows without a year the type that their designator names in upper case, if that one has a year.

    ``types`` holds one row per designator with its model_name and entry_year. Adds ``type_repaired``.
    """
    dated = types.where("entry_year is not null").select(
        F.col("aircraft_type").alias("_type"), F.col("model_name").alias("_model"), F.col("entry_year").alias("_year"))
    repaired = F.col("entry_year").isNull() & F.col("_year").isNotNull()
    better = {"aircraft_type": "_type", "model_name": "_model", "entry_year": "_year"}
    return fleet.join(dated, F.upper("aircraft_type") == F.col("_type"), "left").withColumns(
        {**{c: F.when(repaired, F.col(new)).otherwise(F.col(c)) for c, new in better.items()}, "type_repaired": repaired}
    ).select(*fleet.columns, "type_repaired")


def repair_spellings(fleet: DataFrame, dimension: DataFrame) -> DataFrame:
    """Give unmapped countries the mapped spelling and region that they miss by letter case or accents.

    A country with several such spellings or regions stays as it is. Adds ``country_repair``: spelling or null.
    """
    unmapped = fleet.where("region is null and country is not null").groupBy("country").agg(F.count("*").alias("rows"))
    only = enrich.region_map_repairs(unmapped, dimension).groupBy("country").agg(
        F.count("*").alias("_n"), F.min("mapped_country").alias("_country"), F.min("region").alias("_region")).where("_n = 1")
    repaired = F.col("region").isNull() & F.col("_country").isNotNull()
    # Stored first: a join with a table of known size need not shuffle the fleet by country, where a few hold most rows.
    return fleet.join(_checkpointed(only), "country", "left").withColumns({
        "country": F.when(repaired, F.col("_country")).otherwise(F.col("country")),
        "region": F.when(repaired, F.col("_region")).otherwise(F.col("region")),
        "country_repair": F.when(repaired, F.lit("spelling")),
    }).select(*fleet.columns, "country_repair")


def repair_missing_countries(fleet: DataFrame) -> DataFrame:
    """Give rows without a country the country and region that most located rows of their airline have.

    Ties go to the smallest country, then region. Only the rows without a country are joined. ``country_repair`` becomes home.
    """
    places = fleet.where("region is not null").groupBy("airline_name", "country", "region").agg(F.count("*").alias("n"))
    homes = places.groupBy("airline_name").agg(F.min(F.struct(-F.col("n"), "country", "region")).alias("_home"))
    homeless = fleet.where("country is null").join(homes, "airline_name", "left").withColumns({
        "country": F.col("_home.country"),
        "region": F.col("_home.region"),
        "country_repair": F.when(F.col("_home").isNotNull(), F.lit("home")),
    }).select(fleet.columns)
    return fleet.where("country is not null").unionByName(homeless)


def repair_fleet(fleet: DataFrame, types: DataFrame, dimension: DataFrame) -> DataFrame:
    """The enriched fleet after all repairs, with ``type_repaired`` and ``country_repair``."""
    return repair_missing_countries(repair_spellings(repair_types(fleet, types), dimension))
