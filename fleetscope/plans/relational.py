"""The enriched fleet as linked tables: airline, aircraft, country, region and the regions of each country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import fresh_dir
from fleetscope.sources import sinks

# Referring table, its column, and the table whose id the column holds.
REFERENCES = (("aircraft", "airline_id", "airline"), ("aircraft", "country_id", "country"),
              ("country_region", "country_id", "country"), ("country_region", "region_id", "region"))


class BrokenReferenceError(ValueError):
    """Rows of a table refer to rows that do not exist."""


def save_relational_tables(enriched: DataFrame, out_dir: str) -> DataFrame:
    """Write the five tables under ``out_dir``, replacing earlier ones, and return the rows of each (table, rows).

    An aircraft refers to its airline and country; its regions are those of its country, so an aircraft in a country with
    several regions is still one row. Ids are valid within one set of tables only.
    """
    spark = enriched.sparkSession
    fleet = _save(enriched, fresh_dir(spark, "relational-input"))
    tables: dict[str, DataFrame] = {}

    def add(name: str, rows: DataFrame) -> DataFrame:
        tables[name] = _save(rows, f"{out_dir}/{name}")
        return tables[name]

    def named(column: str) -> DataFrame:
        """One row per distinct value with an id, which stays the same once it is written."""
        values = fleet.where(F.col(column).isNotNull()).select(column).distinct()
        return values.select(F.monotonically_increasing_id().alias("id"), column)

    regions, countries, airlines = (add(name, named(column)) for name, column in (("region", "region"), ("country", "country"), ("airline", "airline_name")))
    pairs = _save(fleet.where("region is not null").select("country", "region").distinct(), fresh_dir(spark, "relational-pairs"))
    refer = lambda rows, to, column, name: rows.join(to.withColumnRenamed("id", name), column, "left")
    add("country_region", refer(refer(pairs, countries, "country", "country_id"), regions, "region", "region_id").select("country_id", "region_id"))

    # Rows of one aircraft differ in their region only, so the one with its country's first region stands for it.
    first = pairs.groupBy("country").agg(F.min("region").alias("first_region"))
    located = refer(fleet, countries.join(first, "country", "left"), "country", "country_id").where(F.col("region").eqNullSafe(F.col("first_region")))
    own = [c for c in fleet.columns if c not in ("row_id", "airline_name", "country", "region")]
    add("aircraft", refer(located, airlines, "airline_name", "airline_id").select("row_id", "airline_id", "country_id", *own))

    check_references(tables)
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out


def check_references(tables: dict[str, DataFrame]) -> None:
    """Raise ``BrokenReferenceError`` if a reference finds no row; only an aircraft's country may be null."""
    for name, column, target in REFERENCES:
        used = tables[name].select(F.col(column).alias("id")).distinct()
        if (name, column) == ("aircraft", "country_id"):
            used = used.where("id is not null")
        lost = used.join(tables[target], "id", "left_anti").count()
        if lost:
            raise BrokenReferenceError(f"{lost} values of {name}.{column} are not in {target}")


def _save(df: DataFrame, path: str) -> DataFrame:
    sinks.write_parquet_table(df, path)
    return df.sparkSession.read.parquet(path)
