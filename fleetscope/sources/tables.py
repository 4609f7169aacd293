"""Readers for the workload's input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLEET_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("operator", T.StringType()),
    T.StructField("nation", T.StringType()),
    T.StructField("aircraft", T.StringType()),
    T.StructField("tail_number", T.StringType()),
    T.StructField("serial", T.StringType()),
    T.StructField("fleet_size", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
])

AIRLINE_PROFILES = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("fleet_size", T.DoubleType()),
    T.StructField("diversity_score", T.DoubleType()),
    T.StructField("modernity_index", T.DoubleType()),
    T.StructField("new_gen_share", T.DoubleType()),
    T.StructField("submitted_at", T.TimestampType()),
])

TABLE_NAMES = (
    "fleet_rows", "airline_profiles", "country_regions", "type_exclusions", "type_patches",
    "designator_lists", "feed_lines", "designator_pages", "year_cache", "api_responses",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


class FleetTables:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
