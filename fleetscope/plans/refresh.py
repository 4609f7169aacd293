"""Prepared fleet tables that are kept up to date export by export.

The tables ``fleet_clean``, ``fleet_enriched``, ``airline_features`` and
``airline_scores`` lie in one folder, in parts by a hash of the airline. A new
export is merged only into the parts that hold one of its airlines, and only
airlines that it changes are enriched and scored again. What is written for an
export forms a version; it counts from the moment its list of changed airlines
is complete, so a run that fails leaves all tables as they were.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import airlines, clean, enrich
from fleetscope.operators.segment import _checkpointed
from fleetscope.sources import sinks

PART = "part"
FEW_AIRLINES = 100_000  # an export of no more is merged without shuffling the rows of other airlines


class PreparedFleet:
    """The prepared tables under ``folder``; ``parts`` is fixed by the first export (default: one per shuffle partition)."""

    def __init__(self, spark: SparkSession, folder: str, parts: int | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        known = sinks.numbered_folders(spark, self.folder, "parts")
        self.parts = known[0] if known else parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.root = f"{self.folder}/parts={self.parts}"

    def part_of(self, airline: str = "airline_name") -> Column:
        return F.pmod(F.xxhash64(airline), F.lit(self.parts)).cast("int")

    def paths(self, table: str) -> dict[int, str]:
        """The newest complete version of every part of a table."""
        found = {}
        for n in sinks.numbered_folders(self.spark, self.root, "version"):
            version = f"{self.root}/version={n}"
            if sinks.is_complete(self.spark, f"{version}/changed"):
                found |= {p: f"{version}/{table}/{PART}={p}" for p in sinks.numbered_folders(self.spark, f"{version}/{table}", PART)}
        return found

    def read(self, table: str, like: DataFrame, only: set[int] | None = None) -> DataFrame:
        """A table with the columns of ``like``; with ``only``, just these parts of it."""
        paths = [path for part, path in self.paths(table).items() if only is None or part in only]
        if not paths:
            return self.spark.createDataFrame([], like.schema)
        return self.spark.read.schema(like.schema).parquet(*paths)

    def add_export(self, rows: DataFrame, models: DataFrame, regions: DataFrame, now: _dt.datetime | None = None, min_fleet: int = 5) -> DataFrame:
        """Merge scraped rows into all tables; returns the scores before and after of every airline that changed.

        Afterwards the tables hold what a rebuild from all exports would, ``cleaned_at`` aside: of rows for one aircraft the
        lowest row_id stays, whichever export it came with. Adding an export again changes nothing. Columns: airline_name,
        and the columns of ``airline_scores`` as the structs ``before`` and ``after``, null where the airline has no score.
        """
        fresh = clean.stamp_cleaned_at(clean.drop_blank_keys(clean.tidy_fleet_rows(clean.conform_columns(rows))), now)
        touched = {r[0] for r in fresh.select(self.part_of()).distinct().collect()}
        first = not self.paths("fleet_clean")
        known = self.read("fleet_clean", fresh, touched)
        version = f"{self.root}/version={max(sinks.numbered_folders(self.spark, self.root, 'version'), default=0) + 1}"

        # Only airlines of this export can lose or gain a row; the rows of all others are copied.
        arriving = _checkpointed(fresh.select("airline_name").distinct())
        few = arriving.count() <= FEW_AIRLINES
        listed = F.broadcast if few else lambda airlines: airlines

        def write(table: str, new: DataFrame, kept: DataFrame | None = None, in_parts: bool = False) -> DataFrame:
            """Large parts are split over several tasks and files; rows that are read in parts are not shuffled again."""
            df = new if kept is None else kept.select(new.columns).unionByName(new)
            if few and kept is not None:
                placed = kept.select(new.columns).withColumn(PART, self.part_of()).unionByName(new.withColumn(PART, self.part_of()).hint("rebalance", PART))
            else:
                placed = df.withColumn(PART, self.part_of())
                placed = placed if in_parts else placed.hint("rebalance", PART)
            placed.write.partitionBy(PART).parquet(f"{version}/{table}")
            return self.spark.read.schema(df.schema).parquet(f"{version}/{table}")

        met = known.join(listed(arriving), "airline_name", "left_semi")
        merged = write("fleet_clean", clean.dedup_fleet(fresh if first else met.select(fresh.columns).unionByName(fresh)),
                       None if first else known.join(listed(arriving), "airline_name", "left_anti"))
        # Any change of a fleet comes with a row that was not there.
        added = merged if first else merged.join(listed(arriving), "airline_name", "left_semi").join(met.select("row_id"), "row_id", "left_anti")
        changed = added.select("airline_name").distinct()
        changed.write.parquet(f"{version}/airlines")
        changed = listed(self.spark.read.parquet(f"{version}/airlines"))

        def renew(table: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
            """Replace the changed airlines of a table by ``df``; returns their old and new rows."""
            old = self.read(table, df, touched)
            if first:
                return old, write(table, df, in_parts=table == "fleet_enriched")
            new = write(table, df, old.join(changed, "airline_name", "left_anti"))
            return old.join(changed, "airline_name"), new.join(changed, "airline_name")

        _, fleet = renew("fleet_enriched", enrich.enrich_fleet(merged if first else merged.join(changed, "airline_name"), models, regions))
        _, features = renew("airline_features", airlines.airline_features(fleet))
        before, after = renew("airline_scores", airlines.airline_scores(features, min_fleet))
        changed.write.parquet(f"{version}/changed")
        whole = lambda df, name: df.select("airline_name", F.struct(*airlines.FEATURE_COLUMNS).alias(name))
        return whole(before, "before").join(whole(after, "after"), "airline_name", "full")


def newest_export(fleet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of the source file that was scraped last (it has the highest row_id), and all others."""
    last = fleet_rows.agg(F.max_by("source_file", "row_id")).first()[0]
    newest = F.col("source_file").eqNullSafe(F.lit(last))
    return fleet_rows.where(newest), fleet_rows.where(~newest)


def changed_scores(changes: DataFrame) -> DataFrame:
    """Airlines that gained or lost a score, or have another fleet size or number of aircraft from 2015 on."""
    other = lambda column: ~F.col(f"before.{column}").eqNullSafe(F.col(f"after.{column}"))
    return changes.where(other("fleet_size") | other("modern_count_2015")).select(
        "airline_name", *(F.col(f"{when}.{c}").alias(f"{c}_{when}") for c in ("fleet_size", "modernity_index") for when in ("before", "after")))
