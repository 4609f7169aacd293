"""Jobs for those who keep the type and country lists: files to work from, repairs and an account of lost rows.

Each job writes under a folder it is given and returns what it wrote or a summary of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetscope.functions.rules import commercial_oem
from fleetscope.functions.text import is_blank, strip_ws
from fleetscope.operators import airlines, enrich, lookup, quality, repair, reports
from fleetscope.operators.audit import row_fates
from fleetscope.plans.workload import AIRCRAFT_COLUMNS, FleetWorkload
from fleetscope.session import fresh_dir
from fleetscope.sources import sinks


def _store(df: DataFrame, path: str) -> DataFrame:
    sinks.write_parquet_table(df, path)
    return df.sparkSession.read.parquet(path)


def export_curation_files(w: FleetWorkload, out_dir: str) -> DataFrame:
    """Write every list that a curation round works from; returns one row (file, rows) per list.

    All are CSV files with a header, but for the unnamed designators, which are one per line. Only the patched fleet
    may have several parts. A rerun replaces the files.
    """
    spark = w.spark
    w.store_clean()
    w.triage = _store(w.triage, fresh_dir(spark, "triage"))
    filled = _store(w.filled, fresh_dir(spark, "patched-fleet"))
    busiest = lambda key: [F.col("rows").desc(), F.col(key).asc()]
    unnamed = w.triage.where(~F.col("has_model_name"))
    lists: dict[str, tuple[DataFrame, list[Column]]] = {
        "merged_patch": (lookup.merge_patches(lookup.autogen_patch(w.clean), w.tables.type_patches), [F.col("aircraft_type")]),
        "patched_fleet": (filled, []),
        "still_missing": (quality.still_missing_types(filled), busiest("aircraft_type")),
        "triage": (w.triage, busiest("aircraft_type")),
        "triage_missing": (unnamed, busiest("aircraft_type")),
        "top_missing": (quality.top_missing_types(w.triage), busiest("aircraft_type")),
        "template": (quality.mapping_template(w.triage), busiest("aircraft_type")),
        "missing_names": (quality.types_missing_name(w.resolved), [F.col("aircraft_type")]),
        "countries": (quality.distinct_countries(w.clean), [F.col("country")]),
        "unmapped": (enrich.unmapped_countries(filled), busiest("country")),
    }
    written = []
    for name, (df, order) in lists.items():
        # Counted above the sort, as sampling for the sort runs what lies below it twice.
        seen = Observation(name)
        counted = (df.orderBy(*order) if order else df).observe(seen, F.count(F.lit(1)).alias("rows"))
        if name == "missing_names":
            counted.coalesce(1).write.mode("overwrite").text(f"{out_dir}/{name}.txt")
        else:
            sinks.write_csv_table(counted, f"{out_dir}/{name}.csv", single_file=bool(order))
        written.append((name, seen.get["rows"]))
    return spark.createDataFrame(written, "file string, rows long")


def fill_manufacturers(w: FleetWorkload, out_dir: str) -> DataFrame:
    """Write the enriched fleet with makers read from model names, and the maker report over it; returns that fleet."""
    own = F.when(~is_blank("manufacturer"), F.col("manufacturer"))
    fleet = _store(w.enriched.withColumn("manufacturer", F.coalesce(own, commercial_oem(strip_ws("model_name")))), f"{out_dir}/fleet")
    by_oem = reports.modernity_by_oem(reports.with_estimated_years(fleet, w.as_of_year))
    sinks.write_parquet_table(reports.oem_coverage(by_oem), f"{out_dir}/oem_coverage")
    return fleet


def audit_scraped_rows(w: FleetWorkload, out_dir: str) -> DataFrame:
    """Write the fate of every scraped row, and the dropped rows with their fate as a table of their own."""
    w.store_clean(AIRCRAFT_COLUMNS)
    w.scores = w.scores_table
    fates = _store(row_fates(w.tables.fleet_rows, w.enriched, w.scores), f"{out_dir}/fates")
    dropped = w.tables.fleet_rows.join(fates.where("fate != 'scored'"), "row_id")
    sinks.write_parquet_table(dropped, f"{out_dir}/quarantine")
    return fates


def repair_fleet(w: FleetWorkload, out_dir: str) -> DataFrame:
    """Write the enriched fleet after all repairs, and the airline scores over it; returns what the repairs may have changed."""
    fleet = _store(w.enriched, fresh_dir(w.spark, "fleet-to-repair"))
    types = w.catalog.join(lookup.lookup_types(fleet, w.tables.type_exclusions), "aircraft_type", "left_semi")
    repaired = _store(repair.repair_fleet(fleet, types, w.region_map), f"{out_dir}/fleet")
    sinks.write_parquet_table(airlines.airline_scores(airlines.airline_features(repaired), w.min_fleet), f"{out_dir}/airline_scores")
    return repaired.select("row_id", "airline_name", "country", "region", "aircraft_type", "model_name", "entry_year", "type_repaired", "country_repair")
