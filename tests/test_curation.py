"""Curation files, makers from model names, map repairs and the fate of scraped rows."""

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import enrich
from fleetscope.operators.quality import type_profile
from fleetscope.plans import curation
from fleetscope.plans.workload import FleetWorkload
from fleetscope.sources import sinks


@pytest.fixture(scope="module")
def workload(spark, data_root):
    return FleetWorkload(spark, f"{data_root}/sf0.001", as_of_year=2025)


def test_repairs_ignore_case_and_accents_only(spark):
    unmapped = spark.createDataFrame([("UNITED STATES", 5), ("Cote d'Ivoire", 2), ("USA", 9), ("Guinea Bissau", 1)], "country string, rows long")
    dimension = spark.createDataFrame([("United States", "America"), ("Côte d'Ivoire", "Africa"), ("Guinea-Bissau", "Africa")], "country string, region string")
    got = {tuple(r) for r in enrich.region_map_repairs(unmapped, dimension).collect()}
    assert got == {("UNITED STATES", "United States", "America", 5), ("Cote d'Ivoire", "Côte d'Ivoire", "Africa", 2)}


def test_shares_of_types_add_up(spark):
    inventory = spark.createDataFrame([("A320",), ("B738",), ("ZZZZ",)], "aircraft_type string")
    enriched = spark.createDataFrame([("A320",), ("A320",), ("A320",), ("B738",)], "aircraft_type string")
    resolved = spark.createDataFrame([("A320", "Airbus A320", None, 1988, "x")], "aircraft_type string, model_name string, manufacturer string, entry_year int, source string")
    assert {r.aircraft_type: r.share_rows for r in type_profile(inventory, enriched, resolved).collect()} == {"A320": 0.75, "B738": 0.25, "ZZZZ": 0.0}


def test_written_files_hold_the_lists(spark, workload, scratch):
    rows = {r.file: r.rows for r in curation.export_curation_files(workload, scratch).collect()}
    assert len(rows) == 10
    assert rows["patched_fleet"] == workload.enriched.count()
    triage = sinks.read_csv_table(spark, f"{scratch}/triage.csv", workload.triage.schema).collect()
    assert [tuple(r) for r in triage] == [tuple(r) for r in workload.triage.orderBy("rank").collect()]
    countries = [r.country for r in spark.read.options(**sinks.CSV_OPTIONS).csv(f"{scratch}/countries.csv").collect()]
    assert countries == sorted(countries)
    assert len(countries) == rows["countries"]
    assert spark.read.text(f"{scratch}/missing_names.txt").count() == rows["missing_names"]


def test_makers_come_from_model_names(spark, workload, scratch):
    fleet = curation.fill_manufacturers(workload, scratch)
    for r in fleet.select("model_name", "manufacturer").distinct().collect():
        name = (r.model_name or "").strip().lower()
        assert r.manufacturer == next((m for m in ("Airbus", "Boeing", "Embraer", "Bombardier", "ATR") if name.startswith(m.lower())), None)
    total = spark.read.parquet(f"{scratch}/oem_coverage").agg(F.sum("aircraft_count_total")).first()[0]
    assert total == fleet.where("manufacturer is not null").count() > 0
