"""Curation lists, rankings and chart series with expected rows written by hand; all fleets are made up."""

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import airlines, aliases, enrich, funnel, quality, reports
from fleetscope.sources import sinks


@pytest.fixture(scope="module")
def fleet(spark):
    rows = [("A", "France", "Europe", "A320", "Airbus A320", 2016), ("A", "France", "Europe", "A320", "Airbus A320", None), ("A", "Atlantis", None, "ZZ1", None, None),
            ("B", "Atlantis", None, "ZZ1", " ", 1850), ("B", "Lemuria", None, "C172", "", 1956), (None, None, None, "ZZ2", None, None)]
    return spark.createDataFrame(rows, "airline_name string, country string, region string, aircraft_type string, model_name string, entry_year int")


@pytest.fixture(scope="module")
def triage(spark, fleet):
    resolved = spark.createDataFrame([("A320", "Airbus A320", None, 1988, "cache"), ("C172", "Cessna 172", None, None, None), ("ZZ1", None, None, None, None)],
                                     "aircraft_type string, model_name string, manufacturer string, entry_year int, source string")
    return quality.type_triage(quality.type_profile(quality.type_inventory(fleet), fleet, resolved), big=2).persist()


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_inventories(fleet):
    assert sorted(rows(quality.type_inventory(fleet), "rank", "aircraft_type", "rows")) == [(1, "A320", 2), (2, "ZZ1", 2), (3, "C172", 1), (4, "ZZ2", 1)]
    assert rows(quality.distinct_countries(fleet)) == [("Atlantis", 2), ("France", 2), ("Lemuria", 1)]
    assert sorted(rows(enrich.unmapped_countries(fleet), "rank", "country", "rows")) == [(1, "Atlantis", 2), (2, "Lemuria", 1)]
    assert rows(quality.top_airlines_by_volume(fleet, 2)) == [(1, "A", 3), (2, "B", 2)]


def test_names_filled_from_a_patch(spark, fleet):
    patch = spark.createDataFrame([("ZZ1", "Zeppelin"), ("A320", "not used")], "aircraft_type string, model_name_manual string")
    filled = quality.fill_missing_names(fleet, patch).persist()
    assert sorted(rows(filled, "aircraft_type", "model_name", "filled"), key=str) == [
        ("A320", "Airbus A320", False), ("A320", "Airbus A320", False), ("C172", "", False), ("ZZ1", "Zeppelin", True), ("ZZ1", "Zeppelin", True), ("ZZ2", None, False)]
    assert sorted(rows(quality.still_missing_types(filled))) == [("C172", 1), ("ZZ2", 1)]
    assert rows(quality.patch_gain(filled), "rows", "missing_before", "fillable", "missing_after", "gain") == [(6, 4, 2, 2, 2)]
    assert rows(quality.types_missing_name(fleet)) == [("C172",), ("ZZ1",), ("ZZ2",)]


def test_worst_coverage(fleet):
    assert rows(quality.worst_coverage_types(fleet, 3)) == [(1, "ZZ1", 2, 0, 0.0), (2, "ZZ2", 1, 0, 0.0), (3, "A320", 2, 1, 0.5)]
    assert rows(quality.worst_coverage_airlines(fleet, min_rows=2)) == [(1, "A", 3, 1, 1 / 3), (2, "B", 2, 1, 0.5)]


def test_triage_and_its_lists(triage):
    found = {r["aircraft_type"]: (r["rank"], r["rows"], r["has_model_name"], r["has_entry_year"], r["guess_category"], r["suggested_action"].split(":")[0]) for r in triage.collect()}
    assert found == {"A320": (1, 2, True, True, "airliner", "OK"), "ZZ1": (2, 2, False, False, "unknown", "PRIORITY"),
                     "C172": (3, 1, True, False, "general_aviation", "MED"), "ZZ2": (4, 1, False, False, "unknown", "MED")}
    assert rows(quality.mapping_template(triage)) == [("ZZ1", 2, "unknown", "", ""), ("ZZ2", 1, "unknown", "", "")]
    assert rows(quality.top_missing_types(triage, 1), "aircraft_type", "rows") == [("ZZ1", 2)]
    summary = quality.triage_summary(triage).first()
    assert summary.asDict() == pytest.approx({"types": 4, "with_name": 2, "with_name_share": 0.5, "with_year": 1, "with_year_share": 0.25, "total_rows": 6,
                                              "rows_share_with_name": 0.5, "rows_share_without_name": 0.5})


def test_scores_rankings_and_series(spark):
    by_airline = spark.createDataFrame([("A", "Europe", "France", 12, 2010.0, 3, 6, 25.0, 50.0), ("B", None, None, 10, 2001.0, 5, 5, 50.0, 50.0), ("C", "Asia", "Japan", 9, 2020.0, 9, 9, 100.0, 100.0)],
                                       "airline_name string, region string, country string, aircraft_count long, avg_entry_year double, modern_count_2015 long, modern_count_2010 long, pct_modern_2015 double, pct_modern_2010 double")
    scores = reports.modernity_score_by_airline(by_airline)
    assert [(r[1], float(r[5])) for r in rows(reports.top_airlines_by_score(scores, 5))] == [("B", 75.0), ("A", 50.0)]
    assert sorted(rows(reports.score_scatter_points(scores), "airline_name", "x", "y")) == [("A", 12.0, 50.0), ("B", 10.0, 75.0)]
    region = spark.createDataFrame([("Asia", 2001.0, 0.0), ("Europe", 2010.0, 0.0), (" ", 2020.0, 7.0)], "region string, avg_entry_year double, pct_modern_2015 double")
    category = spark.createDataFrame([("Helicopter", 3), ("Other", 5), (None, 9)], "aircraft_category string, aircraft_count long")
    oem = spark.createDataFrame([("ATR", 4, None), ("Boeing", 4, 50.0)], "oem string, aircraft_count_total long, coverage_pct double")
    ranked = sorted(rows(reports.report_rankings(region, category, oem), "report", "rank", "label"))
    assert ranked == [("category", 1, None), ("category", 2, "Other"), ("category", 3, "Helicopter"), ("oem", 1, "ATR"), ("oem", 2, "Boeing"), ("region", 1, " "), ("region", 2, "Europe"), ("region", 3, "Asia")]
    # All shares of named regions are zero, so that series is empty.
    series = sorted(rows(reports.report_bar_series(region, category, oem, oem), "series", "rank", "label", "value"))
    assert series == [("category_count", 1, "Other", 5.0), ("category_count", 2, "Helicopter", 3.0), ("oem_coverage", 1, "Boeing", 50.0), ("oem_total", 1, "ATR", 4.0), ("oem_total", 2, "Boeing", 4.0)]


def test_scored_airlines_and_clusters(spark):
    features = spark.createDataFrame([("A", 5, 1.5), ("B", 4, 0.5), ("C", 9, None), ("D", 9, float("nan"))], "airline_name string, fleet_size long, modernity_index double")
    assert sorted(rows(airlines.airline_scores(features))) == [("A", 5, 1.0), ("C", 9, 0.0), ("D", 9, 0.0)]
    clusters = spark.createDataFrame([("A", 10, 2, 0.5, 0.5, 0), ("B", 20, 4, 1.0, 1.0, 0), ("C", 7, 1, 0.0, 0.0, 1), ("D", 1, 1, 0.0, 0.0, -1)],
                                     "airline_name string, fleet_size long, diversity_score long, modernity_index double, new_gen_share double, cluster int")
    assert sorted(rows(airlines.cluster_profiles(clusters))) == [(0, 2, 15.0, 3.0, 0.75, 0.75), (1, 1, 7.0, 1.0, 0.0, 0.0)]
    selection = clusters.select("airline_name", F.lit("Europe").alias("region"), "fleet_size", "modernity_index").where("airline_name != 'D'")
    assert [r[:2] + r[-1:] for r in sorted(rows(airlines.airline_listing(selection, clusters.where("cluster != 1"))))] == [(1, "B", 0), (2, "A", 0), (3, "C", None)]


def test_row_funnel(spark):
    raw = spark.createDataFrame([(1, "A", "X", "T", "R1"), (2, "A", "X", "T", "R1"), (3, " ", "X", "T", "R2"), (4, "B", "X", "T", None)], "row_id long, operator string, nation string, aircraft string, tail_number string")
    enriched = spark.createDataFrame([("A", "X", "Europe", 2000), ("B", "X", None, 2000)], "airline_name string, country string, region string, entry_year int")
    one = spark.range(1)
    assert rows(funnel.row_funnel(raw, spark.range(2), enriched, one, one.limit(0))) == [
        ("blank_keys", "rows", 1, 3), ("duplicates", "rows", 1, 2), ("no_year", "rows", 0, 2), ("no_geography", "rows", 1, 1), ("small_fleet", "airlines", 1, 0)]


def test_key_list_is_one_sorted_file(spark, scratch):
    sinks.write_key_list(spark.createDataFrame([("b",), ("a",), ("é",)], "code string"), "code", f"{scratch}/codes")
    assert [r[0] for r in spark.read.text(f"{scratch}/codes").collect()] == ["a", "b", "é"]


def test_airline_filter_reaches_the_scan_of_the_enriched_fleet(spark, scratch, fleet):
    fleet.select("airline_name", "country", "aircraft_type").write.parquet(f"{scratch}/clean")
    models = spark.createDataFrame([("A320", "Airbus A320", None, 1988)], "aircraft_type string, model_name string, manufacturer string, entry_year int")
    regions = spark.createDataFrame([("France", "Europe")], "country string, region string")
    enriched = enrich.enrich_fleet(spark.read.parquet(f"{scratch}/clean"), models, regions).where("airline_name = 'A'")
    assert "PushedFilters: [IsNotNull(airline_name), EqualTo(airline_name,A)]" in enriched._jdf.queryExecution().executedPlan().toString()
    assert sorted(rows(enriched, "country", "region", "entry_year"), key=str) == [("Atlantis", None, None), ("France", "Europe", 1988), ("France", "Europe", 1988)]


def test_names_of_one_airline(spark):
    names = ["Vela Air", "VELA  AIR Holding Ltd", "Vela Airlines", "véla-air", "Vela", "VELA", "Vela Air Holding", "!!", "Air 1", "air 1 x"]
    fleet = spark.createDataFrame([(n,) for n in [*names, "Vela Air", None]], "airline_name string")
    got = {tuple(r) for r in aliases.airline_name_aliases(fleet).collect()}
    same = {("Vela Air", "véla-air", True, 2, 1), ("VELA", "Vela", True, 1, 1)}
    longer = {(n, m, False, 2 if n == "Vela Air" else 1, 1) for n in ("Vela Air", "véla-air") for m in ("Vela Air Holding", "VELA  AIR Holding Ltd")}
    assert got == same | longer | {("Vela Air Holding", "VELA  AIR Holding Ltd", False, 1, 1), ("Air 1", "air 1 x", False, 1, 1)}
