"""Jobs that write: the reporting table, CSV exports, year-cache snapshots and the metrics record."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import segment
from fleetscope.plans import jobs
from fleetscope.plans.workload import FleetWorkload
from fleetscope.sources import sinks


@pytest.fixture(scope="module")
def workload(spark, data_root):
    return FleetWorkload(spark, f"{data_root}/sf0.001", as_of_year=2025, now=dt.datetime(2025, 6, 1, 8, 0, 0))


def test_fleet_table_snapshot(spark, workload, scratch):
    table = jobs.save_fleet_table(workload.enriched, f"{scratch}/fleet")
    rows = table.collect()
    assert len(rows) == workload.enriched.count()
    assert len({r.id for r in rows}) == len(rows) and all(r.id is not None for r in rows)
    assert {r.cleaned_at for r in rows} == {"2025-06-01T08:00:00Z"}
    assert "model_name" not in table.columns and "msn" not in table.columns
    again = jobs.save_fleet_table(workload.enriched, f"{scratch}/fleet")
    assert sorted((tuple(r)[1:] for r in again.collect()), key=repr) == sorted((tuple(r)[1:] for r in rows), key=repr)


def test_export_reports_round_trip(spark, workload, scratch):
    counts = {r.report: r.rows for r in jobs.export_modernity_reports(workload, scratch).collect()}
    assert counts["score"] == workload.score_by_airline.count()
    assert counts["region"] == workload.by_region.where(F.col("region").isNotNull()).count()
    back = sinks.read_csv_table(spark, f"{scratch}/score.csv", workload.score_by_airline.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, workload.score_by_airline.collect()), key=repr)
    assert spark.catalog.tableExists("modernity_by_region")


def test_year_cache_snapshots_resume(spark, workload, scratch):
    first = {r.model_name_norm: (r.entry_year, r.source) for r in jobs.upsert_year_cache(workload, scratch).collect()}
    assert sinks.latest_snapshot(spark, scratch).endswith("v=1")
    found = workload.resolved.where(F.col("status").isin("found", "wiki_lead")).count()
    old_keys = workload.tables.year_cache.select("model_name_norm").distinct().count()
    assert old_keys <= len(first) <= old_keys + found
    second = {r.model_name_norm: (r.entry_year, r.source) for r in jobs.upsert_year_cache(workload, scratch).collect()}
    assert sinks.latest_snapshot(spark, scratch).endswith("v=2")
    assert second == first


def test_metrics_record_round_trip(spark, scratch):
    elbow = spark.createDataFrame([(2, 5.0), (1, 9.0), (3, 2.5)], "k int, inertia double")
    acc = spark.createDataFrame([(3, 2, 2 / 3)], "test_rows long, correct long, accuracy double")
    cm = spark.createDataFrame([(0, 0, 1), (0, 2, 1), (2, 0, 0), (2, 2, 1)], "label int, prediction int, count long")
    record = jobs.segmentation_record(elbow, acc, cm)
    back = jobs.write_segmentation_metrics(record, f"{scratch}/metrics").first()
    assert back.k == [1, 2, 3] and back.inertia == [9.0, 5.0, 2.5]
    assert back.confusion_matrix == [[1, 1], [0, 1]] and back.accuracy == 2 / 3
    assert tuple(back) == tuple(record.first())


def test_next_run_finds_dated_names_in_the_cache(workload, scratch):
    first = {r.aircraft_type: r for r in workload.resolved.collect()}
    again = {r.aircraft_type: r for r in jobs.type_entry_years_next_run(workload, scratch).collect()}
    assert first.keys() == again.keys()
    assert not {"found", "wiki_lead"} & {r.status for r in again.values()}
    dated = [t for t, r in first.items() if r.entry_year is not None]
    assert dated and all(again[t].status == "cache_hit" for t in dated)


def test_scores_profiles_with_the_stored_model(spark, scratch):
    z = ", ".join(f"{c} double" for c in segment.ZCOLS)
    points = [(f"a{i}", i % 2, *[float(i % 2 * 4)] * 4) for i in range(12)]
    spark.createDataFrame(points, f"airline_name string, cluster int, {z}").write.parquet(f"{scratch}/knn_training_points")
    features = spark.createDataFrame([(f"a{i}", *[float(i)] * 4) for i in range(5)], "airline_name string, " + ", ".join(f"{f} double" for f in segment.FEATURES))
    segment.scaler_stats(features).write.parquet(f"{scratch}/scaler")
    profiles = spark.createDataFrame(
        [(1, None, None, None, None), (2, 1e9, 1e9, 1e9, 1e9), (3, float("nan"), 0.0, 0.0, float("nan"))],
        "profile_id long, fleet_size double, diversity_score double, modernity_index double, new_gen_share double")
    got = {r.profile_id: r.cluster for r in jobs.score_profiles_with_model(profiles, scratch).collect()}
    assert got == {1: 0, 2: 1, 3: 0}
