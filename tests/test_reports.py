from pyspark.sql import functions as F

from fleetscope.operators import airlines, enrich, quality, reports
from fleetscope.plans.workload import FleetWorkload

ENRICHED = ("row_id long, airline_name string, country string, region string, aircraft_type string, "
            "registration string, msn string, total_fleet_size int, cleaned_at timestamp, model_key string, "
            "model_name string, manufacturer string, entry_year int")


def enriched_rows(spark, rows):
    full = [(r[0], r[1], r[2], r[3], r[4], r[5], None, None, None, r[4], r[6], r[7], r[8]) for r in rows]
    return spark.createDataFrame(full, ENRICHED)


def sample(spark):
    # Made-up enriched aircraft rows.
    rows = [
        (1, "A", "France", "Europe", "A320", "R1", "Airbus A320", None, 2016),
        (2, "A", "France", "Europe", "B738", "R2", "Boeing 737", None, 2010),
        (3, "A", "France", "Europe", "B738", None, "Boeing 737", None, 1899),
        (4, "A", "Spain", "Europe", "C172", "R3", None, None, 1990),
        (5, "B", None, None, "EC35", "R4", None, "Airbus Helicopters", 2020),
        (6, "B", None, None, "EC35", "R5", None, "Airbus Helicopters", None),
        (7, None, "Chile", "South America", "AT76", "R6", None, "ATR", 2030),
    ]
    return enriched_rows(spark, rows)


def test_fleet_base_blanks_out_of_range_years(spark):
    base = reports.fleet_base(sample(spark), as_of_year=2025)
    got = {r.row_id: r.entry_year for r in base.collect()}
    assert got == {1: 2016, 2: 2010, 3: None, 4: 1990, 5: 2020, 6: None, 7: None}


def test_modernity_by_airline_groups_on_nulls_too(spark):
    base = reports.fleet_base(sample(spark), as_of_year=2025)
    got = {(r.airline_name, r.country): (r.aircraft_count, r.avg_entry_year, r.modern_count_2015,
                                         r.pct_modern_2015, r.pct_modern_2010)
           for r in reports.modernity_by_airline(base).collect()}
    assert got == {("A", "France"): (2, 2013.0, 1, 50.0, 100.0), ("A", "Spain"): (1, 1990.0, 0, 0.0, 0.0),
                   ("B", None): (1, 2020.0, 1, 100.0, 100.0)}


def test_region_counts_sum_to_dated_rows(spark):
    base = reports.fleet_base(sample(spark), as_of_year=2025)
    by_region = reports.modernity_by_region(base).collect()
    assert sum(r.aircraft_count for r in by_region) == base.where(F.col("entry_year").isNotNull()).count()


def test_category_and_oem_views(spark):
    base = reports.fleet_base(sample(spark), as_of_year=2025)
    cats = {r.aircraft_category: r.aircraft_count for r in reports.modernity_by_category(base).collect()}
    assert cats == {"Commercial Jet": 1, "Military / State": 2, "Helicopter": 1}
    est = reports.fleet_base_estimated(sample(spark), as_of_year=2025)
    oem = {r.oem: (r.aircraft_count_total, r.aircraft_with_year, r.pct_modern_2015)
           for r in reports.modernity_by_oem(est).collect()}
    assert oem == {"Airbus": (2, 1, 100.0), "ATR": (1, 0, None)}
    cov = {r.oem: r.coverage_pct for r in reports.oem_coverage(reports.modernity_by_oem(est)).collect()}
    assert cov == {"Airbus": 50.0, "ATR": 0.0}


def test_airline_features_first_row_prefers_registered(spark):
    rows = [
        (10, "A", "Spain", "Europe", "A320", None, None, None, 2016),
        (11, "A", "France", "Europe", "B738", "R1", None, None, 2010),
        (12, "A", " ", "Europe", "B738", "R2", None, None, 2012),
        (13, "C", "Peru", "South America", "A320", "R3", None, None, None),
    ]
    feats = airlines.airline_features(enriched_rows(spark, rows)).collect()
    assert len(feats) == 1
    f = feats[0]
    assert (f.airline_name, f.country, f.fleet_size, f.diversity_score, f.modern_count_2015) == ("A", "France", 2, 2, 1)
    assert f.modernity_index == 0.5


def test_dashboard_selection_queries(spark):
    scores = spark.createDataFrame(
        [("A", "Europe", 10, 2, 0.5), ("B", "Europe", 4, 1, 0.9), ("C", "Asia", 20, 3, 0.9), ("D", None, 30, 1, 1.0)],
        "airline_name string, region string, fleet_size long, diversity_score long, modernity_index double")
    sel = airlines.filter_airlines(scores)
    assert {r.airline_name for r in sel.collect()} == {"A", "C"}
    assert airlines.filter_airlines(scores, []).count() == 0
    k = airlines.fleet_kpis(sel).first()
    assert (k.airlines, k.mean_modernity_index, k.mean_fleet_size) == (2, 0.7, 15)
    empty = airlines.fleet_kpis(airlines.filter_airlines(scores, []))
    assert tuple(empty.first()) == (0, None, 0)
    assert tuple(airlines.most_modern_airline(sel).first()) == ("C", 0.9)
    ranks = [(r.region, r.rank) for r in airlines.region_mean_index(sel).orderBy("rank").collect()]
    assert ranks == [("Europe", 1), ("Asia", 2)]


def test_quality_reports(spark):
    e = sample(spark)
    cov = quality.year_coverage(e).first()
    assert (cov.rows, cov.null_years, cov.plausible_years, cov.min_plausible, cov.max_plausible) == (7, 1, 4, 1990, 2020)
    gaps = quality.type_year_gaps(e).first()
    assert (gaps.types, gaps.types_with_gap) == (5, 3)
    vol = quality.airline_volume_summary(e, min_fleet=2).first()
    assert (vol.airlines, vol.airlines_at_min) == (3, 2)
    dist = {r.region: r.rows for r in quality.region_distribution(e).collect()}
    assert dist == {"Europe": 4, "Unknown": 2, "South America": 1}


def test_country_region_dimension_flags_conflicts(spark):
    m = spark.createDataFrame([("Kenya", "Africa"), (" Kenya ", "Africa"), (None, "Asia"), ("Nigéria", "Africa"),
                               ("Nigeria", "Africa"), ("Cyprus", "Europe"), ("Cyprus", "Asia")], "country string, region string")
    got = {(r.country, r.region): r.regions_for_country for r in enrich.country_region_dimension(m).collect()}
    assert got == {("Kenya", "Africa"): 1, ("Nigéria", "Africa"): 1, ("Nigeria", "Africa"): 1,
                   ("Cyprus", "Europe"): 2, ("Cyprus", "Asia"): 2}


def test_global_rank_matches_sorted_order(spark):
    from fleetscope.operators.ranking import global_rank

    rows = [(f"a{i:03d}", (i * 37) % 11 / 10.0) for i in range(200)]
    df = spark.createDataFrame(rows, "airline_name string, modernity_index double").repartition(5)
    ranked = global_rank(df, [F.col("modernity_index").desc(), F.col("airline_name").asc()], partitions=4)
    got = [(r.rank, r.airline_name) for r in ranked.orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_declared_fleet_gaps(spark):
    rows = [("A", 5), ("A", 3), ("A", None), ("B", None), ("C", 1), ("C", 1)]
    clean = spark.createDataFrame(rows, "airline_name string, total_fleet_size int")
    got = {r[0]: tuple(r)[1:] for r in quality.declared_fleet_gaps(clean).collect()}
    assert got == {"A": (3, 3, 5, 2), "B": (1, None, None, None), "C": (2, 1, 1, 0)}


def test_category_report_counts_estimated_years(spark):
    rows = [("B738", None, 2016), ("B738", None, 2012), ("B738", None, None)]
    estimated = spark.createDataFrame(rows, "model_key string, manufacturer string, entry_year_used int")
    row, = reports.fleet_base_estimated_by_category(estimated).collect()
    assert tuple(row)[1:] == (2, 2014.0, 50.0, 100.0)


def test_counted_groups_give_the_reports_of_single_aircraft(spark):
    rows = sample(spark)
    groups = rows.groupBy("airline_name", "country", "region", "aircraft_type", "model_key", "manufacturer", "entry_year").agg(
        F.count("*").alias("aircraft"))
    base, counted = (reports.with_valid_years(df, 2025) for df in (rows, groups))
    for report in (reports.modernity_by_airline, reports.modernity_by_region, reports.modernity_by_category):
        assert sorted(map(str, report(counted).collect())) == sorted(map(str, report(base).collect()))
    single, several = (reports.modernity_by_oem(reports.with_estimated_years(df, 2025)) for df in (rows, groups))
    assert sorted(map(str, several.collect())) == sorted(map(str, single.collect()))


def test_reports_read_only_what_they_count(spark, data_root):
    plan = FleetWorkload(spark, f"{data_root}/sf0.001").by_region._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "fleet_rows.parquet" in line)
    assert "tail_number" in scan
    assert "serial" not in scan
    assert "fleet_size" not in scan
