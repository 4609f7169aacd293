"""Prepared tables that grow export by export equal those built from all exports at once."""

import random

import pytest

from fleetscope.operators import airlines, clean, enrich
from fleetscope.plans.refresh import PreparedFleet, changed_scores, newest_export

RAW = "row_id long, source_file string, operator string, nation string, aircraft string, tail_number string, serial string, fleet_size string"


@pytest.fixture(scope="module")
def scraped():
    """Made-up exports whose rows repeat each other's aircraft, in any order of row_id."""
    rng = random.Random(3)
    ids = rng.sample(range(1, 5000), 900)
    rows = [(i, f"export{n % 3}.xlsx", f"Air {rng.randrange(25)} ", rng.choice(["France", "Chile", "Fran ce", None]), f"T{rng.randrange(6)}",
             rng.choice([None, f"R{rng.randrange(60)}"]), None, "7") for n, i in enumerate(ids)]
    return rows + [(9000, "last.xlsx", "Air 3", "France", "T1", "NEW1", None, None), (9001, "last.xlsx", "Air 99", "Chile", "T1", "NEW2", None, None)]


@pytest.fixture(scope="module")
def dimensions(spark):
    models = spark.createDataFrame([(f"T{i}", f"Model {i}", None, 2008 + 2 * i if i else None) for i in range(6)], "aircraft_type string, model_name string, manufacturer string, entry_year int")
    regions = spark.createDataFrame([("France", "Europe"), ("Chile", "South America")], "country string, region string")
    return models, regions


def rows_of(df):
    return sorted(map(tuple, df.drop("cleaned_at").select(sorted(set(df.columns) - {"cleaned_at"})).collect()), key=repr)


def rebuilt(raw, models, regions):
    fleet = clean.clean_fleet(raw)
    enriched = enrich.enrich_fleet(fleet, models, regions)
    features = airlines.airline_features(enriched)
    return {"fleet_clean": fleet, "fleet_enriched": enriched, "airline_features": features, "airline_scores": airlines.airline_scores(features)}


def test_tables_equal_a_rebuild_after_every_export(spark, scratch, scraped, dimensions):
    raw = spark.createDataFrame(scraped, RAW)
    prepared = PreparedFleet(spark, scratch, parts=5)
    so_far = raw.limit(0)
    for name in ("export1.xlsx", "export0.xlsx", "export2.xlsx", "last.xlsx"):
        before = rebuilt(so_far, *dimensions)["airline_scores"]
        export = raw.where(f"source_file = '{name}'")
        got = {r["airline_name"]: tuple(r)[1:] for r in changed_scores(prepared.add_export(export, *dimensions)).collect()}
        so_far = so_far.unionByName(export)
        want = rebuilt(so_far, *dimensions)
        for table, rows in want.items():
            assert rows_of(prepared.read(table, rows)) == rows_of(rows), (name, table)
        old, new = ({r["airline_name"]: r for r in df.collect()} for df in (before, want["airline_scores"]))
        pick = lambda r: (r["fleet_size"], r["modern_count_2015"]) if r else None
        assert set(got) == {a for a in old.keys() | new.keys() if pick(old.get(a)) != pick(new.get(a))}
        for airline, values in got.items():
            both = [old.get(airline), new.get(airline)]
            assert values == tuple(r[c] if r else None for c in ("fleet_size", "modernity_index") for r in both)
    assert prepared.add_export(export, *dimensions).count() == 0
    assert all(rows_of(PreparedFleet(spark, scratch).read(table, rows)) == rows_of(rows) for table, rows in want.items())


def test_an_unfinished_version_does_not_count(spark, scratch, scraped, dimensions):
    raw = spark.createDataFrame(scraped, RAW)
    prepared = PreparedFleet(spark, scratch, parts=3)
    prepared.add_export(raw.where("row_id < 2000"), *dimensions)
    with pytest.raises(Exception, match="missing required columns"):
        prepared.add_export(raw.where("row_id >= 2000"), dimensions[0], dimensions[1].drop("region").withColumnRenamed("country", "region").selectExpr("region as country", "raise_error('missing required columns') as region"))
    prepared.add_export(raw.where("row_id >= 2000"), *dimensions)
    want = rebuilt(raw, *dimensions)
    assert all(rows_of(prepared.read(table, rows)) == rows_of(rows) for table, rows in want.items())


def test_newest_export(spark, scraped):
    newest, others = newest_export(spark.createDataFrame(scraped, RAW))
    assert {r["row_id"] for r in newest.collect()} == {9000, 9001} and others.count() == 900
    newest, others = newest_export(spark.createDataFrame([], RAW))
    assert newest.count() == others.count() == 0
