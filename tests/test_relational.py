"""The fleet as linked tables: joined again they give back the fleet. Rows are made up for the tests."""

import pytest

from fleetscope.plans.relational import BrokenReferenceError, check_references, save_relational_tables

FLEET = "row_id long, airline_name string, country string, region string, aircraft_type string, entry_year int"


def test_joined_tables_give_back_the_fleet(spark, scratch):
    rows = [(1, "A", "Egypt", "Africa", "A320", 1988), (1, "A", "Egypt", "Asia", "A320", 1988), (2, "A", None, None, "b738", None),
            (3, "a", "Atlantis", None, "A320", 1988), (4, "B", "France", "Europe", None, None), (5, "A", "Egypt", "Africa", "A321", 1994),
            (5, "A", "Egypt", "Asia", "A321", 1994)]
    save_relational_tables(spark.createDataFrame(rows[:2], FLEET), scratch)
    counts = save_relational_tables(spark.createDataFrame(rows, FLEET), scratch)
    assert {r.table: r.rows for r in counts.collect()} == {"region": 3, "country": 3, "country_region": 3, "airline": 3, "aircraft": 5}
    t = {name: spark.read.parquet(f"{scratch}/{name}") for name in ("region", "country", "country_region", "airline", "aircraft")}
    joined = (t["aircraft"].join(t["airline"].withColumnRenamed("id", "airline_id"), "airline_id")
              .join(t["country"].withColumnRenamed("id", "country_id"), "country_id", "left").join(t["country_region"], "country_id", "left")
              .join(t["region"].withColumnRenamed("id", "region_id"), "region_id", "left"))
    got = joined.select("row_id", "airline_name", "country", "region", "aircraft_type", "entry_year").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, rows))
    with pytest.raises(BrokenReferenceError, match=r"1 values of aircraft.airline_id"):
        check_references({**t, "airline": t["airline"].where("airline_name != 'B'")})


def test_an_empty_fleet_gives_empty_tables(spark, scratch):
    assert [r.rows for r in save_relational_tables(spark.createDataFrame([], FLEET), scratch).collect()] == [0] * 5
