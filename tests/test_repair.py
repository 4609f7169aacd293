"""Repairs of enriched rows, on rows made up for the tests."""

from fleetscope.operators import enrich
from fleetscope.operators.repair import repair_fleet, repair_spellings

FLEET = "row_id long, airline_name string, country string, region string, aircraft_type string, model_name string, entry_year int"


def test_repairs_follow_each_other_and_change_nothing_again(spark):
    fleet = spark.createDataFrame([
        (1, "A", "France", "Europe", "b738", None, None),
        (2, "A", "FRANCE", None, "A320", "Airbus A320", 1988),
        (3, "A", None, None, "A320", "Airbus A320", 1988),
        (4, "A", "Chile", "South America", "zzzz", None, None),
        (5, "B", None, None, "A320", "Airbus A320", 1988),
        (6, "B", "CONGO", None, "c172", "own name", None),
        (7, "C", "Chile", "South America", "A320", "Airbus A320", 1988),
        (8, "C", "Brazil", "South America", "A320", "Airbus A320", 1988),
        (9, "C", None, None, "b738", "own name", 2001),
    ], FLEET)
    types = spark.createDataFrame([("B738", "Boeing 737-800", 1998), ("A320", "Airbus A320", 1988), ("C172", "Cessna 172", None)],
                                  "aircraft_type string, model_name string, entry_year int")
    dimension = spark.createDataFrame([("France", "Europe"), ("Chile", "South America"), ("Congo", "Africa"), ("Congo", "Asia")], "country string, region string")
    once = repair_fleet(fleet, types, dimension)
    got = {r.row_id: (r.country, r.region, r.aircraft_type, r.model_name, r.entry_year, r.type_repaired, r.country_repair) for r in once.collect()}
    assert got == {
        1: ("France", "Europe", "B738", "Boeing 737-800", 1998, True, None),
        2: ("France", "Europe", "A320", "Airbus A320", 1988, False, "spelling"),
        3: ("France", "Europe", "A320", "Airbus A320", 1988, False, "home"),
        4: ("Chile", "South America", "zzzz", None, None, False, None),
        5: (None, None, "A320", "Airbus A320", 1988, False, None),
        6: ("CONGO", None, "c172", "own name", None, False, None),
        7: ("Chile", "South America", "A320", "Airbus A320", 1988, False, None),
        8: ("Brazil", "South America", "A320", "Airbus A320", 1988, False, None),
        9: ("Brazil", "South America", "b738", "own name", 2001, False, "home"),
    }
    repaired = once.select(fleet.columns)
    again = repair_fleet(repaired, types, dimension)
    assert sorted(map(repr, again.select(fleet.columns).collect())) == sorted(map(repr, repaired.collect()))
    assert again.where("type_repaired or country_repair is not null").count() == 0
    assert repair_fleet(fleet.limit(0), types, dimension).count() == 0


def test_fleet_is_not_shuffled_by_country(spark, scratch):
    spark.range(20_000).selectExpr("id as row_id", "'A' as airline_name", "'T' as aircraft_type", "'R' || id as registration", "'France' as country").write.parquet(f"{scratch}/fleet")
    models = spark.createDataFrame([("T", "Model", None, 2015)], "aircraft_type string, model_name string, manufacturer string, entry_year int")
    regions = spark.createDataFrame([("france", "Europe")], "country string, region string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")  # far below the fleet's size
    try:
        enriched = enrich.enrich_fleet(spark.read.parquet(f"{scratch}/fleet"), models, regions)
        repaired = repair_spellings(enriched, regions)
        assert {tuple(r) for r in repaired.select("country", "region").collect()} == {("france", "Europe")}
        for located, key in ((enriched, "spelling"), (repaired, "country")):
            assert f"hashpartitioning({key}#" not in located._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
