import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import clean

RAW_SCHEMA = ("row_id long, operator string, nation string, aircraft string, tail_number string, "
              "serial string, fleet_size string")


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_header_mapping_takes_leftmost_synonym():
    mapping = clean.match_headers(["Operator", "Airline", "Aircraft Type", "Tail-Number", "Fleet Size", "x"])
    assert mapping == {"airline_name": "Operator", "aircraft_type": "Aircraft Type",
                       "registration": "Tail-Number", "total_fleet_size": "Fleet Size"}
    forced = clean.match_headers(["Operator", "Airline"], forced={"Airline": "airline_name"})
    assert forced == {"airline_name": "Airline"}


def test_missing_required_columns_are_listed(spark):
    df = spark.createDataFrame([(1, "x")], "row_id long, nation string")
    with pytest.raises(clean.MissingColumnsError) as err:
        clean.conform_columns(df)
    assert err.value.missing == ["airline_name", "aircraft_type"]


def test_clean_fleet_dedups_by_lowest_row_id(spark):
    # Made-up scraped rows with padding, missing markers and duplicates.
    rows = [
        (5, " Air One ", "France", "B738", "F-AAAA", None, "12.0"),
        (2, "Air One", "France", "A320", "F-AAAA", "77", "12"),        # same airline+registration, lower row_id wins
        (3, "Air One", "France", "C172", None, None, "n/a"),
        (9, "Air One", "France", "C172", "  ", None, None),          # blank registration -> keyed by type
        (4, "nan", "France", "B738", "X", None, "1"),                # blank airline -> dropped
        (6, "Air Two", "Spain", "None", "Y", None, "1"),              # blank type -> dropped
        (7, "air one", "France", "C172", None, None, "1,204"),        # different case, kept
    ]
    now = dt.datetime(2025, 6, 1, 8, 0, 0, 900000)
    out = clean.clean_fleet(raw_rows(spark, rows), now=now).orderBy("row_id").collect()
    assert [r.row_id for r in out] == [2, 3, 7]
    assert out[0].airline_name == "Air One" and out[0].total_fleet_size == 12 and out[0].msn == "77"
    assert out[1].registration is None and out[1].total_fleet_size is None
    assert {r.cleaned_at for r in out} == {dt.datetime(2025, 6, 1, 8, 0, 0)}


def test_cleaning_is_idempotent_and_partition_independent(spark):
    rows = [(i, f" Op{i % 7} ", "Chile", f"T{i % 5}", None if i % 3 else f"R{i % 11}", None, str(i % 9))
            for i in range(1, 400)]
    raw = raw_rows(spark, rows)
    now = dt.datetime(2025, 1, 1)
    once = clean.clean_fleet(raw, now=now)
    again_input = once.select(
        "row_id", F.col("airline_name").alias("operator"), F.col("country").alias("nation"),
        F.col("aircraft_type").alias("aircraft"), F.col("registration").alias("tail_number"),
        F.col("msn").alias("serial"), F.col("total_fleet_size").cast("string").alias("fleet_size"))
    twice = clean.clean_fleet(again_input, now=now)
    shuffled = clean.clean_fleet(raw.repartition(13, "aircraft"), now=now)
    a = sorted(map(tuple, once.collect()))
    assert a == sorted(map(tuple, twice.collect()))
    assert a == sorted(map(tuple, shuffled.collect()))


def test_dedup_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(300):
        rows.append((rnd.randrange(10_000), rnd.choice(["A", "B", "C"]), "X", rnd.choice(["T1", "T2"]),
                     rnd.choice([None, "R1", "R2", "R3"]), None, None))
    uniq = {r[0]: r for r in rows}
    rows = list(uniq.values())
    got = {r.row_id for r in clean.dedup_fleet(clean.tidy_fleet_rows(clean.conform_columns(raw_rows(spark, rows)))).collect()}
    best = {}
    for r in rows:
        key = (r[1], r[4] is not None, r[4] if r[4] is not None else r[3])
        best[key] = min(best.get(key, r[0]), r[0])
    assert got == set(best.values())
