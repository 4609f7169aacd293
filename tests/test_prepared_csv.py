"""Fleets given as CSV files with the missing-value marks that such files hold."""

import pytest

from fleetscope.operators import airlines
from fleetscope.operators.clean import MissingColumnsError
from fleetscope.plans import jobs


def test_marks_quotes_and_years(spark, tmp_path):
    # Made-up cells: a mark counts with and without quotes, but only if it is the whole cell and in its usual case.
    (tmp_path / "a.csv").write_text('region,airline_name,entry_year,country,note\nEurope,"Air ""One"", Ltd",2015.0,France,x\n"n/a",NA,2015,"NA",\nEurope,"two\nlines", 2010 ,"",y\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("region,airline_name,entry_year,country,note\n<NA>,na,about 2015,Côte,-nan\nAsia,nan air,#N/A,null,1\n", encoding="utf-8")
    got = sorted((tuple(r) for r in jobs.read_prepared_fleet(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted([('Air "One", Ltd', "France", "Europe", 2015, None, None, None), (None, None, None, 2015, None, None, None), ("two\nlines", None, "Europe", 2010, None, None, None),
                          ("na", "Côte", None, None, None, None, None), ("nan air", None, "Asia", None, None, None, None)], key=str)


def test_missing_columns_are_listed(spark, tmp_path):
    (tmp_path / "a.csv").write_text("airline_name,year\nA,2015\n")
    with pytest.raises(MissingColumnsError, match="country, region, entry_year"):
        jobs.read_prepared_fleet(spark, str(tmp_path))


def test_scores_and_segments_are_saved(spark, tmp_path, scratch):
    lines = [f"{n},Air {a},France,Europe,T{n % (a + 1)},R{n},{2000 + (n * a) % 20}" for a in range(12) for n in range(a, a + 5 + a)]
    (tmp_path / "fleet.csv").write_text("row_id,airline_name,country,region,aircraft_type,registration,entry_year\n" + "\n".join(lines) + "\n")
    scores = jobs.score_fleet_csv(spark, str(tmp_path), scratch)
    want = airlines.airline_scores(airlines.airline_features(jobs.read_prepared_fleet(spark, str(tmp_path))))
    assert sorted(map(tuple, scores.collect())) == sorted(map(tuple, want.collect())) and scores.count() == 12
    assert spark.read.parquet(f"{scratch}/airline_clusters").count() == 12
    assert spark.read.schema(jobs.METRICS_SCHEMA).json(f"{scratch}/metrics").first()["k"] == list(range(1, 10))
