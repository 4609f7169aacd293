"""Queries with equivalent SQL are compared with it on the sf0.01 tables."""

import math

import duckdb
import pytest

from fleetscope.plans import queries
from fleetscope.plans.oracles import ORACLE_SQL
from fleetscope.sources.tables import TABLE_NAMES


def normalise(rows):
    def cell(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 9)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/sf0.01/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_equivalent_sql(spark, duck, data_root, name):
    df = getattr(queries, name)(spark, f"{data_root}/sf0.01")
    want = duck.execute(ORACLE_SQL[name]).fetchall()
    cols = [d[0] for d in duck.description]
    assert cols == df.columns
    assert normalise(df.collect()) == normalise(want)
