"""Report views over the sf0.01 enriched fleet, checked against plain Python on the same rows."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from fleetscope.operators import airlines, reports
from fleetscope.plans.workload import FleetWorkload


def half_up(num, den, places):
    q = Decimal(num) / Decimal(den)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def enriched_rows(spark, data_root):
    w = FleetWorkload(spark, f"{data_root}/sf0.01", as_of_year=2025)
    return w, [r.asDict() for r in w.enriched.collect()]


def test_modernity_by_airline_and_score(spark, enriched_rows):
    w, rows = enriched_rows
    groups = {}
    for r in rows:
        y = r["entry_year"]
        if y is None or not 1900 <= y <= 2025:
            continue
        g = groups.setdefault((r["airline_name"], r["region"], r["country"]), [])
        g.append(y)
    want = {}
    for key, ys in groups.items():
        n = len(ys)
        c15 = sum(1 for y in ys if y >= 2015)
        c10 = sum(1 for y in ys if y >= 2010)
        want[key] = (n, half_up(sum(ys), n, 4), c15, half_up(100 * c15, n, 2), c10, half_up(100 * c10, n, 2))
    got = {(r.airline_name, r.region, r.country): (r.aircraft_count, r.avg_entry_year, r.modern_count_2015,
                                                    r.pct_modern_2015, r.modern_count_2010, r.pct_modern_2010)
           for r in w.by_airline.collect()}
    assert got == want
    scores = {(r.airline_name, r.region, r.country): r.modernity_score for r in w.score_by_airline.collect()}
    want_scores = {k: float((Decimal(str(v[3])) + Decimal(str(v[5])) / 2).quantize(Decimal("0.01"), ROUND_HALF_UP))
                   for k, v in want.items() if v[0] >= 10}
    assert scores == want_scores


def test_airline_features(spark, enriched_rows):
    w, rows = enriched_rows
    import re

    def strip(s):
        return None if s is None else re.sub(r"^\s+|\s+$", "", s)

    per = {}
    for r in rows:
        a, c, g = strip(r["airline_name"]), strip(r["country"]), strip(r["region"])
        if r["entry_year"] is None or not c or not g or a is None:
            continue
        per.setdefault(a, []).append((r["registration"] is None, r["row_id"], g or "", c, r["entry_year"],
                                      r["aircraft_type"]))
    got = {r.airline_name: r for r in airlines.airline_features(w.enriched).collect()}
    assert set(got) == set(per)
    for a, items in per.items():
        first = min(items)
        f = got[a]
        ys = [i[4] for i in items]
        assert (f.country, f.region) == (first[3], first[2])
        assert f.fleet_size == len(items)
        assert f.diversity_score == len({i[5] for i in items if i[5] is not None})
        assert f.modern_count_2015 == sum(1 for y in ys if y >= 2015)
        assert abs(f.avg_entry_year - sum(ys) / len(ys)) < 1e-9
        assert f.modernity_index == min(max(f.pct_modern_2015 / 100, 0.0), 1.0)


def test_region_and_category_counts(spark, enriched_rows):
    w, rows = enriched_rows
    dated = [r for r in rows if r["entry_year"] is not None and 1900 <= r["entry_year"] <= 2025]
    by_region = {}
    for r in dated:
        by_region[r["region"]] = by_region.get(r["region"], 0) + 1
    assert {r.region: r.aircraft_count for r in w.by_region.collect()} == by_region
    total = sum(r.aircraft_count for r in reports.modernity_by_category(w.base).collect())
    assert total == len(dated)
