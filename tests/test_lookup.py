"""The type lookup from designators to names and years, on made-up types with stored responses of every kind."""

import json

import pytest

from fleetscope.operators import lookup

TIME = "2025-01-0{} 00:00:00"


@pytest.fixture(scope="module")
def clean(spark):
    types = ["A320", "A320", "B738", "C172", "AT76", "MD11", "ZZ9", "EC35", "ec35", "P28A", "MA60", None]
    return spark.createDataFrame([(t,) for t in types], "aircraft_type string")


@pytest.fixture(scope="module")
def exclusions(spark):
    return spark.createDataFrame([(" Ec35 ", "test"), (None, None), ("NONE", None)], "aircraft_type string, reason string")


@pytest.fixture(scope="module")
def patches(spark):
    rows = [(3, "A320", "later name"), (1, " A320 ", " Airbus A320 "), (2, "B738", "nan"), (4, "B738", " "), (5, None, "x"), (6, "P28A", "My Piper")]
    return spark.createDataFrame(rows, "row_id long, aircraft_type string, model_name_manual string")


@pytest.fixture(scope="module")
def resolution(spark, clean, exclusions, patches):
    named = lambda rows, column: spark.createDataFrame(rows, f"aircraft_type string, {column} string")
    names = lookup.source_names(
        lookup.clean_patch(patches), named([("A320", "not used"), ("B738", "Boeing 737-800 (winglets)")], "model_name_json"),
        named([("C172", "Cessna 172"), ("B738", "not used")], "model_name_openflights"), named([("AT76", "ATR 72"), ("MD11", "MD-11")], "model_name_wikipedia"))
    types = lookup.lookup_types(clean, exclusions).where("aircraft_type not in ('P28A', 'MA60')")
    cache = spark.createDataFrame([(1, "Airbus A320", 1900, "old"), (5, "Airbus A320", 1988, "wikidata:P606"), (6, "Cessna 172", None, None)],
                                  "row_id long, model_name_norm string, entry_year int, source string")
    hits = lambda *ids: json.dumps({"search": [{"id": i} for i in ids]})
    entity = lambda key, claims, title=None: json.dumps({"entities": {key: {
        "claims": {p: [{"mainsnak": {"datavalue": {"value": {"time": t}}} if t else {}}] for p, t in claims.items()}, "sitelinks": {"enwiki": {"title": title}} if title else {}}}})
    responses = [
        ("search", "Boeing 737-800 (winglets)", 503, "busy"), ("search", "Boeing 737-800", 200, hits()), ("search", "Boeing 737 800", 200, hits("Q1", "Q9")),
        ("entity", "Q1", 200, entity("Q1", {"P606": None, "P729": "+1998-01-01T00:00:00Z", "P571": "+1990-00-00T00:00:00Z"})),
        ("search", "Cessna 172", 503, "busy"), ("search", "Cessna 172", 200, hits("Q2")), ("entity", "Q2", 200, entity("Q2", {"P606": "+1812-01-01"}, "Cessna 172 Skyhawk")),
        ("summary", "Cessna_172_Skyhawk", 200, json.dumps({"extract": "It first flew in 1955 and was INTRODUCED in 1956, after 1950."})),
        ("search", "ATR 72", 200, hits("Q3")), ("entity", "Q3", 503, "busy"),
    ]
    stored = spark.createDataFrame([(i, *r, TIME.format(1 + i % 9)) for i, r in enumerate(responses)], "response_id long, endpoint string, request_key string, http_status int, body string, fetched_at string")
    stored = stored.withColumn("fetched_at", stored["fetched_at"].cast("timestamp"))
    stored.createOrReplaceTempView("stored_responses")
    named_types = lookup.type_model_names(types, names)
    lookup.resolve_types(named_types, cache.limit(0), stored).createOrReplaceTempView("without_cache")
    return lookup.resolve_types(named_types, cache, stored).persist()


def rows(df, *columns):
    return {r[0]: tuple(r)[1:] for r in (df.select(*columns) if columns else df).collect()}


def test_types_to_look_up(clean, exclusions):
    assert set(rows(lookup.lookup_types(clean, exclusions))) == {"A320", "B738", "C172", "AT76", "MD11", "ZZ9", "P28A", "MA60"}
    assert set(rows(lookup.lookup_types(clean))) == {"A320", "B738", "C172", "AT76", "MD11", "ZZ9", "P28A", "MA60", "EC35", "ec35"}


def test_patches(clean, patches):
    assert rows(lookup.clean_patch(patches)) == {"A320": ("Airbus A320",), "P28A": ("My Piper",)}
    made = lookup.autogen_patch(clean)
    assert rows(made) == {"P28A": ("Piper PA-28",), "MA60": ("Xian MA60",)}
    # The last manual entry wins over earlier ones and over generated names.
    assert rows(lookup.merge_patches(made, patches)) == {"A320": ("later name",), "B738": ("nan",), "P28A": ("My Piper",), "MA60": ("Xian MA60",)}


def test_every_way_to_a_year(resolution):
    assert rows(lookup.type_entry_years(resolution), "aircraft_type", "model_name", "entry_year", "source", "status") == {
        "A320": ("Airbus A320", 1988, "wikidata:P606", "cache_hit"), "B738": ("Boeing 737-800 (winglets)", 1998, "wikidata:P729", "found"),
        "C172": ("Cessna 172", 1956, "wikipedia:lead", "wiki_lead"), "AT76": ("ATR 72", None, None, "qid_no_year"),
        "MD11": ("MD-11", None, None, "no_qid"), "ZZ9": (None, None, None, "no_model")}


def test_steps_of_the_lookup(resolution):
    assert rows(lookup.year_cache_hits(resolution)) == {"A320": ("Airbus A320", 1988, "wikidata:P606")}
    texts = sorted((r["aircraft_type"], r["position"], r["query"]) for r in lookup.search_candidates(resolution).collect())
    assert texts == [("AT76", 1, "ATR 72"), ("B738", 1, "Boeing 737-800 (winglets)"), ("B738", 2, "Boeing 737-800"), ("B738", 3, "Boeing 737 800"), ("C172", 1, "Cessna 172"), ("MD11", 1, "MD-11")]
    assert rows(lookup.entity_matches(resolution)) == {"B738": ("Q1", "Boeing 737 800"), "C172": ("Q2", "Cessna 172"), "AT76": ("Q3", "ATR 72")}
    assert rows(lookup.entity_years(resolution)) == {"B738": ("Q1", 1998, "P729", None), "C172": ("Q2", None, None, "Cessna 172 Skyhawk"), "AT76": ("Q3", None, None, None)}
    assert rows(lookup.summary_years(resolution)) == {"C172": ("Cessna 172 Skyhawk", 1956)}


def test_counters_include_lookups_that_only_failed(resolution):
    # B738 has a search text, AT76 an entity, whose every stored response failed; the one of C172 succeeded later.
    assert lookup.enrichment_stats(resolution).first().asDict() == {
        "types": 6, "with_year": 3, "coverage": 0.5, "found": 2, "cache_hits": 1, "no_model": 1, "no_qid": 1, "qid_ok_no_year": 2, "wiki_lead_hits": 1, "errors": 2}


def test_cache_after_the_run(spark, resolution):
    cache = spark.createDataFrame([(1, "Airbus A320", 1988, "a"), (2, "Cessna 172", None, None), (3, "Old", 1950, "b")], "row_id long, model_name_norm string, entry_year int, source string")
    assert rows(lookup.year_cache_upsert(cache, lookup.type_entry_years(resolution))) == {
        "Airbus A320": (1988, "a"), "Old": (1950, "b"), "Boeing 737-800": (1998, "wikidata:P729"), "Cessna 172": (1956, "wikipedia:lead")}


def test_cached_years_are_compared_with_the_lookups(spark, resolution, clean):
    hits = spark.createDataFrame([("B738", "x", 1998, "a"), ("C172", "y", 1955, "b"), ("A320", "z", 1988, "c")], "aircraft_type string, model_name_norm string, entry_year int, source string")
    got = rows(lookup.recheck_cached_years(hits, lookup.type_entry_years(spark.table("without_cache")), clean), "aircraft_type", "cached_year", "found_year", "found_source", "verdict", "aircraft_rows")
    assert got == {"B738": (1998, 1998, "wikidata:P729", "same", 1), "C172": (1955, 1956, "wikipedia:lead", "different", 1), "A320": (1988, None, None, "unconfirmed", 2)}


def test_next_lookups(spark, resolution, clean):
    responses = spark.table("stored_responses")
    fetch = lambda r: sorted(map(tuple, lookup.lookups_to_fetch(resolution, r, clean).collect()))
    assert fetch(responses) == [("entity", "Q3", 1, 1, True), ("search", "MD-11", 1, 1, False)]
    # Without the page's summary that type waits too, unless the page is known to be missing.
    assert fetch(responses.where("endpoint != 'summary'"))[2:] == [("summary", "Cessna_172_Skyhawk", 1, 1, False)]
    gone = responses.withColumn("http_status", responses["http_status"] * 0 + 404).where("endpoint = 'summary'")
    assert fetch(responses.where("endpoint != 'summary'").unionByName(gone)) == fetch(responses)
