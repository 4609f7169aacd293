import json

from fleetscope.sources import designators, sinks


def test_designator_lists(spark):
    good = json.dumps([
        {"icaoCode": " b738 ", "description": " Boeing 737-800 "},
        {"icaoCode": "B738-X", "description": "bad code"},
        {"icaoCode": "A320", "description": None},
        7,
        {"icaoCode": "A320", "description": "Airbus A320", "extra": 1},
    ])
    later = json.dumps([{"icaoCode": "B738", "description": "Later name"}, {"icaoCode": "E190", "description": "E-Jet"}])
    truncated = '[{"icaoCode": "ZZZZ", "description": "cut'  # made-up truncated download
    df = spark.createDataFrame([(1, good), (2, later), (3, truncated)], "list_id long, body string")
    got = {r.aircraft_type: r.model_name_json for r in designators.designator_names(df).collect()}
    assert got == {"B738": "Boeing 737-800", "A320": "Airbus A320", "E190": "E-Jet"}


def test_feed_lines(spark):
    lines = [
        (1, '"Boeing 737-800","738","B738"'),
        (2, '"Name, with comma ""quoted""",\\N,"A320"'),
        (3, '"Two fields only","XYZ"'),
        (4, ''),
        (5, '"Missing icao","ABC",\\N'),
        (6, '"Second B738","738","B738"'),
        (7, '\\N,"E90","E190"'),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = {r.aircraft_type: (r.model_name_openflights, r.iata_code) for r in designators.feed_names(df).collect()}
    assert got == {"B738": ("Boeing 737-800", "738"), "A320": ('Name, with comma "quoted"', None),
                   "E190": (None, "E90")}


def test_page_tables_pick_first_usable_page_and_largest_table(spark):
    small = "<table><tr><th>ICAO code</th><th>Model</th></tr><tr><td>A320</td><td>Airbus A320</td></tr></table>"
    large = ("<table><tr><th>Designator</th><th>Type name</th></tr>"
             "<tr><td>B738<sup>[1]</sup></td><td>Boeing 737</td></tr>"
             "<tr><td>E190</td><td><a href='#'>Embraer</a> E190</td></tr>"
             "<tr><td>c172</td><td>Cessna</td></tr>"
             "<tr><td> A388 </td><td>Airbus A380 &amp; co</td></tr>"
             "<tr><td>E190</td><td>Second</td></tr></table>")
    no_code = "<table><tr><th>Operator</th><th>Remarks</th></tr><tr><td>X</td><td>Y</td></tr></table>"
    later = "<table><tr><th>ICAO</th><th>Aircraft</th></tr><tr><td>ZZZ1</td><td>Later</td></tr></table>"
    pages = [(1, "u1", "<p>no table</p>"), (2, "u2", no_code), (3, "u3", small + large), (4, "u4", later)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.aircraft_type: r.model_name_wikipedia for r in designators.page_designator_names(df).collect()}
    assert got == {"E190": "Embraer E190", "A388": "Airbus A380 & co"}


def test_page_tables_tie_goes_to_earlier_table(spark):
    first = "<table><tr><th>ICAO</th><th>Name</th></tr><tr><td>A320</td><td>One</td></tr></table>"
    second = "<table><tr><th>ICAO</th><th>Name</th></tr><tr><td>B738</td><td>Two</td></tr></table>"
    df = spark.createDataFrame([(1, "u", first + second)], "page_id long, url string, html string")
    got = {r.aircraft_type: r.model_name_wikipedia for r in designators.page_designator_names(df).collect()}
    assert got == {"A320": "One"}


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([("a,b", 1.5, None), ('q"uote', None, ""), ("x", 2.0, "y")],
                               "label string, value double, note string")
    path = f"{scratch}/out.csv"
    sinks.write_csv_table(df, path, single_file=True)
    back = sinks.read_csv_table(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_designator_lists_must_be_whole_arrays_of_objects(spark):
    # Made-up payloads.
    entry = lambda code: json.dumps({"icaoCode": code, "description": "Name"})
    bodies = [f"\n [{entry('AAA1')}]", f"[{entry('BBB1')}] trailing", json.dumps([entry("CCC1")]), entry("DDD1"), "null"]
    df = spark.createDataFrame(list(enumerate(bodies)), "list_id long, body string")
    assert [r.aircraft_type for r in designators.designator_names(df).collect()] == ["AAA1"]


def test_quoted_missing_mark_is_text(spark):
    df = spark.createDataFrame([(1, '"\\N","a,\\N,b","AAA1"'), (2, '\\N,\\N,"AAA2"')], "line_no long, line string")
    got = {r.aircraft_type: (r.model_name_openflights, r.iata_code) for r in designators.feed_names(df).collect()}
    assert got == {"AAA1": ("\\N", "a,\\N,b"), "AAA2": (None, None)}


def test_page_cells_without_closing_tags_and_with_character_references(spark):
    page = "<table><tr><th>ICAO<th>Model</tr><tr><td>AAA1<td>Caf&eacute; &#8211; X<tr><td>AAA2</td><td>&lt;b&gt;</td></tr></table>"
    df = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    got = {r.aircraft_type: r.model_name_wikipedia for r in designators.page_designator_names(df).collect()}
    assert got == {"AAA1": "Café – X", "AAA2": "<b>"}
