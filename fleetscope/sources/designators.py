"""Designator-to-name sources: JSON lists, a headerless CSV feed and stored HTML pages.

Each source is a stored table of raw payloads, parsed by Spark SQL functions
(HTML character references by a pandas function), so every payload is handled by the executor that holds it and no
payload passes through the driver.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.text import strip_ws

# A designator as accepted from the lists and pages: 3 or 4 upper-case letters or digits.
DESIGNATOR_PATTERN = r"^[A-Z0-9]{3,4}$"


def designator_names(lists: DataFrame) -> DataFrame:
    """First valid (code, description) entry per designator over the downloaded JSON lists.

    A body that is not a JSON array yields nothing; non-object elements are
    skipped. Codes are trimmed and upper-cased, descriptions trimmed, and an
    entry needs a non-empty description and a code of 3-4 letters or digits.
    Earlier lists win, then earlier positions within a list.
    """
    # The parser ignores what follows a value, so the body is parsed as a member, where nothing may follow it.
    body = F.try_parse_json(F.concat(F.lit('{"body":'), "body", F.lit("}")))
    elements = lists.select("list_id", F.posexplode(F.try_variant_get(body, "$.body", "array<variant>")).alias("pos", "element"))
    text = lambda path: strip_ws(F.try_variant_get("element", path, "string"))
    entries = elements.where(F.schema_of_variant("element").startswith("OBJECT")).select(
        "list_id", "pos", F.upper(text("$.icaoCode")).alias("code"), text("$.description").alias("name"),
    ).where(
        F.col("code").rlike(DESIGNATOR_PATTERN) & F.col("name").isNotNull() & (F.col("name") != "")
    )
    return entries.groupBy(F.col("code").alias("aircraft_type")).agg(
        F.min_by("name", F.struct("list_id", "pos")).alias("model_name_json")
    )


# Quoted fields and doubled quotes inside quotes. An unquoted \N is a missing field; a quoted one is text.
MISSING = "\x01"
FEED_CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": MISSING, "emptyValue": ""}
UNQUOTED_MISSING = r'(?<=^|,)\s*\\N\s*(?=,|$)(?=(?:[^"]*"[^"]*")*[^"]*$)'


def feed_names(feed_lines: DataFrame) -> DataFrame:
    """First line per ICAO code of the headerless ``"name","iata","icao"`` planes feed."""
    parsed = feed_lines.where(strip_ws("line") != "").select(
        "line_no",
        F.from_csv(F.regexp_replace("line", UNQUOTED_MISSING, MISSING), "name string, iata string, icao string", FEED_CSV_OPTIONS).alias("f"),
    )
    rows = parsed.select(
        "line_no",
        strip_ws("f.name").alias("name"),
        strip_ws("f.iata").alias("iata"),
        strip_ws("f.icao").alias("icao"),
    ).where(F.col("icao").isNotNull() & (F.col("icao") != ""))
    return rows.groupBy(F.col("icao").alias("aircraft_type")).agg(
        F.min_by(F.struct("name", "iata"), "line_no").alias("w")
    ).select(
        "aircraft_type",
        F.col("w.name").alias("model_name_openflights"),
        F.col("w.iata").alias("iata_code"),
    )


def _cell_markup(c):
    """An HTML cell without its tags; a line break becomes a space."""
    return F.regexp_replace(F.regexp_replace(c, r"(?is)<br\s*/?>", " "), r"(?s)<[^>]*>", "")


@F.pandas_udf(T.ArrayType(T.StringType()))
def _plain_text(rows: pd.Series) -> pd.Series:
    """Cells with their character references resolved."""
    return rows.map(lambda cells: [html.unescape(c) for c in cells])


def html_table_cells(pages: DataFrame) -> DataFrame:
    """One row per table row of every stored page: page_id, table_no, row_no and cell texts."""
    tables = pages.select(
        "page_id",
        F.posexplode(F.regexp_extract_all("html", F.lit(r"(?is)<table\b.*?</table>"), 0)).alias("table_no", "table"),
    )
    rows = tables.select(
        "page_id", "table_no",
        F.posexplode(F.regexp_extract_all("table", F.lit(r"(?is)<tr\b.*?(?=<tr\b|</tr>|</table>)"), 0)).alias("row_no", "tr"),
    )
    return rows.select(
        "page_id", "table_no", "row_no",
        # A cell ends at its closing tag, at the next cell or with its row.
        F.transform(_plain_text(F.transform(
            F.regexp_extract_all("tr", F.lit(r"(?is)<t[hd]\b[^>]*>(.*?)(?=</?t[hd]\b|$)"), 1), _cell_markup)), strip_ws).alias("cells"),
    )


def page_designator_names(pages: DataFrame) -> DataFrame:
    """Designator pairs of the largest usable table on the first page that has one.

    Headers are the first-row cell texts, trimmed and lower-cased. The code
    column is the first header containing ``icao`` or ``designator``; the model
    column is the first other header containing ``aircraft``, ``model``,
    ``type`` or ``name``. Codes must already be 3-4 upper-case letters or digits.
    """
    cells = html_table_cells(pages)
    headers = cells.where(F.col("row_no") == 0).select(
        "page_id", "table_no", F.transform("cells", lambda h: F.lower(strip_ws(h))).alias("h")
    )
    code_idx = F.array_position(
        F.transform("h", lambda x: x.contains("icao") | x.contains("designator")), True
    )
    headers = headers.withColumn("code_idx", code_idx.cast("int"))
    model_candidates = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size("h"), F.lit(1))),
        lambda i: (i != F.col("code_idx")) & F.element_at("h", i).rlike("aircraft|model|type|name"),
    )
    headers = headers.withColumn("model_idx", F.element_at(model_candidates, 1)).where(
        (F.col("code_idx") > 0) & F.col("model_idx").isNotNull() & (F.size("h") > 0)
    )
    body = cells.where(F.col("row_no") > 0).join(headers, ["page_id", "table_no"])
    pairs = body.select(
        "page_id", "table_no", "row_no",
        F.try_element_at("cells", F.col("code_idx")).alias("code"),
        F.try_element_at("cells", F.col("model_idx")).alias("name"),
    ).where(F.col("code").rlike(DESIGNATOR_PATTERN) & F.col("name").isNotNull() & (F.col("name") != ""))
    first_per_code = pairs.groupBy("page_id", "table_no", "code").agg(F.min_by("name", "row_no").alias("name"))
    sizes = first_per_code.groupBy("page_id", "table_no").agg(F.count("*").alias("pairs"))
    # Pages in page_id order; within the first usable page, most pairs then earliest table.
    best = sizes.agg(
        F.min_by(F.struct("page_id", "table_no"), F.struct("page_id", -F.col("pairs"), "table_no")).alias("b")
    ).select("b.page_id", "b.table_no")
    return first_per_code.join(best, ["page_id", "table_no"]).select(
        F.col("code").alias("aircraft_type"), F.col("name").alias("model_name_wikipedia")
    )



# Equivalent SQL (DuckDB) for the JSON designator lists.
DESIGNATOR_NAMES_SQL = r"""
WITH elements AS (
  SELECT list_id, i, json_extract(body, '$[' || i || ']') AS el
  FROM (SELECT list_id, body,
          unnest(range(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                            THEN CAST(json_array_length(body) AS BIGINT) ELSE 0 END)) AS i
        FROM designator_lists)
),
entries AS (
  SELECT list_id, i,
    upper(regexp_replace(json_extract_string(el, '$.icaoCode'), '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g')) AS code,
    regexp_replace(json_extract_string(el, '$.description'), '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS name
  FROM elements WHERE json_type(el) = 'OBJECT'
)
SELECT code AS aircraft_type, arg_min(name, list_id * 1000000000 + i) AS model_name_json
FROM entries
WHERE regexp_full_match(code, '[A-Z0-9]{3,4}') AND name IS NOT NULL AND name <> ''
GROUP BY code
"""

# Equivalent SQL (DuckDB) for the planes feed: RFC 4180 fields split with a
# regular expression, quotes removed, doubled quotes undone, \N as missing.
FEED_NAMES_SQL = r"""
WITH parsed AS (
  SELECT line_no, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS f
  FROM feed_lines
  WHERE regexp_replace(line, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') <> ''
),
raw AS (
  SELECT line_no, f[1] AS f1, f[2] AS f2, f[3] AS f3 FROM parsed WHERE len(f) >= 3
),
unquoted AS (
  SELECT line_no,
    CASE WHEN f1 = '\N' THEN NULL WHEN starts_with(f1, '"') THEN replace(f1[2:-2], '""', '"') ELSE f1 END AS name,
    CASE WHEN f2 = '\N' THEN NULL WHEN starts_with(f2, '"') THEN replace(f2[2:-2], '""', '"') ELSE f2 END AS iata,
    CASE WHEN f3 = '\N' THEN NULL WHEN starts_with(f3, '"') THEN replace(f3[2:-2], '""', '"') ELSE f3 END AS icao
  FROM raw
),
trimmed AS (
  SELECT line_no,
    regexp_replace(name, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS name,
    regexp_replace(iata, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS iata,
    regexp_replace(icao, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS icao
  FROM unquoted
)
SELECT icao AS aircraft_type, name AS model_name_openflights, iata AS iata_code
FROM trimmed
WHERE icao IS NOT NULL AND icao <> ''
QUALIFY row_number() OVER (PARTITION BY icao ORDER BY line_no) = 1
"""

# Equivalent SQL (DuckDB) for the stored pages: tables, rows and cells cut out
# with the same patterns, the header rules applied per table.
PAGE_DESIGNATOR_NAMES_SQL = r"""
WITH tables AS (
  SELECT page_id, unnest(t) AS tab, generate_subscripts(t, 1) - 1 AS table_no
  FROM (SELECT page_id, regexp_extract_all(html, '(?is)<table\b.*?</table>') AS t FROM designator_pages)
),
trs AS (
  SELECT page_id, table_no, unnest(r) AS tr, generate_subscripts(r, 1) - 1 AS row_no
  FROM (SELECT page_id, table_no, regexp_extract_all(tab, '(?is)<tr\b.*?</tr>') AS r FROM tables)
),
cells AS (
  SELECT page_id, table_no, row_no, unnest(c) AS raw, generate_subscripts(c, 1) AS i
  FROM (SELECT page_id, table_no, row_no, regexp_extract_all(tr, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1) AS c FROM trs)
),
texts AS (
  SELECT page_id, table_no, row_no, i,
    regexp_replace(
      replace(replace(replace(replace(replace(replace(
        regexp_replace(regexp_replace(raw, '(?is)<br\s*/?>', ' ', 'g'), '(?s)<[^>]*>', '', 'g'),
        '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
      '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS txt
  FROM cells
),
heads AS (
  SELECT page_id, table_no, i, lower(txt) AS h FROM texts WHERE row_no = 0
),
code_col AS (
  SELECT page_id, table_no, min(i) AS code_idx FROM heads
  WHERE contains(h, 'icao') OR contains(h, 'designator') GROUP BY page_id, table_no
),
model_col AS (
  SELECT h.page_id, h.table_no, min(h.i) AS model_idx
  FROM heads h JOIN code_col c ON h.page_id = c.page_id AND h.table_no = c.table_no
  WHERE h.i <> c.code_idx AND regexp_matches(h.h, 'aircraft|model|type|name')
  GROUP BY h.page_id, h.table_no
),
pairs AS (
  SELECT t1.page_id, t1.table_no, t1.row_no, t1.txt AS code, t2.txt AS name
  FROM code_col c JOIN model_col m ON c.page_id = m.page_id AND c.table_no = m.table_no
  JOIN texts t1 ON t1.page_id = c.page_id AND t1.table_no = c.table_no AND t1.i = c.code_idx AND t1.row_no > 0
  JOIN texts t2 ON t2.page_id = c.page_id AND t2.table_no = c.table_no AND t2.row_no = t1.row_no AND t2.i = m.model_idx
  WHERE regexp_full_match(t1.txt, '[A-Z0-9]{3,4}') AND t2.txt IS NOT NULL AND t2.txt <> ''
),
firsts AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY page_id, table_no, code ORDER BY row_no) = 1
),
best AS (
  SELECT page_id, table_no FROM (SELECT page_id, table_no, count(*) AS n FROM firsts GROUP BY page_id, table_no)
  ORDER BY page_id, n DESC, table_no LIMIT 1
)
SELECT f.code AS aircraft_type, f.name AS model_name_wikipedia
FROM firsts f JOIN best b ON f.page_id = b.page_id AND f.table_no = b.table_no
"""
