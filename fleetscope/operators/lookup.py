"""Type lookup: from fleet designators to model names, entry years and provenance.

The expensive work runs on distinct designators, never on aircraft rows:
the fleet is reduced to its distinct types first, exclusions are removed,
and every source (patch, JSON lists, feed, pages, year cache, stored search,
entity and summary responses) is joined on that small key set. Each type
resolves on its own, so years found for one type never leak into another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.rules import announced_year_patterns, autogen_model_name, first_match
from fleetscope.functions.text import extract_year, normalize_model_name, strip_ws

ENTITY_YEAR_PROPERTIES = ("P606", "P729", "P571")  # first flight, service entry, inception


def lookup_types(clean: DataFrame, exclusions: DataFrame | None = None) -> DataFrame:
    """Distinct fleet designators to look up, minus the exclusion list (case ignored)."""
    types = clean.select("aircraft_type").where(F.col("aircraft_type").isNotNull()).distinct()
    if exclusions is None or not exclusions.columns:
        return types
    key_col = "aircraft_type" if "aircraft_type" in exclusions.columns else exclusions.columns[0]
    excluded = exclusions.select(F.upper(strip_ws(F.col(key_col))).alias("_excluded")).where(
        F.col("_excluded").isNotNull()
    ).distinct()
    return types.join(excluded, F.upper(types["aircraft_type"]) == excluded["_excluded"], "left_anti")


def source_names(patch: DataFrame, json_names: DataFrame, feed: DataFrame, pages: DataFrame,
                 exclusions: DataFrame | None = None) -> DataFrame:
    """Name per designator over all name sources, by priority: patch, JSON list, feed, page.

    The four sources are stacked and reduced with one aggregation (no joins).
    The result covers every designator some source knows, minus the exclusion
    list. A type outside this set has no name and so no year, exactly like a
    type missing from the lookup result, so resolving this set gives every
    fleet type its lookup result without first scanning the fleet. Its size
    is bounded by the source tables, not by the fleet.
    """
    stacked = None
    for priority, (label, df, col) in enumerate([
        ("patch", patch, "model_name_manual"), ("list", json_names, "model_name_json"),
        ("feed", feed, "model_name_openflights"), ("page", pages, "model_name_wikipedia"),
    ]):
        part = df.select("aircraft_type", F.col(col).alias("model_name"), F.lit(label).alias("name_source"),
                         F.lit(priority).alias("_priority"))
        stacked = part if stacked is None else stacked.unionByName(part)
    named = F.when(F.col("model_name").isNotNull(), F.col("_priority"))
    names = stacked.groupBy("aircraft_type").agg(
        F.min_by(F.struct("model_name", "name_source"), named).alias("_n")
    ).select("aircraft_type", F.col("_n.model_name").alias("model_name"), F.col("_n.name_source").alias("name_source"))
    return lookup_types(names, exclusions).join(names, "aircraft_type") if exclusions is not None else names


def clean_patch(patches: DataFrame) -> DataFrame:
    """The manual patch with trimmed keys and names, keeping the first entry (lowest row_id) per type."""
    t = strip_ws("aircraft_type")
    m = strip_ws("model_name_manual")
    rows = patches.select("row_id", t.alias("aircraft_type"), m.alias("model_name_manual")).where(
        F.col("aircraft_type").isNotNull() & (F.col("aircraft_type") != "")
        & F.col("model_name_manual").isNotNull() & (F.col("model_name_manual") != "")
        & (F.lower("model_name_manual") != "nan")
    )
    return rows.groupBy("aircraft_type").agg(F.min_by("model_name_manual", "row_id").alias("model_name_manual"))


def autogen_patch(clean: DataFrame) -> DataFrame:
    """Model names guessed from designator prefixes, one row per upper-cased designator with a guess."""
    codes = clean.select(F.upper(strip_ws("aircraft_type")).alias("aircraft_type")).where(
        F.col("aircraft_type").isNotNull()
    ).distinct()
    return codes.select("aircraft_type", autogen_model_name("aircraft_type").alias("model_name_manual")).where(
        F.col("model_name_manual").isNotNull()
    )


def merge_patches(generated: DataFrame, manual: DataFrame) -> DataFrame:
    """Generated rows first, then manual rows in row_id order; the last row per type wins."""

    def tidy(df: DataFrame, priority: int, order) -> DataFrame:
        return df.select(
            strip_ws("aircraft_type").alias("aircraft_type"),
            strip_ws("model_name_manual").alias("model_name_manual"),
            F.struct(F.lit(priority).alias("p"), order.cast("long").alias("o")).alias("_order"),
        ).where(
            F.col("aircraft_type").isNotNull() & (F.col("aircraft_type") != "")
            & F.col("model_name_manual").isNotNull() & (F.col("model_name_manual") != "")
        )

    stacked = tidy(generated, 0, F.lit(0)).unionByName(tidy(manual, 1, F.col("row_id")))
    return stacked.groupBy("aircraft_type").agg(F.max_by("model_name_manual", "_order").alias("model_name_manual"))


NAME_SOURCES = ("patch", "list", "feed", "page")


def type_model_names(types: DataFrame, names: DataFrame) -> DataFrame:
    """A model name per looked-up type from ``source_names``; both null when no source names it."""
    return types.select("aircraft_type").join(names, "aircraft_type", "left").select(
        "aircraft_type", "model_name", "name_source")


def latest_cache_rows(cache: DataFrame) -> DataFrame:
    """The current cache row (highest row_id) per normalised model name."""
    return cache.groupBy("model_name_norm").agg(
        F.max_by(F.struct("entry_year", "source"), "row_id").alias("_c")
    ).select("model_name_norm", F.col("_c.entry_year").alias("cache_year"), F.col("_c.source").alias("cache_source"))


def latest_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Per request key of one endpoint: the latest successful body, and whether every stored try failed."""
    return responses.where(F.col("endpoint") == endpoint).groupBy("request_key").agg(
        F.max_by(F.when(F.col("http_status") == 200, F.col("body")),
                 F.when(F.col("http_status") == 200, F.struct("fetched_at", "response_id"))).alias("body"),
        (F.count_if(F.col("http_status") == 200) == 0).alias("all_failed"),
    )


def _json_at(body: str, path):
    """``get_json_object`` with a per-row path (the entity id is part of the path)."""
    return F.call_function("get_json_object", F.col(body), path)


def search_texts(name, norm):
    """Ordered, distinct, non-empty search texts for a model name and its normalised form."""
    base = strip_ws(name)
    neo = F.when(norm.contains("Airbus") & norm.contains("A330-900"), F.lit("Airbus A330neo"))
    spaced = F.when(norm.contains("Boeing") & norm.contains("-"),
                    strip_ws(F.replace(F.replace(norm, F.lit("-"), F.lit(" ")), F.lit("  "), F.lit(" "))))
    return F.array_distinct(F.filter(F.array(base, norm, neo, spaced), lambda x: x.isNotNull() & (x != "")))


def summary_year(text):
    """Year announced by the first listed phrase found in the text, else its first year."""
    found = [F.regexp_extract(text, f"(?i){p}", 1) for p in announced_year_patterns()]
    phrase_year = F.coalesce(*[F.when(y != "", y.try_cast("int")) for y in found])
    return F.coalesce(phrase_year, extract_year(text))


def resolve_types(names: DataFrame, cache: DataFrame, responses: DataFrame,
                  properties: tuple[str, ...] = ENTITY_YEAR_PROPERTIES) -> DataFrame:
    """Every lookup stage for every named type, as one linear chain of joins over the type table.

    Each step adds columns to the per-type row (cache hit, search texts and the
    first hit, entity claims and title, summary year), so no stage is computed
    twice. The small stored-response tables are aggregated once per endpoint.
    """
    t = names.withColumn("model_name_norm", normalize_model_name("model_name")).withColumn(
        "named", F.col("model_name").isNotNull() & (F.col("model_name_norm") != ""))
    # 1. Year cache, by normalised name.
    t = t.join(latest_cache_rows(cache), "model_name_norm", "left").withColumn(
        "cache_hit", F.col("named") & F.col("cache_year").isNotNull())
    # 2. Search texts in order, each matched to its stored search response.
    t = t.withColumn("candidates", F.when(F.col("named") & ~F.col("cache_hit"),
                                          search_texts(F.col("model_name"), F.col("model_name_norm"))))
    base_cols = [c for c in t.columns]
    search = latest_responses(responses, "search").select(
        F.col("request_key").alias("_query"),
        F.json_array_length(F.get_json_object("body", "$.search")).alias("_n_hits"),
        F.get_json_object("body", "$.search[0].id").alias("_top_id"),
        F.col("all_failed").alias("_search_failed"),
    )
    c = t.select(*base_cols, F.posexplode_outer("candidates").alias("_pos", "_query"))
    c = c.join(search, "_query", "left")
    hit = F.coalesce(F.col("_n_hits") > 0, F.lit(False))
    t = c.groupBy("aircraft_type").agg(
        F.any_value(F.struct(*[c_ for c_ in base_cols if c_ != "aircraft_type"])).alias("_t"),
        F.min_by(F.struct(F.col("_top_id").alias("qid"), F.col("_query").alias("query_used")),
                 F.when(hit, F.col("_pos"))).alias("_m"),
        F.min(F.when(hit, F.col("_pos"))).alias("_hit_pos"),
        F.min(F.when(F.coalesce(F.col("_search_failed"), F.lit(False)), F.col("_pos"))).alias("_fail_pos"),
    ).select("aircraft_type", "_t.*", F.col("_m.qid").alias("qid"), F.col("_m.query_used").alias("query_used"),
             "_hit_pos", "_fail_pos")
    t = t.withColumn("matched", F.col("_hit_pos").isNotNull())
    # 3. Entity claims and English title of the matched entity.
    ent = latest_responses(responses, "entity").select(
        F.col("request_key").alias("qid"), F.col("body").alias("_entity"), F.col("all_failed").alias("_entity_failed"))
    t = t.join(ent, "qid", "left")
    prefix = F.concat(F.lit("$.entities."), F.col("qid"))
    years = [extract_year(_json_at("_entity", F.concat(prefix, F.lit(f".claims.{p}[0].mainsnak.datavalue.value.time"))))
             for p in properties]
    title = strip_ws(_json_at("_entity", F.concat(prefix, F.lit(".sitelinks.enwiki.title"))))
    t = t.withColumns({
        "entity_year": F.when(F.col("matched"), F.coalesce(*years)),
        "property": F.when(F.col("matched"),
                           first_match([(y.isNotNull(), p) for y, p in zip(years, properties)],
                                       F.lit(None).cast("string"))),
        "enwiki_title": F.when(F.col("matched") & (title != ""), title),
    })
    # 4. Page summary, only for matched entities without a year claim.
    t = t.withColumn("needs_summary", F.col("matched") & F.col("entity_year").isNull()
                     & F.col("enwiki_title").isNotNull())
    t = t.withColumn("_summary_key", F.when(F.col("needs_summary"),
                                            F.replace(F.col("enwiki_title"), F.lit(" "), F.lit("_"))))
    summ = latest_responses(responses, "summary").select(
        F.col("request_key").alias("_summary_key"), F.col("body").alias("_summary"))
    t = t.join(summ, "_summary_key", "left")
    text = F.coalesce(strip_ws(F.get_json_object("_summary", "$.extract")), F.lit(""))
    t = t.withColumn("summary_year", F.when(F.col("needs_summary") & F.col("_summary").isNotNull(), summary_year(text)))
    # 5. Status, year and provenance.
    status = first_match([
        (~F.col("named"), "no_model"),
        (F.col("cache_hit"), "cache_hit"),
        (~F.col("matched"), "no_qid"),
        (F.col("entity_year").isNotNull(), "found"),
        (F.col("summary_year").isNotNull(), "wiki_lead"),
    ], "qid_no_year")
    t = t.withColumn("status", status)
    s_ = F.col("status")
    t = t.withColumns({
        "entry_year": F.when(s_ == "cache_hit", F.col("cache_year")).when(s_ == "found", F.col("entity_year"))
        .when(s_ == "wiki_lead", F.col("summary_year")).cast("int"),
        "source": F.when(s_ == "cache_hit", F.col("cache_source"))
        .when(s_ == "found", F.concat(F.lit("wikidata:"), F.col("property")))
        .when(s_ == "wiki_lead", F.lit("wikipedia:lead")),
        # A stored lookup that only ever failed, for a search text or entity the type needed.
        "lookup_error": (F.col("_fail_pos").isNotNull()
                         & (F.col("_hit_pos").isNull() | (F.col("_fail_pos") <= F.col("_hit_pos"))))
        | (F.col("matched") & F.coalesce(F.col("_entity_failed"), F.lit(False))),
        "manufacturer": F.lit(None).cast("string"),
    })
    return t.drop("_entity", "_summary", "_summary_key", "_entity_failed")


def year_cache_hits(resolution: DataFrame) -> DataFrame:
    """Types whose normalised model name has a cached, non-null entry year."""
    return resolution.where(F.col("cache_hit")).select(
        "aircraft_type", "model_name_norm", F.col("cache_year").alias("entry_year"),
        F.col("cache_source").alias("source"))


def search_candidates(resolution: DataFrame) -> DataFrame:
    """Ordered search texts for each named type the cache could not date (positions from 1)."""
    return resolution.where(F.col("candidates").isNotNull()).select(
        "aircraft_type", F.posexplode("candidates").alias("pos", "query")
    ).select("aircraft_type", (F.col("pos") + 1).cast("int").alias("position"), "query")


def entity_matches(resolution: DataFrame) -> DataFrame:
    """The entity each type resolves to: the top hit of its first search text with a non-empty result."""
    return resolution.where(F.col("matched")).select("aircraft_type", "qid", "query_used")


def entity_years(resolution: DataFrame) -> DataFrame:
    """Entry year from the first dated claim of the matched entity, its property, and the English title."""
    return resolution.where(F.col("matched")).select(
        "aircraft_type", "qid", F.col("entity_year").alias("entry_year"), "property", "enwiki_title")


def summary_years(resolution: DataFrame) -> DataFrame:
    """Entry years read from stored page summaries, for matched entities without a year claim."""
    return resolution.where(F.col("needs_summary")).select(
        "aircraft_type", F.col("enwiki_title").alias("title"), F.col("summary_year").alias("entry_year"))


TYPE_ENTRY_COLUMNS = ("aircraft_type", "model_name", "manufacturer", "entry_year", "source", "status")


def type_entry_years(resolution: DataFrame) -> DataFrame:
    """Name, year, provenance and lookup status per type: cache, else entity claim, else page summary."""
    return resolution.select(*TYPE_ENTRY_COLUMNS)


def year_cache_upsert(cache: DataFrame, resolved: DataFrame) -> DataFrame:
    """New cache snapshot: old rows, then years found by entity or summary lookups; last row per key wins.

    New rows follow all old rows, in aircraft_type order. Types without a year
    are never added.
    """
    old = cache.select(
        "model_name_norm", "entry_year", "source",
        F.struct(F.lit(0).alias("p"), F.lit("").alias("o"), F.col("row_id").cast("long").alias("r")).alias("_order"),
    )
    new = resolved.where(F.col("status").isin("found", "wiki_lead") & F.col("entry_year").isNotNull()).select(
        normalize_model_name("model_name").alias("model_name_norm"), "entry_year", "source",
        F.struct(F.lit(1).alias("p"), F.col("aircraft_type").alias("o"), F.lit(0).cast("long").alias("r")).alias("_order"),
    ).where(F.col("model_name_norm") != "")
    return old.unionByName(new).groupBy("model_name_norm").agg(
        F.max_by(F.struct("entry_year", "source"), "_order").alias("_w")
    ).select("model_name_norm", F.col("_w.entry_year").alias("entry_year"), F.col("_w.source").alias("source"))


def enrichment_stats(resolution: DataFrame) -> DataFrame:
    """One row of lookup counters: coverage, cache hits, unnamed, unmatched, undated, summary hits, errors.

    ``errors`` counts types that needed a search or entity response and have
    stored responses for it, none of them successful.
    """
    s = F.col("status")
    return resolution.agg(
        F.count("*").alias("types"),
        F.count("entry_year").alias("with_year"),
        F.coalesce(F.count("entry_year") / F.nullif(F.count("*"), F.lit(0)), F.lit(0.0)).alias("coverage"),
        F.count_if(s.isin("found", "wiki_lead")).alias("found"),
        F.count_if(s == "cache_hit").alias("cache_hits"),
        F.count_if(s == "no_model").alias("no_model"),
        F.count_if(s == "no_qid").alias("no_qid"),
        F.count_if(s.isin("wiki_lead", "qid_no_year")).alias("qid_ok_no_year"),
        F.count_if(s == "wiki_lead").alias("wiki_lead_hits"),
        F.count_if(F.col("lookup_error")).alias("errors"),
    )


def recheck_cached_years(hits: DataFrame, unaided: DataFrame, clean: DataFrame) -> DataFrame:
    """Cached years against those that the stored lookups give without the cache (``unaided``), with the aircraft concerned.

    ``verdict`` is unconfirmed where the lookups give no year, else same or different.
    """
    found = unaided.select("aircraft_type", F.col("entry_year").alias("found_year"), F.col("source").alias("found_source"))
    aircraft = clean.groupBy("aircraft_type").agg(F.count("*").alias("aircraft_rows"))
    verdict = F.when(F.col("found_year").isNull(), "unconfirmed").when(F.col("found_year") == F.col("cached_year"), "same").otherwise("different")
    cached = hits.withColumnsRenamed({"entry_year": "cached_year", "source": "cached_source"})
    return cached.join(found, "aircraft_type").join(aircraft, "aircraft_type").select(
        "aircraft_type", "model_name_norm", "cached_year", "cached_source", "found_year", "found_source", verdict.alias("verdict"), "aircraft_rows")


def lookups_to_fetch(resolution: DataFrame, responses: DataFrame, clean: DataFrame) -> DataFrame:
    """The lookups that undated types wait for, with how many types and aircraft wait and whether one failed before.

    A type waits for its first search text without a good response; once matched, for its entity; and if that gives no
    year but a page title, for the page's summary. A page that was not found needs no second try.
    """
    tried = responses.groupBy("endpoint", "request_key").agg(
        F.max((F.col("http_status") == 200) | ((F.col("endpoint") == "summary") & (F.col("http_status") == 404))).alias("done"))
    texts = search_candidates(resolution).join(entity_matches(resolution), "aircraft_type", "left_anti").select(
        "aircraft_type", F.lit("search").alias("endpoint"), F.col("query").alias("request_key"), "position")
    years = entity_years(resolution)
    entities = years.select("aircraft_type", F.lit("entity").alias("endpoint"), F.col("qid").alias("request_key"), F.lit(0).alias("position"))
    # Without a good response an entity has no title, so only those that were read wait for a summary.
    pages = years.where("entry_year is null and enwiki_title is not null").select(
        "aircraft_type", F.lit("summary").alias("endpoint"), F.replace("enwiki_title", F.lit(" "), F.lit("_")).alias("request_key"), F.lit(1).alias("position"))
    open_ = texts.unionByName(entities).unionByName(pages).join(tried, ["endpoint", "request_key"], "left").where("done is null or not done")
    first = open_.groupBy("aircraft_type").agg(F.min_by(F.struct("endpoint", "request_key", F.col("done").isNotNull().alias("failed_before")), "position").alias("l"))
    aircraft = clean.groupBy("aircraft_type").agg(F.count("*").alias("n"))
    return first.select("aircraft_type", "l.*").join(aircraft, "aircraft_type").groupBy("endpoint", "request_key", "failed_before").agg(
        F.count("*").alias("types"), F.sum("n").alias("aircraft_rows")).select("endpoint", "request_key", "types", "aircraft_rows", "failed_before")


# Equivalent SQL (DuckDB) for the lookup steps that need no payload parsing.
def _with_clean(body: str) -> str:
    from fleetscope.operators.clean import CLEAN_FLEET_SQL_CTE

    return "WITH " + CLEAN_FLEET_SQL_CTE + body


LOOKUP_TYPES_SQL = _with_clean(r"""
SELECT DISTINCT t.aircraft_type FROM clean t
WHERE NOT EXISTS (
  SELECT 1 FROM type_exclusions e
  WHERE upper(regexp_replace(e.aircraft_type, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g'))
        = upper(t.aircraft_type))
""")

CLEAN_PATCH_SQL = r"""
WITH p AS (
  SELECT row_id,
    regexp_replace(aircraft_type, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS aircraft_type,
    regexp_replace(model_name_manual, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS model_name_manual
  FROM type_patches
)
SELECT aircraft_type, arg_min(model_name_manual, row_id) AS model_name_manual
FROM p
WHERE aircraft_type IS NOT NULL AND aircraft_type <> '' AND model_name_manual IS NOT NULL
  AND model_name_manual <> '' AND lower(model_name_manual) <> 'nan'
GROUP BY aircraft_type
"""

AUTOGEN_PATCH_SQL = _with_clean(r"""
, codes AS (
  SELECT DISTINCT upper(regexp_replace(aircraft_type, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g')) AS c
  FROM clean
)
SELECT c AS aircraft_type,
  CASE WHEN starts_with(c, 'P28') THEN 'Piper PA-28'
       WHEN starts_with(c, 'PA3') OR starts_with(c, 'P31') THEN 'Piper PA-31 Navajo'
       WHEN starts_with(c, 'C4') THEN 'Cessna 400 series'
       WHEN starts_with(c, 'BE') THEN 'Beechcraft aircraft'
       WHEN starts_with(c, 'UH') THEN 'Bell helicopter'
       WHEN c = 'MA60' THEN 'Xian MA60' END AS model_name_manual
FROM codes
WHERE starts_with(c, 'P28') OR starts_with(c, 'PA3') OR starts_with(c, 'P31') OR starts_with(c, 'C4')
   OR starts_with(c, 'BE') OR starts_with(c, 'UH') OR c = 'MA60'
""")

MERGE_PATCHES_SQL = r"""
WITH generated AS (""" + AUTOGEN_PATCH_SQL + r"""),
stacked AS (
  SELECT aircraft_type, model_name_manual, 0 AS p, CAST(0 AS BIGINT) AS o FROM generated
  UNION ALL
  SELECT regexp_replace(aircraft_type, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g'),
         regexp_replace(model_name_manual, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g'),
         1, row_id
  FROM type_patches
)
SELECT aircraft_type, model_name_manual FROM stacked
WHERE aircraft_type IS NOT NULL AND aircraft_type <> '' AND model_name_manual IS NOT NULL AND model_name_manual <> ''
QUALIFY row_number() OVER (PARTITION BY aircraft_type ORDER BY p DESC, o DESC) = 1
"""


def _type_model_names_sql() -> str:
    from fleetscope.sources.designators import DESIGNATOR_NAMES_SQL, FEED_NAMES_SQL, PAGE_DESIGNATOR_NAMES_SQL

    return f"""
SELECT t.aircraft_type,
  coalesce(p.n, j.n, f.n, g.n) AS model_name,
  CASE WHEN p.n IS NOT NULL THEN 'patch' WHEN j.n IS NOT NULL THEN 'list'
       WHEN f.n IS NOT NULL THEN 'feed' WHEN g.n IS NOT NULL THEN 'page' END AS name_source
FROM ({LOOKUP_TYPES_SQL}) t
LEFT JOIN (SELECT aircraft_type, model_name_manual AS n FROM ({CLEAN_PATCH_SQL})) p USING (aircraft_type)
LEFT JOIN (SELECT aircraft_type, model_name_json AS n FROM ({DESIGNATOR_NAMES_SQL})) j USING (aircraft_type)
LEFT JOIN (SELECT aircraft_type, model_name_openflights AS n FROM ({FEED_NAMES_SQL})) f USING (aircraft_type)
LEFT JOIN (SELECT aircraft_type, model_name_wikipedia AS n FROM ({PAGE_DESIGNATOR_NAMES_SQL})) g USING (aircraft_type)
"""


# Equivalent SQL (DuckDB): a name per looked-up type, by source priority.
TYPE_MODEL_NAMES_SQL = _type_model_names_sql()

# Equivalent SQL (DuckDB): cached years by normalised model name, newest cache row per key.
YEAR_CACHE_HITS_SQL = r"""
WITH names AS (""" + TYPE_MODEL_NAMES_SQL + r"""),
normed AS (
  SELECT aircraft_type,
    trim(regexp_replace(
      regexp_replace(
        regexp_replace(model_name, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g'),
        '[\s\pZ\x{0b}\x{85}]*\([^)]*\)[\s\pZ\x{0b}\x{85}]*', ' ', 'g'),
      '[\s\pZ\x{0b}\x{85}]+', ' ', 'g')) AS model_name_norm
  FROM names WHERE model_name IS NOT NULL
),
latest AS (
  SELECT model_name_norm, max(row_id) AS last_row FROM year_cache GROUP BY model_name_norm
),
current AS (
  SELECT c.model_name_norm, c.entry_year, c.source FROM year_cache c
  JOIN latest l ON c.model_name_norm = l.model_name_norm AND c.row_id = l.last_row
)
SELECT n.aircraft_type, n.model_name_norm, c.entry_year, c.source
FROM normed n JOIN current c ON n.model_name_norm = c.model_name_norm
WHERE n.model_name_norm <> '' AND c.entry_year IS NOT NULL
"""

_WS = r"[\s\pZ\x{0b}\x{85}]"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _year_sql(x: str) -> str:
    return (f"CASE WHEN regexp_extract(coalesce({x}, ''), '\\b(19[0-9]{{2}}|20[0-9]{{2}})\\b', 1) <> '' "
            f"THEN CAST(regexp_extract(coalesce({x}, ''), '\\b(19[0-9]{{2}}|20[0-9]{{2}})\\b', 1) AS INTEGER) END")


def _latest_sql(endpoint: str) -> str:
    return f"""(SELECT request_key, body FROM api_responses WHERE endpoint = '{endpoint}' AND http_status = 200
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1)"""


def _failed_sql(endpoint: str) -> str:
    return f"""(SELECT request_key FROM api_responses WHERE endpoint = '{endpoint}'
  GROUP BY request_key HAVING count(*) FILTER (WHERE http_status = 200) = 0)"""


def _summary_year_sql(x: str) -> str:
    found = [f"CASE WHEN regexp_extract({x}, '(?i){p}', 1) <> '' THEN CAST(regexp_extract({x}, '(?i){p}', 1) AS INTEGER) END"
             for p in announced_year_patterns()]
    return "coalesce(" + ", ".join(found + [_year_sql(x)]) + ")"


def _entity_path(prop: str) -> str:
    return f"'$.entities.' || m.qid || '.claims.{prop}[0].mainsnak.datavalue.value.time'"


# Equivalent SQL (DuckDB): every lookup stage per looked-up type, as a CTE named "resolved".
TYPE_RESOLUTION_SQL_CTE = f"""
names AS ({TYPE_MODEL_NAMES_SQL}),
normed AS (
  SELECT aircraft_type, model_name,
    coalesce(trim(regexp_replace(regexp_replace({_strip_sql('model_name')},
      '{_WS}*\\([^)]*\\){_WS}*', ' ', 'g'), '{_WS}+', ' ', 'g')), '') AS norm
  FROM names
),
cache_now AS (
  SELECT c.model_name_norm, c.entry_year, c.source FROM year_cache c
  JOIN (SELECT model_name_norm, max(row_id) AS r FROM year_cache GROUP BY model_name_norm) l
    ON c.model_name_norm = l.model_name_norm AND c.row_id = l.r
),
t AS (
  SELECT n.*, n.model_name IS NOT NULL AND n.norm <> '' AS named, c.entry_year AS cache_year, c.source AS cache_source,
    (n.model_name IS NOT NULL AND n.norm <> '') AND c.entry_year IS NOT NULL AS cache_hit
  FROM normed n LEFT JOIN cache_now c ON n.norm = c.model_name_norm
),
cand_raw AS (
  SELECT aircraft_type, 1 AS p, {_strip_sql('model_name')} AS q FROM t WHERE named AND NOT cache_hit
  UNION ALL SELECT aircraft_type, 2, norm FROM t WHERE named AND NOT cache_hit
  UNION ALL SELECT aircraft_type, 3, 'Airbus A330neo' FROM t
    WHERE named AND NOT cache_hit AND contains(norm, 'Airbus') AND contains(norm, 'A330-900')
  UNION ALL SELECT aircraft_type, 4, {_strip_sql("replace(replace(norm, '-', ' '), '  ', ' ')")} FROM t
    WHERE named AND NOT cache_hit AND contains(norm, 'Boeing') AND contains(norm, '-')
),
cand AS (
  SELECT aircraft_type, q, CAST(row_number() OVER (PARTITION BY aircraft_type ORDER BY p) AS INTEGER) AS position
  FROM (SELECT * FROM cand_raw WHERE q IS NOT NULL AND q <> ''
        QUALIFY row_number() OVER (PARTITION BY aircraft_type, q ORDER BY p) = 1)
),
hits AS (
  SELECT c.aircraft_type, c.position, c.q, json_extract_string(s.body, '$.search[0].id') AS qid
  FROM cand c JOIN {_latest_sql('search')} s ON c.q = s.request_key
  WHERE json_valid(s.body) AND coalesce(json_array_length(json_extract(s.body, '$.search')), 0) > 0
),
matches AS (
  SELECT aircraft_type, qid, q AS query_used, position AS hit_pos FROM hits
  QUALIFY row_number() OVER (PARTITION BY aircraft_type ORDER BY position) = 1
),
ent AS (
  SELECT m.aircraft_type, m.qid, m.query_used, m.hit_pos,
    {_year_sql("json_extract_string(e.body, " + _entity_path("P606") + ")")} AS y606,
    {_year_sql("json_extract_string(e.body, " + _entity_path("P729") + ")")} AS y729,
    {_year_sql("json_extract_string(e.body, " + _entity_path("P571") + ")")} AS y571,
    nullif({_strip_sql("json_extract_string(e.body, '$.entities.' || m.qid || '.sitelinks.enwiki.title')")}, '') AS title
  FROM matches m LEFT JOIN {_latest_sql('entity')} e ON m.qid = e.request_key
),
ent2 AS (
  SELECT *, coalesce(y606, y729, y571) AS entity_year,
    CASE WHEN y606 IS NOT NULL THEN 'P606' WHEN y729 IS NOT NULL THEN 'P729' WHEN y571 IS NOT NULL THEN 'P571' END AS property
  FROM ent
),
summ AS (
  SELECT x.aircraft_type, x.title,
    CASE WHEN s.body IS NOT NULL THEN
      {_summary_year_sql("coalesce(" + _strip_sql("json_extract_string(s.body, '$.extract')") + ", '')")} END AS summary_year
  FROM ent2 x LEFT JOIN {_latest_sql('summary')} s ON replace(x.title, ' ', '_') = s.request_key
  WHERE x.entity_year IS NULL AND x.title IS NOT NULL
),
fails AS (
  SELECT c.aircraft_type, min(c.position) AS fail_pos FROM cand c JOIN {_failed_sql('search')} f ON c.q = f.request_key
  GROUP BY c.aircraft_type
),
resolved AS (
  SELECT t.aircraft_type, t.model_name, t.named, t.cache_hit, t.cache_year, t.cache_source,
    e.qid, e.query_used, e.entity_year, e.property, e.title, s.summary_year,
    CASE WHEN NOT t.named THEN 'no_model' WHEN t.cache_hit THEN 'cache_hit' WHEN e.hit_pos IS NULL
         THEN 'no_qid' WHEN e.entity_year IS NOT NULL THEN 'found' WHEN s.summary_year IS NOT NULL THEN 'wiki_lead'
         ELSE 'qid_no_year' END AS status,
    (f.fail_pos IS NOT NULL AND (e.hit_pos IS NULL OR f.fail_pos <= e.hit_pos))
      OR (e.hit_pos IS NOT NULL AND e.qid IN (SELECT request_key FROM {_failed_sql('entity')})) AS lookup_error
  FROM t LEFT JOIN ent2 e USING (aircraft_type) LEFT JOIN summ s USING (aircraft_type) LEFT JOIN fails f USING (aircraft_type)
)
"""

TYPE_SEARCH_CANDIDATES_SQL = "WITH " + TYPE_RESOLUTION_SQL_CTE + "SELECT aircraft_type, position, q AS query FROM cand"

ENTITY_MATCHES_SQL = "WITH " + TYPE_RESOLUTION_SQL_CTE + "SELECT aircraft_type, qid, query_used FROM matches"

ENTITY_YEARS_SQL = ("WITH " + TYPE_RESOLUTION_SQL_CTE +
                    "SELECT aircraft_type, qid, entity_year AS entry_year, property, title AS enwiki_title FROM ent2")

SUMMARY_YEARS_SQL = "WITH " + TYPE_RESOLUTION_SQL_CTE + "SELECT aircraft_type, title, summary_year AS entry_year FROM summ"

TYPE_ENTRY_YEARS_SQL = "WITH " + TYPE_RESOLUTION_SQL_CTE + """
SELECT aircraft_type, model_name, CAST(NULL AS VARCHAR) AS manufacturer,
  CAST(CASE status WHEN 'cache_hit' THEN cache_year WHEN 'found' THEN entity_year WHEN 'wiki_lead' THEN summary_year END
       AS INTEGER) AS entry_year,
  CASE status WHEN 'cache_hit' THEN cache_source WHEN 'found' THEN 'wikidata:' || property
              WHEN 'wiki_lead' THEN 'wikipedia:lead' END AS source,
  status
FROM resolved
"""

ENRICHMENT_STATS_SQL = "WITH " + TYPE_RESOLUTION_SQL_CTE + """
, final AS (
  SELECT status, lookup_error,
    CASE status WHEN 'cache_hit' THEN cache_year WHEN 'found' THEN entity_year WHEN 'wiki_lead' THEN summary_year END
      AS entry_year
  FROM resolved
)
SELECT count(*) AS types, count(entry_year) AS with_year,
  coalesce(count(entry_year) / nullif(count(*), 0), 0.0) AS coverage,
  count(*) FILTER (WHERE status IN ('found', 'wiki_lead')) AS found,
  count(*) FILTER (WHERE status = 'cache_hit') AS cache_hits,
  count(*) FILTER (WHERE status = 'no_model') AS no_model,
  count(*) FILTER (WHERE status = 'no_qid') AS no_qid,
  count(*) FILTER (WHERE status IN ('wiki_lead', 'qid_no_year')) AS qid_ok_no_year,
  count(*) FILTER (WHERE status = 'wiki_lead') AS wiki_lead_hits,
  count(*) FILTER (WHERE lookup_error) AS errors
FROM final
"""
