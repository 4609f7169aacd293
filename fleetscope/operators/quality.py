"""Data-quality and curation reports, returned as tables.

Every report is one aggregation over the fleet (or over the small per-type
tables), so it scales with the fleet through partial aggregation; rankings
and top-k run on the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.rules import guess_category, suggested_action
from fleetscope.functions.text import is_blank, strip_ws
from fleetscope.operators.ranking import global_rank, top_k

PLAUSIBLE_YEARS = (1950, 2026)
UNKNOWN = "Unknown"


def _plausible(col=None):
    y = F.col("entry_year") if col is None else col
    return y.between(*PLAUSIBLE_YEARS)


def _share(num, den):
    return F.coalesce(num / F.nullif(den, F.lit(0)), F.lit(0.0))


def type_inventory(clean: DataFrame) -> DataFrame:
    """Aircraft rows per designator, largest first."""
    counts = clean.where(F.col("aircraft_type").isNotNull()).groupBy("aircraft_type").agg(F.count("*").alias("rows"))
    return global_rank(counts, [F.col("rows").desc(), F.col("aircraft_type").asc()])


def distinct_countries(clean: DataFrame) -> DataFrame:
    """Distinct countries of the clean fleet with their aircraft rows, in binary order."""
    return clean.where(F.col("country").isNotNull()).groupBy("country").agg(F.count("*").alias("rows")).orderBy(
        "country"
    )


def declared_fleet_gaps(clean: DataFrame) -> DataFrame:
    """Per airline, its listed aircraft against the fleet size it declares: a gap shows an incomplete export.

    ``declared_min`` and ``declared_max`` differ where the airline's rows contradict each other; without a declared
    size the gap is null.
    """
    per = clean.groupBy("airline_name").agg(
        F.count("*").alias("aircraft_rows"), F.min("total_fleet_size").alias("declared_min"),
        F.max("total_fleet_size").alias("declared_max"))
    gap = F.greatest(F.col("declared_max") - F.col("aircraft_rows"), F.lit(0))
    return per.withColumn("missing_aircraft", F.when(F.col("declared_max").isNotNull(), gap).cast("long"))


def types_missing_name(resolved: DataFrame) -> DataFrame:
    """Sorted looked-up designators whose model name is null or blank."""
    return resolved.where(is_blank("model_name")).select("aircraft_type").distinct().orderBy("aircraft_type")


def fill_missing_names(enriched: DataFrame, patch: DataFrame) -> DataFrame:
    """Fill blank model names from the patch on the trimmed designator; existing names are kept."""
    p = patch.select(F.col("aircraft_type").alias("_p_type"), F.col("model_name_manual").alias("_p_name"))
    joined = enriched.withColumn("_t_type", strip_ws("aircraft_type")).join(
        p, F.col("_t_type") == F.col("_p_type"), "left"
    )
    fill = is_blank("model_name") & F.col("_p_name").isNotNull()
    return joined.withColumns({
        "model_name": F.when(fill, F.col("_p_name")).otherwise(F.col("model_name")), "filled": F.coalesce(fill, F.lit(False)),
    }).drop("_t_type", "_p_type", "_p_name")


def still_missing_types(filled: DataFrame) -> DataFrame:
    """Designators whose rows still lack a model name after the fill, with row counts."""
    return filled.where(is_blank("model_name")).groupBy(strip_ws("aircraft_type").alias("aircraft_type")).agg(
        F.count("*").alias("rows")
    )


def patch_gain(filled: DataFrame) -> DataFrame:
    """Rows lacking a name before the fill, fillable rows, rows still lacking one, and the gain.

    The fill keeps one output row per input row and only fills blank names, so
    the rows blank before are exactly the filled rows plus those still blank;
    one aggregation over the filled fleet gives every figure.
    """
    agg = filled.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("filled")).alias("fillable"),
        F.count_if(is_blank("model_name")).alias("missing_after"),
    )
    return agg.select(
        "rows", (F.col("fillable") + F.col("missing_after")).alias("missing_before"), "fillable", "missing_after",
        F.col("fillable").alias("gain"),
    )


def year_coverage(enriched: DataFrame) -> DataFrame:
    """Missing, numeric and plausible entry years, their shares and the plausible range."""
    y = F.col("entry_year")
    plaus = _plausible()
    agg = enriched.agg(
        F.count("*").alias("rows"),
        F.count_if(y.isNull()).alias("null_years"),
        F.count(y).alias("numeric_years"),
        F.count_if(plaus).alias("plausible_years"),
        F.min(F.when(plaus, y)).alias("min_plausible"),
        F.max(F.when(plaus, y)).alias("max_plausible"),
    )
    return agg.select(
        "rows", "null_years", "numeric_years", "plausible_years",
        _share(F.col("null_years"), F.col("rows")).alias("null_share"),
        _share(F.col("numeric_years"), F.col("rows")).alias("numeric_share"),
        _share(F.col("plausible_years"), F.col("rows")).alias("plausible_share"),
        F.col("min_plausible").cast("int").alias("min_plausible"),
        F.col("max_plausible").cast("int").alias("max_plausible"),
    )


def airline_volume_summary(enriched: DataFrame, min_fleet: int = 5) -> DataFrame:
    """Distinct airlines (null read as Unknown) and how many have at least ``min_fleet`` rows."""
    per = enriched.groupBy(F.coalesce(F.col("airline_name"), F.lit(UNKNOWN)).alias("airline")).agg(
        F.count("*").alias("rows")
    )
    return per.agg(
        F.count("*").alias("airlines"), F.count_if(F.col("rows") >= min_fleet).alias("airlines_at_min")
    ).withColumn("min_fleet", F.lit(min_fleet).cast("int"))


def region_distribution(enriched: DataFrame) -> DataFrame:
    """Rows per region (null read as Unknown) and each region's share of all rows."""
    per = enriched.groupBy(F.coalesce(F.col("region"), F.lit(UNKNOWN)).alias("region")).agg(F.count("*").alias("rows"))
    from pyspark.sql import Window

    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return per.withColumn("share", F.col("rows") / total)


def _worst_coverage(enriched: DataFrame, key: str, n: int, min_rows: int | None) -> DataFrame:
    agg = enriched.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count("*").alias("rows"), F.count_if(_plausible()).alias("with_year")
    ).withColumn("share_with_year", F.col("with_year") / F.col("rows"))
    if min_rows is not None:
        agg = agg.where(F.col("rows") >= min_rows)
    ranked = top_k(agg, [F.col("share_with_year").asc(), F.col("rows").desc(), F.col(key).asc()], n)
    return ranked.select("rank", key, "rows", "with_year", "share_with_year")


def worst_coverage_types(enriched: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` designators whose rows most often lack a plausible year."""
    return _worst_coverage(enriched, "aircraft_type", n, None)


def worst_coverage_airlines(enriched: DataFrame, min_rows: int = 50, n: int = 20) -> DataFrame:
    """The ``n`` airlines with at least ``min_rows`` rows whose rows most often lack a plausible year."""
    return _worst_coverage(enriched, "airline_name", n, min_rows)


def type_year_gaps(enriched: DataFrame) -> DataFrame:
    """Distinct designators, and those with at least one row lacking a plausible year."""
    gap = F.coalesce(~_plausible(), F.lit(True))
    per = enriched.where(F.col("aircraft_type").isNotNull()).groupBy("aircraft_type").agg(
        F.max(gap).alias("_gap")
    )
    return per.agg(F.count("*").alias("types"), F.count_if(F.col("_gap")).alias("types_with_gap"))


def top_airlines_by_volume(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` airlines (null read as Unknown) with the most rows."""
    per = enriched.groupBy(F.coalesce(F.col("airline_name"), F.lit(UNKNOWN)).alias("airline_name")).agg(
        F.count("*").alias("rows")
    )
    return top_k(per, [F.col("rows").desc(), F.col("airline_name").asc()], n).select("rank", "airline_name", "rows")


def type_profile(inventory: DataFrame, enriched: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per inventory designator: enriched rows, share of rows, looked-up metadata and coverage flags."""
    rows = enriched.groupBy("aircraft_type").agg(F.count("*").alias("rows"))
    meta = resolved.select("aircraft_type", "model_name", "manufacturer", "entry_year", "source")
    prof = inventory.select("aircraft_type").join(rows, "aircraft_type", "left").join(meta, "aircraft_type", "left")
    prof = prof.withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))
    total = prof.agg(F.sum("rows")).scalar()
    return prof.select(
        "aircraft_type", "rows", "model_name", "manufacturer", "entry_year", "source",
        (F.col("model_name").isNotNull() & (F.col("model_name") != "")).alias("has_model_name"),
        F.col("entry_year").isNotNull().alias("has_entry_year"),
        F.coalesce(F.col("rows") / F.nullif(total, F.lit(0)), F.lit(0.0)).alias("share_rows"),
    )


def type_guess_category(profile: DataFrame) -> DataFrame:
    return profile.select("aircraft_type", guess_category("aircraft_type", "model_name").alias("guess_category"))


def type_triage(profile: DataFrame, big: int = 1000) -> DataFrame:
    """Every designator with its profile, guessed category and suggested action, busiest first."""
    t = profile.withColumn("guess_category", guess_category("aircraft_type", "model_name"))
    t = t.withColumn("suggested_action",
                     suggested_action("has_model_name", "has_entry_year", "rows", "guess_category", big))
    ranked = global_rank(t, [F.col("rows").desc(), F.col("aircraft_type").asc()])
    return ranked.select(
        "rank", "aircraft_type", "rows", "model_name", "entry_year", "has_model_name", "has_entry_year",
        "share_rows", "guess_category", "suggested_action",
    )


def mapping_template(triage: DataFrame) -> DataFrame:
    """Fill-in template of unnamed designators: rows, guessed category, blank suggestion and notes."""
    return triage.where(~F.col("has_model_name")).orderBy(F.col("rows").desc(), F.col("aircraft_type").asc()).select(
        "aircraft_type", "rows", "guess_category",
        F.lit("").alias("model_name_suggested"), F.lit("").alias("notes"),
    )


def triage_summary(triage: DataFrame) -> DataFrame:
    """Headline coverage of the triage: types and rows with a name and a year."""
    agg = triage.agg(
        F.count("*").alias("types"),
        F.count_if(F.col("has_model_name")).alias("with_name"),
        F.count_if(F.col("has_entry_year")).alias("with_year"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("has_model_name"), F.col("share_rows"))), F.lit(0.0)).alias("rows_share_with_name"),
        F.coalesce(F.sum(F.when(~F.col("has_model_name"), F.col("share_rows"))), F.lit(0.0)).alias(
            "rows_share_without_name"),
    )
    return agg.select(
        "types", "with_name", _share(F.col("with_name"), F.col("types")).alias("with_name_share"),
        "with_year", _share(F.col("with_year"), F.col("types")).alias("with_year_share"),
        "total_rows", "rows_share_with_name", "rows_share_without_name",
    )


def top_missing_types(triage: DataFrame, n: int = 60) -> DataFrame:
    """The ``n`` unnamed designators with the most rows."""
    missing = triage.where(~F.col("has_model_name")).drop("rank")
    return top_k(missing, [F.col("rows").desc(), F.col("aircraft_type").asc()], n).select(
        "rank", "aircraft_type", "rows", "guess_category", "suggested_action"
    )


def fleet_quality_report(enriched: DataFrame, min_fleet: int = 5, n: int = 20) -> DataFrame:
    """The full quality report of the enriched fleet as one long table.

    Rows are (section, item, metric, value): the fleet's shape, year
    coverage, airline volumes, the region distribution, the worst-covered
    types and airlines, and type gaps. Each section is one aggregation; the
    sections are stacked with a union.
    """
    def long(df: DataFrame, section: str, item, metrics: list[str]) -> DataFrame:
        pairs = ", ".join(f"'{m}', cast({m} as double)" for m in metrics)
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         F.expr(f"stack({len(metrics)}, {pairs}) as (metric, value)"))

    shape = enriched.agg(F.count("*").alias("rows")).withColumn("columns", F.lit(len(enriched.columns)))
    cov = year_coverage(enriched)
    vol = airline_volume_summary(enriched, min_fleet)
    reg = region_distribution(enriched)
    wt = worst_coverage_types(enriched, n)
    wa = worst_coverage_airlines(enriched, 50, n)
    gaps = type_year_gaps(enriched)
    parts = [
        long(shape, "shape", F.lit(None), ["rows", "columns"]),
        long(cov, "year_coverage", F.lit(None), ["rows", "null_years", "numeric_years", "plausible_years",
                                                  "null_share", "numeric_share", "plausible_share",
                                                  "min_plausible", "max_plausible"]),
        long(vol, "airline_volume", F.lit(None), ["airlines", "airlines_at_min", "min_fleet"]),
        long(reg, "region_distribution", F.col("region"), ["rows", "share"]),
        long(wt, "worst_types", F.col("aircraft_type"), ["rank", "rows", "with_year", "share_with_year"]),
        long(wa, "worst_airlines", F.col("airline_name"), ["rank", "rows", "with_year", "share_with_year"]),
        long(gaps, "type_gaps", F.lit(None), ["types", "types_with_gap"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_curation_round(clean: DataFrame, enriched: DataFrame, manual: DataFrame) -> DataFrame:
    """One curation round as a long table: guess names, merge with the manual patch, fill, report.

    Rows are (section, aircraft_type, metric, value): the fill's gain figures,
    then each designator still lacking a name with its row count.
    """
    from fleetscope.operators.lookup import autogen_patch, merge_patches

    merged = merge_patches(autogen_patch(clean), manual)
    filled = fill_missing_names(enriched, merged)
    gain = patch_gain(filled).select(
        F.lit("gain").alias("section"), F.lit(None).cast("string").alias("aircraft_type"),
        F.expr("stack(5, 'rows', rows, 'missing_before', missing_before, 'fillable', fillable, "
               "'missing_after', missing_after, 'gain', gain) as (metric, value)"))
    missing = still_missing_types(filled).select(
        F.lit("still_missing").alias("section"), "aircraft_type", F.lit("rows").alias("metric"),
        F.col("rows").alias("value"))
    return gain.unionByName(missing)


# Equivalent SQL (DuckDB) for the reports that depend on the clean fleet only.
def _with_clean(body: str) -> str:
    from fleetscope.operators.clean import CLEAN_FLEET_SQL_CTE

    return "WITH " + CLEAN_FLEET_SQL_CTE + body


TYPE_INVENTORY_SQL = _with_clean("""
SELECT aircraft_type, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, aircraft_type) AS INTEGER) AS rank
FROM clean GROUP BY aircraft_type
""")

DISTINCT_COUNTRIES_SQL = _with_clean("""
SELECT country, count(*) AS rows FROM clean WHERE country IS NOT NULL GROUP BY country
""")
