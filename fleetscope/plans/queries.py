"""Named queries over a folder of input tables.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame
over the whole input tables (queries with sinks write under the cluster's
checkpoint folder and return what they wrote, read back). Parameters take
the workload's defaults; call the operators directly to change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import airlines, aliases, enrich, lookup, quality, reports, segment, separation
from fleetscope.plans import curation, refresh, relational
from fleetscope.plans.workload import AIRCRAFT_COLUMNS, FleetWorkload
from fleetscope.session import fresh_dir


def _w(spark: SparkSession, tables_dir: str) -> FleetWorkload:
    return FleetWorkload(spark, tables_dir)


# --- cleaning, lookup and enrichment ------------------------------------------------

def clean_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped rows to the clean fleet: one row per aircraft."""
    return _w(spark, tables_dir).clean


def lookup_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fleet designators left for lookup after the exclusion list."""
    return _w(spark, tables_dir).lookup_types


def clean_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manual patch, tidied, first entry per designator."""
    return _w(spark, tables_dir).patch


def autogen_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model names guessed from designator prefixes of the clean fleet."""
    return lookup.autogen_patch(_w(spark, tables_dir).clean)


def merge_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated and manual patch merged, manual entries winning."""
    w = _w(spark, tables_dir)
    return lookup.merge_patches(lookup.autogen_patch(w.clean), w.tables.type_patches)


def designator_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Designator names from the downloaded JSON lists."""
    return _w(spark, tables_dir).json_names


def feed_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Designator names from the headerless planes CSV feed."""
    return _w(spark, tables_dir).feed_names


def page_designator_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Designator names from the best table of the stored web pages."""
    return _w(spark, tables_dir).page_names


def type_model_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model name per looked-up designator, by source priority."""
    return _w(spark, tables_dir).type_names


def year_cache_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry years already known in the year cache."""
    return _w(spark, tables_dir).cache_hits


def type_search_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered search texts for designators the cache could not date."""
    return _w(spark, tables_dir).candidates


def entity_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity each undated designator resolves to."""
    return _w(spark, tables_dir).matches


def entity_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry years from the matched entities' claims."""
    return _w(spark, tables_dir).entity_years


def summary_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry years from stored page summaries."""
    return _w(spark, tables_dir).summary_years


def type_entry_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, entry year, provenance and status per looked-up designator."""
    return _w(spark, tables_dir).resolved


def resolve_type_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full type lookup: every looked-up designator with name, year and provenance."""
    return _w(spark, tables_dir).resolved


def enrichment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of the type lookup run."""
    return _w(spark, tables_dir).enrichment_stats


def country_region_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated country-to-region map, saved together with a list of countries in several regions."""
    from fleetscope.plans import jobs

    return jobs.save_region_map(_w(spark, tables_dir), jobs.run_dir(spark, "regions"))


def enrich_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean aircraft rows with model name, maker, entry year and region."""
    return _w(spark, tables_dir).enriched


def unmapped_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries of the enriched fleet without a region."""
    return enrich.unmapped_countries(_w(spark, tables_dir).enriched)


# --- report views ---------------------------------------------------------------------

def fleet_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).base


def modernity_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).by_airline


def modernity_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).by_region


def modernity_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).by_category


def fleet_base_estimated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).estimated.select(
        "row_id", "region", "manufacturer", "model_key", "entry_year_real", "entry_year_est", "entry_year_used"
    )


def modernity_by_oem(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).by_oem


def oem_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).oem_coverage


def modernity_score_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).score_by_airline


def airline_scores_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped rows to ranked airline scores in one plan, no intermediate read from disk."""
    return FleetWorkload(spark, tables_dir, materialize=False).score_by_airline


def top_airlines_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_airlines_by_score(_w(spark, tables_dir).score_by_airline)


def report_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _w(spark, tables_dir)
    return reports.report_rankings(w.by_region, w.by_category, w.by_oem)


def report_bar_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _w(spark, tables_dir)
    return reports.report_bar_series(w.by_region, w.by_category, w.by_oem, w.oem_coverage)


def score_scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.score_scatter_points(_w(spark, tables_dir).score_by_airline)


# --- data quality and curation --------------------------------------------------------

def type_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).inventory


def distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_countries(_w(spark, tables_dir).clean)


def types_missing_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.types_missing_name(_w(spark, tables_dir).resolved)


def fill_missing_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).filled.select("row_id", "region", "aircraft_type", "model_name", "filled")


def still_missing_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.still_missing_types(_w(spark, tables_dir).filled)


def patch_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.patch_gain(_w(spark, tables_dir).filled)


def year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.year_coverage(_w(spark, tables_dir).enriched)


def airline_volume_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.airline_volume_summary(_w(spark, tables_dir).enriched)


def region_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.region_distribution(_w(spark, tables_dir).enriched)


def worst_coverage_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.worst_coverage_types(_w(spark, tables_dir).enriched)


def worst_coverage_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.worst_coverage_airlines(_w(spark, tables_dir).enriched)


def type_year_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.type_year_gaps(_w(spark, tables_dir).enriched)


def top_airlines_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.top_airlines_by_volume(_w(spark, tables_dir).enriched)


def type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).profile


def type_guess_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.type_guess_category(_w(spark, tables_dir).profile)


def type_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).triage


def mapping_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.mapping_template(_w(spark, tables_dir).triage)


def triage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.triage_summary(_w(spark, tables_dir).triage)


def top_missing_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.top_missing_types(_w(spark, tables_dir).triage)


def row_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by each preparation step, from scraped rows to scored airlines."""
    from fleetscope.operators.funnel import row_funnel as funnel

    w = _w(spark, tables_dir)
    w.store_clean(AIRCRAFT_COLUMNS)
    w.features = segment._checkpointed(w.features)
    return funnel(w.tables.fleet_rows, w.clean, w.enriched, w.features, w.scores)


# --- airline features, dashboard and segments ------------------------------------------

def airline_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).features


def airline_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).scores


def filter_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).selection


def fleet_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airlines.fleet_kpis(_w(spark, tables_dir).selection)


def region_mean_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airlines.region_mean_index(_w(spark, tables_dir).selection)


def most_modern_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airlines.most_modern_airline(_w(spark, tables_dir).selection)


def scaled_airline_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).scaled


def airline_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).clusters


def airline_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _w(spark, tables_dir)
    w.scores = w.scores_table
    return airlines.airline_listing(w.selection, w.clusters)


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airlines.cluster_profiles(_w(spark, tables_dir).clusters)


def elbow_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).elbow


def cluster_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).split


def knn_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).predictions


def knn_predictions_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).predictions_approx


def knn_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).accuracy


def knn_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).confusion


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _w(spark, tables_dir).pca


def cluster_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _w(spark, tables_dir)
    w.scores = w.scores_table
    return airlines.cluster_map_points(w.selection, w.pca, w.clusters)


def score_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of each submitted airline profile, from the stored scaler and classifier."""
    from fleetscope.plans import jobs

    w = _w(spark, tables_dir)
    model = jobs.run_dir(spark, "segment-model")
    jobs.save_segment_model(w, model)
    return jobs.score_profiles_with_model(w.tables.airline_profiles, model, w.knn_k)


def declared_fleet_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed aircraft of every airline against its declared fleet size."""
    return quality.declared_fleet_gaps(_w(spark, tables_dir).clean)


def fleet_base_estimated_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modernity per aircraft category, estimated entry years included."""
    return reports.fleet_base_estimated_by_category(_w(spark, tables_dir).estimated_groups)


def type_entry_years_next_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry years of all types as the next run finds them, from the cache that this run leaves."""
    from fleetscope.plans import jobs

    return jobs.type_entry_years_next_run(_w(spark, tables_dir), jobs.run_dir(spark, "year-cache"))


# --- jobs with sinks ----------------------------------------------------------------------

def export_modernity_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four report CSVs to a fresh folder and return the rows each file got."""
    from fleetscope.plans import jobs

    return jobs.export_modernity_reports(_w(spark, tables_dir), jobs.run_dir(spark, "reports"))


def fleet_table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the enriched fleet as the typed reporting table and return it as stored."""
    from fleetscope.plans import jobs

    return jobs.save_fleet_table(_w(spark, tables_dir).enriched, jobs.run_dir(spark, "fleet-table"))


def year_cache_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge this run's new entry years into the year cache and return the new snapshot."""
    from fleetscope.plans import jobs

    return jobs.upsert_year_cache(_w(spark, tables_dir), jobs.run_dir(spark, "year-cache"))


def segmentation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The elbow curve, accuracy and confusion matrix record, written as JSON and read back."""
    from fleetscope.plans import jobs

    w = _w(spark, tables_dir)
    record = jobs.segmentation_record(w.elbow, w.accuracy, w.confusion)
    return jobs.write_segmentation_metrics(record, jobs.run_dir(spark, "metrics"))


def segment_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole segmentation job, every artefact saved; returns the saved clusters table."""
    from fleetscope.plans import jobs

    return jobs.segment_airlines(_w(spark, tables_dir), jobs.run_dir(spark, "segments"))


# --- streaming ------------------------------------------------------------------------------


# --- composed reports ---------------------------------------------------------------------

def fleet_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full data-quality report of the enriched fleet, one long table."""
    return quality.fleet_quality_report(_w(spark, tables_dir).enriched)


def type_curation_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One curation round: guessed names, merged patch, filled fleet names, gain and what is missing."""
    w = _w(spark, tables_dir)
    return quality.type_curation_round(w.clean, w.enriched, w.tables.type_patches)


def prepare_fleet_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, look up, enrich and profile the fleet, writing every table; returns rows per table."""
    from fleetscope.plans import jobs

    return jobs.prepare_fleet_tables(_w(spark, tables_dir), jobs.run_dir(spark, "prepared"))


def export_curation_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every file a curation round of types and countries works from; returns rows per file."""
    return curation.export_curation_files(_w(spark, tables_dir), fresh_dir(spark, "curation"))


def fill_manufacturers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched fleet with makers read from model names, so that the maker reports have rows."""
    return curation.fill_manufacturers(_w(spark, tables_dir), fresh_dir(spark, "manufacturers"))


def region_map_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped spellings for countries that the region map misses by letter case or accents."""
    w = _w(spark, tables_dir)
    return enrich.region_map_repairs(enrich.unmapped_countries(w.enriched), w.region_map)


def scraped_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which preparation step dropped each scraped row, or that it counts towards a scored airline."""
    return curation.audit_scraped_rows(_w(spark, tables_dir), fresh_dir(spark, "audit"))


def refresh_with_new_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the tables of all exports but the newest, add that one, and report each scored airline that it changed."""
    w = _w(spark, tables_dir)
    newest, others = refresh.newest_export(w.tables.fleet_rows)
    prepared = refresh.PreparedFleet(spark, fresh_dir(spark, "fleet"))
    prepared.add_export(others, w.catalog, w.region_map, w.now, w.min_fleet)
    return refresh.changed_scores(prepared.add_export(newest, w.catalog, w.region_map, w.now, w.min_fleet))


def recheck_cached_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached entry years compared with what the stored lookups say without the cache."""
    w = _w(spark, tables_dir)
    unaided = lookup.resolve_types(w.type_names, w.tables.year_cache.limit(0), w.tables.api_responses)
    return lookup.recheck_cached_years(w.cache_hits, lookup.type_entry_years(unaided), w.clean)


def lookups_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups to fetch next so that more types get a year, with the aircraft that wait for each."""
    w = _w(spark, tables_dir)
    w.resolution = segment._checkpointed(w.resolution)
    return lookup.lookups_to_fetch(w.resolution, w.tables.api_responses, w.clean)


def airline_name_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline names that may denote one airline."""
    return aliases.airline_name_aliases(_w(spark, tables_dir).clean)


def repair_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched row after repairs of its type, country spelling and missing country."""
    return curation.repair_fleet(_w(spark, tables_dir), fresh_dir(spark, "repaired"))


def fleet_relational_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched fleet as linked airline, aircraft, country and region tables; returns the rows of each."""
    return relational.save_relational_tables(_w(spark, tables_dir).enriched, fresh_dir(spark, "relational"))


def cluster_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How clearly each airline belongs to its cluster rather than to the next one."""
    w = _w(spark, tables_dir)
    return separation.cluster_separation(w.clusters, w.scaled)
