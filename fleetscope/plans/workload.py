"""The workload's intermediate tables, wired together lazily.

``FleetWorkload`` names every stage of the chain from scraped rows to
reports and segments. Each property builds (once per instance) a lazy
DataFrame from the stages it needs, so a query that asks for one report
plans exactly the scans, joins and aggregations that report depends on,
and Catalyst prunes columns and pushes filters through the whole chain.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import airlines, clean, enrich, lookup, quality, reports, segment
from fleetscope.sources import designators
from fleetscope.sources.tables import FleetTables, table_path

# Input tables the type catalog is derived from.
CATALOG_SOURCES = ("type_patches", "designator_lists", "feed_lines", "designator_pages", "type_exclusions",
                   "year_cache", "api_responses")

# What tells aircraft apart and places them.
AIRCRAFT_COLUMNS = ("row_id", "airline_name", "country", "aircraft_type", "registration")

_STORED: dict[tuple, str] = {}


def _fingerprint(spark: SparkSession, tables: FleetTables, names) -> tuple:
    """Path, size and modification time of each source table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(tables.tables_dir, name))
        fs = p.getFileSystem(conf)
        summary = fs.getContentSummary(p)
        out.append((name, int(summary.getLength()), int(summary.getFileCount()),
                    int(fs.getFileStatus(p).getModificationTime())))
    return tuple(out)


def stored_table(spark: SparkSession, tables: FleetTables, purpose: str, sources, build) -> DataFrame:
    """A small derived table written once per application and reused while its sources are unchanged."""
    from fleetscope.session import fresh_dir

    key = (spark.sparkContext.applicationId, tables.tables_dir, purpose, _fingerprint(spark, tables, sources))
    path = _STORED.get(key)
    if path is None:
        path = fresh_dir(spark, purpose)
        build().write.parquet(path)
        _STORED[key] = path
    return spark.read.parquet(path)


class FleetWorkload:
    """All stages over one folder of input tables.

    ``as_of_year`` fixes the last valid entry year of the report views (the
    current year by default); ``now`` fixes ``cleaned_at``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, as_of_year: int | None = None,
                 now: _dt.datetime | None = None, min_count: int = 10, min_fleet: int = 5,
                 k: int = 4, starts: int = 10, seed: int = 42, knn_k: int = 5, test_share: float = 0.2,
                 materialize: bool = True):
        self.spark = spark
        self.tables = FleetTables(spark, tables_dir)
        self.as_of_year = as_of_year or reports.current_year()
        self.now = now
        self.min_count = min_count
        self.min_fleet = min_fleet
        self.k = k
        self.starts = starts
        self.seed = seed
        self.knn_k = knn_k
        self.test_share = test_share
        self.materialize = materialize

    @classmethod
    def over_fleet(cls, enriched: DataFrame, **options) -> FleetWorkload:
        """The stages after enrichment over a fleet that is already enriched; there are no input tables."""
        w = cls(enriched.sparkSession, "", **options)
        w.enriched = w.located = enriched
        return w

    def store_clean(self, columns=clean.CLEAN_COLUMNS) -> None:
        """Write the clean fleet with ``columns`` once; for jobs that go over it several times."""
        self.clean = segment._checkpointed(clean.clean_fleet(self.tables.fleet_rows, self.now, columns=columns))
        self.located = self.enriched

    def _small(self, df: DataFrame) -> DataFrame:
        """Materialise a small dimension once (in the shared checkpoint folder) so joins reuse it.

        With ``materialize=False`` everything stays one lazy plan.
        """
        return segment._checkpointed(df) if self.materialize else df

    # --- cleaning ---------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        return clean.clean_fleet(self.tables.fleet_rows, self.now)

    # --- type lookup --------------------------------------------------------
    @cached_property
    def lookup_types(self) -> DataFrame:
        return lookup.lookup_types(self.clean, self.tables.type_exclusions)

    @cached_property
    def patch(self) -> DataFrame:
        return lookup.clean_patch(self.tables.type_patches)

    @cached_property
    def json_names(self) -> DataFrame:
        return designators.designator_names(self.tables.designator_lists)

    @cached_property
    def feed_names(self) -> DataFrame:
        return designators.feed_names(self.tables.feed_lines)

    @cached_property
    def page_names(self) -> DataFrame:
        return designators.page_designator_names(self.tables.designator_pages)

    @cached_property
    def source_names(self) -> DataFrame:
        """Best name per designator over all name sources (no exclusions applied)."""
        return lookup.source_names(self.patch, self.json_names, self.feed_names, self.page_names)

    @cached_property
    def type_names(self) -> DataFrame:
        return lookup.type_model_names(self.lookup_types, self.source_names)

    @cached_property
    def resolution(self) -> DataFrame:
        """One wide row per looked-up type carrying every lookup stage."""
        return lookup.resolve_types(self.type_names, self.tables.year_cache, self.tables.api_responses)

    @cached_property
    def cache_hits(self) -> DataFrame:
        return lookup.year_cache_hits(self.resolution)

    @cached_property
    def candidates(self) -> DataFrame:
        return lookup.search_candidates(self.resolution)

    @cached_property
    def matches(self) -> DataFrame:
        return lookup.entity_matches(self.resolution)

    @cached_property
    def entity_years(self) -> DataFrame:
        return lookup.entity_years(self.resolution)

    @cached_property
    def summary_years(self) -> DataFrame:
        return lookup.summary_years(self.resolution)

    @cached_property
    def resolved(self) -> DataFrame:
        return lookup.type_entry_years(self.resolution)

    @cached_property
    def catalog(self) -> DataFrame:
        """Lookup result for every designator the sources know; independent of the fleet.

        It depends only on the fixed-size source tables, so it is written once
        as a table and reused while those tables are unchanged.
        """
        def build() -> DataFrame:
            names = lookup.source_names(self.patch, self.json_names, self.feed_names, self.page_names,
                                        self.tables.type_exclusions)
            return lookup.type_entry_years(
                lookup.resolve_types(names, self.tables.year_cache, self.tables.api_responses))

        if not self.materialize:
            return build()
        return stored_table(self.spark, self.tables, "type_catalog", CATALOG_SOURCES, build)

    @cached_property
    def year_cache_snapshot(self) -> DataFrame:
        return lookup.year_cache_upsert(self.tables.year_cache, self.resolved)

    @cached_property
    def enrichment_stats(self) -> DataFrame:
        return lookup.enrichment_stats(self.resolution)

    # --- enrichment -----------------------------------------------------------
    @cached_property
    def region_map(self) -> DataFrame:
        def build() -> DataFrame:
            return enrich.country_region_dimension(self.tables.country_regions)

        if not self.materialize:
            return build()
        return stored_table(self.spark, self.tables, "region_map", ("country_regions",), build)

    @cached_property
    def places(self) -> DataFrame:
        """Normalised name and regions of every country spelling in the fleet."""
        def build() -> DataFrame:
            return enrich.country_places(clean.country_spellings(self.tables.fleet_rows), self.region_map)

        if not self.materialize:
            return build()
        return stored_table(self.spark, self.tables, "places", ("fleet_rows", "country_regions"), build)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_fleet(self.clean, self.catalog, self.region_map, self.places)

    @cached_property
    def located(self) -> DataFrame:
        """The enriched fleet with only those columns that airline features need."""
        fleet = clean.clean_fleet(self.tables.fleet_rows, columns=AIRCRAFT_COLUMNS)
        return enrich.enrich_fleet(fleet, self.catalog, self.region_map, self.places)

    @cached_property
    def groups(self) -> DataFrame:
        """The enriched fleet counted per airline, country and type, which the reports sum up."""
        fleet = clean.clean_fleet(self.tables.fleet_rows, columns=("airline_name", "country", "aircraft_type"))
        return enrich.enrich_groups(fleet, self.catalog, self.region_map, self.places)

    # --- report views ---------------------------------------------------------
    @cached_property
    def base(self) -> DataFrame:
        return reports.fleet_base(self.enriched, self.as_of_year)

    @cached_property
    def dated_groups(self) -> DataFrame:
        return reports.with_valid_years(self.groups, self.as_of_year)

    @cached_property
    def by_airline(self) -> DataFrame:
        return reports.modernity_by_airline(self.dated_groups)

    @cached_property
    def by_region(self) -> DataFrame:
        return reports.modernity_by_region(self.dated_groups)

    @cached_property
    def by_category(self) -> DataFrame:
        return reports.modernity_by_category(self.dated_groups)

    @cached_property
    def estimated(self) -> DataFrame:
        return reports.fleet_base_estimated(self.enriched, self.as_of_year)

    @cached_property
    def estimated_groups(self) -> DataFrame:
        return reports.with_estimated_years(self.groups, self.as_of_year)

    @cached_property
    def by_oem(self) -> DataFrame:
        return reports.modernity_by_oem(self.estimated_groups)

    @cached_property
    def oem_coverage(self) -> DataFrame:
        return reports.oem_coverage(self.by_oem)

    @cached_property
    def score_by_airline(self) -> DataFrame:
        return reports.modernity_score_by_airline(self.by_airline, self.min_count)

    # --- curation and quality ----------------------------------------------------
    @cached_property
    def inventory(self) -> DataFrame:
        return quality.type_inventory(self.clean)

    @cached_property
    def filled(self) -> DataFrame:
        return quality.fill_missing_names(self.enriched, self.patch)

    @cached_property
    def profile(self) -> DataFrame:
        return quality.type_profile(self.inventory, self.enriched, self.catalog)

    @cached_property
    def triage(self) -> DataFrame:
        return quality.type_triage(self.profile)

    # --- airline features and segments --------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        return airlines.airline_features(self.located)

    @cached_property
    def scores(self) -> DataFrame:
        return airlines.airline_scores(self.features, self.min_fleet)

    @cached_property
    def scores_table(self) -> DataFrame:
        """The scores materialised for the iterative segmentation steps."""
        return self._small(self.scores)

    @cached_property
    def selection(self) -> DataFrame:
        return airlines.filter_airlines(self.scores, None, self.min_fleet)

    @cached_property
    def _scaled(self) -> tuple[DataFrame, DataFrame]:
        z, stats = segment.scaled_airline_features(self.scores_table)
        return segment._checkpointed(z), stats

    @property
    def scaled(self) -> DataFrame:
        return self._scaled[0]

    @property
    def scaler(self) -> DataFrame:
        return self._scaled[1]

    @cached_property
    def _clusters(self):
        return segment.kmeans_clusters(self.scaled, self.k, self.starts, self.seed)

    @cached_property
    def clusters(self) -> DataFrame:
        assigned, _ = self._clusters
        s = self.scores_table.select("airline_name", "fleet_size", "diversity_score", "modernity_index")
        return s.join(assigned.select("airline_name", "cluster"), "airline_name").select(
            "airline_name", "fleet_size", "diversity_score", "modernity_index",
            F.col("modernity_index").alias("new_gen_share"), "cluster",
        )

    @property
    def centroids(self) -> DataFrame:
        _, centres = self._clusters
        rows = [(j, *[float(v) for v in c]) for j, c in enumerate(centres)]
        return self.spark.createDataFrame(rows, "cluster int, " + ", ".join(f"{z} double" for z in segment.ZCOLS))

    @cached_property
    def elbow(self) -> DataFrame:
        return segment.elbow_curve(self.scaled, range(1, 10), self.starts, self.seed)

    @cached_property
    def split(self) -> DataFrame:
        return segment._checkpointed(segment.cluster_holdout_split(self.clusters, self.test_share, self.seed))

    @cached_property
    def training_points(self) -> DataFrame:
        return self.split.where(~F.col("is_test")).select("airline_name", "cluster").join(self.scaled, "airline_name")

    @cached_property
    def predictions(self) -> DataFrame:
        return segment.knn_holdout_predictions(self.split, self.scaled, self.knn_k)

    @cached_property
    def predictions_approx(self) -> DataFrame:
        return segment.knn_holdout_predictions(self.split, self.scaled, self.knn_k, approximate=True)

    @cached_property
    def accuracy(self) -> DataFrame:
        return segment.knn_accuracy(self.predictions)

    @cached_property
    def confusion(self) -> DataFrame:
        return segment.knn_confusion_matrix(self.predictions)

    @cached_property
    def pca(self) -> DataFrame:
        return segment.pca_projection(self.scaled)
