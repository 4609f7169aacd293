"""Jobs that write their results: reports, the reporting table, the year cache and model artefacts.

Each job writes under a folder it is given (callers on a cluster pass a
folder in the shared storage named by ``spark.checkpoint.dir``) and returns
what it wrote, read back, so the result reflects the stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.operators import reports, segment
from fleetscope.plans.workload import FleetWorkload
from fleetscope.session import fresh_dir
from fleetscope.sources import sinks

REPORT_VIEWS = (
    "fleet_base", "modernity_by_airline", "modernity_by_region", "modernity_by_category",
    "fleet_base_estimated", "modernity_by_oem", "modernity_score_by_airline",
)


def register_report_views(w: FleetWorkload) -> list[str]:
    """Register the seven report views by name in the session catalog."""
    frames = {
        "fleet_base": w.base, "modernity_by_airline": w.by_airline, "modernity_by_region": w.by_region,
        "modernity_by_category": w.by_category, "fleet_base_estimated": w.estimated,
        "modernity_by_oem": w.by_oem, "modernity_score_by_airline": w.score_by_airline,
    }
    for name in REPORT_VIEWS:
        frames[name].createOrReplaceTempView(name)
    return list(REPORT_VIEWS)


def export_modernity_reports(w: FleetWorkload, out_dir: str) -> DataFrame:
    """Write the region, category, maker and score reports as CSV; return rows written per report.

    The first three reports lose rows with a blank label; the score report is
    written whole. Each report replaces any earlier file at its path.
    """
    register_report_views(w)
    plan = [
        ("region", reports.drop_blank_labels(w.by_region, "region")),
        ("category", reports.drop_blank_labels(w.by_category, "aircraft_category")),
        ("oem", reports.drop_blank_labels(w.by_oem, "oem")),
        ("score", w.score_by_airline),
    ]
    counts = None
    for name, df in plan:
        path = f"{out_dir.rstrip('/')}/{name}.csv"
        sinks.write_csv_table(df, path, single_file=True)
        back = sinks.read_csv_table(w.spark, path, df.schema)
        c = back.agg(F.count("*").alias("rows")).select(F.lit(name).alias("report"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


FLEET_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("airline_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("aircraft_type", T.StringType()),
    T.StructField("registration", T.StringType()),
    T.StructField("total_fleet_size", T.IntegerType()),
    T.StructField("cleaned_at", T.StringType()),
    T.StructField("model_key", T.StringType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("entry_year", T.IntegerType()),
])


def fleet_table_rows(enriched: DataFrame) -> DataFrame:
    """The enriched fleet cast to the reporting table's schema, with a unique surrogate key."""
    tz = enriched.sparkSession.conf.get("spark.sql.session.timeZone")
    iso = F.date_format(F.to_utc_timestamp(F.col("cleaned_at"), tz), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    cols = {
        "id": F.monotonically_increasing_id(), "cleaned_at": iso,
    }
    return enriched.select(*[
        (cols[f.name] if f.name in cols else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in FLEET_TABLE_SCHEMA.fields
    ])


def save_fleet_table(enriched: DataFrame, path: str) -> DataFrame:
    """Drop and recreate the reporting table at ``path``; return it as stored."""
    spark = enriched.sparkSession
    sinks.write_parquet_table(fleet_table_rows(enriched), path)
    return spark.read.schema(FLEET_TABLE_SCHEMA).parquet(path)


def upsert_year_cache(w: FleetWorkload, cache_dir: str) -> DataFrame:
    """Merge this run's new years into the cache and write a new snapshot.

    The base is the last complete snapshot under ``cache_dir`` if there is
    one (a resumed run), else the input year cache table. Snapshots are
    written to a new numbered folder and become visible only when complete.
    """
    from fleetscope.operators import lookup

    spark = w.spark
    last = sinks.latest_snapshot(spark, cache_dir)
    base = spark.read.parquet(last) if last else w.tables.year_cache
    if last:
        base = base.withColumn("row_id", F.col("_order"))
    # Stored first: the whole lookup and the merge in one plan are too large to be compiled.
    resolved = segment._checkpointed(w.resolved)
    snap = lookup.year_cache_upsert(base.select("row_id", "model_name_norm", "entry_year", "source"), resolved)
    ordered = snap.withColumn("_order", F.xxhash64("model_name_norm"))
    path = sinks.next_snapshot_path(spark, cache_dir)
    sinks.write_parquet_table(ordered, path)
    return spark.read.parquet(path).select("model_name_norm", "entry_year", "source")


def type_entry_years_next_run(w: FleetWorkload, cache_dir: str) -> DataFrame:
    """Write the year cache that this run leaves, then resolve all types again from it.

    Names that this run dated are found in the cache and need no further lookup.
    """
    from fleetscope.operators import lookup

    cache = upsert_year_cache(w, cache_dir).withColumn("row_id", F.monotonically_increasing_id())
    return lookup.type_entry_years(lookup.resolve_types(w.type_names, cache, w.tables.api_responses)).drop("manufacturer")


def save_region_map(w: FleetWorkload, out_dir: str) -> DataFrame:
    """Write the tidied country-to-region map, and as CSV the countries that it gives several regions; returns the map."""
    from fleetscope.operators import enrich

    base = out_dir.rstrip("/")
    sinks.write_parquet_table(w.region_map, f"{base}/region_map")
    saved = w.spark.read.parquet(f"{base}/region_map")
    sinks.write_csv_table(enrich.conflicting_countries(saved), f"{base}/conflicting_countries.csv", single_file=True)
    return saved


METRICS_SCHEMA = T.StructType([
    T.StructField("k", T.ArrayType(T.IntegerType())),
    T.StructField("inertia", T.ArrayType(T.DoubleType())),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("confusion_matrix", T.ArrayType(T.ArrayType(T.LongType()))),
])


def segmentation_record(elbow: DataFrame, accuracy: DataFrame, confusion: DataFrame) -> DataFrame:
    """One row: elbow arrays, accuracy and the confusion matrix as nested arrays in label order."""
    curve = elbow.agg(F.array_sort(F.collect_list(F.struct("k", "inertia"))).alias("_c")).select(
        F.col("_c.k").alias("k"), F.col("_c.inertia").alias("inertia"), F.lit(1).alias("_j"))
    rows = confusion.groupBy("label").agg(
        F.array_sort(F.collect_list(F.struct("prediction", "count"))).alias("_r"))
    matrix = rows.agg(F.array_sort(F.collect_list(F.struct("label", F.col("_r.count").alias("counts")))).alias("_m"))
    matrix = matrix.select(F.col("_m.counts").alias("confusion_matrix"), F.lit(1).alias("_j"))
    acc = accuracy.select("accuracy", F.lit(1).alias("_j"))
    # Three one-row aggregates; the constant key keeps the combination an equi-join.
    return curve.join(acc, "_j").join(matrix, "_j").select(
        F.col("k").cast("array<int>"), "inertia", "accuracy", F.col("confusion_matrix").cast("array<array<bigint>>"))


def write_segmentation_metrics(record: DataFrame, path: str) -> DataFrame:
    """Write the metrics record as JSON and read it back for the dashboard."""
    record.coalesce(1).write.mode("overwrite").json(path)
    return record.sparkSession.read.schema(METRICS_SCHEMA).json(path)


def segment_airlines(w: FleetWorkload, out_dir: str) -> DataFrame:
    """Features, scores, scaler, clusters, centroids, elbow, classifier, metrics and PCA, all saved.

    Returns the saved clusters table: scores plus new_gen_share, cluster and
    both principal-component scores.
    """
    spark = w.spark
    base = out_dir.rstrip("/")
    sinks.write_parquet_table(w.features, f"{base}/airline_features")
    w.features = spark.read.parquet(f"{base}/airline_features")
    sinks.write_parquet_table(w.scores, f"{base}/airline_scores")
    save_segment_model(w, base)
    sinks.write_parquet_table(w.centroids, f"{base}/centroids")
    record = segmentation_record(w.elbow, w.accuracy, w.confusion)
    write_segmentation_metrics(record, f"{base}/metrics")
    table = (w.scores.join(w.clusters.select("airline_name", "new_gen_share", "cluster"), "airline_name")
             .join(w.pca, "airline_name"))
    sinks.write_parquet_table(table, f"{base}/airline_clusters")
    return spark.read.parquet(f"{base}/airline_clusters")


def score_fleet_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Features, scores and segments of a prepared fleet that is given as CSV, all saved; returns the saved scores."""
    w = FleetWorkload.over_fleet(read_prepared_fleet(spark, path))
    segment_airlines(w, out_dir)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/airline_scores")


def read_prepared_fleet(spark: SparkSession, path: str) -> DataFrame:
    """A prepared fleet from CSV files with a header, in the types that airline features need.

    The columns airline_name, country, region and entry_year must be there. Cells that hold one of the usual marks for a
    missing value are null, quoted or not. Years may be written as 2015 or 2015.0; any other text there is null.
    """
    from fleetscope.functions.numeric import whole_number
    from fleetscope.operators.clean import require_columns

    text = sinks.read_csv_text(spark, path, sinks.MISSING_TOKENS)
    require_columns(text, ["airline_name", "country", "region", "entry_year"], "the fleet's CSV file")
    known = lambda c: F.col(c) if c in text.columns else F.lit(None).cast("string")
    return text.select("airline_name", "country", "region", whole_number("entry_year").alias("entry_year"), known("aircraft_type").alias("aircraft_type"),
                       known("registration").alias("registration"), known("row_id").try_cast("long").alias("row_id"))


def save_segment_model(w: FleetWorkload, model_dir: str) -> None:
    """Store what scoring new profiles needs: the scaler and the k-NN training points."""
    base = model_dir.rstrip("/")
    sinks.write_parquet_table(w.scaler, f"{base}/scaler")
    sinks.write_parquet_table(w.training_points, f"{base}/knn_training_points")


def load_segment_model(spark: SparkSession, model_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored scaler and the stored k-NN training points of a segmentation run."""
    base = model_dir.rstrip("/")
    return spark.read.parquet(f"{base}/scaler"), spark.read.parquet(f"{base}/knn_training_points")


def score_profiles_with_model(profiles: DataFrame, model_dir: str, k: int = 5) -> DataFrame:
    """Assign profiles to clusters with a saved scaler and classifier."""
    scaler, training = load_segment_model(profiles.sparkSession, model_dir)
    return segment.score_profiles(profiles, scaler, training, k)


def run_dir(spark: SparkSession, purpose: str) -> str:
    return fresh_dir(spark, purpose)


def prepare_fleet_tables(w: FleetWorkload, out_dir: str) -> DataFrame:
    """The preparation chain as written tables: clean fleet, type metadata, enriched fleet and reports.

    The clean fleet is written first while its blank-key and duplicate counts
    are observed during that same write; the enriched fleet is then built from
    the written clean table, so the fleet is cleaned once. Returns one row per
    written table (table, rows), with the observed drop counts as extra rows.
    """
    from pyspark.sql import Observation

    from fleetscope.operators import airlines, clean, enrich, quality

    spark = w.spark
    base = out_dir.rstrip("/")
    tidy = clean.tidy_fleet_rows(clean.conform_columns(w.tables.fleet_rows))
    seen = Observation("scraped")
    tidy = tidy.observe(seen, F.count(F.lit(1)).alias("scraped"),
                        F.count_if(F.col("airline_name").isNull() | F.col("aircraft_type").isNull()).alias("blank"))
    cleaned = clean.stamp_cleaned_at(clean.dedup_fleet(clean.drop_blank_keys(tidy)), w.now).select(*clean.CLEAN_COLUMNS)
    sinks.write_parquet_table(cleaned, f"{base}/fleet_clean")
    counts = seen.get
    clean_table = spark.read.parquet(f"{base}/fleet_clean")
    sinks.write_parquet_table(w.resolved, f"{base}/type_metadata")
    sinks.write_key_list(quality.types_missing_name(spark.read.parquet(f"{base}/type_metadata")), "aircraft_type",
                         f"{base}/types_missing_name")
    enriched = enrich.enrich_fleet(clean_table, w.catalog, w.region_map)
    sinks.write_parquet_table(enriched, f"{base}/fleet_enriched")
    fleet = spark.read.parquet(f"{base}/fleet_enriched")
    outputs = {
        "unmapped_countries": enrich.unmapped_countries(fleet),
        "type_inventory": quality.type_inventory(clean_table),
        "airline_features": airlines.airline_features(fleet),
    }
    for name, df in outputs.items():
        sinks.write_parquet_table(df, f"{base}/{name}")
    sinks.write_parquet_table(airlines.airline_scores(spark.read.parquet(f"{base}/airline_features"), w.min_fleet),
                              f"{base}/airline_scores")
    summary = None
    for name in ("fleet_clean", "type_metadata", "fleet_enriched", *outputs, "airline_scores"):
        c = spark.read.parquet(f"{base}/{name}").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        summary = c if summary is None else summary.unionByName(c)
    clean_rows = clean_table.count()
    dropped = spark.createDataFrame(
        [("dropped_blank_keys", int(counts["blank"])),
         ("dropped_duplicates", int(counts["scraped"]) - int(counts["blank"]) - clean_rows)],
        "table string, rows long")
    return summary.unionByName(dropped)


def clean_fleet_from_workbooks(spark: SparkSession, folder: str, path: str, now=None) -> DataFrame:
    """Clean the first sheets of all workbooks in ``folder`` into the table at ``path``, replacing it; returns the table.

    Each workbook may spell its headers in any known way; those without a required column are named in the error. Rows are
    ordered by workbook name and sheet row, so of two rows for one aircraft the first stays, whichever workbooks they are in.
    """
    from fleetscope.operators import clean
    from fleetscope.sources import workbooks

    layouts = workbooks.workbook_headers(spark, folder).groupBy("headers").agg(F.min("source_file").alias("first"))
    for layout in layouts.collect():
        missing = [c for c in clean.REQUIRED_COLUMNS if c not in clean.match_headers(layout["headers"])]
        if missing:
            raise clean.MissingColumnsError(missing, f"workbook {layout['first']}")
    rows = workbooks.workbook_table(workbooks.read_workbooks(spark, folder, clean.match_headers), list(clean.HEADER_SYNONYMS))
    order = ("source_file", "sheet_row")
    cleaned = clean.clean_fleet(rows, now, columns=(*order, *clean.CLEAN_COLUMNS[1:]), order=order)
    sinks.write_parquet_table(cleaned, path)
    return spark.read.parquet(path)
