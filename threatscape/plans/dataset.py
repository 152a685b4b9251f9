"""Build and publish the labelled species feature table.

The build is one lazy plan per stage:

* range records: decoded ``.dbf`` files plus the basin table, written once to
  the workspace so later stages do not decode again;
* range features and occurrence features: one aggregation each on the species key;
* the merge: assessments left-joined to range features (row count preserved),
  status and taxonomy filled from ranges, valid codes kept;
* the dataset: DD dropped, label, zero fills, log features, then occurrence
  features left-joined on the same key.

Joins are plain equi-joins without hints: adaptive execution broadcasts a side
only when its measured size is under the broadcast threshold and otherwise
sort-merges, and the second join reuses the partitioning of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatscape.functions import VALID_CODES, log_feature, threatened_label
from threatscape.operators.features import (
    OCCURRENCE_FEATURE_COLUMNS,
    RANGE_FEATURE_COLUMNS,
    occurrence_features,
    occurrence_features_sql,
    range_features,
    with_species_key,
)
from threatscape.plans.catalog import Workspace, is_current, mark_current, publish_lock, start_build, workspace
from threatscape.sources.csv_export import read_csv, write_csv
from threatscape.sources.dbf import decode_range_files, range_file_report, split_decoded
from threatscape.sources.exports import (
    ASSESSMENTS_WITH_KEY_SQL,
    OCCURRENCE_SIGHTINGS_SQL,
    RANGE_COLUMNS,
    conform_range_table,
    load_assessments,
    load_occurrences,
    names_species,
)
from threatscape.sources.tables import ASSESSMENTS_SCHEMA, read_optional, read_table

KEY = "scientific_name_clean"
BASIN_SOURCE = "range_basins"

# (final column, assessment column, range column) for the attributes ranges can fill.
FILLED_ATTRIBUTES = (
    ("category_final", "category", "category_spatial"),
    ("class_final", "class_name", "class_spatial"),
    ("order_final", "order_name", "order_spatial"),
    ("family_final", "family_name", "family_spatial"),
    ("genus_final", "genus_name", "genus_spatial"),
)

# Range measures that become 0 when a species has no (or a missing) range value.
RANGE_ZERO_FILLS = (
    ("range_area", "double"), ("range_length", "double"), ("num_spatial_records", "long"),
    ("has_marine", "int"), ("has_terrestrial", "int"), ("has_freshwater", "int"),
    ("yrcompiled", "double"),
)
OCCURRENCE_ZERO_FILLS = (
    ("gbif_occurrence_count", "long"), ("gbif_country_count", "long"), ("gbif_geo_spread", "double"),
)
LOG_FEATURES = (
    ("log_range_area", "range_area"),
    ("log_range_length", "range_length"),
    ("log_num_spatial_records", "num_spatial_records"),
)
OCCURRENCE_LOG_FEATURES = (
    ("log_gbif_occurrence_count", "gbif_occurrence_count"),
    ("log_gbif_country_count", "gbif_country_count"),
    ("log_gbif_geo_spread", "gbif_geo_spread"),
)

ASSESSMENT_COLUMNS = tuple(f.name for f in ASSESSMENTS_SCHEMA.fields) + (KEY,)
DATASET_COLUMNS = (
    ASSESSMENT_COLUMNS
    + RANGE_FEATURE_COLUMNS[1:]
    + tuple(c for c, _, _ in FILLED_ATTRIBUTES)
    + ("threatened",)
    + tuple(c for c, _ in LOG_FEATURES)
    + OCCURRENCE_FEATURE_COLUMNS[1:]
    + tuple(c for c, _ in OCCURRENCE_LOG_FEATURES)
)


# --------------------------------------------------------------------------- stages

def range_records_from(files: DataFrame | None, basins: DataFrame | None,
                       decoded: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Bag union of decoded range files and the basin table, with the species key.

    Returns ``(records, rejects)``.  Either source may be absent.  ``decoded``
    may carry an already decoded (and persisted) ``decode_range_files`` result.
    """
    spark = SparkSession.active()
    columns = [n for n, _ in RANGE_COLUMNS]
    parts, rejects = [], None
    if files is not None:
        records, rejects = split_decoded(*(decoded or decode_range_files(files)))
        parts.append(records.select(*columns))
    if basins is not None:
        parts.append(conform_range_table(basins, BASIN_SOURCE))
    if not parts:
        schema = ", ".join(f"{n} {t}" for n, t in RANGE_COLUMNS)
        parts.append(spark.createDataFrame([], schema))
    records = parts[0]
    for p in parts[1:]:
        records = records.unionByName(p)
    if rejects is None:
        rejects = spark.createDataFrame([], "path string, reason string")
    return with_species_key(records), rejects


def check_no_collision(left: DataFrame, right: DataFrame, key: str) -> None:
    """Fail when a join would produce two columns of the same name."""
    clash = sorted((set(left.columns) & set(right.columns)) - {key})
    if clash:
        raise ValueError(f"join on {key!r} would duplicate columns {clash}")


def merge_with_ranges(assessments: DataFrame, features: DataFrame) -> DataFrame:
    """Assessments left-joined to range features, attributes filled, valid codes kept."""
    check_no_collision(assessments, features, KEY)
    merged = assessments.join(features, KEY, "left")
    fills = {out: F.coalesce(F.col(own), F.col(rng)) for out, own, rng in FILLED_ATTRIBUTES}
    merged = merged.withColumns(fills).where(F.col("category_final").isin(*VALID_CODES))
    ordered = list(ASSESSMENT_COLUMNS) + list(RANGE_FEATURE_COLUMNS[1:]) + list(fills)
    return merged.select(*ordered)


def label_and_fill(merged: DataFrame) -> DataFrame:
    """Assessments with a usable status, that is without DD, with label and measures."""
    return with_measures(merged.where(F.col("category_final") != "DD"))


def with_measures(df: DataFrame) -> DataFrame:
    """Threatened label; range measures zero-filled; log features."""
    fills = {c: F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)) for c, t in RANGE_ZERO_FILLS}
    fills = {c: (F.when(F.isnan(v), F.lit(0.0)).otherwise(v) if t == "double" else v)
             for (c, t), v in zip(RANGE_ZERO_FILLS, fills.values())}
    df = df.withColumns(fills).withColumn("threatened", threatened_label("category_final"))
    return df.withColumns({out: log_feature(src) for out, src in LOG_FEATURES})


def add_occurrences(df: DataFrame, occ: DataFrame | None) -> DataFrame:
    """Occurrence features left-joined on the key; counts and spread zero-filled.

    Without an occurrence source these columns are null: nothing is known of sightings.
    """
    if occ is None:
        kinds = {**dict.fromkeys(OCCURRENCE_FEATURE_COLUMNS[1:], "double"), **dict(OCCURRENCE_ZERO_FILLS),
                 **{c: "double" for c, _ in OCCURRENCE_LOG_FEATURES}}
        return df.withColumns({c: F.lit(None).cast(t) for c, t in kinds.items()}).select(*DATASET_COLUMNS)
    check_no_collision(df, occ, KEY)
    out = df.join(occ, KEY, "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(t)) for c, t in OCCURRENCE_ZERO_FILLS})
    out = out.withColumns({o: log_feature(s) for o, s in OCCURRENCE_LOG_FEATURES})
    return out.select(*DATASET_COLUMNS)


def sighting_features(occurrences: DataFrame | None) -> DataFrame | None:
    """Features of an occurrence source, or None when there is none or it names no species."""
    if occurrences is None or not names_species(occurrences):
        return None
    return occurrence_features(load_occurrences(occurrences))


def dataset_of(assessments: DataFrame, records: DataFrame | None, occurrences: DataFrame | None) -> DataFrame:
    """The dataset made from raw assessments, range records and raw occurrences.

    Optional sources may be None, and each may lack optional columns or name them
    differently: what is used follows from the columns that a source has.
    """
    ranges = range_features(range_records_from(None, None)[0] if records is None else records)
    return add_occurrences(label_and_fill(merge_with_ranges(load_assessments(assessments), ranges)), sighting_features(occurrences))


# ------------------------------------------------------------------ publishing

def _sources(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "assessments"),
            read_optional(spark, data_dir, "range_files"),
            read_optional(spark, data_dir, "range_basins"),
            read_optional(spark, data_dir, "occurrences"))


def publish_range_records(spark: SparkSession, data_dir: str) -> Workspace:
    """Decode and union the range sources once, writing records and rejects."""
    ws = workspace(spark, data_dir)
    with publish_lock:
        if not is_current(spark, ws, "range_records"):
            _, files, basins, _ = _sources(spark, data_dir)
            decoded = None
            if files is not None:
                # One decode pass, written as a staging table: records and
                # rejects both derive from it, and lineage stops there.
                found, bad_headers = decode_range_files(files)
                found.write.mode("overwrite").parquet(ws.path("range_file_decoded"))
                decoded = (spark.read.parquet(ws.path("range_file_decoded")), bad_headers)
            records, rejects = range_records_from(files, basins, decoded)
            records.write.mode("overwrite").parquet(ws.range_records)
            rejects.write.mode("overwrite").parquet(ws.range_rejects)
            mark_current(spark, ws, "range_records")
    return ws


def published_range_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(publish_range_records(spark, data_dir).range_records)


def publish_dataset(spark: SparkSession, data_dir: str) -> Workspace:
    """Build the dataset, replace the published table and its CSV export."""
    ws = publish_range_records(spark, data_dir)
    with publish_lock:
        if not is_current(spark, ws, "dataset"):
            raw, _, _, occurrences = _sources(spark, data_dir)
            dataset_of(raw, spark.read.parquet(ws.range_records), occurrences).write.mode("overwrite").parquet(ws.dataset)
            published = spark.read.parquet(ws.dataset)
            write_csv(published, ws.dataset_csv, replace=True)
            mark_current(spark, ws, "dataset")
    return ws


def published_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(publish_dataset(spark, data_dir).dataset)


# ------------------------------------------------------------------------- jobs

def load_assessments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessments with missing tokens nulled and the species key."""
    return load_assessments(read_table(spark, data_dir, "assessments")).select(*ASSESSMENT_COLUMNS)


def load_occurrences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings keyed by species with parseable coordinates."""
    return load_occurrences(read_table(spark, data_dir, "occurrences"))


def published_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the decodable range files (with their path), from the one decode
    pass of the range-record publish."""
    ws = publish_range_records(spark, data_dir)
    if read_optional(spark, data_dir, "range_files") is None:
        schema = "path string, " + ", ".join(f"{n} {t}" for n, t in RANGE_COLUMNS)
        return spark.createDataFrame([], schema)
    staged = spark.read.parquet(ws.path("range_file_decoded"))
    records, _ = split_decoded(staged, spark.createDataFrame([], "path string, reason string"))
    return records


def range_records_before(spark: SparkSession, data_dir: str, cut_off: str) -> DataFrame:
    """Range records as they were when only files modified before ``cut_off`` were there."""
    ws = publish_range_records(spark, data_dir)
    _, files, basins, _ = _sources(spark, data_dir)
    if files is None:
        return spark.read.parquet(ws.range_records)
    early = files.where(F.col("modified") < F.lit(cut_off).cast("timestamp")).select("path")
    decoded = spark.read.parquet(ws.path("range_file_decoded")).join(early, "path", "left_semi")
    return range_records_from(files, basins, (decoded, spark.createDataFrame([], "path string, reason string")))[0]


def ingest_range_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed records of every decodable range-map attribute file."""
    return published_file_records(spark, data_dir).select(*[n for n, _ in RANGE_COLUMNS])


def range_file_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-map files skipped because they cannot be decoded or lack a name field."""
    return spark.read.parquet(publish_range_records(spark, data_dir).range_rejects)


def range_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded range-map files with the number of records each contributed."""
    return range_file_report(published_file_records(spark, data_dir))


def range_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded range files and basin rows as one table of range records."""
    return published_range_records(spark, data_dir)


def range_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of range attributes per species key."""
    return range_features(published_range_records(spark, data_dir))


def occurrence_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sighting count, country count and spread per species key."""
    return occurrence_features(load_occurrences(read_table(spark, data_dir, "occurrences")))


def merged_full_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessments merged with range features, valid status codes kept (DD included)."""
    assess = load_assessments(read_table(spark, data_dir, "assessments"))
    merged = merge_with_ranges(assess, range_features(published_range_records(spark, data_dir)))
    return merged.select(
        "assessment_id", KEY, "category_final", "class_final", "order_final", "family_final",
        "genus_final", F.coalesce("num_spatial_records", F.lit(0).cast("long")).alias("num_spatial_records"))


def build_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the dataset (Parquet table plus CSV export); return it."""
    start_build(spark, data_dir)  # an explicit build never reuses earlier tables
    return published_dataset(spark, data_dir)


def export_dataset_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset's CSV export read back with the dataset's schema."""
    ws = publish_dataset(spark, data_dir)
    schema = spark.read.parquet(ws.dataset).schema
    back = read_csv(spark, ws.dataset_csv, schema)
    return back.select("assessment_id", "scientific_name", "main_common_name", "category_final",
                       "threatened", "log_range_area")


def coverage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each build stage, occurrence matches and the threatened rate."""
    raw, _, _, _ = _sources(spark, data_dir)
    records = published_range_records(spark, data_dir)
    dataset = published_dataset(spark, data_dir)
    assess = load_assessments(raw).select(*ASSESSMENT_COLUMNS)
    merged = merge_with_ranges(assess, range_features(records))

    def stage(name: str, df: DataFrame, value) -> DataFrame:
        return df.agg(value.cast("double").alias("value")).select(F.lit(name).alias("stage"), "value")

    parts = [
        stage("assessments_read", raw, F.count(F.lit(1))),
        stage("range_records", records, F.count(F.lit(1))),
        stage("range_features", range_features(records), F.count(F.lit(1))),
        stage("merged_full_data", merged, F.count(F.lit(1))),
        stage("dataset", dataset, F.count(F.lit(1))),
        stage("occurrence_matched", dataset, F.count_if(F.col("gbif_occurrence_count") > 0)),
        stage("threatened_rate", dataset, F.avg("threatened")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Portable SQL (DuckDB dialect) stating what the jobs over directly readable inputs return.
LOAD_ASSESSMENTS_SQL = ASSESSMENTS_WITH_KEY_SQL
LOAD_OCCURRENCES_SQL = OCCURRENCE_SIGHTINGS_SQL
OCCURRENCE_FEATURES_SQL = occurrence_features_sql(OCCURRENCE_SIGHTINGS_SQL)
