"""Declared schemas of the raw tables and a reader for a folder of them.

Every raw table is read with its declared schema, so a scan never infers types
and Catalyst can prune columns and push filters down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
TS, B = T.TimestampType(), T.BinaryType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ASSESSMENTS_SCHEMA = _schema(
    ("assessment_id", L), ("taxonid", L), ("scientific_name", S), ("kingdom_name", S),
    ("phylum_name", S), ("class_name", S), ("order_name", S), ("family_name", S),
    ("genus_name", S), ("main_common_name", S), ("authority", S), ("published_year", L),
    ("assessment_date", TS), ("category", S), ("criteria", S), ("population_trend", S),
    ("marine_system", S), ("freshwater_system", S), ("terrestrial_system", S), ("scope", S),
)

RANGE_FILES_SCHEMA = _schema(("path", S), ("modified", TS), ("size_bytes", L), ("content", B))

RANGE_BASINS_SCHEMA = _schema(
    ("sci_name", S), ("id_no", L), ("hybas_id", L), ("presence", S), ("origin", S),
    ("seasonal", S), ("category", S), ("class", S), ("order_", S), ("family", S),
    ("genus", S), ("marine", S), ("terrestria", S), ("freshwater", S),
    ("shape_length", S), ("shape_area", S), ("yrcompiled", S),
)

OCCURRENCES_SCHEMA = _schema(
    ("gbifID", L), ("datasetKey", S), ("occurrenceID", S), ("species", S),
    ("scientificName", S), ("taxonKey", L), ("taxonRank", S), ("countryCode", S),
    ("decimalLatitude", S), ("decimalLongitude", S), ("coordinateUncertaintyInMeters", S),
    ("eventDate", S), ("year", S), ("basisOfRecord", S), ("issue", S),
    ("lastInterpreted", TS),
)

SCENARIOS_SCHEMA = _schema(
    ("scenario_id", L), ("class_final", S), ("order_final", S), ("family_final", S),
    ("log_range_area", D), ("log_range_length", D), ("log_num_spatial_records", D),
    ("yrcompiled", L), ("has_marine", I), ("has_terrestrial", I), ("has_freshwater", I),
    ("occurrence_count", L), ("country_count", L), ("geo_spread", D),
)

NAME_QUERIES_SCHEMA = _schema(("query_id", L), ("asked_at", TS), ("query_text", S))

SCHEMAS = {
    "assessments": ASSESSMENTS_SCHEMA,
    "range_files": RANGE_FILES_SCHEMA,
    "range_basins": RANGE_BASINS_SCHEMA,
    "occurrences": OCCURRENCES_SCHEMA,
    "scenarios": SCENARIOS_SCHEMA,
    "name_queries": NAME_QUERIES_SCHEMA,
}


def normalize_headers(df: DataFrame) -> DataFrame:
    """Column names trimmed, lower-cased, each space replaced by an underscore."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table ``<data_dir>/<name>.parquet`` with the columns that it has.

    Columns of the declared schema get their declared types; others stay as they are,
    so readers can look for the names that another export uses.
    """
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    return raw.select(*(F.col(f"`{c}`").cast(declared[c]).alias(c) if c in declared else F.col(f"`{c}`") for c in raw.columns))


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """An optional source, or None when the folder does not hold it."""
    from pyspark.errors import AnalysisException

    try:
        df = read_table(spark, data_dir, name)
        df.limit(0).collect()
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
