"""Per-species aggregates of range records and occurrence records.

Both are single ``groupBy`` aggregations on the species key, so Spark combines
map-side before the shuffle: a species that holds a large share of the rows
costs one partial row per input partition, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatscape.functions import normalize_key, parse_flag

# Text attributes summarised by their most frequent value, as (output, input).
RANGE_MODES = (
    ("scientific_name_spatial", "scientific_name"),
    ("category_spatial", "category"),
    ("class_spatial", "class_name"),
    ("order_spatial", "order_name"),
    ("family_spatial", "family_name"),
    ("genus_spatial", "genus_name"),
    ("legend", "legend"),
)

RANGE_FEATURE_COLUMNS = (
    "scientific_name_clean", "scientific_name_spatial", "category_spatial", "class_spatial",
    "order_spatial", "family_spatial", "genus_spatial", "legend", "range_area",
    "range_length", "num_spatial_records", "has_marine", "has_terrestrial",
    "has_freshwater", "yrcompiled",
)

OCCURRENCE_FEATURE_COLUMNS = (
    "scientific_name_clean", "gbif_occurrence_count", "gbif_country_count", "lat_min",
    "lat_max", "lon_min", "lon_max", "gbif_lat_range", "gbif_lon_range", "gbif_geo_spread",
)


def with_species_key(records: DataFrame, name_col: str = "scientific_name") -> DataFrame:
    return records.withColumn("scientific_name_clean", normalize_key(name_col))


def range_features(records: DataFrame) -> DataFrame:
    """One row of range attributes per species key.

    Text attributes take their mode (most frequent non-null value, the smallest
    on a tie, '' counting as a value); area and length are sums (0 when all are
    missing); the record count counts every row; habitat flags are 1 when any
    record's flag is true; the compilation year is the latest one.  Null keys
    are dropped.
    """
    keyed = records if "scientific_name_clean" in records.columns else with_species_key(records)
    aggs = [F.mode(F.col(src), True).alias(out) for out, src in RANGE_MODES]
    aggs += [
        F.coalesce(F.sum("range_area"), F.lit(0.0)).alias("range_area"),
        F.coalesce(F.sum("range_length"), F.lit(0.0)).alias("range_length"),
        F.count(F.lit(1)).alias("num_spatial_records"),
        F.max(parse_flag("marine")).alias("has_marine"),
        F.max(parse_flag("terrestria")).alias("has_terrestrial"),
        F.max(parse_flag("freshwater")).alias("has_freshwater"),
        F.max("yrcompiled").alias("yrcompiled"),
    ]
    return (keyed.where(F.col("scientific_name_clean").isNotNull())
            .groupBy("scientific_name_clean").agg(*aggs)
            .select(*RANGE_FEATURE_COLUMNS))


def occurrence_features(sightings: DataFrame) -> DataFrame:
    """Sighting count, distinct countries and coordinate extremes per species key.

    Input is the output of ``load_occurrences``.  The spread is the product of
    the latitude and longitude ranges in square degrees; a single sighting
    gives 0, and so do sightings without coordinates.  Countries are counted as distinct non-null values.
    """
    agg = sightings.groupBy("scientific_name_clean").agg(
        F.count(F.lit(1)).alias("gbif_occurrence_count"),
        F.count_distinct("country").alias("gbif_country_count"),
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
    )
    return with_spread(agg)


def with_spread(agg: DataFrame) -> DataFrame:
    return (agg
            .withColumn("gbif_lat_range", F.col("lat_max") - F.col("lat_min"))
            .withColumn("gbif_lon_range", F.col("lon_max") - F.col("lon_min"))
            .withColumn("gbif_geo_spread", F.coalesce(F.col("gbif_lat_range") * F.col("gbif_lon_range"), F.lit(0.0)))
            .select(*OCCURRENCE_FEATURE_COLUMNS))


def occurrence_features_sql(sightings_sql: str) -> str:
    """The occurrence aggregation in portable SQL over a query of sightings."""
    return (
        "SELECT scientific_name_clean, CAST(count(*) AS BIGINT) AS gbif_occurrence_count, "
        "CAST(count(DISTINCT country) AS BIGINT) AS gbif_country_count, "
        "min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, "
        "max(longitude) AS lon_max, max(latitude) - min(latitude) AS gbif_lat_range, "
        "max(longitude) - min(longitude) AS gbif_lon_range, "
        "(max(latitude) - min(latitude)) * (max(longitude) - min(longitude)) AS gbif_geo_spread "
        f"FROM ({sightings_sql}) s GROUP BY scientific_name_clean"
    )
