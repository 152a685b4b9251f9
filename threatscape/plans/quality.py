"""Data-quality reports on the raw sources the dataset is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatscape.functions import THREATENED_CODES, missing_to_null, normalize_key, parse_number
from threatscape.plans.dashboard import served_rows
from threatscape.plans.dataset import published_range_records
from threatscape.sources.exports import (
    COUNTRY_CANDIDATES,
    LATITUDE_CANDIDATES,
    LONGITUDE_CANDIDATES,
    SPECIES_CANDIDATES,
    first_present,
)
from threatscape.sources.tables import normalize_headers, read_table


def occurrence_filter_report(raw: DataFrame) -> DataFrame:
    """How many occurrence rows each reader rule keeps or drops, in one pass.

    Stages: rows_read; no_species (species missing after the missing-value rule);
    bad_coordinates (a species but a latitude or longitude that does not parse);
    kept; species_keys and countries (distinct values among kept rows).
    """
    df = normalize_headers(raw)
    species = normalize_key(missing_to_null(F.col(first_present(df.columns, SPECIES_CANDIDATES))))
    lat = first_present(df.columns, LATITUDE_CANDIDATES)
    lon = first_present(df.columns, LONGITUDE_CANDIDATES)
    country_col = first_present(df.columns, COUNTRY_CANDIDATES)
    has_coords = F.lit(True)
    if lat and lon:
        has_coords = (parse_number(missing_to_null(F.col(lat))).isNotNull()
                      & parse_number(missing_to_null(F.col(lon))).isNotNull())
    country = missing_to_null(F.col(country_col)) if country_col else F.lit(None).cast("string")
    kept = species.isNotNull() & has_coords
    wide = df.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(species.isNull()).alias("no_species"),
        F.count_if(species.isNotNull() & ~has_coords).alias("bad_coordinates"),
        F.count_if(kept).alias("kept"),
        F.count_distinct(F.when(kept, species)).alias("species_keys"),
        F.count_distinct(F.when(kept, country)).alias("countries"),
    )
    stages = ["rows_read", "no_species", "bad_coordinates", "kept", "species_keys", "countries"]
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("n")) for s in stages])))


def range_source_summary(records: DataFrame) -> DataFrame:
    """Per range source (file name or basin table): records, species keys, measured
    areas and records whose own status is a threatened code."""
    return records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("scientific_name_clean").alias("n_species"),
        F.count_if(F.col("range_area").isNotNull()).alias("n_with_area"),
        F.count_if(F.col("category").isin(*THREATENED_CODES)).alias("n_threatened_status"),
    )


def occurrence_filter_report_job(spark, data_dir):
    """Occurrence rows kept and dropped by each reader rule."""
    return occurrence_filter_report(read_table(spark, data_dir, "occurrences"))


def range_source_summary_job(spark, data_dir):
    """Range records, species and measured areas per source file."""
    return range_source_summary(published_range_records(spark, data_dir))


def class_source_coverage(rows: DataFrame) -> DataFrame:
    """Per class over served rows: species rows, and the shares that are threatened,
    have a mapped range and have occurrence records, largest class first.

    Shows whether range maps and sightings cover threatened groups as well as
    others, since both feed the model's features.
    """
    n = F.count(F.lit(1))
    return (rows.groupBy("class_final").agg(
        n.alias("n_rows"),
        F.avg("threatened").alias("threatened_share"),
        (F.count_if(F.col("range_area") > 0) / n).alias("mapped_share"),
        (F.count_if(F.col("gbif_occurrence_count") > 0) / n).alias("sighted_share"))
        .orderBy(F.desc("n_rows"), F.asc("class_final")))


def class_source_coverage_job(spark, data_dir):
    """Range-map and occurrence coverage of each taxonomic class."""
    return class_source_coverage(served_rows(spark, data_dir))


def habitat_rates(rows: DataFrame) -> DataFrame:
    """Per combination of the marine, terrestrial and freshwater flags: served rows
    and their threatened share, most common combination first."""
    flags = ["has_marine", "has_terrestrial", "has_freshwater"]
    return (rows.groupBy(*flags)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("threatened").alias("threatened_share"))
            .orderBy(F.desc("n_rows"), *flags))


def habitat_rates_job(spark, data_dir):
    """Threatened share by habitat combination."""
    return habitat_rates(served_rows(spark, data_dir))
