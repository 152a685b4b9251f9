import pytest
from pyspark.sql import functions as F

from threatscape.operators.features import occurrence_features, range_features, with_species_key
from threatscape.plans.dataset import (
    DATASET_COLUMNS, add_occurrences, check_no_collision, label_and_fill, merge_with_ranges,
)
from threatscape.sources.exports import conform_range_table, load_assessments, load_occurrences

# Made-up species: names, statuses and coordinates are invented for the test.
ASSESSMENTS = [
    (1, " Aus bus ", "VU", "AVES"), (2, "Cus dus", None, None), (3, "Eus fus", "DD", "AVES"),
    (4, "Gus hus", "LC", "AVES"), (5, None, "EN", "AVES"), (6, "AUS BUS", "NT", "AVES"),
    (7, "Ius jus", "EX", "AVES"),
]
RANGES = [
    ("aus bus", "EN", "AVES", "true", "10", "2010"), ("AUS BUS", "EN", "AVES", "no", "5", "2018"),
    ("Cus dus", "LC", "REPTILIA", "t", "bad", None), ("Cus dus", "CR", "AMPHIBIA", "1.0", None, None),
    (None, "LC", "AVES", "y", "99", "2020"), ("Ius jus", "CR", "AVES", "y", "1", "2001"),
]
OCCURRENCES = [
    ("Aus bus", "BR", "-10", "-50"), ("aus bus", "PE", "-5", "-70"), ("aus bus", "CL", None, "-71"),
    ("Gus hus", None, "3", "4"),
]
EXPECTED = {
    1: ("VU", "AVES", 1, 15.0, 2, 1, 2018.0, 2, 2, 100.0),
    2: ("CR", "AMPHIBIA", 1, 0.0, 2, 0, 0.0, 0, 0, 0.0),
    4: ("LC", "AVES", 0, 0.0, 0, 0, 0.0, 1, 0, 0.0),
    5: ("EN", "AVES", 1, 0.0, 0, 0, 0.0, 0, 0, 0.0),
    6: ("NT", "AVES", 0, 15.0, 2, 1, 2018.0, 2, 2, 100.0),
}


def build(spark):
    assess = load_assessments(spark.createDataFrame(
        ASSESSMENTS, "assessment_id long, scientific_name string, category string, class_name string"))
    ranges = conform_range_table(spark.createDataFrame(
        RANGES, "sci_name string, category string, class string, marine string, shape_area string, "
                "yrcompiled string"), "ranges")
    occ = load_occurrences(spark.createDataFrame(
        OCCURRENCES, "species string, countrycode string, decimallatitude string, decimallongitude string"))
    cols = [c for c in assess.columns]
    merged = merge_with_ranges(assess.select(*cols), range_features(with_species_key(ranges)))
    return add_occurrences(label_and_fill(merged), occurrence_features(occ))


def test_hand_checked_dataset(spark):
    out = build(spark)
    assert tuple(out.columns) == DATASET_COLUMNS
    got = {r.assessment_id: (r.category_final, r.class_final, r.threatened, r.range_area, r.num_spatial_records,
                             r.has_marine, r.yrcompiled, r.gbif_occurrence_count, r.gbif_country_count,
                             r.gbif_geo_spread) for r in out.collect()}
    assert got == EXPECTED


def test_join_preserves_rows_and_logs(spark):
    out = build(spark)
    row = out.where(F.col("assessment_id") == 1).first()
    assert abs(row.log_range_area - 2.772588722239781) < 1e-12
    assert row.lat_min == -10.0 and row.lon_max == -50.0
    none = out.where(F.col("assessment_id") == 5).first()
    assert none.lat_min is None and none.log_gbif_geo_spread == 0.0


def test_join_collision_fails(spark):
    left = spark.createDataFrame([("a", 1.0)], "scientific_name_clean string, yrcompiled double")
    right = spark.createDataFrame([("a", 2.0)], "scientific_name_clean string, yrcompiled double")
    with pytest.raises(ValueError):
        check_no_collision(left, right, "scientific_name_clean")
