"""Releases, their differences, folds and builds from partial sources."""

import tempfile

import pytest
from pyspark.sql import functions as F

from threatscape.operators.changes import table_changes
from threatscape.plans import catalog
from threatscape.plans.dataset import dataset_of
from threatscape.plans.releases import Releases, release_diff
from threatscape.plans.unseen import assign_folds
from threatscape.sources.exports import conform_range_table
from threatscape.sources.tables import ASSESSMENTS_SCHEMA


def test_earlier_releases_stay_readable_until_removed(spark):
    root = tempfile.mkdtemp(prefix="releases-")
    releases = Releases(spark, root)
    assert releases.versions() == []
    first, second = releases.publish(spark.range(3)), releases.publish(spark.range(5))
    assert (releases.read(first).count(), releases.read().count(), releases.manifest(second)["rows"]) == (3, 5, 5)
    with pytest.raises(ValueError):
        releases.remove(second)
    with pytest.raises(ValueError):
        Releases(spark, root).remove(first)
    releases.remove(first)
    assert releases.versions() == [second] and releases.read().count() == 5


def test_changes_treat_nulls_as_values(spark):
    old = spark.createDataFrame([(1, "a", 1), (2, None, 1), (3, None, None), (4, "x", 2)], "id int, name string, n int")
    new = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, None, None), (5, None, None)], "id int, name string, n int")
    got = sorted(tuple(r) for r in table_changes(old, new, "id", {"name": "title", "n": "n"}).collect())
    assert got == [(2, "changed", None, "b", 1, 1), (4, "removed", "x", None, 2, None), (5, "added", None, None, None, None)]


def test_release_diff_equals_a_comparison_of_both_datasets(spark, small_dir):
    rows = {r["assessment_id"]: r for r in release_diff(spark, small_dir, "2023-01-01 00:00:00").collect()}
    assert rows and all(r["change"] != "added" or r["old_category"] is None for r in rows.values())
    assert all((r["old_category"], r["old_spatial_records"], r["old_occurrence_count"]) != (r["new_category"], r["new_spatial_records"], r["new_occurrence_count"])
               for r in rows.values())
    assert release_diff(spark, small_dir, "2100-01-01 00:00:00").count() == 0


def test_folds_keep_groups_together_and_sizes_even(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 11 > 0, F.concat(F.lit("s"), (F.col("id") % 700).cast("string"))).alias("name"))
    got = {r["id"]: (r["name"], r["fold"]) for r in assign_folds(rows, "name", "id").collect()}
    again = {r["id"]: (r["name"], r["fold"]) for r in assign_folds(rows.repartition(7, "name"), "name", "id").collect()}
    assert got == again and len(got) == 3000
    folds = {}
    for name, fold in got.values():
        assert name is None or folds.setdefault(name, fold) == fold
    assert all(abs(sum(f == fold for _, f in got.values()) - 600) <= 20 for fold in range(5))


def test_missing_sources_leave_their_columns_unknown(spark):
    assessments = spark.createDataFrame([(1, "Aus bus", "VU")], "assessment_id long, scientific_name string, category string")
    row = dataset_of(assessments, None, None).first()
    assert (row["threatened"], row["range_area"], row["num_spatial_records"], row["gbif_occurrence_count"], row["log_gbif_geo_spread"]) == (1, 0.0, 0, None, None)
    seen = spark.createDataFrame([("aus bus",), ("aus bus",), (None,)], "scientific_name string")
    row = dataset_of(assessments, None, seen).first()
    assert (row["gbif_occurrence_count"], row["gbif_country_count"], row["gbif_geo_spread"]) == (2, 0, 0.0)
    assert conform_range_table(spark.createDataFrame([("VU",)], "category string"), "basins").count() == 0
    assert set(f.name for f in ASSESSMENTS_SCHEMA.fields) <= set(row.asDict())


def test_old_builds_are_removed_on_request(spark, small_dir):
    from threatscape.plans.dataset import publish_dataset

    before = publish_dataset(spark, small_dir)
    catalog.start_build(spark, small_dir)
    after = publish_dataset(spark, small_dir)
    assert before.root in catalog.remove_old_builds(spark, small_dir)
    assert spark.read.parquet(after.dataset).count() > 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(before.dataset)
