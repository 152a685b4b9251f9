"""Jobs over exports that change, lack columns or name them differently."""

import os
import shutil

import pytest

from threatscape.operators.metrics import roc_auc
from threatscape.plans import dashboard, dataset, modeling
from threatscape.streaming.ranges import ingested_records, start_range_ingest

SOURCES = ("assessments", "range_files", "range_basins", "occurrences")


def copied(small_dir, folder, *names):
    for name in names:
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    return str(folder)


def test_tables_follow_their_inputs(spark, small_dir, tmp_path):
    folder = copied(small_dir, tmp_path, *SOURCES)
    before = dashboard.served_table_job(spark, folder)
    n = before.count()
    assert modeling.stratified_split_job(spark, folder).count() == n
    rows = spark.read.parquet(f"{small_dir}/assessments.parquet").orderBy("assessment_id").limit(60).toPandas()
    rows.to_parquet(f"{folder}/assessments.parquet", coerce_timestamps="us")
    spark.catalog.clearCache()
    after = dashboard.served_table_job(spark, folder).count()
    assert 0 < after < n and modeling.stratified_split_job(spark, folder).count() == after
    assert dataset.build_dataset_job(spark, folder).count() == after
    assert len(before.collect()) == n


def test_build_without_range_sources_and_with_other_column_names(spark, small_dir, tmp_path):
    folder = copied(small_dir, tmp_path, "assessments")
    sightings = spark.read.parquet(f"{small_dir}/occurrences.parquet")
    sightings.withColumnsRenamed({"decimalLatitude": "latitude", "decimalLongitude": "longitude"}).write.parquet(f"{folder}/occurrences.parquet")
    assert dataset.load_occurrences_job(spark, folder).count() == dataset.load_occurrences_job(spark, small_dir).count() > 0
    built = dataset.build_dataset_job(spark, folder)
    assert built.filter("gbif_occurrence_count > 0").count() > 0 == built.filter("range_area > 0").count()


def test_colliding_assessment_column_fails(spark, small_dir, tmp_path):
    folder = copied(small_dir, tmp_path, "range_basins")
    spark.read.parquet(f"{small_dir}/assessments.parquet").selectExpr("*", "1 AS yrcompiled").write.parquet(f"{folder}/assessments.parquet")
    with pytest.raises(ValueError, match="yrcompiled"):
        dataset.build_dataset_job(spark, folder)


def test_auc_of_no_rows_is_null(spark):
    assert roc_auc(spark.createDataFrame([], "actual int, score double")).first()[0] is None


def test_files_with_old_dates_are_ingested(spark, small_dir, tmp_path):
    files = [r for r in spark.read.parquet(f"{small_dir}/range_files.parquet").collect() if r.path.endswith(".dbf") and r.size_bytes > 2000][:2]
    tree, out, progress = (str(tmp_path / name) for name in ("tree", "out", "progress"))
    os.mkdir(tree)
    counts = []
    for i, row in enumerate(files):
        path = f"{tree}/{i}.dbf"
        with open(path, "wb") as file:
            file.write(row.content)
        if i:  # arrives after the first one was read, with an older date
            os.utime(path, (os.path.getmtime(path) - 30 * 86400,) * 2)
        start_range_ingest(spark, tree, out, progress).awaitTermination()
        counts.append(ingested_records(spark, out).count())
    assert len(counts) == 2 and 0 < counts[0] < counts[1]
