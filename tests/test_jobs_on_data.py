import math
import os

from pyspark.sql import functions as F

from threatscape.plans import dashboard, dataset, evaluation, modeling


def test_export_round_trip_equals_dataset(spark, small_dir):
    ds = dataset.build_dataset_job(spark, small_dir)
    back = dataset.export_dataset_csv_job(spark, small_dir)
    cols = back.columns
    assert sorted(back.collect()) == sorted(ds.select(*cols).collect())


def test_dataset_counts_are_consistent(spark, small_dir):
    cov = {r.stage: r.value for r in dataset.coverage_report_job(spark, small_dir).collect()}
    ds = dataset.published_dataset(spark, small_dir)
    assert cov["dataset"] == ds.count() <= cov["merged_full_data"] <= cov["assessments_read"]
    assert ds.select("assessment_id").distinct().count() == ds.count()
    assert ds.where(F.col("category_final").isin("DD") | F.col("category_final").isNull()).count() == 0


def test_views_are_complete(spark, small_dir):
    dist = dashboard.status_distribution_job(spark, small_dir).collect()
    assert [r.code for r in dist] == ["LC", "NT", "VU", "EN", "CR"]
    comp = dashboard.group_composition_job(spark, small_dir, min_size=10).collect()
    by_group = {}
    for r in comp:
        by_group.setdefault(r.group_value, []).append(r.share)
    assert by_group and all(len(v) == 5 and abs(sum(v) - 1) < 1e-9 for v in by_group.values())
    bins = dashboard.rate_by_range_bin_job(spark, small_dir).collect()
    mapped = dashboard.mapped_by_label_job(spark, small_dir).count()
    assert sum(r.n_species for r in bins) <= mapped and [r.bin for r in bins] == list(range(len(bins)))


def test_split_and_baseline(spark, small_dir):
    split = modeling.stratified_split_job(spark, small_dir)
    n = split.count()
    assert split.where("is_test").count() == math.ceil(0.2 * n)
    base = modeling.majority_baseline_job(spark, small_dir).first()
    assert base.roc_auc is None and 0 <= base.accuracy <= 1


def test_stand_in_score_metrics_agree(spark, small_dir):
    m = evaluation.binary_metrics_job(spark, small_dir).first()
    cm = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix_job(spark, small_dir).collect()}
    assert (m.tp, m.fp, m.fn, m.tn) == (cm[(1, 1)], cm[(0, 1)], cm[(1, 0)], cm[(0, 0)])


def test_build_without_optional_sources(spark, small_dir):
    import tempfile

    folder = tempfile.mkdtemp(prefix="partial-")
    for name in ("assessments", "range_files"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    ds = dataset.build_dataset_job(spark, folder)
    assert ds.count() > 0
    # Without an occurrence source nothing is known of sightings, which isn't the same as none.
    assert ds.agg(F.max("gbif_occurrence_count"), F.max("gbif_geo_spread")).first() == (None, None)
    assert ds.where(F.col("lat_min").isNotNull()).count() == 0


def test_range_file_jobs_equal_direct_decode(spark, data_root):
    from threatscape.sources.dbf import ingest_range_files
    from threatscape.sources.exports import RANGE_COLUMNS
    from threatscape.sources.tables import read_table

    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        records, rejects = ingest_range_files(read_table(spark, data_dir, "range_files"))
        direct = records.select(*[n for n, _ in RANGE_COLUMNS]).collect()
        assert sorted(map(repr, dataset.ingest_range_files_job(spark, data_dir).collect())) == sorted(map(repr, direct))
        assert sorted(dataset.range_file_rejects_job(spark, data_dir).collect()) == sorted(rejects.collect())


def test_split_quotas_on_data(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        rows = modeling.stratified_split_job(spark, data_dir).collect()
        n = len(rows)
        counts = {c: sum(1 for r in rows if r.threatened == c) for c in (0, 1)}
        n_test = math.ceil(0.2 * n)
        n_train = n - n_test
        floors = {c: (n_train * k) // n for c, k in counts.items()}
        if sum(floors.values()) < n_train:
            frac = {c: (n_train * k) % n for c, k in counts.items()}
            floors[max(frac, key=lambda c: (frac[c], -c))] += 1
        for c in (0, 1):
            test_c = sum(1 for r in rows if r.threatened == c and r.is_test)
            assert test_c == counts[c] - floors[c]
        assert len({r.assessment_id for r in rows}) == n
