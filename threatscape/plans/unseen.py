"""Scores for rows that the model scoring them never learnt from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatscape.operators.features import range_features
from threatscape.operators.sampling import seeded_hash
from threatscape.plans.catalog import is_current, mark_current, publish_lock
from threatscape.plans.dataset import (KEY as NAME, merge_with_ranges, add_occurrences, publish_dataset, published_range_records,
                                       sighting_features, with_measures)
from threatscape.plans.modeling import KEY, LABEL, SEED, fit_forest, load_forest, model_matrix, score
from threatscape.sources.exports import load_assessments
from threatscape.sources.tables import read_optional, read_table

FOLDS = 5
FOLD_BUCKETS = 4096


def assign_folds(rows: DataFrame, group: str, key: str, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Adds ``fold``: rows of one group share it, and the folds are of nearly equal size.

    Groups fall into buckets by a seeded hash, rows without a group each by their own key.
    The buckets, a fixed number of them, are dealt out from the largest to the smallest, each
    to the fold with the fewest rows so far.  The result depends on the rows and the seed only.
    """
    whole = F.coalesce(F.concat(F.lit("g"), F.col(group).cast("string")), F.concat(F.lit("k"), F.col(key).cast("string")))
    dealt = rows.withColumn("_bucket", F.pmod(seeded_hash(whole, seed), F.lit(FOLD_BUCKETS)).cast("int"))
    sizes = sorted(((r["n"], r["_bucket"]) for r in dealt.groupBy("_bucket").agg(F.count("*").alias("n")).collect()), reverse=True)
    filled, chosen = [0] * folds, [0] * FOLD_BUCKETS
    for n, bucket in sizes:
        chosen[bucket] = filled.index(min(filled))
        filled[chosen[bucket]] += n
    return dealt.withColumn("fold", F.get(F.lit(chosen), F.col("_bucket"))).drop("_bucket")


def publish_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores each fold with a forest fitted on the others, and writes the scores once."""
    ws = publish_dataset(spark, data_dir)
    with publish_lock:
        if not is_current(spark, ws, "cross_validation"):
            dataset = spark.read.parquet(ws.dataset)
            rows = assign_folds(model_matrix(dataset).join(dataset.select(KEY, NAME), KEY), NAME, KEY)
            rows.write.mode("overwrite").parquet(ws.path("folds"))
            rows = spark.read.parquet(ws.path("folds"))
            scored = []
            for fold in range(FOLDS):
                train = rows.where(F.col("fold") != fold).drop("fold", NAME).cache()
                scored.append(score(fit_forest(train), rows.where(F.col("fold") == fold), inclusive=False))
                train.unpersist()
            reduce(DataFrame.union, scored).select(KEY, NAME, "fold", LABEL, "probability", "prediction").write.mode(
                "overwrite").parquet(ws.path("cross_validation"))
            mark_current(spark, ws, "cross_validation")
    return spark.read.parquet(ws.path("cross_validation"))


def cross_validated_scores_job(spark, data_dir):
    """Every labelled assessment scored by a forest that never saw its species."""
    return publish_cross_validation(spark, data_dir)


def data_deficient_rows(assessments: DataFrame, records: DataFrame, occurrences: DataFrame | None) -> DataFrame:
    """Data Deficient assessments with the measures that dataset rows have."""
    merged = merge_with_ranges(load_assessments(assessments), range_features(records)).where(F.col("category_final") == "DD")
    return add_occurrences(with_measures(merged), sighting_features(occurrences))


def predict_data_deficient_job(spark, data_dir):
    """Threat probability of Data Deficient species from the saved forest."""
    model, _ = load_forest(spark, data_dir)
    rows = data_deficient_rows(read_table(spark, data_dir, "assessments"), published_range_records(spark, data_dir),
                               read_optional(spark, data_dir, "occurrences"))
    shown = rows.select(KEY, "scientific_name", "range_area", F.coalesce("gbif_occurrence_count", F.lit(0)).alias("gbif_occurrence_count"))
    scored = score(model, model_matrix(rows), inclusive=True).select(KEY, "class_final", "probability", "prediction")
    return shown.join(scored, KEY).select(KEY, "scientific_name", "class_final", "range_area", "gbif_occurrence_count", "probability", "prediction")
