"""Evaluation of a score against the threatened label.

Without a fitted model the evaluation jobs use a fixed range-size score,
``10000 / (10000 + max(range_area, 0))``, with a strict 0.5 threshold: small
ranges score high.  The same metric operators evaluate the models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatscape.operators import metrics
from threatscape.plans.dataset import published_dataset


def range_score(dataset: DataFrame) -> DataFrame:
    """(assessment_id, actual, score, prediction) with the range-size stand-in score."""
    area = F.greatest(F.col("range_area"), F.lit(0.0))
    score = F.lit(10000.0) / (F.lit(10000.0) + area)
    return dataset.select(
        "assessment_id", F.col("threatened").alias("actual"), score.alias("score"),
        F.when(score > 0.5, 1).otherwise(0).alias("prediction"))


def _scored(spark, data_dir):
    return range_score(published_dataset(spark, data_dir))


def binary_metrics_job(spark, data_dir):
    """Confusion counts, accuracy, precision, recall and F1 of the range-size score."""
    return metrics.binary_metrics(_scored(spark, data_dir))


def roc_auc_job(spark, data_dir):
    """Exact ROC AUC of the range-size score."""
    return metrics.roc_auc(_scored(spark, data_dir))


def classification_report_job(spark, data_dir):
    """Per-class report of the range-size score."""
    return metrics.classification_report(_scored(spark, data_dir))


def confusion_matrix_job(spark, data_dir):
    """True-label-normalised confusion matrix of the range-size score."""
    return metrics.confusion_matrix(_scored(spark, data_dir))
