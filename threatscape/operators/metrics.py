"""Binary classification metrics computed as aggregations.

Confusion counts are one ``agg`` of four conditional counts.  The exact ROC AUC
is the Mann-Whitney statistic: for each positive, the negatives with a lower
score plus half of those with an equal score.  Scores are first reduced to
distinct values with positive and negative counts, then cut into score-range
buckets (edges from ``percentile_approx``); cumulative negative counts come
from a small per-bucket table plus a window inside each bucket, so no task
sorts the whole column.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUC_BUCKETS = 1024


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def confusion_counts(df: DataFrame, actual: str = "actual", predicted: str = "prediction") -> DataFrame:
    a, p = F.col(actual), F.col(predicted)
    return df.agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    )


def binary_metrics(df: DataFrame, actual: str = "actual", predicted: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn, accuracy, precision, recall and F1 of label 1; 0 for a zero denominator."""
    c = confusion_counts(df, actual, predicted)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(
        "tp", "fp", "fn", "tn",
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def roc_auc(df: DataFrame, actual: str = "actual", score: str = "score", buckets: int = AUC_BUCKETS) -> DataFrame:
    """One row with the exact ROC AUC (ties count one half); null if a label is absent."""
    a = F.col(actual)
    distinct = (df.groupBy(F.col(score).alias("s"))
                .agg(F.count_if(a == 1).alias("pos"), F.count_if(a == 0).alias("neg")))
    edges = distinct.agg(F.percentile_approx("s", [i / buckets for i in range(1, buckets)], 10_000)).first()[0]
    splits = [float("-inf")] + sorted({e for e in edges or [] if e is not None} or {0.0}) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="s", outputCol="b", handleInvalid="keep").transform(distinct)
    per_bucket = bucketed.groupBy("b").agg(F.sum("neg").alias("bneg"))
    before = per_bucket.select("b", F.coalesce(F.sum("bneg").over(
        Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("neg_before_bucket"))
    within = F.coalesce(F.sum("neg").over(
        Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    credit = (bucketed.withColumn("neg_below", within)
              .join(F.broadcast(before), "b")
              .select((F.col("pos") * (F.col("neg_before_bucket") + F.col("neg_below") + F.col("neg") * 0.5))
                      .alias("c"), "pos", "neg"))
    return credit.agg(
        F.when((F.sum("pos") > 0) & (F.sum("neg") > 0),
               F.sum("c") / (F.sum("pos").cast("double") * F.sum("neg"))).alias("roc_auc"))


def classification_report(df: DataFrame, actual: str = "actual", predicted: str = "prediction",
                          names=("Not Threatened", "Threatened")) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    c = confusion_counts(df, actual, predicted)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    # Label 0 taken as positive swaps the roles of the counts.
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _ratio(2 * tp, 2 * tp + fp + fn), _ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    wide = c.select(
        p0.alias("p0"), r0.alias("r0"), f1_0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1"), s1.alias("s1"),
        _ratio(tp + tn, n).alias("acc"), n.alias("n"))
    p0c, r0c, f0c, s0c, p1c, r1c, f1c, s1c = (F.col(x) for x in ("p0", "r0", "f0", "s0", "p1", "r1", "f1", "s1"))
    nd = F.col("n").cast("double")

    def weighted(x0, x1):
        return F.when(F.col("n") == 0, F.lit(0.0)).otherwise((x0 * s0c + x1 * s1c) / nd)

    rows = F.array(
        F.struct(F.lit(names[0]).alias("row_name"), p0c.alias("precision"), r0c.alias("recall"),
                 f0c.alias("f1"), s0c.alias("support")),
        F.struct(F.lit(names[1]).alias("row_name"), p1c.alias("precision"), r1c.alias("recall"),
                 f1c.alias("f1"), s1c.alias("support")),
        F.struct(F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("row_name"), ((p0c + p1c) / 2).alias("precision"),
                 ((r0c + r1c) / 2).alias("recall"), ((f0c + f1c) / 2).alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("row_name"), weighted(p0c, p1c).alias("precision"),
                 weighted(r0c, r1c).alias("recall"), weighted(f0c, f1c).alias("f1"),
                 F.col("n").alias("support")),
    )
    return wide.select(F.inline(rows))


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "prediction") -> DataFrame:
    """Four (actual, predicted) cells with counts and shares of their actual label."""
    c = confusion_counts(df, actual, predicted)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n"),
                 (F.col("tn") + F.col("fp")).alias("row_n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n"),
                 (F.col("tn") + F.col("fp")).alias("row_n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n"),
                 (F.col("tp") + F.col("fn")).alias("row_n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n"),
                 (F.col("tp") + F.col("fn")).alias("row_n")),
    )
    return c.select(F.inline(cells)).select(
        "actual", "predicted", "n",
        F.when(F.col("row_n") == 0, F.lit(None).cast("double")).otherwise(F.col("n") / F.col("row_n")).alias("share"))
