"""Extinction risk over time, and as honest probabilities."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatscape.plans.modeling import KEY, LABEL
from threatscape.plans.unseen import publish_cross_validation
from threatscape.sources.exports import load_assessments
from threatscape.sources.tables import read_table

# How far each status is from being safe; both extinct codes count fully.
STATUS_WEIGHTS = {"LC": 0, "NT": 1, "VU": 2, "EN": 3, "CR": 4, "EW": 5, "EX": 5}


def status_index_by_year(assessments: DataFrame) -> DataFrame:
    """A yearly index per class: 1 when all its species are safe, 0 when all are extinct.

    Global assessments with a usable status count.  A species has the weight of its last
    assessment up to a year's end (UTC), and before its first one that one's weight, so the
    index moves only when species are reassessed.  Only changes of weight are summed per
    class and year; species aren't multiplied by years.
    """
    weight = F.element_at(F.create_map(*(F.lit(x) for pair in STATUS_WEIGHTS.items() for x in pair)), F.col("category"))
    when = F.struct("assessment_date", "assessment_id")
    rated = assessments.where((F.col("scope") == "Global") & F.col("category").isin(*STATUS_WEIGHTS)).select(
        "taxonid", "class_name", weight.alias("weight"), when.alias("at"),
        F.year(F.date_from_unix_date(F.floor(F.unix_seconds("assessment_date") / 86400).cast("int"))).alias("year"))
    species = rated.groupBy("taxonid").agg(
        F.coalesce(F.max_by("class_name", F.when(F.col("class_name").isNotNull(), F.col("at"))), F.lit("Unknown")).alias("class_name"),
        F.min_by("weight", "at").alias("first"))
    yearly = rated.groupBy("taxonid", "year").agg(F.max_by("weight", "at").alias("weight")).join(species, "taxonid")
    before = F.lag("weight").over(Window.partitionBy("taxonid").orderBy("year"))
    moves = yearly.select("class_name", "year", (F.col("weight") - F.coalesce(before, "first")).alias("move")).groupBy("class_name", "year").agg(
        F.sum("move").alias("move"))
    first, last = rated.agg(F.min("year"), F.max("year")).first()
    every_year = F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))
    classes = species.groupBy("class_name").agg(F.count("*").alias("n_species"), F.sum("first").alias("start"))
    so_far = F.coalesce(F.sum("move").over(Window.partitionBy("class_name").orderBy("year")), F.lit(0))
    return classes.withColumn("year", F.explode(every_year)).join(moves, ["class_name", "year"], "left").select(
        "class_name", "year", "n_species", (1 - (F.col("start") + so_far) / (5 * F.col("n_species"))).alias("status_index"))


def calibrated(scores: DataFrame, score: str, label: str, out: str = "calibrated") -> DataFrame:
    """Adds the isotonic fit of ``label`` (0 or 1) on ``score``.

    Among all values that never fall as the score rises, these are closest to the labels.
    Rows of equal score are combined before the fit.
    """
    shares = scores.groupBy(F.col(score).alias("_score")).agg(F.avg(label).alias("_share"), F.count("*").cast("double").alias("_n"))
    vectors = VectorAssembler(inputCols=["_score"], outputCol="_features").transform(shares)
    model = IsotonicRegression(featuresCol="_features", labelCol="_share", weightCol="_n", predictionCol=out).fit(vectors)
    return scores.join(model.transform(vectors).select("_score", out), F.col(score) == F.col("_score")).drop("_score")


def status_index_by_year_job(spark, data_dir):
    """Extinction risk of each class, year by year."""
    return status_index_by_year(load_assessments(read_table(spark, data_dir, "assessments")))


def calibrated_risk_job(spark, data_dir):
    """The probability that a species is threatened, such that of those at 30 per cent about 30 per cent are."""
    return calibrated(publish_cross_validation(spark, data_dir).select(KEY, LABEL, "probability"), "probability", LABEL)
