"""Small served views and scores against the tables they are made from."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from threatscape.plans import dashboard, modeling
from threatscape.plans.dataset import published_dataset


def test_counts_and_leading_group(spark, small_dir):
    rows = published_dataset(spark, small_dir).select("category_final", "threatened", "class_final", "scientific_name").collect()
    counts = {tuple(r) for r in dashboard.status_value_counts_job(spark, small_dir).select("value", "n").collect()}
    assert {(code, n) for code, n in Counter(r["category_final"] for r in rows).items()} <= counts
    groups = {}
    for r in rows:
        groups.setdefault(r["class_final"] or "Unknown", []).append(r)
    known = {g: (sum(x["threatened"] for x in of) / len(of), sum(x["scientific_name"] is not None for x in of)) for g, of in groups.items() if g != "Unknown"}
    best = min((g for g in known if known[g][1] >= 5), key=lambda g: (-known[g][0], -known[g][1], g))
    assert tuple(dashboard.leading_group_job(spark, small_dir, min_size=5).first()) == (best, known[best][1], pytest.approx(known[best][0]))


def test_majority_baseline_on_uneven_labels(spark):
    rows = spark.range(100).select(F.col("id").alias("assessment_id"), (F.col("id") < 30).cast("int").alias("threatened"))
    got = modeling.majority_baseline(rows).first()
    assert (got["majority_label"], got["accuracy"], got["precision"], got["recall"], got["f1"]) == (0, 0.7, 0.0, 0.0, 0.0)


def test_logistic_scores_in_a_session_that_observes(spark, small_dir):
    """A session that has made an observation can't be sent to tasks, nor can what refers to it."""
    session = spark.newSession()
    seen = Observation()
    session.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    try:
        scores = modeling.logistic_regression_job(session, small_dir)
    except PySparkException as failure:
        pytest.fail(str(failure)[:300])
    assert scores.where("probability between 0 and 1").count() == scores.count() > 0
