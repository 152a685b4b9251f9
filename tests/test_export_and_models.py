import datetime as dt
import math
import os
import tempfile

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from threatscape.plans import modeling
from threatscape.plans.modeling import NUMERIC, fit_logistic, in_small_parts, model_matrix, scaling_statistics, score
from threatscape.sources.csv_export import read_csv, write_csv


def test_csv_round_trip_keeps_values(spark):
    # Made-up text values that exercise quoting, outer spaces and line breaks.
    rows = [(1, " padded ", 'say "hi", ok', 1.0000000000000002, dt.datetime(2020, 1, 2, 3, 4, 5, 123456)),
            (2, "", None, float("inf"), None), (3, "line\nbreak", "Ладога", -0.0, dt.datetime(1999, 12, 31)),
            (4, None, "a,b", 3.14159e-300, dt.datetime(2026, 6, 30, 23, 59, 59))]
    df = spark.createDataFrame(rows, "id long, a string, b string, x double, t timestamp")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    write_csv(df, out)
    back = read_csv(spark, out, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def synthetic_rows(spark, n=400, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        cls = ["AVES", "REPTILIA", "INSECTA"][i % 3]
        area = float(rng.uniform(0, 12))
        label = int(rng.random() < 1 / (1 + math.exp(area - 6 + (1.0 if cls == "AVES" else 0.0))))
        rows.append((i, cls, f"O{i % 5}", f"F{i % 7}", area, float(rng.uniform(0, 9)), 0.0, 1.0, 0.0,
                     float(i % 2), 2000.0 + i % 20, 0.0, 0.0, 0.0, label))
    cols = ("assessment_id long, class_final string, order_final string, family_final string, "
            + ", ".join(f"{c} double" for c in NUMERIC) + ", threatened int")
    return spark.createDataFrame(rows, cols)


def numpy_logistic(x, y, w, c=1.0, iters=200):
    """Newton's method on 0.5|b|^2 + C sum w_i logloss_i (intercept unpenalised)."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = pen @ beta + c * xb.T @ (w * (p - y))
        hess = pen + c * (xb.T * (w * p * (1 - p))) @ xb
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_logistic_matches_numpy_and_reloads(spark):
    rows = model_matrix(synthetic_rows(spark))
    model = fit_logistic(rows)
    got = {r.assessment_id: r.probability for r in score(model, rows, inclusive=False).collect()}
    pdf = rows.orderBy("assessment_id").toPandas()
    stats = {r.feature: (r.mean, r.scale) for r in scaling_statistics(rows).collect()}
    cats = []
    for c in ("class_final", "order_final", "family_final"):
        for v in sorted(pdf[c].unique()):
            cats.append((pdf[c] == v).astype(float).to_numpy())
    nums = [((pdf[c] - stats[c][0]) / stats[c][1]).to_numpy() for c in NUMERIC]
    x = np.column_stack(cats + nums)
    y = pdf["threatened"].to_numpy().astype(float)
    n, pos = len(y), y.sum()
    w = np.where(y == 1, n / (2 * pos), n / (2 * (n - pos)))
    beta = numpy_logistic(x, y, w)
    want = 1 / (1 + np.exp(-(np.hstack([x, np.ones((n, 1))]) @ beta)))
    assert np.allclose([got[i] for i in pdf["assessment_id"]], want, atol=2e-4)
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "lr")
    model.write().overwrite().save(path)
    again = {r.assessment_id: r.probability for r in score(PipelineModel.load(path), rows, False).collect()}
    assert again == got
    unseen = rows.limit(3).withColumn("family_final", F.lit("never seen"))
    assert score(model, unseen, True).count() == 3


def test_training_rows_are_dealt_out_by_their_number(spark):
    rows = spark.range(2000).withColumnRenamed("id", "assessment_id").coalesce(1)
    sizes = in_small_parts(rows, 100).rdd.glom().map(len).collect()
    assert sum(sizes) == 2000 and max(sizes) < 200
    assert in_small_parts(rows, 2000).rdd.getNumPartitions() == 1


def test_logistic_rows_of_one_part_are_dealt_out(spark, monkeypatch):
    rows = model_matrix(synthetic_rows(spark)).coalesce(1)
    want = score(fit_logistic(rows), rows, inclusive=False).orderBy("assessment_id").collect()
    parts = []

    def watched(table, most):
        dealt = in_small_parts(table, most)
        parts.append(dealt.rdd.getNumPartitions())
        return dealt

    monkeypatch.setattr(modeling, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(modeling, "in_small_parts", watched)
    got = score(fit_logistic(rows), rows, inclusive=False).orderBy("assessment_id").collect()
    assert parts == [4]
    assert np.allclose([r.probability for r in got], [r.probability for r in want], atol=1e-4)
