import math
import random

import numpy as np
from pyspark.sql import functions as F

from threatscape.operators import metrics
from threatscape.operators.histogram import histogram, nice_step
from threatscape.operators.quantiles import assign_bins, collapse_edges, exact_quantiles, values_at_ranks
from threatscape.operators.sampling import capped_sample, split_quotas, stratified_split
from threatscape.operators.search import search


def values_df(spark, xs):
    return spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, x double")


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    xs = [round(rng.gauss(5, 2), 1) for _ in range(3000)] + [4.0] * 900
    n, edges = exact_quantiles(values_df(spark, xs), "x")
    assert n == len(xs)
    assert np.allclose(edges, np.quantile(xs, [0, 0.2, 0.4, 0.6, 0.8, 1.0]), rtol=0, atol=1e-12)


def test_selection_with_tiny_sketch_falls_back_exactly(spark):
    xs = [float(v % 97) for v in range(2000)]
    got = values_at_ranks(values_df(spark, xs), "x", [0, 10, 999, 1999], len(xs), accuracy=10)
    s = sorted(xs)
    assert got == {0: s[0], 10: s[10], 999: s[999], 1999: s[1999]}


def test_bins_follow_right_closed_rule(spark):
    xs = [1, 1, 1, 2, 3, 9]
    df = values_df(spark, [float(x) for x in xs])
    _, edges = exact_quantiles(df, "x")
    edges = collapse_edges(edges)
    assert edges == [1.0, 2.0, 3.0, 9.0]
    bins = [r.bin for r in assign_bins(df, "x", edges).orderBy("id").collect()]
    assert bins == [0, 0, 0, 0, 1, 2]
    const = values_df(spark, [1.0] * 5)
    _, edges = exact_quantiles(const, "x")
    assert collapse_edges(edges) == [1.0]
    assert {r.bin for r in assign_bins(const, "x", collapse_edges(edges)).collect()} == {None}


def test_split_quotas_and_stability(spark):
    assert split_quotas({0: 3, 1: 1}) == {0: (2, 1), 1: (1, 0)}
    rows = [(i, 1 if i % 3 == 0 else 0) for i in range(1001)]
    df = spark.createDataFrame(rows, "id long, threatened int")
    a = {r.id: r.is_test for r in stratified_split(df, "id").collect()}
    b = {r.id: r.is_test for r in stratified_split(df.repartition(7), "id", buckets=16).collect()}
    assert a == b and len(a) == 1001
    quotas = split_quotas({0: 667, 1: 334})
    test = [i for i, t in a.items() if t]
    assert len(test) == math.ceil(0.2 * 1001)
    assert sum(1 for i in test if i % 3 == 0) == quotas[1][1]


def test_capped_sample(spark):
    df = spark.range(500).withColumn("v", F.col("id") * 2)
    s1 = [r.id for r in capped_sample(df, "id", 40, 42).collect()]
    s2 = [r.id for r in capped_sample(df.repartition(5), "id", 40, 42).collect()]
    assert len(set(s1)) == 40 and sorted(s1) == sorted(s2)
    assert capped_sample(df, "id", 1000, 42).count() == 500


def test_binary_metrics_reproduce_published_figures(spark):
    for tp, fp, fn, tn, exp in [(7102, 7847, 1630, 10866, (0.6546912005829841, 0.47508194528062075,
                                                           0.8133302794319743, 0.5998057514463072)),
                                (0, 0, 8732, 18713, (0.681836400072873, 0.0, 0.0, 0.0))]:
        rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
        df = spark.createDataFrame(rows, "actual int, prediction int")
        m = metrics.binary_metrics(df).first()
        assert (m.tp, m.fp, m.fn, m.tn) == (tp, fp, fn, tn)
        assert np.allclose([m.accuracy, m.precision, m.recall, m.f1], exp, atol=1e-12)


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def test_roc_auc_exact(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "score double, actual int")
    assert metrics.roc_auc(df).first()[0] == 0.875
    rng = random.Random(3)
    scores = [round(rng.random(), 2) for _ in range(800)]
    labels = [1 if rng.random() < s else 0 for s in scores]
    df = spark.createDataFrame(list(zip(scores, labels)), "score double, actual int")
    assert abs(metrics.roc_auc(df, buckets=16).first()[0] - brute_auc(scores, labels)) < 1e-12
    one = spark.createDataFrame([(0.3, 1)], "score double, actual int")
    assert metrics.roc_auc(one).first()[0] is None


def test_report_and_confusion(spark):
    rows = [(1, 1)] * 3 + [(0, 1)] * 1 + [(1, 0)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "actual int, prediction int")
    rep = {r.row_name: r for r in metrics.classification_report(df).collect()}
    assert rep["Threatened"].precision == 0.75 and rep["Threatened"].support == 5
    assert rep["Not Threatened"].recall == 0.8 and rep["accuracy"].f1 == 0.7
    assert abs(rep["weighted avg"].f1 - (rep["Threatened"].f1 + rep["Not Threatened"].f1) / 2) < 1e-12
    cm = {(r.actual, r.predicted): r.share for r in metrics.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 0.8, (0, 1): 0.2, (1, 0): 0.4, (1, 1): 0.6}


def test_search_matches_brute_force(spark):
    # Made-up names and queries, including pattern characters and non-Latin text.
    names = [(1, "Aus bus", "Common Toad"), (2, "Cus dus", None), (3, "Eus_fus", "Ла́дожская нерпа"),
             (4, "Gus%hus", "Big [red] (fox)"), (5, None, "a.b"), (6, "Aus bustus", "toad")]
    names += [(10 + i, f"Genus{i} epithet", "toad" if i % 2 else None) for i in range(50)]
    queries = [(1, " TOAD "), (2, "%"), (3, "_"), (4, "[red]"), (5, "(fox"), (6, "."), (7, "   "),
               (8, "нерпа"), (9, "us b"), (10, "zzz"), (11, "a"), (12, "toad" * 30)]
    rows = spark.createDataFrame(names, "assessment_id long, scientific_name string, main_common_name string")
    qdf = spark.createDataFrame(queries, "query_id long, query_text string")
    got = {}
    for r in search(rows, qdf, "assessment_id", ["scientific_name", "main_common_name"], k=30).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.assessment_id))
    for qid, text in queries:
        q = text.strip().lower()
        want = [] if not q else sorted(
            i for i, s, c in names if q in (s or "").lower() or q in (c or "").lower())[:30]
        assert [a for _, a in sorted(got.get(qid, []))] == want, text


def test_histogram_matches_rule(spark):
    assert nice_step(8.2) == 0.5 and nice_step(0) == 1.0 and nice_step(40) == 1.0 and nice_step(41) == 2.0
    xs = [0.3, 1.1, 2.2, 8.5, 8.5, 4.0]
    df = spark.createDataFrame([(x, "T" if i % 2 else "N") for i, x in enumerate(xs)], "v double, s string")
    got = {(r.bin_start, r.s): r.n for r in histogram(df, "v", "s").collect()}
    want = {}
    for i, x in enumerate(xs):
        b = min(math.floor(x / 0.5), math.ceil(8.5 / 0.5) - 1)
        key = (b * 0.5, "T" if i % 2 else "N")
        want[key] = want.get(key, 0) + 1
    assert got == want
