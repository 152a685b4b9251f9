"""Reports over sightings, ranges and assessments, on small made-up tables."""

from pyspark.sql import functions as F
from threatscape.plans.dashboard import ranking_by_size

KEY = "scientific_name_clean"


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_ranking_at_every_size(spark):
    sizes = {"A": (35, 1), "B": (20, 0), "C": (9, 1), "Unknown": (60, 1), "D": (20, 1)}
    rows = [(f"n{i}", order, label) for order, (n, label) in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "scientific_name string, order_final string, threatened int")
    got = [tuple(r)[:4] for r in ranking_by_size(frame).orderBy("min_size", "rank").collect()]
    assert got == [(10, 1, "A", 35), (10, 2, "D", 20), (10, 3, "B", 20), (20, 1, "A", 35), (20, 2, "D", 20), (20, 3, "B", 20), (30, 1, "A", 35)]
