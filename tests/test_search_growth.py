"""Name search compares more names only in proportion to the data."""

import random
import re

from threatscape.operators import search as module
from threatscape.plans.dashboard import lookup_profile


def test_candidates_grow_in_proportion(spark, monkeypatch):
    counted, plain = [], module._candidates

    def watched(*arguments):
        found = plain(*arguments).cache()
        counted[-1] += found.count()
        return found

    monkeypatch.setattr(module, "_candidates", watched)
    rng = random.Random(1)
    syllables = ["ba", "co", "du", "fe", "gi", "la", "mo", "nu", "ra", "si"]
    names = [(i * 3, "".join(rng.choice(syllables) for _ in range(6)), None) for i in range(8000)]
    texts = ["a", "ba", "bac", "o", " LA ", "bacodu", "zz", "%", "", "numosira"]
    for size in (1000, 8000):
        counted.append(0)
        rows = spark.createDataFrame(names[:size], "id long, name string, other string")
        queries = spark.createDataFrame([(n, texts[n % 10]) for n in range(size // 50)], "query_id long, query_text string")
        got = sorted(tuple(r) for r in module.search(rows, queries, "id", ["name", "other"]).collect())
        expected = []
        for n in range(size // 50):
            text = texts[n % 10].strip().lower()
            hits = [i for i, name, _ in names[:size] if text and text in name][:30]
            expected += [(n, rank, i) for rank, i in enumerate(hits, 1)]
        assert got == sorted(expected)
    assert counted[1] <= 8 * counted[0]


def test_no_names_and_no_queries(spark):
    rows = spark.createDataFrame([(1, "a")], "id long, name string")
    queries = spark.createDataFrame([(1, "a")], "query_id long, query_text string")
    assert module.search(rows.limit(0), queries, "id", ["name"]).count() == 0
    assert module.search(rows, queries.limit(0), "id", ["name"]).count() == 0


def joins(frame):
    """Each join of the plan with its first key, such as ``SortMergeJoin gram``."""
    return {f"{kind} {key}" for kind, key in re.findall(r"(\w+Join) \[(\w+)#", frame._jdf.queryExecution().executedPlan().toString())}


def stored(spark, folder, *content):
    """Rows read from files, whose size is known before they are read."""
    spark.createDataFrame(*content).write.parquet(str(folder))
    return spark.read.parquet(str(folder))


def test_postings_are_never_broadcast(spark, tmp_path):
    docs = stored(spark, tmp_path / "docs", [(1, "abc"), (2, "bcd")], "_key long, _f0 string")
    queries = stored(spark, tmp_path / "queries", [("bc", 0), ("d", 0)], "q string, found int")
    found = module._candidates(docs, queries, 1)
    assert "SortMergeJoin gram" in joins(found)
    assert {(r["q"], r["_key"]) for r in found.collect()} == {("bc", 1), ("bc", 2), ("d", 2)}


def test_profiles_are_never_broadcast(spark, tmp_path):
    rows = stored(spark, tmp_path / "rows", [(1, "Abc", None, "LC", "A", "B", "C", 2.0), (2, "Bcd", "", "EN", "A", "B", "D", 0.0)],
                  "assessment_id long, scientific_name string, main_common_name string, category_final string, "
                  "class_final string, order_final string, family_final string, range_area double")
    found = lookup_profile(rows, spark.createDataFrame([(7, "bc"), (8, "D"), (9, "x")], "query_id long, query_text string"))
    assert "BroadcastHashJoin assessment_id" not in joins(found)
    assert {(r["query_id"], r["assessment_id"], r["category_final"]) for r in found.collect()} == {(7, 1, "LC"), (8, 2, "EN")}
