import os
import tempfile

import numpy as np
import pandas as pd

from threatscape.operators.forest import draws, grow_forest
from threatscape.plans.modeling import CATEGORICAL, NUMERIC, ForestModel, fit_forest, score


def test_first_splits_are_the_best_of_the_sample(spark):
    rng = np.random.default_rng(3)
    table = pd.DataFrame({"key": rng.integers(-2**62, 2**62, 600), "group": rng.integers(0, 3, 600).astype(float),
                          "size": rng.integers(0, 8, 600).astype(float)})
    table.insert(1, "label", ((table["group"] == 1) | (rng.random(600) < table["size"] / 12)).astype(int))
    rows = spark.createDataFrame(table, "key long, label int, group double, size double").repartition(3)
    # Two of the four features are tried, so some trees split by the group and others by the size.
    grown = grow_forest(rows, [3], ["size"], (1.0, 1.0), trees=12, depth=1, least=3, seed=7)
    for tree in range(12):
        n = draws(table["key"].to_numpy(), tree, 7)
        assert 0.8 < n.mean() < 1.2

        def side(mask):
            return np.average(table["label"][mask], weights=n[mask]), n[mask].sum()

        column, value = grown.column[tree, 0], grown.value[tree, 0]
        left = (table["group"] == value if column == 0 else table["size"] <= grown.edges[0][value]).to_numpy()
        assert np.isclose(grown.share[tree, 1], side(left)[0]) and np.isclose(grown.share[tree, 2], side(~left)[0])
        if column == 1:
            def cost(edge):
                mask = (table["size"] <= edge).to_numpy()
                return sum(p * (1 - p) * w for p, w in (side(mask), side(~mask)))

            assert np.isclose(cost(grown.edges[0][value]), min(cost(e) for e in range(7)))
    assert set(grown.column[:, 0]) == {0, 1}


def test_thousands_of_categories_cost_no_memory_for_each_row(spark):
    # 30,000 rows with 30,000 families: one number for each slot would take 3.6 GB.
    rng = np.random.default_rng(5)
    n = 30_000
    table = pd.DataFrame({"assessment_id": np.arange(n), **{c: "A" for c in CATEGORICAL}, **{c: 0.0 for c in NUMERIC}})
    table["class_final"] = np.where(np.arange(n) % 2, "AVES", "MAMMALIA")
    table["family_final"] = [f"F{i}" for i in range(n)]
    table["log_range_area"] = rng.uniform(0, 12, n)
    table["threatened"] = (table["log_range_area"] < 5).astype(int)
    for c in NUMERIC[1:]:
        table[c] = table["log_range_area"]
    rows = spark.createDataFrame(table)
    model = fit_forest(rows)
    few = rows.limit(200)
    found = score(model, few, inclusive=False).orderBy("assessment_id").collect()
    assert all(0 <= r.probability <= 1 for r in found) and len(found) == 200
    path = os.path.join(tempfile.mkdtemp(prefix="forest-"), "model")
    model.save(path)
    assert score(ForestModel.load(path), few, inclusive=False).orderBy("assessment_id").collect() == found
