"""Removal of repeated passages against a search over all stretches, on small odd rows."""

import random

import pytest
from pyspark.sql.functions import lit

from threatscape.llm.repeated_passages import remove_repeated_passages


def made_up(seed):
    rng = random.Random(seed)
    words = ["alpha", "béta", "of", "the", "x", "gamma delta", "1", "\n"]
    passages = [" ".join(rng.choice(words) for _ in range(rng.randrange(5, 90))) for _ in range(6)]
    texts = {0: None, 1: "", 2: "short", 3: "a" * 700, 4: "a" * 130 + "b" + "a" * 99, 5: "ab" * 300, 6: "ü" * 50, 7: "ü" * 51}
    for i in range(8, 60):
        texts[i * 3] = " ".join(rng.choice([rng.choice(passages), rng.choice(passages)[rng.randrange(40):], str(rng.random())]) for _ in range(rng.randrange(5)))
    return texts


def test_rows_without_an_id_of_their_own_stay_whole(spark):
    text = "some words that are said again and again " * 5
    rows = [(1, "other " * 3), (2, text), (2, text), (None, text), (None, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(bytes(r["kept"]).decode() for r in got) == sorted(t or "" for _, t in rows)
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
