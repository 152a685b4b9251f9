"""Periodic runs against a search over all periods, on small odd rows."""

import random

from threatscape.llm.periodic_runs import find_runs, periodic_runs, run_report


def all_runs(words, copies=4, min_words=6):
    found = {}
    for q in range(1, len(words)):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(min_words, copies * q):
                    found.setdefault((start, i - start), q)  # the smallest period comes first
                start = i - q + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_random_texts_match_a_search_over_all_periods():
    rng = random.Random(3)
    for n in range(600):
        words = []
        while len(words) < rng.randrange(80):
            unit = [rng.choice("ab" if n % 2 else "abcdefg") for _ in range(rng.randrange(1, 9))]
            words += (unit * rng.randrange(1, 7))[: rng.randrange(1, 50)]
        for copies in (3, 4):
            assert [tuple(r) for r in find_runs(words, copies)] == all_runs(words, copies), words


def test_texts_of_one_word_take_few_steps():
    assert find_runs(["x"] * 300_000).tolist() == [[0, 300_000, 1]]
    unit = [f"w{i}" for i in range(20_000)]
    assert find_runs(unit * 4 + unit[:7]).tolist() == [[0, 80_007, 20_000]]


def test_odd_rows_keep_their_columns(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, " \t\n", "c"), (4, "go on\tand on and on and on and on", "d"), (4, "x", "e"), (4, "x", "e"),
            (5, "\u00e9\u00a0x " * 6, "f")]
    frame = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = {(r["doc_id"], r["text"], r["runs"]): r["found"] for r in frame.select("*", periodic_runs("text").alias("found")).collect()}
    assert set(got) == set(rows)
    assert got[rows[0]]["collapsed"] == got[rows[2]]["collapsed"] == "" and got[rows[2]]["runs"] == []
    assert got[rows[3]]["collapsed"] == "go on and" and [tuple(r) for r in got[rows[3]]["runs"]] == [(1, 9, 2)]
    assert got[rows[6]]["collapsed"] == "\u00e9\u00a0x"
    assert frame.filter("false").select(periodic_runs("text")).count() == 0
    report = {r["doc_id"]: r for r in run_report(frame).collect()}
    assert report[1]["start"] is None and report[1]["n_runs"] == 0
    assert tuple(report[5])[1:6] == (1, 0, 6, 1, 6000)
