"""The manifest's log, proofs and roots against plain trees."""

from hashlib import sha256

import pytest

from threatscape.llm import manifest


def joined(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [joined(nodes[i: i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("bits", [1, 2, 10])
def test_every_leaf_leads_to_the_root(spark, bits):
    """Trees of 1 to 37 leaves, in pieces of 2, 4 and 1,024 leaves."""
    sizes = {None: 37, "": 1, "a": 2, "b": 3, "z": 9, "é": 8}
    rows = [(g, i, joined([str(g), str(i)]), i) for g, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "grp string, id int, digest string, path int")
    subroots = {g: root_of([joined([str(g), str(i)]) for i in range(n)]) for g, n in sizes.items()}
    root = root_of(list(subroots.values()))
    found = manifest.proofs(frame, "grp", "id", "digest", bits)
    got = found.select("row.*", "subroot", "root", manifest.folded("row.digest").alias("found")).collect()
    assert sorted(map(repr, (tuple(r)[:4] for r in got))) == sorted(map(repr, rows))
    assert all(r["subroot"] == subroots[r["grp"]] and r["root"] == r["found"] == root for r in got)


def test_odd_tables(spark):
    rows = [(None, "a", None), (1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (2, None, "")]
    frame = spark.createDataFrame(rows, "id int, root string, text string").withColumn("was", manifest.row_digest("id", "root", "text"))
    checked = manifest.verified(frame.withColumn("now", manifest.row_digest("id", "root", manifest.F.upper("text"))), "id", "root", "was", "now")
    assert sorted((r["id"] or 0, r["verified"]) for r in checked.collect()) == [(0, True), (1, False), (1, False), (1, False), (2, True)]
    assert manifest.verified(frame.filter("false"), "id", "root", "was", "was").count() == 0
