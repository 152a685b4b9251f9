"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from threatscape.llm.text import staged


SMALL = 500_000  # rows of two numbers that may be broadcast


def _written(links: DataFrame) -> tuple[DataFrame, Row]:
    """The distinct links as a table, and figures that change when the links do."""
    table = staged(links.filter("a <> b").distinct(), "links")
    return table, table.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links`` has columns ``a`` and ``b``.  Each round first hands every node's larger
    neighbours, then its smaller ones, to the smallest neighbour it knows, until the
    links form stars around their smallest node.  A round's links are grouped with
    partial minima, so a node with very many links takes no more memory than another.
    """
    links, before = _written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        side = F.broadcast if before["n"] <= SMALL else lambda table: table
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(side(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(side(down), "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link"))
        links, after = _written(small.select("link.a", "link.b"))
        if before == after:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
