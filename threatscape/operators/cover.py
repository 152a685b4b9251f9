"""Choosing few sites that together hold every item."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatscape.session import checkpoint_root


def greedy_cover(holdings: DataFrame, site: list[str], item: str) -> DataFrame:
    """The sites that a greedy choice takes, in its order, until every item is held.

    Each step takes the site with the most items that no earlier one holds, on a tie the one
    with the smallest ``site`` columns, which are numbers.  Sites that share no open item don't
    influence each other, so every site that comes first for all of its open items is taken in
    the same pass: a pass takes many sites, and their order follows from what each one added.
    Returns ``site_rank``, the site, ``n_items`` it holds, ``n_new`` and ``covered_share``.
    Repeated rows change nothing, and rows with a null in any of the columns are skipped.
    The chosen sites are numbered in one task; the items never are in one.
    """
    checkpoint_root(holdings.sparkSession)
    left = holdings.select(*site, item).na.drop().distinct().checkpoint()
    held = left.groupBy(*site).agg(F.count("*").alias("n_items"))
    n_items = left.select(item).distinct().count()
    passes, open_pairs = [], left
    while not open_pairs.isEmpty():
        gains = open_pairs.groupBy(*site).agg(F.count("*").alias("n_new"))
        place = F.struct("n_new", *((-F.col(c)).alias(c) for c in site))
        first = open_pairs.join(gains, site).groupBy(item).agg(F.max(place).alias("first"))
        taken = first.groupBy("first").agg(F.count("*").alias("n")).where("n = first.n_new").select("first").checkpoint()
        passes.append(taken.select(*((-F.col(f"first.{c}")).alias(c) for c in site), "first.n_new"))
        open_pairs = open_pairs.join(first.join(taken, "first", "left_semi"), item, "left_anti").checkpoint()
    chosen = reduce(DataFrame.union, passes) if passes else held.select(*site, F.col("n_items").alias("n_new"))
    order = Window.orderBy(F.desc("n_new"), *site)
    return chosen.join(held, site).select(
        F.row_number().over(order).alias("site_rank"), *site, "n_items", "n_new",
        (F.sum("n_new").over(order.rowsBetween(Window.unboundedPreceding, 0)) / F.lit(n_items)).alias("covered_share"))
