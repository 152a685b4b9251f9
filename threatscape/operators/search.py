"""Literal, case-insensitive substring search of many queries over species names.

Comparing every query with every name is a cross product.  Two things avoid it:

* Names are read in parts by ascending key, each several times as large as all before it.
  A query takes part until it has its first ``k`` matches, so a short text that is in
  most names is done after the first few hundred of them.
* Within a part, both sides are indexed by character n-grams (n = 1 to 3): a name can
  contain a query only if it contains each of the query's n-grams.  Each query is joined,
  by plain equi-join, to the names holding its rarest n-gram, and only those candidates
  are checked with ``contains``.

Identical query texts are searched once.  Matches are ranked in two steps (per hash bucket,
then overall), so that one query's matches are not ranked in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatscape.functions import strip_space
from threatscape.session import checkpoint_root

GRAM = 3
RANK_BUCKETS = 64
FIRST_PART = 500  # names in the first part
GROWTH = 8


def _grams(text: Column, n: int) -> Column:
    """Distinct substrings of length ``n`` of ``text`` (empty when it is shorter)."""
    return F.when(
        F.length(text) >= n,
        F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - n + 1),
                                     lambda i: F.substring(text, i, n))),
    ).otherwise(F.array().cast("array<string>"))


def query_text(c: str | Column) -> Column:
    """The search text: outer white space removed, lower-cased."""
    return F.lower(strip_space(c))


def _candidates(docs: DataFrame, queries: DataFrame, n_fields: int) -> DataFrame:
    """(q, _key, fields) of the rows that hold each query's rarest n-gram."""
    gram_arrays = [_grams(F.col(f"_f{i}"), n) for i in range(n_fields) for n in range(1, GRAM + 1)]
    postings = docs.select("*", F.explode(F.array_distinct(F.flatten(F.array(*gram_arrays)))).alias("gram"))
    q_grams = queries.select("q", F.explode(_grams(F.col("q"), F.least(F.length("q"), F.lit(GRAM)))).alias("gram"))
    # Frequencies only of grams some query contains.
    gram_freq = (postings.select("gram").join(q_grams.select("gram").distinct(), "gram", "left_semi")
                 .groupBy("gram").agg(F.count(F.lit(1)).alias("df")))
    # A gram absent from every name means no match at all.
    pick = (q_grams.join(gram_freq, "gram", "left")
            .groupBy("q").agg(F.min_by("gram", F.struct(F.coalesce("df", F.lit(0)), "gram")).alias("gram")))
    # Postings are many times as large as the names they are estimated by, so they are never
    # broadcast; only those of the picked n-grams are shuffled.
    held = postings.join(pick.select("gram").distinct(), "gram", "left_semi")
    return pick.join(held.hint("merge"), "gram").drop("gram")


def search(rows: DataFrame, queries: DataFrame, key: str, fields: list[str],
           query_id: str = "query_id", query_col: str = "query_text", k: int = 30) -> DataFrame:
    """Up to ``k`` matching rows per query, by ``key`` ascending.

    A row matches when the query text occurs literally in any of ``fields``
    (lower-cased, nulls read as ''); a blank query matches nothing.  Keys are numbers.
    Returns (query_id, rank, key).
    """
    checkpoint_root(rows.sparkSession)
    n, low, high = rows.agg(F.count(key), F.min(key), F.max(key)).first()
    sizes = [FIRST_PART * GROWTH**i for i in range(64) if FIRST_PART * GROWTH**i < n]
    cuts = rows.agg(F.percentile_approx(key, [size / n for size in sizes], 100_000)).first()[0] if sizes else []
    ends = sorted({*cuts, high}) if n else []

    lowered = [F.lower(F.coalesce(F.col(f), F.lit(""))) for f in fields]
    asked = queries.select(F.col(query_id).alias("_qid"), query_text(query_col).alias("q")).where(F.col("q") != "")
    left = asked.select("q").distinct().withColumn("found", F.lit(0)).checkpoint()
    found = left.select("q", F.lit(low).alias("_key")).limit(0)
    for begin, end in zip([None, *ends], ends):
        part = rows.where((F.col(key) <= end) & (F.lit(True) if begin is None else F.col(key) > begin))
        docs = part.select(F.col(key).alias("_key"), *[c.alias(f"_f{i}") for i, c in enumerate(lowered)])
        hit = reduce(Column.__or__, (F.col(f"_f{i}").contains(F.col("q")) for i in range(len(fields))))
        matches = _candidates(docs, left, len(fields)).where(hit).select("q", "_key")
        bucket = F.pmod(F.hash("_key"), F.lit(RANK_BUCKETS))
        local = (matches.withColumn("_b", bucket)
                 .withColumn("_r", F.row_number().over(Window.partitionBy("q", "_b").orderBy("_key")))
                 .where(F.col("_r") <= k))
        first = (local.join(left, "q").withColumn("_r", F.col("found") + F.row_number().over(Window.partitionBy("q").orderBy("_key")))
                 .where(F.col("_r") <= k).select("q", "_key").checkpoint())
        found = found.union(first)
        left = (left.join(first.groupBy("q").agg(F.count("*").alias("more")), "q", "left")
                .select("q", (F.col("found") + F.coalesce("more", F.lit(0))).alias("found")).where(F.col("found") < k).checkpoint())
        if left.isEmpty():
            break
    top = found.withColumn("rank", F.row_number().over(Window.partitionBy("q").orderBy("_key")).cast("int"))
    return asked.join(top, "q").select(F.col("_qid").alias(query_id), "rank", F.col("_key").alias(key))
