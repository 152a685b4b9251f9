"""Group rates, rankings, frequency tables and status compositions.

All of these aggregate on one small key (a taxonomic group or a status code),
so Spark combines partial counts map-side and only one row per group and
partition crosses the shuffle.  Rankings sort only the aggregated groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatscape.functions import STATUS_CODES, status_label

UNKNOWN = "Unknown"


def status_domain(spark: SparkSession) -> DataFrame:
    """The five status codes with their ordinal and readable label."""
    rows = [(code, i) for i, code in enumerate(STATUS_CODES)]
    return (spark.createDataFrame(rows, "code string, ordinal int")
            .withColumn("label", status_label("code")))


def group_rates(df: DataFrame, level: str = "class_final", min_size: int = 50,
                name_col: str = "scientific_name", exclude_unknown: bool = True,
                drop_null: bool = False) -> DataFrame:
    """Per group: rows with a non-null name and the mean threatened label.

    Groups smaller than ``min_size`` are dropped, and so is 'Unknown' when
    ``exclude_unknown`` is set.
    """
    src = df.where(F.col(level).isNotNull()) if drop_null else df
    out = (src.groupBy(F.col(level).alias("group_value"))
           .agg(F.count(name_col).alias("n_species"), F.avg("threatened").alias("threatened_rate"))
           .where(F.col("n_species") >= min_size))
    if exclude_unknown:
        out = out.where((F.col("group_value") != UNKNOWN) | F.col("group_value").isNull())
    return out


def rank_rows(df: DataFrame, order: list, k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    ``orderBy(...).limit(k)`` keeps only k rows per partition before the final
    merge, so the window that numbers them sees at most k rows.
    """
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_groups(rates: DataFrame, k: int = 20) -> DataFrame:
    """Dashboard ranking: rate, then size, descending; then the group name."""
    order = [F.desc("threatened_rate"), F.desc("n_species"), F.asc("group_value")]
    ranked = rank_rows(rates, order, k)
    return ranked.select("rank", "group_value", "n_species", "threatened_rate",
                         (F.col("threatened_rate") * 100).alias("threatened_pct"))


def top_frequent(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values of ``col``; ties by value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return rank_rows(counts, [F.desc("n"), F.asc(col)], k).select("rank", col, "n")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value of ``col``, largest first."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc(col)))


def status_counts(df: DataFrame, status_col: str = "category_final") -> DataFrame:
    """Rows per status code, every code present (0 when absent), in severity order."""
    counts = (df.where(F.col(status_col).isin(*STATUS_CODES)).groupBy(F.col(status_col).alias("code"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (status_domain(df.sparkSession).join(counts, "code", "left")
            .select("code", "ordinal", "label", F.coalesce("n", F.lit(0).cast("long")).alias("n"))
            .orderBy("ordinal"))


def status_composition(df: DataFrame, groups: DataFrame, level: str,
                       status_col: str = "category_final") -> DataFrame:
    """For each group in ``groups``: five status rows with counts and shares.

    ``groups`` holds one ``group_value`` per group and is small (a ranking), so
    the semi join filtering the rows to those groups is broadcast.
    """
    keep = F.broadcast(groups.select("group_value"))
    rows = (df.where(F.col(status_col).isin(*STATUS_CODES))
            .join(keep, F.col(level) == F.col("group_value"), "left_semi"))
    counts = (rows.groupBy(F.col(level).alias("group_value"), F.col(status_col).alias("code"))
              .agg(F.count(F.lit(1)).alias("n")))
    codes = F.array(*[F.struct(F.lit(c).alias("code"), F.lit(i).alias("ordinal"))
                      for i, c in enumerate(STATUS_CODES)])
    grid = groups.select("group_value", F.inline(codes))
    full = (grid.join(counts, ["group_value", "code"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0).cast("long"))))
    total = F.sum("n").over(Window.partitionBy("group_value"))
    return full.withColumn("share", F.col("n") / F.greatest(total, F.lit(1))).select(
        "group_value", "code", "ordinal", "n", "share")
