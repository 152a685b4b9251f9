"""Report and dashboard views over the published dataset.

Each view is a function from the dataset (or served rows) and its parameters to
a DataFrame; the ``*_job`` functions bind them to a data folder.  Served rows
are the dataset projected to the dashboard's columns with missing taxonomy
shown as 'Unknown'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatscape.functions import STATUS_CODES, one_decimal, status_label, strip_space, threatened_status
from threatscape.operators.grouping import (
    UNKNOWN,
    group_rates,
    rank_groups,
    rank_rows,
    status_composition,
    status_counts,
    top_frequent,
)
from threatscape.operators.histogram import histogram
from threatscape.operators.quantiles import approx_quantiles, assign_bins, collapse_edges, exact_quantiles
from threatscape.operators.sampling import capped_sample
from threatscape.operators.search import search
from threatscape.plans.dataset import published_dataset
from threatscape.sources.tables import read_table

SERVED_COLUMNS = (
    "scientific_name", "main_common_name", "category_final", "class_final",
    "order_final", "family_final", "genus_final", "threatened",
    "range_area", "range_length", "num_spatial_records",
    "has_marine", "has_terrestrial", "has_freshwater", "yrcompiled",
    "log_range_area", "log_range_length", "log_num_spatial_records",
    "gbif_occurrence_count", "gbif_country_count", "gbif_geo_spread",
    "log_gbif_occurrence_count", "log_gbif_country_count", "log_gbif_geo_spread",
)
TAXONOMY = ("class_final", "order_final", "family_final", "genus_final")
NUMERIC_FEATURES = (
    "log_range_area", "log_range_length", "log_num_spatial_records",
    "has_marine", "has_terrestrial", "has_freshwater", "yrcompiled",
    "log_gbif_occurrence_count", "log_gbif_country_count", "log_gbif_geo_spread",
)
MIN_MAPPED_ROWS = 5


# ------------------------------------------------------------------ served rows

def served(dataset: DataFrame) -> DataFrame:
    """assessment_id plus the served columns that exist; missing taxonomy becomes 'Unknown'."""
    cols = [F.col("assessment_id")]
    for c in SERVED_COLUMNS:
        if c not in dataset.columns:
            continue
        cols.append(F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) if c in TAXONOMY else F.col(c))
    return dataset.select(*cols)


def mapped(rows: DataFrame) -> DataFrame:
    """Rows with a positive mapped range area and a log area."""
    return rows.where((F.col("range_area") > 0) & F.col("log_range_area").isNotNull()
                      & ~F.isnan("log_range_area"))


# ------------------------------------------------------------------------ views

def overview_kpis(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count_distinct("scientific_name").alias("n_names"),
        F.coalesce(F.sum("threatened"), F.lit(0)).cast("long").alias("n_threatened"),
        F.avg("threatened").alias("threatened_share"),
        F.count_distinct("class_final").alias("n_classes"),
        F.count_if(F.col("range_area") > 0).alias("n_with_range"),
    )


def status_value_counts(dataset: DataFrame) -> DataFrame:
    cat = (dataset.where(F.col("category_final").isNotNull()).groupBy("category_final")
           .agg(F.count(F.lit(1)).alias("n"))
           .select(F.lit("category_final").alias("column_name"), F.col("category_final").alias("value"), "n"))
    lab = (dataset.where(F.col("threatened").isNotNull()).groupBy("threatened")
           .agg(F.count(F.lit(1)).alias("n"))
           .select(F.lit("threatened").alias("column_name"), F.col("threatened").cast("string").alias("value"), "n"))
    return cat.unionByName(lab)


def class_status_shares(dataset: DataFrame, k: int = 10) -> DataFrame:
    """Status shares within each of the ``k`` largest classes (observed codes only)."""
    top = top_frequent(dataset, "class_final", k).select("class_final")
    rows = dataset.join(F.broadcast(top), "class_final", "left_semi")
    totals = rows.groupBy("class_final").agg(F.count(F.lit(1)).alias("class_n"))
    present = (rows.where(F.col("category_final").isin(*STATUS_CODES))
               .select("category_final").distinct())
    counts = rows.groupBy("class_final", "category_final").agg(F.count(F.lit(1)).alias("n"))
    codes = F.array(*[F.lit(c) for c in STATUS_CODES])
    grid = (totals.select("class_final", "class_n", F.explode(codes).alias("category_final"))
            .join(F.broadcast(present), "category_final", "left_semi"))
    return (grid.join(counts, ["class_final", "category_final"], "left")
            .select("class_final", "category_final", F.coalesce("n", F.lit(0).cast("long")).alias("n"),
                    (F.coalesce("n", F.lit(0)) / F.col("class_n")).alias("share")))


def order_summary(dataset: DataFrame, k: int = 15, min_size: int = 50) -> DataFrame:
    rates = group_rates(dataset, "order_final", min_size, name_col="scientific_name_clean",
                        exclude_unknown=False, drop_null=True)
    ranked = rank_rows(rates, [F.desc("threatened_rate"), F.asc("group_value")], k)
    return ranked.select("rank", F.col("group_value").alias("order_final"), "n_species", "threatened_rate")


def group_ranking(rows: DataFrame, level: str = "class_final", min_size: int = 50, k: int = 20) -> DataFrame:
    return rank_groups(group_rates(rows, level, min_size), k)


def ranking_by_size(rows: DataFrame, level: str = "order_final", sizes: tuple[int, int, int] = (10, 500, 10), k: int = 20) -> DataFrame:
    """The group ranking at every minimum size from the first to the last of ``sizes``, by its step.

    Groups are counted once; each then takes part in the rankings whose minimum it reaches.
    """
    low, high, step = sizes
    rates = group_rates(rows, level, low).withColumn("min_size", F.explode(F.sequence(F.lit(low), F.least(F.col("n_species"), F.lit(high)).cast("int"), F.lit(step))))
    order = Window.partitionBy("min_size").orderBy(F.desc("threatened_rate"), F.desc("n_species"), "group_value")
    return rates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "min_size", "rank", "group_value", "n_species", "threatened_rate", (100 * F.col("threatened_rate")).alias("threatened_pct"))


def quantile_edges(rows: DataFrame, approximate: bool = False) -> tuple[int, list[float]]:
    m = mapped(rows)
    n, edges = approx_quantiles(m, "log_range_area") if approximate else exact_quantiles(m, "log_range_area")
    return n, collapse_edges(edges)


def range_quantile_bins(rows: DataFrame) -> DataFrame:
    _, edges = quantile_edges(rows)
    return assign_bins(mapped(rows), "log_range_area", edges).select(
        "assessment_id", "log_range_area", "bin", "bin_lo", "bin_hi")


def _bin_table(rows: DataFrame, approximate: bool) -> tuple[DataFrame | None, list[float]]:
    n, edges = quantile_edges(rows, approximate)
    if n < MIN_MAPPED_ROWS or len(edges) < 2:
        return None, edges
    return assign_bins(mapped(rows), "log_range_area", edges), edges


def _all_bins(spark: SparkSession, edges: list[float]) -> DataFrame:
    data = [(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)]
    return spark.createDataFrame(data, "bin int, bin_lo double, bin_hi double")


def rate_by_range_bin(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    binned, edges = _bin_table(rows, approximate=False)
    schema = ("bin int, bin_lo double, bin_hi double, threatened_percentage double, n_species bigint, "
              "min_log_range double, max_log_range double, range_label string")
    if binned is None:
        return spark.createDataFrame([], schema)
    stats = binned.groupBy("bin").agg(
        (F.avg("threatened") * 100).alias("threatened_percentage"),
        F.count("scientific_name").alias("n_species"),
        F.min("log_range_area").alias("min_log_range"),
        F.max("log_range_area").alias("max_log_range"),
    )
    out = _all_bins(spark, edges).join(stats, "bin", "left")
    label = F.when(F.col("min_log_range").isNotNull(),
                   F.concat(one_decimal("min_log_range"), F.lit("–"), one_decimal("max_log_range")))
    return out.select("bin", "bin_lo", "bin_hi", "threatened_percentage",
                      F.coalesce("n_species", F.lit(0).cast("long")).alias("n_species"),
                      "min_log_range", "max_log_range", label.alias("range_label")).orderBy("bin")


def rate_by_range_bin_approx(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    binned, edges = _bin_table(rows, approximate=True)
    if binned is None:
        return spark.createDataFrame(
            [], "bin int, bin_lo double, bin_hi double, n_species bigint, threatened_percentage double")
    stats = binned.groupBy("bin").agg(F.count("scientific_name").alias("n_species"),
                                      (F.avg("threatened") * 100).alias("threatened_percentage"))
    return (_all_bins(spark, edges).join(stats, "bin", "left")
            .select("bin", "bin_lo", "bin_hi", F.coalesce("n_species", F.lit(0).cast("long")).alias("n_species"),
                    "threatened_percentage").orderBy("bin"))


def extreme_bin_contrast(rows: DataFrame) -> DataFrame:
    bins = rate_by_range_bin(rows)
    return (bins.agg(F.count(F.lit(1)).alias("_n"),
                     F.min_by("threatened_percentage", "bin").alias("smallest_bin_pct"),
                     F.max_by("threatened_percentage", "bin").alias("largest_bin_pct"))
            .where(F.col("_n") > 0).select("smallest_bin_pct", "largest_bin_pct"))


def mapped_by_label(rows: DataFrame, labels=("Threatened", "Not threatened")) -> DataFrame:
    out = mapped(rows).select("assessment_id", "log_range_area", "threatened",
                              threatened_status("threatened").alias("status"))
    return out.where(F.col("status").isin(*labels)) if labels else out.where(F.lit(False))


def _known(c: str):
    return (F.col(c) != UNKNOWN) & F.col(c).isNotNull()


def taxonomy_options(rows: DataFrame) -> DataFrame:
    """Choice lists: classes; orders per class; families per (class, order)."""
    classes = rows.where(_known("class_final")).select("class_final").distinct()
    orders = (rows.join(classes, "class_final", "left_semi").where(_known("order_final"))
              .select("class_final", "order_final").distinct())
    order_opts = (classes.join(orders, "class_final", "left")
                  .select("class_final", F.coalesce("order_final", F.lit(UNKNOWN)).alias("order_final")))
    fams = (rows.where(_known("family_final")).select("class_final", "order_final", "family_final").distinct())
    fam_opts = (order_opts.join(fams, ["class_final", "order_final"], "left")
                .select("class_final", "order_final",
                        F.coalesce("family_final", F.lit(UNKNOWN)).alias("value")))
    return (classes.select(F.lit("class").alias("kind"), F.lit(None).cast("string").alias("class_final"),
                           F.lit(None).cast("string").alias("order_final"), F.col("class_final").alias("value"))
            .unionByName(order_opts.select(F.lit("order").alias("kind"), "class_final",
                                           F.lit(None).cast("string").alias("order_final"),
                                           F.col("order_final").alias("value")))
            .unionByName(fam_opts.select(F.lit("family").alias("kind"), "class_final", "order_final", "value")))


def search_names(rows: DataFrame, queries: DataFrame, k: int = 30) -> DataFrame:
    hits = search(rows, queries, "assessment_id", ["scientific_name", "main_common_name"], k=k)
    common = F.col("main_common_name")
    has_common = common.isNotNull() & (strip_space(common) != "")
    label = F.concat(F.coalesce("scientific_name", F.lit("")),
                     F.when(has_common, F.concat(F.lit(" — "), common)).otherwise(F.lit("")))
    # Matches are few and names many, so the names are never broadcast.
    return (hits.join(rows.select("assessment_id", "scientific_name", "main_common_name").hint("merge"), "assessment_id")
            .select("query_id", "rank", "assessment_id", label.alias("label")))


def lookup_profile(rows: DataFrame, queries: DataFrame) -> DataFrame:
    top = search_names(rows, queries, k=1).select("query_id", "assessment_id")
    feats = []
    for c in NUMERIC_FEATURES:
        typ = "int" if c.startswith("has_") else "double"
        feats.append((F.col(c).cast(typ) if c in rows.columns else F.lit(0).cast(typ)).alias(c))
    profile = rows.select("assessment_id", "category_final", "class_final", "order_final", "family_final",
                          "range_area", *feats)
    return top.join(profile.hint("merge"), "assessment_id").select("query_id", "assessment_id", *profile.columns[1:])


# ------------------------------------------------------------------------- jobs

def served_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return served(published_dataset(spark, data_dir))


def served_table_job(spark, data_dir):
    """The published dataset as the dashboard serves it."""
    return served_rows(spark, data_dir)


def overview_kpis_job(spark, data_dir):
    """Headline figures of the served table."""
    return overview_kpis(served_rows(spark, data_dir))


def status_distribution_job(spark, data_dir):
    """Served rows per status code, in severity order, zeros included."""
    return status_counts(served_rows(spark, data_dir)).select("code", "ordinal", "label", "n")


def status_value_counts_job(spark, data_dir):
    """Frequencies of final status and of the label in the dataset."""
    return status_value_counts(published_dataset(spark, data_dir))


def top_classes_job(spark, data_dir):
    """The ten classes with the most dataset rows."""
    return top_frequent(published_dataset(spark, data_dir), "class_final", 10)


def class_status_shares_job(spark, data_dir):
    """Status composition of the ten largest classes."""
    return class_status_shares(published_dataset(spark, data_dir))


def order_summary_job(spark, data_dir):
    """The fifteen highest-rate orders with at least 50 named rows."""
    return order_summary(published_dataset(spark, data_dir))


def group_rates_job(spark, data_dir, level="class_final", min_size=50):
    """Threatened rate and size of every qualifying group at a level."""
    return group_rates(served_rows(spark, data_dir), level, min_size)


def group_ranking_job(spark, data_dir, level="class_final", min_size=50):
    """The twenty qualifying groups with the highest threatened rate."""
    return group_ranking(served_rows(spark, data_dir), level, min_size)


def order_ranking_by_size_job(spark, data_dir):
    """Orders ranked by threatened rate at minimum sizes of 10, 20 and so on to 500."""
    return ranking_by_size(served_rows(spark, data_dir))


def flagship_ranking_job(spark, data_dir):
    """Class ranking with a minimum group size of 10."""
    return group_ranking(served_rows(spark, data_dir), "class_final", 10)


def leading_group_job(spark, data_dir, level="class_final", min_size=50):
    """The group with the highest threatened rate, or no row."""
    return (group_ranking(served_rows(spark, data_dir), level, min_size, k=1)
            .select("group_value", "n_species", "threatened_rate"))


def group_composition_job(spark, data_dir, level="class_final", min_size=50):
    """Status counts and shares inside each ranked group."""
    rows = served_rows(spark, data_dir)
    ranking = group_ranking(rows, level, min_size)
    return status_composition(rows, ranking, level)


def range_quantile_bins_job(spark, data_dir):
    """Quintile bin of log range area for every mapped species."""
    return range_quantile_bins(served_rows(spark, data_dir))


def rate_by_range_bin_job(spark, data_dir):
    """Threatened percentage by range-size quintile."""
    return rate_by_range_bin(served_rows(spark, data_dir))


def rate_by_range_bin_approx_job(spark, data_dir):
    """Range-size quintiles with sketched edges and exact rates."""
    return rate_by_range_bin_approx(served_rows(spark, data_dir))


def extreme_bin_contrast_job(spark, data_dir):
    """Threatened percentage of the smallest- against the largest-range bin."""
    return extreme_bin_contrast(served_rows(spark, data_dir))


def range_histogram_job(spark, data_dir):
    """Histogram of log range area by threatened status."""
    return histogram(mapped_by_label(served_rows(spark, data_dir)), "log_range_area", "status").select(
        "bin_start", "bin_end", "status", "n")


def mapped_by_label_job(spark, data_dir, labels=("Threatened", "Not threatened")):
    """Mapped rows restricted to the chosen labels."""
    return mapped_by_label(served_rows(spark, data_dir), labels)


def capped_sample_job(spark, data_dir, size=12_000, seed=42):
    """A seeded sample of at most 12,000 mapped rows."""
    return capped_sample(mapped_by_label(served_rows(spark, data_dir)), "assessment_id", size, seed)


def taxonomy_options_job(spark, data_dir):
    """Sorted class, order and family choices for the what-if form."""
    return taxonomy_options(served_rows(spark, data_dir)).orderBy("kind", "class_final", "order_final", "value")


def search_names_job(spark, data_dir):
    """Up to thirty served species per logged name search."""
    return search_names(served_rows(spark, data_dir), read_table(spark, data_dir, "name_queries"))


def lookup_profile_job(spark, data_dir):
    """Status, class, area and model features of each search's top match."""
    return lookup_profile(served_rows(spark, data_dir), read_table(spark, data_dir, "name_queries"))


def status_labels_job(spark, data_dir):
    """Readable status label of every served species."""
    return served_rows(spark, data_dir).select(
        "assessment_id", "category_final", status_label("category_final").alias("label"))
