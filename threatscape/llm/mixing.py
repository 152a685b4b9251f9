"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted in cells of source, language and topic.  The cells' token weights
are raked: scaled to the target share of each source, then of each language, then of
each topic, again and again until all three hold.  A document is then repeated as often
as its cell's weight asks for, with a draw for the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscape.llm.text import staged, whole

# Topics by the first pattern that a text contains; "general" if there is none.
TOPICS = {
    "legal": r"(?i)licen[sc]e|copyright|warranty",
    "technical": r"(?i)(?:token|password|secret|key)\s*[:=]|https?://",
    "tabular": r" \| ",
}


def topic(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    return F.coalesce(*(F.when(text.rlike(pattern), F.lit(name)) for name, pattern in topics.items()), F.lit("general"))


def flattened(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares (value, target) that even out the present ones: share ** power, made to sum to 1."""
    shares = cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("t")).filter("t > 0")
    return shares.select("value", (F.col("t") / F.lit(shares.agg(F.sum("t")).first()[0] or 1.0)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.001, rounds: int = 50) -> DataFrame:
    """Adds ``weight``, the cells' shares of all tokens once the targets hold.

    ``targets`` maps a dimension to its (value, target) table.  Values without a target
    get no weight.  It ends when no marginal is off by more than ``tolerance``, or after
    ``rounds`` rounds, where targets contradict each other.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(rounds):
        off = []
        for dimension, wanted in targets.items():
            present = fitted.groupBy(F.col(dimension).alias("_value")).agg(F.sum("weight").alias("_sum"))
            factors = present.join(wanted.withColumnRenamed("value", "_value"), "_value", "left")
            fitted = fitted.join(factors, F.col(dimension) == F.col("_value"), "left").withColumns({
                "weight": F.when(F.col("_sum") > 0, F.col("weight") * F.coalesce("target", F.lit(0.0)) / F.col("_sum")).otherwise(0.0),
                f"_off_{dimension}": F.abs(F.col("_sum") - F.coalesce("target", F.lit(0.0)))}).drop("_value", "_sum", "target")
            off.append(f"_off_{dimension}")
        fitted = staged(fitted, "weights")
        worst = fitted.agg(F.max(F.greatest(*off, F.lit(0.0)))).first()[0]
        fitted = fitted.drop(*off)
        if worst is None or worst <= tolerance:
            break
    return fitted


def mix(documents: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", language: str = "lang",
        keep: float = 0.5, power: float = 0.5, targets: dict[str, DataFrame] | None = None, seed: int = 11) -> DataFrame:
    """Samples documents so that sources, languages and topics get their target shares of tokens.

    ``keep`` is the share of all tokens to draw.  Without ``targets`` (by ``source``,
    ``lang`` and ``topic``), present shares are evened out by ``power``.  Tokens are
    estimated as a quarter of the characters.  Adds ``mix_weight`` (target over present
    share), ``mix_probability`` (of being drawn at all) and ``mix_repeats``, how many times
    the mixture holds the document: more than once where its cell has too few tokens.  Null sources and languages are groups of their own; a null text
    has no tokens and the weight of its cell.  The draw depends on id and seed alone.
    """
    cell = F.struct(F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.coalesce(F.col(language).cast("string"), F.lit("")).alias("lang"),
                    topic(whole(text)).alias("topic"))
    rows = documents.withColumn("_cell", cell)
    cells = staged(rows.groupBy("_cell").agg(F.sum(F.ceil(F.char_length(whole(text)) / 4)).alias("tokens")).select("_cell.*", "tokens"), "cells")
    targets = targets or {d: staged(flattened(cells, d, power), "targets") for d in ("source", "lang", "topic")}
    total = F.lit(float(cells.agg(F.sum("tokens")).first()[0] or 1))
    weights = rake(cells, targets).select(
        F.struct("source", "lang", "topic").alias("_cell"),
        F.when(F.col("tokens") > 0, F.col("weight") * total / F.col("tokens")).otherwise(0.0).alias("mix_weight"))
    draw = F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(2**40)) / 2**40
    expected = keep * F.col("mix_weight")
    return (rows.join(weights, "_cell").withColumns({
        "mix_probability": F.least(F.lit(1.0), expected),
        "mix_repeats": F.floor(expected) + (draw < expected - F.floor(expected)).cast("bigint")})
            .filter("mix_repeats > 0").withColumn("mix_topic", F.col("_cell.topic")).drop("_cell"))


def mixture_job(spark, data_dir: str) -> DataFrame:
    """The sampled mixture, with each document's weight, the probability that it was drawn with and its repeats."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "source", "lang", "mix_topic", "mix_weight", "mix_probability", "mix_repeats")
