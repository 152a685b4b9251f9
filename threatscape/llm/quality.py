"""A quality classifier made of sparse rules.

Shallow trees are grown on statistics of labelled texts.  Every path from a root is a
rule, a conjunction of one to three comparisons; a logistic regression with an L1
penalty then gives most rules no weight.  What is left is a short list that anyone can
read, and it compiles into one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscape.llm.text import UPPER, let, staged, whole

MARKS = "!#$%&*|<>{}[]~^=_+@/\\"


def statistics(text: str = "text") -> dict[str, Column]:
    """Statistics of a whole text; all 0 for an empty or null one."""
    value = whole(text)
    length = F.greatest(F.char_length(value), F.lit(1))

    def share(characters: str) -> Column:
        return 1 - F.char_length(F.translate(value, characters, "")) / length

    def by_word(tokens: Column) -> Column:
        n = F.greatest(F.size(tokens), F.lit(1))
        return F.struct((F.size(tokens) / n - F.size(F.array_distinct(tokens)) / n).alias("repeated"),
                        F.aggregate(tokens, F.struct(F.lit("").alias("last"), F.lit(0).alias("n")), lambda state, word: F.struct(
                            word.alias("last"), (state["n"] + (state["last"] == word).cast("int")).alias("n")), lambda state: state["n"] / n).alias("doubled"),
                        (length / n).alias("word_length"))

    tokens = let(F.split(value, r"\s+"), by_word)
    return {"capitals": share(UPPER), "marks": share(MARKS), "digits": share("0123456789"),
            "spaces": share(" \n\t"), "by_word": tokens, "log_length": F.log1p(F.char_length(value))}


FEATURES = ("capitals", "marks", "digits", "spaces", "repeated", "doubled", "word_length", "log_length")


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``statistics``, an array of doubles in the order of ``FEATURES``."""
    return documents.withColumn("statistics", let(F.struct(*(c.alias(k) for k, c in statistics(text).items())), lambda s: F.array(
        *((s["by_word"][k] if k in ("repeated", "doubled", "word_length") else s[k]).cast("double") for k in FEATURES))))


@dataclass(frozen=True)
class Rule:
    """A conjunction of comparisons (feature, is above, threshold) with its weight."""

    terms: tuple[tuple[int, bool, float], ...]
    weight: float = 0.0

    def holds(self, values: Column) -> Column:
        return reduce(Column.__and__, ((F.get(values, F.lit(f)) > at) if above else (F.get(values, F.lit(f)) <= at) for f, above, at in self.terms))

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if " + " and ".join(f"{FEATURES[f]} {'>' if above else '<='} {at:.4g}" for f, above, at in self.terms)


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self, values: Column) -> Column:
        """The probability of label 1."""
        total = reduce(Column.__add__, (F.when(r.holds(values), r.weight).otherwise(0.0) for r in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> list[Rule]:
    """All paths in the printed form of a tree ensemble, each once."""
    path: list[tuple[int, bool, float]] = []
    rules: dict[tuple, None] = {}
    top = 0
    for line in description.splitlines():
        indent = len(line) - len(line.lstrip())
        if line.lstrip().startswith("Tree "):
            top = indent + 2  # each level of a tree stands one space further in
        elif found := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [*path[: indent - top], (int(found[1]), found[2] == ">", float(found[3]))]
            rules[tuple(sorted(path))] = None
    return [Rule(terms) for terms in rules]


def fit_rules(samples: DataFrame, label: str, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fits the ensemble to rows with ``statistics`` and a 0/1 label.

    With one label only, or without rows, the score is the label's share (0.5 without rows).
    """
    data = staged(samples.select(F.col(label).cast("double").alias("label"), "statistics").filter("label is not null"), "samples")
    n, ones = data.agg(F.count("*"), F.sum("label")).first()
    if not n or ones in (0, n):
        return RuleEnsemble((), 0.0 if not n else 8.0 if ones else -8.0)
    vectors = data.select("label", array_to_vector("statistics").alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, minInstancesPerNode=5, featureSubsetStrategy="onethird").fit(vectors)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble((), math.log(ones / (n - ones)))
    held = data.select("label", array_to_vector(F.array(*(r.holds(F.col("statistics")).cast("double") for r in rules))).alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40, standardization=False).fit(held)
    return RuleEnsemble(tuple(Rule(r.terms, float(w)) for r, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w), fitted.intercept)


def held_out(id_column: str = "doc_id") -> Column:
    """Marks a fifth of the ids, which are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def learn_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                  label: str = "quality", max_samples: int = 20_000) -> RuleEnsemble:
    """Learns from at most ``max_samples`` labelled rows, chosen by a hash of their id, that aren't held out."""
    chosen = labels.filter(F.col(label).isNotNull() & ~held_out(id_column)).select(id_column, F.col(label).alias("_label"))
    chosen = staged(chosen.orderBy(F.xxhash64(id_column), "_label").limit(max_samples), "labels")
    return fit_rules(with_statistics(documents.select(id_column, text).join(F.broadcast(chosen), id_column), text), "_label")


def quality_scores(documents: DataFrame, model: RuleEnsemble, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Adds ``score``, the probability that a text is good, and ``predicted``, 1 from ``threshold`` on."""
    return (with_statistics(documents, text).withColumn("score", model.score(F.col("statistics")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")).drop("statistics"))


def quality_job(spark, data_dir: str) -> DataFrame:
    """Scores every document with rules learnt from the labelled ones."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return quality_scores(documents.select("doc_id", "text"), learn_quality(documents, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
