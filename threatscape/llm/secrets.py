"""Secrets in texts: known forms, and strings that look random.

Two first-order Markov models of characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples.  A token whose transitions are likelier
under the first by a margin is reported, whatever its form.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscape.llm.text import SPAN, let, spans, whole

# Known forms, in the order that breaks ties of place.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
ASSIGNED = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
STATES = 128
MARGIN = 40  # characters on either side of a token that tell its surroundings apart


def known_forms(text: Column) -> Column:
    """A struct of span arrays by kind."""
    kinds = {kind: spans(text, pattern) for kind, pattern in PATTERNS.items()}
    kinds["assign"] = F.filter(kinds["assign"], lambda s: F.char_length(F.regexp_replace(s["value"], ASSIGNED, "")) >= 6)
    return F.struct(*(found.alias(kind) for kind, found in kinds.items()))


def _transitions(token: Column) -> Column:
    """Each character and its successor as one number; characters outside ASCII count as one."""
    codes = F.transform(F.split(token, ""), lambda c: F.least(F.ascii(c), F.lit(STATES - 1)))
    return let(codes, lambda v: F.transform(F.slice(v, F.lit(1), F.greatest(F.size(v) - 1, F.lit(0))),
                                            lambda code, i: code * STATES + F.get(v, i + 1)))


def train_character_models(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratios, random against ordinary, of all pairs of characters.

    ``samples`` has columns ``token`` and ``random`` (boolean); rows with nulls are left
    out.  The result has 128 * 128 entries, whatever the number of samples; without
    samples of a kind, its model takes every transition as equally likely.
    """
    counts = samples.filter("token is not null and random is not null").select(
        "random", F.explode(_transitions(F.col("token"))).alias("pair")).groupBy("random", "pair").count()
    seen = {(r["random"], r["pair"]): r["count"] for r in counts.collect()}  # at most 2 * 128 * 128 rows
    symbols = 66  # characters that a token is made of
    ratios = []
    for first in range(STATES):
        pairs = range(first * STATES, (first + 1) * STATES)
        total = {kind: sum(seen.get((kind, p), 0) for p in pairs) + smoothing * symbols for kind in (True, False)}
        ratios += [math.log((seen.get((True, p), 0) + smoothing) / total[True])
                   - math.log((seen.get((False, p), 0) + smoothing) / total[False]) for p in pairs]
    return ratios


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's transitions; null for tokens of one character or none."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")  # folded into one constant
    return let(_transitions(token), lambda pairs: F.when(F.size(pairs) > 0, F.aggregate(
        pairs, F.lit(0.0), lambda total, p: total + F.get(table, p)) / F.size(pairs)))


def other_tokens(text: Column, known: Column, margin: int = 0) -> Column:
    """Spans of long tokens that don't overlap the spans of known forms."""
    return let(F.concat(*(known[kind] for kind in PATTERNS)), lambda taken: F.filter(
        spans(text, TOKEN, margin), lambda s: ~F.exists(taken, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))))


def find_secrets(documents: DataFrame, ratios: list[float], text: str = "text", threshold: float = 1.5) -> DataFrame:
    """Adds ``known`` (span arrays by form) and ``random`` (spans of other random-looking tokens).

    A null text counts as empty.
    """
    found = documents.withColumn("known", known_forms(whole(text)))
    fresh = F.filter(other_tokens(whole(text), F.col("known")), lambda s: randomness(s["value"], ratios) > threshold)
    return found.withColumn("random", fresh)


def labelled_tokens(documents: DataFrame, text: str = "text", min_texts: int = 3) -> DataFrame:
    """Samples from a corpus: values in known secret forms are random; words, numbers and recurring tokens are ordinary.

    Neighbouring words also count in the ways that identifiers join them: with underscores,
    in capitals, with slashes and with capital initials.  Other long tokens are ordinary when they stand in
    ``min_texts`` different surroundings, so copies of one text prove nothing.
    """
    found = documents.select(whole(text).alias("text")).withColumn("known", known_forms(F.col("text")))
    secret = found.select(F.explode(F.flatten(F.array(*(F.col(f"known.{k}") for k in PATTERNS)))).alias("s")).select(
        F.regexp_replace("s.value", ASSIGNED, "").alias("token"), F.lit(True).alias("random"))
    plain = found.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<![!-~])(?:[A-Za-z][a-z_-]{7,}|[0-9]{4,})(?![!-~])"), F.lit(0))).alias("token"))
    phrase = F.lower("phrase")
    styled = found.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"(?<![!-~])[A-Za-z][a-z]{2,} [a-z]{3,}(?![!-~])"), F.lit(0)))).alias("phrase")).distinct().select(
        F.explode(F.array(F.translate(phrase, " ", "_"), F.translate(F.upper(phrase), " ", "_"), F.translate(phrase, " ", "/"),
                          F.replace(F.initcap(phrase), F.lit(" "), F.lit("")))).alias("token"))
    recurring = found.select(F.explode(other_tokens(F.col("text"), F.col("known"), MARGIN)).alias("s")).groupBy(F.col("s.value").alias("token")).agg(
        F.count_distinct(F.xxhash64("s.before", "s.after")).alias("texts")).filter(F.col("texts") >= min_texts).select("token")
    return secret.union(plain.distinct().union(styled).union(recurring).withColumn("random", F.lit(False)))


def secrets_job(spark, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents, train_character_models(labelled_tokens(documents)))

    def ordered(kinds: dict[str, str]) -> Column:
        def placed(rank: int, kind: str) -> Column:
            return F.transform(kinds[kind], lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("text")))

        places = F.concat(*(placed(rank, kind) for rank, kind in enumerate(kinds)))
        return F.array_join(F.transform(F.array_sort(places), lambda s: s["text"]), ",")

    base = {kind: f"known.{kind}" for kind in PATTERNS}
    return found.select("doc_id", *(F.size(c).cast("bigint").alias(f"n_{kind}") for kind, c in base.items()),
                        F.sha2(ordered(base), 256).alias("base_sha256"), ordered(base | {"random": "random"}).alias("spans"))
