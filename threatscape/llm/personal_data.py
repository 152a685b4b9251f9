"""Personal data, and the terms that give it away.

Addresses, card and phone numbers are found by their form.  Terms in the same document
may reveal a protected value even when the value itself is masked.  How strongly is
estimated from the corpus: the pointwise mutual information of term and value, as a
share of the value's own information content, is the part of the value that the term
discloses.  Values too rare for an estimate take that of a broader entity, such as their
mail domain.  Terms above one threshold are generalised, above a second one removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscape.llm.text import SPAN, let, row_key, small_side, spans, staged, whole

LOCAL = "A-Za-z0-9._%+-"
# Form of each kind, in the order in which spans are listed.  A run that failed is not
# tried again from its middle, which would take quadratic time and find nothing new.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MIN_LETTERS = 4
MARGIN = 80  # characters on either side of a value that tell its surroundings apart


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda value: F.char_length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value)),
    "phone": lambda value: F.char_length(_digits(value)).between(9, 15),
}
HINT = {"email": "@", "ip": ".", "card": "", "phone": "+"}


def protected(text: Column) -> Column:
    """Protected values by kind: a struct of span arrays, each in order of place."""
    def of(kind: str) -> Column:
        found = F.filter(spans(text, PATTERNS[kind], MARGIN), lambda s: VALID[kind](s["value"]))
        return F.when(text.contains(HINT[kind]), found).otherwise(F.array().cast(SPAN))

    return F.struct(*(of(kind).alias(kind) for kind in PATTERNS))


def entities(kind: str, value: Column) -> Column:
    """The value and ever broader entities that it belongs to: mail name and domain, or prefixes of the number."""
    if kind == "email":
        address = F.lower(value)
        levels = [address, F.concat(F.substring_index(address, "@", 1), F.lit("@")), F.concat(F.lit("@"), F.substring_index(address, "@", -1))]
    elif kind == "ip":
        levels = [value, *(F.concat(F.substring_index(value, ".", n), F.lit(".")) for n in (3, 2))]
    else:
        levels = [_digits(value), *(F.left(_digits(value), F.lit(n)) for n in ((8, 6, 4) if kind == "card" else (7, 5, 3)))]
    return F.array(*(F.concat(F.lit(f"{kind} {i} "), level) for i, level in enumerate(levels)))


def masked(text: Column, by: dict[str, str]) -> Column:
    """The text with its protected values replaced, one kind after the other."""
    def mask(value: Column, kind: str) -> Column:
        def joined(text: Column) -> Column:
            gaps = F.split(text, PATTERNS[kind])
            return let(gaps, lambda gaps: F.array_join(F.concat(F.array(F.get(gaps, F.lit(0))), F.transform(
                F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)),
                lambda found, i: F.concat(F.when(VALID[kind](found), F.lit(by[kind])).otherwise(found), F.get(gaps, i + 1)))), ""))

        return let(value, lambda text: F.when(text.contains(HINT[kind]), joined(text)).otherwise(text))

    return reduce(mask, PATTERNS, text)


def disclosing_terms(facts: DataFrame, min_contexts: int, generalise: float) -> DataFrame:
    """(_row, term, disclosure) of terms that disclose a share ``generalise`` or more of a value in their document.

    ``facts`` has a row (_doc, _row, found, terms) for each document.  A value, and a pair of
    value and term, needs documents with ``min_contexts`` different surroundings, so copies
    of one text prove nothing.  A value with fewer takes its next broader entity that has
    them; one whose broadest entity has fewer, too, is left out.
    """
    total = float(facts.count())
    holders = facts.filter(F.size("found") > 0)
    values = holders.select("_doc", F.explode("found").alias("one")).select("_doc", "one.*").withColumn("value", F.get("levels", F.lit(0)))
    support = values.select("_doc", "context", F.explode("levels").alias("entity")).groupBy("entity", "_doc").agg(F.min("context").alias("context")).groupBy(
        "entity").agg(F.count("*").alias("with_entity"), F.count_distinct("context").alias("contexts")).filter(F.col("contexts") >= min_contexts)
    chosen = values.select("value", F.posexplode("levels").alias("level", "entity")).distinct().join(support, "entity").groupBy("value").agg(
        F.min_by(F.struct("entity", "with_entity"), "level").alias("basis")).select("value", "basis.*")
    held = values.join(chosen, "value").groupBy("_doc", "entity", "with_entity").agg(F.min("context").alias("context"))

    with_term = staged(facts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
                       .filter(F.col("with_term") >= min_contexts), "terms")
    # A term in more documents than this discloses less, even if all of the entity's documents hold it.
    most = total * F.pow(F.col("with_entity") / total, F.lit(generalise)) * (1 + 1e-9)
    pairs = staged(holders.select("_doc", "_row", F.explode("terms").alias("term")).join(small_side(with_term), "term")
                   .join(held, "_doc").filter(F.col("with_term") <= most), "pairs")
    information = F.log(total / F.col("with_entity"))
    mutual = F.log(total * F.col("both") / (F.col("with_entity") * F.col("with_term")))
    telling = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.count("*").alias("both"), F.count_distinct("context").alias("contexts")).filter(
        (F.col("contexts") >= min_contexts) & (information > 0)).select("entity", "term", (mutual / information).alias("disclosure"))
    return pairs.select("_row", "entity", "term").join(telling.filter(F.col("disclosure") >= generalise), ["entity", "term"]).groupBy(
        "_row", "term").agg(F.max("disclosure").alias("disclosure"))


def sanitise(documents: DataFrame, id_column: str = "doc_id", text: str = "text", min_contexts: int = 3,
             generalise: float = 0.6, remove: float = 0.8) -> DataFrame:
    """Adds ``protected`` (span arrays by kind), ``terms`` (spans of disclosing terms) and ``sanitised``.

    In ``sanitised``, protected values give way to their kind in brackets, and disclosing
    terms of the same document to ``[term]`` or, from ``remove`` on, to nothing.  A null
    text counts as empty.  Rows that repeat an id and text get the same result.
    """
    rows = documents.withColumns({"_row": row_key(id_column, text), "protected": protected(whole(text))})

    def placed(kind: str) -> Column:
        return F.transform(f"protected.{kind}", lambda s: F.struct(
            entities(kind, s["value"]).alias("levels"), F.xxhash64(F.lower(s["before"]), F.lower(s["after"])).alias("context")))

    found = F.concat(*(placed(kind) for kind in PATTERNS))
    terms = F.filter(F.array_distinct(F.split(F.lower(masked(whole(text), dict.fromkeys(PATTERNS, " "))), r"[^\p{L}]+")),
                     lambda term: (F.char_length(term) >= MIN_LETTERS) & ~term.isin(*PATTERNS))
    facts = staged(rows.select(F.monotonically_increasing_id().alias("_doc"), "_row", found.alias("found"), terms.alias("terms")), "facts")
    by_row = disclosing_terms(facts, min_contexts, generalise).groupBy("_row").agg(
        F.collect_set("term").alias("_all"), F.collect_set(F.when(F.col("disclosure") >= remove, F.col("term"))).alias("_gone"))

    def either(terms: str) -> Column:
        return F.concat(F.lit(r"(?i)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))

    clean = masked(whole(text), {kind: f"[{kind}]" for kind in PATTERNS})
    clean = F.when(F.size("_gone") > 0, F.regexp_replace(clean, either("_gone"), F.lit(""))).otherwise(clean)
    clean = F.when(F.size("_all") > 0, F.regexp_replace(clean, either("_all"), F.lit("[term]"))).otherwise(clean)
    return rows.join(by_row, "_row", "left").withColumns({
        "terms": F.when(F.size("_all") > 0, spans(whole(text), either("_all"))).otherwise(F.array().cast(SPAN)),
        "sanitised": clean}).drop("_row", "_all", "_gone")


def personal_data_job(spark, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document, with the terms that disclose it."""
    found = sanitise(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def listed(kind: str, column: str) -> Column:
        return F.transform(column, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    base = [listed(kind, f"protected.{kind}") for kind in PATTERNS]
    return found.select(
        "doc_id", *(F.size(f"protected.{kind}").cast("bigint").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(F.array_join(F.concat(*base), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*base, listed("term", "terms")), ",").alias("spans"))
