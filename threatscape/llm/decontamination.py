"""Benchmark passages in documents, found by a prefix-filtered set join.

An item is cut into windows of thirteen consecutive words, and a window into shingles
of three.  A document holds a window only if it holds all of its shingles, so it is
enough to look for one of them: the one that is rarest in the corpus.  Where that one
stands fixes where the window would have to start, and the words there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscape.llm.text import let, row_key, small_side, staged, whole, words

SHINGLE = 3


def _shingles(tokens: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, by position."""
    return let(tokens, lambda w: F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(0))),
        lambda word, i: F.xxhash64(F.lit(size), word, *(F.get(w, i + j) for j in range(1, size)))))


def item_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """(window, words, item): the distinct windows of all items; a shorter item is one window."""
    tokens = benchmark.select(F.col(item).cast("string").alias("item"), words(whole(text)).alias("w")).filter(F.size("w") > 0)
    cut = tokens.select("item", F.explode(F.transform(
        F.slice("w", F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1))),
        lambda _, i: F.slice(F.col("w"), i + 1, F.lit(window)))).alias("words")).distinct()
    return cut.select(F.xxhash64("words").alias("window"), "words", "item")


def contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = 13, percent: int = 5) -> DataFrame:
    """Adds ``n_words``, ``n_hit``, ``items`` and ``contaminated``, in place of columns with these names.

    A word is hit if it lies inside an occurrence of a benchmark window.  ``items`` lists
    the ids, as sorted strings, of the items with such windows.  A document is contaminated
    if at least ``percent`` per cent of its words are hit, and one at least.  Null and
    empty texts have no words; items without words or with a null text match nothing, and
    an item without an id hits words but isn't listed.
    """
    windows = staged(item_windows(benchmark, item, item_text, window), "windows")
    sizes = [r["n"] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("n")).distinct().collect()]  # 1 to 3
    parts = windows.dropDuplicates(["window"]).select("window", F.posexplode(F.coalesce(
        *(F.when(F.least(F.size("words"), F.lit(SHINGLE)) == n, _shingles(F.col("words"), n)) for n in sizes),
        F.array().cast("array<bigint>"))).alias("offset", "shingle"))
    parts = staged(parts, "shingles")

    key = row_key(id_column, text).alias("_row")
    tokens = words(whole(text))
    runs = F.concat(*(F.transform(_shingles(tokens, n), lambda h, i: F.struct(i.alias("at"), h.alias("shingle"))) for n in sizes)
                    ) if sizes else F.array().cast("array<struct<at:int,shingle:bigint>>")
    known = small_side(staged(parts.select("shingle").distinct(), "known"))
    hits = staged(documents.select(key, F.explode(runs).alias("run")).select("_row", "run.at", "run.shingle").join(known, "shingle", "left_semi"), "hits")

    frequency = hits.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = parts.join(frequency, "shingle", "left").groupBy("window").agg(
        F.count_if(F.col("n").isNull()).alias("absent"), F.min(F.struct("n", "shingle", "offset")).alias("first")).filter("absent = 0")
    distinct = windows.dropDuplicates(["window"]).select("window", "words")
    prefixes = small_side(staged(rarest.select("window", "first.shingle", "first.offset").join(distinct, "window"), "prefixes"))
    places = hits.join(prefixes, "shingle").filter("at >= offset").groupBy("_row").agg(
        F.collect_set(F.struct((F.col("at") - F.col("offset")).alias("start"), "words", "window")).alias("_places"))

    def verified(w: Column) -> Column:
        return let(F.filter("_places", lambda p: F.slice(w, p["start"] + 1, F.size(p["words"])) == p["words"]), lambda found: F.struct(
            F.size(F.array_distinct(F.flatten(F.transform(found, lambda p: F.sequence(
                p["start"], p["start"] + F.size(p["words"]) - 1))))).cast("bigint").alias("n_hit"),
            F.array_distinct(F.transform(found, lambda p: p["window"])).alias("windows")))

    # Items are attached to the windows that a document really holds, not to every place looked at.
    held = staged(documents.select(key, F.col(text)).join(places, "_row").select("_row", let(tokens, verified).alias("held"))
                  .select("_row", "held.*").filter("n_hit > 0").dropDuplicates(["_row"]), "held")
    items = held.select("_row", F.explode("windows").alias("window")).join(windows.select("window", "item"), "window").groupBy("_row").agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    found = held.select("_row", "n_hit").join(items, "_row", "left").select("_row", F.struct("n_hit", "items").alias("_found"))

    n_words, n_hit = F.size(tokens).cast("bigint"), F.coalesce("_found.n_hit", F.lit(0).cast("bigint"))
    counted = documents.withColumn("_row", row_key(id_column, text)).join(found, "_row", "left").withColumn("_n_words", n_words)
    return counted.select(
        *(c for c in documents.columns if c not in ("n_words", "n_hit", "items", "contaminated")), F.col("_n_words").alias("n_words"),
        n_hit.alias("n_hit"), F.coalesce("_found.items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("_n_words"))).alias("contaminated"))


def contamination_job(spark, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination(documents.select("doc_id", "text"), benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
