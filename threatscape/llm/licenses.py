"""License texts and notices in documents, found by diagonal voting.

Every run of three words of a document is joined by its hash to its positions in the
license templates.  A match votes for the diagonal "document position - template
position": text that follows a template votes for one diagonal again and again.
Diagonals that lie a few words apart are merged, so that inserted or missing words
don't split a notice.  A merged span that covers enough of its template is then compared
with it word by word, and of spans that overlap the best one counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatscape.llm.text import let, row_key, small_side, staged, whole, words

GRAM = 3
# Notices that must stand word for word: (phrase, label).
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
# Longer notices, which may differ in some words: (text, label).
NOTICES = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files, to deal in the Software without restriction", "mit"),
    ("Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License", "apache-2"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met", "bsd"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation", "gpl"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation", "lgpl"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
     "License as published by the Free Software Foundation", "agpl"),
    ("This work is licensed under the GNU General Public License", "gpl"),
    ("This work is licensed under the GNU Lesser General Public License", "lgpl"),
    ("This work is licensed under the GNU Affero General Public License", "agpl"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License", "cc-by-nd"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "cc-by-nc-sa"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "cc-by-nc-nd"),
    ("This is free and unencumbered software released into the public domain", "unlicense"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2"),
)

# Words that tell licenses apart: a notice has those of its template and no others.
MARKS = ("noncommercial", "sharealike", "noderiv", "lesser", "affero")


def grams(tokens: Column) -> Column:
    """Hashes of all runs of three words, by position."""
    return let(tokens, lambda w: F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - GRAM + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2))))


def template_grams(spark: SparkSession, templates: list[tuple[str, str, bool]]) -> DataFrame:
    """(gram, template, label, exact, n_grams, place) of (text, label, exact) templates of three words or more."""
    rows = [(i, *t) for i, t in enumerate(templates)]
    table = spark.createDataFrame(rows, "template int, text string, label string, exact boolean").withColumn("grams", grams(words(F.col("text"))))
    return table.select("template", "label", "exact", F.size("grams").alias("n_grams"), F.posexplode("grams").alias("place", "gram"))


def worded(spark: SparkSession, templates: list[tuple[str, str, bool]]) -> list[str]:
    """The words of each template, with single spaces between them."""
    table = spark.createDataFrame([(i, t[0]) for i, t in enumerate(templates)], "template int, text string")
    return [r[0] for r in table.orderBy("template").select(F.array_join(words(F.col("text")), " ")).collect()]  # one row a template


def agreement(found: Column, template: Column) -> Column:
    """1 less the share of a template's words that were changed, left out or added; 0 if the marks differ.

    Each word becomes one character, its place in the template, so that the edit distance counts words.
    """
    def coded(tokens: Column) -> Column:
        return F.array_join(F.transform(tokens, lambda word: F.char(F.array_position(template, word))), "")

    joined = [F.array_join(tokens, "") for tokens in (found, template)]  # "non commercial" is also written apart
    same = reduce(Column.__and__, (joined[0].contains(mark) == joined[1].contains(mark) for mark in MARKS))
    return F.when(same, 1 - F.levenshtein(coded(found), coded(template)) / F.size(template)).otherwise(0.0)


def best_of_overlapping(spans: DataFrame) -> DataFrame:
    """Leaves out every span that overlaps a better one which stays itself."""
    before = Window.partitionBy("_row").orderBy("first_word", "end_word", "template").rowsBetween(Window.unboundedPreceding, -1)
    line = Window.partitionBy("_row").orderBy("first_word", "end_word", "template").rowsBetween(Window.unboundedPreceding, 0)
    fresh = F.coalesce(F.col("first_word") >= F.max("end_word").over(before), F.lit(True)).cast("int")
    span = F.struct((-F.col("score")).alias("rank"), (F.col("first_word") - F.col("end_word")).alias("length"), "template",
                    "label", "exact", "first_word", "end_word", "score")
    chains = spans.withColumn("fresh", fresh).withColumn("chain", F.sum("fresh").over(line)).groupBy("_row", "chain").agg(
        F.array_sort(F.collect_list(span)).alias("spans"))

    def add(kept: Column, one: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["first_word"] < one["end_word"]) & (one["first_word"] < k["end_word"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(one)))

    kept = F.aggregate("spans", F.slice("spans", 1, 1), add)
    return chains.select("_row", F.explode(kept).alias("span")).select("_row", "span.*").drop("rank", "length")


def license_spans(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                  phrases: tuple[tuple[str, str], ...] = PHRASES, notices: tuple[tuple[str, str], ...] = NOTICES,
                  coverage: float = 0.7, drift: int = 3) -> DataFrame:
    """License spans: (_row, label, exact, first_word, end_word, score), ``_row`` being the ``row_key``.

    Phrases count only when whole.  Notices count when they hold a share ``coverage`` of the
    template's word runs, with diagonals up to ``drift`` words apart merged, and agree with
    it in as many words; ``score`` is that agreement.  Null and empty texts have no spans.
    """
    templates = [(t, label, True) for t, label in phrases] + [(t, label, False) for t, label in notices]
    known = template_grams(documents.sparkSession, templates)  # as many rows as the templates have words
    runs = documents.select(row_key(id_column, text).alias("_row"), F.posexplode(grams(words(whole(text)))).alias("at", "gram"))
    votes = runs.join(F.broadcast(known), "gram").groupBy(
        "_row", "template", "label", "exact", "n_grams", (F.col("at") - F.col("place")).alias("diagonal")
    ).agg(F.collect_set("place").alias("places"), F.min("at").alias("first_word"), F.max("at").alias("last"))

    line = Window.partitionBy("_row", "template").orderBy("diagonal", "first_word")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(line) > drift)
    merged = votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(line))
    found = merged.groupBy("_row", "template", "label", "exact", "n_grams", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"),
        F.min("first_word").alias("first_word"), (F.max("last") + GRAM).alias("end_word"))
    score = F.col("n") / F.col("n_grams")
    likely = staged(found.filter(score >= F.when(F.col("exact"), 1.0).otherwise(coverage)).select(
        "_row", "template", "label", "exact", "first_word", "end_word"), "license-spans")
    columns = ["_row", "label", "exact", "first_word", "end_word", "score"]

    wording = F.element_at(F.array(*(F.split(F.lit(t), " ") for t in worded(documents.sparkSession, templates))), F.col("template") + 1)
    held = likely.filter("not exact").groupBy("_row").agg(F.collect_list(F.struct("template", "label", "exact", "first_word", "end_word")).alias("spans"))
    texts = documents.select(row_key(id_column, text).alias("_row"), whole(text).alias("_text")).join(small_side(staged(held, "license-rows")), "_row")
    cut = let(words(F.col("_text")), lambda w: F.transform("spans", lambda s: F.struct(
        s.alias("span"), F.slice(w, s["first_word"] + 1, s["end_word"] - s["first_word"]).alias("found"))))
    compared = texts.select("_row", F.explode(cut).alias("one")).select("_row", "one.span.*", "one.found").dropDuplicates(
        ["_row", "template", "first_word"]).withColumn("score", agreement(F.col("found"), wording)).filter(F.col("score") >= coverage)
    return likely.filter("exact").withColumn("score", F.lit(1.0)).select(columns).union(best_of_overlapping(compared).select(columns))


def license_scan_job(spark, data_dir: str) -> DataFrame:
    """The licenses that each document names, where their notices stand and how complete they are."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(labels), ",")

    exact = F.col("exact")
    found = license_spans(documents).groupBy("_row").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("first_word"))).cast("bigint").alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).cast("bigint").alias("last_word"),
        listed(F.collect_set(F.when(exact, F.col("label")))).alias("base_labels"),
        listed(F.collect_set("label")).alias("labels"), F.max("score").alias("score"))
    counted = documents.select("doc_id", row_key("doc_id", "text").alias("_row"), F.size(words(whole("text"))).cast("bigint").alias("n_words"))
    return counted.join(found, "_row", "left").drop("_row").fillna(0, ["n_base"]).fillna("", ["base_labels", "labels"]).fillna(0.0, ["score"])
