"""Comma- or tab-separated exports, read by many tasks although quoted text may hold line breaks.

A file is read line by line in splits of some megabytes.  Whether a line starts a record
depends on all quotes before it, so two passes are made:

1. Each split's quotes are counted.  The running count over a file's splits says which of
   them begin within quotes.
2. Each split joins its lines into records.  A record that goes on in the next split is put
   together from its fragments, of which a split has two at most.

Records are then parsed by Spark's own CSV expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatscape.sources.tables import normalize_headers

# Splits whose quote counts may be broadcast: 64 MB of them, for exports of over 60 TB.
MANY_SPLITS = 500_000
MANY_HEADERS = 100


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins lines, in file order, into (file, split, at, piece, record).

    ``at`` numbers a split's records from 1; 0 is what belongs to the record that an
    earlier split began.  ``piece`` marks records whose end or beginning is elsewhere.
    """
    place, inside, at, waiting = None, False, 0, []

    def made(ended: bool) -> list[tuple]:
        return [(*place, at, not ended or at == 0, "\n".join(waiting))] if waiting else []

    for batch in batches:
        out = []
        quotes = batch["value"].str.count('"').to_numpy() % 2 == 1
        for file, split, begins_inside, line, odd in zip(batch["file"], batch["split"], batch["inside"], batch["value"], quotes, strict=True):
            if place != (file, split):
                out += made(not inside)
                place, inside, at, waiting = (file, split), begins_inside, 0, []
            if not inside:
                out += made(True)
                at, waiting = at + 1, []
            waiting.append(line)
            inside ^= odd
        yield pd.DataFrame(out, columns=["file", "split", "at", "piece", "record"])
    if place:
        yield pd.DataFrame(made(not inside), columns=["file", "split", "at", "piece", "record"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of delimited text files: (file, split, at, record), each a string that may hold line breaks."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value",
        F.monotonically_increasing_id().alias("line"))
    quotes = lines.groupBy("file", "split").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("n"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = quotes.select("file", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    if quotes.limit(MANY_SPLITS + 1).count() <= MANY_SPLITS:
        ordered = lines.join(F.broadcast(starts), ["file", "split"])  # keeps the order of lines
    else:
        ordered = lines.join(starts, ["file", "split"]).repartition("file", "split").sortWithinPartitions("file", "split", "line")
    found = ordered.select("file", "split", "inside", "value").mapInPandas(
        _records, "file string, split bigint, at bigint, piece boolean, record string")

    # A record in pieces is the last one of a split and the first lines of the splits after it.
    begun = F.sum(F.when(F.col("at") > 0, 1).otherwise(0)).over(Window.partitionBy("file").orderBy("split", "at"))
    pieces = found.filter("piece").withColumn("of", begun).groupBy("file", "of").agg(
        F.array_sort(F.collect_list(F.struct("split", "at", "record"))).alias("parts"))
    whole = pieces.select("file", F.col("parts")[0]["split"].alias("split"), F.col("parts")[0]["at"].alias("at"),
                          F.array_join("parts.record", "\n").alias("record"))
    return found.filter("not piece").drop("piece").union(whole)


def _texts(n: int) -> str:
    return ", ".join(f"c{i} string" for i in range(n))


def read_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A delimited export with a header in each of its files, every column as text.

    Nothing is inferred: columns stay strings, so codes such as ``NA`` (a country) or ``1``
    next to blanks keep their text, and each reader applies its own missing-value and number
    rules.  Fields with separators, quotes or line breaks stand in quotes, and quotes within
    them are doubled.  An empty field is null unless quoted.  Headers are normalised
    (trimmed, lower-cased, spaces to underscores) and may differ in order between files.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    records = read_records(spark, path).withColumn("record", F.regexp_replace("record", "\r$", ""))
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("line"))
    first = lines.groupBy("file").agg(F.regexp_replace(F.min_by("value", "line"), "^\uFEFF|\r$", "").alias("header"))
    headers = [r["header"] for r in first.select("header").distinct().orderBy("header").limit(MANY_HEADERS + 1).collect()]
    if not 0 < len(headers) <= MANY_HEADERS:
        raise ValueError(f"{path} has no header, or more than {MANY_HEADERS} different ones")
    tables = []
    for header in headers:
        found = spark.range(1).select(F.from_csv(F.lit(header), _texts(header.count(sep) + 1), options).alias("names")).first()["names"]
        names = [name for name in found if name is not None]
        rows = records if len(headers) == 1 else records.join(first.filter(F.col("header") == header), "file", "left_semi")
        parsed = rows.filter("split > 0 or at > 1").select(F.from_csv("record", _texts(len(names)), options).alias("row"))
        tables.append(normalize_headers(parsed.filter("row is not null").select("row.*").toDF(*names)))
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), tables)
