"""Repeated lines, found with levelled sorted runs of line hashes.

How many documents hold each line is kept in runs: tables of (key, documents) sorted
by key.  A new batch of documents is merged with the runs; keys that are already known
to be frequent need no further counting and are left out by an anti join, the others
become a run of level 0.  When a level has ``fanout`` runs, they are compacted into one
run of the next level, so a corpus of n batches has about log(n) runs to read.

Runs in a folder of their own outlast the application: a batch that arrives later, in
another session, is merged with all that came before it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatscape.llm.text import ascii_lower, row_key, small_side, staged, whole

BLANK = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What lower-cased lines are compared by: the line without outer ASCII white space."""
    return F.btrim(line, F.lit(BLANK))


RUN = "key bigint, documents bigint"
LIST = "version int, level int, place int, name string"


class LineRuns:
    """Counts of documents by line hash, in levels of sorted runs.

    The runs go when the application ends, unless they were opened in a folder.
    """

    def __init__(self, min_documents: int, fanout: int = 4) -> None:
        self.min_documents, self.fanout = min_documents, fanout
        self.levels: list[list[tuple[str, DataFrame]]] = []  # names and runs
        self.folder: str | None = None

    @classmethod
    def opened(cls, spark: SparkSession, folder: str, min_documents: int, fanout: int = 4) -> LineRuns:
        """The runs that earlier batches left in a shared ``folder``; none if it is new.

        Each added batch writes its runs first and then, as one file, the list of all current
        ones.  A batch that fails halfway therefore leaves the earlier list in force and can be
        added again.  One batch is added at a time.  Merged runs stay in the folder unlisted.
        """
        runs = cls(min_documents, fanout)
        runs.folder, runs.version = folder.rstrip("/"), 0
        lists = spark._jvm.org.apache.hadoop.fs.Path(f"{runs.folder}/lists")
        if lists.getFileSystem(spark._jsc.hadoopConfiguration()).exists(lists):
            every = spark.read.schema(LIST).option("recursiveFileLookup", "true").parquet(f"{runs.folder}/lists")
            runs.version = every.agg(F.max("version")).first()[0] or 0
            for run in every.filter(F.col("version") == runs.version).orderBy("level", "place").collect():  # a few names
                while len(runs.levels) <= run["level"]:
                    runs.levels.append([])
                runs.levels[run["level"]].append((run["name"], spark.read.schema(RUN).parquet(f"{runs.folder}/runs/{run['name']}")))
        return runs

    def _written(self, run: DataFrame) -> tuple[str, DataFrame]:
        name = uuid.uuid4().hex
        if self.folder is None:
            return name, staged(run, "run")
        path = f"{self.folder}/runs/{name}"
        run.select("key", "documents").write.parquet(path)
        return name, run.sparkSession.read.schema(RUN).parquet(path)

    def _list(self, spark: SparkSession) -> None:
        """Makes the present runs the ones that the next session opens."""
        self.version += 1
        rows = [(self.version, level, place, name) for level, runs in enumerate(self.levels) for place, (name, _) in enumerate(runs)]
        spark.createDataFrame(rows, LIST).coalesce(1).write.parquet(f"{self.folder}/lists/{uuid.uuid4().hex}")

    def merged(self) -> DataFrame | None:
        """(key, documents) over all runs."""
        runs = [run for level in self.levels for _, run in level]
        return reduce(DataFrame.union, runs).groupBy("key").agg(F.sum("documents").alias("documents")) if runs else None

    def frequent(self) -> DataFrame | None:
        """The keys that at least ``min_documents`` documents hold."""
        known = self.merged()
        return None if known is None else known.filter(F.col("documents") >= self.min_documents).select("key")

    def add(self, batch: DataFrame) -> None:
        """Adds a batch's (key, documents) as a run, and compacts the levels that are full."""
        known = self.frequent()
        self._put(0, batch if known is None else batch.join(known, "key", "left_anti"))
        if self.folder is not None:
            self._list(batch.sparkSession)

    def _put(self, level: int, run: DataFrame) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(self._written(run.repartition("key").sortWithinPartitions("key")))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, reduce(DataFrame.union, (run for _, run in full)).groupBy("key").agg(F.sum("documents").alias("documents")))


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text: str = "text", min_documents: int = 10,
                        min_chars: int = 1, batches: int = 4) -> DataFrame:
    """Removes every line that at least ``min_documents`` documents hold, from all of them.

    Adds ``n_lines`` (before), ``n_dropped`` and ``kept_text``.  Lines whose key is
    shorter than ``min_chars`` always stay.  A null or empty text has one empty line.
    Rows that repeat an id and text count as documents of their own.
    """
    lines = F.split(ascii_lower(whole(text)), "\n")
    keys = staged(documents.select(row_key(id_column, text).alias("_row"), F.transform(F.transform(
        lines, lambda line: line_key(line)), lambda key: F.when(F.char_length(key) >= min_chars, F.xxhash64(key))).alias("keys")), "lines")
    counted = staged(keys.select(F.pmod(F.col("_row.narrow"), F.lit(batches)).alias("batch"), F.explode(F.array_distinct("keys")).alias("key"))
                     .filter("key is not null").groupBy("batch", "key").agg(F.count("*").alias("documents")), "counts")
    runs = LineRuns(min_documents)
    for batch in range(batches):
        runs.add(counted.filter(F.col("batch") == batch).select("key", "documents"))

    frequent = small_side(staged(runs.frequent(), "frequent"))
    places = keys.dropDuplicates(["_row"]).select("_row", F.posexplode("keys").alias("place", "key")).join(frequent, "key", "left_semi")
    dropped = places.groupBy("_row").agg(F.collect_set("place").alias("_places"))
    own = F.split(whole(text), "\n")
    kept = F.filter(own, lambda _, i: ~F.array_contains("_places", i))
    n_dropped = F.coalesce(F.size("_places"), F.lit(0))
    return (documents.withColumn("_row", row_key(id_column, text)).join(dropped, "_row", "left")
            .withColumns({"n_lines": F.size(own).cast("bigint"), "n_dropped": n_dropped.cast("bigint"),
                          "kept_text": F.when(F.col("_places").isNull(), whole(text)).otherwise(F.array_join(kept, "\n"))})
            .drop("_row", "_places"))


def repeated_lines_job(spark, data_dir: str) -> DataFrame:
    """Drops the lines that ten or more documents hold, and reports what stays."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
