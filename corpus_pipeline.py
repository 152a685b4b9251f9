"""Turns a table of documents into a training mixture.

Each stage takes the documents that the one before it kept.  Stages are written as
Parquet and read again, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatscape.llm.decontamination import contamination
from threatscape.llm.line_dedup import BLANK, drop_repeated_lines
from threatscape.llm.mixing import mix
from threatscape.llm.near_duplicates import near_duplicates
from threatscape.llm.quality import learn_quality, quality_scores
from threatscape.llm.text import row_key, set_aside, staged


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    packed, restored = set_aside(docs, "doc_id", "text")
    return restored(quality_scores(packed, model).filter("predicted = 1"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that ten or more documents hold.

    A text with no other lines stays as it is: ten copies of a text hold each other's
    lines, and the next stage is to keep one of them.
    """
    emptied = (F.col("n_dropped") > 0) & (F.btrim("kept_text", F.lit(BLANK)) == "")
    packed, restored = set_aside(docs, "doc_id", "text", "n_chars")
    kept = drop_repeated_lines(packed).withColumn("text", F.when(emptied, F.col("text")).otherwise(F.col("kept_text")))
    return restored(kept.withColumn("n_chars", F.char_length("text").cast("bigint")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and one of rows that repeat an id and text.

    Documents without an id can't be placed in a group, so different texts among them all stay.
    """
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    rows = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return rows.withColumn("_row", row_key("doc_id", "text")).dropDuplicates(["_row"]).drop("_row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that repeat passages of the benchmark."""
    packed, restored = set_aside(docs, "doc_id", "text")
    return restored(contamination(packed, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).filter("not contaminated"))


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents to evened-out shares of sources, languages and topics."""
    return mix(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", sample_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
