"""Threatened species that turn up in a country where they were never recorded before.

The state store keeps the earliest record per species and country, for threatened species
only, so it is bounded by species times countries.  There is no watermark: a record counts
however late it arrives.  Each micro-batch writes just the pairs whose earliest record it
changed, to a folder named after its batch id, which a replay replaces.  The minimum over
all folders is the result, whatever the order of arrival or the number of restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatscape.sources.exports import load_occurrences

KEYS = ("scientific_name_clean", "country")


def _earliest() -> Column:
    """By ``first_interpreted``, on a tie by ``gbifid``; records without a time come last."""
    return F.min(F.struct(F.col("first_interpreted").isNull().alias("untimed"), "first_interpreted", "gbifid")).alias("first")


def threatened_records(occurrences: DataFrame, dataset: DataFrame) -> DataFrame:
    """Records in a known country, of species that any dataset row calls threatened."""
    threatened = dataset.where("threatened = 1").select("scientific_name_clean").distinct()
    seen = load_occurrences(occurrences, "lastinterpreted").where("country is not null")
    return seen.join(threatened, "scientific_name_clean", "left_semi").withColumnRenamed("lastinterpreted", "first_interpreted")


def write_changes(output: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(*KEYS, "first.first_interpreted", "first.gbifid").write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return handle


def start_first_records(stream: DataFrame, dataset: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query over a stream of raw occurrence rows; ``output`` belongs to it alone."""
    state = threatened_records(stream, dataset).groupBy(*KEYS).agg(_earliest())
    writer = (state.writeStream.outputMode("update").foreachBatch(write_changes(output)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def first_records(spark: SparkSession, output: str) -> DataFrame:
    """The earliest record of each species in each country, over all batches so far."""
    schema = "scientific_name_clean string, country string, first_interpreted timestamp, gbifid bigint, batch_id bigint"
    return spark.read.schema(schema).parquet(output).groupBy(*KEYS).agg(_earliest()).select(*KEYS, "first.gbifid", "first.first_interpreted")
