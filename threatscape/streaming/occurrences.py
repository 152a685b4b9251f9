"""Per-species occurrence features maintained while occurrence records arrive.

The stream is keyed and filtered exactly like the batch reader, then folded into
Spark's state store at (species, country) grain: a row count and the coordinate
extremes.  That grain makes the distinct-country count exact (a streaming
aggregation cannot count distinct values itself) and keeps the state bounded by
species times countries.  There is no watermark, so no record is ever dropped
for being late: a sighting from decades ago counts like a new one.

After each micro-batch the whole state (complete output mode) is rolled up to
one row per species and the features table is replaced; the query's checkpoint
holds the state and the source progress, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatscape.operators.features import with_spread
from threatscape.sources.exports import load_occurrences
from threatscape.sources.tables import OCCURRENCES_SCHEMA
from threatscape.streaming.ranges import ANY_AGE


def occurrence_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Occurrence export files arriving in ``folder`` (Parquet), read as a stream."""
    reader = spark.readStream.schema(OCCURRENCES_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def partial_state(sightings: DataFrame) -> DataFrame:
    """Per (species, country): sightings and coordinate extremes."""
    return sightings.groupBy("scientific_name_clean", "country").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("latitude").alias("lat_min"), F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"), F.max("longitude").alias("lon_max"))


def roll_up(state: DataFrame) -> DataFrame:
    """Per-species features from the (species, country) state."""
    agg = state.groupBy("scientific_name_clean").agg(
        F.sum("n").alias("gbif_occurrence_count"),
        F.count("country").alias("gbif_country_count"),
        F.min("lat_min").alias("lat_min"), F.max("lat_max").alias("lat_max"),
        F.min("lon_min").alias("lon_min"), F.max("lon_max").alias("lon_max"))
    return with_spread(agg)


def write_features(output: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        roll_up(batch).write.mode("overwrite").parquet(output)
    return handle


def start_occurrence_features(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Start the stateful query over a stream of raw occurrence rows.

    ``output`` belongs to this query: after each batch it holds the current
    features table, replaced as a whole.
    """
    state = partial_state(load_occurrences(stream))
    writer = (state.writeStream.outputMode("complete")
              .foreachBatch(write_features(output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_features(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)
