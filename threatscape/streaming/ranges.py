"""Incremental ingestion of range-map files as they arrive in a download tree.

The tree is read with Structured Streaming's ``binaryFile`` source, which
records every file it has handed to a batch in the query's checkpoint, so a
restarted query continues with the files it has not seen.  Each micro-batch is
decoded exactly like the batch ingestion and written to a folder named after
its batch id with ``mode("overwrite")``: if a batch is replayed after a
failure it replaces its own output, so every file's records land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatscape.sources.dbf import decode_range_files, split_decoded
from threatscape.sources.exports import RANGE_COLUMNS

# The file source would otherwise skip files a week older than the newest one seen,
# which download tools that keep modification times bring about.
ANY_AGE = "36500d"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def range_file_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New ``.dbf`` files below ``root`` as a stream of (path, modified, size_bytes, content)."""
    reader = (spark.readStream.format("binaryFile")
              .schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", ANY_AGE)
              .option("pathGlobFilter", "*.dbf"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(root)
    return raw.select(
        F.col("path"), F.col("modificationTime").alias("modified"),
        F.col("length").alias("size_bytes"), F.col("content"))


def write_batch(output: str):
    """A ``foreachBatch`` function that decodes one batch of files idempotently.

    Records and rejects both come from the same decoded rows, which are kept meanwhile.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        found, unreadable = decode_range_files(batch)
        found.persist()
        records, rejects = split_decoded(found, unreadable)
        records.select(*[n for n, _ in RANGE_COLUMNS]).write.mode("overwrite").parquet(
            f"{output}/records/batch_id={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{output}/rejects/batch_id={batch_id}")
        found.unpersist()
    return handle


def start_range_ingest(spark: SparkSession, root: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingestion query; with ``available_now`` it stops once caught up.

    ``output`` belongs to this query: each batch writes (and on replay replaces)
    only its own ``batch_id`` folders below it.
    """
    writer = (range_file_stream(spark, root, max_files_per_trigger).writeStream
              .foreachBatch(write_batch(output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_records(spark: SparkSession, output: str) -> DataFrame:
    """Everything ingested so far (all batches)."""
    schema = ", ".join(f"{n} {t}" for n, t in RANGE_COLUMNS) + ", batch_id long"
    return spark.read.schema(schema).parquet(f"{output}/records").drop("batch_id")


def ingested_rejects(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema("path string, reason string, batch_id long").parquet(
        f"{output}/rejects").drop("batch_id")
