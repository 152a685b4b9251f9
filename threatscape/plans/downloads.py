"""The dataset built from files as they are downloaded.

A download folder holds ``assessments`` and ``range_basins`` as comma-separated text,
``occurrences`` as tab-separated text (each a file or a folder of files with headers) and
``range_maps``, a tree of range-map files.  All but the assessments are optional.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from threatscape.plans.dataset import dataset_of, range_records_from
from threatscape.plans.releases import Releases
from threatscape.sources.dbf import decode_range_files, read_range_tree
from threatscape.sources.delimited import read_delimited


def _optional(read, *arguments) -> DataFrame | None:
    try:
        return read(*arguments)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def publish_downloads(spark: SparkSession, folder: str, out: str) -> Releases:
    """Builds the dataset from a download folder and publishes it as the next release below ``out``.

    Range files that can't be decoded are listed, with the reason, in ``<out>/rejects``, and
    decoded ones in ``<out>/decoded``; both are written anew by every build.
    """
    files, decoded = _optional(read_range_tree, spark, f"{folder}/range_maps"), None
    if files is not None:
        found, unreadable = decode_range_files(files)
        found.write.mode("overwrite").parquet(f"{out}/decoded")
        decoded = (spark.read.parquet(f"{out}/decoded"), unreadable)
    records, rejects = range_records_from(files, _optional(read_delimited, spark, f"{folder}/range_basins"), decoded)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    releases = Releases(spark, f"{out}/releases")
    releases.publish(dataset_of(read_delimited(spark, f"{folder}/assessments"), records,
                                _optional(read_delimited, spark, f"{folder}/occurrences", "\t")))
    return releases
