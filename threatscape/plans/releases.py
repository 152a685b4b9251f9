"""Releases of the dataset: each stays readable when the next one is published.

A release is a Parquet table in a folder of its own and a manifest, a small file that names
the folder, its row count and its columns.  The manifest is written last, under the release's
number, and only if no other writer took that number: readers see a release whole or not at
all.  The current release is the one with the highest number.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatscape.operators.changes import table_changes
from threatscape.plans.dataset import dataset_of, publish_dataset, range_records_before
from threatscape.sources.tables import read_optional, read_table

CUT_OFF = "2024-01-01 00:00:00"
WATCHED = {"category_final": "category", "num_spatial_records": "spatial_records", "gbif_occurrence_count": "occurrence_count"}


class Releases:
    """The releases below a folder that all executors can reach."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._published: dict[int, str] = {}  # by this object, which may remove them again

    def _path(self, *parts: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join((self.root, *parts)))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def versions(self) -> list[int]:
        """The numbers of all releases, the current one last."""
        store, folder = self._path("manifests")
        return sorted(int(f.getPath().getName().split(".")[0]) for f in store.listStatus(folder)) if store.exists(folder) else []

    def manifest(self, version: int) -> dict:
        return json.loads(self.spark.read.text(f"{self.root}/manifests/{version:06d}.json", wholetext=True).first()[0])

    def publish(self, table: DataFrame) -> int:
        """Writes the table as the next release and makes it the current one."""
        folder = f"release-{uuid.uuid4().hex}"
        table.write.parquet(f"{self.root}/{folder}")
        rows = self.spark.read.parquet(f"{self.root}/{folder}").count()
        version = max(self.versions(), default=0) + 1
        store, path = self._path("manifests", f"{version:06d}.json")
        out = store.create(path, False)  # fails if another writer was first
        out.write(json.dumps({"folder": folder, "rows": rows, "columns": table.columns}).encode())
        out.close()
        self._published[version] = folder
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """A release, by default the current one."""
        if version is None:
            version = max(self.versions())
        return self.spark.read.parquet(f"{self.root}/{self.manifest(version)['folder']}")

    def remove(self, version: int) -> None:
        """Deletes an earlier release that this object published."""
        if version not in self._published or version == max(self.versions()):
            raise ValueError(f"release {version} is the current one or was not published here")
        for parts in (("manifests", f"{version:06d}.json"), (self._published.pop(version),)):
            store, path = self._path(*parts)
            store.delete(path, True)


def release_diff(spark: SparkSession, data_dir: str, cut_off: str = CUT_OFF) -> DataFrame:
    """Publishes the dataset as of ``cut_off`` and as of now, and reports what changed between them.

    The first release is made from assessments, range files and sightings dated before the
    cut-off, and all basin ranges.
    """
    ws = publish_dataset(spark, data_dir)
    releases = Releases(spark, ws.path("releases"))
    before = F.lit(cut_off).cast("timestamp")
    occurrences = read_optional(spark, data_dir, "occurrences")
    first = releases.publish(dataset_of(
        read_table(spark, data_dir, "assessments").where(F.col("assessment_date") < before), range_records_before(spark, data_dir, cut_off),
        None if occurrences is None else occurrences.where(F.col("lastInterpreted") < before)))
    second = releases.publish(spark.read.parquet(ws.dataset))
    return table_changes(releases.read(first), releases.read(second), "assessment_id", WATCHED).select(
        "assessment_id", "change", *(f"{side}_{name}" for name in WATCHED.values() for side in ("old", "new")))
