"""Where a data folder's published tables live, and whether they are current.

A data folder (holding the raw exports) gets one workspace below the shared
checkpoint root.  The dataset build writes its tables there; reports, models
and scoring read them back, the way the batch job's export feeds the dashboard.
Within one Spark application a table is built once and reused, as long as the
exports stay the same.  When they change, or a build is asked for, every table
is built anew in another folder: results always match the current inputs, and
a DataFrame made before goes on reading the tables it was made from.  Folders
carry the application's id, so applications never write to each other's tables.
"""

from __future__ import annotations

import hashlib
import threading
from dataclasses import dataclass

from pyspark.sql import SparkSession

from threatscape.session import workspace_for

SOURCES = ("assessments", "range_files", "range_basins", "occurrences")
_builds: dict[tuple[str, str], int] = {}
_current: dict[tuple[str, str, str], bool] = {}
_made: list[str] = []  # folders of this process's builds
# Held while a table is built and written, so concurrent jobs of one
# application do not write the same path twice.
publish_lock = threading.RLock()


@dataclass(frozen=True)
class Workspace:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def range_records(self) -> str:
        return self.path("range_records")

    @property
    def range_rejects(self) -> str:
        return self.path("range_rejects")

    @property
    def dataset(self) -> str:
        return self.path("dataset")

    @property
    def dataset_csv(self) -> str:
        return self.path("export/dataset_csv")

    @property
    def model_results(self) -> str:
        return self.path("model_results")

    @property
    def forest_model(self) -> str:
        return self.path("models/forest")


def exports_version(spark: SparkSession, data_dir: str) -> str:
    """A short text that changes when a file of the raw exports does."""
    jvm, found = spark._jvm.org.apache.hadoop.fs, []
    for name in SOURCES:
        table = jvm.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        store = table.getFileSystem(spark._jsc.hadoopConfiguration())
        if store.exists(table):
            files = store.listFiles(table, True)
            while files.hasNext():
                file = files.next()
                found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def workspace(spark: SparkSession, data_dir: str) -> Workspace:
    root = workspace_for(spark, data_dir)
    build = _builds.get((spark.sparkContext.applicationId, root), 0)
    ws = Workspace(f"{root}/{exports_version(spark, data_dir)}-{spark.sparkContext.applicationId}-{build}")
    if ws.root not in _made:
        _made.append(ws.root)
    return ws


def remove_old_builds(spark: SparkSession, data_dir: str) -> list[str]:
    """Deletes the tables that this application built from a data folder before its current ones.

    DataFrames that still read them fail from then on.  Returns the deleted folders.
    """
    current, parent = workspace(spark, data_dir).root, workspace_for(spark, data_dir)
    old = [folder for folder in _made if folder.startswith(f"{parent}/") and folder != current and spark.sparkContext.applicationId in folder]
    with publish_lock:
        for folder in old:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            _made.remove(folder)
    return old


def start_build(spark: SparkSession, data_dir: str) -> None:
    """From now on, tables are built anew, and so is all that derives from them."""
    key = (spark.sparkContext.applicationId, workspace_for(spark, data_dir))
    with publish_lock:
        _builds[key] = _builds.get(key, 0) + 1


def is_current(spark: SparkSession, ws: Workspace, name: str) -> bool:
    return _current.get((spark.sparkContext.applicationId, ws.root, name), False)


def mark_current(spark: SparkSession, ws: Workspace, name: str) -> None:
    _current[(spark.sparkContext.applicationId, ws.root, name)] = True


def forget(spark: SparkSession, ws: Workspace, *names: str) -> None:
    """Mark tables as stale so the next use rebuilds them."""
    for name in names:
        _current.pop((spark.sparkContext.applicationId, ws.root, name), None)
