"""Session settings and the shared folder that published tables live in."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package expects; cluster deployments set the same keys
# in their own configuration and size the partition counts for their data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "threatscape") -> SparkSession:
    """A local session for development, tests and single-node runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """The rows in as many partitions as shuffles have, dealt out by ``columns`` or evenly.

    For steps that compute much for each row: tables of few bytes would else be left to one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Published tables, models and streaming progress are written below it, so every
    executor and every later session sees them.  A cluster must name this folder;
    only a local session falls back to a private folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile
        root = tempfile.mkdtemp(prefix="threatscape-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace_for(spark: SparkSession, data_dir: str) -> str:
    """Folder of published tables for one input folder, below the checkpoint root."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode() if "://" not in data_dir
                       else data_dir.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/threatscape/{tag}"

