"""Session helpers: shared work folders and SQL settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that keep the jobs' plans adaptive at any scale: AQE re-plans joins
# from runtime sizes (broadcasting only sides it has measured), splits skewed
# join partitions and coalesces small shuffle partitions.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def tune(spark: SparkSession, partition_bytes: str = "128m", shuffle_partitions: int | None = None) -> SparkSession:
    """Apply the adaptive-execution settings the jobs are written for.

    ``partition_bytes`` is the target size of scan splits and of shuffle
    partitions after coalescing, so tasks fit executor memory whatever the
    input size.  ``shuffle_partitions`` sets the initial partition count of
    the largest shuffles (the reduction of deliveries by record id); adaptive
    execution coalesces smaller shuffles down to ``partition_bytes``.
    """
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    spark.conf.set("spark.sql.files.maxPartitionBytes", partition_bytes)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    On a local master with no folder configured, a private one is created so
    tests and single-machine runs work; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="specflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/specflow/{name}/{uuid.uuid4().hex}"


def list_folder(spark: SparkSession, path: str) -> list[str] | None:
    """Names in a folder of any file system that Spark reads, sorted; None if there is no such folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in files.listStatus(folder)) if files.exists(folder) else None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


READ_ROWS = "spark.sql.parquet.columnarReaderBatchSize"


@contextmanager
def few_rows_at_a_time(spark: SparkSession, rows: int = 64) -> Iterator[None]:
    """Let Parquet be read ``rows`` rows at a time, for tables whose rows hold long texts.

    A task holds all texts of a batch at once, 4096 rows by default.  The setting
    holds for the actions and streams started in the block, and is restored after it.
    """
    previous = spark.conf.get(READ_ROWS)
    spark.conf.set(READ_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(READ_ROWS, previous)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
