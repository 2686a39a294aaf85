"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables up to this many rows may be broadcast after a size check.
BROADCAST_ROW_LIMIT = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, materialized intermediates and job outputs live below it, so
    any executor can read what another wrote. On a local master with no
    setting, a private folder is created and registered; on a cluster the
    setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared folder for one run's output."""
    root = shared_folder(spark)
    return f"{root}/ledgerlens-work/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory."""
    shared_folder(spark)


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast hint for ``df`` only when it holds at most ``max_rows`` rows.

    ``max_rows`` defaults to ``BROADCAST_ROW_LIMIT``. The check reads at most
    ``max_rows + 1`` rows. Past the bound the side stays a normal shuffle-join
    input, where adaptive execution can still split skewed partitions.
    """
    if max_rows is None:
        max_rows = BROADCAST_ROW_LIMIT
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its filesystem (any Hadoop filesystem)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file at ``path`` (any Hadoop filesystem)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()



__all__ = [
    "BROADCAST_ROW_LIMIT",
    "bounded_broadcast",
    "ensure_checkpoint_dir",
    "list_dirs",
    "new_work_path",
    "path_exists",
    "shared_folder",
    "write_marker",
]
