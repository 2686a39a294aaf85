"""Intermediate tables written once and read by several later steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import new_work_path


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` written as Parquet below the cluster's shared folder, or below ``folder``, and read back.

    Later steps read the files instead of computing ``df`` again, and a lost
    executor costs a re-read only.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder below the cluster's shared folder that is deleted on leaving the block.

    Whatever still reads from it must be finished by then.
    """
    folder = new_work_path(spark, name)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
