"""Small fixed tables built from literals inside the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_rows(spark: SparkSession, schema: StructType, rows: list[tuple]) -> DataFrame:
    """``rows`` as a one-partition DataFrame of literals.

    Unlike ``createDataFrame`` on a Python list, no Python worker is started
    to read it back, so small report and outcome tables cost no extra tasks.
    """
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
