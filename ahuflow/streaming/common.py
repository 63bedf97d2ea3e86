"""Helpers shared by the streaming jobs: per-batch partitions and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<id>``, replacing an earlier attempt.

    Replaying a batch after a failure rewrites the same folder, so no row is written
    twice however often the batch runs.
    """
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows written under ``root`` (optionally of batches before ``before``)."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(root)
    except Exception as exc:  # an empty stream has written nothing yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise
    if before is not None:
        df = df.where(df.batch_id < before)
    return df
