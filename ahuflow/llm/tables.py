"""Reading source tables and storing intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ahuflow.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written below ``spark.checkpoint.dir`` and read back.

    Later steps depend on the files alone, so a lost executor costs no recomputation of
    what came before and no executor disk or memory holds the rows.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
