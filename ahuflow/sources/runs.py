"""Simulator run tables: typed ingest and CSV exchange.

Runs are written ordered by run and step inside each file.  Range partitioning on
``(run_id, step)`` splits a long run across tasks instead of handing it to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ahuflow.functions.columns import nan_to_null
from ahuflow.sources.tables import RUN_CHANNELS

RUN_COLUMNS = ["run_id", "step", *RUN_CHANNELS]
RUN_CSV_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("step", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in RUN_CHANNELS]
)


def typed_runs(runs: DataFrame) -> DataFrame:
    """Run rows in the declared column order with NaN as NULL in every channel."""
    return runs.select(F.col("run_id").cast("long"), F.col("step").cast("long"),
                       *[nan_to_null(F.col(c).cast("double")).alias(c) for c in RUN_CHANNELS])


def _ordered(runs: DataFrame, partitions: int | None) -> DataFrame:
    parts = partitions or runs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return runs.repartitionByRange(int(parts), "run_id", "step").sortWithinPartitions("run_id", "step")


def write_runs(runs: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a typed source-run table (Parquet), rows ordered by run and step within files."""
    _ordered(typed_runs(runs), partitions).write.mode("errorifexists").parquet(path)


def write_run_csv(runs: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write runs as CSV with one header row and no index column, ordered within files."""
    out = runs.select(*RUN_COLUMNS)
    _ordered(out, partitions).write.mode("errorifexists").option("header", True).csv(path)


def read_run_csv(spark: SparkSession, paths) -> DataFrame:
    """Read run CSV files with one header row using the declared run schema."""
    return spark.read.schema(RUN_CSV_SCHEMA).option("header", True).option("enforceSchema", False).csv(paths)
