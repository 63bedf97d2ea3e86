"""Explicit schemas of the input tables and a reader that applies them.

Reading with a declared schema avoids inference passes over large folders and makes a
changed export fail loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_LOG = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("oat", T.DoubleType()),
    T.StructField("oah", T.DoubleType()),
    T.StructField("sat", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

CONTROL_LOG = T.StructType([
    T.StructField("control_id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("cdu", T.DoubleType()),
    T.StructField("fan", T.DoubleType()),
])

RUN_CHANNELS = ["oat", "oah", "cdu1", "cdu2", "cdu3", "cdu4", "fan", "sat"]

RUN_ROWS = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("run_id", T.LongType()),
     T.StructField("step", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in RUN_CHANNELS]
)

RUN_STATES = T.StructType([
    T.StructField("state_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("stop_flag", T.IntegerType()),
    T.StructField("seconds", T.LongType()),
    T.StructField("state_values", T.ArrayType(T.DoubleType())),
])

ASSETS = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("asset_name", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("unit_count", T.IntegerType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()),
])

ACTION_SPACE = T.StructType([
    T.StructField("action_id", T.IntegerType()),
    T.StructField("units", T.ArrayType(T.IntegerType())),
    T.StructField("fan", T.IntegerType()),
])

MODEL_LAYERS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("activation", T.StringType()),
    T.StructField("kernel", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
])

SCALER_RANGES = T.StructType([
    T.StructField("scaler_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
])

SCHEMAS = {
    "sensor_log": SENSOR_LOG,
    "control_log": CONTROL_LOG,
    "run_rows": RUN_ROWS,
    "run_states": RUN_STATES,
    "assets": ASSETS,
    "action_space": ACTION_SPACE,
    "model_layers": MODEL_LAYERS,
    "scaler_ranges": SCALER_RANGES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
