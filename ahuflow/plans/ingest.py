"""Ingest and storage jobs over the input tables: each writes into a fresh folder under the
session's checkpoint root and returns what it wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ahuflow.session import fresh_dir
from ahuflow.sources import exports, runs, stores
from ahuflow.sources.tables import read_table, table_path


def ingest_sensor_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sensor table from the raw exports, with a one-row report of dropped copies beside it."""
    out = fresh_dir(spark, "sensor_exports")
    result = exports.ingest_sensor_exports(spark, table_path(base_dir, "sensor_log"), f"{out}/sensors")
    spark.createDataFrame([(result.rows_in, result.rows_out, result.dropped)],
                          "rows_in long, rows_out long, dropped_copies long") \
        .write.mode("errorifexists").parquet(f"{out}/report")
    return result.table


def ingest_control_workbooks(spark: SparkSession, base_dir: str, sheet: str = "origin") -> DataFrame:
    """Typed control table of one sheet; invalid rows are written to a quarantine beside it."""
    out = fresh_dir(spark, "control_sheet")
    valid, _ = exports.ingest_control_sheet(spark, table_path(base_dir, "control_log"), sheet, out)
    return valid


def ingest_run_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed source-run table written in run and step order."""
    out = fresh_dir(spark, "run_table")
    runs.write_runs(read_table(spark, base_dir, "run_rows"), out)
    return spark.read.parquet(out).select(*runs.RUN_COLUMNS)


def write_run_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source runs written as headed CSV files, read back with the declared schema."""
    out = fresh_dir(spark, "run_csv")
    runs.write_run_csv(read_table(spark, base_dir, "run_rows"), out)
    return runs.read_run_csv(spark, out)


def scaler_store_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored range table saved and loaded again."""
    out = fresh_dir(spark, "ranges")
    stores.save_ranges(read_table(spark, base_dir, "scaler_ranges"), out)
    return stores.load_ranges(spark, out)


def model_store_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored layer table saved and loaded again, weights bit for bit."""
    out = fresh_dir(spark, "layers")
    stores.save_layers(read_table(spark, base_dir, "model_layers"), out)
    return stores.load_layers(spark, out)


def layer_shape_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored network: layer count, input width, widths and whether it can be evaluated."""
    from ahuflow.operators.network import shape_report
    return shape_report(read_table(spark, base_dir, "model_layers"))


def frozen_layer_check(spark: SparkSession, base_dir: str, model_a: str = "simulated_source",
                       model_b: str = "deficient_field") -> DataFrame:
    """Layer-by-layer comparison of two stored networks: equal shapes and the largest weight change."""
    from ahuflow.operators.network import layer_diff
    return layer_diff(read_table(spark, base_dir, "model_layers"), model_a, model_b)


def incremental_sensor_merge(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Arrival-day batches of the sensor log upserted into a per-minute table, with a ledger.

    ``out`` is the folder of the table; a later call on the same folder applies only new
    batches.  Without it the table starts empty in a new folder.
    """
    from ahuflow.streaming import merge
    out = out or fresh_dir(spark, "sensor_merge")
    merge.merge_by_arrival_day(spark, read_table(spark, base_dir, "sensor_log"), f"{out}/table", f"{out}/ledger")
    return merge.read_table(spark, f"{out}/table", f"{out}/ledger")
