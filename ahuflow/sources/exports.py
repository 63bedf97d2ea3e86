"""Ingest of logger exports and control workbooks into clean, typed tables.

Both read with declared schemas, write a table into a fresh folder and return the
written table read back, so later jobs start from stored files rather than lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ahuflow.functions.columns import nan_to_null
from ahuflow.sources.tables import CONTROL_LOG, SENSOR_LOG

SENSOR_CHANNELS = ["oat", "oah", "sat"]
CLEAN_SENSOR_COLUMNS = ["reading_id", "site_id", "asset_id", "ts", "oat", "oah", "sat", "ingested_at"]
CONTROL_COLUMNS = ["control_id", "asset_id", "ts", "cdu", "fan"]
CDU_LEVELS = [0.0, 1.0, 2.0, 3.0, 4.0]
FAN_STATES = [0.0, 2.0]


def read_exports(spark: SparkSession, paths) -> DataFrame:
    """Logger export files (Parquet) read with the sensor schema."""
    return spark.read.schema(SENSOR_LOG).parquet(*([paths] if isinstance(paths, str) else paths))


def clean_sensor_readings(raw: DataFrame) -> DataFrame:
    """NaN becomes NULL and re-exported copies of a reading are kept once.

    Copies agree on asset, logger time, the three channels and the export file (NaN and
    NULL alike).  The copy that arrived first is kept, ties to the smallest reading id.
    The choice is an aggregate, so a copy group of any size collapses map-side before
    it is shuffled.
    """
    s = raw.withColumns({c: nan_to_null(c) for c in SENSOR_CHANNELS})
    keys = ["asset_id", "ts", *SENSOR_CHANNELS, "source_file"]
    first = s.groupBy(*keys).agg(F.min(F.struct("ingested_at", "reading_id", "site_id")).alias("_first"))
    return first.select(F.col("_first.reading_id").alias("reading_id"), F.col("_first.site_id").alias("site_id"),
                        "asset_id", "ts", *SENSOR_CHANNELS, F.col("_first.ingested_at").alias("ingested_at"))


@dataclass
class IngestResult:
    table: DataFrame
    rows_in: int
    rows_out: int

    @property
    def dropped(self):
        return self.rows_in - self.rows_out


def ingest_sensor_exports(spark: SparkSession, paths, out_dir: str) -> IngestResult:
    """Write the clean sensor table to ``out_dir``; return it read back with row counts.

    Files are sorted by asset and time within each task so that Parquet row-group
    statistics prune time-range scans later.
    """
    raw = read_exports(spark, paths)
    clean = clean_sensor_readings(raw)
    clean.sortWithinPartitions("asset_id", "ts").write.mode("errorifexists").parquet(out_dir)
    table = spark.read.parquet(out_dir).select(*CLEAN_SENSOR_COLUMNS)
    return IngestResult(table, raw.count(), table.count())


def read_workbook_sheet(spark: SparkSession, paths, sheet: str) -> DataFrame:
    """Rows of one control sheet (exact, case-sensitive name) read with the control schema."""
    df = spark.read.schema(CONTROL_LOG).parquet(*([paths] if isinstance(paths, str) else paths))
    return df.where(F.col("sheet") == F.lit(sheet))


def validate_controls(rows: DataFrame):
    """Split control rows into ``(valid, quarantine)``.

    Valid rows have a running-unit count of 0..4 and a fan state of 0 or 2; every other
    row goes to quarantine with the first reason that applies.
    """
    cdu, fan = F.col("cdu"), F.col("fan")
    reason = (F.when(cdu.isNull() | F.isnan(cdu), F.lit("cdu missing"))
              .when(~cdu.isin(CDU_LEVELS), F.lit("cdu not a level 0..4"))
              .when(fan.isNull() | F.isnan(fan), F.lit("fan missing"))
              .when(~fan.isin(FAN_STATES), F.lit("fan not 0 or 2")))
    tagged = rows.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).select(*CONTROL_COLUMNS), tagged.where(F.col("reason").isNotNull())


def ingest_control_sheet(spark: SparkSession, paths, sheet: str, out_dir: str):
    """Write the valid rows and the quarantine of one sheet; return both read back."""
    valid, quarantine = validate_controls(read_workbook_sheet(spark, paths, sheet))
    valid.sortWithinPartitions("asset_id", "ts").write.mode("errorifexists").parquet(f"{out_dir}/controls")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/controls"), spark.read.parquet(f"{out_dir}/quarantine")
