"""Incremental upsert of export batches into the clean per-minute sensor table.

Key: (asset, minute).  For each key the table holds the reading with the latest
arrival, ties to the smallest reading id.  That rule is a maximum, so it does not
depend on batch order and re-applying a batch changes nothing; the ledger of applied
batches additionally lets a rerun skip work and a stopped run resume where it ended.

The table is a set of parts, each in a folder of its own, and a ledger that names them.
A merge reduces its batch to one reading per key, writes that as a new part, and adds the
ledger entry last.  Readers use only parts that the ledger names and apply the rule across
them.  So a merge costs what its batch costs, however far back its readings reach; no
stored file is ever replaced, and a stop at any point loses nothing: the part it leaves
behind is not in the ledger and the batch is applied again.  :func:`compact` folds all
parts into one when there are many.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ahuflow.functions.columns import nan_to_null, round_minute

TABLE = T.StructType([
    T.StructField("asset_id", T.LongType()), T.StructField("minute", T.TimestampNTZType()),
    T.StructField("reading_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("oat", T.DoubleType()), T.StructField("oah", T.DoubleType()),
    T.StructField("sat", T.DoubleType()), T.StructField("ingested_at", T.TimestampNTZType()),
])
# ``position`` orders the entries; a part with ``folds`` set replaces all parts before it.
LEDGER = T.StructType([
    T.StructField("position", T.LongType()), T.StructField("batch_id", T.StringType()),
    T.StructField("part", T.StringType()), T.StructField("folds", T.BooleanType()),
])


def _latest(rows: DataFrame) -> DataFrame:
    """Latest-arriving reading per key, ties to the smallest reading id."""
    pick = rows.groupBy("asset_id", "minute").agg(
        F.max(F.struct(F.col("ingested_at"), (-F.col("reading_id")).alias("neg_id"), "reading_id", "ts", "oat",
                       "oah", "sat")).alias("_l"))
    return pick.select("asset_id", "minute", *[F.col(f"_l.{c}").alias(c) for c in
                                                ["reading_id", "ts", "oat", "oah", "sat", "ingested_at"]])


def keyed_readings(raw: DataFrame) -> DataFrame:
    """Export rows as table rows: NaN as NULL and the rounded minute as key."""
    return raw.select("asset_id", round_minute("ts").alias("minute"), "reading_id", "ts",
                      *[nan_to_null(c).alias(c) for c in ("oat", "oah", "sat")], "ingested_at")


def _ledger(spark: SparkSession, ledger_dir: str) -> list:
    """All ledger entries in order; one small row per batch."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger_dir).orderBy("position").collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _add_part(spark: SparkSession, table_dir: str, ledger_dir: str, rows: DataFrame, batch_id: str | None) -> None:
    part = f"part-{uuid.uuid4().hex}"
    rows.write.parquet(f"{table_dir}/{part}")
    position = len(_ledger(spark, ledger_dir))
    entry = spark.createDataFrame([(position, batch_id, part, batch_id is None)], LEDGER)
    entry.coalesce(1).write.mode("append").parquet(ledger_dir)


def applied_batches(spark: SparkSession, ledger_dir: str) -> set:
    return {entry.batch_id for entry in _ledger(spark, ledger_dir) if not entry.folds}


def merge_batch(spark: SparkSession, table_dir: str, ledger_dir: str, batch_id: str, raw: DataFrame,
                force: bool = False) -> bool:
    """Upsert one export batch; returns False when the ledger shows it was applied already."""
    if not force and batch_id in applied_batches(spark, ledger_dir):
        return False
    _add_part(spark, table_dir, ledger_dir, _latest(keyed_readings(raw)), batch_id)
    return True


def merge_by_arrival_day(spark: SparkSession, sensors: DataFrame, table_dir: str, ledger_dir: str) -> int:
    """Apply ``sensors`` as batches of one arrival day each, in day order; returns batches applied.

    Batches already in the ledger are skipped, so a stopped run resumes after its last
    applied batch.  Readings without an arrival time form a batch of their own, the first.
    """
    arrived = F.col("ingested_at")
    days = [r.day for r in sensors.select(F.to_date(arrived).alias("day")).distinct().orderBy("day").collect()]
    done = applied_batches(spark, ledger_dir)
    applied = 0
    for day in days:
        if str(day) in done:
            continue
        # A range on the raw column reaches the scan, so a batch reads little beside its own rows.
        start = F.lit(day).cast("timestamp_ntz")
        batch = arrived.isNull() if day is None else (arrived >= start) & (arrived < start + F.expr("INTERVAL 1 DAY"))
        applied += merge_batch(spark, table_dir, ledger_dir, str(day), sensors.where(batch), force=True)
    return applied


def read_table(spark: SparkSession, table_dir: str, ledger_dir: str) -> DataFrame:
    """The merged table, one row per (asset, minute)."""
    parts = []
    for entry in _ledger(spark, ledger_dir):
        parts = [entry.part] if entry.folds else [*parts, entry.part]
    if not parts:
        return spark.createDataFrame([], TABLE)
    return _latest(spark.read.schema(TABLE).parquet(*[f"{table_dir}/{part}" for part in parts]))


def compact(spark: SparkSession, table_dir: str, ledger_dir: str) -> None:
    """Write the merged table as one part that replaces those before it; their files stay."""
    _add_part(spark, table_dir, ledger_dir, read_table(spark, table_dir, ledger_dir), None)
