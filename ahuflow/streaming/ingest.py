"""Streaming ingest of sensor exports into a per-minute sensor table.

Export files arrive over time; the stream reads them in arrival order.  A reading is
late when its minute lies more than ``delay`` before the largest logger time seen in
readings that arrived strictly earlier (in any earlier batch or earlier in the same
batch).  Late readings go to a side table.  Of the rest, the earliest-arriving reading
of each (asset, minute) is kept, ties to the smallest reading id.

Each micro-batch is handled in ``foreachBatch``: the largest time seen before the batch
comes from a one-row-per-batch state table; inside the batch a running maximum over
arrival time, partitioned by arrival second plus small prefixes over seconds and hours,
gives each reading its threshold.  Every output is written to a ``batch_id`` partition, so a
replayed batch overwrites its own earlier attempt; together with the stream's
checkpoint of consumed files, a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ahuflow.functions.columns import nan_to_null, ntz_micros, round_minute
from ahuflow.sources.tables import SENSOR_LOG
from ahuflow.streaming.common import read_batches, write_batch

SECOND_MICROS = 1_000_000
KEPT = T.StructType([
    T.StructField("asset_id", T.LongType()), T.StructField("minute", T.TimestampNTZType()),
    T.StructField("reading_id", T.LongType()), T.StructField("oat", T.DoubleType()),
    T.StructField("oah", T.DoubleType()), T.StructField("sat", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])
LATE = T.StructType([
    T.StructField("reading_id", T.LongType()), T.StructField("asset_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("minute", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()), T.StructField("threshold", T.TimestampNTZType()),
])
STATE = T.StructType([T.StructField("max_ts", T.TimestampNTZType())])


def late_flags(batch: DataFrame, seen_before, delay_hours: float) -> DataFrame:
    """Add ``minute`` and ``threshold``/``late`` to one batch of readings.

    ``seen_before`` is the largest logger time of all earlier batches (or None).
    """
    arr = ntz_micros(F.col("ingested_at"))
    rows = (batch.withColumn("minute", round_minute("ts")).withColumn("_arr", arr)
            .withColumn("_second", F.floor(F.col("_arr") / F.lit(SECOND_MICROS))))
    earlier = Window.partitionBy("_second").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_second", F.max("ts").over(earlier))
    # Running maxima over seconds within each hour, then over hours: small sums of all rows.
    hour = F.floor(F.col("_second") / F.lit(3600)).alias("_hour")
    seconds = rows.groupBy("_second").agg(F.max("ts").alias("_max")).select("_second", "_max", hour)
    hours = seconds.groupBy("_hour").agg(F.max("_max").alias("_hour_max"))
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("_hour", F.max("_hour_max").over(before).alias("_before_hour"))
    before = Window.partitionBy("_hour").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.withColumn("_in_hour", F.max("_max").over(before)).join(hours, "_hour")
    # Readings without an arrival time have no earlier ones: they stay, and are never late.
    rows = rows.join(seconds.select("_second", F.greatest("_before_hour", "_in_hour").alias("_before")), "_second",
                     "left")
    seen = F.lit(seen_before).cast("timestamp_ntz") if seen_before is not None else F.lit(None).cast("timestamp_ntz")
    prev = F.greatest(seen, F.col("_before"), F.col("_in_second"))
    threshold = prev - F.expr(f"INTERVAL {int(delay_hours * 3600)} SECONDS")
    return (rows.withColumn("threshold", threshold)
            .withColumn("late", F.coalesce(F.col("minute") < F.col("threshold"), F.lit(False)))
            .drop("_arr", "_second", "_in_second", "_before"))


def first_per_minute(rows: DataFrame) -> DataFrame:
    """Earliest-arriving reading per (asset, minute), ties to the smallest reading id."""
    first = rows.groupBy("asset_id", "minute").agg(
        F.min(F.struct("ingested_at", "reading_id", "oat", "oah", "sat")).alias("_f"))
    return first.select("asset_id", "minute", F.col("_f.reading_id").alias("reading_id"),
                        F.col("_f.oat").alias("oat"), F.col("_f.oah").alias("oah"), F.col("_f.sat").alias("sat"),
                        F.col("_f.ingested_at").alias("ingested_at"))


def batch_handler(out_dir: str, delay_hours: float = 6.0):
    """The ``foreachBatch`` function of the ingest stream writing below ``out_dir``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = read_batches(spark, f"{out_dir}/state", STATE, before=batch_id)
        seen = state.agg(F.max("max_ts")).collect()[0][0]
        clean = batch.select("reading_id", "asset_id", "ts", "ingested_at",
                             *[nan_to_null(c).alias(c) for c in ("oat", "oah", "sat")])
        flagged = late_flags(clean, seen, delay_hours).persist()
        write_batch(flagged.where("late").select(*LATE.fieldNames()), f"{out_dir}/late", batch_id)
        write_batch(first_per_minute(flagged.where(~F.col("late"))), f"{out_dir}/kept", batch_id)
        batch_max = flagged.agg(F.max("ts").alias("m")).collect()[0][0]
        newest = max([t for t in (seen, batch_max) if t is not None], default=None)
        write_batch(spark.createDataFrame([(newest,)], STATE), f"{out_dir}/state", batch_id)
        flagged.unpersist()

    return handle


def start_sensor_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        delay_hours: float = 6.0, max_files_per_trigger: int = 8,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over the export files in ``source_dir`` (oldest files first)."""
    stream = (spark.readStream.schema(SENSOR_LOG).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(batch_handler(out_dir, delay_hours))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def minute_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-minute sensor table the stream has built so far."""
    kept = read_batches(spark, f"{out_dir}/kept", KEPT)
    return first_per_minute(kept).select("asset_id", "minute", "reading_id", "oat", "oah", "sat")


def late_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings the stream set aside as late."""
    return read_batches(spark, f"{out_dir}/late", LATE)
