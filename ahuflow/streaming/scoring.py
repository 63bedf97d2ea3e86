"""Streaming scoring of labelled field rows with a stored network.

A row can be scored once the reading ten surviving rows later exists.  A late reading can
change which rows survive, and so which row is ten ahead, but only for the ten rows before
it.  Each micro-batch therefore looks up the tenth scored row before the earliest minute it
changes, per asset, and prepares readings and control rows from there on.   What differs from the scores so far is appended under the
batch's id: new rows, changed rows, and rows that no longer survive, which lose their label.
The work of a batch depends on how far back its late readings lie, not on the length of the
history or of the control log.

Once the stream has caught up, the current scores equal the batch preparation of the same
readings.  Every output belongs to its batch id, so a replayed batch replaces its own
earlier attempt and a restart writes nothing twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ahuflow.functions.columns import round_minute
from ahuflow.operators.network import Network
from ahuflow.plans.prepare import LEAD_ROWS, STUDY_FIRST_DAY, STUDY_LAST_DAY, FieldRanges, prepare_field, study_window
from ahuflow.plans.scoring import attach_predictions
from ahuflow.sources.tables import SENSOR_LOG
from ahuflow.streaming.common import read_batches, write_batch

SCORED = T.StructType([
    T.StructField("asset_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("label", T.DoubleType()), T.StructField("pred", T.DoubleType()),
])
# The first and last minute of each asset in a batch.
SPANS = T.StructType([
    T.StructField("asset_id", T.LongType()), T.StructField("first", T.TimestampNTZType()),
    T.StructField("last", T.TimestampNTZType()),
])


def score_rows(sensors: DataFrame, controls: DataFrame, network: Network, ranges: FieldRanges, store=None) -> DataFrame:
    """Every labelled row of the full prepared table, scored by ``network`` in physical units."""
    table, _ = prepare_field(sensors, controls, "origin", ranges, store=store)
    scored = attach_predictions(table.select("asset_id", "ts", "label", "cdu_s", "fan_s", "oat_s", "oah_s"),
                                {"model": network}, ranges)
    return scored.select("asset_id", "ts", "label", F.col("_p_model").alias("pred"))


def current_scores(log: DataFrame) -> DataFrame:
    """The newest state of every scored row; rows that lost their label are gone."""
    newest = log.groupBy("asset_id", "ts").agg(*[F.max_by(c, "batch_id").alias(c) for c in ("label", "pred")])
    return newest.where("label IS NOT NULL")


def affected_from(touched: DataFrame, log: DataFrame, out: str, lead_rows: int = LEAD_ROWS) -> DataFrame:
    """``(asset_id, start, last)``: the first row of each asset whose label the touched minutes can change.

    ``touched`` holds the first and last known minute of each asset and the earliest touched one
    as ``changed``, ``log`` all scores so far.  The search goes back six hours, then further for
    the assets that have fewer than ``lead_rows`` rows there, at most to their first minute.
    Its steps are stored below ``out``, so Spark knows how small they are when it plans joins.
    """
    spark, paths, hours = touched.sparkSession, [], 6
    while (earliest := touched.agg(F.min("changed")).first()[0]) is not None:
        since = F.col("changed") - F.expr(f"INTERVAL {hours} HOURS")
        near = log.where(F.col("ts") >= F.lit(earliest - timedelta(hours=hours))).join(touched, "asset_id")
        near = current_scores(near.where((F.col("ts") >= since) & (F.col("ts") < F.col("changed"))))
        place = F.row_number().over(Window.partitionBy("asset_id").orderBy(F.desc("ts")))
        near = near.select("asset_id", "ts", place.alias("place")).where(F.col("place") == lead_rows)
        start = F.coalesce("ts", F.when(since <= F.col("first"), F.col("first")))
        paths.append(f"{out}/hours={hours}")
        touched.join(near, "asset_id", "left").select(*touched.columns, start.alias("start")).write.mode("overwrite").parquet(paths[-1])
        touched, hours = spark.read.parquet(paths[-1]).where("start IS NULL").drop("start"), hours * 8
    return spark.read.parquet(*paths).where("start IS NOT NULL").select("asset_id", "start", "last")


def batch_handler(out_dir: str, controls: DataFrame, network: Network, ranges: FieldRanges):
    first_ts, end_ts = study_window(STUDY_FIRST_DAY, STUDY_LAST_DAY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, f"{out_dir}/raw", batch_id)
        raw = read_batches(spark, f"{out_dir}/raw", SENSOR_LOG, before=batch_id + 1)
        raw = raw.where((F.col("ts") >= first_ts) & (F.col("ts") < end_ts))
        minutes = raw.where(F.col("batch_id") == batch_id).select("asset_id", round_minute("ts").alias("minute"))
        write_batch(minutes.groupBy("asset_id").agg(F.min("minute").alias("first"), F.max("minute").alias("last")),
                    f"{out_dir}/spans", batch_id)
        spans = read_batches(spark, f"{out_dir}/spans", SPANS, before=batch_id + 1)
        touched = spans.groupBy("asset_id").agg(
            F.min("first").alias("first"), F.max("last").alias("last"),
            F.min(F.when(F.col("batch_id") == batch_id, F.col("first"))).alias("changed")).where("changed IS NOT NULL")
        if touched.isEmpty():
            return

        log = read_batches(spark, f"{out_dir}/scored", SCORED, before=batch_id)
        starts = affected_from(touched, log, f"{out_dir}/starts/batch_id={batch_id}")
        first, last = starts.agg(F.min("start"), F.max("last")).first()

        def affected(rows: DataFrame, start=F.col("start")) -> DataFrame:
            near = rows.where(F.col("ts") >= F.lit(first - timedelta(seconds=30))).join(starts, "asset_id")
            return near.where(F.col("ts") >= start).drop("start", "last")

        def store(rows: DataFrame) -> DataFrame:
            write_batch(rows, f"{out_dir}/aligned", batch_id)
            return spark.read.schema(rows.schema).parquet(f"{out_dir}/aligned/batch_id={batch_id}")

        # The first time that rounds into a minute; half-minutes round to the even one.
        rounds_to_start = F.col("start") - F.expr("INTERVAL 30 SECONDS") + F.when(
            F.minute("start") % 2 == 1, F.expr("INTERVAL 0.000001 SECONDS")).otherwise(F.expr("INTERVAL 0 SECONDS"))
        new = score_rows(affected(raw.drop("batch_id"), rounds_to_start), affected(controls.where(F.col("ts") <= F.lit(last))),
                         network, ranges, store)
        old = current_scores(affected(log)).withColumnsRenamed({"label": "old_label", "pred": "old_pred"})
        # The last bits of a prediction depend on the rows it was computed with.
        same = F.col("label").eqNullSafe(F.col("old_label")) & (F.abs(F.col("pred") - F.col("old_pred")) < 1e-9)
        changed = new.join(old, ["asset_id", "ts"], "full").where(~F.coalesce(same, F.lit(False)))
        write_batch(changed.select(*SCORED.fieldNames()), f"{out_dir}/scored", batch_id)

    return handle


def start_scoring(spark: SparkSession, source_dir: str, controls: DataFrame, network: Network,
                  ranges: FieldRanges, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 8,
                  available_now: bool = True) -> StreamingQuery:
    """Start scoring the export files arriving in ``source_dir``."""
    if not network.is_valid(4, 1):
        raise ValueError(f"network {network.name} cannot score: {network.problems(4, 1)}")
    stream = (spark.readStream.schema(SENSOR_LOG).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(batch_handler(out_dir, controls, network, ranges))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def scored_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows scored so far, one per (asset, minute)."""
    return current_scores(read_batches(spark, f"{out_dir}/scored", SCORED))
