"""What control does to the supply air, measured from the logs themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ahuflow.functions.columns import nan_to_null, response_delta, round_minute, snap_level
from ahuflow.operators.series import day_bucket, dedupe_minutes, series_ordinal
from ahuflow.operators.timejoin import SECOND, match_in_time
from ahuflow.plans.scoring import full_prepared
from ahuflow.sources.tables import read_table

HOLD_MINUTES = 30


def align_nearest_control(spark: SparkSession, base_dir: str, tolerance_seconds: int = 60) -> DataFrame:
    """Every sensor reading with the control row closest in time, so that controls with stray seconds are found.

    A reading keeps its row, with NULLs, where no control lies within the tolerance.
    """
    readings = read_table(spark, base_dir, "sensor_log").select("reading_id", "asset_id", "ts")
    controls = read_table(spark, base_dir, "control_log").where("sheet = 'origin'").select(
        "asset_id", "ts", "control_id", nan_to_null("cdu").alias("cdu"), nan_to_null("fan").alias("fan"))
    reach = tolerance_seconds * SECOND
    # At equal distance the earlier control wins.
    near = match_in_time(readings, controls, ["asset_id"], "control_id", ["cdu", "fan"], reach, reach,
                         lambda offset: [F.abs(offset), offset])
    return near.select("reading_id", "asset_id", "ts", "event.control_id", F.col("event.offset").alias("offset_us"), "event.cdu", "event.fan")


def control_step_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature drop in each minute after a change in running units.

    It shows how long supply air takes to follow a switch, and so whether a label ten rows
    ahead suits the plant.  A reading counts for its asset's last switch only.
    """
    controls = (read_table(spark, base_dir, "control_log").where("sheet = 'origin'")
                .select("asset_id", "ts", "control_id", snap_level("cdu").alias("to_level")).where("to_level IS NOT NULL"))
    switches = (series_ordinal(controls, ["asset_id"], ["ts", "control_id"], day_bucket("ts"), lead_col="to_level", lead_rows=-1)
                .where("_lead <> to_level").select("asset_id", "ts", (-F.col("control_id")).alias("newest"), F.col("_lead").alias("from_level"), "to_level"))
    sensors = read_table(spark, base_dir, "sensor_log").select(
        "asset_id", "ts", "reading_id", round_minute("ts").alias("minute"), response_delta("oat", "sat").alias("drop"))
    minutes = (dedupe_minutes(sensors, ["asset_id"], "minute", ["ts", "reading_id"]).where("drop IS NOT NULL")
               .select("asset_id", F.col("minute").alias("ts"), "drop"))
    last = match_in_time(minutes, switches, ["asset_id"], "newest", ["from_level", "to_level"],
                         HOLD_MINUTES * 60 * SECOND - 1, 0, lambda offset: [-offset]).where("event IS NOT NULL")
    return (last.groupBy("event.from_level", "event.to_level", F.floor(-F.col("event.offset") / F.lit(60 * SECOND)).cast("int").alias("minute"))
            .agg(F.count("*").alias("n"), F.avg("drop").alias("mean_drop")))


def weather_adjusted_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each control level adds to the temperature drop, plain and under equal weather.

    More units run when it is hot, so the plain difference mixes weather with control.
    ``effect`` compares rows only with those of level 0 of the same asset at the same degree
    of outdoor temperature and tenth of humidity; ``n_matched`` rows have such company.
    """
    rows = full_prepared(spark, base_dir).select(
        "asset_id", F.floor("oat").alias("warmth"), F.floor(F.col("oah") / 10).alias("damp"), snap_level("cdu").alias("level"),
        response_delta("oat", "label").alias("drop"))
    cell = ["asset_id", "warmth", "damp"]
    cells = rows.groupBy(*cell, "level").agg(F.count("drop").alias("n"), F.sum("drop").alias("total"))
    # A cell holds one row for each level, so this window stays small.
    idle = F.max(F.when(F.col("level") == 0, F.col("total") / F.col("n"))).over(Window.partitionBy(*cell))
    cells = cells.withColumn("idle", idle)
    matched = F.col("idle").isNotNull()
    levels = cells.groupBy("level").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"), F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).alias("n_matched"),
        F.try_divide(F.sum(F.when(matched, F.col("total") - F.col("n") * F.col("idle"))), F.sum(F.when(matched, F.col("n")))).alias("effect"))
    plain = F.col("mean") - F.max(F.when(F.col("level") == 0, F.col("mean"))).over(Window.partitionBy())
    return levels.withColumn("raw_effect", plain).where("level <> 0").select("level", "n", "n_matched", "raw_effect", "effect")
