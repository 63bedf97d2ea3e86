"""Single-step jobs over the input tables: each applies one operator to whole tables.

They exist so that every building block can be run, inspected and checked on its own
against real data, with the same code the end-to-end jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ahuflow.functions.columns import (
    minmax_scale,
    minmax_unscale,
    nan_to_null,
    rescale_channel,
    response_delta,
    round_minute,
    snap_level,
    step_calendar,
    sum_channels,
)
from ahuflow.operators.metrics import cv_rmse, n_pairs, nmbe
from ahuflow.operators.scaling import Ranges, minmax_fit_table
from ahuflow.operators.schedule import schedule_steps
from ahuflow.operators.series import (
    carry_forward,
    clean_channels,
    day_bucket,
    drop_incomplete,
    filter_levels,
    lead_target,
    ordered_split,
    select_channels,
    series_ordinal,
    slice_dates,
    step_bucket,
)
from ahuflow.plans.prepare import STUDY_FIRST_DAY, STUDY_LAST_DAY
from ahuflow.session import fresh_dir
from ahuflow.sources.tables import RUN_CHANNELS, read_table

SENSOR_CHANNELS = ["oat", "oah", "sat"]
HOLD_PERIOD_SECONDS = 1800


def _sensors(spark, base_dir, *cols):
    return read_table(spark, base_dir, "sensor_log").select(*cols)


def round_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's time rounded to the nearest minute, half-minutes to the even minute."""
    return _sensors(spark, base_dir, "reading_id", "ts").select("reading_id", round_minute("ts").alias("minute"))


def step_calendar_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day of week and step of day of every simulator state record."""
    day, step = step_calendar("seconds")
    return read_table(spark, base_dir, "run_states").select("state_id", day.alias("day_of_week"),
                                                            step.alias("step_of_day"))


def sum_channels_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running-unit count of every source row: the four unit flags added, missing as 0."""
    runs = read_table(spark, base_dir, "run_rows")
    return runs.select("row_id", sum_channels(["cdu1", "cdu2", "cdu3", "cdu4"]).alias("cdu"))


def rescale_channel_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source fan flag in the field coding (0/2)."""
    return read_table(spark, base_dir, "run_rows").select("row_id", rescale_channel("fan", 2.0).alias("fan"))


def response_delta_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outdoor minus supply-air temperature of every reading."""
    return _sensors(spark, base_dir, "reading_id", "oat", "sat").select(
        "reading_id", response_delta("oat", "sat").alias("delta_t"))


def snap_level_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer control level of every control row, halves to even."""
    return read_table(spark, base_dir, "control_log").select("control_id", snap_level("cdu").alias("level"))


def select_channels_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor features and the label channel under their modelling names."""
    return select_channels(read_table(spark, base_dir, "sensor_log"),
                           {"oat": "oat", "oah": "oah", "sat": "sat_10min"}, keep=["asset_id", "ts"])


def slice_dates_table(spark: SparkSession, base_dir: str, first_day: str = STUDY_FIRST_DAY,
                      last_day: str = STUDY_LAST_DAY) -> DataFrame:
    """Control rows inside the study window, whole last day included."""
    c = read_table(spark, base_dir, "control_log").select("control_id", "ts")
    return slice_dates(c, "ts", first_day, last_day)


def drop_incomplete_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor rows with all three channels present."""
    s = _sensors(spark, base_dir, "reading_id", "oat", "oah", "sat")
    return drop_incomplete(s, SENSOR_CHANNELS)


def _persistence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per asset, each reading's supply-air temperature and that of the previous reading."""
    s = _sensors(spark, base_dir, "reading_id", "asset_id", "ts", "sat").withColumn("sat", nan_to_null("sat"))
    lagged = series_ordinal(s, ["asset_id"], ["ts", "reading_id"], day_bucket("ts"), lead_col="sat",
                            lead_rows=-1)
    return lagged.withColumnRenamed("_lead", "prev_sat")


def cv_rmse_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """CV(RMSE) of a persistence forecast (previous reading) per asset."""
    return _persistence(spark, base_dir).groupBy("asset_id").agg(
        n_pairs("sat", "prev_sat").alias("n"), cv_rmse("sat", "prev_sat").alias("cv_rmse"))


def nmbe_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """NMBE of a persistence forecast (previous reading) per asset."""
    return _persistence(spark, base_dir).groupBy("asset_id").agg(
        n_pairs("sat", "prev_sat").alias("n"), nmbe("sat", "prev_sat").alias("nmbe"))


def unique_readings(sensors: DataFrame) -> DataFrame:
    """Sensor readings with NaN as NULL and exact copies (asset, ts, channels) kept once.

    The smallest reading id represents a copy group; the aggregate is partial-then-final.
    """
    s = clean_channels(sensors.select("reading_id", "asset_id", "ts", *SENSOR_CHANNELS), SENSOR_CHANNELS)
    return s.groupBy("asset_id", "ts", *SENSOR_CHANNELS).agg(F.min("reading_id").alias("reading_id"))


def align_on_time_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join of 'origin' control rows and unique sensor readings on asset and minute."""
    s = unique_readings(read_table(spark, base_dir, "sensor_log")).withColumn("minute", round_minute("ts"))
    c = (read_table(spark, base_dir, "control_log").where(F.col("sheet") == "origin")
         .select("control_id", "asset_id", F.col("ts").alias("minute"), "cdu", "fan"))
    joined = c.join(s.drop("ts"), ["asset_id", "minute"], "full")
    return joined.select("asset_id", F.col("minute").alias("ts"), "control_id", "reading_id", "cdu", "fan",
                         *SENSOR_CHANNELS)


def lead_target_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label each complete reading with supply-air temperature ten readings later."""
    s = _sensors(spark, base_dir, "reading_id", "asset_id", "ts", *SENSOR_CHANNELS)
    s = drop_incomplete(s, SENSOR_CHANNELS)
    out = lead_target(s, ["asset_id"], ["ts", "reading_id"], "ts", "sat", rows=10)
    return out.select("reading_id", "asset_id", "ts", "label", "label_ts")


def ordered_split_table(spark: SparkSession, base_dir: str, test_size=0.2) -> DataFrame:
    """Mark the last fifth of each asset's readings by time as test."""
    s = _sensors(spark, base_dir, "reading_id", "asset_id", "ts")
    return ordered_split(s, ["asset_id"], ["ts", "reading_id"], day_bucket("ts"), test_size).select(
        "reading_id", "split")


def proposed_action(values) -> F.Column:
    """Stand-in proposal from a state vector: ``floor(values[8] * 10) mod 6``, NULL if missing."""
    v = nan_to_null(F.get(values, 7))
    return F.pmod(F.floor(v * F.lit(10.0)), F.lit(6)).cast("int")


def hold_actions_table(spark: SparkSession, base_dir: str, period: int = HOLD_PERIOD_SECONDS) -> DataFrame:
    """Held action per state record: the proposal at the latest period boundary, else all off."""
    st = read_table(spark, base_dir, "run_states").where(F.col("stop_flag") != 1)
    st = st.select("state_id", "run_id", "seconds", proposed_action("state_values").alias("proposal"))
    held = carry_forward(st, ["run_id"], ["seconds", "state_id"], step_bucket("run_id", "seconds", 86_400 * 7),
                         marker=F.pmod(F.col("seconds"), F.lit(period)) == 0, value=F.col("proposal"),
                         out="_held")
    action = F.when(F.col("_held").isNull(), F.lit(0)).otherwise(F.col("_held.v")).cast("int")
    return held.select("state_id", "run_id", "seconds", action.alias("held_action"))


def unpacked_states(states: DataFrame):
    """Split state records into ``(rows, quarantine)``; stop records belong to neither.

    Rows are named channels with NaN as NULL; quarantine keeps malformed vectors with a
    reason.
    """
    live = states.where(F.col("stop_flag") != 1)
    good = F.size("state_values") == len(RUN_CHANNELS)
    rows = live.where(good).select(
        "run_id", F.col("seq").cast("long").alias("step"), "seconds",
        *[nan_to_null(F.get("state_values", i)).alias(c) for i, c in enumerate(RUN_CHANNELS)])
    quarantine = live.where(~good | F.col("state_values").isNull()).withColumn(
        "reason", F.concat(F.lit("expected 8 values, found "), F.coalesce(F.size("state_values"), F.lit(0))
                           .cast("string")))
    return rows, quarantine


def unpack_run_states(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Named source-run rows from decoded simulator states, stop records left out.

    State vectors of the wrong length are written with the reason to ``quarantine`` in the
    folder ``out``, by default a new one.
    """
    rows, quarantine = unpacked_states(read_table(spark, base_dir, "run_states"))
    quarantine.write.parquet(f"{out or fresh_dir(spark, 'run_states')}/quarantine")
    return rows


def simulated_run_schedules(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """A random control schedule for every simulated run, as long as the run."""
    steps = read_table(spark, base_dir, "run_rows").groupBy("run_id").agg((F.max("step") + 1).alias("steps"))
    grid = steps.select(F.col("run_id").alias("run"), F.explode(F.sequence(F.lit(0), F.col("steps") - 1)).alias("step"))
    return schedule_steps(grid, read_table(spark, base_dir, "action_space"), seed).withColumnRenamed("run", "run_id")


def union_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both simulator outputs appended into one run table, duplicates kept."""
    rows = read_table(spark, base_dir, "run_rows").select(F.lit("rows").alias("origin"), "run_id", "step",
                                                          *RUN_CHANNELS)
    states = read_table(spark, base_dir, "run_states").where(
        (F.col("stop_flag") == 0) & (F.size("state_values") == len(RUN_CHANNELS)))
    states = states.select(F.lit("states").alias("origin"), "run_id", F.col("seq").cast("long").alias("step"),
                           *[F.get("state_values", i).alias(c) for i, c in enumerate(RUN_CHANNELS)])
    return rows.unionByName(states)


def minmax_fit_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum and maximum of each simulator channel per run and over all runs."""
    runs = clean_channels(read_table(spark, base_dir, "run_rows"), RUN_CHANNELS)
    return minmax_fit_table(runs, RUN_CHANNELS, keys=["run_id"]).select(
        "run_id", "column_name", "min_value", "max_value")


def minmax_transform_runs(spark: SparkSession, base_dir: str, scaler_name: str = "source_inputs") -> DataFrame:
    """Source inputs (unit count, field fan coding, oat, oah) scaled by a stored scaler."""
    ranges = Ranges.from_table(read_table(spark, base_dir, "scaler_ranges"), scaler_name)
    runs = clean_channels(read_table(spark, base_dir, "run_rows"), RUN_CHANNELS)
    x = {"cdu": sum_channels(["cdu1", "cdu2", "cdu3", "cdu4"]), "fan": rescale_channel("fan", 2.0),
         "oat": F.col("oat"), "oah": F.col("oah")}
    out = [F.col("row_id")]
    for c, expr in x.items():
        if c in ranges.bounds:
            out.append(minmax_scale(expr, ranges.lo(c), ranges.hi(c)).alias(f"{c}_s"))
        else:
            out.append(F.lit(None).cast("double").alias(f"{c}_s"))
    return runs.select(*out)


def minmax_inverse_runs(spark: SparkSession, base_dir: str, scaler_name: str = "field_label") -> DataFrame:
    """Stand-in scaled values (the source oat column) returned to physical units."""
    lo, hi = Ranges.from_table(read_table(spark, base_dir, "scaler_ranges"), scaler_name).only()
    runs = read_table(spark, base_dir, "run_rows")
    return runs.select("row_id", minmax_unscale(nan_to_null("oat"), lo, hi).alias("x"))


def derive_deficient_set(spark: SparkSession, base_dir: str, levels=(0, 4)) -> DataFrame:
    """Deficient control set: 'origin' rows at the given control levels only."""
    c = read_table(spark, base_dir, "control_log").where(F.col("sheet") == "origin")
    return filter_levels(c, "cdu", levels).select("control_id", "asset_id", "ts", "cdu", "fan")


def matched_field_rows(spark: SparkSession, base_dir: str, sheet: str = "origin") -> DataFrame:
    """Sensor readings (NaN as NULL) joined to one control sheet on the rounded minute."""
    s = clean_channels(_sensors(spark, base_dir, "reading_id", "asset_id", "ts", *SENSOR_CHANNELS),
                       SENSOR_CHANNELS).withColumn("minute", round_minute("ts"))
    c = (read_table(spark, base_dir, "control_log").where(F.col("sheet") == sheet)
         .select("asset_id", F.col("ts").alias("minute"), nan_to_null("cdu").alias("cdu"),
                 nan_to_null("fan").alias("fan")))
    return s.join(c, ["asset_id", "minute"])


def fit_field_ranges_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-asset and overall ranges of the matched field channels, as a range table."""
    rows = matched_field_rows(spark, base_dir)
    return minmax_fit_table(rows, ["cdu", "fan", "oat", "oah", "sat"], keys=["asset_id"]).select(
        "asset_id", "column_name", "min_value", "max_value")


def level_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control rows per asset, sheet and level, with each level's share of the asset's sheet."""
    c = read_table(spark, base_dir, "control_log").select("asset_id", "sheet", snap_level("cdu").alias("level"))
    counts = c.groupBy("asset_id", "sheet", "level").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("asset_id", "sheet"))
    return counts.withColumn("share", F.col("n") / total)
