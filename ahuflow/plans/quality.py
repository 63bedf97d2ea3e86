"""Data-quality reports and audits over the logs and the prepared tables.

They answer the questions that decide whether a preparation run can be trusted: are
there clashing readings in a minute, how many re-exported copies and late arrivals are
there, where are the outages, how well do sensors and controls line up, which control
levels does each data set cover, and where does the chronological split fall.  All are
grouped aggregates (partial, then final) or arithmetic on the bounded series ordinal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ahuflow.functions.columns import micros_between, nan_to_null, round_minute
from ahuflow.operators.series import day_bucket, series_ordinal
from ahuflow.plans.prepare import aligned_field, labelled_field
from ahuflow.plans.scoring import full_prepared, stored_field_ranges
from ahuflow.session import durable
from ahuflow.sources.tables import read_table

SENSOR_CHANNELS = ["oat", "oah", "sat"]


def _whole_seconds(start, end) -> F.Column:
    """Floor of ``end - start`` in seconds, exact in integer microseconds."""
    us = micros_between(start, end)
    return ((us - F.pmod(us, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def duplicate_minute_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes of an asset that hold two or more distinct readings (copies count once).

    An empty result means sensors and controls can be aligned one to one.
    """
    s = read_table(spark, base_dir, "sensor_log").select("asset_id", "ts", *SENSOR_CHANNELS)
    distinct = s.distinct().withColumn("minute", round_minute("ts"))
    return (distinct.groupBy("asset_id", "minute")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("n_readings") >= 2))


def reexport_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per asset and reading day: rows, distinct readings, extra copies and the longest re-export delay."""
    s = read_table(spark, base_dir, "sensor_log").select("asset_id", "ts", *SENSOR_CHANNELS, "source_file",
                                                         "ingested_at")
    groups = (s.groupBy("asset_id", "ts", *SENSOR_CHANNELS, "source_file")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("ingested_at").alias("first_in"),
                   F.max("ingested_at").alias("last_in")))
    groups = groups.withColumn("delay", _whole_seconds(F.col("first_in"), F.col("last_in")))
    return (groups.groupBy("asset_id", F.to_date("ts").alias("day"))
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("readings"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("extra_copies"),
                 F.max("delay").alias("max_delay_seconds")))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per asset and reading day: rows, rows over an hour and over a day late, and the longest delay."""
    s = read_table(spark, base_dir, "sensor_log").select("asset_id", "ts", "ingested_at")
    delay = _whole_seconds(F.col("ts"), F.col("ingested_at"))
    return (s.withColumn("delay", delay).groupBy("asset_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("delay") > 3600, 1)).alias("late_1h"),
                 F.count(F.when(F.col("delay") > 86400, 1)).alias("late_1d"),
                 F.max("delay").alias("max_delay")))


def sensor_minutes_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_table(spark, base_dir, "sensor_log").select("asset_id", round_minute("ts").alias("minute"))
    return s.distinct()


def sensor_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run of missing minutes between two logged minutes of an asset."""
    minutes = sensor_minutes_distinct(spark, base_dir)
    nxt = series_ordinal(minutes, ["asset_id"], ["minute"], day_bucket("minute"), lead_col="minute", lead_rows=1)
    gap = (micros_between(F.col("minute"), F.col("_lead")) / F.lit(60_000_000)).cast("long")
    return (nxt.where(F.col("_lead").isNotNull() & (gap > 1))
            .select("asset_id",
                    F.timestamp_add("MINUTE", F.lit(1), F.col("minute")).alias("gap_start"),
                    F.timestamp_add("MINUTE", F.lit(-1), F.col("_lead")).alias("gap_end"),
                    (gap - 1).cast("long").alias("missing")))


def control_match_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each asset's sensor minutes that have a control row, per control sheet."""
    minutes = durable(sensor_minutes_distinct(spark, base_dir))
    controls = read_table(spark, base_dir, "control_log").select("asset_id", "sheet", F.col("ts").alias("minute"))
    controls = controls.distinct()
    per_asset = minutes.groupBy("asset_id").agg(F.count(F.lit(1)).alias("minutes"))
    matched = minutes.join(controls, ["asset_id", "minute"]).groupBy("asset_id", "sheet").agg(
        F.count(F.lit(1)).alias("matched"))
    sheets = controls.agg(F.collect_set("sheet")).scalar()
    grid = per_asset.withColumn("sheet", F.explode(sheets))
    out = grid.join(matched, ["asset_id", "sheet"], "left").withColumn("matched", F.coalesce("matched", F.lit(0)))
    return out.select("asset_id", "sheet", "minutes", F.col("matched").cast("long").alias("matched"),
                      (F.col("matched") / F.col("minutes")).alias("rate"))


def daily_channel_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per asset, day and channel: rows, missing values, and min, max and mean of the present ones."""
    s = read_table(spark, base_dir, "sensor_log").select("asset_id", F.to_date("ts").alias("day"), *SENSOR_CHANNELS)
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in SENSOR_CHANNELS:
        v = nan_to_null(c)
        aggs += [F.count(F.when(v.isNull(), 1)).alias(f"{c}__missing"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max"), F.avg(v).alias(f"{c}__mean")]
    wide = s.groupBy("asset_id", "day").agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__missing`, `{c}__min`, `{c}__max`, `{c}__mean`" for c in SENSOR_CHANNELS)
    return wide.select("asset_id", "day", F.expr(
        f"stack({len(SENSOR_CHANNELS)}, {stack}) as (channel, missing, min_value, max_value, mean_value)"), "n") \
        .select("asset_id", "day", "channel", "n", F.col("missing").cast("long").alias("missing"),
                "min_value", "max_value", "mean_value")


def source_action_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each control action among the rows of each simulator run."""
    runs = read_table(spark, base_dir, "run_rows")
    actions = read_table(spark, base_dir, "action_space")
    units = F.array(*[nan_to_null(c).cast("int") for c in ["cdu1", "cdu2", "cdu3", "cdu4"]])
    exact = [nan_to_null(c) == nan_to_null(c).cast("int") for c in ["cdu1", "cdu2", "cdu3", "cdu4", "fan"]]
    keyed = runs.select("run_id", F.when(exact[0] & exact[1] & exact[2] & exact[3] & exact[4],
                                         F.struct(units.alias("units"), nan_to_null("fan").cast("int").alias("fan")))
                        .alias("_key"))
    acts = actions.select(F.struct("units", "fan").alias("_key"), "action_id")
    mapped = keyed.join(acts, "_key", "left")
    counts = mapped.groupBy("run_id", "action_id").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("run_id").agg(F.sum("n").alias("_rows"))
    return counts.join(totals, "run_id").select("run_id", "action_id", "n", (F.col("n") / F.col("_rows")).alias("share"))


def scaled_range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field values below or above the stored input ranges, per column."""
    ranges = stored_field_ranges(spark, base_dir).inputs

    def counts(df, cols):
        aggs = []
        for c in cols:
            v = nan_to_null(c)
            lo, hi = ranges.lo(c), ranges.hi(c)
            aggs += [F.count(v).alias(f"{c}__n"), F.count(F.when(v < lo, 1)).alias(f"{c}__below"),
                     F.count(F.when(v > hi, 1)).alias(f"{c}__above")]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}__n`, `{c}__below`, `{c}__above`" for c in cols)
        return wide.select(F.expr(f"stack({len(cols)}, {stack}) as (column_name, n, below, above)"))

    sensors = read_table(spark, base_dir, "sensor_log").select("oat", "oah")
    controls = read_table(spark, base_dir, "control_log").where(F.col("sheet") == "origin").select("cdu", "fan")
    return counts(sensors, ["oat", "oah"]).unionByName(counts(controls, ["cdu", "fan"]))


def _split_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both labelled field tables (no scaling needed) with their sheet."""
    sensors = read_table(spark, base_dir, "sensor_log")
    controls = read_table(spark, base_dir, "control_log")
    parts = []
    for sheet in ("on_off", "origin"):
        t = labelled_field(aligned_field(sensors, controls, sheet)).select("asset_id", "ts", "split")
        parts.append(t.withColumn("sheet", F.lit(sheet)))
    return parts[0].unionByName(parts[1])


def split_cut_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per asset and sheet: prepared rows, test rows, first test time and last train time."""
    t = _split_tables(spark, base_dir)
    is_test = F.col("split") == "test"
    return t.groupBy("asset_id", "sheet").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(is_test, 1)).alias("n_test"),
        F.min(F.when(is_test, F.col("ts"))).alias("first_test_ts"),
        F.max(F.when(~is_test, F.col("ts"))).alias("last_train_ts"))


def deficient_overlap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deficient training rows that fall inside the full table's test period of the same asset."""
    sensors = read_table(spark, base_dir, "sensor_log")
    controls = read_table(spark, base_dir, "control_log")
    deficient = labelled_field(aligned_field(sensors, controls, "on_off")).select("asset_id", "ts", "split")
    full = labelled_field(aligned_field(sensors, controls, "origin")).select("asset_id", "ts", "split")
    cut = full.groupBy("asset_id").agg(F.min(F.when(F.col("split") == "test", F.col("ts"))).alias("_cut"))
    train = deficient.where(F.col("split") == "train")
    present = deficient.select("asset_id").distinct()
    per = (present.join(cut, "asset_id")
           .join(train.join(cut, "asset_id").groupBy("asset_id").agg(
               F.count(F.lit(1)).alias("deficient_train"),
               F.count(F.when(F.col("ts") >= F.col("_cut"), 1)).alias("overlap")), "asset_id", "left"))
    return per.select("asset_id", F.coalesce("deficient_train", F.lit(0)).cast("long").alias("deficient_train"),
                      F.coalesce("overlap", F.lit(0)).cast("long").alias("overlap"))


def label_lag_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per asset: labelled rows, rows whose label is not exactly ten minutes ahead, and the largest lag."""
    t = full_prepared(spark, base_dir).select("asset_id", "ts", "label_ts")
    lag = F.floor(micros_between(F.col("ts"), F.col("label_ts")) / F.lit(60_000_000))
    exact = F.timestamp_add("MINUTE", F.lit(10), F.col("ts")) == F.col("label_ts")
    return t.groupBy("asset_id").agg(F.count(F.lit(1)).alias("labelled"),
                                     F.count(F.when(~exact, 1)).alias("off_lag"),
                                     F.max(lag).cast("long").alias("max_lag_minutes"))


