"""Supervised tables: field data (sensors aligned with controls) and simulator runs.

Field preparation, per asset and in this order: NaN becomes NULL; logger times round to
the nearest minute (half-minutes to the even minute); within a minute the earliest
reading wins (ties: smallest reading id), which also keeps re-exported copies once; the
study window is kept; sensors join the chosen control sheet on asset and minute; rows
with a missing value are dropped; the label is supply-air temperature ten surviving rows
later; the last fifth of each asset's labelled rows is the test split; inputs and label
are min-max scaled with stored or freshly fitted ranges.

Source preparation counts running units from the four unit flags, doubles the fan flag
to the field coding, labels each row with its own supply-air temperature, scales with
its own ranges and splits the last 30% of all rows in run order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ahuflow.functions.columns import rescale_channel, round_minute, sum_channels
from ahuflow.operators.scaling import Ranges, minmax_fit, minmax_transform
from ahuflow.operators.series import (
    clean_channels,
    day_bucket,
    dedupe_minutes,
    series_ordinal,
    slice_dates,
    split_label,
    step_bucket,
)

STUDY_FIRST_DAY = "2021-07-30"
STUDY_LAST_DAY = "2021-09-17"
FEATURES = ["cdu", "fan", "oat", "oah"]
SCALED = [f"{c}_s" for c in FEATURES]
LABEL_COLUMN = "sat_10min"
LEAD_ROWS = 10
FIELD_TEST_SIZE = 0.2
SOURCE_TEST_SIZE = 0.3

FIELD_COLUMNS = ["asset_id", "ts", "cdu", "fan", "oat", "oah", "sat", "label", "label_ts",
                 "cdu_s", "fan_s", "oat_s", "oah_s", "label_s", "split"]
SOURCE_COLUMNS = ["run_id", "step", "cdu", "fan", "oat", "oah", "label",
                  "cdu_s", "fan_s", "oat_s", "oah_s", "label_s", "split"]


@dataclass
class FieldRanges:
    """Input ranges (cdu, fan, oat, oah) and the label range of field data."""

    inputs: Ranges
    label: Ranges

    @classmethod
    def from_table(cls, table: DataFrame, inputs: str = "field_inputs", label: str = "field_label"):
        return cls(Ranges.from_table(table, inputs), Ranges.from_table(table, label))

    def label_bounds(self):
        return self.label.only()


def study_window(first_day: str, last_day: str) -> tuple[Column, Column]:
    """The raw times, start included and end not, that round into the minutes of these days."""
    half = F.expr("INTERVAL 30 SECONDS")
    return (F.to_timestamp_ntz(F.lit(f"{first_day} 00:00:00")) - half,
            F.to_timestamp_ntz(F.lit(f"{last_day} 00:00:00")) + F.expr("INTERVAL 1 DAY") - half)


def sensor_minutes(sensors: DataFrame, first_day: str = STUDY_FIRST_DAY, last_day: str = STUDY_LAST_DAY,
                   extra=()) -> DataFrame:
    """One reading per (asset, minute) inside the window, channels with NaN as NULL.

    The window applies to the rounded minute, but it is stated on the raw ``ts`` so that
    it reaches the Parquet scan exactly: midnights are even minutes, so a reading rounds
    into ``[first_day, last_day + 1 day)`` exactly when ``ts`` lies in that range moved
    half a minute earlier (a reading half a minute before a midnight rounds up to it).
    """
    lo, hi = study_window(first_day, last_day)
    s = (sensors.select("reading_id", "asset_id", "ts", "oat", "oah", "sat", *extra)
         .where((F.col("ts") >= lo) & (F.col("ts") < hi)))
    s = clean_channels(s, ["oat", "oah", "sat"]).withColumn("minute", round_minute("ts"))
    return dedupe_minutes(s, ["asset_id"], "minute", ["ts", "reading_id"])


def control_sheet(controls: DataFrame, sheet: str, first_day: str = STUDY_FIRST_DAY,
                  last_day: str = STUDY_LAST_DAY) -> DataFrame:
    c = controls.where(F.col("sheet") == sheet).select("asset_id", "ts", "cdu", "fan")
    c = slice_dates(c, "ts", first_day, last_day)
    return clean_channels(c, ["cdu", "fan"])


def aligned_field(sensors: DataFrame, controls: DataFrame, sheet: str, first_day: str = STUDY_FIRST_DAY,
                  last_day: str = STUDY_LAST_DAY, extra=()) -> DataFrame:
    """Complete (asset_id, ts, cdu, fan, oat, oah, sat) rows: sensors joined to one control sheet."""
    s = sensor_minutes(sensors, first_day, last_day, extra)
    c = control_sheet(controls, sheet, first_day, last_day)
    joined = s.join(c.withColumnRenamed("ts", "minute"), ["asset_id", "minute"], "inner")
    joined = joined.select("asset_id", F.col("minute").alias("ts"), "cdu", "fan", "oat", "oah", "sat", *extra)
    return joined.dropna(subset=["cdu", "fan", "oat", "oah", "sat"])


def labelled_field(aligned: DataFrame, lead_rows: int = LEAD_ROWS, test_size=FIELD_TEST_SIZE) -> DataFrame:
    """Add ``label``/``label_ts`` (lead by ``lead_rows`` rows), ``split`` and ``_pos``.

    ``_pos`` is the 1-based position among the asset's labelled rows and ``_n`` their
    count; traces use them to pick the head of the test tail without another window.
    """
    ranked = series_ordinal(aligned, ["asset_id"], ["ts"], day_bucket("ts"),
                            lead_col="sat", lead_rows=lead_rows, lead_cols=["ts"])
    n_lab = F.greatest(F.col("_n") - F.lit(lead_rows), F.lit(0))
    out = (ranked.where(F.col("_lead").isNotNull())
           .withColumnRenamed("_lead", "label").withColumnRenamed("_lead_ts", "label_ts")
           .withColumn("_n", n_lab).withColumnRenamed("_ordinal", "_pos"))
    return out.withColumn("split", split_label(F.col("_pos"), F.col("_n"), test_size))


def scale_field(labelled: DataFrame, ranges: FieldRanges) -> DataFrame:
    out = minmax_transform(labelled, ranges.inputs, FEATURES)
    lo, hi = ranges.label_bounds()
    label_ranges = Ranges({"label": (lo, hi)})
    return minmax_transform(out, label_ranges, ["label"])


def fit_field_ranges(labelled: DataFrame) -> FieldRanges:
    """Fit input and label ranges over every kept row of every asset (one small action)."""
    fitted = minmax_fit(labelled, [*FEATURES, "label"])
    inputs = Ranges({c: fitted.bounds[c] for c in FEATURES})
    label = Ranges({LABEL_COLUMN: fitted.bounds["label"]})
    return FieldRanges(inputs, label)


def prepare_field(sensors: DataFrame, controls: DataFrame, sheet: str, ranges: FieldRanges | None = None,
                  first_day: str = STUDY_FIRST_DAY, last_day: str = STUDY_LAST_DAY, keep_helpers: bool = False,
                  extra=(), store=None):
    """The scaled, labelled and split field table of one control sheet.

    With ``ranges=None`` the ranges are fitted on the labelled rows in a pass of their own.
    Labelling reads the aligned rows twice; ``store``, a function that writes a frame and
    returns it read back, has them computed once.
    Returns ``(table, ranges)``.
    """
    aligned = aligned_field(sensors, controls, sheet, first_day, last_day, extra)
    labelled = labelled_field(store(aligned) if store else aligned)
    if ranges is None:
        ranges = fit_field_ranges(labelled)
    out = scale_field(labelled, ranges)
    cols = FIELD_COLUMNS + list(extra) + (["_pos", "_n"] if keep_helpers else [])
    return out.select(*cols), ranges


def stage_counts(sensors: DataFrame, controls: DataFrame, sheet: str, first_day: str = STUDY_FIRST_DAY,
                 last_day: str = STUDY_LAST_DAY, lead_rows: int = LEAD_ROWS) -> DataFrame:
    """Rows kept and dropped at each preparation stage: ``(stage_order, stage, rows, dropped)``.

    ``dropped`` counts the rows of the stage before that find no place in this one.  Repeated
    control rows of one minute can make ``joined_to_controls`` larger than its source all
    the same.  Both logs are counted per minute and meet once, so nothing is prepared again:
    how many rows have a label follows from each asset's number of complete rows.
    """
    first, end = study_window(first_day, last_day)
    inside = (F.col("ts") >= first) & (F.col("ts") < end)
    complete = F.when(F.col("oat").isNotNull() & F.col("oah").isNotNull() & F.col("sat").isNotNull(), 1).otherwise(0)
    minutes = (clean_channels(sensors.select("reading_id", "asset_id", "ts", "oat", "oah", "sat"), ["oat", "oah", "sat"])
               .groupBy("asset_id", F.when(inside, round_minute("ts")).alias("minute"))
               .agg(F.count("*").alias("readings"), F.min(F.struct("ts", "reading_id", complete.alias("complete"))).alias("kept")))
    acts = (control_sheet(controls, sheet, first_day, last_day).groupBy("asset_id", F.col("ts").alias("minute"))
            .agg(F.count("*").alias("acts"), F.count_if(F.col("cdu").isNotNull() & F.col("fan").isNotNull()).alias("full_acts")))
    met = F.col("acts").isNotNull()
    assets = (minutes.join(acts, ["asset_id", "minute"], "left").groupBy("asset_id").agg(
        F.sum("readings").alias("all"), F.sum(F.when(F.col("minute").isNotNull(), F.col("readings"))).alias("window"),
        F.count("minute").alias("minutes"), F.count_if(met).alias("matched"), F.sum("acts").alias("joined"),
        F.sum(F.col("full_acts") * F.col("kept.complete")).alias("complete")))
    labelled = F.greatest(F.coalesce("complete", F.lit(0)) - F.lit(lead_rows), F.lit(0))
    totals = assets.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("all", "window", "minutes", "matched", "joined", "complete")],
                        F.coalesce(F.sum(labelled), F.lit(0)).alias("labelled"))
    stages = [("sensor_rows", "all", F.lit(0)), ("in_window", "window", F.col("all") - F.col("window")),
              ("one_per_minute", "minutes", F.col("window") - F.col("minutes")),
              ("joined_to_controls", "joined", F.col("minutes") - F.col("matched")),
              ("complete", "complete", F.col("joined") - F.col("complete")), ("labelled", "labelled", F.col("complete") - F.col("labelled"))]
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("stage_order"), F.lit(name).alias("stage"), F.col(rows).alias("rows"), dropped.cast("long").alias("dropped"))
        for i, (name, rows, dropped) in enumerate(stages, 1)])))


def harmonise_source(runs: DataFrame) -> DataFrame:
    """Source rows on the field's inputs: unit count, field fan coding, same-row label."""
    r = clean_channels(runs, ["oat", "oah", "cdu1", "cdu2", "cdu3", "cdu4", "fan", "sat"])
    return r.select("run_id", "step",
                    sum_channels(["cdu1", "cdu2", "cdu3", "cdu4"]).alias("cdu"),
                    rescale_channel("fan", 2.0).alias("fan"), "oat", "oah", F.col("sat").alias("label"))


def fit_source_ranges(harmonised: DataFrame) -> FieldRanges:
    fitted = minmax_fit(harmonised, [*FEATURES, "label"])
    return FieldRanges(Ranges({c: fitted.bounds[c] for c in FEATURES}), Ranges({"sat": fitted.bounds["label"]}))


def prepare_source(runs: DataFrame, ranges: FieldRanges | None = None, test_size=SOURCE_TEST_SIZE):
    """Harmonised, scaled source runs split in (run_id, step) order.  Returns ``(table, ranges)``.

    No row is dropped and no lead is taken; NULL stays NULL through scaling.
    """
    h = harmonise_source(runs)
    if ranges is None:
        ranges = fit_source_ranges(h)
    ranked = series_ordinal(h, [], ["run_id", "step"], step_bucket("run_id", "step"))
    out = minmax_transform(ranked, ranges.inputs, FEATURES)
    lo, hi = ranges.label_bounds()
    out = minmax_transform(out, Ranges({"label": (lo, hi)}), ["label"])
    out = out.withColumn("split", split_label(F.col("_ordinal"), F.col("_n"), test_size))
    return out.select(*SOURCE_COLUMNS), ranges


