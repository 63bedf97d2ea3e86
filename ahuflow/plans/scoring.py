"""Scoring stored networks on field data: scorecards, errors, traces and head swaps.

Every job here starts from the full prepared field table (control sheet 'origin',
stored field ranges).  Predictions are made in scaled units by the stored networks and
returned to physical units with the stored label range.  All models are scored in one
pass over the rows, then stacked into ``(model, value)`` rows for a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ahuflow.functions.columns import minmax_scale, minmax_unscale, nan_to_null, round_minute
from ahuflow.operators.metrics import cv_rmse, n_pairs, nmbe, regression_errors
from ahuflow.operators.network import load_networks, predict_columns, predict_swapped, quoted, stack_predictions
from ahuflow.operators.series import holdout_count
from ahuflow.plans.prepare import FEATURES, FIELD_TEST_SIZE, SCALED, FieldRanges, prepare_field
from ahuflow.sources.tables import read_table

TRACE_ROWS = 1440
DEFICIENT_MODEL = "deficient_field"
SOURCE_MODEL = "simulated_source"
FULL_MODEL = "full_field"


def stored_field_ranges(spark: SparkSession, base_dir: str) -> FieldRanges:
    return FieldRanges.from_table(read_table(spark, base_dir, "scaler_ranges"))


def full_prepared(spark: SparkSession, base_dir: str, keep_helpers: bool = False, extra=()) -> DataFrame:
    """The full prepared field table, scaled by the stored field ranges."""
    ranges = stored_field_ranges(spark, base_dir)
    table, _ = prepare_field(read_table(spark, base_dir, "sensor_log"), read_table(spark, base_dir, "control_log"),
                             "origin", ranges, keep_helpers=keep_helpers, extra=extra)
    return table


def full_test_rows(spark: SparkSession, base_dir: str, keep_helpers: bool = False, extra=()) -> DataFrame:
    return full_prepared(spark, base_dir, keep_helpers, extra).where(F.col("split") == "test")


def valid_networks(spark: SparkSession, base_dir: str, names=None, in_width: int = 4) -> dict:
    """Stored networks that form a valid ``in_width``-input, one-output regressor."""
    nets = load_networks(read_table(spark, base_dir, "model_layers"), names)
    return {n: net for n, net in sorted(nets.items()) if net.is_valid(in_width, 1)}


def attach_predictions(df: DataFrame, networks: dict, ranges: FieldRanges, scaled_inputs=SCALED,
                       prefix: str = "_p_") -> DataFrame:
    """Add ``<prefix><model>``: each network's prediction in physical units."""
    lo, hi = ranges.label_bounds()
    z = predict_columns(df, networks, scaled_inputs, prefix="_z_")
    return z.withColumns({f"{prefix}{n}": minmax_unscale(F.col(quoted(f"_z_{n}")), lo, hi) for n in networks}) \
            .drop(*[f"_z_{n}" for n in networks])


def scorecard_by(test: DataFrame, networks: dict, ranges: FieldRanges, by=()) -> DataFrame:
    """CV(RMSE) and NMBE of each network over ``test`` rows, per ``by`` group."""
    by = list(by)
    scored = attach_predictions(test.select(*by, "label", *SCALED), networks, ranges)
    long = stack_predictions(scored, list(networks), [*by, "label"], prefix="_p_", value_col="pred")
    return (long.groupBy(*by, "model_name")
            .agg(n_pairs("label", "pred").alias("n"), cv_rmse("label", "pred").alias("cv_rmse"),
                 nmbe("label", "pred").alias("nmbe")))


def scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid stored model's CV(RMSE) and NMBE on the whole field test tail."""
    nets = valid_networks(spark, base_dir)
    return scorecard_by(full_test_rows(spark, base_dir), nets, stored_field_ranges(spark, base_dir))


def fleet_scorecard_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scorecard per site, with the site taken from the sensor rows."""
    nets = valid_networks(spark, base_dir)
    test = full_test_rows(spark, base_dir, extra=["site_id"])
    return scorecard_by(test, nets, stored_field_ranges(spark, base_dir), by=["site_id"]) \
        .select("site_id", "model_name", "n", "cv_rmse", "nmbe")


def regression_error_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """MSE, RMSE and MAE of each model's scaled prediction per split of the full table."""
    nets = valid_networks(spark, base_dir)
    table = full_prepared(spark, base_dir).select("split", "label_s", *SCALED)
    z = predict_columns(table, nets, SCALED, prefix="_z_")
    long = stack_predictions(z, list(nets), ["split", "label_s"], prefix="_z_", value_col="z")
    return long.groupBy("model_name", "split").agg(*regression_errors("label_s", "z"))


def _trace_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows with their 1-based position in the asset's test tail, first 1,440 only.

    The position is arithmetic on the series ordinal, so no window runs here.
    """
    test = full_test_rows(spark, base_dir, keep_helpers=True)
    first_test = F.col("_n") - holdout_count(F.col("_n"), FIELD_TEST_SIZE)
    pos = (F.col("_pos") - first_test).cast("int")
    return test.withColumn("position", pos).where(F.col("position") <= TRACE_ROWS)


def prediction_trace(spark: SparkSession, base_dir: str, model_name: str = DEFICIENT_MODEL) -> DataFrame:
    """Position, measured and predicted supply-air temperature of the first test rows per asset."""
    ranges = stored_field_ranges(spark, base_dir)
    nets = valid_networks(spark, base_dir, [model_name])
    if model_name not in nets:
        raise ValueError(f"model {model_name!r} is missing or not a valid 4-input network")
    rows = _trace_rows(spark, base_dir)
    scored = attach_predictions(rows, nets, ranges)
    return scored.select("asset_id", "position", "ts", F.col("label").alias("measured"),
                         F.col(f"_p_{model_name}").alias("predicted"))


def control_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running-unit count (unscaled) and fan state of the first test rows per asset."""
    ranges = stored_field_ranges(spark, base_dir)
    rows = _trace_rows(spark, base_dir)
    cdu = minmax_unscale(F.col("cdu_s"), ranges.inputs.lo("cdu"), ranges.inputs.hi("cdu"))
    state = F.when(F.col("fan") == 2, F.lit("on")).when(F.col("fan") == 0, F.lit("off"))
    return rows.select("asset_id", "position", "ts", cdu.alias("cdu"), state.alias("fan_state"))


def swapped_scores(spark: SparkSession, base_dir: str, body: str, head: str) -> DataFrame:
    """Score the full test tail with ``body``'s hidden layers and ``head``'s output layer.

    Mismatched shapes raise; both stored networks are left as they are.
    """
    nets = load_networks(read_table(spark, base_dir, "model_layers"), [body, head])
    for n in (body, head):
        if n not in nets:
            raise ValueError(f"model {n!r} is not stored")
        if not nets[n].is_valid(4, 1):
            raise ValueError(f"model {n!r} is not a valid 4-input network: {nets[n].problems(4, 1)}")
    swapped = nets[body].with_head_of(nets[head], name="swapped")
    ranges = stored_field_ranges(spark, base_dir)
    test = full_test_rows(spark, base_dir).select("asset_id", "ts", "label", *SCALED)
    scored = attach_predictions(test, {"swapped": swapped}, ranges)
    return scored.select("asset_id", "ts", "label", F.col("_p_swapped").alias("pred"))


def swap_head_deficient_body(spark: SparkSession, base_dir: str) -> DataFrame:
    return swapped_scores(spark, base_dir, DEFICIENT_MODEL, SOURCE_MODEL)


def swap_head_source_body(spark: SparkSession, base_dir: str) -> DataFrame:
    return swapped_scores(spark, base_dir, SOURCE_MODEL, DEFICIENT_MODEL)


def reading_inputs(spark: SparkSession, base_dir: str, ranges: FieldRanges) -> DataFrame:
    """Every sensor reading matched to an 'origin' control row on its rounded minute.

    Rows with a missing input are left out; the supply-air temperature may be missing.
    Inputs are scaled by the field input ranges.
    """
    s = read_table(spark, base_dir, "sensor_log").select("reading_id", "asset_id", "ts", "oat", "oah")
    s = s.withColumns({"oat": nan_to_null("oat"), "oah": nan_to_null("oah"), "minute": round_minute("ts")})
    c = (read_table(spark, base_dir, "control_log").where(F.col("sheet") == "origin")
         .select("asset_id", F.col("ts").alias("minute"), nan_to_null("cdu").alias("cdu"),
                 nan_to_null("fan").alias("fan")))
    rows = s.join(c, ["asset_id", "minute"]).dropna(subset=FEATURES)
    return rows.select("reading_id", *[minmax_scale(c_, ranges.inputs.lo(c_), ranges.inputs.hi(c_)).alias(f"{c_}_s")
                                       for c_ in FEATURES])


def mlp_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid stored network's unscaled prediction for every matched sensor reading."""
    ranges = stored_field_ranges(spark, base_dir)
    nets = valid_networks(spark, base_dir)
    scored = attach_predictions(reading_inputs(spark, base_dir, ranges), nets, ranges)
    return stack_predictions(scored, list(nets), ["reading_id"], prefix="_p_", value_col="pred")


def swap_and_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered pair of distinct valid networks with matching output layers, swapped and scored."""
    ranges = stored_field_ranges(spark, base_dir)
    nets = valid_networks(spark, base_dir)
    pairs = [(r, d) for r, rec in nets.items() for d, don in nets.items()
             if r != d and len(rec.layers) == len(don.layers) and rec.layers[-1].kernel.shape == don.layers[-1].kernel.shape]
    rows = reading_inputs(spark, base_dir, ranges)
    if not pairs:
        return rows.select("reading_id", F.lit(None).cast("string").alias("recipient"),
                           F.lit(None).cast("string").alias("donor"), F.lit(None).cast("double").alias("pred")).where(F.lit(False))
    names = F.array(*[F.struct(F.lit(r).alias("recipient"), F.lit(d).alias("donor")) for r, d in pairs])
    lo, hi = ranges.label_bounds()
    scored = predict_swapped(rows, nets, pairs, SCALED).select("reading_id", F.inline(F.arrays_zip(names.alias("pair"), F.col("_swapped").alias("z"))))
    return scored.select("reading_id", "pair.recipient", "pair.donor", minmax_unscale("z", lo, hi).alias("pred"))
