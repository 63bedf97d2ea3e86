"""Does a model respond to control as the plant does, and does the simulator resemble the plant?

A model that is right on average can still ignore the control inputs, and a simulator can
mislead a transfer at just the levels that field data lacks.  These jobs compare whole
distributions per control level, and try every action under the same weather.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ahuflow.functions.columns import response_delta, snap_level
from ahuflow.operators.distributions import distribution_gaps
from ahuflow.operators.network import stack_predictions
from ahuflow.operators.resampling import resampled_sums
from ahuflow.plans.prepare import SCALED, FieldRanges, prepare_source
from ahuflow.plans.scoring import attach_predictions, full_prepared, full_test_rows, stored_field_ranges, valid_networks
from ahuflow.session import durable
from ahuflow.sources.tables import read_table

MAX_ACTIONS = 10_000


def response_fidelity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each stored model's temperature drops are from the measured ones, per control level.

    ``distance`` is the mean difference of the k-th smallest predicted and measured drop over
    all test rows of the level, ``bias`` that of their means.  ``seen`` tells whether the
    deficient control sheet holds the level at all, so rows where it is false show what a
    model makes of levels it never learnt.
    """
    nets = valid_networks(spark, base_dir)
    test = full_test_rows(spark, base_dir).select("cdu", "oat", "label", *SCALED)
    scored = stack_predictions(attach_predictions(test, nets, stored_field_ranges(spark, base_dir)), list(nets),
                               ["cdu", "oat", "label"], prefix="_p_", value_col="pred")
    drops = durable(scored.select("model_name", snap_level("cdu").alias("level"), response_delta("oat", "label").alias("measured"),
                                  response_delta("oat", "pred").alias("predicted")))
    keys = ["model_name", "level"]
    both = drops.select(*keys, F.inline(F.array(*[F.struct(F.lit(side == "measured").alias("real"), F.col(side).alias("drop"))
                                                  for side in ("measured", "predicted")])))
    means = drops.groupBy(*keys).agg(F.count("*").alias("n"), (F.avg("predicted") - F.avg("measured")).alias("bias"))
    seen = (read_table(spark, base_dir, "control_log").where("sheet = 'on_off'").select(snap_level("cdu").alias("level"))
            .where("level IS NOT NULL").distinct().withColumn("seen", F.lit(True)))
    return (means.join(distribution_gaps(both, keys, "drop", F.col("real")), keys).join(seen, "level", "left")
            .select(*keys, F.coalesce("seen", F.lit(False)).alias("seen"), "n", F.col("mean_distance").alias("distance"), "bias"))


def source_field_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where simulated and measured data differ, per channel and control level.

    ``shift`` is the largest difference between the shares of source and field values at or
    below any number: 0 for equal distributions, 1 where the ranges do not overlap.
    """
    source, _ = prepare_source(read_table(spark, base_dir, "run_rows"))
    tables = [(True, source), (False, full_prepared(spark, base_dir))]
    channels = {"oat": F.col("oat"), "oah": F.col("oah"), "label": F.col("label"), "drop": response_delta("oat", "label")}
    long = None
    for simulated, frame in tables:
        rows = frame.select(snap_level("cdu").alias("level"), F.lit(simulated).alias("simulated"), F.inline(F.array(*[
            F.struct(F.lit(name).alias("channel"), value.alias("value")) for name, value in channels.items()])))
        long = rows if long is None else long.unionByName(rows)
    long = durable(long)
    keys = ["channel", "level"]
    own, other = F.when(F.col("simulated"), F.col("value")), F.when(~F.col("simulated"), F.col("value"))
    sides = long.groupBy(*keys).agg(F.count(own).alias("n_source"), F.count(other).alias("n_field"),
                                    F.avg(own).alias("mean_source"), F.avg(other).alias("mean_field"))
    return (sides.join(distribution_gaps(long, keys, "value", F.col("simulated")), keys, "left")
            .select(*keys, "n_source", "n_field", "mean_source", "mean_field", F.col("largest_gap").alias("shift")))


def sweep_actions(weather: DataFrame, networks: dict, actions: pd.DataFrame, ranges: FieldRanges) -> DataFrame:
    """Predicted temperature drops over all ``weather`` rows under each of ``actions``.

    ``actions`` has the columns ``action_id``, ``cdu`` and ``fan``.  Each batch of weather is
    scored under every action where it lies and only its count, sum, minimum and maximum
    leave the task, so the crossed rows are never written or shuffled.
    """
    bounds = [(ranges.inputs.lo(c), ranges.inputs.hi(c)) for c in ("cdu", "fan", "oat", "oah")]
    low, high = ranges.label_bounds()
    tried = list(actions.itertuples(index=False))

    def scaled(x, lo, hi):
        return (x - lo) / (hi - lo) if hi != lo else x * 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            oat, oah = (batch[c].to_numpy(float) for c in ("oat", "oah"))
            out = []
            for action in tried:
                inputs = [np.full(len(oat), float(action.cdu)), np.full(len(oat), float(action.fan)), oat, oah]
                x = np.column_stack([scaled(v, *b) for v, b in zip(inputs, bounds)])
                for name, net in networks.items():
                    drop = oat - (net.forward(x)[:, 0] * (high - low) + low)
                    out.append((name, action.action_id, action.cdu, action.fan, len(drop), drop.sum(), drop.min(), drop.max()))
            yield pd.DataFrame(out, columns=["model_name", "action_id", "cdu", "fan", "n", "total", "low", "high"])

    parts = weather.select("oat", "oah").mapInPandas(
        run, "model_name string, action_id int, cdu int, fan int, n long, total double, low double, high double")
    return parts.groupBy("model_name", "action_id", "cdu", "fan").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_drop"), F.min("low").alias("min_drop"), F.max("high").alias("max_drop"))


def action_response_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored model's temperature drop under every control action for the weather of all test rows.

    A model that responds to weather alone shows the same drops for all actions.
    """
    actions = (read_table(spark, base_dir, "action_space").dropDuplicates(["action_id"])
               .select("action_id", F.aggregate("units", F.lit(0), lambda a, u: a + u).alias("cdu"), (2 * F.col("fan")).alias("fan"))
               .limit(MAX_ACTIONS + 1).toPandas())
    if len(actions) > MAX_ACTIONS:
        raise ValueError(f"more than {MAX_ACTIONS} actions to try")
    return sweep_actions(full_test_rows(spark, base_dir), valid_networks(spark, base_dir), actions, stored_field_ranges(spark, base_dir))


def scorecard_intervals(spark: SparkSession, base_dir: str, resamples: int = 20_000, seed: int = 0) -> DataFrame:
    """Each stored model's CV(RMSE) and NMBE, and the differences between models, with 95 % intervals.

    Minutes of one day resemble each other, so whole asset days are resampled.  An interval of
    a difference that excludes 0 tells a real lead from chance.
    """
    nets = valid_networks(spark, base_dir)
    test = full_test_rows(spark, base_dir).select("asset_id", F.to_date("ts").alias("day"), "label", *SCALED)
    scored = stack_predictions(attach_predictions(test, nets, stored_field_ranges(spark, base_dir)), list(nets),
                               ["asset_id", "day", "label"], prefix="_p_", value_col="pred")
    error = F.col("label") - F.col("pred")
    days = durable(scored.where(error.isNotNull()).groupBy("asset_id", "day", "model_name").agg(
        F.count("*").alias("n"), F.sum("label").alias("labels"), F.sum(error).alias("errors"), F.sum(error * error).alias("squares")))
    sums = resampled_sums(days, ["asset_id", "day"], "asset_id", "model_name", ["n", "labels", "errors", "squares"], resamples, seed)

    mean = F.try_divide("labels", "n")
    scores = {"cv_rmse": 100 * F.try_divide(F.sqrt(F.try_divide("squares", "n")), mean),
              "nmbe": 100 * F.try_divide("errors", mean * (F.col("n") - 1))}
    long = durable(sums.select("resample", "blocks", "model_name", F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), score.alias("score")) for name, score in scores.items()]))))
    other = long.select("resample", "metric", F.col("model_name").alias("other_model"), F.col("score").alias("other_score"))
    pairs = long.join(other, ["resample", "metric"]).where("model_name < other_model").withColumn("score", F.col("score") - F.col("other_score"))
    every = long.withColumn("other_model", F.lit(None).cast("string")).unionByName(pairs.drop("other_score"))

    drawn = "FILTER (WHERE resample > 0)"
    return every.groupBy("metric", "model_name", "other_model").agg(
        F.max("blocks").alias("days"), F.max(F.when(F.col("resample") == 0, F.col("score"))).alias("value"),
        F.expr(f"percentile_disc(0.025) WITHIN GROUP (ORDER BY score) {drawn}").alias("low"),
        F.expr(f"percentile_disc(0.975) WITHIN GROUP (ORDER BY score) {drawn}").alias("high"))
