"""Response profiles: how the temperature drop is distributed at each control level.

``delta = oat - label`` for the measured data, or ``oat - prediction`` for a model, on
the full field test tail; ``level`` is the running-unit count rounded half to even.
Each (variant, level) gets its own normalised Gaussian density curve.  These are
conditional densities of observed rows; they make no causal claim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ahuflow.functions.columns import response_delta, snap_level
from ahuflow.functions.columns import nan_to_null
from ahuflow.operators.density import binned_kde, grouped_kde
from ahuflow.operators.network import stack_predictions
from ahuflow.plans.prepare import SCALED
from ahuflow.plans.scoring import attach_predictions, full_test_rows, stored_field_ranges, valid_networks
from ahuflow.sources.tables import read_table


def _measured(spark: SparkSession, base_dir: str) -> DataFrame:
    test = full_test_rows(spark, base_dir)
    return test.select(snap_level("cdu").alias("level"), response_delta("oat", "label").alias("delta"))


def measured_response_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact density of the measured temperature drop per control level."""
    return grouped_kde(_measured(spark, base_dir), "delta", ["level"])


def response_profile_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binned (bounded-cost) density of the measured temperature drop per control level."""
    return binned_kde(_measured(spark, base_dir), "delta", ["level"])


def response_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Densities of the measured drop and of each valid stored model's predicted drop."""
    nets = valid_networks(spark, base_dir)
    ranges = stored_field_ranges(spark, base_dir)
    test = full_test_rows(spark, base_dir).select("cdu", "oat", "label", *SCALED)
    scored = attach_predictions(test, nets, ranges).withColumn("_p_measured", F.col("label"))
    long = stack_predictions(scored, ["measured", *nets], ["cdu", "oat"], prefix="_p_", name_col="variant",
                             value_col="response")
    deltas = long.select("variant", snap_level("cdu").alias("level"),
                         response_delta("oat", "response").alias("delta"))
    return grouped_kde(deltas, "delta", ["variant", "level"]).select("variant", "level", "grid_idx", "x", "density")


def sensor_delta_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density of ``oat - sat`` per asset over every sensor reading with both values."""
    s = read_table(spark, base_dir, "sensor_log").select(
        "asset_id", (nan_to_null("oat") - nan_to_null("sat")).alias("delta"))
    return grouped_kde(s, "delta", ["asset_id"]).select("asset_id", "grid_idx", "x", "density")
