"""Gaussian kernel density curves per group, as tables.

Per group: bandwidth ``h = stddev_samp(v) * n^(-1/5)`` (Scott's rule), 200 evenly spaced
points from ``min - 3h`` to ``max + 3h`` and
``density(x) = sum(exp(-((x - v) / h)^2 / 2)) / (n * h * sqrt(2 * pi))``.
Groups with fewer than two values or no variance give no curve.

Plan: per-group statistics (one small row per group) are joined to the values, and each
task sums the kernel terms of its values onto the grid of their group with NumPy, so only
one row of partial sums per group and task crosses the network.  The values (group columns
and one number per row) are checkpointed once, because the statistics and the sums both
read them and the input may be expensive (model predictions, for instance).  The binned
variant bounds the work per group regardless of how many distinct values it holds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ahuflow.session import durable, ship_by_value

ship_by_value(__name__)

SQRT_2PI = math.sqrt(2.0 * math.pi)
STATS = ["_n", "_h", "_lo", "_hi"]
OPEN_GROUPS = 1_000  # groups whose sums a task holds before it passes them on
BLOCK = 4_096  # values evaluated on the grid at once


def _group_stats(vals: DataFrame, by, cut: float) -> DataFrame:
    stats = (vals.groupBy(*by)
             .agg(F.count("_v").alias("_n"), F.stddev_samp("_v").alias("_sd"),
                  F.min("_v").alias("_min"), F.max("_v").alias("_max"))
             .where((F.col("_n") >= 2) & (F.col("_sd") > 0)))
    h = F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    return (stats.withColumn("_h", h)
            .withColumn("_lo", F.col("_min") - F.lit(cut) * F.col("_h"))
            .withColumn("_hi", F.col("_max") + F.lit(cut) * F.col("_h"))
            .select(*by, "_n", "_h", "_lo", "_hi"))


def _kernel_sums(by, gridsize: int):
    """Per task: weighted kernel terms summed onto each group's grid, one row per group."""
    names = [*by, *STATS]

    def rows(sums):
        return pd.DataFrame([(*key, total) for key, total in sums.items()], columns=[*names, "_sums"])

    def run(batches):
        sums = {}
        for batch in batches:
            for key, part in batch.groupby(names, sort=False):
                _, h, lo, hi = key[-4:]
                grid = lo + np.arange(gridsize) * (hi - lo) / (gridsize - 1)
                total = sums.setdefault(key, np.zeros(gridsize))
                v, w = part["_v"].to_numpy(), part["_w"].to_numpy()
                for i in range(0, len(v), BLOCK):
                    u = (grid[None, :] - v[i:i + BLOCK, None]) / h
                    total += w[i:i + BLOCK] @ np.exp(-0.5 * u * u)
            if len(sums) > OPEN_GROUPS:
                yield rows(sums)
                sums = {}
        if sums:
            yield rows(sums)

    return run


def _curves(weighted: DataFrame, stats: DataFrame, by, gridsize: int, x_col: str, density_col: str,
            grid_col: str) -> DataFrame:
    """Sum kernel terms of weighted points ``(by, _v, _w)`` onto each group's grid."""
    joined = weighted.join(stats, list(by)).select(*by, *STATS, "_v", "_w")
    schema = T.StructType([*joined.schema.fields[:-2], T.StructField("_sums", T.ArrayType(T.DoubleType()))])
    partial = joined.mapInPandas(_kernel_sums(by, gridsize), schema)
    summed = (partial.select(*by, *STATS, F.posexplode("_sums").alias(grid_col, "_part"))
              .groupBy(*by, *STATS, grid_col).agg(F.sum("_part").alias("_sum")))
    x = F.col("_lo") + F.col(grid_col) * (F.col("_hi") - F.col("_lo")) / F.lit(float(gridsize - 1))
    dens = F.col("_sum") / (F.col("_n") * F.col("_h") * F.lit(SQRT_2PI))
    return summed.select(*by, grid_col, x.alias(x_col), dens.alias(density_col))


def grouped_kde(df: DataFrame, value: str, by, gridsize: int = 200, cut: float = 3.0,
                x_col: str = "x", density_col: str = "density", grid_col: str = "grid_idx") -> DataFrame:
    """Exact Gaussian KDE of ``value`` per group ``by``: one row per (group, grid point).

    NULL values are left out (NaN must already be NULL).
    """
    by = list(by)
    vals = durable(df.select(*by, F.col(value).alias("_v")).where(F.col("_v").isNotNull()))
    stats = _group_stats(vals, by, cut)
    return _curves(vals.withColumn("_w", F.lit(1.0)), stats, by, gridsize, x_col, density_col, grid_col)


def binned_kde(df: DataFrame, value: str, by, gridsize: int = 200, cut: float = 3.0,
               bins_per_bandwidth: int = 25, x_col: str = "x", density_col: str = "density",
               grid_col: str = "grid_idx") -> DataFrame:
    """Approximate KDE from linearly binned values, for groups of any size.

    Each value's weight is split between the two nearest bin centres, ``h /
    bins_per_bandwidth`` apart, and the kernel is evaluated on bin centres only.  The
    grid and bandwidth are the exact ones.  Linear binning errs by about
    ``(bin width)^2 / 8`` times the curvature, far below one percent of the peak at the
    default spacing, while the work per group is bounded by its range in bandwidths.
    """
    by = list(by)
    vals = durable(df.select(*by, F.col(value).alias("_v")).where(F.col("_v").isNotNull()))
    stats = _group_stats(vals, by, cut)
    delta = F.col("_h") / F.lit(float(bins_per_bandwidth))
    t = (F.col("_v") - F.col("_lo")) / delta
    with_stats = vals.join(stats, by).withColumn("_t", t)
    j = F.floor(F.col("_t"))
    frac = F.col("_t") - j
    split = F.array(
        F.struct(j.alias("j"), (F.lit(1.0) - frac).alias("w")),
        F.struct((j + 1).alias("j"), frac.alias("w")),
    )
    binned = (with_stats.select(*by, "_lo", "_h", F.explode(split).alias("_b"))
              .groupBy(*by, "_lo", "_h", F.col("_b.j").alias("_j"))
              .agg(F.sum("_b.w").alias("_w"))
              .where(F.col("_w") > 0)
              .select(*by, (F.col("_lo") + F.col("_j") * F.col("_h") / F.lit(float(bins_per_bandwidth))).alias("_v"),
                      "_w"))
    return _curves(binned, stats, by, gridsize, x_col, density_col, grid_col)
