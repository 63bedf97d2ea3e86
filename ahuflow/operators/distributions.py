"""Comparing two distributions of a value, per group, over any number of rows.

Both measures follow from one curve: the share of each side's values at or below x.  The
largest height between the two curves is the Kolmogorov-Smirnov statistic; the area
between them is the Wasserstein distance, which for sides of equal size is the mean
difference of the k-th smallest values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ahuflow.functions.columns import nan_to_null
from ahuflow.session import durable


def distribution_gaps(df: DataFrame, keys, value: str, first: Column) -> DataFrame:
    """``(keys..., largest_gap, mean_distance)`` of the rows where ``first`` holds against the others.

    Equal values count each time; NULL and NaN values are left out.  A group whose values
    are all on one side has NULL for both.

    Values are counted first, so a value shared by many rows is one row.  The counted values
    are then cut into ranges; a small table of each range's totals carries the running
    counts and the next value from one range to the other, so no task sorts a whole group.
    """
    keys = list(keys)
    counted = (df.select(*keys, nan_to_null(value).alias("_x"), first.alias("_first")).where("_x IS NOT NULL")
               .groupBy(*keys, "_x").agg(F.count_if("_first").alias("_a"), F.count_if(~F.col("_first")).alias("_b")))
    ranged = durable(counted.repartitionByRange(*keys, "_x").withColumn("_range", F.spark_partition_id()))

    series = Window.partitionBy(*keys).orderBy("_range")
    whole = Window.partitionBy(*keys)
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum("_a").alias("_sum_a"), F.sum("_b").alias("_sum_b"), F.min("_x").alias("_low"))
    ranges = ranges.select(*keys, "_range", F.lead("_low").over(series).alias("_beyond"),
                           *[F.coalesce(F.sum(f"_sum_{s}").over(before), F.lit(0)).alias(f"_before_{s}") for s in "ab"],
                           *[F.sum(f"_sum_{s}").over(whole).alias(f"_total_{s}") for s in "ab"])

    inside = Window.partitionBy(*keys, "_range").orderBy("_x")
    curve = ranged.withColumns({"_upto_a": F.sum("_a").over(inside), "_upto_b": F.sum("_b").over(inside),
                                "_next": F.lead("_x").over(inside)}).join(ranges, [*keys, "_range"])
    gap = F.abs(F.try_divide(F.col("_before_a") + F.col("_upto_a"), F.col("_total_a"))
                - F.try_divide(F.col("_before_b") + F.col("_upto_b"), F.col("_total_b")))
    width = F.coalesce("_next", "_beyond", "_x") - F.col("_x")
    return curve.groupBy(*keys).agg(F.max(gap).alias("largest_gap"), F.sum(gap * width).alias("mean_distance"))
