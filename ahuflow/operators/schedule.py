"""Randomised control schedules for simulator experiments.

One action is drawn per period (30 minutes by default, three 600-second steps) uniformly
from the action table and expanded to four unit flags and a fan flag.  The draw is a
hash of ``(seed, run, block)``, so it is the same however the rows are partitioned or
recomputed (``rand(seed)`` would depend on partitioning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_ACTIONS = 10_000


def schedule_steps(grid: DataFrame, actions: DataFrame, seed: int, step_seconds: int = 600,
                   period: int = 1800) -> DataFrame:
    """Rows ``(run, step, seconds, action_id, cdu1..cdu4, fan)`` for the ``(run, step)`` rows of ``grid``."""
    acts = actions.dropDuplicates(["action_id"])
    n_actions = acts.count()
    if not 0 < n_actions <= MAX_ACTIONS:
        raise ValueError(f"action table has {n_actions} rows")
    ranked = acts.withColumn("_k", (F.row_number().over(Window.orderBy("action_id")) - 1).cast("long"))
    ranked = ranked.select("_k", "action_id", *[F.get("units", i).cast("int").alias(f"cdu{i + 1}") for i in range(4)],
                           F.col("fan").cast("int").alias("fan"))
    timed = grid.withColumn("seconds", F.col("step").cast("long") * F.lit(step_seconds))
    block = ((F.col("seconds") - F.pmod(F.col("seconds"), F.lit(period))) / F.lit(period)).cast("long")
    drawn = timed.withColumn("_k", F.pmod(F.xxhash64(F.lit(seed), F.col("run"), block), F.lit(n_actions)))
    # The action table is bounded above.
    return drawn.join(F.broadcast(ranked), "_k").select(
        "run", F.col("step").cast("int").alias("step"), "seconds", "action_id", "cdu1", "cdu2", "cdu3", "cdu4", "fan")


def sample_schedule(spark: SparkSession, actions: DataFrame, seed: int, runs: int = 2, steps: int = 1008,
                    step_seconds: int = 600, period: int = 1800) -> DataFrame:
    """Schedules of ``steps`` steps for ``runs`` runs numbered from 0."""
    grid = spark.range(runs * steps).select(
        (F.col("id") / F.lit(steps)).cast("long").alias("run"), F.pmod(F.col("id"), F.lit(steps)).alias("step"))
    return schedule_steps(grid, actions, seed, step_seconds, period).withColumn("run", F.col("run").cast("int"))
