"""Bootstrap over blocks of rows: sums over many resamples in one aggregate.

Rows of one block, such as an asset's day, depend on each other, so whole blocks are drawn
with replacement.  A resample draws as many blocks as there are; a block drawn twice
counts twice.  Statistics made of sums only need each block's sums, weighted by how often
the block was drawn.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ahuflow.operators.series import series_ordinal
from ahuflow.session import ship_by_value

ship_by_value(__name__)

GROUP = 1024


def draws(group: int, blocks: int, resamples: int, seed: int) -> np.ndarray:
    """How often each resample draws the blocks of one group of ``GROUP``: a row per resample.

    The number of draws is halved down a tree over all groups: each node passes a binomial
    share to its first half.  Every task follows the tree from the root to its own group
    with the same random numbers, so the counts of all groups fit together without any
    task knowing the others.
    """
    first, last = 0, -(-blocks // GROUP)
    count = np.full(resamples, blocks)
    while last - first > 1:
        middle = (first + last) // 2
        size, left = min(last * GROUP, blocks) - first * GROUP, (middle - first) * GROUP
        taken = np.random.default_rng([seed, first, last]).binomial(count, left / size)
        first, last, count = (first, middle, taken) if group < middle else (middle, last, count - taken)
    size = min(last * GROUP, blocks) - first * GROUP
    return np.random.default_rng([seed, first, last]).multinomial(count, np.full(size, 1 / size))


def resampled_sums(blocks: DataFrame, block_cols, first_col: str, key: str, sums, resamples: int = 20_000, seed: int = 0) -> DataFrame:
    """``(key, resample, blocks, sums...)``: the summed columns of every resample; resample 0 is the data itself.

    ``blocks`` has one row per block and ``key`` with that key's sums over the block.  Blocks
    are numbered in the order of ``block_cols``, so the same rows give the same resamples in
    any order and partitioning; ``first_col`` is the leading one of them.
    """
    block_cols, sums = list(block_cols), list(sums)
    numbered = series_ordinal(blocks.select(*block_cols).distinct(), [], block_cols, {"_b0": F.col(first_col)})
    rows = blocks.join(numbered, block_cols).withColumn("_group", F.floor((F.col("_ordinal") - 1) / GROUP))
    kind = dict(blocks.dtypes)[key]

    def draw(part: pd.DataFrame) -> pd.DataFrame:
        total = int(part["_n"].iloc[0])
        counts = draws(int(part["_group"].iloc[0]), total, resamples, seed)
        counts = np.vstack([np.ones((1, counts.shape[1]), counts.dtype), counts])
        out = []
        for value, own in part.groupby(key, sort=True):
            own = own.sort_values("_ordinal")
            added = counts[:, (own["_ordinal"].to_numpy() - 1) % GROUP] @ own[sums].to_numpy(float)
            out.append(pd.DataFrame({key: value, "resample": np.arange(resamples + 1), "blocks": total, **dict(zip(sums, added.T))}))
        return pd.concat(out)

    schema = f"{key} {kind}, resample int, blocks long, " + ", ".join(f"{c} double" for c in sums)
    return rows.select(key, "_group", "_ordinal", "_n", *sums).groupBy("_group").applyInPandas(draw, schema) \
        .groupBy(key, "resample").agg(F.max("blocks").alias("blocks"), *[F.sum(c).alias(c) for c in sums])
