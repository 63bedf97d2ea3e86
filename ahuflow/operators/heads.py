"""Fitting output layers in closed form: one network body, one head for every key.

With the hidden layers fixed, the best output layer is a least-squares solution.  It needs
only sums of products of the hidden values, which add up over batches and tasks, so all
keys are fitted by one pass over the rows and no epochs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ahuflow.operators.network import Network
from ahuflow.session import ship_by_value

ship_by_value(__name__)


def hidden_values(network: Network, x: np.ndarray) -> np.ndarray:
    """What reaches the output layer, with a last column of ones for its bias."""
    body = Network(network.name, network.layers[:-1])
    return np.column_stack([body.forward(x), np.ones(len(x))])


def solve_head(products: np.ndarray, targets: np.ndarray, n: float, start: np.ndarray, penalty: float) -> np.ndarray:
    """The weights that minimise mean squared error plus ``penalty`` times their squared distance from ``start``.

    Solved for the change from ``start``, so a hidden unit that was never active keeps its weight exactly.
    """
    return start + np.linalg.solve(products / n + penalty * np.eye(len(start)), (targets - products @ start) / n)


def fit_heads(rows: DataFrame, key: str, inputs, label: str, network: Network, penalty: float = 0.001) -> DataFrame:
    """``(key, n, kernel, bias)``: the output layer fitted to the rows of every key, starting from ``network``.

    Rows with a missing input or label are left out, and so are keys without other rows.
    Each task adds up the products of a batch per key; Spark adds these sums, number by
    number, so a key with most of the rows costs no task more than others.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive, or unused hidden units have no solution")
    inputs = list(inputs)
    head = network.layers[-1]
    start = np.append(head.kernel[:, 0], head.bias[0])
    width = len(start)
    upper = np.triu_indices(width)
    kind = dict(rows.dtypes)[key]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value, own in batch.groupby(key, sort=False):
                h, y = hidden_values(network, own[inputs].to_numpy(float)), own[label].to_numpy(float)
                yield pd.DataFrame({key: [value], "sums": [np.concatenate([[len(y)], h.T @ y, (h.T @ h)[upper]])]})

    sums = (rows.select(key, *inputs, label).dropna().mapInPandas(add_up, f"{key} {kind}, sums array<double>")
            .select(key, F.posexplode("sums").alias("place", "part")).groupBy(key, "place").agg(F.sum("part").alias("total")))
    gathered = sums.groupBy(key).agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "total"))), lambda s: s["total"]).alias("sums"))

    @F.pandas_udf("array<double>")
    def solved(column: pd.Series) -> pd.Series:
        out = []
        for sums in column:
            sums = np.asarray(sums)
            products = np.zeros((width, width))
            products[upper] = sums[1 + width:]
            products = products + np.triu(products, 1).T
            out.append(solve_head(products, sums[1:1 + width], sums[0], start, penalty))
        return pd.Series(out)

    fitted = gathered.select(key, F.col("sums")[0].cast("long").alias("n"), solved("sums").alias("head"))
    return fitted.select(key, "n", F.slice("head", 1, width - 1).alias("kernel"), F.col("head")[width - 1].alias("bias"))


def score_with_heads(rows: DataFrame, heads: DataFrame, key: str, inputs, network: Network, out: str = "pred") -> DataFrame:
    """``rows`` whose key has a head, with the scaled output ``out`` of the shared body and that head."""
    inputs = list(inputs)

    @F.pandas_udf("double")
    def run(kernel: pd.Series, bias: pd.Series, *columns: pd.Series) -> pd.Series:
        if kernel.empty:
            return pd.Series(dtype=float)
        h = hidden_values(network, np.column_stack([c.to_numpy(float) for c in columns]))
        return pd.Series((h[:, :-1] * np.stack(kernel.to_numpy())).sum(axis=1) + bias.to_numpy(float))

    joined = rows.join(heads.select(key, F.col("kernel").alias("_kernel"), F.col("bias").alias("_bias")), key)
    return joined.select(*rows.columns, run("_kernel", "_bias", *inputs).alias(out))
