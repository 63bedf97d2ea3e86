"""Dense ReLU regressors stored as layer tables, and scoring with them.

A network is a set of rows ``(model_name, layer, activation, kernel, bias)`` with
``kernel[i][j]`` from input ``i`` to unit ``j``.  Hidden layers compute
``relu(h @ kernel + bias)``; the last layer is linear.

Networks are tiny (a 4-30-30-30-1 net has 2,041 weights), so scoring ships them to the
tasks inside the closure of one Arrow-batched pandas UDF that evaluates every requested
network on each batch with NumPy; scaling and unscaling around it stay as Spark
expressions.  Loading a layer table onto the driver is guarded by row and weight caps.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ahuflow.session import ship_by_value

from ahuflow.functions.columns import nan_to_null

ship_by_value(__name__)

MAX_LAYER_ROWS = 10_000
MAX_WEIGHTS = 20_000_000

LAYER_TABLE = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("activation", T.StringType()),
    T.StructField("kernel", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
])


@dataclass
class Layer:
    kernel: np.ndarray
    bias: np.ndarray
    activation: str


@dataclass
class Network:
    """An ordered list of dense layers."""

    name: str
    layers: list = field(default_factory=list)

    @property
    def in_width(self):
        return self.layers[0].kernel.shape[0] if self.layers else 0

    @property
    def out_width(self):
        if not self.layers or self.layers[-1].kernel.ndim != 2:
            return 0
        return self.layers[-1].kernel.shape[1]

    def n_params(self):
        return sum(lay.kernel.size + lay.bias.size for lay in self.layers)

    def problems(self, in_width: int | None = None, out_width: int | None = 1) -> list:
        """Reasons this network cannot be evaluated as a regressor; empty when it can."""
        out = []
        if not self.layers:
            return ["no layers"]
        prev = self.layers[0].kernel.shape[0]
        for i, lay in enumerate(self.layers):
            if lay.kernel.ndim != 2:
                out.append(f"layer {i}: kernel is not rectangular")
                continue
            if lay.kernel.shape[0] != prev:
                out.append(f"layer {i}: {lay.kernel.shape[0]} inputs, previous width {prev}")
            if lay.kernel.shape[1] != lay.bias.shape[0]:
                out.append(f"layer {i}: {lay.kernel.shape[1]} units, bias of {lay.bias.shape[0]}")
            want = "linear" if i == len(self.layers) - 1 else "relu"
            if lay.activation != want:
                out.append(f"layer {i}: activation {lay.activation}, expected {want}")
            if not (np.all(np.isfinite(lay.kernel)) and np.all(np.isfinite(lay.bias))):
                out.append(f"layer {i}: weight is missing or not finite")
            prev = lay.kernel.shape[1]
        if in_width is not None and self.in_width != in_width:
            out.append(f"{self.in_width} inputs, expected {in_width}")
        if out_width is not None and self.out_width != out_width:
            out.append(f"{self.out_width} outputs, expected {out_width}")
        return out

    def is_valid(self, in_width: int | None = None, out_width: int | None = 1) -> bool:
        return not self.problems(in_width, out_width)

    def forward(self, x: np.ndarray) -> np.ndarray:
        h = x
        for lay in self.layers:
            h = h @ lay.kernel + lay.bias
            if lay.activation == "relu":
                h = np.maximum(h, 0.0)
        return h

    def with_head_of(self, donor: "Network", name: str | None = None, layers=(-1,)) -> "Network":
        """A new network: this one's layers, with the given layers taken from ``donor``.

        Neither input changes.  Shapes must match layer by layer.
        """
        if len(donor.layers) != len(self.layers):
            raise ValueError(f"{self.name} has {len(self.layers)} layers, {donor.name} {len(donor.layers)}")
        new_layers = [Layer(lay.kernel.copy(), lay.bias.copy(), lay.activation) for lay in self.layers]
        for idx in layers:
            src = donor.layers[idx]
            dst = new_layers[idx]
            if src.kernel.shape != dst.kernel.shape or src.bias.shape != dst.bias.shape:
                raise ValueError(f"layer {idx} shapes differ: {self.name} {dst.kernel.shape}, "
                                 f"{donor.name} {src.kernel.shape}")
            new_layers[idx] = Layer(src.kernel.copy(), src.bias.copy(), src.activation)
        return Network(name or f"{self.name}+{donor.name}", new_layers)

    def rows(self, name: str | None = None):
        name = name or self.name
        return [(name, i, lay.activation, lay.kernel.tolist(), lay.bias.tolist())
                for i, lay in enumerate(self.layers)]


def _as_layer(kernel, bias, activation) -> Layer:
    """Arrays of one stored layer; a ragged kernel becomes a 1-d array that fails validation."""
    rows = kernel or []
    widths = {len(r) for r in rows if r is not None}
    b = np.array([np.nan if v is None else v for v in (bias or [])], dtype=float)
    if any(r is None for r in rows) or len(widths) > 1:
        return Layer(np.zeros((0,)), b, activation)
    width = widths.pop() if widths else len(b)
    k = np.array([[np.nan if v is None else v for v in r] for r in rows], dtype=float).reshape(len(rows), width)
    return Layer(k, b, activation)


def load_networks(layers: DataFrame, names=None) -> dict:
    """Load stored networks onto the driver, keyed by model name, layers in order.

    Only the named models are read when ``names`` is given.  Copies of a (model, layer)
    row count once.  A layer index gap leaves the network with a placeholder layer that
    fails validation.
    """
    if names is not None:
        layers = layers.where(F.col("model_name").isin(list(names)))
    rows = (layers.dropDuplicates(["model_name", "layer"])
            .limit(MAX_LAYER_ROWS + 1).collect())
    if len(rows) > MAX_LAYER_ROWS:
        raise ValueError(f"layer table holds more than {MAX_LAYER_ROWS} rows; score in smaller model sets")
    weights = sum(len(r.bias or []) * (1 + len(r.kernel or [])) for r in rows)
    if weights > MAX_WEIGHTS:
        raise ValueError(f"networks hold about {weights} weights, above the {MAX_WEIGHTS} broadcast cap")
    by_name: dict = {}
    for r in rows:
        by_name.setdefault(r.model_name, {})[r.layer] = _as_layer(r.kernel, r.bias, r.activation)
    nets = {}
    for name, by_layer in by_name.items():
        top = max(by_layer)
        seq = [by_layer.get(i, Layer(np.zeros((0,)), np.zeros((0,)), "missing")) for i in range(top + 1)]
        if min(by_layer) < 0:
            seq = [Layer(np.zeros((0,)), np.zeros((0,)), "missing")]
        nets[name] = Network(name, seq)
    return nets


def networks_table(spark: SparkSession, networks) -> DataFrame:
    """Layer rows of ``{name: Network}`` (or a list of networks) as a DataFrame."""
    if isinstance(networks, dict):
        items = [(name, net) for name, net in networks.items()]
    else:
        items = [(net.name, net) for net in networks]
    rows = [row for name, net in items for row in net.rows(name)]
    return spark.createDataFrame(rows, LAYER_TABLE)


def predict_columns(df: DataFrame, networks: dict, inputs, prefix: str = "_z_") -> DataFrame:
    """Add one column ``<prefix><name>`` per network: its raw output on the ``inputs`` columns.

    All networks run in one Arrow-batched UDF call per batch.  A row with a NULL input
    gets NULL.  Without networks no column is added.
    """
    names = list(networks)
    if not names:
        return df
    fields = [f"p{i}" for i in range(len(names))]
    schema = T.StructType([T.StructField(f, T.DoubleType()) for f in fields])
    packed = [[(lay.kernel, lay.bias, lay.activation) for lay in networks[n].layers] for n in names]

    @F.pandas_udf(schema)
    def _score(*cols: pd.Series) -> pd.DataFrame:
        x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
        out = {}
        for f, layers in zip(fields, packed):
            h = x
            for kernel, bias, act in layers:
                h = h @ kernel + bias
                if act == "relu":
                    h = np.maximum(h, 0.0)
            out[f] = h[:, 0]
        return pd.DataFrame(out)

    scored = df.withColumn("_scores", _score(*[F.col(c) for c in inputs]))
    return scored.select(*df.columns,
                         *[nan_to_null(F.col(f"_scores.{f}")).alias(prefix + n) for f, n in zip(fields, names)])


def predict_swapped(df: DataFrame, networks: dict, pairs, inputs, out: str = "_swapped") -> DataFrame:
    """Add ``out``, an array with one raw output for each ``(recipient, donor)`` of ``pairs``.

    The recipient gives the hidden layers, the donor the output layer.  Every recipient's
    hidden layers run once a batch, whatever the number of donors, and each network travels
    to the tasks once.  A row with a NULL input gets NULLs.
    """
    pairs = list(pairs)
    bodies = {name: Network(name, networks[name].layers[:-1]) for name, _ in pairs}
    heads = {name: networks[name].layers[-1] for _, name in pairs}

    @F.pandas_udf("array<double>")
    def _score(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
        hidden = {name: body.forward(x) for name, body in bodies.items()}
        scores = [hidden[r] @ heads[d].kernel[:, 0] + heads[d].bias[0] for r, d in pairs]
        return pd.Series(list(np.column_stack(scores))) if len(x) else pd.Series(dtype=object)

    return df.withColumn(out, F.transform(_score(*[F.col(c) for c in inputs]), nan_to_null))


def quoted(name: str) -> str:
    """A column name that may hold dots or back quotes, as Spark reads it."""
    return "`" + name.replace("`", "``") + "`"


def stack_predictions(df: DataFrame, names, keep, prefix: str = "_z_", name_col: str = "model_name",
                      value_col: str = "_z") -> DataFrame:
    """Turn one prediction column per model into ``(keep..., model_name, value)`` rows; no models give none."""
    if not names:
        return df.select(*keep, F.lit(None).cast("string").alias(name_col),
                         F.lit(None).cast("double").alias(value_col)).where(F.lit(False))
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), F.col(quoted(prefix + n)).alias("value")) for n in names])
    return df.select(*keep, F.inline(pairs).alias(name_col, value_col))


def shape_report(layers: DataFrame) -> DataFrame:
    """Per model: ``n_layers, in_width, widths, ok``, computed with array functions in Spark.

    ``ok`` holds when layers run 0..n-1 without gaps, every kernel is rectangular with as
    many rows as the previous width (any width for layer 0) and as many columns as its
    bias, the last layer is linear and the others relu, and no weight is NULL, NaN or
    infinite.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))

    per_layer = layers.select(
        "model_name",
        F.struct(
            F.col("layer").alias("layer"),
            F.coalesce(F.size("kernel"), F.lit(-1)).alias("k_in"),
            F.coalesce(F.size("bias"), F.lit(-1)).alias("k_out"),
            F.coalesce(F.forall("kernel", lambda r: F.coalesce(F.size(r), F.lit(-1)) == F.size("bias")),
                       F.lit(False)).alias("rect"),
            F.coalesce(F.forall("kernel", lambda r: F.coalesce(F.forall(r, finite), F.lit(False)))
                       & F.forall("bias", finite), F.lit(False)).alias("finite"),
            F.col("activation").alias("activation"),
        ).alias("l"))
    grouped = per_layer.groupBy("model_name").agg(F.array_sort(F.collect_list("l")).alias("ls"))
    n = F.size("ls")

    def layer_ok(i):
        cur = F.col("ls")[i]
        prev_out = F.when(i == 0, cur["k_in"]).otherwise(F.col("ls")[i - 1]["k_out"])
        act = F.when(i == n - 1, F.lit("linear")).otherwise(F.lit("relu"))
        return ((cur["layer"] == i) & cur["rect"] & cur["finite"] & (cur["k_in"] == prev_out)
                & (F.coalesce(cur["activation"], F.lit("")) == act))

    ok = F.forall(F.sequence(F.lit(0), n - 1), layer_ok)
    first = F.filter("ls", lambda x: x["layer"] == 0)
    return grouped.select(
        "model_name",
        n.cast("int").alias("n_layers"),
        F.when(F.size(first) > 0, first[0]["k_in"]).cast("int").alias("in_width"),
        F.transform("ls", lambda x: x["k_out"]).cast("array<int>").alias("widths"),
        ok.alias("ok"))


def layer_diff(layers: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Compare two stored networks layer by layer.

    One row per layer index present in either: ``same_shape`` (kernel and bias shapes
    equal), ``max_abs_diff`` over all kernel and bias elements (NULL unless the shapes
    match) and ``changed``.
    """
    def side(name, tag):
        return layers.where(F.col("model_name") == name).select(
            "layer", F.col("kernel").alias(f"k_{tag}"), F.col("bias").alias(f"b_{tag}"))

    both = side(model_a, "a").join(side(model_b, "b"), "layer", "full")
    def shape_k(k):
        return F.transform(k, lambda r: F.size(r))

    same = (F.coalesce(F.size("k_a") == F.size("k_b"), F.lit(False))
            & F.coalesce(shape_k("k_a") == shape_k("k_b"), F.lit(False))
            & F.coalesce(F.size("b_a") == F.size("b_b"), F.lit(False)))
    diffs = F.concat(F.zip_with(F.flatten("k_a"), F.flatten("k_b"), lambda x, y: F.abs(x - y)),
                     F.zip_with("b_a", "b_b", lambda x, y: F.abs(x - y)))
    max_diff = F.when(same, F.coalesce(F.array_max(diffs), F.lit(0.0)))
    return both.select(F.col("layer").cast("int").alias("layer"), same.alias("same_shape"),
                       max_diff.alias("max_abs_diff"),
                       (~same | (max_diff > 0)).alias("changed"))
