"""Min-max scaling with ranges that can be fitted, stored, loaded and reused.

Like Spark ML's scalers, fitting reduces the data to a handful of numbers (one minimum
and maximum per column) that the driver holds; transforming is then plain column
arithmetic with those numbers as literals, so it stays in generated code and needs no
join.  Unlike ``MinMaxScaler``, a constant column scales to 0 and the inverse exists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ahuflow.functions.columns import minmax_scale, minmax_unscale

MAX_RANGE_ROWS = 10_000

RANGE_TABLE = T.StructType([
    T.StructField("scaler_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
])


@dataclass
class Ranges:
    """Ordered ``column_name -> (min, max)`` of one scaler."""

    bounds: dict = field(default_factory=dict)

    def columns(self):
        return list(self.bounds)

    def lo(self, col):
        return self.bounds[col][0]

    def hi(self, col):
        return self.bounds[col][1]

    def only(self):
        """The single range of a one-column scaler, such as a label scaler."""
        if len(self.bounds) != 1:
            raise ValueError(f"expected one column, found {list(self.bounds)}")
        return next(iter(self.bounds.values()))

    def rows(self, scaler_name: str):
        return [(scaler_name, i, c, float(lo) if lo is not None else None, float(hi) if hi is not None else None)
                for i, (c, (lo, hi)) in enumerate(self.bounds.items())]

    @classmethod
    def from_table(cls, table: DataFrame, scaler_name: str) -> "Ranges":
        """Load one scaler from a range table.  Copies of a (scaler, position) row count once."""
        rows = (table.where(F.col("scaler_name") == scaler_name)
                .groupBy("position").agg(F.first("column_name").alias("column_name"),
                                         F.first("min_value").alias("min_value"),
                                         F.first("max_value").alias("max_value"))
                .orderBy("position").limit(MAX_RANGE_ROWS + 1).collect())
        if len(rows) > MAX_RANGE_ROWS:
            raise ValueError(f"scaler {scaler_name} has more than {MAX_RANGE_ROWS} columns")
        if not rows:
            raise KeyError(f"no ranges stored for scaler {scaler_name!r}")
        return cls({r.column_name: (r.min_value, r.max_value) for r in rows})


def to_range_table(spark: SparkSession, scalers: dict) -> DataFrame:
    """A range table with one row per (scaler, position) from ``{scaler_name: Ranges}``."""
    rows = [row for name, rng in scalers.items() for row in rng.rows(name)]
    return spark.createDataFrame(rows, RANGE_TABLE)


def minmax_fit_table(df: DataFrame, cols, keys=(), total: bool = True) -> DataFrame:
    """Minimum and maximum of each column, per key and (with ``total``) over all rows.

    Long output ``(keys..., column_name, min_value, max_value)``; the overall rows carry
    NULL keys.  The per-key aggregate is partial-then-final; the overall row is reduced
    from the per-key result, so the data is read once.  NaN must already be NULL.
    """
    keys = list(keys)
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    per_key = df.groupBy(*keys).agg(*aggs)
    parts = [per_key]
    if keys and total:
        overall_aggs = []
        for c in cols:
            overall_aggs += [F.min(f"{c}__min").alias(f"{c}__min"), F.max(f"{c}__max").alias(f"{c}__max")]
        overall = per_key.agg(*overall_aggs)
        overall = overall.select(*[F.lit(None).cast(per_key.schema[k].dataType).alias(k) for k in keys],
                                 *overall.columns)
        parts.append(overall)
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.unionByName(p)
    stack = ", ".join(f"'{c}', `{c}__min`, `{c}__max`" for c in cols)
    return wide.select(*keys, F.expr(f"stack({len(cols)}, {stack}) as (column_name, min_value, max_value)"))


def minmax_fit(df: DataFrame, cols) -> Ranges:
    """Fit one overall range per column (an action: one small aggregate reaches the driver)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    row = df.agg(*aggs).collect()[0]
    return Ranges({c: (row[f"{c}__min"], row[f"{c}__max"]) for c in cols})


def minmax_transform(df: DataFrame, ranges: Ranges, cols=None, suffix: str = "_s", mapping=None) -> DataFrame:
    """Add ``<col><suffix>`` scaled by ``ranges``, unclipped.

    ``mapping`` maps a data column to a range column when their names differ.
    """
    mapping = mapping or {}
    cols = cols or [c for c in ranges.columns() if c in df.columns]
    new = {}
    for c in cols:
        rc = mapping.get(c, c)
        new[f"{c}{suffix}"] = minmax_scale(c, ranges.lo(rc), ranges.hi(rc))
    return df.withColumns(new)


def minmax_inverse(df: DataFrame, ranges: Ranges, cols, suffix: str = "", mapping=None) -> DataFrame:
    """Return scaled columns to physical units: ``z * (max - min) + min``."""
    mapping = mapping or {}
    new = {}
    for c in cols:
        rc = mapping.get(c, c)
        new[f"{c}{suffix}"] = minmax_unscale(c, ranges.lo(rc), ranges.hi(rc))
    return df.withColumns(new)
