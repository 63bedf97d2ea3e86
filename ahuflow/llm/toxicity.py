"""Toxicity of texts by a linear classifier over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ahuflow.llm.tables import stored

#: Lengths of the n-grams and the number of bits of their hashed numbers.
ORDERS, BITS = (3, 4, 5), 20


def grams(text: str | None) -> np.ndarray:
    """The hashed numbers of all n-grams of the lower-cased text, repeats included."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    found, rolled = [], codes
    for order in range(2, max(ORDERS) + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) + codes[order - 1:]
        if order in ORDERS:
            found.append((rolled ^ rolled >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS))
    return np.concatenate(found)


@dataclass
class ToxicityModel:
    """A weight for each hashed n-gram; those that tell nothing have none."""

    bias: float
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic; an n-gram counts once however often it occurs."""
        own = grams(text)
        own = np.unique(own[self.weights[own] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[own].sum(dtype=np.float64), -500, 500))))


def _present(text: str | None, last: np.ndarray) -> np.ndarray:
    """The distinct n-grams of a text: of equal ones, the last writes its place over the others."""
    own = grams(text)
    places = np.arange(len(own), dtype=np.int32)
    last[own] = places
    return own[last[own] == places]


def solve(found: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, penalty: float, rounds: int = 20) -> np.ndarray:
    """Logistic regression with a squared penalty over every n-gram's ratio, where a text has it.

    One text's dual variable after another is set to its best value, which needs no more
    memory than the weights.  The last weight is the bias.
    """
    w, dual = np.zeros(len(ratio), np.float32), np.zeros(len(found))
    sizes = [float(np.square(ratio[own], dtype=np.float64).sum()) / penalty for own in found]
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(found)):
            own, sign = found[i], 1 if toxic[i] else -1
            part = ratio[own]
            margin = sign * float(w[own] @ part)
            lo, hi = 0.0, 1.0
            for _ in range(24):
                mid = (lo + hi) / 2
                lo, hi = (mid, hi) if mid < 1 / (1 + exp(min(500, margin + (mid - dual[i]) * sizes[i]))) else (lo, mid)
            step, dual[i] = lo - dual[i], lo
            w[own] += np.float32(sign * step / penalty) * part
            moved = max(moved, abs(step))
        if moved < 1e-4:
            break
    return w * ratio


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_rows: int = 20_000, shard_rows: int = 5_000, penalty: float = 1.0, errors: float = 3.0) -> ToxicityModel:
    """Train on the texts of labelled documents.

    At most ``max_rows`` labels are used, those whose ids hash lowest.  Every n-gram's
    presence in toxic and other texts gives its naive Bayes log-count ratio, brought
    ``errors`` standard errors nearer to zero, so that chance differences count nothing and
    clear ones keep most of their ratio.  Every n-gram with a ratio left is weighed by
    logistic regression: each of several shards of about ``shard_rows`` texts is solved in a
    task of its own, and their weights are averaged.  Null labels are left out, of repeated labels the highest counts, of texts
    that repeat an id one is read, and null texts are empty.  Without rows of both classes
    the model returns one smoothed share for every text.
    """
    chosen = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")) \
        .where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
                  .join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.first("label").alias("label"), F.min("text").alias("text"))
                  .repartition(12), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, last = np.zeros((2, 1 << BITS), np.int64), np.zeros(1 << BITS, np.int32)
        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns)):
                seen[int(label > 0)][_present(text, last)] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0][used]), pa.array(seen[1][used])],
                                         ["gram", "clean", "toxic"])

    toxic, total = rows.agg(F.coalesce(F.sum(F.when(F.col("label") > 0, 1).otherwise(0)), F.lit(0)), F.count("*")).first()
    clean = total - toxic
    if not toxic or not clean:
        return ToxicityModel(float(np.log((toxic + 0.5) / (clean + 1.5))), np.zeros(1 << BITS, np.float32))
    raw = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    ratio_left = F.signum(raw) * F.greatest(F.abs(raw) - errors * error, F.lit(0.0))
    known = rows.select("label", "text").mapInArrow(count, "gram long, clean long, toxic long").groupBy("gram") \
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")) \
        .select(F.col("gram").cast("int").alias("gram"), ratio_left.cast("float").alias("ratio")) \
        .where("ratio <> 0").toPandas()
    # One more feature, which every text has, for the bias.
    ratio = np.zeros((1 << BITS) + 1, np.float32)
    ratio[known["gram"]], ratio[-1] = known["ratio"], 1
    shared = docs.sparkSession.sparkContext.broadcast(ratio)
    shards = -(-total // shard_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros(1 << BITS, np.int32)
        for batch in batches:
            present = (_present(text, last) for text in batch.column(2).to_pylist())
            found = [own[shared.value[own] != 0].astype("<i4").tobytes() for own in present]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], ["shard", "label", "found"])

    def train(shard: pd.DataFrame) -> pd.DataFrame:
        found = [np.append(np.frombuffer(own, "<i4"), np.int32(1 << BITS)) for own in shard["found"]]
        solved = solve(found, shard["label"].to_numpy() > 0, shared.value, penalty)
        used = np.flatnonzero(solved)
        return pd.DataFrame({"gram": used.astype(np.int32), "weight": solved[used]})

    mean = rows.select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), "label", "text") \
        .mapInArrow(describe, "shard long, label int, found binary").groupBy("shard") \
        .applyInPandas(train, "gram int, weight float").groupBy("gram") \
        .agg((F.sum("weight") / shards).cast("float").alias("weight")).toPandas()
    solved = np.zeros(len(ratio), np.float32)
    solved[mean["gram"]] = mean["weight"]
    return ToxicityModel(float(solved[-1]), solved[:-1])


def scored(text: Column | str, model: ToxicityModel) -> Column:
    """The score of a text column as a column, so that a table can be filtered in one pass."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return run(text)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row, from 0 to 1.

    Whole texts are read.  Null and empty texts have no n-gram and get the score of the
    bias alone; repeated rows stay repeated and other columns are ignored.
    """
    return docs.select(F.col(id_col).alias("doc_id"), scored(text_col, model).alias("score"))
