"""Quality of texts by a classifier that learns from good texts and unlabelled ones only."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of characters, as places in the counts of a text.
UPPER, LOWER, DIGIT, SPACE, STOP, SIGN = range(6)


def _kind(char: str) -> int:
    if char.isalpha():
        return UPPER if char.isupper() else LOWER
    return DIGIT if char.isdigit() else SPACE if char.isspace() else STOP if char in ".,;:'\"()-" else SIGN


#: The kind of each character up to U+FFFF; those above count as signs.
KINDS = np.array([_kind(chr(code)) for code in range(0x10000)], np.uint8)


#: How many numbers ``describe`` returns.
MEASURES = 24


def describe(text: str | None) -> np.ndarray:
    """Measures of a whole text's form, each from 0 to 1: what it is made of and how much it repeats.

    They read no vocabulary, so they hold for every language.  A null text is empty, and
    an empty text has every share 0.
    """
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = KINDS[np.minimum(codes, 0xFFFF)]
    kinds = np.where(codes > 0xFFFF, np.uint8(SIGN), kinds)
    upper, lower, digit, space, stop, sign = np.bincount(kinds, minlength=6).tolist()
    words, lines = text.split(), text.split("\n")
    size, count = max(len(codes), 1), max(len(words), 1)
    again = sum(map(str.__eq__, words, words[1:]))
    bare = len(words) - sum(map(str.isalnum, words))
    ends = int(((kinds[:-1] == SIGN) & (kinds[1:] == SPACE)).sum())
    shares = np.array([
        upper / max(upper + lower, 1), digit / size, space / size, stop / size, sign / size, ends / count, again / count, bare / count,
        len(set(words)) / count, len(set(lines)) / len(lines), min(np.log1p(len(words)) / 12, 1), min(size / count / 40, 1)])
    return np.concatenate([shares, np.sqrt(shares)])


@dataclass
class QualityModel:
    """A network with one hidden layer over the centred and scaled measures of a text."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    prior: float

    def logits(self, measures: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (measures - self.centre) / self.scale)[1]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is good."""
        if not texts:
            return np.zeros(0)
        return _sigmoid(self.logits(np.stack([describe(t) for t in texts])))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3][0]


def _train(x: np.ndarray, weigh, width: int, steps: int, seed: int = 7) -> list[np.ndarray]:
    """Adam steps over random halves of ``x``; ``weigh(rows, logits)`` gives each row's slope of the risk."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], width)), np.zeros(width), rng.normal(0, 1 / np.sqrt(width), width), np.zeros(1)]
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        rows = rng.choice(len(x), min(len(x), 4096), replace=False)
        hidden, z = _forward(layers, x[rows])
        slope = weigh(rows, z)
        back = np.outer(slope, layers[2]) * (hidden > 0)
        for i, g in enumerate([x[rows].T @ back, back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]):
            g = g + 2e-3 * layers[i]
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.999 * square[i] + 0.001 * g * g
            layers[i] -= 0.01 * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def class_prior(good: np.ndarray, unlabelled: np.ndarray, confidence: float = 0.1) -> float:
    """The share of good rows among unlabelled ones, from scores that tell the two sets apart.

    Above any threshold the unlabelled rows hold at least the prior times the share of
    good rows there, and just that where no bad row scores as high.  The smallest ratio
    over all thresholds, with an allowance for small counts, is therefore the estimate.
    """
    cuts = np.unique(good)
    above_good = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    above_all = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    slack = np.sqrt(np.log(4 / confidence) / 2 / len(good)) + np.sqrt(np.log(4 / confidence) / 2 / len(unlabelled))
    best = np.argmin((above_all + slack) / above_good)
    return float(np.clip(above_all[best] / above_good[best], 0.01, 0.99))


def learn(good: np.ndarray, unlabelled: np.ndarray, width: int = 8, steps: int = 400) -> QualityModel:
    """Fit the classifier to the measures of good and of unlabelled texts.

    First a network learns to tell one half of the two sets apart; its scores of the other
    half give the class prior.  Then a network minimises the non-negative unbiased risk: the prior times the loss of good rows as
    good, plus the loss of unlabelled rows as bad less what good rows among them add to it.
    That difference cannot be negative in truth; where a step finds it so, it climbs back.
    """
    x = np.concatenate([good, unlabelled])
    centre, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - centre) / scale
    known = np.arange(len(x)) < len(good)

    def apart(rows, z):
        own = seen[rows]
        return np.where(own, _sigmoid(z) - 1, 0) / max(own.sum(), 1) + np.where(own, 0, _sigmoid(z)) / max((~own).sum(), 1)

    half = np.random.default_rng(3).permutation(len(x)) % 2 == 0
    seen = known[half]
    first = _forward(_train(x[half], apart, width, steps // 2), x)[1]
    prior = class_prior(first[known & ~half], first[~known & ~half])

    def risk(rows, z):
        own, p = known[rows], _sigmoid(z)
        share = np.where(own, -prior / max(own.sum(), 1), 1 / max((~own).sum(), 1))
        if (share * np.logaddexp(0, z)).sum() < 0:
            return -share * p
        return share * p + np.where(own, prior / max(own.sum(), 1) * (p - 1), 0)

    return QualityModel(centre, scale, _train(x, risk, width, steps), prior)


#: A model that has nothing to learn from: every text scores one half.
BLANK = QualityModel(np.zeros(MEASURES), np.ones(MEASURES), [np.zeros((MEASURES, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 0.5)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        max_rows: int = 10_000) -> QualityModel:
    """Train on the documents that ``labels`` calls good (above zero) and on unlabelled ones.

    Labels of bad documents are not used.  At most ``max_rows`` good and ``max_rows``
    unlabelled documents are read, those whose ids hash lowest; the unlabelled ones are
    drawn from all of ``docs``, so good ones are among them as often as anywhere.  An id
    counts once.  Rows without an id and labels without a value teach nothing.  Without
    two documents in both sets every text scores one half.
    """
    def lowest(ids: DataFrame, name: str) -> DataFrame:
        return ids.select(F.col(id_col).alias("doc_id")).where("doc_id is not null").distinct() \
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", F.lit(name).alias("part"))

    good = labels.where(F.col(label_col) > 0).join(docs.select(id_col), id_col, "left_semi")
    chosen = lowest(good, "good").unionByName(lowest(docs, "unlabelled")).groupBy("doc_id").agg(F.collect_set("part").alias("parts"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = [describe(t).tobytes() for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(measures, pa.binary())], ["doc_id", "parts", "measures"])

    # At most 2 * max_rows ids are sent to the tasks, and as many rows of numbers come back.
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")
    kind = dict(docs.select(F.col(id_col).alias("doc_id")).dtypes)["doc_id"]
    rows = rows.select("doc_id", "parts", "text").mapInArrow(measure, f"doc_id {kind}, parts array<string>, measures binary") \
        .groupBy("doc_id").agg(F.first("parts").alias("parts"), F.min("measures").alias("measures")).orderBy("doc_id").collect()
    parts = [[np.frombuffer(r.measures) for r in rows if part in r.parts] for part in ("good", "unlabelled")]
    return learn(*map(np.stack, parts)) if min(map(len, parts)) > 1 else BLANK


def scored(text: Column | str, model: QualityModel) -> Column:
    """The score of a text column as a column, so that a table can be filtered in one pass."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()), dtype="float64")

    return run(text)


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row, from 0 to 1; higher is better.

    Whole texts are read, however long.  Null texts score as empty ones; repeated rows stay
    repeated, other columns are ignored and an empty table gives an empty one.
    """
    return docs.select(F.col(id_col).alias("doc_id"), scored(text_col, model).alias("score"))
