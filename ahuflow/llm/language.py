"""Language of texts by how few phrases of each language they are made of."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a text that are parsed on their own, so many stretches are parsed side by side.
STRETCH = 512


def automaton(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The suffix automaton of ``text``: a transition table and the column of each byte.

    A path from state 1 spells a substring of the text, and each substring has one.
    State 0 means that there is none; bytes that the text lacks share column 0.
    """
    column = np.zeros(256, np.uint8)
    column[[*set(text)]] = np.arange(1, len(set(text)) + 1)
    following: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for c in column[np.frombuffer(text, np.uint8)].tolist():
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(1)
        at, last = last, new
        while at and c not in following[at]:
            following[at][c] = new
            at = link[at]
        if at:
            onto = following[at][c]
            if length[at] + 1 == length[onto]:
                link[new] = onto
            else:
                copy = len(following)
                following.append(dict(following[onto]))
                length.append(length[at] + 1)
                link.append(link[onto])
                while at and following[at].get(c) == onto:
                    following[at][c] = copy
                    at = link[at]
                link[onto] = link[new] = copy
    table = np.zeros((len(following), int(column.max()) + 1), np.int32)
    for state, edges in enumerate(following):
        for c, onto in edges.items():
            table[state, c] = onto
    return table, column


def phrases(stretches: np.ndarray, sizes: np.ndarray, table: np.ndarray, column: np.ndarray) -> np.ndarray:
    """How many phrases each row of bytes falls into; longest rows first.

    A phrase is the longest match with the language's text from where the last one
    ended.  A byte that the language lacks is a phrase of its own.
    """
    width, flat = table.shape[1], table.ravel()
    state = np.zeros(len(stretches), np.int32)
    count = np.zeros(len(stretches), np.int32)
    coded = column[stretches.T]
    left = np.searchsorted(-sizes, -np.arange(stretches.shape[1]), side="left")
    for i, n in enumerate(left.tolist()):
        if not n:
            break
        c = coded[i, :n]
        onto = flat[state[:n] * width + c]
        ended = np.flatnonzero(onto == 0)
        onto[ended] = table[1][c[ended]]
        count[ended] += 1
        state[:n] = onto
    return count


class LanguageModel:
    """Sample texts per language; their automata are built where they are used."""

    def __init__(self, samples: dict[str, bytes]):
        self.samples, self.automata = samples, None

    def __getstate__(self) -> dict:
        return {"samples": self.samples, "automata": None}

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text and how much better it fits than the next best, 0 to 1."""
        if self.automata is None:
            self.automata = {name: automaton(text) for name, text in self.samples.items()}
        coded = [clean(t) for t in texts]
        pieces = [-(-len(t) // STRETCH) for t in coded]
        owner = np.repeat(np.arange(len(coded)), pieces)
        raw = np.frombuffer(b"".join(t.ljust(n * STRETCH, b" ") for t, n in zip(coded, pieces)), np.uint8)
        first = np.cumsum([0, *pieces[:-1]]) if pieces else np.zeros(0, int)
        sizes = np.minimum(STRETCH, np.repeat([len(t) for t in coded], pieces) - STRETCH * (np.arange(len(owner)) - first[owner]))
        order = np.argsort(-sizes, kind="stable")
        stretches, sizes, owner = raw.reshape(-1, STRETCH)[order], sizes[order], owner[order]
        names = [*self.automata]
        rates = np.stack([np.bincount(owner, phrases(stretches, sizes, *self.automata[n]), len(texts)) for n in names])
        # A phrase is a place in the sample, so it costs the logarithm of the sample's length.
        rates *= np.log2([[1 + len(self.samples[n])] for n in names])
        best = rates.argmin(axis=0)
        lowest, second = np.sort(np.concatenate([rates, np.full((1, len(texts)), np.inf)]), axis=0)[:2]
        with np.errstate(divide="ignore", invalid="ignore"):
            score = np.where(np.isinf(second), 1.0, 1 - lowest / np.maximum(second, 1))
        return [names[i] for i in best], np.clip(score, 0, 1).tolist()


#: ASCII characters other than letters become spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def clean(text: str) -> bytes:
    """The lower-cased words with single spaces, as UTF-8."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 256,
        sample_bytes: int = 65_536) -> LanguageModel:
    """Choose sample texts for each language that ``docs`` names.

    Up to ``rows_per_language`` documents of each language are read, spread evenly by the
    hash of their ids, and give ``sample_bytes`` in equal shares of whole sentences, also
    chosen by hash.  Sentences of several languages, such as licences and other set
    phrases, tell nothing about a language and are left out.  Rows without a language, an
    id or a letter teach nothing.
    """
    known = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("doc_id is not null and lang is not null").where(F.col("text").rlike(r"\p{L}"))
    mixed = F.xxhash64("doc_id")
    chosen = known.groupBy("lang", F.pmod(mixed, F.lit(rows_per_language)).alias("slot")) \
        .agg(F.min_by("doc_id", mixed).alias("doc_id")).select("lang", "doc_id")
    sentence = F.trim(F.regexp_replace(F.lower("sentence"), r"[^\p{L}\p{M}]+", " "))
    sentences = known.join(F.broadcast(chosen), ["lang", "doc_id"]) \
        .select("lang", "doc_id", F.explode(F.split("text", r"[.!?|\n]+")).alias("sentence")) \
        .select("lang", "doc_id", sentence.alias("sentence")).where("sentence <> ''").distinct()
    own = sentences.groupBy("sentence").agg(F.min("lang").alias("lang"), F.max("lang").alias("last"), F.collect_set("doc_id").alias("ids")) \
        .where("lang = last").select("lang", "sentence", F.explode("ids").alias("doc_id"))
    share = F.floor(F.lit(sample_bytes) / F.count_distinct("doc_id"))
    shares = chosen.groupBy("lang").agg(share.alias("share"))
    order = Window.partitionBy("lang", "doc_id").orderBy(F.xxhash64("sentence"), "sentence")
    before = F.sum(F.octet_length("sentence") + 1).over(order) - F.octet_length("sentence") - 1
    taken = own.withColumn("before", before).join(F.broadcast(shares), "lang").where("before < share") \
        .select("lang", "doc_id", F.expr("left(sentence, int(share - before))").alias("sentence"))
    samples: dict[str, list[bytes]] = {}
    for lang, text in taken.orderBy("lang", mixed, F.xxhash64("sentence"), "sentence").select("lang", "sentence").collect():
        samples.setdefault(lang, []).append(clean(text))
    return LanguageModel({lang: b" ".join(texts) for lang, texts in samples.items()})


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row.

    The whole text is parsed into longest matches with each language's sample; the
    language whose phrases cost the fewest bits wins, ties going to the first name in
    order.  Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if the model knows no language.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = part.column(1).to_pylist()
                lettered = [i for i, t in enumerate(texts) if shared.value.samples and t and any(map(str.isalpha, t))]
                names, scores = ["und"] * len(texts), [0.0] * len(texts)
                if lettered:
                    for i, name, score in zip(lettered, *shared.value.predict([texts[i] for i in lettered])):
                        names[i], scores[i] = name, score
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()),
                                                  pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, lang_pred string, score double")
