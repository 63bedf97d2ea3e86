"""Collocations: phrases of two to four words that occur together more than their parts would suggest.

Counts come from a weighted de Bruijn graph per language.  Its nodes are runs of three
words and its edges runs of four, which link the first three words to the last three.
Only edges are counted in the texts, and the runs that end where a piece of text ends.
What leaves a node, and the pieces that end there, give the count of its three words;
the same sum over longer runs gives pairs and words.

Two facts keep the graph small.  A phrase is never more frequent than a pair of words in
it, so pieces are cut between words whose pair is rare.  Edges that follow each other with
the same weight and no branch are one path, stored as one row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ahuflow.llm.tables import stored

#: Characters of text that a task counts together, and different words that it keeps numbers for.
RUN, KNOWN = 1 << 23, 1 << 20
#: Places of the filter for frequent pairs, in bits.  More pairs than places make it let rare pairs pass, which costs time only.
SLOTS = 1 << 26

#: A-Z in lower case; the characters at which pieces end become dots.
_PIECES = bytes(ord(".") if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256)).lower()


class Words(dict):
    """Numbers for words from 1 on, given as they are met; 0 ends a piece."""

    def __init__(self, lang: str):
        self[b"."] = 0
        self.seed, self.names, self.hashes = xxhash.xxh32_intdigest(lang), [b""], np.zeros(1, np.uint64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        return number

    def numbers(self, texts: list[str]) -> np.ndarray:
        """The numbers of all words of the texts, with 0 after every piece."""
        marked = b" . ".join([t.encode("utf-8", "replace").translate(_PIECES).replace(b".", b" . ") for t in texts] + [b""])
        found = np.fromiter(map(self.__getitem__, marked.split()), np.int64)
        new = [xxhash.xxh64_intdigest(name, self.seed) for name in self.names[len(self.hashes):]]
        self.hashes = np.concatenate([self.hashes, np.array(new, np.uint64)])
        return found

    def pairs(self, numbers: np.ndarray) -> np.ndarray:
        """A number for each word with the one after it, the same in every task."""
        own = self.hashes[numbers]
        return own[:-1] * np.uint64(0x9E3779B97F4A7C15) + (own[1:] ^ own[1:] >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words, np.ndarray]]:
    """The numbered words of whole texts given as ``(lang, text)``, ``RUN`` characters or one text at a time."""
    words: dict[str, Words] = {}
    waiting, size = defaultdict(list), 0

    def emptied():
        for lang, texts in waiting.items():
            if sum(map(len, words.values())) > KNOWN:
                words.clear()
            own = words.setdefault(lang, Words(lang))
            yield lang, own, own.numbers(texts)

    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            for lang, text in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                waiting[lang].append(text)
                size += len(text)
                if size > RUN:
                    yield from emptied()
                    waiting, size = defaultdict(list), 0
    yield from emptied()


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words, numbers in _runs(batches):
        inside = (numbers[:-1] > 0) & (numbers[1:] > 0)
        pairs, counts = np.unique(words.pairs(numbers)[inside], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pair", "n"])


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for every slot into which a pair of words with at least ``least`` occurrences falls."""
    slot = F.pmod("pair", F.lit(SLOTS)) + 1
    found = texts.mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least) \
        .groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((SLOTS >> 15, 1 << 12), np.uint8)
    for bucket, own in found.collect():
        bits[bucket - 1] = np.frombuffer(own, np.uint8)
    return bits.ravel()


def _tally(lang: str, names: pa.Array, columns: list[np.ndarray]) -> pa.RecordBatch:
    """Each different run of words with its number of occurrences."""
    order = np.lexsort(columns)
    columns = [c[order] for c in columns]
    first = np.ones(len(order), bool)
    first[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    starts = np.flatnonzero(first)
    words = [names.take(pa.array(c[starts])) for c in columns]
    phrase = pc.binary_join_element_wise(*words, pa.scalar(b" ")) if len(words) > 1 else words[0]
    rows = len(starts)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * rows, pa.string()), pa.array(np.full(rows, len(columns), np.int32)), phrase.cast(pa.string()),
         pa.array(np.diff(starts, append=len(order)))], ["lang", "size", "phrase", "n"])


def count_edges(texts: DataFrame, least: int) -> DataFrame:
    """``(lang, size, phrase, n)``: runs of four words, and shorter ones only where a piece ends with them.

    Pieces also end between two words whose pair occurs fewer than ``least`` times.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _runs(batches):
            slots = (words.pairs(numbers) % np.uint64(SLOTS)).astype(np.int64)
            joined = (shared.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool) & (numbers[:-1] > 0) & (numbers[1:] > 0)
            joined = np.append(joined, False)
            names = pa.array(words.names, pa.binary())
            starts = np.flatnonzero(joined[:-2] & joined[1:-1] & joined[2:])
            yield _tally(lang, names, [numbers[starts + i] for i in range(4)])
            ends = np.flatnonzero(~joined & (numbers > 0))
            for size in (1, 2, 3):
                yield _tally(lang, names, [numbers[ends - size + 1 + i] for i in range(size)])
                ends = ends[(ends >= size) & joined[ends - size]]

    return texts.mapInArrow(run, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _first(phrase: str, size: int) -> Column:
    """The first ``size`` words of a longer phrase."""
    return F.substring_index(phrase, " ", size)


def _last(phrase: str, size: int) -> Column:
    """The last ``size`` words of a longer phrase."""
    return F.substring_index(phrase, " ", -size)


def node_counts(tallies: DataFrame) -> dict[int, DataFrame]:
    """``(lang, phrase, n)`` for all runs of each size: what flows on from a run, and what ends with it."""
    counts = {4: tallies.where("size = 4").select("lang", "phrase", "n")}
    for size in (3, 2, 1):
        onward = counts[size + 1].select("lang", _first("phrase", size).alias("phrase"), "n")
        ended = tallies.where(F.col("size") == size).select("lang", "phrase", "n")
        counts[size] = stored(onward.unionByName(ended).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrase-counts")
    return counts


def compact(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(lang, phrase, n)``: the paths into which edges join where nothing branches, starts or ends.

    Two edges join at a node that has their weight itself: all that enters it leaves by one
    edge.  Each edge looks twice as far back every round, so the rounds grow with the
    logarithm of the longest path.  No path is a ring: a piece that runs into a ring starts
    at some node, which then has more occurrences than enter it.
    """
    ahead = edges.select("lang", "n", _first("phrase", 3).alias("node"), F.col("phrase").alias("edge"))
    behind = edges.select("lang", "n", _last("phrase", 3).alias("node"), F.col("phrase").alias("start"))
    inner = behind.join(nodes.select("lang", "n", F.col("phrase").alias("node")), ["lang", "n", "node"])
    at = stored(ahead.join(inner, ["lang", "n", "node"], "left").select(
        "lang", "n", "edge", F.coalesce("start", "edge").alias("start"), F.col("start").isNotNull().cast("long").alias("place")), "paths")
    while True:
        further = at.select("lang", F.col("edge").alias("start"), F.col("start").alias("before"), F.col("place").alias("more"))
        moved = stored(at.join(further, ["lang", "start"]).select(
            "lang", "n", "edge", F.col("before").alias("start"), (F.col("place") + F.col("more")).alias("place"), "more"), "paths")
        at = moved.drop("more")
        if moved.where("more > 0").isEmpty():
            break
    later = F.array_sort(F.collect_list(F.when(F.col("place") > 0, F.struct("place", _last("edge", 1).alias("word")))))
    return at.groupBy("lang", "start").agg(F.max("n").alias("n"), later.alias("later")) \
        .select("lang", F.concat_ws(" ", "start", F.col("later.word")).alias("phrase"), "n")


def _windows(paths: DataFrame, size: int, skip: int = 0) -> DataFrame:
    """All runs of ``size`` words in paths, without ``skip`` at either end."""
    words = F.split("phrase", " ", -1)
    places = F.sequence(F.lit(1 + skip), F.size("words") - size + 1 - skip)
    return paths.select("lang", "n", words.alias("words")).where(F.size("words") >= size + 2 * skip) \
        .select("lang", "n", "words", F.explode(places).alias("at")) \
        .select("lang", F.array_join(F.slice("words", F.col("at"), size), " ").alias("phrase"), "n")


def repeated_paths(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30) -> tuple[DataFrame, dict[int, DataFrame], DataFrame]:
    """The compacted paths of edges with at least ``least`` occurrences, the counts by size and the words of each language."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tallies = stored(count_edges(texts, least), "edges")
    counts = {size: found.where(F.col("n") >= least) for size, found in node_counts(tallies).items()}
    # Every word starts one run of four or ends a piece with the run that it starts.
    totals = tallies.groupBy("lang").agg(F.sum("n").alias("total"))
    return stored(compact(counts[4], counts[3]), "paths"), counts, totals


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` collocations.

    Phrases of two to four words within a piece of text, with ``a >= least`` occurrences.
    Cut in two parts with ``l`` and ``r`` occurrences a phrase scores ``2000000 * a / (l + r)``,
    rounded down; its lowest cut counts, of equal ones that with the shorter first part.
    A phrase inside a longer one with at least 80 % of its occurrences is left out.  Ties are
    ranked by occurrences, then by the phrase's bytes.  ``n`` is the language's number of words.

    A null language is ``und``.  Null and empty texts hold no words, texts of any length are
    read whole, repeated rows count each time, other columns are ignored and an empty table
    gives an empty result.
    """
    paths, counts, totals = repeated_paths(docs, text_col, lang_col, least)
    fours = _windows(paths, 4).withColumn("size", F.lit(4))
    # Three words inside a path are in a longer phrase with the same count.
    threes = counts[3].join(_windows(paths, 3, skip=1).select("lang", "phrase"), ["lang", "phrase"], "left_anti").withColumn("size", F.lit(3))
    found = stored(fours.unionByName(threes).unionByName(counts[2].withColumn("size", F.lit(2))), "candidates")

    # The most frequent phrase around another is one word longer, as no phrase is more frequent than its parts.
    around = None
    for size in (2, 3):
        for part in (_first, _last):
            own = counts[size + 1].select("lang", part("phrase", size).alias("phrase"), "n")
            around = own if around is None else around.unionByName(own)
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = found.join(around, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * n").drop("longer")

    parts = counts[1].unionByName(counts[2]).unionByName(counts[3])
    cuts = kept.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")) \
        .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")}) \
        .join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]) \
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    scored = cuts.withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)")) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # The best of 64 shares of a language first, so that no task ranks all phrases of a common language.
    ranked = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.hash("phrase"), F.lit(64)).alias("share"))
    for group in ("lang, share", "lang"):
        rank = F.expr(f"row_number() over (partition by {group} order by score desc, a desc, phrase)")
        ranked = ranked.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
