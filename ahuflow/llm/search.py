"""Ranked lexical search of many queries over all documents, with terms dealt to owners.

Each owner keeps the postings of its terms.  A bundle, the query with the scores that
documents have so far, passes through the owners one after another; each adds what its
terms are worth, and the last leaves the final scores to choose from.  Owners of rare terms
come first, so that few documents are still able to reach the best ones when the common
terms are added.  Scores are integers: the same rows give the same ranks everywhere.

Postings and bundles are cut into blocks of documents, so no task holds a term's whole list.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ahuflow.llm.tables import stored
from ahuflow.session import fresh_dir

#: Documents and postings of a block at most, and queries that one task carries at a time.
BLOCK, POSTINGS, QUERIES = 1 << 16, 1 << 23, 2048
#: The number of term owners; each next one has terms in four times as many documents.
OWNERS = 4
#: Places of the filter that tells terms of the queries from others, in bits.
SLOTS = 1 << 22
#: What a term occurring without end in a document is worth, as a factor of its weight.
MOST = 1_000_000

#: ASCII letters in lower case, digits and all bytes above 127 stay; other bytes become spaces.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters and digits and of all other characters above 127."""
    return (text or "").encode("utf-8", "replace").translate(_WORDS).split()


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(query, term, repeats)`` of texts given as ``(query, text)``."""
    for batch in batches:
        rows = [(q, t, n) for q, text in zip(*(c.to_pylist() for c in batch.columns)) for t, n in Counter(terms(text)).items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.int64()))],
                                         ["query", "term", "repeats"])


def _wanted(asked: DataFrame) -> np.ndarray:
    """One byte per slot, set where a term of the queries falls: half a megabyte from Spark, however many terms there are."""
    slot = F.crc32("term") % SLOTS + 1
    found = asked.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((SLOTS >> 15, 1 << 12), np.uint8)
    for bucket, own in found.collect():
        bits[bucket - 1] = np.frombuffer(own, np.uint8)
    return bits.ravel()


INDEX = "block long, term binary, places binary, counts binary, sizes binary, ids array<long>, docs long, words long"


def index(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """Postings of the asked terms by blocks of documents.

    A block has a row for each such term, with places in the block, occurrences and document
    lengths, and one row without a term, with its ids, its documents that have terms and
    their total length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_wanted(asked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value, bitorder="little").tobytes()
        block = TaskContext.get().partitionId() << 32

        def fresh():
            return [], [], defaultdict(lambda: (array("H"), array("I"), array("I")))

        def closed() -> pa.RecordBatch:
            none = [None] * len(found)
            columns = [[block] * (len(found) + 1), [*found, None], *([*(p[i].tobytes() for p in found.values()), None] for i in range(3)),
                       [*none, ids], [*none, sum(map(bool, sizes))], [*none, sum(sizes)]]
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in INDEX.split(", ")])

        ids, sizes, found = fresh()
        postings = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    own = terms(text)
                    for term, count in Counter(own).items():
                        if wanted[zlib.crc32(term) % SLOTS]:
                            places, counts, lengths = found[term]
                            places.append(len(ids))
                            counts.append(count)
                            lengths.append(len(own))
                            postings += 1
                    ids.append(doc_id)
                    sizes.append(len(own))
                    if len(ids) == BLOCK or postings >= POSTINGS:
                        yield closed()
                        ids, sizes, found = fresh()
                        block, postings = block + 1, 0
        if ids:
            yield closed()

    return docs.mapInArrow(run, INDEX)


BUNDLE = "block long, part int, query long, terms array<struct<owner:int,term:binary,weight:long>>, places binary, scores binary"


def _visit(bundles: DataFrame, postings: DataFrame, owner: int, documents: int, words: int, top: int) -> DataFrame:
    """Bundles after one owner added its terms' worth to the scores they carry.

    A document leaves a bundle once ``top`` others of its block are ahead by more than all
    remaining terms can add: it can't be among the best, whatever comes.
    """
    def add(left: pa.Table, right: pa.Table) -> pa.Table:
        worth = {}
        for term, *coded in zip(*(right[c].to_pylist() for c in ("term", "places", "counts", "sizes"))):
            places, counts, sizes = (np.frombuffer(c, k) for c, k in zip(coded, ("<u2", "<u4", "<u4")))
            counts, sizes = counts.astype(np.int64), sizes.astype(np.int64)
            worth[term] = places, 1_000_000_000 * counts // (1000 * counts + 8 * (25 + 75 * sizes * documents // words))
        total, places_out, scores_out = np.zeros(BLOCK, np.int64), [], []
        for asked, places, scores in zip(*(left[c].to_pylist() for c in ("terms", "places", "scores"))):
            total[:] = 0
            total[np.frombuffer(places, "<u2")] = np.frombuffer(scores, "<i8")
            for term in asked:
                if term["owner"] == owner:
                    own, value = worth[term["term"]]
                    total[own] += term["weight"] * value
            places = np.flatnonzero(total)
            scores = total[places]
            if len(places) > top:
                ahead = np.partition(scores, -top)[-top]
                able = scores + MOST * sum(t["weight"] for t in asked if t["owner"] < owner) >= ahead
                places, scores = places[able], scores[able]
            places_out.append(places.astype("<u2").tobytes())
            scores_out.append(scores.astype("<i8").tobytes())
        return left.set_column(4, "places", pa.array(places_out, pa.binary())).set_column(5, "scores", pa.array(scores_out, pa.binary()))

    return bundles.groupBy("block", "part").cogroup(postings.groupBy("block", "part")).applyInArrow(add, BUNDLE)


def _choose(bundles: DataFrame, blocks: DataFrame, top: int) -> DataFrame:
    """The best ``top`` documents of every query and block, with their ids."""
    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query": [], "doc_id": [], "score": []}
        if left.num_rows:
            ids = right["ids"].combine_chunks().flatten()
            order = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
            for query, places, scores in zip(*(left[c].to_pylist() for c in ("query", "places", "scores"))):
                places, scores = np.frombuffer(places, "<u2"), np.frombuffer(scores, "<i8")
                chosen = np.lexsort([order[places], -scores])[:top]
                out["query"] += [query] * len(chosen)
                out["doc_id"] += ids.take(pa.array(places[chosen])).to_pylist()
                out["score"] += scores[chosen].tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    return bundles.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(best, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id",
           query_text_col: str = "text", top: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best documents of every query, all of them if fewer match.

    A term in few documents weighs more, and counts for less the longer the document and
    the more often it occurred already.  Equal scores are ranked by document id, null ids first.
    Every row is a document or a query of its own, also where rows or ids repeat; null and
    empty texts match nothing and are no documents in the statistics.  Texts of any length are
    read whole.  An empty table on either side gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    items = stored(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_id_col).alias("item_id"),
                                  F.col(query_text_col).alias("text")), "queries")
    asked = stored(items.select("query", "text").mapInArrow(_asked, "query long, term binary, repeats long"), "asked-terms")
    found = stored(index(docs.select(F.col(id_col).cast("long"), F.col(text_col)), asked), "postings")
    documents, words = found.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    parts = math.ceil(items.count() / QUERIES)

    # What a term weighs and who owns it, from the number of documents that have it.
    share = found.where("term is not null").groupBy("term").agg((F.sum(F.length("places")) / 2).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    owner = F.least(F.floor(F.log(F.lit(documents) / F.col("df")) / math.log(4)), F.lit(OWNERS - 1)).cast("int")
    owners = stored(share.join(asked.select("term").distinct(), "term", "left_semi").select("term", weight.alias("weight"), owner.alias("owner")), "owners")
    owned = found.where("term is not null").join(owners, "term").select("block", "term", "places", "counts", "sizes", "owner")
    path = fresh_dir(spark, "owned-postings")
    owned.write.partitionBy("owner").parquet(path)
    owned = spark.read.schema(owned.schema).parquet(path)

    value = F.struct("owner", "term", (F.col("weight") * F.col("repeats")).alias("weight"))
    bundles = owned.select("block", "term").join(asked.join(owners, "term").select("query", "term", value.alias("value")), "term") \
        .groupBy("block", "query").agg(F.collect_list("value").alias("terms")) \
        .select("block", F.pmod(F.hash("query"), F.lit(max(parts, 1))).alias("part"), "query", "terms",
                F.lit(b"").alias("places"), F.lit(b"").alias("scores"))
    bundles = stored(bundles, "bundles")
    for number in reversed(range(OWNERS)):
        own = owned.where(F.col("owner") == number).select(
            "block", F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))).alias("part"), "term", "places", "counts", "sizes")
        bundles = _visit(bundles, own, number, documents, words, top)
    best = _choose(bundles, found.where("term is null").select("block", "ids"), top)
    rank = F.expr("row_number() over (partition by query order by score desc, doc_id)")
    ranked = best.select("query", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)
    return ranked.join(items.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
