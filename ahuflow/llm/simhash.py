"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ahuflow.llm.components import smallest_members
from ahuflow.llm.tables import stored

SEED = 42
#: Shingles that are hashed and counted at a time, so a very long text needs little memory.
RUN = 1 << 16

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    ASCII letters are lower-cased, words are split at ASCII white space, and every shingle
    counts as often as it occurs.  A text of fewer words is one shingle; null or a text
    without words has fingerprint zero.
    """
    found = _WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(_LOWER))
    if not found:
        return 0
    n, votes, digest = max(1, len(found) - words + 1), np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, RUN):
        part = found[at:min(n, at + RUN) + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)))) if len(part) >= words else [b" ".join(part)]
        hashes = np.array([digest(s, SEED) for s in shingles], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``(doc_id, bits)`` for every row; ``bits`` is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py(), words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, bits long")


def _block_keys(distance: int, spare: int) -> list[tuple[int, int]]:
    """Numbered bit masks of which any two fingerprints within ``distance`` bits share one whole.

    The 64 bits are cut into ``distance + spare`` blocks.  At most ``distance`` of them can
    differ, so at least ``spare`` blocks agree; there is a mask for each choice of those.
    """
    cuts = [64 * i // (distance + spare) for i in range(distance + spare + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, spare)]
    return [(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(masks)]


def near_fingerprints(prints: DataFrame, distance: int = 3, spare: int = 2) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct fingerprints that differ in ``distance`` bits or fewer.

    Fingerprints are joined on equal blocks and the distance is part of the join
    condition, so only true pairs leave the join.  ``spare`` blocks must agree at once:
    more of them make keys longer and groups smaller, for more keys per fingerprint.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("block"), F.col("bits").bitwiseAND(F.lit(m)).alias("part"))
                               for i, m in _block_keys(distance, spare)])).alias("key")
    keyed = prints.select("bits", keys).select("bits", "key.block", "key.part")
    x, y = keyed.alias("x"), keyed.alias("y")
    near = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= distance
    same = (F.col("x.block") == F.col("y.block")) & (F.col("x.part") == F.col("y.part"))
    return x.join(y, same & (F.col("x.bits") < F.col("y.bits")) & near) \
        .select(F.col("x.bits").alias("a"), F.col("y.bits").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    distance: int = 3) -> DataFrame:
    """One row per document: ``(doc_id, fingerprint, component_id)``.

    Documents link when their fingerprints differ in at most ``distance`` bits; the
    component is the smallest id reachable over links, itself included.  Texts are hashed
    once; documents of equal fingerprint become one class before anything is joined, so
    thousands of copies cost one row.  Null and wordless texts have fingerprint zero and
    link like any other.  Rows of a null id keep their fingerprint and get the component
    of their class, which is null if no row of the component has an id.  Repeated rows
    stay repeated; other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    classes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "classes")
    labels = smallest_members(classes.withColumnRenamed("bits", "node"),
                              near_fingerprints(classes.select("bits"), distance))
    return prints.join(labels, prints.bits == labels.node).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
