"""Near-duplicate embeddings by spherical-cap filters."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ahuflow.llm.components import smallest_members
from ahuflow.llm.tables import stored

#: Code words per block beyond which a further block is used.
BLOCK_WORDS = 128
#: Rows of one filter that one task compares with as many others; larger filters are cut into tiles.
TILE = 1024


class CapFilters:
    """Random filter directions with product structure, over unit vectors of one length.

    A direction of a code joins one code word from each block of coordinates, so a few
    hundred code words stand for millions of directions.  The height of a vector's cap
    adapts to the vector: it passes exactly the ``caps`` directions of each code that are
    closest to it, so no vector is left without filters.  They are listed block by block,
    keeping only the best partial sums, since the best sums are made of those alone.
    """

    def __init__(self, dim: int, filters: float, codes: int, caps: int, seed: int):
        """``filters`` is about the number of directions in each code."""
        blocks = min(dim, max(2, math.ceil(math.log(max(filters, 2), BLOCK_WORDS))))
        self.words, self.caps = max(2, math.ceil(filters ** (1 / blocks))), caps
        self.cuts = [dim * i // blocks for i in range(blocks + 1)]
        self.codes = []
        for code in range(codes):
            rng = np.random.default_rng([seed, dim, code])
            turn = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
            words = [rng.standard_normal((self.words, hi - lo)) for lo, hi in zip(self.cuts, self.cuts[1:])]
            self.codes.append((turn, [w / np.linalg.norm(w, axis=1, keepdims=True) for w in words]))

    def passed(self, unit: np.ndarray) -> np.ndarray:
        """The numbers of the filters that each row passes, one row of numbers per vector."""
        found = []
        for i, (turn, blocks) in enumerate(self.codes):
            turned = unit @ turn
            number, total = np.full((len(unit), 1), i), np.zeros((len(unit), 1))
            for lo, hi, words in zip(self.cuts, self.cuts[1:], blocks):
                scores = turned[:, lo:hi] @ words.T
                total = (total[:, :, None] + scores[:, None]).reshape(len(unit), -1)
                number = (number[:, :, None] * self.words + np.arange(self.words)).reshape(len(unit), -1)
                keep = min(self.caps, total.shape[1])
                best = np.argpartition(-total, keep - 1, axis=1)[:, :keep]
                total, number = np.take_along_axis(total, best, 1), np.take_along_axis(number, best, 1)
            found.append(number)
        return np.concatenate(found, axis=1)


def codes_for(filters: float) -> int:
    """How many codes keep missed links rare.

    The more filters a code has, the fewer of them a close pair shares, so each tenfold
    number of filters beyond a third of a million needs four more codes.
    """
    return 8 + math.ceil(4 * max(0.0, math.log10(filters) - 5.5))


def _unit(flat: np.ndarray, rows: int) -> np.ndarray:
    x = flat.reshape(rows, -1).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _filtered(classes: DataFrame, filters: float, codes: int, caps: int, seed: int, kind: str) -> DataFrame:
    """A row for each class and filter it passes, with the vector and all its filters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, CapFilters] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                vectors = part.column(2).to_pylist()
                sizes = np.array([len(v) for v in vectors])
                for dim in np.unique(sizes).tolist():
                    own = np.flatnonzero(sizes == dim)
                    x = np.array([vectors[i] for i in own], np.float64)
                    if dim not in made:
                        made[dim] = CapFilters(dim, filters, codes, caps, seed)
                    passed = made[dim].passed(_unit(x, len(own)))
                    each = np.repeat(np.arange(len(own)), passed.shape[1])
                    raw, lists = [v.tobytes() for v in x.astype(kind)], [f.tobytes() for f in passed]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(each), dim), pa.int32()), pa.array(passed.ravel(), pa.int64()),
                        part.column(0).take(pa.array(own[each])), part.column(1).take(pa.array(own[each])),
                        pa.array([raw[i] for i in each], pa.binary()), pa.array([lists[i] for i in each], pa.binary()),
                    ], ["dim", "filter", "node", "copies", "vector", "filters"])

    return classes.select("node", "copies", "embedding").mapInArrow(
        run, "dim int, filter long, node long, copies long, vector binary, filters binary")


def _tiled(rows: DataFrame) -> DataFrame:
    """Filters of many rows cut into stripes; every pair of stripes is a tile of its own."""
    large = rows.groupBy("dim", "filter").count().where(F.col("count") > TILE) \
        .select("dim", "filter", F.ceil(F.col("count") / TILE).cast("int").alias("stripes"))
    stripe = F.pmod(F.xxhash64("node"), F.col("stripes")).cast("int")
    return rows.join(stored(large, "large-filters"), ["dim", "filter"], "left") \
        .withColumn("stripes", F.coalesce("stripes", F.lit(1))).withColumn("stripe", stripe) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("stripes") - 1))) \
        .withColumns({"low": F.least("stripe", "other"), "high": F.greatest("stripe", "other")}) \
        .drop("stripes", "other")


def _links_in_filter(cosine: float, kind: str):
    """The links between the rows of one tile that no lower filter has shown already."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        node, copies = (rows.column(c).to_numpy() for c in ("node", "copies"))
        stripe, x = rows.column("stripe").to_numpy(), np.frombuffer(b"".join(rows.column("vector").to_pylist()), kind)
        x, across = _unit(x, len(node)), key[2].as_py() != key[3].as_py()
        pairs = []
        for at in range(0, len(node), TILE):
            near = x[at:at + TILE] @ x.T >= cosine
            if across:
                near &= stripe[at:at + TILE, None] != stripe
            a, b = np.nonzero(near)
            pairs.append(np.stack([a + at, b])[:, a + at != b])
        a, b = np.concatenate(pairs, axis=1)
        used, a = np.unique(a, return_inverse=True)
        b = np.searchsorted(used, b)
        passed = [np.frombuffer(f, np.int64) for f in rows.column("filters").take(pa.array(used)).to_pylist()]
        owner = np.repeat(np.arange(len(used)), [len(f) for f in passed])
        passed = np.concatenate([*passed, np.zeros(0, np.int64)])
        lower = passed < key[1].as_py()
        _, column, shared = np.unique(passed[lower], return_inverse=True, return_counts=True)
        often = np.cumsum(shared > 1) - 1
        keep = (shared > 1)[column]
        has = np.zeros((len(used), int((shared > 1).sum())), np.float32)
        has[owner[lower][keep], often[column[keep]]] = 1
        new = np.ones(len(a), bool)
        for at in range(0, len(used), TILE):
            mine = slice(*np.searchsorted(a, [at, at + TILE]))
            new[mine] = (has[at:at + TILE] @ has.T)[a[mine] - at, b[mine]] == 0
        a, b = a[new], b[new]
        label = node[used]
        while len(a):
            least = label.copy()
            np.minimum.at(least, a, label[b])
            if (least == label).all():
                break
            label = least
        links = np.bincount(a, copies[used][b], len(used)).astype(np.int64)
        found = links > 0
        return pa.table({"node": node[used][found], "links": links[found], "mate": label[found]})

    return run


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
                    codes: int | None = None, caps: int = 3, rows_per_filter: int = 256, seed: int = 7) -> DataFrame:
    """One row per vector: ``(vec_id, n_links, component_id, kept)``.

    Vectors link when their cosine is ``cosine`` or more, in double precision.  Each
    passes ``caps`` filters of each of ``codes`` random codes, and vectors that share a
    filter are compared.  Without ``codes`` their number follows that of the filters, so that
    at a cosine of 0.95 a missed link is rarer than one in ten thousand at any size.  The number of filters follows the
    number of rows, which keeps about ``rows_per_filter`` in each and the work in
    proportion to the input.  Equal vectors are one class from the start, a link is
    counted in the first filter that shows it, and only counts and components leave a
    task, never pairs.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id
    reachable and ``kept`` marks the row that has it.  Vectors that are null, empty or
    zero or hold a null or non-finite value link with nothing, and so do vectors of
    different length with one another.  Repeated rows count as copies; other columns are
    ignored.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding"))
    if dict(rows.dtypes)["embedding"] != "array<float>":
        rows = rows.withColumn("embedding", F.col("embedding").cast("array<double>"))
    usable = F.coalesce(F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
                               " and exists(embedding, x -> x <> 0)"), F.lit(False))
    classes = stored(rows.where(usable).groupBy("embedding")
                     .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                     .withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    filters = max(1, classes.count()) * caps / rows_per_filter
    kind = "<f4" if dict(classes.dtypes)["embedding"] == "array<float>" else "<f8"
    tiles = _tiled(stored(_filtered(classes, filters, codes or codes_for(filters), caps, seed, kind), "filters"))
    found = stored(tiles.groupBy("dim", "filter", "low", "high").applyInArrow(
        _links_in_filter(cosine, kind), "node long, links long, mate long"), "links")
    labels = smallest_members(classes.select("node", "first_id"), found.select(F.col("node").alias("a"),
                                                                               F.col("mate").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = stored(classes.join(labels, "node").join(counts, "node", "left").select(
        "embedding", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "vectors")
    linked = rows.where(usable).join(known, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                       F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
