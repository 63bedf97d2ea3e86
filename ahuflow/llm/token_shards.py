"""Token ids of a corpus in one long sequence, with compact document boundaries.

Documents are stored in ascending order of their ids in Parquet files.  A row is a shard:
the token ids of consecutive documents as one little-endian array, and the document ends
and document ids as Elias-Fano sequences, which need about two bits and the logarithm of
the mean document length for each document instead of a 64-bit table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ahuflow.llm.whitespace import SPACE

SHARD_TOKENS = 1 << 21
#: Pieces of text whose ids a worker keeps at hand.
MEMO = 400_000
#: Bits between two stored ranks of the select structure.
STEP = 512

_SCHEMA = ("part int, start long, n_docs long, n_tokens long, width int, ids binary, end_low binary, end_high binary, "
           "end_ranks binary, null_ids long, first_id long, last_id long, id_low binary, id_high binary, id_ranks binary")


@dataclass
class EliasFano:
    """An ascending sequence of numbers from zero up, split into packed low and unary high bits."""

    size: int
    low_bits: int
    low: bytes
    high: bytes
    ranks: bytes

    @staticmethod
    def low_width(size: int, last: int) -> int:
        """Low bits per number; known from the length and the largest number, so not stored."""
        return max(0, (last // size).bit_length() - 1) if size else 0

    @classmethod
    def encode(cls, numbers: np.ndarray) -> EliasFano:
        n = len(numbers)
        width = cls.low_width(n, int(numbers[-1]) if n else 0)
        values = numbers.astype(np.uint64)
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros((int(ones[-1]) + 1 if n else 0), np.uint8)
        high[ones] = 1
        ranks = np.cumsum(np.add.reduceat(high, np.arange(0, len(high), STEP), dtype=np.uint32), dtype=np.uint32) \
            if n else np.zeros(0, np.uint32)
        return cls(n, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ranks.astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """Number ``i`` of the sequence, read from one stretch of the bits."""
        block = int(np.searchsorted(np.frombuffer(self.ranks, "<u4"), i, side="right"))
        before = int(np.frombuffer(self.ranks, "<u4", 1, 4 * (block - 1))[0]) if block else 0
        stretch = np.frombuffer(self.high, np.uint8)[block * STEP // 8:(block + 1) * STEP // 8]
        at = block * STEP + int(np.flatnonzero(np.unpackbits(stretch, bitorder="little"))[i - before])
        first = i * self.low_bits
        piece = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little")
        return (at - i) << self.low_bits | piece >> first % 8 & (1 << self.low_bits) - 1

    def numbers(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:self.size]
        high = (ones - np.arange(self.size)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.size * self.low_bits, bitorder="little")
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return high + (bits.reshape(self.size, self.low_bits) * weights).sum(axis=1, dtype=np.uint64)


class PieceEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Byte-level BPE never joins a token across the start of white space, so a text is
    encoded piece by piece and every worker keeps the ids of the pieces it has met.
    Strings of special tokens that occur in a text are ordinary text.
    """

    def __init__(self, definition: str):
        self.definition, self.memo, self.tokenizer = definition, {}, None
        self.piece = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memo": {}, "tokenizer": None}

    def prepare(self) -> np.dtype:
        """Load the tokenizer; the type that holds every id."""
        if self.tokenizer is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.encode_special_tokens = True
            self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        return self.kind

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as the bytes of a little-endian array."""
        kind, memo = self.prepare(), self.memo
        if len(memo) > MEMO:
            memo.clear()
        split = [self.piece.findall(t) for t in texts]
        new = [*set(filterfalse(memo.__contains__, chain.from_iterable(split)))]
        if new:
            fresh = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            memo.update((p, np.array(e.ids, kind).tobytes()) for p, e in zip(new, fresh))
        return [b"".join(map(memo.__getitem__, pieces)) for pieces in split]


def _shard(part: int, start: int, ids: list[int | None], tokens: list[bytes], kind: np.dtype) -> dict:
    known = np.array([i for i in ids if i is not None], np.int64)
    first = int(known[0]) if len(known) else 0
    ends = EliasFano.encode(np.cumsum([len(t) // kind.itemsize for t in tokens]))
    names = EliasFano.encode(known.astype(np.uint64) - np.array(first).astype(np.uint64))
    return {"part": part, "start": start, "n_docs": len(tokens), "n_tokens": sum(map(len, tokens)) // kind.itemsize,
            "width": kind.itemsize, "ids": b"".join(tokens), "end_low": ends.low, "end_high": ends.high,
            "end_ranks": ends.ranks, "null_ids": len(ids) - len(known), "first_id": first,
            "last_id": int(known[-1]) if len(known) else 0, "id_low": names.low,
            "id_high": names.high, "id_ranks": names.ranks}


def write(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
          end_id: int = 0) -> None:
    """Encode every text, append ``end_id`` and write the shards to ``path``, in ascending order of ids.

    Documents are range-partitioned by id, so each task writes a stretch of the whole
    sequence.  A null text is an empty one, rows without an id come first, and repeated
    rows are all written.  Other columns are ignored; no rows give no shards.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = spark.sparkContext.broadcast(PieceEncoder(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, own = TaskContext.get().partitionId(), encoder.value
        kind = own.prepare()
        end, start, size = np.array([end_id], kind).tobytes(), 0, 0
        ids: list[int | None] = []
        tokens: list[bytes] = []
        fields = pa.schema([(n, {"int": pa.int32(), "long": pa.int64()}.get(k, pa.binary()))
                            for n, k in (column.split() for column in _SCHEMA.split(","))])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                names, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                for name, encoded in zip(names, own.encode([t or "" for t in texts])):
                    ids.append(name)
                    tokens.append(encoded + end)
                    size += len(tokens[-1]) // kind.itemsize
                    if size >= SHARD_TOKENS:
                        yield pa.RecordBatch.from_pylist([_shard(part, start, ids, tokens, kind)], fields)
                        start, size, ids, tokens = start + size, 0, [], []
        if tokens:
            yield pa.RecordBatch.from_pylist([_shard(part, start, ids, tokens, kind)], fields)

    docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(run, _SCHEMA).write.parquet(path)


def read(spark, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every stored document.

    ``start`` is the position of its first token in the whole sequence and ``ids`` its
    token ids, as the bytes of a little-endian array of unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                s = batch.slice(at, 1).to_pylist()[0]
                sequence = np.frombuffer(s["ids"], f"<u{s['width']}")
                width = EliasFano.low_width(s["n_docs"], s["n_tokens"])
                ends = EliasFano(s["n_docs"], width, s["end_low"], s["end_high"], s["end_ranks"]).numbers().astype(np.int64)
                known = s["n_docs"] - s["null_ids"]
                width = EliasFano.low_width(known, s["last_id"] - s["first_id"])
                names = EliasFano(known, width, s["id_low"], s["id_high"], s["id_ranks"]).numbers()
                names = (names + np.array(s["first_id"]).astype(np.uint64)).astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                for lo in range(0, s["n_docs"], 1024):
                    cut = slice(lo, lo + 1024)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(ends[cut]), s["part"]), pa.int32()),
                        pa.array(([None] * s["null_ids"] + names.tolist())[cut], pa.int64()),
                        pa.array(starts[cut] + s["start"]), pa.array((ends - starts)[cut]),
                        pa.array([sequence[a:b].astype("<u4").tobytes() for a, b in zip(starts[cut], ends[cut])],
                                 pa.binary())], ["part", "doc_id", "within", "n_tokens", "ids"])

    shards = spark.read.schema(_SCHEMA).parquet(path)
    docs = shards.mapInArrow(run, "part int, doc_id long, within long, n_tokens long, ids binary")
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", before.alias("before"))
    return docs.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids")

