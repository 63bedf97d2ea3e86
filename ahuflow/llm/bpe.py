"""Byte-level BPE of whole texts by reduction over a tree of parts, and back."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ahuflow.llm.whitespace import SPACE

#: How text is split before its bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest part of a text that is encoded on its own, in characters; longer texts are halved.
LEAF = 1 << 8
#: Longest stretch that the library splits; its splitting fails on very long white space.
SPLIT = 1 << 15


class TreeCodec:
    """Encodes the halves of a text on their own and joins them at the seam.

    No match of the split pattern goes on from another character into white space, so the
    start of white space after a word always begins a match, whatever stands around it.
    A join therefore encodes again only the window between the nearest such places left
    and right of the seam; the tokens outside it are final.
    """

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self.start = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "start": self.start}

    @cached_property
    def table(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}

    @cached_property
    def lengths(self) -> list[int]:
        return [len(t) for t in self.tokens]

    @cached_property
    def tokens(self) -> list[bytes]:
        found = [b""] * (max(self.table.values()) + 1)
        for token, rank in self.table.items():
            found[rank] = token
        return found

    def _encoding(self, pattern: str):
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.table, special_tokens={})

    @cached_property
    def split(self):
        return self._encoding(PATTERN)

    @cached_property
    def whole(self):
        return self._encoding("(?s:.+)")

    def _at_once(self, text: str) -> list[int]:
        if len(text) <= SPLIT:
            return self.split.encode_ordinary(text)
        import regex

        return [i for m in regex.finditer(PATTERN, text) for i in self.whole.encode_ordinary(m[0])]

    def _left_window(self, text: str) -> int:
        """Where the last certain match start is, found in a growing stretch before the end."""
        width = 64
        while width < 2 * len(text):
            from_ = max(0, len(text) - width)
            last = max((m.start() for m in self.start.finditer(text, from_)), default=None)
            if last is not None:
                return last
            width *= 2
        return 0

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        lo = self._left_window(left)
        cut = self.start.search(right)
        hi = cut.start() if cut else len(right)
        drop, bytes_left = len(left_ids), len(left[lo:].encode())
        while bytes_left:
            drop -= 1
            bytes_left -= self.lengths[left_ids[drop]]
        skip, bytes_right = 0, len(right[:hi].encode())
        while bytes_right:
            bytes_right -= self.lengths[right_ids[skip]]
            skip += 1
        return left_ids[:drop] + self._at_once(left[lo:] + right[:hi]) + right_ids[skip:]

    def encode(self, text: str) -> list[int]:
        """The ids of a text, equal to those of encoding it in one go."""
        if len(text) <= LEAF:
            return self.split.encode_ordinary(text)
        left, right = text[:len(text) // 2], text[len(text) // 2:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def decode(self, ids: np.ndarray | list[int]) -> bytes:
        """The bytes that the ids stand for, joined up the tree."""
        if len(ids) <= LEAF:
            return b"".join(map(self.tokens.__getitem__, ids))
        return self.decode(ids[:len(ids) // 2]) + self.decode(ids[len(ids) // 2:])


def codec(ranks_file: str) -> TreeCodec:
    """The codec of a file of base64 tokens and their ranks."""
    with open(ranks_file, "rb") as file:
        return TreeCodec(file.read())


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` for every row: the text's token ids, without special tokens.

    Texts of any length are encoded whole, part by part.  A null text gives no ids, like an
    empty one.  Rows keep their place, repeated ones too, other columns are ignored and an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec(ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [shared.value.encode(t or "") for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter((i for own in ids for i in own), np.int32, int(ends[-1]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, flat)], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the encoded rows with the bytes of their text."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec(ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ends, flat = part.column(1).offsets.to_numpy(), part.column(1).values.to_numpy()
                text = [shared.value.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(text, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
