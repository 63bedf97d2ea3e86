"""Secrets in texts, in the open and under layers of encoding."""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import string
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: Size of the pieces in which packed data is unfolded and searched, so a layer may be larger than memory.
PIECE = 4 << 20
#: Characters that a piece repeats of the one before; an encoded stretch at its end is repeated from its start.
OVERLAP = 1 << 12
#: Longest encoded stretch that is kept whole between pieces.
STRETCH = 64 << 20

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Runs of escaped bytes and UTF-16 units, and single characters by number.
_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\x[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+"
                     r"|\\u\{(?P<brace>[0-9A-Fa-f]{1,6})\}|&#(?:(?P<ten>[0-9]{1,7})|[xX](?P<six>[0-9A-Fa-f]{1,6}));?")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 over several lines, indented or not; the last line may be short.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]{16,}+)*+"
                      r"(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)?+={0,2}")
#: What the start of an encoded stretch at the end of a text looks like from behind.
_UNFINISHED = re.compile(r"(?:[A-Za-z0-9+/=_%\\{}&#;-]++|\0(?!\0)|[ \t]*+\n\r?[ \t]*+)*+")
_UTF16 = re.compile(r"(?:[\x01-\x7f]\0){6,}")
_PRINTABLE = string.printable.encode() + b"\0"
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")

Span = tuple[str, int, int]


def open_secrets(text: str) -> list[Span]:
    """``(kind, start, end)`` of the secrets that stand in the text as it is."""
    found: list[Span] = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _unescape(text: str) -> tuple[str, list[int]] | None:
    """The text without URL, Unicode and character escapes, and where each character and the end came from.

    A byte or unit that is no text becomes one character of its own, so it hides nothing around it.
    """
    parts, origin, done = [], [], 0
    for m in _ESCAPE.finditer(text):
        raw, number = m[0], m["brace"] or m["six"]
        if number or m["ten"]:
            code = int(number, 16) if number else int(m["ten"])
            if code > 0x10FFFF:
                continue
            plain, widths = chr(code), [len(raw)]
        elif raw.startswith("\\u"):
            units = b"".join(int(u, 16).to_bytes(2, "little") for u in raw.split("\\u")[1:])
            plain = units.decode("utf-16-le", "surrogatepass")
            widths = [6 * (1 + (ord(c) > 0xFFFF)) for c in plain]
        else:
            size = 3 if raw[0] == "%" else 4
            plain = bytes.fromhex(raw.replace("%", "").replace("\\x", "")).decode("utf-8", "surrogateescape")
            widths = [size * len(c.encode("utf-8", "surrogateescape")) for c in plain]
        parts += [text[done:m.start()], plain]
        origin += range(done, m.start())
        at = m.start()
        for width in widths:
            origin.append(at)
            at += width
        done = m.end()
    if not parts:
        return None
    return "".join(parts) + text[done:], [*origin, *range(done, len(text) + 1)]


def _decompressor(data: bytes):
    """What opens the gzip, zlib, bzip2 or xz data that starts here, or nothing if it is none."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2], "big") % 31 == 0:
        return zlib.decompressobj(47)
    return bz2.BZ2Decompressor() if data[:3] == b"BZh" else lzma.LZMADecompressor() if data[:6] == b"\xfd7zXZ\x00" else None


def _unfold(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of all compressed members in a row, then the data that follows them as it is."""
    data = b""
    while True:
        while len(data) < 6 and (more := next(chunks, b"")):
            data += more
        member, fed, shown = _decompressor(data), data, False
        while member and not member.eof:
            try:
                plain = member.decompress(data, PIECE)
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                member = None
                break
            if plain:
                yield plain
                fed, shown = b"", True
            data = getattr(member, "unconsumed_tail", b"")
            if len(plain) < PIECE and not member.eof:
                data = next(chunks, b"")
                if not data:
                    return
                fed += b"" if shown else data
        if member is None:
            # Text may begin like compressed data; what has shown nothing is passed on.
            if fed:
                yield fed
            yield from chunks
            return
        data = member.unused_data


def _head(chunks: Iterator[bytes]) -> tuple[bytes, Iterator[bytes]]:
    """The first piece of the data, and the rest."""
    parts, size = [], 0
    for chunk in chunks:
        parts.append(chunk)
        size += len(chunk)
        if size >= PIECE:
            return b"".join(parts), chunks
    return b"".join(parts), iter(())


def _is_text(data: bytes, strict: bool) -> bool:
    try:
        data.decode()
        return True
    except UnicodeDecodeError:
        return not strict and 4 * len(data.translate(None, _PRINTABLE)) <= len(data)


def _pieces(chunks: Iterator[bytes]) -> Iterator[str]:
    """The data as texts that overlap, so that each secret and encoded stretch is whole in one.

    All that is sought is ASCII, so any text is read byte by byte; UTF-16 loses its zero bytes.
    """
    def readable(text: str) -> str:
        return _UTF16.sub(lambda m: m[0].replace("\0", ""), text) if "\0" in text else text

    text = ""
    for chunk in chunks:
        text += chunk.decode("latin-1")
        if len(text) >= PIECE:
            again = max(OVERLAP, _UNFINISHED.match(text[::-1]).end())
            if again <= len(text) // 2 or len(text) >= STRETCH:
                yield readable(text)
                text = text[-again if again <= len(text) // 2 else -OVERLAP:]
    yield readable(text)


def _opened(code: str, strict: bool = False) -> Iterator[str] | None:
    """The text that base64 holds, compressed any number of times or not at all, in pieces.

    Compressed data is always read; other data only if it is text, in UTF-8 if ``strict``.
    """
    code = code.rstrip("=").replace("-", "+").replace("_", "/")
    if len(code) % 4 == 1:
        return None
    try:
        head = base64.b64decode(code + "=" * (-len(code) % 4))
    except binascii.Error:
        return None
    packed, rest, met = head, iter(()), set()
    # Data that unfolds to itself ends when its beginning comes back.
    while _decompressor(head) and (mark := hashlib.sha256(head).digest()) not in met:
        met.add(mark)
        head, rest = _head(_unfold(chain([head], rest)))
    return _pieces(chain([head], rest)) if head != packed or _is_text(head, strict) else None


def _joined(text: str, lines: list[tuple[int, int]]) -> Iterator[tuple[str, int, int]]:
    """What wrapped base64 holds, where a word before or after it may look like one of its lines."""
    def opened(first: int, last: int) -> tuple[Iterator[str], int, int] | None:
        if last - first < 2:
            return None
        plain = _opened("".join(text[a:b] for a, b in lines[first:last]), strict)
        return None if plain is None else (plain, lines[first][0], lines[last - 1][1])

    n = len(lines)
    ways = ((0, n), (0, n - 1), (1, n), (1, n - 1))
    for strict in (True, False):
        for way in ways:
            if found := opened(*way):
                yield from ((plain, *found[1:]) for plain in found[0])
                return
    # Other data stands next to it: lines of one width and a shorter last one belong together.
    at = 0
    while at < n:
        width, end = lines[at][1] - lines[at][0], at + 1
        while end < n and lines[end][1] - lines[end][0] == width:
            end += 1
        shorter = end < n and lines[end][1] - lines[end][0] < width
        if found := shorter and opened(at, end + 1) or opened(at, end):
            yield from ((plain, *found[1:]) for plain in found[0])
        at = end


def _packed(text: str) -> Iterator[tuple[str, int, int]]:
    """Texts that base64 holds, each line by itself and wrapped lines as one."""
    for m in _BASE64.finditer(text):
        for plain in _opened(m[0]) or ():
            yield plain, *m.span()
    if "\n" in text:
        for m in _WRAPPED.finditer(text):
            if "\n" in m[0]:
                yield from _joined(text, [line.span() for line in _LINE.finditer(text, *m.span())])


def secrets(text: str | None) -> list[Span]:
    """All secrets of a text, those under encodings included, in order and without repeats.

    Every layer is searched, then its escapes and base64 stretches are opened and become
    layers themselves, until nothing new comes to light.  A layer that was met before is
    left alone, so data that unfolds to itself ends.  Spans are places in the outer text:
    an escaped secret keeps its own, one from packed data has that of the data, over all
    its lines where it is wrapped.
    """
    text = text or ""
    found: set[Span] = set()

    def outer(start: int, end: int, origin: list[int] | None, whole: tuple[int, int] | None) -> tuple[int, int]:
        return whole or ((origin[start], origin[end]) if origin else (start, end))

    def inner(layer: str, *place) -> Iterator[tuple]:
        return ((plain, None, outer(a, b, *place)) for plain, a, b in _packed(layer))

    # Layers are opened one at a time, so no more than a piece of each depth is in memory.
    work = [iter([(text, None, None)])]
    met = set()
    while work:
        layer, origin, whole = next(work[-1], (None, None, None))
        if layer is None:
            work.pop()
            continue
        mark = (whole, hashlib.sha256(layer.encode("utf-8", "surrogatepass")).digest()) if origin or whole else whole
        if mark in met:
            continue
        met.add(mark)

        found.update((kind, *outer(a, b, origin, whole)) for kind, a, b in open_secrets(layer))
        plain = _unescape(layer) if any(mark in layer for mark in ("%", "\\u", "\\x", "&#")) else None
        if plain:
            work.append(iter([(plain[0], None if whole else [origin[i] for i in plain[1]] if origin else plain[1], whole)]))
        work.append(inner(layer, origin, whole))
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, open, spans)`` for every row: arrays of ``(kind, start, end)`` in code points.

    ``open`` holds the secrets in the text as it is, ``spans`` also those under encodings.
    Whole texts are read, however long.  Null and empty texts have none; repeated rows stay
    repeated, other columns are ignored and an empty table gives an empty result.
    """
    fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rows(spans: list[list[Span]]) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in spans], fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, every = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                plain.append(sorted(open_secrets(text), key=_order))
                every.append(secrets(text))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows(plain), rows(every)], ["doc_id", "open", "spans"])

    kind = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, f"doc_id long, open {kind}, spans {kind}")
