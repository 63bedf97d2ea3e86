"""Documents that contain a benchmark item, exactly or with a few edits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of benchmark text that a task searches for at once; larger benchmarks take several passes.
BLOCK_BYTES = 8 << 20


def plain(text: str | None) -> str:
    """Lower-cased text with single spaces, in which passages are compared."""
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """The item cut into one piece more than it may have errors, with the place of each.

    Each error can spoil one piece only, so one piece at least is found unchanged.
    """
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def letter_masks(item: str) -> dict[str, int]:
    """For each character, the bits of the places where the item has it."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def distance_within(masks: dict[str, int], size: int, text: str) -> int:
    """Fewest edits that turn an item into some stretch of ``text``, by Myers' bit vectors."""
    ones, last = (1 << size) - 1, 1 << size - 1
    rise, fall, score = ones, 0, size
    best = size
    for c in text:
        equal = masks.get(c, 0)
        across = (((equal & rise) + rise) ^ rise) | equal | fall
        up, down = fall | ~(across | rise) & ones, rise & across
        if up & last:
            score += 1
        elif down & last:
            score -= 1
            best = min(best, score)
        up, down = up << 1 & ones, down << 1 & ones
        vertical = equal | fall
        rise, fall = down | ~(vertical | up) & ones, up & vertical
    return best


class PassageFinder:
    """Finds a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, self.error_rate, self.search = items, error_rate, None

    def __getstate__(self) -> dict:
        return {"items": self.items, "error_rate": self.error_rate, "search": None}

    def prepare(self) -> None:
        import ahocorasick

        places: dict[str, list[tuple[int, int]]] = {}
        self.known = [(name, text, int(len(text) * self.error_rate)) for name, text in self.items]
        self.masks: dict[int, dict[str, int]] = {}
        for i, (_, text, errors) in enumerate(self.known):
            for at, piece in pieces(text, errors):
                places.setdefault(piece, []).append((i, at + len(piece)))
        self.search = ahocorasick.Automaton()
        for piece, where in places.items():
            self.search.add_word(piece, where)
        self.search.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The items that the text contains and the fewest edits of each."""
        if self.search is None:
            self.prepare()
        starts: dict[int, set[int]] = {}
        for end, where in self.search.iter(text) if len(self.search) else ():
            for i, at in where:
                starts.setdefault(i, set()).add(end + 1 - at)
        found = {}
        for i, own in starts.items():
            name, item, errors = self.known[i]
            best, done = errors + 1, None
            if item in text:
                best, own = 0, ()
            for start in sorted(own):
                # Places a few characters apart lie in one window.
                if done is not None and start <= done:
                    continue
                done = start + errors
                masks = self.masks.get(i) or self.masks.setdefault(i, letter_masks(item))
                window = text[max(0, start - errors):done + len(item) + errors]
                best = min(best, distance_within(masks, len(item), window))
            if best <= errors:
                found[name] = min(best, found.get(name, best))
        return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, read one partition after another."""
    block, size = [], 0
    for name, text in items.toLocalIterator():
        text = plain(text)
        if text:
            block.append((name, text))
            size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated(docs: DataFrame, items: DataFrame, error_rate: float = 0.08, id_col: str = "doc_id",
                 text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, distance)`` for every document and item that it contains.

    A document contains an item if some stretch of it differs in at most ``error_rate``
    of the item's characters, after lower-casing and with white space made single spaces.
    The item is cut into one piece more than that allows errors; documents are searched
    for all pieces at once and only places with a piece are compared in full.  The
    benchmark is a query set, sent to the tasks in blocks of bounded size; documents are
    read once per block and never shuffled.

    Null and empty documents contain nothing, null and empty items are in nothing, rows
    of one document id count as repeated, and other columns are ignored.
    """
    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc, item, edits) for doc, text in zip(*(c.to_pylist() for c in batch.columns)) if text
                        for item, edits in shared.value.find(plain(text)).items()]
                columns = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "distance"])
        return run

    schema, context = "doc_id long, item_id long, distance long", docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items.select(F.col(item_id_col).cast("long"), item_text_col)):
        found = found.unionByName(texts.mapInArrow(search(context.broadcast(PassageFinder(block, error_rate))), schema))
    return found
