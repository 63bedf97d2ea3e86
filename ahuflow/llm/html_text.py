"""Visible text of web pages, laid out in blocks, lists and aligned tables."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from unicodedata import east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start on a line of their own, and the blank lines around them.
BLOCKS = dict.fromkeys(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header hgroup html legend "
    "li main nav noframes optgroup option search section summary caption".split(), 0) | dict.fromkeys(
    "blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 1)
#: Elements whose content is never shown.
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "audio", "video", "canvas", "svg",
          "datalist"}
#: Elements whose content is text up to their own end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "noembed", "noframes", "xmp"}
#: Elements that a head can hold; any other one starts the body, as text does.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a start tag closes, and the elements that it does not look beyond.
CELLS, ROWS, GROUPS = {"td", "th"}, {"tr"}, {"thead", "tbody", "tfoot", "caption", "colgroup"}
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": (CELLS | {"caption"}, {"tr"}), "th": (CELLS | {"caption"}, {"tr"}), "tr": (ROWS | CELLS | {"caption"}, set()),
} | dict.fromkeys(("thead", "tbody", "tfoot"), (GROUPS | ROWS | CELLS, set()))
#: Widest column that later cells are aligned with; wider cells push theirs to the right.
ALIGNED = 60

#: A quote opens a value right after an equals sign only; elsewhere it is a character like any other.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
#: What decides whether an element is shown, in a style attribute or a rule.
_SHOWN = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([a-z-]+)", re.I)
#: Comments and blocks such as ``@media``, which may not apply to a reader's screen.
_ASIDE = re.compile(r"/\*.*?\*/|@[^{};]*+(?:;|\{(?:[^{}]++|\{[^{}]*+\})*+\})", re.S)
_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
#: Selectors of one element by its tag, class or id.
_SELECTOR = re.compile(r"[a-z][a-z0-9]*|(?:[a-z][a-z0-9]*)?[.#][\w-]+", re.I)
_SPACE = re.compile(r"[\t\n\r\f][ \t\n\r\f]*| [ \t\n\r\f]+")


def _width(text: str) -> int:
    return len(text) if text.isascii() else sum(2 if east_asian_width(c) in "WF" else 1 for c in text)


@dataclass
class Flow:
    """Lines of text, with list markers, indents and blank lines between blocks."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    blank: int = 0
    indents: list[str] = field(default_factory=list)
    marker: str | None = None

    def add(self, text: str, kept: bool = False) -> None:
        if kept:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self.line += [first] if first else []
            for other in rest:
                self.end_line(True)
                self.line += [other] if other else []
            return
        text = _SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.line.append(text)

    def end_line(self, kept: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if not text and not (kept and self.lines):
            return
        if self.lines:
            self.lines += [""] * self.blank
        before = "".join(self.indents)
        if self.marker is not None:
            before, self.marker = "".join(self.indents[:-1]) + self.marker, None
        self.lines.append((before + text).rstrip(" "))
        self.blank = 0

    def edge(self, blank: int) -> None:
        if self.line:
            self.end_line()
        self.blank = max(self.blank, blank)

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


@dataclass
class Table:
    """Rows of cells, each a text and the number of columns and rows it spans."""

    rows: list[list[tuple[str, int, int]]] = field(default_factory=list)
    groups: set[int] = field(default_factory=set)

    def placed(self) -> Iterator[list[tuple[str, int]]]:
        """The rows with an empty cell wherever one from above reaches down, but not beyond its group of rows."""
        taken: dict[int, int] = {}
        for number, row in enumerate(self.rows):
            if number in self.groups:
                taken = {}
            at, cells, below = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
            for text, span, down in row:
                while at in taken:
                    cells.append(("", 1))
                    at += 1
                cells.append((text, span))
                if down > 1:
                    below |= dict.fromkeys(range(at, at + span), down - 1)
                at += span
            taken = below
            yield cells

    def lines(self) -> list[str]:
        """The rows with every column starting at one place."""
        widths: Counter[int] = Counter()
        rows = list(self.placed())
        for row in rows:
            at = 0
            for text, span in row:
                if span == 1:
                    widths[at] = max(widths[at], min(ALIGNED, max(map(_width, text.split("\n")))))
                at += span
        found = []
        for row in rows:
            parts = [text.split("\n") for text, _ in row]
            for i in range(max(map(len, parts), default=0)):
                at, line = 0, []
                for part, (_, span) in zip(parts, row):
                    text = part[i] if i < len(part) else ""
                    room = sum(widths[c] for c in range(at, at + span)) + 2 * (span - 1)
                    line.append(text + " " * (room - _width(text)))
                    at += span
                found.append("  ".join(line).rstrip(" "))
        return [line for line in found if line]


@dataclass
class Element:
    tag: str
    unseen: bool
    kept: bool
    veiled: bool = False
    number: int | None = None
    span: int = 1
    down: int = 1


def _count(given: str | None, most: int) -> int:
    """How many rows or columns an attribute names, one if none."""
    return min(most, max(1, int(given))) if re.fullmatch(r"\d{1,9}", given or "") else 1


class Page:
    """The open elements of a page and the text laid out so far.

    The tree is walked while it is built, so deep nesting needs neither recursion nor memory.
    """

    def __init__(self) -> None:
        self.open = [Element("", False, False)]
        self.count: Counter[str] = Counter()
        self.flows, self.tables = [Flow()], []
        self.rules: dict[str, dict[str, str]] = {}

    def style(self, sheet: str) -> None:
        """Take over the rules of a style element that show or hide elements by tag, class or id."""
        for selectors, body in _RULE.findall(_ASIDE.sub("", sheet)):
            if shown := {name.lower(): value.lower() for name, value in _SHOWN.findall(body)}:
                for selector in map(str.strip, selectors.split(",")):
                    if _SELECTOR.fullmatch(selector):
                        self.rules[selector] = self.rules.get(selector, {}) | shown

    def shown(self, tag: str, given: dict[str, str]) -> dict[str, str]:
        """``display`` and ``visibility`` of an element, as far as they are set; the closest rule counts."""
        found = {"display": "none"} if "hidden" in given else {}
        if self.rules:
            marks = ["." + c for c in given.get("class", "").split()] + (["#" + given["id"]] if given.get("id") else [])
            for selector in (tag, *(way for mark in marks for way in (mark, tag + mark))):
                found |= self.rules.get(selector, {})
        if "style" in given:
            found |= {name.lower(): value.lower() for name, value in _SHOWN.findall(given["style"])}
        return found

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and unescape(text).strip("\t\n\f\r "):
            self.pop()
        top = self.open[-1]
        if not top.unseen and not top.veiled and text:
            self.flows[-1].add(unescape(text) if "&" in text else text, top.kept)

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            if tag in ("html", "head"):
                return
            self.pop()
        given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes.strip(" /") else {}
        if tag in BLOCKS and tag not in ("option", "optgroup"):
            self.close({"p"}, CELLS | {"button", "caption"})
        if tag in IMPLIED:
            closed, within = IMPLIED[tag]
            self.close(closed, within | {"table"})
        above = self.open[-1]
        shown = self.shown(tag, given) if given or self.rules else {}
        unseen = above.unseen or tag in HIDDEN or shown.get("display") == "none"
        # What is not displayed takes its content along; what is invisible may hold visible elements.
        veiled = shown["visibility"] in ("hidden", "collapse") if "visibility" in shown else above.veiled
        flow = self.flows[-1]
        if tag in VOID:
            if not unseen:
                if tag == "br":
                    flow.end_line(True)
                elif tag == "hr":
                    flow.edge(1)
                elif veiled:
                    return
                elif tag == "img" and given.get("alt"):
                    flow.add(unescape(given["alt"]))
                elif tag == "input" and given.get("type", "").lower() in ("submit", "button", "reset"):
                    flow.add(unescape(given.get("value", "")))
            return
        made = Element(tag, unseen, above.kept or tag in ("pre", "textarea", "xmp"), veiled)
        self.open.append(made)
        self.count[tag] += 1
        if unseen:
            return
        nested = self.count["ul"] + self.count["ol"] + self.count["menu"] > 1
        if tag in BLOCKS:
            flow.edge(0 if tag in ("ul", "ol", "menu") and nested else BLOCKS[tag])
        if tag == "ol":
            made.number = int(given["start"]) if re.fullmatch(r"-?\d{1,9}", given.get("start", "")) else 1
        elif tag == "li":
            above_list = next((e for e in reversed(self.open[:-1]) if e.tag in ("ul", "ol", "menu")), None)
            flow.marker = "- "
            if above_list and above_list.number is not None:
                flow.marker, above_list.number = f"{above_list.number}. ", above_list.number + 1
            flow.indents.append(" " * len(flow.marker))
        elif tag in ("dd", "blockquote"):
            flow.indents.append("  ")
        elif tag == "table":
            self.tables.append(Table())
        elif tag == "tr" and self.tables:
            self.tables[-1].rows.append([])
        elif tag in GROUPS and self.tables:
            self.tables[-1].groups.add(len(self.tables[-1].rows))
        elif tag in CELLS and self.tables:
            # The most that browsers take; no rows at all means all that are left of the group.
            made.span, made.down = _count(given.get("colspan"), 1000), _count(given.get("rowspan"), 65_534)
            if given.get("rowspan") == "0":
                made.down = 65_534
            self.flows.append(Flow())

    def end(self, tag: str) -> None:
        if tag == "br":
            self.text("\n") if self.open[-1].kept else self.flows[-1].end_line(True)
        elif tag == "p" and not self.count["p"]:
            self.flows[-1].edge(1)
        else:
            self.close({tag}, set() if tag in ("table", "body", "html") else {"table"} if tag in CELLS | ROWS | GROUPS else CELLS)

    def close(self, tags: set[str], within: set[str]) -> None:
        """Close the outermost open element of ``tags`` that lies inside every element of ``within``."""
        if not any(self.count[t] for t in tags):
            return
        found = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                found = i
                if len(tags) == 1:
                    break
            elif self.open[i].tag in within:
                break
        while found is not None and len(self.open) > found:
            self.pop()

    def pop(self) -> None:
        gone = self.open.pop()
        self.count[gone.tag] -= 1
        if gone.unseen:
            return
        if gone.tag in CELLS and self.tables:
            text = self.flows.pop().text()
            if not self.tables[-1].rows:
                self.tables[-1].rows.append([])
            self.tables[-1].rows[-1].append((text, gone.span, gone.down))
            return
        flow = self.flows[-1]
        if gone.tag == "table":
            flow.edge(1)
            for line in self.tables.pop().lines():
                flow.line = [line]
                flow.end_line()
        if gone.tag in BLOCKS:
            nested = self.count["ul"] + self.count["ol"] + self.count["menu"] > 0
            flow.edge(0 if gone.tag in ("ul", "ol", "menu") and nested else BLOCKS[gone.tag])
        if gone.tag in ("li", "dd", "blockquote"):
            flow.indents.pop()
            if gone.tag == "li":
                flow.marker = None

    def finish(self) -> str:
        while len(self.open) > 1:
            self.pop()
        return self.flows[0].text()


def visible_text(html: str | None) -> str:
    """All text that a page shows, in the order and blocks in which it shows it."""
    html = html or ""
    page, done, size = Page(), 0, len(html)
    while done < size:
        at = html.find("<", done)
        if at < 0:
            page.text(html[done:])
            break
        page.text(html[done:at])
        following = html[at + 1:at + 2]
        if html.startswith("<!--", at):
            end = html.find("-->", at + 2)
            done = end + 3 if end >= 0 else size
        elif following in ("!", "?") or following == "/" and not html[at + 2:at + 3].isalpha():
            end = html.find(">", at)
            done = end + 1 if end >= 0 else size
        elif not following.isascii() or not following.isalpha() and following != "/":
            page.text("<")
            done = at + 1
        else:
            m = _TAG.match(html, at) or _LOOSE_TAG.match(html, at)
            if m is None:
                break
            tag, done = m[2].lower(), m.end()
            if m[1]:
                page.end(tag)
                continue
            page.start(tag, m[3])
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, done)
                content, done = html[done:end.start() if end else size], end.start() if end else size
                page.style(content) if tag == "style" else page.text(content)
    return page.finish()


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(page_id, text)`` for every row.

    Paragraphs, headings, lists and tables are set apart by blank lines; list items carry
    a dash or their number, and the cells of a column start at one place.  Missing end
    tags are implied as browsers do.  Scripts, styles, the page's head and elements hidden
    by attribute, by inline style or by a style rule for one tag, class or id are left out.
    Whole pages are read, however long.  Null and empty pages give an empty text;
    repeated rows stay repeated and other columns are ignored.  An empty table gives none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [visible_text(h.as_py()) for h in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).alias("html")) \
        .mapInArrow(run, "page_id long, text string")
