"""The text that a reader of a web page sees, laid out as on the page.

A page becomes a tree, with the end tags that HTML lets authors leave out. What is hidden or never
shown is left out; the rest is written line by line: blocks on lines of their own, list items behind
their mark, and tables with aligned columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNSEEN = frozenset(
    "head title script style template noscript iframe object audio video canvas datalist"
    " defs desc metadata symbol clippath mask marker pattern".split()
)
#: What a head may hold; anything else ends it.
OF_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Drawings show only the text of their text elements.
DRAWN = frozenset("svg g".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Blocks with an empty line before and after them, and those that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure article section header footer nav aside main".split())
LINED = frozenset("div li dt dd tr caption form fieldset address body html figcaption details summary option legend center hr text".split())
#: Elements that a start tag ends if they are open, up to the nearest of the elements behind them.
ENDS = {
    "li": (("li",), ("ul", "ol")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th", "caption"), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tbody": (("thead", "tbody", "tfoot", "tr", "td", "th", "caption"), ("table",)),
    "tfoot": (("thead", "tbody", "tfoot", "tr", "td", "th", "caption"), ("table",)),
    "body": (("head",), ()),
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("option", "optgroup"), ("select",)),
} | dict.fromkeys(SPACED | {"div", "hr", "form", "address"}, (("p",), ("td", "th", "li", "div", "table", "body")))

#: Elements whose end tags reach out of a cell; all others end at the cell they stand in.
OF_TABLE = frozenset("tr table tbody thead tfoot".split())
#: Browsers let a cell span no more columns and rows than these.
MOST_COLUMNS, MOST_ROWS = 1000, 65534

_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
_SPACES = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str | None]
    children: list[Element | str] = field(default_factory=list)

    def seen(self) -> bool:
        return not (
            self.tag in UNSEEN
            or "hidden" in self.attributes
            or _HIDING_STYLE.search(self.attributes.get("style") or "")
        )


class TreeBuilder(HTMLParser):
    """Builds the tree as tags come; an end tag without its start tag is passed over."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        #: Where the open elements of each tag stand in `open`, outermost first.
        self.depths: dict[str, list[int]] = defaultdict(list)

    def _close(self, depth: int) -> None:
        """End the open elements from `depth` on."""
        for element in self.open[depth:]:
            self.depths[element.tag].pop()
        del self.open[depth:]

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max([0, *(self.depths[tag][-1] for tag in tags if self.depths[tag])])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in OF_HEAD:
            self._close(len(self.open) - 1)
        ended, within = ENDS.get(tag, ((), ()))
        if still_open := [self.depths[t] for t in ended if self.depths[t]]:
            limit = self._innermost(within)
            if inside := [depths[bisect_right(depths, limit)] for depths in still_open if depths[-1] > limit]:
                self._close(min(inside))
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in EMPTY:
            self.depths[tag].append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Only within a drawing does the slash end an element."""
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY and self.depths["svg"]:
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.open[-1].tag == tag and len(self.open) > 1:
            self.depths[tag].pop()
            self.open.pop()
            return
        depth = self._innermost((tag,))
        if depth and (tag in OF_TABLE or depth >= self._innermost(("td", "th", "table"))):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._close(len(self.open) - 1)
        if self.open[-1].tag == "textarea" and not self.open[-1].children:
            data = data.removeprefix("\n")
        self.open[-1].children.append(data)


class Lines:
    """Text as it fills lines."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.parts: list[str] = []
        self.mark = ""
        self.gap = False

    def write(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *more = text.split("\n")
            self.parts.append(first)
            for line in more:
                self.end(keep=True)
                self.parts.append(line)
            return
        text = _SPACES.sub(" ", text)
        if text[0] == " " and (not self.parts or self.parts[-1].endswith(" ")):
            text = text[1:]
        if text:
            self.parts.append(text)

    def end(self, spaced: bool = False, keep: bool = False) -> None:
        """End the line that is being filled; an empty one counts only if `keep`."""
        line = "".join(self.parts).rstrip()
        if line or keep:
            if self.gap and self.done and self.done[-1]:
                self.done.append("")
            self.done.append(self.mark + line)
            self.mark, self.gap = "", False
        self.parts = []
        self.gap |= spaced

    def text(self) -> str:
        self.end()
        return "\n".join(self.done).strip("\n")


def _number(element: Element, attribute: str, otherwise: int) -> int:
    found = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute) or "")
    return int(found[1]) if found else otherwise


def _aligned(rows: list[list[tuple[Element, str]]]) -> list[str]:
    """Rows of cells as lines; the columns are as wide as their widest cell.

    A cell may span several columns, or rows, below which other cells move to the right.
    """
    placed, taken = [], defaultdict(int)
    for number, row in enumerate(rows):
        column, line = 0, []
        for cell, text in row:
            while taken[column] > number:
                column += 1
            across = min(max(_number(cell, "colspan", 1), 1), MOST_COLUMNS)
            down = _number(cell, "rowspan", 1) or MOST_ROWS
            line.append((column, column + across, text.split("\n")))
            for k in range(column, column + across):
                taken[k] = number + min(down, MOST_ROWS)
            column += across
        placed.append(line)
    widths = [0] * max((end for line in placed for _, end, _ in line), default=0)
    for start, end, text in sorted((cell for line in placed for cell in line), key=lambda cell: cell[1] - cell[0]):
        room = sum(widths[start:end]) + 2 * (end - start - 1)
        widths[end - 1] += max(0, max(map(len, text)) - room)
    left = [0]
    for width in widths:
        left.append(left[-1] + width + 2)
    lines = []
    for line in placed:
        for k in range(max((len(text) for *_, text in line), default=0)):
            filled = ""
            for start, _, text in line:
                filled = filled.ljust(left[start]) + (text[k] if k < len(text) else "")
            lines.append(filled.rstrip())
    return lines


def _options(select: Element) -> list[Element | str]:
    """What a select shows: a list all its options, a closed menu the chosen one or else the first that can be chosen."""
    groups = [c.children if isinstance(c, Element) and c.tag == "optgroup" and c.seen() else [c] for c in select.children]
    options = [o for group in groups for o in group if isinstance(o, Element) and o.tag == "option" and o.seen()]
    if "multiple" in select.attributes or (select.attributes.get("size") or "1").strip() not in ("0", "1"):
        return [*options]
    chosen = [o for o in options if "selected" in o.attributes][-1:] or [o for o in options if "disabled" not in o.attributes][:1]
    return [part for o in chosen for part in o.children]


def _shown(node: Element) -> list[Element | str]:
    """The children of `node` that can be seen on the page."""
    if node.tag == "select":
        return _options(node)
    return [c for c in node.children if isinstance(c, Element)] if node.tag in DRAWN else node.children


def rendered(root: Element) -> str:
    """All visible text below `root`. Walks with a stack of its own, however deep the page is nested."""
    pages, tables, lists = [Lines()], [], []
    as_is = 0
    todo: list[tuple[Element | str, bool]] = [(root, False)]
    while todo:
        node, leaving = todo.pop()
        page = pages[-1]
        if isinstance(node, str):
            if node:
                page.write(node, as_is > 0)
            continue
        tag, in_table = node.tag, bool(tables)
        if not leaving:
            if not node.seen():
                continue
            if tag == "br":
                page.end(keep=True)
            elif tag == "img":
                page.write(node.attributes.get("alt") or " ", False)
            if tag in SPACED or tag in LINED:
                page.end(tag in SPACED and not (tag in ("ul", "ol") and lists))
            if tag in ("ul", "ol"):
                lists.append([tag == "ol", _number(node, "start", 1) - 1])
            elif tag == "li" and lists:
                lists[-1][1] = _number(node, "value", lists[-1][1] + 1)
                page.mark = "  " * (len(lists) - 1) + (f"{lists[-1][1]}. " if lists[-1][0] else "- ")
            elif tag in ("pre", "textarea"):
                as_is += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and in_table:
                tables[-1].append([])
            elif tag in ("td", "th") and in_table:
                if not tables[-1]:
                    tables[-1].append([])
                pages.append(Lines())
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(_shown(node)))
            continue
        if tag in ("td", "th") and in_table:
            tables[-1][-1].append((node, pages.pop().text()))
            continue
        if tag in ("ul", "ol"):
            lists.pop()
        elif tag in ("pre", "textarea"):
            as_is -= 1
        elif tag == "table":
            page.end()
            for line in _aligned(tables.pop()):
                page.parts = [line]
                page.end()
        if tag in SPACED or tag in LINED:
            page.end(tag in SPACED and not (tag in ("ul", "ol") and lists))
    return pages[0].text()


def page_text(html: str) -> str:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return rendered(builder.root)


def with_page_text(pages: DataFrame) -> DataFrame:
    """Add `text` to `pages` (html), replacing a column of that name.

    Null stays null, and an empty page has an empty text. Pages are taken whole, in time that grows with their
    length; repeated rows come back as often as they come.
    """
    kept = [c for c in pages.columns if c != "text"]
    out = pages.select(*kept, F.lit(None).cast("string").alias("text"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if html is None else page_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(texts, pa.string())], names=batch.schema.names)

    return out.mapInArrow(extracted, out.schema)
