"""Forecast items from crawled HTML pages.

Spark's XPath functions need well-formed XML, which ordinary HTML (``<br>``,
unclosed ``<li>``) is not, so pages are parsed with the standard library's
``html.parser`` inside ``mapInArrow``: each task parses its own pages and
emits one row per item, a few pages at a time. Only descendant chains of ``tag.class`` selectors
are supported, which is what forecast pages need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
             "track", "wbr"}

ITEM_SCHEMA = "page_id long, snapshot_date date, item_index int, area string, raw_lines array<string>"
ITEM_ARROW = pa.schema([("page_id", pa.int64()), ("snapshot_date", pa.date32()), ("item_index", pa.int32()),
                        ("area", pa.string()), ("raw_lines", pa.list_(pa.string()))])
PAGES_AT_ONCE = 64  # whose text and items a Python worker holds at a time


@dataclass(frozen=True)
class Selector:
    """A ``tag.class`` step; class may be empty to match any element of the tag."""
    tag: str
    cls: str = ""

    @staticmethod
    def parse(text: str) -> "Selector":
        tag, _, cls = text.partition(".")
        return Selector(tag.lower(), cls)

    def matches(self, tag: str, classes: frozenset) -> bool:
        return tag == self.tag and (not self.cls or self.cls in classes)


@dataclass
class _Item:
    depth: int
    area: str | None = None
    lines: list = field(default_factory=list)


class _ItemParser(HTMLParser):
    """Collects items: elements matching ``container`` chain + ``item``.

    Within an item, text nodes directly inside ``label`` elements under the
    ``block`` element give the area (first node only), and text nodes directly
    inside ``line`` elements under it give the lines.
    """

    def __init__(self, container, item, block, label, line):
        super().__init__(convert_charrefs=True)
        self.container, self.item, self.block, self.label, self.line = container, item, block, label, line
        self.stack: list[tuple[str, frozenset]] = []
        self.items: list[_Item] = []
        self.current: _Item | None = None

    def _inside_chain(self, chain) -> bool:
        pos = 0
        for tag, classes in self.stack:
            if pos < len(chain) and chain[pos].matches(tag, classes):
                pos += 1
        return pos == len(chain)

    def _close_to(self, index: int) -> None:
        del self.stack[index:]
        if self.current is not None and len(self.stack) <= self.current.depth:
            self.current = None

    def handle_starttag(self, tag, attrs):
        classes = frozenset((dict(attrs).get("class") or "").split())
        if tag in VOID_TAGS:
            return
        if tag in ("li", "p"):
            # A new <li> or <p> implicitly closes an open sibling of the same tag.
            for i in range(len(self.stack) - 1, -1, -1):
                open_tag = self.stack[i][0]
                if open_tag == tag:
                    self._close_to(i)
                    break
                if open_tag in ("ul", "ol", "div", "td"):
                    break
        if self.current is None and self.item.matches(tag, classes) and self._inside_chain(self.container):
            self.current = _Item(depth=len(self.stack))
            self.items.append(self.current)
        self.stack.append((tag, classes))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1][0] == tag:
            self._close_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._close_to(i)
                return

    def _in_block(self) -> bool:
        if self.current is None:
            return False
        return any(self.block.matches(t, c) for t, c in self.stack[self.current.depth + 1:-1])

    def handle_data(self, data):
        if self.current is None or not self.stack:
            return
        tag, classes = self.stack[-1]
        if self.line.matches(tag, classes) and self._in_block():
            self.current.lines.append(data)
        elif self.label.matches(tag, classes) and self._in_block() and self.current.area is None:
            self.current.area = data


def parse_items(html: str, item: str = "div.grp-list-item ul.uk-list li", block: str = "div.text-weather-location",
                label: str = "a", line: str = "p") -> list[tuple[str | None, list[str]]]:
    """``(area, raw_lines)`` for every item of one page, in document order."""
    steps = [Selector.parse(s) for s in item.split()]
    parser = _ItemParser(steps[:-1], steps[-1], Selector.parse(block), Selector.parse(label), Selector.parse(line))
    parser.feed(html or "")
    parser.close()
    return [(it.area, list(it.lines)) for it in parser.items]


def item_batches(pages: Iterator[pa.RecordBatch], parse: Callable[[str], list]) -> Iterator[pa.RecordBatch]:
    """The items of ``page_id, snapshot_date, html`` batches, given out after every ``PAGES_AT_ONCE`` pages."""
    for batch in pages:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE).to_pydict()
            rows = [(pid, day, i, area, lines)
                    for pid, day, html in zip(part["page_id"], part["snapshot_date"], part["html"])
                    for i, (area, lines) in enumerate(parse(html))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*rows), ITEM_ARROW)], schema=ITEM_ARROW)


def html_items(pages: DataFrame, item: str = "div.grp-list-item ul.uk-list li", block: str = "div.text-weather-location",
               label: str = "a", line: str = "p") -> DataFrame:
    """One row per item of each page: ``page_id, snapshot_date, item_index, area, raw_lines``.

    Pages are parsed where they are stored; only the three needed columns
    reach the Python workers.
    """
    slim = pages.select(F.col("page_id").cast("long"), F.col("snapshot_date").cast("date"), F.col("html"))
    return slim.mapInArrow(
        lambda batches: item_batches(batches, lambda html: parse_items(html, item, block, label, line)), ITEM_SCHEMA)
