"""Records from landed web pages.

Pages are parsed where they sit, a few pages of an Arrow batch at a time
(``mapInArrow``), with the standard library's tolerant ``html.parser``:
unclosed tags, entities, ``<br>`` and markup inside scripts are handled by
the tokenizer rather than by regular expressions. Only the extracted cells
and cards -- far smaller than the pages -- go on to Spark's joins and
aggregations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACES = re.compile(r"\s+")  # str patterns: includes U+00A0 and U+202F
_SKIP = {"script", "style"}
#: Pages whose records a task holds as Python objects at once; these take many times the room of the HTML.
PAGES_AT_ONCE = 50
_VOID = {"br", "img", "hr", "meta", "link", "input", "wbr", "col", "source", "area", "base"}


def clean_cell_text(parts: list[str]) -> str:
    """Join text pieces, collapse white-space runs (no-break spaces included) to
    one space and trim."""
    return _SPACES.sub(" ", "".join(parts)).strip()


class _TableParser(HTMLParser):
    """Collect every table as rows of ``(is_header, text, colspan)`` cells."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[tuple[bool, str, int]]]] = []
        self._stack: list[dict] = []
        self._skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in _SKIP:
            self._skip += 1
            return
        if self._skip:
            return
        if tag == "table":
            self.tables.append([])
            self._stack.append({"index": len(self.tables) - 1, "row": None, "cell": None,
                                "thead": False})
            return
        if not self._stack:
            return
        t = self._stack[-1]
        if tag == "thead":
            t["thead"] = True
        elif tag in ("tbody", "tfoot"):
            t["thead"] = False
        elif tag == "tr":
            self._close_row(t)
            t["row"] = []
            t["row_in_thead"] = t["thead"]
        elif tag in ("td", "th"):
            self._close_cell(t)
            if t["row"] is None:
                t["row"] = []
                t["row_in_thead"] = t["thead"]
            span = 1
            for k, v in attrs:
                if k == "colspan" and v and v.strip().isdigit():
                    span = max(1, int(v.strip()))
            t["cell"] = {"th": tag == "th", "parts": [], "span": span}
        elif tag == "br" and t["cell"] is not None:
            t["cell"]["parts"].append(" ")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in _SKIP:
            self._skip = max(0, self._skip - 1)
            return
        if self._skip or not self._stack:
            return
        t = self._stack[-1]
        if tag in ("td", "th"):
            self._close_cell(t)
        elif tag == "tr":
            self._close_row(t)
        elif tag == "thead":
            self._close_row(t)
            t["thead"] = False
        elif tag == "table":
            self._close_row(t)
            self._stack.pop()

    def handle_data(self, data):
        if self._skip or not self._stack:
            return
        cell = self._stack[-1]["cell"]
        if cell is not None:
            cell["parts"].append(data)

    def _close_cell(self, t):
        if t["cell"] is not None and t["row"] is not None:
            c = t["cell"]
            t["row"].append((c["th"], clean_cell_text(c["parts"]), c["span"]))
        t["cell"] = None

    def _close_row(self, t):
        self._close_cell(t)
        if t["row"] is not None:
            self.tables[t["index"]].append((t.get("row_in_thead", False), t["row"]))
        t["row"] = None

    def close(self):
        super().close()
        while self._stack:
            self._close_row(self._stack.pop())


def parse_tables(html: str | None) -> list[tuple[list[str] | None, list[list[str]]]]:
    """Each table of a page as ``(header, body_rows)``.

    Header rows are the leading rows made only of ``th`` cells (``thead`` rows
    included); per column, their texts are joined by one space. A cell with
    ``colspan`` k counts as k equal cells.
    """
    if not html:
        return []
    p = _TableParser()
    p.feed(html)
    p.close()
    out = []
    for rows in p.tables:
        expanded = []
        for in_thead, cells in rows:
            flat = [(th, text) for th, text, span in cells for _ in range(span)]
            expanded.append((in_thead, flat))
        n_head = 0
        for in_thead, flat in expanded:
            if flat and (in_thead or all(th for th, _ in flat)):
                n_head += 1
            else:
                break
        header = None
        if n_head:
            width = max(len(f) for _, f in expanded[:n_head])
            header = []
            for i in range(width):
                parts = [f[i][1] for _, f in expanded[:n_head] if i < len(f) and f[i][1]]
                header.append(" ".join(parts))
        body = [[text for _, text in flat] for _, flat in expanded[n_head:]]
        out.append((header, body))
    return out


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Give per-page Python parsing every core when the input is coarser than the
    cluster (few large files): a round-robin repartition before parsing. With
    at least as many input splits as cores the pages are parsed where they are
    read, without a shuffle."""
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most ``PAGES_AT_ONCE`` rows, so that a task's memory doesn't grow with its input."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


TABLE_CELLS_SCHEMA = ("page_id bigint, table_no int, row_no int, header array<string>, "
                      "cells array<string>")
_TABLE_CELLS = pa.schema({"page_id": pa.int64(), "table_no": pa.int32(), "row_no": pa.int32(),
                          "header": pa.list_(pa.string()), "cells": pa.list_(pa.string())})


def extract_html_tables(pages: DataFrame, id_col: str = "page_id",
                        html_col: str = "html") -> DataFrame:
    """One row per table body row of every page: ``(page_id, table_no, row_no,
    header, cells)``. Tables without body rows give no rows."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in few_pages(batches):
            recs = [{"page_id": pid, "table_no": t_no, "row_no": r_no, "header": header, "cells": cells}
                    for pid, html in zip(*(c.to_pylist() for c in part.columns))
                    for t_no, (header, body) in enumerate(parse_tables(html), start=1)
                    for r_no, cells in enumerate(body, start=1)]
            yield pa.RecordBatch.from_pylist(recs, schema=_TABLE_CELLS)

    src = spread_for_parsing(pages.select(F.col(id_col).cast("bigint"), F.col(html_col)))
    return src.mapInArrow(parse, TABLE_CELLS_SCHEMA)


# -- listing cards --------------------------------------------------------------

class _CardParser(HTMLParser):
    """Advert cards: ``li.c-pa-item`` elements inside an ``li.c-pa-list``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cards: list[dict] = []
        self._open: list[tuple[str, set[str]]] = []
        self._skip = 0
        self._card_depth: int | None = None
        self._field: tuple[str, int] | None = None

    @staticmethod
    def _classes(attrs) -> set[str]:
        for k, v in attrs:
            if k == "class" and v:
                return set(v.split())
        return set()

    def _inside_list(self) -> bool:
        return any(tag == "li" and "c-pa-list" in cls for tag, cls in self._open)

    def handle_starttag(self, tag, attrs):
        if tag in _SKIP:
            self._skip += 1
            return
        if self._skip:
            return
        cls = self._classes(attrs)
        if tag == "li" and "c-pa-item" in cls and self._card_depth is not None:
            # An unclosed card ends where the next one starts.
            del self._open[self._card_depth - 1:]
            self._card_depth = None
            self._field = None
        if tag == "li" and "c-pa-item" in cls and self._card_depth is None and self._inside_list():
            self.cards.append({"price": None, "area": None, "title": None, "href": None,
                               "has_link": False})
            self._card_depth = len(self._open) + 1
        elif self._card_depth is not None:
            card = self.cards[-1]
            if "c-pa-price" in cls and card["price"] is None:
                card["price"] = []
                self._field = ("price", len(self._open) + 1)
            elif "c-pa-m" in cls and card["area"] is None:
                card["area"] = []
                self._field = ("area", len(self._open) + 1)
            elif tag == "a" and "c-pa-link" in cls and card["href"] is None:
                card["has_link"] = True
                d = dict(attrs)
                if d.get("href") is not None:
                    card["title"] = d.get("title")
                    card["href"] = d["href"]
        if tag not in _VOID:
            self._open.append((tag, cls))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self._open and self._open[-1][0] == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in _SKIP:
            self._skip = max(0, self._skip - 1)
            return
        if self._skip:
            return
        # Close up to the matching open tag; tolerate unclosed children.
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                depth = i + 1
                del self._open[i:]
                if self._field and self._field[1] >= depth:
                    self._field = None
                if self._card_depth is not None and self._card_depth >= depth:
                    self._card_depth = None
                    self._field = None
                return

    def handle_data(self, data):
        if self._skip or self._field is None or self._card_depth is None:
            return
        self.cards[-1][self._field[0]].append(data)


def parse_cards(html: str | None) -> list[dict]:
    """Every advert card of a page, in document order, before any is dropped."""
    if not html:
        return []
    p = _CardParser()
    p.feed(html)
    p.close()
    out = []
    for c in p.cards:
        out.append({
            "price": None if c["price"] is None else "".join(c["price"]),
            "area": None if c["area"] is None else "".join(c["area"]),
            "title": c["title"],
            "href": c["href"],
            "has_link": c["has_link"],
        })
    return out


CARD_FIELDS = ("n_cards int, cards array<struct<card_no:int, price:string, area:string, "
               "title:string, href:string, has_link:boolean>>")
_CARDS = pa.list_(pa.struct({"card_no": pa.int32(), "price": pa.string(), "area": pa.string(),
                             "title": pa.string(), "href": pa.string(), "has_link": pa.bool_()}))


def extract_listing_cards(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per page: ``page_id``, the ``keep`` columns passed through,
    ``n_cards`` (all cards, bad ones included) and the cards with their 1-based
    position on the page."""
    src = pages.select(F.col(id_col).cast("bigint").alias("page_id"), *[F.col(c) for c in keep],
                       F.col(html_col).alias("__html"))
    kept_fields = [f"{f.name} {f.dataType.simpleString()}" for f in src.schema.fields
                   if f.name in keep]
    schema = ", ".join(["page_id bigint", *kept_fields, CARD_FIELDS])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in few_pages(batches):
            found = [parse_cards(html) for html in part["__html"].to_pylist()]
            cards = [[{"card_no": i, **c} for i, c in enumerate(page, start=1)] for page in found]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(map(len, found), pa.int32()), pa.array(cards, _CARDS)],
                names=[*part.schema.names[:-1], "n_cards", "cards"])

    return spread_for_parsing(src).mapInArrow(parse, schema)
