"""Extraction of dropdown options, periods and tables from stored broker-holding pages.

Spark has no HTML parser, so this step runs in Python over Arrow batches. It only
extracts elements and their text; downstream DataFrame code interprets the values.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator, Sequence
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from boursekit.schemas import STRING, make_schema

# Descendant selectors, as sequences of (tag, attribute, value); "*" matches any tag.
OPTIONS_SELECTOR = [
    ("ul", "class", "select2-results__options"),
    ("li", "class", "select2-results__option"),
]
PERIOD_SELECTOR = [
    ("div", "class", "card-header"),
    ("*", "class", "card-title"),
    ("b", None, None),
]
BUY_TABLE_SELECTOR = [
    ("*", "id", "broker_holder_buyer_div"),
    ("div", "class", "table-responsive"),
    ("table", None, None),
]
SELL_TABLE_SELECTOR = [
    ("*", "id", "broker_holder_seller_div"),
    ("div", "class", "table-responsive"),
    ("table", None, None),
]

# HTML void elements and optional end tags. For the latter, a start tag closes the nearest
# open element in the first set, and the search stops at any ancestor in the second set.
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

TRANSPOSED_TABLE_TYPE = ArrayType(make_schema(header=STRING, cells=ArrayType(STRING)))
PAGE_PARTS_SCHEMA = make_schema(
    options=ArrayType(STRING),
    period=STRING,
    buy=TRANSPOSED_TABLE_TYPE,
    sell=TRANSPOSED_TABLE_TYPE,
)


def extract_parts(
    pages_df: DataFrame, parts: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return each page's `passthrough_cols` and the requested `parts` of its `html`; the UDF returns only those parts.

    `options` holds the dropdown entries and `period` the heading. `buy` and `sell` hold each
    table's rows that have a header cell, in document order. Missing parts are null.
    """
    schema = StructType([PAGE_PARTS_SCHEMA[name] for name in parts])
    parts_type = to_arrow_type(schema)

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_page_parts(html.as_py() or "", parts) for html in html_batch],
            parts_type,
        )

    return pages_df.select(
        *passthrough_cols, F.inline(F.array(F.arrow_udf(parse_batch, schema)("html")))
    )


def _parse_page_parts(html: str, parts: Sequence[str]) -> dict:
    try:
        page = _TreeParser().parse(html)
    except ValueError:
        # The tokenizer raises on oversized numeric character references. Return no parts for such pages.
        return {}
    extractors = {
        "options": lambda: [
            "".join(option.itertext()).strip()
            for option in _select(page, OPTIONS_SELECTOR)
        ],
        "period": lambda: next(
            (
                "".join(period.itertext()).strip()
                for period in _select(page, PERIOD_SELECTOR)
            ),
            None,
        ),
        "buy": lambda: _parse_transposed_table(
            next(_select(page, BUY_TABLE_SELECTOR), None)
        ),
        "sell": lambda: _parse_transposed_table(
            next(_select(page, SELL_TABLE_SELECTOR), None)
        ),
    }
    return {name: extractors[name]() for name in parts}


def _parse_transposed_table(table: Element | None) -> list[dict] | None:
    if table is None:
        return None
    return [
        {
            "header": _cell_text(header),
            "cells": [_cell_text(cell) for cell in row.iter("td")],
        }
        for row in table.iter("tr")
        if (header := next(row.iter("th"), None)) is not None
    ]


def _cell_text(cell: Element) -> str:
    return "".join(fragment.strip() for fragment in cell.itertext())


def _select(root: Element, selector: Iterable[tuple]) -> Iterator[Element]:
    (tag, attribute, expected), *remaining_steps = selector
    for element in root.iter(tag):
        actual = element.get(attribute)
        if element is not root and (
            expected in (actual or "").split()
            if attribute == "class"
            else expected == actual
        ):
            yield from (
                _select(element, remaining_steps) if remaining_steps else [element]
            )


class _TreeParser(HTMLParser):
    """Builds an element tree using the standard library's HTML tokenizer."""

    def parse(self, html: str) -> Element:
        self.tree, self.open_tags = TreeBuilder(), []
        self.tree.start("page", {})
        # Browsers treat marked sections as comments; the tokenizer fails on unknown ones.
        self.feed(html.replace("<![", "<!"))
        self.close()
        self._close_from(0)
        return self.tree.end("page")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in IMPLIED_END_TAGS:
            self._close_nearest(*IMPLIED_END_TAGS[tag])
        self.tree.start(tag, dict(attrs))
        self.open_tags.append(tag)
        if tag in VOID_TAGS:
            self._close_from(len(self.open_tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.open_tags:
            self._close_nearest((tag,), ("table",))

    def handle_data(self, data: str) -> None:
        if not (self.open_tags and self.open_tags[-1] in ("script", "style")):
            self.tree.data(data)

    def handle_comment(self, data: str) -> None:
        # A comment contributes no text, but it separates the adjacent text nodes.
        self.handle_starttag("wbr", [])

    def _close_nearest(
        self, tags: Container[str], boundary_tags: Container[str]
    ) -> None:
        for depth in reversed(range(len(self.open_tags))):
            if self.open_tags[depth] in tags:
                self._close_from(depth)
                break
            if self.open_tags[depth] in boundary_tags:
                break

    def _close_from(self, depth: int) -> None:
        while len(self.open_tags) > depth:
            self.tree.end(self.open_tags.pop())
