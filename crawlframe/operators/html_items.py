"""List items from HTML pages: every link with its title."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlframe.operators.extract import resolve_url

# The scanner runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
NO_TEXT = ("script", "style")

# Links that a task gathers before it hands them on.
LINKS_AT_ONCE = 5000


class LinkScanner(HTMLParser):
    """Collects ``(href, title)`` of every link of a page, in text order.

    A link that isn't closed ends at the next one or at the end of the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.links: list[tuple[str, str]] = []
        self.href: str | None = None
        self.parts: list[str] = []
        self.silent = False

    def finish(self) -> None:
        if self.href:
            self.links.append((self.href, re.sub(r"\s+", " ", "".join(self.parts)).strip()))
        self.href, self.parts = None, []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.silent = tag in NO_TEXT
        if tag == "a":
            self.finish()
            self.href = next((value or "" for name, value in attrs if name == "href"), "").strip()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # In HTML a slash at the end of a tag doesn't close the element.
        self.handle_starttag(tag, attrs)
        if tag in NO_TEXT:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        self.silent = False
        if tag == "a":
            self.finish()

    def handle_data(self, data: str) -> None:
        if self.href and not self.silent:
            self.parts.append(data)


def links_of(html: str | None) -> list[tuple[str, str]]:
    """``(href, title)`` of the links of one page; none for a missing page."""
    scanner = LinkScanner()
    scanner.feed(html or "")
    scanner.close()
    scanner.finish()
    return scanner.links


def page_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per link of every page, handed on whenever ``LINKS_AT_ONCE`` have been found."""
    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    for batch in batches:
        schema = pa.schema([batch.schema.field("page_id"), ("url", pa.string()), ("pos", pa.int32()),
                            ("title", pa.string()), ("href", pa.string())])
        found: list[tuple] = []
        for page_id, url, html in zip(*batch.columns):
            page = page_id.as_py(), url.as_py()
            found += [(*page, pos, title, href) for pos, (href, title) in enumerate(links_of(html.as_py()))]
            if len(found) >= LINKS_AT_ONCE:
                yield rows(found)
                found = []
        if found:
            yield rows(found)


def html_items(pages: DataFrame) -> DataFrame:
    """One row per link of every page: ``pos`` from 0 in text order, ``title`` and ``detail_url``.

    Links are made absolute against the page's ``url`` where that is absolute
    itself. Titles hold the visible text inside the link with single spaces.
    """
    schema = StructType([pages.schema["page_id"]]).add("url", "string").add("pos", "integer").add("title", "string").add(
        "href", "string")
    found = pages.select("page_id", "url", "html").mapInArrow(page_links, schema)
    href = F.col("href")
    url = F.when(F.coalesce(F.col("url").rlike(ABSOLUTE), F.lit(False)), resolve_url(F.col("url"), href)).otherwise(href)
    return found.select("page_id", "pos", "title", url.alias("detail_url"))


__all__ = ["html_items", "links_of"]
