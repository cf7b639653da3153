"""Parse the rows of an HTML table. Spark's ``xpath`` requires well-formed XML, so this runs in Python.

Malformed markup is not repaired: an end tag closes the nearest open element with that name and its
descendants, unmatched end tags are ignored, and unclosed elements extend to the end of the page.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from operator import attrgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*>|\Z)
      | style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>
      | /?[a-z].*
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML void elements, which never have content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TABLE_TAGS = ("table", "tbody", "tr", "th", "td")
_START = attrgetter("start")


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _is_self_closing(attributes: str) -> bool:
    """Return whether a start tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and _ATTRIBUTE_PATTERN.sub(
        "x", attributes
    ).endswith("/")


@dataclass
class _Element:
    """An HTML element whose content is ``page[start:end]``."""

    attributes: str
    start: int
    end: int

    def has_class(self, css_class: str) -> bool:
        return any(
            name.lower() == "class"
            and css_class in _decode_entities("".join(value)).split()
            for name, *value in _ATTRIBUTE_PATTERN.findall(self.attributes)
        )

    def first(self, candidates: list[_Element]) -> _Element | None:
        """Return this element's first descendant among ``candidates``, which must be in document order."""
        index = bisect_right(candidates, self.start, key=_START)
        is_descendant = index < len(candidates) and candidates[index].start <= self.end
        return candidates[index] if is_descendant else None

    def text(self, page: str) -> str:
        text_nodes = _MARKUP_PATTERN.split(page[self.start : self.end])[
            :: _MARKUP_PATTERN.groups + 1
        ]
        return "".join(map(_decode_entities, text_nodes)).strip()


def _find_table_elements(page: str) -> dict[str, list[_Element]]:
    elements_by_tag = {name: [] for name in _TABLE_TAGS}
    stack = []
    open_count = defaultdict(int)
    for tag in _MARKUP_PATTERN.finditer(page):
        closing_slash, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if closing_slash:
            closed_name = None
            while open_count[name] and closed_name != name:
                closed_name, element = stack.pop()
                open_count[closed_name] -= 1
                if element:
                    element.end = tag.start()
        elif name not in _VOID_ELEMENTS:
            self_closing = _is_self_closing(attributes)
            element = None
            if name in elements_by_tag:
                element = _Element(
                    attributes, tag.end(), tag.end() if self_closing else len(page)
                )
                elements_by_tag[name].append(element)
            if not self_closing:
                stack.append((name, element))
                open_count[name] += 1
    return elements_by_tag


def read_table_rows(
    page: str | None, css_class: str | None = None
) -> list[tuple] | None:
    """Parse the table rows of a single page. See :func:`table_rows` for the result format."""
    if not page:
        return []
    elements_by_tag = _find_table_elements(page)
    table = next(
        (
            t
            for t in elements_by_tag["table"]
            if css_class is None or t.has_class(css_class)
        ),
        None,
    )
    if table is None:
        return []
    body = table.first(elements_by_tag["tbody"])
    if body is None:
        return None
    rows = (row for row in elements_by_tag["tr"] if body.start < row.start <= body.end)
    cells = (
        (row.first(elements_by_tag["th"]), row.first(elements_by_tag["td"]))
        for row in rows
    )
    return [(th and th.text(page), td and td.text(page)) for th, td in cells]


def table_rows(page: Column | str, css_class: str | None = None) -> Column:
    """Extract the rows in the first ``tbody`` of a page's first table, or its first table with ``css_class``.

    Each row contains the stripped text of its first ``th`` and first ``td``, with null for a missing
    cell. Returns an empty array if no table matches, and null if the table has no ``tbody``.
    """

    def html_table_rows(pages: pa.Array) -> pa.Array:
        row_type = pa.struct([("th", pa.string()), ("td", pa.string())])
        return pa.array(
            [read_table_rows(page.as_py(), css_class) for page in pages],
            pa.list_(row_type),
        )

    return F.arrow_udf(html_table_rows, "array<struct<th: string, td: string>>")(page)
