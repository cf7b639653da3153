"""Reference scraper that builds a full element tree with the standard library's HTML parser."""

from __future__ import annotations

import sys
from functools import cache
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def all(self, tag):
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag:
                    yield child
                yield from child.all(tag)

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def cell(self, tag):
        return next((cell.text().strip() for cell in self.all(tag)), None)


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node(None, [], None)

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.current = node.parent

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)


@cache
def table_rows(page, css_class=None):
    """Return ``(th, td)`` text per row, an empty list if no table matches, or None if it has no ``tbody``."""
    builder = TreeBuilder()
    original_max_digits = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(0)
    builder.feed(page or "")
    builder.close()
    sys.set_int_max_str_digits(original_max_digits)
    for table in builder.root.all("table"):
        if (
            css_class is None
            or css_class in (table.attributes.get("class") or "").split()
        ):
            body = next(table.all("tbody"), None)
            return body and [(row.cell("th"), row.cell("td")) for row in body.all("tr")]
    return []


def slug(name):
    return name if name is None else name.strip().lower().replace(" ", "-")


def parse_country_names(page):
    rows = table_rows(page["body"], "wpr-table") if page["status"] == 200 else []
    return rows and [name for _, name in rows]


def parse_city_page(page):
    """Return the page's ``(city, population)`` rows and its failure reason, if any."""
    if page is None:
        return [], "page_absent"
    if page["status"] != 200:
        return [], "page_transport" if page["status"] is None else "page_status"
    rows = table_rows(page["body"])
    return (
        ([], "page_broken")
        if rows is None or any(None in row for row in rows)
        else (rows, None)
    )


def get_latest_attempts(rows, key_col, attempt_col):
    return {
        (row["run_id"], row[key_col]): row
        for row in sorted(rows, key=lambda row: row[attempt_col])
    }


def scrape(lake, limit=None, strict=False):
    """Yield the index page, ``(outcome, slug)`` and city listings for each run."""
    city_pages = get_latest_attempts(lake["city_pages"], "slug", "page_id")
    for index_page in lake["index_pages"]:
        yield index_page, *_scrape_run(index_page, city_pages, limit, strict)


def _scrape_run(index_page, city_pages, limit, strict):
    if index_page["status"] != 200:
        return ("index_status", None), []
    countries = parse_country_names(index_page)
    if countries is None or None in countries[:limit]:
        return ("index_broken", None), []
    listings = []
    for country_pos, country in enumerate(countries[:limit]):
        cities, failure_reason = parse_city_page(
            city_pages.get((index_page["run_id"], slug(country)))
        )
        if strict and failure_reason in ("page_transport", "page_broken"):
            return (failure_reason, slug(country)), []
        run = {
            "run_id": index_page["run_id"],
            "run_date": index_page["run_date"],
            "country_pos": country_pos,
        }
        for city_pos, (city, population) in enumerate(cities):
            listings.append(
                run
                | {
                    "city_pos": city_pos,
                    "country": country,
                    "city": city,
                    "population": population,
                }
            )
    return ("ok", None), listings
