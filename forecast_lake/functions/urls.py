"""Build relative request URLs. The host and API key are added when the request is sent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Endpoints of the page service and the forecast service.
INDEX_PATH = "/countries"
CITY_PAGE_PATH = "/cities/"
FORECAST_PATH = "/data/2.5/forecast"


def encode_query_value(text: Column | str) -> Column:
    """Form-encode text, leaving only RFC 3986 unreserved characters unescaped.

    Spark's encoder follows an older standard that keeps ``*`` and escapes ``~``.
    """
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def index_url() -> Column:
    """Return the URL of the country index page."""
    return F.lit(INDEX_PATH)


def city_page_url(slug: Column | str) -> Column:
    """Build the URL of the page that lists a country's cities."""
    return F.concat(F.lit(CITY_PAGE_PATH), slug)


def forecast_url(city: Column | str, num_entries: Column | int) -> Column:
    """Build the URL for a city's next ``num_entries`` forecasts, in metric units."""
    query_params = F.format_string("&cnt=%d&units=metric", F.lit(num_entries))
    return F.concat(
        F.lit(f"{FORECAST_PATH}?q="), encode_query_value(city), query_params
    )
