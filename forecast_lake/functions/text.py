"""Column expressions for cleaning and parsing scraped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the ideographic space (U+3000) has the highest code point.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(ord("\u3000") + 1))))

_POPULATION_PATTERN = r"\A([0-9]{1,12}|[0-9]{1,3}(,[0-9]{3}){1,3})\z"


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave line breaks and non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def slugify(name: Column | str) -> Column:
    """Convert a country name to the page service's URL slug, preserving accents and punctuation."""
    return F.replace(F.lower(strip_text(name)), F.lit(" "), F.lit("-"))


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null, matching a CSV round trip."""
    return F.nullif(text, F.lit(""))


def parse_population(text: Column | str) -> Column:
    """Parse a population like ``1204300`` or ``1,204,300``; return null for estimates like ``~5,000`` or ``0.02M``."""
    is_valid = F.regexp_like(text, F.lit(_POPULATION_PATTERN))
    return F.when(is_valid, F.replace(text, F.lit(","), F.lit("")).try_cast("bigint"))
