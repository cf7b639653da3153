"""Text and array expressions that run in near-linear time on very long documents."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS_PER_STRETCH = 16 * 1024


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase only ``A`` to ``Z``. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda Spark would evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ... ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(log n) passes (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(
        values,
        lambda array: F.aggregate(
            index_range(F.ceil(F.log2(F.size(array) + 1))), array, scan_step
        ),
    )


def split_into_chunks(
    text: Column | str, word: str, separator: str, overlap: int = 0
) -> Column:
    """Split text into chunks of ``WORDS_PER_STRETCH`` words, to avoid holding all of its words in one array.

    ``word`` and ``separator`` are character classes that together cover every character. Each chunk also
    includes the first ``overlap`` words of the next.
    """
    token = f"(?:{word}++{separator}*+)"
    pattern = f"(?=({token}{{1,{WORDS_PER_STRETCH + overlap}}}+)){token}{{1,{WORDS_PER_STRETCH}}}+"
    is_short = F.octet_length(text) <= 2 * WORDS_PER_STRETCH
    return F.when(is_short, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(pattern), 1)
    )
