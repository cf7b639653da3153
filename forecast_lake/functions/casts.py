"""Strict casts from strings, built as SQL expressions.

Spark's built-in casts are too lenient for loading: they trim whitespace and accept ``NaN``, ``1d`` or ``2024-3``.
The expressions are SQL strings because a wide table needs hundreds of them, and sending one string to the
JVM is much faster than making the equivalent ``Column`` calls.
"""

from __future__ import annotations

from pyspark.sql.types import DataType

from forecast_lake.schemas import DATE, DOUBLE, INT, TEXT

DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
BIGINT_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_OF_DAY_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

MIN_INT, MAX_INT = -(2**31), 2**31 - 1


def matches(text: str, pattern: str) -> str:
    """Build a predicate that checks the SQL expression ``text`` against one of the patterns above."""
    return f"{text} RLIKE r'{pattern}'"


def is_finite(number: str) -> str:
    """Build a predicate that checks whether a double is neither infinite nor NaN."""
    return f"abs({number}) < double('Infinity')"


def is_whole(number: str, low: int = MIN_INT, high: int = MAX_INT) -> str:
    """Build a predicate that checks whether a double is an integer within bounds (default: the ``INT`` range)."""
    return f"({number} >= {low} AND {number} <= {high} AND {number} = rint({number}))"


def _has_no_fraction(text: str) -> str:
    """Build a predicate that checks whether a decimal string is an integer once its exponent is applied."""
    unsigned = f"trim(LEADING '+-' FROM lower({text}))"
    mantissa, exponent = (
        f"split_part({unsigned} || 'e0', 'e', {part})" for part in (1, 2)
    )
    num_digits = f"length(trim(TRAILING '0' FROM replace({mantissa}, '.', '')))"
    return f"({num_digits} = 0 OR {num_digits} - length(split_part({mantissa}, '.', 1)) <= try_cast({exponent} AS DOUBLE))"


def strict_cast(text: str, data_type: DataType) -> str:
    """Cast ``text`` to ``data_type``, yielding null for invalid values. ``800.0`` is accepted as the integer 800."""
    if data_type == TEXT:
        return text
    if data_type == DATE:
        return f"IF({matches(text, ISO_DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"
    if data_type in (DOUBLE, INT):
        # The lambda parses the number once for all checks. It also keeps a wide table's casts out of
        # whole-stage code generation, which would produce a single method too large to JIT-compile.
        is_valid = is_finite("n")
        if data_type == INT:
            # A double only loses the fractional part beyond 15 digits or on underflow.
            is_exact = f"length({text}) <= IF(n = 0, 5, 15)"
            is_valid = f"{is_whole('n')} AND ({is_exact} OR {_has_no_fraction(text)})"
        number = f"get(filter(array(try_cast({text} AS DOUBLE)), n -> {is_valid}), 0)"
        return f"IF({matches(text, DECIMAL_PATTERN)}, CAST({number} AS {data_type.simpleString()}), NULL)"
    raise TypeError(f"no strict conversion from text to {data_type.simpleString()}")
