"""Split CSV text stored in a column into records and fields.

``from_csv`` parses a single record and does not report its field count, so whole files are split with
regular expressions. All quantifiers are possessive, so matching takes linear time and constant stack
space regardless of file or field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
_FIELD_AND_COMMA_PATTERN = r'\G((?:[^",]++|"[^"]*+")*+),'


def split_records(content: Column | str) -> Column:
    """Split file content into records on unquoted LF or CRLF, skipping empty lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def first_record(content: Column | str) -> Column:
    """Return a file's header record, or null if the file is blank."""
    return F.regexp_substr(content, F.lit(_RECORD_PATTERN))


def split_fields(record: Column | str) -> Column:
    """Split a record into unquoted, untrimmed fields. Records without quotes use a plain comma split."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    has_quotes = F.contains(record, F.lit('"'))
    return F.when(has_quotes, F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)
