"""Find CSV record boundaries in a byte range of a file without parsing the records.

A line feed ends a record if it is preceded by an even number of quotes in the file and its line is not empty.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from forecast_lake.functions.storage import open_file

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORD_ENDS_TYPE = "struct<records: bigint, first_end: bigint, last_end: bigint>"
BLOCK_SCHEMA = f"file_id string, size bigint, start bigint, end bigint, quotes bigint, even {_RECORD_ENDS_TYPE}, odd {_RECORD_ENDS_TYPE}"
CHUNK_SCHEMA = "file_id string, content binary, records_before bigint"

_LINE_FEED, _RETURN, _QUOTE = b'\n\r"'
# Detecting an empty line needs a two-byte lookbehind. These bytes pad the start of a file or record.
_LINE_START = b"\n\n"


def count_in_blocks(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Count each block's ``quotes``, and its record ends for both ``even`` and ``odd`` preceding quote counts."""
    for block in _iter_rows(batches):
        start = block["start"]
        lookbehind = min(block["start"], len(_LINE_START))
        with open_file(block["file_id"]) as file:
            content = _LINE_START[lookbehind:] + file.read_at(
                block["end"] - start + lookbehind, start - lookbehind
            )
        line_ends, is_odd, block["quotes"] = _find_line_ends(content)
        for parity, record_ends in (
            ("even", line_ends[~is_odd] + start),
            ("odd", line_ends[is_odd] + start),
        ):
            if len(record_ends):
                block[parity] = {
                    "records": len(record_ends),
                    "first_end": record_ends[0],
                    "last_end": record_ends[-1],
                }
        yield pa.RecordBatch.from_pylist([block], schema)


def read_pieces(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record-aligned byte ranges into chunks of about ``piece_bytes``, each prefixed with its file's header."""
    for byte_range in _iter_rows(batches):
        with open_file(byte_range["file_id"]) as file:
            header = file.read_at(byte_range["header_end"], 0)
            content = file.read_at(
                byte_range["end"] - byte_range["start"], byte_range["start"]
            )
        line_ends, is_odd, _ = _find_line_ends(_LINE_START + content)
        starts = np.concatenate([[0], line_ends[~is_odd][:-1]])
        first_indices = np.flatnonzero(np.diff(starts // piece_bytes, prepend=-1))
        for first_index, start, end in zip(
            first_indices,
            starts[first_indices],
            [*starts[first_indices[1:]], len(content)],
        ):
            chunk = (
                byte_range["file_id"],
                header + content[start:end],
                byte_range["records_before"] + first_index,
            )
            yield pa.record_batch([[value] for value in chunk], schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _find_line_ends(content: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the end offsets of non-empty lines, whether each follows an odd number of quotes, and the quote count.

    The first two bytes are lookbehind only; offsets are relative to the third byte.
    """
    values = np.frombuffer(content, np.uint8)
    line_feeds, quotes = (
        np.flatnonzero(values[len(_LINE_START) :] == byte)
        for byte in (_LINE_FEED, _QUOTE)
    )
    previous_bytes = np.where(
        values[line_feeds + 1] == _RETURN, values[line_feeds], values[line_feeds + 1]
    )
    line_feeds = line_feeds[previous_bytes != _LINE_FEED]
    return line_feeds + 1, np.searchsorted(quotes, line_feeds) % 2 == 1, len(quotes)
