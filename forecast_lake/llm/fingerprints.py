"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of paragraph digests (Eppstein et al., "What's the
Difference?", 2011). Subtracting two tables cancels the paragraphs they share, and peeling the cells that
hold a single digest recovers the rest. If the difference exceeds the table's capacity, decoding fails and
is retried with both tables rebuilt at about twice the size.

A paragraph is a non-blank line with leading and trailing whitespace stripped. Order is ignored,
but every occurrence of a duplicate paragraph counts. Null text is treated as empty.
"""

from __future__ import annotations

import base64
import struct
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from forecast_lake.llm.batches import batch_udf, each_text
from forecast_lake.llm.expressions import text_or_empty

# Cells per subtable. Each digest is added to one cell in each of the three subtables.
DEFAULT_TABLE_WIDTH = 10

_NUM_SUBTABLES = 3
_MAX_EXTRA_DOUBLINGS = 12
# A cell is a 16-byte integer that packs, from the lowest bits up, a count, a digest sum and a checksum sum.
_CELL_BYTES = 16
_COUNT_BITS, _DIGEST_BITS = 32, 64
_CELL_MASK, _COUNT_MASK, _DIGEST_MASK = (
    (1 << bits) - 1 for bits in (8 * _CELL_BYTES, _COUNT_BITS, _DIGEST_BITS)
)

_DIFF_SCHEMA = (
    "removed array<string>, added array<string>, likeness double, retries int"
)


def hash_paragraphs(text: str) -> list[int]:
    """Return a 64-bit digest per paragraph. Duplicates get distinct seeds, since equal digests cannot be peeled."""
    paragraphs = Counter(filter(None, map(str.strip, text.split("\n"))))
    return [
        xxh3_64_intdigest(line.encode(), seed)
        for line, count in paragraphs.items()
        for seed in range(count)
    ]


def sketch(digests: list[int], width: int = DEFAULT_TABLE_WIDTH) -> list[int]:
    """Build an IBLT from the digests and return its cells."""
    cells = [0] * (_NUM_SUBTABLES * width)
    for digest in digests:
        entry, indices = _build_cell_entry(digest, width)
        for index in indices:
            cells[index] = cells[index] + entry & _CELL_MASK
    return cells


def decode_table_diff(
    old: list[int], new: list[int]
) -> tuple[list[int], list[int]] | None:
    """Return the digests removed and added between two tables, or None if there are too many to decode."""
    cells = [
        old_cell - new_cell & _CELL_MASK
        for old_cell, new_cell in zip(old, new, strict=True)
    ]
    digests_by_sign = {1: [], -1: []}
    pending = list(range(len(cells)))
    while pending and len(digests_by_sign[1]) + len(digests_by_sign[-1]) < len(cells):
        index = pending.pop()
        sign = {1: 1, _COUNT_MASK: -1}.get(cells[index] & _COUNT_MASK)
        if sign is None:
            continue
        cell_value = sign * cells[index] & _CELL_MASK
        digest = cell_value >> _COUNT_BITS & _DIGEST_MASK
        entry, indices = _build_cell_entry(digest, len(cells) // _NUM_SUBTABLES)
        if entry == cell_value and index in indices:
            digests_by_sign[sign].append(digest)
            pending += indices
            for index in indices:
                cells[index] = cells[index] - sign * entry & _CELL_MASK
    return None if any(cells) else (digests_by_sign[1], digests_by_sign[-1])


def difference(
    old_print: str | None, new_print: str | None, old_text: str, new_text: str
) -> dict | None:
    """Compute the :func:`compare_versions` result for a single pair of versions."""
    old, new = tables = _decode_fingerprint(old_print or ""), _decode_fingerprint(
        new_print or ""
    )
    retries, changes = 0, (
        decode_table_diff(old, new) if old and len(old) == len(new) else None
    )
    if changes is None:
        version_digests = hash_paragraphs(old_text), hash_paragraphs(new_text)
        if not all(
            _table_matches_digests(table, digests)
            for table, digests in zip(tables, version_digests)
            if table
        ):
            return None
        if not old or len(old) != len(new):
            old, new = map(sketch, version_digests)
            changes = decode_table_diff(old, new)
    num_paragraphs = sum(cell & _COUNT_MASK for cell in old + new) // _NUM_SUBTABLES
    while changes is None:
        if len(old) > num_paragraphs << _MAX_EXTRA_DOUBLINGS:
            raise RuntimeError(
                "two paragraph digests fall into the same cells at every size"
            )
        old, new = [
            sketch(digests, 2 * len(old) // _NUM_SUBTABLES + 1)
            for digests in version_digests
        ]
        retries, changes = retries + 1, decode_table_diff(old, new)
    removed, added = (
        [f"{digest:016x}" for digest in sorted(digests)] for digests in changes
    )
    num_changed = len(removed) + len(added)
    similarity = (
        (num_paragraphs - num_changed) / (num_paragraphs + num_changed)
        if num_paragraphs
        else 1.0
    )
    return {
        "removed": removed,
        "added": added,
        "likeness": similarity,
        "retries": retries,
    }


def fingerprint(text: Column | str, width: int = DEFAULT_TABLE_WIDTH) -> Column:
    """Return the text's Base64-encoded IBLT. It is deterministic, and its length depends only on ``width``."""

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _encoded(sketch(hash_paragraphs(text), width))
                for text in each_text(texts)
            ],
            pa.string(),
        )

    return batch_udf(fingerprint_texts, "string")(text_or_empty(text))


def compare_versions(
    old_print: Column | str,
    new_print: Column | str,
    old_text: Column | str,
    new_text: Column | str,
) -> Column:
    """Return the hex digests of the paragraphs ``removed`` and ``added`` between two fingerprints.

    ``likeness`` is the Jaccard similarity of the paragraphs, or 1 for two empty texts. The texts are only
    used for ``retries`` with a larger table, or if a fingerprint is null or the widths differ.
    If they are needed but do not match the fingerprints, the result is null. Texts may have any length.
    """

    def compare_pairs(
        old_prints: pa.Array,
        new_prints: pa.Array,
        old_texts: pa.Array,
        new_texts: pa.Array,
    ) -> pa.Array:
        list_type = pa.list_(pa.string())
        schema = pa.struct(
            {
                "removed": list_type,
                "added": list_type,
                "likeness": pa.float64(),
                "retries": pa.int32(),
            }
        )
        return pa.array(
            map(
                difference,
                *map(each_text, (old_prints, new_prints, old_texts, new_texts)),
            ),
            schema,
        )

    compare_udf = batch_udf(compare_pairs, _DIFF_SCHEMA)
    return compare_udf(
        old_print, new_print, text_or_empty(old_text), text_or_empty(new_text)
    )


def _build_cell_entry(digest: int, width: int) -> tuple[int, tuple[int, int, int]]:
    """Return a digest's packed entry and the indices of the cells it maps to."""
    checksum, hash1, hash2, hash3 = struct.unpack(
        "<4I", xxh3_128_digest(digest.to_bytes(8))
    )
    entry = (checksum << _DIGEST_BITS | digest) << _COUNT_BITS | 1
    return entry, (hash1 % width, width + hash2 % width, 2 * width + hash3 % width)


def _table_matches_digests(cells: list[int], digests: list[int]) -> bool:
    """Check that a table matches the digests' count and sum. Any single subtable holds both totals."""
    total = sum(cells[: len(cells) // _NUM_SUBTABLES])
    return (total & _COUNT_MASK, total >> _COUNT_BITS & _DIGEST_MASK) == (
        len(digests),
        sum(digests) & _DIGEST_MASK,
    )


def _encoded(cells: list[int]) -> bytes:
    return base64.b64encode(b"".join([cell.to_bytes(_CELL_BYTES) for cell in cells]))


def _decode_fingerprint(encoded: str) -> list[int]:
    raw = base64.b64decode(encoded)
    return list(
        map(
            int.from_bytes,
            struct.unpack(f"{_CELL_BYTES}s" * (len(raw) // _CELL_BYTES), raw),
        )
    )
