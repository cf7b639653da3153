"""Count the key paths in JSON documents. Nesting depth is unknown, so the traversal runs in Python."""

from __future__ import annotations

import json
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _parse(body: str):
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    try:
        return decoder.decode(body)
    except RecursionError:
        # The C scanner is limited by the native stack; the Python fallback only by the recursion limit.
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(min(original_limit + 2 * len(body), 2**31 - 1))
    try:
        return decoder.decode(body)
    finally:
        sys.setrecursionlimit(original_limit)


def count_paths(body: str) -> Counter:
    """Count values below the root by ``(path, json_type)``. The result is empty unless ``body`` is a JSON object."""
    counts = Counter()
    try:
        root = _parse(body)
    except ValueError:
        return counts
    # Process all values that share a path together, so most loops run in C.
    stack = (
        [(key, [value]) for key, value in root.items()]
        if isinstance(root, dict)
        else []
    )
    while stack:
        path, values = stack.pop()
        types = list(map(type, values))
        for value_type in set(types):
            counts[path, _JSON_TYPES[value_type]] += types.count(value_type)
            if value_type is list:
                stack.append(
                    (
                        f"{path}[]",
                        list(chain.from_iterable(v for v in values if type(v) is list)),
                    )
                )
            elif value_type is dict:
                values_by_key = defaultdict(list)
                for key, value in chain.from_iterable(
                    v.items() for v in values if type(v) is dict
                ):
                    values_by_key[key].append(value)
                stack.extend(
                    (f"{path}.{key}", child_values)
                    for key, child_values in values_by_key.items()
                )
    return counts


def census_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate batches of ``run_date`` and ``body`` into partial counts by date, path and JSON type."""
    schema = pa.schema(
        {
            "run_date": pa.date32(),
            "path": pa.string(),
            "json_type": pa.string(),
            "occurrences": pa.int64(),
            "responses": pa.int64(),
        }
    )
    for batch in batches:
        occurrences, responses = defaultdict(Counter), defaultdict(Counter)
        for day, body in zip(batch["run_date"].to_pylist(), batch["body"]):
            counts = count_paths(body.as_py())
            occurrences[day].update(counts)
            responses[day].update(counts.keys())
        # JSON keys can contain lone surrogates, which cannot be encoded as UTF-8.
        rows = [
            dict(
                zip(
                    schema.names,
                    (
                        day,
                        path.encode(errors="replace"),
                        json_type,
                        count,
                        responses[day][path, json_type],
                    ),
                )
            )
            for day, counts in occurrences.items()
            for (path, json_type), count in counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)
