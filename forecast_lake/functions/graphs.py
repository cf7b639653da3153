"""Connected-component labelling within a single task, for graphs of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_connected_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes ``0..num_nodes-1`` with the smallest node in their component, given edges ``(left[i], right[i])``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def local_roots(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` to the lowest-``rank`` ``root`` of its component within each chunk of edges."""
    chunk, num_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, max_edges):
            chunk.append(batch.slice(start, max_edges))
            num_edges += chunk[-1].num_rows
            if num_edges >= max_edges:
                yield _find_component_roots(pa.concat_batches(chunk))
                chunk, num_edges = [], 0
    if chunk:
        yield _find_component_roots(pa.concat_batches(chunk))


def _find_component_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["left"], edges["right"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["left_rank"], edges["right_rank"]])
    rank_order = np.argsort(ranks)
    roots = label_connected_components(
        *np.split(np.argsort(rank_order)[codes], 2), len(ranks)
    )
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(roots), "rank": ranks[rank_order][roots]}
    )


def label_map_cells(cells: pa.Table) -> pa.Table:
    """Label distinct one-degree grid cells with the minimum cell and size of their connected region.

    Cells are adjacent if they share an edge or corner. The grid wraps at the antimeridian but not at the poles.
    """
    cells = cells.sort_by([("cell_lat", "ascending"), ("cell_lon", "ascending")])
    lat = cells["cell_lat"].to_numpy()
    lon = cells["cell_lon"].to_numpy()
    cell_ids = lat * 360 + lon + 180
    offsets = ((0, 1), (1, -1), (1, 0), (1, 1))
    adjacent_ids = np.concatenate(
        [(lat + dlat) * 360 + (lon + 180 + dlon) % 360 for dlat, dlon in offsets]
    )
    positions = np.searchsorted(cell_ids, adjacent_ids) % len(cell_ids)
    match_indices = np.flatnonzero(cell_ids[positions] == adjacent_ids)
    roots = label_connected_components(
        match_indices % len(cell_ids), positions[match_indices], len(cell_ids)
    )
    regions = {
        "region_lat": lat[roots],
        "region_lon": lon[roots],
        "region_cells": np.bincount(roots)[roots],
    }
    return pa.table(dict(zip(cells.column_names, cells.columns)) | regions)
