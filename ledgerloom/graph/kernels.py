"""NumPy kernels for local graph traversal within a bounded batch of a partition.

Edges resolved within a task need no shuffle, which eliminates most of the join iterations.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTER_SCHEMA = "node string, root string, depth bigint, arrived boolean"


def shortcut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use pointer jumping to point each `node` at its root, or at its first ancestor outside the batch."""
    for batch in batches:
        node, parent = batch["node"], batch["parent"]
        parent_idx = pc.index_in(parent, value_set=node).fill_null(-1).to_numpy()
        ancestor_idx = np.where(parent_idx < 0, np.arange(len(batch)), parent_idx)
        depth = (parent_idx >= 0).astype(np.int64)
        while (ancestor_idx[ancestor_idx] != ancestor_idx).any():
            depth = depth + depth[ancestor_idx]
            ancestor_idx = ancestor_idx[ancestor_idx]
        external_ancestor = parent.take(ancestor_idx)
        has_external_ancestor = external_ancestor.is_valid().to_numpy(
            zero_copy_only=False
        )
        yield pa.record_batch(
            {
                "node": node,
                "root": pc.coalesce(external_ancestor, node.take(ancestor_idx)),
                "depth": depth + has_external_ancestor,
                "arrived": ~has_external_ancestor,
            }
        )


def elect_leaders(
    batches: Iterable[pa.RecordBatch], edges_per_piece: int
) -> Iterator[pa.RecordBatch]:
    """Within each batch of edges, label every vertex with the lowest-ranked vertex in its connected component."""
    for edges in _rebatch(batches, edges_per_piece):
        endpoints = pa.concat_arrays([edges["src"], edges["dst"]]).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate(
            [edges["src_rank"], edges["dst_rank"]]
        )
        rank_order = np.argsort(ranks)
        leaders = rank_order[
            min_component_labels(
                len(ranks), *np.split(np.argsort(rank_order)[endpoints.indices], 2)
            )
        ]
        yield pa.record_batch(
            {
                "vertex": endpoints.dictionary.take(rank_order),
                "leader": endpoints.dictionary.take(leaders),
                "leader_rank": ranks[leaders],
            }
        )


def min_component_labels(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find: link higher roots to lower ones, compress paths, and repeat."""
    root = np.arange(num_vertices)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


def _rebatch(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)
