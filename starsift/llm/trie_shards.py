"""Build the trie nodes for one range shard of conversations from padded matrices of turn ids.

A node's rows are contiguous in sorted order, and each node metric is a sum of per-row values that
depend only on the longest common prefix (LCP) with the next row. Given the first row of the next
shard, a shard can therefore compute exact partial aggregates for any node.
"""

import hashlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.batches import (
    flat_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from starsift.matrices import pad_rows

DIGEST_BYTES = 16
COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# ``seam`` is the merge key of a node that may span shards: a digest of its turns.
PARTIAL_NODES_SCHEMA = (
    "seam binary, parent_seam binary, conv_id bigint, depth bigint, parent_conv_id bigint, "
    f"{' bigint, '.join(COUNT_COLUMNS)} bigint, ending_ids array<bigint>"
)

_MAX_COLUMNS = 256


def sort_paths(
    turn_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the paths and each one's LCP length with its predecessor.

    Turn ids must be positive. The first path has an LCP of -1. Each matrix is at most about twice
    as wide as its average row. Rows still tied at the last column are sorted in another pass, so
    one long path does not force padding on all the others.
    """
    lengths = np.diff(offsets)
    order = np.arange(len(lengths))
    lcp = np.zeros_like(lengths)
    lcp[:1] = -1
    tied, depth = np.arange(len(lengths)), 0
    while len(tied) > 1 and (remaining := lengths[order[tied]] - depth).any():
        rows = order[tied]
        chunk_lengths = np.minimum(
            remaining, min(int(2 * remaining.mean()) + 1, _MAX_COLUMNS)
        )
        turns = pad_rows(
            turn_ids[concat_ranges(offsets[rows] + depth, chunk_lengths)], chunk_lengths
        )
        matrix = np.column_stack([np.cumsum(lcp[tied] < depth), turns])
        chunk_order = np.lexsort(matrix.T[::-1])
        order[tied], matrix = rows[chunk_order], matrix[chunk_order]
        changes = (matrix[1:] != matrix[:-1]) | (matrix[1:] == 0)
        starts_node = np.logical_or.accumulate(changes, axis=1)[:, 1:]
        lcp[tied[1:]] += np.count_nonzero(~starts_node, axis=1)
        depth += turns.shape[1]
        matches_prev = lcp[tied] == depth
        tied = tied[matches_prev | np.roll(matches_prev, -1)]
    return order, lcp


def shard_nodes(shard: pa.Table) -> pa.Table:
    """Compute a shard's partial trie nodes, matching ``PARTIAL_NODES_SCHEMA``.

    ``shard`` has the columns ``conv_id``, ``path``, ``sizes`` and ``is_fence``. ``is_fence`` marks
    the boundary row, which is the first row of the next shard; the last shard has none.
    """
    shard = shard.sort_by("conv_id")
    paths = shard["path"].combine_chunks()
    digests, offsets = flat_bytes(paths)
    offsets = offsets // DIGEST_BYTES
    turn_ids = np.unique(digests.view(f"S{DIGEST_BYTES}"), return_inverse=True)[1] + 1
    order, lcp_prev = sort_paths(turn_ids, offsets)
    order = order[: len(order) - pc.sum(shard["is_fence"]).as_py()]
    lengths = np.diff(offsets)[order]
    lcp_next = np.append(lcp_prev[1:], -1)

    # A cell is a (row, depth) pair. Sorted by depth, each node is a contiguous run of cells.
    cell_offsets = lengths_to_offsets(lengths + 1)
    all_depths = concat_ranges(np.zeros_like(lengths), lengths + 1)
    cells = np.argsort(all_depths, kind="stable")
    rows = np.repeat(np.arange(len(order)), lengths + 1)[cells]
    depths = all_depths[cells]
    is_start = lcp_prev[rows] < depths
    starts = np.flatnonzero(is_start)
    cell_to_node = np.empty_like(cells)
    cell_to_node[cells] = np.cumsum(is_start) - 1

    length = lengths[rows]
    lcp = lcp_next[rows]
    first_turn = offsets[order[rows]]
    byte_offsets = lengths_to_offsets(pc.list_flatten(shard["sizes"]).to_numpy())
    shared_bytes = (
        byte_offsets[first_turn + lcp] - byte_offsets[first_turn + depths.clip(1) - 1]
    )
    is_child_end = (lcp <= depths) & (depths < length)
    is_leaf_end = lcp < length
    addends = (
        np.ones_like(rows),
        is_child_end,
        is_leaf_end,
        shared_bytes * (lcp >= depths),
    )
    counts = [np.add.reduceat(addend, starts, dtype=np.int64) for addend in addends]
    conv_ids = shard["conv_id"].to_numpy()[order[rows]]
    is_terminal = depths == length
    min_conv_ids = np.minimum.reduceat(conv_ids, starts)

    merge_keys = np.full(len(starts), None)
    if len(order):
        for row, depth in ((0, lengths[0]), (len(order) - 1, lcp_next[len(order) - 1])):
            path_nodes = cell_to_node[cell_offsets[row] :][: depth + 1]
            merge_keys[path_nodes] = _prefix_digests(paths[order[row]].as_py())[
                : depth + 1
            ]
    parents = cell_to_node[cells[starts] - 1]
    is_root = depths[starts] == 0
    ending_ids = list_array(
        conv_ids[is_terminal],
        lengths_to_offsets(is_terminal)[np.append(starts, len(rows))],
    )
    return pa.table(
        {
            "seam": pa.array(merge_keys, pa.binary()),
            "parent_seam": pa.array(merge_keys[parents], pa.binary(), is_root),
            "conv_id": min_conv_ids,
            "depth": depths[starts],
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=is_root),
            **dict(zip(COUNT_COLUMNS, counts)),
            "ending_ids": ending_ids,
        }
    )


def _prefix_digests(path: bytes) -> np.ndarray:
    turns = (
        path[offset : offset + DIGEST_BYTES]
        for offset in range(0, len(path), DIGEST_BYTES)
    )
    digests = accumulate(
        turns, lambda acc, turn: hashlib.sha256(acc + turn).digest(), initial=b""
    )
    return np.fromiter(digests, object)
