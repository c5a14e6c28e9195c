"""Link 64-bit fingerprints within a Hamming distance using a self-join on binary tries.

Nodes are traversed in pairs. Descending to children with different bits adds one to the distance,
and a pair is pruned as soon as it exceeds ``max_distance``. Nothing could be pruned near the root
of a full trie, so the bits are split into ``max_distance + 2`` blocks. Matching fingerprints agree
on at least two whole blocks, so each choice of two blocks and their values roots a separate trie.

A trie within the size limit is traversed by a single task. Oversized tries are split with Spark
joins, using the same pruning rule, until every node fits. The remaining candidate node pairs are
then distributed across tasks.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from starsift.llm.batches import runs, rebatch_by_group
from starsift.operators.lookup import lookup_join
from starsift.storage import checkpoint, scratch_table

BITS = 64
MAX_NODE_SIZE = 20_000

_LEVELS_PER_JOIN = 4
_PAIRS_PER_STEP = 100_000
# A group is either one node to self-join, or a left and a right node to join with each other.
_SELF, _LEFT, _RIGHT = 0, 1, 2


def spanning_links(
    fingerprints: DataFrame, max_distance: int, max_node_size: int = MAX_NODE_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that span each connected component of matching fingerprints.

    ``fingerprints`` must be a materialised table with unique ``fingerprint`` values. Each task
    emits one edge per non-root member of its local components, rather than every matching pair.
    """
    masks = array(*[_mask_literal(mask) for mask in _root_masks(max_distance)])
    members = fingerprints.select("fingerprint", explode(masks).alias("root"))
    members = members.select(
        "fingerprint", _node_key(col("root"), depth=0).alias("node")
    )
    oversized = _find_oversized_nodes(members, max_node_size)
    if oversized.isEmpty():
        join_rows = _build_join_rows(members, col("node"), lit(_SELF))
    else:
        members = lookup_join(members, oversized, "node", "left")
        join_rows = _build_join_rows(
            members.filter("size IS NULL"), col("node"), lit(_SELF)
        ).union(
            _split_oversized_nodes(
                members.filter("size IS NOT NULL"),
                oversized,
                max_distance,
                max_node_size,
            )
        )
    partitioned = join_rows.repartition("group").sortWithinPartitions(
        "group", "side", "fingerprint"
    )
    return partitioned.mapInArrow(
        partial(_join_groups, max_distance), "a bigint, b bigint"
    )


def _root_masks(max_distance: int) -> list[int]:
    n_blocks = max_distance + 2
    boundaries = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    block_masks = [
        (1 << high) - (1 << low) for low, high in itertools.pairwise(boundaries)
    ]
    return [first | second for first, second in itertools.combinations(block_masks, 2)]


def _mask_literal(mask: int) -> Column:
    return lit(int(np.uint64(mask).view(np.int64))).cast("long")


def _node_key(root_mask: Column, depth: int) -> Column:
    """Build a node key: the ``bits`` under the ``known`` mask (root plus top ``depth`` bits)."""
    known_mask = root_mask.bitwiseOR(_mask_literal((1 << BITS) - (1 << (BITS - depth))))
    bits = known_mask.bitwiseAND(col("fingerprint"))
    return struct(
        root_mask.alias("root"), known_mask.alias("known"), bits.alias("bits")
    )


def _find_oversized_nodes(members: DataFrame, max_node_size: int) -> DataFrame:
    sizes = members.groupBy("node").agg(count("*").alias("size"))
    return checkpoint(sizes.filter(col("size") > max_node_size))


def _build_join_rows(members: DataFrame, group_key: Column, side: Column) -> DataFrame:
    return members.select(
        xxhash64(group_key).alias("group"), side.alias("side"), "fingerprint"
    )


def _split_oversized_nodes(
    members: DataFrame, oversized: DataFrame, max_distance: int, max_node_size: int
) -> DataFrame:
    """Split oversized nodes and return join rows for the node pairs within ``max_distance``."""
    pairs = oversized.select(col("node").alias("a"), col("node").alias("b"))
    min_distance = expr("bit_count((a.bits ^ b.bits) & a.known & b.known)")
    for depth in range(_LEVELS_PER_JOIN, BITS + 1, _LEVELS_PER_JOIN):
        child_key = when(col("size").isNotNull(), _node_key(col("node.root"), depth))
        members = scratch_table(
            members.withColumn("child", coalesce(child_key, "node")), "nodes"
        )
        children = members.select("node", "child").distinct()
        pairs = checkpoint(
            pairs.join(children.toDF("a", "child_a"), "a")
            .join(children.toDF("b", "child_b"), "b")
            .filter("a != b OR child_a <= child_b")
            .select(col("child_a").alias("a"), col("child_b").alias("b"))
            .filter(min_distance <= max_distance)
        )
        members = members.select("fingerprint", col("child").alias("node"))
        oversized = _find_oversized_nodes(members, max_node_size)
        if oversized.isEmpty():
            break
        members = lookup_join(members, oversized, "node", "left")

    pair_key = struct("a", "b")
    left_side = when(expr("a = b"), _SELF).otherwise(_LEFT)
    left_df = pairs.join(members.withColumnRenamed("node", "a"), "a")
    right_df = pairs.filter("a != b").join(members.withColumnRenamed("node", "b"), "b")
    return _build_join_rows(left_df, pair_key, left_side).union(
        _build_join_rows(right_df, pair_key, lit(_RIGHT))
    )


def _join_groups(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "group"):
        groups, sides, fingerprints = (column.to_numpy() for column in batch.columns)
        starts, sizes = runs(groups, sides)
        nodes = np.stack([starts, starts + sizes])
        left = np.flatnonzero(sides[starts] != _RIGHT)
        right = left + (sides[starts[left]] == _LEFT)
        # Flip the sign bit to convert Spark's signed sort order to the trie's unsigned leaf order.
        leaves = fingerprints.view(np.uint64) ^ np.uint64(1 << (BITS - 1))
        labels = np.arange(len(batch))
        for a, b in find_close_leaf_pairs(
            leaves, nodes[:, left], nodes[:, right], max_distance
        ):
            _union_components(labels, a, b)
        non_roots = np.flatnonzero(labels != np.arange(len(batch)))
        yield pa.record_batch(
            {"a": fingerprints[labels[non_roots]], "b": fingerprints[non_roots]}
        )


def find_close_leaf_pairs(
    leaves: np.ndarray, a: np.ndarray, b: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs and yield the indices of leaf pairs within ``max_distance``.

    A node is a column ``(start, end)`` of ``a`` or ``b``: a sorted range of ``leaves``, in which
    those whose next bit is 0 come first. Pairs are processed depth-first in bounded batches.
    """
    ones_before = np.zeros((BITS, len(leaves) + 1), np.int32)
    for bit in range(BITS):
        ones_before[bit, 1:] = np.cumsum(leaves >> np.uint64(bit) & np.uint64(1))
    stack = [(BITS - 1, np.vstack([a, b, np.zeros_like(a[0])]))]
    while stack:
        bit, pairs = stack.pop()
        a_start, a_end, b_start, b_end, _ = pairs
        # Two single-leaf nodes cannot branch further, so compute their full distance directly.
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        distance = np.bitwise_count(leaves[a_start] ^ leaves[b_start])
        is_match = is_leaf_pair & (a_start != b_start) & (distance <= max_distance)
        yield a_start[is_match], b_start[is_match]

        children = _child_pairs(pairs[:, ~is_leaf_pair], ones_before[bit], max_distance)
        for offset in range(0, children.shape[1], _PAIRS_PER_STEP):
            stack.append((bit - 1, children[:, offset : offset + _PAIRS_PER_STEP]))


def _child_pairs(
    pairs: np.ndarray, ones_before: np.ndarray, max_distance: int
) -> np.ndarray:
    a_start, a_end, b_start, b_end, distance = pairs
    a_split = a_end - (ones_before[a_end] - ones_before[a_start])
    b_split = b_end - (ones_before[b_end] - ones_before[b_start])
    children = np.hstack(
        [
            np.stack([a_start, a_split, b_start, b_split, distance]),
            np.stack([a_split, a_end, b_split, b_end, distance]),
            np.stack([a_start, a_split, b_split, b_end, distance + 1]),
            np.stack([a_split, a_end, b_start, b_split, distance + 1])[
                :, a_start != b_start
            ],
        ]
    )
    a_start, a_end, b_start, b_end, distance = children
    return children[
        :, (a_start < a_end) & (b_start < b_end) & (distance <= max_distance)
    ]


def _union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge components along edges ``(a, b)`` in place, labelling each with its smallest index."""
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(ancestors := labels[labels], labels):
            labels[:] = ancestors
