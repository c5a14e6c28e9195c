"""Build a prefix trie of conversation turns and compute the savings from sharing each prefix.

1. Each turn's role and text are hashed map-side to a 128-bit digest, so no text is shuffled. A
   conversation's *path* is its sequence of digests.
2. Paths are range-partitioned into shards with similar turn counts. A boundary can fall anywhere,
   even between duplicate conversations, so a common first turn or hot group does not cause skew.
3. Each shard is sorted and aggregated at every depth with NumPy; see ``trie_shards``.
4. Only nodes on a shard's first and last path can span shards. Their partial aggregates are merged.
"""

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.llm.documents import text_or_empty
from starsift.llm.trie_shards import (
    COUNT_COLUMNS,
    DIGEST_BYTES,
    PARTIAL_NODES_SCHEMA,
    shard_nodes,
)
from starsift.operators.lookup import (
    broadcast_if_small,
    lookup_join,
    estimate_table_bytes,
)
from starsift.storage import scratch_table

SHARD_TURNS = 250_000
NODE = ["conv_id", "depth"]

_MAX_BOUNDS_BYTES = 128 << 20
_SHARDS_PER_CORE = 4
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix, whose members are the conversations with it.

    ``nodes`` is keyed by the smallest member ``conv_id`` and the ``depth``, which is 0 at the root.
    Each row has ``parent_conv_id``, the member count ``n_convs`` and ``n_children``. For the node's
    subtree, including itself, ``n_leaves`` counts the leaves and ``saved_tokens`` counts the UTF-8
    bytes of text saved by storing each node once.

    ``endings`` lists the ``ending_ids`` of the conversations that end at each node, in ascending
    order. Large groups are split across several non-overlapping rows.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        shard_turns: int = SHARD_TURNS,
    ) -> "PrefixTrie":
        """Build the trie from ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns.

        Turns are ordered by number, nulls first, with ties broken by role and text. A null role or
        text is treated as empty, duplicate rows are separate turns, and rows with a null
        ``conv_id`` are dropped. ``conv_ids`` can include conversations with no turns, which end at
        the root. With no conversations there is no root. ``shard_turns`` does not affect the
        result. Each path must fit in one task, at 20 bytes per turn regardless of text length.
        """
        shards = _assign_range_shards(_stored_paths(turns, conv_ids), shard_turns)
        partials = scratch_table(
            shards.groupBy("shard").applyInArrow(shard_nodes, PARTIAL_NODES_SCHEMA),
            "nodes",
        )
        aggs = [
            F.min("conv_id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        ]
        grouped = partials.filter("seam IS NOT NULL").groupBy(
            "seam", "parent_seam", "depth"
        )
        boundary_nodes = scratch_table(grouped.agg(*aggs), "seams")

        def resolve_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
            """Set ``id_col`` for boundary nodes to the smallest ``conv_id`` across their shards."""
            ids = boundary_nodes.select(
                col("seam").alias(key), col("conv_id").alias("smallest")
            )
            joined = lookup_join(df, ids, key, "left")
            return joined.withColumn(id_col, coalesce("smallest", id_col))

        local_nodes = partials.filter("seam IS NULL").drop("ending_ids")
        nodes = local_nodes.unionByName(boundary_nodes, allowMissingColumns=True)
        endings = partials.filter(size("ending_ids") > 0).select(
            "seam", *NODE, "ending_ids"
        )
        nodes = resolve_ids(nodes, "parent_seam", "parent_conv_id")
        return cls(
            nodes.select(*NODE, "parent_conv_id", *COUNT_COLUMNS),
            resolve_ids(endings, "seam", "conv_id").select(*NODE, "ending_ids"),
        )

    def distinct_turns(self, turns: DataFrame) -> DataFrame:
        """Deduplicate shared prefixes in the ``turns`` that the trie was built from.

        Returns one row per non-root node with its key, its ``parent_conv_id``, and the ``role`` and
        ``text`` of its last turn. Together with ``endings``, this is enough to reconstruct every
        conversation. The nodes keyed by a conversation are its turns from its branch point onward,
        so the texts are shuffled only once, by ``conv_id`` alone.
        """
        fork = F.min(struct("depth", "parent_conv_id")).alias("fork")
        forks = self.nodes.filter("depth > 0").groupBy("conv_id").agg(fork)
        valid_turns = _normalise_turns(turns).filter("conv_id IS NOT NULL")
        with_depth = valid_turns.withColumn("depth", _turn_position().cast("long"))
        deduplicated = with_depth.join(forks.hint("merge"), "conv_id").filter(
            "depth >= fork.depth"
        )
        parent = when(col("depth") == col("fork.depth"), col("fork.parent_conv_id"))
        parent = coalesce(parent, "conv_id").alias("parent_conv_id")
        return deduplicated.select(*NODE, parent, "role", "text")

    def ending_digests(self) -> DataFrame:
        """Compute the SHA-256 of the comma-separated ids of the conversations ending at each node.

        SHA-256 cannot be computed in parallel, so each node's rows are streamed through one task.
        """
        ids_csv = array_join(col("ending_ids").cast("array<string>"), ",").cast(
            "binary"
        )
        runs = self.endings.repartition(*NODE).sortWithinPartitions(
            *NODE, get("ending_ids", 0)
        )
        schema = "conv_id bigint, depth bigint, ends_sha256 string"
        return runs.select(*NODE, ids_csv.alias("ids")).mapInArrow(_hash_runs, schema)


def _normalise_turns(turns: DataFrame) -> DataFrame:
    text_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    return turns.select(col("conv_id").cast("long"), "turn", *text_cols)


def _turn_position() -> Column:
    return row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    )


def _stored_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Materialise each conversation's ``path`` and the ``sizes`` of its texts.

    Texts are re-read and sorted only for conversations with tied turn numbers.
    """
    conv_id = col("conv_id").cast("long").alias("conv_id")
    df = turns = _normalise_turns(turns)
    if conv_ids is not None:
        df = turns.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    paths = scratch_table(_build_paths(df.filter("conv_id IS NOT NULL")), "paths")
    tied_ids = paths.filter("has_ties").select("conv_id")
    if not tied_ids.isEmpty():
        tied_turns = turns.join(broadcast_if_small(tied_ids), "conv_id", "left_semi")
        resolved = scratch_table(
            _build_paths(tied_turns.withColumn("turn", _turn_position())), "tied-paths"
        )
        paths = paths.filter("NOT has_ties").union(resolved)
    return paths.drop("has_ties")


def _build_paths(turns: DataFrame) -> DataFrame:
    hash_input = concat_ws(":", octet_length("role"), "role", "text")
    digest = substring(sha2(hash_input, 256), 1, 2 * DIGEST_BYTES).alias("digest")
    step = struct("turn", digest, octet_length("text").alias("size"))
    hashed = turns.select("conv_id", when(col("text").isNotNull(), step).alias("step"))
    steps = col("steps")
    is_tied = transform(
        steps,
        lambda current, i: (i > 0)
        & current["turn"].eqNullSafe(get(steps, i - 1)["turn"]),
    )
    return (
        hashed.groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .select(
            "conv_id",
            unhex(array_join(steps["digest"], "")).alias("path"),
            steps["size"].alias("sizes"),
            array_contains(is_tied, True).alias("has_ties"),
        )
    )


def _assign_range_shards(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Assign a range ``shard``, copying each shard's first row to the previous one as ``is_fence``.

    Boundary conversations are sampled with probability proportional to their turn count. Sampling
    uses a hash of the id, so task retries produce the same ranges. If the boundary rows are too
    large to broadcast, the shard size is increased.
    """
    sc = paths.sparkSession.sparkContext
    weight = size("sizes") + 1
    total_weight = paths.agg(zeroifnull(F.sum(weight))).first()[0]
    shard_size = min(
        shard_turns, total_weight // (_SHARDS_PER_CORE * sc.defaultParallelism) + 1
    )
    while True:
        is_boundary = pmod(xxhash64("conv_id"), lit(shard_size)) < weight
        boundary_rows = paths.filter(is_boundary).select("path", "conv_id")
        if estimate_table_bytes(boundary_rows) <= _MAX_BOUNDS_BYTES:
            break
        shard_size *= 2
    bounds = sc.broadcast(
        sorted((bytes(path), id_) for path, id_ in boundary_rows.collect())
    )

    @arrow_udf("int")
    def find_shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        keys = zip(path.to_pylist(), conv_id.to_pylist())
        return pa.array([bisect_right(bounds.value, key) for key in keys], pa.int32())

    shard_id = col("own")
    targets = when(is_boundary, array(shard_id, shard_id - 1)).otherwise(
        array(shard_id)
    )
    assigned = paths.withColumn("own", find_shard("path", "conv_id"))
    replicated = assigned.withColumn("shard", explode_outer(targets))
    return replicated.withColumn("is_fence", col("shard") < shard_id).drop("own")


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, runs in groupby(rows, key=lambda row: row[:2]):
            digest = hashlib.sha256(next(runs)[2])
            for _, _, ids in runs:
                digest.update(b"," + ids)
            yield *node, digest.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(map(pa.array, zip(*rows))), [*NODE, "ends_sha256"])
