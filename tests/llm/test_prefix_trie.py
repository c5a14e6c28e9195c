"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import prefix_trie, queries
from starsift.llm.batches import lengths_to_offsets
from starsift.llm.prefix_trie import PrefixTrie
from starsift.llm.queries_sql import CONVERSATION_TRIE
from starsift.llm.trie_shards import sort_paths
from tests.llm.brute_force import group_turns_by_conversation, build_trie_nodes
from tests.llm.corpora import prose, run_sql, write_tables
from tests.support import assert_same_rows, create_df, to_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TURNS = [
    (1, None, None, None),
    (1, 7, "user", "é🙂"),
    (2, -5, "", ""),
    (2, 0, "user", "é🙂"),
    (2, 0, "user", "é🙂"),
    (3, 0, "a", "b:c"),
    (4, 0, "a:b", "c"),
    (5, 1, "user", "z"),
    (5, 1, "user", "y"),
    (5, 1, "assistant", "zz"),
    (6, None, "user", "y"),
    (6, None, "assistant", "zz"),
    (None, 0, "user", "in no conversation"),
    (-(2**63), 0, "user", prose(0, 100_000)),
    (2**63 - 1, 9, "user", prose(0, 100_000)),
]


def generate_branching_conversations(seed: int, count: int) -> list[tuple]:
    """Generate conversations that extend prefixes of earlier ones; a third duplicate the first."""
    rng = random.Random(seed)
    paths = [["hi", "yes", "é"]]
    for i in range(count):
        base = rng.choice(paths)
        branch = base[: rng.randint(0, len(base))] + rng.choices(
            ["a", "bb", ""], k=rng.randrange(3)
        )
        paths.append(branch or ["a"] if i % 3 else paths[0])
    ids = rng.sample(range(-50, 10 * count), len(paths))
    return [
        (i, turn, "user", text)
        for i, path in zip(ids, paths)
        for turn, text in enumerate(path)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 0, 0, 9, 600]), st.lists(st.integers(1, 2))))
)
def test_sort_paths_returns_order_and_common_prefix_lengths(path_specs):
    paths = [[1] * prefix_length + suffix for prefix_length, suffix in path_specs]
    turn_ids = np.array([turn for path in paths for turn in path], np.int64)
    order, lcp_lengths = sort_paths(turn_ids, lengths_to_offsets(list(map(len, paths))))
    assert order.tolist() == sorted(range(len(paths)), key=paths.__getitem__)
    pairs = zip(sorted(paths), sorted(paths)[1:])
    assert lcp_lengths[1:].tolist() == [len(commonprefix(pair)) for pair in pairs]


def test_builds_expected_nodes_and_endings(spark):
    paths = {4: ["hi", "yes"], 2: ["hi", "no"], 9: ["hi", "yes"], 7: ["hi"]}
    rows = [
        (i, turn, "user", text)
        for i, path in paths.items()
        for turn, text in enumerate(path)
    ]
    trie = PrefixTrie.build(
        create_df(spark, rows, TURNS_SCHEMA),
        create_df(spark, [(1,), (2,)], "conv_id int"),
    )
    nodes = [(1, 0, None, 5, 1, 2, 9), (2, 1, 1, 4, 2, 2, 9), (2, 2, 2, 1, 0, 1, 0)]
    assert_same_rows(trie.nodes, [*nodes, (4, 2, 2, 2, 0, 1, 3)])
    endings_df = trie.endings.selectExpr("explode(ending_ids)", "conv_id", "depth")
    assert_same_rows(
        endings_df, [(1, 1, 0), (7, 2, 1), (2, 2, 2), (4, 4, 2), (9, 4, 2)]
    )


@pytest.mark.parametrize("shard_turns", [1, 17, 10**6])
def test_nodes_are_independent_of_shard_size(spark, many_tasks, shard_turns):
    rows = generate_branching_conversations(shard_turns, 400)
    trie = PrefixTrie.build(
        create_df(spark, rows, TURNS_SCHEMA), shard_turns=shard_turns
    )
    assert_same_rows(
        queries.trie_report(trie), build_trie_nodes(group_turns_by_conversation(rows))
    )


def test_handles_range_bounds_exceeding_size_limit(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_MAX_BOUNDS_BYTES", 0)
    rows = generate_branching_conversations(0, 60)
    trie = PrefixTrie.build(create_df(spark, rows, TURNS_SCHEMA))
    assert_same_rows(
        queries.trie_report(trie), build_trie_nodes(group_turns_by_conversation(rows))
    )


def test_duplicate_conversations_are_split_across_shards(spark):
    rows = [(i, turn, "user", "same") for i in range(3000) for turn in range(2)]
    trie = PrefixTrie.build(create_df(spark, rows, TURNS_SCHEMA), shard_turns=150)
    assert max(len(ids) for _, _, ids in to_tuples(trie.endings)) < 500
    assert_same_rows(
        queries.trie_report(trie), build_trie_nodes(group_turns_by_conversation(rows))
    )


def test_handles_skewed_conversation_lengths(spark):
    rows = generate_branching_conversations(1, 50)
    rows += [
        (i, turn, "user", str(turn * (turn < i)))
        for i in (270, 285, 900)
        for turn in range(300)
    ]
    trie = PrefixTrie.build(create_df(spark, rows, TURNS_SCHEMA))
    assert_same_rows(
        queries.trie_report(trie), build_trie_nodes(group_turns_by_conversation(rows))
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_TURNS, []])
def test_handles_edge_case_turns(spark, tmp_path, rows):
    data_dir = write_tables(tmp_path, clashing=True, conversations=rows)
    expected = build_trie_nodes(group_turns_by_conversation(rows))
    assert_same_rows(queries.conversation_trie(spark, data_dir), expected)
    assert_same_rows(run_sql(CONVERSATION_TRIE, data_dir), expected)


@pytest.mark.parametrize(
    "rows",
    [generate_branching_conversations(2, 300), EDGE_CASE_TURNS, []],
    ids=["many", "odd", "none"],
)
def test_distinct_turns_reconstruct_every_conversation(spark, rows):
    turns_df = create_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS depth", "2 AS fork"
    )
    trie = PrefixTrie.build(turns_df, shard_turns=40)
    distinct_turns = to_tuples(trie.distinct_turns(turns_df))
    turns_by_node, reconstructed = {row[:2]: row[2:] for row in distinct_turns}, []
    for node, length, ending_ids in to_tuples(trie.endings):
        for depth in range(length, 0, -1):
            node, role, text = turns_by_node[node, depth]
            reconstructed += [(conv_id, depth, role, text) for conv_id in ending_ids]
    assert group_turns_by_conversation(reconstructed) == group_turns_by_conversation(
        rows
    )
    assert len(distinct_turns) == trie.nodes.filter("depth > 0").count()
    bytes_before, bytes_after = (
        sum(len(row[-1].encode()) for row in table)
        for table in (reconstructed, distinct_turns)
    )
    assert bytes_before - bytes_after == sum(
        r.saved_tokens for r in trie.nodes.filter("depth = 0").collect()
    )


def test_job_matches_sql(spark, medium_dir):
    actual = queries.conversation_trie(spark, medium_dir).toArrow()
    expected = run_sql(CONVERSATION_TRIE, medium_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
