import random
from collections import defaultdict

import numpy as np
import pytest

from starsift.llm import queries, trie_join
from starsift.llm.components import connected_components
from starsift.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import DOCS_SCHEMA, prose, with_clashing_columns
from tests.support import assert_same_rows, create_df, to_tuples


def generate_nearby_fingerprints(count: int) -> np.ndarray:
    """Return sorted, distinct fingerprints with Hamming distances on both sides of the match threshold."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, 2**63 + 12345]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64))


def groups(node_labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return {frozenset(group) for group in nodes_by_label.values() if len(group) > 1}


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_trie_traversal_finds_each_pair_within_max_distance_once(
    monkeypatch, max_distance
):
    monkeypatch.setattr(trie_join, "_PAIRS_PER_STEP", 500)
    leaves = generate_nearby_fingerprints(400)
    root = np.array([[0], [len(leaves)]])
    batches = trie_join.find_close_leaf_pairs(leaves, root, root, max_distance)
    match_mask = np.triu(np.bitwise_count(leaves[:, None] ^ leaves) <= max_distance, 1)
    assert sorted(pair for a, b in batches for pair in zip(a, b)) == list(
        zip(*np.nonzero(match_mask))
    )


@pytest.mark.parametrize("max_node_size", [10_000, 40])
def test_splitting_large_trie_nodes_preserves_connected_components(
    spark, max_node_size
):
    fingerprints = generate_nearby_fingerprints(900)
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    fingerprints_df = create_df(spark, zip(signed_fingerprints), "fingerprint bigint")
    edges_df = trie_join.spanning_links(fingerprints_df, 3, max_node_size)
    expected = groups(zip(signed_fingerprints, brute_force.components(fingerprints)))
    assert (
        len(expected) > 20
        and groups(to_tuples(connected_components(edges_df))) == expected
    )


def test_connected_components_handles_long_path_and_large_star(spark, many_tasks):
    path = [(node + 1, node) for node in range(200)]
    star = [(1000, node) for node in range(1001, 3000)]
    components_df = connected_components(
        create_df(spark, path + star + star + [(7, 7)], "a bigint, b bigint")
    )
    assert groups(to_tuples(components_df)) == {
        frozenset(range(201)),
        frozenset(range(1000, 3000)),
    }


def test_edge_case_texts_match_brute_force(spark, many_tasks):
    long_text = prose(1, 70_000)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "One",
        "one  two",
        "a b c d",
        "É\xa0x",
        "é\xa0x",
        "a " * 50,
    ]
    docs = [
        *enumerate([*texts, long_text, f"{long_text} end"], 5),
        (None, "ONE"),
        (None, "alone"),
    ]
    docs += [(5, "shared id"), (9, "one  two")]
    actual = to_tuples(
        find_near_duplicates(create_df(spark, docs, DOCS_SCHEMA)).drop(
            "row_key", "kept"
        )
    )
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, min_id) for doc_id, fingerprint, min_id in actual
    ]
    assert_same_rows(actual_unsigned, brute_force.cluster_near_duplicates(docs))


def test_deduplication_keeps_smallest_id_per_cluster(spark):
    text = prose(2, 3000)
    docs = [(4, text), (2, f"{text} more"), (None, text), (3, prose(3, 3000))]
    docs_df = with_clashing_columns(create_df(spark, docs, DOCS_SCHEMA), "component_id")
    assert_same_rows(drop_near_duplicates(docs_df), docs_df.filter("doc_id < 4"))


def test_deduplication_keeps_one_document_when_ids_tie_or_are_null(spark):
    tied_id_text = prose(4, 50)
    null_id_text = prose(5, 50)
    docs = [
        (1, tied_id_text),
        (1, f"{tied_id_text} "),
        (2, tied_id_text),
        (None, null_id_text),
        (None, f" {null_id_text}"),
    ]
    actual = to_tuples(drop_near_duplicates(create_df(spark, docs, DOCS_SCHEMA)))
    assert_same_rows(
        [(doc_id, text.strip()) for doc_id, text in actual],
        [(1, tied_id_text), (None, null_id_text)],
    )


def test_near_duplicate_query_matches_brute_force(spark, medium_dir, medium_docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in brute_force.cluster_near_duplicates(
            medium_docs
        )
    ]
    assert_same_rows(queries.near_copies(spark, medium_dir), expected)
