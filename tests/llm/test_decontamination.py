import random
from itertools import product
from os.path import commonprefix

import pytest

from starsift.llm import queries, queries_sql
from starsift.llm.decontamination import (
    SHARD_MATCHES,
    decontaminate,
    find_contamination,
    longest_matches,
)
from tests.llm import brute_force
from tests.llm.corpora import DOCS_SCHEMA, prose, run_sql, with_clashing_columns
from tests.support import assert_same_rows, create_df, to_tuples

ITEMS_SCHEMA = "item_id bigint, text string"
REPORT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]
PASSAGE = prose(1, 13)


def generate_random_texts(seed: int, count: int, max_words: int) -> list[tuple]:
    rng = random.Random(seed)
    tokens = ["a ", "A,", "b\n", "é-", "É ", "c_"]
    return [
        (i, "".join(rng.choices(tokens, k=rng.randrange(max_words))))
        for i in range(count)
    ]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"shard_bytes": 75, "block_bytes": 300},
        {"block_bytes": 1},
        {"shard_matches": 20},
    ],
)
def test_matches_brute_force_across_shard_and_block_limits(spark, limits):
    docs = generate_random_texts(0, 60, 40) + [
        (60, None),
        (None, "a b"),
        (3, "b b b b"),
        (61, "a " * 9000),
    ]
    items = generate_random_texts(1, 12, 14) + [
        (12, None),
        (13, "!?"),
        (None, "c c c c"),
        (14, "a " * 9),
    ]
    docs, items = docs + docs[:3], items + items[:3]
    actual = find_contamination(
        create_df(spark, docs, DOCS_SCHEMA),
        create_df(spark, items, ITEMS_SCHEMA),
        4,
        **limits,
    )
    assert_same_rows(
        actual.select(REPORT_COLUMNS), brute_force.compute_contamination(docs, items, 4)
    )


def test_respects_threshold_window_and_document_boundaries(spark):
    head, tail = PASSAGE.rsplit(" ", 1)
    docs = [
        (1, f"{prose(2, 247)} {PASSAGE}"),
        (2, f"{prose(2, 248)} {PASSAGE}"),
        (3, head),
        (4, tail),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, docs, DOCS_SCHEMA).coalesce(1), "contaminated"
    )
    clean_df = decontaminate(docs_df, create_df(spark, [(0, PASSAGE)], ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df, docs_df.filter("doc_id > 1"))


def test_reports_maximal_matches_with_offsets(spark):
    docs_df = create_df(spark, [(1, f"x y {PASSAGE} more z {PASSAGE}")], DOCS_SCHEMA)
    actual = find_contamination(
        docs_df, create_df(spark, [(7, f"q {PASSAGE} more q")] * 2, ITEMS_SCHEMA)
    )
    assert list(map(tuple, actual.first().hits)) == [(2, 14), (17, 13)]
    assert list(map(tuple, actual.first().matches)) == [(2, 14, "7", 1)]


def test_reports_longest_match_per_item(spark):
    docs = generate_random_texts(4, 40, 60)
    items = generate_random_texts(5, 10, 25)
    actual = find_contamination(
        create_df(spark, docs, DOCS_SCHEMA), create_df(spark, items, ITEMS_SCHEMA), 3
    )
    for doc_id, matches in to_tuples(actual.select("doc_id", "matches")):
        doc_words, expected = brute_force.words(docs[doc_id][1]), []
        for item_id, item_words in ((i, brute_force.words(text)) for i, text in items):
            starts = product(range(len(doc_words)), range(len(item_words)))
            candidates = [
                (-len(commonprefix([doc_words[a:], item_words[b:]])), a, b)
                for a, b in starts
            ]
            neg_length, doc_start, item_start = min(candidates, default=(0, 0, 0))
            if -neg_length >= min(3, len(item_words) or 1):
                expected.append((doc_start, -neg_length, str(item_id), item_start))
        assert [tuple(match.values()) for match in matches] == sorted(expected)


def test_document_repeating_passage_shared_by_all_items(spark):
    items_df = create_df(
        spark, [(i, f"{PASSAGE} item{i}") for i in range(10_000)], ITEMS_SCHEMA
    )
    text = " ".join(f"{PASSAGE} item{i}" for i in range(1400))
    actual = find_contamination(create_df(spark, [(1, text)], DOCS_SCHEMA), items_df)
    assert to_tuples(actual.selectExpr("n_hit", "size(matches)")) == [(19_600, 10_000)]


def test_multi_block_benchmark_scans_corpus_once(spark, small_dir, capsys):
    items_df = create_df(spark, [(i, prose(i, 20)) for i in range(10)], ITEMS_SCHEMA)
    find_contamination(
        queries.read(spark, small_dir, "documents"), items_df, block_bytes=1
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == plan.count("MapInArrow") == 1
        and "Exchange" not in plan
    )


def test_shared_passage_exceeding_shard_match_limit(spark):
    items_df = create_df(
        spark, [(i, f"{PASSAGE} item{i}") for i in range(1000)], ITEMS_SCHEMA
    )
    docs_df = create_df(
        spark, [(i, f"{PASSAGE} text{i}") for i in range(1100)], DOCS_SCHEMA
    ).coalesce(1)
    assert docs_df.count() * items_df.count() > SHARD_MATCHES
    actual = find_contamination(docs_df, items_df).selectExpr(
        "doc_id", "n_hit", "size(item_ids)"
    )
    assert_same_rows(actual, [(i, 13, 1000) for i in range(1100)])


def test_finds_longest_match_for_each_benchmark_suffix(spark):
    docs = generate_random_texts(2, 30, 30)
    items = generate_random_texts(3, 6, 12) + [(9, "unheard a")]
    corpus = {doc_id: brute_force.words(text) for doc_id, text in docs}
    benchmark = {str(item_id): brute_force.words(text) for item_id, text in items}
    ngrams = {
        tuple(w[a : a + n])
        for w in corpus.values()
        for a in range(len(w))
        for n in range(13)
    }
    expected = [
        (
            item_id,
            i,
            max(n for n in range(len(w) - i + 1) if tuple(w[i : i + n]) in ngrams),
        )
        for item_id, w in benchmark.items()
        for i in range(len(w))
    ]
    actual = to_tuples(
        longest_matches(
            create_df(spark, docs, DOCS_SCHEMA),
            create_df(spark, items, ITEMS_SCHEMA),
            200,
            200,
        )
    )
    assert_same_rows([row[:3] for row in actual], [row for row in expected if row[2]])
    for item_id, item_start, n, doc_id, doc_start in actual:
        assert (
            corpus[doc_id][doc_start : doc_start + n]
            == benchmark[item_id][item_start : item_start + n]
        )


def test_empty_benchmark_keeps_all_documents(spark):
    docs_df = create_df(spark, [(1, PASSAGE)], DOCS_SCHEMA)
    assert_same_rows(
        decontaminate(docs_df, create_df(spark, [], ITEMS_SCHEMA)), docs_df
    )


def test_job_matches_sql(spark, medium_dir):
    expected = run_sql(queries_sql.BENCHMARK_CONTAMINATION, medium_dir)
    actual = queries.benchmark_contamination(spark, medium_dir).select(
        expected.column_names
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(actual, expected)
