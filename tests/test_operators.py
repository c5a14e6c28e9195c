"""Tests for the generic operators, with low thresholds to exercise the large-data code paths."""

import math
import random
from collections import Counter
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, floor, least, lit, spark_partition_id

from starsift.operators.grouped import (
    apply_to_group_batches,
    apply_to_groups,
    apply_to_slices,
)
from starsift.operators.holdout import assign_split
from starsift.operators.lookup import ArrayLookup, salted_join, estimate_table_bytes
from starsift.operators.ordering import add_row_numbers, add_running_totals
from starsift.operators.pretrained import build_initial_embeddings
from starsift.operators.vocabulary import Vocabulary
from starsift.plans.rows import train_valid_split
from tests import plain
from tests.support import assert_same_rows, create_df, override_conf, to_tuples


@pytest.fixture
def many_partitions(spark):
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    df = spark.range(5000).withColumn("size", least(col("id") % 7, lit(3)))
    sorted_rows = sorted(to_tuples(df), key=lambda row: (-row[1], row[0]))
    numbered_df = add_row_numbers(df, [desc("size"), "id"], "place", start=10)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered_df, [(*row, row_no) for row_no, row in enumerate(sorted_rows, 10)]
    )


def test_running_totals_accumulate_across_blocks(spark, many_partitions):
    steps = random.Random(0).sample(range(-50, 500), 200)
    df = create_df(
        spark, [(group, step) for group in (1, 2) for step in steps], "g int, step int"
    )
    step = col("step")
    result_df = add_running_totals(
        df, ["g"], step, floor(step / 16), {"total": step * col("g")}
    )
    totals = list(zip(sorted(steps), accumulate(sorted(steps))))
    assert_same_rows(
        result_df, [(g, step, g * total) for g in (1, 2) for step, total in totals]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS key", "id"
    )
    lookup_df = spark.range(0, 40, 2).selectExpr("id AS key", "id * 10 AS value")
    assert_same_rows(
        salted_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_skewed_key(spark, many_partitions, no_broadcasts):
    skewed_df = spark.range(20_000).selectExpr("id % 1 AS key", "id")
    joined_df = salted_join(
        skewed_df, spark.range(1).selectExpr("id AS key", "1 AS value"), "key"
    )
    partition_sizes = Counter(to_tuples(joined_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 20_000 / 3


def test_size_estimate_includes_strings_and_arrays(spark):
    rows = [(1, "é" * 10, [1.0, 2.0]), (2, None, None)]
    df = create_df(spark, rows, "a int, b string, c array<double>")
    assert estimate_table_bytes(df) == 2 * (32 + 3 * 8) + 20 + 2 * 8


def test_size_estimate_includes_strings_nested_in_arrays(spark):
    rows = [([("x" * 100, 1), (None, 2)],), ([],), (None,)]
    df = create_df(spark, rows, "spans array<struct<kind: string, start: int>>")
    assert estimate_table_bytes(df) == 3 * (32 + 8) + 2 * (8 + 8) + 100


@pytest.mark.parametrize("shared", [True, False])
def test_array_lookup_preserves_order_unmatched_positions_and_nulls(
    spark, request, shared
):
    if not shared:
        request.getfixturevalue("no_broadcasts")
    lookup_df = create_df(spark, [("a", 1), ("b", 2)], "word string, number int")
    rows = [(1, ["b", "x", "a", "b"]), (2, []), (3, None), (4, [None, "a"])]
    df = create_df(spark, rows, "review_id int, words array<string>")
    result_df = ArrayLookup(lookup_df).translate(
        df, "words", "words", key="word", value="number"
    )
    assert_same_rows(
        result_df, [(1, [2, None, 1, 2]), (2, []), (3, None), (4, [None, 1])]
    )


@pytest.mark.parametrize("n_rows", [0, 1, 7, 20, 100, 101])
def test_holdout_size_is_exact(spark, n_rows):
    split_df = assign_split(spark.range(n_rows), id_column="id")
    assert split_df.where("split = 'valid'").count() == -(-15 * n_rows // 100)


def test_holdout_is_independent_of_partitioning_and_sort_threshold(spark):
    def get_holdout_ids(df, **options) -> set[int]:
        split_df = assign_split(df, id_column="id", **options)
        return {row_id for row_id, _ in to_tuples(split_df.where("split = 'valid'"))}

    ids_df = spark.range(60_000)
    holdout_ids = get_holdout_ids(ids_df)
    assert len(holdout_ids) == 9000
    assert get_holdout_ids(ids_df.repartition(5), max_rows_to_sort=3) == holdout_ids
    assert len(get_holdout_ids(ids_df, seed=1) & holdout_ids) == pytest.approx(
        0.15 * 9000, rel=0.1
    )
    for get_stratum in (lambda row_id: row_id % 10, lambda row_id: row_id // 6000):
        assert all(
            800 < n < 1000 for n in Counter(map(get_stratum, holdout_ids)).values()
        )


def test_train_valid_split_covers_labelled_corpus(spark, data_dir):
    actual = to_tuples(train_valid_split(spark, data_dir))
    labelled = plain.labelled(data_dir)
    expected = [(review["review_id"], int(review["rating"])) for review in labelled]
    assert_same_rows([row[:2] for row in actual], expected)
    assert sum(split == "valid" for _, _, split in actual) == math.ceil(
        len(labelled) * 15 / 100
    )


def test_apply_to_groups_processes_each_complete_group_once(spark):
    def summarize(pdf: pd.DataFrame, column: str, scale: int) -> pd.DataFrame:
        return pd.DataFrame({"size": [len(pdf)], "total": [pdf[column].sum() * scale]})

    rows = [
        ("a", 1, 6),
        ("a", 1, 2),
        ("a", 2, 5),
        (None, 1, 7),
        (None, 1, 1),
        (None, 1, 1),
    ]
    df = create_df(spark, rows, "key string, part int, amount int")
    kwargs = {"column": "amount", "scale": 10}
    result_df = apply_to_groups(
        df, ["key", "part"], summarize, "size int, total int", kwargs
    )
    assert_same_rows(result_df, [(2, 80), (1, 50), (3, 90)])


def test_large_group_is_processed_in_one_call(spark):
    def compute_median(pdf: pd.DataFrame, column: str) -> pd.DataFrame:
        return pd.DataFrame([(len(pdf), pdf[column].median())])

    def compute_batched_mean(batches, column: str):
        batch_stats = [(len(pdf), pdf[column].sum()) for pdf in batches]
        size, total = map(sum, zip(*batch_stats))
        yield pd.DataFrame([(size, total / size, len(batch_stats) > 1)])

    df = spark.range(120_003).selectExpr("id", "id < 120000 AS is_hot")
    schema = "size int, middle double"
    kwargs = {"column": "id"}
    expected = [(120_000, 59_999.5), (3, 120_001.0)]
    assert_same_rows(
        apply_to_groups(df, ["is_hot"], compute_median, schema, kwargs), expected
    )
    schema += ", in_parts boolean"
    result_df = apply_to_group_batches(
        df, ["is_hot"], compute_batched_mean, schema, kwargs
    )
    assert_same_rows(result_df, [(*expected[0], True), (*expected[1], False)])


@pytest.mark.parametrize("shared", [True, False])
def test_only_oversized_groups_are_sliced(spark, many_partitions, request, shared):
    if not shared:
        request.getfixturevalue("no_broadcasts")

    def describe_slice(pdf: pd.DataFrame, span) -> pd.DataFrame:
        return pd.DataFrame([(pdf["id"][0], len(pdf), *span)])

    df = spark.range(100).selectExpr(
        "id", "IF(id < 70, NULL, IF(id < 75, 'few', 'edge')) AS key"
    )
    schema = "first bigint, size int, start int, group_size int"
    result_df = apply_to_slices(
        df, ["key"], ["id"], describe_slice, schema, max_rows=25
    )
    skewed_key_slices = [(0, 25, 0, 70), (25, 25, 25, 70), (50, 20, 50, 70)]
    assert_same_rows(result_df, [*skewed_key_slices, (70, 5, 0, 5), (75, 25, 0, 25)])


def test_vocabulary_breaks_ties_by_first_occurrence_with_extreme_ids_and_long_reviews(
    spark,
):
    rows = [
        (-(2**60), ["a"]),
        (-1, ["b"]),
        (0, ["x"] * 70_000 + ["c"]),
        (1, ["d", "e"]),
    ]
    corpus_df = create_df(
        spark, [*rows, (2**60, ["f"])], "review_id bigint, tokens array<string>"
    )
    ranked = sorted(
        to_tuples(Vocabulary.fit(corpus_df).words.select("token_id", "word"))
    )
    assert "".join(word for _, word in ranked) == "xabcdef"


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [(1, "pool pool view"), (2, "view pool bed spa gym"), (3, "")]
    rows = [(review_id, text.split()) for review_id, text in texts]
    return create_df(spark, rows, "review_id bigint, tokens array<string>")


@pytest.mark.parametrize("max_words", [5, 100_000_000])
def test_vocabulary_assigns_ids_and_encodes_sequences(corpus, max_words):
    vocabulary = Vocabulary.fit(corpus, max_words, rare_count=1)
    vocab_rows = sorted(to_tuples(vocabulary.table.select("token_id", "word")))
    assert vocab_rows == list(enumerate("PAD pool view bed spa gym EOS UNK".split()))
    encoded_df = vocabulary.encode(corpus, length=4)
    assert_same_rows(
        encoded_df.select("sequence"), [([1, 1, 2, 6],), ([2, 1, 3, 6],), ([6],)]
    )
    masked_df = vocabulary.hide_rare(encoded_df).where("review_id = 2")
    assert to_tuples(masked_df.select("sequence")) == [([2, 1, 7, 6],)]


def test_encode_drops_words_beyond_vocabulary_limit(corpus):
    encoded_df = Vocabulary.fit(corpus, max_words=2).encode(corpus)
    assert to_tuples(encoded_df.where("review_id = 2").select("word_ids")) == [
        ([2, 1],)
    ]


def test_unk_token_has_distinct_embedding_when_in_use(spark, corpus):
    vectors_df = create_df(
        spark, [("pool", [1.0, 2.0, 3.0])], "word string, vector array<float>"
    )
    embeddings_df = build_initial_embeddings(
        Vocabulary.fit(corpus, 2), vectors_df, width=2, unk_in_use=True
    )
    expected = [[0.001] * 2, [1.0, 2.0], [0.0] * 2, [0.999] * 2, [0.555] * 2]
    assert [vector for _, _, vector in sorted(to_tuples(embeddings_df))] == expected
