"""Tests for the optimisations used on large training sets, run on small synthetic id sequences."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.matrices import flatten_ids, pack_ids
from starsift.models import epochs
from starsift.models.options import TrainingOptions
from starsift.models.training_set import TrainingSet
from starsift.operators.text import TextRules
from starsift.operators.vocabulary import Vocabulary
from tests.support import create_df, override_conf

N_WORDS, WIDTH = 200, 6


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    rng = np.random.default_rng(0)
    words = ["PAD", *(f"w{i}" for i in range(N_WORDS - 3)), "EOS", "UNK"]
    vectors = rng.normal(size=(N_WORDS, WIDTH)) @ rng.normal(size=(WIDTH, WIDTH))
    vocab_rows = zip(range(N_WORDS), words, vectors.tolist())
    examples = []
    for review_id in range(400):
        ids = [*rng.integers(1, N_WORDS - 2, rng.integers(9)).tolist(), N_WORDS - 2]
        rating = (
            int(np.argmax(vectors[ids].mean(axis=0)[:5] + rng.normal(size=5) / 3)) + 1
        )
        examples.append(
            (
                review_id,
                "train" if review_id % 7 else "valid",
                rating,
                1 + 1 / rating,
                ids,
            )
        )
    schema = "review_id long, split string, rating int, class_weight double, sequence array<int>"
    vocab_df = create_df(
        spark, vocab_rows, "token_id int, word string, embedding array<float>"
    ).coalesce(1)
    examples_df = create_df(spark, examples, schema).coalesce(2)
    return TrainingSet(
        TextRules(), Vocabulary(vocab_df), examples_df, TrainingOptions(width=WIDTH)
    )


def test_packed_ids_round_trip_when_sliced():
    sequences = pa.array([[9], [1, 65_535], [], [256, 2, 3], [7]], pa.list_(pa.int32()))
    for packed in (
        pack_ids(sequences)[1:4],
        pack_ids(sequences[1:4]).cast(pa.binary()),
    ):
        assert [part.tolist() for part in flatten_ids(packed)] == [
            [1, 65_535, 256, 2, 3],
            [2, 0, 3],
        ]


def test_ids_too_large_to_pack_remain_arrays(training):
    vocabulary = Vocabulary(
        training.vocabulary.table.selectExpr("token_id + 65400 AS token_id")
    )
    examples_df = replace(training, vocabulary=vocabulary).packed_examples
    assert dict(examples_df.dtypes)["inputs"] == "array<int>"


def test_packed_examples_are_partitioned_evenly_across_cores(spark, training):
    cores = spark.sparkContext.defaultParallelism
    columns = (
        "array(1, 2) AS sequence",
        "1 AS rating",
        "1D AS class_weight",
        "'train' AS split",
    )
    single_partition_df = spark.range(0, 128 * cores, 1, 1).selectExpr(*columns)
    with override_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "128"):
        files = replace(
            training, examples=single_partition_df
        ).packed_examples.inputFiles()
    assert [pq.read_metadata(file).num_rows for file in files] == [4] * cores
