"""Tests for peak Python memory usage per task."""

import tracemalloc

import numpy as np

from starsift.models.linear import BIAS, EMBEDDING, KERNEL, pooled_scores
from starsift.sources.batches import limit_arrow_batch_size
from tests.support import to_tuples


def test_limits_files_per_arrow_batch(spark):
    def get_batch_sizes(batches):
        return (type(batch).from_pydict({"n": [len(batch)]}) for batch in batches)

    # Earlier jobs may have set a limit on the shared session, which would not be overridden.
    spark = spark.newSession()
    files_df = spark.range(0, 10, 1, 1).selectExpr(
        "binary(repeat(string(id), 1000000)) AS content"
    )
    with limit_arrow_batch_size(spark):
        batch_sizes = [
            n for (n,) in to_tuples(files_df.mapInArrow(get_batch_sizes, "n long"))
        ]
    assert sum(batch_sizes) == 10 and max(batch_sizes) <= 3


def test_linear_scoring_does_not_copy_embeddings():
    embeddings = np.ones((20_000, 300), np.float32)
    weights = {EMBEDDING: embeddings, KERNEL: np.ones((300, 5)), BIAS: np.ones((1, 5))}
    tracemalloc.start()
    scores = pooled_scores(weights, np.array([[1, 19_999], [7, 0]]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert scores.tolist() == [[301] * 5] * 2
    assert peak_bytes < embeddings.nbytes / 2
