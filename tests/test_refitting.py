"""Tests for continued training of saved models against a pure Python reference."""

from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from starsift.models.minibatch import plan_chunk_ranges
from starsift.plans.rows import train_valid_split
from starsift.plans.text import preprocess_corpus
from tests import plain
from tests.support import assert_same_rows, to_tuples

ALL = slice(None)


def load_softmax_layer(data_dir: str) -> plain.SoftmaxLayer:
    (embeddings, tensors), reviews = plain.load_model(data_dir), plain.labelled(
        data_dir
    )
    class_weights = plain.class_weights(reviews)
    return plain.SoftmaxLayer(
        np.vstack([tensors["linear_kernel"], tensors["linear_bias"]]),
        [
            np.mean(plain.sequence(review["tokens"], embeddings), axis=0)
            for review in reviews
        ],
        [int(review["rating"]) - 1 for review in reviews],
        [class_weights[review["rating"]] for review in reviews],
    )


def flatten_tensors(tensors: dict) -> list[tuple]:
    return [
        (name, *idx, value)
        for name in tensors
        for idx, value in np.ndenumerate(tensors[name])
    ]


def flatten_layer(layer: plain.SoftmaxLayer) -> list[tuple]:
    return flatten_tensors(
        {"linear_kernel": layer.weights[:-1], "linear_bias": layer.weights[-1:]}
    )


def reference_refit(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    layer = load_softmax_layer(data_dir)
    loss_curve = [(0, layer.judge(ALL)[0])]
    for step in range(20):
        layer.step(ALL, 0.001 / (1 + 0.001 * step))
        loss_curve.append((step + 1, layer.judge(ALL)[0]))
    return loss_curve, flatten_layer(layer)


def compute_recurrent_metrics(data_dir: str, model_dir: str) -> tuple[float, float]:
    """Return a saved network's weighted loss and accuracy using the reference forward pass."""
    scored = plain.deduplicate_complete_rows(
        plain.compute_recurrent_scores(data_dir, model_dir)
    )
    reviews = [review for review in scored if review["rating"] in plain.VALID_RATINGS]
    weights = plain.class_weights(reviews)
    losses = [
        -weights[r["rating"]] * np.log(r["probs"][int(r["rating"]) - 1])
        for r in reviews
    ]
    return np.mean(losses), np.mean(
        [r["predicted"] == int(r["rating"]) for r in reviews]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 9), min_size=1), st.integers(1, 40))
def test_chunk_ranges_cover_all_chunks_and_steps(chunk_sizes, batch_size):
    ranges = plan_chunk_ranges(list(enumerate(chunk_sizes)), batch_size)
    chunks = [chunk for first, last, _ in ranges for chunk in range(first, last + 1)]
    assert chunks == list(range(len(chunk_sizes)))
    assert sum(chunk_range.n_steps for chunk_range in ranges) == -(
        -sum(chunk_sizes) // batch_size
    )
    assert all(first == last for first, last, n_steps in ranges if n_steps)
    assert all(prev.n_steps or curr.n_steps for prev, curr in zip(ranges, ranges[1:]))


def assert_replay_matches_log(
    spark, log_df, data_dir: str, batch_size: int, model_dir: Path
) -> list[list]:
    """Verify the logged batches by replaying them in Python and return each epoch's row order."""
    layer = load_softmax_layer(data_dir)
    lr = 0.001
    val_losses = []
    orders = []
    index_by_id = {
        review["review_id"]: idx for idx, review in enumerate(plain.labelled(data_dir))
    }
    splits = {
        row_id: split
        for row_id, _, split in to_tuples(train_valid_split(spark, data_dir))
    }
    train_ids = sorted(row_id for row_id in splits if splits[row_id] == "train")
    sizes = [
        min(batch_size, len(train_ids) - i)
        for i in range(0, len(train_ids), batch_size)
    ]
    for epoch, (key, batches) in enumerate(
        groupby(sorted(log_df.collect()), lambda r: r.epoch)
    ):
        batches, lr = list(batches), plain.next_learning_rate(lr, val_losses)
        orders.append(
            [review_id for batch in batches for review_id in batch.review_ids]
        )
        assert key == epoch and sorted(orders[-1]) == train_ids
        assert [(batch.batch_no, batch.n_rows) for batch in batches] == list(
            enumerate(sizes)
        )
        for batch in batches:
            indices = [index_by_id[review_id] for review_id in batch.review_ids]
            assert indices == sorted(indices)
            assert batch.loss == pytest.approx(layer.judge(indices)[0], abs=1e-9)
            layer.step(indices, lr / (1 + 0.001 * layer.t))
        valid_indices = [
            index_by_id[review_id] for review_id in set(splits) - set(train_ids)
        ]
        val_losses.append(layer.judge(valid_indices, weighted=False)[0])
        assert_same_rows({batch[-2:] for batch in batches}, [(lr, val_losses[-1])])
    assert_same_rows(
        flatten_tensors(plain.load_model(str(model_dir))[1]), flatten_layer(layer)
    )
    return orders
