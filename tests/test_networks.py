"""Numerical tests for the networks, the optimiser and tensor aggregation across partitions."""

import numpy as np
import pytest

from starsift.models import tensors
from starsift.models.adam import Adam
from starsift.models.epochs import row_losses
from starsift.models.linear import (
    EMBEDDING,
    FrozenEmbeddingClassifier,
    linear_shapes,
    pooled_scores,
)
from starsift.models.recurrent import RecurrentNetwork, recurrent_shapes
from tests import plain

ROWS = np.array([[1, 1, 2, 5, 0], [5, 0, 0, 0, 0], [3, 4, 3, 2, 5]])
CLASSES = np.array([0, 4, 2])
ROW_WEIGHTS = np.array([2.0, 1.0, 0.5])


def random_weights(shapes: dict) -> dict:
    rng = np.random.default_rng(0)
    return {name: rng.normal(size=shape) for name, shape in shapes.items()}


def assert_gradients_match_finite_differences(
    gradients: dict, weights: dict, loss_fn
) -> None:
    assert set(gradients) == set(weights)
    for name, tensor in weights.items():
        analytic_grad = gradients[name]
        numerical_grad = np.zeros_like(tensor)
        for index in np.ndindex(tensor.shape):
            delta = np.zeros_like(tensor)
            delta[index] = 1e-6
            loss_plus, loss_minus = (
                loss_fn({**weights, name: tensor + step}) for step in (delta, -delta)
            )
            numerical_grad[index] = (loss_plus - loss_minus) / 2e-6
        np.testing.assert_allclose(
            analytic_grad, numerical_grad, atol=1e-6, err_msg=name
        )


def test_softmax_layer_gradients_match_finite_differences():
    weights = random_weights(linear_shapes(3))
    frozen_weights = random_weights({EMBEDDING: (7, 3)})
    _, gradients = FrozenEmbeddingClassifier().gradients(
        weights | frozen_weights, ROWS, CLASSES, ROW_WEIGHTS
    )

    def compute_loss(layer_weights: dict) -> float:
        return ROW_WEIGHTS @ row_losses(
            pooled_scores(layer_weights | frozen_weights, ROWS), CLASSES
        )

    assert_gradients_match_finite_differences(gradients, weights, compute_loss)


def test_recurrent_scores_are_independent_of_batching():
    weights = random_weights({**recurrent_shapes(3, 4), EMBEDDING: (7, 3)})
    rows = np.tile(ROWS, (400, 1))
    expected = plain.predict_recurrent_probs(
        weights[EMBEDDING][np.pad(rows, ((0, 0), (0, 4)))], weights
    )
    actual = plain.softmax(RecurrentNetwork(length=9).scores(weights, rows))
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_full_size_network_has_43_million_parameters():
    sizes = [rows * columns for rows, columns in recurrent_shapes(300, 1024).values()]
    assert sum(sizes) + 23_413 * 300 == 43_062_561


def test_adam_first_step_size_equals_learning_rate():
    adam = Adam({"table": np.zeros((600, 3))})
    adam.step({"table": np.tile([5.0, -0.1, 0.0], (600, 1))}, rate=0.01)
    np.testing.assert_allclose(
        adam.weights["table"], [[-0.01, 0.01, 0]] * 600, rtol=1e-5
    )


@pytest.mark.parametrize("through_tree", [False, True])
def test_sum_over_partitions(spark, monkeypatch, through_tree):
    if through_tree:
        monkeypatch.setattr(tensors, "_MAX_COLLECTED_BYTES", 0)
        monkeypatch.setattr(tensors, "_FAN_IN", 3)
        monkeypatch.setattr(tensors, "_PIECE_VALUES", 4)

    def sum_partition(batches):
        total = sum(batch["id"].to_numpy().sum() for batch in batches)
        return {"scaled": base_tensor * total, "rows": np.array([float(total)])}

    base_tensor = np.arange(15, dtype=np.float32).reshape(3, 5)
    template = {"scaled": base_tensor, "rows": np.zeros(1)}
    sums = tensors.sum_over_partitions(
        spark.range(0, 8, 1, 11), sum_partition, template
    )
    assert sums["rows"].tolist() == [28]
    np.testing.assert_array_equal(sums["scaled"], base_tensor * 28)
