"""Mini-batch updates for a softmax layer, with all weight-independent work precomputed.

A *pooled* row holds a review's mean embedding, a constant 1 for the bias, its 0-based class label
and its sample weight.
"""

import numpy as np

from starsift.matrices import mean_rows
from starsift.models.adam import BETA_1, BETA_2, EPSILON, Adam, decayed_rate
from starsift.models.epochs import row_losses
from starsift.models.linear import BIAS, KERNEL, score_gradient
from starsift.models.tensors import Tensors
from starsift.models.trainable import TOTALS

EXTRA_VALUES = 3


def pool(
    embeddings: np.ndarray,
    ids: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    return np.column_stack(
        [mean_rows(embeddings, ids), np.ones(len(ids)), labels, sample_weights]
    )


def accumulate_pooled_rows(sums: Tensors, weights: Tensors, pooled: np.ndarray) -> None:
    """Add the rows' gradients and metrics to the sums of a partial batch."""
    features, labels, sample_weights = _unpack_pooled(pooled)
    logits = features @ _stack_kernel_and_bias(weights)
    gradient = features.T @ score_gradient(logits, labels, sample_weights)
    sums[KERNEL] += gradient[:-1]
    sums[BIAS] += gradient[-1:]
    sums[TOTALS] += _row_metrics(logits, labels, sample_weights).sum(axis=0)


def run_batch_steps(
    adam: Adam, pooled: np.ndarray, batch_rows: int, rate: float
) -> np.ndarray:
    """Apply the same update as ``descend`` per full batch; return their pre-update ``TOTALS``."""
    features, labels, sample_weights = _unpack_pooled(pooled)
    params, moment1, moment2 = state = [
        _stack_kernel_and_bias(group) for group in adam.state.values()
    ]
    targets = np.eye(params.shape[1])[labels]
    weighted = features * (sample_weights / batch_rows)[:, None]
    logits = np.empty_like(targets)
    steps = adam.steps + 1 + np.arange(len(pooled) // batch_rows)
    rates = (
        decayed_rate(rate, steps - 1) * np.sqrt(1 - BETA_2**steps) / (1 - BETA_1**steps)
    )

    def to_batches(matrix: np.ndarray) -> np.ndarray:
        return matrix.reshape(len(steps), batch_rows, matrix.shape[1])

    batches = zip(
        *map(to_batches, (features, weighted, targets, logits)), rates.tolist()
    )
    for (
        batch_features,
        batch_weighted,
        batch_targets,
        batch_logits,
        batch_rate,
    ) in batches:
        batch_features.dot(params, batch_logits)
        errors = np.exp(
            batch_logits - np.maximum.reduce(batch_logits, 1, keepdims=True)
        )
        errors /= np.add.reduce(errors, 1, keepdims=True)
        errors -= batch_targets
        gradient = batch_weighted.T.dot(errors)
        moment1 += (1 - BETA_1) * (gradient - moment1)
        moment2 += (1 - BETA_2) * (gradient * gradient - moment2)
        params -= batch_rate * moment1 / (np.sqrt(moment2) + EPSILON)

    adam.steps += len(steps)
    for group, matrix in zip(adam.state.values(), state):
        group[KERNEL][...], group[BIAS][...] = matrix[:-1], matrix[-1:]
    return to_batches(_row_metrics(logits, labels, sample_weights)).sum(axis=1)


def _unpack_pooled(pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        np.ascontiguousarray(pooled[:, :-2]),
        pooled[:, -2].astype(int),
        pooled[:, -1],
    )


def _stack_kernel_and_bias(layer: Tensors) -> np.ndarray:
    return np.vstack([layer[KERNEL], layer[BIAS]])


def _row_metrics(
    logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    losses = sample_weights * row_losses(logits, labels)
    correct = logits.argmax(axis=1) == labels
    return np.column_stack([losses, correct, np.ones(len(losses))])
