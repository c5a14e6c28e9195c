"""Per-batch forward and backward passes of a softmax layer on mean-pooled review embeddings."""

import numpy as np

from starsift.functions.ratings import RATINGS
from starsift.matrices import row_block_slices
from starsift.models.tensors import Tensors

KERNEL = "linear_kernel"
BIAS = "linear_bias"
EMBEDDING = "embedding"

_MEAN_VALUES_PER_BLOCK = 1 << 14


def linear_shapes(width: int) -> dict[str, tuple[int, int]]:
    return {KERNEL: (width, len(RATINGS)), BIAS: (1, len(RATINGS))}


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(log_softmax(logits))


def score_gradient(
    logits: np.ndarray, labels: np.ndarray, row_weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the summed, weighted cross-entropy with respect to the logits."""
    grad = softmax(logits)
    grad[np.arange(len(labels)), labels] -= 1
    grad *= row_weights[:, None]
    return grad


class FrozenEmbeddingClassifier:
    """Classifier that trains only the softmax layer. Inputs are zero-padded id sequences."""

    def block_rows(self, weights: Tensors) -> int:
        """Return the number of reviews per block, chosen to limit memory used by word vectors."""
        return max(1, _MEAN_VALUES_PER_BLOCK // len(weights[KERNEL]))

    def scores(self, weights: Tensors, ids: np.ndarray) -> np.ndarray:
        return self._features(weights, ids) @ weights[KERNEL] + weights[BIAS]

    def gradients(
        self,
        weights: Tensors,
        ids: np.ndarray,
        labels: np.ndarray,
        row_weights: np.ndarray,
    ) -> tuple[np.ndarray, Tensors]:
        """Return the logits and the gradients of the summed, weighted cross-entropy."""
        features = self._features(weights, ids)
        logits = features @ weights[KERNEL] + weights[BIAS]
        grad = score_gradient(logits, labels, row_weights)
        return logits, {
            KERNEL: features.T @ grad,
            BIAS: grad.sum(axis=0, keepdims=True),
        }

    def _features(self, weights: Tensors, ids: np.ndarray) -> np.ndarray:
        return _mean_pool(weights[EMBEDDING], ids)


def _mean_pool(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Compute ``mean_rows`` in a single pass, for inputs small enough to gather all at once."""
    is_word = ids != 0
    lengths = is_word.sum(axis=1)
    values = table.take(ids[is_word], axis=0)
    sums = np.add.reduceat(values, np.cumsum(lengths) - lengths, dtype=np.float64)
    return sums / lengths[:, None]


def pooled_scores(weights: Tensors, ids: np.ndarray) -> np.ndarray:
    """Compute logits for zero-padded id sequences.

    The layer is linear, so the five logits per word can be averaged instead of full embeddings.
    """
    vectors = weights[EMBEDDING]
    # Multiply in blocks; a single matmul would first copy the whole embedding table to float64.
    word_logits = [
        vectors[block] @ weights[KERNEL] for block in row_block_slices(*vectors.shape)
    ]
    return _mean_pool(np.vstack(word_logits), ids) + weights[BIAS]
