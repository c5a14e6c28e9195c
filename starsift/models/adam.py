"""The Adam update rule (Kingma and Ba, 2015)."""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from starsift.models.tensors import Tensors

LEARNING_RATE = 0.001
RATE_DECAY_PER_STEP = 0.001
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8

_ROWS_PER_BLOCK = 512


@dataclass
class Adam:
    """Adam optimiser holding the weights and their gradients' first and second moment estimates."""

    weights: Tensors
    mean: Tensors = field(default_factory=dict)
    square: Tensors = field(default_factory=dict)
    steps: int = 0

    def __post_init__(self) -> None:
        for name, tensor in self.weights.items():
            for moments in (self.mean, self.square):
                moments.setdefault(name, np.zeros(tensor.shape, tensor.dtype))

    @property
    def state(self) -> dict[str, Tensors]:
        """The state needed, along with ``steps``, to restore this optimiser."""
        return {"weights": self.weights, "mean": self.mean, "square": self.square}

    def step(
        self, gradients: Tensors, rate: float, sparse_rows: Tensors | None = None
    ) -> None:
        """Apply one Adam update.

        For a matrix named in ``sparse_rows``, the gradient covers only those rows, which must be
        distinct. Other rows have zero gradient and are updated from their decaying moments alone.
        """
        self.steps += 1
        rate *= (1 - BETA_2**self.steps) ** 0.5 / (1 - BETA_1**self.steps)
        for name, gradient in gradients.items():
            if sparse_rows and name in sparse_rows:
                self._move_sparse(name, sparse_rows[name], gradient, rate)
            else:
                for block in _row_block_slices(len(gradient)):
                    self._move(name, block, gradient[block], rate)

    def _move(self, name: str, rows: slice, gradient: np.ndarray, rate: float) -> None:
        mean = BETA_1 * self.mean[name][rows] + (1 - BETA_1) * gradient
        mean_square = BETA_2 * self.square[name][rows] + (1 - BETA_2) * gradient**2
        self.mean[name][rows], self.square[name][rows] = mean, mean_square
        self.weights[name][rows] -= rate * mean / (np.sqrt(mean_square) + EPSILON)

    def _move_sparse(
        self, name: str, rows: np.ndarray, gradient: np.ndarray, rate: float
    ) -> None:
        """Apply a sparse update.

        Rounding matches ``_move`` exactly, because training amplifies even tiny differences.
        """
        mean = self.mean[name]
        mean_square = self.square[name]
        mean *= BETA_1
        mean_square *= BETA_2
        mean[rows] += (1 - BETA_1) * gradient
        mean_square[rows] += (1 - BETA_2) * gradient**2
        for block in _row_block_slices(len(mean)):
            update = rate * mean[block]
            denominator = np.sqrt(mean_square[block])
            denominator += EPSILON
            self.weights[name][block] -= np.divide(update, denominator, out=update)


def _row_block_slices(n_rows: int) -> Iterator[slice]:
    """Split rows into blocks so that a large matrix's temporary arrays fit in the CPU cache."""
    return (
        slice(start, start + _ROWS_PER_BLOCK)
        for start in range(0, n_rows, _ROWS_PER_BLOCK)
    )


def decayed_rate(
    rate: float, steps_done: int, decay: float = RATE_DECAY_PER_STEP
) -> float:
    return rate / (1 + decay * steps_done)
