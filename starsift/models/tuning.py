"""Fine-tune a linear model's embeddings jointly with its softmax layer.

The exact gradient of the embedding table is derived from five error sums per word (see
``word_scores``). This takes 1/60 of the network I/O and compute of exchanging 300-dim vectors.
"""

import numpy as np
from pyspark.sql import DataFrame

from starsift.models.adam import LEARNING_RATE, Adam
from starsift.models.epochs import EPOCHS, EpochResult
from starsift.models.linear import BIAS, EMBEDDING, KERNEL
from starsift.models.tensors import Tensors
from starsift.models.word_scores import measure

PATIENCE = 3


def tune_embeddings(
    examples: DataFrame,
    weights: Tensors,
    max_epochs: int = EPOCHS,
    rate: float = LEARNING_RATE,
) -> tuple[Tensors, list[EpochResult]]:
    """Run one Adam step per epoch and keep the weights with the lowest validation loss.

    Rare words overfit quickly, so training stops early, ``PATIENCE`` epochs after the best one.
    """
    adam = Adam({name: tensor.copy() for name, tensor in weights.items()})
    history = []
    word_errors, _ = _compute_errors_and_metrics(examples, adam.weights)
    for epoch in range(max_epochs):
        adam.step(gradients(adam.weights, word_errors), rate)
        word_errors, totals = _compute_errors_and_metrics(examples, adam.weights)
        history.append(EpochResult.from_totals(epoch, rate, totals))
        best = min(history, key=lambda result: result.val_loss)
        if best.epoch == epoch:
            weights = {name: tensor.copy() for name, tensor in adam.weights.items()}
        elif epoch - best.epoch >= PATIENCE:
            break
    return weights, history


def gradients(weights: Tensors, word_errors: np.ndarray) -> Tensors:
    word_errors = word_errors.astype(weights[EMBEDDING].dtype)
    return {
        EMBEDDING: word_errors @ weights[KERNEL].T,
        KERNEL: weights[EMBEDDING].T @ word_errors,
        BIAS: word_errors.sum(axis=0, keepdims=True),
    }


def _compute_errors_and_metrics(
    examples: DataFrame, weights: Tensors
) -> tuple[np.ndarray, np.ndarray]:
    """Compute mean training errors per word and metric totals for both splits in one pass."""
    word_scores = weights[EMBEDDING] @ weights[KERNEL] + weights[BIAS]
    sums = measure(examples, word_scores[None])
    (errors,), (totals,) = sums["errors"], sums["totals"]
    return errors / totals[0, -1], totals
