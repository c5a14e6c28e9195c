"""Training examples, feature statistics and per-epoch metrics.

Examples are rows with an id sequence as ``inputs``, a ``rating``, a ``class_weight`` and a
``split``. They stay on the executors; only weights and aggregates are transferred.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from starsift.functions.ratings import RATINGS
from starsift.matrices import (
    flatten_ids,
    mean_rows,
    pad_rows,
    row_block_slices,
    to_matrix,
)
from starsift.models.bundles import unbundled, with_inputs
from starsift.models.linear import log_softmax
from starsift.models.tensors import Tensors, sum_over_partitions
from starsift.operators.holdout import TRAIN
from starsift.sources.tables import create_small_table

EPOCHS = 20
EXAMPLE_COLUMNS = ("inputs", "rating", "class_weight", "split")

# A feature with variance below this threshold is constant up to rounding error.
_MIN_VARIANCE = 1e-12


class EpochResult(NamedTuple):
    epoch: int
    learning_rate: float
    loss: float
    acc: float
    val_loss: float
    val_acc: float

    @classmethod
    def from_totals(cls, epoch: int, rate: float, totals: np.ndarray) -> "EpochResult":
        means = [
            total / n if n else math.nan
            for *sums, n in totals.tolist()
            for total in sums
        ]
        return cls(epoch, rate, *means)


class Moments(NamedTuple):
    """Mean and covariance of the feature vectors given by the training rows' ``inputs``."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, width: int) -> "Moments":
        def sum_outer(batches: Iterator[pa.RecordBatch]) -> Tensors:
            sums = np.zeros((width + 1, width + 1))
            for batch in batches:
                augmented = np.column_stack(
                    [to_matrix(batch["inputs"]), np.ones(len(batch))]
                )
                sums += augmented.T @ augmented
            return {"sums": sums}

        sums = sum_over_partitions(df.select("inputs"), sum_outer, sum_outer(iter(())))[
            "sums"
        ]
        return cls._from_products(sums)

    @classmethod
    def of_examples(
        cls, examples: DataFrame, vectors: Broadcast, width: int
    ) -> tuple["Moments", "Moments"]:
        """Compute unweighted and class-weighted moments of the centred, mean-pooled ``vectors``.

        Features are aggregated within each task. The weighted covariance is the unbiased estimate.
        """

        def sum_outer(batches: Iterator[pa.RecordBatch]) -> Tensors:
            sums = np.zeros((2, width + 1, width + 1))
            squared_weights = np.zeros(1)
            for block, _, row_weights in _feature_blocks(batches, vectors):
                for total, scaled in zip(
                    sums, (block, block * np.sqrt(row_weights)[:, None])
                ):
                    total += scaled.T @ scaled
                squared_weights += row_weights @ row_weights
            return {"sums": sums, "squared_weights": squared_weights}

        df = with_inputs(examples, "rating", "class_weight")
        totals = sum_over_partitions(df, sum_outer, sum_outer(iter(())))
        return cls._plain_and_weighted(totals["sums"], totals["squared_weights"][0])

    @classmethod
    def of_ratings(
        cls, products: np.ndarray, weights: np.ndarray
    ) -> tuple["Moments", "Moments"]:
        """Compute the same moments as ``of_examples`` without scanning the data.

        Takes the output of ``sum_outer_products_by_rating`` and the class weight of each rating.
        """
        sums = np.tensordot([np.ones(len(weights)), weights], products, axes=1)
        return cls._plain_and_weighted(sums, weights**2 @ products[:, -1, -1])

    @classmethod
    def _plain_and_weighted(
        cls, sums: np.ndarray, squared_weights: float
    ) -> tuple["Moments", "Moments"]:
        unweighted, weighted = map(cls._from_products, sums)
        bias_factor = 1 - squared_weights / sums[1, -1, -1] ** 2
        correction = 1 / bias_factor if bias_factor > _MIN_VARIANCE else 0
        return unweighted, cls(weighted.mean, weighted.covariance * correction)

    @classmethod
    def _from_products(cls, sums: np.ndarray) -> "Moments":
        if not sums.any():
            raise ValueError("there are no validly rated reviews to train on")
        means = sums[:, :-1] / sums[-1, -1]
        return cls(means[-1], means[:-1] - np.outer(means[-1], means[-1]))

    @property
    def standardising_factors(self) -> np.ndarray:
        """The inverse standard deviation of each feature, or zero for constant features."""
        variance = self.covariance.diagonal()
        return np.where(variance > _MIN_VARIANCE, variance, np.inf) ** -0.5


def sum_outer_products_by_rating(
    examples: DataFrame, vectors: Broadcast, width: int
) -> np.ndarray:
    """Sum the outer products of the centred mean vectors (with a bias term appended) per rating."""

    def sum_outer(batches: Iterator[pa.RecordBatch]) -> Tensors:
        sums = np.zeros((len(RATINGS), width + 1, width + 1))
        for features, labels, _ in _feature_blocks(batches, vectors):
            for label in np.unique(labels):
                class_features = features[labels == label]
                sums[label] += class_features.T @ class_features
        return {"sums": sums}

    df = with_inputs(examples, "rating", "class_weight")
    return sum_over_partitions(df, sum_outer, sum_outer(iter(())))["sums"]


def _feature_blocks(
    batches: Iterator[pa.RecordBatch], vectors: Broadcast
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield small blocks of features (centred means plus a column of ones), labels and weights."""
    for batch in unbundled(batches):
        for block in row_block_slices(len(batch), vectors.value.shape[1]):
            ids, *rest = unpack(batch[block])
            yield np.column_stack(
                [centred_means(vectors.value, ids), np.ones(len(ids))]
            ), *rest


def centred_means(vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Mean-pool each zero-padded id sequence, then centre each pooled vector on its own mean."""
    means = mean_rows(vectors, ids)
    return means - means.mean(axis=1, keepdims=True)


def best_epoch(history: Sequence[EpochResult]) -> EpochResult:
    """Return the earliest epoch with the lowest validation loss."""
    return min(
        history, key=lambda result: (math.isnan(result.val_loss), result.val_loss)
    )


def build_history_table(
    spark: SparkSession, history: Sequence[EpochResult]
) -> DataFrame:
    schema = ", ".join(
        ["epoch int", *(f"{name} double" for name in EpochResult._fields[1:])]
    )
    return create_small_table(spark, [result._asdict() for result in history], schema)


def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the zero-padded inputs, 0-based labels and weights of a batch of examples."""
    ids = pad_rows(*flatten_ids(batch["inputs"]))
    return ids, batch["rating"].to_numpy() - 1, batch["class_weight"].to_numpy()


def is_training_row(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.equal(batch["split"], TRAIN))


def row_losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return -log_softmax(logits)[np.arange(len(labels)), labels]


def sum_metrics_by_split(
    logits: np.ndarray,
    labels: np.ndarray,
    row_weights: np.ndarray,
    is_train: np.ndarray,
) -> np.ndarray:
    """Sum loss, correct predictions and rows per split. Only training loss is class-weighted."""
    losses = row_losses(logits, labels) * np.where(is_train, row_weights, 1)
    metrics = np.stack([losses, logits.argmax(axis=1) == labels, np.ones(len(losses))])
    return np.stack([metrics[:, mask].sum(axis=1) for mask in (is_train, ~is_train)])
