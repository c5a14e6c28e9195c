"""Shared classifier utilities: bounded sampling of labelled documents and lasso fitting."""

import warnings
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    broadcast,
    col,
    exp,
    lit,
    xxhash64,
)

from starsift.llm.documents import text_or_empty
from starsift.storage import checkpoint

MAX_ITERATIONS = 20_000
TOLERANCE = 1e-5


class LinearModel(NamedTuple):
    intercept: float
    weights: list[float]


class Features(NamedTuple):
    """A non-negative sparse feature matrix in coordinate (COO) format, one row per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def indicators(cls, column_indices: pa.ChunkedArray, width: int) -> "Features":
        """Build a multi-hot matrix from each row's list of column indices."""
        index_lists = column_indices.combine_chunks()
        rows = pc.list_parent_indices(index_lists).to_numpy()
        columns = index_lists.flatten().to_numpy()
        return cls(rows, columns, np.ones(len(rows)), len(index_lists), width)

    def with_column(self, values: np.ndarray) -> "Features":
        rows = np.flatnonzero(values)
        return Features(
            np.append(self.rows, rows),
            np.append(self.columns, np.full(len(rows), self.width)),
            np.append(self.values, values[rows]),
            self.height,
            self.width + 1,
        )

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * column_weights[self.columns], self.height
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )

    def probabilities(self, model: LinearModel) -> np.ndarray:
        return sigmoid(model.intercept + self.row_sums(np.array(model.weights)))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label_columns`` for up to ``max_rows`` hash-sampled ids.

    Label rows with a null id or a label other than 0 or 1 are ignored. Duplicate ids take the
    maximum of each label. ``max_rows`` bounds the broadcast size, and no text is shuffled.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull())
    for name in label_columns:
        valid_labels = valid_labels.filter(col(name).isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        *[F.max(name).alias(name) for name in label_columns]
    )
    matched_labels = deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = sample_by_hash(
        checkpoint(matched_labels), xxhash64("doc_id"), max_rows
    )
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )


def sample_by_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest values of the 64-bit hash ``hash_col``.

    Hashes are uniformly distributed, so a threshold filter leaves only a small multiple of
    ``max_rows`` to sort.
    """
    n_distinct = df.agg(approx_count_distinct(hash_col)).first()[0]
    fraction = min(1.0, (2 * max_rows + 100) / max(n_distinct, 1))
    return (
        df.filter(hash_col / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col)
        .limit(max_rows)
    )


def count_distinct_examples(examples: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` distinct rows, each with its ``count``, in deterministic order."""
    example_counts = examples.groupBy(*examples.columns).count()
    return example_counts.orderBy(xxhash64(*examples.columns)).limit(max_rows).toArrow()


def fit_lasso(
    features: Features, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> LinearModel:
    """Minimise mean log loss plus ``penalty`` times the L1 norm (FISTA; Beck and Teboulle, 2009).

    ``counts`` gives each row's frequency in the bounded sample. If either class is missing, return
    an intercept-only model that predicts the smoothed positive rate (0.5 for an empty sample).
    """
    n_examples = counts.sum()
    n_positive = counts @ labels
    if n_positive in (0, n_examples):
        return LinearModel(
            float(np.log((n_positive + 1) / (n_examples - n_positive + 1))),
            [0.0] * features.width,
        )
    design = features.with_column(np.ones(features.height))
    sample_weights = counts / n_examples
    # Per-weight step sizes from a curvature bound let rare features converge as fast as common ones.
    curvature = (
        design.column_sums(sample_weights * design.row_sums(np.ones(design.width))) / 4
    )
    step_sizes = 1 / np.maximum(curvature, 1e-12)
    shrinkage = np.append(penalty * step_sizes[:-1], 0)

    weights = lookahead = np.zeros(design.width)
    momentum_steps = 0
    for _ in range(MAX_ITERATIONS):
        errors = sample_weights * (sigmoid(design.row_sums(lookahead)) - labels)
        new_weights = lookahead - step_sizes * design.column_sums(errors)
        new_weights -= np.clip(new_weights, -shrinkage, shrinkage)
        if np.abs((new_weights - lookahead) / step_sizes).max() < TOLERANCE:
            break
        # Adaptive restart: reset the momentum whenever it points in an ascent direction.
        momentum_steps = (
            0
            if (lookahead - new_weights) / step_sizes @ (new_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
    else:
        warnings.warn(
            "the lasso reached its bound before its weights settled", stacklevel=2
        )
    return LinearModel(float(new_weights[-1]), new_weights[:-1].tolist())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def probability(intercept: float, terms: Column) -> Column:
    """Apply the logistic function to ``intercept`` plus the sum of the array column ``terms``."""
    logit = aggregate(terms, lit(intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-logit))
