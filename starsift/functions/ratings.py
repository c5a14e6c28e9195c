"""Column expressions for the five rating classes and per-row prediction metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    greatest,
    least,
    lit,
    log,
    when,
)

RATINGS = (1, 2, 3, 4, 5)

# Class weighting strengths: the training default and a milder alternative.
STANDARD_MU = 0.5
MILD_MU = 0.15

# Probabilities are clipped to [epsilon, 1 - epsilon] so that reported losses stay finite.
PROBABILITY_EPSILON = 1e-7


def parse_rating(raw_rating: Column) -> Column:
    """Parse a rating as an int, returning null unless the value is exactly ``1`` to ``5``."""
    return when(
        raw_rating.isin([str(rating) for rating in RATINGS]), raw_rating.try_cast("int")
    )


def most_likely_rating(probs: Column) -> Column:
    """Return the rating with the highest probability, breaking ties by the lowest rating."""
    return array_position(probs, array_max(probs)).cast("int")


def class_weight(n: Column, total: Column, mu: float = STANDARD_MU) -> Column:
    """Compute ``max(1, ln(mu * total / n))``, which upweights rare classes logarithmically."""
    return greatest(lit(1.0), log(mu * total / n))


def log_loss(true_prob: Column) -> Column:
    """Compute the cross-entropy of a prediction from the probability of the true class."""
    min_prob = lit(PROBABILITY_EPSILON)
    max_prob = lit(1 - PROBABILITY_EPSILON)
    return -log(least(greatest(true_prob.cast("double"), min_prob), max_prob))
