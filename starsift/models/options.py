"""Options for building a training set and fitting a model. They are saved with the model."""

from dataclasses import dataclass

from starsift.functions.arrays import SEQUENCE_LENGTH
from starsift.functions.ratings import STANDARD_MU
from starsift.operators.holdout import SEED, VALIDATION_FRACTION
from starsift.operators.pretrained import VECTOR_WIDTH
from starsift.operators.vocabulary import MAX_WORDS


@dataclass(frozen=True)
class TrainingOptions:
    """Training hyperparameters, accepted as keyword arguments by jobs that take ``**options``.

    ``length`` is the maximum sequence length, including the end token, and ``max_words`` is the
    maximum vocabulary size. Vectors are truncated to their first ``width`` dimensions. ``mu``
    controls the strength of class weighting. ``valid_share`` is the fraction of examples held out
    for validation, sampled with ``seed``. Fitting stops when the loss converges;
    ``max_iterations`` is only a safeguard against non-convergence.
    """

    length: int = SEQUENCE_LENGTH
    max_words: int = MAX_WORDS
    width: int = VECTOR_WIDTH
    mu: float = STANDARD_MU
    valid_share: float = VALIDATION_FRACTION
    seed: int = SEED
    max_iterations: int = 1000
