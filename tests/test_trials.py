import math

import numpy as np
import pytest

from starsift.models.rating_model import Architecture, RatingModel
from starsift.plans import runs, scoring
from starsift.plans.rows import train_valid_split
from starsift.plans.sequences import build_training_set
from starsift.plans.training import train_classifier
from tests import plain
from tests.support import create_df, to_tuples


def compute_validation_loss(spark, data_dir: str, model_dir: str) -> float:
    scored_df = scoring.predict_proba(spark, data_dir, model_dir)
    valid_df = (
        train_valid_split(spark, data_dir)
        .filter("split = 'valid'")
        .join(scored_df, "review_id")
    )
    return np.mean(
        [-math.log(p[r - 1]) for r, p in to_tuples(valid_df.select("rating", "probs"))]
    )


def test_build_training_set_applies_options(spark, odd_dir):
    labelled, valid_ids = plain.labelled(odd_dir), []
    for seed in (1, 2):
        options = {
            "length": 4,
            "max_words": 3,
            "mu": 2.0,
            "valid_share": 0.5,
            "seed": seed,
        }
        rows = to_tuples(build_training_set(spark, odd_dir, **options))
        valid_ids.append({row[0] for row in rows if row[1] == "valid"})
    assert valid_ids[0] != valid_ids[1] and len(valid_ids[0]) == math.ceil(
        len(labelled) / 2
    )
    assert (
        np.shape([row[2] for row in rows])[1] == 4 == np.max([row[2] for row in rows])
    )
    weights = set(plain.class_weights(labelled, 2.0).values())
    assert sorted({row[4] for row in rows}) == pytest.approx(sorted(weights))


def test_saved_model_preserves_sequence_length_and_embedding_dim(
    spark, odd_dir, tmp_path
):
    train_classifier(spark, odd_dir, str(tmp_path), length=3, width=7)
    model = RatingModel.load(spark, str(tmp_path / "model"), Architecture.LINEAR)
    texts = enumerate(["pool bed", "pool bed spa gym", "pool spa"])
    scored_df = model.rate_text(
        create_df(spark, texts, "review_id bigint, review_text string")
    )
    short, truncated, different = (
        row.probs for row in scored_df.orderBy("review_id").collect()
    )
    assert short == truncated != different and model.weights["linear_kernel"].shape == (
        7,
        5,
    )
