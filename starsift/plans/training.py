"""Jobs that train new rating classifiers and save them as ``model`` in their output directories.

``options`` are the fields of ``models.options.TrainingOptions``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from starsift.functions.ratings import MILD_MU, RATINGS, STANDARD_MU
from starsift.matrices import to_lists
from starsift.models.epochs import EPOCHS, build_history_table
from starsift.models.linear import EMBEDDING
from starsift.models.logistic import fit_logistic, linear_model
from starsift.models.options import TrainingOptions
from starsift.models.progress import Progress
from starsift.models.rating_model import Architecture, RatingModel
from starsift.models.scheduled import (
    BATCHES_PER_EPOCH,
    PlateauSchedule,
    Run,
    train_runs,
)
from starsift.models.training_set import (
    TrainingSet,
    collect_class_weights,
    assign_split_and_weights,
)
from starsift.models.tuning import tune_embeddings
from starsift.operators.holdout import VALID
from starsift.operators.labels import filter_unrated
from starsift.plans import inputs
from starsift.sources.tables import read_repartitioned, repartition_if_needed
from starsift.storage import exists, resolve_output_dir, store

STANDARD_SCHEDULE = {"decay_multiple": 0.75}


def _load_or_train_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    prepared_dir: str | None,
    **options,
) -> tuple[TrainingSet, RatingModel, str]:
    """Return the training set, classifier and output directory. Reruns skip completed steps."""
    method_config = {"method": "logistic regression"}
    training_set = inputs.load_or_build_training_set(
        spark, data_dir, output_dir, prepared_dir, method_config, **options
    )
    folder = resolve_output_dir(spark, output_dir, "classifier")
    if exists(spark, f"{folder}/model"):
        return (
            training_set,
            RatingModel.load(spark, f"{folder}/model", Architecture.LINEAR),
            folder,
        )
    model = fit_logistic(training_set)
    model.save(f"{folder}/model")
    return training_set, model, folder


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    **options,
) -> DataFrame:
    """Fit and save the class-weighted linear classifier, and score both splits with it.

    Only the ``train`` rows are used for fitting, so the ``valid`` rows measure generalization.
    The model is saved with its training text rules, which for a stored corpus may differ from the
    current ones. Rerunning with the same ``output_dir`` skips completed steps.
    """
    training_set, model, _ = _load_or_train_classifier(
        spark, data_dir, output_dir, prepared_dir, **options
    )
    scored = model.rate_sequences(training_set.examples)
    return scored.select("review_id", "split", "rating", "probs", "predicted_rating")


def model_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Rescore the raw validation texts with the reloaded model, to check the save/load round trip."""
    training_set, model, folder = _load_or_train_classifier(
        spark, data_dir, output_dir, None, **options
    )
    scored = model.rate_sequences(training_set.examples.filter(col("split") == VALID))
    scores_before = scored.select(
        "review_id", "rating", col("probs").alias("probs_before")
    )
    reloaded_model = RatingModel.load(spark, f"{folder}/model", Architecture.LINEAR)
    scores_after = reloaded_model.rate_text(
        inputs.with_review_text(scores_before, data_dir)
    )
    return scores_after.select(
        *scores_before.columns, col("probs").alias("probs_after")
    )


def retrain_after_list_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Compare predictions for each validation review before and after the word list edits.

    The stored corpus is updated as in ``apply_list_edits``. A model is trained for each of its last
    two versions, under ``classifiers/version=N``, unless one exists. Both are reloaded and score
    the raw texts using their own version's text rules. Without any edits the two are identical.
    """
    folder = resolve_output_dir(spark, output_dir, "retrain_after_list_edits")
    corpus = inputs.sync_versioned_corpus(spark, data_dir, folder)
    latest_version = corpus.versions()[-1]
    reviews = assign_split_and_weights(corpus.read(), TrainingOptions(**options))
    comparison = repartition_if_needed(reviews.filter(col("split") == VALID))
    for suffix, version in (
        ("before", max(latest_version - 1, 0)),
        ("after", latest_version),
    ):
        version_folder = f"{folder}/classifiers/version={version}"
        _load_or_train_classifier(
            spark, data_dir, version_folder, corpus.folder(version), **options
        )
        model = RatingModel.load(spark, f"{version_folder}/model", Architecture.LINEAR)
        column_renames = {
            "probs": f"probs_{suffix}",
            "predicted_rating": f"predicted_{suffix}",
        }
        comparison = model.rate_text(comparison).withColumnsRenamed(column_renames)
    prediction_columns = [
        "probs_before",
        "probs_after",
        "predicted_before",
        "predicted_after",
    ]
    return comparison.select("review_id", "rating", "changed", *prediction_columns)


def rate_unrated_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    **options,
) -> DataFrame:
    """Train on the rated reviews and write a prediction for each text without a valid rating."""
    _, model, folder = _load_or_train_classifier(
        spark, data_dir, output_dir, prepared_dir, **options
    )
    predictions = model.rate_text(
        filter_unrated(read_repartitioned(spark, data_dir, "reviews"))
    ).select(
        "review_id", col("rating").alias("given_rating"), "probs", "predicted_rating"
    )
    return store(predictions, f"{folder}/predictions")


def compare_class_weights(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None, **options
) -> DataFrame:
    """Fit the classifier with no, mild and standard class weights and compare validation recall."""
    training_set = inputs.training_set(spark, data_dir, prepared_dir, **options)
    weightings = {
        "none": dict.fromkeys(RATINGS, 1.0),
        "mild": collect_class_weights(training_set.examples, MILD_MU),
        "standard": collect_class_weights(training_set.examples, STANDARD_MU),
    }
    validation_set = training_set.examples.filter(col("split") == VALID)
    for weighting, weights in weightings.items():
        scored = fit_logistic(training_set, weights).rate_sequences(validation_set)
        validation_set = scored.withColumnRenamed("predicted_rating", weighting).drop(
            "probs"
        )

    def build_recall_struct(weighting: str, rating: int) -> Column:
        has_rating = col("rating") == rating
        n_valid = count_if(has_rating)
        n_correct = count_if(has_rating & (col(weighting) == rating))
        return struct(
            lit(weighting).alias("weighting"),
            lit(rating).alias("rating"),
            lit(weightings[weighting][rating]).alias("class_weight"),
            n_valid.alias("n_valid"),
            n_correct.alias("n_correct"),
            try_divide(n_correct, n_valid).alias("recall"),
        )

    metrics = array(
        *[
            build_recall_struct(weighting, rating)
            for weighting in weightings
            for rating in RATINGS
        ]
    )
    return validation_set.agg(metrics.alias("rows")).select(inline("rows"))


def train_with_schedules(
    schedules: Sequence[Mapping],
    spark: SparkSession,
    data_dir: str,
    folder: str,
    prepared_dir: str | None,
    epochs: int,
    batches: int,
    **options,
) -> tuple[TrainingSet, list[Run]]:
    """Train once per learning rate schedule, resuming from any matching checkpoint in ``folder``."""
    lr_schedules = [PlateauSchedule(**schedule) for schedule in schedules]
    method_config = {"schedules": list(map(asdict, lr_schedules)), "batches": batches}
    training_set = inputs.load_or_build_training_set(
        spark, data_dir, folder, prepared_dir, method_config, **options
    )
    progress = Progress(spark, f"{folder}/training")
    return training_set, train_runs(
        training_set, lr_schedules, progress, epochs, batches
    )


def training_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    epochs: int = EPOCHS,
    batches: int = BATCHES_PER_EPOCH,
    schedule: Mapping = STANDARD_SCHEDULE,
    **options,
) -> DataFrame:
    """Train the linear classifier in batches, reducing the learning rate on validation plateaus.

    Returns each epoch's learning rate, and its loss and accuracy on both splits. An epoch has
    ``batches`` steps regardless of cluster size. ``schedule`` keys are ``training_runs`` columns.

    Rerunning with the same ``output_dir`` skips completed epochs, so training can be extended by
    raising ``epochs``. The models from the best and last epochs are saved as ``models/epoch=N``.
    """
    folder = resolve_output_dir(spark, output_dir, "training_history")
    training_set, (run,) = train_with_schedules(
        [schedule], spark, data_dir, folder, prepared_dir, epochs, batches, **options
    )
    for epoch_result, weights in (
        (run.best, run.best_weights),
        (run.history[-1], run.last_weights),
    ):
        if not exists(spark, path := f"{folder}/models/epoch={epoch_result.epoch}"):
            linear_model(training_set, weights).save(path)
    return build_history_table(spark, run.history)


def fine_tune_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    max_epochs: int = EPOCHS,
    **options,
) -> DataFrame:
    """Fit the linear classifier, then fine-tune it jointly with its embeddings, and save both.

    Returns the tuned embedding table. ``pretrained`` is false for zero-initialized vectors, and
    ``shift`` is the L2 distance from the initial vector. The loss curve is saved as ``history``.
    """
    training_set = inputs.training_set(spark, data_dir, prepared_dir, **options)
    base_model = fit_logistic(training_set)
    head_weights = {
        name: tensor.astype(np.float32) for name, tensor in base_model.weights.items()
    }
    examples = training_set.packed_examples
    initial_embeddings = training_set.embedding_weights()
    weights, history = tune_embeddings(
        examples, {**head_weights, EMBEDDING: initial_embeddings}, max_epochs
    )
    tuned_embeddings = weights.pop(EMBEDDING)
    vocabulary = training_set.vocabulary_with(
        embedding=to_lists(tuned_embeddings),
        pretrained=pa.array(initial_embeddings.any(axis=1)),
        shift=pa.array(
            np.linalg.norm(tuned_embeddings - initial_embeddings, axis=1), pa.float64()
        ),
    )
    folder = resolve_output_dir(spark, output_dir, "fine_tune_embeddings")
    replace(base_model, vocabulary=vocabulary, weights=weights).save(f"{folder}/model")
    store(build_history_table(spark, history), f"{folder}/history")
    vector = col("embedding").alias("vector")
    return vocabulary.table.select("token_id", "word", "pretrained", "shift", vector)
