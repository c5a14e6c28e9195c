"""Jobs that analyse the predictions and loss curves logged by past training runs.

A logged prediction is valid if its rating is 1 to 5 and it has five probabilities, none null
or NaN. Duplicate predictions count once, and only the latest record of each epoch is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnan,
    lit,
    sort_array,
    struct,
    when,
)

from starsift.functions.arrays import index_of_max
from starsift.operators import metrics
from starsift.operators.ordering import add_row_numbers, top_per_group
from starsift.operators.schedule import (
    DECAY_THRESHOLD,
    LOOKBACK_EPOCHS,
    latest_epochs,
    learning_rates,
    mark_plateaus,
)
from starsift.plans import inputs
from starsift.sources.tables import read_table


def _load_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "run_scores")
    return metrics.as_predictions(scores, "run_id", "review_id").distinct()


def argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most probable class for every logged probability vector, valid or not."""
    return (
        read_table(spark, data_dir, "run_scores")
        .select("run_id", "review_id", index_of_max(col("probs")).alias("class_index"))
        .distinct()
        .withColumn("predicted_rating", col("class_index") + 1)
    )


def confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix with row-normalized values and heat map highlights."""
    return metrics.heat_map(_load_valid_predictions(spark, data_dir), ["run_id"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single confusion matrix over the predictions of all runs."""
    return metrics.confusion_cells(_load_valid_predictions(spark, data_dir))


def class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the true ratings in each run's validation set, for use as confusion matrix labels."""
    ratings = sort_array(collect_set("true_rating")).alias("ratings")
    run_labels = (
        _load_valid_predictions(spark, data_dir)
        .select("run_id", "true_rating")
        .distinct()
    )
    return run_labels.groupBy("run_id").agg(ratings)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and precision per run and true rating."""
    return metrics.recall_and_precision(
        _load_valid_predictions(spark, data_dir), ["run_id"]
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and its unweighted and class-weighted cross-entropy."""
    return metrics.accuracy_and_loss(
        _load_valid_predictions(spark, data_dir), ["run_id"]
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy over the predictions of all runs, as a baseline for individual runs."""
    return metrics.accuracy_and_loss(_load_valid_predictions(spark, data_dir)).select(
        "n", "accuracy"
    )


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and class-weighted cross-entropy over the predictions of all runs."""
    return metrics.accuracy_and_loss(_load_valid_predictions(spark, data_dir)).drop(
        "accuracy"
    )


def worst_predictions(
    spark: SparkSession, data_dir: str, per_run: int = 20
) -> DataFrame:
    """Return each run's worst misclassifications with their review text, for error analysis.

    Misclassifications are ranked by the probability assigned to the true rating, lowest first.
    """
    predictions = _load_valid_predictions(spark, data_dir)
    misclassified = predictions.filter(col("true_rating") != col("predicted_rating"))
    top_errors = top_per_group(
        misclassified, ["run_id"], ["true_prob", "review_id"], per_run
    )
    return inputs.with_review_text(top_errors, data_dir).select(
        "run_id",
        "place",
        "review_id",
        "true_rating",
        "predicted_rating",
        "true_prob",
        "review_text",
    )


def accuracy_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per hotel across all runs; unmatched reviews are grouped under null.

    A positive ``mean_error`` means that the models rate the hotel higher than its guests did.
    """
    error = col("predicted_rating") - col("true_rating")
    per_review = (
        _load_valid_predictions(spark, data_dir)
        .groupBy("review_id")
        .agg(
            count("*").alias("scores"),
            count_if(error == 0).alias("correct"),
            F.sum(error).alias("error"),
        )
    )
    return (
        per_review.join(read_table(spark, data_dir, "reviews"), "review_id", "left")
        .groupBy("hotel_code")
        .agg(
            F.sum("scores").alias("n"),
            count("*").alias("n_reviews"),
            (F.sum("correct") / F.sum("scores")).alias("accuracy"),
            (F.sum("error") / F.sum("scores")).alias("mean_error"),
        )
    )


def loss_plateau(
    spark: SparkSession,
    data_dir: str,
    lookback: int = LOOKBACK_EPOCHS,
    threshold: float = DECAY_THRESHOLD,
) -> DataFrame:
    """Flag the epochs in each logged run at which the validation loss had plateaued.

    ``improvement`` is the decrease in loss over the lookback window. It is null during warm-up
    or when a loss is missing.
    """
    epochs = latest_epochs(read_table(spark, data_dir, "epoch_logs"))
    losses = epochs.select("run_id", "epoch", "val_loss")
    flagged_epochs = mark_plateaus(
        losses, col("val_loss"), lit(lookback), lit(threshold)
    )
    return flagged_epochs.drop("val_loss")


def lr_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-epoch learning rate from its settings.

    ``decayed`` and ``spiked`` flag the epochs at which the rate changed. Runs missing from
    ``training_runs`` are excluded.
    """
    logs, runs = (
        read_table(spark, data_dir, name) for name in ("epoch_logs", "training_runs")
    )
    return learning_rates(logs, runs).drop("n_decays", "n_spikes")


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's epoch with the lowest validation loss and rank the runs by that loss.

    Ties go to the earlier epoch and lower run id. Runs with only null or NaN losses are excluded.
    """
    val_loss = col("val_loss")
    has_valid_loss = val_loss.isNotNull() & ~isnan(val_loss)
    candidate = when(has_valid_loss, struct("val_loss", "epoch", "val_acc"))
    best_per_run = (
        latest_epochs(read_table(spark, data_dir, "epoch_logs"))
        .groupBy("run_id")
        .agg(F.min(candidate).alias("best"), count("*").alias("n_epochs"))
        .filter(col("best").isNotNull())
        .withColumn("best_epoch", col("best.epoch"))
        .select("run_id", "best_epoch", "best.val_loss", "best.val_acc", "n_epochs")
    )
    return add_row_numbers(best_per_run, ["val_loss", "run_id"], "place")
