"""Batch inference jobs that predict review ratings with a saved model.

``model_dir`` is the path of a model saved by a training job; it defaults to ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from starsift.functions.ratings import parse_rating
from starsift.models.rating_model import Architecture, RatingModel
from starsift.operators.labels import filter_rated
from starsift.operators.metrics import confusion_cells
from starsift.operators.rows import deduplicate
from starsift.plans import inputs
from starsift.sources.tables import REVIEW_COLUMNS, read_repartitioned, read_table
from starsift.storage import resolve_output_dir, store


def predict_proba(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict rating probabilities for every review text with the lightweight linear model."""
    model = RatingModel.load(spark, model_dir or data_dir, Architecture.LINEAR)
    predictions = model.rate_text(read_repartitioned(spark, data_dir, "reviews"))
    return predictions.select("review_id", "probs", "predicted_rating")


def score_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every review text with the recurrent network and save the predictions."""
    model = RatingModel.load(spark, model_dir or data_dir, Architecture.RECURRENT)
    predictions = model.rate_text(read_repartitioned(spark, data_dir, "reviews"))
    job_dir = resolve_output_dir(spark, output_dir, "score_sequences")
    return store(
        predictions.select("review_id", "probs", "predicted_rating"),
        f"{job_dir}/predictions",
    )


def evaluate_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the recurrent network's confusion matrix on corpus reviews with valid ratings."""
    model = RatingModel.load(spark, model_dir or data_dir, Architecture.RECURRENT)
    predictions = model.rate_text(
        filter_rated(inputs.load_deduplicated_reviews(spark, data_dir))
    )
    return confusion_cells(predictions.withColumnRenamed("rating", "true_rating"))


def predicted_ratings_by_hotel(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the linear model's predicted ratings with the actual guest ratings per hotel.

    Reviews are deduplicated. ``low_share`` is the fraction predicted 1 or 2, and ``mean_rating``
    covers only the ``n_rated`` reviews with a valid rating.
    """
    model = RatingModel.load(spark, model_dir or data_dir, Architecture.LINEAR)
    deduplicated = deduplicate(read_table(spark, data_dir, "reviews"), REVIEW_COLUMNS)
    true_rating = parse_rating(col("rating"))
    return (
        model.rate_text(deduplicated)
        .groupBy("hotel_code")
        .agg(
            count("*").alias("n_reviews"),
            avg("predicted_rating").alias("mean_predicted"),
            avg((col("predicted_rating") <= 2).cast("int")).alias("low_share"),
            count(true_rating).alias("n_rated"),
            avg(true_rating).alias("mean_rating"),
        )
    )
