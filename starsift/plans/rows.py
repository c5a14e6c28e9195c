"""Row-level jobs for filtering, deduplication, reshaping and labelling."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, pmod

from starsift.functions.cleaning import clean_string
from starsift.functions.ratings import MILD_MU, STANDARD_MU
from starsift.functions.scalars import float_or_zero
from starsift.operators.grouped import apply_to_groups
from starsift.operators.holdout import SEED, VALIDATION_FRACTION, assign_split
from starsift.operators.labels import (
    one_hot_encode,
    filter_rated,
    compute_class_weights,
)
from starsift.operators.rows import (
    drop_null_rows,
    deduplicate,
    deduplicate_ids,
    missing_value_counts,
    downcast_numeric_columns,
    place,
)
from starsift.sources.tables import REVIEW_COLUMNS, read_table
from starsift.storage import checkpoint


def _deduplicated_ids_and_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_ids(
        drop_incomplete(spark, data_dir), REVIEW_COLUMNS, keep=["rating"]
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null in any of the five review columns; blank strings are kept."""
    return drop_null_rows(read_table(spark, data_dir, "reviews"), REVIEW_COLUMNS).drop(
        "loaded_at"
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on the five review columns and count the occurrences of each review.

    Raw values are compared with null-safe equality. The row with the lowest id is kept, even if
    it arrived later.
    """
    return deduplicate(
        read_table(spark, data_dir, "reviews").drop("loaded_at"), REVIEW_COLUMNS
    )


def bucket_rows(spark: SparkSession, data_dir: str, n_groups: int = 12) -> DataFrame:
    """Assign each deduplicated review to a bucket based only on its id."""
    bucket = pmod("review_id", lit(n_groups)).cast("int")
    return _deduplicated_ids_and_ratings(spark, data_dir).select(
        "review_id", bucket.alias("group_id")
    )


def train_valid_split(
    spark: SparkSession,
    data_dir: str,
    share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Show which validly rated reviews training holds out, without processing their text."""
    labelled = checkpoint(filter_rated(_deduplicated_ids_and_ratings(spark, data_dir)))
    return assign_split(labelled, share, seed)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated reviews per rating and compute standard and mild class weights.

    Training uses the standard weights. Five-star reviews far outnumber the others; weighting
    prevents a model from ignoring the minority classes.
    """
    labelled = filter_rated(_deduplicated_ids_and_ratings(spark, data_dir))
    return compute_class_weights(labelled, weight=STANDARD_MU, mild_weight=MILD_MU)


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the raw ratings over all distinct values, including invalid ones."""
    ratings = read_table(spark, data_dir, "reviews").select("review_id", "rating")
    return one_hot_encode(ratings, "rating")


def place_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the title in place and insert the lowercased text as the second-to-last column."""
    reviews = read_table(spark, data_dir, "reviews").drop("loaded_at")
    reviews = place(reviews, "review_title", lower("review_title"))
    return place(reviews, "processed_text", lower("review_text"), position=-1)


def _clean_and_count(rows: pd.DataFrame, source: str, destination: str) -> pd.DataFrame:
    rows = rows.sort_values("review_id")
    return pd.DataFrame(
        {
            "review_id": rows["review_id"],
            "hotel_code": rows["hotel_code"],
            destination: [
                None if text is None else clean_string(text) for text in rows[source]
            ],
            "group_size": len(rows),
            "group_pos": range(len(rows)),
        }
    )


def grouped_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the titles and number the reviews of each hotel with a pandas function.

    The function is called once per hotel with all of its reviews, regardless of group size.
    """
    reviews = read_table(spark, data_dir, "reviews")
    return apply_to_groups(
        reviews.select("review_id", "hotel_code", "review_title"),
        by=["hotel_code"],
        function=_clean_and_count,
        schema=(
            "review_id bigint, hotel_code string, processed_text string, "
            "group_size bigint, group_pos bigint"
        ),
        arguments={"source": "review_title", "destination": "processed_text"},
    )


def to_float_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating and date columns as floats; null or unparsable values become zero."""
    return read_table(spark, data_dir, "reviews").select(
        "review_id",
        float_or_zero(col("rating")).alias("rating_value"),
        float_or_zero(col("review_date")).alias("date_value"),
    )


def downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the 64-bit columns of the training logs; integers that overflow become null."""
    return downcast_numeric_columns(read_table(spark, data_dir, "epoch_logs"))


def is_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NaNs and nulls separately in each run's logged metrics, to find runs that diverged."""
    metric_columns = ["loss", "acc", "val_loss", "val_acc", "elapsed_us"]
    return missing_value_counts(
        read_table(spark, data_dir, "epoch_logs"), ["run_id"], metric_columns
    )
