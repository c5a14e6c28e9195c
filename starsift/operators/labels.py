"""Label encoding and class weights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from starsift.functions.arrays import one_hot
from starsift.functions.ratings import RATINGS, class_weight, parse_rating
from starsift.operators.lookup import lookup_join
from starsift.operators.ordering import add_row_numbers


def filter_rated(reviews: DataFrame) -> DataFrame:
    """Return reviews with a valid ``rating``, parsed as an int."""
    parsed_rating = parse_rating(col("rating"))
    return reviews.filter(parsed_rating.isNotNull()).withColumn("rating", parsed_rating)


def filter_unrated(reviews: DataFrame) -> DataFrame:
    """Return reviews with a missing or invalid ``rating``."""
    return reviews.filter(parse_rating(col("rating")).isNull())


def compute_class_weights(rated_reviews: DataFrame, **mu_by_column: float) -> DataFrame:
    """Return one row per observed rating, with its count ``n`` and a weight column per ``mu``."""
    class_counts = [
        struct(
            lit(rating).alias("rating"), count_if(col("rating") == rating).alias("n")
        )
        for rating in RATINGS
    ]
    n, total = col("n"), col("total")
    return (
        rated_reviews.agg(
            array(*class_counts).alias("sizes"), count("*").alias("total")
        )
        .select(inline("sizes"), total)
        .filter(n > 0)
        .withColumns(
            {name: class_weight(n, total, mu) for name, mu in mu_by_column.items()}
        )
        .drop("total")
    )


def one_hot_encode(df: DataFrame, label_column: str) -> DataFrame:
    """Add ``class_index`` and a one-hot ``target`` in sorted label order, dropping null labels."""
    labels = df.select(label_column).filter(col(label_column).isNotNull()).distinct()
    classes = add_row_numbers(labels, [label_column], "class_index", start=0)
    index = col("class_index").cast("int")
    return lookup_join(df, classes, label_column).select(
        *df.columns,
        index.alias("class_index"),
        one_hot(index, classes.count()).alias("target")
    )
