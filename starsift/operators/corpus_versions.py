"""A stored corpus that gets a new version whenever its word lists or split rules change."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_except, col, sort_array, when

from starsift.functions.tokens import split_tokens
from starsift.operators.text import TextRules
from starsift.storage import (
    find_metadata_mismatches,
    list_partition_values,
    publishing,
    write_facts,
)

_SCHEMA = (
    "review_id bigint, rating string, processed_text string, changed boolean, "
    "words_gained array<string>, words_lost array<string>, review_text string"
)
_ALL_PARTITIONS = 2**31 - 1


@dataclass(frozen=True)
class VersionedCorpus:
    """A corpus stored as ``version=N`` snapshots of all reviews and the rules applied to them.

    Versions are published atomically. Each includes the raw text, so updates need no join.
    """

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        return list_partition_values(self.spark, self.path, "version")

    def read(self) -> DataFrame:
        """Read the latest version, including each review's diff from the previous version."""
        return self.spark.read.schema(_SCHEMA).parquet(self.latest_folder())

    def latest_folder(self) -> str:
        return self.folder(self.versions()[-1])

    def create(self, reviews: DataFrame, rules: TextRules) -> None:
        """Write version 0, with every review marked as unchanged.

        The no-op coalesce stops Catalyst from collapsing the text rules into the deduplication
        aggregate, which would then emit each raw text once per reference in the rules.
        """
        processed = _preprocess_reviews(reviews.coalesce(_ALL_PARTITIONS), rules)
        self._publish(0, processed.withColumn("before", col("processed_text")), rules)

    def update(self, rules: TextRules) -> bool:
        """Reprocess the raw text if the rules changed, and return whether a version was written."""
        latest_version = self.versions()[-1]
        if not find_metadata_mismatches(
            self.spark, self.folder(latest_version), asdict(rules)
        ):
            return False
        previous = self.read().withColumnRenamed("processed_text", "before")
        self._publish(latest_version + 1, _preprocess_reviews(previous, rules), rules)
        return True

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _publish(self, version: int, processed: DataFrame, rules: TextRules) -> None:
        """Write a version with word diffs against ``before``, tokenizing only changed text."""
        text = col("processed_text")
        previous_text = col("before")

        def word_diff(left: Column, right: Column) -> Column:
            left_only = sort_array(
                array_except(split_tokens(left), split_tokens(right))
            )
            return when(left == right, array()).otherwise(left_only)

        snapshot = processed.select(
            "review_id",
            "rating",
            text,
            (text != previous_text).alias("changed"),
            word_diff(text, previous_text).alias("words_gained"),
            word_diff(previous_text, text).alias("words_lost"),
            "review_text",
        )
        with publishing(self.spark, self.folder(version)) as staging_path:
            snapshot.write.parquet(staging_path)
            write_facts(self.spark, staging_path, asdict(rules))


def _preprocess_reviews(reviews: DataFrame, rules: TextRules) -> DataFrame:
    return rules.tokenize(reviews, target="processed_text", as_text=True)
