"""Tokenised reviews, stored together with the text rules used to tokenise them.

To avoid training/serving skew, a model must be saved with exactly the rules it was trained with.
Word lists can be edited by hand at any time, so a corpus writes its rules atomically with its rows,
and all downstream artifacts take their rules from the corpus.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.tokens import joined, split_tokens
from starsift.operators.text import TextRules
from starsift.operators.vocabulary import Vocabulary
from starsift.storage import read_metadata, store


@dataclass(frozen=True)
class Corpus:
    """``reviews`` has ``review_id``, the raw ``rating``, and ``tokens`` produced by ``rules``."""

    reviews: DataFrame
    rules: TextRules

    @classmethod
    def of(cls, raw_reviews: DataFrame, rules: TextRules) -> "Corpus":
        return cls(rules.tokenize(raw_reviews), rules)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Corpus":
        stored = spark.read.parquet(path)
        tokenized = stored.withColumn("tokens", split_tokens(col("processed_text")))
        return cls(tokenized, read_text_rules(spark, path))

    def save(
        self, path: str, columns: Sequence[str] = ("review_id", "rating")
    ) -> DataFrame:
        """Save the given columns, the tokens as ``processed_text``, and the rules as metadata."""
        table = self.reviews.select(
            *columns, joined(col("tokens")).alias("processed_text")
        )
        return store(table, path, facts=asdict(self.rules))

    def save_vocabulary(self, vocabulary: Vocabulary, path: str) -> Vocabulary:
        """Save a vocabulary fitted on this corpus, with the corpus's rules as metadata."""
        return Vocabulary(store(vocabulary.table, path, facts=asdict(self.rules)))

    def load_vocabulary(self, path: str) -> Vocabulary:
        spark = self.reviews.sparkSession
        self.check_rules(read_text_rules(spark, path), f"the vocabulary {path}")
        return Vocabulary(spark.read.parquet(path))

    def check_rules(self, rules: TextRules, artifact: str) -> None:
        """Raise ``ValueError`` if the artifact's text rules differ from the corpus's."""
        if differences := self.rules.differences(rules):
            raise ValueError(
                f"the corpus and {artifact} differ in {' and '.join(differences)}"
            )


def read_text_rules(spark: SparkSession, path: str) -> TextRules:
    metadata = read_metadata(spark, path)
    if not metadata:
        raise ValueError(
            f"{path} does not record the text rules that made it; build it again"
        )
    return TextRules.from_facts(metadata)
