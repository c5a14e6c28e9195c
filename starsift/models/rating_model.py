"""Load, save and apply a classifier together with the preprocessing needed to score raw text.

A saved model is a folder of four tables (``model_vocab``, ``model_weights``, ``word_lists`` and
``split_rules``) plus metadata with its training options. A data folder has the same four tables,
so it can also be loaded as a model, using the default options.
"""

from dataclasses import asdict, dataclass
from enum import Enum
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from starsift.functions.ratings import most_likely_rating
from starsift.matrices import distinct_rows
from starsift.models.linear import EMBEDDING, linear_shapes, pooled_scores, softmax
from starsift.models.options import TrainingOptions
from starsift.models.recurrent import RecurrentNetwork, recurrent_shapes
from starsift.models.tensors import (
    Tensors,
    check_shapes,
    tensors_from_table,
    tensors_to_table,
)
from starsift.operators.embeddings import SequenceFunction
from starsift.operators.text import TextRules
from starsift.operators.vocabulary import Vocabulary
from starsift.sources.tables import SCHEMAS, read_table, table_path
from starsift.storage import publishing, read_metadata, write_facts


class Architecture(Enum):
    """Supported architectures. Each value is a regex matching that model's tensor names."""

    LINEAR = "^linear_"
    RECURRENT = "^(lstm|dense)"


@dataclass(frozen=True, eq=False)
class RatingModel:
    """A rating classifier. ``vocabulary.table`` must have an ``embedding`` for every word."""

    architecture: Architecture
    rules: TextRules
    vocabulary: Vocabulary
    weights: Tensors
    options: TrainingOptions = TrainingOptions()

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, architecture: Architecture
    ) -> "RatingModel":
        """Load a saved model, inferring its layer sizes and validating the tensor shapes."""
        vocab, weights, word_lists, split_rules = (
            read_table(spark, folder, name)
            for name in ("model_vocab", "model_weights", "word_lists", "split_rules")
        )
        tensors = tensors_from_table(
            weights.filter(col("tensor_name").rlike(architecture.value))
        )
        width, max_width = vocab.agg(
            F.min(size("embedding")), F.max(size("embedding"))
        ).first()
        if width != max_width:
            raise ValueError(f"the embeddings have from {width} to {max_width} values")
        if architecture is Architecture.LINEAR:
            check_shapes(tensors, linear_shapes(width))
        else:
            units = len(tensors.get("dense_kernel", ())) // 2
            check_shapes(tensors, recurrent_shapes(width, units))
        rules = TextRules.from_tables(word_lists, split_rules)
        options = TrainingOptions(**read_metadata(spark, folder))
        return cls(architecture, rules, Vocabulary(vocab), tensors, options)

    def save(self, folder: str) -> None:
        """Atomically write the model to a new folder."""
        spark = self.vocabulary.table.sparkSession
        stop_words = self.rules.stop_words
        split_rules = self.rules.split_rules
        rule_columns = {
            "word_lists": {"list_name": ["base"] * len(stop_words), "word": stop_words},
            "split_rules": {
                "rule_no": range(len(split_rules)),
                "word1": [rule.word1 for rule in split_rules],
                "word2": [rule.word2 for rule in split_rules],
            },
        }
        tables = {
            name: spark.createDataFrame(pa.table(columns), SCHEMAS[name]).coalesce(1)
            for name, columns in rule_columns.items()
        }
        tables["model_weights"] = tensors_to_table(spark, self.weights)
        tables["model_vocab"] = self.vocabulary.table.select(
            col("token_id").cast("long"), "word", col("embedding").cast("array<float>")
        )
        with publishing(spark, folder) as staging_dir:
            for name, table in tables.items():
                table.write.parquet(table_path(staging_dir, name))
            write_facts(spark, staging_dir, asdict(self.options))

    def rate_text(self, reviews: DataFrame) -> DataFrame:
        """Drop rows with a null ``review_text``, then add ``probs`` and ``predicted_rating``."""
        with_text = reviews.filter(col("review_text").isNotNull())
        return self.rate_tokens(self.rules.tokenize(with_text))

    def rate_tokens(self, corpus: DataFrame) -> DataFrame:
        return self.rate_sequences(self.vocabulary.encode(corpus, self.options.length))

    def rate_sequences(self, encoded: DataFrame) -> DataFrame:
        scored = self.vocabulary.embeddings.apply(encoded, self._probabilities, "probs")
        return scored.withColumn("predicted_rating", most_likely_rating(col("probs")))

    @cached_property
    def _probabilities(self) -> SequenceFunction:
        is_linear = self.architecture is Architecture.LINEAR
        network = RecurrentNetwork(self.options.length)
        weights_f64 = {
            name: tensor.astype(np.float64) for name, tensor in self.weights.items()
        }
        broadcast_weights = self.vocabulary.table.sparkSession.sparkContext.broadcast(
            weights_f64
        )

        def predict_probabilities(
            embeddings: np.ndarray, sequences: np.ndarray
        ) -> np.ndarray:
            weights = {**broadcast_weights.value, EMBEDDING: embeddings}
            # Skip deduplication for the linear model: it costs about as much as scoring.
            if is_linear:
                return softmax(pooled_scores(weights, sequences))
            unique_sequences, inverse_indices = distinct_rows(sequences)
            return softmax(network.scores(weights, unique_sequences))[inverse_indices]

        return predict_probabilities
