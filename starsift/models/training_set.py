"""The dataset used by every classifier: labelled, encoded reviews with a train/validation split."""

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit, size
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from starsift.functions.arrays import one_hot, pad_sequence
from starsift.functions.ratings import RATINGS, STANDARD_MU
from starsift.matrices import PACKED_ID, to_matrix
from starsift.models.bundles import bundled
from starsift.models.epochs import EXAMPLE_COLUMNS, sum_outer_products_by_rating
from starsift.models.options import TrainingOptions
from starsift.models.tensors import MAX_WEIGHTS, shared_with_tasks
from starsift.operators.corpus import Corpus
from starsift.operators.holdout import TRAIN, assign_split
from starsift.operators.labels import filter_rated, compute_class_weights
from starsift.operators.pretrained import build_initial_embeddings
from starsift.operators.text import TextRules
from starsift.operators.vocabulary import Vocabulary
from starsift.storage import (
    checkpoint,
    publishing,
    read_metadata,
    scratch_table,
    write_facts,
)


def collect_class_weights(
    rated_reviews: DataFrame, mu: float = STANDARD_MU
) -> dict[int, float]:
    """Return the class weight of each of the five ratings. Missing ratings default to 1."""
    return collect_class_weights_and_count(rated_reviews, mu)[0]


def collect_class_weights_and_count(
    rated_reviews: DataFrame, mu: float
) -> tuple[dict[int, float], int]:
    class_stats = compute_class_weights(rated_reviews, weight=mu).collect()
    weights = dict.fromkeys(RATINGS, 1.0) | {
        row.rating: row.weight for row in class_stats
    }
    return weights, sum(row.n for row in class_stats)


def collect_embeddings(vocabulary: Vocabulary) -> pa.Table:
    """Collect ids, words and embeddings, sorted by id. Raise if they exceed ``MAX_WEIGHTS``."""
    table = vocabulary.table.select("token_id", "word", "embedding")
    n_weights = table.agg(F.sum(size("embedding"))).first()[0]
    if n_weights > MAX_WEIGHTS:
        raise ValueError(
            f"{n_weights:,} embedding weights are too many; cap the vocabulary"
        )
    return table.toArrow().sort_by("token_id")


def class_weight_column(class_weights: Mapping[int, float]) -> Column:
    return element_at(lit([class_weights[rating] for rating in RATINGS]), col("rating"))


def assign_split_and_weights(reviews: DataFrame, options: TrainingOptions) -> DataFrame:
    """Filter a stored table to valid ratings and add ``split`` and ``class_weight``."""
    labelled = filter_rated(reviews)
    weights, n_rows = collect_class_weights_and_count(labelled, options.mu)
    split_df = assign_split(labelled, options.valid_share, options.seed, n_rows=n_rows)
    return split_df.withColumn("class_weight", class_weight_column(weights))


def to_model_inputs(examples: DataFrame, length: int) -> DataFrame:
    """Return framework-agnostic examples with padded ``token_ids`` and a one-hot ``target``."""
    return examples.select(
        "review_id",
        "split",
        pad_sequence(col("sequence"), length).alias("token_ids"),
        one_hot(col("rating") - 1, len(RATINGS)).alias("target"),
        "class_weight",
    )


@dataclass(frozen=True)
class TrainingSet:
    """``examples`` has ``review_id``, ``split``, ``rating``, ``class_weight`` and ``sequence``.

    The vocabulary's ids are contiguous from 0, and its table has each word's initial ``embedding``.
    """

    rules: TextRules
    vocabulary: Vocabulary
    examples: DataFrame
    options: TrainingOptions

    @classmethod
    def from_corpus(
        cls,
        corpus: Corpus,
        vocabulary: Vocabulary,
        vectors: DataFrame,
        options: TrainingOptions = TrainingOptions(),
    ) -> "TrainingSet":
        """Label, split and encode the rated reviews of a stored corpus."""
        encoded = vocabulary.encode(
            assign_split_and_weights(corpus.reviews, options), options.length
        )
        examples = scratch_table(encoded.drop("tokens", "word_ids"), "examples")
        embeddings = build_initial_embeddings(
            vocabulary, vectors, options.width, precision="float"
        )
        return cls.from_parts(examples, corpus.rules, embeddings, options)

    @classmethod
    def from_parts(
        cls,
        examples: DataFrame,
        rules: TextRules,
        embeddings: DataFrame,
        options: TrainingOptions,
    ) -> "TrainingSet":
        embedding_col = col("vector").cast("array<float>").alias("embedding")
        vocabulary = Vocabulary(
            checkpoint(embeddings.select("token_id", "word", embedding_col))
        )
        return cls(rules, vocabulary, examples, options)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrainingSet":
        metadata = read_metadata(spark, folder)
        words, examples = (
            spark.read.parquet(f"{folder}/{n}") for n in ("vocabulary", "examples")
        )
        options = TrainingOptions(**metadata["options"])
        return cls(TextRules.from_facts(metadata), Vocabulary(words), examples, options)

    def save(self, folder: str) -> None:
        """Save reviews as token id sequences, storing each word's embedding only once."""
        spark = self.examples.sparkSession
        with publishing(spark, folder) as staging_dir:
            self.examples.write.parquet(f"{staging_dir}/examples")
            self.vocabulary.table.write.parquet(f"{staging_dir}/vocabulary")
            write_facts(
                spark,
                staging_dir,
                {**asdict(self.rules), "options": asdict(self.options)},
            )

    @cached_property
    def packed_examples(self) -> DataFrame:
        """The examples, packed for repeated passes. Read them with ``unbundled``.

        They are partitioned evenly across cores, since every pass waits for the largest task.
        """
        examples = self.examples.withColumnRenamed("sequence", "inputs").select(
            *EXAMPLE_COLUMNS
        )
        if not self.fits_bundles:
            return examples
        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        return scratch_table(bundled(examples).repartition(n_cores), "packed")

    @cached_property
    def fits_bundles(self) -> bool:
        """Whether all token ids and sequence lengths fit in the ``PACKED_ID`` dtype."""
        max_id = self.vocabulary.table.agg(F.max("token_id")).first()[0]
        return max(max_id, self.options.length) <= np.iinfo(PACKED_ID).max

    @cached_property
    def rating_products(self) -> np.ndarray:
        """The training split's ``sum_outer_products_by_rating``, reusable for any class weights."""
        train_df = self.packed_examples.where(col("split") == TRAIN)
        with shared_with_tasks(
            train_df.sparkSession, self.embedding_weights()
        ) as embeddings:
            return sum_outer_products_by_rating(
                train_df, embeddings, self.options.width
            )

    def embedding_weights(self) -> np.ndarray:
        """Return the embedding matrix, with one row per token id."""
        return to_matrix(collect_embeddings(self.vocabulary)["embedding"])

    def vocabulary_with(self, **trained_columns: pa.Array) -> Vocabulary:
        """Return the vocabulary's ids and words with new columns, which must be ordered by id."""
        words = self.vocabulary.table.select("token_id", "word")
        columns = pa.record_batch(trained_columns)
        schema = StructType([*words.schema, *from_arrow_schema(columns.schema)])
        broadcast_columns = words.sparkSession.sparkContext.broadcast(columns)

        def append_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matched = broadcast_columns.value.take(batch["token_id"])
                yield pa.record_batch(batch.columns + matched.columns, schema.names)

        return Vocabulary(checkpoint(words.mapInArrow(append_columns, schema)))
