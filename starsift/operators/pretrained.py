"""Initialize vocabulary embeddings from pretrained word vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, lit, when

from starsift.operators.lookup import broadcast_if_small
from starsift.operators.vocabulary import EOS, PAD, UNK, Vocabulary

VECTOR_WIDTH = 300

# Fill values for the initial vectors of the special tokens. UNK_VALUE applies only when rare
# words are replaced with UNK; otherwise UNK never occurs and its vector stays zero.
PAD_VALUE = 0.001
EOS_VALUE = 0.999
UNK_VALUE = 0.555


def lookup_vectors(
    words: DataFrame, vectors: DataFrame, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Return the vectors for ``words``, truncated to ``width``. Shorter vectors are dropped.

    Unmatched vectors are not shuffled unless ``words`` is too large to broadcast.
    """
    keys = broadcast_if_small(words.select("word"))
    size = F.size("vector")
    truncated = when(size > width, F.slice("vector", 1, width)).otherwise(col("vector"))
    return (
        vectors.filter(size >= width)
        .join(keys, "word", "left_semi")
        .withColumn("vector", truncated)
    )


def default_vector(
    word: Column,
    width: int = VECTOR_WIDTH,
    unk_in_use: bool = False,
    precision: str = "double",
) -> Column:
    """Return the initial vector for a special token, or a zero vector for any other word."""

    def constant_vector(value: float) -> Column:
        return array_repeat(lit(value).cast(precision), width)

    return (
        when(word == PAD, constant_vector(PAD_VALUE))
        .when(word == EOS, constant_vector(EOS_VALUE))
        .when(word == UNK, constant_vector(UNK_VALUE if unk_in_use else 0.0))
        .otherwise(constant_vector(0.0))
    )


def build_initial_embeddings(
    vocabulary: Vocabulary,
    vectors: DataFrame,
    width: int = VECTOR_WIDTH,
    unk_in_use: bool = False,
    precision: str = "double",
) -> DataFrame:
    """Return the pretrained ``vector`` for each token id, falling back to ``default_vector``."""
    pretrained = col("vector").cast(f"array<{precision}>")
    default = default_vector(col("word"), width, unk_in_use, precision)
    n_partitions = vectors.sparkSession.sparkContext.defaultParallelism
    return (
        vocabulary.table.repartition(n_partitions, "word")
        .join(
            lookup_vectors(vocabulary.words, vectors, width).hint("merge"),
            "word",
            "left",
        )
        .select("token_id", "word", coalesce(pretrained, default).alias("vector"))
    )
