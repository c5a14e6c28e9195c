"""Jobs that load pretrained word vectors and join them to the vocabulary and the reviews."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    coalesce,
    col,
    lit,
    min_by,
    size,
    struct,
    translate,
    when,
)

from starsift.operators.embeddings import Embeddings
from starsift.operators.lookup import lookup_join
from starsift.operators.pretrained import (
    VECTOR_WIDTH,
    default_vector,
    build_initial_embeddings,
)
from starsift.operators.vocabulary import SPECIAL_WORDS
from starsift.plans import inputs
from starsift.sources.tables import read_repartitioned, read_table
from starsift.sources.vector_files import read_vector_files
from starsift.storage import checkpoint, resolve_output_dir, store


def word_vector_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest binary vector files into a table, and quarantine corrupt files with the error reason.

    A single pass writes both ``vectors/part=records`` and ``vectors/part=quarantine``.
    """
    decoded = read_vector_files(read_repartitioned(spark, data_dir, "vector_files"))
    partition_value = when(col("problem").isNull(), "records").otherwise("quarantine")
    folder = resolve_output_dir(spark, output_dir, "word_vector_scan")
    vector_table = store(
        decoded.withColumn("part", partition_value),
        f"{folder}/vectors",
        partition_by=["part"],
    )
    return vector_table.filter(col("part") == "records").select(
        "file_id", "record_no", "word", "vector"
    )


def vector_lookup(
    spark: SparkSession, data_dir: str, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Look up each vocabulary word's first full-width vector in the binary files, or use zeros."""
    words = inputs.vocabulary(spark, data_dir).words
    files = read_repartitioned(spark, data_dir, "vector_files").drop("file_name")
    records = read_vector_files(files, words).filter(size("vector") >= width)
    first_vector = min_by(F.slice("vector", 1, width), struct("file_id", "record_no"))
    matched_vectors = records.groupBy("word").agg(first_vector.alias("vector"))
    return words.join(matched_vectors, "word", "left").select(
        "word",
        "token_id",
        col("vector").isNotNull().alias("found"),
        coalesce("vector", array_repeat(lit(0).cast("float"), width)).alias("vector"),
    )


def embedding_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    width: int = VECTOR_WIDTH,
    unk_in_use: bool = False,
) -> DataFrame:
    """Write a model's initial embeddings: one pretrained or default vector per token id.

    Set ``unk_in_use`` for sequences from ``remap_token_ids``, to give UNK a dedicated vector.
    """
    vocabulary = inputs.vocabulary(spark, data_dir, prepared_dir)
    vectors = read_table(spark, data_dir, "word_vectors")
    matrix = build_initial_embeddings(vocabulary, vectors, width, unk_in_use)
    folder = resolve_output_dir(spark, output_dir, "embedding_matrix")
    return store(matrix, f"{folder}/embeddings")


def special_tokens(
    spark: SparkSession, data_dir: str, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Return this corpus's PAD, EOS and UNK ids and their default vectors, with UNK enabled."""
    vocabulary_table = inputs.vocabulary(spark, data_dir).table
    word = col("word")
    return vocabulary_table.filter(word.isin(*SPECIAL_WORDS)).select(
        "token_id", "word", default_vector(word, width, unk_in_use=True).alias("vector")
    )


def embed_sequences(
    spark: SparkSession,
    data_dir: str,
    prepared_dir: str | None = None,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Compute one feature vector per review by mean-pooling its word and EOS embeddings."""
    vocabulary, encoded = inputs.encode_corpus(spark, data_dir, prepared_dir)
    matrix = build_initial_embeddings(
        vocabulary, read_table(spark, data_dir, "word_vectors"), width
    )
    pooled = Embeddings(checkpoint(matrix)).mean_pool(encoded, "mean_vector")
    return pooled.select(
        "review_id", size("sequence").alias("n_positions"), "mean_vector"
    )


def missing_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vocabulary words with no pretrained vector, and any case variant that has one.

    These words would be zero-initialized. ``token_share`` is a word's share of in-vocabulary
    tokens, and ``other_case`` is the first pretrained word that differs only in ASCII case.
    """
    words = inputs.vocabulary(spark, data_dir).words
    case_variants = read_table(spark, data_dir, "word_vectors").select(
        col("word").alias("spelling"),
        translate("word", ascii_uppercase, ascii_lowercase).alias("word"),
    )
    matches = (
        lookup_join(case_variants, words.select("word"), "word", "left_semi")
        .groupBy("word")
        .agg(
            bool_or(col("spelling") == col("word")).alias("has_vector"),
            F.min("spelling").alias("other_case"),
        )
    )
    token_share = col("n") / words.select(F.sum("n")).scalar()
    return (
        words.join(matches, "word", "left")
        .filter(~col("has_vector").eqNullSafe(True))
        .select("word", "token_id", "n", token_share.alias("token_share"), "other_case")
    )
