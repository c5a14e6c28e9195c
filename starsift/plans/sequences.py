"""Jobs that encode reviews as token id sequences and decode them back to text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_remove, col, size

from starsift.functions.arrays import SEQUENCE_LENGTH, pad_sequence
from starsift.models.options import TrainingOptions
from starsift.models.training_set import assign_split_and_weights, to_model_inputs
from starsift.operators.labels import filter_unrated
from starsift.operators.vocabulary import PAD, UNK, Vocabulary
from starsift.plans import inputs
from starsift.sources.tables import read_repartitioned, read_table
from starsift.storage import resolve_output_dir, read_metadata, store


def encode_sequences(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> DataFrame:
    """Encode each review in the corpus as 300 token ids: up to 299 words, EOS and padding.

    Out-of-vocabulary words are dropped. ``n_ids`` is the number of ids before truncation.
    """
    _, encoded = inputs.encode_corpus(spark, data_dir, prepared_dir)
    return encoded.select(
        "review_id",
        size("word_ids").alias("n_ids"),
        pad_sequence(col("sequence")).alias("token_ids"),
    )


def remap_token_ids(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> DataFrame:
    """Encode the corpus, mapping every rare word to the UNK id.

    A model cannot learn much from a word that occurs only a few times. ``n_unk`` counts the
    replacements.
    """
    vocabulary, encoded = inputs.encode_corpus(spark, data_dir, prepared_dir)
    sequence = col("sequence")
    n_unk = size(sequence) - size(array_remove(sequence, vocabulary.special_ids[UNK]))
    return vocabulary.hide_rare(encoded).select(
        "review_id", pad_sequence(sequence).alias("token_ids"), n_unk.alias("n_unk")
    )


def decode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each encoded review to text, to inspect the model input and spot rare words."""
    vocabulary, encoded = inputs.encode_corpus(spark, data_dir)
    decoded_text = array_join("shown_words", " ")
    return vocabulary.decode(encoded).select(
        "review_id", decoded_text.alias("decoded_text")
    )


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    **options,
) -> DataFrame:
    """Write model-ready training and validation sets, their vocabulary and the rejected reviews.

    The two sets are the partitions ``examples/split=train`` and ``examples/split=valid``.
    """
    training_options = TrainingOptions(**options)
    folder = resolve_output_dir(spark, output_dir, "build_training_set")
    corpus = inputs.materialize_corpus(spark, data_dir, prepared_dir)
    vocabulary = inputs.load_or_build_vocabulary(
        corpus, prepared_dir, options.get("max_words")
    )
    corpus.save_vocabulary(vocabulary, f"{folder}/vocabulary")
    store(
        filter_unrated(corpus.reviews).select("review_id", "rating"),
        f"{folder}/invalid_ratings",
    )
    encoded = vocabulary.encode(
        assign_split_and_weights(corpus.reviews, training_options),
        training_options.length,
    )
    examples = to_model_inputs(encoded, training_options.length)
    return store(examples, f"{folder}/examples", partition_by=["split"])


def _encode_for_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    length: int = SEQUENCE_LENGTH,
) -> tuple[Vocabulary, DataFrame]:
    vocabulary = Vocabulary(read_table(spark, model_dir or data_dir, "model_vocab"))
    reviews = read_repartitioned(spark, data_dir, "reviews").filter(
        col("review_text").isNotNull()
    )
    tokenized = inputs.load_text_rules(spark, model_dir or data_dir).tokenize(reviews)
    corpus = tokenized.select("review_id", "tokens")
    return vocabulary, vocabulary.encode(corpus, length, count_unknown=True)


def encode_tokens(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Encode each text with a saved vocabulary, untruncated, and count out-of-vocabulary words."""
    _, encoded = _encode_for_saved_model(spark, data_dir, model_dir)
    return encoded.select("review_id", col("word_ids").alias("token_ids"), "n_unknown")


def pad_sequences(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode each text with a saved vocabulary and pad or truncate to ``length``, without EOS."""
    vocabulary, encoded = _encode_for_saved_model(spark, data_dir, model_dir)
    token_ids = pad_sequence(col("word_ids"), length, vocabulary.special_ids[PAD])
    return encoded.select("review_id", token_ids.alias("token_ids"))


def mark_eos(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    length: int | None = None,
) -> DataFrame:
    """Encode each text in a saved model's input format: token ids, EOS and padding."""
    length = (
        length or TrainingOptions(**read_metadata(spark, model_dir or data_dir)).length
    )
    vocabulary, encoded = _encode_for_saved_model(spark, data_dir, model_dir, length)
    token_ids = pad_sequence(col("sequence"), length, vocabulary.special_ids[PAD])
    return encoded.select("review_id", token_ids.alias("token_ids"))
