"""Count and rank words, and map between words and token ids.

A corpus is any DataFrame with a unique integer ``review_id`` and a ``tokens`` array.
"""

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    asc,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    least,
    lit,
    row_number,
    shiftleft,
    shiftright,
    size,
    when,
    zip_with,
)

from starsift.functions.arrays import SEQUENCE_LENGTH
from starsift.matrices import truncate_with_eos, filter_lists
from starsift.operators.embeddings import Embeddings
from starsift.operators.lookup import ArrayLookup
from starsift.operators.ordering import add_row_numbers
from starsift.operators.text import explode_tokens
from starsift.session import get_shuffle_partitions
from starsift.storage import checkpoint

PAD, EOS, UNK = "PAD", "EOS", "UNK"
SPECIAL_WORDS = (PAD, EOS, UNK)
MAX_WORDS = 23_412
RARE_COUNT = 10

_MAX_MERGED_ROWS = 500_000
# Bits reserved for a token's position in a review of any length, and of typical length.
_POSITION_BITS, _SHORT_POSITION_BITS = 31, 16
_OFFSET_COLUMNS = ("long_start", "decimal_start")


def count_words(corpus: DataFrame) -> DataFrame:
    """Return one row per ``word``, with its count ``n`` and its ``first_seen`` offset."""
    return (
        explode_tokens(_with_token_offsets(corpus), *_OFFSET_COLUMNS)
        .groupBy("word")
        .agg(count("*").alias("n"), _first_seen())
    )


def count_words_and_reviews(corpus: DataFrame, **per_review_means: str) -> DataFrame:
    """Extend ``count_words`` with ``n_reviews`` and column means over reviews containing the word.

    Each review's distinct words are prepended to its tokens, so a single aggregation yields both
    term and document frequency without shuffling (word, review) pairs.
    """
    with_distinct = _with_token_offsets(corpus).withColumn(
        "distinct", array_distinct("tokens")
    )
    prefixed = with_distinct.withColumns(
        {"n_distinct": size("distinct"), "tokens": concat("distinct", "tokens")}
    )
    in_prefix = col("pos") < col("n_distinct")
    return (
        explode_tokens(
            prefixed, *_OFFSET_COLUMNS, "n_distinct", *per_review_means.values()
        )
        .groupBy("word")
        .agg(
            count_if(~in_prefix).alias("n"),
            count_if(in_prefix).alias("n_reviews"),
            _first_seen(),
            *[
                avg(when(in_prefix, col(c))).alias(name)
                for name, c in per_review_means.items()
            ],
        )
    )


def _with_token_offsets(corpus: DataFrame) -> DataFrame:
    """Add each review's start offset. A token's global offset is that start plus its position.

    A numeric ``min`` uses a hash aggregate, whereas ``min`` over a struct would sort every
    token. Offsets that do not fit in a long fall back to a slower decimal.
    """
    review_id = col("review_id")
    limit = 1 << (63 - _SHORT_POSITION_BITS)
    # Reserve half the positions for callers that prepend the distinct words.
    is_short = size("tokens") <= 1 << (_SHORT_POSITION_BITS - 1)
    fits_long = review_id.between(-limit, limit - 1) & is_short
    long_offset = when(
        fits_long, shiftleft(review_id.cast("long"), _SHORT_POSITION_BITS)
    )
    return corpus.withColumns(
        dict(
            zip(
                _OFFSET_COLUMNS,
                (long_offset, when(~fits_long, _decimal_offset(review_id))),
            )
        )
    )


def _decimal_offset(review_id: Column) -> Column:
    return review_id.cast("decimal(29, 0)") * (1 << _POSITION_BITS)


def _first_seen() -> Column:
    min_long, min_decimal = (F.min(col(name) + col("pos")) for name in _OFFSET_COLUMNS)
    position = min_long.bitwiseAND((1 << _SHORT_POSITION_BITS) - 1)
    long_as_decimal = (
        _decimal_offset(shiftright(min_long, _SHORT_POSITION_BITS)) + position
    )
    return least(long_as_decimal, min_decimal).alias("first_seen")


def _rank_order() -> list[Column]:
    return [desc("n"), asc("first_seen")]


def rank_words(counts: DataFrame, first_id: int = 1) -> DataFrame:
    """Add consecutive ``token_id`` values by descending count, breaking ties by ``first_seen``."""
    return add_row_numbers(counts, _rank_order(), "token_id", first_id)


def top_words(counts: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Return the first ``max_words`` rows of ``rank_words``.

    A limit avoids a global sort, but merges the top rows of every partition in a single task,
    so it is used only when the merged row count is small.
    """
    if max_words * get_shuffle_partitions(counts.sparkSession) > _MAX_MERGED_ROWS:
        ranked = rank_words(counts).filter(col("token_id") <= max_words)
        return ranked.withColumn("token_id", col("token_id").cast("int"))
    top = counts.orderBy(*_rank_order()).limit(max_words)
    return top.withColumn("token_id", row_number().over(Window.orderBy(*_rank_order())))


def find_new_frequent_words(
    counts: DataFrame, vocabulary: DataFrame, rare_count: int = RARE_COUNT
) -> DataFrame:
    """Return frequent out-of-vocabulary words, with ids starting after the current maximum."""
    max_id = vocabulary.agg(F.max("token_id")).first()[0] or 0
    new_words = counts.filter(col("n") > rare_count).join(
        vocabulary, "word", "left_anti"
    )
    return rank_words(new_words, max_id + 1).select("word", "token_id")


@dataclass(frozen=True)
class Vocabulary:
    """A stored or checkpointed table of ``token_id`` and ``word``, including special tokens."""

    table: DataFrame

    @classmethod
    def fit(
        cls, corpus: DataFrame, max_words: int = MAX_WORDS, rare_count: int = RARE_COUNT
    ) -> "Vocabulary":
        """Assign ids 1..V to the V most frequent words, 0 to PAD, V + 1 to EOS and V + 2 to UNK.

        The table also has each word's count ``n``, and a ``shown_word`` that is UNK for words
        seen ``rare_count`` times or fewer.
        """
        words = checkpoint(top_words(count_words(corpus), max_words).drop("first_seen"))
        n_words = words.count()
        special_tokens = corpus.sparkSession.sql(
            "VALUES (0, :pad), (:size + 1, :eos), (:size + 2, :unk) AS specials(token_id, word)",
            {"pad": PAD, "eos": EOS, "unk": UNK, "size": n_words},
        ).withColumns({"n": lit(0).cast("long"), "shown_word": col("word")})
        word_or_unk = when(col("n") > rare_count, col("word")).otherwise(UNK)
        return cls(
            special_tokens.unionByName(words.withColumn("shown_word", word_or_unk))
        )

    @property
    def words(self) -> DataFrame:
        """The vocabulary table without the special tokens."""
        return self.table.filter(~col("word").isin(*SPECIAL_WORDS))

    @cached_property
    def special_ids(self) -> dict[str, int]:
        special_tokens = self.table.filter(col("word").isin(*SPECIAL_WORDS)).select(
            "word", "token_id"
        )
        ids = dict(special_tokens.collect())
        missing = [word for word in SPECIAL_WORDS if word not in ids]
        if missing:
            raise ValueError(f"the vocabulary lacks the special words {missing}")
        return ids

    @cached_property
    def _lookup(self) -> ArrayLookup:
        return ArrayLookup(self.table.drop("n", "embedding"))

    @cached_property
    def embeddings(self) -> Embeddings:
        """The vocabulary's embeddings. Requires an ``embedding`` for every word in the table."""
        return Embeddings(self.table, "embedding", self.special_ids[PAD])

    def encode(
        self,
        corpus: DataFrame,
        length: int = SEQUENCE_LENGTH,
        count_unknown: bool = False,
    ) -> DataFrame:
        """Add ``word_ids`` for all in-vocabulary tokens, and the model input ``sequence``.

        The sequence is unpadded, has at most ``length`` ids and ends with EOS. ``count_unknown``
        adds ``n_unknown``, the number of out-of-vocabulary tokens dropped.
        """
        with_ids = self._lookup.translate(
            corpus, "tokens", "word_ids", key="word", value="token_id"
        )
        eos_id = self.special_ids[EOS]

        # Spark runs chained Arrow UDFs in one Python worker. A JVM expression between the lookup
        # and a model would require a second worker per task and an extra round trip for the ids.
        @arrow_udf(with_ids.schema["word_ids"].dataType)
        def build_sequences(ids: pa.Array) -> pa.Array:
            return truncate_with_eos(
                filter_lists(ids, ids.flatten().is_valid()), eos_id, length
            )

        ids = col("word_ids")
        new_columns = {"word_ids": array_compact(ids), "sequence": build_sequences(ids)}
        if count_unknown:
            new_columns["n_unknown"] = size(ids) - size(new_columns["word_ids"])
        return with_ids.withColumns(new_columns)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode the ids in ``sequence`` into ``shown_words``. Requires a fitted vocabulary."""
        return self._lookup.translate(
            encoded, "sequence", "shown_words", "token_id", "shown_word"
        )

    def hide_rare(self, encoded: DataFrame) -> DataFrame:
        """Replace rare word ids in ``sequence`` with the UNK id. Requires a fitted vocabulary."""
        unk_id = self.special_ids[UNK]
        masked_ids = zip_with(
            "sequence",
            "shown_words",
            lambda token_id, word: when(word == UNK, unk_id).otherwise(token_id),
        )
        return (
            self.decode(encoded).withColumn("sequence", masked_ids).drop("shown_words")
        )
