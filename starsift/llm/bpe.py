"""Byte-level BPE over Arrow batches: encode texts to token ids with offsets, and decode them.

The ``tokenizers`` library works on characters, so each byte is mapped to a printable character
(Radford et al., 2019), and decoding inverts that mapping. Because words repeat, each task caches
their tokens and only calls the library on cache misses.
"""

import base64
import itertools
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from starsift.llm.batches import (
    binary_array,
    flat_bytes,
    list_array,
    map_texts,
    lengths_to_offsets,
)

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that the rank files expect; each match is encoded independently.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256


def default_rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], RANK_FILE)


def byte_characters() -> str:
    """Map each byte to a character: itself if printable, else the next unused one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_codes = itertools.count(0x100)
    return "".join(
        chr(byte if byte in printable else next(unused_codes)) for byte in range(256)
    )


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder with a fixed-size vocabulary broadcast to the executors."""

    tokenizer: Broadcast
    token_bytes: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, rank_file: str | None = None) -> "BytePairCodec":
        """Load and broadcast a rank file with one base64 token and its rank per line.

        Defaults to ``RANK_FILE`` in $TOKENIZER_DIR. The file is only needed on the driver.
        """
        tokenizer = _load_tokenizer_from_ranks(Path(rank_file or default_rank_file()))
        broadcast = spark.sparkContext.broadcast
        return cls(broadcast(tokenizer), broadcast(_get_token_bytes(tokenizer)))

    def encode(self, docs: DataFrame, offsets: bool = False) -> DataFrame:
        """Replace ``text`` with ``token_ids`` in each row. Null and empty texts have no tokens.

        Special tokens are not recognised. With ``offsets``, ``token_starts`` and ``token_ends``
        give each token's span in code points; tokens that split a character each span all of it.
        """
        encoder = _Encoder(self)
        if not offsets:
            return map_texts(
                docs, lambda texts: [encoder.ids(texts)], "token_ids array<int>"
            )
        schema = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
        return map_texts(docs, encoder.ids_and_offsets, schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into new ``decoded_bytes`` and ``decoded_text`` columns.

        Bytes are concatenated before UTF-8 decoding, so a character may span tokens. An incomplete
        character in a truncated sequence becomes U+FFFD in the text. Null lists and null ids
        produce no bytes, and an out-of-vocabulary id raises an error.
        """

        @arrow_udf("binary")
        def join_tokens(id_lists: pa.Array) -> pa.Array:
            return self._join_tokens(id_lists)

        decoded = encoded.withColumn("decoded_bytes", join_tokens("token_ids"))
        return decoded.withColumn(
            "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
        )

    def round_trip(self, docs: DataFrame, offsets: bool = False) -> DataFrame:
        """Encode and decode in one pass into ``token_ids``, ``packed_ids`` and ``decoded_bytes``.

        Ids are packed as little-endian uint32, the format that training data loaders memory-map.
        With ``offsets``, ``packed_starts`` and ``packed_ends`` hold the token offsets from
        ``encode`` in the same format.
        """
        encoder = _Encoder(self)

        def pack(lists: pa.ListArray) -> pa.Array:
            return binary_array(
                lists.values.to_numpy().astype("<u4"), 4 * lists.offsets.to_numpy()
            )

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids, *spans = (
                encoder.ids_and_offsets(texts) if offsets else [encoder.ids(texts)]
            )
            return [ids, pack(ids), self._join_tokens(ids), *map(pack, spans)]

        schema = "token_ids array<int>, packed_ids binary, decoded_bytes binary"
        schema += ", packed_starts binary, packed_ends binary" if offsets else ""
        return map_texts(docs, encode_and_decode, schema)

    def _join_tokens(self, id_lists: pa.Array) -> pa.Array:
        vocab, decoded = self.token_bytes.value, []
        for ids in id_lists:
            tokens = vocab.take(ids.values.drop_null()) if ids.is_valid else vocab[:0]
            decoded.append(flat_bytes(tokens)[0].tobytes())
        return pa.array(decoded, pa.binary())


class _Encoder:
    """Per-task encoder with a bounded word-to-tokens cache."""

    def __init__(self, codec: BytePairCodec):
        self._codec = codec
        self._words = pa.array([], pa.binary())
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def ids(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flat_bytes(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        word_tokens = self._look_up(words.dictionary).take(words.indices)
        token_offsets = word_tokens.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return list_array(word_tokens.flatten(), token_offsets)

    def ids_and_offsets(self, texts: pa.Array) -> list[pa.Array]:
        ids, (data, text_offsets) = self.ids(texts), flat_bytes(texts)
        token_offsets = ids.offsets.to_numpy()
        byte_offsets = self._byte_offsets(ids.values)
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        base = np.repeat(char_offsets[text_offsets[:-1]], np.diff(token_offsets))
        spans = (
            char_offsets[byte_offsets[:-1] + 1] - 1 - base,
            char_offsets[byte_offsets[1:]] - base,
        )
        return [
            ids,
            *[list_array(bound.astype(np.int32), token_offsets) for bound in spans],
        ]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the tokens for each of the distinct ``words``, encoding only cache misses."""
        indices = pc.index_in(self._words, words)
        hits = indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        cached = self._tokens.filter(indices.is_valid())
        encoded = self._encode(words.take(misses))
        if self._words.nbytes + self._tokens.nbytes < _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._tokens = pa.concat_arrays([self._tokens, encoded])
        return pa.concat_arrays([cached, encoded]).take(
            np.argsort(np.append(hits, misses))
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in batches, concatenating them only across safe split points."""
        data, offsets = flat_bytes(words)
        is_batch_boundary = ~_safe_split_mask(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids = []
        for text in (
            binary_array(data, offsets[is_batch_boundary]).cast(pa.string()).to_pylist()
        ):
            ids += self._codec.tokenizer.value.encode_batch_fast([text])[0].ids
        ids = pa.array(ids, pa.int32())
        return list_array(ids, np.searchsorted(self._byte_offsets(ids), offsets))

    def _byte_offsets(self, ids: pa.Array) -> np.ndarray:
        """Compute byte offsets from token lengths, since tokens cover the input without gaps."""
        return lengths_to_offsets(
            pc.binary_length(self._codec.token_bytes.value).take(ids).to_numpy()
        )


def _load_tokenizer_from_ranks(path: Path) -> Tokenizer:
    """Build a BPE tokenizer from a rank file.

    Any two tokens that concatenate to a third form a merge, ordered by the merged token's rank.
    """
    characters, ranks = byte_characters(), {}
    for line in filter(None, path.read_bytes().splitlines()):
        token, rank = line.split()
        ranks[base64.b64decode(token).decode("latin-1").translate(characters)] = int(
            rank
        )
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def _get_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    to_byte = {ord(character): byte for byte, character in enumerate(byte_characters())}
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return pa.array(
        [token.translate(to_byte).encode("latin-1") for token in tokens], pa.binary()
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets that no match or lookahead of the split pattern crosses.

    An offset is safe if it precedes a space or line feed and follows a visible ASCII character or
    one in U+00C0 to U+07FF, a range that contains no whitespace.
    """
    ends_visible = (data > 0x20) & (data < 0x7F)
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    return is_boundary
