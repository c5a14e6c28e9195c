import os
import random
import struct
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.bpe import BytePairCodec, byte_characters
from tests.llm.brute_force import encoding, sha256
from tests.llm.corpora import DOCS_SCHEMA, prose, with_clashing_columns
from tests.support import assert_same_rows, create_df, to_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0 \u3000'sdé7½!.漢🙂",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec.load(spark)


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(count)
    ]


def test_matches_tiktoken_and_round_trips(spark, codec):
    code_points = (chr(code) for code in range(0x33000) if not 0xD800 <= code < 0xE000)
    unicode_text = "".join(f"a{character}'s" for character in code_points)
    texts = [None, "", "ab" * 9000, " " * 9000, prose(0, 50_000), unicode_text]
    docs = [
        *enumerate(texts + generate_edge_case_texts(3000)),
        (None, "twice"),
        (None, "twice"),
    ]
    expected = [
        (
            doc_id,
            encoding().encode_ordinary(text or ""),
            (text or "").encode(),
            text or "",
        )
        for doc_id, text in docs
    ]
    assert_same_rows(
        codec.decode(codec.encode(create_df(spark, docs, DOCS_SCHEMA))), expected
    )


def test_loads_custom_rank_file(spark):
    name = "byte_bpe_multi_50k.tiktoken"
    docs = list(enumerate(generate_edge_case_texts(200)))
    codec = BytePairCodec.load(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    expected = [(doc_id, encoding(name).encode_ordinary(text)) for doc_id, text in docs]
    assert_same_rows(codec.encode(create_df(spark, docs, DOCS_SCHEMA)), expected)


def test_offsets_match_full_text_tokenization(spark, codec):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.post_processor, tokenizer.encode_special_tokens = None, True
    texts = generate_edge_case_texts(300)
    encoded_df = codec.encode(
        create_df(spark, enumerate(texts), DOCS_SCHEMA), offsets=True
    )
    for doc_id, _, starts, ends in to_tuples(encoded_df):
        assert list(zip(starts, ends)) == tokenizer.encode(texts[doc_id]).offsets


def test_decodes_character_split_across_tokens(spark, codec):
    ids = encoding().encode_ordinary("a🙂")
    tokens_df = create_df(
        spark, [(ids,), (ids[:-1],), (None,), ([None, ids[0]],)], "token_ids array<int>"
    )
    texts = [text for *_, text in to_tuples(codec.decode(tokens_df))]
    assert len(ids) > 2 and texts == ["a🙂", "a\ufffd", "", "a"]


def test_unknown_token_id_raises(spark, codec):
    with pytest.raises(PythonException, match="out of bounds"):
        codec.decode(create_df(spark, [([60_000],)], "token_ids array<int>")).collect()


def test_extra_columns_pass_through(spark, codec):
    docs_df = with_clashing_columns(
        create_df(spark, [(1, "Hello")], DOCS_SCHEMA), "token_ids"
    )
    encoded_df = codec.encode(docs_df)
    assert encoded_df.first().token_ids == [15496]
    assert_same_rows(encoded_df.drop("token_ids"), docs_df.drop("text", "token_ids"))


def test_each_byte_maps_to_unique_character():
    characters = byte_characters()
    assert (
        len(set(characters)) == 256
        and characters[ord(" ")] + characters[ord("a")] == "Ġa"
    )


def test_job_matches_tiktoken(spark, medium_dir, medium_docs):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = encoding().encode_ordinary(text)
        byte_to_char = [
            i for i, character in enumerate(text) for _ in character.encode()
        ]
        byte_offsets = list(
            accumulate(map(len, encoding().decode_tokens_bytes(ids)), initial=0)
        )
        char_offsets = [byte_to_char[i] for i in byte_offsets[:-1]] + [
            byte_to_char[i - 1] + 1 for i in byte_offsets[1:]
        ]
        ids_hash, offsets_hash = (
            sha256(struct.pack(f"<{len(values)}I", *values))
            for values in (ids, char_offsets)
        )
        return doc_id, len(ids), ids_hash, sha256(text), offsets_hash

    expected = [build_expected_row(*doc) for doc in medium_docs]
    assert_same_rows(queries.token_round_trip(spark, medium_dir), expected)
