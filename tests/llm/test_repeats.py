import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries, repeats
from starsift.llm.repeats import PrefixFreeParser, remove_repeats
from tests.llm.brute_force import sha256, remove_repeated_substrings
from tests.llm.corpora import DOCS_SCHEMA, prose, with_clashing_columns
from tests.support import assert_same_rows, create_df, to_tuples


def generate_overlapping_texts(seed: int, count: int, size: int) -> list[tuple]:
    """Generate texts from substrings of earlier ones, with lengths around the repeat threshold."""
    rng = random.Random(seed)
    texts = [prose(seed, size), "ab" * size, "\0" * 2 * size, "é🙂x" * size]
    for _ in range(count):
        fragments = []
        for source in rng.choices(texts, k=rng.randrange(5)):
            start = rng.randrange(len(source) + 1)
            fragments += [
                source[start : start + rng.randrange(2 * size)],
                prose(rng.random(), 2),
            ]
        texts.append("".join(fragments))
    return list(enumerate(texts))


@settings(deadline=None, database=None)
@given(st.integers(16, 70), st.binary(min_size=1, max_size=150))
def test_every_window_has_context_independent_trigger(size, pattern):
    parser = PrefixFreeParser(size)
    data = np.frombuffer((pattern * 150)[:150], np.uint8)
    all_triggers = parser.triggers(data)
    for start in range(len(data) - size + 1):
        window_triggers = (parser.triggers(data[start : start + size]) + start).tolist()
        in_window = (all_triggers >= start) & (
            all_triggers + parser.trigger_bytes <= start + size
        )
        assert window_triggers and window_triggers == all_triggers[in_window].tolist()


@settings(deadline=None, database=None)
@given(st.integers(16, 40), st.integers(0, 1000))
def test_phrase_ranks_preserve_lexicographic_order(size, seed):
    rng = random.Random(seed)
    base_text = prose(seed, 20).encode()
    suffixes = [
        bytes(rng.choices(b"\0a\xff", k=rng.randrange(3))) * size for _ in range(40)
    ]
    texts = [base_text[: rng.randrange(len(base_text))] + suffix for suffix in suffixes]
    ranks, offsets = PrefixFreeParser(size).ranked_phrases(pa.array(texts))
    parses = {
        text: parse.tolist() for text, parse in zip(texts, np.split(ranks, offsets[1:]))
    }
    assert len(ranks) > len(texts)
    assert sorted(texts, key=parses.get) == sorted(texts)


@pytest.mark.parametrize(
    ("size", "max_contexts"), [(200, 10_000), (200, 3), (16, 7), (33, 1)]
)
def test_matches_brute_force(spark, many_tasks, size, max_contexts):
    docs = generate_overlapping_texts(size + max_contexts, 300, size)
    actual = remove_repeats(create_df(spark, docs, DOCS_SCHEMA), size, max_contexts)
    assert_same_rows(actual, remove_repeated_substrings(docs, size))


def test_respects_min_length_and_document_boundaries(spark):
    passage, other = (prose(seed, 99).replace("é", "e")[:200] for seed in (1, 2))
    texts = [
        f"1{passage}2",
        passage,
        f"3{other[:199]}4",
        other[:199],
        other[:100],
        other[100:],
    ]
    actual = remove_repeats(
        create_df(spark, enumerate([*texts, other]), DOCS_SCHEMA).coalesce(1)
    )
    modified_df = actual.filter("size(removed) > 0").select("doc_id", "kept")
    assert_same_rows(modified_df, [(0, b"12"), (1, b"")])


def test_duplicate_texts_partially_overlapping_another_document(spark):
    texts = [prose(seed, 60).replace("é", "e")[:230] for seed in range(20)]
    docs = list(enumerate(texts + texts + [f"<{text[10:-10]}>" for text in texts]))
    assert_same_rows(
        remove_repeats(create_df(spark, docs, DOCS_SCHEMA)),
        remove_repeated_substrings(docs),
    )


def test_passage_exceeding_max_contexts_per_task(spark, many_tasks):
    rng = random.Random(0)
    passage = prose(0, 40).replace("é", "e")[:186]
    contexts = ["".join(rng.choices("xyz", k=30)) for _ in range(3000)]
    docs = [
        (i, context[:15] + passage + context[15:]) for i, context in enumerate(contexts)
    ]
    expected = remove_repeated_substrings(docs)
    assert 0 < sum(bool(spans) for _, _, spans, _ in expected) < 100
    assert_same_rows(
        remove_repeats(create_df(spark, docs, DOCS_SCHEMA), max_contexts=50), expected
    )


def test_splits_skewed_triggers_without_losing_phrases(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_SAMPLED_ONE_IN", 1)
    passage = prose(0, 70)
    docs = [
        (i, prose(i, i % 3) + passage[: 150 + i] + prose(-i, i % 2)) for i in range(400)
    ]
    assert_same_rows(
        remove_repeats(create_df(spark, docs, DOCS_SCHEMA)),
        remove_repeated_substrings(docs),
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(repeats, "xxh3_64_intdigest", len)
    docs = generate_overlapping_texts(5, 60, 200)
    assert_same_rows(
        remove_repeats(create_df(spark, docs, DOCS_SCHEMA)),
        remove_repeated_substrings(docs),
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(3, 60_000)
    repeated = prose(4, 80)
    texts = [
        None,
        "",
        "a" * 200,
        "b" * 201,
        "c" * 100_000,
        long_text + repeated + "|" + repeated,
        long_text[-500:],
    ]
    docs = [
        *enumerate(texts),
        (None, prose(5, 80)),
        (None, prose(6, 80)),
        (2, prose(7, 80)),
    ]
    docs += [(None, prose(8, 80)), (9, prose(9, 80))] * 2
    actual = remove_repeats(
        with_clashing_columns(create_df(spark, docs, DOCS_SCHEMA), "kept")
    )
    assert_same_rows(actual, remove_repeated_substrings(docs))


def test_texts_are_shuffled_once(spark, small_dir, many_tasks, capsys):
    result_df = remove_repeats(queries.read(spark, small_dir, "documents"))
    to_tuples(result_df)
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        "isFinalPlan=true" in final_plan and final_plan.count("documents.parquet") == 1
    )


def test_job_matches_brute_force(spark, medium_dir, medium_docs):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes),
        )
        for doc_id, n_bytes, spans, remaining_bytes in remove_repeated_substrings(
            medium_docs
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, medium_dir), expected)
