import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.batches import (
    lengths_to_offsets,
    slice_batches,
    split_words,
    rebatch_by_group,
)
from starsift.llm.suffixes import suffix_ranks
from tests.llm import brute_force


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9 _\0`{é漢🙂", max_size=12), max_size=6))
def test_split_words_handles_sliced_array(texts):
    word_array, offsets = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word.decode() for word in word_array.to_pylist()]
    assert [words[a:b] for a, b in zip(offsets, offsets[1:])] == list(
        map(brute_force.words, texts)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=20), max_size=5))
def test_suffix_rank_equals_number_of_smaller_suffixes(sequences):
    suffixes = [sequence[i:] for sequence in sequences for i in range(len(sequence))]
    symbols = np.array([suffix[0] for suffix in suffixes], np.int32)
    ranks = suffix_ranks(symbols, lengths_to_offsets(list(map(len, sequences))))
    assert ranks.tolist() == [
        sum(other < suffix for other in suffixes) for suffix in suffixes
    ]


def test_slice_batches_splits_on_row_boundaries():
    batch = pa.record_batch({"text": ["ab", "c", "defghijkl", "", "m"]})
    actual = [
        chunk["text"].to_pylist()
        for chunk in slice_batches([batch, batch[:0]], "text", 3)
    ]
    assert actual == [["ab", "c"], ["defghijkl"], ["", "m"]]


def test_rebatch_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4], [4])
    ]
    actual = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert actual == [[1], [2, 2, 2, 2, 3], [4, 4]]
