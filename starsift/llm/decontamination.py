"""Find benchmark passages in training documents with suffix arrays, and drop those documents.

Each task splits its documents into shards, builds a word-level suffix array for each shard and
binary-searches it for the suffixes of every benchmark item. The corpus is never shuffled. The
benchmark is broadcast in blocks of at most ``block_bytes`` of text. A single pass over the corpus,
with one suffix array per shard, handles up to 16 blocks; larger benchmarks need more passes.

Only the merged hits and the longest match per item are kept for a document, rather than every
(occurrence, item) pair. When many items share a passage with many documents, as with a common
instruction, a shard is halved until it has at most ``shard_matches`` matches or one document.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
Null and empty texts have no words and match nothing. Item ids are reported as strings.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from starsift.functions.expressions import let
from starsift.llm.batches import (
    SliceTooLarge,
    list_array,
    map_texts,
    lengths_to_offsets,
    find_segment_indices,
    concat_ranges,
    runs,
    slice_batches,
    split_words,
)
from starsift.llm.documents import row_key, text_or_empty, without
from starsift.llm.suffixes import suffix_ranks
from starsift.storage import checkpoint

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20
SHARD_MATCHES = 1 << 20

_BLOCKS_PER_PASS = 16
_RUN_COLUMNS = ["text", "doc_word", "n_words"]
_HITS_SCHEMA = "array<struct<doc_word: bigint, n_words: bigint>>"
_MATCHES_SCHEMA = "array<struct<doc_word: bigint, n_words: bigint, item_id: string, item_word: bigint>>"
_ITEM_OVERHEAD_BYTES = 32
# Word ids start at 1. A benchmark word missing from a shard sorts before all of its symbols.
_END, _ABSENT = 0, -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    shard_matches: int = SHARD_MATCHES,
) -> DataFrame:
    """Report the verbatim overlap of each row of ``docs`` with the ``benchmark`` items.

    A match is a shared sequence of at least ``window`` words, or a whole item. ``hits`` holds the
    merged spans of matched words, which cover ``n_hit`` of the document's ``n_words``. ``matches``
    locates the longest match per item, and ``item_ids`` lists those items in sorted order. A
    document is ``contaminated`` if it has hits covering at least ``min_hit_percent`` of its words.

    Duplicate documents each get a row; duplicate items count once. An item with a null id
    produces hits but is omitted from ``item_ids``. An empty benchmark flags no documents.
    """
    keyed = docs.select(row_key().alias("row_key"), "text")
    schema = f"n_words bigint, hits {_HITS_SCHEMA}, matches {_MATCHES_SCHEMA}"

    def scan_corpus(blocks: list[Broadcast]) -> DataFrame:
        match_fn = partial(_match_shard, window, shard_matches, blocks)
        return map_texts(
            keyed, match_fn, schema, slice_bytes=_shard_size(shard_bytes, blocks)
        )

    passes = map(scan_corpus, _iter_block_passes(benchmark, block_bytes))
    report = next(passes)
    for pass_df in passes:
        payload = struct("hits", "matches").alias("more")
        updates = pass_df.filter(size("hits") > 0).select("row_key", payload).distinct()
        merged = {c: coalesce(concat(c, f"more.{c}"), c) for c in ("hits", "matches")}
        report = checkpoint(
            report.join(updates, "row_key", "left").withColumns(merged).drop("more")
        )

    item_ids = array_sort(array_distinct(array_compact("matches.item_id")))
    n_hit = col("n_hit")
    array_cols = [_sort_and_deduplicate(c).alias(c) for c in ("hits", "matches")]
    return (
        report.select("row_key", "row_key.doc_id", "n_words", *array_cols)
        .withColumns({"n_hit": _count_covered_words("hits"), "item_ids": item_ids})
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words")),
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, preserving all columns."""
    report = find_contamination(docs, benchmark, **settings)
    return without(docs, checkpoint(report.filter("contaminated").select("row_key")))


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the longest corpus match starting at each ``item_word`` of each benchmark item.

    ``doc_id`` and ``doc_word`` locate one occurrence. Words absent from the corpus get no row.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "item_id string, item_word bigint, n_words bigint, doc_id bigint, doc_word bigint"
    longest = F.max(struct("n_words", "doc_id", "doc_word")).alias("longest")
    best = docs.sparkSession.createDataFrame([], schema).limit(0)
    for blocks in _iter_block_passes(benchmark, block_bytes):
        match_fn = partial(
            _iter_improved_matches, blocks, _shard_size(shard_bytes, blocks)
        )
        candidates = texts.mapInArrow(match_fn, schema)
        merged = best.union(candidates).groupBy("item_id", "item_word").agg(longest)
        best = checkpoint(merged.select("item_id", "item_word", "longest.*"))
    return best


class _Sequences(NamedTuple):
    """Texts encoded as a flat array of word ids, with each text terminated by ``_END``."""

    symbols: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the word offset within that text for each position."""
        text_indices = find_segment_indices(self.offsets, positions)
        return text_indices, positions - self.offsets[text_indices]


def _encode_sequences(texts: pa.Array) -> _Sequences:
    words, offsets = split_words(texts)
    symbols = np.insert(words.indices.to_numpy() + 1, offsets[1:], _END)
    return _Sequences(symbols, offsets + np.arange(len(offsets)), words.dictionary)


def _iter_block_passes(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Broadcast]]:
    blocks = _broadcast_blocks(benchmark, block_bytes)
    return iter(lambda: list(islice(blocks, _BLOCKS_PER_PASS)), [])


def _shard_size(shard_bytes: int, blocks: list[Broadcast]) -> int:
    """Increase the shard size for large benchmarks to amortise the per-shard benchmark search."""
    return shard_bytes * (4 if len(blocks) > 1 else 1)


def _broadcast_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Yield one or more broadcast blocks of item ids and sequences, never splitting an item."""

    def broadcast_block(items: list) -> Broadcast:
        ids, texts = (
            pa.array([item[field] for item in items], pa.string()) for field in (0, 1)
        )
        return benchmark.sparkSession.sparkContext.broadcast(
            (ids, *_encode_sequences(texts))
        )

    items, buffered_bytes = [], 0
    rows = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    for item in rows.toLocalIterator():
        item_bytes = len(item.text.encode()) + _ITEM_OVERHEAD_BYTES
        if items and buffered_bytes + item_bytes > block_bytes:
            yield broadcast_block(items)
            items, buffered_bytes = [], 0
        items.append(item)
        buffered_bytes += item_bytes
    yield broadcast_block(items)


def _unpack_block(block: Broadcast) -> tuple[pa.Array, _Sequences]:
    item_ids, *sequences = block.value
    return item_ids, _Sequences(*sequences)


class _Level(NamedTuple):
    """Suffix array ranges ``[low, high)`` that match the first ``length`` words of each query.

    A query is a benchmark suffix, identified by its start position in ``tests``. ``narrows`` is
    true if some entries in the query's range do not match its next word.
    """

    length: int
    tests: np.ndarray
    low: np.ndarray
    high: np.ndarray
    narrows: np.ndarray

    def only(self, wanted: np.ndarray) -> "_Level":
        return _Level(self.length, *(field[wanted] for field in self[1:]))


class _ShardIndex:
    """Word-level suffix array for one shard."""

    def __init__(self, texts: pa.Array):
        self.shard = _encode_sequences(texts)
        self.order = np.argsort(suffix_ranks(self.shard.symbols, self.shard.offsets))
        self._word_starts = lengths_to_offsets(np.bincount(self.shard.symbols))

    def translated(self, items: _Sequences) -> np.ndarray:
        """Map the benchmark's words to this shard's word ids."""
        word_ids = pc.add(pc.index_in(items.vocabulary, self.shard.vocabulary), 1)
        return np.append(_ABSENT, word_ids.fill_null(_ABSENT).to_numpy())[items.symbols]

    def descend(self, words: np.ndarray, queries: np.ndarray) -> Iterator[_Level]:
        """Narrow the range of each suffix of ``words`` starting at ``queries``, word by word."""
        low = self._word_starts[words[queries]]
        high = self._word_starts[words[queries] + 1]
        length = 1
        while len(queries):
            next_words = words[queries + length]
            new_low = self._first_at_least(next_words, length, low, high)
            new_high = self._first_at_least(next_words + 1, length, new_low, high)
            yield _Level(length, queries, low, high, new_high - new_low < high - low)
            active = new_low < new_high
            queries = queries[active]
            low = new_low[active]
            high = new_high[active]
            length = length + 1

    def occurrences(self, level: _Level) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shard positions in the level's ranges and each one's range start."""
        lows, first_indices = np.unique(level.low, return_index=True)
        counts = level.high[first_indices] - lows
        return self.order[concat_ranges(lows, counts)], np.repeat(lows, counts)

    def matches(self, level: _Level, words: np.ndarray, limit: float) -> np.ndarray:
        """Return one match (position, length, query) for each pair of query and text.

        A pair is skipped if all of its matches can be extended to the left.
        """
        positions, lows = self.occurrences(level)
        sort_order = np.lexsort((positions, lows))
        positions = positions[sort_order]
        lows = lows[sort_order]
        run_starts, _ = runs(lows, find_segment_indices(self.shard.offsets, positions))
        prev = self.shard.symbols[positions - 1]
        min_prev = np.minimum.reduceat(prev, run_starts)
        max_prev = np.maximum.reduceat(prev, run_starts)
        keys = lows[run_starts] << 32 | np.where(min_prev == max_prev, min_prev, _END)
        key_order = np.argsort(keys)
        positions = positions[run_starts][key_order]
        keys = keys[key_order]

        # Skip texts in which every occurrence has the same preceding word as the query.
        start = level.low << 32
        skip = (level.low << 32) + words[level.tests - 1]
        bounds = np.searchsorted(
            keys, [start, np.maximum(skip, start), skip + 1, start + (1 << 32)]
        )
        offsets = bounds[::2].ravel()
        counts = (bounds[1::2] - bounds[::2]).ravel()
        if counts.sum() > limit:
            raise SliceTooLarge
        queries = np.repeat(np.tile(level.tests, 2), counts)
        return np.stack(
            [
                positions[concat_ranges(offsets, counts)],
                np.full_like(queries, level.length),
                queries,
            ]
        )

    def _first_at_least(
        self, words: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_less = self.shard.symbols[self.order[middle] + depth] < words[active]
            low[active] = np.where(is_less, middle + 1, low[active])
            high[active] = np.where(is_less, high[active], middle)
            active = active[low[active] < high[active]]
        return low


def _match_shard(
    window: int, shard_matches: int, blocks: list[Broadcast], texts: pa.Array
) -> list[pa.Array]:
    """Return the word count, merged hits and longest matches for each text."""
    index = _ShardIndex(texts)
    limit = shard_matches if len(texts) > 1 else np.inf
    hit_lengths = np.zeros(len(index.order), np.int64)
    match_batches = []
    for item_ids, items in map(_unpack_block, blocks):
        match_starts, lengths, queries = _match_block(
            index, items, window, hit_lengths, limit
        )
        item_indices, item_words = items.locate(queries)
        columns = [
            *index.shard.locate(match_starts),
            lengths,
            item_ids.take(item_indices),
            item_words,
        ]
        match_batches.append(
            pa.record_batch(columns, [*_RUN_COLUMNS, "item_id", "item_word"])
        )
        limit -= len(match_starts)

    positions = np.arange(len(hit_lengths))
    is_hit = np.maximum.accumulate(positions + hit_lengths) > positions
    starts, lengths = runs(is_hit)
    hit_columns = [*index.shard.locate(starts[is_hit[starts]]), lengths[is_hit[starts]]]
    hits = pa.record_batch(hit_columns, _RUN_COLUMNS)

    def group_by_text(rows: pa.RecordBatch) -> pa.Array:
        rows = rows.sort_by("text")
        offsets = np.searchsorted(rows["text"].to_numpy(), np.arange(len(texts) + 1))
        return list_array(rows.drop_columns("text").to_struct_array(), offsets)

    n_words = pa.array(np.diff(index.shard.offsets) - 1)
    return [
        n_words,
        group_by_text(hits),
        group_by_text(pa.concat_batches(match_batches)),
    ]


def _match_block(
    index: _ShardIndex,
    items: _Sequences,
    window: int,
    hit_lengths: np.ndarray,
    limit: float,
) -> np.ndarray:
    """Return the longest match (position, length, query) for each pair of text and item.

    Also updates ``hit_lengths`` in place with each matching window's length at its start positions.
    """

    def keep_longest(matches: np.ndarray) -> np.ndarray:
        positions, lengths, queries = matches
        pairs = find_segment_indices(
            index.shard.offsets, positions
        ) << 32 | find_segment_indices(items.offsets, queries)
        order = np.lexsort((queries, positions, -lengths, pairs))
        return matches[:, order[runs(pairs[order])[0]]]

    words = index.translated(items)
    item_sizes = np.diff(items.offsets)
    min_lengths = np.repeat(np.clip(item_sizes - 1, 1, window), item_sizes)
    # A suffix cannot match if any word in its first window is missing from the shard.
    n_absent = lengths_to_offsets(words == _ABSENT)
    is_candidate = (
        n_absent.take(np.arange(len(words)) + min_lengths, mode="clip") == n_absent[:-1]
    )
    best = np.empty((3, 0), np.int64)
    for level in index.descend(words, np.flatnonzero(is_candidate)):
        required_lengths = min_lengths[level.tests]
        if (is_window := required_lengths == level.length).any():
            positions, _ = index.occurrences(level.only(is_window))
            hit_lengths[positions] = np.maximum(hit_lengths[positions], level.length)
        if (is_match_end := level.narrows & (required_lengths <= level.length)).any():
            new_matches = index.matches(
                level.only(is_match_end), words, limit - best.shape[1]
            )
            best = (
                keep_longest(np.hstack([best, new_matches]))
                if new_matches.size
                else best
            )
    return best


def _iter_improved_matches(
    blocks: list[Broadcast], shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's longest match per benchmark suffix if it beats the task's best so far."""
    unpacked = list(map(_unpack_block, blocks))
    longest_by_block = [np.zeros(len(items.symbols), np.int32) for _, items in unpacked]
    for batch in slice_batches(batches, "text", shard_bytes):
        index = _ShardIndex(batch["text"])
        for (item_ids, items), longest in zip(unpacked, longest_by_block):
            words = index.translated(items)
            positions = np.full(len(longest), -1)
            for level in index.descend(words, np.flatnonzero(words != _ABSENT)):
                longer = level.only(level.length > longest[level.tests])
                longest[longer.tests], positions[longer.tests] = (
                    level.length,
                    index.order[longer.low],
                )
            queries = np.flatnonzero(positions >= 0)
            item_indices, item_words = items.locate(queries)
            doc_indices, doc_words = index.shard.locate(positions[queries])
            yield pa.record_batch(
                {
                    "item_id": item_ids.take(item_indices),
                    "item_word": item_words,
                    "n_words": longest[queries].astype(np.int64),
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "doc_word": doc_words,
                }
            )


def _sort_and_deduplicate(col_name: str) -> Column:
    """Sort and deduplicate an array column; ``array_distinct`` is quadratic for structs."""

    def drop_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda match, i: ~match.eqNullSafe(get(ordered, i - 1))
        )

    return let(sort_array(col_name), drop_adjacent_duplicates)


def _count_covered_words(col_name: str) -> Column:
    """Count the words covered by at least one match. The matches must be sorted."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["doc_word"] + match["n_words"])
        total = acc["total"] + end - greatest(acc["end"], match["doc_word"])
        return struct(end.alias("end"), total.alias("total"))

    zero = lit(0).cast("long")
    return aggregate(
        col_name, struct(zero.alias("end"), zero.alias("total")), merge_match
    )["total"]
