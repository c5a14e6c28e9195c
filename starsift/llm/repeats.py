"""Remove long repeated substrings using prefix-free parsing (Boucher et al., 2019).

A *trigger* is a fixed-length string whose minimum rolling hash is at its start or end. Triggers
split each text into *phrases*. No phrase suffix is a proper prefix of another, since each ends at
its first trigger. Corpus suffixes can therefore be sorted by two keys: the rank of their phrase
suffix in the suffix array of the *dictionary* of distinct phrases, and the rank of the following
phrases in the suffix array of the *parse*. Each suffix has its longest common prefix (LCP) with an
adjacent suffix in that order.

Triggers are dense enough that every substring of length ``min_bytes`` contains a complete one.
Suffixes only need sorting to that depth, and can only match that far if their phrases end in the
same trigger, so the global sort splits into small partitions that tasks process independently:

1. Spark ranks the dictionary, encodes the corpus as those ranks and sorts the suffixes of that
   parse (see ``phrase_ranks``). A phrase's *context* is the bytes covered by the substrings that
   start in it. If two suffixes match over a whole context, all those substrings are repeated.
2. Contexts that share a trigger but are not identical are passed on as deduplicated *entries*.
3. Tasks sort the suffixes of those entries' phrases and of their parse, and combine the two orders.

A passage shared by many texts causes skew: one trigger gets more contexts than fit in a task's
memory. Entries are therefore range-partitioned in two passes, first by the bytes after the trigger
and then by the bytes before it. Only bytes that an entry shares with a boundary of its range can
match outside that range. The few candidate substrings left after both passes are counted directly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from starsift.llm.batches import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    find_segment_indices,
    concat_ranges,
    runs,
    slice_batches,
)
from starsift.llm.documents import row_key, text_or_empty
from starsift.llm.phrase_ranks import (
    KEY_COLUMNS,
    PHRASES_SCHEMA,
    STARTS_SCHEMA,
    classify_phrases,
)
from starsift.llm.suffixes import suffix_ranks

MIN_BYTES = 200
MAX_CONTEXTS = 10_000

_SAMPLED_ONE_IN = 127
_HASHED_BYTES = 8
_SCRAMBLER = np.uint64(0x9E3779B97F4A7C15)
# A row with a null context is a run of start offsets whose substrings are known to be repeated.
_ENTRIES = f"{STARTS_SCHEMA}, trigger bigint, context binary, side binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_contexts: int = MAX_CONTEXTS
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    For each row, return ``n_bytes``, the maximal ``removed`` ranges of its UTF-8 bytes, and the
    ``kept`` bytes, which may start or end mid-character. All occurrences are removed, including
    overlapping ones and those in duplicate rows. Substrings never span documents, so nothing is
    removed from null, empty or short texts. Each task sorts ``max_contexts`` entries at a time,
    which bounds its memory use without affecting the result.
    """
    parser = PrefixFreeParser(min_bytes)
    data = text_or_empty().cast("binary").alias("data")
    texts = docs.withColumn("doc_id", col("doc_id").cast("long")).select(
        row_key().alias("row_key"), data
    )
    long_texts = texts.filter(length("data") >= min_bytes).select("row_key.*", "data")
    sample = long_texts.filter(pmod(xxhash64(*KEY_COLUMNS), lit(_SAMPLED_ONE_IN)) == 0)
    phrases = classify_phrases(
        *(df.mapInArrow(parser.parse, PHRASES_SCHEMA) for df in (long_texts, sample))
    )

    # Repartition once so that both joins with the texts reuse the same exchange.
    texts = texts.repartition("row_key")
    entries = _add_context_bytes(phrases.filter("trigger IS NOT NULL"), texts, parser)
    # A total ordering ensures that a retried task produces the same ranges as the failed attempt.
    sort_cols = ["trigger", "side", *KEY_COLUMNS, "first"]
    for by_tail in (True, False):
        entries = (
            entries.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(partial(parser.sort_ranges, max_contexts, by_tail), _ENTRIES)
        )
    repeated_phrases = phrases.filter("is_repeated").select(
        *KEY_COLUMNS, "first", "last"
    )
    repeat_starts = repeated_phrases.union(_find_repeated_runs(entries, min_bytes))

    with_repeats = texts.join(
        _group_by_document(repeat_starts, "first", "last"), "row_key", "left"
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>"
    return with_repeats.select("row_key.doc_id", "data", "phrases").mapInArrow(
        parser.cut, f"{schema}, kept binary"
    )


@dataclass(frozen=True)
class PrefixFreeParser:
    """Executor-side steps for parsing texts and for finding and removing repeats."""

    min_bytes: int

    def __post_init__(self) -> None:
        if self.min_bytes < 2 * _HASHED_BYTES:
            raise ValueError(f"a repeat must have at least {2 * _HASHED_BYTES} bytes")

    @property
    def trigger_bytes(self) -> int:
        """Trigger length, chosen so that every ``min_bytes`` substring contains a trigger.

        That trigger starts or ends at the substring's minimum hash.
        """
        return (self.min_bytes + _HASHED_BYTES + 1) // 2

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of every trigger in ``data``."""
        if len(data) < self.trigger_bytes:
            return np.empty(0, np.int64)
        # A one-byte stride reads each sliding window as a base-256 integer for the rolling hash.
        windows = np.ndarray(len(data) - _HASHED_BYTES + 1, "<u8", data, strides=1)
        hashes = (windows * _SCRAMBLER >> np.uint64(32)).astype(np.uint32)
        minima = hashes
        covered = 1
        width = self.trigger_bytes - _HASHED_BYTES + 1
        while step := min(covered, width - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        endpoint_minima = np.minimum(hashes[: len(minima)], hashes[width - 1 :])
        return np.flatnonzero(endpoint_minima == minima)

    def parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each text after the first byte of every trigger, yielding ``PHRASES_SCHEMA`` rows.

        The last phrase of a text has no trigger, so its own hash is used as the partition key.
        """
        for batch in slice_batches(batches, "data"):
            data, offsets = flat_bytes(batch["data"])
            triggers = self.triggers(data)
            within_text = (
                triggers + self.trigger_bytes
                <= offsets[find_segment_indices(offsets, triggers) + 1]
            )
            bounds = np.sort(np.append(offsets, triggers[within_text] + 1))
            firsts = bounds[:-1]
            lasts = bounds[1:] - 1
            rows = find_segment_indices(offsets, bounds[:-1])
            text_ends = offsets[rows + 1]
            end_indices = np.searchsorted(
                bounds, np.minimum(lasts + self.min_bytes, text_ends)
            )
            depths = (end_indices - np.arange(len(rows))) * (
                firsts + self.min_bytes <= text_ends
            )
            hash_starts = np.where(bounds[1:] == text_ends, firsts, lasts)
            hashes = _hash_byte_ranges(
                data, hash_starts, np.minimum(lasts + self.trigger_bytes, text_ends)
            )
            yield (
                _build_starts_batch(
                    batch, rows, firsts - offsets[rows], lasts - offsets[rows]
                )
                .append_column("trigger", hashes)
                .append_column("depth", pa.array(depths, pa.int32()))
                .append_column("bytes", binary_array(data, bounds))
            )

    def ranked_phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's rank in the sorted dictionary and each text's offset into the ranks.

        A phrase ends with a trigger or at the end of its text. Its leading trigger belongs to the
        previous phrase, since phrases are only compared when the preceding ones are equal.
        """
        data, offsets = flat_bytes(texts)
        starts = self.triggers(data)
        ends = starts + self.trigger_bytes
        bounds = np.union1d(
            offsets, ends[ends <= offsets[find_segment_indices(offsets, starts) + 1]]
        )
        ranks = pc.rank(binary_array(data, bounds), tiebreaker="dense")
        return ranks.to_numpy().astype(np.int64), np.searchsorted(bounds, offsets)

    def sort_ranges(
        self, max_contexts: int, by_tail: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the repeated runs in each range of entries, plus cross-range match candidates."""
        for batch in batches:
            yield batch.filter(batch["context"].is_null())
            batch = batch.filter(batch["context"].is_valid())
            for start in range(0, len(batch), max_contexts):
                entries = batch.slice(start, max_contexts)
                yield self._repeated_runs(entries)
                yield self._reaching_an_edge(entries, by_tail)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expand each text's sorted runs of start offsets to byte ranges, then merge and remove."""
        for batch in slice_batches(batches, "data"):
            data, offsets = flat_bytes(batch["data"])
            counts = batch["phrases"].value_lengths().fill_null(0).to_numpy()
            rows = np.repeat(np.arange(len(batch)), counts)
            starts, lasts = (
                field.to_numpy() for field in batch["phrases"].flatten().flatten()
            )
            ends = np.minimum(lasts + self.min_bytes, np.diff(offsets)[rows])
            ends = np.maximum.accumulate(offsets[rows] + ends) - offsets[rows]
            run_starts, lengths = runs(rows, np.cumsum(starts > np.roll(ends, 1)))
            rows = rows[run_starts]
            starts = starts[run_starts]
            ends = ends[run_starts + lengths - 1]

            span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            spans = pa.StructArray.from_arrays(
                [starts.astype(np.int64), ends], ["start", "end"]
            )
            kept_bytes = np.delete(
                data, concat_ranges(offsets[rows] + starts, ends - starts)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "removed": list_array(spans, span_offsets),
                    "kept": binary_array(
                        kept_bytes,
                        offsets - lengths_to_offsets(ends - starts)[span_offsets],
                    ),
                }
            )

    def _repeated_runs(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        """Return runs of offsets whose suffix shares ``min_bytes`` with an adjacent sorted one."""
        firsts = entries["first"].to_numpy()
        sizes = entries["last"].to_numpy() - firsts + 1
        rows = np.repeat(np.arange(len(entries)), sizes)
        positions = concat_ranges(np.zeros_like(sizes), sizes)
        heads, triggers, tails = self._divide(entries["context"], sizes - 1)
        phrase_ranks = _dictionary_ranks(heads, triggers, sizes)
        trigger_suffixes = pc.binary_join_element_wise(triggers, tails, b"")
        parse = _ParseOrder(*self.ranked_phrases(trigger_suffixes), tails)

        order = np.argsort(phrase_ranks << 32 | parse.ranks[rows])
        same_suffix = np.flatnonzero(np.diff(phrase_ranks[order]) == 0)
        lower = order[same_suffix]
        upper = order[same_suffix + 1]
        phrase_lcp = sizes[rows[lower]] - 1 - positions[lower] + self.trigger_bytes
        is_match = (
            phrase_lcp + parse.shared_bytes(rows[lower], rows[upper]) >= self.min_bytes
        )

        is_repeated = np.zeros(len(rows), bool)
        is_repeated[lower[is_match]] = is_repeated[upper[is_match]] = True
        run_starts, lengths = runs(rows, is_repeated)
        run_starts, lengths = (
            run_starts[is_repeated[run_starts]],
            lengths[is_repeated[run_starts]],
        )
        first_offsets = firsts[rows[run_starts]] + positions[run_starts]
        nulls = pa.nulls(len(run_starts), pa.binary())
        return _build_entries_batch(
            entries,
            rows[run_starts],
            first_offsets,
            first_offsets + lengths - 1,
            nulls,
            nulls,
        )

    def _reaching_an_edge(
        self, entries: pa.RecordBatch, by_tail: bool
    ) -> pa.RecordBatch:
        """Trim each entry's sorted side to its LCP with the first or last entry of the range.

        Entries that become equal were already marked as repeated in this range, so they are
        deduplicated.
        """
        triggers, (sides, offsets) = entries["trigger"].to_numpy(), flat_bytes(
            entries["side"]
        )
        lcp = np.where(
            triggers[1:] == triggers[:-1], _adjacent_lcp_lengths(sides, offsets), -1
        )
        lcp_with_first = np.minimum.accumulate(np.append(offsets[1], lcp))
        lcp_with_last = np.minimum.accumulate(
            np.append(lcp, offsets[-1] - offsets[-2])[::-1]
        )[::-1]
        boundary_lcp = np.maximum(lcp_with_first, lcp_with_last)
        trim_lengths = np.diff(offsets) - boundary_lcp

        data, offsets = flat_bytes(entries["context"])
        sizes = np.diff(offsets) - trim_lengths
        rows = np.flatnonzero((boundary_lcp >= 0) & (sizes >= self.min_bytes))
        left_trim = 0 if by_tail else trim_lengths[rows]
        starts = offsets[rows] + left_trim
        sizes = sizes[rows]
        firsts = entries["first"].to_numpy()[rows] + left_trim
        lasts = entries["last"].to_numpy()[rows]
        contexts = binary_array(
            data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
        )
        reversed_indices = -concat_ranges(1 - starts - (lasts - firsts), lasts - firsts)
        heads = binary_array(data[reversed_indices], lengths_to_offsets(lasts - firsts))
        unique_indices = np.unique(
            contexts.dictionary_encode().indices, return_index=True
        )[1]
        return _build_entries_batch(entries, rows, firsts, lasts, contexts, heads).take(
            unique_indices
        )

    def _divide(self, contexts: pa.Array, head_sizes: np.ndarray) -> list[pa.Array]:
        """Split each context into the bytes before its trigger, the trigger and the bytes after."""
        data, offsets = flat_bytes(contexts)
        triggers = offsets[:-1] + head_sizes
        bounds = np.column_stack(
            [offsets[:-1], triggers, triggers + self.trigger_bytes]
        )
        parts = binary_array(data, np.append(bounds, offsets[-1]))
        return [parts[i::3] for i in range(3)]


def _dictionary_ranks(
    heads: pa.Array, triggers: pa.Array, sizes: np.ndarray
) -> np.ndarray:
    """Return the rank of every phrase suffix in the dictionary's suffix array.

    Each distinct phrase is sorted once, with its trailing trigger encoded as a single symbol.
    """
    head_ids, trigger_ids = (
        part.dictionary_encode().indices.to_numpy().astype(np.int64)
        for part in (heads, triggers)
    )
    _, unique_indices, inverse_indices = np.unique(
        head_ids << 32 | trigger_ids, return_index=True, return_inverse=True
    )
    data, offsets = flat_bytes(heads.take(unique_indices))
    symbols = np.insert(
        data.astype(np.int32), offsets[1:], 256 + trigger_ids[unique_indices]
    )
    offsets = lengths_to_offsets(sizes[unique_indices])
    return suffix_ranks(symbols, offsets)[
        concat_ranges(offsets[inverse_indices], sizes)
    ]


class _ParseOrder:
    """Depth-limited suffix array of the parse, with support for LCP queries.

    ``parse`` holds each entry's phrase ranks, starting at its trigger. Phrases are prefix-free, so
    rank sequences sort in the same order as the bytes they encode.
    """

    def __init__(self, parse: np.ndarray, offsets: np.ndarray, tails: pa.Array):
        order = np.argsort(suffix_ranks(parse, offsets)[offsets[:-1]])
        self.ranks = np.argsort(order)
        lcp = _adjacent_lcp_lengths(*flat_bytes(tails.take(order)))
        # Sparse table for range minimum queries: row k holds the minimum of 2**k consecutive LCPs.
        minima = [lcp]
        for level in range(len(lcp).bit_length()):
            minima.append(np.minimum(minima[-1], np.roll(minima[-1], -(1 << level))))
        self._minima = np.stack(minima)

    def shared_bytes(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Return the LCP length of the tails of each entry pair. ``lower`` must sort first."""
        low, high = self.ranks[lower], self.ranks[upper]
        level = np.log2(high - low).astype(np.int64)
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )


def _adjacent_lcp_lengths(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the LCP length of each pair of adjacent strings. Intended for short strings."""
    sizes = np.diff(offsets)
    mask = np.arange(sizes.max() + 1) < sizes[:, None]
    padded = np.zeros(mask.shape, np.uint8)
    padded[mask] = data
    return np.argmin((padded[:-1] == padded[1:]) & mask[:-1] & mask[1:], axis=1)


def _add_context_bytes(
    phrases: DataFrame, texts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Build an entry per phrase, with its ``context`` and the post-trigger bytes as ``side``."""
    joined = texts.join(
        _group_by_document(phrases, "first", "last", "trigger"), "row_key"
    )

    def slice_context(start: Column) -> Column:
        return F.substring("data", start + 1, col("last") + parser.min_bytes - start)

    context = slice_context(col("first")).alias("context")
    tail = slice_context(col("last") + parser.trigger_bytes).alias("side")
    exploded = joined.select("row_key.*", "data", inline("phrases"))
    return exploded.select(*KEY_COLUMNS, "first", "last", "trigger", context, tail)


def _group_by_document(phrases: DataFrame, *fields: str) -> DataFrame:
    keyed = phrases.select(struct(*KEY_COLUMNS).alias("row_key"), *fields).repartition(
        "row_key"
    )
    sorted_phrases = sort_array(collect_list(struct(*fields)))
    return keyed.distinct().groupBy("row_key").agg(sorted_phrases.alias("phrases"))


def _find_repeated_runs(entries: DataFrame, min_bytes: int) -> DataFrame:
    """Return the known runs, plus a length-1 run for each occurrence of a duplicate substring."""
    is_run = col("context").isNull()
    start = col("first") + zeroifnull("step")
    positions = explode_outer(sequence(lit(0), length("context") - min_bytes)).alias(
        "step"
    )
    substring = F.substring("context", col("step") + 1, min_bytes)
    salt = xxhash64(*KEY_COLUMNS, "first").cast("string").cast("binary")
    substrings = entries.select("*", positions).select(
        *KEY_COLUMNS,
        start.alias("first"),
        when(is_run, col("last")).otherwise(start).alias("last"),
        is_run.alias("is_run"),
        "trigger",
        when(is_run, salt).otherwise(substring).alias("string"),
    )
    n_occurrences = count("*").over(Window.partitionBy("trigger", "string"))
    repeated = substrings.withColumn("copies", n_occurrences).filter(
        "is_run OR copies > 1"
    )
    return repeated.select(*KEY_COLUMNS, "first", "last")


def _build_entries_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    firsts: np.ndarray,
    lasts: np.ndarray,
    contexts: pa.Array,
    sides: pa.Array,
) -> pa.RecordBatch:
    return (
        _build_starts_batch(batch, rows, firsts, lasts)
        .append_column("trigger", batch["trigger"].take(rows))
        .append_column("context", contexts)
        .append_column("side", sides)
    )


def _build_starts_batch(
    batch: pa.RecordBatch, rows: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
) -> pa.RecordBatch:
    keys = batch.select(KEY_COLUMNS).take(rows)
    return keys.append_column("first", pa.array(firsts, pa.int32())).append_column(
        "last", pa.array(lasts, pa.int32())
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    chunks = map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return pa.array(
        np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64).view(np.int64)
    )
