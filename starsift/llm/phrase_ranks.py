"""Build the dictionary of a prefix-free parse and detect repeats by sorting the parse's suffixes.

Spark sorts all phrases by closing trigger and bytes, and ranks the distinct phrases to form the
*dictionary*. These ranks, in text order, are the *parse*. Each suffix of the parse is then sorted
to the depth of its first phrase's *context*: the bytes covered by the strings that start in that
phrase. Equal adjacent suffixes have identical bytes, so their entire context is repeated.

Hashes are only used for partitioning. A phrase with a unique trigger hash cannot contain a repeat
and is dropped. Hot triggers are salted across tasks, so one phrase can get several ranks; suffixes
that fail to match as a result are compared byte by byte, like any other unequal suffixes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from starsift.llm.batches import binary_array, lengths_to_offsets, concat_ranges, runs
from starsift.session import configured, get_shuffle_partitions
from starsift.storage import checkpoint, scratch_table, store, temporary_folder

KEY_COLUMNS = ["doc_id", "text_hash"]
# A phrase's strings start at byte offsets ``first`` through ``last``, where its trigger starts.
STARTS_SCHEMA = "doc_id bigint, text_hash bigint, first int, last int"
# ``depth`` is the number of phrases the context spans, or 0 if no string starts in this phrase.
PHRASES_SCHEMA = f"{STARTS_SCHEMA}, trigger bigint, depth int, bytes binary"

_MAX_DEPTH = 64
_HOT_KEYS_PER_PARTITION = 8
_MIN_HOT_KEY_ROWS = 8
# Delete shuffle files as soon as a sort finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def classify_phrases(phrases: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the phrases whose context ``is_repeated`` or that need further sorting.

    ``trigger`` is non-null only for phrases that need further sorting. ``sample`` is a subset of
    the phrases, used only to detect hot triggers.
    """
    spark, salt = phrases.sparkSession, _salt(sample)

    def partition_by_trigger(df: DataFrame, sort_col: str) -> DataFrame:
        salted = df.repartition(get_shuffle_partitions(spark), "trigger", salt)
        return salted.sortWithinPartitions("trigger", sort_col).withColumn(
            "is_crowded", salt >= 0
        )

    with configured(spark, _SHUFFLE_CLEANUP_CONF), temporary_folder(
        spark, "parse"
    ) as folder:
        ranked = partition_by_trigger(phrases, "bytes").mapInArrow(
            _rank_phrases, f"{STARTS_SCHEMA}, trigger bigint, depth int, rank bigint"
        )
        parse = store(ranked, f"{folder}/ranks").repartition(*KEY_COLUMNS)
        suffixes = parse.sortWithinPartitions(*KEY_COLUMNS, "first").mapInArrow(
            _parse_suffixes, f"{STARTS_SCHEMA}, trigger bigint, suffix binary"
        )
        classified = partition_by_trigger(suffixes, "suffix").mapInArrow(
            _compare_neighbours, f"{STARTS_SCHEMA}, trigger bigint, is_repeated boolean"
        )
        return scratch_table(classified, "phrases")


def _salt(sample: DataFrame) -> Column:
    """Return a salt hashed from the document key for hot triggers, and -1 for all others."""
    n_partitions = get_shuffle_partitions(sample.sparkSession)
    count = col("count")
    counts = checkpoint(sample.groupBy("trigger").count())
    threshold = counts.select(F.sum(count)).scalar() / (
        _HOT_KEYS_PER_PARTITION * n_partitions
    )
    hot_keys = counts.filter(
        (count > threshold) & (count >= _MIN_HOT_KEY_ROWS)
    ).collect()
    hot_keys_sql = ", ".join(f"{row.trigger}L" for row in hot_keys) or "NULL"
    salt = pmod(xxhash64(*KEY_COLUMNS), lit(n_partitions))
    return when(expr(f"trigger IN ({hot_keys_sql})"), salt).otherwise(-1)


def _rank_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rank = TaskContext.get().partitionId() << 32
    previous = None
    for batch in filter(len, batches):
        triggers = batch["trigger"].to_numpy()
        phrases = batch["bytes"]
        is_new = _change_mask(triggers, phrases)
        is_new[0] = (triggers[0], phrases[0].as_py()) != previous
        ranks = rank + np.cumsum(is_new)
        rank = ranks[-1]
        previous = (triggers[-1], phrases[-1].as_py())
        group_starts, sizes = runs(triggers)
        is_shared = np.repeat(
            (sizes > 1) | _may_span_batches(batch, group_starts), sizes
        )
        ranked = batch.drop_columns(["bytes", "is_crowded"]).append_column(
            "rank", pa.array(ranks)
        )
        yield ranked.filter(is_shared)


def _parse_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each context as its phrase ranks, or as its position if incomplete or too deep."""
    for batch in filter(len, batches):
        firsts, lasts, depths, ranks, text_hashes = (
            batch[name].to_numpy()
            for name in ("first", "last", "depth", "rank", "text_hash")
        )
        doc_ids = batch["doc_id"]
        doc_key = (
            doc_ids.fill_null(0).to_numpy(),
            np.asarray(doc_ids.is_null()),
            text_hashes,
        )
        starts, lengths = runs(*doc_key, np.cumsum(firsts != np.roll(lasts, 1) + 1))
        rows = np.arange(len(batch))
        is_complete = depths <= np.minimum(
            np.repeat(starts + lengths, lengths) - rows, _MAX_DEPTH
        )
        sizes = depths * is_complete
        encoded = binary_array(
            ranks[concat_ranges(rows, sizes)].astype(">i8"),
            8 * lengths_to_offsets(sizes),
        )
        positions = np.column_stack([-1 - firsts, *doc_key]).astype(">i8")
        fallback = binary_array(
            positions.ravel(), positions[0].nbytes * np.arange(len(batch) + 1)
        )
        with_suffixes = batch.append_column(
            "suffix", pc.if_else(is_complete, encoded, fallback)
        )
        yield with_suffixes.drop_columns(["depth", "rank"]).filter(depths > 0)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        triggers = batch["trigger"].to_numpy()
        context_starts, counts = runs(
            np.cumsum(_change_mask(triggers, batch["suffix"]))
        )
        group_starts, n_contexts = runs(triggers[context_starts])
        needs_sorting = (n_contexts > 1) & (
            np.minimum.reduceat(counts, group_starts) == 1
        )
        needs_sorting |= _may_span_batches(batch, context_starts[group_starts])
        is_sort_entry = np.zeros(len(batch), bool)
        is_sort_entry[context_starts] = np.repeat(needs_sorting, n_contexts)
        is_repeated = np.repeat(counts > 1, counts)
        yield (
            batch.drop_columns(["trigger", "suffix", "is_crowded"])
            .append_column("trigger", pa.array(triggers, mask=~is_sort_entry))
            .append_column("is_repeated", pa.array(is_repeated))
            .filter(is_sort_entry | is_repeated)
        )


def _change_mask(triggers: np.ndarray, values: pa.Array) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row."""
    differs = np.asarray(pc.not_equal(values[1:], values[:-1])) | (
        triggers[1:] != triggers[:-1]
    )
    return np.append(True, differs)


def _may_span_batches(batch: pa.RecordBatch, group_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the trigger groups that may have more rows in another batch or task."""
    mask = np.asarray(batch["is_crowded"])[group_starts]
    mask[[0, -1]] = True
    return mask
