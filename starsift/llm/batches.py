"""Arrow and NumPy helpers for processing batches on executors."""

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.llm.documents import text_or_empty

SLICE_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(
    range(0x80, 0x100)
)
_OTHER_BYTES = bytes(byte for byte in range(256) if byte not in _WORD_BYTES)
_IS_WORD_BYTE = bytes(byte in _WORD_BYTES for byte in range(256))


class SliceTooLarge(Exception):
    """Raised by a ``map_texts`` callback to have a multi-row slice split in half and retried."""


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since tasks hold copies of each batch."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of a text column, replacing it with the output columns in ``schema``."""
    limit_batch_size(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    df = df.drop(*set(added_schema.names) - {column}).withColumn(
        column, text_or_empty(column)
    )
    # Rename columns by position because mapInArrow cannot handle names that contain a dot.
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    input_column = str(df.columns.index(column))
    output_schema = StructType([*df.drop(column).schema, *added_schema])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, input_column, slice_bytes):
            pending = [batch_slice]
            while pending:
                batch = pending.pop()
                try:
                    arrays = [
                        *batch.drop_columns(input_column).columns,
                        *func(batch[input_column]),
                    ]
                except SliceTooLarge:
                    pending += [
                        batch.slice(len(batch) // 2),
                        batch.slice(0, len(batch) // 2),
                    ]
                else:
                    yield pa.record_batch(arrays, names=output_schema.names)

    return positional_df.mapInArrow(process_batches, output_schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices in which ``column`` exceeds ``slice_bytes`` by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, length in zip(*runs((np.cumsum(sizes) - sizes) // slice_bytes)):
            yield batch.slice(start, length)
        pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by an integer key column so that no group spans batches."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        keys = combined[column].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield combined.slice(0, last_group_start)
        carryover = [combined.slice(last_group_start)]
    yield from carryover


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its value offsets."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order as a dictionary-encoded array, and each text's offset into it.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
    """
    data, offsets = flat_bytes(texts)
    delimited = np.insert(data, offsets, 0).tobytes()
    is_word_byte = np.frombuffer(delimited.translate(_IS_WORD_BYTE), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = delimited.translate(bytes(range(256)).lower(), _OTHER_BYTES)
    words = binary_array(word_bytes, lengths_to_offsets(ends - starts))
    return words.dictionary_encode(), np.searchsorted(
        starts, offsets + np.arange(len(offsets))
    )
