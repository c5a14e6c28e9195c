"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACKED_ID = np.dtype("<u2")

_VALUES_PER_BLOCK = 1 << 18


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def filter_lists(lists: pa.ListArray, keep_mask: pa.Array | np.ndarray) -> pa.ListArray:
    """Filter the elements of each list using a boolean mask over the flattened values."""
    offsets = lists.offsets.to_numpy()
    prefix_sums = np.zeros(len(keep_mask) + 1, np.int32)
    np.cumsum(np.asarray(keep_mask), dtype=np.int32, out=prefix_sums[1:])
    values = lists.flatten().filter(keep_mask)
    return pa.ListArray.from_arrays(
        prefix_sums[offsets - offsets[0]], values, mask=lists.is_null()
    )


def truncate_with_eos(ids: pa.ListArray, eos_id: int, max_length: int) -> pa.ListArray:
    """Truncate each list to at most ``max_length - 1`` ids and append the EOS token."""
    lengths = np.minimum(ids.value_lengths().fill_null(0).to_numpy(), max_length - 1)
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)], dtype=np.int32)
    indices = np.repeat(ids.offsets.to_numpy()[:-1] - offsets[:-1], lengths + 1)
    indices += np.arange(len(indices), dtype=np.int32)
    indices[offsets[1:] - 1] = len(ids.values)
    values = pa.concat_arrays([ids.values, pa.array([eos_id], ids.type.value_type)])
    return pa.ListArray.from_arrays(offsets, values.take(indices), mask=ids.is_null())


def pack_ids(lists: pa.ListArray) -> pa.LargeBinaryArray:
    """Pack each list of ids into a binary value. Raises if an id overflows ``PACKED_ID``."""
    values = lists.flatten().cast(pa.from_numpy_dtype(PACKED_ID)).to_numpy()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    buffers = map(pa.py_buffer, ((offsets - offsets[0]) * PACKED_ID.itemsize, values))
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, *buffers])


def flatten_ids(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ids and the lengths of plain or packed sequences."""
    if pa.types.is_nested(sequences.type):
        return sequences.flatten().to_numpy(), sequences.value_lengths().to_numpy()
    lengths = pc.binary_length(sequences).to_numpy() // PACKED_ID.itemsize
    # A slice shares its parent array's buffer, so copy it to get only the slice's bytes.
    data = pa.concat_arrays([sequences]).buffers()[-1]
    return np.frombuffer(data, PACKED_ID, lengths.sum()), lengths


def pad_rows(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Split ``values`` by ``lengths`` into matrix rows, right-padded with zeros."""
    mask = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix


def row_block_slices(n_rows: int, width: int) -> list[slice]:
    """Return slices that split a matrix into row blocks small enough for the CPU cache."""
    step = max(1, _VALUES_PER_BLOCK // max(1, width))
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and the inverse indices that map each input row to one of them."""
    as_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    _, first_indices, inverse = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    return matrix[first_indices], inverse


def mean_rows(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Mean-pool ``vectors`` in float64 over each zero-padded index sequence in ``rows``.

    Sequences are grouped by length and processed in blocks small enough for the CPU cache.
    """
    lengths = np.count_nonzero(rows, axis=1)
    means = np.empty((len(rows), vectors.shape[1]))
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        step = max(1, _VALUES_PER_BLOCK // (length * vectors.shape[1]))
        for start in range(0, len(indices), step):
            block = indices[start : start + step]
            means[block] = vectors[rows[block, :length]].mean(axis=1, dtype=np.float64)
    return means
