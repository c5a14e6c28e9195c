"""Convert named weight matrices to and from tables, and sum them across partitions."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, size

from starsift.matrices import to_lists

Tensors = dict[str, np.ndarray]

# Every task holds all model weights in memory. The full-size network has 36 million of them.
MAX_WEIGHTS = 100_000_000

_PIECE_SCHEMA = "name string, start long, source int, data binary"
_PIECE_VALUES = 1 << 17
_FAN_IN = 64
_MAX_COLLECTED_BYTES = 16 << 20


def tensors_from_table(table: DataFrame) -> Tensors:
    """Collect a ``model_weights`` table into tensors, after checking it against the size limit."""
    n_weights = table.agg(F.sum(size("weights"))).first()[0] or 0
    if n_weights > MAX_WEIGHTS:
        raise ValueError(f"a model may have {MAX_WEIGHTS:,} weights, not {n_weights:,}")
    tensors = {}
    arrow_table = table.select("tensor_name", "n_rows", "n_cols", "weights").toArrow()
    for name, n_rows, n_cols, weights in zip(*arrow_table.columns):
        shape = n_rows.as_py(), n_cols.as_py()
        if len(weights) != shape[0] * shape[1]:
            raise ValueError(
                f"{name} has {len(weights)} values, but its shape is {shape}"
            )
        tensors[name.as_py()] = np.array(weights.values, np.float64).reshape(shape)
    return tensors


def tensors_to_table(spark: SparkSession, tensors: Tensors) -> DataFrame:
    """Convert tensors to a ``model_weights`` table, in row-major order and full precision."""
    flat = [
        to_lists(matrix.astype(np.float64).reshape(1, -1))
        for matrix in tensors.values()
    ]
    columns = {
        "tensor_name": list(tensors),
        "n_rows": pa.array(
            [matrix.shape[0] for matrix in tensors.values()], pa.int32()
        ),
        "n_cols": pa.array(
            [matrix.shape[1] for matrix in tensors.values()], pa.int32()
        ),
        "weights": pa.concat_arrays(flat),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def check_shapes(tensors: Tensors, expected: Mapping[str, tuple[int, int]]) -> None:
    for name, shape in expected.items():
        if name not in tensors:
            raise ValueError(f"the model has no {name}")
        if tensors[name].shape != shape:
            raise ValueError(
                f"{name} has the shape {tensors[name].shape}, but needs {shape}"
            )


@contextmanager
def shared_with_tasks(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value, such as one step's weights, and destroy the broadcast on exit."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def sum_over_partitions(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], Tensors],
    like: Tensors,
    n_partitions: int | None = None,
) -> Tensors:
    """Sum ``aggregate_fn(batches)`` over the partitions of a stored or checkpointed table.

    ``like`` defines the names, shapes and dtypes of the result. Partial results are split into
    chunks and tree-aggregated with a fan-in of 64, until they are small enough to collect or only
    one remains. For a large table, neither a task nor the driver receives one result per partition.
    If ``df`` has a pending shuffle, pass ``n_partitions`` to avoid running that shuffle twice.
    """
    dtypes = {name: tensor.dtype for name, tensor in like.items()}

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskContext.get().partitionId()
        for name, tensor in aggregate_fn(batches).items():
            values = tensor.astype(dtypes[name], copy=False).ravel()
            for start in range(0, len(values), _PIECE_VALUES):
                yield _make_tensor_chunk(
                    name, start, source, values[start : start + _PIECE_VALUES]
                )

    def sum_chunks(key: tuple, group: pa.Table) -> pa.Table:
        name, start, source = (value.as_py() for value in key)
        parts = group.sort_by("source")["data"]
        total = sum(np.frombuffer(part.as_buffer(), dtypes[name]) for part in parts)
        return pa.Table.from_batches([_make_tensor_chunk(name, start, source, total)])

    chunks = df.mapInArrow(emit_chunks, _PIECE_SCHEMA)
    n_partials = n_partitions or df.rdd.getNumPartitions()
    partial_bytes = sum(tensor.nbytes for tensor in like.values())
    while n_partials > 1 and n_partials * partial_bytes > _MAX_COLLECTED_BYTES:
        grouped = chunks.withColumn("parent", floor(col("source") / _FAN_IN))
        chunks = grouped.groupBy("name", "start", "parent").applyInArrow(
            sum_chunks, _PIECE_SCHEMA
        )
        n_partials = -(-n_partials // _FAN_IN)

    totals = {
        name: np.zeros(tensor.shape, tensor.dtype) for name, tensor in like.items()
    }
    for name, start, _, data in zip(*chunks.toArrow().columns):
        values = np.frombuffer(data.as_buffer(), dtypes[name.as_py()])
        totals[name.as_py()].reshape(-1)[start.as_py() :][: len(values)] += values
    return totals


def _make_tensor_chunk(
    name: str, start: int, source: int, values: np.ndarray
) -> pa.RecordBatch:
    source_column = pa.array([source], pa.int32())
    return pa.record_batch(
        {
            "name": [name],
            "start": [start],
            "source": source_column,
            "data": [values.tobytes()],
        }
    )
