"""Apply a decoder to each row of a DataFrame, with bounded input and output batch sizes."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.session import configured

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# As Python objects, records use several times their estimated size in memory.
_BATCH_BYTES = 2 << 20
_RECORD_BYTES = 512


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the size of Arrow batches sent to Python, unless a limit is already set."""
    limit = spark.conf.get(_ARROW_BATCH_BYTES_KEY, str(_BATCH_BYTES))
    return configured(spark, {_ARROW_BATCH_BYTES_KEY: limit})


def decode_rows(
    df: DataFrame,
    decoder: Callable[[dict], Iterable[tuple[dict, int]]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``decoder`` to each row and return the decoded records.

    The decoder yields pairs of a record and its approximate size in bytes. Input rows are
    converted to Python objects one at a time, and output is emitted in small batches.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        buffer, buffered_bytes = [], 0
        for row in rows:
            for record, n_bytes in decoder(row):
                buffer.append(record)
                buffered_bytes += n_bytes + _RECORD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(decode_batches, schema)
