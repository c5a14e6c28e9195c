"""Read a table of binary word-vector files, parallelized across files.

A file is an ASCII header line ``count width``, followed by ``count`` records: a UTF-8 word, a space
and ``width`` little-endian 32-bit floats. Line feeds between records are ignored.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starsift.operators.lookup import fits_broadcast
from starsift.sources.batches import decode_rows

FLOAT = np.dtype("<f4")

_HEADER = re.compile(rb"([0-9]{1,18}) ([0-9]{1,18})\n")
_RECORD_SCHEMA = "record_no int, word string, vector array<float>, problem string"


class CorruptVectorFileError(ValueError):
    """Raised when a vector file is malformed or does not match its header."""


def parse_header(content: bytes) -> tuple[int, int, int]:
    """Return the record count, the vector width and the offset of the first record."""
    header = _HEADER.match(content)
    if not header:
        raise CorruptVectorFileError("the first line is not 'count width'")
    return int(header[1]), int(header[2]), header.end()


def read_vector_files(files: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """Decode the ``content`` column into one row per record, optionally filtered to ``words``.

    A corrupt file produces only a single row, with the error message in ``problem``. The other
    columns of ``files`` are passed through. If ``words`` is small enough to broadcast, the filter
    is pushed down to the decoder, which still validates every record.
    """
    schema = StructType(
        [*files.drop("content").schema, *StructType.fromDDL(_RECORD_SCHEMA)]
    )
    if words is not None and fits_broadcast(words := words.select("word")):
        words_bc = files.sparkSession.sparkContext.broadcast(
            set(words.toArrow()[0].to_pylist())
        )
        return decode_rows(files, partial(_decode_file, wanted=words_bc), schema)
    records = decode_rows(files, _decode_file, schema)
    if words is None:
        return records
    join_keys = words.union(files.sparkSession.sql("SELECT NULL")).toDF("wanted")
    return records.join(
        join_keys, records["word"].eqNullSafe(join_keys["wanted"]), "left_semi"
    )


def _decode_file(
    file: dict, wanted: Broadcast | None = None
) -> Iterator[tuple[dict, int]]:
    content = file.pop("content")
    try:
        if content is None:
            raise CorruptVectorFileError("no content")
        count, width, start = parse_header(content)
        records = list(decode_records(content, start, count, width))
    except CorruptVectorFileError as error:
        yield {**file, "problem": str(error)}, 0
        return
    for record_no, (word, vector) in enumerate(records):
        if wanted is None or word in wanted.value:
            record = {**file, "record_no": record_no, "word": word, "vector": vector}
            yield record, len(word) + vector.nbytes


def decode_records(
    content: bytes, start: int, count: int, width: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield ``count`` records from offset ``start``. Vectors are zero-copy views of ``content``."""
    for record_no in range(count):
        space_pos = content.find(b" ", start)
        end = space_pos + 1 + width * FLOAT.itemsize
        if space_pos < 0 or end > len(content):
            raise CorruptVectorFileError(f"ends after {record_no} of {count} records")
        try:
            word = content[start:space_pos].lstrip(b"\n").decode()
        except UnicodeDecodeError as error:
            raise CorruptVectorFileError(
                f"the word of record {record_no} is not UTF-8"
            ) from error
        yield word, np.frombuffer(content, FLOAT, width, space_pos + 1)
        start = end
