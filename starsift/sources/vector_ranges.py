"""Read word-vector files of any size from a file system, parallelized across byte ranges.

The format has no sync markers, and vector bytes can match the space delimiter after a word, so a
task cannot locate its first record on its own. Instead, a first pass lists each range's few
candidate start offsets and their end offsets. Chaining the candidates from the header onwards
resolves the actual record boundaries, and a second pass decodes the ranges.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from starsift.sources.batches import decode_rows
from starsift.sources.task_files import locate
from starsift.sources.vector_files import (
    FLOAT,
    CorruptVectorFileError,
    decode_records,
    parse_header,
)

RANGE_BYTES = 32 << 20
MAX_WORD_BYTES = 4096

_RANGE_SCHEMA = "path string, start bigint, stop bigint, width int"
_CANDIDATE_SCHEMA = f"{_RANGE_SCHEMA}, first bigint, n_in_file bigint, entry bigint, exit bigint, n_records bigint"
_PLAN_SCHEMA = f"{_RANGE_SCHEMA}, first_record bigint, n_records bigint"


def read_vector_paths(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the matching files into rows of ``path``, ``record_no``, ``word`` and ``vector``.

    The job fails on a corrupt file or a word longer than ``MAX_WORD_BYTES``.
    """
    file_sizes = spark.read.format("binaryFile").load(path).select("path", "length")
    start_offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = file_sizes.select("path", explode(start_offsets).alias("start"))
    ranges = ranges.withColumn("stop", col("start") + range_bytes)
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        ranges.count() * range_bytes // RANGE_BYTES,
    )
    candidates = decode_rows(
        ranges.repartition(n_tasks), _scan_boundary_candidates, _CANDIDATE_SCHEMA
    )
    plans = candidates.groupBy("path").applyInPandas(
        _resolve_record_boundaries, _PLAN_SCHEMA
    )
    schema = "path string, record_no bigint, word string, vector array<float>"
    return decode_rows(plans.repartition(n_tasks), _decode_range, schema)


def _read(path: str, start: int, stop: int) -> bytes:
    fs, file_path = locate(path)
    with fs.open_input_file(file_path) as file:
        return file.read_at(stop - start, start)


def _scan_boundary_candidates(span: dict) -> Iterator[tuple[dict, int]]:
    """Yield each candidate start offset in a byte range, with its end offset and record count."""
    count, width, header_end = parse_header(_read(span["path"], 0, MAX_WORD_BYTES))
    suffix_bytes = 1 + width * FLOAT.itemsize
    base = max(0, span["start"] - suffix_bytes)
    content = _read(span["path"], base, span["stop"] + MAX_WORD_BYTES + suffix_bytes)
    window = content[: suffix_bytes + MAX_WORD_BYTES]
    start_offsets = {
        base + i + suffix_bytes for i, byte in enumerate(window) if byte == ord(" ")
    }

    # Scans from different offsets converge quickly, so memoize the result at each offset.
    scan_cache: dict[int, tuple[int, int]] = {}
    for start_offset in sorted(start_offsets | {header_end}):
        offset, visited = start_offset, []
        while span["start"] <= offset < span["stop"] and offset not in scan_cache:
            space_pos = content.find(
                b" ", offset - base, offset - base + MAX_WORD_BYTES
            )
            if space_pos < 0 or space_pos + suffix_bytes > len(content):
                break
            visited.append(offset)
            offset = base + space_pos + suffix_bytes
        end, n_records = scan_cache.get(offset, (offset, 0))
        for offset in reversed(visited):
            n_records += 1
            scan_cache[offset] = end, n_records
        candidate = {
            "n_in_file": count,
            "entry": start_offset,
            "exit": end,
            "n_records": n_records,
        }
        if start_offset == header_end or n_records:
            yield {**span, "width": width, "first": header_end, **candidate}, 0


def _resolve_record_boundaries(routes: pd.DataFrame) -> pd.DataFrame:
    """Chain one file's boundary candidates from its header to build a read plan for each range."""
    path, width, offset, count = routes.iloc[0][["path", "width", "first", "n_in_file"]]
    candidates_by_offset = {
        row.entry: row for row in routes.itertuples() if row.n_records
    }
    plans, n_planned = [], 0
    while n_planned < count:
        if offset not in candidates_by_offset:
            raise CorruptVectorFileError(
                f"{path} ends after {n_planned} of {count} records"
            )
        row = candidates_by_offset[offset]
        plans.append(
            (
                path,
                offset,
                row.exit,
                width,
                n_planned,
                min(row.n_records, count - n_planned),
            )
        )
        offset = row.exit
        n_planned = n_planned + row.n_records
    return pd.DataFrame(plans)


def _decode_range(plan: dict) -> Iterator[tuple[dict, int]]:
    content = _read(plan["path"], plan["start"], plan["stop"])
    records = decode_records(content, 0, plan["n_records"], plan["width"])
    for record_no, (word, vector) in enumerate(records, plan["first_record"]):
        record = {
            "path": plan["path"],
            "record_no": record_no,
            "word": word,
            "vector": vector,
        }
        yield record, len(word) + vector.nbytes
