"""Write web pages as WARC 1.1 archives, and read archives of any size in parallel byte ranges.

Each record is a separate gzip member. A read task scans its range for the gzip magic bytes and
accepts a candidate only if it decodes to a WARC header with a block of the declared length. The
task owns every record that starts in its range, even if the record ends past it. No index is
needed, and the output does not depend on the range size.

Spark builds and parses the headers; Python workers only compress and decompress. Each record must
fit in a task's memory.
"""

import datetime
import io
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    decode,
    explode,
    format_string,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    struct,
    substr,
    substring,
    translate,
    unhex,
    when,
    zeroifnull,
)

from starsift.functions.expressions import let
from starsift.llm.documents import text_or_empty
from starsift.llm.warc_members import GZIP_FORMAT, RECORD_END, read_members_in_range
from starsift.operators.lookup import lookup_join
from starsift.sources.batches import decode_rows
from starsift.sources.task_files import locate
from starsift.storage import make_dir, commit_path, publishing, scratch_table

FILE_BYTES = 1 << 30
RANGE_BYTES = 64 << 20
COMPRESSION_LEVEL = 6

_LEAST_RANGE_BYTES = 128 << 10
_RANGES_PER_CORE = 2
_BUFFER_BYTES = 1 << 20
_PAGE_ID = "WARC-Page-ID"
_NO_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets of Spark's conv and of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_MEMBERS = "path string, offset bigint, length bigint, header string, block binary, body_start int"


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of any valid record."""


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new directory of ``.warc.gz`` files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response, and its duplicates as revisits that reference it and have no payload.
    Null ids sort lowest, and rows tied for the largest id are all responses. Null html is written
    as empty, a null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded.
    Other columns are dropped, and empty input produces an empty directory.

    Duplicates are detected by digest, with map-side aggregation. The pages themselves are shuffled
    only if there are too many duplicate digests to broadcast.
    """
    payload = text_or_empty("html").cast("binary")
    url = coalesce("url", lit(_NO_URL))
    for line_break in "\r\n":
        url = replace(url, lit(line_break), lit(f"%{ord(line_break):02X}"))
    page = struct(col("page_id").cast("long").alias("id"), url.alias("url"))
    hashed = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicates = (
        hashed.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup_join(
        hashed, scratch_table(duplicates, "copied-payloads"), "content", "left"
    )
    capture_time = (captured_at or datetime.datetime.now()).astimezone(
        datetime.timezone.utc
    )
    record = _build_page_record(capture_time.strftime("%Y-%m-%dT%H:%M:%SZ"))
    write_records(joined.select(record.alias("record")), path, file_bytes)


def write_records(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write each ``record`` as a gzip member, rolling over once a file reaches ``file_bytes``.

    Each task attempt writes its own hidden files. Only files reported by a successful task are
    committed, so failed or retried tasks cause neither missing nor duplicate records.
    """
    spark = records.sparkSession
    with publishing(spark, path) as staging:
        write = partial(_write_files, make_dir(spark, staging), file_bytes)
        files = scratch_table(
            records.select("record").mapInArrow(write, "name string"), "archives"
        )
        for index, file in enumerate(files.coalesce(1).toLocalIterator()):
            commit_path(
                spark, f"{staging}/{file.name}", f"{staging}/part-{index:06}.warc.gz"
            )


def read_records(
    spark: SparkSession,
    path: str,
    range_bytes: int | None = None,
    keep_damage: bool = False,
) -> DataFrame:
    """Read all records from the ``.gz`` files under ``path``.

    Each row has the record's ``path``, ``offset`` and ``length``. ``header`` is the full WARC
    header; ``record_type``, ``record_id``, ``refers_to_id``, ``stated_digest``, ``url`` and
    ``page_id`` are parsed from it, and are null if absent. The block is split into an optional
    ``http_header`` and the ``payload``.

    Corrupt bytes fail the job unless ``keep_damage`` is set, in which case each corrupt region
    becomes a row with only its location. By default, ranges are at most 64 MiB and are sized to
    keep all cores busy.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz")
    files = reader.load(path, recursiveFileLookup=True).select("path", "length")
    n_bytes, n_files = files.agg(zeroifnull(F.sum("length")), count("*")).first()
    min_tasks = _RANGES_PER_CORE * spark.sparkContext.defaultParallelism
    task_bytes = min(RANGE_BYTES, max(_LEAST_RANGE_BYTES, n_bytes // min_tasks))
    # Use several ranges per task to balance the load across files of different sizes.
    range_bytes = range_bytes or task_bytes // (4 if n_files > 1 else 1)
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(range_bytes))
    ranges = files.withColumn("start", explode(starts)).repartition(
        max(1, n_bytes // task_bytes)
    )
    members = decode_rows(
        ranges, partial(_read_range, range_bytes, keep_damage), _MEMBERS
    )
    is_http = lower(header_field("Content-Type")).startswith("application/http")
    http_header = decode(substring("block", 1, col("body_start")), "ISO-8859-1")
    return members.select(
        "path",
        "offset",
        "length",
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Refers-To").alias("refers_to_id"),
        header_field("WARC-Payload-Digest").alias("stated_digest"),
        header_field("WARC-Target-URI").alias("url"),
        header_field(_PAGE_ID).try_cast("long").alias("page_id"),
        "header",
        when(is_http, http_header).alias("http_header"),
        substr("block", when(is_http, col("body_start")).otherwise(0) + 1).alias(
            "payload"
        ),
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy ``columns`` to each revisit from its response, and add that page's id as ``refers_to``.

    These are null if the response is not in ``records``. A revisit without a ``refers_to_id`` is
    matched on ``stated_digest``, if that column exists. The input is materialised first, so select
    only the columns you need. Revisits of a heavily duplicated page are spread across all tasks,
    avoiding skew.
    """
    records = scratch_table(records, "warc-records")
    if "stated_digest" in records.columns:
        records = _fill_refers_to_by_digest(records)
    target_ids = (
        records.select(col("refers_to_id").alias("record_id")).dropna().distinct()
    )
    originals = records.join(target_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    lookup = originals.select(
        col("record_id").alias("refers_to_id"),
        struct("page_id", *columns).alias("original"),
    )
    joined = lookup_join(
        records, scratch_table(lookup, "warc-originals"), "refers_to_id", "left"
    )
    is_revisit = col("record_type") == "revisit"
    original = col("original")
    resolved = {
        name: when(is_revisit, original[name]).otherwise(col(name)) for name in columns
    }
    refers_to = when(is_revisit, original["page_id"]).alias("refers_to")
    return joined.withColumns(resolved).select(*records.columns, refers_to)


def header_field(name: str, header: str = "header") -> Column:
    """Extract a field from a column of WARC or HTTP headers, returning null if it is absent."""
    values = regexp_extract_all(header, lit(rf"(?i)\n{name}:[ \t]*([^\r]*)"))
    return get(values, 0)


def payload_digest(payload: Column) -> Column:
    """Compute the Base32 SHA-1 digest used in WARC. Ten hex digits encode to eight characters."""

    def hex_to_base32(digits: Column) -> Column:
        groups = [conv(substring(digits, pos, 10), 16, 32) for pos in range(1, 40, 10)]
        return concat(*[lpad(group, 8, "0") for group in groups])

    return translate(let(sha1(payload), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS)


def _fill_refers_to_by_digest(records: DataFrame) -> DataFrame:
    """Fill in a revisit's missing ``refers_to_id`` from a response with the same stated digest."""
    record_type = col("record_type")
    key = "stated_digest"
    is_unresolved = (record_type == "revisit") & col("refers_to_id").isNull()
    unresolved = records.filter(is_unresolved).select(key)
    if unresolved.isEmpty():
        return records
    responses = records.filter(record_type == "response")
    first_ids = responses.groupBy(key).agg(F.min("record_id").alias("first_record_id"))
    lookup = scratch_table(
        first_ids.join(unresolved.distinct(), key, "left_semi"), "warc-digests"
    )
    resolved_id = when(is_unresolved, col("first_record_id")).otherwise(
        col("refers_to_id")
    )
    joined = lookup_join(records, lookup, key, "left")
    return joined.withColumn("refers_to_id", resolved_id).select(records.columns)


def _build_page_record(date: str) -> Column:
    page = col("page")
    original = col("original")
    payload = col("payload")
    is_revisit = original.isNotNull() & ~page["id"].eqNullSafe(original["id"])
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length(payload),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(payload)
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": lit(date),
        "WARC-Target-URI": page["url"],
        _PAGE_ID: page["id"],
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(payload)),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(_build_header("WARC/1.1", fields), http_header, body, lit(RECORD_END))


def _build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Serialise a header and its terminating blank line to bytes, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(page: Column) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference an unwritten response."""
    name = concat_ws(
        " ", F.hex("content"), format_string("%d", page["id"]), page["url"]
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _write_files(
    folder: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, location = locate(folder)
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    members = map(_compress, records)
    for first_member in members:
        name = f"_draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            f"{location}/{name}", None, _BUFFER_BYTES
        ) as file:
            size = file.write(first_member)
            while size < file_bytes and (member := next(members, None)):
                size += file.write(member)
        yield pa.record_batch({"name": [name]})


def _compress(record: pa.Buffer) -> bytes:
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=GZIP_FORMAT)
    return compressor.compress(record) + compressor.flush()


def _read_range(
    range_bytes: int, keep_damage: bool, span: dict
) -> Iterator[tuple[dict, int]]:
    path, start = span["path"], span["start"]
    file_system, location = locate(path)
    with io.BufferedReader(
        file_system.open_input_file(location), _BUFFER_BYTES
    ) as file:
        members = read_members_in_range(
            file, span["length"], start, start + range_bytes
        )
        for offset, end, header, block in members:
            row = {"path": path, "offset": offset, "length": end - offset}
            if header:
                header_end = block.find(RECORD_END)
                row["body_start"] = (
                    len(block) if header_end < 0 else header_end + len(RECORD_END)
                )
                row.update(header=header.decode(errors="replace"), block=block)
            elif not keep_damage:
                raise CorruptArchiveError(
                    f"bytes {offset} to {end} of {path} hold no WARC record"
                )
            yield row, len(block or b"")
