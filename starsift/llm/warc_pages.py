"""Read WARC archives from any crawler into a DataFrame of pages.

Crawlers store raw responses, which may be chunked, compressed or in a legacy charset. Spark parses
the HTTP headers and decodes plain UTF-8 natively; only the other bodies go through a Python UDF.
"""

import codecs
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring,
    when,
    xxhash64,
)

from starsift.llm.warc import header_field, read_records, resolve_revisits

# Guard against decompression bombs: kilobytes can expand to gigabytes and exhaust task memory.
MAX_INFLATED_BYTES = 256 << 20

_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)[^\r\n]*\r\n")
_SURROGATE = re.compile(r"[\ud800-\udfff]")
_CHARSET = r"""charset\s*=\s*["']?([\w.:-]+)"""
# The HTML standard requires the charset declaration to appear within this many leading bytes.
_DECLARATION_BYTES = 1024
# Browsers decode these charsets as their superset, Windows-1252.
_WESTERN_CODECS = ("ascii", "iso8859-1")


def read_pages(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> DataFrame:
    """Read the ``page_id``, ``url``, ``status`` and ``html`` of each HTML response and revisit.

    A response is treated as HTML unless it declares another content type. A missing page id
    defaults to a hash of the record's path and offset. Invalid characters become U+FFFD, and
    unknown charsets fall back to UTF-8. If a body cannot be decoded, or a revisit's response is
    missing from the archives, ``html`` is null and ``problem`` holds the error message.
    """
    records = read_records(spark, path, range_bytes)
    is_response, is_revisit = (
        col("record_type") == kind for kind in ("response", "revisit")
    )
    is_html = coalesce(_http_field("Content-Type").contains("html"), lit(True))
    status = regexp_extract("http_header", r"^HTTP/\S+ (\d{3})", 1).try_cast("int")
    pages = records.filter((is_response | is_revisit) & is_html).select(
        coalesce("page_id", xxhash64("path", "offset")).alias("page_id"),
        "url",
        status.alias("status"),
        when(is_response, _extract_body()).alias("body"),
        *("record_type", "record_id", "refers_to_id", "stated_digest"),
    )
    error_message = when(col("body").isNull(), "the revisited response is missing")
    return resolve_revisits(pages, ["body"]).select(
        "page_id",
        "url",
        "status",
        "body.html",
        error_message.otherwise(col("body.problem")).alias("problem"),
    )


def _http_field(name: str) -> Column:
    return lower(header_field(name, "http_header"))


def _extract_body() -> Column:
    """Decode a response payload into a struct of ``html`` and ``problem`` (the error, if any)."""
    payload = col("payload")
    prefix = F.decode(substring(payload, 1, _DECLARATION_BYTES), "ISO-8859-1")
    header_charsets = regexp_extract_all(_http_field("Content-Type"), lit(_CHARSET))
    meta_charsets = regexp_extract_all(lower(prefix), lit(f"<meta[^>]*{_CHARSET}"))
    charset = coalesce(get(header_charsets, 0), get(meta_charsets, 0), lit("utf-8"))
    codings = concat_ws(
        ",", _http_field("Content-Encoding"), _http_field("Transfer-Encoding")
    )
    is_plain = (codings == "") & (charset == "utf-8")

    @arrow_udf("html string, problem string")
    def decode(bodies: pa.Array, encodings: pa.Array, charsets: pa.Array) -> pa.Array:
        rows = map(
            _decode_body,
            bodies.to_pylist(),
            encodings.to_pylist(),
            charsets.to_pylist(),
        )
        return pa.array(
            list(rows), pa.struct({"html": pa.string(), "problem": pa.string()})
        )

    html = make_valid_utf8(payload.cast("string")).alias("html")
    plain = struct(html, lit(None).cast("string").alias("problem"))
    return when(is_plain, plain).otherwise(
        decode(when(~is_plain, payload), codings, charset)
    )


def _decode_body(
    body: bytes | None, codings: str, charset: str
) -> tuple[str | None, str | None]:
    if body is None:
        return None, None
    try:
        for coding in reversed(codings.replace(",", " ").split()) if body else ():
            body = _decompress_body(body, coding)
    except (ValueError, zlib.error) as error:
        return None, str(error)
    try:
        codec = codecs.lookup(charset).name
        text = body.decode("cp1252" if codec in _WESTERN_CODECS else codec, "replace")
        return _SURROGATE.sub("\ufffd", text), None
    except (LookupError, UnicodeError):
        return body.decode(errors="replace"), None


def _decompress_body(body: bytes, coding: str) -> bytes:
    if coding == "identity":
        return body
    if coding == "chunked":
        return _dechunk_body(body)
    if coding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"the coding {coding} is not supported")
    # Many servers send raw deflate without the two-byte zlib header, which is a multiple of 31.
    is_raw_deflate = coding == "deflate" and int.from_bytes(body[:2], "big") % 31 > 0
    decompressor = zlib.decompressobj(
        -zlib.MAX_WBITS if is_raw_deflate else 32 + zlib.MAX_WBITS
    )
    decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
    if not decompressor.eof:
        raise ValueError("the compressed body is cut off or inflates too far")
    return decompressed


def _dechunk_body(body: bytes) -> bytes:
    chunks, end = [], 0
    while (size_line := _CHUNK_SIZE.match(body, end)) and (
        size := int(size_line[1], 16)
    ):
        end = min(size_line.end() + size, len(body))
        chunks.append(body[size_line.end() : end])
    if not size_line:
        raise ValueError("the chunks of the body are cut off or malformed")
    return b"".join(chunks)
