"""Tests for extracting pages from WARC archives. All responses and corrupt data are synthetic."""

import gzip
import zlib

import pytest

from starsift.llm import warc, warc_pages
from starsift.llm.warc_pages import read_pages
from tests.llm.test_warc import EDGE_CASE_PAGES, PAGES_SCHEMA, build_gzip_member
from tests.support import assert_same_rows, create_df

TEXT = "<p>café – 5 €</p>"
UTF8_BODY = TEXT.encode()
GZIPPED_BODY = gzip.compress(UTF8_BODY)
HTML_WITH_META_CHARSET = "<META Charset='Shift_JIS'>日本語"


def chunked(body: bytes) -> bytes:
    chunks = [body[offset : offset + 11] for offset in range(0, len(body), 11)]
    return b"".join(
        b"%X;note=1\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def record(
    url: str,
    http_headers: str,
    body: bytes,
    record_type: str = "response",
    more: str = "",
) -> bytes:
    fields = f"WARC-Type: {record_type}\r\nWARC-Record-ID: <id:{url}>\r\nWARC-Target-URI: {url}\r\n{more}"
    response_head = "\r\n".join(
        ["HTTP/1.1 200 OK", *filter(None, http_headers.split("|")), "", ""]
    )
    fields += "Content-Type: application/http\r\n"
    return build_gzip_member(response_head.encode("latin-1") + body, fields=fields)


RESPONSES = {
    "plain": ("Server: caf\xe9", UTF8_BODY, TEXT),
    "invalid": ("Content-Type: text/html", b"a\xffb", "a�b"),
    "chunks": ("transfer-encoding: Chunked", chunked(UTF8_BODY), TEXT),
    "both": (
        "Transfer-Encoding: chunked|Content-Encoding: gzip",
        chunked(GZIPPED_BODY),
        TEXT,
    ),
    "deflate": ("Content-Encoding: deflate", zlib.compress(UTF8_BODY), TEXT),
    "bare": ("Content-Encoding: deflate", zlib.compress(UTF8_BODY)[2:-4], TEXT),
    "empty": ("Content-Encoding: gzip", b"", ""),
    "western": (
        'Content-Type: text/html; charset="ISO-8859-1"',
        TEXT.encode("cp1252"),
        TEXT,
    ),
    "declared": (
        "Content-Type: text/html",
        HTML_WITH_META_CHARSET.encode("shift_jis"),
        HTML_WITH_META_CHARSET,
    ),
    "overruled": (
        "Content-Type: text/html;charset=UTF-8",
        HTML_WITH_META_CHARSET.encode(),
        HTML_WITH_META_CHARSET,
    ),
    "unknown": ("Content-Type: text/html; charset=hex", UTF8_BODY, TEXT),
    "cut-chunks": ("Transfer-Encoding: chunked", chunked(UTF8_BODY)[:20], None),
    "huge-chunk": ("Transfer-Encoding: chunked", b"F" * 40 + b"\r\nab", None),
    "cut-gzip": ("Content-Encoding: gzip", GZIPPED_BODY[:-9], None),
    "no-gzip": ("Content-Encoding: gzip", UTF8_BODY, None),
    "unsupported": ("Content-Encoding: br", UTF8_BODY, None),
}


def test_responses_are_decompressed_and_decoded(spark, tmp_path):
    members = [
        record(url, http_headers, body)
        for url, (http_headers, body, _) in RESPONSES.items()
    ]
    members += [
        record("image", "Content-Type: image/png", b"\x89PNG"),
        build_gzip_member(b"a resource"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    pages = read_pages(spark, str(tmp_path), range_bytes=500).collect()
    assert {page.url: page.html for page in pages} == {
        url: response[-1] for url, response in RESPONSES.items()
    }
    assert all(bool(page.problem) == (page.html is None) for page in pages)
    assert {page.status for page in pages} == {200}
    assert len({page.page_id for page in pages}) == len(RESPONSES)


@pytest.mark.parametrize("salted", [False, True])
def test_resolves_revisits_by_record_id_or_payload_digest(
    spark, tmp_path, request, salted
):
    if salted:
        request.getfixturevalue("no_broadcasts")
    format_digest = "WARC-Payload-Digest: sha1:{}\r\n".format
    first_response = record(
        "first", "Content-Encoding: gzip", GZIPPED_BODY, more=format_digest("A")
    )
    (tmp_path / "1.warc.gz").write_bytes(
        first_response + record("other", "", b"b", more=format_digest("B"))
    )
    revisits = {
        "by-id": "WARC-Refers-To: <id:first>\r\n" + format_digest("B"),
        "by-digest": format_digest("A"),
        "lost": format_digest("C"),
        "nameless": "",
    }
    members = (
        record(url, "", b"", "revisit", extra_fields)
        for url, extra_fields in revisits.items()
    )
    (tmp_path / "2.warc.gz").write_bytes(b"".join(members))
    expected = [(url, TEXT, None) for url in ("first", "by-id", "by-digest")]
    expected += [
        (url, None, "the revisited response is missing") for url in ("lost", "nameless")
    ]
    result_df = read_pages(spark, str(tmp_path)).select("url", "html", "problem")
    assert_same_rows(result_df, [*expected, ("other", "b", None)])


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["awkward", "empty"])
def test_pages_round_trip(spark, tmp_path, pages):
    pages = [page for page in pages if page[0] is not None]
    warc.write_pages(create_df(spark, pages, PAGES_SCHEMA), str(tmp_path / "w"))
    result_df = read_pages(spark, str(tmp_path / "w")).select("page_id", "html")
    assert_same_rows(result_df, [(page_id, html or "") for page_id, _, html in pages])


def test_reports_body_exceeding_decompressed_size_limit(monkeypatch):
    monkeypatch.setattr(warc_pages, "MAX_INFLATED_BYTES", 1000)
    html, error = warc_pages._decode_body(gzip.compress(bytes(5000)), "gzip", "utf-8")
    assert html is None and "inflates too far" in error
