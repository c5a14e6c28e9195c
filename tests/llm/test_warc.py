"""Tests for writing and reading WARC archives. All pages and corrupt data are synthetic."""

import datetime
import gzip
import io
import random
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from starsift.llm import queries, warc
from starsift.llm.warc_members import GZIP_MAGIC, read_members_in_range
from tests.llm import brute_force
from tests.llm.corpora import prose, write_tables
from tests.support import assert_same_rows, create_df, records, to_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://a.example/\r\nWARC-Type: revisit\r\n\r\n", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (4, "http://é.example/ 🙂 \x85", "\0é🙂"),
    (-(2**63), "http://b.example", "\0é🙂"),
    (2**63 - 1, "http://c.example", prose(0, 200_000)),
    (None, "http://d.example", "\0é🙂"),
    (None, None, "only without an id"),
    (None, None, "only without an id"),
    (5, "http://e.example", "twice"),
    (5, "http://e.example", "twice"),
    (5, "http://f.example", "another page under one id"),
    (0, "http://g.example", "twice"),
]


def build_gzip_member(
    block: bytes, compression_level: int = 6, fields: str = "WARC-Type: resource\r\n"
) -> bytes:
    header = f"WARC/1.0\r\n{fields}content-length:  {len(block)}\r\n\r\n"
    return gzip.compress(
        header.encode() + block + b"\r\n\r\n", compression_level, mtime=0
    )


def read_members_by_range(content: bytes, range_bytes: int) -> list:
    file = io.BytesIO(content)
    starts = range(0, len(content), range_bytes)
    return [
        member
        for start in starts
        for member in read_members_in_range(
            file, len(content), start, start + range_bytes
        )
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 50, 10**6])
def test_each_record_is_read_exactly_once_across_byte_ranges(size):
    blocks = [
        b"",
        GZIP_MAGIC * 20,
        gzip.compress(b"WARC/1.0\r\n\r\n"),
        prose(1, 40).encode(),
    ]
    content = b"".join(
        build_gzip_member(block, level) for block in blocks for level in (0, 9)
    )
    expected = sorted(blocks * 2, key=blocks.index)
    assert [member.block for member in read_members_by_range(content, size)] == expected


@pytest.mark.parametrize("size", [777, 20_000, 70_000])
def test_nested_archive_records_are_not_read_as_top_level_records(size):
    rng = random.Random(size)
    nested_archive = b"".join(build_gzip_member(rng.randbytes(900)) for _ in range(200))
    blocks = [
        b"first",
        rng.randbytes(150_000),
        nested_archive,
        build_gzip_member(b"alone"),
        b"last",
        nested_archive[:5000],
    ]
    content = b"".join(build_gzip_member(block, 0) for block in blocks)
    assert [member.block for member in read_members_by_range(content, size)] == blocks


@settings(deadline=None, database=None, max_examples=60)
@given(st.integers(0, 10**6), st.integers(500, 90_000))
def test_corrupt_records_do_not_affect_valid_records_at_any_range_size(
    seed, range_bytes
):
    rng = random.Random(seed)
    blocks = [rng.randbytes(rng.choice([10, 3000, 40_000])) for _ in range(14)]
    members = [build_gzip_member(block) for block in blocks]
    corrupt_indices = rng.sample(range(14), 3)
    members[corrupt_indices[0]] = members[corrupt_indices[0]][:-9]
    members[corrupt_indices[1]] = members[corrupt_indices[1]][:-8] + bytes(8)
    members[corrupt_indices[2]] = gzip.compress(b"no record")
    content = b"".join(members)
    actual = read_members_by_range(content, range_bytes)
    assert actual == read_members_by_range(content, len(content))
    valid_blocks = [block for i, block in enumerate(blocks) if i not in corrupt_indices]
    assert [m.block for m in actual if m.header] == valid_blocks
    assert [0, *(m.end for m in actual)] == [*(m.offset for m in actual), len(content)]


def test_reads_third_party_files_and_reports_corruption(spark, tmp_path):
    fields = "warc-type: response\r\nContent-Type: Application/HTTP\r\nWARC-Target-URI: x:y\r\n"
    valid_bytes = build_gzip_member(b"a\r\n\r\nb") + build_gzip_member(
        b"HTTP/1.0 200 OK\r\n\r\nc\r\n\r\nd", fields=fields
    )
    (tmp_path / "a b%.warc.gz").write_bytes(
        valid_bytes + b"junk" + build_gzip_member(b"e")
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = warc.read_records(
        spark, str(tmp_path), range_bytes=40, keep_damage=True
    )
    assert to_tuples(
        records_df.orderBy("offset").select("record_type", "url", "payload")
    ) == [
        ("resource", None, b"a\r\n\r\nb"),
        ("response", "x:y", b"c\r\n\r\nd"),
        (None, None, None),
        ("resource", None, b"e"),
    ]
    with pytest.raises(
        PythonException, match=f"bytes {len(valid_bytes)} to {len(valid_bytes) + 4} of"
    ):
        warc.read_records(spark, str(tmp_path)).collect()


def test_pages_round_trip_across_multiple_files_and_byte_ranges(
    spark, tmp_path, many_tasks
):
    pages = [(i, f"http://x.example/{i}", prose(i % 3 and i, 300)) for i in range(300)]
    warc.write_pages(
        create_df(spark, pages, PAGES_SCHEMA).coalesce(2),
        str(tmp_path / "w"),
        file_bytes=50_000,
    )
    sizes = [file.stat().st_size for file in (tmp_path / "w").glob("part-*.warc.gz")]
    assert len(sizes) > 5 and max(sizes) < 53_000
    resolved_df = warc.resolve_revisits(
        warc.read_records(spark, str(tmp_path / "w"), range_bytes=999)
    )
    assert_same_rows(
        resolved_df.select("page_id", "url", col("payload").cast("string")), pages
    )


def test_output_is_standard_warc_readable_with_gzip(spark, tmp_path):
    pages_df = create_df(
        spark,
        [(1, "http://a.example", "é"), (2, "http://b.example", "é")],
        PAGES_SCHEMA,
    )
    captured_at = datetime.datetime(2024, 5, 6, 7, 8, 9, tzinfo=datetime.timezone.utc)
    warc.write_pages(pages_df.coalesce(1), str(tmp_path / "w"), captured_at=captured_at)
    records_by_type = {}
    with gzip.open(tmp_path / "w" / "part-000000.warc.gz") as file:
        while file.readline() == b"WARC/1.1\r\n":
            fields = dict(
                line.decode()[:-2].split(": ") for line in iter(file.readline, b"\r\n")
            )
            records_by_type[fields["WARC-Type"]] = fields, file.read(
                int(fields["Content-Length"])
            )
            assert file.read(4) == b"\r\n\r\n"
    (response, block), (revisit, http_headers) = (
        records_by_type["response"],
        records_by_type["revisit"],
    )
    assert block == http_headers + "é".encode() and http_headers.endswith(
        b"Content-Length: 2\r\n\r\n"
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert uuid.UUID(response["WARC-Record-ID"].strip("<>")).version == 3
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]
    assert revisit["WARC-Refers-To-Target-URI"] == "http://b.example"
    assert (
        response["WARC-Date"] == "2024-05-06T07:08:09Z"
        and "WARC-Profile" not in response
    )


def test_ignores_files_from_uncommitted_task_attempts(spark, tmp_path, monkeypatch):
    def run_twice(files_df, name):
        files_df.collect()
        return original_scratch_table(files_df, name)

    original_scratch_table = warc.scratch_table
    monkeypatch.setattr(warc, "scratch_table", run_twice)
    warc.write_pages(
        create_df(spark, [(1, "u", "a"), (2, "u", "b")], PAGES_SCHEMA),
        str(tmp_path / "w"),
    )
    assert list((tmp_path / "w").glob("_draft-*"))
    assert_same_rows(
        warc.read_records(spark, str(tmp_path / "w")).select("page_id"), [(1,), (2,)]
    )


@pytest.mark.parametrize(
    ("pages", "least"), [(EDGE_CASE_PAGES, 0), (EDGE_CASE_PAGES, 6), ([], 0)]
)
def test_edge_case_pages_match_brute_force(spark, tmp_path, pages, least):
    data_dir = write_tables(tmp_path, clashing=True, pages=pages)
    result_df = queries.archive_round_trip(spark, data_dir, min_revisit_bytes=least)
    assert result_df.schema.simpleString() == (
        "struct<page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
        "refers_to:bigint>"
    )
    assert_same_rows(result_df, brute_force.build_warc_records(pages, least))


def test_archive_round_trip_query_matches_brute_force(spark, medium_dir):
    pages = [tuple(row.values()) for row in records(medium_dir, "pages")]
    assert_same_rows(
        queries.archive_round_trip(spark, medium_dir),
        brute_force.build_warc_records(pages),
    )
