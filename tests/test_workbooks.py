"""Tests for reading and storing workbooks. The corrupt files are synthetic."""

import random

import pytest
from starsift.plans import uploads
from starsift.sources.tables import read_table
from tests import files, plain
from tests.support import assert_same_rows, records, to_tuples


def load_all_sheets(data_dir: str) -> list[tuple]:
    return [
        (upload["workbook_id"], sheet_no, rows)
        for upload in records(data_dir, "workbooks")
        for sheet_no, rows in plain.parse_sheets(upload["content"]).items()
    ]


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_xlsx_scan(spark, data_dir):
    expected = [
        (
            workbook_id,
            sheet_no,
            row_no,
            col_ref,
            rows[0][1].get(col_ref, col_ref),
            value,
        )
        for workbook_id, sheet_no, rows in load_all_sheets(data_dir)
        for row_no, cells in rows
        for col_ref, value in cells.items()
    ]
    assert_same_rows(uploads.xlsx_scan(spark, data_dir), expected)


def test_union_sheets(spark, data_dir):
    expected = [
        (workbook_id, sheet_no, *row)
        for workbook_id, sheet_no, rows in load_all_sheets(data_dir)
        for row in plain.select_named_columns(rows, [*files.HEADER, "trip_type"])
    ]
    assert_same_rows(uploads.union_sheets(spark, data_dir), expected)


def test_validate_workbooks(spark, data_dir):
    expected = []
    for upload in records(data_dir, "workbooks"):
        sheet = plain.parse_sheets(upload["content"]).get(1)
        has_columns = sheet and set(files.HEADER) <= set(sheet[0][1].values())
        status = (
            "unreadable"
            if sheet is None
            else "ok" if has_columns else "missing_columns"
        )
        rows = plain.select_named_columns(sheet or [])
        complete_rows = [row for row in rows if None not in row]
        n_invalid_ratings = sum(
            row[4] not in plain.VALID_RATINGS for row in complete_rows
        )
        counts = len(rows), len(rows) - len(complete_rows), n_invalid_ratings
        expected.append((upload["workbook_id"], status, *counts))
    assert_same_rows(uploads.validate_workbooks(spark, data_dir), expected)


def find_unreadable_workbook_ids(data_dir: str) -> list[tuple]:
    workbooks = records(data_dir, "workbooks")
    return [
        (row["workbook_id"],)
        for row in workbooks
        if 1 not in plain.parse_sheets(row["content"])
    ]


def load_current_rows(data_dir: str) -> list[tuple]:
    latest = {}
    workbooks = sorted(
        records(data_dir, "workbooks"), key=lambda u: (u["uploaded_at"], *u.values())
    )
    for upload in workbooks:
        sheet = plain.parse_sheets(upload["content"]).get(1)
        if sheet is not None:
            latest[upload["file_name"]] = upload[
                "workbook_id"
            ], plain.select_named_columns(sheet)
    return [
        (file_name, row[0], workbook_id, *row[1:])
        for file_name, (workbook_id, rows) in latest.items()
        for row in rows
    ]


def test_upsert(spark, data_dir):
    assert_same_rows(
        uploads.upsert_workbook_reviews(spark, data_dir), load_current_rows(data_dir)
    )
