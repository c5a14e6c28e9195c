"""Jobs that read uploaded workbooks.

Jobs that accept ``letters`` also read headerless sheets; see ``ingest_headerless_sheets``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    count,
    count_if,
    forall,
    inline,
    lit,
    size,
    when,
)

from starsift.functions.ratings import parse_rating
from starsift.operators.arrivals import NUM_ARRIVAL_PERIODS, arrival_period_index
from starsift.operators.review_store import FIRST_COLUMNS, FIRST_SHEET, ReviewStore
from starsift.sources.tables import REVIEW_COLUMNS, read_repartitioned, read_table
from starsift.sources.workbooks import cell_named, named_columns, read_sheets
from starsift.storage import resolve_output_dir


def _read_sheet_rows(
    spark: SparkSession, data_dir: str, sheet: int | None = None
) -> DataFrame:
    workbooks = read_repartitioned(spark, data_dir, "workbooks")
    return read_sheets(workbooks.select("workbook_id", "content"), sheet)


def xlsx_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty cell of every readable sheet, with its column letters and header name.

    The header row is included, and a column without a header is named by its letters. Values are
    the raw stored text, so dates remain serial numbers and formulas return their cached result.
    """
    return _read_sheet_rows(spark, data_dir).select(
        "workbook_id", "sheet", "row_no", inline("cells")
    )


def union_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all sheets of all workbooks by header name, filling missing columns with null."""
    return named_columns(
        _read_sheet_rows(spark, data_dir), [*REVIEW_COLUMNS, "trip_type"]
    )


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload is readable and has the review columns, and count its rows.

    ``status`` is ``unreadable``, ``missing_columns`` or ``ok``. A row is incomplete if any of the
    five required cells is missing; only complete rows are checked for a valid rating.
    """
    is_header = col("is_header")
    is_complete = (
        size(array_except(lit(list(REVIEW_COLUMNS)), col("cells.column_name"))) == 0
    )
    has_invalid_rating = parse_rating(cell_named("rating")).isNull()
    status = (
        when(count("problem") > 0, "unreadable")
        .when(bool_or(is_header & is_complete), "ok")
        .otherwise("missing_columns")
    )
    return (
        _read_sheet_rows(spark, data_dir, sheet=1)
        .groupBy("workbook_id")
        .agg(
            status.alias("status"),
            count_if(~is_header).alias("n_rows"),
            count_if(~is_header & ~is_complete).alias("n_incomplete"),
            count_if(~is_header & is_complete & has_invalid_rating).alias(
                "n_bad_rating"
            ),
        )
    )


def ingest_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheets: Sequence[int] | None = FIRST_SHEET,
) -> DataFrame:
    """Ingest the selected sheets of every upload into a review table, and quarantine corrupt ones.

    ``sheets=None`` selects all sheets. Reruns with the same ``output_dir`` read only new uploads.
    """
    review_store = ReviewStore(
        spark, resolve_output_dir(spark, output_dir, "ingest_workbooks"), sheets
    )
    review_store.append(read_repartitioned(spark, data_dir, "workbooks"))
    return review_store.reviews().drop("file_name")


def ingest_headerless_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    letters: Sequence[str | None] = FIRST_COLUMNS,
    sheets: Sequence[int] | None = None,
) -> DataFrame:
    """Ingest all sheets into one review table, including those without a header row.

    ``has_header`` is true if a sheet's first stored row has any of the five exact review column
    names. Other sheets are read from the first row, with ``letters`` giving the hotel, title, text,
    rating and date columns. A row is ``usable`` if it has all five and a valid rating; unusable rows
    are retained. Corrupt sheets and files are quarantined with the error reason. Reruns with the
    same ``output_dir`` read only new uploads.
    """
    folder = resolve_output_dir(spark, output_dir, "ingest_headerless_sheets")
    review_store = ReviewStore(spark, folder, sheets, letters)
    review_store.append(read_repartitioned(spark, data_dir, "workbooks"))
    is_complete = forall(array(*REVIEW_COLUMNS), lambda cell: cell.isNotNull())
    is_usable = is_complete & parse_rating(col("rating")).isNotNull()
    return review_store.reviews().drop("file_name").withColumn("usable", is_usable)


def upsert_workbook_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_ARRIVAL_PERIODS,
    letters: Sequence[str | None] | None = None,
) -> DataFrame:
    """Upsert uploads in batches into a table that holds each file's latest readable version.

    A newer upload, even an empty one, replaces all rows for its file name; ties are broken by
    highest id. Unreadable uploads and late-arriving older versions leave the table unchanged.
    """
    folder = resolve_output_dir(spark, output_dir, "upsert_workbook_reviews")
    review_store = ReviewStore(spark, folder, letters=letters)
    workbooks = read_repartitioned(spark, data_dir, "workbooks")
    arrival_period = arrival_period_index(
        read_table(spark, data_dir, "workbooks"), "uploaded_at", batches
    )
    for batch_index in range(batches):
        review_store.merge(workbooks.filter(arrival_period == batch_index))
    return review_store.reviews().select(
        "file_name", "row_no", "workbook_id", *REVIEW_COLUMNS
    )
