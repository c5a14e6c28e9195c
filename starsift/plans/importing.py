"""Ingest raw files into the input tables of a new data directory.

Each ``path`` may be a file, a directory or a glob. Existing tables are never overwritten.
"""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct

from starsift.operators.lookup import broadcast_if_small
from starsift.operators.ordering import add_row_numbers
from starsift.sources.default_lists import english_stop_words
from starsift.sources.list_files import read_list_entries, read_split_rules
from starsift.sources.tables import REVIEW_COLUMNS, SCHEMAS, table_path
from starsift.sources.vector_ranges import read_vector_paths
from starsift.sources.workbooks import named_columns, read_sheets
from starsift.storage import checkpoint, store

LIST_KINDS = ("base", "additional", "allowed", "numbers", "split")


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(path)
        .withColumnRenamed("path", "file_name")
    )


def import_workbooks(spark: SparkSession, path: str, data_dir: str) -> None:
    """Import XLSX files into ``workbooks``, and the rows of their first sheets into ``reviews``.

    Both tables get sequential ids from 1, ordered by file modification time and then file name.
    """
    files = _read_binary_files(spark, path).withColumnRenamed(
        "modificationTime", "uploaded_at"
    )
    order = ["uploaded_at", "file_name"]
    workbook_ids = add_row_numbers(files.select(order), order, "workbook_id").drop(
        "uploaded_at"
    )
    workbooks = files.join(broadcast_if_small(workbook_ids), "file_name").select(
        "workbook_id", "file_name", "uploaded_at", "content"
    )
    stored_workbooks = store(workbooks, table_path(data_dir, "workbooks"))
    rows = checkpoint(
        named_columns(read_sheets(stored_workbooks, sheet=1), REVIEW_COLUMNS)
    )
    reviews = add_row_numbers(
        rows, ["uploaded_at", "file_name", "row_no"], "review_id"
    ).select("review_id", *REVIEW_COLUMNS, col("uploaded_at").alias("loaded_at"))
    store(reviews, table_path(data_dir, "reviews"))


def import_lists(spark: SparkSession, paths: Mapping[str, str], data_dir: str) -> None:
    """Import the CSV files of each kind into ``list_files``, ``word_lists`` and ``split_rules``.

    The ``base`` list defaults to the English stop words; all other lists default to empty.
    """
    tables = [
        _read_binary_files(spark, path).select(
            "file_name", lit(kind).alias("kind"), "content"
        )
        for kind, path in paths.items()
    ]
    empty_df = spark.createDataFrame([], SCHEMAS["list_files"]).limit(0)
    files = store(
        reduce(DataFrame.union, tables, empty_df), table_path(data_dir, "list_files")
    )

    word_lists = read_list_entries(files).select(col("kind").alias("list_name"), "word")
    if "base" not in paths:
        stop_words = english_stop_words()
        default_list = pa.table(
            {"list_name": ["base"] * len(stop_words), "word": stop_words}
        )
        word_lists = word_lists.union(spark.createDataFrame(default_list))
    store(word_lists.coalesce(1), table_path(data_dir, "word_lists"))

    rules = add_row_numbers(
        read_split_rules(files), ["file_name", "rule_no"], "overall_no", start=0
    )
    split_rules = rules.select(col("overall_no").alias("rule_no"), "word1", "word2")
    store(split_rules, table_path(data_dir, "split_rules"))


def import_vectors(spark: SparkSession, path: str, data_dir: str) -> None:
    """Import binary vector files of any size into ``word_vectors``.

    Duplicate words keep their first record, ordered by path and record number.
    """
    first_vector = min_by("vector", struct("path", "record_no")).alias("vector")
    vectors = read_vector_paths(spark, path).groupBy("word").agg(first_vector)
    store(vectors, table_path(data_dir, "word_vectors"))
