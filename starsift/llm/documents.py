"""Column expressions and joins shared by all document operators."""

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from starsift.operators.lookup import broadcast_if_small


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case only A to Z, using ``lower`` as a fast path for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and the text hash.

    It distinguishes documents with null or non-unique ids. Duplicate rows share the same key.
    """
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join ``findings``, a materialised table with at most one row per ``row_key``."""
    finding_cols = findings.drop("row_key").columns
    return _join_on_row_key(
        docs.drop(*finding_cols), broadcast_if_small(findings), "left"
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``row_key`` with ``excluded``, a materialised or checkpointed table."""
    return _join_on_row_key(
        docs, broadcast_if_small(excluded.select("row_key")), "left_anti"
    )


def _join_on_row_key(docs: DataFrame, table: DataFrame, how: str) -> DataFrame:
    key = (
        f"key_{uuid.uuid4().hex}"
        if "row_key" in map(str.lower, docs.columns)
        else "row_key"
    )
    keyed = docs.withColumn(key, row_key())
    return keyed.join(table.withColumnRenamed("row_key", key), key, how).drop(key)
