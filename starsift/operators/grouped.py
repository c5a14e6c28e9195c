"""Apply a user-defined pandas function to each group of a DataFrame.

``apply_to_groups`` and ``apply_to_group_batches`` call it once per group, regardless of size, so
each group runs in a single task. If the function can process partial groups, use
``apply_to_slices`` to distribute skewed groups across tasks.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from starsift.operators.lookup import lookup_join
from starsift.operators.ordering import add_row_numbers
from starsift.session import get_shuffle_partitions
from starsift.storage import checkpoint


class GroupSpan(NamedTuple):
    """A slice's start offset within its group, and the group's total row count."""

    start: int
    group_size: int


def apply_to_groups(
    df: DataFrame,
    by: Sequence[str],
    function: Callable[..., pd.DataFrame],
    schema: str,
    arguments: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Call ``function(pdf, **arguments)`` once per group and combine the results."""
    arguments = dict(arguments or {})

    def process_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return function(pdf, **arguments)

    return _repartition_and_group(df, by).applyInPandas(process_group, schema)


def apply_to_group_batches(
    df: DataFrame,
    by: Sequence[str],
    function: Callable[..., Iterator[pd.DataFrame]],
    schema: str,
    arguments: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Call ``function`` once per group with a batch iterator, for groups exceeding task memory."""
    arguments = dict(arguments or {})

    def process_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from function(batches, **arguments)

    return _repartition_and_group(df, by).applyInPandas(process_group, schema)


def apply_to_slices(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    function: Callable[..., pd.DataFrame],
    schema: str,
    arguments: Mapping[str, Any] | None = None,
    *,
    max_rows: int,
) -> DataFrame:
    """Call ``function(pdf, span, **arguments)`` on each group, at most ``max_rows`` at a time.

    Rows are sorted by the ``order`` columns, which must be non-null and form a unique key within
    each group. The ``GroupSpan`` gives the slice's start offset and the total group size.
    """
    arguments, order, columns = dict(arguments or {}), list(order), df.columns

    def sort_and_apply(pdf: pd.DataFrame, span: GroupSpan) -> pd.DataFrame:
        return function(pdf.sort_values(order, ignore_index=True), span, **arguments)

    def process_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return sort_and_apply(pdf, GroupSpan(0, len(pdf)))

    def process_slice(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return sort_and_apply(pdf[columns], GroupSpan(int(key[0]), int(key[1])))

    def apply_unsliced(input_df: DataFrame) -> DataFrame:
        return _repartition_and_group(input_df, by).applyInPandas(process_group, schema)

    oversized = checkpoint(_find_oversized_groups(df, by, max_rows))
    if oversized.isEmpty():
        return apply_unsliced(df)

    with_sizes = lookup_join(
        df.withColumn("_group", struct(*by)), oversized, "_group", "left"
    )
    slices = _assign_slices(with_sizes.where(col("_size").isNotNull()), order, max_rows)
    return apply_unsliced(
        with_sizes.where(col("_size").isNull()).select(columns)
    ).unionByName(
        slices.groupBy("_start", "_size", *by).applyInPandas(process_slice, schema)
    )


def _repartition_and_group(df: DataFrame, by: Sequence[str]) -> GroupedData:
    """Group with a fixed partition count so AQE cannot coalesce small, Python-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *by).groupBy(*by)


def _find_oversized_groups(
    df: DataFrame, by: Sequence[str], max_rows: int
) -> DataFrame:
    """Return groups larger than ``max_rows``, with their keys in a struct for null-safe joins."""
    sizes = df.groupBy(*by).agg(count("*").alias("_size"))
    return sizes.where(col("_size") > max_rows).select(
        struct(*by).alias("_group"), "_size"
    )


def _assign_slices(df: DataFrame, order: Sequence[str], max_rows: int) -> DataFrame:
    """Add ``_start``, the offset of each row's slice within its group."""
    numbered = add_row_numbers(df, ["_group", *order], "_row")
    group_offsets = checkpoint(
        numbered.groupBy("_group").agg(F.min("_row").alias("_first"))
    )
    position = col("_row") - col("_first")
    return (
        lookup_join(numbered, group_offsets, "_group")
        .withColumn("_start", position - position % max_rows)
        .drop("_group", "_row", "_first")
    )
