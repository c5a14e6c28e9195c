"""Generic row and column operations on DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    unhex,
)

from starsift.functions.scalars import is_float_nan, to_32_bits


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this is pushed down to Parquet."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def deduplicate(
    df: DataFrame, columns: Sequence[str], id_column: str = "review_id"
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the lowest id and adding the row count as ``n_copies``.

    Partial aggregation collapses any number of duplicates in each task before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*columns, id_column)]
    deduplicated = df.groupBy(*columns).agg(
        F.min(id_column).alias(id_column),
        count("*").alias("n_copies"),
        *[min_by(name, id_column).alias(name) for name in other_columns],
    )
    return deduplicated.select(*df.columns, "n_copies")


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a SHA-256 digest of string columns, for use as a compact key in shuffles and state.

    Values are length-prefixed to distinguish nulls, empty strings and shifted column boundaries.
    """
    parts = [
        part
        for name in columns
        for part in (coalesce(octet_length(name), lit(-1)).cast("string"), col(name))
    ]
    return unhex(sha2(concat_ws(":", *parts), 256))


def deduplicate_ids(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    id_column: str = "review_id",
) -> DataFrame:
    """Return the ids that ``deduplicate`` retains, shuffling fingerprints instead of text.

    ``keep`` is a subset of ``columns`` with short values to include in the result.
    """
    fingerprints = df.select(
        id_column, *keep, fingerprint(columns).alias("_fingerprint")
    )
    return deduplicate(fingerprints, ["_fingerprint", *keep], id_column).select(
        id_column, *keep
    )


def place(
    df: DataFrame, name: str, value: Column, position: int | None = None
) -> DataFrame:
    """Replace an existing column, or insert one at ``position`` with ``list.insert`` semantics."""
    if name in df.columns or position is None:
        return df.withColumn(name, value)
    columns = [df[index] for index in range(len(df.columns))]
    columns.insert(position, value.alias(name))
    return df.select(columns)


def downcast_numeric_columns(df: DataFrame) -> DataFrame:
    """Downcast all 64-bit numeric columns to 32 bits."""
    return df.select(
        [
            to_32_bits(df[i], field.dataType).alias(field.name)
            for i, field in enumerate(df.schema)
        ]
    )


def missing_value_counts(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row, NaN and null counts for each group and column."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(is_float_nan(col(name), df.schema[name].dataType)).alias("n_nan"),
            count_if(col(name).isNull()).alias("n_null"),
        )
        for name in columns
    ]
    return (
        df.groupBy(*by).agg(array(*summaries).alias("_all")).select(*by, inline("_all"))
    )
