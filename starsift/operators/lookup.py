"""Lookup joins that handle large lookup tables and skewed join keys.

A lookup table within ``spark.starsift.maxBroadcastBytes`` is broadcast to avoid shuffling the
large side. Larger tables fall back to a salted join with the same result. Estimating the size
scans the table, so it should be stored or checkpointed.
"""

from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from starsift.session import get_shuffle_partitions
from starsift.storage import checkpoint

BROADCAST_LIMIT_KEY = "spark.starsift.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
_ROW_BYTES, _FIELD_BYTES = 32, 8
# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 8


def estimate_table_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of a table of scalars, strings, arrays and structs."""
    row_bytes = sum(
        _value_bytes(table[field.name], field.dataType) for field in table.schema
    )
    return table.agg(F.sum(_ROW_BYTES + row_bytes)).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return _FIELD_BYTES + zeroifnull(octet_length(value)).cast("long")
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return _FIELD_BYTES * (1 + zeroifnull(array_size(value)).cast("long"))
    if isinstance(data_type, ArrayType):
        sizes = transform(
            value, lambda element: _value_bytes(element, data_type.elementType)
        )
        total = aggregate(sizes, lit(0).cast("long"), lambda acc, size: acc + size)
        return _FIELD_BYTES + zeroifnull(total)
    return lit(_FIELD_BYTES)


def fits_broadcast(table: DataFrame) -> bool:
    limit = table.sparkSession.conf.get(
        BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)
    )
    return estimate_table_bytes(table) <= int(limit)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits. Larger tables are shuffled, so avoid skewed keys."""
    return broadcast(table) if fits_broadcast(table) else table


def collect_config_table(
    table: DataFrame, max_rows: int, description: str
) -> list[Row]:
    """Collect a small config table, such as a word list, raising if it exceeds ``max_rows``."""
    rows = table.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return rows


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per ``key``, using an inner, left, semi or anti join."""
    if fits_broadcast(table):
        return df.join(broadcast(table), key, how)
    return salted_join(df, table, key, how)


def salted_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Shuffle join on a salted key to distribute hot keys across all partitions.

    Lookup rows are replicated only for salts that occur with their key, so rare keys add no
    overhead. The salt is a hash of the row, so it is deterministic across task retries.
    """
    n_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(n_salts)))
    salted_lookup = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(salted_lookup.hint("merge"), [key, "_salt"], how).drop("_salt")


class ArrayLookup:
    """Maps array elements through a lookup table, which is broadcast at most once."""

    def __init__(self, table: DataFrame, id_column: str = "review_id"):
        self._table, self._id_column = table, id_column

    def translate(
        self, df: DataFrame, source: str, target: str, key: str, value: str
    ) -> DataFrame:
        """Add ``target``, mapping ``source`` elements from ``key`` to ``value`` (null if absent)."""
        result_type = ArrayType(self._table.schema[value].dataType)
        if self._shared is None:
            mapping = self._table.select(
                col(key).alias("_key"), col(value).alias("_value")
            )
            empty_result = when(col(source).isNotNull(), array().cast(result_type))
            joined = self._join_values(checkpoint(df), source, mapping)
            return joined.withColumn(target, coalesce("_values", empty_result)).drop(
                "_values"
            )
        broadcast_table = self._shared

        # Spark map lookups are linear scans. Arrow uses a hash lookup and needs no explode.
        @arrow_udf(result_type)
        def translate_elements(arrays: pa.Array) -> pa.Array:
            keys = broadcast_table.value[key]
            values = broadcast_table.value[value]
            mapped_values = values.take(pc.index_in(arrays.values, value_set=keys))
            return pa.ListArray.from_arrays(
                arrays.offsets, mapped_values, mask=arrays.is_null()
            )

        return df.withColumn(target, translate_elements(source))

    @cached_property
    def _shared(self) -> Broadcast | None:
        if not fits_broadcast(self._table):
            return None
        table = self._table.toArrow()
        columns = {name: table[name].combine_chunks() for name in table.column_names}
        return self._table.sparkSession.sparkContext.broadcast(columns)

    def _join_values(self, df: DataFrame, source: str, mapping: DataFrame) -> DataFrame:
        elements = df.select(self._id_column, posexplode(source).alias("_pos", "_key"))
        sorted_entries = sort_array(collect_list(struct("_pos", "_value")))
        regrouped = (
            salted_join(elements, mapping, "_key", "left")
            .groupBy(self._id_column)
            .agg(sorted_entries["_value"].alias("_values"))
        )
        return df.join(regrouped, self._id_column, "left")
