"""Row numbers and running totals that avoid moving a whole table or group to one partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    zeroifnull,
)

from starsift.functions.expressions import constant
from starsift.storage import checkpoint

# monotonically_increasing_id stores the row position in these low bits and the partition id above.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], target: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order``, which must have no ties.

    Rows are range-partitioned and numbered within each partition; only partition sizes are
    collected. The checkpoint fixes the sampled range bounds, which could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = checkpoint(sorted_df.withColumn(target, monotonically_increasing_id()))
    partition_id = shiftright(target, _POSITION_BITS).cast("int")
    position = col(target).bitwiseAND((1 << _POSITION_BITS) - 1)
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    return indexed.withColumn(
        target, constant(list(offsets), "array<bigint>")[partition_id] + position
    )


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Column,
    block: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running total of each amount, grouped by the non-null keys in ``by``.

    ``block`` must be non-decreasing in ``order``. Each block is summed independently and offset
    by the total of the preceding blocks, which distributes large groups across tasks.
    """
    with_blocks = checkpoint(df.withColumns({"_block": block, **amounts}))
    keys = [*by, "_block"]
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_sums = with_blocks.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    offsets = struct(*[F.sum(name).over(offset_window).alias(name) for name in amounts])
    block_offsets = block_sums.select(*keys, offsets.alias("_carry"))
    totals = {
        c: F.sum(c).over(running_window) + zeroifnull(col("_carry")[c]) for c in amounts
    }
    return (
        with_blocks.join(block_offsets, keys)
        .withColumns(totals)
        .drop("_block", "_carry")
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so skewed groups shuffle few rows.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= count)
