"""Split a corpus into equal-sized shards, stratified by source.

The rows of each source are shuffled by a seeded hash and ranked. Row r of n has the fractional
rank (r + 1/2) / n, so sorting all rows by it interleaves the sources proportionally, and any
contiguous range has the same source distribution as the corpus. Both rankings are computed per
range partition, so they tolerate any amount of skew between sources.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from starsift.operators.lookup import lookup_join
from starsift.operators.ordering import add_row_numbers
from starsift.storage import checkpoint, store

NUM_SHARDS = 8


def assign_shards(
    docs: DataFrame, n_shards: int = NUM_SHARDS, seed: int = 0, by: str = "source"
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its consecutive ``slot`` number within that shard.

    Shard sizes differ by at most one row. Assignments depend only on the seed, IDs and sources.
    Null sources form their own stratum. Rows with the same ID and source, such as duplicates, are
    ordered arbitrarily among themselves. All columns are shuffled through two sorts, so drop
    unneeded columns first.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = checkpoint(
        docs.select(
            struct(by).alias("stratum"),
            xxhash64(lit(seed), "doc_id").alias("lot"),
            monotonically_increasing_id().alias("copy"),
            struct("*").alias("row"),
        )
    )
    ranked = add_row_numbers(
        keyed, ["stratum", "lot", "row.doc_id", "copy"], "number", start=0
    )
    agg_exprs = [F.min("number").alias("first"), count("*").alias("size")]
    strata = checkpoint(ranked.groupBy("stratum").agg(*agg_exprs))
    n_rows = strata.agg(F.sum("size")).first()[0] or 1

    fractional_rank = (col("number") - col("first") + 0.5) / col("size")
    with_fraction = lookup_join(ranked, strata, "stratum").select(
        fractional_rank.alias("fraction"), "lot", "number", "row"
    )
    interleaved = add_row_numbers(
        with_fraction, ["fraction", "lot", "number"], "place", start=0
    )
    sharded = interleaved.withColumn("shard", expr(f"place * {n_shards} DIV {n_rows}"))
    slot = expr(f"place - (shard * {n_rows} + {n_shards - 1}) DIV {n_shards}")
    input_cols = [
        col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return sharded.select(*input_cols, col("shard").cast("int"), slot.alias("slot"))


def write_shards(docs: DataFrame, path: str, **kwargs) -> DataFrame:
    """Write the documents to new ``shard=N`` partition directories, sorted by slot."""
    sharded = assign_shards(docs, **kwargs).sortWithinPartitions("shard", "slot")
    return store(sharded, path, partition_by=["shard"])
