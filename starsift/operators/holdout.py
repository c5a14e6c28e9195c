"""A seeded, exact-size train/validation split that does not sort or shuffle the input rows."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from starsift.storage import checkpoint

SEED = 37458
VALIDATION_FRACTION = 0.15
TRAIN, VALID = "train", "valid"

_BITS_PER_PASS = 12
_MAX_ROWS_TO_SORT = 200_000


def assign_split(
    df: DataFrame,
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
    id_column: str = "review_id",
    max_rows_to_sort: int = _MAX_ROWS_TO_SORT,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``split``: ``valid`` for exactly ``ceil(fraction * N)`` rows and ``train`` for the rest.

    Rows with the lowest seeded hashes of their unique ids are held out, so for a given seed the
    result depends only on the ids. ``df`` is scanned several times; materialize it if it is
    expensive to compute. Passing ``n_rows`` saves one scan.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the validation share must be between 0 and 1, not {fraction}"
        )
    id_hash = xxhash64(lit(seed), id_column)
    split_keys = df.select(id_hash.alias("draw"), col(id_column).alias("id"))
    if n_rows is None:
        n_rows = split_keys.count()
    n_valid = math.ceil(Fraction(str(fraction)) * n_rows)
    is_holdout: Column = lit(False)
    if n_valid:
        cutoff = _find_nth_split_key(split_keys, n_valid, n_rows, max_rows_to_sort)
        is_holdout = (id_hash < cutoff.draw) | (
            (id_hash == cutoff.draw) & (col(id_column) <= cutoff.id)
        )
    return df.withColumn("split", when(is_holdout, VALID).otherwise(TRAIN))


def _find_nth_split_key(
    split_keys: DataFrame, rank: int, n_rows: int, max_rows_to_sort: int
) -> Row:
    """Find the key at ``rank`` by radix selection on the hash, using 4,096 buckets per pass."""
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        if n_rows <= max_rows_to_sort:
            break
        bucket = shiftright("draw", shift)
        for bucket_id, n_rows in sorted(split_keys.groupBy(bucket).count().collect()):
            if rank <= n_rows:
                split_keys = checkpoint(split_keys.filter(bucket == bucket_id))
                break
            rank -= n_rows
    return split_keys.orderBy("draw", "id").offset(rank - 1).first()
