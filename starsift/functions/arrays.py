"""Array expressions for sequence padding, one-hot encoding and argmax."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    concat,
    forall,
    lit,
    when,
)

SEQUENCE_LENGTH = 300


def pad_sequence(ids: Column, length: int = SEQUENCE_LENGTH, pad_id: int = 0) -> Column:
    """Truncate or right-pad ``ids`` to exactly ``length`` elements."""
    return F.slice(concat(ids, array_repeat(lit(pad_id), length)), 1, length)


def one_hot(index: Column, size: int) -> Column:
    """Return an array of ``size`` doubles with 1 at the 0-based ``index`` and 0 elsewhere."""
    zero = lit(0.0)
    return concat(
        array_repeat(zero, index), array(lit(1.0)), array_repeat(zero, size - 1 - index)
    )


def index_of_max(values: Column) -> Column:
    """Return the 0-based index of the first maximum, treating NaN as greater than any number.

    Returns null if the array is null, is empty or contains a null.
    """
    position = array_position(values, array_max(values)) - 1
    return when(forall(values, lambda value: value.isNotNull()), position.cast("int"))
