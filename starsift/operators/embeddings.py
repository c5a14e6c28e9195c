"""Embedding lookup and pooling for token id sequences."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from starsift.matrices import mean_rows, pad_rows, to_lists, to_matrix
from starsift.operators.lookup import ArrayLookup, fits_broadcast

SequenceFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Embeddings:
    """A stored or checkpointed table mapping ``token_id`` to fixed-length vectors.

    A table within the broadcast limit is broadcast, so sequences are not shuffled and their
    vectors are materialized only inside the task. Larger tables fall back to a join.
    """

    def __init__(self, table: DataFrame, column: str = "vector", pad_id: int = 0):
        self._table = table.select("token_id", col(column).alias("vector"))
        self._pad_id = pad_id

    def mean_pool(self, df: DataFrame, target: str) -> DataFrame:
        """Add the element-wise mean of the vectors of each ``sequence``."""
        return self.apply(df, mean_rows, target)

    def apply(
        self, df: DataFrame, function: SequenceFunction, target: str
    ) -> DataFrame:
        """Add an array of doubles computed from each non-empty, unpadded ``sequence``.

        ``function(vectors, indices)`` receives an embedding matrix with PAD at row 0, and one
        zero-padded row of indices per sequence. It must return one row per sequence.
        """
        if self._shared is None:
            return self._apply_by_join(df, function, target)
        broadcast_table = self._shared

        @arrow_udf("array<double>")
        def apply_to_sequences(sequences: pa.Array) -> pa.Array:
            token_ids, vectors = broadcast_table.value
            indices = pc.index_in(sequences.flatten(), value_set=token_ids).to_numpy()
            return to_lists(
                function(
                    vectors, pad_rows(indices, sequences.value_lengths().to_numpy())
                )
            )

        return df.withColumn(target, apply_to_sequences("sequence"))

    @cached_property
    def _shared(self) -> Broadcast | None:
        if not fits_broadcast(self._table):
            return None
        table = self._table.toArrow()
        token_ids = table["token_id"].to_numpy()
        pad_first_order = np.lexsort((token_ids, token_ids != self._pad_id))
        payload = (
            pa.array(token_ids[pad_first_order]),
            to_matrix(table["vector"])[pad_first_order],
        )
        return self._table.sparkSession.sparkContext.broadcast(payload)

    def _apply_by_join(
        self, df: DataFrame, function: SequenceFunction, target: str
    ) -> DataFrame:
        pad_vector = self._table.filter(col("token_id") == self._pad_id).first().vector

        @arrow_udf("array<double>")
        def apply_to_vectors(sequences: pa.Array) -> pa.Array:
            vectors = np.vstack([pad_vector, to_matrix(sequences.flatten())])
            indices = np.arange(1, len(vectors))
            return to_lists(
                function(
                    vectors, pad_rows(indices, sequences.value_lengths().to_numpy())
                )
            )

        joined = ArrayLookup(self._table).translate(
            df, "sequence", target, "token_id", "vector"
        )
        return joined.withColumn(target, apply_to_vectors(target))
