"""Compress embeddings to one byte per subvector with product quantisation (Jégou et al., 2011).

Vectors are scaled to integers and split into subvectors. Each subspace gets a codebook trained
with Lloyd's algorithm over all rows. Between rounds, a scratch table in shared storage holds each
subvector's nearest centroids and bounds (see ``distance_bounds``), which avoid most distance
computations. The neighbour lists shrink to the length the last round needed. Vectors are never
shuffled: tasks exchange only codebooks and sums. All arithmetic is exact, so the codes do not
depend on the Spark cluster.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    floor,
    forall,
    greatest,
    lit,
    size,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import StructType

from starsift.llm.batches import binary_array, flat_bytes
from starsift.llm.distance_bounds import (
    BOUND_TYPE,
    INDEX_BITS,
    Neighbours,
    revise,
    search,
)
from starsift.matrices import to_lists, to_matrix
from starsift.models.tensors import Tensors, sum_over_partitions
from starsift.storage import publishing, read_metadata, scratch_table, write_facts

SCALE = 256
NUM_SUBVECTORS = 16
CODEBOOK_SIZE = 64
NUM_ROUNDS = 2
NUM_NEIGHBOURS = 8

# Truncated neighbour lists must resolve this fraction of the subvectors the full lists resolved.
_TARGET_COVERAGE = 0.9
_VALUES_PER_BLOCK = 1 << 18
_CODES_SCHEMA = "code binary, error bigint"
_STATE_SCHEMA = (
    "values array<int>, code binary, measured binary, closest binary, bounds binary"
)


@dataclass(frozen=True, eq=False)
class VectorCodes:
    """Integer ``codebooks`` indexed by subspace, centroid and dimension, and the encoded vectors.

    ``codes`` has the passthrough columns, a ``code`` with one byte per subvector, and the squared
    ``error`` of the scaled vector. ``neighbours`` records the neighbour list length of each pass.
    """

    codebooks: np.ndarray
    codes: DataFrame
    scale: int
    neighbours: list[int]

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        carried: Sequence[str] = ("vec_id",),
        parts: int = NUM_SUBVECTORS,
        entries: int = CODEBOOK_SIZE,
        rounds: int = NUM_ROUNDS,
        scale: int = SCALE,
        neighbours: int = NUM_NEIGHBOURS,
    ) -> "VectorCodes":
        """Train codebooks on ``embedding``, scaled as ``floor(scale * x)``, and encode it.

        Centroids are initialised from the vectors with the smallest ``vec_id``, with nulls last
        and ties broken by vector value. Fewer vectors than ``entries`` give fewer centroids. Each
        round sets a centroid to the floored mean of its subvectors; unused centroids are unchanged.

        Null vectors and those with null or non-finite components are dropped. All other rows are
        encoded, including duplicates. Vectors are zero-padded to the maximum length, rounded up to
        a multiple of ``parts``. Empty input gives no codes and no centroids. Raises ``ValueError``
        if a component is so large that squared distances would overflow 64 bits.
        """
        if not (
            1 <= entries <= 1 << INDEX_BITS and 1 <= neighbours < (1 << INDEX_BITS) - 1
        ):
            raise ValueError(
                "a codebook has 1 to 256 entries, of which a part lists 1 to 254"
            )
        scaled_df, dim = _to_integer_vectors(vectors, carried, parts, scale)
        seeds = (
            scaled_df.orderBy(asc_nulls_last("vec_id"), "values")
            .limit(entries)
            .toArrow()
        )
        values = np.array(seeds["values"].to_pylist(), np.int64)
        codebooks = prev_codebooks = values.reshape(
            len(seeds), parts, dim // parts
        ).swapaxes(0, 1)

        state_df = scaled_df.select("carried", "values")
        neighbour_counts = [min(neighbours, len(seeds))]
        for _ in range(rounds if len(seeds) else 0):
            state_df = scratch_table(
                _assign_codes(
                    state_df,
                    codebooks,
                    prev_codebooks,
                    neighbour_counts[-1],
                    _STATE_SCHEMA,
                ),
                "bounds",
            )
            summarize = partial(_cluster_sums, codebooks.shape, neighbour_counts[-1])
            assigned_df = state_df.select("values", "code", "measured")
            totals = sum_over_partitions(
                assigned_df, summarize, like=summarize(iter(()))
            )
            sizes = totals["sizes"][..., None]
            prev_codebooks = codebooks
            codebooks = np.where(sizes > 0, totals["sums"] // sizes.clip(1), codebooks)
            neighbour_counts.append(_choose_neighbour_count(totals["measured"]))
        encoded_df = _assign_codes(
            state_df, codebooks, prev_codebooks, neighbour_counts[-1], _CODES_SCHEMA
        )
        return cls(
            codebooks,
            scratch_table(_flatten_codes(encoded_df, carried), "codes"),
            scale,
            neighbour_counts,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorCodes":
        metadata = read_metadata(spark, path)
        codes = spark.read.parquet(f"{path}/codes")
        codebooks = np.array(metadata["codebooks"], np.int64).reshape(metadata["shape"])
        return cls(codebooks, codes, metadata["scale"], metadata["neighbours"])

    def save(self, path: str) -> None:
        """Write the codes and codebooks to a new directory, published only once it is complete."""
        spark = self.codes.sparkSession
        codebooks = self.codebooks
        metadata = {
            "shape": codebooks.shape,
            "scale": self.scale,
            "neighbours": self.neighbours,
        }
        with publishing(spark, path) as staging_dir:
            self.codes.write.parquet(f"{staging_dir}/codes")
            write_facts(
                spark,
                staging_dir,
                {**metadata, "codebooks": codebooks.ravel().tolist()},
            )

    def encode(
        self, vectors: DataFrame, carried: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Encode new vectors without changing the codebooks, so existing codes remain valid.

        The output has the format of ``codes``. Rows are dropped and padded as in ``fit``. Raises
        ``ValueError`` if a vector exceeds the fitted dimension or the codebooks are empty.
        """
        codebooks = self.codebooks
        n_subvectors, n_centroids, subvector_dim = codebooks.shape
        if not n_centroids:
            raise ValueError("these codebooks have no entries")
        scaled_df, dim = _to_integer_vectors(
            vectors, carried, n_subvectors, self.scale, subvector_dim
        )
        if dim > n_subvectors * subvector_dim:
            raise ValueError(
                f"these codebooks take at most {n_subvectors * subvector_dim} components"
            )
        encoded_df = _assign_codes(
            scaled_df.select("carried", "values"),
            codebooks,
            codebooks,
            1,
            _CODES_SCHEMA,
        )
        return _flatten_codes(encoded_df, carried)

    def decode(self, codes: DataFrame) -> DataFrame:
        """Add an ``embedding`` reconstructed from each ``code``, using quantisation bin midpoints.

        A null code gives a null embedding.
        """
        broadcast_codebooks = codes.sparkSession.sparkContext.broadcast(
            (self.codebooks + 0.5) / self.scale
        )

        @arrow_udf("array<float>")
        def reconstruct(code: pa.Array) -> pa.Array:
            codebooks = broadcast_codebooks.value
            is_null = np.asarray(code.is_null())
            n_subvectors, _, subvector_dim = codebooks.shape
            centroids = codebooks[
                np.arange(n_subvectors),
                flat_bytes(code.drop_null())[0].reshape(-1, n_subvectors),
            ]
            vectors = to_lists(
                centroids.reshape(-1, n_subvectors * subvector_dim).astype(np.float32)
            )
            return vectors.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

        return codes.withColumn("embedding", reconstruct("code"))


def _flatten_codes(encoded_df: DataFrame, carried: Sequence[str]) -> DataFrame:
    passthrough_cols = [
        f"carried.`{name}`" for name in carried if name.lower() not in ("code", "error")
    ]
    return encoded_df.select(*passthrough_cols, "code", "error")


def _to_integer_vectors(
    vectors: DataFrame,
    carried: Sequence[str],
    parts: int,
    scale: int,
    min_subvector_dim: int = 1,
) -> tuple[DataFrame, int]:
    """Return the valid rows with scaled, zero-padded integer ``values``, and their dimension."""
    vector = col("embedding")
    valid_df = vectors.filter(forall(vector, lambda x: F.abs(x) < float("inf")))
    row_max_abs = greatest(array_max(vector), -array_min(vector))
    max_dim, max_abs = valid_df.agg(
        F.max(size(vector)), zeroifnull(F.max(row_max_abs))
    ).first()
    subvector_dim = max(min_subvector_dim, -(-(max_dim or 0) // parts))
    limit = (
        isqrt(np.iinfo(np.int64).max // (subvector_dim * max(parts, 1 << INDEX_BITS)))
        // 2
        - 1
    )
    if max_abs * scale > limit:
        raise ValueError(
            f"components may reach {limit / scale:.6g}, but one is {max_abs:.6g}"
        )
    values = transform(vector, lambda x: floor(x.cast("double") * scale).cast("int"))
    padding = array_repeat(lit(0), parts * subvector_dim - size(vector))
    scaled_df = valid_df.select(
        "vec_id",
        struct(*[f"`{name}`" for name in carried]).alias("carried"),
        concat(values, padding).alias("values"),
    )
    return scaled_df, parts * subvector_dim


def _assign_codes(
    df: DataFrame,
    codebooks: np.ndarray,
    prev_codebooks: np.ndarray,
    count: int,
    output_ddl: str,
) -> DataFrame:
    """Assign subvectors to their nearest centroids, reusing any bounds from ``prev_codebooks``."""
    schema = StructType([df.schema["carried"], *StructType.fromDDL(output_ddl)])
    broadcast_codebooks = df.sparkSession.sparkContext.broadcast(
        (codebooks, prev_codebooks)
    )
    return df.mapInArrow(
        partial(_assign_batches, broadcast_codebooks, count, schema.names), schema
    )


def _assign_batches(
    shared: Broadcast, count: int, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codebooks, prev_codebooks = shared.value
    n_subvectors, _, subvector_dim = codebooks.shape
    batch_size = max(1, _VALUES_PER_BLOCK // (n_subvectors * subvector_dim))
    for batch in (
        source.slice(offset, batch_size)
        for source in batches
        for offset in range(0, len(source), batch_size)
    ):
        values = to_matrix(batch["values"]).reshape(
            len(batch), n_subvectors, subvector_dim
        )
        points = values.swapaxes(0, 1).astype(np.int64, order="C")
        if "bounds" in batch.column_names:
            closest = _unpack_rows(batch["closest"], n_subvectors).swapaxes(0, 1)
            bounds = _unpack_rows(batch["bounds"], n_subvectors, BOUND_TYPE).swapaxes(
                0, 1
            )
            prev_neighbours = (
                Neighbours(*pair).shortened(count) for pair in zip(closest, bounds)
            )
            results = map(revise, points, codebooks, prev_codebooks, prev_neighbours)
        else:
            results = map(partial(search, count=count), points, codebooks)
        closest, bounds, errors, eval_counts = (
            np.stack(field, axis=1) for field in zip(*results)
        )
        binary_fields = dict(
            code=closest[..., 0], measured=eval_counts, closest=closest, bounds=bounds
        )
        columns = {
            name: _pack_rows(field)
            for name, field in binary_fields.items()
            if name in names
        }
        columns.update(
            carried=batch["carried"], values=batch["values"], error=errors.sum(axis=1)
        )
        yield pa.record_batch({name: columns[name] for name in names})


def _cluster_sums(
    shape: tuple[int, ...], count: int, batches: Iterator[pa.RecordBatch]
) -> Tensors:
    """Return per-centroid sums and sizes, and a histogram of distance evaluations per subvector."""
    n_subvectors, n_centroids, subvector_dim = shape
    sums = np.zeros((subvector_dim, n_subvectors * n_centroids), np.int64)
    sizes = np.zeros_like(sums[0])
    eval_histogram = np.zeros(count + 2, np.int64)
    for batch in filter(len, batches):
        centroid_ids = (
            _unpack_rows(batch["code"], n_subvectors)[..., 0]
            + np.arange(n_subvectors) * n_centroids
        ).ravel()
        points = to_matrix(batch["values"]).reshape(-1, subvector_dim)
        for total, components in zip(sums, points.T):
            np.add.at(total, centroid_ids, components.astype(np.int64))
        sizes += np.bincount(centroid_ids, minlength=len(sizes))
        eval_histogram += np.bincount(
            flat_bytes(batch["measured"])[0], minlength=len(eval_histogram)
        )
    return {
        "sums": sums.T.reshape(shape),
        "sizes": sizes.reshape(shape[:2]),
        "measured": eval_histogram,
    }


def _choose_neighbour_count(eval_histogram: np.ndarray) -> int:
    """Return the smallest count meeting ``_TARGET_COVERAGE``; unchanged if nothing was resolved."""
    resolved = np.cumsum(eval_histogram[:-1])
    return (
        int(np.searchsorted(resolved, _TARGET_COVERAGE * resolved[-1]))
        or len(resolved) - 1
    )


def _pack_rows(rows: np.ndarray) -> pa.Array:
    return binary_array(rows.tobytes(), np.arange(len(rows) + 1) * rows[0].nbytes)


def _unpack_rows(
    column: pa.Array, n_subvectors: int, dtype: np.dtype = np.dtype("u1")
) -> np.ndarray:
    return flat_bytes(column)[0].view(dtype).reshape(len(column), n_subvectors, -1)
