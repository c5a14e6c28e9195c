"""Near-duplicate detection with SimHash (Charikar, 2002) and a binary trie self-join.

Text is tokenized on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set
in the XXH64 of more than half of a text's shingles, so a tie gives 0. A text shorter than a shingle
counts as one shingle. Null and blank texts have fingerprint zero, which is matched like any other.
Fingerprints are deduplicated before the join, so exact duplicates add no join cost.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.functions.expressions import let
from starsift.llm.batches import limit_batch_size
from starsift.llm.components import connected_components
from starsift.llm.documents import lower_ascii, row_key, text_or_empty, without
from starsift.llm.trie_join import BITS, MAX_NODE_SIZE, spanning_links
from starsift.operators.lookup import salted_join
from starsift.storage import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASHES_PER_STEP = 65_535


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_node_size: int = MAX_NODE_SIZE,
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` of every row in ``docs``.

    Rows within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Rows with null IDs are linked like any others, and a
    component containing only such rows has a null ID. The document with the component's ID is
    flagged as ``kept``; if several texts share that ID, the text hash breaks the tie.
    """
    limit_batch_size(docs.sparkSession)
    hashed = docs.select(
        row_key().alias("row_key"),
        _shingle_hashes(text_or_empty(), shingle_words).alias("hashes"),
    )
    schema = hashed.select("row_key", lit(0).cast("long").alias("fingerprint")).schema
    fingerprints = checkpoint(
        hashed.mapInArrow(lambda batches: map(_compute_fingerprints, batches), schema)
    )
    sort_key = struct(isnull("row_key.doc_id").alias("lacks_id"), "row_key")
    deduped = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    labels = connected_components(spanning_links(deduped, max_distance, max_node_size))
    labelled = deduped.join(labels.toDF("fingerprint", "label"), "fingerprint", "left")
    labelled = checkpoint(
        labelled.withColumn("label", coalesce("label", "fingerprint"))
    )
    canonical_keys = checkpoint(
        labelled.groupBy("label").agg(F.min("first")["row_key"].alias("keeper"))
    )
    components = labelled.join(canonical_keys, "label").select("fingerprint", "keeper")
    return salted_join(fingerprints, components, "fingerprint").select(
        "row_key",
        "row_key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        (col("keeper") == col("row_key")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the document that ``find_near_duplicates`` keeps per component, with all columns.

    Rows with the same ID and text count as the same document and are also retained.
    """
    duplicates = find_near_duplicates(docs, **kwargs).filter("NOT kept")
    return without(docs, checkpoint(duplicates.select("row_key")))


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    """Hash every shingle, including duplicates. Spark's XXH64 uses seed 42."""

    def hash_shingles(words: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            return concat_ws(
                " ", *[get(words, start + i) for i in range(shingle_words)]
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(starts, lambda start: xxhash64(build_shingle(start)))
        return when(size(words) > 0, hashes).otherwise(array())

    return let(regexp_extract_all(lower_ascii(text), lit(r"\S+"), 0), hash_shingles)


def _compute_fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes = batch["hashes"].values.to_numpy()
    offsets = batch["hashes"].offsets.to_numpy()
    bit_counts = np.zeros((len(batch), BITS), np.int64)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        for offset in range(start, end, _HASHES_PER_STEP):
            bits = np.unpackbits(
                hashes[offset : min(offset + _HASHES_PER_STEP, end)].view(np.uint8)
            )
            bit_counts[row] += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    fingerprints = np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(
        np.int64
    )
    return pa.record_batch({"row_key": batch["row_key"], "fingerprint": fingerprints})
