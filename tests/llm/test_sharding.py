import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from starsift.llm import queries
from starsift.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, create_df, records, to_tuples

SCHEMA = "doc_id bigint, source string"
SOURCE_COUNTS = {"hot": 1203, "mid": 400, None: 81, "rare": 5, "": 1}
ROWS = list(enumerate(Counter(SOURCE_COUNTS).elements()))


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple[int, int]], n_shards: int = 8
) -> None:
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard_id, slot) for shard_id, size in enumerate(sizes) for slot in range(size)
    ]


def test_shards_and_contiguous_slices_preserve_source_proportions(spark, many_tasks):
    sharded_rows = sorted(
        to_tuples(assign_shards(create_df(spark, ROWS, SCHEMA))),
        key=lambda row: row[2:],
    )
    assert_same_rows([row[:2] for row in sharded_rows], ROWS)
    assert_shards_balanced_and_contiguous([row[2:] for row in sharded_rows])
    shards = [
        [row for row in sharded_rows if row[2] == shard_id] for shard_id in range(8)
    ]
    for subset in [*shards, sharded_rows[:50], sharded_rows[700:760]]:
        counts = Counter(row[1] for row in subset)
        for source, source_count in SOURCE_COUNTS.items():
            assert counts[source] == pytest.approx(
                source_count * len(subset) / len(ROWS), abs=2
            )


def test_assignments_depend_on_seed_not_input_order_or_partitioning(spark):
    docs_df = create_df(spark, ROWS, SCHEMA)
    sharded_rows = to_tuples(assign_shards(docs_df))
    assert_same_rows(
        assign_shards(create_df(spark, ROWS[::-1], SCHEMA).repartition(3)), sharded_rows
    )
    assert len(set(to_tuples(assign_shards(docs_df, seed=1))) & set(sharded_rows)) < 20


def test_handles_duplicate_rows_null_ids_and_more_shards_than_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, None), (None, None), (2, "a")]
    docs_df = with_clashing_columns(create_df(spark, rows, SCHEMA), "shard")
    sharded_df = assign_shards(docs_df)
    assert_shards_balanced_and_contiguous(to_tuples(sharded_df.select("shard", "slot")))
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df.drop("shard"))


def test_shard_files_are_sorted_by_slot(spark, tmp_path, many_tasks):
    write_shards(create_df(spark, ROWS, SCHEMA), str(tmp_path / "shards"), n_shards=2)
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(ROWS) // 2))


def test_assignments_match_reference_sort(spark, medium_dir):
    def hash_doc_id(doc_id: int) -> int:
        """Return Spark's signed xxhash64 of the seed and ID, shifted into the unsigned range."""
        return (
            xxh64_intdigest(struct.pack("<q", doc_id), xxh64_intdigest(bytes(4), 42))
            ^ 2**63
        )

    rows = records(medium_dir, "documents")
    docs = sorted(
        (hash_doc_id(row["doc_id"]), row["doc_id"], row["source"]) for row in rows
    )
    source_counts = Counter(source for *_, source in docs)
    seen_counts = Counter()
    relative_ranks = {}
    for _, doc_id, source in docs:
        relative_ranks[doc_id] = (seen_counts[source] + 0.5) / source_counts[source]
        seen_counts[source] += 1
    sorted_ids = sorted(relative_ranks, key=relative_ranks.get)
    expected = [
        (doc_id, *divmod(position, len(docs) // 8))
        for position, doc_id in enumerate(sorted_ids)
    ]
    plan_df = queries.shard_plan(spark, medium_dir)
    assert_same_rows(plan_df.select("doc_id", "shard", "slot"), expected)


def test_shard_plan_end_to_end(spark, medium_dir, medium_docs):
    plan_df = queries.shard_plan(spark, medium_dir)
    assert_shards_balanced_and_contiguous(to_tuples(plan_df.select("shard", "slot")))
    encoded = [(doc_id, text.encode()) for doc_id, text in medium_docs]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded
    ]
    assert_same_rows(plan_df.drop("shard", "slot"), expected)
