from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from starsift.llm import exact_dedup, queries, queries_sql
from starsift.llm.exact_dedup import DedupStream, drop_exact_duplicates, sha256
from starsift.session import LARGE_STATE_CONF, configured
from starsift.storage import BatchTable, store
from tests.llm.brute_force import ascii_lowercase
from tests.llm.corpora import DOCS_SCHEMA, prose, run_sql, with_clashing_columns
from tests.support import assert_same_rows, create_df, to_tuples

LONG_TEXT = prose(0, 60_000)
INPUT_BATCHES = [
    [
        (5, "Same"),
        (1, "É"),
        (2, None),
        (3, LONG_TEXT + "a"),
        (4, "same "),
        (30, "lame"),
    ],
    [(9, "SAME"), (6, "é"), (7, ""), (8, LONG_TEXT + "b"), (31, "LAME")],
    [(0, "same"), (10, LONG_TEXT + "A"), *[(100 + copy, "hot") for copy in range(500)]],
]


def expected_decisions(docs: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[ascii_lowercase(text)].append(doc_id)
    return [
        (i, max(ids), len(ids), i == max(ids))
        for ids in ids_by_text.values()
        for i in ids
    ]


def write_input_batch(input_dir, batch_index: int) -> None:
    input_dir.mkdir(exist_ok=True)
    table = pa.table(
        list(map(list, zip(*INPUT_BATCHES[batch_index]))), ["doc_id", "text"]
    )
    pq.write_table(table, input_dir / f"part {9 - batch_index}.parquet")


def length_as_digest(text):
    return length(text).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, length_as_digest])
def test_incremental_dedup_is_correct_despite_hash_collisions(spark, tmp_path, digest):
    stream = DedupStream(
        spark, str(tmp_path / "inbox"), str(tmp_path / "state"), digest
    )
    for batch_index in range(len(INPUT_BATCHES)):
        write_input_batch(tmp_path / "inbox", batch_index)
        actual = stream.catch_up().drop("digest", "locator")
        assert_same_rows(
            actual, expected_decisions(sum(INPUT_BATCHES[: batch_index + 1], []))
        )


def test_recovers_from_checkpoint_after_crash_between_batches(
    spark, tmp_path, monkeypatch, many_tasks
):
    stream = DedupStream(spark, str(tmp_path / "inbox"), str(tmp_path / "state"))
    for batch_index in range(len(INPUT_BATCHES)):
        write_input_batch(tmp_path / "inbox", batch_index)
    real_append = BatchTable.append

    def crash_in_second_batch(table, rows, batch_id):
        stored_df = real_append(table, rows, batch_id)
        if batch_id == 1:
            raise InterruptedError
        return stored_df

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "append", crash_in_second_batch)
        stream.catch_up(batch_bytes=1)
    expected = expected_decisions(sum(INPUT_BATCHES, []))
    assert_same_rows(stream.catch_up(batch_bytes=1).drop("digest", "locator"), expected)

    checkpoint = tmp_path / "state/checkpoint"
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets/2").read_text()
    with configured(spark, LARGE_STATE_CONF):
        state_entries = to_tuples(spark.read.format("statestore").load(str(checkpoint)))
    assert len(state_entries) == sum(is_kept for *_, is_kept in expected)
    assert all(
        ".parquet" in str(entry) and len(str(entry)) < 1000 for entry in state_entries
    )


def test_fetches_original_once_for_many_duplicates(spark, tmp_path, monkeypatch):
    real_fetch = DedupStream._fetch
    locator_counts = []

    def spy_fetch(stream, locators):
        locator_counts.append((locators.count(), locators.distinct().count()))
        return real_fetch(stream, locators)

    monkeypatch.setattr(DedupStream, "_fetch", spy_fetch)
    write_input_batch(tmp_path / "inbox", 2)
    DedupStream(spark, str(tmp_path / "inbox"), str(tmp_path / "state")).catch_up()
    assert locator_counts == [(500, 500)]


@pytest.mark.parametrize("max_named_files", [1000, 1])
def test_multi_batch_catch_up_fetches_once(
    spark, tmp_path, monkeypatch, max_named_files
):
    real_fetch, fetch_calls = DedupStream._fetch, []

    def spy_fetch(stream, locators):
        fetch_calls.append(locators)
        return real_fetch(stream, locators)

    monkeypatch.setattr(DedupStream, "_fetch", spy_fetch)
    monkeypatch.setattr(exact_dedup, "_MAX_NAMED_FILES", max_named_files)
    for batch_index in range(len(INPUT_BATCHES)):
        write_input_batch(tmp_path / "inbox", batch_index)
    stream = DedupStream(
        spark, str(tmp_path / "inbox"), str(tmp_path / "state"), length_as_digest
    )
    stream.catch_up(batch_bytes=1)
    actual = stream.decisions().drop("digest", "locator")
    assert_same_rows(actual, expected_decisions(sum(INPUT_BATCHES, [])))
    assert (
        len(list(tmp_path.glob("state/log/batch=*"))) == len(INPUT_BATCHES)
        and len(fetch_calls) == 1
    )


def test_stored_table_is_copied_only_if_transformed(spark, tmp_path, monkeypatch):
    docs_df = create_df(spark, enumerate("abAB"), DOCS_SCHEMA).repartition(2)
    stored_df = store(docs_df, str(tmp_path / "a table"))
    assert_same_rows(
        drop_exact_duplicates(stored_df.filter("doc_id < 3")), [(1, "b"), (2, "A")]
    )
    monkeypatch.setattr(
        exact_dedup, "store", lambda *_: pytest.fail("the table was copied")
    )
    assert_same_rows(drop_exact_duplicates(stored_df), [(2, "A"), (3, "B")])


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = [
        (1, "a"),
        (1, "a"),
        (None, "A"),
        (None, "b"),
        (None, "b"),
        (1, "c"),
        (2, None),
        (3, ""),
    ]
    docs_df = with_clashing_columns(create_df(spark, docs, DOCS_SCHEMA), "kept")
    expected = create_df(spark, [(1, "a"), (None, "b"), (1, "c"), (3, "")], DOCS_SCHEMA)
    assert_same_rows(
        drop_exact_duplicates(docs_df), with_clashing_columns(expected, "kept")
    )


def test_job_matches_sql(spark, medium_dir):
    expected = run_sql(queries_sql.EXACT_COPIES, medium_dir)
    assert_same_rows(queries.exact_copies(spark, medium_dir), expected)
