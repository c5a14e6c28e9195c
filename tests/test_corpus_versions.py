"""Tests for writing and updating a versioned corpus. All reviews are synthetic."""

import re

import pytest

from starsift.operators.corpus_versions import VersionedCorpus
from starsift.operators.text import TextRules
from starsift.plans import inputs
from starsift.plans.text import apply_list_edits
from tests import odd_tables
from tests.support import assert_same_rows


def write_reviews(output_dir, rows) -> str:
    """Write the input tables, building reviews from (id, hotel, text, rating) ``rows``."""
    loaded_at = odd_tables.at(0)
    return odd_tables.write(
        output_dir,
        reviews=[
            (review_id, hotel, "t", text, rating, "1", loaded_at)
            for review_id, hotel, text, rating in rows
        ],
        word_lists=[("base", "the"), ("additional", "bed")],
        split_rules=[(0, "city", "view")],
        list_files=[("more.csv", "additional", b"Column1\npool")],
    )


def test_deduplication_outputs_review_text_once_per_aggregate(
    spark, odd_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        VersionedCorpus, "_publish", lambda *args: args[2].explain("formatted")
    )
    corpus = VersionedCorpus(spark, str(tmp_path))
    corpus.create(
        inputs.load_deduplicated_reviews(spark, odd_dir),
        inputs.load_text_rules(spark, odd_dir),
    )
    aggregate_outputs = re.findall("^Results .*", capsys.readouterr().out, re.MULTILINE)
    assert [columns.count("review_text#") for columns in aggregate_outputs] == [1, 1]


def test_each_partition_is_written_by_a_separate_task(spark, tmp_path):
    ids_df = spark.range(40, numPartitions=20)
    reviews_df = ids_df.selectExpr(
        "id AS review_id", "'5' AS rating", "'pool' AS review_text"
    )
    VersionedCorpus(spark, str(tmp_path)).create(reviews_df, TextRules())
    assert len(list(tmp_path.glob("version=0/part-*"))) == 20


def test_read_returns_stored_schema_without_triggering_a_job(spark, odd_dir, tmp_path):
    corpus = inputs.sync_versioned_corpus(spark, odd_dir, str(tmp_path))
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    n_jobs = scheduler.numTotalJobs()
    corpus_df = corpus.read()
    assert scheduler.numTotalJobs() == n_jobs
    assert corpus_df.schema == spark.read.parquet(corpus.latest_folder()).schema


def test_edits_keep_duplicate_ids_and_empty_text_but_drop_incomplete_reviews(
    spark, tmp_path
):
    rows = [
        *[(1, "H1", "The bed, pool, cityview", "5")] * 2,
        (1, "H1", "bar", "4"),
        (None, "H1", "bed", "x"),
        (2, "H1", "", "1"),
        (3, "H1", None, "5"),
        (4, None, "bed", "5"),
    ]
    expected = [
        (1, "5", " bed cityview", True, ["bed", "cityview"], ["city", "pool", "view"]),
        (1, "4", " bar", False, [], []),
        (None, "x", " bed", True, ["bed"], []),
        (2, "1", "", False, [], []),
    ]
    assert_same_rows(apply_list_edits(spark, write_reviews(tmp_path, rows)), expected)


@pytest.mark.parametrize("rows", [[], [(1, "H1", None, "5")]])
def test_edits_handle_empty_corpus(spark, tmp_path, rows):
    assert_same_rows(apply_list_edits(spark, write_reviews(tmp_path, rows)), [])
