"""Streams must end like their batch versions, whatever the order of arrival and the restarts."""

import random
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.models.rating_model import Architecture, RatingModel
from starsift.operators.text import TextRules
from starsift.plans.inputs import load_text_rules
from starsift.sources.tables import read_table, table_path
from starsift.storage import BatchTable
from starsift.streaming import backfill, backfill_sql, jobs
from tests import files, odd_tables, plain
from tests.support import assert_matches_sql, assert_same_rows, override_conf, to_tuples


@pytest.fixture
def run_roughly(odd_dir, monkeypatch):
    """Deliver the rows shuffled, and crash once between storing a batch and committing it."""

    def run(job: jobs.StreamJob):
        rows = pq.read_table(table_path(odd_dir, job.source))
        order = random.Random(0).sample(range(len(rows)), len(rows))
        inbox = Path(job.folder) / "inbox"
        inbox.mkdir()
        real_append = BatchTable.append

        def append_and_crash(*arguments, **options):
            real_append(*arguments, **options)
            raise InterruptedError

        for number in range(3):
            pq.write_table(rows.take(order[number::3]), inbox / f"{number}.parquet")
            if number == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(BatchTable, "append", append_and_crash)
                    job.start(str(inbox)).awaitTermination()
            job.start(str(inbox)).awaitTermination()
        return job.result()

    return run


def assert_is_the_corpus(result, data_dir: str) -> None:
    def describe(review: dict) -> tuple:
        return (
            *(review[name] for name in files.HEADER),
            plain.join_words(review["tokens"]),
        )

    rows = to_tuples(result)
    assert_same_rows(
        [(*row[:5], row[6]) for row in rows], map(describe, plain.corpus(data_dir))
    )
    by_id = {
        review["review_id"]: describe(review)
        for review in plain.load_tokenized_reviews(data_dir)
    }
    assert all(by_id[row[5]][:5] == row[:5] for row in rows)


def expected_predictions(data_dir: str) -> list[tuple]:
    return [
        (
            review["review_id"],
            review["hotel_code"],
            review["predicted"],
            max(review["probs"]),
        )
        for review in plain.compute_recurrent_scores(data_dir)
    ]


def test_workbook_stream(spark, odd_dir, tmp_path, run_roughly):
    job = jobs.WorkbookStream(spark, str(tmp_path))
    assert_same_rows(run_roughly(job), plain.ingested(odd_dir))
    assert sorted(row[0] for row in to_tuples(job.store.quarantine())) == [
        3,
        9,
        10,
        11,
        12,
    ]


def test_corpus_stream(spark, odd_dir, tmp_path, run_roughly):
    job = jobs.CorpusStream(spark, str(tmp_path), load_text_rules(spark, odd_dir))
    assert_is_the_corpus(run_roughly(job), odd_dir)


def test_word_count_stream(spark, odd_dir, tmp_path, run_roughly):
    result = run_roughly(
        jobs.WordCountStream(spark, str(tmp_path), load_text_rules(spark, odd_dir))
    )
    assert_matches_sql(result, backfill_sql.STREAM_FREQUENT_WORDS, odd_dir)
    with pytest.raises(ValueError, match="other split_rules, stop_words;"):
        jobs.WordCountStream(spark, str(tmp_path), TextRules()).start(
            str(tmp_path / "inbox")
        )


def test_a_table_of_files_is_not_copied_and_a_batch_writes_only_its_words(
    spark, tmp_path
):
    data_dir = odd_tables.write(tmp_path / "data", reviews=None)
    texts = ["pool pillow porter view", "pool", "spa pillow"]
    for number, text in enumerate(texts):
        review = (number, "H1", "Title", text, "5", "1", odd_tables.at(0))
        odd_tables.add_file(data_dir, "reviews", [review])
    job = jobs.WordCountStream(spark, str(tmp_path / "out"), TextRules(), rare_count=1)
    assert_same_rows(backfill.backfill(job, data_dir), [("pool", 2), ("pillow", 2)])
    written = (
        pq.read_table(path)["word"] for path in tmp_path.glob("out/word_counts/batch=*")
    )
    assert sorted(sorted(words.to_pylist()) for words in written) == sorted(
        sorted(text.split()) for text in texts
    )
    assert not (tmp_path / "out/inbox").exists()


def test_scoring_stream(spark, odd_dir, tmp_path, run_roughly):
    model = RatingModel.load(spark, odd_dir, Architecture.RECURRENT)
    result = run_roughly(jobs.ScoringStream(spark, str(tmp_path), model))
    assert_same_rows(result, expected_predictions(odd_dir))


def test_confusion_stream(spark, odd_dir, tmp_path, run_roughly):
    result = run_roughly(jobs.ConfusionStream(spark, str(tmp_path)))
    assert_matches_sql(result, backfill_sql.STREAM_CONFUSION_MATRIX, odd_dir)


def test_learning_rate_stream(spark, odd_dir, tmp_path, run_roughly):
    runs = read_table(spark, odd_dir, "training_runs")
    job = jobs.LearningRateStream(spark, str(tmp_path), runs)
    assert_matches_sql(run_roughly(job), backfill_sql.STREAM_LR_SCHEDULE, odd_dir)
    stored = spark.read.parquet(*job.rates.current_folders())
    assert sorted(to_tuples(stored.select("run_id"))) == [(1,), (2,), (3,), (2**40,)]


def test_a_running_stream_follows_new_files(spark, odd_dir, tmp_path):
    rows = pq.read_table(table_path(odd_dir, "reviews"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = jobs.CorpusStream(spark, str(tmp_path), load_text_rules(spark, odd_dir))
    query = job.start(str(inbox), interval="200 milliseconds")
    try:
        for number, part in enumerate((rows[:150], rows[150:])):
            pq.write_table(part, tmp_path / "unfinished")
            (tmp_path / "unfinished").rename(inbox / f"{number}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_is_the_corpus(job.result(), odd_dir)


def test_a_backfill_runs_in_batches_and_can_be_repeated(spark, medium_dir, tmp_path):
    for _ in range(2):
        result = backfill.stream_ingest_workbooks(spark, medium_dir, str(tmp_path))
        assert_same_rows(result, plain.ingested(medium_dir))
    assert len(list(tmp_path.glob("uploads/batch=*"))) == 3


def test_a_table_is_followed_in_place_in_bounded_batches(spark, odd_dir, tmp_path):
    source = table_path(str(tmp_path), "run_scores")
    read_table(spark, odd_dir, "run_scores").repartition(3).write.parquet(source)
    job = jobs.ConfusionStream(spark, str(tmp_path / "out"))
    job.start(source, batch_bytes=1).awaitTermination()
    assert_matches_sql(job.result(), backfill_sql.STREAM_CONFUSION_MATRIX, odd_dir)
    assert len(list(tmp_path.glob("out/confusion_counts/batch=*"))) == 3
    with pytest.raises(ValueError, match="other inbox"):
        job.start(table_path(odd_dir, "run_scores"))


def test_a_task_passes_on_few_copies_of_a_hot_key(spark, monkeypatch):
    rows = spark.range(0, 3000, 1, 1).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS key"
    )
    monkeypatch.setattr(type(rows), "dropDuplicates", lambda df, _: df)
    with override_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        assert jobs._deduplicate_by_key(rows, "key").count() == 2001


def matches(sql: str):
    return lambda result, data_dir: assert_matches_sql(result, sql, data_dir)


def make_rows_assertion(expected):
    return lambda result, data_dir: assert_same_rows(result, expected(data_dir))


BACKFILLS = {
    backfill.stream_lr_schedule: (
        "epoch_logs",
        matches(backfill_sql.STREAM_LR_SCHEDULE),
    ),
    backfill.stream_frequent_words: (
        "reviews",
        matches(backfill_sql.STREAM_FREQUENT_WORDS),
    ),
    backfill.stream_confusion_matrix: (
        "run_scores",
        matches(backfill_sql.STREAM_CONFUSION_MATRIX),
    ),
    backfill.stream_ingest_workbooks: (
        "workbooks",
        make_rows_assertion(plain.ingested),
    ),
    backfill.stream_preprocess_corpus: ("reviews", assert_is_the_corpus),
    backfill.stream_score_reviews: (
        "reviews",
        make_rows_assertion(expected_predictions),
    ),
}


@pytest.fixture(scope="module")
def growing_sources(spark, tmp_path_factory) -> dict[object, Future]:
    """Run each backfill at one, two and four files, whose rows are late and copy earlier ones."""

    def follow_growth(job, folder: Path) -> None:
        name, check = BACKFILLS[job]
        rows = getattr(odd_tables, name)()
        random.Random(0).shuffle(rows)
        data_dir = odd_tables.write(folder / "data", **{name: None})
        for number in range(4):
            odd_tables.add_file(data_dir, name, rows[number::4])
            if number != 2:
                check(job(spark, data_dir, str(folder / "out")), data_dir)
        assert (
            "RocksDBStateStoreProvider"
            in (folder / "out/checkpoint/offsets/0").read_text()
        )

    with ThreadPoolExecutor(len(BACKFILLS)) as pool:
        folders = {job: tmp_path_factory.mktemp(job.__name__) for job in BACKFILLS}
        return {
            job: pool.submit(follow_growth, job, folder)
            for job, folder in folders.items()
        }


@pytest.mark.parametrize("job", BACKFILLS)
def test_a_backfill_gives_the_batch_result_while_its_source_grows(
    spark, growing_sources, job
):
    growing_sources[job].result()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_backfill_of_the_corpus(spark, small_dir):
    assert_is_the_corpus(backfill.stream_preprocess_corpus(spark, small_dir), small_dir)


def test_backfill_of_predictions(spark, small_dir):
    result = backfill.stream_score_reviews(spark, small_dir)
    assert_same_rows(result, expected_predictions(small_dir))
