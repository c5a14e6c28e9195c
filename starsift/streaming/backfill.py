"""Backfill streaming jobs from existing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.models.rating_model import Architecture, RatingModel
from starsift.operators.arrivals import NUM_ARRIVAL_PERIODS, arrival_period_index
from starsift.plans import inputs
from starsift.sources.tables import (
    SCHEMAS,
    read_table,
    repartition_if_needed,
    table_path,
)
from starsift.storage import (
    BatchTable,
    register_metadata,
    exists,
    dir_size_bytes,
    resolve_output_dir,
    read_metadata,
)
from starsift.streaming import jobs
from starsift.streaming.files import (
    resolve_batch_bytes,
    read_parquet_stream,
    start_or_resume_query,
)


def backfill(
    job: jobs.StreamJob, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Run the job on all unprocessed files in its source table. Safe to rerun.

    A table with several files is streamed directly, with each micro-batch capped at ``batch_bytes``
    and about a third of the table. A file cannot span micro-batches, so if the job starts with too
    few files, an intake stream splits the rows by arrival time and stages them, in order, in an
    inbox table. Source files may be added but not modified.
    """
    spark = job.spark
    source = table_path(data_dir, job.source)
    schema = SCHEMAS[job.source]
    intake_dir = f"{job.folder}/intake"
    inbox = BatchTable(spark, f"{job.folder}/inbox", schema)
    if not exists(spark, intake_dir):
        n_files = len(read_table(spark, data_dir, job.source).inputFiles())
        if n_files >= NUM_ARRIVAL_PERIODS or read_metadata(spark, job.folder):
            bytes_per_period = dir_size_bytes(spark, source) // NUM_ARRIVAL_PERIODS + 1
            max_bytes = min(resolve_batch_bytes(spark, batch_bytes), bytes_per_period)
            job.start(source, batch_bytes=max_bytes).awaitTermination()
            return job.result()

    def process_batch(df: DataFrame, batch_id: int) -> None:
        arrival_period = arrival_period_index(df, job.arrival_column)
        df = repartition_if_needed(df)
        for i in range(NUM_ARRIVAL_PERIODS):
            inbox.append(
                df.filter(arrival_period == i), batch_id * NUM_ARRIVAL_PERIODS + i
            )
            job.start(inbox.path).awaitTermination()

    register_metadata(spark, intake_dir, source=source)
    stream = read_parquet_stream(spark, source, schema, batch_bytes)
    start_or_resume_query(
        stream.writeStream.foreachBatch(process_batch), intake_dir
    ).awaitTermination()
    return job.result()


def stream_ingest_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    letters: Sequence[str | None] | None = None,
) -> DataFrame:
    """Ingest uploaded workbooks into a review table exactly once, quarantining invalid files."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_ingest_workbooks")
    return backfill(jobs.WorkbookStream(spark, job_dir, letters), data_dir)


def stream_preprocess_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream reviews into the processed corpus, dropping duplicates however late they arrive."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_preprocess_corpus")
    return backfill(
        jobs.CorpusStream(spark, job_dir, inputs.load_text_rules(spark, data_dir)),
        data_dir,
    )


def stream_frequent_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream reviews into a word count table and return words that occur more than ten times."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_frequent_words")
    rules = inputs.load_text_rules(spark, data_dir)
    return backfill(jobs.WordCountStream(spark, job_dir, rules), data_dir)


def stream_score_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score streamed reviews with the saved recurrent model, writing each prediction once."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_score_reviews")
    model = RatingModel.load(spark, model_dir or data_dir, Architecture.RECURRENT)
    return backfill(jobs.ScoringStream(spark, job_dir, model), data_dir)


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream logged predictions into daily confusion matrices, handling late and duplicate rows."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_confusion_matrix")
    return backfill(jobs.ConfusionStream(spark, job_dir), data_dir)


def stream_lr_schedule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream training logs to track each run's current learning rate and decay and spike counts."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_lr_schedule")
    runs = read_table(spark, data_dir, "training_runs")
    return backfill(jobs.LearningRateStream(spark, job_dir, runs), data_dir)
