"""Streaming job definitions. Each job stores its checkpoint and tables in one directory.

No job sets a watermark, because duplicates and corrections may arrive months late and must still be
detected. State contains only keys and counts, never text, and is stored on disk in RocksDB.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    concat_ws,
    count,
    expr,
    pandas_udf,
    year,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.functions.scalars import utc_date
from starsift.functions.tokens import joined
from starsift.models.rating_model import RatingModel
from starsift.operators.metrics import as_predictions, confusion_counts
from starsift.operators.review_store import ReviewStore
from starsift.operators.rows import drop_null_rows, fingerprint
from starsift.operators.schedule import current_rates, latest_epochs
from starsift.operators.text import TextRules, explode_tokens
from starsift.operators.vocabulary import RARE_COUNT
from starsift.sources.tables import REVIEW_COLUMNS, REVIEW_COLUMNS_SCHEMA, SCHEMAS
from starsift.storage import (
    BatchTable,
    ChangeLog,
    KeyedTable,
    bucket,
    collect_bucket_ids,
    checkpoint,
    register_metadata,
)
from starsift.streaming.files import (
    read_parquet_stream,
    start_or_resume_query,
    state_on_disk,
)

_RUNS_PER_BUCKET = 1024
_MAX_HOT_KEYS = 10_000


@dataclass
class StreamJob(ABC):
    """Base class for jobs that stream new Parquet files from the input table named ``source``."""

    source: ClassVar[str]
    arrival_column: ClassVar[str]

    spark: SparkSession
    folder: str

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval``, or process available files once.

        A job directory is tied to one input path, because changing it would ingest rows twice.
        """
        register_metadata(self.spark, self.folder, inbox=input_path)
        rows = read_parquet_stream(
            self.spark, input_path, SCHEMAS[self.source], batch_bytes
        )
        writer = self._writer(rows)
        with state_on_disk(self.spark):
            return start_or_resume_query(writer, self.folder, interval)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema)

    def _keyed_table(
        self, name: str, schema: str, key: list[str], bucket_key: Column
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key, bucket_key)


@dataclass
class WorkbookStream(StreamJob):
    """Appends the rows of each uploaded workbook exactly once and quarantines unreadable files."""

    source, arrival_column = "workbooks", "uploaded_at"

    letters: Sequence[str | None] | None = None

    @property
    def store(self) -> ReviewStore:
        return ReviewStore(self.spark, f"{self.folder}/uploads", letters=self.letters)

    def result(self) -> DataFrame:
        return self.store.reviews().drop("file_name")

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        return rows.writeStream.foreachBatch(
            lambda workbooks, _: self.store.append(workbooks)
        )


@dataclass
class CorpusStream(StreamJob):
    """Appends complete, deduplicated reviews to the corpus with their processed text.

    The text rules are saved as corpus metadata, and restarting with different rules fails.
    """

    source, arrival_column = "reviews", "loaded_at"

    rules: TextRules

    @property
    def corpus(self) -> BatchTable:
        schema = f"{REVIEW_COLUMNS_SCHEMA}, review_id bigint, processed_text string"
        return self._table("corpus", schema)

    def result(self) -> DataFrame:
        return self.corpus.read().drop("batch")

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        register_metadata(self.spark, self.corpus.path, **asdict(self.rules))
        corpus = self.rules.tokenize(_deduplicate_reviews(rows)).select(
            *REVIEW_COLUMNS, "review_id", joined(col("tokens")).alias("processed_text")
        )
        return corpus.writeStream.foreachBatch(
            partial(_write_batch, self.corpus.append)
        )


@dataclass
class WordCountStream(StreamJob):
    """Counts all words, including rare ones, so totals are accurate once words become frequent."""

    source, arrival_column = "reviews", "loaded_at"

    rules: TextRules
    rare_count: int = RARE_COUNT

    @property
    def counts(self) -> ChangeLog:
        path = f"{self.folder}/word_counts"
        return ChangeLog(self.spark, path, "word string, n bigint", ["word"])

    def result(self) -> DataFrame:
        return self.counts.read().where(col("n") > self.rare_count)

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        register_metadata(self.spark, self.counts.path, **asdict(self.rules))
        words = explode_tokens(self.rules.tokenize(_deduplicate_reviews(rows)))
        return _build_upsert_writer(
            self.counts, words.groupBy("word").agg(count("*").alias("n"))
        )


@dataclass
class ScoringStream(StreamJob):
    """Appends one prediction for each review that has text."""

    source, arrival_column = "reviews", "loaded_at"

    model: RatingModel

    @property
    def predictions(self) -> BatchTable:
        schema = "review_id bigint, hotel_code string, predicted_rating int, confidence double"
        return self._table("predictions", schema)

    def result(self) -> DataFrame:
        return self.predictions.read().drop("batch")

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        return rows.select(
            "review_id", "hotel_code", "review_text"
        ).writeStream.foreachBatch(self._score)

    def _score(self, reviews: DataFrame, batch_id: int) -> None:
        # A micro-batch gets one task per input row group, which can leave most cores idle.
        # Repartition first, since the shuffle is much cheaper than inference.
        cores = self.spark.sparkContext.defaultParallelism
        tasks_per_core = max(1, -(-reviews.rdd.getNumPartitions() // cores))
        scored = self.model.rate_text(
            reviews.repartition(tasks_per_core * cores)
        ).select(
            "review_id",
            "hotel_code",
            "predicted_rating",
            array_max("probs").alias("confidence"),
        )
        self.predictions.append(scored, batch_id)


class ConfusionStream(StreamJob):
    """Maintains a confusion matrix per UTC day, assigning late predictions by event time."""

    source, arrival_column = "run_scores", "scored_at"

    @property
    def counts(self) -> KeyedTable:
        schema = "score_date date, true_rating int, predicted_rating int, n bigint"
        key = ["score_date", "true_rating", "predicted_rating"]
        return self._keyed_table("confusion_counts", schema, key, year("score_date"))

    def result(self) -> DataFrame:
        return self.counts.read()

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        dedup_key = concat_ws(":", "run_id", "review_id")
        scores = rows.withColumns(
            {"key": dedup_key, "score_date": utc_date(col("scored_at"))}
        )
        predictions = _deduplicate_by_key(
            as_predictions(scores, "key", "score_date"), "key"
        )
        return _build_upsert_writer(
            self.counts, confusion_counts(predictions, ["score_date"])
        )


@dataclass
class LearningRateStream(StreamJob):
    """Maintains the current learning rate for each training run.

    A late or duplicate epoch can change all subsequent rates, so losses are stored in a history
    table from which the affected runs are recomputed. Active runs have adjacent IDs and therefore
    share a bucket, and each micro-batch reads only the affected buckets.
    """

    source, arrival_column = "epoch_logs", "logged_at"

    runs: DataFrame

    @property
    def history(self) -> BatchTable:
        schema = "run_id bigint, epoch int, logged_at timestamp, loss double, val_loss double"
        return self._table("history", f"{schema}, bucket int")

    @property
    def rates(self) -> KeyedTable:
        schema = "run_id bigint, last_epoch int, learning_rate double, n_decays int, n_spikes int"
        return self._keyed_table("rates", schema, ["run_id"], _run_id_bucket())

    def result(self) -> DataFrame:
        return self.rates.read()

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        losses = rows.select("run_id", "epoch", "logged_at", "loss", "val_loss")
        return losses.writeStream.foreachBatch(self._revise)

    def _revise(self, logs: DataFrame, batch_id: int) -> None:
        epochs = latest_epochs(logs).withColumn("bucket", bucket(_run_id_bucket()))
        self.history.append(epochs.hint("rebalance", "bucket"), batch_id, ["bucket"])
        affected_runs = self.runs.join(logs.select("run_id").distinct(), "run_id")
        history = self.history.read().where(
            col("bucket").isin(collect_bucket_ids(logs, _run_id_bucket()))
        )
        self.rates.upsert(current_rates(history, checkpoint(affected_runs)), batch_id)


def _run_id_bucket() -> Column:
    return expr(f"run_id DIV {_RUNS_PER_BUCKET}")


def _deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Drop incomplete reviews and deduplicate on ``REVIEW_COLUMNS`` across all micro-batches."""
    complete_reviews = drop_null_rows(reviews, REVIEW_COLUMNS).select(
        "review_id", *REVIEW_COLUMNS
    )
    keyed_reviews = complete_reviews.withColumn(
        "fingerprint", fingerprint(REVIEW_COLUMNS)
    )
    return _deduplicate_by_key(keyed_reviews, "fingerprint")


def _deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, adding the map-side step that ``dropDuplicates`` lacks.

    Without it, every duplicate of a hot key would be shuffled to the same task, causing skew.
    Each task caches its most recently duplicated keys. Only the key column is sent to Python.
    """

    @pandas_udf("boolean")
    def is_new_in_partition(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hot_keys = np.empty(0, object)
        for keys in batches:
            is_duplicate = keys.duplicated() | keys.isin(hot_keys)
            hot_keys = pd.unique(np.append(keys[is_duplicate].to_numpy(), hot_keys))[
                :_MAX_HOT_KEYS
            ]
            yield ~is_duplicate

    return rows.where(is_new_in_partition.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


def _build_upsert_writer(
    table: KeyedTable | ChangeLog, totals: DataFrame
) -> DataStreamWriter:
    return totals.writeStream.outputMode("update").foreachBatch(
        partial(_write_batch, table.upsert)
    )


def _write_batch(
    store: Callable[[DataFrame, int], bool], rows: DataFrame, batch_id: int
) -> None:
    if not store(rows, batch_id):
        # A batch replayed after a crash must still be fully evaluated to update the state stores.
        rows.write.format("noop").mode("append").save()
