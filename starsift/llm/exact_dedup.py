"""Exact deduplication as a stateful stream over the Parquet files of a corpus.

State is stored in RocksDB, is keyed by text digest and never expires. Each entry holds a count and
the id and locator (file and row) of both the first document with that digest and the retained one.
It holds no text. When a document matches an existing entry, both texts are fetched by locator and
compared in full, so hash collisions never merge different texts. All new matches are verified in
a single pass before any decision is returned.

Texts are duplicates if they are identical after lower-casing A to Z; null is treated as empty. The
duplicate with the largest ``doc_id`` is retained. Null ids sort lowest, and ties retain exactly one
row. Duplicates are pre-aggregated per task before reaching the state store, however many there are.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.expressions import in_list_sql
from starsift.llm.documents import lower_ascii, text_or_empty
from starsift.operators.lookup import broadcast_if_small, salted_join
from starsift.storage import (
    BatchTable,
    checkpoint,
    make_scratch_dir,
    scratch_table,
    store,
)
from starsift.streaming.files import (
    read_parquet_stream,
    start_or_resume_query,
    state_on_disk,
)

_SOURCE = "doc_id bigint, text string"
_LOCATOR = "struct<file: string, row: bigint>"
_DOCUMENT = f"struct<doc_id: bigint, locator: {_LOCATOR}>"
_ENTRY = f"struct<original: {_DOCUMENT}, keeper: {_DOCUMENT}, group_size: bigint>"
_MAX_NAMED_FILES = 1000


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates the files in ``source`` incrementally, storing state in ``folder``.

    Source files must not be moved or deleted. A restart processes only new files.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    def start(
        self, interval: str | None = None, batch_bytes: int | None = None
    ) -> StreamingQuery:
        """Poll for new files every ``interval``; if unset, process the available files and stop."""
        docs = read_parquet_stream(self.spark, self.source, _SOURCE, batch_bytes)
        document = struct("doc_id", _row_locator(docs).alias("locator")).alias(
            "document"
        )
        hashed = docs.select(self.digest(_normalised_text()).alias("digest"), document)
        # Both branches of the union reuse this exchange, so the texts are scanned only once.
        new_docs = hashed.repartition("document")
        earliest = F.min(struct("batch_time", "document"))["document"]
        entry = struct(earliest.alias("original"), *_group_aggregates())
        timestamped = new_docs.withColumn("batch_time", current_timestamp())
        entries = timestamped.groupBy("digest").agg(entry.alias("entry"))
        changes = new_docs.unionByName(entries, allowMissingColumns=True)
        writer = changes.writeStream.outputMode("update").foreachBatch(self._record)
        with state_on_disk(self.spark):
            return start_or_resume_query(writer, self.folder, interval)

    def catch_up(self, batch_bytes: int | None = None) -> DataFrame:
        """Process all available files and return the deduplication decisions."""
        self.start(batch_bytes=batch_bytes).awaitTermination()
        return self.decisions()

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for every row processed so far.

        Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        """
        log = self._verified_log()
        collisions = self._collisions.read()
        rows = log.filter("document IS NOT NULL").select("digest", "document")
        if collisions.isEmpty():
            key, latest = "digest", max_by("entry", "batch")
            groups = (
                log.filter("entry IS NOT NULL").groupBy(key).agg(latest.alias("entry"))
            )
            groups = groups.select(key, "entry.keeper", "entry.group_size")
        else:
            # Hash collisions grouped different texts together in the state, so re-aggregate.
            key = "content"
            rows = rows.join(collisions, "document", "left")
            rows = rows.select(
                "digest", "document", struct("digest", "text").alias(key)
            )
            groups = rows.groupBy(key).agg(*_group_aggregates())
        retained_doc = coalesce("keeper", "document")
        return salted_join(rows, groups.filter("group_size > 1"), key, "left").select(
            "document.doc_id",
            retained_doc["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (retained_doc == col("document")).alias("kept"),
            "digest",
            "document.locator",
        )

    @property
    def _log(self) -> BatchTable:
        """Change log with one row per ingested document and one per state entry a batch updated."""
        schema = f"digest binary, document {_DOCUMENT}, entry {_ENTRY}"
        return BatchTable(self.spark, f"{self.folder}/log", schema)

    @property
    def _collisions(self) -> BatchTable:
        """Table of documents whose text differs from the first document with the same digest."""
        schema = f"document {_DOCUMENT}, text string"
        return BatchTable(self.spark, f"{self.folder}/collisions", schema)

    def _record(self, changes: DataFrame, batch_id: int) -> None:
        if not self._log.append(changes, batch_id):
            # A batch replayed after a crash must still be consumed to update the state stores.
            changes.write.format("noop").mode("append").save()

    def _verified_log(self) -> DataFrame:
        """Return the change log after checking its unverified batches for hash collisions."""
        last_logged, last_verified = (
            max(t.batch_ids(), default=-1) for t in (self._log, self._collisions)
        )
        log = self._log.read().filter(col("batch") <= last_logged)
        if last_verified < last_logged:
            keyed = log.withColumn("key", struct("digest", "batch"))
            unverified = keyed.filter(col("batch") > last_verified)
            new_docs = unverified.filter("document IS NOT NULL").select(
                "key", "document"
            )
            dup_groups = unverified.filter("entry.group_size > 1").select(
                "key", "entry.original"
            )
            matches = salted_join(new_docs, dup_groups, "key").filter(
                "document != original"
            )
            self._collisions.append(
                self._differing(checkpoint(matches.drop("key"))), last_logged
            )
        return log

    def _differing(self, matches: DataFrame) -> DataFrame:
        """Return each matched ``document`` whose normalised text differs from its ``original``."""
        # Deduplicate the originals' locators, which would otherwise repeat once per duplicate.
        locators = matches.select("document.locator").union(
            matches.select("original.locator").distinct()
        )
        texts = scratch_table(self._fetch(locators), "hit-texts")
        originals = texts.toDF("original", "original_text")
        pairs = salted_join(matches, originals, "original").join(texts, "document")
        return pairs.filter("text != original_text").select("document", "text")

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the documents at the given locators and normalise their texts.

        The scan is pruned to the referenced files if there are at most ``_MAX_NAMED_FILES``.
        """
        files = locators.select("locator.file").distinct().take(_MAX_NAMED_FILES + 1)
        docs = self.spark.read.schema(_SOURCE).parquet(
            self.source, recursiveFileLookup=True
        )
        if len(files) <= _MAX_NAMED_FILES:
            docs = docs.filter(
                in_list_sql("_metadata.file_path", [row.file for row in files])
            )
        with_locators = docs.select(
            "doc_id", "text", _row_locator(docs).alias("locator")
        )
        return with_locators.join(
            broadcast_if_small(locators), "locator", "left_semi"
        ).select(
            struct("doc_id", "locator").alias("document"),
            _normalised_text().alias("text"),
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame by normalised text, preserving all columns.

    The stream needs a file source, so a plain Parquet scan is read in place and any other
    DataFrame is staged to disk first.
    """
    spark = docs.sparkSession
    folder = make_scratch_dir(spark, "exact-dedup")
    source = _get_source_path(docs)
    if source is None:
        source = f"{folder}/inbox"
        store(docs, source)
    decisions = DedupStream(spark, source, folder).catch_up()
    duplicates = broadcast_if_small(
        checkpoint(decisions.filter("NOT kept").select("locator"))
    )
    source_df = spark.read.schema(docs.schema).parquet(source)
    return source_df.join(
        duplicates, _row_locator(source_df) == duplicates["locator"], "left_anti"
    )


def _get_source_path(docs: DataFrame) -> str | None:
    """Return the source file or directory if ``docs`` is a plain Parquet scan, otherwise None."""
    files = docs.inputFiles()
    is_scan = docs._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    folders = set(map(posixpath.dirname, files))
    if (
        not is_scan
        or len(folders) != 1
        or not all(file.endswith(".parquet") for file in files)
    ):
        return None
    path = unquote(files[0] if len(files) == 1 else folders.pop())
    table = docs.sparkSession.read.parquet(path, recursiveFileLookup=True)
    return (
        path
        if (set(table.inputFiles()), table.dtypes) == (set(files), docs.dtypes)
        else None
    )


def _normalised_text() -> Column:
    return lower_ascii(text_or_empty())


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _group_aggregates() -> list[Column]:
    return [F.max("document").alias("keeper"), count("*").alias("group_size")]
