"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.storage import total_bytes

REVIEW_COLUMNS = ("hotel_code", "review_title", "review_text", "rating", "review_date")
REVIEW_COLUMNS_SCHEMA = ", ".join(f"{name} string" for name in REVIEW_COLUMNS)

SCHEMAS = {
    "reviews": f"review_id bigint, {REVIEW_COLUMNS_SCHEMA}, loaded_at timestamp",
    "workbooks": "workbook_id bigint, file_name string, uploaded_at timestamp, content binary",
    "word_lists": "list_name string, word string",
    "split_rules": "rule_no bigint, word1 string, word2 string",
    "list_files": "file_name string, kind string, content binary",
    "word_vectors": "word string, vector array<float>",
    "vector_files": "file_id bigint, file_name string, content binary",
    "model_vocab": "token_id bigint, word string, embedding array<float>",
    # Weights stored as floats are widened to doubles on read.
    "model_weights": "tensor_name string, n_rows int, n_cols int, weights array<double>",
    "training_runs": (
        "run_id bigint, base_lr double, lookback_epochs int, spike_epochs array<int>, "
        "spike_multiple double, decay_threshold double, decay_multiple double, loss_type string"
    ),
    "epoch_logs": (
        "run_id bigint, epoch int, logged_at timestamp, loss double, acc double, "
        "val_loss double, val_acc double, elapsed_us bigint"
    ),
    "run_scores": (
        "run_id bigint, review_id bigint, rating int, probs array<float>, scored_at timestamp"
    ),
}

# Up to this size, shuffling a table costs no more than checking whether it needs a shuffle.
_CHEAP_SHUFFLE_BYTES = 32 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_small_table(
    spark: SparkSession, rows: list[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, using the fields in ``schema``."""
    arrow_table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(schema))
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, name))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame for expensive per-row work if most cores would be idle.

    A Parquet row group belongs to one split, so the file's other splits may be empty. For a few
    large files, count the non-empty partitions, which does not require reading any columns.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    active_partitions = len(files)
    if (
        2 * active_partitions <= cores
        and not 0 < total_bytes(spark, files) <= _CHEAP_SHUFFLE_BYTES
    ):
        active_partitions = df.select(spark_partition_id()).distinct().count()
    return df if 2 * active_partitions > cores else df.repartition(cores)
