"""Stream a table's Parquet files in size-limited micro-batches."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.session import LARGE_STATE_CONF, configured

BATCH_BYTES_PER_CORE = 256 << 20

# A query copies the session config at startup, so queries must not start concurrently.
_QUERY_START_LOCK = Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a Parquet file, or all files arriving under a directory, as a streaming DataFrame.

    Each micro-batch reads whole files up to ``batch_bytes`` (default: 256 MiB per core).
    """
    max_bytes = resolve_batch_bytes(spark, batch_bytes)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    # The streaming file source accepts a single file only through a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}", recursiveFileLookup=True)


def resolve_batch_bytes(spark: SparkSession, batch_bytes: int | None) -> int:
    return batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def start_or_resume_query(
    writer: DataStreamWriter, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a checkpointed query. Trigger every ``interval``, or use ``availableNow``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=f"{job_dir}/checkpoint")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless configured otherwise."""
    with _QUERY_START_LOCK:
        settings = {
            key: spark.conf.get(key, value) for key, value in LARGE_STATE_CONF.items()
        }
        with configured(spark, settings):
            yield
