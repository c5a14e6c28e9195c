"""Checkpoints and write-once Parquet tables on the cluster's shared file system.

Data is never overwritten. Output is written to a hidden staging path and renamed on completion, so
restarts can treat any existing output directory as complete. Only the scratch directories created
by the application itself are ever deleted.
"""

import json
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    collect_set,
    lit,
    max_by,
    pmod,
    regexp_extract,
    xxhash64,
    zeroifnull,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
METADATA_FILE = "_facts.json"
NUM_BUCKETS = 64


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="starsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, or a unique path for the job under the shared directory."""
    return (
        output_dir or f"{get_shared_dir(spark)}/starsift/{job_name}-{uuid.uuid4().hex}"
    )


def make_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create a shared directory for intermediate results, deleted when the application exits."""
    scratch_dir = resolve_output_dir(spark, None, name)
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the block completes."""
    scratch_dir = make_scratch_dir(spark, name)
    yield scratch_dir
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> str:
    """Create a directory for tasks to write to and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def total_bytes(spark: SparkSession, file_uris: Sequence[str]) -> int:
    """Return the total size of the files, given their URIs from ``DataFrame.inputFiles``."""
    resolved_paths = (_get_fs_and_path(spark, unquote(uri)) for uri in file_uris)
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )


def list_partition_values(spark: SparkSession, path: str, name: str) -> list[int]:
    """Return the sorted values of the ``name=N`` partition directories directly under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = (
        status.getPath().getName().partition("=")
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(int(value) for prefix, _, value in entries if prefix == name)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block succeeds."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists; choose a new output folder")
    staging_path = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )
    yield staging_path
    commit_path(spark, staging_path, path)


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target) or not fs.rename(
        _get_fs_and_path(spark, staging_path)[1], target
    ):
        raise OSError(f"could not publish {staging_path} as {path}")


def store(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    facts: Mapping | None = None,
) -> DataFrame:
    """Write a new Parquet table with optional metadata (``facts``) and read it back."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
        if facts:
            write_facts(df.sparkSession, staging_path, facts)
    quoted_columns = ("`{}`".format(name.replace("`", "``")) for name in df.columns)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*quoted_columns)


def scratch_table(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet for compression and column pruning."""
    return store(df, f"{make_scratch_dir(df.sparkSession, name)}/table", partition_by)


def load_or_build_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, building it only if no earlier run committed it."""
    return spark.read.parquet(path) if exists(spark, path) else store(build(), path)


def write_facts(spark: SparkSession, directory: str, facts: Mapping) -> None:
    """Write a directory's provenance metadata as JSON."""
    with publishing(spark, f"{directory}/{METADATA_FILE}") as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(facts).encode())


def read_metadata(spark: SparkSession, directory: str) -> dict:
    """Return the metadata written by ``write_facts``, or an empty dict if there is none."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/{METADATA_FILE}")
    if not fs.exists(hadoop_path):
        return {}
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def find_metadata_mismatches(
    spark: SparkSession, directory: str, facts: Mapping
) -> list[str]:
    """Return the keys whose values differ between ``facts`` and the stored metadata."""
    stored = read_metadata(spark, directory)
    expected = json.loads(json.dumps(facts))
    return sorted(
        key for key in stored | expected if stored.get(key) != expected.get(key)
    )


def register_metadata(spark: SparkSession, directory: str, **facts) -> None:
    """Record or validate a directory's inputs and settings, so restarts never reuse stale data."""
    if not read_metadata(spark, directory):
        write_facts(spark, directory, facts)
    elif changed := find_metadata_mismatches(spark, directory, facts):
        raise ValueError(
            f"{directory} was made with other {', '.join(changed)}; choose a new folder"
        )


def fingerprint_files(spark: SparkSession, path: str) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table of ``batch=N`` partitions, each written exactly once."""

    spark: SparkSession
    path: str
    schema: str

    def batch_ids(self) -> list[int]:
        return list_partition_values(self.spark, self.path, "batch")

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Append a batch, using the next ID by default. Return False if it already exists."""
        if batch_id is None:
            batch_id = max(self.batch_ids(), default=-1) + 1
        path = f"{self.path}/batch={batch_id}"
        if exists(self.spark, path):
            return False
        with publishing(self.spark, path) as staging_path:
            df.write.partitionBy(*partition_by).parquet(staging_path)
        return True

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        schema = f"{self.schema}, batch bigint"
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(self.path)


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A copy-on-write Parquet table with one current row per key, maintained by batch upserts.

    ``locality`` is a numeric expression over the key that determines a row's bucket. Each batch
    rewrites only the affected buckets, as ``batch=N/bucket=B``. Reads use the latest version of
    each bucket, so their cost is independent of the number of batches.
    """

    spark: SparkSession
    path: str
    schema: str
    key: list[str]
    locality: Column

    def upsert(self, updates: DataFrame, batch_id: int) -> bool:
        """Insert or replace rows by key. Return False if the batch was already committed."""
        updates = checkpoint(updates)
        unchanged = self.read(collect_bucket_ids(updates, self.locality)).join(
            updates, self.key, "left_anti"
        )
        merged = unchanged.unionByName(updates).withColumn(
            "bucket", bucket(self.locality)
        )
        batch_table = BatchTable(self.spark, self.path, self.schema)
        return batch_table.append(
            merged.hint("rebalance", "bucket"), batch_id, ["bucket"]
        )

    def read(self, bucket_ids: Sequence[int] = range(NUM_BUCKETS)) -> DataFrame:
        paths = self.current_folders(bucket_ids)
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current_folders(
        self, bucket_ids: Sequence[int] = range(NUM_BUCKETS)
    ) -> list[str]:
        """Return the latest directory for each bucket. Older versions are safe to delete."""
        remaining, paths = set(bucket_ids), []
        for batch_id in reversed(list_partition_values(self.spark, self.path, "batch")):
            if not remaining:
                break
            batch_dir = f"{self.path}/batch={batch_id}"
            found = remaining.intersection(
                list_partition_values(self.spark, batch_dir, "bucket")
            )
            paths += [f"{batch_dir}/bucket={bucket_id}" for bucket_id in sorted(found)]
            remaining -= found
        return paths


@dataclass(frozen=True, eq=False)
class ChangeLog:
    """A merge-on-read Parquet table with one current row per key, for widely scattered updates.

    Each batch writes only its changed rows, as ``batch=N``. When these deltas reach several times
    the size of the last ``snapshot=N``, or become too numerous, they are compacted into a new
    snapshot. This bounds both write and read amplification by a constant factor.
    """

    spark: SparkSession
    path: str
    schema: str
    key: list[str]
    max_batches: int = 256
    max_growth: float = 4.0

    def upsert(self, updates: DataFrame, batch_id: int) -> bool:
        """Insert or replace rows by key. Return False if the batch was already committed."""
        if not BatchTable(self.spark, self.path, self.schema).append(updates, batch_id):
            return False
        paths = self.current_folders()
        base_size, *delta_sizes = (dir_size_bytes(self.spark, path) for path in paths)
        if (
            len(delta_sizes) >= self.max_batches
            or sum(delta_sizes) > self.max_growth * base_size
        ):
            store(self.read(), f"{self.path}/snapshot={batch_id}")
        return True

    def read(self) -> DataFrame:
        paths = self.current_folders()
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        if len(paths) == 1:
            return df
        batch_id = regexp_extract("_metadata.file_path", r"=(\d+)/[^/]+$", 1).cast(
            "long"
        )
        latest_values = [
            max_by(name, batch_id).alias(name) for name in df.drop(*self.key).columns
        ]
        return df.groupBy(*self.key).agg(*latest_values).select(df.columns)

    def current_folders(self) -> list[str]:
        """Return the paths of the latest snapshot and later deltas. Others are safe to delete."""
        snapshot_ids = list_partition_values(self.spark, self.path, "snapshot")[-1:]
        batch_ids = list_partition_values(self.spark, self.path, "batch")
        deltas = [f"batch={n}" for n in batch_ids if n > max(snapshot_ids, default=-1)]
        return [
            f"{self.path}/{name}"
            for name in [f"snapshot={n}" for n in snapshot_ids] + deltas
        ]


def dir_size_bytes(spark: SparkSession, directory: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def bucket(bucket_key: Column) -> Column:
    return pmod(zeroifnull(bucket_key), lit(NUM_BUCKETS)).cast("int")


def collect_bucket_ids(df: DataFrame, bucket_key: Column) -> list[int]:
    return df.agg(collect_set(bucket(bucket_key))).first()[0]
