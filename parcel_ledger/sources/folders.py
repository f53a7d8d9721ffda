"""Output locations: the shared checkpoint directory, versioned folders of target tables, and export paths.

Overwriting a Parquet table in place destroys it if the job fails midway. Every write therefore goes to
a new folder, `<target>/<table>/000000007-full` or `000000008-append`, which is committed once Spark has
written its `_SUCCESS` marker. A table consists of its latest committed full snapshot and the committed
appends after it. Folders are never deleted, and concurrent writers to a table are not supported.

Keyed tables are upserted by appending the changed rows, which `merge_on_read` applies at read time.
"""

import itertools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
# Multiline CSV is not splittable on read, so the number of records per file is capped.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
    **TIME_FORMATS,
}
JSON_OPTIONS = {"ignoreNullFields": False, **TIME_FORMATS}

# Lets Spark read the partitions of several versioned folders as one table.
MULTI_FOLDER_READ_OPTIONS = {"ignoreInvalidPartitionPaths": True}

# A keyed table is compacted into a full snapshot once it has this many folders.
MAX_FOLDERS = 100
# Changed keys are broadcast as 8-byte hashes, so the row count alone bounds the broadcast size.
MAX_BROADCAST_CHANGES = 1_000_000


class PathEntry(NamedTuple):
    """A file or folder matched by `glob_paths`."""

    path: str
    name: str
    is_folder: bool
    modified_ms: int


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure that `DataFrame.checkpoint` has a folder, and return the one in `spark.checkpoint.dir`.

    Where none is set, a session in local mode gets a temporary one. On a cluster that is an
    error, because other machines could not read a folder on this one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="parcel-ledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint one step of an iterative job to the shared directory and clean up its upstream shuffle files.

    Those files are never read again, but Spark keeps them until their plan is garbage collected.
    A job with many steps would otherwise need disk space for all of its shuffles at once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    df.rdd.cleanShuffleDependencies()
    return checkpointed_df


def drop_size_estimate(df: DataFrame) -> DataFrame:
    """Return a checkpointed DataFrame without its size estimate, for use in iterative self-joins.

    A checkpoint inherits its plan's estimate, and a join's estimate is the product of its inputs. The number of
    digits therefore multiplies with each iteration, until the estimate is too large to compute or read.
    Adaptive query execution does not need it.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )


def checkpoint_by_key(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Partition, sort and checkpoint by `key`, so later joins and aggregations on it need no shuffle or sort."""
    # A checkpoint preserves its partitioning only when adaptive query execution (AQE) is disabled.
    conf = df.sparkSession.conf
    aqe_key = "spark.sql.adaptive.enabled"
    original_value = conf.get(aqe_key)
    conf.set(aqe_key, "false")
    try:
        return checkpoint_step(
            df.repartition(partitions, key).sortWithinPartitions(key)
        )
    finally:
        conf.set(aqe_key, original_value)


@contextmanager
def passing_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints a DataFrame and deletes the previous checkpoint.

    Each result is readable until the next checkpoint is written or the context exits. Spark would
    otherwise keep every checkpoint at least until it is garbage collected.
    """
    checkpoints: list[DataFrame] = []

    def delete_checkpoint(df: DataFrame) -> None:
        spark = df.sparkSession
        path = df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def rotate_checkpoint(df: DataFrame) -> DataFrame:
        checkpoints.append(checkpoint_step(df))
        if len(checkpoints) > 1:
            delete_checkpoint(checkpoints.pop(0))
        return drop_size_estimate(checkpoints[0])

    try:
        yield rotate_checkpoint
    finally:
        for checkpointed_df in checkpoints:
            delete_checkpoint(checkpointed_df)


def scratch_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared checkpoint directory, for jobs that are run without a target."""
    return f"{ensure_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(
        hadoop_path
    )


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[PathEntry]:
    """Yield the entries matching a glob pattern in descending name order, on any Hadoop-compatible file system.

    The returned paths are glob-escaped.
    """
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    sorted_statuses = hadoop_path.getFileSystem(
        spark._jsc.hadoopConfiguration()
    ).globStatus(hadoop_path)
    for status in reversed(sorted_statuses or []):
        path = status.getPath().toString()
        yield PathEntry(
            escape_glob(path),
            path.rpartition("/")[2],
            status.isDirectory(),
            status.getModificationTime(),
        )


def list_current_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """List the committed folders that make up a target table, oldest first; empty before its first write.

    Superseded folders appear in a single directory listing but are never opened.
    """
    folders = []
    for folder in glob_paths(spark, f"{table_dir}/[0-9]*-*"):
        if any(glob_paths(spark, f"{folder.path}/_SUCCESS")):
            folders.insert(0, folder.path)
            if folder.name.endswith("-full"):
                break
    return folders


def next_write_folder(spark: SparkSession, table_dir: str, append: bool = False) -> str:
    """Return the next versioned folder for overwriting or appending to a target table."""
    latest_folder = next(glob_paths(spark, f"{table_dir}/[0-9]*-*"), None)
    version = int(latest_folder.name.partition("-")[0]) + 1 if latest_folder else 1
    return f"{table_dir}/{version:09}-{'append' if append else 'full'}"


def resolve_table_paths(
    spark: SparkSession, name: str, source_dir: str, target_dir: str | None
) -> list[str]:
    """Return a job-maintained table's paths in the target, falling back to the source; empty if it is in neither."""
    target_paths = (
        list_current_folders(spark, f"{target_dir}/{name}") if target_dir else []
    )
    return target_paths or [
        entry.path for entry in glob_paths(spark, f"{source_dir}/{name}.parquet")
    ]


def merge_on_read(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    key: str,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge a base snapshot with its appended changes and return one row per key.

    The first path is the snapshot, which must be unique by key; the remaining paths hold the changes.
    `combine` reduces rows to one per key and may order them by `_file`, which increases with every
    write. When the change set is small, only the affected keys are shuffled.
    """
    reader = spark.read.schema(schema)
    file_path = F.col("_metadata.file_path")
    if len(paths) < 2:
        return reader.parquet(*paths)
    base_df, changes_df = (
        reader.parquet(*subset).withColumn("_file", file_path)
        for subset in (paths[:1], paths[1:])
    )
    if changes_df.count() > MAX_BROADCAST_CHANGES:
        return combine(base_df.unionByName(changes_df))

    changed_keys_df = F.broadcast(changes_df.select(F.xxhash64(key).alias("_changed")))
    is_changed = F.xxhash64(key) == F.col("_changed")
    unchanged_df = base_df.join(changed_keys_df, is_changed, "left_anti").drop("_file")
    return unchanged_df.unionByName(
        combine(
            base_df.join(changed_keys_df, is_changed, "left_semi").unionByName(
                changes_df
            )
        )
    )


def export_path(
    spark: SparkSession,
    target_dir: str,
    name: str,
    run_time: datetime,
    extension: str = "csv",
) -> str:
    """Return a timestamped export path, adding a numeric suffix if needed to avoid overwriting an existing export."""
    stem = f"{target_dir}/exports/{name}_{run_time:%Y%m%d_%H%M%S}"
    suffixes = itertools.chain([""], (f"_{attempt}" for attempt in itertools.count(2)))
    paths = (f"{stem}{suffix}.{extension}" for suffix in suffixes)
    return next(path for path in paths if not any(glob_paths(spark, path)))
