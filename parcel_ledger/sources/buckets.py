"""Bucketed storage for keyed tables, so that lookup joins don't shuffle them.

The void state and verdict tables contain every parcel ever seen, while a nightly run looks up only a few.
That batch may still be too large to broadcast, but it is the side that should be shuffled. A keyed table's
full snapshot is therefore bucketed by its key, and the deltas appended since then are joined separately.

Spark stores bucketing metadata only in its catalog, which may not outlive the session. The bucket count is
therefore encoded in the folder name, and a folder is registered in the catalog only while it is being
written or opened. It is registered as an external table, so dropping it doesn't delete the files.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_ledger.operators.balancing import find_hot_keys, is_broadcast
from parcel_ledger.sources.folders import next_write_folder


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"parcel_ledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def get_latest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the latest row per key by `time_col`. If there is a `_file` column, ties go to the last file written."""
    ordering = F.struct(*(name for name in (time_col, "_file") if name in df.columns))
    record = F.struct(*df.drop(key, "_file").columns)
    return (
        df.groupBy(key)
        .agg(F.max_by(record, ordering).alias("newest"))
        .select(key, "newest.*")
    )


def write_bucketed(df: DataFrame, table_dir: str, key: str) -> None:
    """Overwrite a target table with one sorted file per bucket, using the shuffle partition count as bucket count."""
    spark = df.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = (
        next_write_folder(spark, table_dir).removesuffix("full")
        + f"{num_buckets}-buckets-full"
    )
    with _temp_table_name(spark) as table_name:
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table_name, "parquet", path=folder)


def read_folder(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """Read one folder, as a table bucketed by `key` if it was written by `write_bucketed`."""
    bucket_match = re.search(r"-(\d+)-buckets-full$", path)
    if not bucket_match:
        return spark.read.schema(schema).parquet(path)
    bucket_spec = (
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {bucket_match[1]} BUCKETS"
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION :path",
            {"path": path},
        )
        return spark.table(table_name)


def look_up(
    df: DataFrame,
    paths: Sequence[str],
    schema: str,
    key: str,
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the struct `output_col` with each row's latest matching record from a keyed table, or null if there is none.

    The first path is a snapshot with one row per key, and later paths are deltas. Empty `paths` means an empty
    table. `df` may be skewed and is read more than once. Salting would defeat the bucketing, so rows with a hot
    key use a broadcast join instead. The broadcast has at most as many rows as there are shuffle partitions.
    """
    spark = df.sparkSession
    reader = spark.read.schema(schema)
    tables = {
        "_stored": (
            read_folder(spark, paths[0], schema, key) if paths else reader.parquet()
        )
    }
    latest = F.col("_stored")
    if paths[1:]:
        deltas = reader.parquet(*paths[1:]).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        tables["_changed"] = get_latest_per_key(deltas, key, time_col)
        latest = F.when(
            latest[time_col] > F.col("_changed")[time_col], latest
        ).otherwise(F.coalesce("_changed", latest))
    lookups = [
        table.select(key, F.struct(*table.drop(key).columns).alias(name))
        for name, table in tables.items()
    ]

    def join_lookups(left_df: DataFrame, lookup_dfs: list[DataFrame]) -> DataFrame:
        joined = reduce(
            lambda acc, lookup: acc.join(lookup, key, "left"), lookup_dfs, left_df
        )
        return joined.withColumn(output_col, latest).drop(*tables)

    hot_keys = [] if all(map(is_broadcast, lookups)) else find_hot_keys(df, key)
    if not hot_keys:
        return join_lookups(df, lookups)
    in_hot_keys = F.col(key).isin([value for value in hot_keys if value is not None])
    is_hot = F.col(key).isNull() | in_hot_keys
    hot_lookups = [F.broadcast(lookup.filter(in_hot_keys)) for lookup in lookups]
    return join_lookups(df.filter(~is_hot), lookups).unionByName(
        join_lookups(df.filter(is_hot), hot_lookups)
    )
