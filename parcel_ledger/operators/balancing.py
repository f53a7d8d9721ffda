"""Skew-resistant joins and global row numbering that avoid sending a large share of a table to one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcel_ledger.sources.folders import ensure_checkpoint_dir

# Keys are counted in at least MIN_KEY_BUCKETS hash buckets. A bucket is hot if its row count exceeds
# both HOT_BUCKET_FACTOR times the mean and MIN_SLICE_ROWS.
MIN_KEY_BUCKETS = 4096
HOT_BUCKET_FACTOR = 4
MIN_SLICE_ROWS = 1000

# Largest limit handled as a top-k query, where a single task merges the top rows of each partition.
MAX_TOP_K = 1000

# Low bits of `monotonically_increasing_id` that hold the row position. The high bits hold the partition id.
POSITION_BITS = 33


def is_broadcast(lookup: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast threshold. Such joins are immune to key skew."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent key values that have more than `MIN_SLICE_ROWS` rows.

    This includes every such value with more rows than an average shuffle partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_keys_df = (
        df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > MIN_SLICE_ROWS)
    )
    return [
        value
        for value, _ in frequent_keys_df.orderBy(F.desc("_rows"), key).take(
            num_partitions
        )
    ]


def salt_hot_keys(
    df: DataFrame, lookup: DataFrame, *keys: str, salt: str = "salt"
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to both sides of a join, so that joining on the keys and the salt splits hot keys.

    `df` may be skewed; `lookup` must have at most one row per key. Counting the keys of `df` by
    hash bucket takes an extra pass, so pass a plain scan or a checkpoint. Rows in a hot bucket
    are spread over as many salt values as needed, and that bucket's lookup rows are replicated
    for each value, which grows the lookup by at most about 25%. If there are no hot keys, the
    salt is a constant that the optimizer removes from the join. Counting is skipped if Spark
    would broadcast the lookup anyway.

    AQE skew join handling does not cover this case: it doesn't split a join whose other side
    comes directly from an aggregate.
    """
    # Use enough buckets that a salted slice is no larger than an average shuffle partition.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(MIN_KEY_BUCKETS, HOT_BUCKET_FACTOR * num_partitions)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
    bucket_sizes = (
        {} if is_broadcast(lookup) else dict(df.groupBy(bucket).count().collect())
    )
    rows_per_salt = max(
        MIN_SLICE_ROWS, HOT_BUCKET_FACTOR * sum(bucket_sizes.values()) / num_buckets
    )
    salt_counts = {
        bucket_id: math.ceil(size / rows_per_salt)
        for bucket_id, size in bucket_sizes.items()
        if size > rows_per_salt
    }
    if not salt_counts:
        return df.withColumn(salt, F.lit(0)), lookup.withColumn(salt, F.lit(0))

    num_salts = F.try_element_at(
        F.map_from_arrays(F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))),
        bucket,
    )
    # The partition id spreads out duplicate rows and, unlike a random salt, is deterministic across task retries.
    row_salt = (F.pmod(F.hash("*"), num_salts) + F.spark_partition_id()) % num_salts
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(num_salts - 1, F.lit(0)))
    )
    return df.withColumn(salt, F.coalesce(row_salt, F.lit(0))), lookup.withColumn(
        salt, exploded_salts
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on `keys` after salting both sides with `salt_hot_keys`. Spark can still broadcast a small lookup."""
    df, lookup = salt_hot_keys(df, lookup, *keys, salt="_salt")
    return df.join(lookup, [*keys, "_salt"], how).drop("_salt")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, limit: int | None = None
) -> DataFrame:
    """Append a 1-based bigint row number in `order_by` order. If `limit` is set, keep only the first `limit` rows.

    Each sorted partition numbers its rows locally and adds the row count of the preceding partitions.
    Ties are split across partitions by source partition id. The sorted rows are checkpointed
    first because range bounds are sampled, so recomputation could change the partition boundaries.
    """
    if limit is not None and limit <= MAX_TOP_K:
        top_k_df = df.orderBy(*order_by).limit(limit)
        return top_k_df.withColumn(
            name, F.row_number().over(Window.orderBy(*order_by)).cast("long")
        )

    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn("_sorted_id", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("_partition", F.shiftright("_sorted_id", POSITION_BITS))
    )
    # One row per partition, so the unpartitioned window and the broadcast stay small for any table size.
    row_offset = F.sum("count").over(Window.orderBy("_partition")) - F.col("count")
    offsets_df = (
        sorted_df.groupBy("_partition")
        .count()
        .select("_partition", row_offset.alias("_before"))
    )
    numbered_df = (
        sorted_df.join(F.broadcast(offsets_df), "_partition")
        .withColumn(
            name, F.col("_before") + F.col("_sorted_id") % (1 << POSITION_BITS) + 1
        )
        .drop("_partition", "_sorted_id", "_before")
    )
    return numbered_df if limit is None else numbered_df.filter(F.col(name) <= limit)
