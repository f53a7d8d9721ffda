"""Test that salting and row numbering give correct results and balanced partitions when one key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F

from parcel_ledger.operators.balancing import MAX_TOP_K, add_row_numbers, salt_hot_keys
from tests.comparison import to_multiset
from tests.inspection import column, partition_sizes, get_executed_plan, spark_settings

ROW_COUNT = 48_000
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(params=[0, None], ids=["hot value", "hot null"])
def skewed(request, spark):
    """Return a DataFrame in which a third of the rows are exact duplicates."""
    key = F.when(F.col("id") % 3 == 0, F.lit(request.param)).otherwise(F.col("id"))
    return spark.range(0, ROW_COUNT, 1, 16).select(key.alias("key"))


@pytest.fixture
def table(spark):
    return (
        spark.range(0, ROW_COUNT, 2)
        .groupBy(F.col("id").alias("key"))
        .agg(F.max(-F.col("id")).alias("value"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, table, how, no_broadcasts):
    salted_df, lookup_df = salt_hot_keys(skewed, table, "key")
    assert to_multiset(
        salted_df.join(lookup_df, ["key", "salt"], how).drop("salt")
    ) == to_multiset(skewed.join(table, "key", how))


def test_salting_reduces_skew_with_limited_lookup_replication(
    spark, skewed, table, no_broadcasts
):
    def max_partition_size(joined_df):
        return max(partition_sizes(joined_df.filter(F.hash("key", "value") != 1)))

    salted_df, lookup_df = salt_hot_keys(skewed, table, "key")
    with spark_settings(spark, MANY_PARTITIONS_CONF):
        assert max_partition_size(skewed.join(table, "key", "left")) >= ROW_COUNT / 3
        assert (
            max_partition_size(salted_df.join(lookup_df, ["key", "salt"], "left"))
            < ROW_COUNT / 8
        )
    assert lookup_df.count() < table.count() * 1.25


def test_salt_is_optimized_out_of_plan_without_hot_keys(spark, table, no_broadcasts):
    salted_df, lookup_df = salt_hot_keys(
        spark.range(ROW_COUNT).toDF("key"), table, "key"
    )
    assert "salt" not in get_executed_plan(
        salted_df.join(lookup_df, ["key", "salt"], "left").drop("salt")
    )


def test_row_numbers_are_global_and_ties_are_spread_across_partitions(spark, skewed):
    with spark_settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = add_row_numbers(skewed, [F.asc_nulls_last("key")], "place")
    sizes = partition_sizes(numbered_df)
    assert len(sizes) > 8 and max(sizes) < ROW_COUNT / 8
    assert sorted((row.place, row.key) for row in numbered_df.collect()) == list(
        enumerate(column(skewed, "key"), start=1)
    )


@pytest.mark.parametrize("limit", [7, MAX_TOP_K + 1])
def test_small_and_large_limits_return_top_rows(spark, limit):
    top_df = add_row_numbers(spark.range(5000, 0, -1), ["id"], "place", limit)
    assert sorted(top_df.collect()) == [
        (row_number, row_number) for row_number in range(1, limit + 1)
    ]
