"""Check that lookups in the bucketed verdict and void state tables match a regular join without shuffling those tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcel_ledger.plans import label_only
from parcel_ledger.plans.label_only import label_only_filter, with_stored_verdicts
from parcel_ledger.plans.voiding import with_void_state
from parcel_ledger.sources.buckets import look_up, write_bucketed
from parcel_ledger.sources.folders import list_current_folders, next_write_folder
from parcel_ledger.statements import build_statement
from parcel_ledger.streaming.standings import parcel_standings, stream_tracking_verdicts
from tests.comparison import assert_matches_sql, to_multiset
from tests.inspection import (
    column,
    operators_up_to_join,
    partition_sizes,
    get_executed_plan,
    row_counts_per_folder,
    spark_settings,
)
from tests.tables import DELIVERED_BODY, parse_ts, append_parquet_file

SCHEMA = "key bigint, version int, value string"


@pytest.fixture
def table(spark, tmp_path) -> list[str]:
    """Write a bucketed table of even keys at version 5, append changes, and return its folders.

    The changes cover older, equal and newer versions, plus a new key.
    """
    table_dir = str(tmp_path / "it's a table")
    base_df = spark.range(0, 20_000, 2).select(
        F.col("id").alias("key"), F.lit(5), F.lit("stored")
    )
    write_bucketed(base_df.toDF("key", "version", "value"), table_dir, "key")
    for changes in (
        [(2, 4, "older"), (4, 5, "as old"), (6, 7, "newer")],
        [(6, 6, "late"), (7, 1, "new")],
    ):
        spark.createDataFrame(changes, SCHEMA).write.parquet(
            next_write_folder(spark, table_dir, append=True)
        )
    return list_current_folders(spark, table_dir)


@pytest.mark.parametrize("hot_key", [6, None])
def test_lookup_returns_latest_version_and_spreads_hot_key_across_partitions(
    spark, table, no_broadcasts, hot_key
):
    keys_df = spark.range(0, 24_000, 1, 16).withColumn(
        "key", F.when(F.col("id") % 3 == 2, hot_key).otherwise(F.col("id"))
    )
    keys_df = keys_df.union(
        spark.createDataFrame([(-1, 2), (-2, None)], "id long, key long")
    )
    expected_by_key = dict.fromkeys(range(0, 20_000, 2), "stored") | {
        4: "as old",
        6: "newer",
        7: "new",
    }
    actual = look_up(keys_df, table, SCHEMA, "key", "version", "entry").select(
        "id", "entry.value"
    )
    assert to_multiset(actual) == to_multiset(
        (row.id, expected_by_key.get(row.key)) for row in keys_df.collect()
    )
    assert max(partition_sizes(actual.filter(F.hash("id", "value") != 1))) < 24_000 / 8
    assert spark.catalog.listTables() == []


def test_bucketed_tables_are_not_shuffled_regardless_of_shuffle_partitions(
    spark, small_dir, target, no_broadcasts
):
    keys_df = parcel_standings(spark, small_dir, target).select(
        "tracking_number", "account_number"
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        joined = with_void_state(
            with_stored_verdicts(keys_df, target), small_dir, target
        )
        plan = get_executed_plan(joined)
    assert plan.count("Bucketed: true") == 2 and "Broadcast" not in plan
    scan_to_join_operators = list(operators_up_to_join(plan, "Bucketed: true"))
    assert (
        scan_to_join_operators.count("SortMergeJoin") == 2
        and "Exchange" not in scan_to_join_operators
    )

    results = label_only_filter(
        spark, small_dir, target, responses_path="never opened", stored_verdicts=True
    )
    assert_matches_sql(results, build_statement("label_only_filter"), small_dir)


def test_responses_are_read_once_and_verdicts_appended_until_compaction(
    spark, source, target, monkeypatch
):
    monkeypatch.setattr(label_only, "MAX_FOLDERS", 2)
    source_dir = source(
        tracking_responses=[{"tracking_number": str(i)} for i in range(200)]
    )
    stream_tracking_verdicts(spark, source_dir, target)
    for tracking_number, requested_at in (
        ("7", "2026-02-28"),
        ("8", "2026-02-01"),
        ("9", "2026-02-28"),
    ):
        for processed_file in Path(source_dir, "tracking_responses.parquet").iterdir():
            processed_file.unlink()
        response = {
            "tracking_number": tracking_number,
            "request_timestamp": parse_ts(requested_at),
            "response_json": DELIVERED_BODY,
        }
        append_parquet_file(Path(source_dir), "tracking_responses", response)
        verdicts = stream_tracking_verdicts(spark, source_dir, target)
    assert (
        row_counts_per_folder(target, "tracking_verdicts") == [200, 1, 200, 1]
        and verdicts.count() == 200
    )
    assert column(
        verdicts.filter(verdicts["outcome"] == "excluded"), "tracking_number"
    ) == ["7", "9"]


def test_filter_raises_when_stored_verdicts_are_missing(spark, source, target):
    with pytest.raises(ValueError, match="no stored verdicts"):
        label_only_filter(
            spark, source(invoice_lines=[{}]), target, stored_verdicts=True
        )
