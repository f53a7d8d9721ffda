"""Streaming output is independent of micro-batch boundaries and of restarts between batches."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from parcel_ledger.plans import voiding
from parcel_ledger.streaming import jobs
from tests.awkward import write_edge_case_tables
from tests.comparison import to_multiset
from tests.inspection import (
    column,
    row_counts_per_folder,
    corrupt_files,
    stopped_while_writing,
    read_target_table,
)
from tests.tables import DELIVERED_BODY, parse_ts, append_parquet_file

STREAMED_TABLES = {
    jobs.stream_past_days: "invoice_lines",
    jobs.stream_import_hours: "invoice_lines",
    jobs.stream_response_classification: "tracking_responses",
    jobs.stream_label_only_watchlist: "tracking_responses",
    jobs.stream_void_state: "void_attempts",
    jobs.stream_sensor_dedupe: "sensor_readings",
}


@pytest.fixture(scope="module")
def all_rows(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("streams")
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.mark.parametrize("committed", [False, True])
def test_replayed_batch_is_not_double_counted(spark, source, target, committed):
    source_dir = source(invoice_lines=[{}, {}])
    with stopped_while_writing("import_hours", committed=committed):
        jobs.stream_import_hours(spark, source_dir, target)
    append_parquet_file(Path(source_dir), "invoice_lines", {})
    assert column(
        jobs.stream_import_hours(spark, source_dir, target), "line_count"
    ) == [3]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_sensor_dedupe, "distinct_readings"),
        (jobs.stream_label_only_watchlist, "label_only_watchlist"),
        (jobs.stream_void_state, "void_state"),
    ],
)
def test_committed_batch_is_not_duplicated_after_restart(
    spark, source, target, job, table
):
    source_dir = source(**{STREAMED_TABLES[job]: [{}, {}]})
    with stopped_while_writing(table, committed=True):
        job(spark, source_dir, target)
    assert job(spark, source_dir, target).count() == 1


def test_ingest_loads_lines_dated_after_stream_start(spark, source, target):
    def make_line(transaction_date):
        return {
            "transaction_date": transaction_date,
            "import_time": parse_ts("2026-03-01"),
        }

    source_dir = source(invoice_lines=[make_line("2025-11-30"), make_line("2/28/2026")])
    assert jobs.stream_past_days(spark, source_dir, target).isEmpty()
    jobs.stream_invoice_ingest(spark, source_dir, target)
    append_parquet_file(Path(source_dir), "invoice_lines", make_line("2026-07-04"))
    landed_df = jobs.stream_invoice_ingest(
        spark, source_dir, target, as_of=date(2026, 3, 1)
    )
    assert column(landed_df, "transaction_date") == ["2026-02-28", "2026-07-04"]


def test_void_state_is_written_incrementally_until_compaction(
    spark, source, target, monkeypatch
):
    monkeypatch.setattr(voiding, "MAX_FOLDERS", 3)
    source_dir = source(
        void_state=[
            {"tracking_number": str(number), "status": "error"} for number in range(500)
        ]
    )
    # The second attempt is older than the stored row; the third has the same timestamp as the stored row.
    for number, attempted_at in [
        ("1", "2026-02-27"),
        ("2", "2026-02-01"),
        ("3", "2026-02-20 05:00"),
    ]:
        append_parquet_file(
            Path(source_dir),
            "void_attempts",
            {"tracking_number": number, "attempted_at": parse_ts(attempted_at)},
        )
        state_df = jobs.stream_void_state(spark, source_dir, target)
    assert (
        row_counts_per_folder(target, "void_state") == [500, 1, 1, 500, 1]
        and state_df.count() == 500
    )
    assert column(
        state_df.filter(state_df["status"] == "voided"), "tracking_number"
    ) == ["1", "3"]


def test_watchlist_batch_writes_only_changed_rows(spark, source, target, monkeypatch):
    monkeypatch.setattr(jobs, "MAX_FOLDERS", 2)
    source_dir = source(
        tracking_responses=[{"tracking_number": str(number)} for number in range(200)]
    )
    jobs.stream_label_only_watchlist(spark, source_dir, target)
    for number in "78":
        delivered = {
            "tracking_number": number,
            "request_timestamp": parse_ts("2026-02-28"),
            "response_json": DELIVERED_BODY,
        }
        append_parquet_file(Path(source_dir), "tracking_responses", delivered)
        watchlist_df = jobs.stream_label_only_watchlist(spark, source_dir, target)
    assert (
        row_counts_per_folder(target, "label_only_watchlist") == [200, 1, 200, 1]
        and watchlist_df.count() == 200
    )
    assert column(
        watchlist_df.filter(~watchlist_df["still_label_only"]), "tracking_number"
    ) == ["7", "8"]


def test_deduplication_reads_only_date_partitions_in_batch(spark, source, target):
    monday, tuesday, wednesday = (
        {"read_at": parse_ts(f"2026-02-{day} 10:00")} for day in (23, 24, 25)
    )
    source_dir = source(sensor_readings=[monday, tuesday])
    jobs.stream_sensor_dedupe(spark, source_dir, target)
    corrupt_files(Path(target, "distinct_readings"), "*/read_day=2026-02-24/part-*")
    append_parquet_file(Path(source_dir), "sensor_readings", monday, wednesday)
    jobs.stream_sensor_dedupe(spark, source_dir, target)
    appended_partitions = Path(target, "distinct_readings").glob("*2-append/read_day=*")
    assert [path.name for path in appended_partitions] == ["read_day=2026-02-25"]


def test_running_watchlist_is_readable_between_batches_and_uses_rocksdb_state_store(
    spark, source, target
):
    early_ts = parse_ts("2026-02-01")
    late_ts = parse_ts("2026-02-09")
    source_dir = source(
        tracking_responses=[
            {"request_timestamp": late_ts, "response_json": DELIVERED_BODY}
        ]
    )
    original_conf = {key: spark.conf.get(key, None) for key in jobs.ROCKSDB_STATE_CONF}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_label_only_watchlist,
            spark,
            source_dir,
            target,
            interval="100 milliseconds",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert read_target_table(spark, target, "label_only_watchlist").isEmpty()
            append_parquet_file(
                Path(source_dir), "tracking_responses", {"request_timestamp": early_ts}
            )
            query.processAllAvailable()
            watchlist_df = read_target_table(spark, target, "label_only_watchlist")
            assert to_multiset(watchlist_df.drop("tracking_number")) == to_multiset(
                [(early_ts, early_ts, late_ts, False)]
            )
            assert any(
                "rocksdb" in metric
                for metric in query.recentProgress[0]["stateOperators"][0][
                    "customMetrics"
                ]
            )
        finally:
            query.stop()
    assert to_multiset(future.result()) == to_multiset(watchlist_df)
    assert {
        key: spark.conf.get(key, None) for key in jobs.ROCKSDB_STATE_CONF
    } == original_conf
