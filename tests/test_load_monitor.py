"""Test that each load is profiled once and that metrics merged from the profiles match a full table scan."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcel_ledger.plans import load_monitor
from parcel_ledger.plans.invoice_loads import compact_table, invoice_merge_load
from parcel_ledger.plans.load_monitor import (
    EXACT_LOAD_QUALITY_SQL,
    approx_landed_profile,
    load_quality_monitor,
)
from tests.awkward import write_edge_case_tables
from tests.comparison import to_multiset, connect_duckdb
from tests.inspection import corrupt_files_preserving_metadata, stopped_while_writing
from tests.tables import parse_ts, append_parquet_file, make_df


def load(load_id: str, day: int, *states: str | None) -> list[dict]:
    return [
        {
            "_load_id": load_id,
            "_extracted_at": datetime(2025, 12, day),
            "sender_state": state,
        }
        for state in states
    ]


def collect_column_metrics(
    quality_df, column_name: str = "sender_state"
) -> list[tuple]:
    metrics_df = quality_df.filter(F.col("column_name") == column_name).orderBy(
        "load_no"
    )
    return list(map(tuple, metrics_df.drop("column_name", "load_no").collect()))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_counts_are_exact_and_estimates_are_within_tolerance(
    spark, sample_dir, tmp_path, target, tables
):
    data_dir = sample_dir if tables == "sample" else str(tmp_path)
    if tables == "awkward":
        write_edge_case_tables(tmp_path)
    actual = sorted(load_quality_monitor(spark, data_dir, target).collect())
    with connect_duckdb(data_dir) as connection:
        expected = sorted(connection.sql(EXACT_LOAD_QUALITY_SQL).fetchall())
    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        row[:-1] for row in expected
    )
    assert all(
        abs(approx[-1] - exact[-1]) <= max(1, 0.03 * exact[-1])
        for approx, exact in zip(actual, expected)
    )

    for profile in approx_landed_profile(spark, data_dir, target).collect():
        _, _, _, row_counts, filled_counts, _, _, distinct_counts = zip(
            *(row for row in expected if row[1] == profile.column_name)
        )
        assert (profile.loads, profile.filled_rows) == (
            len(row_counts),
            sum(filled_counts),
        )
        assert profile.filled_pct == pytest.approx(
            100 * sum(filled_counts) / sum(row_counts)
        )
        assert profile.distinct_estimate == pytest.approx(
            max(distinct_counts), rel=0.03
        )


def test_new_loads_are_profiled_once_without_rereading_old_loads(
    spark, source, target, report, monkeypatch
):
    monkeypatch.setattr(load_monitor, "MAX_FOLDERS", 1)
    source_dir = source(landed_invoices=load("first", 2, "CA", "CA", "ca", " ", ""))
    load_quality_monitor(spark, source_dir, target)
    corrupt_files_preserving_metadata(Path(source_dir), "*/part-*")
    append_parquet_file(
        Path(source_dir),
        "landed_invoices",
        *load("second", 3, "CA", None),
        *load("straggler", 1, *["TX"] * 15)
    )
    with stopped_while_writing("load_profiles"):
        load_quality_monitor(spark, source_dir, target)
    with stopped_while_writing("load_quality"):
        load_quality_monitor(spark, source_dir, target)
    corrupt_files_preserving_metadata(Path(source_dir), "*/part-*")

    assert collect_column_metrics(load_quality_monitor(spark, source_dir, target)) == [
        ("straggler", 15, 15, None, False, 1),
        ("first", 5, 4, 100.0, True, 4),
        ("second", 2, 1, 95.0, True, 4),
    ]
    assert report("Quality bands dropped")["columns_by_load"] == {
        "first": ["sender_state"],
        "second": ["sender_state"],
    }


def test_monitor_tracks_loads_across_schema_evolution_and_compaction(
    spark, source, tmp_path, target, report
):
    invoice_merge_load(
        spark, source(invoice_lines=[{}] * 3), target, "append", parse_ts("2026-02-27")
    )
    load_quality_monitor(spark, str(tmp_path), target)
    evolved_df = make_df(
        spark, "invoice_lines", {"import_time": parse_ts("2025-12-06")}
    ).withColumn("zone.code", F.lit(7))
    evolved_df.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    invoice_merge_load(spark, str(tmp_path), target, "append")
    compact_table(spark, target)

    quality_df = load_quality_monitor(spark, str(tmp_path), target)
    assert len(
        report("Loads to profile")["loads"]
    ) == 1 and quality_df.count() == 2 * len(evolved_df.columns)
    assert [row[1:] for row in collect_column_metrics(quality_df, "zone.code")] == [
        (3, 0, None, False, 0),
        (1, 1, 0.0, False, 1),
    ]


def test_empty_table_has_no_profile(spark, source, target):
    source_dir = source(landed_invoices=[])
    assert load_quality_monitor(spark, source_dir, target).collect() == []
    assert approx_landed_profile(spark, source_dir, target).collect() == []
