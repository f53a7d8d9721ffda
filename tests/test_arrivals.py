"""Check that nightly loads read only source files that are new or have rows in range, and match a full scan."""

import os
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from parcel_ledger import AS_OF
from parcel_ledger.plans.invoice_loads import (
    LINE_COLUMNS,
    invoice_incremental_extract,
    invoice_merge_load,
)
from parcel_ledger.sources import arrivals
from tests.comparison import to_multiset
from tests.inspection import (
    column,
    corrupt_files_preserving_metadata,
    stopped_while_writing,
    read_target_table,
)
from tests.tables import make_arrow_table, parse_ts


def line(description: str, transaction_date: str, import_time: str) -> dict:
    return {
        "charge_description": description,
        "transaction_date": transaction_date,
        "import_time": parse_ts(import_time),
    }


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "in box" / "invoice_lines.parquet"


@pytest.fixture
def arrive(inbox):
    def write_source_file(file_name: str, *lines: dict) -> Path:
        (inbox / file_name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table("invoice_lines", lines), inbox / file_name)
        return inbox / file_name

    return write_source_file


@pytest.fixture
def night(spark, inbox, target):
    def run_extract(day_offset: int = 0, **options) -> list[str]:
        invoice_incremental_extract(
            spark, str(inbox.parent), target, AS_OF + timedelta(day_offset), **options
        )
        return column(
            read_target_table(spark, target, "landed_invoices"), "charge_description"
        )

    return run_extract


def test_subsequent_run_reads_only_new_files(inbox, arrive, night, report):
    arrive("old-1", line("summer", "2025-07-01", "2025-07-05"))
    arrive(
        "old-2",
        line("a", "2025-12-03", "2025-12-05"),
        line("at the cursor", "12/4/2025", "2025-12-06"),
    )
    arrive("old-3", line("not due yet", "2026-01-20", "2026-01-25"))
    arrive("old-empty")
    assert night() == ["a", "at the cursor"]

    corrupt_files_preserving_metadata(inbox, "old-*")
    backdated_file = arrive(
        "new [1] 100%",
        line("b", "2025-12-05", "2025-12-06"),
        line("c", "2025-12-12", "2025-12-14"),
    )
    os.utime(backdated_file, (1, 1))
    assert night(1) == ["a", "at the cursor", "b", "c"] and report("Files chosen") == {
        "chosen": 1,
        "skipped": 4,
    }

    corrupt_files_preserving_metadata(inbox, "new*")
    assert night(2) == ["a", "at the cursor", "b", "c"] and report("Files chosen") == {
        "chosen": 0,
        "skipped": 5,
    }


def test_merge_load_skips_files_older_than_cursor(spark, inbox, target, arrive, night):
    arrive("old", line("a", "2025-12-03", "2025-12-05"))
    arrive("last", line("b", "2025-12-03", "2025-12-06"))
    night()
    corrupt_files_preserving_metadata(inbox, "old")
    arrive("new", line("c", "no date", "2025-12-07") | {"invoice_number": "INV2"})
    assert column(
        invoice_merge_load(spark, str(inbox.parent), target), "change_kind"
    ) == ["inserted", "replaced"]


def test_rewritten_file_is_reread_with_partition_column(spark, target, arrive, night):
    arrive("region=east/lines", line("summer", "2025-07-01", "2025-07-05"))
    arrive("region=west/lines", line("a", "2025-12-03", "2025-12-05"))
    night()
    arrive(
        "region=west/lines",
        line("a", "2025-12-03", "2025-12-05"),
        line("b", "2025-12-03", "2025-12-05"),
    )
    assert night() == ["a", "b"]
    assert column(read_target_table(spark, target, "landed_invoices"), "region") == [
        "west",
        "west",
    ]


def test_file_indexed_by_interrupted_run_is_loaded_on_retry(arrive, night):
    arrive("first", line("a", "2025-12-03", "2025-12-05"))
    night()
    arrive("second", line("same instant", "2025-12-03", "2025-12-05"))
    with stopped_while_writing("landed_invoices"):
        night()
    assert night() == night(force_full=True) == ["a", "same instant"]


def test_file_skipping_matches_full_scan(
    spark, tmp_path, target, arrive, night, monkeypatch
):
    """Cover a date window that advances into previously indexed files, and import times that tie at the cursor."""
    monkeypatch.setattr(arrivals, "MAX_FOLDERS", 2)
    rng = random.Random(2)
    lines = []
    full_scan_target = str(tmp_path / "plain")
    for day_offset in (0, 1, 3, 2):
        for file_index in range(4):
            day = date(2025, 12, 9) + timedelta(rng.randrange(6))
            import_times = (
                datetime.combine(day + timedelta(rng.randrange(3)), time.min)
                for _ in range(3)
            )
            batch = [
                line(f"{day_offset}-{file_index}", str(day), str(import_time))
                for import_time in import_times
            ]
            arrive(f"{day_offset}-{file_index}", *batch)
            lines += batch
        night(day_offset)
        pq.write_table(
            make_arrow_table("invoice_lines", lines), tmp_path / "invoice_lines.parquet"
        )
        invoice_incremental_extract(
            spark, str(tmp_path), full_scan_target, AS_OF + timedelta(day_offset)
        )
    actual, expected = (
        read_target_table(spark, path, "landed_invoices").select(*LINE_COLUMNS)
        for path in (target, full_scan_target)
    )
    assert to_multiset(actual) == to_multiset(expected) and 10 < expected.count() < len(
        lines
    )
