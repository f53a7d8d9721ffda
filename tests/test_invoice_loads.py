import random
import re
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcel_ledger import RUN_TIME
from parcel_ledger.plans import invoice_loads
from parcel_ledger.plans.invoice_loads import (
    LINE_COLUMNS,
    compact_table,
    extract_catch_up,
    half_year_extract,
    invoice_full_reload,
    invoice_incremental_extract,
    invoice_merge_load,
    landed_table_compaction,
    window_snapshot_export,
)
from tests.comparison import to_multiset
from tests.inspection import (
    column,
    get_executed_plan,
    row_counts_per_folder,
    corrupt_files,
    stopped_while_writing,
    read_target_table,
)
from tests.tables import parse_ts, make_df


def line(description: str, import_time: str | None, **columns) -> dict:
    return {
        "charge_description": description,
        "import_time": import_time and parse_ts(import_time),
        **columns,
    }


@pytest.fixture
def extract(spark, source, target):
    return lambda *lines, **options: invoice_incremental_extract(
        spark, source(invoice_lines=lines), target, **options
    )


@pytest.fixture
def load(spark, source, target):
    return lambda mode, *lines: invoice_merge_load(
        spark, source(invoice_lines=lines), target, mode
    )


@pytest.fixture
def names(spark, target):
    return lambda table="landed_invoices": column(
        read_target_table(spark, target, table), "charge_description"
    )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [invoice_loads.MAX_BROADCAST_BYTES, 0],
    ids=["broadcast", "shuffled"],
)
def test_incremental_extract_completes_partially_loaded_import_time(
    spark, target, extract, names, report, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(invoice_loads, "MAX_BROADCAST_BYTES", broadcast_bytes)
    first_line = line("first", "2025-12-05", transaction_date="12/1/2025")
    new_lines = [
        line("same instant", "2025-12-05"),
        line("later", "2025-12-06"),
        line("later", "2025-12-06"),
    ]
    skipped_lines = [
        line("behind the cursor", "2025-12-04"),
        line("never imported", None),
    ]
    extract(first_line)
    snapshot_df = extract(first_line, *new_lines, *skipped_lines)
    assert names() == ["first", "later", "later", "same instant"]
    assert column(snapshot_df.filter(F.col("is_new")), "charge_description") == [
        "later",
        "later",
        "same instant",
    ]
    assert (
        len(set(column(read_target_table(spark, target, "window_snapshot"), "_row_id")))
        == 4
    )
    metrics = report("Invoice lines landed")
    assert (metrics["new_lines"], metrics["newest_import"]) == (
        3,
        parse_ts("2025-12-06"),
    )

    extract(first_line, *new_lines, *skipped_lines)
    assert report("Invoice lines landed")["new_lines"] == 0


def test_incremental_extract_prunes_old_loads_and_month_partitions(
    spark, target, extract, names
):
    history = []
    for month in range(7, 12):
        history.append(
            line(
                f"month {month}",
                f"2025-{month:02}-20",
                transaction_date=f"{month}/15/2025",
            )
        )
        extract(*history, as_of=date(2025, month, 15) + timedelta(85))
    corrupt_files(Path(target, "landed_invoices"), "*[1-3]-append/*/part-*")

    boundary_dates = {
        "2025-11-24": 0,
        "11/25/2025": 1,
        " 2025-12-1": 1,
        "12/05/2025": 1,
        "12/6/2025": 0,
    }
    snapshot_df = extract(
        *(line(text, "2025-12-07", transaction_date=text) for text in boundary_dates),
        as_of=date(2026, 2, 22),
    )
    assert column(snapshot_df, "charge_description") == sorted(
        text for text, in_window in boundary_dates.items() if in_window
    )
    december_df = read_target_table(spark, target, "landed_invoices").filter(
        F.col("transaction_month") == date(2025, 12, 1)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*transaction_month", get_executed_plan(december_df)
    )


def test_lines_at_cursor_timestamp_are_deduplicated_across_loads(extract, names):
    lines = [line(name, "2025-12-05") for name in "abc"]
    for count in (1, 2, 2, 3, 3):
        extract(*lines[:count])
    assert names() == ["a", "b", "c"]


def test_unpartitioned_target_is_migrated_without_data_loss(
    spark, target, extract, names
):
    for folder, name in (("000000001-append", "a"), ("000000002-append", "b")):
        make_df(spark, "landed_invoices", line(name, "2025-12-05")).write.parquet(
            f"{target}/landed_invoices/{folder}"
        )
    extract(line("b", "2025-12-05"), line("c", "2025-12-06"))
    assert names() == ["a", "b", "c"]


def test_initial_load_begins_at_window_start(extract, names):
    out_of_window_line = line("outside", "2025-12-20", transaction_date="2025-12-12")
    extract(
        line("early", "2025-11-30 23:59:59"),
        line("on time", "2025-12-01"),
        out_of_window_line,
    )
    assert names() == ["on time"]


def test_load_adds_lineage_and_preserves_new_columns(
    spark, tmp_path, target, extract, report
):
    extract(line("old", "2025-12-05"))
    evolved_df = make_df(
        spark, "invoice_lines", *[line("new", "2025-12-06")] * 2
    ).withColumn("zone.code", F.lit("7"))
    evolved_df.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    invoice_incremental_extract(spark, str(tmp_path), target)

    rows = (
        read_target_table(spark, target, "landed_invoices")
        .orderBy("import_time")
        .collect()
    )
    assert [row["zone.code"] for row in rows] == [None, "7", "7"]
    assert (
        len({row["_row_id"] for row in rows}) == 3
        and len({row["_load_id"] for row in rows}) == 2
    )
    assert {(row["_extracted_at"], row["_source_table"]) for row in rows} == {
        (RUN_TIME, "invoice_lines")
    }
    metrics = report("Snapshot published")
    assert (
        metrics["tracking_rows"],
        metrics["tracking_numbers"],
        metrics["first_day"],
    ) == (3, 1, date(2025, 12, 1))
    assert read_target_table(spark, target, "window_tracking_numbers").count() == 1


def test_column_type_change_raises_and_leaves_target_unchanged(
    spark, tmp_path, target, extract, names
):
    extract(line("old", "2025-12-05"))
    incompatible_df = make_df(
        spark, "invoice_lines", line("new", "2025-12-06")
    ).withColumn("billed_weight", F.lit(7))
    incompatible_df.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    with pytest.raises(ValueError, match="billed_weight is landed as string"):
        invoice_incremental_extract(spark, str(tmp_path), target)
    assert names() == ["old"]


@pytest.mark.parametrize("table", ["landed_invoices", "window_snapshot"])
def test_interrupted_load_does_not_lose_or_duplicate_lines(extract, names, table):
    lines = [line("a", "2025-12-05"), line("b", "2025-12-06")]
    extract(lines[0])
    with stopped_while_writing(table):
        extract(*lines)
    assert names("window_snapshot") == ["a"]
    extract(*lines)
    assert names() == names("window_snapshot") == ["a", "b"]


@pytest.mark.parametrize("job", [invoice_incremental_extract, invoice_merge_load])
def test_target_is_seeded_from_source_without_modifying_it(
    spark, source, target, names, job
):
    existing_line = line("earlier", "2025-12-05", invoice_number="INV0")
    source_dir = source(
        landed_invoices=[existing_line], invoice_lines=[line("new", "2025-12-06")]
    )
    original_files = {file: file.read_bytes() for file in Path(source_dir).glob("*/*")}
    with stopped_while_writing("landed_invoices"):
        job(spark, source_dir, target)
    for _ in range(2):
        job(spark, source_dir, target)
        assert names() == ["earlier", "new"]
    assert {
        file: file.read_bytes() for file in Path(source_dir).glob("*/*")
    } == original_files


def test_forced_reload_ignores_and_resets_cursor(extract, names):
    extract(line("withdrawn", "2025-12-20"))
    for _ in range(2):
        extract(line("a", "2025-11-01"), line("no time", None), force_full=True)
    assert names() == ["a"]
    extract(line("behind the old cursor", "2025-12-02"))
    assert names() == ["a", "behind the old cursor"]


def test_full_reload_matches_python_reference(spark, sample_dir):
    def normalize_date(text):
        for date_format in ("%Y-%m-%d", "%m/%d/%Y"):
            try:
                return (
                    datetime.strptime((text or "").strip(" "), date_format)
                    .date()
                    .isoformat()
                )
            except ValueError:
                continue
        return text

    window_dates = {f"2025-12-{day:02}" for day in range(1, 12)}
    expected = [
        [
            (
                normalize_date(row[name])
                if name in ("invoice_date", "transaction_date")
                else row[name]
            )
            for name in LINE_COLUMNS
        ]
        for row in spark.read.parquet(f"{sample_dir}/invoice_lines.parquet").collect()
        if row.import_time and normalize_date(row.transaction_date) in window_dates
    ]
    loaded_df = invoice_full_reload(spark, sample_dir)
    assert expected and to_multiset(loaded_df.select(*LINE_COLUMNS)) == to_multiset(
        expected
    )
    assert loaded_df.agg(
        F.count_distinct("_row_id"), F.count_distinct("_load_id")
    ).first() == (len(expected), 1)


def test_empty_window_clears_previous_snapshot(extract, names):
    extract(line("a", "2025-12-05"))
    extract(line("a", "2025-12-05"), as_of=date(2026, 6, 1))
    assert names("window_snapshot") == [] and names() == ["a"]


@pytest.mark.parametrize(("end_days", "last_day"), [(85, 9), (89, 5)])
def test_lookback_window_is_relative_to_as_of_date(spark, source, end_days, last_day):
    days = [f"2025-07-{day:02}" for day in range(1, 15)]
    source_dir = source(landed_invoices=[{"transaction_date": day} for day in days])
    snapshot_df = window_snapshot_export(
        spark, source_dir, as_of=date(2025, 10, 2), start_days=89, end_days=end_days
    )
    assert column(snapshot_df, "transaction_date") == days[4:last_day]


def test_merge_replaces_whole_invoices_and_quarantines_keyless_lines(load, names):
    initial_lines = [
        line("old 1", "2025-12-01"),
        line("old 2", "2025-12-01"),
        line("kept", "2025-12-02", invoice_number="B"),
    ]
    keyless_line = line("keyless", "2025-12-05", invoice_number="")
    updates = [
        line("superseded", "2025-12-03"),
        line("new", "2025-12-04"),
        keyless_line,
    ]
    load("merge", *initial_lines)
    with stopped_while_writing("landed_invoices"):
        load("merge", *initial_lines, *updates)
    assert names() == ["kept", "old 1", "old 2"]
    for _ in range(2):
        load("merge", *initial_lines, *updates)
        assert names() == ["kept", "new"] and names("keyless_invoice_lines") == [
            "keyless"
        ]


@pytest.mark.parametrize(
    "broadcast_bytes",
    [invoice_loads.MAX_BROADCAST_BYTES, 0],
    ids=["broadcast", "shuffled"],
)
def test_merge_writes_only_changed_invoices_and_is_visible_to_readers(
    spark, source, target, load, names, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(invoice_loads, "MAX_BROADCAST_BYTES", broadcast_bytes)
    load(
        "replace",
        *(
            line("old", "2025-12-01", invoice_number=str(number))
            for number in range(50)
        ),
    )
    load(
        "merge",
        line("moved", "2025-12-02", invoice_number="7", transaction_date="2026-01-05"),
    )
    assert row_counts_per_folder(target, "landed_invoices") == [50, 1]
    assert window_snapshot_export(spark, source(), target).count() == 49
    compact_table(spark, target)
    assert row_counts_per_folder(target, "landed_invoices")[-1] == 50 and names() == [
        "moved",
        *["old"] * 49,
    ]


@pytest.mark.parametrize(
    "broadcast_bytes",
    [invoice_loads.MAX_BROADCAST_BYTES, 0],
    ids=["broadcast", "shuffled"],
)
def test_compaction_keeps_duplicates_only_from_earliest_load(
    spark, source, target, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(invoice_loads, "MAX_BROADCAST_BYTES", broadcast_bytes)

    def make_landed_row(row_id, load_id, day, **columns):
        return {
            "_row_id": row_id,
            "_load_id": load_id,
            "_extracted_at": parse_ts(f"2025-12-0{day}"),
            **columns,
        }

    source_dir = source(
        landed_invoices=[
            make_landed_row("first", "m", 5, transaction_date="12/1/2025"),
            make_landed_row("charged twice", "m", 7, invoice_date=" 12/06/2025"),
            make_landed_row("brought again", "a", 6),
            make_landed_row("loses the tie", "n", 5),
            make_landed_row(
                "a microsecond later",
                "a",
                6,
                import_time=parse_ts("2025-12-05 01:00:00.000001"),
            ),
            make_landed_row("empty is not null", "a", 6, shipment_date=""),
            make_landed_row("undated", "a", 6, transaction_date="N/A"),
        ]
    )
    with stopped_while_writing("landed_invoices"):
        landed_table_compaction(spark, source_dir, target)
    december_row_ids = [
        "first",
        "charged twice",
        "a microsecond later",
        "empty is not null",
    ]
    for _ in range(2):
        compacted_df = landed_table_compaction(spark, source_dir, target)
        assert to_multiset(
            compacted_df.select(
                "_row_id", "transaction_month", "transaction_date", "invoice_date"
            )
        ) == to_multiset(
            [
                *(
                    (row_id, date(2025, 12, 1), "2025-12-01", "2025-12-06")
                    for row_id in december_row_ids
                )
            ]
            + [("undated", None, "N/A", "2025-12-06")]
        )
        quarantined_df = read_target_table(spark, target, "reloaded_invoice_lines")
        assert column(quarantined_df, "_row_id") == ["brought again", "loses the tie"]
    assert (
        landed_table_compaction(spark, source(landed_invoices=[])).dtypes
        == compacted_df.dtypes
    )


def test_append_replace_and_invalid_write_modes(load, names):
    lines = [line("a", "2025-01-01"), line("b", "2025-01-02")]
    assert column(load("append", lines[0]), "change_kind") == ["inserted"]
    assert column(load("append", *lines), "change_kind") == ["extended"]
    assert names() == ["a", "b"]
    assert column(load("replace", lines[0]), "change_kind") == ["replaced"]
    assert names() == ["a"]
    with pytest.raises(ValueError, match="mode must be one of"):
        load("upsert")


def test_period_extract_preserves_date_strings_and_reports_daily_counts(
    spark, source, target, report
):
    date_strings = ["6/30/2025", "7/1/2025", "2025-07-01", "12/31/2025"]
    half_year_extract(
        spark,
        source(invoice_lines=[{"transaction_date": text} for text in date_strings]),
        target,
    )
    assert column(
        read_target_table(spark, target, "period_invoices"), "transaction_date"
    ) == sorted(date_strings[1:])
    metrics = report("Period extracted")
    assert (metrics["row_count"], metrics["first_day"], metrics["distinct_days"]) == (
        3,
        date(2025, 7, 1),
        2,
    )
    assert metrics["newest_days"] == [(date(2025, 12, 31), 1), (date(2025, 7, 1), 2)]


RUN_DATES = (date(2026, 2, 15), date(2026, 2, 19))


@pytest.fixture
def backlog():
    randrange = random.Random(3).randrange
    days = [date(2025, 11, 16) + timedelta(randrange(20)) for _ in range(300)]
    import_times = [
        parse_ts("2026-02-12 02:00") + timedelta(hours=12 * randrange(16)) for _ in days
    ]
    return [
        {"transaction_date": f"{day:%m/%d/%Y}", "import_time": ts}
        for day, ts in zip(days, import_times)
    ]


def test_backfill_matches_sequential_nightly_runs(
    spark, source, target, backlog, extract, report
):
    backfill_target = f"{target}-caught-up"
    runs = (
        extract_catch_up(
            spark, source(invoice_lines=backlog), backfill_target, *RUN_DATES
        )
        .orderBy("run_date")
        .collect()
    )
    for run in runs:
        run_start = datetime.combine(run.run_date, time(2))
        extract(
            *(row for row in backlog if row["import_time"] < run_start),
            as_of=run.run_date,
        )
        metrics = report("Invoice lines landed")
        assert (run.loaded_lines, run.cursor_after) == (
            metrics["new_lines"],
            metrics["newest_import"],
        )
        assert (
            run.window_lines - run.skipped_lines
            == report("Snapshot published")["row_count"]
        )

    backfilled_df = read_target_table(spark, backfill_target, "landed_invoices")
    nightly_df = read_target_table(spark, target, "landed_invoices")
    assert to_multiset(backfilled_df.select(*LINE_COLUMNS)) == to_multiset(
        nightly_df.select(*LINE_COLUMNS)
    )
    load_sizes = [
        count
        for _, count in sorted(backfilled_df.groupBy("_load_id").count().collect())
    ]
    assert load_sizes == [run.loaded_lines for run in runs]
    assert runs[-1].skipped_lines > 0


def test_interrupted_backfill_resumes_from_first_incomplete_run(
    spark, source, target, backlog, report
):
    source_dir = source(invoice_lines=backlog)
    expected = to_multiset(
        extract_catch_up(spark, source_dir, f"{target}-undisturbed", *RUN_DATES)
    )
    with stopped_while_writing("landed_invoices", after_writes=2):
        extract_catch_up(spark, source_dir, target, *RUN_DATES)
    for remaining_runs in (3, 0):
        resumed_df = extract_catch_up(spark, source_dir, target, *RUN_DATES)
        assert (
            report("Nights caught up")["nights_run"] == remaining_runs
            and to_multiset(resumed_df) == expected
        )
    assert read_target_table(spark, target, "landed_invoices").count() == max(
        column(resumed_df, "total_lines")
    )
