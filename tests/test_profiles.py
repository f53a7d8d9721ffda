from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from parcel_ledger.functions.parsing import parse_date
from parcel_ledger.plans import invoice_quality, load_audits
from parcel_ledger.plans.invoice_loads import invoice_incremental_extract
from parcel_ledger.plans.invoice_reports import tracking_list
from tests.comparison import to_multiset
from tests.inspection import column, read_csv_rows
from tests.tables import parse_ts, append_parquet_file, make_df


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, exact * 0.05)


def test_approx_identifier_cardinality_is_close_to_exact_counts(spark, sample_dir):
    lines = spark.read.parquet(f"{sample_dir}/invoice_lines.parquet").collect()
    estimates = invoice_quality.approx_identifier_cardinality(
        spark, sample_dir
    ).collect()
    assert [name for name, *_ in estimates] == list(invoice_quality.IDENTIFIER_COLUMNS)
    for name, filled_rows, estimate in estimates:
        non_empty_values = [line[name] for line in lines if line[name]]
        assert filled_rows == len(non_empty_values) and is_close(
            estimate, len(set(non_empty_values))
        )


def test_estimates_handle_high_cardinality_and_empty_columns(spark, tmp_path):
    df = spark.range(600_000).select(
        F.floor(F.col("id") / 2).cast("string").alias("many"), F.lit("").alias("none")
    )
    df.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    high_cardinality_stats, empty_stats = invoice_quality.approx_identifier_cardinality(
        spark, str(tmp_path), ["many", "none"]
    ).collect()
    assert is_close(
        high_cardinality_stats.distinct_estimate, 300_000
    ) and empty_stats == ("none", 0, 0)


def test_approx_window_candidates_are_close_to_exact_counts(spark, sample_dir):
    lines_df = spark.read.parquet(f"{sample_dir}/invoice_lines.parquet").filter(
        F.col("tracking_number").startswith("1Z")
    )
    candidates_by_run_date = defaultdict(list)
    for number, day in (
        lines_df.select("tracking_number", parse_date("transaction_date").alias("day"))
        .dropna()
        .collect()
    ):
        for days_later in range(79, 90):
            candidates_by_run_date[day + timedelta(days_later)].append(number)
    estimates = invoice_quality.approx_window_candidates(spark, sample_dir).collect()
    assert sorted(run_date for run_date, *_ in estimates) == sorted(
        candidates_by_run_date
    )
    for run_date, line_count, estimate in estimates:
        assert line_count == len(candidates_by_run_date[run_date]) and is_close(
            estimate, len(set(candidates_by_run_date[run_date]))
        )


def test_quality_band_lower_bounds_are_inclusive(spark, tmp_path):
    bands = {9500: "Excellent", 9499: "Good", 8000: "Good", 5000: "Fair", 4999: "Poor"}
    lines_df = spark.range(10_000).select(
        *(F.when(F.col("id") < filled, "x").alias(f"c{filled}") for filled in bands)
    )
    lines_df.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    completeness_df = invoice_quality.column_completeness(
        spark, str(tmp_path), lines_df.columns
    )
    assert [row.quality_band for row in completeness_df.collect()] == list(
        bands.values()
    )


def test_storage_report_counts_each_file_once(spark, tmp_path, target, report):
    append_parquet_file(tmp_path, "invoice_lines", {}, {}, {})
    append_parquet_file(tmp_path, "invoice_lines", {})
    append_parquet_file(tmp_path, "landed_invoices")
    size = sum(
        file.stat().st_size for file in (tmp_path / "invoice_lines.parquet").iterdir()
    )
    assert to_multiset(
        load_audits.storage_report(spark, str(tmp_path), target)
    ) == to_multiset(
        [
            ("invoice_lines", 4, 2, size, size / 4, size * 1.5 / 2**20),
            ("landed_invoices", 0, 0, 0, 0.0, 0.0),
        ]
    )
    assert sorted(
        file["row_count"]
        for file in read_csv_rows(report("Stored files listed")["export"])
    ) == ["1", "3"]


def test_profile_report_includes_all_sections_and_missing_columns(
    spark, tmp_path, report
):
    landed_df = make_df(spark, "landed_invoices", *[{}] * 6).drop(
        "invoice_currency_code"
    )
    landed_df.write.parquet(str(tmp_path / "landed_invoices.parquet"))
    summary = load_audits.invoice_profile_report(spark, str(tmp_path)).first()
    profile = report("Landed invoice profile")
    assert profile["missing_columns"] == ["invoice_currency_code"] and profile[
        "column_count"
    ] == len(landed_df.columns)
    sections = (
        "dates",
        "identifiers",
        "currencies",
        "amounts",
        "charges",
        "completeness",
        "newest_rows",
    )
    assert [len(profile[section]) for section in sections] == [3, 5, 0, 2, 1, 9, 5]
    assert (
        profile["row_ids"] == profile["total_rows"] == 6 and profile["total_bytes"] > 0
    )
    assert (summary.excellent_columns, summary.poor_columns) == (8, 1)


def test_reconciliation_reads_target_after_first_load(spark, source, target):
    source_dir = source(
        landed_invoices=[{}],
        invoice_lines=[{}, {"import_time": parse_ts("2025-12-06")}],
    )
    assert (
        not load_audits.extract_reconcile(spark, source_dir, target).first().up_to_date
    )
    invoice_incremental_extract(spark, source_dir, target)
    assert load_audits.extract_reconcile(spark, source_dir, target).first().up_to_date


def test_transaction_date_survey_reports_totals(spark, source, report):
    date_strings = ["2025-12-01", "12/1/2025", "12/1/2025", "2026-02-27", "N/A", ""]
    invoice_quality.transaction_date_survey(
        spark,
        source(invoice_lines=[{"transaction_date": text} for text in date_strings]),
    )
    metrics = report("Transaction dates")
    assert (
        metrics["smallest_text"],
        metrics["greatest_text"],
        metrics["distinct_texts"],
    ) == ("12/1/2025", "N/A", 4)
    assert (
        metrics["row_count"],
        metrics["rows_89_to_79_days_back"],
        metrics["rows_89_to_1_days_back"],
    ) == (5, 3, 4)
    assert [row["line_count"] for row in metrics["greatest_texts"]] == [1, 1, 1, 2]


@pytest.mark.parametrize(
    ("window", "numbers"),
    [
        ({}, ["early", "late", "undated"]),
        ({"first_day": date(2025, 12, 2)}, ["late"]),
        ({"last_day": date(2025, 12, 1)}, ["early"]),
    ],
)
def test_tracking_list_filters_by_optional_date_range(spark, source, window, numbers):
    dates_by_number = {"early": "12/1/2025", "late": "2025-12-02", "undated": None}
    lines = [
        {"tracking_number": number, "transaction_date": day}
        for number, day in dates_by_number.items()
    ]
    assert (
        column(
            tracking_list(spark, source(invoice_lines=lines), **window),
            "tracking_number",
        )
        == numbers
    )
