"""Tests for report jobs on small inputs with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from parcel_ledger.__main__ import JOBS
from tests.comparison import to_multiset
from tests.tables import make_activity, parse_ts, body

DEC_1 = date(2025, 12, 1)
DEC_2 = date(2025, 12, 2)


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples, parsing strings in timestamp columns."""
    timestamp_flags = [
        name.endswith(("_time", "_at", "_timestamp")) for name in columns.split()
    ]
    return [
        {
            name: parse_ts(value) if is_ts and value else value
            for name, is_ts, value in zip(columns.split(), timestamp_flags, row)
        }
        for row in values
    ]


def make_single_column_rows(column_name: str, *values: object) -> list[dict]:
    return rows(column_name, *((value,) for value in values))


@pytest.fixture
def result(spark, source):
    """Return a function that runs a job on the given tables and collects the selected columns as a multiset of rows."""

    def run_job(
        job_name: str,
        columns: str = "*",
        options: dict | None = None,
        **tables: list[dict],
    ):
        return to_multiset(
            JOBS[job_name](spark, source(**tables), **(options or {})).select(
                columns.split()
            )
        )

    return run_job


def test_gap_diagnosis_matches_duplicate_lines_one_to_one(result):
    columns = "charge_description transaction_date import_time"
    source = [("tripled", "12/1/2025", "2025-12-03")] * 3 + [
        ("at the cursor", "2025-12-01", "2025-12-05")
    ]
    source += [("never imported", "2025-12-01", None), ("undated", "N/A", "2025-12-09")]
    landed = [("tripled", "2025-12-01", "2025-12-03")] * 2 + [
        ("withdrawn", "2025-12-02", "2025-12-05")
    ]
    tables = {
        "invoice_lines": rows(columns, *source),
        "landed_invoices": rows(columns, *landed),
    }
    assert result("extract_gap_diagnosis", **tables) == to_multiset(
        [(DEC_1, 5, 2, 2, 1, 2, 0), (DEC_2, 0, 1, 0, 0, 0, 1), (None, 1, 0, 0, 1, 0, 0)]
    )


def test_failed_calls_are_classified_and_recovered_only_by_later_success(result):
    calls = rows(
        "tracking_number request_timestamp response_status_code response_json exception_type",
        *[("a", "2025-12-01 10:00", 429, None, None)] * 2,
        ("a", "2025-12-01 11:00", 429, None, None),
        ("a", "2025-12-02 09:00", 200, "{}", None),
        ("a", "2025-12-02 10:00", 500, "{}", None),
        ("b", "2025-12-01 10:00", None, None, "request.Timeout"),
        ("c", "2025-12-01 10:00", 200, "[]", None),
        ("c", "2025-12-01 11:00", None, None, None),
    )
    assert result("api_error_report", tracking_responses=calls) == to_multiset(
        [
            (DEC_1, "rate_limit", 2, 1, 2),
            (DEC_1, "request_exception", 2, 2, 0),
            (DEC_1, "unexpected_error", 1, 1, 0),
            (DEC_2, "http_error", 1, 1, 0),
        ]
    )


def test_import_slices_start_at_first_import_and_are_end_exclusive(result):
    import_times = [
        "2025-12-01 10:20:00.5",
        "2025-12-01 11:20:00.499999",
        "2025-12-01 11:20:00.5",
        "2025-12-01 13:30",
        None,
    ]
    lines = rows(
        "import_time invoice_number", *zip(import_times, ["A", "A", "", "B", "C"])
    )
    boundaries = [parse_ts(f"2025-12-01 {hour}:20:00.5") for hour in range(10, 15)]
    assert result("import_slices", invoice_lines=lines) == to_multiset(
        [
            (0, *boundaries[0:2], 2, 1),
            (1, *boundaries[1:3], 1, 0),
            (3, *boundaries[3:5], 1, 1),
        ]
    )


def test_label_only_export_has_one_row_per_account_including_null_and_empty(result):
    lines = rows(
        "account_number transaction_date",
        (None, "11/21/2025"),
        ("", "2025-12-30"),
        *[(" 007 ", "2025-12-01")] * 2,
        ("too old", "2025-11-20"),
        ("too young", "2025-12-31"),
    )
    common_values = (
        "Shipper created a label; UPS has not received the package yet.",
        "MP",
        "M",
        "20260228_020000",
    )
    assert result(
        "label_only_csv_export", invoice_lines=lines, tracking_responses=[{}]
    ) == to_multiset(
        ("1ZAAAAAA0300000001", account, *common_values) for account in ("", "", " 007 ")
    )


def test_tracking_lookup_dense_ranks_shipment_dates_with_nulls_last(result):
    placeholder_number = "1Z0000000000000000"
    dates = ["12/2/2025", "2025-12-02", "2025-12-01", "N/A", None]
    lines = rows(
        "tracking_number shipment_date",
        *((placeholder_number, day) for day in dates),
        (f"{placeholder_number} ", "2026-01-01"),
    )
    assert result(
        "tracking_lookup", "shipment_day recency_rank", invoice_lines=lines
    ) == to_multiset([(DEC_2, 1), (DEC_2, 1), (DEC_1, 2), (None, 3), (None, 3)])


def test_iso_conformity_checks_format_of_entire_string(result):
    date_strings = ["2025-12-01", "0000-00-00", "2025-12-1", "2025-12-01\n", "", None]
    landed = [
        {"transaction_date": value, "invoice_date": None} for value in date_strings
    ]
    assert result("iso_conformity", landed_invoices=landed) == to_multiset(
        [
            ("earlier", "transaction_date", 5, 2, 40.0, False),
            ("earlier", "invoice_date", 0, 0, None, True),
        ]
    )


def test_amounts_are_binned_after_rounding_and_last_bin_includes_upper_bound(result):
    amounts = make_single_column_rows(
        "net_amount",
        "0",
        "-0.0004",
        "1.999",
        "1.9995",
        "98",
        "100",
        "100.001",
        "-0.001",
        "$5",
    )
    bin_counts = {0: 3, 1: 1, 49: 2}
    assert result("amount_histogram", invoice_lines=amounts) == to_multiset(
        (bin_index, 2 * bin_index, 2 * bin_index + 2, bin_counts.get(bin_index, 0))
        for bin_index in range(50)
    )


def test_batch_acceptance_counts_null_items_and_deduplicates_rejection_reasons(result):
    rejections = [
        {"error": {"message": "Bad number"}},
        {"error": {"message": "Bad number"}},
        {"error": None},
    ]
    response = {"data": {"accepted": [{}, None], "rejected": rejections}}
    batches = rows("batch_number batch_result", (1, response), (2, None))
    assert result("batch_acceptance", tracker_batches=batches) == to_multiset(
        [(1, 2, 3, ["Bad number", "Unknown error"]), (2, 0, 0, [])]
    )


def test_dates_are_aggregated_across_formats(result):
    lines = rows(
        "transaction_date shipment_date tracking_number",
        ("2025-12-02", "12/1/2025", "1Za"),
        ("12/2/2025", "2025-12-01", "1Za"),
        ("12/02/2025", None, "other"),
        ("2026-01-01", None, ""),
        ("2025-12-01", "", None),
        *[("N/A", None, "1Zb")] * 4,
    )
    new_year = date(2026, 1, 1)
    assert result("busiest_days", invoice_lines=lines) == to_multiset(
        [(1, DEC_2, 3), (2, DEC_1, 1), (3, new_year, 1)]
    )
    assert result("daily_volume", invoice_lines=lines) == to_multiset(
        [
            (DEC_2, DEC_1, 2, 1),
            (DEC_2, None, 1, 0),
            (new_year, None, 1, 0),
            (DEC_1, None, 1, 0),
            (None, None, 4, 1),
        ]
    )
    assert result("invoice_extent", invoice_lines=lines) == to_multiset(
        [(9, DEC_1, new_year, 7, 3)]
    )


def test_charge_reports_count_all_lines_and_average_parseable_amounts(result):
    charges = [
        ("b", "-0.01"),
        ("b", "0"),
        ("b", "N/A"),
        ("a", "1.005"),
        ("B", None),
        ("", "9"),
        (None, "9"),
    ]
    lines = rows("charge_description net_amount", *charges)
    negative_cent = Decimal("-0.01")
    rounded_up = Decimal("1.01")
    assert result("charge_profile", invoice_lines=lines) == to_multiset(
        [
            (1, "b", 3, negative_cent, negative_cent),
            (2, "B", 1, None, None),
            (3, "a", 1, rounded_up, rounded_up),
        ]
    )
    assert result(
        "top_charges", options={"top": 2}, invoice_lines=lines
    ) == to_multiset([(1, "b", 3), (2, "B", 1)])


def test_currency_share_denominator_includes_currencies_outside_top_n(result):
    lines = make_single_column_rows(
        "invoice_currency_code", "USD", "USD", "USD", "USD", "usd", "EUR", "", None
    )
    assert result(
        "currency_share", options={"top": 2}, invoice_lines=lines
    ) == to_multiset([(1, "USD", 4, 66.67), (2, "EUR", 1, 16.67)])


def test_sender_states_are_case_sensitive(result):
    lines = make_single_column_rows(
        "sender_state", "TX", "TX", "ca", "CA", "", "", "", None
    )
    assert result("top_sender_states", invoice_lines=lines) == to_multiset(
        [(1, "TX", 2), (2, "CA", 1), (3, "ca", 1)]
    )


def test_completeness_is_excellent_from_95_percent_and_poor_below_50(result):
    lines = [
        {
            "sender_state": "TX" * (n < 19),
            "receiver_state": "TX" if n < 10 else None,
            "net_amount": " " * (n < 7),
        }
        for n in range(20)
    ]
    summary = result(
        "completeness_summary", options={"columns": list(lines[0])}, invoice_lines=lines
    )
    assert summary == to_multiset([(60.0, 1, 1)])


def test_customer_tier_lower_bounds_are_exclusive(result):
    purchases = [
        ("a", "500.00"),
        ("b", "100.00"),
        ("c", "500.01"),
        ("d", "600.00"),
        ("d", "400.01"),
    ]
    orders = [
        {
            "order_id": str(order_id),
            "customer_id": customer_id,
            "unit_price": Decimal(price),
        }
        for order_id, (customer_id, price) in enumerate(purchases)
    ]
    assert result("customer_tier_summary", shop_orders=orders * 2) == to_multiset(
        [
            ("Regular", 2, 2, 600, 300.0),
            ("Premium", 1, 1, Decimal("500.01"), 500.01),
            ("VIP", 1, 2, Decimal("1000.01"), 1000.01),
        ]
    )


def test_domain_and_post_counts_exclude_malformed_json(result):
    # The email addresses are dummy values. The last payload in each list is intentionally truncated.
    users = [
        '{"email": "a@x.example"}',
        '{"email": "b@x.example"}',
        '{"email": "c@X.example"}',
        "{}",
        '{"email',
    ]
    posts = [
        '{"body": " one  two\\nthree"}',
        '{"body": ""}',
        '{"body": null}',
        '{"body',
    ]
    records = make_single_column_rows("payload", *users) + [
        {"endpoint": "posts", "payload": post} for post in posts
    ]
    assert result("email_domain_counts", api_records=records) == to_multiset(
        [("x.example", 2, 1), ("X.example", 1, 2), (None, 1, 3)]
    )
    assert result("post_totals", api_records=records) == to_multiset([(3, 1.5)])


def test_pagination_returns_full_rows_and_breaks_ties_deterministically(result):
    import_times = ["2025-12-09", "2025-12-05", "2025-12-05", "2025-12-05", None]
    lines = rows("import_time account_number", *zip(import_times, "zcbay"))
    pages = [
        result(
            "invoice_page",
            "row_no account_number",
            {"page_no": page, "page_size": 2},
            invoice_lines=lines,
        )
        for page in (1, 2, 3)
    ]
    assert pages == [
        to_multiset([(1, "z"), (2, "a")]),
        to_multiset([(3, "b"), (4, "c")]),
        to_multiset([(5, "y")]),
    ]


def test_load_statistics_are_reported_per_load_and_in_total(result):
    ts_by_day = {day: parse_ts(f"2025-12-0{day}") for day in range(1, 8)}
    landed = rows(
        "_load_id _source_table _extracted_at import_time",
        ("a", "lines", "2025-12-03", "2025-12-02"),
        ("a", "other", "2025-12-04", "2025-12-01"),
        ("b", "lines", "2025-12-07", "2025-12-06"),
    )
    assert result("load_history", landed_invoices=landed) == to_multiset(
        [
            ("a", 2, 2, ts_by_day[3], ts_by_day[4], ts_by_day[1], ts_by_day[2]),
            ("b", 1, 1, ts_by_day[7], ts_by_day[7], ts_by_day[6], ts_by_day[6]),
        ]
    )
    assert result("load_totals", landed_invoices=landed) == to_multiset(
        [(3, 2, 3, 2, ts_by_day[3], ts_by_day[7], ts_by_day[1], ts_by_day[6])]
    )


def test_recent_lines_date_filter_has_lower_bound_only(result):
    dates = [
        ("2026-02-20", "2026-02-01"),
        ("2/21/2026", "2/1/2026"),
        ("2030-01-01", "soon"),
        ("N/A", "2026-02-01"),
    ]
    lines = rows("transaction_date invoice_date", *dates)
    assert result(
        "recent_lines",
        "transaction_date standardized_invoice_date",
        invoice_lines=lines,
    ) == to_multiset([("2/21/2026", "2026-02-01"), ("2030-01-01", None)])


def test_standardize_dates_preserves_unparseable_strings(result):
    dates = [(" 12/1/2025", "2025-12-2", None), ("02/30/2026", "", "12/01/2025")]
    lines = rows("invoice_date transaction_date shipment_date", *dates)
    added_columns = (
        "invoice_date_std transaction_date_std shipment_date_std transaction_day"
    )
    assert result(
        "standardize_dates", added_columns, invoice_lines=lines
    ) == to_multiset(
        [
            ("2025-12-01", "2025-12-02", None, DEC_2),
            ("02/30/2026", "", "2025-12-01", None),
        ]
    )


def test_sensor_status_distribution_deduplicates_readings(result):
    readings = rows(
        "reading_id status",
        *[("a", "normal")] * 2,
        ("b", "normal"),
        ("c", "NORMAL"),
        ("d", None),
    )
    assert result(
        "sensor_status_distribution", sensor_readings=readings
    ) == to_multiset(
        [("normal", "Normal", 2, 1), ("NORMAL", "Normal", 1, 2), (None, None, 1, 3)]
    )


def test_candidate_breakdown_filters_by_age_and_source_file(result):
    calls = rows(
        "tracking_number response_json source_file",
        ("15 days", body(make_activity(day="20260213")), "tracking_1.json"),
        (
            "20 days",
            body(make_activity(day="20260208"), currentStatus=None),
            "tracking_1.json",
        ),
        ("21 days", body(make_activity(day="20260207")), "tracking_2.json"),
        ("rechecked", body(make_activity(day="20260213")), "recheck_1.json"),
    )
    assert result("void_candidate_breakdown", tracking_responses=calls) == to_multiset(
        [
            ("status", "Label", 1),
            ("status", "Unknown", 1),
            ("age", "15", 1),
            ("age", "20", 1),
            ("source_file", "tracking_1.json", 2),
            ("total", "candidates", 2),
            ("total", "files_analyzed", 2),
        ]
    )


def test_run_summary_computes_rates_over_distinct_attempts(result):
    attempts = rows(
        "tracking_number login_success billing_center_success dispute_status error_message",
        *[("a", True, True, "voided", "")] * 2,
        ("b", True, True, "error", "Timeout"),
        ("c", False, False, None, None),
    )
    assert result("void_run_summary", void_attempts=attempts) == to_multiset(
        [(parse_ts("2026-02-27 05:00"), 3, 2, 2, 1, 1, 2, 66.7, 33.3)]
    )
