"""Test that windows close once, state is evicted and late rows are recorded, regardless of run timing or interruptions."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path
from unittest import mock

import pytest

from parcel_ledger import AS_OF
from parcel_ledger.statements import build_statement
from parcel_ledger.streaming import watermarks
from parcel_ledger.streaming.closeout import stream_parcel_closeout
from parcel_ledger.streaming.windows import (
    stream_billed_answers,
    stream_closed_hours,
    stream_sensor_hours,
)
from tests.awkward import BODIES
from tests.comparison import assert_matches_sql, to_multiset
from tests.inspection import column, spark_settings
from tests.tables import COLUMNS, DELIVERED_BODY, parse_ts, append_parquet_file

TIME_COLUMNS = {
    "invoice_lines": "import_time",
    "tracking_responses": "request_timestamp",
    "void_attempts": "attempted_at",
}


@pytest.fixture(autouse=True)
def few_state_stores(spark) -> Iterator[None]:
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_invoice_line(
    tracking_number: str, transaction_date: str, import_time: str
) -> dict:
    return {
        "tracking_number": tracking_number,
        "transaction_date": transaction_date,
        "import_time": parse_ts(import_time),
    }


def make_tracking_call(tracking_number: str, requested_at: str, **columns) -> dict:
    return {
        "tracking_number": tracking_number,
        "request_timestamp": parse_ts(requested_at),
        **columns,
    }


def make_void_attempt(tracking_number: str, attempted_at: str, **columns) -> dict:
    return {
        "tracking_number": tracking_number,
        "attempted_at": parse_ts(attempted_at),
        **columns,
    }


@contextmanager
def stopped_after_the_clock_has_moved() -> Iterator[None]:
    with mock.patch.object(
        watermarks, "start_with_state_on_disk", side_effect=InterruptedError
    ):
        with pytest.raises(InterruptedError):
            yield


def test_parcel_closes_and_state_is_evicted_after_90_days_without_new_input(
    spark, source, target, report
):
    """Periods starting on 1 November run through 29 January, inclusive."""
    period_end = "2026-01-29 23:59:59.999999"
    source_dir = source(
        invoice_lines=[
            *[make_invoice_line("1Z voided", "11/1/2025", "2025-11-20")] * 2,
            make_invoice_line("1Z unused", "2025-11-01", period_end),
            make_invoice_line("1Z unused", "2025-11-02", "2025-11-02"),
            make_invoice_line("1Z unanswered", "2025-11-01", "2025-11-01"),
            make_invoice_line("1Z unanswered", "2025-11-01", "2025-10-31 23:59"),
            make_invoice_line("1Z too late", "2025-11-01", "2026-01-30"),
        ],
        tracking_responses=[
            make_tracking_call("1Z voided", "2025-11-05", response_json=DELIVERED_BODY),
            make_tracking_call("1Z unused", period_end),
            make_tracking_call("1Z unused", "2026-01-30", response_json=DELIVERED_BODY),
            make_tracking_call("1Z unanswered", "2025-10-31 23:59"),
            make_tracking_call(
                "1Z unanswered", "2025-12-01", response_json='{"cut off'
            ),
            make_tracking_call("1Z never billed", "2025-11-01"),
        ],
        void_attempts=[
            make_void_attempt("1Z voided", "2025-11-06", login_success=False),
            make_void_attempt("1Z voided", "2025-11-07"),
            make_void_attempt("1Z voided", "2025-11-08"),
        ],
    )
    assert stream_parcel_closeout(
        spark, source_dir, target, date(2026, 1, 29)
    ).isEmpty()
    assert report("Periods closed")["state_rows"] == 4

    period_start = date(2025, 11, 1)
    expected = [
        (
            "1Z voided",
            period_start,
            2,
            parse_ts("2025-11-05"),
            parse_ts("2025-11-07"),
            "voided",
        ),
        ("1Z unused", period_start, 1, parse_ts(period_end), None, "label_only"),
        ("1Z unanswered", period_start, 1, None, None, "api_error"),
    ]
    assert to_multiset(
        stream_parcel_closeout(spark, source_dir, target, date(2026, 1, 30))
    ) == to_multiset(expected)
    assert report("Periods closed")["state_rows"] == 2

    append_parquet_file(
        Path(source_dir),
        "invoice_lines",
        make_invoice_line("1Z voided", "2025-11-01", "2025-11-21"),
    )
    with stopped_after_the_clock_has_moved():
        stream_parcel_closeout(spark, source_dir, target, date(2026, 4, 30))
    expected.append(
        ("1Z unused", date(2025, 11, 2), 1, parse_ts("2026-01-30"), None, "excluded")
    )
    assert to_multiset(
        stream_parcel_closeout(spark, source_dir, target, date(2026, 4, 30))
    ) == to_multiset(expected)
    assert report("Periods closed")["state_rows"] == 0

    late_df = spark.read.parquet(f"{target}/streams/parcel_closeouts_late")
    assert late_df.columns == [*COLUMNS["invoice_lines"], "late_reason"]
    expected_reasons = {
        "1Z too late": "imported after the period",
        "1Z voided": "arrived after the closing",
    }
    assert to_multiset(late_df.select("tracking_number", "late_reason")) == to_multiset(
        expected_reasons.items()
    )


def test_state_row_count_is_bounded_and_key_grouping_is_stable_across_runs(
    spark, source, target, report
):
    tracking_numbers = [f"1Z{i}" for i in range(3000)]
    lines = [
        make_invoice_line(number, f"2025-11-{1 + i % 30}", "2025-12-01")
        for i, number in enumerate(tracking_numbers)
    ]
    source_dir = source(
        invoice_lines=[
            *lines,
            *(
                make_invoice_line(number, "2025-10-20", "2025-12-01")
                for number in tracking_numbers[::5]
            ),
        ],
        tracking_responses=[
            make_tracking_call(number, "2025-11-15") for number in tracking_numbers[::2]
        ],
        void_attempts=[
            make_void_attempt(number, "2025-11-20") for number in tracking_numbers[::7]
        ],
        landed_invoices=[],
    )
    assert stream_parcel_closeout(spark, source_dir, target, date(2026, 1, 1)).isEmpty()
    assert 0 < report("Periods closed")["state_rows"] <= 1024

    responses = (
        make_tracking_call(number, "2026-02-10", response_json=DELIVERED_BODY)
        for number in tracking_numbers[::3]
    )
    append_parquet_file(Path(source_dir), "tracking_responses", *responses)
    result_df = stream_parcel_closeout(spark, source_dir, target, min_groups=7)
    assert result_df.count() == 3600
    assert_matches_sql(result_df, build_statement("stream_parcel_closeout"), source_dir)


@pytest.mark.parametrize("job", [stream_parcel_closeout, stream_billed_answers])
def test_incremental_runs_in_event_time_order_match_batch_sql(
    spark, tmp_path, target, job
):
    rng, start = random.Random(9), date(2025, 8, 1)
    tracking_numbers = ["1Z filler"] * 20 + [f"1Z{i}" for i in range(40)] + ["other"]
    tables = {name: [] for name in TIME_COLUMNS}
    for i in range(600):
        day = start + timedelta(rng.randrange(210))
        event_time = str(datetime.combine(day, time.min) + timedelta(minutes=i))
        tables["invoice_lines"].append(
            make_invoice_line(
                rng.choice(tracking_numbers),
                str(day - timedelta(rng.randrange(95))),
                event_time,
            )
        )
        tables["tracking_responses"].append(
            make_tracking_call(
                rng.choice(tracking_numbers),
                event_time,
                response_json=rng.choice(BODIES),
            )
        )
        tables["void_attempts"] += [
            make_void_attempt(rng.choice(tracking_numbers[20:]), event_time)
        ] * (i % 20 == 0)

    for since, as_of in (
        (start, date(2025, 11, 5)),
        (date(2025, 11, 5), date(2026, 1, 1)),
        (date(2026, 1, 1), AS_OF),
    ):
        for name, rows in tables.items():
            append_parquet_file(
                tmp_path,
                name,
                *(
                    row
                    for row in rows
                    if since <= row[TIME_COLUMNS[name]].date() < as_of
                ),
            )
        result_df = job(spark, str(tmp_path), target, as_of)
    append_parquet_file(tmp_path, "landed_invoices")
    assert result_df.count() > 200
    assert_matches_sql(result_df, build_statement(job.__name__), tmp_path)


def test_billed_parcel_without_response_is_emitted_after_wait_period(
    spark, source, target, report
):
    lines = [
        make_invoice_line(number, "2026-01-01", "2026-01-10 12:00")
        for number in ("1Z answered", "1Z unanswered")
    ]
    calls = [
        make_tracking_call("1Z answered", "2026-01-12 23:59:59.999999"),
        make_tracking_call("1Z unanswered", "2026-01-13"),
    ]
    source_dir = source(invoice_lines=lines, tracking_responses=calls)
    assert stream_billed_answers(
        spark, source_dir, target, date(2026, 1, 12), wait_days=3
    ).isEmpty()
    expected = [
        ("1Z answered", "label_only", None),
        ("1Z unanswered", "api_error", "no_response"),
    ]
    for as_of in (date(2026, 1, 13), date(2026, 1, 20)):
        result_df = stream_billed_answers(spark, source_dir, target, as_of, wait_days=3)
        assert to_multiset(
            result_df.select("tracking_number", "outcome", "error_class")
        ) == to_multiset(expected)
    assert report("Periods closed")["state_rows"] == 0


def test_closed_hours_are_immutable_and_future_timestamp_does_not_advance_watermark(
    spark, source, target, report
):
    def make_lines(*times: str) -> list[dict]:
        return [
            {"import_time": parse_ts(f"2026-02-01 {time_of_day}")}
            for time_of_day in times
        ]

    source_dir = source(
        invoice_lines=[
            *make_lines("08:00", "08:59:59.999999", "09:00"),
            {"import_time": parse_ts("2062-02-01")},
        ]
    )
    hourly_df = stream_closed_hours(
        spark, source_dir, target, run_time=parse_ts("2026-02-01 11:30")
    )
    assert to_multiset(hourly_df.select("hour_start", "line_count")) == to_multiset(
        [(parse_ts("2026-02-01 08:00"), 2)]
    )

    append_parquet_file(
        Path(source_dir),
        "invoice_lines",
        *make_lines("08:30", "09:00", "10:15"),
        {"import_time": None},
    )
    with stopped_after_the_clock_has_moved():
        stream_closed_hours(
            spark, source_dir, target, run_time=parse_ts("2026-02-01 12:00")
        )
    append_parquet_file(
        Path(source_dir), "invoice_lines", *make_lines("09:45", "10:45")
    )
    hourly_df = stream_closed_hours(
        spark, source_dir, target, run_time=parse_ts("2026-02-01 13:00")
    )
    assert to_multiset(hourly_df.select("hour_start", "line_count")) == to_multiset(
        (datetime(2026, 2, 1, hour), 2) for hour in (8, 9, 10)
    )
    late_df = spark.read.parquet(f"{target}/streams/closed_hours_late")
    assert column(late_df, "import_time") == [
        parse_ts("2026-02-01 08:30"),
        parse_ts("2026-02-01 09:45"),
    ]
    assert (
        late_df.columns == list(COLUMNS["invoice_lines"])
        and report("Periods closed")["state_rows"] == 1
    )


def test_readings_are_deduplicated_across_runs_and_evicted_when_window_closes(
    spark, source, target, report
):
    redelivery = {"received_at": parse_ts("2026-02-23 20:00")}
    early_reading = {"reading_id": "r0", "read_at": parse_ts("2026-02-22 09:00")}
    source_dir = source(
        sensor_readings=[
            {},
            {},
            {"reading_id": "r2", "reading_value": 3.0},
            early_reading,
        ]
    )
    stream_sensor_hours(
        spark, source_dir, target, run_time=parse_ts("2026-02-23 12:00")
    )
    append_parquet_file(
        Path(source_dir), "sensor_readings", redelivery, early_reading | redelivery
    )
    hourly_df = stream_sensor_hours(
        spark, source_dir, target, run_time=parse_ts("2026-02-24 11:00")
    )
    expected = [
        (parse_ts("2026-02-22 09:00"), "s1", 1, 0, 1.0, 1.0),
        (parse_ts("2026-02-23 10:00"), "s1", 2, 2, 1.0, 3.0),
    ]
    assert (
        to_multiset(hourly_df) == to_multiset(expected)
        and report("Periods closed")["state_rows"] == 0
    )
    assert column(
        spark.read.parquet(f"{target}/streams/sensor_hours_late"), "reading_id"
    ) == ["r0"]
