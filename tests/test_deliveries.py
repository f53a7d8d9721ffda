from datetime import date

import pytest

from parcel_ledger.plans import deliveries
from parcel_ledger.plans.deliveries import delivery_performance
from tests.comparison import to_multiset
from tests.inspection import read_csv_rows
from tests.tables import make_activity, parse_ts, body


def make_scan(status_type: str, day: int, time: str = "000000") -> dict:
    location = {"address": {"city": "Y"}}
    return make_activity(status_type, "C", f"Scan {status_type}", f"202512{day:02}") | {
        "time": time,
        "location": location,
    }


# Each parcel's scans, newest first.
SCAN_HISTORIES = {
    "1Z in a day": [
        make_scan("D", 5),
        make_scan("D", 3),
        make_scan("I", 2),
        make_scan("M", 1),
    ],
    "1Z in ninety minutes": [
        make_scan("X", 9),
        make_scan("D", 2, "013000"),
        make_scan("X", 2),
        make_scan("I", 1, "250000"),
    ],
    "1Z in ten days": [make_scan("D", 12), make_scan("I", 2)],
    "1Z in two days": [make_scan("D", 4), make_scan("I", 2)],
    "1Z at no known time": [make_scan("D", 4, ""), make_scan("I", 2)],
    "1Z held": [make_scan("V", 4), make_scan("X", 3, "120000"), make_scan("I", 2)],
    "1Z under way": [make_scan("I", 4), make_scan("X", 3)],
    "1Z only labelled": [None, make_scan("M", 1)],
    "1Z without scans": [],
}


@pytest.fixture
def source_dir(source) -> str:
    lines = [
        {"tracking_number": number, "transaction_date": day}
        for number in SCAN_HISTORIES
        for day in ("12/7/2025", "x")
    ]
    lines += [
        {"tracking_number": "1Z held", "transaction_date": "2025-12-08"},
        {"transaction_date": "2025-12-08"},
    ]
    lines += [
        {"tracking_number": "1Z undated", "transaction_date": None},
        {"tracking_number": "another carrier"},
    ]
    calls = [
        {"tracking_number": number, "response_json": body(*scans)}
        for number, scans in SCAN_HISTORIES.items()
    ]
    failed_call = {
        "tracking_number": "1Z held",
        "request_timestamp": parse_ts("2026-02-28"),
        "response_json": "<html>",
    }
    return source(invoice_lines=lines, tracking_responses=[*calls, *calls, failed_call])


def test_weekly_metrics_and_open_parcels_match_expected_values(
    spark, source_dir, target, report
):
    assert to_multiset(delivery_performance(spark, source_dir, target)) == to_multiset(
        [
            (
                date(2025, 12, 1),
                9,
                1,
                1,
                5,
                1,
                1,
                (1.5 + 24 + 48 + 240) / 4,
                24.0,
                240.0,
            ),
            (date(2025, 12, 8), 1, 1, 0, 0, 0, 0, None, None, None),
            (None, 1, 1, 0, 0, 0, 0, None, None, None),
        ]
    )
    columns = (
        "tracking_number",
        "stage",
        "status_description",
        "city",
        "scanned_at",
        "checked_at",
    )
    assert to_multiset(
        [row[name][:16] for name in columns]
        for row in read_csv_rows(report("Open parcels listed")["export"])
    ) == to_multiset(
        [
            ("1Z held", "held", "Scan X", "Y", "2025-12-03T12:00", "2026-02-27T03:00"),
            (
                "1Z under way",
                "in_transit",
                "Scan I",
                "Y",
                "2025-12-04T00:00",
                "2026-02-27T03:00",
            ),
        ]
    )


@pytest.mark.parametrize(
    "broadcast_candidates", [deliveries.MAX_BROADCAST_CANDIDATES, 0]
)
def test_date_range_filters_parcels_by_first_billing_date(
    spark, source_dir, monkeypatch, broadcast_candidates
):
    monkeypatch.setattr(deliveries, "MAX_BROADCAST_CANDIDATES", broadcast_candidates)
    later_df = delivery_performance(spark, source_dir, first_day=date(2025, 12, 8))
    earlier_df = delivery_performance(spark, source_dir, last_day=date(2025, 12, 7))
    assert [row[:2] for row in later_df.collect()] == [(date(2025, 12, 8), 1)]
    assert [row[:5] for row in earlier_df.collect()] == [
        (date(2025, 12, 1), 9, 1, 1, 5)
    ]
