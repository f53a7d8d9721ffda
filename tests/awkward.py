"""Generate a full set of source tables containing edge-case values, ties, duplicates and hot keys.

All data here, including the deliberately malformed JSON, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.tables import (
    DELIVERED_BODY,
    LABEL_ONLY_BODY,
    LABEL_TEXT,
    make_activity,
    parse_ts,
    body,
    append_parquet_file,
)

HOT_NUMBER = "1Z0000000000000000"
HOT_ACCOUNT = "0000AAAAAA"
CURSOR = parse_ts("2025-12-09 01:40:17.000001")

NUMBERS = [f"1Z{key * 6}03{serial:08}" for key in "ABC" for serial in range(40)]
EDGE_CASE_NUMBERS = [
    "",
    "   ",
    "\t",
    "1Z",
    " 1ZAAAAAA0300000001",
    "1zaaaaaa0300000001",
    "9266070743276",
    '1Z,"x"\\',
    "1Zé😀",
]
ACCOUNTS = [
    *(None, "", " ", "None"),
    *(
        "AAAAAA",
        "0000BBBBBB",
        "0000CCCCCC",
        "0000DDDDDD",
        "0000aaaaaa",
        "0000BBBBBB ",
        "CC",
    ),
]
NAMES = [
    None,
    "",
    " ",
    "Acme",
    "acme",
    "Acme ",
    "Caf\xe9",
    "Cafe\u0301",
    "😀",
    "Ａ",
    'a,"b"\\\nc\r\nd',
    "#note",
]
DATES = [
    *(
        "2025-12-01",
        "12/1/2025",
        "12/01/2025",
        "2025-12-1",
        " 2025-12-02 ",
        "12/2/2025 ",
        "2025-12-11",
        "12/12/2025",
    ),
    *(
        "2025-11-18",
        "11/25/2025",
        "2025-11-30",
        "2025-08-01",
        "2025-08-31",
        "8/15/2025",
        "2025-07-01",
        "2025-12-31",
    ),
    *(
        "2026-02-21",
        "2/27/2026",
        "2026-02-28",
        "2026-03-01",
        "2036-02-29",
        "6/30/2025",
        "1/29/2026",
    ),
]
INVALID_DATES = [
    *(None, "", "  ", "N/A", "13/01/2025", "02/30/2026", "0000-00-00", "0000-01-01"),
    *("20251201", "12/1/25", "01.12.2025"),
    *(
        "2025-08-15 10:00:00",
        "2025-12-01\n",
        "\t2025-12-01",
        "2025-12",
        "+2025-12-01",
        "12025-12-01",
        "/1/2025",
    ),
]
AMOUNTS = [
    *(
        "12.34",
        "-3",
        " 4.10 ",
        "1.2375",
        "-1.2345",
        "0.005",
        "0",
        "2",
        "1.9995",
        "100",
        "100.001",
        "+.5",
        "7.",
        "1e1",
    ),
    *(
        None,
        "",
        " ",
        "N/A",
        "$5.00",
        "1,012.34",
        "(4.10)",
        "NaN",
        "\t1",
        "1_0",
        "١٢",
        "1e30",
    ),
]
BODIES = [
    *[LABEL_ONLY_BODY] * 8,
    *[DELIVERED_BODY] * 4,
    json.dumps(json.loads(LABEL_ONLY_BODY), indent=2) + "\n",
    body(make_activity(description=f"\t\n{LABEL_TEXT}\v", day="20260208")),
    body(make_activity(description=f"\xa0{LABEL_TEXT}", day="20260213")),
    body(
        make_activity(description=LABEL_TEXT.upper(), day="20260230"),
        currentStatus=None,
    ),
    body(make_activity(code="mp", day="20260201"), currentStatus={"code": "003"}),
    body(make_activity(description="100% o'clock")),
    body(
        make_activity(day="2026021"),
        make_activity(day="20260211"),
        make_activity(day="20260209"),
    ),
    body(
        make_activity("I", day="20260225"),
        make_activity("X", day="junk"),
        make_activity("V"),
    ),
    body(make_activity("D", day="")),
    body(None),
    body({"status": None}, make_activity()),
    body(),
    body(make_activity(), currentStatus="text instead of an object"),
    *("{}", '{"trackResponse":null}', '{"trackResponse":{}}', '{"trackResponse":[]}'),
    '{"trackResponse":{"shipment":[]}}',
    *(
        '{"trackResponse":{"shipment":[null]}}',
        '{"trackResponse":{"shipment":[{"package":[null]}]}}',
    ),
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        "7",
        "<html>",
        "{'a':1}",
        "{},{}",
        LABEL_ONLY_BODY[:-1],
        LABEL_ONLY_BODY[:90],
    ),
    *(f"[{LABEL_ONLY_BODY}]", LABEL_ONLY_BODY + "}", LABEL_ONLY_BODY + " junk"),
]
PAYLOADS = [
    *(
        None,
        "",
        "{}",
        "[]",
        "null",
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1.5, "userId": "x", "email": null}',
    ),
    '{"id": 9223372036854775807, "userId": -1, "title": " é😀 ", "body": " a\\tb\\u000bc\\u00a0d\\n\\n", "email": "a@"}',
    '{"id": 9223372036854775808, "title": "", "body": "", "email": "a@b@c", "address": {"geo": {}}}',
    '{"email": "A@B.example ", "body": " ", "address": {"city": "X", "geo": {"lat": "NaN", "lng": -1.5e1}}}',
    '{"email": "none", "name": "N", "address": {"geo": null}, "company": {"catchPhrase": "c", "bs": null}}',
    '{"email": "x@b", "address": "text instead of an object", "company": {"name": "C"}}',
]
SOURCE_FILES = [
    *["tracking_batch_1.json", "a_tracking.json"] * 3,
    "Tracking.json",
    "trackingXjson",
]
LISTS = [
    ("label_only_tracking_range_z.csv", parse_ts("2026-02-26 04:40")),
    ("label_only_tracking_range_b.csv", parse_ts("2026-02-25 04:40")),
    ("label_only_tracking_range_a.csv", parse_ts("2026-02-27 18:20:00.5")),
    *[("label_only_tracking_range_b.csv", parse_ts("2026-02-27 18:20:00.5"))] * 6,
    ("labelXonly_tracking_range_c.csv", parse_ts("2026-02-28 00:10")),
    ("manual_list_1.csv", parse_ts("2026-03-08 02:30")),
]


class _EdgeCaseGenerator:
    def __init__(self) -> None:
        self.random = random.Random(7)
        self.pick = self.random.choice

    def time(self, start: str, num_steps: int, step: timedelta) -> datetime:
        return parse_ts(start) + step * self.random.randrange(num_steps)

    def number(self) -> str:
        return self.pick(
            [HOT_NUMBER, self.pick(NUMBERS), self.pick(NUMBERS + EDGE_CASE_NUMBERS)]
        )

    def account(self) -> str | None:
        return self.pick([HOT_ACCOUNT, self.pick(ACCOUNTS)])

    def date(self) -> str | None:
        return self.pick(DATES * 2 + INVALID_DATES)

    def with_copies(self, rows: list[dict], *key_columns: str) -> list[dict]:
        """Deduplicate on the key columns, if any, then add about 10% exact duplicates and shuffle the rows."""
        base_rows = (
            list(
                {
                    tuple(row[column] for column in key_columns): row for row in rows
                }.values()
            )
            if key_columns
            else rows
        )
        with_duplicates = base_rows + self.random.choices(
            base_rows, k=len(base_rows) // 10
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def line(self) -> dict:
        import_time = self.time("2025-11-20 02:00", 220, timedelta(hours=12))
        return {
            "invoice_number": self.pick(
                ["HOT", "HOT", None, "", f"INV{self.random.randrange(900)}", "INV1 "]
            ),
            "account_number": self.account(),
            "tracking_number": self.pick([self.number()] * 19 + [None]),
            "invoice_currency_code": self.pick(["USD", "USD", "usd", "EUR", "", None]),
            "import_time": self.pick([import_time] * 7 + [None, CURSOR, CURSOR]),
            **{
                column: self.date()
                for column in ("invoice_date", "transaction_date", "shipment_date")
            },
            **{
                column: self.pick(AMOUNTS)
                for column in ("invoice_amount", "net_amount", "entered_weight")
            },
            **{
                column: self.pick(NAMES)
                for column in (
                    "sender_company_name",
                    "receiver_company_name",
                    "sender_state",
                )
            },
            **{
                column: self.pick(NAMES)
                for column in (
                    "receiver_state",
                    "charge_description",
                    "package_reference",
                )
            },
        }

    def landed(self, lines: list[dict]) -> list[dict]:
        loaded = [
            line
            for line in lines
            if line["import_time"] and line["import_time"] <= CURSOR
        ]
        extracted = [
            (line, line["import_time"] + timedelta(hours=3))
            for line in self.random.choices(loaded, k=900)
        ]
        return [
            line | {"_extracted_at": timestamp, "_load_id": f"{timestamp:%j}"}
            for line, timestamp in extracted
        ]

    def call(self) -> dict:
        return {
            "tracking_number": self.number(),
            "request_timestamp": self.time(
                "2026-02-20", 10**4, timedelta(minutes=1, microseconds=1)
            ),
            "response_status_code": self.pick(
                [200] * 15 + [203, 399, 400, 429, 503, None, None]
            ),
            "response_json": self.pick(BODIES),
            "exception_type": self.pick(
                [None, "request.timeout", "requestX", "internal.key"]
            ),
            "processing_time_seconds": self.pick([None, 0.25, 3.5]),
            "source_file": self.pick(SOURCE_FILES),
        }

    def batch(self) -> dict:
        statuses = [
            None,
            {"latest_status": None},
            *({"latest_status": {"status": name}} for name in NAMES),
        ]
        errors = [None, *({"message": name} for name in NAMES)]

        def make_items(field: str, values: list) -> list | None:
            items = [
                {"number": self.pick([None, *NUMBERS[:3]]), field: self.pick(values)}
                for _ in range(5)
            ]
            return self.pick([None, [], [None, *items], items])

        data = {
            "accepted": make_items("track_info", statuses),
            "rejected": make_items("error", errors),
        }
        return {
            "batch_result": self.pick([None, {"data": None}, *[{"data": data}] * 6])
        }

    def login(self) -> dict:
        return {
            "account_number": self.pick(
                [
                    None,
                    "",
                    " ",
                    "AAAAAA",
                    "AAAAAA\t",
                    " BBBBBB",
                    "0000DDDDDD",
                    "CC",
                    "CCCCCC",
                ]
            ),
            "account_type": self.pick(
                ["Primary Login", "Old Primary", "primary", "Secondary Login", None]
            ),
            "carrier_login": self.pick(["agency", "agency", "own", "", None]),
            "carrier_password": self.pick(["made-up", "", None]),
            "notes": self.pick(NAMES),
        }

    def request(self) -> dict:
        file_name, modified_at = self.pick(LISTS)
        return {
            "tracking_number": self.number(),
            "account_number": self.account(),
            "status_description": self.pick(NAMES),
            "file_name": file_name,
            "file_modified_at": modified_at,
        }

    def state(self, tracking_number: str) -> dict:
        return {
            "tracking_number": tracking_number,
            "status": self.pick(
                [
                    "voided",
                    "already_voided",
                    "no_dispute_button",
                    "error",
                    "Voided",
                    "",
                    None,
                ]
            ),
            "updated_at": self.time("2026-02-10", 6, timedelta(days=1)),
            "error_message": self.pick(NAMES),
        }

    def attempt(self) -> dict:
        attempted_at = self.time("2026-02-10", 6, timedelta(days=1))
        return {
            "tracking_number": self.number(),
            "attempted_at": attempted_at,
            "run_started_at": attempted_at,
            "account_number": self.account(),
            "login_success": self.random.random() < 0.8,
            "billing_center_success": self.random.random() < 0.8,
            "dispute_status": self.pick(
                [
                    "voided",
                    "no_dispute_button",
                    "error",
                    "unknown",
                    "already_voided",
                    None,
                ]
            ),
            "error_message": self.pick(NAMES),
        }

    def cell(self) -> dict:
        text = self.pick(["{}", "\n {}\t", "{:.17}", " {}", "Next page"]).format(
            self.number()
        )
        account_key = self.pick(["AAAAAA", "AAAAAA", "BBBBBB", ""])
        return {"account_key": account_key, "cell_text": self.pick([text] * 9 + [None])}

    def order(self) -> dict:
        prices = ["0.05", "0.15", "33.33", "100.00", "200.00", "300.00", "-5.25"]
        return {
            "order_id": self.pick(
                [
                    "HOT",
                    f"O{self.random.randrange(300)}",
                    f"o{self.random.randrange(9)} ",
                ]
            ),
            "updated_at": self.time("2025-12-20", 140, timedelta(hours=12)),
            "customer_id": self.pick(
                [None, "", "GUEST", *[f"C{self.random.randrange(60)}"] * 5]
            ),
            "order_date": self.pick(
                [None, *[self.time("2026-01-25", 70, timedelta(hours=12))] * 9]
            ),
            "quantity": self.pick([None, 0, 1, 1, 1, 3, 5]),
            "unit_price": self.pick([None, *map(Decimal, prices)]),
            "shipping_cost": self.pick([None, Decimal("0.00"), Decimal("0.01")]),
            "discount_percent": self.pick([None, 0, 10, 50, 120]),
        }

    def reading(self) -> dict:
        read_at = self.time("2026-02-23", 16, timedelta(hours=6))
        return {
            "reading_id": f"r{self.random.randrange(25)}",
            "read_at": read_at,
            "received_at": read_at + timedelta(hours=self.pick([0, 6, 6, 30])),
            "reading_value": self.pick([None, 1.5]),
            "status": self.pick(
                [None, "", "normal", "NORMAL", "low  battery", "re-check me", " éch"]
            ),
        }

    def tables(self) -> dict[str, list[dict]]:
        def make_rows(row_factory, count: int) -> list[dict]:
            return [row_factory() for _ in range(count)]

        hot_key_rows = [{"tracking_number": HOT_NUMBER, "import_time": CURSOR}] * 1200
        lines = self.with_copies(make_rows(self.line, 3000) + hot_key_rows)
        latest_call = {
            "tracking_number": HOT_NUMBER,
            "request_timestamp": parse_ts("2026-02-28"),
        }
        return {
            "invoice_lines": lines,
            "landed_invoices": self.landed(lines),
            "tracking_responses": self.with_copies(
                [*make_rows(self.call, 600), latest_call],
                "tracking_number",
                "request_timestamp",
            ),
            "tracker_batches": make_rows(self.batch, 40),
            "account_logins": make_rows(self.login, 90),
            "void_requests": make_rows(self.request, 6000),
            "void_state": [
                self.state(number) for number in NUMBERS[::2] + EDGE_CASE_NUMBERS
            ],
            "void_attempts": self.with_copies(
                make_rows(self.attempt, 500), "tracking_number", "attempted_at"
            ),
            "history_cells": make_rows(self.cell, 300),
            "shop_orders": self.with_copies(
                make_rows(self.order, 1200), "order_id", "updated_at"
            ),
            "sensor_readings": self.with_copies(make_rows(self.reading, 600)),
            "api_records": [
                {"endpoint": endpoint, "payload": payload}
                for endpoint in ("users", "posts", "Users", "users")
                for payload in PAYLOADS
            ],
        }


def write_edge_case_tables(data_dir: Path, files_per_table: int = 3) -> None:
    for table_name, rows in _EdgeCaseGenerator().tables().items():
        for file_index in range(files_per_table):
            append_parquet_file(
                data_dir, table_name, *rows[file_index::files_per_table]
            )
