"""Builders for small source tables. Rows specify only the columns relevant to a test; the rest use defaults."""

import itertools
import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

TEXT = pa.string()
TIME = pa.timestamp("us")
INT = pa.int32()
LONG = pa.int64()
FLAG = pa.bool_()
MONEY_TYPE = pa.decimal128(10, 2)

LABEL_TEXT = "Shipper created a label, UPS has not received the package yet. "


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_activity(
    status_type: str = "M",
    code: str = "MP",
    description: str = LABEL_TEXT,
    day: str = "20260210",
) -> dict:
    return {
        "status": {"type": status_type, "description": description, "code": code},
        "date": day,
    }


def body(*activities: dict | None, **package: object) -> str:
    package = {
        "currentStatus": {"code": "003", "description": "Label"},
        "activity": list(activities),
        **package,
    }
    return json.dumps({"trackResponse": {"shipment": [{"package": [package]}]}})


LABEL_ONLY_BODY = body(make_activity())
DELIVERED_BODY = body(
    make_activity("D", "FS", "Handed over", "20260212"), make_activity()
)

_INVOICE_LINE_COLUMNS = {
    "invoice_number": (TEXT, "INV1"),
    "account_number": (TEXT, "0000AAAAAA"),
    "invoice_date": (TEXT, "2025-12-06"),
    "invoice_currency_code": (TEXT, "USD"),
    "invoice_amount": (TEXT, "10.00"),
    "transaction_date": (TEXT, "2025-12-01"),
    "shipment_date": (TEXT, None),
    "tracking_number": (TEXT, "1ZAAAAAA0300000001"),
    "package_reference": (TEXT, None),
    "charge_description": (TEXT, "Fuel Levy"),
    "net_amount": (TEXT, "1.00"),
    "entered_weight": (TEXT, "1.0"),
    "billed_weight": (TEXT, "1.0"),
    "sender_company_name": (TEXT, "Sender"),
    "sender_state": (TEXT, "CA"),
    "receiver_company_name": (TEXT, "Receiver"),
    "receiver_state": (TEXT, "TX"),
    "import_time": (TIME, parse_ts("2025-12-05 01:00")),
}
_ACCEPTED_TYPE = pa.struct(
    {
        "number": TEXT,
        "track_info": pa.struct({"latest_status": pa.struct({"status": TEXT})}),
    }
)
_REJECTED_TYPE = pa.struct({"number": TEXT, "error": pa.struct({"message": TEXT})})
_BATCH_TYPE = pa.struct(
    {
        "data": pa.struct(
            {"accepted": pa.list_(_ACCEPTED_TYPE), "rejected": pa.list_(_REJECTED_TYPE)}
        )
    }
)
_row_id_counter = itertools.count(1)

# Data type and default value for each table's columns. Logins and passwords are fake test credentials.
COLUMNS = {
    "invoice_lines": _INVOICE_LINE_COLUMNS,
    "landed_invoices": {
        "_row_id": (TEXT, lambda: f"row-{next(_row_id_counter)}"),
        **_INVOICE_LINE_COLUMNS,
        "_extracted_at": (TIME, parse_ts("2025-12-05 02:00")),
        "_source_table": (TEXT, "invoice_lines"),
        "_load_id": (TEXT, "earlier"),
    },
    "tracking_responses": {
        "tracking_number": (TEXT, "1ZAAAAAA0300000001"),
        "request_timestamp": (TIME, parse_ts("2026-02-27 03:00")),
        "response_status_code": (INT, 200),
        "response_json": (TEXT, LABEL_ONLY_BODY),
        "exception_type": (TEXT, None),
        "processing_time_seconds": (pa.float64(), 0.5),
        "source_file": (TEXT, "tracking_batch_1.json"),
    },
    "tracker_batches": {
        "batch_number": (LONG, lambda: next(_row_id_counter)),
        "fetched_at": (TIME, parse_ts("2026-02-27")),
        "batch_result": (_BATCH_TYPE, None),
    },
    "account_logins": {
        "primary_key_for_updating": (LONG, lambda: next(_row_id_counter)),
        "account_number": (TEXT, "AAAAAA"),
        "account_type": (TEXT, "Primary Login"),
        "carrier_login": (TEXT, "ship@a.example"),
        "carrier_password": (TEXT, "made-up-password"),
        "company_name": (TEXT, "A"),
        "notes": (TEXT, None),
        "updated_at": (TIME, None),
    },
    "void_requests": {
        "tracking_number": (TEXT, "1ZAAAAAA0300000001"),
        "account_number": (TEXT, "0000AAAAAA"),
        "status_description": (TEXT, None),
        "status_code": (TEXT, None),
        "status_type": (TEXT, None),
        "date_processed": (TEXT, None),
        "file_name": (TEXT, "label_only_tracking_range_1.csv"),
        "file_modified_at": (TIME, parse_ts("2026-02-27 04:00")),
    },
    "void_state": {
        "tracking_number": (TEXT, "1ZAAAAAA0300000001"),
        "status": (TEXT, "voided"),
        "updated_at": (TIME, parse_ts("2026-02-20 05:00")),
        "account_number": (TEXT, "0000AAAAAA"),
        "error_message": (TEXT, ""),
    },
    "void_attempts": {
        "tracking_number": (TEXT, "1ZAAAAAA0300000001"),
        "attempted_at": (TIME, parse_ts("2026-02-27 05:10")),
        "run_started_at": (TIME, parse_ts("2026-02-27 05:00")),
        "account_number": (TEXT, "0000AAAAAA"),
        "username": (TEXT, "ship@a.example"),
        "login_success": (FLAG, True),
        "billing_center_success": (FLAG, True),
        "billing_center_url": (TEXT, None),
        "search_success": (FLAG, True),
        "dispute_status": (TEXT, "voided"),
        "error_message": (TEXT, ""),
    },
    "history_cells": {
        "account_key": (TEXT, "AAAAAA"),
        "page_number": (INT, 1),
        "cell_text": (TEXT, "1ZAAAAAA0300000001"),
        "captured_at": (TIME, parse_ts("2026-02-28 05:00")),
    },
    "bulk_void_attempts": {
        "tracking_number": (TEXT, "1ZAAAAAA0300000001"),
        "account_number": (TEXT, "0000AAAAAA"),
        "account_key": (TEXT, "AAAAAA"),
        "success": (FLAG, True),
        "message": (TEXT, "Voided"),
        "file_name": (TEXT, "label_only_tracking_range_1.csv"),
        "attempted_at": (TIME, parse_ts("2026-02-28 06:00")),
    },
    "shop_orders": {
        "order_id": (TEXT, "ORD-1"),
        "updated_at": (TIME, parse_ts("2026-02-01")),
        "customer_id": (TEXT, "CUST-1"),
        "order_date": (TIME, parse_ts("2026-02-01")),
        "quantity": (INT, 1),
        "unit_price": (MONEY_TYPE, Decimal("10.00")),
        "shipping_cost": (MONEY_TYPE, None),
        "discount_percent": (INT, None),
        "status": (TEXT, "shipped"),
    },
    "sensor_readings": {
        "reading_id": (TEXT, "r1"),
        "sensor_id": (TEXT, "s1"),
        "device_type": (TEXT, "humidity"),
        "reading_value": (pa.float64(), 1.0),
        "unit": (TEXT, "%"),
        "site": (TEXT, "dock"),
        "read_at": (TIME, parse_ts("2026-02-23 10:00")),
        "status": (TEXT, "normal"),
        "battery_level": (INT, 50),
        "received_at": (TIME, parse_ts("2026-02-23 10:01")),
    },
    "api_records": {
        "record_id": (LONG, lambda: next(_row_id_counter)),
        "endpoint": (TEXT, "users"),
        "payload": (TEXT, "{}"),
        "fetched_at": (TIME, parse_ts("2026-02-27")),
    },
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    columns = COLUMNS[table_name]

    def fill_defaults(row: Mapping) -> dict:
        assert (
            row.keys() <= columns.keys()
        ), f"{table_name} has no {row.keys() - columns.keys()}"
        return {
            column: default() if callable(default) else default
            for column, (_, default) in columns.items()
        } | dict(row)

    schema = pa.schema(
        {column: data_type for column, (data_type, _) in columns.items()}
    )
    return pa.Table.from_pylist([fill_defaults(row) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    table = make_arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def append_parquet_file(data_dir: Path, table_name: str, *rows: Mapping) -> None:
    """Append a Parquet file to a table, simulating an upstream write."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{uuid.uuid4().hex}.parquet",
    )
