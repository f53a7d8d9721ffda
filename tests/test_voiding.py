from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from parcel_ledger.plans import nightly, voiding
from parcel_ledger.plans.nightly import StepFailedError, daily_void_run, read_archive
from tests.comparison import to_multiset
from tests.inspection import (
    column,
    read_csv_rows,
    list_export_names,
    stopped_while_writing,
    read_target_table,
)
from tests.tables import parse_ts, make_df

REQUESTS = [
    *({"tracking_number": number} for number in ("new", "done", "failed")),
    {"tracking_number": "agency's", "account_number": "0000BBBBBB"},
    {"tracking_number": "orphan", "account_number": ""},
    {"tracking_number": "locked out", "account_number": "0000CCCCCC"},
    {
        "tracking_number": "by hand",
        "file_name": "manual.csv",
        "file_modified_at": parse_ts("2026-02-28"),
    },
]
# These logins are dummy test values.
LOGINS = [{}, {"account_number": "BBBBBB", "carrier_login": "agency"}]
STATE = [
    {"tracking_number": "done"},
    {"tracking_number": "failed", "status": "error", "error_message": "Timeout"},
]


@pytest.fixture
def lists(source):
    return source(void_requests=REQUESTS, account_logins=LOGINS, void_state=STATE)


def test_work_list_records_skip_reasons_and_groups_pending_rows_by_login(
    spark, lists, target, report
):
    voiding.void_work_list(spark, lists, target)
    metrics = report("Work list built")
    assert [
        metrics[name] for name in ("listed", "mapped", "unmapped", "skipped", "todo")
    ] == [6, 4, 2, 2, 2]
    skipped_df = read_target_table(spark, target, "void_work_list").dropna(
        subset="skip_reason"
    )
    assert to_multiset(
        skipped_df.select("skip_reason", "prior_updated_at")
    ) == to_multiset(
        [
            (reason, parse_ts("2026-02-20 05:00"))
            for reason in (
                "Voided by an earlier run",
                "An earlier attempt failed: Timeout",
            )
        ]
    )
    assert [row["username"] for row in read_csv_rows(metrics["export"])] == [
        "agency",
        "ship@a.example",
    ]


def test_work_list_options(spark, lists):
    def get_next_actions(**options):
        return dict(
            voiding.void_work_list(spark, lists, **options)
            .select("tracking_number", "next_action")
            .collect()
        )

    retry_actions = get_next_actions(retry_errors=True)
    assert (retry_actions["failed"], retry_actions["done"]) == ("todo", "skip")
    assert get_next_actions(ignore_state=True)["done"] == "todo"
    assert get_next_actions(list_name="manual.csv") == {"by hand": "todo"}


@pytest.mark.parametrize(
    ("requests", "logins", "notice"),
    [
        ([], LOGINS, "no list named"),
        (REQUESTS, [], "no usable login"),
        ([{"account_number": ""}], LOGINS, "No line of"),
    ],
)
def test_work_list_logs_reason_when_nothing_is_pending(
    spark, source, caplog, requests, logins, notice
):
    voiding.void_work_list(spark, source(void_requests=requests, account_logins=logins))
    assert notice in caplog.text


def test_dry_run_reports_counts_without_writing_files(spark, lists, tmp_path, report):
    files_before = set(tmp_path.rglob("*"))
    voiding.bulk_void_dry_run(spark, lists)
    assert report("Bulk void rehearsed") == {"listed": 6, "mapped": 4, "accounts": 2}
    assert set(tmp_path.rglob("*")) == files_before


def test_bulk_void_plan_is_exported(spark, source, target, report):
    requests = [{}, {"tracking_number": "1Zgone"}]
    voiding.bulk_void_plan(
        spark,
        source(void_requests=requests, account_logins=LOGINS, history_cells=[{}, {}]),
        target,
    )
    metrics = report("Bulk void planned")
    assert (metrics["listed"], metrics["visible"], metrics["not_visible"]) == (2, 1, 1)
    assert sorted(row["is_visible"] for row in read_csv_rows(metrics["export"])) == [
        "false",
        "true",
    ]


def test_bulk_void_outcomes_report_result_per_shipment(spark, source, target, report):
    voided, refused, unattempted, not_visible = (
        f"1ZAAAAAA030000000{digit}" for digit in range(4)
    )

    def make_attempt(number, hour, success, message, **overrides):
        attempted_at = parse_ts(f"2026-02-28 {hour}:00")
        return {
            "tracking_number": number,
            "attempted_at": attempted_at,
            "success": success,
            "message": message,
            **overrides,
        }

    tables = {
        "account_logins": LOGINS,
        "history_cells": [
            {"cell_text": f" {number}\n"}
            for number in (voided, voided, refused, unattempted)
        ],
        "bulk_void_attempts": [
            *[make_attempt(voided, 10, True, "Done")] * 2,
            make_attempt(voided, 11, False, "Already void"),
            make_attempt(refused, 10, False, "Timeout"),
            make_attempt(refused, 11, False, "Refused"),
            make_attempt(unattempted, 10, True, "Another list", file_name="manual.csv"),
            make_attempt(
                unattempted, 10, True, "Another account", account_key="BBBBBB"
            ),
            make_attempt(f"{unattempted} ", 10, True, "Another number"),
            make_attempt(not_visible, 10, True, "Not shown"),
        ],
    }
    requests = [
        {"tracking_number": number}
        for number in (voided, voided, refused, unattempted, not_visible, not_visible)
    ]
    requests += [{"account_number": "0000BBBBBB"}, {"account_number": "0000CCCCCC"}]
    summary_df = voiding.bulk_void_outcomes(
        spark, source(void_requests=requests, **tables), target
    )
    assert to_multiset(summary_df) == to_multiset(
        [("AAAAAA", 6, 2, 4, 2, 1, 1, 33.3), ("BBBBBB", 1, 0, 1, 1, 0, 0, 0.0)]
    )

    metrics = report("Bulk void closed")
    assert [metrics[name] for name in ("listed", "voided", "failed", "voided_pct")] == [
        8,
        2,
        5,
        25.0,
    ]
    failure_messages = [
        "Refused",
        "",
        voiding.NOT_VISIBLE_MESSAGE,
        voiding.NOT_VISIBLE_MESSAGE,
        voiding.EMPTY_PAGE_MESSAGE,
    ]
    assert to_multiset(
        (row["success"], row["message"]) for row in read_csv_rows(metrics["export"])
    ) == to_multiset(
        [("true", "Done")] * 2 + [("false", message) for message in failure_messages]
    )
    assert (
        voiding.bulk_void_outcomes(spark, source(void_requests=[], **tables)).collect()
        == []
    )


@pytest.mark.parametrize(
    "job", [voiding.void_work_list, voiding.bulk_void_plan, voiding.bulk_void_dry_run]
)
def test_csv_list_is_read_instead_of_request_table(spark, source, tmp_path, job):
    (tmp_path / "mine.csv").write_text(
        "tracking_number,account_number\n1Z,0000BBBBBB\n"
    )
    result_df = job(
        spark,
        source(account_logins=LOGINS, history_cells=[]),
        list_name="mine.csv",
        list_dir=str(tmp_path),
    )
    assert column(result_df, "account_key") == ["BBBBBB"]


def test_outcome_merge_initializes_missing_state_and_is_idempotent(
    spark, tmp_path, target, report
):
    attempts = [
        {},
        {"tracking_number": "b", "login_success": False, "error_message": None},
    ]
    attempts = make_df(
        spark,
        "void_attempts",
        *attempts,
        {"tracking_number": "c", "dispute_status": "unknown"},
    )
    attempts.drop("search_success").write.parquet(
        str(tmp_path / "void_attempts.parquet")
    )
    for _ in range(2):
        outcomes_df = voiding.void_outcome_merge(spark, str(tmp_path), target).select(
            "status", "error_message"
        )
        assert to_multiset(outcomes_df) == to_multiset(
            [("voided", ""), ("error", "Login failed: Unknown error")]
        )
    metrics = report("Void outcomes merged")
    assert (metrics["attempts"], metrics["logins_ok"]) == (3, 2)
    header = tuple(StructType.fromDDL(voiding.ATTEMPT_SCHEMA).names)
    assert {tuple(row) for row in read_csv_rows(metrics["export"])} == {header}


def test_interrupted_merge_preserves_previous_state(spark, source, target):
    voiding.void_outcome_merge(
        spark, source(void_attempts=[{"dispute_status": "error"}]), target
    )
    with stopped_while_writing("void_state"):
        voiding.void_outcome_merge(spark, source(void_attempts=[{}]), target)
    assert column(read_target_table(spark, target, "void_state"), "status") == ["error"]


@pytest.fixture
def run_night(spark, source, target):
    lines = [
        {},
        {"account_number": None},
        {"account_number": ""},
        {"tracking_number": "1Zb"},
    ]
    source_dir = source(
        invoice_lines=lines, tracking_responses=[{}], account_logins=[{}]
    )
    return lambda **options: daily_void_run(spark, source_dir, target, **options)


def broken(*_arguments, **_options):
    raise OSError("unreachable")


def test_nightly_run_is_idempotent(spark, target, run_night):
    first_df, second_df = run_night(), run_night()
    assert column(first_df, "next_action") == ["no_account", "no_account", "todo"]
    assert to_multiset(second_df) == to_multiset(first_df)
    assert read_target_table(spark, target, "landed_invoices").count() == 4
    step_dirs = sorted(Path(target, "archive", "run_ts=2026-02-28_02-00-00").iterdir())
    assert [spark.read.parquet(str(step_dir)).count() for step_dir in step_dirs] == [
        4,
        1,
        4,
        3,
    ]
    assert not any(
        b"made-up-password" in file.read_bytes()
        for file in Path(target).rglob("part-*")
    )


def test_empty_step_rerun_supersedes_its_archive_until_next_non_empty_rerun(
    spark, target, run_night
):
    def count_archived_rows_by_run():
        return dict(
            read_archive(spark, target, "filter").groupBy("run_ts").count().collect()
        )

    assert count_archived_rows_by_run() == {}
    run_night(steps=["extract", "filter"])
    run_night(steps=["filter"], run_time=parse_ts("2026-02-28 03:00"))
    run_night(steps=["filter"], as_of=date(2026, 3, 1))
    assert count_archived_rows_by_run() == {"2026-02-28_03-00-00": 4}
    assert read_archive(spark, target, "extract").count() == 4
    run_night(steps=["filter"])
    assert count_archived_rows_by_run() == {
        "2026-02-28_02-00-00": 4,
        "2026-02-28_03-00-00": 4,
    }


def test_steps_run_individually_and_use_recorded_outcomes(
    spark, source, target, run_night
):
    for step in ("extract", "logins", "filter"):
        run_night(steps=[step])
    voiding.void_outcome_merge(spark, source(void_attempts=[{}]), target)
    assert column(run_night(steps=["work-list"]), "next_action") == [
        "no_account",
        "no_account",
        "skip",
    ]
    voiding.void_state_reset(spark, target)
    assert column(run_night(steps=["work-list"]), "next_action") == [
        "no_account",
        "no_account",
        "todo",
    ]


def test_filter_failure_aborts_nightly_run_and_rerun_completes(
    spark, target, run_night, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StepFailedError, match="filter step failed: unreachable"
    ):
        patch.setattr(nightly, "label_only_filter", broken)
        run_night()
    assert not Path(target, "void_work_list").exists()
    assert (
        run_night().count() == 3
        and read_target_table(spark, target, "landed_invoices").count() == 4
    )


def test_login_refresh_and_archive_failures_only_log_warnings(
    target, run_night, monkeypatch, caplog
):
    Path(target).mkdir()
    Path(target, "archive").write_text("A file where the archive's folder should be")
    run_night(steps=["logins"])
    monkeypatch.setattr(nightly, "login_table_replicate", broken)
    caplog.clear()
    assert "todo" in column(run_night(), "next_action")
    assert {
        record.getMessage().partition(";")[0]
        for record in caplog.records
        if record.levelname == "WARNING"
    } == {
        "The logins step failed",
        *(
            f"Archiving the {step} step failed"
            for step in ("extract", "filter", "work-list")
        ),
    }


def test_nightly_run_without_candidates_does_not_reuse_previous_list(target, run_night):
    run_night()
    exports_before = [
        name for name in list_export_names(target) if name.startswith("label_only")
    ]
    assert run_night(
        as_of=date(2026, 3, 1), run_time=parse_ts("2026-03-01 02:00")
    ).isEmpty()
    assert [
        name for name in list_export_names(target) if name.startswith("label_only")
    ] == exports_before


def test_deadline_watch_includes_open_labels_through_deadline_date(spark, source):
    dates = {
        "1Zlapsed": "11/29/2025",
        "1Ztoday": "11/30/2025",
        "1Zweek": "2025-12-07",
        "1Zlater": "2025-12-08",
    }
    dates["1Zvoided"] = "2025-12-01"
    source_dir = source(
        invoice_lines=[
            {"tracking_number": number, "transaction_date": day}
            for number, day in dates.items()
        ]
        * 2,
        tracking_responses=[{"tracking_number": number} for number in dates],
        void_requests=[{"tracking_number": "1Ztoday"}] * 2,
        void_state=[
            {"tracking_number": "1Zvoided"},
            {"tracking_number": "1Ztoday", "status": "error"},
        ],
    )
    assert to_multiset(voiding.void_deadline_watch(spark, source_dir)) == to_multiset(
        [
            ("1Ztoday", date(2026, 2, 28), 0, "USD", 2, True, "error"),
            ("1Zweek", date(2026, 3, 7), 7, "USD", 2, False, None),
        ]
    )


def test_deadline_uses_earliest_line_and_amount_sums_all_lines_per_currency(
    spark, source
):
    lines = [
        ("1Zcharged", "2025-12-01", "10.00", "USD"),
        ("1Zcharged", "2026-01-15", "2.50", "USD"),
        ("1Zcredited", "2025-12-02", "10.00", "USD"),
        ("1Zcredited", "N/A", "-4", "USD"),
        ("1Zlapsed", "2025-10-01", "10.00", "EUR"),
        ("1Zlapsed", "2025-12-03", "1.00", "USD"),
        ("1Zmixed", "2025-12-03", "7.00", "USD"),
        ("1Zmixed", "2025-12-20", "5.00", "EUR"),
    ]
    columns = (
        "tracking_number",
        "transaction_date",
        "net_amount",
        "invoice_currency_code",
    )
    source_dir = source(
        invoice_lines=[dict(zip(columns, line)) for line in lines],
        tracking_responses=[{"tracking_number": line[0]} for line in lines],
        void_requests=[],
    )
    deadlines_df = voiding.void_deadline_watch(spark, source_dir)
    assert to_multiset(
        deadlines_df.select(
            "tracking_number", "days_left", "invoice_currency_code", "amount_at_stake"
        )
    ) == to_multiset(
        [
            ("1Zcharged", 1, "USD", 12.5),
            ("1Zcredited", 2, "USD", 6),
            ("1Zmixed", 3, "USD", 7),
            ("1Zmixed", 3, "EUR", 5),
        ]
    )


def test_login_is_locked_out_until_next_successful_attempt(spark, source):
    def make_attempt(username, hour, login_success):
        return {
            "username": username,
            "attempted_at": parse_ts(f"2026-02-27 {hour}:00"),
            "login_success": login_success,
        }

    attempts = [
        make_attempt("mended", 10, False),
        make_attempt("mended", 11, True),
        make_attempt("sound", 12, True),
    ]
    attempts += [
        make_attempt("expired", 13, True),
        *[make_attempt("expired", 14, False)] * 2,
    ]
    failing_df = voiding.failing_logins(spark, source(void_attempts=attempts))
    assert to_multiset(
        failing_df.select("username", "failed_logins", "is_locked_out")
    ) == to_multiset([("mended", 1, False), ("expired", 1, True)])
