import json
import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcel_ledger import AS_OF, RUN_TIME
from parcel_ledger.plans import label_only, tracking
from parcel_ledger.plans.invoice_reports import candidate_pairs, window_exclusions
from parcel_ledger.plans.label_only import (
    classify_calls,
    label_only_filter,
    label_only_risk,
    label_only_summary,
)
from parcel_ledger.plans.tracking import AgeBand
from parcel_ledger.sources.saved_files import LIST_COLUMNS
from tests.comparison import to_multiset
from tests.inspection import column, read_csv_rows, list_export_names, read_json_rows
from tests.tables import (
    DELIVERED_BODY,
    LABEL_ONLY_BODY,
    make_activity,
    parse_ts,
    body,
    make_df,
)

REASONS = {
    LABEL_ONLY_BODY: "Matches label-only criteria exactly",
    body(*[make_activity()] * 5): "Has 5 activity records (expected exactly 1)",
    body(make_activity(code="XX")): "Description matches but code/type differs: XX/M",
    body(
        make_activity("D", "FS", " Delivered ")
    ): "Different status description: 'Delivered'",
    body({"status": None}): "Different status description: ''",
    body(): "No activity data found",
    body(activity="text instead of a list"): "No activity data found",
    '{"trackResponse": {"shipment": [{"package": []}]}}': "No package data found",
    '{"trackResponse": {"shipment": null}}': "No shipment data found",
    "{}": "No shipment data found",
}


def test_each_response_gets_first_matching_reason(spark):
    classified_df = classify_calls(
        make_df(
            spark, "tracking_responses", *({"response_json": text} for text in REASONS)
        )
    )
    assert dict(classified_df.select("response_json", "reason").collect()) == REASONS
    assert column(
        classified_df.filter(F.col("outcome") == "label_only"), "response_json"
    ) == [LABEL_ONLY_BODY]


def test_body_that_is_not_a_json_object_is_an_api_error(spark):
    # Synthetic response bodies, intentionally malformed.
    bodies = [
        None,
        "",
        "<html>",
        "null",
        f"[{LABEL_ONLY_BODY}]",
        LABEL_ONLY_BODY[:-1],
        LABEL_ONLY_BODY * 2,
        "{'a': 1}",
    ]
    classified_df = classify_calls(
        make_df(
            spark, "tracking_responses", *({"response_json": text} for text in bodies)
        )
    )
    outcomes_df = classified_df.select(
        "outcome", "error_class", "reason", "activity_count"
    )
    assert to_multiset(outcomes_df) == to_multiset(
        [("api_error", "request_exception", None, None)] * len(bodies)
    )


def test_window_is_inclusive_and_accepts_all_date_formats(spark, source):
    def format_date(days_back, date_format):
        return date_format.format(day=AS_OF - timedelta(days_back))

    iso = "{day}"
    unpadded = "{day.month}/{day.day}/{day.year}"
    padded = "{day:%m/%d/%Y}"
    in_window = [
        format_date(85, iso),
        format_date(80, unpadded),
        format_date(75, padded),
        format_date(89, padded),
        format_date(70, iso),
    ]
    date_strings = [
        *in_window,
        format_date(95, iso),
        format_date(65, unpadded),
        "",
        None,
    ]
    lines = [
        {"tracking_number": f"1Z{n}", "transaction_date": text}
        for n, text in enumerate(date_strings)
    ]
    source_dir = source(invoice_lines=lines)
    assert column(
        candidate_pairs(spark, source_dir, end_days=70), "tracking_number"
    ) == [f"1Z{n}" for n in range(5)]
    reasons = column(window_exclusions(spark, source_dir, end_days=70), "reason")
    assert reasons == [
        "Empty string",
        "NULL value",
        "Outside date range",
        "Outside date range",
    ]


@pytest.fixture
def night(source):
    lines = [
        {"tracking_number": number}
        for number in ("1Zunused", "1Zunused", "1Zmoved", "1Zunasked", "1Zlimited")
    ]
    later_ts = parse_ts("2026-02-28")
    responses = [
        *(
            {"tracking_number": number}
            for number in ("1Zunused", "1Zmoved", "1Zlimited", "1Zunbilled")
        ),
        {
            "tracking_number": "1Zmoved",
            "request_timestamp": later_ts,
            "response_json": DELIVERED_BODY,
        },
        {
            "tracking_number": "1Zlimited",
            "request_timestamp": later_ts,
            "response_status_code": 429,
        },
    ]
    return source(invoice_lines=lines, tracking_responses=responses)


def test_filter_exports_all_results_and_void_list(spark, night, target, report):
    label_only_filter(spark, night, target)
    metrics = report("Shipments classified")
    assert list_export_names(target) == [
        "label_only_filter_range_20251201_to_20251202_20260228_020000.json",
        "label_only_tracking_range_20251201_to_20251202_20260228_020000.csv",
    ]
    assert {
        row["tracking_number"]: row["reason"] or row["error_class"]
        for row in read_json_rows(metrics["results"])
    } == {
        "1Zunused": "Matches label-only criteria exactly",
        "1Zmoved": "Has 2 activity records (expected exactly 1)",
        "1Zunasked": "no_response",
        "1Zlimited": "rate_limit",
    }
    (void_row,) = read_csv_rows(metrics["void_list"])
    assert tuple(void_row) == LIST_COLUMNS and void_row["tracking_number"] == "1Zunused"
    assert void_row["status_description"].startswith("Shipper created a label; ")
    assert (
        metrics["total_processed"],
        metrics["total_errors"],
        metrics["label_only_rate"],
    ) == (4, 2, 25.0)


def test_classification_is_unchanged_above_broadcast_threshold(
    spark, night, monkeypatch
):
    broadcast_result = to_multiset(label_only_filter(spark, night))
    monkeypatch.setattr(label_only, "MAX_BROADCAST_CANDIDATES", 1)
    assert to_multiset(label_only_filter(spark, night)) == broadcast_result


def test_limit_selects_lowest_tracking_numbers(spark, night):
    assert column(label_only_filter(spark, night, limit=2), "tracking_number") == [
        "1Zlimited",
        "1Zmoved",
    ]


def test_filter_writes_nothing_without_candidates(spark, night, target, caplog):
    assert label_only_filter(spark, night, target, start_days=5, end_days=4).isEmpty()
    assert "No carrier number" in caplog.text and list_export_names(target) == []


@pytest.mark.parametrize(
    ("unused", "billed", "rate"),
    [(12, 150, 8.0), (1, 16, 6.3), (23, 2000, 1.2), (0, 0, None)],
)
def test_label_only_rate_is_rounded_half_up(spark, source, unused, billed, rate):
    rows = [{"tracking_number": f"1Z{serial}"} for serial in range(billed)]
    summary_df = label_only_summary(
        spark, source(invoice_lines=rows, tracking_responses=rows[:unused])
    )
    assert summary_df.first().label_only_rate == rate


def test_status_sweep_exports_the_responses_it_used(spark, night, target, report):
    tracking.tracking_status_sweep(spark, night, target)
    exported = {
        row["tracking_number"]: row
        for row in read_json_rows(report("Statuses swept")["export"])
    }
    assert (
        exported.keys() == {"1Zunused", "1Zmoved", "1Zlimited"}
        and exported["1Zmoved"]["response_json"] == DELIVERED_BODY
    )
    assert (
        exported["1Zmoved"]["total_tracking_numbers"] == 4
        and parse_ts(exported["1Zmoved"]["batch_timestamp"]) == RUN_TIME
    )


def test_status_sweep_stores_duplicate_response_bodies_once(
    spark, source, target, report
):
    tracking.tracking_status_sweep(
        spark, source(invoice_lines=[{}], tracking_responses=[{}, {}]), target
    )
    assert len(read_json_rows(report("Statuses swept")["export"])) == 1
    assert not any(
        b"response_json" in part.read_bytes()
        for part in Path(target).rglob("part-*.parquet")
    )


@pytest.mark.parametrize(
    "most_candidates",
    [tracking.MAX_BROADCAST_CANDIDATES, 0],
    ids=["broadcast", "shuffled"],
)
def test_scan_load_flattens_all_packages_of_latest_valid_response(
    spark, source, monkeypatch, most_candidates
):
    monkeypatch.setattr(tracking, "MAX_BROADCAST_CANDIDATES", most_candidates)
    location = {
        "location": {
            "address": {"city": " Reno", "stateProvince": "NV", "countryCode": "US"}
        }
    }
    delivered = (
        make_activity("D", "FS", "Done ", "20260308") | location | {"time": "023000"}
    )
    invalid_scans = [
        {"date": "20260210", "time": "240000"},
        {"date": "20260230", "time": "101500"},
    ]
    shipments = [
        {"package": [{"activity": [delivered, None]}, None]},
        None,
        {"package": [{}, {"activity": invalid_scans}]},
    ]
    checked_at = parse_ts("2026-02-20")
    responses = [
        {"request_timestamp": parse_ts("2026-02-10")},
        *[
            {
                "request_timestamp": checked_at,
                "response_json": json.dumps({"trackResponse": {"shipment": shipments}}),
            }
        ]
        * 2,
        {
            "request_timestamp": parse_ts("2026-02-21"),
            "response_json": LABEL_ONLY_BODY[:-1],
        },
        {"request_timestamp": parse_ts("2026-02-22"), "response_status_code": 500},
        {"tracking_number": "emptied", "request_timestamp": parse_ts("2026-02-10")},
        {"tracking_number": "emptied", "response_json": "{}"},
    ]
    scans_df = tracking.tracking_scan_load(spark, source(tracking_responses=responses))
    assert to_multiset(scans_df.drop("tracking_number")) == to_multiset(
        [
            (
                1,
                1,
                1,
                checked_at,
                "D",
                "FS",
                "Done ",
                " Reno",
                "NV",
                "US",
                date(2026, 3, 8),
                parse_ts("2026-03-08 02:30"),
            ),
            (1, 1, 2, checked_at, *[None] * 8),
            (3, 2, 1, checked_at, *[None] * 6, date(2026, 2, 10), None),
            (3, 2, 2, checked_at, *[None] * 8),
        ]
    )
    assert (
        tracking.tracking_scan_load(spark, source(tracking_responses=[])).collect()
        == []
    )


@pytest.mark.parametrize(
    "most_candidates",
    [tracking.MAX_BROADCAST_CANDIDATES, 0],
    ids=["broadcast", "shuffled"],
)
def test_void_evidence_uses_latest_valid_response_as_of_void_time(
    spark, source, monkeypatch, most_candidates
):
    monkeypatch.setattr(tracking, "MAX_BROADCAST_CANDIDATES", most_candidates)
    voided_at = parse_ts("2026-02-20 05:00:00.000001")
    indented_body = json.dumps(json.loads(LABEL_ONLY_BODY), indent=2) + "\r\n"
    tables = {
        "void_state": [
            {"updated_at": voided_at},
            {
                "tracking_number": "unproven",
                "status": "already_voided",
                "account_number": None,
            },
            {"tracking_number": "open", "status": "error"},
        ],
        "tracking_responses": [
            {"request_timestamp": parse_ts("2026-02-01"), "response_json": "{}"},
            *[{"request_timestamp": voided_at, "response_json": indented_body}] * 2,
            {
                "request_timestamp": voided_at + timedelta(microseconds=1),
                "response_json": DELIVERED_BODY,
            },
            {
                "tracking_number": "unproven",
                "request_timestamp": parse_ts("2026-02-01"),
                "response_json": "<html>",
            },
            {
                "tracking_number": "unproven",
                "request_timestamp": parse_ts("2026-02-02"),
                "response_status_code": 429,
            },
        ],
        "invoice_lines": [
            {"invoice_number": number} for number in ("b", "B", "b", "", None)
        ],
    }
    expected_evidence = (
        "label_only",
        "Matches label-only criteria exactly",
        indented_body,
    )
    assert to_multiset(
        tracking.void_evidence_export(spark, source(**tables))
    ) == to_multiset(
        [
            (
                "1ZAAAAAA0300000001",
                "0000AAAAAA",
                voided_at,
                voided_at,
                *expected_evidence,
                ["B", "b"],
            ),
            (
                "unproven",
                None,
                parse_ts("2026-02-20 05:00"),
                None,
                "no_evidence",
                None,
                None,
                [],
            ),
        ]
    )
    assert (
        tracking.void_evidence_export(
            spark, source(**dict.fromkeys(tables, []))
        ).collect()
        == []
    )


def test_status_sweep_logs_when_there_are_no_tracking_numbers(spark, source, caplog):
    tracking.tracking_status_sweep(
        spark, source(invoice_lines=[{"tracking_number": " "}], tracking_responses=[{}])
    )
    assert "no tracking numbers" in caplog.text


def test_void_age_analysis_filters_by_file_pattern(spark, source, target, report):
    source_dir = source(
        tracking_responses=[
            {},
            {"tracking_number": "1Zb", "source_file": "recheck_1.json"},
        ]
    )
    tracking.void_age_analysis(
        spark,
        source_dir,
        target,
        min_days=18,
        max_days=18,
        file_pattern="recheck_*.json",
    )
    metrics = report("Void candidates by age")
    csv_path, json_path = metrics["exports"]
    assert (metrics["files_analyzed"], metrics["candidates"]) == (1, 1)
    assert [
        row["tracking_number"]
        for row in read_csv_rows(csv_path) + read_json_rows(json_path)
    ] == ["1Zb", "1Zb"]


def test_label_created_date_is_earliest_valid_activity_date(spark, source):
    days = ["20260212", "20260211", "20260132", "2026012", "202601281", None]
    source_dir = source(
        tracking_responses=[
            {"response_json": body(*(make_activity(day=day) for day in days))}
        ]
    )
    assert column(
        tracking.void_age_analysis(spark, source_dir), "label_created_date"
    ) == [date(2026, 2, 11)]


def test_only_bands_with_candidates_are_exported(spark, source, target):
    bands = [AgeBand("Young", 0, 17), AgeBand("Due", 18, 40)]
    counts_df = tracking.void_age_scenarios(
        spark, source(tracking_responses=[{}]), target, bands=bands
    )
    assert dict(counts_df.select("scenario", "candidates").collect()) == {
        "Young (0-17 days)": 0,
        "Due (18-40 days)": 1,
    }
    assert [name.split("_")[2] for name in list_export_names(target)] == ["due", "due"]


def test_tracker_batches_without_tracking_numbers_are_not_exported(
    spark, source, target
):
    tracking.tracker_batch_export(spark, source(tracker_batches=[{}]), target)
    assert list_export_names(target) == []


def test_risk_score_auc_beats_line_count_baseline_on_holdout(spark, sample_dir, report):
    parcels = label_only_risk(spark, sample_dir).collect()

    def pairwise_auc(score_fn):
        positives, negatives = (
            [score_fn(parcel) for parcel in parcels if parcel.is_label_only is flag]
            for flag in (True, False)
        )
        return (
            sum(
                (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
            )
            / len(positives)
            / len(negatives)
        )

    auc = report("Parcels scored")["auc"]
    assert all(0 < parcel.risk_score < 1 for parcel in parcels)
    assert auc["risk_score"] == pytest.approx(
        pairwise_auc(lambda parcel: parcel.risk_score), abs=1e-3
    )
    assert auc["fewest_lines"] == pytest.approx(
        pairwise_auc(lambda parcel: -parcel.line_count)
    )
    assert auc["risk_score"] > auc["fewest_lines"]


def test_risk_scores_have_no_target_leakage(spark, sample_dir, tmp_path):
    scores_df = label_only_risk(spark, sample_dir).select(
        "tracking_number", "risk_score"
    )
    shutil.copy(f"{sample_dir}/invoice_lines.parquet", tmp_path)
    responses_df = spark.read.parquet(f"{sample_dir}/tracking_responses.parquet")
    responses_df.join(scores_df, "tracking_number", "left_anti").write.parquet(
        str(tmp_path / "tracking_responses.parquet")
    )
    rescored_df = label_only_risk(spark, str(tmp_path))
    assert dict(rescored_df.select("tracking_number", "risk_score").collect()) == dict(
        scores_df.collect()
    )


def test_parcels_get_default_score_without_training_data(spark, source, report):
    scored_df = label_only_risk(
        spark, source(invoice_lines=[{"tracking_number": "1Z"}], tracking_responses=[])
    )
    assert (
        to_multiset(scored_df) == to_multiset([("1Z", 1, None, 0.5)])
        and report("Parcels scored")["auc"]["risk_score"] is None
    )


@pytest.mark.parametrize(
    "broadcast_candidates", [label_only.MAX_BROADCAST_CANDIDATES, 0]
)
def test_filter_json_export_can_include_response_used_for_classification(
    spark, source, report, monkeypatch, broadcast_candidates
):
    monkeypatch.setattr(label_only, "MAX_BROADCAST_CANDIDATES", broadcast_candidates)
    stale_response = {
        "request_timestamp": parse_ts("2026-02-01"),
        "response_json": DELIVERED_BODY,
    }
    lines = [{}, {"account_number": "other"}, {"tracking_number": "1Z never asked"}]
    label_only_filter(
        spark,
        source(invoice_lines=lines, tracking_responses=[stale_response, {}, {}]),
        with_answers=True,
    )
    bodies = [
        row["response_json"]
        for row in read_json_rows(report("Shipments classified")["results"])
    ]
    assert sorted(bodies, key=bool) == [None, LABEL_ONLY_BODY, LABEL_ONLY_BODY]
