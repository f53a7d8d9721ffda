import json
import os

import pytest
from pyspark.sql import functions as F

from parcel_ledger.__main__ import main
from parcel_ledger.plans.label_only import classify_calls
from parcel_ledger.plans.tracking import void_age_analysis
from parcel_ledger.sources.saved_files import read_newest_list, read_response_files
from parcel_ledger.streaming.jobs import stream_response_classification
from tests.comparison import to_multiset
from tests.inspection import column
from tests.tables import DELIVERED_BODY, LABEL_ONLY_BODY, parse_ts

HEADER = "tracking_number,account_number\n"


def write(path, text, mtime=None):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    if mtime:
        os.utime(path, (mtime, mtime))


def test_selects_newest_list_by_mtime_then_name(spark, tmp_path):
    for name, mtime in [("z", 1000), ("a", 2000), ("b", 2000)]:
        write(
            tmp_path / f"label_only_tracking_range_{name}.csv",
            f"{HEADER}{name},1\n",
            mtime,
        )
    write(tmp_path / "manual_list.csv", f"{HEADER}manual,1\n", 3000)
    list_df = read_newest_list(spark, str(tmp_path))
    assert to_multiset(list_df.select("tracking_number", "file_name")) == to_multiset(
        [("b", "label_only_tracking_range_b.csv")]
    )


def test_skips_partially_written_list(spark, tmp_path):
    write(tmp_path / "label_only_tracking_range_1.csv", f"{HEADER}done,1\n", 1000)
    write(
        tmp_path / "label_only_tracking_range_2.csv" / "part-00000.csv",
        f"{HEADER}half,1\n",
    )
    write(
        tmp_path / "label_only_tracking_range_2.csv" / "_temporary" / "part-00001.csv",
        HEADER,
    )
    assert column(read_newest_list(spark, str(tmp_path)), "tracking_number") == ["done"]


def test_missing_list_returns_empty_dataframe(spark, tmp_path, caplog):
    assert read_newest_list(spark, str(tmp_path / "nowhere")).isEmpty()
    assert "no list named" in caplog.text


def test_hand_edited_list_columns_are_resolved_by_header(spark, tmp_path):
    text = '\ufeffaccount_number,note,tracking_number,status_code\r\n007,x," 1Z,""a"" ",MP\r\n,y,1Zb\r\n'
    write(tmp_path / "edited [final].csv", text)
    list_df = read_newest_list(spark, str(tmp_path), "edited [final].csv")
    assert to_multiset(
        list_df.select(
            "tracking_number",
            "account_number",
            "status_code",
            "status_type",
            "file_name",
        )
    ) == to_multiset(
        [
            (' 1Z,"a" ', "007", "MP", "", "edited [final].csv"),
            ("1Zb", "", "", "", "edited [final].csv"),
        ]
    )


@pytest.mark.parametrize("text", ["tracking_number\n1Z\n", ""])
def test_rejects_list_without_account_number_column(spark, tmp_path, text):
    write(tmp_path / "list.csv", text)
    with pytest.raises(ValueError, match="account_number"):
        read_newest_list(spark, str(tmp_path), "list.csv")


def make_envelope(tracking_number, body):
    requested_at = "2026-02-27T03:00:00.000001"
    return {
        "tracking_number": tracking_number,
        "request_timestamp": requested_at,
        "response_status_code": 200,
        "response": body,
    }


def test_reads_single_and_batch_response_files_consistently(spark, tmp_path, report):
    label_only = json.loads(LABEL_ONLY_BODY) | {"city": "Zürich 😀"}
    delivered = json.loads(DELIVERED_BODY)
    bodies = {"b": delivered, "c": None, "d": {"trackResponse": 7}, "e": label_only}
    batch = [make_envelope(number, body) for number, body in bodies.items()]
    write(
        tmp_path / "tracking a+1.json",
        json.dumps(make_envelope("a", label_only), indent=2, ensure_ascii=False),
    )
    write(
        tmp_path / "old" / "my_tracking.json",
        json.dumps({"responses": batch}, indent=2, ensure_ascii=False),
    )
    write(tmp_path / "Tracking.json", json.dumps(make_envelope("wrong case", None)))
    # Intentionally truncated JSON.
    write(tmp_path / "tracking_cut.json", '{"responses": [{"tracking_nu')

    calls_df = read_response_files(spark, str(tmp_path))
    assert to_multiset(
        calls_df.select("tracking_number", "in_batch", "activity_count", "source_file")
    ) == to_multiset(
        [
            ("a", False, 1, "tracking a+1.json"),
            ("b", True, 2, "my_tracking.json"),
            ("c", True, None, "my_tracking.json"),
            ("d", True, 0, "my_tracking.json"),
            ("e", True, 1, "my_tracking.json"),
        ]
    )
    assert report("Response files read") == {
        "rejected_files": 1,
        "first_rejected": ["tracking_cut.json"],
    }
    assert set(column(calls_df, "request_timestamp")) == {
        parse_ts("2026-02-27 03:00:00.000001")
    }
    assert column(
        classify_calls(calls_df).filter(F.col("outcome") == "label_only"),
        "tracking_number",
    ) == ["a", "e"]


def test_stream_classifies_new_files_regardless_of_mtime(spark, target, tmp_path):
    response_dir = tmp_path / "saved"
    for number, text, mtime in [
        ("a", LABEL_ONLY_BODY, None),
        ("b", DELIVERED_BODY, 1000),
    ]:
        write(
            response_dir / f"tracking_{number}.json",
            json.dumps(make_envelope(number, json.loads(text)), indent=2),
            mtime,
        )
        result_df = stream_response_classification(
            spark, str(tmp_path), target, response_dir=str(response_dir)
        )
    assert to_multiset(result_df.select("source_file", "outcome")) == to_multiset(
        [("tracking_a.json", "label_only"), ("tracking_b.json", "excluded")]
    )


def test_stream_writes_error_row_for_malformed_file(spark, target, tmp_path):
    # Intentionally truncated JSON.
    write(tmp_path / "saved" / "tracking_cut.json", '{"tracking_nu')
    result_df = stream_response_classification(
        spark, str(tmp_path), target, response_dir=str(tmp_path / "saved")
    )
    (row,) = result_df.collect()
    assert (row.tracking_number, row.source_file, row.outcome) == (
        None,
        "tracking_cut.json",
        "api_error",
    )


def test_response_files_can_be_loaded_into_response_table(spark, tmp_path):
    write(
        tmp_path / "saved" / "tracking_a.json",
        json.dumps(make_envelope("a", json.loads(LABEL_ONLY_BODY))),
    )
    table_path = tmp_path / "tracking_responses.parquet"
    assert (
        main(
            [
                "read_response_files",
                f"--response-dir={tmp_path / 'saved'}",
                f"--output={table_path}",
            ]
        )
        == 0
    )
    assert column(void_age_analysis(spark, str(tmp_path)), "tracking_number") == ["a"]


def test_void_age_analysis_reads_response_files_with_custom_body_field(
    spark, tmp_path, report
):
    envelope = make_envelope("a", json.loads(LABEL_ONLY_BODY))
    envelope["carrier_answer"] = envelope.pop("response")
    write(tmp_path / "tracking_a.json", json.dumps(envelope))
    write(tmp_path / "other.json", json.dumps(envelope | {"tracking_number": "b"}))
    candidates_df = void_age_analysis(
        spark, str(tmp_path), response_dir=str(tmp_path), body_member="carrier_answer"
    )
    assert (
        column(candidates_df, "tracking_number") == ["a"]
        and report("Void candidates by age")["files_analyzed"] == 1
    )
