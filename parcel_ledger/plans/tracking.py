"""Parcel tracking jobs: current statuses, unused label ages, and third-party tracker batches.

The latest call per tracking number is selected with an aggregate rather than a window, so partial
aggregation reduces a hot key to one row per task before the shuffle. Calls with the same timestamp are duplicates.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_ledger import AS_OF, RUN_TIME
from parcel_ledger.functions.parsing import glob_to_like_pattern, with_json_object
from parcel_ledger.operators.balancing import salt_hot_keys
from parcel_ledger.plans.label_only import (
    RESPONSE_SCHEMA_TEMPLATE,
    LABEL_TYPE,
    MAX_BROADCAST_CANDIDATES,
    classify_calls,
)
from parcel_ledger.plans.voiding import VOIDED_STATUSES, current_void_state
from parcel_ledger.sources.folders import (
    CSV_OPTIONS,
    JSON_OPTIONS,
    ensure_checkpoint_dir,
    export_path,
    next_write_folder,
    scratch_dir,
)
from parcel_ledger.sources.saved_files import TRACKING_FILE_PATTERN, read_response_files

log = logging.getLogger(__name__)

# Schema fragments for the package fields that these jobs read.
CURRENT_STATUS_FIELD = "currentStatus: struct<code: string, description: string>"
ACTIVITY_DATES_FIELD = (
    "activity: array<struct<status: struct<type: string>, date: string>>"
)
SCANS_FIELD = """activity: array<struct<
    status: struct<type: string, code: string, description: string>,
    location: struct<address: struct<city: string, stateProvince: string, countryCode: string>>,
    date: string,
    time: string
>>"""

# Status types indicating that the carrier has handled the parcel: in transit, held, delivered.
MOVEMENT_TYPES = ("I", "X", "D")

AGE_COLUMN = "days_since_label_created"


class AgeBand(NamedTuple):
    """An inclusive range of label ages in days."""

    name: str
    min_days: int
    max_days: int


SCENARIOS = (
    AgeBand("Standard", 15, 20),
    AgeBand("Extended", 10, 25),
    AgeBand("Critical", 20, 30),
)


def _with_statuses(responses: DataFrame) -> DataFrame:
    """Replace each call's response body with a `read_result` and, when that is `ok`, the package's current status."""
    body = F.when(F.col("response_status_code") == 200, F.col("response_json"))
    parsed_calls = with_json_object(
        responses, "answer", body, RESPONSE_SCHEMA_TEMPLATE.format(CURRENT_STATUS_FIELD)
    )
    status = F.get(F.get("answer.trackResponse.shipment", 0)["package"], 0)[
        "currentStatus"
    ]
    # The second check runs only if the first fails, and detects a `trackResponse` that is present but not an object.
    has_track_response = F.col("answer.trackResponse").isNotNull() | (
        F.col("answer").isNotNull()
        & F.get_json_object("response_json", "$.trackResponse").isNotNull()
    )
    has_status = status["code"].isNotNull() & status["description"].isNotNull()
    return parsed_calls.select(
        "tracking_number",
        "request_timestamp",
        "response_status_code",
        F.when(has_status, "ok")
        .when(has_track_response, "unparsable")
        .otherwise("error")
        .alias("read_result"),
        F.when(has_status, status["code"]).alias("status_code"),
        F.when(has_status, status["description"]).alias("status_description"),
    )


def _source_row_id() -> Column:
    """Return a source row ID (`place`) that is stable across table scans and distinguishes duplicate rows."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")


def _fetch_selected_responses(responses: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the responses that match `chosen` on tracking number and row ID.

    Response bodies are large, so jobs select calls by row ID and fetch the bodies here, keeping them
    out of aggregations. If `chosen` is small enough to broadcast, other rows are dropped before any shuffle.
    """
    if chosen.count() <= MAX_BROADCAST_CANDIDATES:
        selected_row_ids = F.broadcast(chosen.select(F.col("place").alias("wanted")))
        responses = responses.join(
            selected_row_ids, F.col("place") == F.col("wanted"), "left_semi"
        )
    return responses.join(chosen, ["tracking_number", "place"], "left_semi").drop(
        "place"
    )


def current_status_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count tracking numbers by current status, reporting failed and unparsable responses separately."""
    status_columns = ["read_result", "status_code", "status_description"]
    return (
        _with_statuses(spark.read.parquet(f"{source_dir}/tracking_responses.parquet"))
        .groupBy("tracking_number")
        .agg(
            *(
                F.max_by(name, "request_timestamp").alias(name)
                for name in status_columns
            )
        )
        .groupBy(*status_columns)
        .agg(F.count("*").alias("tracking_numbers"))
    )


def tracking_status_sweep(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Look up the current status of every billed tracking number and export the responses used as JSON.

    Only the latest call per billed tracking number is written, without duplicates, and only those bodies are parsed.
    """
    ensure_checkpoint_dir(spark)
    target_dir = target_dir or scratch_dir(spark)
    responses = spark.read.parquet(f"{source_dir}/tracking_responses.parquet").select(
        "tracking_number",
        "request_timestamp",
        "response_status_code",
        "response_json",
        _source_row_id(),
    )
    latest_calls = responses.groupBy("tracking_number").agg(
        F.max_by("place", "request_timestamp").alias("place")
    )
    billed_numbers = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.trim("tracking_number") != "")
        .select("tracking_number")
        .distinct()
        .join(latest_calls, "tracking_number", "left")
        .checkpoint()
    )
    counts = (
        billed_numbers.agg(
            F.count("*").alias("total_numbers"), F.count("place").alias("responses")
        )
        .first()
        .asDict()
    )

    latest_responses = _fetch_selected_responses(responses, billed_numbers.dropna())
    if counts["total_numbers"]:
        json_path = export_path(spark, target_dir, "status_sweep", run_time, "json")
        (
            latest_responses.withColumn("batch_timestamp", F.lit(run_time.isoformat()))
            .withColumn("total_tracking_numbers", F.lit(counts["total_numbers"]))
            .write.options(**JSON_OPTIONS)
            .json(json_path)
        )
        latest_responses = spark.read.options(**JSON_OPTIONS).json(
            json_path, schema=latest_responses.schema
        )
        log.info(
            "Statuses swept: %s",
            {"batch_time": run_time, **counts, "export": json_path},
        )
    else:
        log.warning("The invoices hold no tracking numbers")

    unmatched_numbers = (
        billed_numbers.filter(F.col("place").isNull())
        .drop("place")
        .withColumn("read_result", F.lit("no_response"))
    )
    statuses = _with_statuses(latest_responses).unionByName(
        unmatched_numbers, allowMissingColumns=True
    )
    output_dir = next_write_folder(spark, f"{target_dir}/status_sweep")
    statuses.withColumnRenamed("read_result", "sweep_result").write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def _parse_compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd string as a date, returning null for other formats and invalid dates."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"^(?!0000)\d{8}\z"), iso_date).try_cast("date")


def scan_time(scan: Column) -> Column:
    """Return an activity's carrier-local timestamp, or null if its date or HHmmss time is invalid."""
    raw_time = scan["time"]
    time_suffix = F.when(
        raw_time.rlike(r"^([01]\d|2[0-3])[0-5]\d[0-5]\d\z"),
        F.regexp_replace(raw_time, "(..)(..)(..)", " $1:$2:$3"),
    )
    return F.concat(_parse_compact_date(scan["date"]).cast("string"), time_suffix).cast(
        "timestamp_ntz"
    )


def _earliest_activity_date(activities: Column) -> Column:
    """Return the earliest valid date in an array of activities, or null if there is none."""
    return F.array_min(F.transform(activities["date"], _parse_compact_date))


def tracking_scan_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replace the scans table with one row per activity in each tracking number's latest successful call.

    Every shipment and package in a response is included, and each row has its 1-based shipment, package
    and activity positions. `scanned_at` is the carrier-local timestamp, or null if the date or time is invalid.
    """
    ensure_checkpoint_dir(spark)
    responses = (
        spark.read.parquet(f"{source_dir}/tracking_responses.parquet")
        .filter(F.col("response_status_code") < 400)
        .select(
            "tracking_number", "request_timestamp", "response_json", _source_row_id()
        )
    )
    latest_calls = (
        with_json_object(responses, "answer", F.col("response_json"), "struct<>")
        .filter(F.col("answer").isNotNull())
        .groupBy("tracking_number")
        .agg(F.max_by("place", "request_timestamp").alias("place"))
        .checkpoint()
    )

    call_columns = ["tracking_number", "request_timestamp"]
    scans = (
        with_json_object(
            _fetch_selected_responses(responses, latest_calls),
            "answer",
            F.col("response_json"),
            RESPONSE_SCHEMA_TEMPLATE.format(SCANS_FIELD),
        )
        .select(
            *call_columns,
            F.posexplode("answer.trackResponse.shipment").alias(
                "shipment_at", "shipment"
            ),
        )
        .select(
            *call_columns,
            "shipment_at",
            F.posexplode("shipment.package").alias("package_at", "package"),
        )
        .select(
            *call_columns,
            "shipment_at",
            "package_at",
            F.posexplode("package.activity").alias("activity_at", "scan"),
        )
        .select(
            "tracking_number",
            *(
                (F.col(f"{level}_at") + 1).alias(f"{level}_no")
                for level in ("shipment", "package", "activity")
            ),
            F.col("request_timestamp").alias("checked_at"),
            F.col("scan.status.type").alias("status_type"),
            F.col("scan.status.code").alias("status_code"),
            F.col("scan.status.description").alias("status_description"),
            F.col("scan.location.address.city").alias("city"),
            F.col("scan.location.address.stateProvince").alias("state_province"),
            F.col("scan.location.address.countryCode").alias("country_code"),
            _parse_compact_date(F.col("scan.date")).alias("scan_day"),
            scan_time(F.col("scan")).alias("scanned_at"),
        )
    )
    output_dir = next_write_folder(
        spark, f"{target_dir or scratch_dir(spark)}/tracking_scans"
    )
    scans.write.parquet(output_dir)
    return spark.read.schema(scans.schema).parquet(output_dir)


def _find_unused_labels(responses: DataFrame, as_of: date) -> DataFrame:
    """Return tracking numbers whose latest successful call has only label activity, with the label's date and age."""
    body = F.when(F.col("response_status_code") < 400, F.col("response_json"))
    package = F.get(F.get("answer.trackResponse.shipment", 0)["package"], 0)
    is_label_only = F.forall(
        package["activity"], lambda activity: activity["status"]["type"] == LABEL_TYPE
    )
    label = F.struct(
        F.when(is_label_only, _earliest_activity_date(package["activity"])).alias(
            "created"
        ),
        package["currentStatus"]["description"].alias("current_status"),
        "source_file",
    )
    age_days = F.datediff(F.lit(as_of), "label.created")
    return (
        with_json_object(
            responses,
            "answer",
            body,
            RESPONSE_SCHEMA_TEMPLATE.format(
                f"{ACTIVITY_DATES_FIELD}, {CURRENT_STATUS_FIELD}"
            ),
        )
        .filter(F.col("answer").isNotNull())
        .groupBy("tracking_number")
        .agg(F.max_by(label, "request_timestamp").alias("label"))
        .filter(F.col("label.created").isNotNull())
        .select(
            "tracking_number",
            F.col("label.created").alias("label_created_date"),
            age_days.alias(AGE_COLUMN),
            "label.current_status",
            F.format_string(
                "Label created %d days ago and never scanned by the carrier", age_days
            ).alias("void_reason"),
            "label.source_file",
        )
    )


def void_age_analysis(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    min_days: int = 15,
    max_days: int = 20,
    file_pattern: str = TRACKING_FILE_PATTERN,
    response_dir: str | None = None,
    body_member: str = "response",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export, as CSV and JSON, the labels in the given age range whose parcel the carrier never received.

    Only responses saved in files matching `file_pattern` are included. If `response_dir` is set,
    those files are read directly with `read_response_files` instead of using the source table.
    """
    ensure_checkpoint_dir(spark)
    target_dir = target_dir or scratch_dir(spark)
    if response_dir:
        responses = read_response_files(spark, response_dir, file_pattern, body_member)
    else:
        responses = spark.read.parquet(
            f"{source_dir}/tracking_responses.parquet"
        ).filter(F.col("source_file").like(glob_to_like_pattern(file_pattern)))
    candidates = (
        _find_unused_labels(responses, as_of)
        .filter(F.col(AGE_COLUMN).between(min_days, max_days))
        .checkpoint()
    )

    export_name = f"void_candidates_{min_days}_to_{max_days}_days"
    csv_path, json_path = (
        export_path(spark, target_dir, export_name, run_time, extension)
        for extension in ("csv", "json")
    )
    candidates.write.options(**CSV_OPTIONS).csv(csv_path)
    candidates.write.options(**JSON_OPTIONS).json(json_path)
    report = {
        "files_analyzed": responses.select("source_file").distinct().count(),
        "candidates": candidates.count(),
        "exports": [csv_path, json_path],
    }
    log.info("Void candidates by age: %s", report)
    return candidates


def void_age_scenarios(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    bands: Sequence[AgeBand] = SCENARIOS,
    file_pattern: str = TRACKING_FILE_PATTERN,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Count void candidates per age band and export each non-empty band. Bands may overlap."""
    if not bands:
        raise ValueError("At least one age band is needed")
    ensure_checkpoint_dir(spark)
    target_dir = target_dir or scratch_dir(spark)
    responses = spark.read.parquet(f"{source_dir}/tracking_responses.parquet").filter(
        F.col("source_file").like(glob_to_like_pattern(file_pattern))
    )
    unused_labels = _find_unused_labels(responses, as_of).checkpoint()

    scenarios = [
        F.struct(
            F.lit(f"{name} ({min_days}-{max_days} days)").alias("scenario"),
            F.lit(min_days).alias("min_days"),
            F.lit(max_days).alias("max_days"),
            F.count_if(F.col(AGE_COLUMN).between(min_days, max_days)).alias(
                "candidates"
            ),
        )
        for name, min_days, max_days in bands
    ]
    counts = unused_labels.agg(F.array(*scenarios).alias("scenarios")).select(
        F.inline("scenarios")
    )

    for band, scenario in zip(bands, counts.collect()):
        if scenario.candidates:
            candidates = unused_labels.filter(
                F.col(AGE_COLUMN).between(band.min_days, band.max_days)
            )
            export_name = f"void_candidates_{band.name.lower()}_{band.min_days}_to_{band.max_days}_days"
            candidates.write.options(**CSV_OPTIONS).csv(
                export_path(spark, target_dir, export_name, run_time)
            )
            candidates.write.options(**JSON_OPTIONS).json(
                export_path(spark, target_dir, export_name, run_time, "json")
            )
        log.info("Age band compared: %s", {scenario.scenario: scenario.candidates})
    return counts


def void_candidate_breakdown(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    min_days: int = 15,
    max_days: int = 20,
    file_pattern: str = TRACKING_FILE_PATTERN,
) -> DataFrame:
    """Count void candidates in an age range by status, age and source file, with candidate and file totals."""
    ensure_checkpoint_dir(spark)
    responses = spark.read.parquet(f"{source_dir}/tracking_responses.parquet").filter(
        F.col("source_file").like(glob_to_like_pattern(file_pattern))
    )
    candidates = (
        _find_unused_labels(responses, as_of)
        .filter(F.col(AGE_COLUMN).between(min_days, max_days))
        .select(
            F.coalesce("current_status", F.lit("Unknown")).alias("status"),
            F.col(AGE_COLUMN).cast("string").alias("age"),
            "source_file",
        )
        .checkpoint()
    )
    return (
        candidates.unpivot([], ["status", "age", "source_file"], "breakdown", "item")
        .groupBy("breakdown", "item")
        .agg(F.count("*").alias("item_count"))
        .union(candidates.agg(F.lit("total"), F.lit("candidates"), F.count("*")))
        .union(
            responses.agg(
                F.lit("total"), F.lit("files_analyzed"), F.count_distinct("source_file")
            )
        )
    )


def voided_but_moved(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return shipments recorded as voided whose latest successful call shows that the carrier handled them."""
    voided_shipments = (
        current_void_state(spark, source_dir, target_dir)
        .filter(F.col("status").isin(*VOIDED_STATUSES))
        .select("tracking_number", F.col("updated_at").alias("voided_at"))
    )
    responses = spark.read.parquet(f"{source_dir}/tracking_responses.parquet").filter(
        F.col("response_status_code") < 400
    )
    if voided_shipments.count() <= MAX_BROADCAST_CANDIDATES:
        # Most tracking numbers were never voided, so filter out their responses before parsing the bodies.
        voided_hashes = F.broadcast(
            voided_shipments.select(F.xxhash64("tracking_number").alias("wanted"))
        )
        responses = responses.join(
            voided_hashes, F.xxhash64("tracking_number") == F.col("wanted"), "left_semi"
        )

    activities = F.get(F.get("answer.trackResponse.shipment", 0)["package"], 0)[
        "activity"
    ]
    moved_shipments = (
        with_json_object(
            responses,
            "answer",
            F.col("response_json"),
            RESPONSE_SCHEMA_TEMPLATE.format(ACTIVITY_DATES_FIELD),
        )
        .filter(F.col("answer").isNotNull())
        .withColumn(
            "moves",
            F.filter(
                activities,
                lambda activity: activity["status"]["type"].isin(*MOVEMENT_TYPES),
            ),
        )
        .withColumns(
            {
                "movements": F.array_size("moves"),
                "first_movement": _earliest_activity_date(F.col("moves")),
            }
        )
        .groupBy("tracking_number")
        .agg(
            F.max("request_timestamp").alias("checked_at"),
            F.max_by("movements", "request_timestamp").alias("movements"),
            F.max_by("first_movement", "request_timestamp").alias("first_movement"),
        )
        .filter(F.col("movements") > 0)
    )
    return voided_shipments.join(moved_shipments, "tracking_number").withColumn(
        "moved_after_void", F.col("first_movement") > F.col("voided_at").cast("date")
    )


def void_evidence_export(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export each voided shipment's invoice numbers and last carrier response before the void as JSON.

    The response comes from the latest successful call at or before the void time and is exported
    verbatim, with its outcome and reason. If there is no such call, the outcome is `no_evidence`.
    Returns the rows as read back from the export.
    """
    ensure_checkpoint_dir(spark)
    voided_shipments = (
        current_void_state(spark, source_dir, target_dir)
        .filter(F.col("status").isin(*VOIDED_STATUSES))
        .select(
            "tracking_number", "account_number", F.col("updated_at").alias("voided_at")
        )
        .checkpoint()
    )
    responses = (
        spark.read.parquet(f"{source_dir}/tracking_responses.parquet")
        .filter(F.col("response_status_code") < 400)
        .select("*", _source_row_id())
    )
    invoice_lines = spark.read.parquet(f"{source_dir}/invoice_lines.parquet").filter(
        F.col("invoice_number") != ""
    )
    if voided_shipments.count() <= MAX_BROADCAST_CANDIDATES:
        # Most tracking numbers were never voided, so filter out their rows before any parsing or shuffle.
        voided_hashes = F.broadcast(
            voided_shipments.select(F.xxhash64("tracking_number").alias("wanted"))
        )
        hash_matches = F.xxhash64("tracking_number") == F.col("wanted")
        responses = responses.join(voided_hashes, hash_matches, "left_semi")
        invoice_lines = invoice_lines.join(voided_hashes, hash_matches, "left_semi")

    parsable_calls = (
        with_json_object(responses, "answer", F.col("response_json"), "struct<>")
        .filter(F.col("answer").isNotNull())
        .select("tracking_number", "request_timestamp", "place")
        .checkpoint()
    )
    parsable_calls, salted_void_times = salt_hot_keys(
        parsable_calls, voided_shipments, "tracking_number"
    )
    latest_calls = (
        parsable_calls.join(salted_void_times, ["tracking_number", "salt"])
        .filter(F.col("request_timestamp") <= F.col("voided_at"))
        .groupBy("tracking_number")
        .agg(F.max_by("place", "request_timestamp").alias("place"))
        .checkpoint()
    )
    classified_responses = classify_calls(
        _fetch_selected_responses(responses, latest_calls)
    ).select(
        "tracking_number",
        F.col("request_timestamp").alias("checked_at"),
        "outcome",
        "reason",
        "response_json",
    )
    # The placeholder tracking number appears on many invoices, so collect invoice lists only for voided numbers.
    salted_lines, salted_voided_numbers = salt_hot_keys(
        invoice_lines.select("tracking_number", "invoice_number"),
        voided_shipments,
        "tracking_number",
    )
    invoices = (
        salted_lines.join(
            salted_voided_numbers, ["tracking_number", "salt"], "left_semi"
        )
        .groupBy("tracking_number")
        .agg(F.sort_array(F.collect_set("invoice_number")).alias("invoice_numbers"))
    )

    # Force a sort-merge join: bodies compress so well that Spark would underestimate their size and broadcast them.
    evidence = (
        voided_shipments.join(
            classified_responses.hint("merge"), "tracking_number", "left"
        )
        .join(invoices, "tracking_number", "left")
        .withColumn("invoice_numbers", F.coalesce("invoice_numbers", F.array()))
        .fillna({"outcome": "no_evidence"})
    )
    json_path = export_path(
        spark, target_dir or scratch_dir(spark), "void_evidence", run_time, "json"
    )
    evidence.write.options(**JSON_OPTIONS).json(json_path)
    log.info("Evidence exported: %s", {"export": json_path})
    return spark.read.options(**JSON_OPTIONS).json(json_path, schema=evidence.schema)


def tracker_batch_export(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Flatten third-party tracker responses to one row per accepted or rejected number and export them, if any."""
    target_dir = target_dir or scratch_dir(spark)
    batches = spark.read.parquet(f"{source_dir}/tracker_batches.parquet")
    accepted = batches.select(
        "batch_number",
        F.posexplode("batch_result.data.accepted").alias("place", "item"),
    ).select(
        "batch_number",
        F.lit("accepted").alias("verdict"),
        (F.col("place") + 1).alias("item_no"),
        F.col("item.number").alias("tracking_number"),
        F.coalesce("item.track_info.latest_status.status", F.lit("Unknown")).alias(
            "detail"
        ),
    )
    rejected = batches.select(
        "batch_number",
        F.posexplode("batch_result.data.rejected").alias("place", "item"),
    ).select(
        "batch_number",
        F.lit("rejected").alias("verdict"),
        (F.col("place") + 1).alias("item_no"),
        F.col("item.number").alias("tracking_number"),
        F.coalesce("item.error.message", F.lit("Unknown error")).alias("detail"),
    )
    items = accepted.unionByName(rejected)

    csv_path = None
    if not items.isEmpty():
        csv_path = export_path(spark, target_dir, "tracker_results", run_time)
        items.write.options(**CSV_OPTIONS).csv(csv_path)
    log.info("Tracker batches flattened: %s", {"export": csv_path})
    return items


def batch_acceptance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count accepted and rejected numbers per third-party tracker batch and list the distinct rejection reasons."""
    accepted = F.coalesce("batch_result.data.accepted", F.array())
    rejected = F.coalesce("batch_result.data.rejected", F.array())
    error_messages = F.transform(
        rejected,
        lambda item: F.coalesce(item["error"]["message"], F.lit("Unknown error")),
    )
    return spark.read.parquet(f"{source_dir}/tracker_batches.parquet").select(
        "batch_number",
        F.size(accepted).alias("accepted"),
        F.size(rejected).alias("rejected"),
        F.sort_array(F.array_distinct(error_messages)).alias("error_messages"),
    )
