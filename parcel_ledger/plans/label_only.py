"""Identify label-only shipments (billed but never scanned) from the carrier's tracking responses.

Each tracking number is classified by its latest API call. Response bodies are parsed and projected
to a few fields before any shuffle. Only the first package of the first shipment is used, because
it is the one that was requested.
"""

import logging
import math
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_ledger import AS_OF, RUN_TIME
from parcel_ledger.functions.parsing import (
    CARRIER_PREFIX,
    WHITESPACE_CHARS,
    is_date_between,
    parse_date,
    parse_number,
    with_json_object,
)
from parcel_ledger.operators.balancing import (
    add_row_numbers,
    salt_hot_keys,
    salted_join,
)
from parcel_ledger.sources.buckets import look_up, get_latest_per_key, write_bucketed
from parcel_ledger.sources.folders import (
    CSV_OPTIONS,
    JSON_OPTIONS,
    MAX_FOLDERS,
    list_current_folders,
    ensure_checkpoint_dir,
    export_path,
    next_write_folder,
    scratch_dir,
)

log = logging.getLogger(__name__)

# Response schema with a placeholder for the package fields a job needs. Skipping the rest makes parsing much cheaper.
RESPONSE_SCHEMA_TEMPLATE = (
    "struct<trackResponse: struct<shipment: array<struct<package: array<struct<{}>>>>>>"
)
ACTIVITY_LIST_SCHEMA = RESPONSE_SCHEMA_TEMPLATE.format("activity: array<struct<>>")
ACTIVITY_STATUS_SCHEMA = RESPONSE_SCHEMA_TEMPLATE.format(
    "activity: array<struct<status: struct<type: string, description: string, code: string>>>"
)

# The carrier's status for a label that has never been scanned.
LABEL_DESCRIPTION = "Shipper created a label, UPS has not received the package yet."
LABEL_CODE = "MP"
LABEL_TYPE = "M"

# Columns of a verdict: the classification result for a tracking number's latest call.
VERDICT_COLUMN_TYPES = {
    "outcome": "string",
    "activity_count": "int",
    "reason": "string",
    "error_class": "string",
    "status_description": "string",
    "status_code": "string",
    "status_type": "string",
    "request_timestamp": "timestamp_ntz",
    "response_status_code": "int",
    "processing_time_seconds": "double",
}
VERDICT_SCHEMA = "tracking_number string, " + ", ".join(
    map(" ".join, VERDICT_COLUMN_TYPES.items())
)

# Name prefix of the lists exported for the void step.
LIST_NAME = "label_only_tracking_range"

# Candidates are broadcast as 8-byte hashes, so the row count alone bounds the broadcast size.
MAX_BROADCAST_CANDIDATES = 1_000_000

# Risk model parameters: the cap on the line count feature, and the smoothing strength (the parcel count
# at which a feature value's observed rate has the same weight as the base rate).
MAX_LINE_CLASS = 8
SMOOTHING_PARCELS = 25


def classify_calls(responses: DataFrame) -> DataFrame:
    """Classify each tracking API call. Supports batch and streaming DataFrames.

    A call succeeds if its status code is below 400 and its body is a JSON object. For a successful
    call, the shipment is label-only if label creation is its only activity.
    Adds `outcome`, `reason` (successful calls), `error_class` (failed calls), `activity_count`, and
    `status_description`, `status_code` and `status_type` (populated for single-activity responses).
    """
    http_status = F.col("response_status_code")
    body = F.col("response_json")
    activity_count = F.col("activity_count")
    is_failed = F.col("outline").isNull()
    shipments = F.col("outline.trackResponse.shipment")
    packages = F.get(shipments, 0)["package"]
    activities = F.get(packages, 0)["activity"]

    # Count activities first, then parse status fields only for the short, single-activity bodies.
    calls = with_json_object(
        responses, "outline", F.when(http_status < 400, body), ACTIVITY_LIST_SCHEMA
    )
    calls = calls.withColumn(
        "activity_count",
        F.when(~is_failed, F.coalesce(F.array_size(activities), F.lit(0))),
    )
    calls = with_json_object(
        calls, "details", F.when(activity_count == 1, body), ACTIVITY_STATUS_SCHEMA
    )
    package = F.get(F.get("details.trackResponse.shipment", 0)["package"], 0)
    status = F.get(package["activity"], 0)["status"]
    calls = calls.withColumns(
        {
            "status_description": F.btrim(
                F.coalesce(status["description"], F.lit("")), F.lit(WHITESPACE_CHARS)
            ),
            "status_code": F.coalesce(status["code"], F.lit("")),
            "status_type": F.coalesce(status["type"], F.lit("")),
        }
    )

    description_matches = F.col("status_description") == LABEL_DESCRIPTION
    is_label_only = (
        description_matches
        & (F.col("status_code") == LABEL_CODE)
        & (F.col("status_type") == LABEL_TYPE)
    )
    outcome = (
        F.when(is_failed, "api_error")
        .when(is_label_only, "label_only")
        .otherwise("excluded")
    )
    # Downstream consumers expect this exact wording.
    code_mismatch = F.format_string(
        "Description matches but code/type differs: %s/%s", "status_code", "status_type"
    )
    reason = (
        F.when(is_label_only, "Matches label-only criteria exactly")
        .when(
            activity_count > 1,
            F.format_string(
                "Has %d activity records (expected exactly 1)", activity_count
            ),
        )
        .when(
            shipments.isNull() | (F.array_size(shipments) == 0),
            "No shipment data found",
        )
        .when(
            packages.isNull() | (F.array_size(packages) == 0), "No package data found"
        )
        .when(activity_count == 0, "No activity data found")
        .when(description_matches, code_mismatch)
        .otherwise(
            F.format_string("Different status description: '%s'", "status_description")
        )
    )
    # An unparseable body with a successful status code is classified as a request exception.
    error_class = (
        F.when(http_status == 429, "rate_limit")
        .when(http_status >= 400, "http_error")
        .when(
            http_status.isNotNull() | F.col("exception_type").startswith("request."),
            "request_exception",
        )
        .otherwise("unexpected_error")
    )
    verdict = {
        "outcome": outcome,
        "reason": F.when(~is_failed, reason),
        "error_class": F.when(is_failed, error_class),
    }
    return calls.withColumns(verdict).drop("outline", "details")


def _mark_missing_calls_as_errors(
    shipments: DataFrame, responses: DataFrame
) -> DataFrame:
    """Join each billed shipment to the verdict of its latest call, marking shipments with no call as errors.

    A nightly run's candidates are a small subset of all tracked numbers. If they fit under the broadcast
    threshold, a semi join filters out other responses before their bodies are parsed. Otherwise the join
    is salted to handle skew, because a placeholder tracking number can be billed to every account.
    """
    ensure_checkpoint_dir(shipments.sparkSession)
    shipments = shipments.checkpoint()
    can_broadcast = shipments.count() <= MAX_BROADCAST_CANDIDATES
    if can_broadcast:
        key_hashes = F.broadcast(
            shipments.select(F.xxhash64("tracking_number").alias("wanted"))
        )
        responses = responses.join(
            key_hashes, F.xxhash64("tracking_number") == F.col("wanted"), "left_semi"
        )

    verdicts = (
        classify_calls(responses)
        .groupBy("tracking_number")
        .agg(
            *(
                F.max_by(name, "request_timestamp").alias(name)
                for name in VERDICT_COLUMN_TYPES
            )
        )
    )
    if can_broadcast:
        results = shipments.join(verdicts, "tracking_number", "left")
    else:
        shipments, verdicts = salt_hot_keys(shipments, verdicts, "tracking_number")
        results = shipments.join(verdicts, ["tracking_number", "salt"], "left").drop(
            "salt"
        )
    return _fill_missing_responses_as_errors(results)


def _fill_missing_responses_as_errors(results: DataFrame) -> DataFrame:
    error_class = F.when(F.col("outcome").isNull(), "no_response").otherwise(
        F.col("error_class")
    )
    return results.withColumn("error_class", error_class).fillna(
        {"outcome": "api_error"}
    )


def record_verdicts(responses: DataFrame, target_dir: str) -> None:
    """Idempotently upsert the latest verdict per tracking number into the target's verdict table.

    Verdicts are normally appended without reading the table. On the first write, and whenever the
    table reaches `MAX_FOLDERS` folders, it is compacted and written in buckets.
    """
    spark = responses.sparkSession
    table_dir = f"{target_dir}/tracking_verdicts"
    folders = list_current_folders(spark, table_dir)
    key_and_time = ("tracking_number", "request_timestamp")
    typed_cols = (
        F.col(name).cast(dtype) for name, dtype in VERDICT_COLUMN_TYPES.items()
    )
    verdicts = classify_calls(responses).select("tracking_number", *typed_cols)
    if 0 < len(folders) < MAX_FOLDERS:
        get_latest_per_key(verdicts, *key_and_time).write.parquet(
            next_write_folder(spark, table_dir, append=True)
        )
    else:
        all_verdicts = (
            spark.read.schema(VERDICT_SCHEMA).parquet(*folders).unionByName(verdicts)
        )
        write_bucketed(
            get_latest_per_key(all_verdicts, *key_and_time),
            table_dir,
            "tracking_number",
        )


def with_stored_verdicts(shipments: DataFrame, target_dir: str) -> DataFrame:
    """Join shipments to the target's stored verdicts without shuffling the verdict table.

    The output matches that of `_mark_missing_calls_as_errors`.
    """
    folders = list_current_folders(
        shipments.sparkSession, f"{target_dir}/tracking_verdicts"
    )
    joined = look_up(
        shipments,
        folders,
        VERDICT_SCHEMA,
        "tracking_number",
        "request_timestamp",
        "verdict",
    )
    return _fill_missing_responses_as_errors(
        joined.select(*shipments.columns, "verdict.*")
    )


def _with_response_json(
    results: DataFrame, responses: DataFrame, result_count: int
) -> DataFrame:
    """Add the `response_json` of the call used to classify each shipment."""
    join_keys = ["tracking_number", "request_timestamp"]
    key_hashes = results.select(F.xxhash64(*join_keys).alias("wanted")).distinct()
    if result_count <= MAX_BROADCAST_CANDIDATES:
        key_hashes = F.broadcast(key_hashes)
    matched = responses.join(
        key_hashes, F.xxhash64(*join_keys) == F.col("wanted"), "left_semi"
    )
    return salted_join(
        results,
        matched.select(*join_keys, "response_json").dropDuplicates(join_keys),
        *join_keys,
        how="left",
    )


def _build_void_list(results: DataFrame, run_time: datetime) -> DataFrame:
    """Return the label-only shipments in the void step's six-column schema.

    Commas in the description are replaced because some consumers split CSV lines on every comma.
    """
    return results.filter(F.col("outcome") == "label_only").select(
        "tracking_number",
        F.coalesce("account_number", F.lit("")).alias("account_number"),
        F.translate("status_description", ",", ";").alias("status_description"),
        "status_code",
        "status_type",
        F.lit(f"{run_time:%Y%m%d_%H%M%S}").alias("date_processed"),
    )


def _summarize(results: DataFrame) -> DataFrame:
    """Aggregate results into a single row of counts per outcome, label-only rate and call latency statistics."""
    outcome = F.col("outcome")
    label_only_count = F.count_if(outcome == "label_only")
    return results.agg(
        F.count("*").alias("total_processed"),
        label_only_count.alias("total_label_only"),
        F.count_if(outcome == "excluded").alias("total_excluded"),
        F.count_if(outcome == "api_error").alias("total_errors"),
        F.round(F.try_divide(100 * label_only_count, F.count("*")), 1).alias(
            "label_only_rate"
        ),
        F.avg("processing_time_seconds").alias("avg_seconds"),
        F.min("processing_time_seconds").alias("min_seconds"),
        F.max("processing_time_seconds").alias("max_seconds"),
    )


def label_only_filter(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    start_days: int = 89,
    end_days: int = 88,
    limit: int | None = None,
    lines_path: str | None = None,
    run_time: datetime = RUN_TIME,
    responses_path: str | None = None,
    stored_verdicts: bool = False,
    with_answers: bool = False,
) -> DataFrame:
    """Classify each shipment billed in the date window as label-only, excluded or failed.

    Exports all results as JSON with their reason or error, and the label-only shipments as a CSV
    for the void step. `lines_path` overrides the invoice lines input (for example, with the published
    snapshot) and `responses_path` overrides the tracking responses input. `limit` keeps only the
    lowest tracking numbers, for a trial run.

    `stored_verdicts` skips response parsing and uses the verdicts that `stream_tracking_verdicts` maintains
    in the target. `with_answers` includes each shipment's full carrier response in the JSON export.
    """
    ensure_checkpoint_dir(spark)
    target_dir = target_dir or scratch_dir(spark)
    first_day = as_of - timedelta(start_days)
    last_day = as_of - timedelta(end_days)
    shipments = (
        spark.read.parquet(lines_path or f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("tracking_number").startswith(CARRIER_PREFIX))
        .filter(is_date_between("transaction_date", first_day, last_day))
        .select("tracking_number", "account_number")
        .distinct()
    )
    if limit:
        sort_cols = ["tracking_number", F.asc_nulls_last("account_number")]
        shipments = add_row_numbers(shipments, sort_cols, "place", limit).drop("place")
    responses_path = responses_path or f"{source_dir}/tracking_responses.parquet"
    if not stored_verdicts:
        results = _mark_missing_calls_as_errors(
            shipments, spark.read.parquet(responses_path)
        ).checkpoint()
    elif list_current_folders(spark, f"{target_dir}/tracking_verdicts"):
        results = with_stored_verdicts(shipments.checkpoint(), target_dir).checkpoint()
    else:
        raise ValueError(
            "The target has no stored verdicts; run stream_tracking_verdicts first"
        )

    report = _summarize(results).first().asDict()
    if report["total_processed"]:
        date_range = f"{first_day:%Y%m%d}_to_{last_day:%Y%m%d}"
        report["results"] = export_path(
            spark, target_dir, f"label_only_filter_range_{date_range}", run_time, "json"
        )
        export_df = results
        if with_answers:
            export_df = _with_response_json(
                results, spark.read.parquet(responses_path), report["total_processed"]
            )
        export_df.write.options(**JSON_OPTIONS).json(report["results"])
        report["void_list"] = export_path(
            spark, target_dir, f"{LIST_NAME}_{date_range}", run_time
        )
        _build_void_list(results, run_time).write.options(**CSV_OPTIONS).csv(
            report["void_list"]
        )
        log.info("Shipments classified: %s", report)
    else:
        log.warning(
            "No carrier number was billed from %s to %s, so nothing was exported",
            first_day,
            last_day,
        )
    return results.select(
        "tracking_number", "account_number", "outcome", "activity_count"
    )


def label_only_csv_export(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    start_days: int = 99,
    end_days: int = 60,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export only the void list CSV and read it back. The default date window is wide to cover any backlog."""
    target_dir = target_dir or scratch_dir(spark)
    first_day = as_of - timedelta(start_days)
    last_day = as_of - timedelta(end_days)
    shipments = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("tracking_number").startswith(CARRIER_PREFIX))
        .filter(is_date_between("transaction_date", first_day, last_day))
        .select("tracking_number", "account_number")
        .distinct()
    )
    results = _mark_missing_calls_as_errors(
        shipments, spark.read.parquet(f"{source_dir}/tracking_responses.parquet")
    )

    void_list = _build_void_list(results, run_time)
    csv_path = export_path(
        spark,
        target_dir,
        f"{LIST_NAME}_{first_day:%Y%m%d}_to_{last_day:%Y%m%d}",
        run_time,
    )
    void_list.write.options(**CSV_OPTIONS).csv(csv_path)
    log.info("Label-only list exported: %s", {"void_list": csv_path})
    return (
        spark.read.options(**CSV_OPTIONS, multiLine=True)
        .csv(csv_path, schema=void_list.schema)
        .fillna("")
    )


def label_only_summary(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    start_days: int = 89,
    end_days: int = 30,
) -> DataFrame:
    """Return counts per outcome, label-only rate and call latency for shipments billed in a date window."""
    shipments = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("tracking_number").startswith(CARRIER_PREFIX))
        .filter(
            is_date_between(
                "transaction_date",
                as_of - timedelta(start_days),
                as_of - timedelta(end_days),
            )
        )
        .select("tracking_number", "account_number")
        .distinct()
    )
    return _summarize(
        _mark_missing_calls_as_errors(
            shipments, spark.read.parquet(f"{source_dir}/tracking_responses.parquet")
        )
    )


def response_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the outcome and reason for every stored API call, with duplicates removed."""
    calls = classify_calls(
        spark.read.parquet(f"{source_dir}/tracking_responses.parquet")
    )
    return calls.select(
        "tracking_number", "request_timestamp", "outcome", "reason"
    ).distinct()


def api_error_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count failed tracking calls per day and error class, and how many were followed by a successful call."""
    ensure_checkpoint_dir(spark)
    # Keep one row per failed call, and aggregate successful calls into one row per tracking number.
    is_failed = F.col("error_class").isNotNull()
    calls = (
        classify_calls(spark.read.parquet(f"{source_dir}/tracking_responses.parquet"))
        .groupBy(
            "tracking_number",
            "error_class",
            F.when(is_failed, F.col("request_timestamp")).alias("failed_at"),
        )
        .agg(F.max("request_timestamp").alias("last_call"))
        .checkpoint()
    )
    failures = calls.filter(is_failed).drop("last_call")
    successes = calls.filter(~is_failed).select(
        "tracking_number", F.col("last_call").alias("last_success")
    )
    failures, successes = salt_hot_keys(failures, successes, "tracking_number")
    return (
        failures.join(successes, ["tracking_number", "salt"], "left")
        .groupBy(F.col("failed_at").cast("date").alias("call_day"), "error_class")
        .agg(
            F.count("*").alias("failed_calls"),
            F.count_distinct("tracking_number").alias("tracking_numbers"),
            F.count_if(F.col("last_success") > F.col("failed_at")).alias(
                "recovered_calls"
            ),
        )
    )


def label_only_risk(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF, start_days: int = 89
) -> DataFrame:
    """Predict the probability that each recently billed parcel is label-only, using older parcels as training data.

    Tracking calls are rate-limited, so the parcels most likely to be voidable should be checked first.
    Features come from the invoices: a parcel that never shipped has few charges, has no shipment
    date and is never reweighed, and some services and shippers have higher rates of unused labels.

    The model is naive Bayes in log-odds form. It is fitted from integer counts, so training is
    non-iterative and deterministic, and scales to any number of shippers.
    The ROC AUC is logged for the scored parcels whose outcome is already known.
    """
    ensure_checkpoint_dir(spark)
    is_label_only = F.when(
        F.col("outcome") != "api_error", F.col("outcome") == "label_only"
    )
    labels = (
        classify_calls(spark.read.parquet(f"{source_dir}/tracking_responses.parquet"))
        .groupBy("tracking_number")
        .agg(F.max_by(is_label_only, "request_timestamp").alias("is_label_only"))
    )
    is_reweighed = parse_number("billed_weight", "double") > F.ceil(
        parse_number("entered_weight", "double")
    )
    parcels = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("tracking_number").startswith(CARRIER_PREFIX))
        .groupBy("tracking_number")
        .agg(
            F.min(parse_date("transaction_date")).alias("first_day"),
            F.count("*").alias("line_count"),
            # These three features are correlated, so they are combined into a single categorical feature.
            F.struct(
                F.least(F.count("*"), F.lit(MAX_LINE_CLASS)).alias("lines"),
                (F.count_if(F.trim("shipment_date") != "") * 2 > F.count("*")).alias(
                    "shipped"
                ),
                (F.count_if(is_reweighed) > 0).alias("reweighed"),
            ).alias("billing_pattern"),
        )
        # The carrier prefix is followed by a six-character shipper account and a two-character service code.
        .withColumn("shipper", F.substring("tracking_number", 3, 6))
        .withColumn(
            "service",
            F.regexp_extract(F.substring("tracking_number", 9, 2), "[0-9A-Z]{2}", 0),
        )
        .join(labels, "tracking_number", "left")
        .checkpoint()
    )
    is_recent = F.col("first_day") >= as_of - timedelta(start_days)
    train_df = parcels.filter(~is_recent & F.col("is_label_only").isNotNull())

    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("is_label_only")
    ).first()
    base_rate = (positive_count + 1) / (train_count + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))
    rate = (F.count_if("is_label_only") + SMOOTHING_PARCELS * base_rate) / (
        F.count("*") + SMOOTHING_PARCELS
    )
    weights = {
        feature: train_df.groupBy(feature).agg(
            (F.log(rate / (1 - rate)) - base_log_odds).alias(f"{feature}_weight")
        )
        for feature in ("billing_pattern", "service", "shipper")
    }
    log_odds = sum(
        (F.coalesce(f"{feature}_weight", F.lit(0.0)) for feature in weights),
        F.lit(base_log_odds),
    )

    # Broadcast billing patterns (at most 32) and services (at most 1,297). Shippers are unbounded and may be skewed.
    recent_parcels, shipper_weights = salt_hot_keys(
        parcels.filter(is_recent), weights["shipper"], "shipper"
    )
    scored = (
        recent_parcels.join(shipper_weights, ["shipper", "salt"], "left")
        .join(F.broadcast(weights["billing_pattern"]), "billing_pattern", "left")
        .join(F.broadcast(weights["service"]), "service", "left")
        .select(
            "tracking_number",
            "line_count",
            "is_label_only",
            (1 / (1 + F.exp(-log_odds))).alias("risk_score"),
        )
        .checkpoint()
    )

    # Compute ROC AUC. Rounding the scores bounds the window partition size for each cumulative sum.
    score_counts = (
        scored.select(
            "is_label_only",
            "risk_score",
            (1 / F.col("line_count")).alias("fewest_lines"),
        )
        .unpivot("is_label_only", ["risk_score", "fewest_lines"], "ranking", "score")
        .groupBy("ranking", F.round("score", 5).alias("score"))
        .agg(
            F.count_if("is_label_only").alias("unused"),
            F.count_if(~F.col("is_label_only")).alias("used"),
        )
    )
    negatives_below = (
        F.sum("used").over(Window.partitionBy("ranking").orderBy("score"))
        - F.col("used") / 2
    )
    auc = (
        score_counts.withColumn("pairs_in_order", F.col("unused") * negatives_below)
        .groupBy("ranking")
        .agg(
            F.try_divide(
                F.sum("pairs_in_order"), F.sum("unused").cast("double") * F.sum("used")
            )
        )
    )
    log.info(
        "Parcels scored: %s",
        {
            "learnt_from": train_count,
            "base_rate": base_rate,
            "auc": dict(auc.collect()),
        },
    )
    return scored
