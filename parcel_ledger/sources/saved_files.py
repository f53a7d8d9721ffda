"""Readers for files written by upstream steps: JSON tracking responses and CSV lists of label-only shipments."""

import logging
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_ledger.functions.parsing import with_json_object
from parcel_ledger.plans.label_only import ACTIVITY_LIST_SCHEMA, LIST_NAME
from parcel_ledger.sources.folders import CSV_OPTIONS, ensure_checkpoint_dir, glob_paths

log = logging.getLogger(__name__)

TRACKING_FILE_PATTERN = "*tracking*.json"
LIST_FILE_PATTERN = f"{LIST_NAME}_*.csv"

# A file contains one envelope or a batch of them. `{body}` is a placeholder for the carrier response field.
# The body is read as a raw JSON string, so a schema mismatch in one body cannot corrupt the rest of the file.
ENVELOPE_SCHEMA_TEMPLATE = "tracking_number string, request_timestamp string, response_status_code int, `{body}` string"
RESPONSE_FILE_SCHEMA = (
    f"{ENVELOPE_SCHEMA_TEMPLATE}, batch_timestamp string, total_tracking_numbers bigint, responses array<struct<{ENVELOPE_SCHEMA_TEMPLATE}>>, "
    "damage string"
)
# Without an explicit encoding, Spark does a separate seek for each response body, which is much slower.
RESPONSE_FILE_OPTIONS = {
    "multiLine": True,
    "encoding": "UTF-8",
    "recursiveFileLookup": True,
    "columnNameOfCorruptRecord": "damage",
}
# Maximum number of rejected file names included in the logged report.
MAX_REPORTED_REJECTS = 20

REQUIRED_LIST_COLUMNS = ("tracking_number", "account_number")
LIST_COLUMNS = (
    *REQUIRED_LIST_COLUMNS,
    "status_description",
    "status_code",
    "status_type",
    "date_processed",
)


def unpack_envelopes(raw_df: DataFrame, body_member: str) -> DataFrame:
    """Explode response files into one row per envelope, with the responses table's columns; supports streaming.

    `source_file` is the file name, and `in_batch` indicates a batch file. An unparseable file or
    envelope produces a row with a null tracking number, and `is_damaged` flags rows from
    partially or fully corrupt files.
    """
    single_envelope = F.struct(
        "tracking_number", "request_timestamp", "response_status_code", body_member
    )
    return raw_df.select(
        F.inline(F.coalesce("responses", F.array(single_envelope))),
        F.col("_metadata.file_name").alias("encoded_name"),
        F.col("responses").isNotNull().alias("in_batch"),
        F.col("damage").isNotNull().alias("is_damaged"),
    ).select(
        "tracking_number",
        F.col("request_timestamp").try_cast("timestamp_ntz").alias("request_timestamp"),
        "response_status_code",
        F.col(body_member).alias("response_json"),
        F.lit(None).cast("string").alias("exception_type"),
        F.lit(None).cast("double").alias("processing_time_seconds"),
        # Spark returns URI-encoded file names, where a plus sign is literal and must not decode to a space.
        F.url_decode(F.replace("encoded_name", F.lit("+"), F.lit("%2B"))).alias(
            "source_file"
        ),
        "in_batch",
        "is_damaged",
    )


def read_response_files(
    spark: SparkSession,
    response_dir: str,
    file_pattern: str = TRACKING_FILE_PATTERN,
    body_member: str = "response",
) -> DataFrame:
    """Recursively read single and batch response files and add each response's activity count.

    `body_member` is the envelope field that contains the carrier response. The result can be written
    as `tracking_responses.parquet` for any job that reads that table. The count and first names of
    partially or fully unreadable files are logged.
    """
    ensure_checkpoint_dir(spark)
    raw_df = spark.read.options(
        **RESPONSE_FILE_OPTIONS, pathGlobFilter=file_pattern
    ).json(response_dir, schema=RESPONSE_FILE_SCHEMA.format(body=body_member))
    envelopes_df = unpack_envelopes(raw_df, body_member).checkpoint()
    rejected_df = (
        envelopes_df.filter(F.col("is_damaged") | F.col("tracking_number").isNull())
        .select("source_file")
        .distinct()
    )
    rejected_names = [
        name
        for (name,) in rejected_df.orderBy("source_file").take(MAX_REPORTED_REJECTS)
    ]
    report = {
        "rejected_files": rejected_df.count() if rejected_names else 0,
        "first_rejected": rejected_names,
    }
    log.log(
        logging.WARNING if rejected_names else logging.INFO,
        "Response files read: %s",
        report,
    )

    valid_df = envelopes_df.filter(F.col("tracking_number").isNotNull()).drop(
        "is_damaged"
    )
    parsed_df = with_json_object(
        valid_df, "answer", F.col("response_json"), ACTIVITY_LIST_SCHEMA
    )
    activities = F.get(F.get("answer.trackResponse.shipment", 0)["package"], 0)[
        "activity"
    ]
    activity_count = F.when(
        F.col("answer").isNotNull(), F.coalesce(F.array_size(activities), F.lit(0))
    )
    return parsed_df.withColumn("activity_count", activity_count).drop("answer")


def read_newest_list(
    spark: SparkSession, list_dir: str, list_name: str = LIST_FILE_PATTERN
) -> DataFrame:
    """Read the most recently modified CSV list under `list_dir` matching `list_name`; ties go to the greatest name.

    A list is a single file or an export folder of part files. Lists are edited by hand, so columns are
    resolved by name. All columns are strings, and missing values or optional columns become empty strings.
    Returns an empty DataFrame if no list is found.
    """
    matches, pending_dirs = [], [list_dir]
    while pending_dirs:
        for entry in glob_paths(spark, f"{pending_dirs.pop()}/*"):
            if entry.name == list_name or fnmatchcase(entry.name, list_name):
                matches.append(entry)
            elif entry.is_folder and not entry.name.endswith((".csv", ".json")):
                pending_dirs.append(entry.path)

    for latest in sorted(
        matches, key=lambda entry: (entry.modified_ms, entry.name), reverse=True
    ):
        # Skip uncommitted exports, whose folder is empty or contains the output committer's staging directory.
        parts = (
            list(glob_paths(spark, f"{latest.path}/*"))
            if latest.is_folder
            else [latest]
        )
        if parts and not any(part.is_folder for part in parts):
            break
    else:
        log.warning("There is no list named %s below %s", list_name, list_dir)
        return spark.range(0).select(
            *(F.lit("").alias(name) for name in (*LIST_COLUMNS, "file_name"))
        )

    # Read the header without multiLine, because multiline schema inference drops the path's glob escapes.
    schema = spark.read.options(**CSV_OPTIONS).csv(latest.path).schema
    if missing_columns := [
        name for name in REQUIRED_LIST_COLUMNS if name not in schema.names
    ]:
        raise ValueError(
            f"The list {latest.name} has no column {' or '.join(missing_columns)}"
        )
    log.info("List chosen: %s", {"file_name": latest.name})
    return (
        spark.read.options(**CSV_OPTIONS, multiLine=True)
        .csv(latest.path, schema=schema)
        .withColumns(
            {name: F.lit("") for name in LIST_COLUMNS if name not in schema.names}
        )
        .select(*LIST_COLUMNS, F.lit(latest.name).alias("file_name"))
        .fillna("")
    )
