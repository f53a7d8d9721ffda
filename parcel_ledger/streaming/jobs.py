"""Structured Streaming jobs that incrementally update target tables as Parquet files arrive in the source.

With an `interval` such as "1 minute" a job runs until it is stopped; without one it processes all available
data and returns its table. When restarted on the same target, it resumes from its checkpoint,
and its result never depends on row order or micro-batch boundaries. No job here sets a
watermark: the sources deliver rows hours or months late, and late rows must not be dropped.

Spark's file source takes a directory or a glob, but a source table may be a single file. Its path is
therefore written as the glob `NAME.[p]arquet`, which matches either.
"""

import threading
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcel_ledger import AS_OF
from parcel_ledger.functions.parsing import (
    CARRIER_PREFIX,
    parse_date,
    parse_number,
    standardize_date,
)
from parcel_ledger.plans.invoice_loads import STANDARDIZED_DATE_COLUMNS
from parcel_ledger.plans.label_only import classify_calls
from parcel_ledger.plans.voiding import (
    ATTEMPT_SCHEMA,
    current_void_state,
    record_attempts,
)
from parcel_ledger.sources.folders import (
    MULTI_FOLDER_READ_OPTIONS,
    MAX_FOLDERS,
    list_current_folders,
    merge_on_read,
    next_write_folder,
    scratch_dir,
)
from parcel_ledger.sources.saved_files import (
    RESPONSE_FILE_OPTIONS,
    RESPONSE_FILE_SCHEMA,
    TRACKING_FILE_PATTERN,
    unpack_envelopes,
)

# Cap the micro-batch size when processing a backlog, and never skip a file because of its age.
FILE_SOURCE_OPTIONS = {"maxBytesPerTrigger": 64 * 2**30, "maxFileAge": "36500d"}

# Store streaming state in RocksDB instead of on the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()

WATCHLIST_SCHEMA = (
    "tracking_number string, first_label_only_at timestamp_ntz, last_label_only_at timestamp_ntz, "
    "last_checked_at timestamp_ntz, still_label_only boolean"
)


def start_with_state_on_disk(
    writer: DataStreamWriter, spark: SparkSession
) -> StreamingQuery:
    """Start a streaming query with the RocksDB state store, without overriding explicit session settings."""
    # A query copies the session config when it starts, so the config can be restored immediately.
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, ROCKSDB_STATE_CONF[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def stream_invoice_ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    start_days: int = 89,
    last_day: date | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest invoice lines as they arrive, standardizing dates and adding the source table and batch timestamp.

    All lines dated on or after `as_of` minus `start_days` are ingested, however long the job runs. Each file
    is read only once, so set `last_day` only if later lines will never be needed in this target. The
    file sink's commit log guarantees that each batch is written exactly once.
    """
    target_dir = target_dir or scratch_dir(spark)
    table_dir = f"{target_dir}/streams/invoice_lines"
    first_day = as_of - timedelta(start_days)
    lines_df = (
        spark.readStream.schema(
            spark.read.parquet(f"{source_dir}/invoice_lines.parquet").schema
        )
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{source_dir}/invoice_lines.[p]arquet")
        .filter(parse_date("transaction_date").between(first_day, last_day or date.max))
        .filter(F.col("import_time") >= first_day.isoformat())
        .withColumns(
            {name: standardize_date(name) for name in STANDARDIZED_DATE_COLUMNS}
        )
        .withColumn(
            "_extracted_at", F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
        )
        .withColumn("_source_table", F.lit("invoice_lines"))
    )
    query = (
        lines_df.writeStream.format("parquet")
        .option("checkpointLocation", f"{target_dir}/checkpoints/invoice_lines")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start(table_dir)
    )
    query.awaitTermination()
    ingested_df = spark.read.schema(lines_df.schema).parquet(table_dir)
    return ingested_df.select(
        "invoice_number",
        "account_number",
        "tracking_number",
        "invoice_date",
        "transaction_date",
        "charge_description",
        "net_amount",
        "import_time",
        "_source_table",
    )


def stream_past_days(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Ingest the available invoice lines for the 89 days before `as_of` into a separate directory for that date."""
    window_dir = f"{target_dir or scratch_dir(spark)}/before_{as_of:%Y%m%d}"
    return stream_invoice_ingest(
        spark, source_dir, window_dir, as_of, last_day=as_of - timedelta(1)
    )


def stream_import_hours(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the invoice line count and net amount per import hour.

    The state is one row per hour, so each batch overwrites the whole table, which makes replays idempotent.
    """
    target_dir = target_dir or scratch_dir(spark)
    table_dir = f"{target_dir}/import_hours"
    hourly_df = (
        spark.readStream.schema(
            "tracking_number string, net_amount string, import_time timestamp_ntz"
        )
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{source_dir}/invoice_lines.[p]arquet")
        .groupBy(F.window("import_time", "1 hour"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("tracking_number").startswith(CARRIER_PREFIX)).alias(
                "carrier_lines"
            ),
            F.sum(parse_number("net_amount")).cast("decimal(38,3)").alias("net_total"),
        )
        .select(
            F.col("window.start").alias("hour_start"),
            "line_count",
            "carrier_lines",
            "net_total",
        )
    )
    query = (
        hourly_df.writeStream.outputMode("complete")
        .foreachBatch(
            lambda batch_df, _batch_id: batch_df.write.parquet(
                next_write_folder(spark, table_dir)
            )
        )
        .option("checkpointLocation", f"{target_dir}/checkpoints/import_hours")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(hourly_df.schema).parquet(
        *list_current_folders(spark, table_dir)
    )


def stream_response_classification(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    response_dir: str | None = None,
    body_member: str = "response",
    interval: str | None = None,
) -> DataFrame:
    """Classify each tracking response as it arrives and append its outcome, with the reason or error class.

    If `response_dir` is set, responses are read from the JSON files under it, as in `read_response_files`.
    """
    target_dir = target_dir or scratch_dir(spark)
    table_dir = f"{target_dir}/streams/response_outcomes"
    if response_dir:
        reader = spark.readStream.options(
            **FILE_SOURCE_OPTIONS,
            **RESPONSE_FILE_OPTIONS,
            pathGlobFilter=TRACKING_FILE_PATTERN,
        )
        raw_df = reader.json(
            response_dir, schema=RESPONSE_FILE_SCHEMA.format(body=body_member)
        )
        responses_df = unpack_envelopes(raw_df, body_member)
    else:
        responses_df = (
            spark.readStream.schema(
                spark.read.parquet(f"{source_dir}/tracking_responses.parquet").schema
            )
            .options(**FILE_SOURCE_OPTIONS)
            .parquet(f"{source_dir}/tracking_responses.[p]arquet")
        )
    classified_df = classify_calls(responses_df).select(
        "tracking_number",
        "request_timestamp",
        "source_file",
        "outcome",
        "activity_count",
        "reason",
        "error_class",
    )
    query = (
        classified_df.writeStream.format("parquet")
        .option("checkpointLocation", f"{target_dir}/checkpoints/response_outcomes")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start(table_dir)
    )
    query.awaitTermination()
    return (
        spark.read.schema(classified_df.schema)
        .parquet(table_dir)
        .drop("reason", "error_class")
    )


def current_watchlist(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return the latest watchlist row written so far for each tracking number."""

    def get_latest_rows(df: DataFrame) -> DataFrame:
        value_columns = df.drop("tracking_number", "_file").columns
        return df.groupBy("tracking_number").agg(
            *(F.max_by(name, "_file").alias(name) for name in value_columns)
        )

    folders = list_current_folders(spark, f"{target_dir}/label_only_watchlist")
    return merge_on_read(
        spark, folders, WATCHLIST_SCHEMA, "tracking_number", get_latest_rows
    )


def stream_label_only_watchlist(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a watchlist of tracking numbers ever seen as label-only, flagging those that still are.

    The flag reflects the latest successful API call. Only min and max aggregates are stored, so duplicate
    and out-of-order calls are safe. State grows with the count of tracking numbers, so it uses RocksDB
    unless the session configures a state store. Each batch appends only the rows that it changed;
    use `current_watchlist` to read the merged result.
    """
    target_dir = target_dir or scratch_dir(spark)
    table_dir = f"{target_dir}/label_only_watchlist"
    responses_df = (
        spark.readStream.schema(
            spark.read.parquet(f"{source_dir}/tracking_responses.parquet").schema
        )
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{source_dir}/tracking_responses.[p]arquet")
    )
    label_only_at = F.when(F.col("outcome") == "label_only", F.col("request_timestamp"))
    watchlist_df = (
        classify_calls(responses_df)
        .filter(F.col("outcome") != "api_error")
        .groupBy("tracking_number")
        .agg(
            F.min(label_only_at).alias("first_label_only_at"),
            F.max(label_only_at).alias("last_label_only_at"),
            F.max("request_timestamp").alias("last_checked_at"),
        )
        .filter(F.col("first_label_only_at").isNotNull())
        .withColumn(
            "still_label_only", F.col("last_label_only_at") == F.col("last_checked_at")
        )
    )

    def upsert(updates_df: DataFrame, _batch_id: int) -> None:
        if len(list_current_folders(spark, table_dir)) >= MAX_FOLDERS:
            current_watchlist(spark, target_dir).write.parquet(
                next_write_folder(spark, table_dir)
            )
        updates_df.write.parquet(next_write_folder(spark, table_dir, append=True))

    writer = (
        watchlist_df.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{target_dir}/checkpoints/label_only_watchlist")
        .trigger(processingTime=interval, availableNow=None if interval else True)
    )
    start_with_state_on_disk(writer, spark).awaitTermination()
    return current_watchlist(spark, target_dir)


def stream_void_state(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each new attempt's outcome into the stored void state. An older attempt never overwrites a newer one.

    The first batch initializes the state from the source, or starts empty if the source has none. Later batches
    append their outcomes without reading the state.
    """
    target_dir = target_dir or scratch_dir(spark)
    query = (
        spark.readStream.schema(ATTEMPT_SCHEMA)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{source_dir}/void_attempts.[p]arquet")
        .writeStream.foreachBatch(
            lambda batch_df, _batch_id: record_attempts(
                batch_df, source_dir, target_dir
            )
        )
        .option("checkpointLocation", f"{target_dir}/checkpoints/void_state")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
    )
    query.awaitTermination()
    return current_void_state(spark, source_dir, target_dir)


def stream_sensor_dedupe(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each distinct sensor reading once, no matter how late its duplicates arrive.

    Each batch is deduplicated against the target table, which is partitioned by `read_day` so that only
    the batch's days are scanned. A streaming `dropDuplicates` would keep every reading in state indefinitely,
    and would shuffle all duplicates of a reading to one task without partial aggregation.
    """
    target_dir = target_dir or scratch_dir(spark)
    table_dir = f"{target_dir}/distinct_readings"
    readings_df = (
        spark.readStream.schema(
            spark.read.parquet(f"{source_dir}/sensor_readings.parquet").schema
        )
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{source_dir}/sensor_readings.[p]arquet")
        .drop("received_at")
        .withColumn("read_day", F.col("read_at").cast("date"))
    )
    reader = spark.read.schema(readings_df.schema).options(**MULTI_FOLDER_READ_OPTIONS)

    def append_new_readings(batch_df: DataFrame, _batch_id: int) -> None:
        # Safe to collect: there is at most one row per calendar day.
        days = [day for (day,) in batch_df.select("read_day").distinct().collect()]
        existing_df = reader.parquet(*list_current_folders(spark, table_dir)).filter(
            F.col("read_day").isin(days)
        )
        new_df = batch_df.distinct().subtract(existing_df)
        new_df.write.partitionBy("read_day").parquet(
            next_write_folder(spark, table_dir, append=True)
        )

    query = (
        readings_df.writeStream.foreachBatch(append_new_readings)
        .option("checkpointLocation", f"{target_dir}/checkpoints/distinct_readings")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
    )
    query.awaitTermination()
    return reader.parquet(*list_current_folders(spark, table_dir)).drop("read_day")
