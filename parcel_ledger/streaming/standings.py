"""Parcel statuses, derived from two tables maintained by streaming jobs: tracking verdicts and void state.

Both are bucketed by tracking number. Each response body is parsed once, on ingestion, so looking up the
parcels in a date window neither rereads old response bodies nor shuffles the historical data.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcel_ledger import AS_OF
from parcel_ledger.functions.parsing import CARRIER_PREFIX, is_date_between
from parcel_ledger.plans.label_only import (
    VERDICT_SCHEMA,
    record_verdicts,
    with_stored_verdicts,
)
from parcel_ledger.plans.voiding import (
    TERMINAL_STATUSES,
    VOIDABLE_DAYS,
    with_void_state,
)
from parcel_ledger.sources.buckets import get_latest_per_key
from parcel_ledger.sources.folders import (
    list_current_folders,
    ensure_checkpoint_dir,
    merge_on_read,
    next_write_folder,
    scratch_dir,
)
from parcel_ledger.streaming.jobs import FILE_SOURCE_OPTIONS, stream_void_state

log = logging.getLogger(__name__)

PARCEL_STATUSES = ("settled", "to_void", "to_check", "used")


def stream_tracking_verdicts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the verdict of each tracking number's latest API call. An older call never overwrites a newer one.

    `label_only_filter` reads this table instead of the raw responses when given `stored_verdicts`.
    """
    target_dir = target_dir or scratch_dir(spark)
    query = (
        spark.readStream.schema(
            spark.read.parquet(f"{source_dir}/tracking_responses.parquet").schema
        )
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{source_dir}/tracking_responses.[p]arquet")
        .writeStream.foreachBatch(
            lambda batch_df, _batch_id: record_verdicts(batch_df, target_dir)
        )
        .option("checkpointLocation", f"{target_dir}/checkpoints/tracking_verdicts")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
    )
    query.awaitTermination()

    def get_latest_calls(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, "tracking_number", "request_timestamp")

    folders = list_current_folders(spark, f"{target_dir}/tracking_verdicts")
    return merge_on_read(
        spark, folders, VERDICT_SCHEMA, "tracking_number", get_latest_calls
    ).select(
        "tracking_number",
        "request_timestamp",
        "response_status_code",
        "outcome",
        "activity_count",
    )


def parcel_standings(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Overwrite the status table for all shipments that are still within the void window.

    New responses and void attempts are ingested first. Each (tracking number, account) pair billed in the
    90 days up to `as_of` is then marked `settled` if its void status is terminal, `to_void` if it is label-only,
    `to_check` if its latest API call failed or is missing, and `used` otherwise.
    """
    ensure_checkpoint_dir(spark)
    target_dir = target_dir or scratch_dir(spark)
    stream_tracking_verdicts(spark, source_dir, target_dir)
    stream_void_state(spark, source_dir, target_dir)

    shipments_df = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("tracking_number").startswith(CARRIER_PREFIX))
        .filter(
            is_date_between(
                "transaction_date", as_of - timedelta(VOIDABLE_DAYS - 1), as_of
            )
        )
        .select("tracking_number", "account_number")
        .distinct()
        .checkpoint()
    )
    parcel_status = (
        F.when(F.col("state.status").isin(*TERMINAL_STATUSES), "settled")
        .when(F.col("outcome") == "label_only", "to_void")
        .when(F.col("outcome") == "api_error", "to_check")
        .otherwise("used")
    )
    statuses_df = with_void_state(
        with_stored_verdicts(shipments_df, target_dir), source_dir, target_dir
    ).select(
        *shipments_df.columns,
        "outcome",
        F.col("request_timestamp").alias("checked_at"),
        F.col("state.status").alias("void_status"),
        parcel_status.alias("standing"),
    )
    observation = Observation()
    output_dir = next_write_folder(spark, f"{target_dir}/parcel_standings")
    status_counts = (
        F.count(F.when(F.col("standing") == status, 1)).alias(status)
        for status in PARCEL_STATUSES
    )
    statuses_df.observe(observation, *status_counts).write.parquet(output_dir)
    log.info("Standings written: %s", observation.get)
    return spark.read.schema(statuses_df.schema).parquet(output_dir)
