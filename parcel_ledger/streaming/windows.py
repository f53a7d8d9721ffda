"""Windowed streams that append each hour or waiting period once, after it closes, and then evict its state.

Each run ingests the available data and closes the windows that ended by its cutoff, so schedule runs as often as
results are needed. A late row for a closed window doesn't affect the results and goes to `streams/<name>_late`.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_ledger import AS_OF, RUN_TIME
from parcel_ledger.functions.parsing import CARRIER_PREFIX, parse_number
from parcel_ledger.plans.label_only import classify_calls
from parcel_ledger.sources.folders import scratch_dir
from parcel_ledger.streaming.watermarks import (
    WatermarkedStream,
    as_event_time,
    window_start,
)


def _last_full_hour(run_time: datetime, grace_hours: int) -> datetime:
    return (run_time - timedelta(hours=grace_hours)).replace(
        minute=0, second=0, microsecond=0
    )


def stream_closed_hours(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    grace_hours: int = 2,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the line count and net amount for each import hour once, `grace_hours` after the hour ends.

    Unlike the output of `stream_import_hours`, these rows are final, so they are safe for accounting or downstream use.
    Lines with a null import time are excluded.
    """
    stream = WatermarkedStream(
        spark, source_dir, target_dir or scratch_dir(spark), "closed_hours"
    )
    import_time = F.col("import_time")
    lines_df = stream.arrivals("invoice_lines").filter(import_time.isNotNull())
    events_df = lines_df.select(
        as_event_time(import_time),
        F.col("tracking_number").startswith(CARRIER_PREFIX).alias("is_carriers"),
        parse_number("net_amount").alias("net"),
        F.when(stream.is_closed(import_time), F.struct("*")).alias("late_row"),
    )
    hourly_df = (
        stream.watermarked(stream.admit(events_df))
        .groupBy(F.window("event_time", "1 hour"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_carriers").alias("carrier_lines"),
            F.sum("net").cast("decimal(38,3)").alias("net_total"),
        )
        .select(
            window_start().alias("hour_start"),
            "line_count",
            "carrier_lines",
            "net_total",
        )
    )
    return stream.close(hourly_df, _last_full_hour(run_time, grace_hours))


def stream_sensor_hours(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    grace_hours: int = 24,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append hourly aggregates for each sensor once, deduplicating readings resent within `grace_hours`.

    Rows are duplicates if they differ only in `received_at`. They are deduplicated with an
    aggregation, which unlike `dropDuplicates` combines duplicates before the shuffle. A reading
    stays in state only until its hour closes.
    """
    stream = WatermarkedStream(
        spark, source_dir, target_dir or scratch_dir(spark), "sensor_hours"
    )
    readings_df = stream.arrivals("sensor_readings")
    events_df = readings_df.select(
        as_event_time(F.col("read_at")),
        F.struct(
            *(f"`{name}`" for name in readings_df.drop("received_at").columns)
        ).alias("reading"),
        F.when(stream.is_closed(F.col("read_at")), F.struct("*")).alias("late_row"),
    )
    hourly_df = (
        stream.watermarked(stream.admit(events_df))
        .groupBy(F.window("event_time", "1 hour"), "reading")
        .agg(F.count("*").alias("arrivals"))
        .groupBy("window", "reading.sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.sum(F.col("arrivals") - 1).alias("repeats"),
            F.min("reading.reading_value").alias("min_value"),
            F.max("reading.reading_value").alias("max_value"),
        )
        .select(
            window_start().alias("hour_start"),
            "sensor_id",
            "readings",
            "repeats",
            "min_value",
            "max_value",
        )
    )
    return stream.close(hourly_df, _last_full_hour(run_time, grace_hours))


def stream_billed_answers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    wait_days: int = 30,
) -> DataFrame:
    """Join billed parcels to subsequent tracking calls, and append each parcel with its latest call's outcome.

    A carrier tracking number counts as billed on every day its invoice lines are imported. It matches calls
    within `wait_days` days of the start of that day, and is emitted once that window has ended by `as_of`.
    Unmatched parcels get outcome `api_error` and error class `no_response`. Keep `wait_days` constant per target.

    Both sides are pre-aggregated to one row per tracking number and day before the outer join, so a hot key such as
    a placeholder number holds no more state than any other, and all state is evicted when its window ends.
    """
    if wait_days < 1:
        raise ValueError("wait_days must be positive")
    stream = WatermarkedStream(
        spark, source_dir, target_dir or scratch_dir(spark), "billed_answers"
    )
    has_carrier_prefix = F.col("tracking_number").startswith(CARRIER_PREFIX)
    happened_at = F.col("happened_at")
    lines_df = stream.arrivals("invoice_lines").filter(
        has_carrier_prefix & F.col("import_time").isNotNull()
    )
    calls_df = classify_calls(
        stream.arrivals("tracking_responses").filter(has_carrier_prefix)
    )
    call_result = F.struct(
        F.col("request_timestamp").alias("checked_at"), "outcome", "error_class"
    )
    combined_df = lines_df.select(
        "tracking_number", F.col("import_time").alias("happened_at")
    ).unionByName(
        calls_df.select(
            "tracking_number",
            F.col("request_timestamp").alias("happened_at"),
            call_result.alias("call"),
        ),
        allowMissingColumns=True,
    )
    late_row = F.when(stream.is_closed(happened_at), F.struct("*")).alias("late_row")
    events_df = stream.admit(
        combined_df.select(
            as_event_time(happened_at), "tracking_number", "call", late_row
        )
    )

    daily_window = F.window("event_time", "1 day")
    is_call = F.col("call").isNotNull()
    daily_billed_df = (
        stream.watermarked(events_df.filter(~is_call))
        .groupBy(daily_window, "tracking_number")
        .agg(F.count("*").alias("line_count"))
        .select(
            "tracking_number", F.window_time("window").alias("billed"), "line_count"
        )
    )
    daily_calls_df = (
        stream.watermarked(events_df.filter(is_call))
        .groupBy(daily_window, "tracking_number")
        .agg(F.max("call").alias("call"))
        .select(
            F.col("tracking_number").alias("called_number"),
            F.window_time("window").alias("called"),
            "call",
        )
    )
    in_wait_window = F.col("called").between(
        F.col("billed"), F.col("billed") + timedelta(wait_days - 1)
    )
    outcomes_df = (
        daily_billed_df.join(
            daily_calls_df,
            (F.col("called_number") == F.col("tracking_number")) & in_wait_window,
            "left_outer",
        )
        .drop("called")
        .groupBy(F.window("billed", "1 day"), "tracking_number", "line_count")
        .agg(F.max("call").alias("call"))
        .select(
            "tracking_number",
            window_start().cast("date").alias("billed_on"),
            "line_count",
            "call.checked_at",
            F.coalesce("call.outcome", F.lit("api_error")).alias("outcome"),
            F.when(is_call, F.col("call.error_class"))
            .otherwise("no_response")
            .alias("error_class"),
        )
    )
    return stream.close(outcomes_df, datetime.combine(as_of, time.min))
