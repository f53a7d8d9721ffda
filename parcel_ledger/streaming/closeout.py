"""Track each billed parcel through its 90-day void window and emit a single closeout record for it.

A parcel is keyed by tracking number and transaction day. Responses and void attempts carry only the tracking
number and often arrive before the invoice, so the state stores metrics for each tracking number and day with
activity. A day is evicted after 90 days, when it no longer falls within any open window.

Spark's per-key Python call takes milliseconds, far longer than processing one tracking number. Tracking numbers
are therefore hashed into groups, and each call processes a group's days with vectorized operations. An event-time
timeout fires when a group's earliest day expires, even without new rows. The state of an empty group is removed.
"""

import sys
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parcel_ledger import AS_OF
from parcel_ledger.functions.parsing import CARRIER_PREFIX, parse_date
from parcel_ledger.functions.times import EPOCH, from_micros, to_micros
from parcel_ledger.plans.label_only import classify_calls
from parcel_ledger.plans.voiding import VOIDABLE_DAYS
from parcel_ledger.sources.folders import scratch_dir
from parcel_ledger.streaming.watermarks import WatermarkedStream

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY_MS = 86_400_000

# Timestamps are in microseconds. Nulls are encoded as +/- this sentinel, so min and max prefer any real value.
SENTINEL_TIME = 2**62
# Daily metrics: invoice line count for that transaction day, last response time, last label-only response time and
# first void time. Each maps to (default for a day without such rows, aggregate function).
METRIC_SPECS = {
    "lines": (0, "sum"),
    "checked": (-SENTINEL_TIME, "max"),
    "label_only": (-SENTINEL_TIME, "max"),
    "voided": (SENTINEL_TIME, "min"),
}
DAY_SCHEMA = "tracking_number string, day long, " + ", ".join(
    f"{name} long" for name in METRIC_SPECS
)
DAY_ARROW_SCHEMA = pa.schema(
    {
        "tracking_number": pa.string(),
        **dict.fromkeys(["day", *METRIC_SPECS], pa.int64()),
    }
)

# A new stream gets one state group per LINES_PER_GROUP source invoice lines, with a minimum to allow for growth.
LINES_PER_GROUP = 10_000
MIN_GROUPS = 1024


def _aggregate_by_day(table: pa.Table) -> pa.Table:
    """Aggregate the metrics to one row per tracking number and day."""
    aggregations = [(name, agg_func) for name, (_, agg_func) in METRIC_SPECS.items()]
    days = table.group_by(["tracking_number", "day"], use_threads=False).aggregate(
        aggregations
    )
    return days.rename_columns(
        {f"{name}_{agg_func}": name for name, agg_func in aggregations}
    ).select(DAY_ARROW_SCHEMA.names)


def _reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition by tracking number and day to reduce skew from placeholder tracking numbers.

    Spark does not allow a streaming aggregation before an arbitrary stateful operator.
    """
    while chunk := list(islice(batches, 20)):
        yield from _aggregate_by_day(pa.Table.from_batches(chunk)).to_batches()


def _serialize_days(days: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, days.schema, options=options) as writer:
        writer.write_table(days)
    return sink.getvalue().to_pybytes()


def _aggregate_periods(days: pa.Table, start_indices: np.ndarray) -> pd.DataFrame:
    """Return the parcels at `start_indices`, with their timestamps aggregated over each parcel's void window.

    `days` must be sorted by tracking number and day.
    """
    tracking_ids = (
        days["tracking_number"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    sort_keys = (tracking_ids << 32) + days["day"].to_numpy()
    bounds = np.column_stack(
        [
            start_indices,
            np.searchsorted(sort_keys, sort_keys[start_indices] + VOIDABLE_DAYS),
        ]
    ).ravel()
    parcels = {
        name: days[name].take(start_indices).to_numpy()
        for name in ("tracking_number", "day", "lines")
    }
    for name, (default, agg_func) in METRIC_SPECS.items():
        if name not in parcels:
            ufunc = np.maximum if agg_func == "max" else np.minimum
            # Discard every second result, which covers the rows between two windows.
            parcels[name] = ufunc.reduceat(
                np.append(days[name].to_numpy(), default), bounds
            )[::2]
    return pd.DataFrame(parcels)


def _update_group_state(
    _: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new rows into a group's state and emit the metrics of parcels whose void window has closed."""
    tables = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
    for batch in () if state.hasTimedOut else batches:
        tables.append(
            pa.table(
                [batch[name].to_numpy() for name in DAY_ARROW_SCHEMA.names],
                schema=DAY_ARROW_SCHEMA,
            )
        )
    days = _aggregate_by_day(pa.concat_tables(tables)).sort_by(
        [("tracking_number", "ascending"), ("day", "ascending")]
    )

    window_ends_ms = (days["day"].to_numpy() + VOIDABLE_DAYS) * DAY_MS
    is_open = window_ends_ms >= state.getCurrentWatermarkMs()
    if is_open.any():
        state.update((_serialize_days(days.filter(is_open)),))
        state.setTimeoutTimestamp(max(int(window_ends_ms[is_open].min()), 1))
    else:
        state.remove()
    if len(closed_indices := np.flatnonzero(~is_open & (days["lines"].to_numpy() > 0))):
        yield _aggregate_periods(days, closed_indices)


def _to_daily_metric_rows(df: DataFrame, day: Column, **overrides: Column) -> DataFrame:
    """Project rows to the daily metric columns, using the default for any metric missing or null in `overrides`."""
    metrics = {
        name: F.coalesce(overrides.get(name, F.lit(None)), F.lit(default))
        for name, (default, _) in METRIC_SPECS.items()
    }
    columns = {"day": F.unix_date(day.cast("date")), **metrics}
    passthrough_columns = [
        name for name in ("tracking_number", "late_row") if name in df.columns
    ]
    return df.select(
        *passthrough_columns,
        *(column.cast("long").alias(name) for name, column in columns.items()),
    )


def stream_parcel_closeout(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    min_groups: int = MIN_GROUPS,
) -> DataFrame:
    """Append one closeout record with the final result for each billed parcel whose void window ended by `as_of`.

    Only invoice lines, responses and void attempts within a parcel's 90-day window count, and at least one such
    line is required. The result is `voided` if a void attempt succeeded, otherwise the outcome of the latest
    successful response, otherwise `api_error`. The sources must contain all rows from before `as_of`, so
    backfill historical files with historical `as_of` dates.

    Lines that are imported after their window, or arrive after it has been closed, are written to
    `streams/parcel_closeouts_late` with a `late_reason`.

    The first run for a target fixes the number of state groups based on the source size. Increase `min_groups`
    for a stream that starts small but will grow well beyond ten million lines. It does not affect the results.
    """
    if min_groups < 1:
        raise ValueError("min_groups must be positive")
    stream = WatermarkedStream(
        spark, source_dir, target_dir or scratch_dir(spark), "parcel_closeouts"
    )
    has_carrier_prefix = F.col("tracking_number").startswith(CARRIER_PREFIX)
    import_time = F.col("import_time")

    window_start = F.col("_day").cast("timestamp_ntz")
    last_day = window_start + timedelta(VOIDABLE_DAYS - 1)
    late_reason = F.when(
        import_time >= last_day + timedelta(1), "imported after the period"
    )
    if stream.closed_until > EPOCH:
        late_reason = late_reason.when(
            stream.is_closed(last_day), "arrived after the closing"
        )
    late_row = F.struct("*", late_reason.alias("late_reason")).dropFields("_day")
    lines_df = (
        stream.arrivals("invoice_lines")
        .withColumn("_day", parse_date("transaction_date"))
        .where(has_carrier_prefix & (import_time >= window_start))
        .withColumn("late_row", F.when(late_reason.isNotNull(), late_row))
    )

    requested_at = F.col("request_timestamp")
    outcome = F.col("outcome")
    responses_df = classify_calls(
        stream.arrivals("tracking_responses").where(has_carrier_prefix)
    ).where(outcome != "api_error")
    attempted_at = F.col("attempted_at")
    is_voided = (
        F.col("login_success")
        & F.col("billing_center_success")
        & (F.col("dispute_status") == "voided")
    )
    voids_df = stream.arrivals("void_attempts").where(has_carrier_prefix & is_voided)

    label_only_micros = to_micros(F.when(outcome == "label_only", requested_at))
    status_events_df = _to_daily_metric_rows(
        responses_df,
        requested_at,
        checked=to_micros(requested_at),
        label_only=label_only_micros,
    ).unionByName(
        _to_daily_metric_rows(voids_df, attempted_at, voided=to_micros(attempted_at))
    )
    events_df = _to_daily_metric_rows(
        lines_df, window_start, lines=F.lit(1)
    ).unionByName(status_events_df, allowMissingColumns=True)
    daily_metrics_df = stream.admit(events_df).mapInArrow(_reduce_batches, DAY_SCHEMA)
    all_lines_df = spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
    num_groups = stream.state_groups(
        lambda: max(min_groups, all_lines_df.count() // LINES_PER_GROUP)
    )
    group_key = F.pmod(F.xxhash64("tracking_number"), F.lit(num_groups)).alias("group")
    # A row stays relevant for up to 90 days, so use a null event time to stop the watermark dropping it as late.
    null_event_time = F.lit(None).cast("timestamp").alias("event_time")
    parcels_df = (
        stream.watermarked(daily_metrics_df.select(group_key, "*", null_event_time))
        .groupBy("group")
        .applyInPandasWithState(
            _update_group_state,
            DAY_SCHEMA,
            "days binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )

    checked_micros = F.nullif("checked", F.lit(-SENTINEL_TIME))
    voided_micros = F.nullif("voided", F.lit(SENTINEL_TIME))
    final_result = (
        F.when(voided_micros.isNotNull(), "voided")
        .when(checked_micros.isNull(), "api_error")
        .when(checked_micros == F.col("label_only"), "label_only")
        .otherwise("excluded")
    )
    closeouts_df = parcels_df.select(
        "tracking_number",
        F.date_from_unix_date(F.col("day").cast("int")).alias("transaction_day"),
        F.col("lines").alias("line_count"),
        from_micros(checked_micros).alias("checked_at"),
        from_micros(voided_micros).alias("voided_at"),
        final_result.alias("final_result"),
    )
    return stream.close(closeouts_df, datetime.combine(as_of, time.min))
