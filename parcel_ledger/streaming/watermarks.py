"""Streaming with a job-controlled watermark: each event-time window is finalized once, then its state is evicted.

A watermark based on the maximum event time doesn't suit these sources. One mistyped timestamp years
in the future would close every window, an idle source would close none, and Spark would silently drop
backlog rows just because their file was read later. The watermark therefore follows a clock that the
job sets, and each run has three steps:

1. Stage all available rows, flagging those in already closed windows as late.
2. Advance the clock by appending a tick file to a directory that the stream reads.
3. Feed the on-time rows and the clock to the stateful query. Late rows go to a separate table.

Lateness is evaluated once per row, in the first step, and every step commits through a file sink or a single file.
So wherever a run is interrupted, the next one leaves every row either counted or recorded as late, never both.
"""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from parcel_ledger.functions.times import EPOCH, clock_time, from_micros, to_micros
from parcel_ledger.sources.folders import glob_paths, touch
from parcel_ledger.streaming.jobs import FILE_SOURCE_OPTIONS, start_with_state_on_disk

log = logging.getLogger(__name__)

CLOCK_SCHEMA = "until timestamp_ntz"

# Join output lags the watermark by a few milliseconds, so the watermark is set this far into the open window.
WATERMARK_LEAD = timedelta(seconds=1)


def as_event_time(time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to an `event_time` column of the time-zone-aware type that watermarks require."""
    return F.timestamp_micros(to_micros(time)).alias("event_time")


def window_start() -> Column:
    """Return the start of the `window` column as a UTC `timestamp_ntz`."""
    return from_micros(F.unix_micros("window.start"))


class WatermarkedStream:
    """A single run of a stream that appends results to `<target>/streams/<name>` and late rows to `<name>_late`.

    `closed_until` is the latest clock value written by previous runs, or the Unix epoch on the first run.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, target_dir: str, name: str
    ):
        self._spark, self._source_dir = spark, source_dir
        self._table_dir = f"{target_dir}/streams/{name}"
        self._work_dir = f"{target_dir}/checkpoints/{name}"
        self._clock_files = f"{self._work_dir}/clock/part-*"
        self.closed_until = EPOCH
        if any(glob_paths(spark, self._clock_files)):
            ticks_df = spark.read.schema(CLOCK_SCHEMA).parquet(self._clock_files)
            self.closed_until = ticks_df.agg(F.max("until")).first()[0]

    def arrivals(self, table: str) -> DataFrame:
        """Read a source table as a file stream."""
        schema = self._spark.read.parquet(f"{self._source_dir}/{table}.parquet").schema
        reader = self._spark.readStream.schema(schema).options(**FILE_SOURCE_OPTIONS)
        return reader.parquet(f"{self._source_dir}/{table}.[p]arquet")

    def is_closed(self, time: Column) -> Column:
        """Return whether a UTC timestamp falls in a window closed by a previous run."""
        return time < clock_time(self.closed_until)

    def state_groups(self, choose_num_groups: Callable[[], int]) -> int:
        """Return the number of hash groups for state keys. It is fixed on the first run, as keys can't be rehashed."""
        for marker_file in glob_paths(self._spark, f"{self._work_dir}/groups-*"):
            return int(marker_file.name.removeprefix("groups-"))
        num_groups = choose_num_groups()
        touch(self._spark, f"{self._work_dir}/groups-{num_groups}")
        return num_groups

    def admit(self, events_df: DataFrame) -> DataFrame:
        """Stage all available events and return a stream of the on-time ones.

        An event is late if its `late_row` struct is not null, in which case the struct is appended to the late table.
        All other columns are also written to the staging directory, so keep them to a minimum.
        """
        staging_dir = f"{self._work_dir}/admitted"
        is_late = F.col("late_row").isNotNull()
        self._writer(events_df, "admission", staging_dir).start().awaitTermination()
        staged_df = self._spark.readStream.schema(events_df.schema).parquet(staging_dir)
        late_df = staged_df.filter(is_late).select("late_row.*")
        self._writer(
            late_df, "late", f"{self._table_dir}_late"
        ).start().awaitTermination()
        return staged_df.filter(~is_late).drop("late_row")

    def watermarked(self, events_df: DataFrame) -> DataFrame:
        """Return the events with a watermark on `event_time` that is driven by the clock."""
        ticks_df = self._spark.readStream.schema(CLOCK_SCHEMA).parquet(
            self._clock_files
        )
        # Drop tick rows with an empty generator: unlike a filter, the optimizer won't push it below the watermark.
        empty_generator = F.inline(
            F.array().cast(ArrayType(events_df.drop("event_time").schema))
        )
        clock_df = ticks_df.select(
            as_event_time(F.col("until") + WATERMARK_LEAD)
        ).withWatermark("event_time", "0 seconds")
        return clock_df.select("event_time", empty_generator).unionByName(events_df)

    def close(self, results_df: DataFrame, until: datetime) -> DataFrame:
        """Advance the clock to `until` (never backwards), append the finalized results and return the output table."""
        if until > self.closed_until:
            tick_df = self._spark.range(0, 1, 1, 1).select(
                clock_time(until).alias("until")
            )
            tick_df.write.mode("append").parquet(f"{self._work_dir}/clock")
        query = start_with_state_on_disk(
            self._writer(results_df, "results", self._table_dir), self._spark
        )
        query.awaitTermination()
        state_rows = sum(
            op.numRowsTotal
            for progress in query.recentProgress[-1:]
            for op in progress.stateOperators
        )
        log.info(
            "Periods closed: %s",
            {"until": max(until, self.closed_until), "state_rows": state_rows},
        )
        return self._spark.read.schema(results_df.schema).parquet(self._table_dir)

    def _writer(
        self, df: DataFrame, checkpoint_name: str, path: str
    ) -> DataStreamWriter:
        options = {
            "path": path,
            "checkpointLocation": f"{self._work_dir}/{checkpoint_name}",
        }
        return (
            df.writeStream.format("parquet")
            .options(**options)
            .trigger(availableNow=True)
        )
