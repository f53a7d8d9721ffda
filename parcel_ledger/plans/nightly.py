"""Orchestration of the nightly pipeline, from invoice extraction to the void work list, and archiving of its outputs.

Outputs are archived under `<target>/archive/run_ts=<run>/step_name=<step>` using Spark's dynamic
partition overwrite, which stages the new files and then replaces only the partitions that received
data. Archiving is therefore idempotent and doesn't affect other runs. A rerun step with no rows
overwrites nothing, so its existing partition is marked as superseded and `read_archive` skips it.
"""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_ledger import AS_OF, RUN_TIME
from parcel_ledger.plans.exports import login_table_replicate
from parcel_ledger.plans.invoice_loads import invoice_incremental_extract
from parcel_ledger.plans.label_only import LIST_NAME, label_only_filter
from parcel_ledger.plans.voiding import void_work_list
from parcel_ledger.sources.folders import (
    list_current_folders,
    ensure_checkpoint_dir,
    glob_paths,
    scratch_dir,
    touch,
)
from parcel_ledger.sources.jdbc import Database
from parcel_ledger.sources.tracking_service import (
    TrackingService,
    poll_tracking_service,
)

log = logging.getLogger(__name__)

# Pipeline steps in execution order, mapped to their `step_name` partition values in the archive.
STEPS = {
    "extract": "step1_extract",
    "logins": "step2_logins",
    "filter": "step3_label_filter",
    "work-list": "step4_void_automation",
}

# The nightly filter selects parcels whose 90-day void window is about to expire.
FILTER_DAYS = (89, 88)

# Marker file for an archive partition whose rows are stale. The next overwrite of the partition removes it.
SUPERSEDED_MARKER = "_SUPERSEDED"


class StepFailedError(RuntimeError):
    """Raised when a required pipeline step fails."""


def _archive_step(
    output: DataFrame, target_dir: str, step: str, run_time: datetime
) -> None:
    spark = output.sparkSession
    run_ts = f"{run_time:%Y-%m-%d_%H-%M-%S}"
    partition_dir = f"{target_dir}/archive/run_ts={run_ts}/step_name={STEPS[step]}"
    try:
        if any(glob_paths(spark, partition_dir)) and output.isEmpty():
            touch(spark, f"{partition_dir}/{SUPERSEDED_MARKER}")
            return
        (
            output.withColumns(
                {"run_ts": F.lit(run_ts), "step_name": F.lit(STEPS[step])}
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_ts", "step_name")
            .parquet(f"{target_dir}/archive")
        )
    except Exception:
        log.warning(
            "Archiving the %s step failed; the run goes on without it",
            step,
            exc_info=True,
        )


def read_archive(spark: SparkSession, target_dir: str, step: str) -> DataFrame:
    """Read the archived output of one of the `STEPS` across all runs, with merged schemas plus `run_ts` and `step_name`.

    Filtering on `run_ts` prunes partitions. With no runs to read, the result is empty and has only those two columns.
    """
    archive_dir = f"{target_dir}/archive"
    pattern = f"{archive_dir}/run_ts=*/step_name={STEPS[step]}"
    superseded_dirs = {
        marker.path.rpartition("/")[0]
        for marker in glob_paths(spark, f"{pattern}/{SUPERSEDED_MARKER}")
    }
    partition_dirs = [
        entry.path
        for entry in glob_paths(spark, pattern)
        if entry.path not in superseded_dirs
    ]
    if not partition_dirs:
        return spark.createDataFrame([], "run_ts string, step_name string")
    return spark.read.options(basePath=archive_dir, mergeSchema=True).parquet(
        *partition_dirs
    )


def daily_void_run(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    steps: Sequence[str] = tuple(STEPS),
    run_time: datetime = RUN_TIME,
    database: Database | None = None,
    service: TrackingService | None = None,
) -> DataFrame:
    """Run the nightly pipeline: extract invoices, refresh logins, find label-only shipments, build the void work list.

    Steps exchange data only through tables and exports in the target directory, so each can run on its
    own and an interrupted run can be restarted. Login refresh and archiving failures only log a warning,
    since stale logins are preferable to no run and the archive is only an audit trail. Any other failure
    aborts the run. Each step is archived in the background while the next runs. Returns the last step's result.

    If `database` is given, invoice lines are extracted from it. If a tracking `service` is given, the filter
    step first polls it for the candidate shipments, then uses the responses in `<target>/polled_responses`.
    """
    if not steps or not set(steps) <= STEPS.keys():
        raise ValueError(f"The steps must be some of {', '.join(STEPS)}")
    target_dir = target_dir or scratch_dir(spark)
    # Match only lists for this run's date window, so a run with no candidates doesn't reuse the previous night's list.
    start_date, end_date = (as_of - timedelta(days) for days in FILTER_DAYS)
    list_pattern = f"{LIST_NAME}_{start_date:%Y%m%d}_to_{end_date:%Y%m%d}_*.csv"
    window_kwargs = {
        "as_of": as_of,
        "start_days": FILTER_DAYS[0],
        "end_days": FILTER_DAYS[1],
    }

    def run_step(step: str) -> tuple[DataFrame, DataFrame]:
        """Run a step and return its result and the DataFrame to archive."""
        if step == "extract":
            options = {"run_time": run_time, "database": database}
            result_df = invoice_incremental_extract(
                spark, source_dir, target_dir, as_of, **options
            )
            return result_df, spark.read.parquet(
                *list_current_folders(spark, f"{target_dir}/window_snapshot")
            )
        if step == "logins":
            result_df = login_table_replicate(spark, source_dir, target_dir, run_time)
            return result_df, result_df
        if step == "filter":
            snapshot_folders = list_current_folders(
                spark, f"{target_dir}/window_snapshot"
            )
            if not snapshot_folders:
                raise FileNotFoundError("no snapshot has been published yet")
            path_kwargs = {
                "lines_path": snapshot_folders[0],
                "responses_path": service and f"{target_dir}/polled_responses",
            }
            if service:
                poll_tracking_service(
                    spark, source_dir, service, **window_kwargs, **path_kwargs
                )
            result_df = label_only_filter(
                spark,
                source_dir,
                target_dir,
                **window_kwargs,
                **path_kwargs,
                run_time=run_time,
            )
            return result_df, result_df
        login_folders = list_current_folders(spark, f"{target_dir}/account_logins")
        if not login_folders:
            raise FileNotFoundError("the logins have never been copied")
        path_kwargs = {
            "list_name": list_pattern,
            "list_dir": f"{target_dir}/exports",
            "logins_path": login_folders[0],
        }
        result_df = void_work_list(
            spark, source_dir, target_dir, **path_kwargs, run_time=run_time
        )
        return result_df, spark.read.parquet(
            *list_current_folders(spark, f"{target_dir}/void_work_list")
        )

    last_result_df = spark.range(0).select()
    archive_task = inheritable_thread_target(spark)(_archive_step)
    with ThreadPoolExecutor(1) as executor:
        for step in (name for name in STEPS if name in steps):
            try:
                last_result_df, archive_df = run_step(step)
            except Exception as exc:
                if step != "logins":
                    raise StepFailedError(f"The {step} step failed: {exc}") from exc
                log.warning(
                    "The logins step failed; the run goes on with the earlier copy",
                    exc_info=True,
                )
            else:
                executor.submit(archive_task, archive_df, target_dir, step, run_time)
    return last_result_df


def run_archive(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Backfill the archive with the outputs of all past nightly runs, and return row counts per run and step.

    Rows from the same calendar day form one run, identified by that day's earliest timestamp across the tables.
    """
    ensure_checkpoint_dir(spark)
    archive_dir = f"{target_dir or scratch_dir(spark)}/archive"
    landed_df = spark.read.parquet(f"{source_dir}/landed_invoices.parquet")
    requests_df = spark.read.parquet(f"{source_dir}/void_requests.parquet")
    attempts_df = spark.read.parquet(f"{source_dir}/void_attempts.parquet")

    # Build `run_ts` from a string cast, because `date_format` would shift times in a DST gap of the session time zone.
    runs_df = (
        landed_df.select(F.col("_extracted_at").alias("time"))
        .union(requests_df.select("file_modified_at"))
        .union(attempts_df.select("run_started_at"))
        .groupBy(F.col("time").cast("date").alias("run_day"))
        .agg(
            F.translate(F.min("time").cast("string").substr(1, 19), " :", "_-").alias(
                "run_ts"
            )
        )
        .checkpoint()
    )
    step_outputs = [
        (STEPS["extract"], landed_df, "_extracted_at"),
        (STEPS["filter"], requests_df, "file_modified_at"),
        (STEPS["work-list"], attempts_df, "run_started_at"),
    ]
    for step_name, output_df, time_column in step_outputs:
        # `runs_df` has at most one row per day, so it is small enough to broadcast.
        (
            output_df.join(
                F.broadcast(runs_df),
                F.col(time_column).cast("date") == F.col("run_day"),
            )
            .drop("run_day")
            .withColumn("step_name", F.lit(step_name))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_ts", "step_name")
            .parquet(archive_dir)
        )

    # The schema contains only partition columns, so row counts come from the Parquet footers.
    return (
        spark.read.schema("run_ts string, step_name string")
        .parquet(archive_dir)
        .groupBy("run_ts", "step_name")
        .agg(F.count("*").alias("row_count"))
    )
