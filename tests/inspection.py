"""Test helpers for inspecting Spark sessions, query plans and output files."""

import csv
import itertools
import json
import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from parcel_ledger.plans.invoice_loads import current_landed_lines
from parcel_ledger.plans.voiding import current_void_state
from parcel_ledger.sources.folders import (
    MULTI_FOLDER_READ_OPTIONS,
    list_current_folders,
)
from parcel_ledger.streaming.jobs import current_watchlist


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    with spark_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "100000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def operators_up_to_join(plan: str, marker: str) -> Iterator[str]:
    """Yield the operator names from each plan line containing the marker up to its nearest ancestor join."""
    lines = [line for line in plan.splitlines() if line]
    for index in (index for index, line in enumerate(lines) if marker in line):
        depth = len(lines[index])
        for match in (re.search("[A-Za-z]+", line) for line in lines[index::-1]):
            if match.start() < depth:
                yield match[0]
                depth = 0 if match[0].endswith("Join") else match.start()


def partition_sizes(df: DataFrame) -> list[int]:
    return [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, sorted with nulls last."""
    return sorted(
        (row[0] for row in df.select(name).collect()),
        key=lambda value: (value is None, value),
    )


def read_target_table(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """Read the current state of a target table."""
    if name == "landed_invoices":
        return current_landed_lines(spark, target_dir, target_dir)
    if name == "void_state":
        return current_void_state(spark, target_dir, target_dir)
    if name == "label_only_watchlist":
        return current_watchlist(spark, target_dir)
    folders = list_current_folders(spark, f"{target_dir}/{name}")
    return spark.read.options(**MULTI_FOLDER_READ_OPTIONS).parquet(
        *folders, mergeSchema=True
    )


def row_counts_per_folder(target_dir: str, name: str) -> list[int]:
    """Return the row count of each numbered folder of a target table."""
    folders = sorted(Path(target_dir, name).iterdir())
    return [
        sum(
            pq.read_metadata(part_file).num_rows for part_file in folder.rglob("part-*")
        )
        for folder in folders
    ]


def corrupt_files(folder: Path, pattern: str) -> None:
    """Corrupt the files matching the pattern, so that a job fails if it opens one."""
    paths = list(folder.glob(pattern))
    assert paths
    for path in paths:
        path.write_bytes(b"not Parquet")


def corrupt_files_preserving_metadata(folder: Path, pattern: str) -> None:
    """Corrupt the matching files but preserve their sizes and timestamps, so that file listings are unchanged."""
    stats_by_path = {path: path.stat() for path in folder.glob(pattern)}
    assert stats_by_path
    for path, stat in stats_by_path.items():
        path.write_bytes(bytes(stat.st_size))
        os.utime(path, ns=(stat.st_atime_ns, stat.st_mtime_ns))


@contextmanager
def stopped_while_writing(
    table: str, after_writes: int = 0, committed: bool = False
) -> Iterator[None]:
    """Inject a failure into a write to the table and assert that the enclosed job raises it.

    All data files are written first, but the _SUCCESS marker is omitted unless `committed` is set.
    """
    original_write = DataFrameWriter.parquet
    write_counter = itertools.count()

    def write_then_fail(writer: DataFrameWriter, path: str) -> None:
        if f"/{table}/" not in path or next(write_counter) < after_writes:
            return original_write(writer, path)
        original_write(
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", committed
            ),
            path,
        )
        raise InterruptedError("stopped")

    with mock.patch.object(DataFrameWriter, "parquet", write_then_fail), pytest.raises(
        Exception, match="stopped"
    ):
        yield


def read_csv_parts(export_dir: str) -> list[list[dict[str, str]]]:
    """Read a CSV export without Spark, returning the rows of each part file in file name order."""
    rows_per_file = []
    for part_file in sorted(Path(export_dir).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows_per_file.append(list(csv.DictReader(csv_file)))
    return rows_per_file


def read_csv_rows(export_dir: str) -> list[dict[str, str]]:
    return [row for file_rows in read_csv_parts(export_dir) for row in file_rows]


def read_json_rows(export_dir: str) -> list[dict]:
    return [
        json.loads(line)
        for path in Path(export_dir).glob("part-*.json")
        for line in path.read_text().splitlines()
    ]


def list_export_names(target_dir: str) -> list[str]:
    return sorted(path.name for path in Path(target_dir, "exports").glob("[!.]*"))
