"""Jobs that load invoice lines from the source table into the landed table.

The source has no primary key, contains duplicate rows, and has many more columns than are named
here, so every load preserves duplicates and passes unknown columns through. The incremental
cursor is the maximum `import_time` in the landed table itself: rows and cursor are committed by
the same write, so they stay consistent after a failure.

Each load is written to its own folder, partitioned by transaction month, and includes every column
landed so far. A nightly run therefore reads only the latest loads for the cursor and schema, and
only the window's partitions for the snapshot, regardless of how much history there is.
"""

import logging
import math
import uuid
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from parcel_ledger import AS_OF, RUN_TIME
from parcel_ledger.functions.parsing import (
    is_date_between,
    parse_date,
    parse_number,
    standardize_date,
)
from parcel_ledger.functions.times import clock_time
from parcel_ledger.operators.balancing import salt_hot_keys, salted_join
from parcel_ledger.sources.arrivals import FileIndex
from parcel_ledger.sources.folders import (
    MULTI_FOLDER_READ_OPTIONS,
    JSON_OPTIONS,
    list_current_folders,
    ensure_checkpoint_dir,
    glob_paths,
    next_write_folder,
    scratch_dir,
    resolve_table_paths,
    touch,
)
from parcel_ledger.sources.jdbc import Database

log = logging.getLogger(__name__)

# Invoice line columns that the load jobs return to the caller.
LINE_COLUMNS = (
    "invoice_number",
    "account_number",
    "tracking_number",
    "invoice_date",
    "transaction_date",
    "shipment_date",
    "charge_description",
    "net_amount",
    "import_time",
)
# Date columns that are standardized to yyyy-MM-dd on load.
STANDARDIZED_DATE_COLUMNS = ("invoice_date", "transaction_date")

LINEAGE_COLUMNS = ("_row_id", "_extracted_at", "_source_table", "_load_id")
MONTH_COLUMN = "transaction_month"

WRITE_MODES = ("replace", "append", "merge")
# Folder name suffix of a merge load, whose invoices supersede their previously landed lines.
MERGE_SUFFIX = "-merge"

# Partition columns by target table, and the tables whose own jobs compact their appends.
PARTITION_COLUMNS = {
    "landed_invoices": [MONTH_COLUMN],
    "sensor_readings": ["read_day"],
    "distinct_readings": ["read_day"],
}
KEYED_TABLES = ("void_state", "current_orders", "label_only_watchlist")

# Broadcast the small side of a join if its size as text is within this limit, to avoid shuffling the wide lines.
# Above the limit the join is salted, since a single invoice or line may be a hot key.
MAX_BROADCAST_BYTES = 16 * 2**20

# Start hour of the nightly extraction, and the load ID prefix of catch-up runs.
NIGHTLY_HOUR = 2
CATCH_UP_LOAD_PREFIX = "catch-up-"

# Maximum number of files with lines at the cursor to select by path.
MAX_CURSOR_FILES = 1000

# Columns that the file index reads from each source file.
FILE_INDEX_SCHEMA = "transaction_date string, import_time timestamp_ntz"
# Prefix of the empty marker file that a completed load writes. The name ends with its window and file index version.
COVERAGE_MARKER = "_COVERS_"


class Cursor(NamedTuple):
    """A landed table's maximum import time, with the loads, files and line count at that timestamp.

    If there are too many files to list, `files` is None and `lines` is infinite.
    """

    instant: datetime | None
    loads: list[str]
    files: list[str] | None
    lines: float


def _is_unpartitioned(spark: SparkSession, landed_paths: list[str]) -> bool:
    """Return whether a landed table, such as the source's, lacks month partitions. If so, the next load copies it."""
    return any(
        path.endswith(".parquet") or any(glob_paths(spark, f"{path}/part-*"))
        for path in landed_paths[:1]
    )


def _read_landed_lines(spark: SparkSession, landed_paths: list[str]) -> DataFrame:
    """Read a landed table with its transaction month column, excluding rows superseded by a later merge."""
    if _is_unpartitioned(spark, landed_paths):
        landed_df = spark.read.parquet(*landed_paths, mergeSchema=len(landed_paths) > 1)
        return landed_df.withColumn(
            MONTH_COLUMN, F.trunc(parse_date("transaction_date"), "month")
        )

    latest_path = next(
        (
            path
            for path in reversed(landed_paths)
            if any(glob_paths(spark, f"{path}/{MONTH_COLUMN}=*"))
        ),
        None,
    )
    if latest_path is None:
        types = {
            "import_time": "timestamp_ntz",
            "_extracted_at": "timestamp_ntz",
            MONTH_COLUMN: "date",
        }
        names = (*LINE_COLUMNS, *LINEAGE_COLUMNS, MONTH_COLUMN)
        return spark.range(0).select(
            *(F.lit(None).cast(types.get(name, "string")).alias(name) for name in names)
        )
    schema = (
        spark.read.parquet(latest_path)
        .drop(MONTH_COLUMN)
        .schema.add(MONTH_COLUMN, "date")
    )
    reader = spark.read.schema(schema).options(**MULTI_FOLDER_READ_OPTIONS)
    merge_paths = [path for path in landed_paths if path.endswith(MERGE_SUFFIX)]
    if not merge_paths:
        return reader.parquet(*landed_paths)

    load_folder = F.element_at(F.split("_metadata.file_path", "/"), -3)
    landed_df = reader.parquet(*landed_paths).withColumn("_folder", load_folder)
    last_merge_df = (
        reader.parquet(*merge_paths)
        .groupBy("invoice_number")
        .agg(F.max(load_folder).alias("_merged_in"))
    )
    if (
        last_merge_df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[
            0
        ]
        or 0
    ) <= MAX_BROADCAST_BYTES:
        joined_df = landed_df.join(F.broadcast(last_merge_df), "invoice_number", "left")
    else:
        salted_df, last_merge_df = salt_hot_keys(
            landed_df, last_merge_df, "invoice_number", salt="_salt"
        )
        joined_df = salted_df.join(last_merge_df, ["invoice_number", "_salt"], "left")
    is_current = F.col("_merged_in").isNull() | (
        F.col("_merged_in") <= F.col("_folder")
    )
    return joined_df.filter(is_current).select(
        *(f"`{name}`" for name in landed_df.drop("_folder").columns)
    )


def _read_cursor(spark: SparkSession, landed_paths: list[str]) -> Cursor:
    """Read the incremental cursor from a landed table.

    A load never contains lines older than its starting cursor, so loads are scanned newest first,
    stopping at the first one with an older line. Each scan is one Spark job with a bounded result.
    """
    max_import_time, load_paths, file_counts = None, [], []
    for path in reversed(landed_paths):
        latest_rows = (
            spark.read.schema("import_time timestamp_ntz")
            .parquet(path, recursiveFileLookup=True)
            .filter(F.col("import_time").isNotNull())
            .groupBy("import_time", "_metadata.file_path")
            .agg(F.count("*").alias("lines"))
            .orderBy(F.desc("import_time"))
            .take(MAX_CURSOR_FILES + 1)
        )
        max_import_time = max_import_time or next(
            (row.import_time for row in latest_rows), None
        )
        if cursor_rows := [
            row for row in latest_rows if row.import_time == max_import_time
        ]:
            load_paths.append(path)
            file_counts += cursor_rows
        if len(cursor_rows) < len(latest_rows):
            break
    if len(file_counts) > MAX_CURSOR_FILES:
        return Cursor(max_import_time, load_paths, None, math.inf)
    return Cursor(
        max_import_time,
        load_paths,
        [row.file_path for row in file_counts],
        sum(row.lines for row in file_counts),
    )


def _row_hash(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 hash of the columns, so wide rows can be compared without shuffling them."""
    return F.unhex(
        F.sha2(
            F.to_json(F.struct(*(f"`{name}`" for name in columns)), JSON_OPTIONS), 256
        )
    )


def _filter_new_lines(lines: DataFrame, cursor: Cursor) -> DataFrame:
    """Return the imported lines that are new relative to the cursor. Dates must already be standardized.

    Many lines share an import time, and the previous load may have captured only some of them. A line
    exactly at the cursor is therefore new unless a landed row matches it in every source column. Only that
    timestamp is compared. The comparison is null-safe, and columns missing from the landed table read as null.
    """
    if cursor.instant is None:
        return lines
    spark = lines.sparkSession
    import_time = F.col("import_time")
    at_cursor = import_time == cursor.instant.isoformat()
    row_hash = _row_hash(lines.columns)
    existing_df = spark.read.schema(lines.schema).parquet(
        *cursor.loads, recursiveFileLookup=True
    )
    if cursor.files:
        # Parquet predicate pushdown doesn't support timestamp_ntz, so prune whole files by path.
        existing_df = existing_df.filter(
            F.col("_metadata.file_path").isin(cursor.files)
        )
    existing_df = existing_df.filter(at_cursor).select(row_hash.alias("_line"))
    increment_df = lines.filter(import_time >= cursor.instant.isoformat()).withColumn(
        "_line", F.when(at_cursor, row_hash)
    )

    if 32 * cursor.lines <= MAX_BROADCAST_BYTES:
        return increment_df.join(F.broadcast(existing_df), "_line", "left_anti").drop(
            "_line"
        )

    ensure_checkpoint_dir(spark)
    increment_df = increment_df.checkpoint()
    unmatched_df = salted_join(
        increment_df.filter(at_cursor), existing_df.distinct(), "_line", how="left_anti"
    )
    return increment_df.filter(~at_cursor).unionByName(unmatched_df).drop("_line")


def _latest_import_by_day(lines: DataFrame) -> DataFrame:
    """Summarize each source file as a list of its transaction days and their latest import times."""
    return (
        lines.groupBy("file_path", "transaction_date")
        .agg(F.max("import_time").alias("newest"))
        .groupBy("file_path", parse_date("transaction_date").alias("day"))
        .agg(F.max("newest").alias("newest"))
        .groupBy("file_path")
        .agg(F.collect_list(F.struct("day", "newest")).alias("summary"))
    )


def _read_source_lines(
    landed_df: DataFrame, source_dir: str, target_dir: str, file_filter: Column
) -> tuple[DataFrame, FileIndex | None]:
    """Return the source lines and the file index, which is None unless the source is a folder.

    For a folder, only the files matching `file_filter` are read.
    """
    spark = landed_df.sparkSession
    source_path = f"{source_dir}/invoice_lines.parquet"
    if not any(entry.is_folder for entry in glob_paths(spark, source_path)):
        return spark.read.parquet(source_path), None
    index = FileIndex(
        spark,
        [source_path],
        f"{target_dir}/source_file_index",
        FILE_INDEX_SCHEMA,
        _latest_import_by_day,
    )
    lines = index.read(file_filter)
    return (
        landed_df.drop(*LINEAGE_COLUMNS, MONTH_COLUMN).limit(0)
        if lines is None
        else lines
    ), index


def _may_contain_pending_lines(
    first_day: date, last_day: date, since: datetime | None, marker_name: str | None
) -> Column:
    """Build a predicate for source files that may contain unloaded lines in the window, imported at or after `since`.

    Files seen by earlier runs can still match, because the window advances to days those runs did not need.
    The latest load's coverage marker, `marker_name`, keeps already loaded lines at the cursor from making
    a file match on every run.
    """

    def is_pending(entry: Column) -> Column:
        day, latest_import = entry["day"], entry["newest"]
        may_be_new = day.between(first_day, last_day) & (
            latest_import >= clock_time(since or datetime.min)
        )
        if not marker_name:
            return may_be_new
        first_covered, last_covered, version = marker_name.removeprefix(
            COVERAGE_MARKER
        ).split("_")
        was_read = (F.col("indexed_in") <= version) & day.between(
            first_covered, last_covered
        )
        return may_be_new & ~(was_read & (latest_import >= first_covered))

    return F.exists("summary", is_pending)


def _validate_column_types(lines: DataFrame, landed_df: DataFrame) -> None:
    """Raise if a column changed type, which would make the landed table unreadable. Columns may be added or dropped."""
    landed_types = dict(landed_df.dtypes)
    for name, new_type in lines.drop(*STANDARDIZED_DATE_COLUMNS).dtypes:
        if landed_types.get(name, new_type) != new_type and not landed_df.isEmpty():
            raise ValueError(
                f"Column {name} is landed as {landed_types[name]} and cannot take {new_type}"
            )


def _align_to_landed_schema(load_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Add the transaction month to a load, and fill any missing landed columns with nulls."""
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in landed_df.drop(*load_df.columns).schema
    }
    return load_df.withColumns(
        {
            **missing_columns,
            MONTH_COLUMN: F.trunc(parse_date("transaction_date"), "month"),
        }
    )


def current_landed_lines(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the current state of the landed table. Filtering on `transaction_month` prunes partitions."""
    paths = resolve_table_paths(spark, "landed_invoices", source_dir, target_dir)
    if not paths:
        raise ValueError(
            "Neither the source nor the target has a table landed_invoices"
        )
    return _read_landed_lines(spark, paths)


def invoice_incremental_extract(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    start_days: int = 89,
    end_days: int = 79,
    force_full: bool = False,
    run_time: datetime = RUN_TIME,
    database: Database | None = None,
) -> DataFrame:
    """Load the newly imported lines in the date window, then publish the window's snapshot.

    Labels can be voided for 90 days, and the window lies just inside that limit. On the first run
    the target is seeded from the source's landed table, if there is one. With `force_full`
    the cursor is ignored and the window's lines overwrite the landed table.

    If the source is a folder, each file is indexed on arrival and reread only by runs that it has
    lines for. If `database` is given, lines are fetched from it instead, starting at the cursor.

    Returns the snapshot, with `is_new` flagging the lines loaded by this run.
    """
    target_dir = target_dir or scratch_dir(spark)
    landed_dir = f"{target_dir}/landed_invoices"
    first_day = as_of - timedelta(start_days)
    last_day = as_of - timedelta(end_days)
    in_window = is_date_between("transaction_date", first_day, last_day)

    landed_paths = (
        []
        if force_full
        else resolve_table_paths(spark, "landed_invoices", source_dir, target_dir)
    )
    landed_df = _read_landed_lines(spark, landed_paths)
    needs_copy = _is_unpartitioned(spark, landed_paths)
    cursor = _read_cursor(spark, landed_paths)
    window_start = datetime.combine(first_day, time.min)
    since = None if force_full else max(cursor.instant or window_start, window_start)
    index = None

    if database:
        lines = database.invoice_window(spark, first_day, last_day, since)
    else:
        markers = (
            entry.name
            for path in landed_paths[-1:]
            for entry in glob_paths(spark, f"{path}/{COVERAGE_MARKER}*")
        )
        file_filter = _may_contain_pending_lines(
            first_day, last_day, since, None if needs_copy else next(markers, None)
        )
        lines, index = _read_source_lines(
            landed_df, source_dir, target_dir, file_filter
        )
        lines = lines.filter(in_window)
    lines = lines.filter(
        F.col("import_time") >= since.isoformat()
        if since
        else F.col("import_time").isNotNull()
    )
    _validate_column_types(lines, landed_df)
    standardized_dates = {
        name: standardize_date(name)
        for name in STANDARDIZED_DATE_COLUMNS
        if name in lines.columns
    }
    lines = _filter_new_lines(lines.withColumns(standardized_dates), cursor)

    load_id = f"{run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    load_metrics = Observation()
    load_df = lines.withColumns(
        {
            "_extracted_at": F.lit(run_time.isoformat()).cast("timestamp_ntz"),
            "_source_table": F.lit(
                database.invoice_table if database else "invoice_lines"
            ),
            "_load_id": F.lit(load_id),
            "_row_id": F.uuid(),
        }
    ).observe(
        load_metrics,
        F.count("*").alias("new_lines"),
        F.max("import_time").alias("newest_import"),
    )
    load_df = _align_to_landed_schema(load_df, landed_df)
    if needs_copy:
        load_df = landed_df.unionByName(load_df, allowMissingColumns=True)
    folder = next_write_folder(spark, landed_dir, append=not (force_full or needs_copy))
    load_df.write.partitionBy(MONTH_COLUMN).parquet(folder)
    if index:
        touch(
            spark, f"{folder}/{COVERAGE_MARKER}{first_day}_{last_day}_{index.version}"
        )
    log.info("Invoice lines landed: %s", {"load_id": load_id, **load_metrics.get})

    window_snapshot_export(spark, source_dir, target_dir, as_of, start_days, end_days)
    snapshot_df = spark.read.parquet(
        *list_current_folders(spark, f"{target_dir}/window_snapshot")
    )
    return snapshot_df.select(
        *LINE_COLUMNS, F.col("_load_id").eqNullSafe(load_id).alias("is_new")
    )


def invoice_full_reload(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    start_days: int = 89,
    end_days: int = 79,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the extraction with `force_full`, and return the reloaded table with its lineage columns.

    Use this to recover lines that the cursor has skipped. The cursor is reset to the
    latest reloaded import time.
    """
    target_dir = target_dir or scratch_dir(spark)
    invoice_incremental_extract(
        spark,
        source_dir,
        target_dir,
        as_of,
        start_days,
        end_days,
        force_full=True,
        run_time=run_time,
    )
    landed_df = spark.read.parquet(
        *list_current_folders(spark, f"{target_dir}/landed_invoices")
    )
    return landed_df.select(*LINE_COLUMNS, "_source_table", "_load_id", "_row_id")


def window_snapshot_export(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    start_days: int = 89,
    end_days: int = 79,
) -> DataFrame:
    """Overwrite the snapshot table with the landed lines in the date window.

    Downstream steps read this small table instead of the landed one. Its distinct tracking numbers
    are written to `window_tracking_numbers`.
    """
    target_dir = target_dir or scratch_dir(spark)
    first_day = as_of - timedelta(start_days)
    last_day = as_of - timedelta(end_days)
    landed_df = (
        current_landed_lines(spark, source_dir, target_dir)
        .filter(is_date_between("transaction_date", first_day, last_day))
        .filter(F.col(MONTH_COLUMN).between(first_day.replace(day=1), last_day))
        .drop(MONTH_COLUMN)
    )

    day = parse_date("transaction_date")
    snapshot_metrics = Observation()
    window_df = landed_df.observe(
        snapshot_metrics,
        F.count("*").alias("row_count"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count(F.when(F.trim("tracking_number") != "", 1)).alias("tracking_rows"),
    )
    folder = next_write_folder(spark, f"{target_dir}/window_snapshot")
    window_df.write.parquet(folder)
    snapshot_df = spark.read.schema(landed_df.schema).parquet(folder)

    tracking_metrics = Observation()
    tracking_numbers_df = (
        snapshot_df.filter(F.trim("tracking_number") != "")
        .select("tracking_number")
        .distinct()
        .observe(tracking_metrics, F.count("*").alias("tracking_numbers"))
    )
    tracking_numbers_df.write.parquet(
        next_write_folder(spark, f"{target_dir}/window_tracking_numbers")
    )
    log.info("Snapshot published: %s", snapshot_metrics.get | tracking_metrics.get)

    return snapshot_df.select(
        "_row_id",
        "invoice_number",
        "account_number",
        "tracking_number",
        "transaction_date",
        "net_amount",
        "import_time",
        "_load_id",
    )


def invoice_merge_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    mode: str = "merge",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load lines of any date into the landed table, and report how each invoice changed.

    The modes are:
    - merge: upsert each invoice imported since the cursor, replacing its landed lines. Only these
      invoices are written; their superseded lines are filtered on read until compaction removes
      them. Lines without an invoice number have no merge key and go to a separate table.
    - append: add the lines imported since the cursor.
    - replace: overwrite the table with all imported lines.

    Merge and append skip source files whose lines are all older than the cursor.

    Returns one row per invoice in the loaded table, marked inserted, replaced, extended or kept.
    """
    if mode not in WRITE_MODES:
        raise ValueError(
            f"The mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
        )
    ensure_checkpoint_dir(spark)
    target_dir = target_dir or scratch_dir(spark)
    landed_dir = f"{target_dir}/landed_invoices"
    keyless_dir = f"{target_dir}/keyless_invoice_lines"
    load_id = f"{run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    lineage = {
        "_extracted_at": F.lit(run_time.isoformat()).cast("timestamp_ntz"),
        "_source_table": F.lit("invoice_lines"),
        "_load_id": F.lit(load_id),
    }

    landed_paths = resolve_table_paths(spark, "landed_invoices", source_dir, target_dir)
    landed_df = _read_landed_lines(spark, landed_paths)
    cursor = _read_cursor(spark, [] if mode == "replace" else landed_paths)
    if cursor.instant:
        file_filter = F.array_max("summary.newest") >= clock_time(cursor.instant)
        lines, _ = _read_source_lines(landed_df, source_dir, target_dir, file_filter)
        lines = lines.filter(F.col("import_time") >= clock_time(cursor.instant))
    else:
        lines = spark.read.parquet(f"{source_dir}/invoice_lines.parquet").filter(
            F.col("import_time").isNotNull()
        )
    lines = lines.withColumns(
        {name: standardize_date(name) for name in STANDARDIZED_DATE_COLUMNS}
    )
    if mode != "replace":
        _validate_column_types(lines, landed_df)
        if _is_unpartitioned(spark, landed_paths):
            landed_df.write.partitionBy(MONTH_COLUMN).parquet(
                next_write_folder(spark, landed_dir)
            )

    if mode == "replace":
        batch_df = lines
    elif mode == "append":
        batch_df = _filter_new_lines(lines, cursor)
    else:
        has_key = F.col("invoice_number").isNotNull() & (F.col("invoice_number") != "")

        # Write keyless lines first: once the merge advances the cursor, a restart would skip them.
        keyless_df = _filter_new_lines(
            lines.filter(~has_key),
            _read_cursor(spark, list_current_folders(spark, keyless_dir)),
        )
        keyless_df = keyless_df.withColumns({**lineage, "_row_id": F.uuid()})
        keyless_df.write.parquet(next_write_folder(spark, keyless_dir, append=True))

        keyed_df = lines.filter(has_key)
        latest_df = (
            keyed_df.groupBy("invoice_number")
            .agg(F.max("import_time").alias("import_time"))
            .checkpoint()
        )
        if (
            latest_df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[
                0
            ]
            or 0
        ) <= MAX_BROADCAST_BYTES:
            batch_df = keyed_df.join(
                F.broadcast(latest_df), ["invoice_number", "import_time"], "left_semi"
            )
        else:
            keyed_df, salted_latest_df = salt_hot_keys(
                keyed_df, latest_df, "invoice_number", "import_time"
            )
            batch_df = keyed_df.join(
                salted_latest_df, ["invoice_number", "import_time", "salt"], "left_semi"
            ).drop("salt")

    load_df = batch_df.withColumns({**lineage, "_row_id": F.uuid()})
    load_df = _align_to_landed_schema(
        load_df, landed_df.select() if mode == "replace" else landed_df
    )
    folder = next_write_folder(spark, landed_dir, append=mode != "replace") + (
        MERGE_SUFFIX if mode == "merge" else ""
    )
    load_df.write.partitionBy(MONTH_COLUMN).parquet(folder)
    log.info(
        "Invoice lines loaded: %s", {"mode": mode, "load_id": load_id, "folder": folder}
    )

    invoices_df = (
        current_landed_lines(spark, source_dir, target_dir)
        .groupBy("invoice_number")
        .agg(
            F.count("*").alias("line_count"),
            F.max("import_time").alias("last_import"),
            F.sum(parse_number("net_amount")).cast("decimal(38,3)").alias("net_total"),
            F.bool_or(F.col("_load_id") == load_id).alias("is_loaded"),
        )
    )
    existing_invoices_df = (
        landed_df.select("invoice_number")
        .distinct()
        .withColumn("was_landed", F.lit(True))
    )
    change_kind = (
        F.when(
            F.col("is_loaded") & F.col("was_landed"),
            "extended" if mode == "append" else "replaced",
        )
        .when(F.col("is_loaded"), "inserted")
        .otherwise("kept")
    )
    return invoices_df.join(existing_invoices_df, "invoice_number", "left").select(
        "invoice_number",
        "line_count",
        "last_import",
        "net_total",
        change_kind.alias("change_kind"),
    )


def half_year_extract(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    first_day: date = date(2025, 7, 1),
    last_day: date = date(2025, 12, 31),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the period table with all imported lines in a period, and return counts per transaction day.

    The table is an archive, so dates keep their source format.
    """
    ensure_checkpoint_dir(spark)
    target_dir = target_dir or scratch_dir(spark)
    lines = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(
            is_date_between("transaction_date", first_day, last_day)
            & F.col("import_time").isNotNull()
        )
        .withColumn("_extracted_at", F.lit(run_time.isoformat()).cast("timestamp_ntz"))
        .withColumn("_source_table", F.lit("invoice_lines"))
    )
    folder = next_write_folder(spark, f"{target_dir}/period_invoices")
    lines.write.parquet(folder)

    daily_counts_df = (
        spark.read.schema(lines.schema)
        .parquet(folder)
        .withColumn("transaction_day", parse_date("transaction_date"))
        .groupBy("transaction_day")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("transaction_date").alias("spellings"),
            F.count_distinct(F.nullif("tracking_number", F.lit(""))).alias(
                "tracking_numbers"
            ),
        )
        .checkpoint()
    )
    # Safe to collect: at most one row per day of the period.
    lines_by_day = dict(
        daily_counts_df.select("transaction_day", "line_count").collect()
    )
    report = {
        "row_count": sum(lines_by_day.values()),
        "column_count": len(lines.columns),
        "first_day": min(lines_by_day, default=None),
        "last_day": max(lines_by_day, default=None),
        "distinct_days": len(lines_by_day),
        "newest_days": sorted(lines_by_day.items(), reverse=True)[:10],
    }
    log.info("Period extracted: %s", report)
    return daily_counts_df


def extract_catch_up(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    first_run: date = AS_OF - timedelta(13),
    last_run: date = AS_OF,
    start_days: int = 89,
    end_days: int = 79,
) -> DataFrame:
    """Backfill the missed nightly extractions from `first_run` to `last_run`, and return one row per run.

    Each run starts from the previous run's cursor, which would normally require one source scan per
    run. But a run's cursor depends only on the latest import time visible to it, so one aggregation
    computes all cursors, and a second scan assigns each line to the first run that would have
    loaded it. The runs are then appended in order, and a restart skips those already completed.

    A run's `skipped_lines` are in its window but were imported before its cursor, so only a full
    reload will fetch them. An empty target is not seeded from the source's landed table.
    """
    if first_run > last_run:
        raise ValueError(f"The runs cannot start on {first_run} and end on {last_run}")
    ensure_checkpoint_dir(spark)
    landed_dir = f"{target_dir or scratch_dir(spark)}/landed_invoices"
    run_days = [
        first_run + timedelta(offset)
        for offset in range((last_run - first_run).days + 1)
    ]
    import_time = F.col("import_time")
    run_date = F.col("run_date")

    # A line is visible to the runs that start after its import and whose window contains its transaction day.
    day = parse_date("transaction_date")
    first_run_after_import = F.date_add(
        (import_time - timedelta(hours=NIGHTLY_HOUR)).cast("date"), 1
    )
    visibility = {
        "_seen_from": F.greatest(F.date_add(day, end_days), first_run_after_import),
        "_seen_until": F.date_add(day, start_days),
    }
    is_visible = run_date.between(F.col("_seen_from"), F.col("_seen_until"))
    exploded_run_dates = F.explode(F.sequence(F.lit(first_run), F.lit(last_run)))
    loaded_on = F.when(
        F.col("_load_id").startswith(CATCH_UP_LOAD_PREFIX),
        F.col("_extracted_at").cast("date"),
    )

    lines = spark.read.parquet(f"{source_dir}/invoice_lines.parquet").filter(
        is_date_between(
            "transaction_date",
            first_run - timedelta(start_days),
            last_run - timedelta(end_days),
        )
        & import_time.isNotNull()
    )
    source_stats_df = (
        lines.withColumns(visibility)
        .groupBy(*visibility)
        .agg(F.count("*").alias("lines"), F.max(import_time).alias("newest"))
        .withColumn("run_date", exploded_run_dates)
        .filter(is_visible)
        .groupBy("run_date")
        .agg(F.sum("lines").alias("window_lines"), F.max("newest").alias("newest"))
        .checkpoint()
    )

    landed_paths = list_current_folders(spark, landed_dir)
    landed_df = _read_landed_lines(spark, landed_paths)
    _validate_column_types(lines, landed_df)
    if _is_unpartitioned(spark, landed_paths):
        landed_df.write.partitionBy(MONTH_COLUMN).parquet(
            next_write_folder(spark, landed_dir)
        )
    cursor, last_completed = landed_df.agg(F.max(import_time), F.max(loaded_on)).first()
    pending_runs = [
        run_day
        for run_day in run_days
        if last_completed is None or run_day > last_completed
    ]

    # Safe to collect: one row per run.
    latest_import_by_run = dict(source_stats_df.select("run_date", "newest").collect())
    start_cursors = {}
    for run_day in pending_runs:
        window_start = datetime.combine(run_day - timedelta(start_days), time.min)
        start_cursors[run_day] = max(cursor or window_start, window_start)
        if (
            run_day in latest_import_by_run
            and latest_import_by_run[run_day] >= start_cursors[run_day]
        ):
            cursor = latest_import_by_run[run_day]
    start_cursor_map = F.map_from_arrays(
        F.lit(list(start_cursors)).cast("array<date>"),
        F.lit([start.isoformat() for start in start_cursors.values()]).cast(
            "array<timestamp_ntz>"
        ),
    )

    # Start cursors never decrease, so a line is loaded by the first run it is visible to or not at all.
    resume_date = min(pending_runs, default=last_run)
    standardized_df = lines.withColumns(
        {name: standardize_date(name) for name in STANDARDIZED_DATE_COLUMNS}
    )
    pending_df = (
        _filter_new_lines(standardized_df, _read_cursor(spark, landed_paths))
        .withColumns(visibility)
        .withColumn("_night", F.greatest("_seen_from", F.lit(resume_date)))
        .filter(import_time >= F.try_element_at(start_cursor_map, "_night"))
        .filter(F.col("_night") <= F.col("_seen_until"))
        .withColumns(
            {
                "_extracted_at": F.col("_night").cast("timestamp_ntz")
                + timedelta(hours=NIGHTLY_HOUR),
                "_source_table": F.lit("invoice_lines"),
                "_load_id": F.concat(
                    F.lit(CATCH_UP_LOAD_PREFIX), F.col("_night").cast("string")
                ),
                "_row_id": F.uuid(),
            }
        )
        .drop(*visibility)
    )
    staging_dir = scratch_dir(spark)
    pending_df.write.partitionBy("_night").parquet(staging_dir)
    staged_df = spark.read.schema(pending_df.schema).parquet(staging_dir)
    for run_day in pending_runs:
        load_df = _align_to_landed_schema(
            staged_df.filter(F.col("_night") == run_day).drop("_night"), landed_df
        )
        load_df.write.partitionBy(MONTH_COLUMN).parquet(
            next_write_folder(spark, landed_dir, append=True)
        )
    log.info(
        "Nights caught up: %s",
        {"nights": len(run_days), "nights_run": len(pending_runs), "cursor": cursor},
    )

    # Compute the result from the target, so it also covers runs that completed before a restart.
    target_stats_df = (
        _read_landed_lines(spark, list_current_folders(spark, landed_dir))
        .withColumns({**visibility, "loaded_on": loaded_on})
        .groupBy(*visibility, "loaded_on")
        .agg(F.count("*").alias("lines"), F.max(import_time).alias("newest"))
        .withColumn("run_date", exploded_run_dates)
        .filter(F.col("loaded_on").isNull() | (F.col("loaded_on") <= run_date))
        .groupBy("run_date")
        .agg(
            F.sum(F.when(F.col("loaded_on") == run_date, F.col("lines"))).alias(
                "loaded_lines"
            ),
            F.sum(F.when(is_visible, F.col("lines"))).alias("held_in_window"),
            F.sum("lines").alias("total_lines"),
            F.max("newest").alias("cursor_after"),
        )
    )
    return (
        spark.range(1)
        .select(exploded_run_dates.alias("run_date"))
        .join(source_stats_df, "run_date", "left")
        .join(target_stats_df, "run_date", "left")
        .fillna(0)
        .select(
            "run_date",
            "window_lines",
            "loaded_lines",
            F.greatest(F.col("window_lines") - F.col("held_in_window"), F.lit(0)).alias(
                "skipped_lines"
            ),
            "total_lines",
            "cursor_after",
        )
    )


def landed_table_compaction(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Fold all loads into one landed table with uniform dates, without the lines that later loads brought again.

    Rows that differ only in their lineage are copies of one line. Those in the line's first load
    stay, since a parcel can carry the same charge twice. The others are added to the table
    `reloaded_invoice_lines`. Returns the rows that stay.
    """
    ensure_checkpoint_dir(spark)
    target_dir = target_dir or scratch_dir(spark)
    reloaded_dir = f"{target_dir}/reloaded_invoice_lines"
    landed_df = current_landed_lines(spark, source_dir, target_dir)

    lines = landed_df.withColumns(
        {name: standardize_date(name) for name in STANDARDIZED_DATE_COLUMNS}
    )
    lines = lines.withColumn(
        "_line", _row_hash(landed_df.drop(*LINEAGE_COLUMNS, MONTH_COLUMN).columns)
    )
    duplicate_keys_df = (
        lines.groupBy("_line", "_load_id")
        .agg(F.min("_extracted_at").alias("loaded_at"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("_line").orderBy("loaded_at", "_load_id")
            ),
        )
        .filter(F.col("place") > 1)
        .select("_line", "_load_id")
        .checkpoint()
    )
    join_keys = ["_line", "_load_id"]
    key_bytes = F.octet_length("_line") + F.octet_length("_load_id")
    if (duplicate_keys_df.agg(F.sum(key_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        duplicate_keys_df = F.broadcast(duplicate_keys_df)
    else:
        lines, duplicate_keys_df = salt_hot_keys(
            lines, duplicate_keys_df, *join_keys, salt="_salt"
        )
        join_keys.append("_salt")

    # Archive the duplicates first: once the table is overwritten, a restart could no longer find them.
    duplicates_df = lines.join(duplicate_keys_df, join_keys, "left_semi").drop(
        "_line", "_salt"
    )
    archived_ids_df = spark.read.schema("_row_id string").parquet(
        *list_current_folders(spark, reloaded_dir)
    )
    archive_folder = next_write_folder(spark, reloaded_dir, append=True)
    duplicates_df.join(archived_ids_df, "_row_id", "left_anti").write.parquet(
        archive_folder
    )

    deduplicated_df = lines.join(duplicate_keys_df, join_keys, "left_anti").select(
        *(f"`{name}`" for name in landed_df.columns)
    )
    deduplicated_df.write.partitionBy(MONTH_COLUMN).parquet(
        next_write_folder(spark, f"{target_dir}/landed_invoices")
    )
    compacted_df = current_landed_lines(spark, source_dir, target_dir)
    log.info(
        "Loads folded: %s",
        {
            "kept": compacted_df.count(),
            "set_aside": spark.read.parquet(archive_folder).count(),
        },
    )
    return compacted_df.select(
        "_row_id", MONTH_COLUMN, *LINE_COLUMNS, "_extracted_at", "_load_id"
    ).drop("shipment_date")


def compact_table(
    spark: SparkSession, target_dir: str, table: str = "landed_invoices"
) -> DataFrame:
    """Compact a target table's many small appends into one folder of evenly sized files.

    The data is unchanged. Partitioned tables keep their partitions, and other tables keep their row order.
    """
    table_dir = f"{target_dir}/{table}"
    partition_columns = PARTITION_COLUMNS.get(table, [])
    folders = list_current_folders(spark, table_dir)
    if not folders:
        raise ValueError(f"There is no table at {table_dir}")
    if table in KEYED_TABLES:
        raise ValueError(f"The jobs that write {table} fold its appends in themselves")

    if table == "landed_invoices":
        df = _read_landed_lines(spark, folders)
    else:
        df = spark.read.options(**MULTI_FOLDER_READ_OPTIONS).parquet(
            *folders, mergeSchema=True
        )
    if partition_columns:
        df = df.hint("rebalance", *partition_columns)
    else:
        df = df.orderBy("_metadata.file_path", "_metadata.row_index")
    output_folder = next_write_folder(spark, table_dir)
    df.write.partitionBy(*partition_columns).parquet(output_folder)
    return spark.read.schema(df.schema).parquet(output_folder)
