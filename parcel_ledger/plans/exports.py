"""Source table copies and CSV exports for consumers outside Spark.

Each export is a directory named after the export, with one part file per task so that it can be
written and read in parallel. Passwords are never exported: the password column is replaced with a
`has_password` flag.
"""

import logging
import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, MapType, StringType, StructType

from parcel_ledger import RUN_TIME
from parcel_ledger.functions.times import to_micros
from parcel_ledger.operators.balancing import MAX_TOP_K, add_row_numbers, salt_hot_keys
from parcel_ledger.operators.ranges import range_partition_and_sort
from parcel_ledger.plans.invoice_loads import WRITE_MODES
from parcel_ledger.sources.folders import (
    CSV_OPTIONS,
    list_current_folders,
    ensure_checkpoint_dir,
    export_path,
    glob_paths,
    next_write_folder,
    scratch_dir,
)

log = logging.getLogger(__name__)

PASSWORD_COLUMN = "carrier_password"

# Extracts are sorted by the first column whose name contains one of these keywords.
KEY_COLUMN_KEYWORDS = ("id", "key", "number")

# Secondary sort columns for invoice lines with the same import time.
TIE_BREAKERS = (
    "invoice_number",
    "tracking_number",
    "charge_description",
    "net_amount",
    "transaction_date",
)

RANGE_COLUMNS = (
    "account_number",
    "invoice_number",
    "tracking_number",
    "invoice_date",
    "transaction_date",
    "shipment_date",
    "net_amount",
)

# Spark part file names use a five-digit task number and a three-digit per-task file counter. The
# names only sort in row order as long as neither number exceeds its width.
MAX_TASKS = 99_999
PAGES_PER_TASK = 10
MAX_PAGES = 500 * MAX_TASKS

# A source with this prefix refers to a database in the Spark catalog instead of a directory.
CATALOG_PREFIX = "catalog:"


def _list_table_names(spark: SparkSession, source: str) -> list[str]:
    if source.startswith(CATALOG_PREFIX):
        tables = spark.catalog.listTables(source.removeprefix(CATALOG_PREFIX))
        return sorted(table.name for table in tables if not table.isTemporary)
    return sorted(
        entry.name.removesuffix(".parquet")
        for entry in glob_paths(spark, f"{source}/*.parquet")
    )


def _read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table, replacing the password column, if present, with a `has_password` flag."""
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(
            f"{source.removeprefix(CATALOG_PREFIX)}.`{name.replace('`', '``')}`"
        )
    else:
        df = spark.read.parquet(f"{source}/{name}.parquet")
    if PASSWORD_COLUMN in map(str.lower, df.columns):
        return df.withColumn("has_password", F.col(PASSWORD_COLUMN).isNotNull()).drop(
            PASSWORD_COLUMN
        )
    return df


def login_table_replicate(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Replace the local copy of the login table and export it as CSV, without passwords."""
    target_dir = target_dir or scratch_dir(spark)
    write_metrics = Observation()
    logins = (
        spark.read.parquet(f"{source_dir}/account_logins.parquet")
        .withColumn("has_password", F.col(PASSWORD_COLUMN).isNotNull())
        .drop(PASSWORD_COLUMN)
        .observe(write_metrics, F.count("*").alias("row_count"))
    )
    output_dir = next_write_folder(spark, f"{target_dir}/account_logins")
    logins.write.parquet(output_dir)
    replica_df = spark.read.schema(logins.schema).parquet(output_dir)

    export_dir = None
    if write_metrics.get["row_count"]:
        export_dir = export_path(spark, target_dir, "account_logins", run_time)
        replica_df.write.options(**CSV_OPTIONS).csv(export_dir)
    log.info(
        "Logins replicated: %s",
        {**write_metrics.get, "columns": replica_df.columns, "export": export_dir},
    )
    return replica_df


def named_table_extract(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    table: str = "api_records",
    limit: int | None = None,
    mode: str = "replace",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Extract a source table in key order to a target table and a CSV export, and return the target table.

    Rows are numbered in `row_no`. A `limit` of None or 0 extracts all rows. Depending on `mode`, the
    rows overwrite the target table, are appended to it, or are upserted by key.
    Pass `catalog:NAME` as `source_dir` to read the tables and views of that Spark catalog database.
    """
    if mode not in WRITE_MODES:
        raise ValueError(
            f"The mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
        )
    available = _list_table_names(spark, source_dir)
    if table not in available:
        raise ValueError(
            f"There is no table {table!r}; the source has: {', '.join(available) or 'no tables'}"
        )
    ensure_checkpoint_dir(spark)
    target_dir = target_dir or scratch_dir(spark)
    table_dir = f"{target_dir}/extracts/{table}"

    df = _read_table(spark, source_dir, table)
    key_field = next(
        (
            f
            for f in df.schema
            if any(kw in f.name.lower() for kw in KEY_COLUMN_KEYWORDS)
        ),
        df.schema[0],
    )
    key_col = F.col(f"`{key_field.name}`")
    sort_order = [key_col.asc_nulls_last()]

    if limit and isinstance(key_field.dataType, (IntegralType, StringType)):
        # Find the cutoff key by reading only the key column, then use it to prune the full-width scan.
        cutoff = (
            add_row_numbers(df.select(key_col), sort_order, "_place", limit)
            .filter(F.col("_place") == limit)
            .first()
        )
        if cutoff and cutoff[0] is not None:
            df = df.filter(key_col <= cutoff[0])
    extracted_df = add_row_numbers(df, sort_order, "row_no", limit or None)
    if limit:
        # Ties at the limit are nondeterministic, so checkpoint to give the table and the export the same rows.
        extracted_df = extracted_df.checkpoint()

    existing_paths = list_current_folders(spark, table_dir)
    output_dir = next_write_folder(spark, table_dir, append=mode == "append")
    if mode == "merge" and existing_paths:
        existing_df = spark.read.parquet(*existing_paths, mergeSchema=True).withColumn(
            "_key", key_col
        )
        existing_df, upsert_keys = salt_hot_keys(
            existing_df,
            extracted_df.select(key_col.alias("_key")).distinct(),
            "_key",
            salt="_salt",
        )
        unchanged_df = existing_df.join(
            upsert_keys, ["_key", "_salt"], "left_anti"
        ).drop("_key", "_salt")
        unchanged_df.unionByName(extracted_df, allowMissingColumns=True).write.parquet(
            output_dir
        )
    else:
        extracted_df.write.parquet(output_dir)

    export_dir = None
    if not extracted_df.isEmpty():
        export_dir = export_path(spark, target_dir, table, run_time)
        nested_columns = [
            f.name
            for f in df.schema
            if isinstance(f.dataType, (ArrayType, MapType, StructType))
        ]
        csv_df = extracted_df.withColumns(
            {name: F.to_json(f"`{name}`") for name in nested_columns}
        )
        csv_df.write.options(**CSV_OPTIONS).csv(export_dir)
    log.info(
        "Table extracted: %s",
        {
            "table": table,
            "order_column": key_field.name,
            "folder": output_dir,
            "export": export_dir,
        },
    )
    return spark.read.parquet(*list_current_folders(spark, table_dir), mergeSchema=True)


def first_api_records(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Extract the 1,000 API records with the lowest IDs as a sample of the API data."""
    return named_table_extract(
        spark, source_dir, target_dir, table="api_records", limit=1000
    )


def multi_table_copy(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    tables: Sequence[str] = (
        "shop_orders",
        "sensor_readings",
        "tracker_batches",
        "retired_accounts",
    ),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Copy the requested source tables with lineage columns, skipping those that don't exist.

    If `tables` is empty, all source tables are copied. Returns one summary row per requested table, with
    counts computed from the written copy. `source_dir` may be `catalog:NAME`, as in `named_table_extract`.
    """
    target_dir = target_dir or scratch_dir(spark)
    available = _list_table_names(spark, source_dir)
    requested = list(dict.fromkeys(tables or available))
    to_copy = [name for name in requested if name in available]
    skipped = [name for name in requested if name not in available]

    summary = spark.range(1).select(
        F.explode(F.lit(skipped).cast("array<string>")).alias("table_name"),
        F.lit(False).alias("copied"),
        F.lit(None).cast("long").alias("row_count"),
        F.lit(None).cast("long").alias("distinct_keys"),
        F.lit(None).cast("int").alias("column_count"),
    )
    for name in to_copy:
        source_df = _read_table(spark, source_dir, name).withColumns(
            {
                "_extracted_at": F.lit(run_time.isoformat()).cast("timestamp_ntz"),
                "_source_table": F.lit(name),
            }
        )
        output_dir = next_write_folder(spark, f"{target_dir}/copies/{name}")
        source_df.write.parquet(output_dir)

        copied_df = spark.read.schema(source_df.schema).parquet(output_dir)
        table_stats = copied_df.agg(
            F.lit(name).alias("table_name"),
            F.lit(True).alias("copied"),
            F.count("*").alias("row_count"),
            F.count_distinct(f"`{copied_df.columns[0]}`").alias("distinct_keys"),
            F.lit(len(copied_df.columns)).alias("column_count"),
        )
        summary = summary.unionByName(table_stats)
    log.info("Tables copied: %s", {"copied": to_copy, "skipped": skipped})
    return summary


def _get_latest_lines(
    lines: DataFrame, limit: int, tie_breakers: Sequence[str] = TIE_BREAKERS
) -> DataFrame:
    """Return the `limit` most recently imported lines, numbered in `row_no`, regardless of input order.

    For a large limit, lines are first counted per import hour so that only the required hours are
    shuffled and sorted. The unpartitioned running sum stays small because it has one row per hour.
    """
    if limit > MAX_TOP_K:
        cutoff_hour = (
            lines.groupBy(F.window("import_time", "1 hour")["start"].alias("hour"))
            .count()
            .withColumn(
                "lines_since", F.sum("count").over(Window.orderBy(F.desc("hour")))
            )
            .filter(F.col("lines_since") >= limit)
            .agg(F.max("hour").cast("string"))
            .first()[0]
        )
        if cutoff_hour is not None:
            lines = lines.filter(F.col("import_time") >= cutoff_hour)
    sort_order = [
        F.desc_nulls_last("import_time"),
        *(F.asc_nulls_last(f"`{name}`") for name in tie_breakers),
    ]
    return add_row_numbers(lines, sort_order, "row_no", limit)


def _export_pages(
    lines: DataFrame,
    target_dir: str,
    page_size: int,
    max_pages: int | None,
    run_time: datetime,
) -> DataFrame:
    """Write the lines as CSV pages, newest import first, and read them back. Empty input writes nothing."""
    spark = lines.sparkSession
    reader = spark.read.schema(lines.schema).options(**CSV_OPTIONS, multiLine=True)
    row_count = min(lines.count(), page_size * (max_pages or math.inf))
    if not row_count:
        log.warning("The invoice table is empty, so nothing was exported")
        return reader.csv([])

    num_pages = math.ceil(row_count / page_size)
    if num_pages > MAX_PAGES:
        raise ValueError(
            f"The names of more than {MAX_PAGES:,} pages would not sort; choose a larger page size"
        )
    # Parallelize small exports too, as long as each core gets about a quarter of a page or more.
    min_tasks = min(
        math.ceil(4 * row_count / page_size), spark.sparkContext.defaultParallelism
    )
    num_tasks = min(max(math.ceil(num_pages / PAGES_PER_TASK), min_tasks), MAX_TASKS)
    if max_pages:
        sorted_df = (
            _get_latest_lines(lines, row_count)
            .repartitionById(
                num_tasks,
                F.floor(
                    F.floor((F.col("row_no") - 1) / page_size) * num_tasks / num_pages
                ).cast("int"),
            )
            .sortWithinPartitions("row_no")
            .drop("row_no")
        )
    else:
        sorted_df = range_partition_and_sort(
            lines, -to_micros(F.col("import_time")), num_tasks, TIE_BREAKERS
        )
    export_dir = export_path(spark, target_dir, "invoice_lines", run_time)
    sorted_df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", page_size).csv(
        export_dir
    )

    total_bytes = (
        spark.read.format("binaryFile").load(export_dir).agg(F.sum("length")).first()[0]
    )
    log.info(
        "Invoice table exported: %s",
        {"export": export_dir, "row_count": row_count, "total_bytes": total_bytes},
    )
    return reader.csv(export_dir)


def invoice_csv_export(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    page_size: int = 100_000,
    max_pages: int | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export the full invoice table as CSV pages, newest import first.

    Each file has at most `page_size` rows, and file names sort in row order. If `max_pages` is set,
    at most that many full pages are written. Returns the lines as read back from the files.
    """
    lines = spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
    return _export_pages(
        lines, target_dir or scratch_dir(spark), page_size, max_pages, run_time
    ).select(
        "invoice_number",
        "account_number",
        "tracking_number",
        "transaction_date",
        "charge_description",
        "net_amount",
        "receiver_company_name",
        "package_reference",
        "import_time",
    )


def invoice_export_manifest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    page_size: int = 100_000,
    max_pages: int | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export the invoice table as CSV pages, with a manifest for validating pages and looking them up by time.

    The manifest has one row per page, computed from the written file: file name, row count, size in bytes
    and import time range. It is exported as CSV alongside the pages.
    """
    target_dir = target_dir or scratch_dir(spark)
    lines = spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
    page_stats = (
        _export_pages(lines, target_dir, page_size, max_pages, run_time)
        .groupBy(
            "_metadata.file_name", F.col("_metadata.file_size").alias("file_bytes")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.max("import_time").alias("newest_import"),
            F.min("import_time").alias("oldest_import"),
            F.count_if(F.col("import_time").isNull()).alias("rows_without_time"),
        )
    )
    manifest = add_row_numbers(page_stats, ["file_name"], "page_no").select(
        "page_no", *page_stats.columns
    )
    if not manifest.isEmpty():
        manifest.write.options(**CSV_OPTIONS).csv(
            export_path(spark, target_dir, "invoice_manifest", run_time)
        )
    return manifest


def newest_invoice_lines(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    sample_size: int = 100_000,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export the most recently imported lines with all columns, and return their row numbers and sort columns."""
    target_dir = target_dir or scratch_dir(spark)
    sample = _get_latest_lines(
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet"), sample_size
    )
    export_dir = export_path(spark, target_dir, "invoice_sample", run_time)
    sample.write.options(**CSV_OPTIONS).csv(export_dir)
    log.info("Newest lines exported: %s", {"export": export_dir})
    return sample.select(F.col("row_no").cast("int"), "import_time", *TIE_BREAKERS)


def invoice_page(
    spark: SparkSession, source_dir: str, page_no: int = 2, page_size: int = 1000
) -> DataFrame:
    """Return one page of invoice lines with all columns, newest import first. `page_no` is 1-based.

    All sortable columns are used as tie-breakers, so no line is repeated or skipped across pages.
    """
    lines = spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
    extra_sort_columns = [
        name
        for name, dtype in lines.dtypes
        if name not in TIE_BREAKERS and "map<" not in dtype
    ]
    latest_lines = _get_latest_lines(
        lines, page_no * page_size, [*TIE_BREAKERS, *extra_sort_columns]
    )
    return latest_lines.filter(F.col("row_no") > (page_no - 1) * page_size)


def text_range_extract(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    low: str = "2025-08-01",
    high: str = "2025-08-31",
    columns: Sequence[str] = RANGE_COLUMNS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export the lines whose raw transaction date is between `low` and `high` inclusive, compared as strings.

    Dates are not parsed, so the filter is pushed down to the scan and month-first dates are excluded.
    If `columns` is empty, all columns are exported.
    """
    target_dir = target_dir or scratch_dir(spark)
    lines = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("transaction_date").between(low, high))
        .select(*(columns or ["*"]))
    )
    export_dir = export_path(spark, target_dir, "invoice_range", run_time)
    lines.write.options(**CSV_OPTIONS).csv(export_dir)
    log.info("Date range exported: %s", {"export": export_dir})
    return lines
