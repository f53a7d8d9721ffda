"""Audit reports for the landed invoice table: data profile, load history and source reconciliation.

The landed table is read from `target_dir` if one is given, and from the source directory otherwise.
"""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_ledger import AS_OF, RUN_TIME
from parcel_ledger.functions.parsing import CARRIER_PREFIX, parse_date, parse_number
from parcel_ledger.plans.invoice_loads import (
    MONTH_COLUMN,
    STANDARDIZED_DATE_COLUMNS,
    current_landed_lines,
)
from parcel_ledger.plans.invoice_quality import (
    CHECKED_COLUMNS,
    DATE_COLUMNS,
    EXCELLENT_THRESHOLD,
    FAIR_THRESHOLD,
    IDENTIFIER_COLUMNS,
    KEY_BUSINESS_COLUMNS,
)
from parcel_ledger.sources.folders import (
    CSV_OPTIONS,
    ensure_checkpoint_dir,
    export_path,
    scratch_dir,
    resolve_table_paths,
)

log = logging.getLogger(__name__)

# Source lines are matched to landed rows on these columns plus the transaction day.
LINE_KEY_COLUMNS = (
    "invoice_number",
    "tracking_number",
    "charge_description",
    "net_amount",
    "import_time",
)

# Assumed ratio of a table's CSV size to its stored size.
CSV_SIZE_FACTOR = 1.5


def invoice_profile_report(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Log a full profile of the landed table and return a one-row summary.

    The profile covers size, date ranges, identifiers, amounts, completeness and validity. Business
    columns missing from the table are reported and treated as all null.
    """
    ensure_checkpoint_dir(spark)
    stored_df = current_landed_lines(spark, source_dir, target_dir).drop(MONTH_COLUMN)
    missing_columns = [
        name for name in CHECKED_COLUMNS if name not in stored_df.columns
    ]
    landed_df = stored_df.withColumns(
        {name: F.lit(None).cast("string") for name in missing_columns}
    )

    parsed_df = landed_df.withColumns(
        {
            **{f"{name}_parsed": parse_date(name) for name in DATE_COLUMNS},
            **{
                f"{name}_parsed": parse_number(name)
                for name in ("net_amount", "invoice_amount")
            },
        }
    )
    invoice_amount = F.col("invoice_amount_parsed")
    amounts = {
        "net_amount": F.col("net_amount_parsed"),
        "invoice_amount": F.when(invoice_amount >= 0, invoice_amount),
    }
    date_ranges = [
        F.struct(
            F.min(f"{name}_parsed").alias("first"),
            F.max(f"{name}_parsed").alias("last"),
        ).alias(name)
        for name in DATE_COLUMNS
    ]
    amount_stats = [
        F.struct(
            F.sum(amount).alias("total"),
            F.avg(amount).alias("mean"),
            F.min(amount).alias("least"),
            F.max(amount).alias("greatest"),
        ).alias(name)
        for name, amount in amounts.items()
    ]
    completeness_pcts = [
        F.try_divide(100 * F.count_if(F.col(name) != ""), F.count("*")).alias(name)
        for name in KEY_BUSINESS_COLUMNS
    ]
    totals_df = parsed_df.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("invoice_date_parsed") > as_of).alias("future_rows"),
        F.count_if((F.col("invoice_amount") != "") & invoice_amount.isNull()).alias(
            "invalid_amounts"
        ),
        F.min("import_time").alias("first_import"),
        F.max("import_time").alias("last_import"),
        F.min("_extracted_at").alias("first_extraction"),
        F.max("_extracted_at").alias("last_extraction"),
        F.struct(*date_ranges).alias("dates"),
        F.struct(*amount_stats).alias("amounts"),
        F.struct(*completeness_pcts).alias("completeness"),
    ).checkpoint()

    column_name = F.col("column_name")
    is_non_empty = F.col("value") != ""
    distinct_counts = [
        F.count_if(is_non_empty & (column_name == name)).alias(name)
        for name in IDENTIFIER_COLUMNS
    ]
    cardinality = (
        landed_df.unpivot(
            [], [*IDENTIFIER_COLUMNS, "_load_id", "_row_id"], "column_name", "value"
        )
        .groupBy("column_name", "value")
        .count()
        .agg(
            F.struct(*distinct_counts).alias("identifiers"),
            F.count_if(
                is_non_empty & (column_name == "invoice_number") & (F.col("count") > 1)
            ).alias("repeated_invoices"),
            F.count_if(column_name == "_load_id").alias("loads"),
            F.count_if(column_name == "_row_id").alias("row_ids"),
        )
        .first()
    )

    report = {
        "column_count": len(stored_df.columns),
        "missing_columns": missing_columns,
    }
    report |= totals_df.first().asDict(recursive=True) | cardinality.asDict(
        recursive=True
    )
    top_values_df = (
        landed_df.select(
            F.col("invoice_currency_code").alias("currencies"),
            F.col("charge_description").alias("charges"),
        )
        .unpivot([], ["currencies", "charges"], "section", "value")
        .filter(is_non_empty)
        .groupBy("section", "value")
        .count()
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("section").orderBy(F.desc("count"), "value")
            ),
        )
        .filter(F.col("place") <= 10)
    )
    report |= {"currencies": {}, "charges": {}}
    for section, value, count, _ in sorted(
        top_values_df.collect(), key=lambda row: row.place
    ):
        report[section][value] = count
    latest_df = landed_df.select(
        "import_time", *KEY_BUSINESS_COLUMNS, "_row_id"
    ).orderBy(F.desc("import_time"), "_row_id")
    report["newest_rows"] = [row.asDict() for row in latest_df.take(5)]
    paths = resolve_table_paths(spark, "landed_invoices", source_dir, target_dir)
    files_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    report["total_bytes"] = files_df.agg(F.sum("length")).first()[0] or 0
    log.info("Landed invoice profile: %s", report)

    completeness = F.array(
        *(F.col("completeness")[name] for name in KEY_BUSINESS_COLUMNS)
    )
    completeness_sum = F.aggregate(completeness, F.lit(0.0), lambda acc, pct: acc + pct)
    return totals_df.select(
        "total_rows",
        F.lit(cardinality.identifiers.invoice_number).cast("long").alias("invoices"),
        F.lit(cardinality.repeated_invoices).cast("long").alias("repeated_invoices"),
        F.col("dates.invoice_date.first").alias("first_invoice_day"),
        F.col("dates.invoice_date.last").alias("last_invoice_day"),
        "future_rows",
        "invalid_amounts",
        "first_import",
        "last_import",
        F.lit(cardinality.loads).cast("long").alias("loads"),
        (completeness_sum / len(KEY_BUSINESS_COLUMNS)).alias("mean_completeness"),
        F.size(F.filter(completeness, lambda pct: pct >= EXCELLENT_THRESHOLD)).alias(
            "excellent_columns"
        ),
        F.size(F.filter(completeness, lambda pct: pct < FAIR_THRESHOLD)).alias(
            "poor_columns"
        ),
    )


def load_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return row counts and time ranges for each load of the landed table, and log the overall totals."""
    log.info(
        "All loads: %s", load_totals(spark, source_dir, target_dir).first().asDict()
    )
    return (
        current_landed_lines(spark, source_dir, target_dir)
        .groupBy("_load_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("_source_table").alias("source_tables"),
            F.min("_extracted_at").alias("first_extraction"),
            F.max("_extracted_at").alias("last_extraction"),
            F.min("import_time").alias("first_import"),
            F.max("import_time").alias("last_import"),
        )
    )


def load_totals(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return one row of totals across all loads. `row_ids` below `row_count` indicates duplicate row IDs."""
    return current_landed_lines(spark, source_dir, target_dir).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("_load_id").alias("loads"),
        F.count_distinct("_row_id").alias("row_ids"),
        F.count_distinct("_source_table").alias("source_tables"),
        F.min("_extracted_at").alias("first_extraction"),
        F.max("_extracted_at").alias("last_extraction"),
        F.min("import_time").alias("first_import"),
        F.max("import_time").alias("last_import"),
    )


def iso_conformity(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Check that each load's invoice and transaction dates match yyyy-MM-dd (format only, not date validity)."""
    count_exprs = [
        F.struct(
            F.count(name).alias("non_null_rows"),
            F.count_if(F.col(name).rlike(r"^\d{4}-\d{2}-\d{2}\z")).alias("iso_rows"),
        ).alias(name)
        for name in STANDARDIZED_DATE_COLUMNS
    ]
    return (
        current_landed_lines(spark, source_dir, target_dir)
        .groupBy("_load_id")
        .agg(*count_exprs)
        .unpivot("_load_id", list(STANDARDIZED_DATE_COLUMNS), "column_name", "counts")
        .select("_load_id", "column_name", "counts.*")
        .withColumn("iso_pct", F.try_divide(100 * F.col("iso_rows"), "non_null_rows"))
        .withColumn("all_conform", F.col("iso_rows") == F.col("non_null_rows"))
    )


def extract_reconcile(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compare row counts and latest import times between the source and the landed table."""
    source_df = spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
    landed_df = current_landed_lines(spark, source_dir, target_dir)
    table_stats = F.struct(
        F.count("*").alias("rows"), F.max("import_time").alias("latest")
    )
    source_rows = F.col("source.rows")
    landed_rows = F.col("landed.rows")
    return (
        source_df.agg(table_stats.alias("source"))
        .withColumn("landed", landed_df.agg(table_stats).scalar())
        .select(
            source_rows.alias("source_rows"),
            landed_rows.alias("landed_rows"),
            F.coalesce(F.try_divide(100 * landed_rows, source_rows), F.lit(0.0)).alias(
                "coverage_pct"
            ),
            F.greatest(source_rows - landed_rows, F.lit(0)).alias("missing_rows"),
            F.col("source.latest").alias("source_latest"),
            F.col("landed.latest").alias("landed_latest"),
            F.col("source.latest")
            .eqNullSafe(F.col("landed.latest"))
            .alias("up_to_date"),
        )
    )


def extract_gap_diagnosis(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count matched, pending and lost source lines, and surplus landed rows, per transaction day.

    Lines with the same key are matched one-to-one. An unmatched source line is pending if it is at or
    after the watermark, and lost if only a full reload can recover it. Both sides are counted in a
    single aggregation rather than joined, to avoid fan-out on duplicate keys.
    """
    source_df = spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
    landed_df = current_landed_lines(spark, source_dir, target_dir)
    watermark = landed_df.agg(F.max("import_time")).first()[0]
    is_pending = (
        F.col("import_time") >= watermark.isoformat()
        if watermark
        else F.col("import_time").isNotNull()
    )

    transaction_day = parse_date("transaction_date").alias("transaction_day")
    key_counts_df = (
        source_df.select(
            *LINE_KEY_COLUMNS, transaction_day, F.lit(True).alias("is_source")
        )
        .unionByName(
            landed_df.select(
                *LINE_KEY_COLUMNS, transaction_day, F.lit(False).alias("is_source")
            )
        )
        .groupBy(*LINE_KEY_COLUMNS, "transaction_day")
        .agg(
            F.count_if("is_source").alias("in_source"),
            F.count_if(~F.col("is_source")).alias("in_landed"),
        )
    )
    matched_count = F.least("in_source", "in_landed")
    unmatched_count = F.col("in_source") - matched_count
    return key_counts_df.groupBy("transaction_day").agg(
        F.sum("in_source").alias("source_lines"),
        F.sum("in_landed").alias("landed_lines"),
        F.sum(matched_count).alias("matched_lines"),
        F.sum(F.when(is_pending, unmatched_count).otherwise(0)).alias("pending_lines"),
        F.sum(F.when(is_pending, 0).otherwise(unmatched_count)).alias("lost_lines"),
        F.sum(F.col("in_landed") - matched_count).alias("surplus_lines"),
    )


def window_advice(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    start_days: int = 89,
    end_days: int = 30,
) -> DataFrame:
    """Diagnose an empty filter result: report the source and landed date ranges and suggest a window covering each."""
    source_df = spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
    landed_df = current_landed_lines(spark, source_dir, target_dir)
    window_start = as_of - timedelta(start_days)
    window_end = as_of - timedelta(end_days)

    has_carrier_prefix = F.col("tracking_number").startswith(CARRIER_PREFIX)
    carrier_columns = [
        F.when(has_carrier_prefix, F.col("tracking_number")).alias("number"),
        F.when(has_carrier_prefix, parse_date("transaction_date")).alias("day"),
    ]
    min_day, max_day = F.min("day"), F.max("day")
    agg_exprs = [
        F.count("*").alias("total_rows"),
        F.count_distinct("number").alias("carrier_numbers"),
        min_day.alias("min_day"),
        max_day.alias("max_day"),
        F.datediff(F.lit(as_of), min_day).alias("suggested_start_days"),
        F.datediff(F.lit(as_of), max_day).alias("suggested_end_days"),
        F.count_if(F.col("day").between(window_start, window_end)).alias(
            "rows_in_window"
        ),
        F.coalesce(
            (min_day <= window_end) & (max_day >= window_start), F.lit(False)
        ).alias("has_overlap"),
    ]
    source_stats_df = source_df.select(carrier_columns).agg(
        F.lit("source").alias("store_name"), *agg_exprs
    )
    landed_stats_df = landed_df.select(carrier_columns).agg(
        F.lit("landed").alias("store_name"), *agg_exprs
    )
    return source_stats_df.unionByName(landed_stats_df)


def import_slices(
    spark: SparkSession, source_dir: str, seconds: int = 3600
) -> DataFrame:
    """Count lines and invoices per import-time slice, starting at the first import, to size sliced extractions."""
    lines_df = spark.read.parquet(f"{source_dir}/invoice_lines.parquet").filter(
        F.col("import_time").isNotNull()
    )
    first_import = lines_df.agg(F.min("import_time").cast("string")).first()[0]
    origin = F.lit(first_import).cast("timestamp_ntz")
    slice_no = F.col("slice_no")
    return (
        lines_df.groupBy(
            F.floor((F.col("import_time") - origin).cast("long") / seconds).alias(
                "slice_no"
            )
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(F.nullif("invoice_number", F.lit(""))).alias("invoices"),
        )
        .select(
            slice_no,
            (origin + F.make_dt_interval(secs=slice_no * seconds)).alias("slice_start"),
            (origin + F.make_dt_interval(secs=(slice_no + 1) * seconds)).alias(
                "slice_end"
            ),
            "line_count",
            "invoices",
        )
    )


def storage_report(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the row count, file count, total bytes and estimated CSV size of the source and landed tables.

    Also exports each file's row count, size and modification time to CSV. No data columns are read.
    """
    ensure_checkpoint_dir(spark)
    target_dir = target_dir or scratch_dir(spark)
    source_df = spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
    landed_paths = resolve_table_paths(spark, "landed_invoices", source_dir, target_dir)
    landed_df = spark.read.schema("_row_id string").parquet(
        *landed_paths, recursiveFileLookup=True
    )

    metadata_columns = [
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    ]
    files_df = (
        source_df.select(F.lit("invoice_lines").alias("table_name"), *metadata_columns)
        .unionByName(
            landed_df.select(
                F.lit("landed_invoices").alias("table_name"), *metadata_columns
            )
        )
        .groupBy("table_name", "file_path", "file_size", "file_modification_time")
        .agg(F.count("*").alias("row_count"))
        .checkpoint()
    )
    csv_path = export_path(spark, target_dir, "stored_files", run_time)
    files_df.write.options(**CSV_OPTIONS).csv(csv_path)
    log.info("Stored files listed: %s", {"export": csv_path})

    totals_df = files_df.groupBy("table_name").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
    )
    return (
        spark.range(0, 1, 1, 1)
        .select(
            F.explode(F.lit(["invoice_lines", "landed_invoices"])).alias("table_name")
        )
        .join(totals_df, "table_name", "left")
        .withColumn("bytes_per_row", F.try_divide("total_bytes", "row_count"))
        .withColumn("csv_estimate_mb", F.col("total_bytes") * CSV_SIZE_FACTOR / 2**20)
        .fillna(0)
    )
