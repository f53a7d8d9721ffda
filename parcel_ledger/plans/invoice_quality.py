"""Data quality reports on the source invoice lines: completeness, validity, date formats and date window counts.

Multi-column reports scan the table once. They either aggregate all columns together and unpivot the
single result row, or unpivot first and count by distinct value, so that each value is parsed only once.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_ledger import AS_OF
from parcel_ledger.functions.parsing import CARRIER_PREFIX, parse_date, parse_number
from parcel_ledger.operators.balancing import add_row_numbers
from parcel_ledger.sources.folders import ensure_checkpoint_dir

log = logging.getLogger(__name__)

IDENTIFIER_COLUMNS = (
    "invoice_number",
    "tracking_number",
    "account_number",
    "sender_company_name",
    "receiver_company_name",
)
DATE_COLUMNS = ("invoice_date", "transaction_date", "shipment_date")
KEY_BUSINESS_COLUMNS = (
    "invoice_number",
    "invoice_date",
    "invoice_amount",
    "invoice_currency_code",
    "tracking_number",
    "sender_company_name",
    "receiver_company_name",
    "charge_description",
    "net_amount",
)
CHECKED_COLUMNS = (
    *KEY_BUSINESS_COLUMNS,
    "transaction_date",
    "shipment_date",
    "account_number",
)

# Minimum completeness percentage for each quality band.
EXCELLENT_THRESHOLD = 95
GOOD_THRESHOLD = 80
FAIR_THRESHOLD = 50

# Date windows used by the jobs, as (start, end) days before the run date.
JOB_WINDOWS = ((89, 88), (89, 79), (89, 50), (89, 30), (89, 1))
RECENT_DAYS = 20

# HyperLogLog sketches of 2**14 registers: 8 KB each, with a standard error below 1%.
SKETCH_BITS = 14


def identifier_cardinality(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = IDENTIFIER_COLUMNS
) -> DataFrame:
    """Return the exact distinct count of each identifier column, ignoring nulls and empty strings."""
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .unpivot([], list(columns), "column_name", "value")
        .filter(F.col("value") != "")
        .distinct()
        .agg(
            *(F.count_if(F.col("column_name") == name).alias(name) for name in columns)
        )
        .unpivot([], list(columns), "column_name", "distinct_values")
    )


def approx_identifier_cardinality(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = IDENTIFIER_COLUMNS
) -> DataFrame:
    """Estimate distinct identifier counts for tables too large to count exactly. Only HLL sketches are shuffled."""
    identifiers_df = spark.read.parquet(f"{source_dir}/invoice_lines.parquet").select(
        *(F.nullif(name, F.lit("")).alias(name) for name in columns)
    )
    metrics = [
        F.struct(
            F.count(name).alias("filled_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(name, SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        ).alias(name)
        for name in columns
    ]
    return (
        identifiers_df.agg(*metrics)
        .unpivot([], list(columns), "column_name", "figures")
        .select("column_name", "figures.*")
    )


def column_completeness(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = CHECKED_COLUMNS
) -> DataFrame:
    """Return the completeness and quality band of each business column. Nulls and empty strings count as missing."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null"),
            F.count_if(F.col(name) == "").alias("empty"),
        )
        for name in columns
    ]
    total_rows = F.col("total_rows")
    non_null_count = F.col("non_null")
    empty_count = F.col("empty")
    valid_count = non_null_count - empty_count
    completeness_pct = F.try_divide(100 * valid_count, total_rows)
    quality_band = (
        F.when(completeness_pct >= EXCELLENT_THRESHOLD, "Excellent")
        .when(completeness_pct >= GOOD_THRESHOLD, "Good")
        .when(completeness_pct >= FAIR_THRESHOLD, "Fair")
        .when(completeness_pct.isNotNull(), "Poor")
    )
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .agg(F.count("*").alias("total_rows"), F.array(*counts).alias("counts"))
        .select("total_rows", F.inline("counts"))
        .select(
            "column_name",
            valid_count.alias("valid_count"),
            (total_rows - non_null_count).alias("null_count"),
            empty_count.alias("empty_count"),
            (total_rows - valid_count).alias("missing_count"),
            completeness_pct.alias("completeness_pct"),
            quality_band.alias("quality_band"),
        )
    )


def completeness_summary(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = CHECKED_COLUMNS
) -> DataFrame:
    """Return the mean completeness of the business columns, and how many are rated Excellent and Poor."""
    return column_completeness(spark, source_dir, columns).agg(
        F.avg("completeness_pct").alias("mean_completeness"),
        F.count_if(F.col("quality_band") == "Excellent")
        .cast("int")
        .alias("excellent_columns"),
        F.count_if(F.col("quality_band") == "Poor").cast("int").alias("poor_columns"),
    )


def invoice_validation(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count rows and distinct values with a duplicate invoice number, an unparsable amount or a future invoice date."""
    value_counts_df = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .unpivot(
            [],
            ["invoice_number", "invoice_amount", "invoice_date"],
            "column_name",
            "value",
        )
        .filter(F.col("value") != "")
        .groupBy("column_name", "value")
        .count()
    )
    column = F.col("column_name")
    checks = {
        "duplicate_invoice_number": (column == "invoice_number") & (F.col("count") > 1),
        "invalid_invoice_amount": (column == "invoice_amount")
        & parse_number("value").isNull(),
        "future_invoice_date": (column == "invoice_date")
        & (parse_date("value") > as_of),
    }
    failures = [
        F.struct(
            F.coalesce(F.sum(F.when(is_invalid, F.col("count"))), F.lit(0)).alias(
                "failing_rows"
            ),
            F.count_if(is_invalid).alias("failing_values"),
        ).alias(name)
        for name, is_invalid in checks.items()
    ]
    return (
        value_counts_df.agg(*failures)
        .unpivot([], list(checks), "check_name", "failures")
        .select("check_name", "failures.*")
    )


def transaction_date_survey(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each raw transaction date string with its line count and parsed date, to help choose a window."""
    value_counts_df = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("transaction_date") != "")
        .groupBy("transaction_date")
        .agg(F.count("*").alias("line_count"))
    )
    ranked_dates_df = (
        add_row_numbers(value_counts_df, [F.desc("transaction_date")], "text_rank")
        .withColumn("parsed_day", parse_date("transaction_date"))
        .withColumn("days_ago", F.datediff(F.lit(as_of), "parsed_day"))
    )

    line_count = F.col("line_count")
    days_ago = F.col("days_ago")
    top_values = F.when(
        F.col("text_rank") <= 20, F.struct("transaction_date", "line_count")
    )
    report_df = ranked_dates_df.agg(
        F.min("transaction_date").alias("smallest_text"),
        F.max("transaction_date").alias("greatest_text"),
        F.count("*").alias("distinct_texts"),
        F.sum(line_count).alias("row_count"),
        F.sum(F.when(days_ago.between(79, 89), line_count)).alias(
            "rows_89_to_79_days_back"
        ),
        F.sum(F.when(days_ago.between(1, 89), line_count)).alias(
            "rows_89_to_1_days_back"
        ),
        F.sort_array(F.collect_list(top_values), asc=False).alias("greatest_texts"),
    )
    log.info(
        "Transaction dates: %s", report_df.fillna(0).first().asDict(recursive=True)
    )
    return ranked_dates_df


def date_column_stats(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Return the range, distinct count and parse rate of each date column, for both raw strings and parsed dates."""
    # A zero-count row per column keeps it in the report even when the table is empty.
    zero_counts_df = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    value_counts_df = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .unionByName(zero_counts_df, allowMissingColumns=True)
        .withColumns({"text": F.nullif("value", F.lit("")), "day": parse_date("value")})
    )
    total_rows = F.sum("count")
    parsable_rows = F.sum(F.when(F.col("day").isNotNull(), F.col("count")).otherwise(0))
    return value_counts_df.groupBy("column_name").agg(
        total_rows.alias("total_rows"),
        F.sum(F.when(F.col("text").isNotNull(), F.col("count")).otherwise(0)).alias(
            "filled_rows"
        ),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
        F.count("text").alias("distinct_texts"),
        parsable_rows.alias("parsable_rows"),
        (total_rows - parsable_rows).alias("unparsable_rows"),
        F.try_divide(100 * parsable_rows, total_rows).alias("parse_pct"),
        F.min("day").alias("min_day"),
        F.max("day").alias("max_day"),
        F.count_distinct("day").alias("distinct_days"),
    )


def date_format_profile(
    spark: SparkSession,
    source_dir: str,
    column: str = "transaction_date",
    examples: int = 5,
) -> DataFrame:
    """Profile a date column by inferred format: total and parsable line counts, and the smallest values as examples."""
    text = F.col("text")
    first_slash = F.instr("text", "/")
    format_class = (
        F.when(text == "", "Empty String")
        .when(first_slash == 2, "M/D/YYYY or M/DD/YYYY")
        .when(first_slash > 0, "MM/D/YYYY or MM/DD/YYYY")
        .when(text.contains("-"), "YYYY-MM-DD")
        .otherwise("Unknown Format")
    )
    ensure_checkpoint_dir(spark)
    value_counts_df = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .groupBy(F.trim(F.coalesce(column, F.lit(""))).alias("text"))
        .count()
        .withColumn("format_class", format_class)
        .checkpoint()
    )
    format_counts_df = value_counts_df.groupBy("format_class").agg(
        F.sum("count").alias("line_count"),
        F.sum(
            F.when(parse_date("text").isNotNull(), F.col("count")).otherwise(0)
        ).alias("parsable_count"),
    )
    # Spark applies the `row_number` filter in each task before the shuffle, so even a large class shuffles few rows.
    examples_df = (
        value_counts_df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("format_class").orderBy("text")),
        )
        .filter(F.col("place") <= examples)
        .groupBy("format_class")
        .agg(F.sort_array(F.collect_list("text")).alias("examples"))
    )
    return format_counts_df.join(examples_df, "format_class")


def window_counts(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count lines, distinct tracking numbers and distinct carrier numbers in each date window used by the jobs.

    The windows overlap, so they share one shuffle that computes a line count per window for each tracking number.
    """
    days_ago = F.col("days_ago")
    windows = {
        f"{start}-{end}": days_ago.between(end, start) for start, end in JOB_WINDOWS
    }
    windows |= {f"last-{RECENT_DAYS}": days_ago <= RECENT_DAYS, "all": F.lit(True)}
    tracking_counts_df = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .withColumn(
            "days_ago", F.datediff(F.lit(as_of), parse_date("transaction_date"))
        )
        .groupBy("tracking_number")
        .agg(
            *(F.count_if(in_window).alias(name) for name, in_window in windows.items())
        )
    )
    has_tracking_number = F.trim("tracking_number") != ""
    has_carrier_prefix = F.col("tracking_number").startswith(CARRIER_PREFIX)
    counts = [
        F.struct(
            F.coalesce(F.sum(name), F.lit(0)).alias("line_count"),
            F.count_if(has_tracking_number & (F.col(name) > 0)).alias(
                "tracking_numbers"
            ),
            F.count_if(has_carrier_prefix & (F.col(name) > 0)).alias("carrier_numbers"),
        ).alias(name)
        for name in windows
    ]
    return (
        tracking_counts_df.agg(*counts)
        .unpivot([], list(windows), "window_name", "counts")
        .select("window_name", "counts.*")
    )


def approx_window_candidates(
    spark: SparkSession, source_dir: str, start_days: int = 89, end_days: int = 79
) -> DataFrame:
    """Estimate the distinct carrier numbers in the window of every possible run date, to plan tracking API calls.

    One HLL sketch is built per day, and the sketches, rather than the lines, are unioned for each window.
    """
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("tracking_number").startswith(CARRIER_PREFIX))
        .groupBy(parse_date("transaction_date").alias("day"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("tracking_number", SKETCH_BITS).alias("numbers"),
        )
        .withColumn(
            "run_date",
            F.explode(
                F.sequence(F.date_add("day", end_days), F.date_add("day", start_days))
            ),
        )
        .groupBy("run_date")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("numbers")).alias("numbers_estimate"),
        )
    )
