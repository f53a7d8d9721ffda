"""Lookups and reports on the invoice table: shipment volume and charges by account, sender and destination.

Duplicate rows are counted, strings are grouped without trimming or case normalization, and currencies
are not converted. Top-N reports rank after the limit, so their unpartitioned windows process few rows.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_ledger import AS_OF
from parcel_ledger.functions.parsing import (
    CARRIER_PREFIX,
    is_date_between,
    parse_date,
    parse_number,
    standardize_date,
)


def standardize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each invoice line's dates in raw and yyyy-MM-dd format. Unparseable values are left unchanged."""
    return spark.read.parquet(f"{source_dir}/invoice_lines.parquet").select(
        "invoice_number",
        "tracking_number",
        "invoice_date",
        "transaction_date",
        "shipment_date",
        standardize_date("invoice_date").alias("invoice_date_std"),
        standardize_date("transaction_date").alias("transaction_date_std"),
        standardize_date("shipment_date").alias("shipment_date_std"),
        parse_date("transaction_date").alias("transaction_day"),
    )


def recent_lines(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF, days: int = 7
) -> DataFrame:
    """Return lines from the last `days` days, including future-dated ones, with a standardized invoice date."""
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(parse_date("transaction_date") >= as_of - timedelta(days))
        .select(
            "tracking_number",
            "invoice_date",
            "shipment_date",
            "transaction_date",
            parse_date("invoice_date")
            .cast("string")
            .alias("standardized_invoice_date"),
        )
    )


def candidate_pairs(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    start_days: int = 89,
    end_days: int = 60,
) -> DataFrame:
    """Return the distinct (carrier tracking number, account) pairs billed in a date window.

    The default window covers the shipments to be tracked in the coming month.
    """
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("tracking_number").startswith(CARRIER_PREFIX))
        .filter(
            is_date_between(
                "transaction_date",
                as_of - timedelta(start_days),
                as_of - timedelta(end_days),
            )
        )
        .select("tracking_number", "account_number")
        .distinct()
    )


def window_exclusions(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    start_days: int = 89,
    end_days: int = 70,
) -> DataFrame:
    """Return the carrier invoice lines excluded by a date window, with the exclusion reason."""
    in_window = is_date_between(
        "transaction_date", as_of - timedelta(start_days), as_of - timedelta(end_days)
    )
    raw_date = F.col("transaction_date")
    reason = (
        F.when(raw_date.isNull(), "NULL value")
        .when(raw_date == "", "Empty string")
        .otherwise("Outside date range")
    )
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(
            F.col("tracking_number").startswith(CARRIER_PREFIX)
            & ~F.coalesce(in_window, F.lit(False))
        )
        .select("tracking_number", "transaction_date", reason.alias("reason"))
    )


def tracking_lookup(
    spark: SparkSession, source_dir: str, tracking_number: str = "1Z0000000000000000"
) -> DataFrame:
    """Return all invoice lines for a tracking number, ranked by shipment date descending.

    The default is a placeholder number billed to many accounts, so its row count is unbounded.
    The distinct dates have low cardinality, so they are ranked and broadcast instead of the lines.
    """
    matching_lines = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("tracking_number") == tracking_number)
        .select(
            "invoice_number",
            "account_number",
            "transaction_date",
            "shipment_date",
            "charge_description",
            "net_amount",
            "import_time",
            parse_date("shipment_date").alias("shipment_day"),
        )
    )
    day_ranks = (
        matching_lines.select(F.col("shipment_day").alias("day"))
        .distinct()
        .withColumn(
            "recency_rank",
            F.row_number().over(Window.orderBy(F.desc_nulls_last("day"))),
        )
    )
    return matching_lines.join(
        F.broadcast(day_ranks), F.col("shipment_day").eqNullSafe(F.col("day"))
    ).drop("day")


def tracking_list(
    spark: SparkSession,
    source_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the distinct (date, invoice) pair count and date range per tracking number, across all carriers.

    `first_day` and `last_day` are optional inclusive bounds on the transaction date.
    """
    lines = spark.read.parquet(f"{source_dir}/invoice_lines.parquet").filter(
        F.trim("tracking_number") != ""
    )
    if first_day:
        lines = lines.filter(parse_date("transaction_date") >= first_day)
    if last_day:
        lines = lines.filter(parse_date("transaction_date") <= last_day)
    return (
        lines.select("tracking_number", "transaction_date", "invoice_number")
        .distinct()
        .withColumn("day", parse_date("transaction_date"))
        .groupBy("tracking_number")
        .agg(
            F.count("*").alias("combinations"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def invoice_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize lines with a tracking number: line, parcel, invoice, sender and receiver counts, and net total."""
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("tracking_number") != "")
        .agg(
            F.count("*").alias("total_records"),
            F.count_distinct("tracking_number").alias("unique_tracking"),
            F.count_distinct("invoice_number").alias("unique_invoices"),
            F.count_distinct("sender_company_name").alias("unique_senders"),
            F.count_distinct("receiver_company_name").alias("unique_receivers"),
            F.sum(parse_number("net_amount"))
            .cast("decimal(38,2)")
            .alias("total_net_amount"),
        )
    )


def invoice_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the table's row count, transaction date range, and total and distinct tracking number counts."""
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .select(
            parse_date("transaction_date").alias("day"),
            F.nullif("tracking_number", F.lit("")).alias("number"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("number").alias("tracking_rows"),
            F.count_distinct("number").alias("tracking_numbers"),
        )
    )


def daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count lines and distinct carrier tracking numbers per transaction and shipment date, across date formats."""
    tracking_col = F.col("tracking_number")
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .withColumns(
            {
                "transaction_day": parse_date("transaction_date"),
                "shipment_day": parse_date("shipment_date"),
            }
        )
        .groupBy("transaction_day", "shipment_day")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(
                F.when(tracking_col.startswith(CARRIER_PREFIX), tracking_col)
            ).alias("carrier_numbers"),
        )
    )


def busiest_days(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Return the top transaction dates by line count, across date formats.

    Lines are pre-aggregated by raw date string, so each string is parsed only once. Null dates sort last
    and are dropped after the limit, because an earlier filter would be pushed down and parse every row.
    """
    is_undated = F.col("transaction_day").isNull()
    sort_cols = [is_undated, F.desc("line_count"), "transaction_day"]
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .groupBy("transaction_date")
        .count()
        .groupBy(parse_date("transaction_date").alias("transaction_day"))
        .agg(F.sum("count").alias("line_count"))
        .orderBy(*sort_cols)
        .limit(top)
        .select(F.row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"), "*")
        .filter(~is_undated)
    )


def top_accounts(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """Return the top accounts by line count, with their distinct tracking number counts.

    A distinct count shuffles every value, so it is computed only after the top accounts are selected.
    """
    lines = spark.read.parquet(f"{source_dir}/invoice_lines.parquet").filter(
        F.col("account_number") != ""
    )
    sort_cols = [F.desc("record_count"), "account_number"]
    ranked_accounts = (
        lines.groupBy("account_number")
        .agg(F.count("*").alias("record_count"))
        .orderBy(*sort_cols)
        .limit(top)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*sort_cols)))
    )
    return (
        lines.join(F.broadcast(ranked_accounts), "account_number")
        .groupBy("rank_no", "account_number", "record_count")
        .agg(F.count_distinct("tracking_number").alias("unique_tracking_numbers"))
        .orderBy("rank_no")
        .limit(top)
    )


def top_senders(spark: SparkSession, source_dir: str, top: int = 15) -> DataFrame:
    """Return the top sender companies by line count, with their distinct parcel counts and total spend.

    A distinct count shuffles every value, so it is computed only after the top senders are selected.
    """
    lines = spark.read.parquet(f"{source_dir}/invoice_lines.parquet").filter(
        F.col("sender_company_name") != ""
    )
    sort_cols = [F.desc("shipments"), "sender_company_name"]
    ranked_senders = (
        lines.groupBy("sender_company_name")
        .agg(F.count("*").alias("shipments"))
        .orderBy(*sort_cols)
        .limit(top)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*sort_cols)))
    )
    return (
        lines.join(F.broadcast(ranked_senders), "sender_company_name")
        .groupBy("rank_no", "sender_company_name", "shipments")
        .agg(
            F.count_distinct("tracking_number").alias("unique_packages"),
            F.sum(parse_number("net_amount"))
            .cast("decimal(38,2)")
            .alias("total_amount"),
        )
        .orderBy("rank_no")
        .limit(top)
    )


def top_lanes(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """Return the top (sender state, receiver state) lanes by line count, including intrastate lanes."""
    sort_cols = [F.desc("shipments"), "sender_state", "receiver_state"]
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter((F.col("sender_state") != "") & (F.col("receiver_state") != ""))
        .groupBy("sender_state", "receiver_state")
        .agg(F.count("*").alias("shipments"))
        .orderBy(*sort_cols)
        .limit(top)
        .select(F.row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"), "*")
    )


def top_sender_states(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Return the top sender states by line count."""
    sort_cols = [F.desc("shipments"), "sender_state"]
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("sender_state") != "")
        .groupBy("sender_state")
        .agg(F.count("*").alias("shipments"))
        .orderBy(*sort_cols)
        .limit(top)
        .select(F.row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"), "*")
    )


def top_charges(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Return the most frequent charge types. Unlike `charge_profile`, this does not read the amount column."""
    sort_cols = [F.desc("frequency"), "charge_description"]
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("charge_description") != "")
        .groupBy("charge_description")
        .agg(F.count("*").alias("frequency"))
        .orderBy(*sort_cols)
        .limit(top)
        .select(F.row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"), "*")
    )


def charge_profile(spark: SparkSession, source_dir: str, top: int = 15) -> DataFrame:
    """Return the most frequent charge types, with their mean and total amounts."""
    sort_cols = [F.desc("frequency"), "charge_description"]
    return (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("charge_description") != "")
        .withColumn("amount", parse_number("net_amount"))
        .groupBy("charge_description")
        .agg(
            F.count("*").alias("frequency"),
            # Division keeps 13 decimal places. `avg` keeps only 7, so double rounding could be off by a cent.
            F.try_divide(F.sum("amount"), F.count("amount"))
            .cast("decimal(18,2)")
            .alias("avg_amount"),
            F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
        )
        .orderBy(*sort_cols)
        .limit(top)
        .select(F.row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"), "*")
    )


def currency_share(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Return the most frequent invoice currencies, each with its percentage of all lines with a currency code."""
    currency_counts = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("invoice_currency_code") != "")
        .groupBy("invoice_currency_code")
        .agg(F.count("*").alias("line_count"))
    )
    total_lines = currency_counts.agg(F.sum("line_count")).scalar()
    sort_cols = [F.desc("line_count"), "invoice_currency_code"]
    return (
        currency_counts.orderBy(*sort_cols)
        .limit(top)
        .select(F.row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"), "*")
        .withColumn("percentage", F.round(100 * F.col("line_count") / total_lines, 2))
    )


def amount_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count, sum, mean, min and max of line amounts and of non-negative invoice totals."""
    amount_cols = ["net_amount", "invoice_amount"]
    amounts = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .select(*(parse_number(name).alias(name) for name in amount_cols))
        .withColumn(
            "invoice_amount",
            F.when(F.col("invoice_amount") >= 0, F.col("invoice_amount")),
        )
    )
    stats = [
        F.struct(
            F.count(name).alias("amount_count"),
            F.sum(name).cast("decimal(38,2)").alias("total_amount"),
            F.try_divide(F.sum(name), F.count(name))
            .cast("decimal(18,2)")
            .alias("avg_amount"),
            F.min(name).cast("decimal(18,2)").alias("min_amount"),
            F.max(name).cast("decimal(18,2)").alias("max_amount"),
        ).alias(name)
        for name in amount_cols
    ]
    return (
        amounts.agg(*stats)
        .unpivot([], amount_cols, "column_name", "figures")
        .select("column_name", "figures.*")
    )


def amount_histogram(
    spark: SparkSession, source_dir: str, bins: int = 50, bin_width: int = 2
) -> DataFrame:
    """Count lines per net amount bin, starting at 0. The last bin includes its upper edge; empty bins report 0."""
    amount, bin_no = F.col("amount"), F.col("bin_no")
    bin_idx = F.when(
        amount.between(0, bins * bin_width),
        F.least(F.floor(F.floor(amount) / bin_width), F.lit(bins - 1)),
    )
    bin_counts = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .select(parse_number("net_amount").alias("amount"))
        .groupBy(bin_idx.alias("filled_bin"))
        .count()
    )
    all_bins = spark.range(0, bins, 1, 1).select(
        F.col("id").cast("int").alias("bin_no")
    )
    # Use a null-safe join: plain equality would push a not-null filter below the aggregation and reparse every amount.
    return all_bins.join(
        bin_counts, bin_no.eqNullSafe(F.col("filled_bin")), "left"
    ).select(
        bin_no,
        (bin_no * bin_width).alias("bin_low"),
        ((bin_no + 1) * bin_width).alias("bin_high"),
        F.coalesce("count", F.lit(0)).alias("line_count"),
    )
