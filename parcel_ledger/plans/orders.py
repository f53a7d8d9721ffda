"""Shop order loads and their daily and per-customer aggregates.

The source has one row per order version, and orders are deduplicated to their latest version.
Monetary amounts are kept as decimals and rounded half-up to cents.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from parcel_ledger import AS_OF, RUN_TIME
from parcel_ledger.sources.folders import (
    MAX_FOLDERS,
    list_current_folders,
    merge_on_read,
    next_write_folder,
    scratch_dir,
)

log = logging.getLogger(__name__)

MONEY_TYPE = "decimal(38,2)"
# Sums are cast to this lower precision before division, so the quotient keeps a scale of 12 before rounding.
DIVIDEND_TYPE = "decimal(28,2)"

# Order totals above which an order is classified as medium, high-value or large.
MEDIUM_ORDER_THRESHOLD = 100
HIGH_VALUE_ORDER_THRESHOLD = 200
LARGE_ORDER_THRESHOLD = 300

# Total spend above which a customer is in the Premium or VIP tier.
PREMIUM_SPEND_THRESHOLD = 500
VIP_SPEND_THRESHOLD = 1000

# Days a customer stays active after an order; also the period that order frequency is normalized to.
ACTIVE_DAYS = 30


def _price_latest_orders(versions_df: DataFrame) -> DataFrame:
    """Return each order's latest version with amounts and size class, dropping those with no quantity, price or date.

    Versions tied on `updated_at` are exact duplicates, so a per-column `max_by` is safe and allows column pruning.
    """
    latest_columns = [
        F.max_by(name, "updated_at").alias(name)
        for name in versions_df.columns
        if name != "order_id"
    ]
    subtotal = F.col("quantity") * F.col("unit_price")
    discount = subtotal * F.coalesce("discount_percent", F.lit(0)) * Decimal("0.01")
    total = F.col("total_amount")
    order_size = (
        F.when(total > LARGE_ORDER_THRESHOLD, "large")
        .when(total > MEDIUM_ORDER_THRESHOLD, "medium")
        .otherwise("small")
    )
    return (
        versions_df.groupBy("order_id")
        .agg(*latest_columns)
        .dropna(subset=["quantity", "unit_price", "order_date"])
        .withColumns(
            {
                "subtotal": subtotal.cast(MONEY_TYPE),
                "discount_amount": discount.cast(MONEY_TYPE),
                "total_amount": (
                    subtotal - discount + F.coalesce("shipping_cost", F.lit(0))
                ).cast(MONEY_TYPE),
            }
        )
        .withColumns(
            {
                "is_high_value": total > HIGH_VALUE_ORDER_THRESHOLD,
                "order_size": order_size,
            }
        )
    )


def _aggregate_by_day(orders_df: DataFrame) -> DataFrame:
    """Aggregate order count, revenue, items, discounts and high-value orders by day."""
    order_count = F.count("*")
    revenue = F.sum("total_amount")
    high_value_count = F.count_if("is_high_value")
    return orders_df.groupBy(
        F.col("order_date").cast("date").alias("summary_date")
    ).agg(
        order_count.alias("total_orders"),
        revenue.alias("total_revenue"),
        (revenue.cast(DIVIDEND_TYPE) / order_count)
        .cast(MONEY_TYPE)
        .alias("avg_order_value"),
        F.sum("quantity").alias("total_items"),
        F.sum("discount_amount").alias("total_discounts"),
        high_value_count.alias("high_value_orders"),
        F.round(100 * high_value_count / order_count, 1).alias("high_value_rate"),
    )


def _aggregate_by_customer(orders_df: DataFrame, as_of: date) -> DataFrame:
    """Compute spend, recency, order frequency, tier and active status for each non-null customer ID."""
    order_count = F.count("*")
    total_spent = F.sum("total_amount")
    first_order_date = F.min("order_date").cast("date")
    last_order_date = F.max("order_date").cast("date")
    tenure_days = F.datediff(F.lit(as_of), first_order_date)
    recency_days = F.datediff(F.lit(as_of), last_order_date)
    frequency = F.round(
        ACTIVE_DAYS * order_count / F.greatest(tenure_days, F.lit(1)), 2
    )
    tier = (
        F.when(total_spent > VIP_SPEND_THRESHOLD, "VIP")
        .when(total_spent > PREMIUM_SPEND_THRESHOLD, "Premium")
        .otherwise("Regular")
    )
    return (
        orders_df.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            order_count.alias("total_orders"),
            total_spent.alias("total_spent"),
            total_spent.alias("customer_lifetime_value"),
            (total_spent.cast(DIVIDEND_TYPE) / order_count)
            .cast(MONEY_TYPE)
            .alias("avg_order_value"),
            F.sum("quantity").alias("total_items"),
            first_order_date.alias("first_order_date"),
            last_order_date.alias("last_order_date"),
            tenure_days.alias("days_since_first_order"),
            recency_days.alias("days_since_last_order"),
            frequency.cast("decimal(18,2)").alias("order_frequency"),
            tier.alias("customer_tier"),
            (recency_days <= ACTIVE_DAYS).alias("is_active"),
        )
    )


def order_analytics_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the orders with their amounts and size classes, and rebuild the daily and per-customer tables from them."""
    target_dir = target_dir or scratch_dir(spark)
    observation = Observation()
    priced_df = (
        _price_latest_orders(spark.read.parquet(f"{source_dir}/shop_orders.parquet"))
        .withColumn("_extracted_at", F.lit(run_time.isoformat()).cast("timestamp_ntz"))
        .withColumn("_source_table", F.lit("shop_orders"))
        .observe(
            observation,
            F.count("*").alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
            F.round(F.avg("total_amount"), 2).alias("avg_order_value"),
        )
    )
    order_folder = next_write_folder(spark, f"{target_dir}/orders")
    priced_df.write.parquet(order_folder)
    orders_df = spark.read.schema(priced_df.schema).parquet(order_folder)

    _aggregate_by_day(orders_df).write.parquet(
        next_write_folder(spark, f"{target_dir}/daily_order_summary")
    )
    customer_folder = next_write_folder(spark, f"{target_dir}/customer_analytics")
    _aggregate_by_customer(orders_df, as_of).write.parquet(customer_folder)

    customers_df = spark.read.parquet(customer_folder).select(
        "customer_id", "total_spent", "customer_tier"
    )
    report = {
        **observation.get,
        "tiers": dict(customers_df.groupBy("customer_tier").count().collect()),
        "top_customers": [
            row.asDict()
            for row in customers_df.orderBy(F.desc("total_spent"), "customer_id").take(
                3
            )
        ],
    }
    log.info("Orders loaded: %s", report)
    return orders_df.select(
        "order_id",
        "customer_id",
        "order_date",
        "subtotal",
        "discount_amount",
        "total_amount",
        "is_high_value",
        "order_size",
    )


def daily_order_summary(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily summary table of order count, revenue, items, discounts and high-value order rate."""
    daily_df = _aggregate_by_day(
        _price_latest_orders(spark.read.parquet(f"{source_dir}/shop_orders.parquet"))
    )
    folder = next_write_folder(
        spark, f"{target_dir or scratch_dir(spark)}/daily_order_summary"
    )
    daily_df.write.parquet(folder)
    return spark.read.schema(daily_df.schema).parquet(folder)


def customer_analytics(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the table of each customer's spend, recency, order frequency, tier and active status."""
    customers_df = _aggregate_by_customer(
        _price_latest_orders(spark.read.parquet(f"{source_dir}/shop_orders.parquet")),
        as_of,
    )
    folder = next_write_folder(
        spark, f"{target_dir or scratch_dir(spark)}/customer_analytics"
    )
    customers_df.write.parquet(folder)
    return spark.read.schema(customers_df.schema).parquet(folder)


def customer_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer count, order count, and total and average spend per customer tier."""
    orders_df = _price_latest_orders(
        spark.read.parquet(f"{source_dir}/shop_orders.parquet")
    )
    return (
        _aggregate_by_customer(orders_df, AS_OF)
        .groupBy("customer_tier")
        .agg(
            F.count("*").alias("customers"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_spent").alias("total_spent"),
        )
        .withColumn(
            "avg_spent", F.col("total_spent").cast("double") / F.col("customers")
        )
    )


def top_customers(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """Return the top customers ranked by total spend."""
    orders_df = _price_latest_orders(
        spark.read.parquet(f"{source_dir}/shop_orders.parquet")
    )
    sort_keys = [F.desc("total_spent"), "customer_id"]
    return (
        _aggregate_by_customer(orders_df, AS_OF)
        .select("customer_id", "total_spent", "total_orders", "customer_tier")
        .orderBy(*sort_keys)
        .limit(top)
        .select(F.row_number().over(Window.orderBy(*sort_keys)).alias("rank_no"), "*")
    )


def sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order count, total revenue and average order value as a single row."""
    revenue = F.sum("total_amount")
    return _price_latest_orders(
        spark.read.parquet(f"{source_dir}/shop_orders.parquet")
    ).agg(
        F.count("*").alias("total_orders"),
        revenue.alias("total_revenue"),
        F.try_divide(revenue.cast(DIVIDEND_TYPE), F.count("*"))
        .cast(MONEY_TYPE)
        .alias("avg_order_value"),
    )


def order_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batch_starts: Sequence[date] = (date(2026, 1, 1), date(2026, 2, 1)),
    first_batch: int = 1,
) -> DataFrame:
    """Upsert successive batches of order versions into the `current_orders` table, keyed on `order_id`.

    The source is split on `updated_at` at each date in `batch_starts`, and batches are numbered from
    `first_batch`. An existing order is fully overwritten, including with nulls, but keeps its original
    `inserted_batch`. Each batch appends only its own orders, and replaying a batch is idempotent.
    """
    table_dir = f"{target_dir or scratch_dir(spark)}/current_orders"
    versions_df = spark.read.parquet(f"{source_dir}/shop_orders.parquet")
    version_struct = F.struct(*versions_df.drop("order_id").columns)

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("order_id")
            .agg(
                F.max_by(version_struct, F.struct("updated_batch", "updated_at")).alias(
                    "latest"
                ),
                F.min("inserted_batch").alias("inserted_batch"),
                F.max("updated_batch").alias("updated_batch"),
            )
            .select("order_id", "latest.*", "inserted_batch", "updated_batch")
        )

    for batch_no, (start, end) in enumerate(
        pairwise([None, *batch_starts, None]), first_batch
    ):
        batch_df = versions_df.withColumns(
            {"inserted_batch": F.lit(batch_no), "updated_batch": F.lit(batch_no)}
        )
        if start:
            batch_df = batch_df.filter(F.col("updated_at") >= start.isoformat())
        if end:
            batch_df = batch_df.filter(F.col("updated_at") < end.isoformat())
        get_latest_versions(batch_df).write.parquet(
            next_write_folder(spark, table_dir, append=True)
        )

    folders = list_current_folders(spark, table_dir)
    current_df = merge_on_read(
        spark, folders, batch_df.schema, "order_id", get_latest_versions
    )
    if len(folders) >= MAX_FOLDERS:
        current_df.write.parquet(next_write_folder(spark, table_dir))
    return current_df.select(
        "order_id",
        "updated_at",
        "customer_id",
        "status",
        "quantity",
        "unit_price",
        "inserted_batch",
        "updated_batch",
    )
