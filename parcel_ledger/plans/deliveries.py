"""Carrier delivery performance metrics for billed parcels."""

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from parcel_ledger import RUN_TIME
from parcel_ledger.functions.parsing import CARRIER_PREFIX, parse_date, with_json_object
from parcel_ledger.plans.label_only import (
    RESPONSE_SCHEMA_TEMPLATE,
    MAX_BROADCAST_CANDIDATES,
)
from parcel_ledger.plans.tracking import MOVEMENT_TYPES, SCANS_FIELD, scan_time
from parcel_ledger.sources.folders import (
    CSV_OPTIONS,
    ensure_checkpoint_dir,
    export_path,
    scratch_dir,
)

log = logging.getLogger(__name__)

HELD_TYPE, DELIVERED_TYPE = "X", "D"
DELIVERY_STAGES = ("no_scans", "not_moved", "delivered", "held", "in_transit")
PERCENTILES = {"median_hours": 50, "p95_hours": 95}


def _summarize_tracking_scans(responses: DataFrame) -> DataFrame:
    """Summarize the first package's scans in the latest successful response for each tracking number.

    The summary has the `stage`, the `transit_seconds` from first movement to first delivery, and the latest
    movement. Scans are reduced with array functions, so they are neither exploded nor shuffled.
    """

    def min_scan_time(scans: Column) -> Column:
        return F.array_min(F.transform(scans, scan_time))

    scans = F.col("scans")
    movements = F.col("movements")
    latest_movement = F.get("movements", 0)
    deliveries = F.filter(
        movements, lambda scan: scan["status"]["type"] == DELIVERED_TYPE
    )
    stage = (
        F.when(F.array_size(deliveries) > 0, "delivered")
        .when(latest_movement["status"]["type"] == HELD_TYPE, "held")
        .when(F.array_size(movements) > 0, "in_transit")
        .when(F.array_size(scans) > 0, "not_moved")
    )
    scan_summary = F.struct(
        stage.alias("stage"),
        (min_scan_time(deliveries) - min_scan_time(movements))
        .cast("long")
        .alias("transit_seconds"),
        *(
            latest_movement["status"][name].alias(f"status_{name}")
            for name in ("type", "code", "description")
        ),
        latest_movement["location"]["address"]["city"].alias("city"),
        latest_movement["location"]["address"]["stateProvince"].alias("state_province"),
        latest_movement["location"]["address"]["countryCode"].alias("country_code"),
        scan_time(latest_movement).alias("scanned_at"),
        F.col("request_timestamp").alias("checked_at"),
    )
    successful_df = responses.filter(F.col("response_status_code") < 400)
    return (
        with_json_object(
            successful_df,
            "answer",
            F.col("response_json"),
            RESPONSE_SCHEMA_TEMPLATE.format(SCANS_FIELD),
        )
        .filter(F.col("answer").isNotNull())
        .withColumn(
            "scans",
            F.get(F.get("answer.trackResponse.shipment", 0)["package"], 0)["activity"],
        )
        .withColumn(
            "movements",
            F.filter(scans, lambda scan: scan["status"]["type"].isin(*MOVEMENT_TYPES)),
        )
        .select("tracking_number", "request_timestamp", scan_summary.alias("journey"))
        .groupBy("tracking_number")
        .agg(F.max_by("journey", "request_timestamp").alias("journey"))
        .select("tracking_number", "journey.*")
    )


def delivery_performance(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Aggregate delivery counts and transit times by week of first billing, and export open parcels.

    Each parcel is assigned the first matching stage: no_scans, not_moved, delivered, held (its latest
    movement is a hold) or in_transit. Held and in-transit parcels are exported to CSV with their latest
    movement and the request timestamp. Percentiles are exact and use the nearest-rank method.
    `first_day` and `last_day` optionally filter parcels by first billing date, inclusive.
    """
    ensure_checkpoint_dir(spark)
    has_carrier_prefix = F.col("tracking_number").startswith(CARRIER_PREFIX)
    responses_df = spark.read.parquet(
        f"{source_dir}/tracking_responses.parquet"
    ).filter(has_carrier_prefix)
    billed_df = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(has_carrier_prefix)
        .groupBy("tracking_number")
        .agg(F.min(parse_date("transaction_date")).alias("first_billed"))
    )
    if first_day or last_day:
        first_billed = F.col("first_billed")
        billed_df = billed_df.filter(
            first_billed.between(first_day or first_billed, last_day or first_billed)
        ).checkpoint()
        if billed_df.count() <= MAX_BROADCAST_CANDIDATES:
            key_hashes_df = F.broadcast(
                billed_df.select(F.xxhash64("tracking_number").alias("wanted"))
            )
            responses_df = responses_df.join(
                key_hashes_df,
                F.xxhash64("tracking_number") == F.col("wanted"),
                "left_semi",
            )
    parcels_df = (
        billed_df.withColumn(
            "week_start", F.date_sub("first_billed", F.weekday("first_billed"))
        )
        .join(_summarize_tracking_scans(responses_df), "tracking_number", "left")
        .fillna({"stage": "no_scans"})
        .checkpoint()
    )

    output_path = export_path(
        spark, target_dir or scratch_dir(spark), "open_parcels", run_time
    )
    observation = Observation()
    open_parcels_df = parcels_df.filter(F.col("stage").isin("held", "in_transit")).drop(
        "transit_seconds"
    )
    open_parcels_df.observe(observation, F.count("*").alias("parcels")).write.options(
        **CSV_OPTIONS
    ).csv(output_path)
    log.info("Open parcels listed: %s", {**observation.get, "export": output_path})

    # Transit times are whole seconds, so grouping by them bounds the rows in each week's running sum at any volume.
    transit_seconds = F.col("transit_seconds")
    timed_count = F.col("timed")
    week_window = Window.partitionBy("week_start")
    return (
        parcels_df.groupBy("week_start", transit_seconds)
        .agg(
            F.count("*").alias("parcels"),
            F.count(transit_seconds).alias("timed"),
            *(
                F.count_if(F.col("stage") == stage).alias(stage)
                for stage in DELIVERY_STAGES
            ),
        )
        .withColumns(
            {
                "so_far": F.sum(timed_count).over(week_window.orderBy(transit_seconds)),
                "all_timed": F.sum(timed_count).over(week_window),
            }
        )
        .groupBy("week_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("parcels", *DELIVERY_STAGES)),
            (
                F.try_divide(F.sum(transit_seconds * timed_count), F.sum(timed_count))
                / 3600
            ).alias("mean_hours"),
            *(
                F.min(
                    F.when(
                        100 * F.col("so_far") >= percentile * F.col("all_timed"),
                        transit_seconds / 3600,
                    )
                ).alias(name)
                for name, percentile in PERCENTILES.items()
            ),
        )
    )
