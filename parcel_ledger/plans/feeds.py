"""Jobs for two small feeds: sensor readings, which may be late or duplicated, and JSON documents from a web API."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcel_ledger import RUN_TIME
from parcel_ledger.functions.parsing import parse_number, with_json_object
from parcel_ledger.operators.balancing import add_row_numbers
from parcel_ledger.sources.folders import (
    MULTI_FOLDER_READ_OPTIONS,
    list_current_folders,
    glob_paths,
    next_write_folder,
    scratch_dir,
)

log = logging.getLogger(__name__)

# IDs are parsed as strings and cast later, so a malformed ID becomes null without invalidating the document.
USER_SCHEMA = """
    struct<
        id: string, name: string, username: string, email: string,
        address: struct<
            street: string, suite: string, city: string, zipcode: string, geo: struct<lat: string, lng: string>
        >,
        company: struct<name: string, catchPhrase: string, bs: string>
    >
"""
POST_SCHEMA = "struct<id: string, userId: string, title: string, body: string>"

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"\S+"


def sensor_incremental_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[datetime] = (
        datetime(2026, 2, 24),
        datetime(2026, 2, 25),
        datetime(2026, 2, 26),
    ),
) -> DataFrame:
    """Load sensor readings incrementally from a high watermark, and return each reading with its load run.

    Each of `cutoffs` defines one run over the readings received before it, followed by a final run
    over all readings. Runs are numbered in that order, and a restart resumes after the last run that
    loaded rows. Once the final run has loaded rows, each call performs one additional run.

    The watermark is the maximum `read_at` in the target table, so a failure cannot leave the two out of
    sync. Late readings exactly at the watermark are loaded; older ones never are. The table is partitioned
    by `read_day`, and a run scans only the latest partition; the other files are used only for row counts.
    """
    table_dir = f"{target_dir or scratch_dir(spark)}/sensor_readings"
    readings = spark.read.parquet(f"{source_dir}/sensor_readings.parquet")
    schema = (
        StructType(list(readings.schema))
        .add("load_run", "integer")
        .add("read_day", "date")
    )
    reader = spark.read.schema(schema).options(**MULTI_FOLDER_READ_OPTIONS)
    key_columns = ["reading_id", "read_at"]
    read_day = F.col("read_day")
    arrival_struct = F.struct(
        "received_at", *readings.drop(*key_columns, "received_at").columns
    )

    def read_latest_partitions(num_days: int) -> DataFrame:
        folders = list_current_folders(spark, table_dir)
        days = {
            entry.name.partition("=")[2]
            for folder in folders
            for entry in glob_paths(spark, f"{folder}/read_day=*")
        }
        return reader.parquet(*folders).filter(
            read_day.cast("string").isin(sorted(days)[-num_days:])
        )

    # Every non-empty run writes a reading at the new watermark, so the latest partition also has the last such run.
    watermark, last_run = (
        read_latest_partitions(1)
        .agg(F.max("read_at"), F.coalesce(F.max("load_run"), F.lit(0)))
        .first()
    )
    target_df = reader.parquet(*list_current_folders(spark, table_dir))
    row_count = target_df.count()
    for load_run, cutoff in enumerate([*cutoffs[last_run:], None], last_run + 1):
        received_df = (
            readings.filter(F.col("received_at") < cutoff.isoformat())
            if cutoff
            else readings
        )
        new_df = (
            received_df.groupBy(*key_columns)
            .agg(F.min(arrival_struct).alias("first"))
            .select(*key_columns, "first.*")
        )
        if watermark:
            at_watermark_df = target_df.filter(
                (read_day == watermark.date())
                & (F.col("read_at") == watermark.isoformat())
            )
            new_df = new_df.filter(F.col("read_at") >= watermark.isoformat()).join(
                at_watermark_df, key_columns, "left_anti"
            )

        write_metrics = Observation()
        new_df = new_df.withColumns(
            {"load_run": F.lit(load_run), "read_day": F.col("read_at").cast("date")}
        )
        new_df = new_df.observe(
            write_metrics, F.count("*").alias("rows"), F.max("read_at").alias("newest")
        )
        new_df.write.partitionBy("read_day").parquet(
            next_write_folder(spark, table_dir, append=True)
        )

        new_row_count = write_metrics.get["rows"]
        counts = {
            "rows_before": row_count,
            "new_rows": new_row_count,
            "rows_after": row_count + new_row_count,
        }
        log.info("Readings loaded: %s", {"load_run": load_run, **counts})
        row_count = row_count + new_row_count
        watermark = write_metrics.get["newest"] or watermark
        target_df = reader.parquet(*list_current_folders(spark, table_dir))

    latest_readings = (
        read_latest_partitions(5).orderBy(F.desc("read_at"), "reading_id").take(5)
    )
    log.info(
        "Latest readings: %s",
        {"latest": [reading.asDict() for reading in latest_readings]},
    )
    return target_df.select(*key_columns, "received_at", "load_run")


def sensor_status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct readings per raw status value, ranked by descending count, with a display label."""
    counts = (
        spark.read.parquet(f"{source_dir}/sensor_readings.parquet")
        .groupBy("status")
        .agg(F.count_distinct("reading_id").alias("readings"))
    )
    ranked = add_row_numbers(
        counts, [F.desc("readings"), F.asc_nulls_last("status")], "rank_no"
    )
    return ranked.select(
        "status",
        F.initcap("status").alias("status_label"),
        "readings",
        F.col("rank_no").cast("int"),
    )


def api_users_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the users table with one flattened row per fetched user document, dropping malformed payloads.

    When `geo` is present, a missing or unparseable coordinate defaults to 0.
    """
    records = spark.read.parquet(f"{source_dir}/api_records.parquet").filter(
        F.col("endpoint") == "users"
    )
    has_geo = F.col("user.address.geo").isNotNull()
    latitude = F.coalesce(parse_number("user.address.geo.lat", "double"), F.lit(0.0))
    longitude = F.coalesce(parse_number("user.address.geo.lng", "double"), F.lit(0.0))
    write_metrics = Observation()
    users = (
        with_json_object(records, "user", F.col("payload"), USER_SCHEMA)
        .filter(F.col("user").isNotNull())
        .select(
            "record_id",
            F.col("user.id").try_cast("bigint").alias("user_id"),
            F.col("user.name").alias("full_name"),
            "user.username",
            "user.email",
            F.col("user.address.street").alias("address_street"),
            F.col("user.address.suite").alias("address_suite"),
            F.col("user.address.city").alias("address_city"),
            F.col("user.address.zipcode").alias("address_zipcode"),
            F.when(has_geo, latitude).alias("geo_lat"),
            F.when(has_geo, longitude).alias("geo_lng"),
            F.col("user.company.name").alias("company_name"),
            F.col("user.company.catchPhrase").alias("company_catchphrase"),
            F.col("user.company.bs").alias("company_bs"),
            F.get(F.split("user.email", "@"), 1).alias("email_domain"),
            F.lit(run_time.isoformat()).cast("timestamp_ntz").alias("_extracted_at"),
            F.lit("api_records").alias("_source_table"),
        )
        .observe(write_metrics, F.count("*").alias("users"))
    )
    output_dir = next_write_folder(spark, f"{target_dir or scratch_dir(spark)}/users")
    users.write.parquet(output_dir)
    log.info("Users loaded: %s", write_metrics.get)
    return (
        spark.read.schema(users.schema)
        .parquet(output_dir)
        .drop("_extracted_at", "_source_table")
    )


def api_posts_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the posts table with the parseable post documents, adding word count and title length."""
    records = spark.read.parquet(f"{source_dir}/api_records.parquet").filter(
        F.col("endpoint") == "posts"
    )
    write_metrics = Observation()
    posts = (
        with_json_object(records, "post", F.col("payload"), POST_SCHEMA)
        .filter(F.col("post").isNotNull())
        .select(
            "record_id",
            F.col("post.id").try_cast("bigint").alias("post_id"),
            F.col("post.userId").try_cast("bigint").alias("user_id"),
            "post.title",
            F.regexp_count("post.body", F.lit(WORD_PATTERN)).alias("word_count"),
            F.length("post.title").alias("title_length"),
            "post.body",
            F.lit(run_time.isoformat()).cast("timestamp_ntz").alias("_extracted_at"),
            F.lit("api_records").alias("_source_table"),
        )
        .observe(
            write_metrics,
            F.count("*").alias("posts"),
            F.avg("word_count").alias("mean_words"),
        )
    )
    output_dir = next_write_folder(spark, f"{target_dir or scratch_dir(spark)}/posts")
    posts.write.parquet(output_dir)
    log.info("Posts loaded: %s", write_metrics.get)
    return (
        spark.read.schema(posts.schema)
        .parquet(output_dir)
        .drop("body", "_extracted_at", "_source_table")
    )


def email_domain_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count fetched users per email domain, ranked by descending count."""
    records = spark.read.parquet(f"{source_dir}/api_records.parquet").filter(
        F.col("endpoint") == "users"
    )
    counts = (
        with_json_object(records, "user", F.col("payload"), "struct<email: string>")
        .filter(F.col("user").isNotNull())
        .groupBy(F.get(F.split("user.email", "@"), 1).alias("email_domain"))
        .agg(F.count("*").alias("user_count"))
    )
    return add_row_numbers(
        counts, [F.desc("user_count"), F.asc_nulls_last("email_domain")], "rank_no"
    )


def post_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of fetched posts and the mean word count of those with a non-null body."""
    records = spark.read.parquet(f"{source_dir}/api_records.parquet").filter(
        F.col("endpoint") == "posts"
    )
    return with_json_object(
        records, "post", F.col("payload"), "struct<body: string>"
    ).agg(
        F.count("post").alias("posts"),
        F.avg(F.regexp_count("post.body", F.lit(WORD_PATTERN))).alias("mean_words"),
    )
