"""Incremental data quality monitoring for the landed table, based on persisted per-load profiles.

Each load is profiled once, producing one row per column with counts and a HyperLogLog sketch of its values.
Counts are additive and sketches are mergeable, so all cross-load metrics are computed from the profiles alone.
A nightly run therefore scans only its own load, regardless of how much history there is.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_ledger.plans.invoice_loads import LINEAGE_COLUMNS, MONTH_COLUMN
from parcel_ledger.sources.arrivals import FileIndex
from parcel_ledger.sources.folders import (
    MAX_FOLDERS,
    list_current_folders,
    next_write_folder,
    scratch_dir,
    resolve_table_paths,
)

log = logging.getLogger(__name__)

PROFILE_SCHEMA = (
    "_load_id string, extracted_at timestamp_ntz, load_rows bigint, "
    "column_name string, filled_rows bigint, sketch binary"
)

# A sketch with 2 ** 14 registers takes 8 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# Inclusive lower bounds of quality bands 1 to 3, as completeness percentages.
QUALITY_BAND_THRESHOLDS = (50, 80, 95)

# SQL equivalent of `load_quality_monitor`, with exact distinct counts instead of estimates.
EXACT_LOAD_QUALITY_SQL = """
WITH cells AS (
    SELECT _load_id, column_name, nullif(cell, '') AS value
    FROM (SELECT CAST(COLUMNS(* EXCLUDE (_row_id, _extracted_at, _source_table)) AS VARCHAR) FROM landed_invoices)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (_load_id))))
), loads AS (
    SELECT _load_id, CAST(row_number() OVER (ORDER BY min(_extracted_at), _load_id) AS INTEGER) AS load_no
    FROM landed_invoices GROUP BY _load_id
), counted AS (
    SELECT _load_id, column_name, load_no, count(*) AS load_rows, count(value) AS filled_rows,
        count(DISTINCT value) FILTER (load_no = first_load) AS new_values
    FROM (SELECT *, min(load_no) OVER (PARTITION BY column_name, value) AS first_load FROM cells NATURAL JOIN loads)
    GROUP BY ALL
)
SELECT _load_id, column_name, load_no, load_rows, filled_rows,
    100 * sum(filled_rows) OVER earlier / sum(load_rows) OVER earlier AS earlier_pct,
    100 * filled_rows / load_rows
        < CASE WHEN earlier_pct >= 95 THEN 95 WHEN earlier_pct >= 80 THEN 80 WHEN earlier_pct >= 50 THEN 50 ELSE 0 END
        AS band_dropped,
    new_values + coalesce(sum(new_values) OVER earlier, 0) AS distinct_estimate
FROM counted
WINDOW earlier AS (PARTITION BY column_name ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def _profile_loads(landed_df: DataFrame) -> DataFrame:
    """Profile each load in the given landed rows. All columns are aggregated in one pass, then unpivoted."""
    column_names = landed_df.drop(*LINEAGE_COLUMNS).columns
    # Sketch 8-byte hashes of the values to keep rows narrow in the aggregation and its sort-based fallback.
    string_columns = [F.col(f"`{name}`").cast("string") for name in column_names]
    hashes = [
        F.when(col != "", F.xxhash64(col)).alias(f"value_{i}")
        for i, col in enumerate(string_columns)
    ]
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(f"value_{i}").alias("filled_rows"),
            F.hll_sketch_agg(f"value_{i}", HLL_LG_CONFIG_K).alias("sketch"),
        )
        for i, name in enumerate(column_names)
    )
    return (
        landed_df.select("_load_id", "_extracted_at", *hashes)
        .groupBy("_load_id")
        .agg(
            F.min("_extracted_at").alias("extracted_at"),
            F.count("*").alias("load_rows"),
            F.array(*column_stats).alias("columns"),
        )
        .select("_load_id", "extracted_at", "load_rows", F.inline("columns"))
    )


def _update_load_profiles(
    spark: SparkSession, source_dir: str, target_dir: str
) -> DataFrame:
    """Add profiles for any unprofiled loads to the `load_profiles` table and return the full table.

    Loads are tracked by ID, so a load that compaction has moved to other files isn't counted twice.
    All new profiles are committed in a single write.
    """
    landed_paths = resolve_table_paths(spark, "landed_invoices", source_dir, target_dir)
    if not landed_paths:
        raise ValueError(
            "Neither the source nor the target has a table landed_invoices"
        )
    profiles_dir = f"{target_dir}/load_profiles"
    reader = spark.read.schema(PROFILE_SCHEMA)
    folders = list_current_folders(spark, profiles_dir)
    profiles_df = reader.parquet(*folders)

    def group_load_ids_by_file(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy("file_path")
            .agg(F.collect_list("_load_id").alias("summary"))
        )

    file_index = FileIndex(
        spark,
        landed_paths,
        f"{target_dir}/landed_file_index",
        "_load_id string",
        group_load_ids_by_file,
    )
    # Small enough to collect: roughly one load ID per night since the last run.
    unprofiled_df = file_index.files.select(F.explode("summary")).subtract(
        profiles_df.select("_load_id")
    )
    new_load_ids = sorted(load_id for (load_id,) in unprofiled_df.collect())
    log.info("Loads to profile: %s", {"loads": new_load_ids})
    if not new_load_ids:
        return profiles_df

    new_rows_df = file_index.read(
        F.arrays_overlap("summary", F.lit(new_load_ids))
    ).filter(F.col("_load_id").isin(new_load_ids))
    new_profiles_df = _profile_loads(
        new_rows_df
        if landed_paths[0].endswith(".parquet")
        else new_rows_df.drop(MONTH_COLUMN)
    )
    if len(folders) < MAX_FOLDERS:
        new_profiles_df.write.parquet(
            next_write_folder(spark, profiles_dir, append=True)
        )
    else:
        profiles_df.unionByName(new_profiles_df).write.parquet(
            next_write_folder(spark, profiles_dir)
        )
    return reader.parquet(*list_current_folders(spark, profiles_dir))


def _quality_band(filled_rows: Column, total_rows: Column) -> Column:
    """Return the quality band (0 to 3), using integer arithmetic to avoid rounding errors at the thresholds."""
    return sum(
        (100 * filled_rows >= threshold * total_rows).cast("int")
        for threshold in QUALITY_BAND_THRESHOLDS
    )


def load_quality_monitor(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Profile the loads added since the last run and flag columns whose completeness fell to a lower quality band.

    Returns the `load_quality` table, with one row per load and column. Loads are numbered by their
    earliest extraction time. A value counts as filled unless it is null or an empty string, and a column
    missing from a load has no filled rows. `earlier_pct` is the completeness across all previous loads,
    and `distinct_estimate` is the approximate cumulative distinct count, including the current load.
    """
    target_dir = target_dir or scratch_dir(spark)
    profiles_df = _update_load_profiles(spark, source_dir, target_dir)

    # The profiles are small: one row per load (roughly one a night) and table column.
    column_names = [
        name for (name,) in profiles_df.select("column_name").distinct().collect()
    ]
    dense_profiles_df = (
        profiles_df.select("_load_id", "extracted_at", "load_rows")
        .distinct()
        .withColumn("column_name", F.explode(F.lit(column_names).cast("array<string>")))
        .join(
            profiles_df.drop("extracted_at", "load_rows"),
            ["_load_id", "column_name"],
            "left",
        )
        .fillna({"filled_rows": 0})
    )
    load_window = Window.partitionBy("column_name").orderBy("extracted_at", "_load_id")
    prior_window = load_window.rowsBetween(Window.unboundedPreceding, -1)
    filled_rows = F.col("filled_rows")
    load_rows = F.col("load_rows")
    prior_filled_rows = F.sum(filled_rows).over(prior_window)
    prior_load_rows = F.sum(load_rows).over(prior_window)
    quality_df = dense_profiles_df.select(
        "_load_id",
        "column_name",
        F.row_number().over(load_window).alias("load_no"),
        load_rows,
        filled_rows,
        (100 * prior_filled_rows / prior_load_rows).alias("earlier_pct"),
        F.coalesce(
            _quality_band(filled_rows, load_rows)
            < _quality_band(prior_filled_rows, prior_load_rows),
            F.lit(False),
        ).alias("band_dropped"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(load_window)).alias(
            "distinct_estimate"
        ),
    )
    folder = next_write_folder(spark, f"{target_dir}/load_quality")
    quality_df.write.parquet(folder)
    quality_df = spark.read.schema(quality_df.schema).parquet(folder)

    degraded_df = (
        quality_df.filter(F.col("band_dropped"))
        .groupBy("_load_id")
        .agg(F.sort_array(F.collect_list("column_name")))
    )
    log.info(
        "Quality bands dropped: %s",
        {"columns_by_load": dict(sorted(degraded_df.collect()))},
    )
    return quality_df


def approx_landed_profile(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return each column's completeness and approximate distinct count across all loads, scanning only new loads.

    Covers every row ever landed, including rows since replaced by a merge or compaction.
    """
    profiles_df = _update_load_profiles(
        spark, source_dir, target_dir or scratch_dir(spark)
    )
    row_count = (
        profiles_df.select("_load_id", "load_rows")
        .distinct()
        .agg(F.sum("load_rows"))
        .scalar()
    )
    return (
        profiles_df.groupBy("column_name")
        .agg(
            F.count("*").alias("loads"),
            F.sum("filled_rows").alias("filled_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
        .withColumn("filled_pct", 100 * F.col("filled_rows") / row_count)
    )
