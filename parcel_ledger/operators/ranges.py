"""Sort a table into range partitions of roughly equal size, using fixed-size histograms.

`orderBy` reads all columns just to sample its bounds, and sends all rows of one key to one task. A
quantile sketch precise enough for thousands of partitions is larger than the column itself, and a
single task has to merge the sketches of all partitions. This module instead builds a histogram of
the key with an ordinary aggregate, and refines only the bins too coarse to place a partition boundary.
"""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of histogram bins per pass over the keys, independent of the row and partition counts.
PASS_CELLS = 1 << 15
# A partition boundary may be off by up to 1 / PRECISION of a partition's rows.
PRECISION = 4

# Sentinel for null keys, so that they sort last.
MAX_KEY = 2**63 - 1


class HistogramBin(NamedTuple):
    """Row count for the keys from `low` to `high`, inclusive. Both bounds occur in the data."""

    low: int
    high: int
    rows: int


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal with a single JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _find_range_index(lower_bounds: Sequence[int], key: Column) -> Column:
    """Binary search the sorted `lower_bounds` for the index of the last bound <= `key`, or 0 if there is none."""
    bounds = _array_literal(lower_bounds)
    steps = [1 << bit for bit in reversed(range((len(lower_bounds) - 1).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step) <= key, index + step).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance) if steps else F.lit(0)


def _finer_cells(keys: DataFrame, cells: list[HistogramBin]) -> list[HistogramBin]:
    """Split the sorted bins into up to `PASS_CELLS` finer bins, allocating more to those with more rows."""
    spare_bins = PASS_CELLS - 2 * len(cells)
    total_rows = sum(bin_.rows for bin_ in cells)
    widths = [
        (bin_.high - bin_.low) // (2 + spare_bins * bin_.rows // total_rows) + 1
        for bin_ in cells
    ]
    lows, highs, _ = zip(*cells)
    key, bin_index = F.col("key"), F.col("place")
    histogram_df = (
        keys.withColumn("place", _find_range_index(lows, key))
        .filter(
            key.between(
                F.get(_array_literal(lows), bin_index),
                F.get(_array_literal(highs), bin_index),
            )
        )
        .groupBy(
            bin_index,
            F.call_function(
                "div",
                key - F.get(_array_literal(lows), bin_index),
                F.get(_array_literal(widths), bin_index),
            ),
        )
        .agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.count("*").alias("rows"),
        )
        .select(*HistogramBin._fields)
    )
    return [HistogramBin(*row) for row in histogram_df.collect()]


def build_key_histogram(keys: DataFrame, num_partitions: int) -> list[HistogramBin]:
    """Return sorted histogram bins for the bigint column `key`.

    Bins that span a boundary between equal-sized partitions are refined until they are small or hold a single key.
    """
    low, high, non_null_rows, total_rows = keys.agg(
        F.min("key"), F.max("key"), F.count("key"), F.count("*")
    ).first()
    bins = [
        bin_
        for bin_ in (
            HistogramBin(low, high, non_null_rows),
            HistogramBin(MAX_KEY, MAX_KEY, total_rows - non_null_rows),
        )
        if bin_.rows
    ]
    while True:
        coarse_bins = [
            bin_
            for bin_, end_rank in zip(bins, accumulate(bin_.rows for bin_ in bins))
            if bin_.low < bin_.high
            and bin_.rows * num_partitions * PRECISION > total_rows
            and (end_rank - bin_.rows) * num_partitions // total_rows
            < (end_rank - 1) * num_partitions // total_rows
        ]
        if not coarse_bins:
            return bins
        # Each pass takes as many bins as it can refine to twice the required resolution.
        cumulative_costs = accumulate(
            2 * PRECISION * bin_.rows * num_partitions // total_rows
            for bin_ in coarse_bins
        )
        bins_to_refine = [
            bin_
            for bin_, cost in zip(coarse_bins, cumulative_costs)
            if cost <= PASS_CELLS
        ] or coarse_bins[:1]
        bins = sorted(
            {*bins, *_finer_cells(keys, bins_to_refine)} - set(bins_to_refine)
        )


def range_partition_and_sort(
    df: DataFrame, key: Column, num_partitions: int, salt_cols: Sequence[str]
) -> DataFrame:
    """Sort by a bigint key, nulls last, into `num_partitions` partitions of roughly equal size.

    A key that spans several partitions is distributed proportionally among them by a hash of `salt_cols`
    and the source partition id, so the assignment is deterministic across task retries.
    """
    bins = build_key_histogram(df.select(key.alias("key")), num_partitions)
    total_rows = sum(bin_.rows for bin_ in bins)
    if not total_rows:
        return df

    # Entries are (lower bound, first rank, number of ranks to salt over). Bins in the same partition share an entry.
    entries: list[tuple[int, int, int]] = []
    for bin_, first_rank in zip(
        bins, accumulate((bin_.rows for bin_ in bins), initial=0)
    ):
        partition_id = first_rank * num_partitions // total_rows
        if (
            bin_.low == bin_.high
            and partition_id
            < (first_rank + bin_.rows - 1) * num_partitions // total_rows
        ):
            entries.append((bin_.low, first_rank, bin_.rows))
        elif (
            not entries or entries[-1][1] * num_partitions // total_rows < partition_id
        ):
            entries.append((bin_.low, first_rank, 1))
    lower_bounds, first_ranks, rank_counts = zip(*entries)

    entry_index = F.col("_place")
    salt = F.xxhash64(*salt_cols, F.spark_partition_id())
    rank = F.get(_array_literal(first_ranks), entry_index) + F.pmod(
        salt, F.get(_array_literal(rank_counts), entry_index)
    )
    return (
        df.withColumn("_key", F.coalesce(key, F.lit(MAX_KEY)))
        .withColumn("_place", _find_range_index(lower_bounds, F.col("_key")))
        .withColumn(
            "_range",
            F.call_function("div", rank * num_partitions, F.lit(total_rows)).cast(
                "int"
            ),
        )
        .repartitionById(num_partitions, "_range")
        .sortWithinPartitions("_key")
        .drop("_key", "_place", "_range")
    )
