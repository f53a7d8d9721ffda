"""Range partitions are sorted and balanced for any key distribution, and the key histogram stays bounded in size."""

import itertools

import pytest
from pyspark.sql import functions as F

from parcel_ledger.operators import ranges
from parcel_ledger.operators.ranges import build_key_histogram, range_partition_and_sort

ROW_COUNT = 60_000
HOUR_MICROS = 3_600_000_000
KEY_DISTRIBUTIONS = {
    "even": f"pmod(xxhash64(id), {5000 * HOUR_MICROS})",
    "a hot key": f"if(id % 3 = 0, {77 * HOUR_MICROS}, pmod(xxhash64(id), {5000 * HOUR_MICROS}))",
    "hot nulls": f"if(id % 3 = 0, NULL, id - {ROW_COUNT // 2})",
    "a hot second and outliers": f"if(id % 1000 = 0, (id - 30000) * {1000 * HOUR_MICROS}, pmod(xxhash64(id), 1000000))",
    "few keys": "id % 7",
    "only nulls": "CAST(NULL AS BIGINT)",
}


def make_keyed_df(spark, key_expr: str, row_count: int = ROW_COUNT):
    return spark.range(0, row_count, 1, 8).withColumn("key", F.expr(key_expr))


@pytest.fixture
def pass_sizes(monkeypatch) -> list[int]:
    """Record the number of histogram buckets returned by each pass over the keys."""
    sizes = []
    original_finer_cells = ranges._finer_cells

    def spy_finer_cells(keys_df, buckets):
        refined_buckets = original_finer_cells(keys_df, buckets)
        sizes.append(len(refined_buckets))
        return refined_buckets

    monkeypatch.setattr(ranges, "_finer_cells", spy_finer_cells)
    return sizes


@pytest.mark.parametrize("shape", KEY_DISTRIBUTIONS)
def test_partitions_are_complete_sorted_and_balanced(spark, shape):
    sorted_df = range_partition_and_sort(
        make_keyed_df(spark, KEY_DISTRIBUTIONS[shape]), F.col("key"), 20, ["id"]
    )
    data = sorted_df.withColumn("range", F.spark_partition_id()).toArrow().to_pydict()
    assert sorted_df.columns == ["id", "key"] and sorted(data["id"]) == list(
        range(ROW_COUNT)
    )
    assert data["key"] == sorted(data["key"], key=lambda key: (key is None, key))
    partition_sizes = [
        len(list(group)) for _, group in itertools.groupby(data["range"])
    ]
    assert len(partition_sizes) == 20 and max(partition_sizes) < 1.35 * ROW_COUNT / 20


@pytest.mark.parametrize(
    ("rows", "range_count"), [(200_000, 8), (4_000_000, 8), (4_000_000, 5000)]
)
def test_histogram_size_is_bounded_regardless_of_row_and_range_count(
    spark, pass_sizes, rows, range_count
):
    buckets = build_key_histogram(
        make_keyed_df(spark, KEY_DISTRIBUTIONS["a hot key"], rows), range_count
    )
    assert len(pass_sizes) <= 3 and max(pass_sizes) <= ranges.PASS_CELLS
    assert sum(bucket.rows for bucket in buckets) == rows
    assert (
        max(bucket.rows for bucket in buckets if bucket.low < bucket.high)
        <= rows / range_count / ranges.PRECISION
    )


def test_pass_size_stays_bounded_when_range_count_exceeds_bucket_limit(
    spark, pass_sizes, monkeypatch
):
    monkeypatch.setattr(ranges, "PASS_CELLS", 64)
    buckets = build_key_histogram(make_keyed_df(spark, KEY_DISTRIBUTIONS["even"]), 70)
    assert (
        max(pass_sizes) <= 64
        and max(bucket.rows for bucket in buckets) <= ROW_COUNT / 70
    )


def test_empty_input_returns_empty_output(spark):
    assert (
        range_partition_and_sort(
            make_keyed_df(spark, "id", 0), F.col("key"), 4, ["id"]
        ).collect()
        == []
    )
