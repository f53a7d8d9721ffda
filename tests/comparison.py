"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same Parquet tables."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(table / "*.parquet" if table.is_dir() else table)
        ).create_view(table.stem)
    return connection


def _to_hashable(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        expected_columns = relation.columns
        expected = to_multiset(relation.fetchall())
    assert (
        result_df.columns == expected_columns
    ), f"{result_df.columns} != {expected_columns}"
    actual = to_multiset(result_df)
    assert (
        actual == expected
    ), f"only in Spark: {list(actual - expected)[:3]}; only in SQL: {list(expected - actual)[:3]}"
