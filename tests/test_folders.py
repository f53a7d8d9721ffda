from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from parcel_ledger import RUN_TIME
from parcel_ledger.plans.invoice_loads import compact_table
from parcel_ledger.sources.folders import (
    list_current_folders,
    ensure_checkpoint_dir,
    export_path,
    next_write_folder,
    resolve_table_paths,
)
from tests.inspection import (
    column,
    read_csv_rows,
    list_export_names,
    stopped_while_writing,
    read_target_table,
)

TABLE = "odd name é+100%"


@pytest.fixture
def write(spark, target):
    def write_ids(*ids: int, append: bool = False) -> None:
        df = spark.range(10).filter(F.col("id").isin(*ids))
        df.write.parquet(next_write_folder(spark, f"{target}/{TABLE}", append))

    return write_ids


def test_unwritten_table_has_no_folders(spark, target):
    assert list_current_folders(spark, f"{target}/{TABLE}") == []


def test_table_contains_latest_overwrite_and_subsequent_appends(spark, target, write):
    write(0, append=True)
    write(1, 2)
    for _ in range(10):
        write(3, append=True)
    assert column(read_target_table(spark, target, TABLE), "id") == [1, 2, *[3] * 10]


def test_empty_overwrite_clears_rows_and_preserves_schema(spark, target, write):
    write(1)
    write()
    df = read_target_table(spark, target, TABLE)
    assert df.columns == ["id"] and df.isEmpty()


@pytest.mark.parametrize("append", [False, True])
def test_interrupted_write_leaves_table_unchanged_and_writable(
    spark, target, write, append
):
    write(1)
    with stopped_while_writing(TABLE):
        write(2, append=append)
    assert column(read_target_table(spark, target, TABLE), "id") == [1]
    write(3, append=True)
    assert column(read_target_table(spark, target, TABLE), "id") == [1, 3]


def test_reader_keeps_snapshot_during_overwrite(spark, target, write):
    write(1)
    snapshot_df = read_target_table(spark, target, TABLE)
    snapshot_df.withColumn("id", F.col("id") + 1).write.parquet(
        next_write_folder(spark, f"{target}/{TABLE}")
    )
    assert (
        snapshot_df.first().id,
        read_target_table(spark, target, TABLE).first().id,
    ) == (1, 2)


def test_second_concurrent_write_to_same_folder_fails(spark, target, write):
    folder = next_write_folder(spark, f"{target}/{TABLE}", append=True)
    write(1, append=True)
    with pytest.raises(AnalysisException, match="already exists"):
        spark.range(1).write.parquet(folder)
    assert column(read_target_table(spark, target, TABLE), "id") == [1]


def test_table_paths_fall_back_to_source_until_target_exists(spark, source, target):
    source_dir = source(void_state=[{}])
    assert resolve_table_paths(spark, "landed_invoices", source_dir, target) == []
    assert resolve_table_paths(spark, "void_state", source_dir, target) == [
        f"file:{source_dir}/void_state.parquet"
    ]
    spark.range(1).write.parquet(next_write_folder(spark, f"{target}/void_state"))
    assert resolve_table_paths(
        spark, "void_state", source_dir, target
    ) == list_current_folders(spark, f"{target}/void_state")


def test_compaction_merges_folders_and_preserves_rows_and_order(spark, target, write):
    with pytest.raises(ValueError, match="no table"):
        compact_table(spark, target, TABLE)
    write(1, 5, append=True)
    write(1, 2, append=True)
    assert compact_table(spark, target, TABLE).collect() == [(1,), (5,), (1,), (2,)]
    assert len(list_current_folders(spark, f"{target}/{TABLE}")) == 1
    assert column(read_target_table(spark, target, TABLE), "id") == [1, 1, 2, 5]


def test_export_does_not_overwrite_existing_export(spark, target):
    for row_count in (1, 2):
        spark.range(row_count).write.csv(
            export_path(spark, target, "numbers", RUN_TIME), header=True
        )
    assert list_export_names(target) == [
        "numbers_20260228_020000.csv",
        "numbers_20260228_020000_2.csv",
    ]
    assert [
        len(read_csv_rows(Path(target, "exports", name)))
        for name in list_export_names(target)
    ] == [1, 2]


def test_checkpoints_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = ensure_checkpoint_dir(spark)
    checkpoint_file = (
        spark.range(3)
        .checkpoint()
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert checkpoint_dir.removeprefix("file:") in checkpoint_file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
