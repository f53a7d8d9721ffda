"""A file-level index for data skipping on a growing table, so that a job opens only the files it needs.

A file is identified by its path, size and modification time, and is summarized once, by the first run
that discovers it. A modification-time watermark would not be enough: a file can be moved in long after
it was written, and an old file can contain rows that only become due later. The index doesn't track job
progress, so an interrupted run loses nothing, and a deleted index is simply rebuilt.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcel_ledger.sources.folders import (
    MULTI_FOLDER_READ_OPTIONS,
    MAX_FOLDERS,
    escape_glob,
    list_current_folders,
    next_write_folder,
)

log = logging.getLogger(__name__)

FILE_KEY_COLUMNS = ["file_path", "file_size", "file_modification_time"]


class FileIndex:
    """An index with a `summary` per file of the Parquet table at `table_paths`, stored in the target table `index_dir`.

    `summarize` receives the new files' rows, with `columns` and `file_path`, and returns one
    (file_path, summary) row per file. Empty files have a null summary. `indexed_in` is the index
    `version` in which a file was first added. The index is refreshed on construction.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_paths: Sequence[str],
        index_dir: str,
        columns: str,
        summarize: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._table_paths = table_paths
        # binaryFile reads only metadata when the content isn't selected, so a few tasks can list many files.
        file_listing = (
            spark.read.load(list(table_paths), "binaryFile", recursiveFileLookup=True)
            .select("path", *(f"_metadata.{name}" for name in FILE_KEY_COLUMNS))
            .coalesce(spark.sparkContext.defaultParallelism)
        )
        empty_df = spark.createDataFrame(
            [], StructType.fromDDL(columns).add("file_path", "string")
        )
        schema = (
            file_listing.drop("path")
            .schema.add(summarize(empty_df).schema["summary"])
            .add("indexed_in", "string")
        )

        def join_index_entries() -> DataFrame:
            entries = spark.read.schema(schema).parquet(
                *list_current_folders(spark, index_dir)
            )
            return file_listing.join(entries, FILE_KEY_COLUMNS, "left")

        self.files = join_index_entries()
        is_new = F.col("indexed_in").isNull()
        new_rows = self.read(is_new, spark.read.schema(columns))
        if new_rows is not None:
            should_compact = len(list_current_folders(spark, index_dir)) >= MAX_FOLDERS
            folder = next_write_folder(spark, index_dir, append=not should_compact)
            new_entries = (
                self.files.filter(is_new)
                .select(FILE_KEY_COLUMNS)
                .join(
                    summarize(new_rows.select("*", "_metadata.file_path")),
                    "file_path",
                    "left",
                )
                .withColumn("indexed_in", F.lit(folder.rpartition("/")[2]))
            )
            new_entries.unionByName(
                self.files.filter(~is_new & F.lit(should_compact)).drop("path")
            ).write.parquet(folder)
            self.files = join_index_entries()
        self.version = max(
            list_current_folders(spark, index_dir), default=""
        ).rpartition("/")[2]

    def read(
        self, predicate: Column, reader: DataFrameReader | None = None
    ) -> DataFrame | None:
        """Read all rows and columns of the files that match `predicate`, or return None if no file matches.

        Skipped files aren't opened, even for schema inference. Paths are collected to the driver only if some are skipped.
        """
        matched_count, total_count = self.files.agg(
            F.count_if(predicate), F.count("*")
        ).first()
        log.info(
            "Files chosen: %s",
            {"chosen": matched_count, "skipped": total_count - matched_count},
        )
        if not matched_count:
            return None
        reader = (reader or self._spark.read).options(
            **MULTI_FOLDER_READ_OPTIONS, mergeSchema=True
        )
        if matched_count == total_count:
            return reader.parquet(*self._table_paths)
        if len(self._table_paths) == 1:
            reader = reader.option("basePath", self._table_paths[0])
        return reader.parquet(
            *(
                escape_glob(path)
                for (path,) in self.files.filter(predicate).select("path").collect()
            )
        )
