"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The first
four preserve the input schema. Each result is written to Parquet and read back, so no stage
recomputes an earlier one and intermediate results can be inspected.
"""

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_ledger.__main__ import main
from parcel_ledger.llm.near_duplicates import jaccard_components
from parcel_ledger.llm.personal_data import mask_personal_data
from parcel_ledger.llm.quality_classifier import (
    THRESHOLD_SCORE,
    fit_ranker,
    quality_score,
)
from parcel_ledger.llm.quality_rules import evaluate_quality_rules
from parcel_ledger.llm.token_output import pack_documents
from parcel_ledger.operators.balancing import add_row_numbers
from parcel_ledger.sources.folders import (
    list_current_folders,
    next_write_folder,
    scratch_dir,
)

# Broadcast up to this many fixed-size keys to avoid shuffling the document text. Larger sets use a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000

# By default Spark sends 10,000 rows per Arrow batch to Python. With full documents, those buffers take hundreds of
# megabytes of off-heap memory, which the executor retains through all five stages.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def _limit_arrow_batches(spark: SparkSession) -> bool:
    """Set the session's Arrow batch size limit if none is configured. Return True if this call set it."""
    is_unset = spark.conf.get(ARROW_BATCH_SETTING, None) is None
    if is_unset:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return is_unset


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the threshold of a ranker trained on the labels in `sf_dir`.

    Each row is scored on its full text, even if null or empty, so duplicate rows are kept or dropped
    together. All rows are kept unless the labels include both classes. Empty input returns no rows, and
    extra columns pass through. As the first stage, this also sets the session's Arrow batch limit if unset.
    """
    _limit_arrow_batches(spark)
    ranker = fit_ranker(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality_score(ranker) >= THRESHOLD_SCORE)


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts count as too short, and there is no maximum length. Rows with duplicate or null
    ids are evaluated independently. Empty input returns no rows, and extra columns pass through.
    """
    rejected = (
        evaluate_quality_rules(docs)
        .filter(~F.col("kept"))
        .select(
            F.col("doc_id").alias("id"),
            F.xxhash64("doc_id", "lang", "text_hash", "source").alias("key"),
        )
        .checkpoint()
    )
    if rejected.count() <= MAX_BROADCAST_KEYS:
        rejected = F.broadcast(rejected)
    row_key = F.xxhash64("doc_id", "lang", F.xxhash64("text"), "source")
    return docs.join(
        rejected,
        (row_key == rejected["key"]) & docs["doc_id"].eqNullSafe(rejected["id"]),
        "left_anti",
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on full text, keeping the row with the smallest id in each near-duplicate group.

    Grouping uses text only, so rows with duplicate or null ids are kept unless their text is a duplicate.
    Within a group, null ids sort last and ties are broken by text. Texts with no words are never
    grouped and are all kept. Empty input returns no rows, and extra columns pass through.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("number")
    )
    row_count, id_count = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if id_count < row_count:
        # Some ids are duplicated or null, so use row numbers in the same order as a surrogate key.
        keyed_docs = add_row_numbers(
            keyed_docs.drop("number"),
            [F.asc_nulls_last("row.doc_id"), "row.text"],
            "number",
        )

    components = jaccard_components(
        keyed_docs.select(F.col("number").alias("doc_id"), "row.text")
    )
    duplicates = components.filter(F.col("component_id") != F.col("doc_id")).select(
        F.col("doc_id").alias("number")
    )
    duplicates = duplicates.checkpoint()
    if duplicates.count() <= MAX_BROADCAST_KEYS:
        duplicates = F.broadcast(duplicates)
    return keyed_docs.join(duplicates, "number", "left_anti").select("row.*")


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII anywhere in the text with placeholders such as `<EMAIL>`, and recompute n_chars.

    All rows are kept, including duplicates. Null text stays null with a null n_chars, and empty text
    stays empty. Empty input returns no rows, and extra columns pass through.
    """
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4,096-token sequences, returning one row per segment with its token ids.

    Null or empty text yields only the EOS token, and long text spans several sequences. All rows are packed,
    ordered by id (nulls first) and then by text. Empty input returns no rows, and extra columns are ignored.
    """
    segments = pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return segments.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_outliers),
    ("near_duplicates", drop_near_duplicates),
    ("pii", mask_private_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments.

    Stage outputs are written to `target_dir`, which defaults to a new folder in the shared checkpoint directory.
    An interrupted run resumes there after its last completed stage, so use a new target for new documents.
    """
    target_dir = target_dir or scratch_dir(spark)
    did_set_limit = _limit_arrow_batches(spark)
    try:
        docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
        for stage_number, (name, stage) in enumerate(STAGES, start=1):
            stage_dir = f"{target_dir}/{stage_number}_{name}"
            if not list_current_folders(spark, stage_dir):
                stage(spark, docs, sf_dir).write.parquet(
                    next_write_folder(spark, stage_dir)
                )
            docs = spark.read.parquet(*list_current_folders(spark, stage_dir))
        return docs
    finally:
        if did_set_limit:
            spark.conf.unset(ARROW_BATCH_SETTING)


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
