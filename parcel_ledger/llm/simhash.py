"""Near-duplicate clustering by Hamming distance between SimHash fingerprints (Charikar, STOC 2002).

The similarity join follows HmSearch (Zhang et al., SSDBM 2013). When split into k // 2 + 1 segments, two
fingerprints within Hamming distance k have a segment that differs by at most one bit. Each segment is
therefore indexed once per bit, with a wildcard at that position. These variants are the join keys for
candidate pairs, which are then verified by exact distance.

Near duplicates can skew a variant's bucket, making it too large to self-join. Its members differ in only some
bits, so the split is applied recursively to those bits until every bucket is small. No matching pair is missed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_ledger.llm.batches import split_batches_by_bytes, map_distinct
from parcel_ledger.llm.near_duplicates import find_connected_components
from parcel_ledger.operators.balancing import salted_join
from parcel_ledger.sources.folders import checkpoint_step, drop_size_estimate

HASH_SEED = 42
MAX_DISTANCE = 7

# Per-task sizing: shingles held in memory at once, and fingerprints expanded into variants.
SHINGLE_BATCH_SIZE = 1 << 15
FINGERPRINTS_PER_TASK = 50_000

# Broadcast threshold for shared variants (40 bytes each). Spark's size estimate assumes every variant is shared.
MAX_BROADCAST_BUCKETS = 500_000


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's 64-bit SimHash. A bit is set if it is set in more than half of the shingle hashes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.large_binary())
    text_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    ends = np.cumsum(np.bincount(text_idx, minlength=len(texts)))
    starts = np.flatnonzero(
        (np.arange(len(words)) + shingle_words <= ends[text_idx])
        | (np.diff(text_idx, prepend=-1) > 0)
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    separator = pa.scalar(b" ", words.type)
    for offset in range(0, len(starts), SHINGLE_BATCH_SIZE):
        batch_starts = starts[offset : offset + SHINGLE_BATCH_SIZE]
        batch_text_idx = text_idx[batch_starts]
        word_indices = (
            pa.array(batch_starts + i, mask=batch_starts + i >= ends[batch_text_idx])
            for i in range(shingle_words)
        )
        shingles = pc.binary_join_element_wise(
            *map(words.take, word_indices), separator, null_handling="skip"
        )
        hashes = map(
            xxhash.xxh64_intdigest,
            shingles.to_numpy(zero_copy_only=False),
            repeat(HASH_SEED),
        )
        bits = np.unpackbits(
            np.fromiter(hashes, "<u8", len(batch_starts)).view(np.uint8),
            bitorder="little",
        ).reshape(-1, 64)
        text_offsets = np.flatnonzero(np.diff(batch_text_idx, prepend=-1))
        bit_counts[batch_text_idx[text_offsets]] += np.add.reduceat(
            bits, text_offsets, dtype=np.uint16
        )
    is_set = (
        2 * bit_counts > np.bincount(text_idx[starts], minlength=len(texts))[:, None]
    )
    return np.packbits(is_set, bitorder="little").view("<i8")


def build_variant_masks(varying_bits: int, num_segments: int) -> list[int]:
    """Split the bits set in `varying_bits` into segments, and return the mask of ignored bits for each variant.

    A variant ignores its one wildcard bit and all other segments. Masks are signed 64-bit integers.
    """
    bits = [1 << position for position in range(64) if varying_bits >> position & 1]
    segments = [
        bits[len(bits) * i // num_segments : len(bits) * (i + 1) // num_segments]
        for i in range(num_segments)
    ]
    masks = [
        sum(bits) - sum(segment) + wildcard
        for segment in segments
        for wildcard in segment
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _bucket_members(variants: DataFrame) -> DataFrame:
    """Return the members of each bucket with multiple fingerprints, along with its `size` and `varying` bits.

    A variant's bucket holds all fingerprints that match its fixed bits. Buckets with the same `common` and `varying`
    bits have the same members (e.g. all variants of a segment that the members share exactly), so they are deduplicated.
    """
    variants = variants.withColumn(
        "fixed", F.col("fingerprint").bitwiseAND(F.bitwise_not("open"))
    )
    common_bits = F.bit_and("fingerprint")
    union_bits = F.bit_or("fingerprint")
    buckets = checkpoint_step(
        variants.groupBy("open", "fixed")
        .agg(
            F.count("*").alias("size"),
            common_bits.alias("common"),
            common_bits.bitwiseXOR(union_bits).alias("varying"),
        )
        .filter(F.col("size") > 1)
        .groupBy("common", "varying", "size")
        .agg(F.min("open").alias("open"))
        .withColumn("fixed", F.col("common").bitwiseAND(F.bitwise_not("open")))
    )
    if buckets.count() <= MAX_BROADCAST_BUCKETS:
        members = variants.join(F.broadcast(buckets), ["open", "fixed"])
    else:
        members = salted_join(variants, buckets, "open", "fixed")
    return checkpoint_step(members.drop("open", "fixed"))


def find_near_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = 128
) -> DataFrame:
    """Return the unique (high, low) pairs of distinct `fingerprint` values within Hamming distance `max_distance`.

    The input is scanned multiple times. Buckets larger than `bucket_size` are split again; this doesn't affect the result.
    """
    num_segments = max_distance // 2 + 1
    # Splitting a bucket requires two varying bits per segment, which any bucket above this size is guaranteed to have.
    is_oversized = F.col("size") > max(bucket_size, 2 ** (2 * num_segments - 1))
    high, low = F.col("high"), F.col("low")
    is_match = (high > low) & (F.bit_count(high.bitwiseXOR(low)) <= max_distance)

    @F.arrow_udf("array<long>")
    def variant_masks_udf(varying_bits: pa.Array) -> pa.Array:
        return map_distinct(
            varying_bits,
            lambda bits: build_variant_masks(bits, num_segments),
            pa.list_(pa.int64()),
        )

    def repartition_by_fingerprint(df: DataFrame, row_count: int) -> DataFrame:
        num_partitions = max(
            row_count // FINGERPRINTS_PER_TASK + 1,
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return df.repartition(num_partitions, "fingerprint")

    initial_masks = F.explode(
        F.lit(build_variant_masks(-1, num_segments)).cast("array<long>")
    ).alias("open")
    variants = repartition_by_fingerprint(fingerprints, fingerprints.count()).select(
        "fingerprint", initial_masks
    )
    pair_dfs = []
    while True:
        members = _bucket_members(variants)
        small_df, oversized_df = members.filter(~is_oversized).drop(
            "size"
        ), members.filter(is_oversized)
        left_df, right_df = (
            small_df.withColumnRenamed("fingerprint", name) for name in ("high", "low")
        )
        pair_dfs.append(
            left_df.join(right_df, ["common", "varying"])
            .filter(is_match)
            .select("high", "low")
        )
        if not (row_count := oversized_df.count()):
            return reduce(DataFrame.union, pair_dfs).distinct()
        variants = repartition_by_fingerprint(oversized_df, row_count).select(
            "fingerprint", F.explode(variant_masks_udf("varying")).alias("open")
        )
        variants = drop_size_estimate(checkpoint_step(variants.distinct()))


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 128,
) -> DataFrame:
    """Return each row's doc_id, fingerprint (16 hex digits) and component_id (its connected component's smallest id).

    Rows are connected if their fingerprints differ in at most `max_distance` bits. A fingerprint is computed from
    the XXH64 hashes of all shingles, including duplicates. Texts are split on ASCII whitespace, only A-Z are
    lowercased, and a text with fewer than `shingle_words` words forms a single shingle.

    Null, empty or blank texts have fingerprint zero and are matched like any other. Long texts are not truncated,
    and a bit that is set in exactly half the hashes is 0. Every row is returned and clustered by its own text, even
    if its id is duplicated or null; a component with only null ids has a null component_id. Empty input gives empty
    output. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive, and max_distance from 0 to {MAX_DISTANCE}"
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            fingerprints = compute_fingerprints(batch["text"], shingle_words)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    doc_fingerprints = checkpoint_step(
        docs.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")
    )
    distinct_df = checkpoint_step(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_connected_components(
        find_near_fingerprint_pairs(distinct_df, max_distance, bucket_size)
    ).toDF("fingerprint", "root")

    with_roots = checkpoint_step(
        distinct_df.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    components = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    labels = salted_join(with_roots, components, "root")
    return salted_join(doc_fingerprints, labels, "fingerprint").select(
        "doc_id", fingerprint_hex, "component_id"
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster, linking within Hamming distance 2."""
    return simhash_components(spark.read.parquet(f"{source_dir}/documents.parquet"))
