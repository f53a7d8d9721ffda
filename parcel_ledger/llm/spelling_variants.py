"""Spelling variant clustering: group the words of a corpus with more frequent words at edit distance 1.

Neighbours (words at edit distance 1) are found with a bit-sliced index: for each position and letter, a
bitset of the words that have that letter there. A query word is compared letter by letter against 64
indexed words at a time, using one bitset for exact matches so far and one for matches with a single edit.
After an insertion, the second bitset is matched against the index shifted by one position.

Comparing every word against the whole vocabulary would take quadratic time, so the search uses blocking.
Two neighbours are identical outside the half in which they first differ, so words that are identical outside
a half form a block. Oversized blocks are split in half recursively. Every pair is found exactly once.
"""

import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_ledger.operators.balancing import salted_join
from parcel_ledger.sources.folders import checkpoint_step

# Regex character class for words, applied after lowercasing A-Z: a-z and the upper quarter of Latin-1.
LETTERS = "a-zÀ-ÿ"

# Blocks are hash-partitioned into indexes of about this many vocabulary words. Each must fit in a task's memory.
WORDS_PER_INDEX = 25_000

ALL_BITS = np.uint64(2**64 - 1)


def extract_words(docs: DataFrame, min_length: int = 5) -> DataFrame:
    """Return a (doc_id, word) row for each maximal run of at least `min_length` letters, with A-Z lowercased.

    Null or empty texts yield no rows, long texts are not truncated, and duplicate rows are not deduplicated.
    """
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_length},}}+"), 0)
    return docs.select("doc_id", F.explode(words).alias("word"))


def _build_word_blocks(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Assign words to blocks. A `block` holds words of `length` or `length` + 1 that differ only from `low` to `high`.

    A block is split in half until it has at most `block_words` words, or until it spans a single
    letter, at which point its size is bounded by the alphabet size.
    """
    word = F.col("word")
    low = F.col("low")
    high = F.col("high")
    middle = F.shiftright(low + high, 1)
    halves = F.array(
        F.struct(low, middle.alias("high")), F.struct(middle.alias("low"), high)
    )
    spans = F.inline(
        F.when(high - low > 1, halves).otherwise(F.array(F.struct(low, high)))
    )
    block_key = F.xxhash64(
        "length", low, high, F.left(word, low), F.right(word, F.col("length") - high)
    )

    members = vocabulary.withColumn(
        "length", F.explode(F.array(F.length(word), F.length(word) - 1))
    )
    members = members.withColumns({"low": F.lit(0), "high": F.col("length")})
    finished_dfs = []
    while True:
        members = members.select("word", "n", "length", spans).withColumn(
            "block", block_key
        )
        oversized_df = checkpoint_step(
            members.filter(high - low > 1)
            .groupBy("block")
            .count()
            .filter(F.col("count") > block_words)
        )
        if not oversized_df.count():
            return reduce(DataFrame.unionByName, finished_dfs, members)
        flagged_df = checkpoint_step(
            salted_join(members, oversized_df, "block", how="left")
        )
        finished_dfs.append(flagged_df.filter(F.col("count").isNull()).drop("count"))
        members = flagged_df.filter(F.col("count").isNotNull())


def _split_into_lanes(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split bit ranges into 64-bit lanes, returning each lane's range index, index within the bitset, and bitmask."""
    lane_counts = np.where(stops > starts, (stops - 1 >> 6) - (starts >> 6) + 1, 0)
    range_idx = np.repeat(np.arange(len(starts)), lane_counts)
    lane = (
        np.arange(len(range_idx))
        + ((starts >> 6) - np.cumsum(lane_counts) + lane_counts)[range_idx]
    )
    unused_low_bits = np.maximum(starts[range_idx] - 64 * lane, 0).astype(np.uint64)
    unused_high_bits = np.maximum(64 * (lane + 1) - stops[range_idx], 0).astype(
        np.uint64
    )
    return (
        range_idx,
        lane,
        (ALL_BITS << unused_low_bits) & (ALL_BITS >> unused_high_bits),
    )


def _find_pairs_in_blocks(members: pa.Table) -> pa.Table:
    """Find neighbour pairs in blocks of one `length`, emitting each from the block that spans its first difference.

    Words of that length are indexed and compared with earlier ones in their block; longer words are compared with all.
    """
    members = members.sort_by("block")
    block, low, high = (members[name].to_numpy() for name in ("block", "low", "high"))
    length = members["length"][0].as_py()
    is_longer = pc.utf8_length(members["word"]).to_numpy() > length
    indexed_rows = np.flatnonzero(~is_longer)
    bit_offsets = np.append(0, np.cumsum(~is_longer))
    scan_end = np.where(
        is_longer, np.searchsorted(block, block, side="right"), np.arange(len(block))
    )
    query_idx, lane, exact = _split_into_lanes(
        bit_offsets[np.searchsorted(block, block)], bit_offsets[scan_end]
    )

    code_points = np.array(members["word"].to_pylist(), f"U{length + 1}").view(
        np.uint32
    )
    alphabet, letters = np.unique(code_points, return_inverse=True)
    letters = letters.reshape(len(members), length + 1)
    bit_idx = np.arange(len(indexed_rows), dtype=np.uint64)
    # An insertion at the end of the word belongs to the last span.
    high = np.where(high == length, length + 1, high)

    one_edit = np.zeros_like(exact)
    bitsets = np.zeros((len(alphabet), len(indexed_rows) // 64 + 1), np.uint64)
    for position in range(length + 1):
        if not len(query_idx):
            break
        prev_bitsets = bitsets
        bitsets = np.zeros_like(bitsets)
        if position < length:
            np.bitwise_or.at(
                bitsets,
                (letters[indexed_rows, position], bit_idx >> 6),
                np.uint64(1) << (bit_idx & 63),
            )
        letter = letters[query_idx, position]
        # Past the end of a query word, both of its bitsets stay unchanged.
        matches = np.where(
            is_longer[query_idx] | (position < length), bitsets[letter, lane], ALL_BITS
        )
        one_edit &= np.where(is_longer[query_idx], prev_bitsets[letter, lane], matches)
        one_edit |= np.where(
            (low[query_idx] <= position) & (position < high[query_idx]),
            exact & ~matches,
            0,
        )
        exact &= matches
        active = np.flatnonzero(exact | one_edit)
        query_idx = query_idx[active]
        lane = lane[active]
        exact = exact[active]
        one_edit = one_edit[active]

    match_idx, bit = np.divmod(
        np.flatnonzero(
            np.unpackbits(one_edit.astype("<u8").view(np.uint8), bitorder="little")
        ),
        64,
    )
    left = members.take(query_idx[match_idx])
    right = members.take(indexed_rows[64 * lane[match_idx] + bit])
    return pa.table(
        {
            "word": left["word"],
            "n": left["n"],
            "other": right["word"],
            "other_n": right["n"],
        }
    )


def find_single_edit_pairs(vocabulary: DataFrame, block_words: int = 1024) -> DataFrame:
    """Return unique (word, n, other, other_n) pairs that differ by one inserted, deleted or substituted code point.

    `vocabulary` must have one (word, n) row per distinct word, with no null or empty words, and is scanned multiple
    times. A word has no more neighbours than possible edits, so the output grows linearly with the vocabulary.
    """
    num_indexes = max(
        vocabulary.count() // WORDS_PER_INDEX + 1,
        vocabulary.sparkSession.sparkContext.defaultParallelism,
    )
    # Word lengths are heavily skewed, so partition by index only and let each task process all of its lengths.
    return (
        _build_word_blocks(
            vocabulary.select("word", F.col("n").cast("long")), block_words
        )
        .withColumn("index", F.pmod("block", F.lit(num_indexes)).cast("int"))
        .repartitionById(num_indexes, "index")
        .groupBy("index", "length")
        .applyInArrow(
            _find_pairs_in_blocks, "word string, n long, other string, other_n long"
        )
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Add the `root` of each word's `form` chain by propagating roots down one level per iteration.

    Counts at least double along a chain, so there are fewer than 64 iterations. A word can only be the form of
    its neighbours, so the joins have no hot keys, however many words share a root.
    """
    has_form = F.col("form").isNotNull()
    has_root = F.col("root").isNotNull()
    resolved_dfs = [words.filter(~has_form).withColumn("root", F.col("word"))]
    unresolved_df = words.filter(has_form)
    while unresolved_df.count():
        joined_df = checkpoint_step(
            unresolved_df.join(
                resolved_dfs[-1].select(F.col("word").alias("form"), "root"),
                "form",
                "left",
            )
        )
        resolved_dfs.append(joined_df.filter(has_root))
        unresolved_df = joined_df.filter(~has_root).drop("root")
    return reduce(DataFrame.unionByName, resolved_dfs)


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    ratio: int = 2,
    block_words: int = 1024,
) -> DataFrame:
    """Group `word` occurrences into spelling variants, one row per distinct word meeting `min_length` and `min_count`.

    `n` is the word's frequency and `n_near` its number of neighbours. `form` and `form_n` are the most frequent
    neighbour and its count, if that count is at least `ratio` times `n`; otherwise both are null. `root` is the
    end of the `form` chain, or the word itself if it has no form. `block_words` doesn't affect the result.

    Ties for `form` are broken by code point order. Null and empty words are ignored, long words are not truncated,
    and duplicate rows are all counted. Empty input gives empty output, and other columns are ignored.
    """
    if min_length < 1 or block_words < 1 or ratio < 2:
        raise ValueError(
            "min_length and block_words must be positive, and ratio at least 2"
        )
    vocabulary = checkpoint_step(
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    symmetric_pairs = F.stack(
        F.lit(2), "word", "other", "other_n", "other", "word", "n"
    ).alias("word", "near", "near_n")
    neighbour_stats = (
        find_single_edit_pairs(vocabulary, block_words)
        .select(symmetric_pairs)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.max("near_n").alias("near_n"),
            F.min(F.struct(-F.col("near_n"), "near"))["near"].alias("near"),
        )
    )
    is_variant = F.col("near_n") >= ratio * F.col("n")
    words = checkpoint_step(
        vocabulary.join(neighbour_stats, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("near")).alias("form"),
            F.when(is_variant, F.col("near_n")).alias("form_n"),
        )
    )
    return _resolve_roots(words).select("word", "form", "root", "n", "n_near", "form_n")


def spelling_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the corpus vocabulary, with each variant's more frequent spelling and the root of its group."""
    return group_variants(
        extract_words(spark.read.parquet(f"{source_dir}/documents.parquet"))
    )
