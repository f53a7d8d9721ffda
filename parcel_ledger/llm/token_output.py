"""Training data outputs: documents packed into fixed-length sequences, and Parquet files of token ids.

Both jobs shuffle the corpus once, as text, and tokenize it after the shuffle. Token ids exactly match
those of the `tokenizers` library without added special tokens, followed by an EOS token per document.
"""

import json
import os
import re
import string
import zlib
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcel_ledger.llm.batches import (
    WordCache,
    split_batches_by_bytes,
    split_into_words,
    broadcast_model_loader,
)
from parcel_ledger.operators.balancing import salted_join
from parcel_ledger.sources.folders import ensure_checkpoint_dir, scratch_dir

EOS_TOKEN_ID = 2

# Pre-tokenizer regex for vocabularies with end-of-word suffixes. As with ByteLevel, a match never spans two words.
PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
SENTENCE_TERMINATORS = b".!?"

# Matches words that neither pre-tokenizer splits and that Unicode normalization leaves unchanged.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
BYTE_SYMBOLS = {
    byte: 256 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}

# Broadcast the shard boundaries (24 bytes each) for up to this many shards, to avoid an extra shuffle of the text.
MAX_BROADCAST_SHARDS = 1_000_000
# Sentinel for null ids, so that they sort first.
MISSING_ID = -(1 << 63)
# Low bits of a sequence id that hold its index within the shard. The high bits hold the shard number.
SEQUENCE_BITS = 32
# Interval, in tokens, between candidate split points inside a sentence.
TRUNCATION_STEP = 64
# Sequence lengths below 4,096 that need no padding when the trainer batches by length.
POWERS_OF_TWO = tuple(1 << power for power in range(12))
# Length of the text prefix used as the secondary range partitioning key, after doc_id.
RANGE_KEY_CHARS = 64

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class WordEncoder:
    """Tokenizes texts word by word with a cache, so BPE merges run only once per distinct word.

    Texts are split only where the tokenizer itself would split them: before the last whitespace
    character preceding a word, and between a letter and punctuation. If that is not known to be
    safe for the tokenizer, texts are encoded whole.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = WordCache(self.merge, pa.list_(pa.int32()), max_bytes=8 << 20)

        config = json.loads(definition)
        special_bytes = "".join(
            token["content"] for token in config["added_tokens"]
        ).encode()
        special_lead_bytes = b"".join(
            token["content"].encode()[:1] for token in config["added_tokens"]
        )
        all_bytes = np.arange(256)
        self.splits_words = _encodes_words_independently(config)
        normalizer = self.tokenizer.normalizer
        self.lowers_case = (
            normalizer is not None and normalizer.normalize_str("A") == "a"
        )
        self.drops_spaces = (
            self.splits_words and not self.tokenizer.pre_tokenizer.pre_tokenize_str(" ")
        )
        self.is_space = np.isin(all_bytes, list(string.whitespace.encode()))
        self.is_letter = np.isin(all_bytes, list(string.ascii_letters.encode()))
        self.is_mark = np.isin(
            all_bytes, list(set(string.punctuation.encode()) - set(special_bytes))
        )
        self.opens_word = (all_bytes > ord(" ")) & ~np.isin(
            all_bytes, list(UNICODE_SPACE_LEAD_BYTES + special_lead_bytes)
        )

    def merge(self, words: list[str]) -> list[list[int]]:
        """Return the token ids of each word. Plain words go directly to the BPE model, which is 4x faster."""
        bpe_model, encoded = self.tokenizer.model, []
        for word in words:
            if self.splits_words and PLAIN_WORD_PATTERN.fullmatch(word):
                word = word.lower() if self.lowers_case else word
                word = word.lstrip(" ") if self.drops_spaces else word
                symbols = word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
                encoded.append([token.id for token in bpe_model.tokenize(symbols)])
            else:
                encoded.append(
                    self.tokenizer.encode(word, add_special_tokens=False).ids
                )
        return encoded

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        split_mask = np.zeros(len(data), bool)
        if self.splits_words:
            split_mask[:-1] = self.is_space[data[:-1]] & self.opens_word[data[1:]]
            split_mask[1:] |= self.is_letter[data[:-1]] & self.is_mark[data[1:]]
        return split_mask

    def encode(
        self, texts: pa.Array, eos_token_id: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, the token count of each text, and the sentence start offsets."""
        words, first_word_indices = split_into_words(texts, self.may_cut)
        encoded = self.cache.look_up(words)
        word_starts = encoded.offsets.to_numpy().astype(np.int64)
        text_starts = word_starts[first_word_indices]
        token_ids = np.insert(
            encoded.flatten().to_numpy(), text_starts[1:], eos_token_id
        )

        # A sentence starts at a newline, or at whitespace following a sentence terminator.
        _, offset_buffer, data_buffer = words.buffers()
        data = np.frombuffer(data_buffer, np.uint8)
        offsets = np.frombuffer(offset_buffer, np.int64)[:-1]
        follows_terminator = (
            np.isin(data[offsets - 1], list(SENTENCE_TERMINATORS))
            & self.is_space[data[offsets]]
        )
        sentence_start_words = np.flatnonzero(
            follows_terminator | (data[offsets] == ord("\n"))
        )
        num_preceding_eos = np.searchsorted(
            first_word_indices[1:], sentence_start_words, side="right"
        )
        return (
            token_ids,
            np.diff(text_starts) + 1,
            word_starts[sentence_start_words] + num_preceding_eos,
        )


def _encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer config is known to encode each word independently of its context."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step, *other_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    regex_split = {
        "type": "Split",
        "pattern": {"Regex": PRETOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    safe_normalizers = (
        {"type": "NFC"},
        {"type": "Lowercase"},
        *([collapse_whitespace] if first_step == regex_split else []),
    )
    context_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        all(
            step in safe_normalizers
            for step in normalizer.get("normalizers", [normalizer])
        )
        and (
            first_step == regex_split
            or (
                first_step.get("type") == "ByteLevel"
                and first_step.get("use_regex", True)
            )
        )
        and [step["type"] for step in other_steps]
        == (["ByteLevel"] if first_step == regex_split else [])
        and not any(step.get("add_prefix_space") for step in (first_step, *other_steps))
        and not any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        )
        and all(
            re.fullmatch(r"[^\w\s]\S*", token["content"])
            for token in config["added_tokens"]
        )
    )


def _find_exact_length_spans(
    positions: list[int], lengths: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Return (start, stop) indices of sorted positions whose distance is in `lengths`, ordered by stop, then start."""
    positions = np.array(positions)
    lengths = np.array(sorted(lengths, reverse=True), np.int64)
    # Negative start positions wrap around into the all-False padding at the end of the mask.
    is_position = np.zeros(positions[-1] + 1 + lengths.max(initial=0), bool)
    is_position[positions] = True
    stops, length_indices = np.divmod(
        np.flatnonzero(is_position.take(positions[:, None] - lengths)), len(lengths)
    )
    starts = np.searchsorted(positions, positions[stops] - lengths[length_indices])
    return zip(starts.data, stops.data)


def find_optimal_splits(
    positions: list[int],
    penalties: list[int],
    window: int,
    unpadded_lengths: Sequence[int] = (),
) -> list[int]:
    """Choose the splits among sorted positions that minimize padding plus penalties. Both endpoints are included.

    The cost of splitting at j after a split at i is cost[i] + window - (positions[j] - positions[i]) +
    penalties[j]. Only cost[i] + positions[i] depends on i, so a monotonic queue of this value
    over the last `window` tokens has the best i at its head. Ties go to the later split.

    A sequence whose length is in `unpadded_lengths` costs only its penalty. Each length adds at most
    one candidate i, chosen only if it is cheaper than the queue's head and the candidates of longer lengths.
    """
    queue = deque([0])
    spans = chain(_find_exact_length_spans(positions, unpadded_lengths), [(0, 0)])
    queue_keys, costs, predecessors = (
        [initial] * len(positions) for initial in (positions[0], 0, 0)
    )
    start, stop = next(spans)
    for index in range(1, len(positions)):
        window_start = positions[index] - window
        while positions[best := queue[0]] < window_start:
            queue.popleft()
        cost = queue_keys[best] - window_start
        while stop == index:
            if costs[start] < cost:
                cost, best = costs[start], start
            start, stop = next(spans)
        predecessors[index] = best
        costs[index] = cost = cost + penalties[index]

        queue_keys[index] = queue_key = cost + positions[index]
        while queue and queue_keys[queue[-1]] >= queue_key:
            queue.pop()
        queue.append(index)

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _compute_shard_ranges(docs_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Return `first_shard` and the number of `shards` for each `id`, with `shard_bytes` of text per shard in id order.

    Shards are derived from exact cumulative sizes, so they do not depend on partitioning or gaps between ids.
    An id spans multiple shards only if its rows exceed the size of one.
    """
    ensure_checkpoint_dir(docs_df.sparkSession)
    sizes_df = (
        docs_df.groupBy("id")
        .agg(
            F.sum(F.octet_length("text") + 1).alias("size"), F.count("*").alias("rows")
        )
        .repartitionByRange("id")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    # One row per partition, so the unpartitioned window and the broadcast stay small for any corpus size.
    offsets_df = (
        sizes_df.groupBy("range")
        .agg(F.sum("size").alias("size"))
        .select(
            "range",
            (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias(
                "before"
            ),
        )
    )
    byte_offset = (
        F.col("before")
        + F.sum("size").over(Window.partitionBy("range").orderBy("id"))
        - F.col("size")
    )
    return sizes_df.join(F.broadcast(offsets_df), "range").select(
        "id",
        F.floor(byte_offset / shard_bytes).alias("first_shard"),
        F.least("rows", F.ceil(F.col("size") / shard_bytes)).alias("shards"),
    )


def _assign_shards(docs_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a `shard` column. The broadcast boundary lookup and the fallback join on id give the same result."""
    # The partition id spreads out duplicate rows and, unlike a random salt, is deterministic across task retries.
    salt = F.hash("text").cast("long") + F.spark_partition_id()
    docs_df = docs_df.withColumns(
        {"id": F.coalesce("doc_id", F.lit(MISSING_ID)), "salt": salt}
    )
    shard_ranges_df = _compute_shard_ranges(docs_df, shard_bytes)
    boundaries_df = (
        shard_ranges_df.groupBy("first_shard", "shards")
        .agg(F.min("id").alias("id"))
        .checkpoint()
    )
    if boundaries_df.count() > MAX_BROADCAST_SHARDS:
        return salted_join(docs_df, shard_ranges_df, "id").withColumn(
            "shard", F.col("first_shard") + F.pmod("salt", "shards")
        )

    boundary_arrays = [
        column.to_numpy() for column in boundaries_df.toArrow().sort_by("id").columns
    ]
    broadcast_boundaries = docs_df.sparkSession.sparkContext.broadcast(boundary_arrays)

    @F.arrow_udf("long")
    def lookup_shard(ids: pa.Array, salts: pa.Array) -> pa.Array:
        first_shards, shard_counts, min_ids = broadcast_boundaries.value
        indices = np.searchsorted(min_ids, ids.to_numpy(), side="right") - 1
        return pa.array(
            first_shards[indices] + salts.to_numpy() % shard_counts[indices]
        )

    return docs_df.withColumn("shard", lookup_shard("id", "salt"))


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    window: int = 4096,
    sentence_penalty: int = 16,
    truncation_penalty: int = 128,
    shard_bytes: int = 4 << 20,
    eos_token_id: int = EOS_TOKEN_ID,
    unpadded_lengths: Sequence[int] = (),
) -> DataFrame:
    """Pack documents, in doc_id order, into sequences of at most `window` tokens. Return one row per piece.

    Split points minimize padding plus penalties, both measured in tokens: zero at the end of
    a document, `sentence_penalty` between sentences, and `truncation_penalty` inside a sentence.
    A sequence is padded to `window` unless its length is in `unpadded_lengths`. Each shard of about
    `shard_bytes` of text is solved exactly and independently, which can add one partial sequence per shard.

    A piece is `length` tokens of a document beginning at `start`, placed at `offset` in its sequence.
    `token_ids` stores them as little-endian 32-bit integers. Sequence ids increase in document
    order, have gaps between shards, and are deterministic across runs.

    Null or empty text yields only the EOS token, and a long text spans as many sequences as needed.
    Rows with duplicate ids are all packed, ordered by text; null ids sort first. If the rows of
    one id exceed a shard, they are salted across several by text and input partition, and the
    ordering holds within each shard. Empty input yields no pieces. Columns other than doc_id
    and text are ignored.
    """
    if window < 1 or min(sentence_penalty, truncation_penalty) < 0:
        raise ValueError(
            "The window must be positive, and the penalties must not be negative"
        )
    if not all(1 <= length <= window for length in unpadded_lengths):
        raise ValueError("An unpadded length must lie between 1 and the window")
    spark = docs_df.sparkSession
    docs_df = docs_df.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    get_encoder = broadcast_model_loader(
        spark, WordEncoder, Path(tokenizer_path).read_bytes()
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"
        )
        id_chunks = []
        count_chunks = []
        sentence_start_chunks = []
        total_tokens = 0
        for batch in split_batches_by_bytes(
            shard.combine_chunks().to_batches(), "text", get_encoder().cache.batch_bytes
        ):
            token_ids, token_counts, sentence_starts = get_encoder().encode(
                batch["text"], eos_token_id
            )
            id_chunks.append(token_ids)
            count_chunks.append(token_counts)
            sentence_start_chunks.append(total_tokens + sentence_starts)
            total_tokens += len(token_ids)
        token_ids, doc_token_counts = np.concatenate(
            id_chunks, dtype="<i4"
        ), np.concatenate(count_chunks)
        doc_starts = np.append(0, np.cumsum(doc_token_counts))

        # A position in multiple candidate groups takes the penalty of the first: document, sentence, then truncation.
        candidates = [
            doc_starts,
            np.concatenate(sentence_start_chunks),
            np.arange(0, total_tokens, min(TRUNCATION_STEP, window)),
        ]
        penalties = np.repeat(
            [0, sentence_penalty, truncation_penalty],
            [len(group) for group in candidates],
        )
        positions, first_indices = np.unique(
            np.concatenate(candidates), return_index=True
        )
        splits = np.array(
            find_optimal_splits(
                positions.tolist(),
                penalties[first_indices].tolist(),
                window,
                unpadded_lengths,
            )
        )

        piece_bounds = np.union1d(doc_starts, splits)
        piece_starts = piece_bounds[:-1]
        doc_indices = np.searchsorted(doc_starts, piece_starts, side="right") - 1
        sequence_indices = np.searchsorted(splits, piece_starts, side="right") - 1
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": np.diff(piece_bounds),
                "doc_tokens": doc_token_counts[doc_indices],
                "sequence_id": (key[0].as_py() << SEQUENCE_BITS) + sequence_indices,
                "offset": piece_starts - splits[sequence_indices],
                "token_ids": [
                    token_ids[start:stop].tobytes()
                    for start, stop in pairwise(piece_bounds)
                ],
            }
        )

    return (
        _assign_shards(docs_df, shard_bytes)
        .select("shard", "doc_id", F.make_valid_utf8("text").alias("text"))
        .groupBy("shard")
        .applyInArrow(pack_shard, PIECE_SCHEMA)
    )


def write_token_files(
    docs_df: DataFrame,
    tokenizer_path: str,
    target_dir: str,
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
    page_rows: int = 128,
    eos_token_id: int = EOS_TOKEN_ID,
    file_text_bytes: int = 128 << 20,
) -> None:
    """Write each document's token ids as a Parquet list, sorted by doc_id within and across files.

    `<target_dir>/tokens` stores the ids with "dictionary" or "delta" encoding, using the given row
    group and page sizes. Page indexes on the sorted doc_id let readers fetch a few documents without
    a full scan. `<target_dir>/shards` is a manifest of each file's doc_id range and token count. It is
    written last, so output without it is incomplete. Existing files are never overwritten.
    At least roughly one file is written per `file_text_bytes` of text, regardless of the shuffle partition setting.

    Null or empty text yields only the EOS token, and a long text stays a single list. Rows with
    duplicate ids are all written, ordered by text; null ids sort first. Empty input produces
    files with no rows. Columns other than doc_id and text are ignored.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"The encoding is 'dictionary' or 'delta', not {encoding!r}")
    spark = docs_df.sparkSession
    text_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_files = -(-text_bytes // file_text_bytes)
    # Omit the partition count when the session default is enough, so that AQE can coalesce small partitions.
    partition_args = (
        [num_files]
        if num_files > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else []
    )
    get_encoder = broadcast_model_loader(
        spark, WordEncoder, Path(tokenizer_path).read_bytes()
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches_by_bytes(
            batches, "text", get_encoder().cache.batch_bytes
        ):
            token_ids, token_counts, _ = get_encoder().encode(
                batch["text"], eos_token_id
            )
            offsets = np.append(0, np.cumsum(token_counts))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": token_counts,
                    "token_ids": pa.ListArray.from_arrays(offsets, token_ids),
                }
            )
            tokens_written += len(token_ids)

    # Partitioning on a text prefix splits a hot id across files in sort order and keeps the sampled range bounds small.
    (
        docs_df.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(
            *partition_args, "doc_id", F.substring("text", 1, RANGE_KEY_CHARS)
        )
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(
            encode_shard,
            "doc_id long, start_in_shard long, n_tokens long, token_ids array<int>",
        )
        .withColumn("shard", F.spark_partition_id())
        # The Parquet v2 writer delta-encodes every integer column that is not dictionary-encoded.
        .write.option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", False)
        .option(
            "parquet.enable.dictionary#token_ids.list.element", encoding == "dictionary"
        )
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .option("parquet.page.size.row.check.min", 1)
        .parquet(f"{target_dir}/tokens", compression="zstd")
    )

    # Column pruning skips token_ids, and the unpartitioned window has only one row per file.
    (
        spark.read.parquet(f"{target_dir}/tokens")
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .withColumn(
            "shard_start",
            F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens"),
        )
        .write.parquet(f"{target_dir}/shards")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_token_files` as doc_id, start (global token offset), n_tokens and token_ids.

    Filters on doc_id are pushed down to the page indexes, and token_ids is read only if selected.
    """
    shards_df = spark.read.parquet(f"{folder}/shards").select("shard", "shard_start")
    return (
        spark.read.parquet(f"{folder}/tokens")
        .join(F.broadcast(shards_df), "shard")
        .select(
            "doc_id",
            (F.col("shard_start") + F.col("start_in_shard")).alias("start"),
            "n_tokens",
            "token_ids",
        )
    )


def packed_sequences(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece with a checksum of its token ids.

    A shorter sequence is padded unless its length is a power of two.
    """
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    pieces_df = pack_documents(docs_df, tokenizer_path, unpadded_lengths=POWERS_OF_TWO)
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_files(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents, read them back, and return each document's offset and checksum."""
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    target_dir = target_dir or scratch_dir(spark)
    write_token_files(
        spark.read.parquet(f"{source_dir}/documents.parquet"),
        tokenizer_path,
        target_dir,
    )

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = (
                batch["token_ids"].flatten().to_numpy().astype("<i4", copy=False)
            )
            offsets = np.append(0, np.cumsum(pc.list_value_length(batch["token_ids"])))
            checksums = pa.array(
                [
                    zlib.crc32(token_ids[start:stop])
                    for start, stop in pairwise(offsets)
                ],
                pa.int64(),
            )
            yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)

    return read_token_files(spark, target_dir).mapInArrow(
        add_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
