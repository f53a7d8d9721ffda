"""Token counting, encoding and decoding with a SentencePiece model.

No piece can span two characters that are never adjacent in any piece, so texts are split at those
boundaries into words that are encoded independently. Natural text repeats words, so each Python worker
caches the result per distinct word. No shuffle is needed. Internally, the word boundary marker is a plain space.
"""

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as schema

from parcel_ledger.llm.batches import (
    WordCache,
    split_batches_by_bytes,
    split_into_words,
    broadcast_model_loader,
)

WORD_BOUNDARY_MARKER = "▁"

# Piece type enum values, as defined in the SentencePiece model proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Size of each Python worker's LRU cache of BPE merge checks on adjacent piece pairs.
MAX_CACHED_PAIRS = 1 << 18


class PieceModel:
    """Holds a model's vocabulary, and normalises and pre-tokenises texts into words with boundary markers."""

    def __init__(self, model_bytes: bytes):
        self.proto = schema.ModelProto.FromString(model_bytes)
        if self.proto.trainer_spec.model_type not in (
            schema.TrainerSpec.UNIGRAM,
            schema.TrainerSpec.BPE,
        ):
            raise ValueError("Only unigram and BPE models are supported")
        self.processor = SentencePieceProcessor(model_proto=model_bytes)
        self.ids = {
            piece.piece.replace(WORD_BOUNDARY_MARKER, " "): piece_id
            for piece_id, piece in enumerate(self.proto.pieces)
            if piece.type in (NORMAL, USER_DEFINED, UNUSED)
        }

        # Without byte fallback a run of unknown characters is one token, so only a space may begin a word.
        self.separable = np.zeros((256, 256), bool)
        self.separable[
            :,
            (
                np.r_[:0x80, 0xC0:0x100]
                if self.proto.trainer_spec.byte_fallback
                else ord(" ")
            ),
        ] = True
        for byte_pair in {
            pair for piece in self.ids for pair in pairwise(piece.encode())
        }:
            self.separable[byte_pair] = False

    def marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split the texts, returning a flat array of words and each text's offset into it."""
        normalised = [
            self.processor.normalize(text or "").replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        return split_into_words(
            pa.array(normalised, pa.large_string()),
            lambda data: self.separable[np.roll(data, 1), data],
        )


class TokenCounter(PieceModel):
    """Counts tokens, skipping encoding for words that are known to be a single token.

    Vocabulary membership is not enough, since an entry may be unreachable through the merges. Every
    entry is therefore encoded once at initialisation to find those that yield a single token.
    """

    def __init__(self, model_bytes: bytes):
        super().__init__(model_bytes)
        identity_spec = schema.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False
        )
        self.proto.normalizer_spec.CopyFrom(identity_spec)
        self.word_processor = SentencePieceProcessor(
            model_proto=self.proto.SerializeToString()
        )
        pieces = list(self.ids)
        single_token_pieces = [
            piece for piece, count in zip(pieces, self.merge(pieces)) if count == 1
        ]
        self.whole_tokens = pa.array(single_token_pieces, pa.large_string())
        self.cache = WordCache(self.merge, pa.int64())

    def merge(self, words: list[str]) -> list[int]:
        return [len(ids) for ids in self.word_processor.encode(words, num_threads=1)]

    def count(self, texts: pa.Array) -> np.ndarray:
        words, word_offsets = self.marked_words(texts)
        needs_encoding = pc.invert(pc.is_in(words, self.whole_tokens))
        counts = np.ones(len(words), np.int64)
        counts[needs_encoding.to_numpy(zero_copy_only=False)] = self.cache.look_up(
            words.filter(needs_encoding)
        )
        return np.diff(np.append(0, np.cumsum(counts))[word_offsets])


class PieceFrequencyCounter:
    """Counts piece frequencies, encoding each distinct word with the `sentencepiece` library."""

    def __init__(self, model_bytes: bytes):
        self.model = TokenCounter(model_bytes)
        self.cache = WordCache(
            partial(self.model.word_processor.encode, num_threads=1),
            pa.list_(pa.int32()),
        )

    def uses(self, texts: pa.Array) -> pa.RecordBatch:
        words, _ = self.model.marked_words(texts)
        return pa.record_batch(
            self.cache.look_up(words).flatten().value_counts().flatten(),
            ["piece", "uses"],
        )


class ViterbiEncoder(PieceModel):
    """Segments words into pieces with the Viterbi algorithm, reusing results for common prefixes.

    For a unigram model the best path has the highest total score. A BPE model's scores only rank its
    merges, so two pieces may be adjacent only if running BPE on their concatenation yields the same
    two pieces. Exactly one path through a word passes that check at every step: the BPE segmentation.
    """

    def __init__(self, model_bytes: bytes):
        super().__init__(model_bytes)
        if any(piece.type in (USER_DEFINED, UNUSED) for piece in self.proto.pieces):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        self.scores = {
            piece: self.proto.pieces[piece_id].score
            for piece, piece_id in self.ids.items()
        }
        self.unknown_score = min(self.scores.values()) - 10
        self.endings = {
            piece[start:] for piece in self.ids for start in range(len(piece))
        }
        self.is_unigram = (
            self.proto.trainer_spec.model_type == schema.TrainerSpec.UNIGRAM
        )
        self.byte_ids = [
            self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self.stay_apart = lru_cache(MAX_CACHED_PAIRS)(self.merges_back)
        self.cache = WordCache(self.segment, pa.list_(pa.int32()))

    def merges_back(self, left: str, right: str) -> bool:
        """Return whether running BPE on the concatenation of two adjacent pieces yields the same pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self.scores.get(first + second, -np.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -np.inf:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols == ([left, right] if left else [right])

    def segment(self, words: list[str]) -> list[list[int]]:
        """Return the token ids for each of the given distinct words.

        Visiting the words in sorted order is a depth-first traversal of their trie. `path` holds the forward
        score and last piece at each node from the root, and is truncated to the prefix shared with the next word.
        """
        scores = self.scores
        suffixes = self.endings
        ids_by_word = {}
        path, prev_word = [(0.0, "")], ""
        for word in sorted(words):
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]

            for end in range(prefix_len + 1, len(word) + 1):
                start, piece = end - 1, word[end - 1]
                candidates = [
                    (
                        -path[start][0] - scores.get(piece, self.unknown_score),
                        start,
                        piece,
                    )
                ]
                while start and (piece := word[start - 1 : end]) in suffixes:
                    start -= 1
                    if piece in scores:
                        candidates.append(
                            (-path[start][0] - scores[piece], start, piece)
                        )
                for cost, start, piece in sorted(candidates):
                    if (
                        self.is_unigram
                        or len(candidates) == 1
                        or self.stay_apart(path[start][1], piece)
                    ):
                        path.append((-cost, piece))
                        break
            ids_by_word[word], prev_word = self.trace_back(path), word
        return [ids_by_word[word] for word in words]

    def trace_back(self, path: list[tuple[float, str]]) -> list[int]:
        ids, end = [], len(path) - 1
        while end:
            piece = path[end][1]
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.proto.trainer_spec.byte_fallback:
                ids.extend(self.byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self.processor.unk_id()]:
                ids.append(self.processor.unk_id())
            end -= len(piece)
        return ids[::-1]

    def encode(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = self.marked_words(texts)
        encoded = self.cache.look_up(words)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(word_offsets), encoded.values
        )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for each row, matching the `sentencepiece` library's counts.

    BOS and EOS tokens are not counted, and strings such as `<s>` are treated as ordinary text. Null or empty
    texts have zero bytes and tokens, and long texts are not truncated. There is one output row per input row,
    regardless of its id, so empty input gives empty output. Columns other than doc_id and text are ignored.
    """
    get_counter = broadcast_model_loader(
        docs.sparkSession, TokenCounter, Path(model_path).read_bytes()
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(
            batches, "text", get_counter().cache.batch_bytes
        ):
            counts = get_counter().count(batch["text"])
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.make_valid_utf8("text").alias("text"),
    ).mapInArrow(count_batches, "doc_id long, n_bytes long, n_tokens long")


def _to_unigram_model(model_bytes: bytes, scores: Sequence[float]) -> bytes:
    """Return a serialized unigram model with the same pieces and ids but the given scores."""
    proto = schema.ModelProto.FromString(model_bytes)
    proto.trainer_spec.model_type = schema.TrainerSpec.UNIGRAM
    for piece, score in zip(proto.pieces, scores, strict=True):
        piece.score = score
    return proto.SerializeToString()


def compute_piece_scores(docs: DataFrame, model_path: str) -> list[float]:
    """Return each piece id's log probability in the model's encoding of the corpus, with add-one smoothing."""
    get_counter = broadcast_model_loader(
        docs.sparkSession, PieceFrequencyCounter, Path(model_path).read_bytes()
    )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(
            batches, "text", get_counter().cache.batch_bytes
        ):
            yield get_counter().uses(batch["text"])

    batch_counts = docs.select(F.make_valid_utf8("text").alias("text")).mapInArrow(
        count_pieces, "piece int, uses long"
    )
    counts = np.ones(SentencePieceProcessor(model_file=model_path).vocab_size())
    # Safe to collect: the row count is bounded by the vocabulary size.
    for piece_id, frequency in batch_counts.groupBy("piece").sum("uses").collect():
        counts[piece_id] += frequency
    return np.log(counts / counts.sum()).astype(np.float32).tolist()


def encode_pieces(
    docs: DataFrame, model_path: str, scores: Sequence[float] | None = None
) -> DataFrame:
    """Add or replace the token_ids column with each text's piece ids, without truncation or BOS/EOS tokens.

    The ids match the `sentencepiece` library's. If `scores` (one per id) is given, the highest-scoring path is used.

    Null or empty texts give an empty array. Out-of-vocabulary characters are encoded as bytes, or as the
    unknown token if the model has no byte fallback. All rows and all other columns are preserved, and
    empty input gives empty output.
    """
    model = Path(model_path).read_bytes()
    get_encoder = broadcast_model_loader(
        docs.sparkSession,
        ViterbiEncoder,
        _to_unigram_model(model, scores) if scores else model,
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(
            batches, "text", get_encoder().cache.batch_bytes
        ):
            yield batch.append_column("token_ids", get_encoder().encode(batch["text"]))

    docs = docs.drop("token_ids").withColumn("text", F.make_valid_utf8("text"))
    return docs.mapInArrow(
        encode_batches,
        StructType([*docs.schema, StructField("token_ids", ArrayType(IntegerType()))]),
    )


def decode_pieces(token_ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text using only built-in Spark functions.

    Control tokens, nulls and out-of-vocabulary ids are skipped, invalid UTF-8 becomes U+FFFD, and a null
    array gives null. As in the `sentencepiece` library, a U+2581 in the original text decodes to a space.
    """
    proto = schema.ModelProto.FromString(Path(model_path).read_bytes())
    hex_pieces = []
    for piece in proto.pieces:
        if piece.type == BYTE:
            hex_pieces.append(piece.piece.removeprefix("<0x").removesuffix(">"))
        elif piece.type == UNKNOWN:
            hex_pieces.append(proto.trainer_spec.unk_surface.encode().hex())
        elif piece.type == CONTROL:
            hex_pieces.append("")
        else:
            hex_pieces.append(
                "_".join(
                    part.encode().hex()
                    for part in piece.piece.split(WORD_BOUNDARY_MARKER)
                )
            )

    # Concatenate as hex, since a piece may be only part of a character. An underscore is the word boundary marker.
    hex_by_id = F.split(F.lit(",".join(hex_pieces)), ",")
    hex_text = F.array_join(
        F.transform(token_ids, lambda token_id: F.get(hex_by_id, token_id)), ""
    )
    if proto.normalizer_spec.add_dummy_prefix:
        hex_text = F.regexp_replace(hex_text, "^_", "")
    return F.make_valid_utf8(
        F.unhex(F.replace(hex_text, F.lit("_"), F.lit("20"))).cast("string")
    )


def token_counts(
    spark: SparkSession,
    source_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of `limit` tokens."""
    model_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    counts = count_tokens(
        spark.read.parquet(f"{source_dir}/documents.parquet"), model_path
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def piece_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids, and whether decoding them reproduces the original text."""
    model_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return encode_pieces(docs, model_path).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (decode_pieces("token_ids", model_path) == F.coalesce("text", F.lit(""))).alias(
            "round_trip"
        ),
    )


def likeliest_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's most likely segmentation under the corpus piece frequencies, with its score.

    Unlike the model's default encoding, these ids depend on the piece scores. The score sums their log probabilities.
    """
    model_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    scores = compute_piece_scores(docs, model_path)
    score_by_id = F.from_json(F.lit(json.dumps(scores)), "array<double>")
    return encode_pieces(docs, model_path, scores).select(
        "doc_id",
        "token_ids",
        F.aggregate(
            "token_ids",
            F.lit(0.0),
            lambda acc, token_id: acc + F.get(score_by_id, token_id),
        ).alias("score"),
        (decode_pieces("token_ids", model_path) == F.coalesce("text", F.lit(""))).alias(
            "round_trip"
        ),
    )
