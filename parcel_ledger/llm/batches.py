"""Vectorized helpers for Arrow batches of text, shared by several operators' tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

Model = TypeVar("Model")

# Maximum number of uncached words materialized as Python objects at a time.
WORD_COMPUTE_BATCH_SIZE = 10_000


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Slice batches so each holds at most `max_bytes` of a string or list column, excluding its first row."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            sizes = (
                pc.list_value_length(values).fill_null(0).to_numpy()
                * values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            _release_unused_memory()
            yield batch.slice(start, stop - start)


def map_distinct(
    values: pa.Array, func: Callable, result_type: pa.DataType
) -> pa.Array:
    """Map a Python function over an array, calling it only once per distinct value."""
    encoded = values.dictionary_encode()
    return pa.array(list(map(func, encoded.dictionary.to_pylist())), result_type).take(
        encoded.indices
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and each text's offset into that array.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A null text has no words.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )

    # Drop the empty tokens produced by leading or trailing whitespace.
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index(b"").as_py())
    return hashes[np.delete(codes, empty_indices)], offsets - np.searchsorted(
        empty_indices, offsets
    )


def split_into_words(
    texts: pa.Array, mark_word_starts: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, losslessly and zero-copy. Return the words and each text's offset into them.

    `mark_word_starts` takes the concatenated UTF-8 bytes of all texts and returns a mask of those that may start
    a word. It may look one byte ahead, so its result for the last byte of each text is ignored.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(byte_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_word_start = np.append(mark_word_starts(data), True)
    is_word_start[offsets - 1] = False
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, offsets)


def broadcast_model_loader(
    spark: SparkSession, load: Callable[[bytes], Model], model_bytes: bytes
) -> Callable[[], Model]:
    """Broadcast a tokenizer file and return a lazy model loader for tasks. Only the driver needs the file.

    Python workers keep broadcast values between tasks. The model is cached in the broadcast value, so it
    is loaded once, retains its word cache, and is freed when the worker drops the broadcast.
    """
    model_broadcast = spark.sparkContext.broadcast({"definition": model_bytes})

    def get_model() -> Model:
        if "model" not in model_broadcast.value:
            model_broadcast.value["model"] = load(model_broadcast.value["definition"])
        return model_broadcast.value["model"]

    return get_model


class WordCache:
    """Memoizes an expensive per-word function so that each distinct word is computed once.

    Cache misses are computed in sorted order. When full, the cache keeps its older half, which holds the common words.
    Each lookup scans all cached words, so callers should pass about `batch_bytes` of text at a time.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        result_type: pa.DataType,
        max_bytes: int = 16 << 20,
    ):
        self.compute = compute
        self.max_bytes = max_bytes
        self.batch_bytes = max_bytes // 4
        self.words = pa.array([], pa.large_string())
        self.results = pa.array([], result_type)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing and caching any misses."""
        cached_words, results = self.words, self.results
        while cached_words.nbytes > self.max_bytes:
            cached_words, results = (
                cached_words[: len(cached_words) // 2],
                results[: len(cached_words) // 2],
            )

        # Build the hash table from the batch's words and probe it with the cached words, which keeps the table small.
        encoded = words.dictionary_encode()
        codes = pc.index_in(cached_words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[codes.drop_null().to_numpy()] = pc.indices_nonzero(
            codes.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(encoded.dictionary.take(misses)).to_numpy()]
        cache_indices[misses] = len(cached_words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        chunks = (
            new_words[start : start + WORD_COMPUTE_BATCH_SIZE]
            for start in range(0, len(misses), WORD_COMPUTE_BATCH_SIZE)
        )
        computed = (
            self.compute(chunk.to_numpy(zero_copy_only=False).tolist())
            for chunk in chunks
        )
        results = pa.concat_arrays(
            [results, *(pa.array(values, results.type) for values in computed)]
        )
        self.words, self.results = pa.concat_arrays([cached_words, new_words]), results
        return results.take(cache_indices[encoded.indices.to_numpy()])
