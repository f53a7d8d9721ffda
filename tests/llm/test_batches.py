import numpy as np
import pyarrow as pa
import pytest
import xxhash

from parcel_ledger.llm.batches import (
    WordCache,
    split_batches_by_bytes,
    split_into_words,
    hash_words,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_fuzz_texts

BATCHES = {
    "only nulls": [None, None],
    "only empty": [""],
    "one byte": ["a"],
    "odd": EDGE_CASE_TEXTS + make_fuzz_texts(300),
}


def test_split_batches_preserves_rows_and_limits_bytes_excluding_first_row():
    texts = [None, "x" * 250, *["x" * size for size in range(40)]]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", 100
        )
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(sum(map(len, batch[1:])) <= 100 for batch in batches)


@pytest.mark.parametrize("texts", BATCHES.values(), ids=BATCHES)
def test_hash_words_splits_on_ascii_whitespace_and_lowercases(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    expected = [
        [
            xxhash.xxh3_64_intdigest(word)
            for word in (text or "").encode().lower().split()
        ]
        for text in texts
    ]
    assert [
        text_hashes.tolist() for text_hashes in np.split(hashes, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("texts", BATCHES.values(), ids=BATCHES)
def test_word_split_is_lossless_and_cache_computes_each_word_once(texts):
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words)
        return [len(word) for word in words]

    words, offsets = split_into_words(
        pa.array(texts, pa.string()), lambda data: data < 0x80
    )
    joined = [
        "".join(words[start:stop].to_pylist())
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert joined == [text or "" for text in texts]
    cache = WordCache(compute_lengths, pa.int64())
    for _ in range(2):
        assert cache.look_up(words).to_pylist() == [
            len(word) for word in words.to_pylist()
        ]
    assert sorted(computed_words) == sorted(set(words.to_pylist()))
