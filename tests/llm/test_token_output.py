import json
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcel_ledger.llm import token_output
from parcel_ledger.llm.token_output import (
    WordEncoder,
    find_optimal_splits,
    pack_documents,
    packed_sequences,
    read_token_files,
    token_files,
    write_token_files,
)
from tests.inspection import get_executed_plan, spark_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_fuzz_texts,
    prose,
    read_table_rows,
    tokenizer_path,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
MANY_PARTITIONS_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    """Return edge-case rows in expected output order: a null ID, sparse IDs, a duplicate row, and an ID with two texts."""
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randint(1, 12)) for _ in range(60)),
        prose(rng, 3000),
    ]
    doc_ids = sorted(rng.randrange(-(2**62), 2**62) for _ in texts)
    return [
        (None, "no id"),
        *zip(doc_ids, texts),
        *[(2**62, "twice")] * 2,
        (2**63 - 1, "one"),
        (2**63 - 1, "other"),
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_word_encoder_matches_reference_when_cache_overflows(name):
    encoder = WordEncoder(Path(tokenizer_path(name)).read_bytes())
    texts = EDGE_CASE_TEXTS + make_fuzz_texts(6000)
    assert encoder.splits_words
    encoder.cache.max_bytes = 2000
    texts += [f"{chr(code)} a{chr(code)}b {chr(code) * 3}" for code in range(0x180)]
    for batch in (texts[:1], texts[1:2], texts[2:3000], texts[3000:]):
        ids, counts, _ = encoder.encode(
            pa.array(["sliced off", *batch], pa.string())[1:], 2
        )
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == reference_token_ids(name, batch)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_path(BYTES)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = WordEncoder(json.dumps(config).encode())
    text = "One, two.\nThree"
    assert encoder.encode(pa.array([text]), 2)[0].tolist() == encoder.tokenizer.encode(
        text
    ).ids + [2]


@pytest.mark.parametrize("unpadded", [(), (1, 2, 4), (3, 8)])
@settings(max_examples=200, deadline=None, database=None)
@given(
    steps=st.lists(
        st.tuples(st.integers(1, 8), st.sampled_from([0, 2, 9])), min_size=1, max_size=9
    )
)
def test_monotonic_queue_finds_minimum_cost_splits(unpadded, steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]

    def cost(splits):
        if any(stop - start > 8 for start, stop in pairwise(splits)):
            return float("inf")
        padding = sum(
            8 - (stop - start)
            for start, stop in pairwise(splits)
            if stop - start not in unpadded
        )
        return padding + sum(penalties[positions.index(stop)] for stop in splits[1:])

    interior = positions[1:-1]
    candidates = [
        [0, *subset, positions[-1]]
        for size in range(len(interior) + 1)
        for subset in combinations(interior, size)
    ]
    actual = find_optimal_splits(positions, penalties, 8, unpadded)
    assert actual in candidates and cost(actual) == min(map(cost, candidates))


def test_splits_into_unpadded_sequences_only_when_cheaper():
    assert find_optimal_splits([0, 4, 6, 8], [0] * 4, 8, (1, 2, 4)) == [0, 8]
    assert find_optimal_splits([0, 4, 6], [0] * 3, 8, (1, 2, 4)) == [0, 4, 6]
    assert find_optimal_splits([0, 4, 6], [0, 3, 0], 8, (1, 2, 4)) == [0, 6]


def test_packing_emits_each_token_once_in_order_regardless_of_partitioning(
    spark, odd_rows, monkeypatch
):
    def pack(docs):
        pieces = pack_documents(
            docs, tokenizer_path(WORDS), window=200, shard_bytes=8000
        )
        return pieces.orderBy("sequence_id", "offset").collect()

    docs = make_documents_df(
        spark, reversed(odd_rows), clashing=["shard", "size", "range", "offset"]
    )
    pieces = pack(docs)
    expected = reference_token_ids(WORDS, [text for _, text in odd_rows])
    assert (
        b"".join(piece.token_ids for piece in pieces)
        == np.concatenate(expected).astype("<u4").tobytes()
    )
    assert [
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    ] == [(doc_id, len(ids)) for (doc_id, _), ids in zip(odd_rows, expected)]
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and len(piece.token_ids) == 4 * piece.length > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        max(sequence_lengths.values()) <= 200
        and len({sequence_id >> 32 for sequence_id in sequence_lengths}) > 3
    )
    with spark_settings(spark, MANY_PARTITIONS_CONF):
        assert pack(docs.repartition(5)) == pieces
    monkeypatch.setattr(token_output, "MAX_BROADCAST_SHARDS", 1)
    assert pack(docs) == pieces


@pytest.mark.parametrize(
    ("hot_id", "distinct_texts"), [(None, 240), (50, 240), (50, 1)]
)
def test_hot_id_rows_are_packed_intact_and_in_order_across_shards(
    spark, hot_id, distinct_texts
):
    hot_rows = [
        (hot_id, f"Copy {i % distinct_texts} of a text that fills the corpus.")
        for i in range(240)
    ]
    rows = [*hot_rows, *((doc_id, f"Text {doc_id}.") for doc_id in range(1, 100, 2))]
    docs = make_documents_df(spark, rows, clashing=["salt", "rows"]).repartition(8)
    pieces = (
        pack_documents(docs, tokenizer_path(WORDS), shard_bytes=1000)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    expected = [
        np.array(ids, "<u4").tobytes()
        for ids in reference_token_ids(WORDS, [text for _, text in rows])
    ]
    assert Counter(
        (piece.doc_id, bytes(piece.token_ids)) for piece in pieces
    ) == Counter((doc_id, ids) for (doc_id, _), ids in zip(rows, expected))
    assert [piece.doc_id or 0 for piece in pieces] == sorted(
        doc_id or 0 for doc_id, _ in rows
    )
    assert (
        max(
            Counter(
                piece.sequence_id >> 32 for piece in pieces if piece.doc_id == hot_id
            ).values()
        )
        <= 60
    )


def test_null_id_rows_are_written_in_order_across_tasks(spark, target):
    texts = sorted(f"Text {i}." for i in range(400))
    with spark_settings(spark, MANY_PARTITIONS_CONF):
        write_token_files(
            make_documents_df(spark, [(None, text) for text in reversed(texts)]),
            tokenizer_path(BYTES),
            target,
        )
    written_rows = read_token_files(spark, target).orderBy("start").collect()
    assert [row.token_ids for row in written_rows] == reference_token_ids(BYTES, texts)
    assert max(pq.read_table(f"{target}/shards")["n_docs"].to_pylist()) <= 100


def test_token_file_count_depends_on_text_size_not_shuffle_partitions(spark, target):
    num_files = 3 * spark.sparkContext.defaultParallelism
    docs = make_documents_df(
        spark, ((doc_id, "Ten bytes.") for doc_id in range(10 * num_files))
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(docs, tokenizer_path(BYTES), target, file_text_bytes=100)
    assert len(list(Path(target, "tokens").glob("part-*"))) == num_files
    assert [
        row.doc_id for row in read_token_files(spark, target).orderBy("start").collect()
    ] == [*range(10 * num_files)]


def test_splits_prefer_document_boundaries_then_sentence_boundaries(spark):
    def get_piece_lengths(*texts):
        pieces = pack_documents(
            make_documents_df(spark, enumerate(texts)), tokenizer_path(WORDS), window=10
        )
        return [piece.length for piece in pieces.orderBy("doc_id", "start").collect()]

    assert get_piece_lengths(
        "a b c d.", "e f. g h i j.", "a b c d e f g. h i 3.5 k l."
    ) == [6, 9, 8, 9]


def test_packing_job_has_low_padding_and_correct_checksums(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    ids_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids(WORDS, [doc["text"] for doc in docs]),
        )
    )
    pieces = packed_sequences(spark, sample_dir).collect()
    assert all(
        piece.ids_crc32
        == checksum(ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))

    padded_df = pack_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), tokenizer_path(WORDS)
    )
    total_tokens = sum(map(len, ids_by_doc.values()))
    capacity = 4096 * padded_df.select("sequence_id").distinct().count()
    assert total_tokens > 0.99 * capacity
    sequence_lengths = Counter()
    for piece in pieces:
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096
    assert (
        sum(
            4096 - length
            for length in sequence_lengths.values()
            if length.bit_count() > 1
        )
        < capacity - total_tokens
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_in_id_order(
    spark, odd_rows, target, encoding, stored_as
):
    docs = make_documents_df(
        spark, reversed(odd_rows), clashing=["shard", "token_ids", "start"]
    )
    with spark_settings(spark, MANY_PARTITIONS_CONF):
        write_token_files(docs, tokenizer_path(BYTES), target, encoding)
    expected = reference_token_ids(BYTES, [text for _, text in odd_rows])
    starts = accumulate(map(len, expected), initial=0)
    assert read_token_files(spark, target).orderBy("start").collect() == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(odd_rows, starts, expected)
    ]

    files = sorted(Path(target, "tokens").glob("part-*"))
    assert len(files) > 1
    assert [
        ids for file in files for ids in pq.read_table(file)["token_ids"].to_pylist()
    ] == expected
    ids_column = pq.read_metadata(files[-2]).row_group(0).column(3)
    assert stored_as in ids_column.encodings and ids_column.has_offset_index


def test_point_lookup_reads_one_page_and_count_query_prunes_token_ids(spark, target):
    rng = random.Random(3)
    docs = make_documents_df(spark, ((doc_id, prose(rng, 3)) for doc_id in range(2000)))
    write_token_files(
        docs, tokenizer_path(BYTES), target, row_group_bytes=64 << 10, page_rows=20
    )
    assert (
        max(
            pq.read_metadata(file).num_row_groups
            for file in Path(target, "tokens").glob("part-*")
        )
        > 1
    )

    lookup_df = spark.read.parquet(f"{target}/tokens").filter(F.col("doc_id") == 1234)
    assert len(lookup_df.collect()) == 1
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20
    plan = get_executed_plan(
        read_token_files(spark, target)
        .filter(F.col("doc_id") == 1234)
        .select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,1234)" in plan and "token_ids" not in plan


def test_token_files_job_matches_reference_tokenizer(spark, small_dir):
    docs = sorted(
        read_table_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = reference_token_ids(BYTES, [doc["text"] for doc in docs])
    starts = accumulate(map(len, expected), initial=0)
    assert sorted(token_files(spark, small_dir).collect()) == [
        (doc["doc_id"], start, len(ids), checksum(ids))
        for doc, start, ids in zip(docs, starts, expected)
    ]


def test_empty_input_produces_no_pieces_and_empty_token_files(spark, target):
    assert (
        pack_documents(make_documents_df(spark, []), tokenizer_path(WORDS)).collect()
        == []
    )
    write_token_files(make_documents_df(spark, []), tokenizer_path(BYTES), target)
    assert read_token_files(spark, target).collect() == []
