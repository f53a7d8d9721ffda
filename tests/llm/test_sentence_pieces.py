import math
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as schema

from parcel_ledger.llm.sentence_pieces import (
    CONTROL,
    UNKNOWN,
    TokenCounter,
    ViterbiEncoder,
    count_tokens,
    decode_pieces,
    encode_pieces,
    likeliest_pieces,
    piece_round_trip,
    compute_piece_scores,
    token_counts,
)
from tests.comparison import to_multiset
from tests.inspection import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_fuzz_texts,
    prose,
    read_table_rows,
    tokenizer_path,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "twice")] * 2,
        (51, prose(random.Random(4), 10_000)),
    ]


def build_test_model(model_type: int, scores: dict[str, float]) -> bytes:
    model = schema.ModelProto(
        trainer_spec={"model_type": model_type}, normalizer_spec={"name": "identity"}
    )
    for piece, piece_type in (("<unk>", UNKNOWN), ("<s>", CONTROL), ("</s>", CONTROL)):
        model.pieces.add(piece=piece, type=piece_type)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model.SerializeToString()


def test_counts_and_ids_match_sentencepiece_on_fuzzed_text_and_vocab_pieces(
    model_path, library
):
    rng = random.Random(5)
    model = Path(model_path).read_bytes()
    vocab = [library.id_to_piece(token_id) for token_id in range(library.vocab_size())]
    texts = make_fuzz_texts(4000) + [
        "".join(rng.choices(vocab, k=4)) for _ in range(3000)
    ]
    expected = library.encode(texts)
    assert TokenCounter(model).count(pa.array(texts)).tolist() == [
        len(ids) for ids in expected
    ]
    assert ViterbiEncoder(model).encode(pa.array(texts)).to_pylist() == expected


def test_piece_unreachable_by_merges_is_excluded_from_fast_path():
    model = build_test_model(
        schema.TrainerSpec.BPE,
        {"▁a": -1, "▁abc": -2, "▁": -3, "a": -4, "b": -5, "c": -6},
    )
    counter = TokenCounter(model)
    texts = ["abc", "a", "a  ??b abc"]
    assert (
        " a" in counter.whole_tokens.to_pylist()
        and " abc" not in counter.whole_tokens.to_pylist()
    )
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert (
        counter.count(pa.array(texts)).tolist()
        == [len(ids) for ids in expected]
        == [3, 1, 7]
    )
    assert " a" not in counter.cache.words.to_pylist()
    assert ViterbiEncoder(model).encode(pa.array(texts)).to_pylist() == expected


def test_unigram_model_selects_highest_scoring_path():
    rng = random.Random(6)
    pieces = {
        "▁" * rng.randint(0, 1) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(90)
    }
    # Multiples of 1/8 sum exactly in floating point, so SentencePiece sees the same ties.
    scores = {piece: -rng.randint(8, 64) / 8 for piece in sorted(pieces | set("▁abc"))}
    model = build_test_model(schema.TrainerSpec.UNIGRAM, scores)
    texts = [
        "".join(rng.choices("aaabbbccc ?", k=rng.randint(0, 30))) for _ in range(2000)
    ]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert ViterbiEncoder(model).encode(pa.array(texts)).to_pylist() == expected
    assert TokenCounter(model).count(pa.array(texts)).tolist() == [
        len(ids) for ids in expected
    ]


def test_counts_tokens_for_every_row_without_shuffle(
    spark, model_path, library, odd_rows
):
    counts = count_tokens(
        make_documents_df(spark, odd_rows, clashing=["n_tokens", "n_bytes"]), model_path
    )
    assert to_multiset(counts) == to_multiset(
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in odd_rows
    )
    assert "Exchange" not in get_executed_plan(counts)


def test_encode_and_decode_match_sentencepiece_on_edge_cases(
    spark, model_path, library, odd_rows
):
    encoded = encode_pieces(
        make_documents_df(spark, odd_rows, clashing=["token_ids", "other"]), model_path
    )
    result_df = encoded.select(
        "doc_id", "other", "token_ids", decode_pieces("token_ids", model_path)
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, "extra", library.encode(text or ""), (text or "").replace("▁", " "))
        for doc_id, text in odd_rows
    )


def test_decodes_id_sequences_the_encoder_never_produces(spark, model_path, library):
    word_id, lead_byte_id, space_byte_id = map(
        library.piece_to_id, ["▁the", "<0xC3>", "<0x20>"]
    )
    in_vocab_ids = [
        [1, word_id, word_id, 2],
        [0, word_id],
        [word_id, lead_byte_id],
        [space_byte_id, word_id],
        [],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*in_vocab_ids, [-1, word_id, None, 99_999], None]],
        "ids array<int>",
    )
    decoded = [
        row.text
        for row in ids_df.select(
            decode_pieces("ids", model_path).alias("text")
        ).collect()
    ]
    assert decoded == [*(library.decode(ids) for ids in in_vocab_ids), "the", None]


def test_empty_input_returns_no_rows(spark, model_path):
    assert count_tokens(make_documents_df(spark, []), model_path).collect() == []
    assert encode_pieces(make_documents_df(spark, []), model_path).collect() == []


def test_jobs_match_sentencepiece(spark, small_dir, library):
    docs = read_table_rows(small_dir, "documents")
    encoded = [
        (doc["doc_id"], len(doc["text"].encode()), library.encode(doc["text"]))
        for doc in docs
    ]
    assert to_multiset(token_counts(spark, small_dir)) == to_multiset(
        (doc_id, n_bytes, len(ids), len(ids) > 4096) for doc_id, n_bytes, ids in encoded
    )
    assert to_multiset(piece_round_trip(spark, small_dir)) == to_multiset(
        (doc_id, ids, len(ids), True) for doc_id, _, ids in encoded
    )


def reference_viterbi(
    processor: SentencePieceProcessor, text: str, scores: list[float]
) -> list[int]:
    """Return the highest-scoring path over the full text, without word splitting or a trie.

    Every character must be a piece in the vocabulary.
    """
    normalized = processor.normalize(text)
    best = [(0.0, [])]
    for end in range(1, len(normalized) + 1):
        candidates = (
            (best[start], processor.piece_to_id(normalized[start:end]))
            for start in range(max(0, end - 16), end)
        )
        best.append(
            max(
                (total + scores[token_id], [*path, token_id])
                for (total, path), token_id in candidates
                if token_id
            )
        )
    return best[-1][1]


def test_encoding_with_custom_scores_matches_reference_viterbi(
    spark, tmp_path, model_path, library
):
    rng = random.Random(7)
    texts = ["", *(prose(rng, 6).replace("\n", " ") for _ in range(30))]
    make_documents_df(spark, enumerate(texts)).coalesce(2).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    counts = Counter(
        [
            *range(library.vocab_size()),
            *(token_id for text in texts for token_id in library.encode(text)),
        ]
    )
    total_count = counts.total()
    log_probs = [math.log(count / total_count) for count in counts.values()]

    likeliest_rows = sorted(likeliest_pieces(spark, str(tmp_path)).collect())
    for row, text in zip(likeliest_rows, texts, strict=True):
        assert row.score == pytest.approx(
            sum(
                log_probs[token_id]
                for token_id in reference_viterbi(library, text, log_probs)
            )
        )
        assert row.round_trip and library.decode(row.token_ids) == text

    random_scores = [-rng.uniform(1, 20) for _ in log_probs]
    encoded = encode_pieces(
        spark.read.parquet(str(tmp_path / "documents.parquet")),
        model_path,
        random_scores,
    )
    paths = [row.token_ids for row in sorted(encoded.collect())]
    assert paths == [reference_viterbi(library, text, random_scores) for text in texts]
    assert all(
        path != row.token_ids for path, row in zip(paths[1:], likeliest_rows[1:])
    )


@pytest.mark.parametrize("row_count", [0, 2, None])
def test_piece_scores_are_smoothed_log_probabilities(
    spark, model_path, library, odd_rows, row_count
):
    rows = odd_rows[:row_count]
    counts = Counter(
        [
            *range(library.vocab_size()),
            *(token_id for _, text in rows for token_id in library.encode(text or "")),
        ]
    )
    total_count = counts.total()
    expected = [math.log(count / total_count) for count in counts.values()]
    assert compute_piece_scores(
        make_documents_df(spark, rows), model_path
    ) == pytest.approx(expected)
