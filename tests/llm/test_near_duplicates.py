import random
import re
from collections import Counter
from itertools import combinations

import pytest

from parcel_ledger.llm import near_duplicates
from parcel_ledger.llm.near_duplicates import (
    SHINGLE_COMPONENTS_SQL,
    SizeBands,
    jaccard_components,
    find_connected_components,
    near_duplicate_groups,
)
from tests.comparison import assert_matches_sql, to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, words


def all_pairs_components(
    rows: list[tuple], shingle_words: int, threshold_percent: int
) -> list[tuple]:
    def get_shingles(text):
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        return {
            tuple(tokens[i : i + shingle_words])
            for i in range(max(len(tokens) - shingle_words + 1, 1))
            if tokens
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
    ):
        overlap = len(left_set & right_set)
        if (
            100 * overlap
            >= threshold_percent * (len(left_set) + len(right_set) - overlap)
            and right_id not in components[left_id]
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def assign_random_ids(rng: random.Random, texts: list[list[str]]) -> list[tuple]:
    return list(zip(rng.sample(range(100, 10**6), len(texts)), map(" ".join, texts)))


def test_components_match_brute_force_for_threshold_pairs_chains_and_edge_cases(spark):
    rng, texts = random.Random(14), []
    # For each size, add one pair exactly at the Jaccard threshold and one just below it.
    for size in [*range(4, 200, 4), 400, 1204, 40_000]:
        for extra in (size // 4, size // 4 + 1):
            longer_text = [f"{size}.{extra}.{i}" for i in range(size + extra + 4)]
            texts += [longer_text, longer_text[: size + 4]]
    for _ in range(150):
        original = words(rng, rng.randint(1, 300))
        texts += [
            original,
            *(
                apply_random_edits(rng, original, rng.randint(0, len(original) // 25))
                for _ in range(2)
            ),
        ]
    chain = words(rng, 500)
    texts += [chain[start : start + 100] for start in range(0, 400, 8)]

    rows = assign_random_ids(rng, texts) + [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]
    rows += [
        (40, "Two  WORDS"),
        (41, "two\twords"),
        (42, "É"),
        (43, "é"),
        (None, "two words"),
        (41, "two\twords"),
    ]
    rows += [
        (50, "first text"),
        (51, "first text"),
        (51, "second text"),
        (-(2**63), "second text"),
    ]
    docs_df = make_documents_df(
        spark, rows, clashing=["root", "n_shingles", "row_key", "component_id"]
    ).repartition(3)
    assert to_multiset(jaccard_components(docs_df)) == to_multiset(
        all_pairs_components(rows, 5, 80)
    )


@pytest.mark.parametrize(("shingle_words", "percent"), [(5, 80), (1, 70)])
def test_hot_keys_are_fully_verified_in_small_blocks(
    spark, monkeypatch, no_broadcasts, shingle_words, percent
):
    """Cover near and exact duplicates, a shared passage, and a vocabulary so small that no word is unique to a text."""
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(15)
    original = words(rng, 80)
    shared_passage = words(rng, 60)
    small_vocab = words(rng, 22)
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(200)
    ] + [original] * 200
    texts += [shared_passage + words(rng, rng.randint(4, 20)) for _ in range(100)]
    texts += [rng.sample(small_vocab, rng.randint(3, 14)) for _ in range(300)]
    rows = assign_random_ids(rng, texts)
    result_df = jaccard_components(
        make_documents_df(spark, rows).repartition(5),
        shingle_words,
        percent,
        block_sets=8,
    )
    assert to_multiset(result_df) == to_multiset(
        all_pairs_components(rows, shingle_words, percent)
    )


def test_verification_input_scales_linearly_for_templated_texts(spark, monkeypatch):
    """Use a 60-word template with two runs of four slots. Texts match if they differ only in two adjacent slots."""
    original_verify = near_duplicates._verify
    verified_counts = Counter()

    def verify_spy(tiles_df, *args):
        verified_counts[len(rows)] += tiles_df.count()
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    rng = random.Random(17)
    slots = [*range(15, 19), *range(40, 44)]
    texts = [
        [f"{i}.{rng.randrange(6) if i in slots else ''}" for i in range(60)]
        for _ in range(4000)
    ]
    for count in (2000, 4000):
        rows = list(enumerate(map(" ".join, texts[:count])))
        components, first_id_by_key = {doc_id: {doc_id} for doc_id in range(count)}, {}
        for doc_id, text in enumerate(texts[:count]):
            for slot in slots:
                merged = (
                    components[doc_id]
                    | components[
                        first_id_by_key.setdefault(
                            (*text[:slot], *text[slot + 2 :]), doc_id
                        )
                    ]
                )
                components |= dict.fromkeys(merged, merged)
        result_df = jaccard_components(make_documents_df(spark, rows), block_sets=128)
        assert to_multiset(result_df) == to_multiset(
            (doc_id, 56, min(members)) for doc_id, members in components.items()
        )
    assert verified_counts[4000] < 2.5 * verified_counts[2000]


@pytest.mark.parametrize("percent", [20, 50, 66, 67, 80, 95, 100])
def test_size_bands_cover_all_matches_with_more_segments_than_differences(percent):
    bands = SizeBands(percent)
    for band, (low, next_low) in enumerate(zip(bands.lows, bands.lows[1:])):
        max_size = next_low - 1
        max_match_size = (next_low - 1) * 100 // percent
        assert bands.segments[band] > (100 - percent) * (max_size + max_match_size) // (
            100 + percent
        )
        assert -(-next_low * percent // 100) >= low


def test_connected_components_resolve_long_chain_and_large_star_to_min_id(spark):
    chain = random.Random(16).sample(range(200), 200)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(500, 999)
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "high long, low long")
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(501, 1000), 500
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, None)]], ids=["no rows", "no texts"]
)
def test_empty_input_and_null_texts_produce_no_matches(spark, rows):
    assert to_multiset(
        jaccard_components(make_documents_df(spark, rows))
    ) == to_multiset((doc_id, 0, doc_id) for doc_id, _ in rows)


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, sample_dir), SHINGLE_COMPONENTS_SQL, sample_dir
    )
