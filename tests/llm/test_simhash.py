"""Check SimHash fingerprints, near-duplicate pairs and components against a brute-force, all-pairs reference."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from parcel_ledger.llm import simhash
from parcel_ledger.llm.simhash import (
    find_near_fingerprint_pairs,
    simhash_components,
    simhash_groups,
)
from tests.comparison import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_table_rows, words


def fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for left, right in itertools.combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))

    def min_doc_id(component: set[int]) -> int | None:
        return min(
            (
                row[0]
                for row, fp in zip(rows, fingerprints)
                if fp in component and row[0] is not None
            ),
            default=None,
        )

    return [
        (row[0], f"{fp:016x}", min_doc_id(components[fp]))
        for row, fp in zip(rows, fingerprints)
    ]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def make_fingerprint_clusters(
    rng: random.Random, num_clusters: int, cluster_size: int, num_variable_bits: int
) -> list[int]:
    """Generate near-duplicate fingerprints by flipping a few bits of each cluster's centre.

    Members of a cluster draw their flipped bits from the same set of positions.
    """
    fingerprints = set()
    for _ in range(num_clusters):
        centre, variable_bits = rng.getrandbits(64), [
            0,
            31,
            32,
            63,
            *rng.sample(range(64), num_variable_bits - 4),
        ]
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(
                    {1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 5))}
                )
            )
    return list(fingerprints)


def find_near_pairs(spark, fingerprints: list[int], **options):
    return find_near_fingerprint_pairs(
        spark.createDataFrame(
            [(signed(fp),) for fp in fingerprints], "fingerprint long"
        ),
        **options,
    )


def brute_force_pairs(fingerprints: list[int], max_distance: int) -> list[list[int]]:
    near_pairs = (
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    )
    return [sorted(map(signed, pair), reverse=True) for pair in near_pairs]


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"),
    [(0, 128), (1, 1), (2, 128), (2, 1), (3, 1), (4, 1)],
)
def test_finds_all_pairs_within_hamming_distance(spark, max_distance, bucket_size):
    rng = random.Random(max_distance)
    fingerprints = [
        0,
        1,
        2**64 - 1,
        *make_fingerprint_clusters(rng, 2, 300, 12),
        *make_fingerprint_clusters(rng, 20, 10, 60),
    ]
    actual = find_near_pairs(
        spark, fingerprints, max_distance=max_distance, bucket_size=bucket_size
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_pairs(fingerprints, max_distance)
    )


def test_skewed_bucket_is_split_once_before_pairing(spark, monkeypatch):
    rng = random.Random(6)
    bucket_stats = []
    original_bucket_members = simhash._bucket_members

    def spy_bucket_members(variants):
        members = original_bucket_members(variants)
        bucket_stats.append(tuple(members.agg(F.count("*"), F.max("size")).first()))
        return members

    monkeypatch.setattr(simhash, "_bucket_members", spy_bucket_members)
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BUCKETS", 0)
    fingerprints = list({0xABCD << 32 | rng.getrandbits(32) for _ in range(1500)})
    fingerprints += [fp ^ 0b101 for fp in fingerprints[:50]]
    assert to_multiset(find_near_pairs(spark, fingerprints)) == to_multiset(
        brute_force_pairs(fingerprints, 2)
    )
    stats_before_split, (_, max_size_after_split) = bucket_stats
    assert (
        stats_before_split == (len(fingerprints), len(fingerprints))
        and max_size_after_split < 10
    )


def test_near_duplicates_are_grouped_transitively(spark):
    rng, rows = random.Random(7), []
    for _ in range(4):
        tokens = words(rng, 600)
        for _ in range(25):
            tokens[rng.randrange(600)] = words(rng, 1)[0]
            rows.append((rng.randrange(-(2**62), 2**62), " ".join(tokens)))
    expected = brute_force(rows)
    assert to_multiset(
        simhash_components(make_documents_df(spark, rows))
    ) == to_multiset(expected)
    same_component_pairs = (
        pair for pair in itertools.combinations(expected, 2) if pair[0][2] == pair[1][2]
    )
    assert any(
        (int(left[1], 16) ^ int(right[1], 16)).bit_count() > 4
        for left, right in same_component_pairs
    )


def test_long_chain_converges_to_one_component(spark):
    rng = random.Random(11)
    chain = [words(rng, 200)]
    fingerprints = [fingerprint(" ".join(chain[0]))]
    while len(chain) < 150:
        tokens = chain[-1].copy()
        tokens[rng.randrange(200)] = words(rng, 1)[0]
        fp = fingerprint(" ".join(tokens))
        if (
            fp not in fingerprints
            and [other for other in fingerprints if (fp ^ other).bit_count() <= 2]
            == fingerprints[-1:]
        ):
            chain.append(tokens)
            fingerprints.append(fp)
    actual = simhash_components(
        make_documents_df(
            spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(chain)]
        )
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, f"{fp:016x}", 0) for doc_id, fp in enumerate(fingerprints)
    )


def test_edge_case_rows_are_preserved_and_grouped_by_text(spark):
    long_text = " ".join(words(random.Random(8), 70_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE two",
        "one\tTWO ",
        "a tie of two",
        "same " * 70_000,
        long_text,
        long_text + " end",
    ]
    rows = [
        *enumerate(texts, start=10),
        (10, None),
        (12, "another text"),
        (None, "a"),
        (None, "without any id"),
    ]
    docs = make_documents_df(
        spark, rows, clashing=["fingerprint", "component_id", "root", "high", "_salt"]
    )
    actual = simhash_components(docs).collect()
    assert to_multiset(actual) == to_multiset(brute_force(rows))
    assert (13, "0" * 16, 10) in actual and sum(
        row.component_id is None for row in actual
    ) == 1


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(make_documents_df(spark, [])).collect() == []


def test_sample_data_groups_match_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert to_multiset(simhash_groups(spark, small_dir)) == to_multiset(
        brute_force(rows)
    )
