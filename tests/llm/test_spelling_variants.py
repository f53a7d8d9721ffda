"""Check spelling variants and their roots against a brute-force, all-pairs reference. The test words are synthetic."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcel_ledger.llm import spelling_variants
from parcel_ledger.llm.spelling_variants import (
    group_variants,
    extract_words,
    find_single_edit_pairs,
    spelling_groups,
)
from tests.comparison import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_table_rows


def runs_of(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def grouped(counts: dict[str, int], neighbours: dict[str, list[str]]) -> list[tuple]:
    top_neighbours = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: other
        for word, other in top_neighbours.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    word_forms = ((word, forms.get(word)) for word in counts)
    return [
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(form),
        )
        for word, form in word_forms
    ]


def brute_force_by_pairs(
    occurrences: Counter, min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    counts = {
        word: n
        for word, n in occurrences.items()
        if len(word or "") >= min_length and n >= min_count
    }
    return grouped(
        counts,
        {
            word: [other for other in counts if is_one_edit_apart(word, other)]
            for word in counts
        },
    )


def brute_force_by_edits(occurrences: Counter) -> list[tuple]:
    """Group variants by looking up every single edit of each word, for vocabularies too large to compare pairwise."""
    counts = {word: n for word, n in occurrences.items() if len(word) >= 5 and n >= 3}
    letters = ["", *set("".join(counts))]

    def generate_edits(word: str) -> set[str]:
        edit_ops = itertools.product(range(len(word) + 1), letters, (0, 1))
        return {
            word[:i] + letter + word[i + n_deleted :]
            for i, letter, n_deleted in edit_ops
        } - {word}

    return grouped(
        counts, {word: list(generate_edits(word) & counts.keys()) for word in counts}
    )


def make_occurrences_df(spark, counts: Counter):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.withColumn("count", F.explode(F.sequence(F.lit(1), "n")))


@pytest.mark.parametrize("block_words", [1024, 5])
def test_dense_vocabulary_matches_brute_force_regardless_of_block_size(
    spark, block_words
):
    rng = random.Random(5)
    words = [
        "".join(rng.choices("abé😀", [4, 4, 1, 1], k=rng.randint(1, 8)))
        for _ in range(900)
    ]
    words += [
        "abababab" + "".join(suffix) for suffix in itertools.product("abc", repeat=5)
    ]
    counts = Counter(
        {word: rng.choice([1, 1, 2, 3, 4, 6, 8, 16, 40]) for word in [*words, None, ""]}
    )
    actual = group_variants(
        make_occurrences_df(spark, counts),
        min_length=1,
        min_count=1,
        block_words=block_words,
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_by_pairs(counts, min_length=1, min_count=1)
    )


def test_forms_require_double_count_break_ties_by_code_point_and_resolve_to_root(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "colors": 6,
        "kolors": 3,
        "dolour": 13,
        "rare": 50,
        "colon": 2,
    }
    counts |= {"gräye": 8, "greye": 8, "graye": 4}
    actual = group_variants(make_occurrences_df(spark, Counter(counts))).select(
        "word", "form", "root", "n_near"
    )
    assert to_multiset(actual) == to_multiset(
        [
            ("colour", None, "colour", 2),
            ("dolour", None, "dolour", 1),
            ("color", "colour", "colour", 2),
            ("colors", "color", "colour", 2),
            ("kolors", "colors", "colour", 1),
            ("graye", "greye", "greye", 2),
            ("greye", None, "greye", 2),
            ("gräye", None, "gräye", 2),
        ]
    )


def test_long_common_prefix_yields_bounded_blocks_and_no_duplicate_pairs(spark):
    words = [
        "commonbeginning" + "".join(suffix)
        for suffix in itertools.product("abcd", repeat=6)
    ]
    vocabulary = spark.createDataFrame(
        [(word, 3) for word in words], "word string, n long"
    )
    assert (
        spelling_variants._build_word_blocks(vocabulary, 100)
        .groupBy("block")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 100
    )
    pairs = [
        frozenset((pair.word, pair.other))
        for pair in find_single_edit_pairs(vocabulary, block_words=100).collect()
    ]
    assert len(pairs) == len(set(pairs)) == len(words) * 6 * 3 / 2 and all(
        is_one_edit_apart(*pair) for pair in pairs
    )


def test_edge_case_documents_are_not_truncated_or_deduplicated(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 5001,
        "ÉCOLES écoles Écoles a×b÷c ÿÿÿÿÿĀÿÿÿÿÿ",
        "filler " * 100_000 + "fillers",
    ]
    rows = [(doc_id, text) for text in texts for doc_id in (1, 1, None)]
    docs = make_documents_df(
        spark, rows, clashing=["word", "n", "form", "root", "length", "block"]
    )
    expected = brute_force_by_pairs(
        Counter(word for _, text in rows for word in runs_of(text))
    )
    assert to_multiset(group_variants(extract_words(docs))) == to_multiset(expected)
    assert ("fillers", "filler", "filler", 3, 1, 300_000) in expected


def test_empty_input_returns_no_rows(spark):
    assert group_variants(extract_words(make_documents_df(spark, []))).collect() == []


def test_sample_data_groups_match_brute_force(spark, small_dir):
    occurrences = Counter(
        word
        for row in read_table_rows(small_dir, "documents")
        for word in runs_of(row["text"])
    )
    assert to_multiset(spelling_groups(spark, small_dir)) == to_multiset(
        brute_force_by_edits(occurrences)
    )
