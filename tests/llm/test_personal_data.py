"""Tests for PII detection and masking. All addresses, numbers, keys and passwords are synthetic."""

import hashlib
import random
import re

from parcel_ledger.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    mask_personal_data,
    personal_data_spans,
)
from tests.comparison import to_multiset
from tests.inspection import get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_table_rows

CARD = "4111 1111 1111 1111"


def passes_luhn(match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts) -> list[list]:
    spans_df = find_personal_data(
        make_documents_df(spark, enumerate(texts), clashing=["spans", "start"])
    )
    return [row.spans for row in spans_df.orderBy("doc_id").collect()]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(7)
    fragments = [
        *"@@..._-+ ()ab😀\n0125",
        "a@b.c",
        "255",
        "256",
        "0000",
        "10.0.",
        CARD,
        "+1 555",
        "4111111111111111",
        "٣",
    ]
    texts = EDGE_CASE_TEXTS + [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000000000000001.2.3.4",
        f"9 {CARD}",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(2000)
    ]
    actual = [
        [span[:3] for span in spans if span.kind in BASE_KINDS]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(BASE_KINDS)


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    expected = {
        f"pay {CARD}": [("card", 0.8)],
        f"my Visa is {CARD}": [("card", 1.0)],
        f"order {CARD}": [("card", 0.55)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "IBAN BE68 5390 0754 7034 BIC": [("iban", 1.0)],
        "iban GB82 WEST 1234 5698 7654 33": [],
        "call (212) 555-0142": [("local_phone", 0.7)],
        "(212) 555-0142": [],
        "call +1 (212) 555-0142": [("phone", 1.0)],
        "123-45-6789 is the SSN": [("ssn", 0.7)],
        "SSN 666-45-6789": [],
        "123-45-6789" + " " * 50 + "SSN": [],
        f"+1 (212) 555-0142 {CARD}": [("card_number", 0.6), ("phone_number", 0.6)],
        'password=made-up-1 and token = "made-up-2"': [("secret", 0.7)] * 2,
        "The secret: something simple": [],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(spark, expected)
    ]
    assert dict(zip(expected, actual)) == expected


def test_long_runs_and_many_spans_do_not_overflow_or_hang(spark):
    many_emails = "😀 a@b.example " * 20_000
    texts = [
        "a" * 1_000_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        many_emails,
    ]
    actual = collect_spans(spark, texts)
    assert [len(spans) for spans in actual] == [0, 0, 0, 1, 20_000]
    assert [span[:3] for span in actual[-1]] == find_reference_spans(many_emails)
    assert (
        mask_personal_data(make_documents_df(spark, [(1, many_emails)])).first().text
        == "😀 <EMAIL> " * 20_000
    )


def test_masking_replaces_only_detected_spans(spark):
    expected = {
        "😀é a@b.example,\n10.0.0.1 \U0010ffff": "😀é <EMAIL>,\n<IP> \U0010ffff",
        CARD: "<CARD>",
        "root@10.0.0.1 x": "<EMAIL> x",
        f"+1 (212) 555-0142 {CARD}.": "<PHONE_NUMBER> <CARD_NUMBER>.",
        f"{CARD}@b.example!": "<CARD>!",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    rows = [(None, text) for text in expected] * 2
    masked_df = mask_personal_data(make_documents_df(spark, rows, clashing=["spans"]))
    assert to_multiset(masked_df.select("text", "spans")) == to_multiset(
        (expected[text], "extra") for _, text in rows
    )
    assert (
        mask_personal_data(make_documents_df(spark, [])).collect()
        == collect_spans(spark, [])
        == []
    )


def test_job_counts_and_hashes_base_spans_without_python_udfs_or_shuffles(
    spark, sample_dir
):
    result_df = personal_data_spans(spark, sample_dir)
    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        spans = find_reference_spans(doc["text"])
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                *(sum(span[0] == kind for span in spans) for kind in BASE_KINDS),
                digest,
            )
        )
    assert to_multiset(result_df.drop("spans")) == to_multiset(expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
