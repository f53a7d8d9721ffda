"""Test that Spark parses malformed response bodies consistently with Python's JSON parser.

The bodies are synthetic and intentionally corrupted.
"""

import json
import random
from collections.abc import Iterator

import pytest

from parcel_ledger.plans.label_only import classify_calls, response_classification
from parcel_ledger.streaming.jobs import stream_response_classification
from tests.inspection import column
from tests.tables import DELIVERED_BODY, LABEL_ONLY_BODY, make_df

EDGE_CASE_VALUES = [
    None,
    "",
    "text",
    0,
    1.5,
    True,
    [],
    {},
    [[]],
    [None],
    [1, {}],
    {"status": 1},
]


def activity_count(text: str) -> int | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    for key in ("trackResponse", "shipment", 0, "package", 0, "activity"):
        children = dict(enumerate(value)) if isinstance(value, list) else value
        value = children.get(key) if isinstance(children, dict) else None
    return len(value) if isinstance(value, list) else 0


def mutate_one_value(value: object) -> Iterator[object]:
    yield from EDGE_CASE_VALUES
    if isinstance(value, dict):
        yield from (
            value | {key: mutated}
            for key in value
            for mutated in mutate_one_value(value[key])
        )
    if isinstance(value, list):
        yield from ([mutated, *value[1:]] for mutated in mutate_one_value(value[0]))


def assert_matches_python_parser(spark, bodies) -> None:
    calls_df = classify_calls(
        make_df(
            spark, "tracking_responses", *({"response_json": text} for text in bodies)
        )
    )
    counts = calls_df.select("response_json", "activity_count").collect()
    assert [
        (text, count) for text, count in counts if count != activity_count(text)
    ] == []
    assert len({count for _, count in counts}) > 1


def test_bodies_truncated_at_either_end(spark):
    offsets = range(len(DELIVERED_BODY) + 1)
    assert_matches_python_parser(
        spark,
        [
            part
            for offset in offsets
            for part in (DELIVERED_BODY[:offset], DELIVERED_BODY[offset:])
        ],
    )


def test_bodies_with_random_character_edits(spark):
    rng = random.Random(5)

    def corrupt(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *"{}[],:\"'\\ \n\t\x00x1"])
                + text[index + rng.randint(0, 1) :]
            )
        return text

    assert_matches_python_parser(
        spark,
        [corrupt(text) for text in [LABEL_ONLY_BODY, DELIVERED_BODY, "{}"] * 2000],
    )


@pytest.mark.parametrize(
    "job", [response_classification, stream_response_classification]
)
def test_json_injection_into_wrapper_is_classified_as_api_error(spark, source, job):
    suffixes = [
        '],"x":[',
        '],"closed":true} junk',
        '],"x":[0',
        ',{"_seal":""}]}',
        ",{}",
        "]}",
    ]
    suffixes += [
        f'],"documents":[{prefix}{LABEL_ONLY_BODY}' for prefix in ("", '{"_seal":""},')
    ]
    calls = [
        {"tracking_number": suffix, "response_json": LABEL_ONLY_BODY + suffix}
        for suffix in suffixes
    ]
    assert column(job(spark, source(tracking_responses=calls)), "outcome") == [
        "api_error"
    ] * len(suffixes)


def test_bodies_with_field_type_mismatch(spark):
    assert_matches_python_parser(
        spark, map(json.dumps, mutate_one_value(json.loads(DELIVERED_BODY)))
    )
