"""Check conversation repairs against a brute-force search over all edits. All chat turns are synthetic."""

import hashlib
import itertools
import random
import re
from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from parcel_ledger.llm import conversation_repair
from parcel_ledger.llm.conversation_repair import (
    EditCosts,
    parse_turns,
    repair_conversations,
    build_repair_report,
    repaired_conversations,
)
from tests.comparison import to_multiset
from tests.inspection import partition_sizes, get_executed_plan, spark_settings
from tests.llm.corpus import read_table_rows

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def enumerate_repairs(
    rows: list[tuple], target_roles: str, costs: EditCosts, budget: int
) -> Iterator[tuple[int, str, list[str]]]:
    """Yield (cost, audit, lines) for each repair within budget that matches the target role initials.

    Input rows are (role, text, defect) tuples.
    """
    if budget < 0:
        return
    if not rows and not target_roles:
        yield 0, "", []
    steps = []
    if target_roles[:1] in ROLES:
        steps.append(
            (costs.insert, "I", [f"{ROLES[target_roles[0]]}:"], rows, target_roles[1:])
        )
    if rows:
        role, text, defect = rows[0]
        steps.append((costs.delete, "D", [], rows[1:], target_roles))
        if target_roles and defect in (None, "truncated"):
            penalty = costs.truncated if defect else 0
            if (role or "")[:1] == target_roles[0]:
                steps.append(
                    (penalty, "K", [f"{role}:{text}"], rows[1:], target_roles[1:])
                )
            if target_roles[0] in ROLES:
                steps.append(
                    (
                        penalty + costs.rerole,
                        "R",
                        [f"{ROLES[target_roles[0]]}:{text}"],
                        rows[1:],
                        target_roles[1:],
                    )
                )
    for cost, edit, lines, *rest in steps:
        for suffix_cost, suffix_edits, suffix_lines in enumerate_repairs(
            *rest, costs, budget - cost
        ):
            yield cost + suffix_cost, edit + suffix_edits, lines + suffix_lines


def find_min_cost_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, list[str]]:
    valid_sequences = [
        "",
        *(
            prompt + "ua" * count
            for count in range(1, len(rows) + 1)
            for prompt in ("", "s")
        ),
    ]
    for budget in itertools.count():
        if repairs := [
            repair
            for roles in valid_sequences
            for repair in enumerate_repairs(rows, roles, costs, budget)
        ]:
            return min(repairs)


def brute_force_report(turns: list[tuple]) -> tuple:
    """Compute the expected report, excluding conv_id, for one conversation's (turn, role, text) rows."""
    rows, seen = [], set()
    for _, role, text in sorted(
        turns, key=lambda turn: [(value is not None, value) for value in turn]
    ):
        content = (text or "").strip(" \t\n\v\f\r")
        defects = {
            "blank": not content,
            "duplicate": (role, text) in seen,
            "truncated": content[-1:] not in ".!?",
        }
        rows.append(
            (
                role,
                text,
                next((name for name, applies in defects.items() if applies), None),
            )
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    defect_counts = [
        sum(row[2] == name for row in rows)
        for name in ("blank", "duplicate", "truncated")
    ]
    initials = [(role or " ")[0] for role, _, _ in rows]
    illegal_transitions = sum(
        prev + curr not in ("su", "ua", "au")
        for prev, curr in itertools.pairwise(initials)
    )
    cost, audit, lines = find_min_cost_repair(rows)
    return (
        gaps,
        *defect_counts,
        illegal_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    conv_ids = {row[0] for row in rows}
    return [
        (conv_id, *brute_force_report([row[1:] for row in rows if row[0] == conv_id]))
        for conv_id in conv_ids
    ]


def make_random_turns(
    rng: random.Random, conv_id: int | None, count: int
) -> list[tuple]:
    roles = [
        *["user", "assistant"] * 4,
        "system",
        "system",
        "agent",
        "User",
        "tool",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "\xa0",
        "Again.",
        "Again.",
        "cut off",
        "Why? \n",
        "Fin。",
        "😀!",
    ]
    return [
        (
            conv_id,
            rng.choice([turn, turn, turn, 2 * turn, 1, None]),
            rng.choice(roles),
            rng.choice([f"Line {turn}.", f"Line {turn}.", rng.choice(texts)]),
        )
        for turn in range(count)
    ]


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(3, 4, 1, 0), EditCosts(2, 1, 1, 1), EditCosts(0, 0, 1, 0)],
)
def test_parse_turns_minimizes_cost_and_breaks_ties_by_audit_string(costs):
    row_by_symbol = {symbol: (symbol, "", None) for symbol in "suao"} | {
        "-": ("u", "", "blank"),
        "A": ("a", "", "truncated"),
    }
    for symbols in (
        sequence
        for size in range(5)
        for sequence in itertools.product(row_by_symbol, repeat=size)
    ):
        expected = find_min_cost_repair(
            [row_by_symbol[symbol] for symbol in symbols], costs
        )
        assert (
            parse_turns("".join(symbols), "start", costs)["end"][:2] == expected[:2]
        ), symbols


@pytest.mark.parametrize("part_turns", [1024, 3, 1])
def test_malformed_conversation_repairs_match_brute_force_for_any_part_size(
    spark, part_turns
):
    rng = random.Random(3)
    rows = [
        row
        for conv_id in [None, *range(150)]
        for row in make_random_turns(rng, conv_id, rng.randint(1, 7))
    ]
    rows += rng.sample(rows, 20)
    turns_df = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    turns_df = turns_df.withColumns(
        {
            name: F.lit("extra")
            for name in ("key", "turns", "part", "position", "audit", "_salt")
        }
    )
    assert to_multiset(
        build_repair_report(repair_conversations(turns_df, part_turns=part_turns))
    ) == to_multiset(brute_force(rows))


def test_messages_column_contains_repaired_turns(spark):
    rows = [
        (0, "system", "Be kind."),
        (1, "agent", "Hey."),
        (2, "user", "Hi."),
        (2, "user", "Hi."),
        (5, "user", "So?"),
    ]
    turns_df = spark.createDataFrame(
        [("chat", *row) for row in rows],
        SCHEMA.replace("conv_id long", "conv_id string"),
    )
    (repaired,) = repair_conversations(
        turns_df, EditCosts(rerole=3, delete=9, insert=2)
    ).collect()
    assert (repaired.audit, repaired.cost, repaired.gaps, repaired.duplicate) == (
        "KIKKDR",
        14,
        2,
        1,
    )
    assert repaired.messages == [
        (0, "system", "Be kind.", "K"),
        (None, "user", "", "I"),
        (1, "agent", "Hey.", "K"),
        (2, "user", "Hi.", "K"),
        (5, "assistant", "So?", "R"),
    ]


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(2, 2, 1, 1)])
def test_skewed_conversation_is_split_across_partitions_and_matches_unsplit_repair(
    spark, costs
):
    rng = random.Random(4)
    turns_df = spark.createDataFrame(
        make_random_turns(rng, 7, 1500) + make_random_turns(rng, 8, 5), SCHEMA
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts_df = repair_conversations(turns_df, costs, part_turns=16).checkpoint()
    assert max(partition_sizes(parts_df)) < parts_df.count() / 3
    messages = [
        message
        for part in parts_df.filter("conv_id = 7").sort("part").collect()
        for message in part.messages
    ]
    assert re.fullmatch("s?(ua)+", "".join(message.role[0] for message in messages))
    assert to_multiset(build_repair_report(parts_df)) == to_multiset(
        build_repair_report(repair_conversations(turns_df, costs, part_turns=2000))
    )


def test_long_texts_are_compared_in_full_and_parts_are_split_by_bytes(
    spark, monkeypatch
):
    monkeypatch.setattr(conversation_repair, "PART_BYTES", 2_500_000)
    rows = [
        (1, turn, ROLES["ua"[turn % 2]], "word " * 200_000 + f"{turn % 4}.")
        for turn in range(6)
    ]
    parts_df = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert parts_df.count() >= 3 and to_multiset(
        build_repair_report(parts_df)
    ) == to_multiset(brute_force(rows))


def test_empty_input_returns_empty_report(spark):
    assert (
        build_repair_report(
            repair_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )


def test_sample_data_is_repaired_with_one_shuffle(spark, sample_dir):
    report_df = build_repair_report(repaired_conversations(spark, sample_dir))
    assert get_executed_plan(report_df).count("Exchange") == 1
    assert to_multiset(report_df) == to_multiset(
        brute_force(
            [
                tuple(row.values())
                for row in read_table_rows(sample_dir, "conversations")
            ]
        )
    )


def test_rejects_zero_insert_cost(spark):
    with pytest.raises(ValueError, match="must be positive"):
        repair_conversations(spark.createDataFrame([], SCHEMA), EditCosts(insert=0))
