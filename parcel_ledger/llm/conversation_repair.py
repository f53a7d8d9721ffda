"""Minimum-cost repair of conversations to match the turn structure that chat models are trained on.

The sequence of role initials must follow this grammar:

    conversation -> (empty) | dialogue | s dialogue
    dialogue     -> exchange | dialogue exchange
    exchange     -> u a

A generalized LR parser (Tomita, 1985) explores all combinations of keep, rerole, delete and insert edits
at once, using a graph-structured stack. A stack's valid continuations depend only on its top state, so stacks
with the same top state are merged, keeping the lowest (cost, audit). Parsing therefore takes linear time.

Spark sorts the turns, detects defects and applies the edits; the parser sees one character per turn.
A conversation too long for one task is split into parts. Each part is parsed from every possible entry
state, and the boundary states are then chosen so that the result matches a single full parse.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from parcel_ledger.llm.batches import split_batches_by_bytes, map_distinct
from parcel_ledger.operators.balancing import add_row_numbers, salted_join
from parcel_ledger.sources.folders import checkpoint_step

# LR(0) parse tables: the next state for each state and symbol, and each state's reduction as (symbol, rule length).
# The start state and both dialogue states have shift/reduce conflicts, where the stack forks.
GOTO_TABLE = {
    "start": {
        "s": "system",
        "u": "user",
        "exchange": "first exchange",
        "dialogue": "dialogue",
        "conversation": "end",
    },
    "system": {
        "u": "user",
        "exchange": "first exchange",
        "dialogue": "prompted dialogue",
    },
    "user": {"a": "assistant"},
    "dialogue": {"u": "user", "exchange": "further exchange"},
    "prompted dialogue": {"u": "user", "exchange": "further exchange"},
}
REDUCTIONS = {
    "start": ("conversation", 0),
    "assistant": ("exchange", 2),
    "first exchange": ("dialogue", 1),
    "further exchange": ("dialogue", 2),
    "dialogue": ("conversation", 1),
    "prompted dialogue": ("conversation", 2),
}
# Possible top states after a turn, each mapped to a valid state below it on the stack.
PARENT_STATES = {"start": None, "system": "start", "user": "start", "assistant": "user"}

# Roles that an insert or rerole edit can assign.
INSERTED_ROLES = {"u": "user", "a": "assistant"}

# Each turn is encoded as its role's initial (uppercase if the text is truncated), or as one of these codes
# for an unrecognized role and a turn that must be deleted.
OTHER_ROLE, MUST_GO = "o", "-"

DEFECT_TYPES = ("blank", "duplicate", "truncated")
TOTAL_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

# Maximum text size per part. A part with a single turn may exceed it.
PART_BYTES = 4 << 20

MESSAGE_TYPE = pa.struct(
    {"place": pa.int32(), "role": pa.string(), "edit": pa.string()}
)
REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "messages": pa.list_(MESSAGE_TYPE)}
)
TRANSITIONS_TYPE = pa.list_(
    pa.struct({"entry": pa.string(), "exit": pa.string(), "cost": pa.int64()})
)


class EditCosts(NamedTuple):
    """Cost of each edit, plus the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Node(NamedTuple):
    """Graph-structured stack node. `audit` has one letter per edit so far, and `initials` the resulting roles."""

    cost: int
    audit: str
    initials: str
    state: str
    below: "Node | None"

    def shifted(self, initial: str, edit: str, cost: int) -> "Node":
        return Node(
            self.cost + cost,
            self.audit + edit,
            self.initials + initial,
            GOTO_TABLE[self.state][initial],
            self,
        )

    def reduced(self) -> "Node":
        symbol, length = REDUCTIONS[self.state]
        base = self
        for _ in range(length):
            base = base.below
        return Node(
            self.cost, self.audit, self.initials, GOTO_TABLE[base.state][symbol], base
        )


def _build_initial_stack(state: str | None) -> Node | None:
    return state and Node(0, "", "", state, _build_initial_stack(PARENT_STATES[state]))


def _merge(frontier: dict[str, Node], node: Node) -> bool:
    """Store the node if its state is new or it has a strictly lower (cost, audit). Return whether it was stored."""
    is_better = node.state not in frontier or node[:2] < frontier[node.state][:2]
    if is_better:
        frontier[node.state] = node
    return is_better


def _epsilon_closure(frontier: dict[str, Node], costs: EditCosts) -> dict[str, Node]:
    """Return the frontier extended with every state reachable through reductions and inserted turns."""
    frontier, pending = dict(frontier), list(frontier.values())
    while pending:
        top = pending.pop()
        successors = [
            top.shifted(initial, "I", costs.insert)
            for initial in GOTO_TABLE.get(top.state, ())
            if initial in INSERTED_ROLES
        ]
        if top.state in REDUCTIONS:
            successors.append(top.reduced())
        pending.extend(
            successor for successor in successors if _merge(frontier, successor)
        )
    return frontier


def parse_turns(turn_codes: str, entry: str, costs: EditCosts) -> dict[str, Node]:
    """Parse encoded turns from state `entry`. Return the lowest-cost stack for each exit state, including "end"."""
    frontier = {entry: _build_initial_stack(entry)}
    for code in turn_codes:
        next_frontier = {
            state: Node(
                top.cost + costs.delete,
                top.audit + "D",
                top.initials + MUST_GO,
                state,
                top.below,
            )
            for state, top in frontier.items()
        }
        if code != MUST_GO:
            penalty = costs.truncated if code.isupper() else 0
            for top in _epsilon_closure(frontier, costs).values():
                for initial in GOTO_TABLE.get(top.state, ()):
                    if initial == code.lower():
                        _merge(next_frontier, top.shifted(initial, "K", penalty))
                    elif initial in INSERTED_ROLES:
                        _merge(
                            next_frontier,
                            top.shifted(initial, "R", penalty + costs.rerole),
                        )
        frontier = next_frontier
    return frontier | {"end": _epsilon_closure(frontier, costs)["end"]}


def _repair_part(encoded_part: str, costs: EditCosts) -> dict:
    """Repair a part encoded as `entry,exit,turn_codes`. Each message has its turn's index, a new role, or both."""
    entry, exit_state, turn_codes = encoded_part.split(",")
    best = parse_turns(turn_codes, entry, costs)[exit_state]
    turn_indices = iter(range(len(turn_codes)))
    messages = []
    for edit, initial in zip(best.audit, best.initials):
        turn_index = None if edit == "I" else next(turn_indices)
        if edit != "D":
            messages.append(
                {
                    "place": turn_index,
                    "role": None if edit == "K" else INSERTED_ROLES[initial],
                    "edit": edit,
                }
            )
    return {"cost": best.cost, "audit": best.audit, "messages": messages}


def _compute_transition_costs(turn_codes: str, costs: EditCosts) -> list[dict]:
    """Return a part's minimum cost for each reachable pair of entry and exit states, sorted by audit string."""
    transitions = [
        (node, entry)
        for entry in PARENT_STATES
        for node in parse_turns(turn_codes, entry, costs).values()
    ]
    transitions.sort(key=lambda transition: transition[0].audit)
    return [
        {"entry": entry, "exit": node.state, "cost": node.cost}
        for node, entry in transitions
    ]


def _find_min_cost_path(parts: pa.Table) -> pa.Table:
    """Choose the entry and exit state of each part of one conversation to minimize the total cost.

    A backward pass accumulates costs. The forward pass takes the first minimum-cost transition,
    which has the lexicographically smallest audit string.
    """
    parts = parts.sort_by("position")
    remaining_cost, best_exits = {"end": 0}, []
    for part_index in reversed(range(len(parts))):
        candidates = [
            edge
            for edge in parts["crossings"][part_index].as_py()
            if edge["exit"] in remaining_cost
        ]
        candidates.sort(key=lambda edge: edge["cost"] + remaining_cost[edge["exit"]])
        best_edges = {edge["entry"]: edge for edge in reversed(candidates)}
        best_exits.append({entry: edge["exit"] for entry, edge in best_edges.items()})
        remaining_cost = {
            entry: edge["cost"] + remaining_cost[edge["exit"]]
            for entry, edge in best_edges.items()
        }

    states = ["start"]
    while best_exits:
        states.append(best_exits.pop()[states[-1]])
    return pa.table(
        {"position": parts["position"], "entry": states[:-1], "exit": states[1:]}
    )


def _classify_defect(text: Column, is_duplicate: Column) -> Column:
    content = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r"))
    is_truncated = ~(
        content.endswith(".") | content.endswith("!") | content.endswith("?")
    )
    return (
        F.when(content == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(is_truncated, "truncated")
    )


def _role_code(role: Column) -> Column:
    return F.when(role.substr(1, 1).isin(*"sua"), role.substr(1, 1)).otherwise(
        OTHER_ROLE
    )


def _encode_turns(turns_column: str) -> Column:
    def encode_turn(turn: Column) -> Column:
        initial = _role_code(turn["role"])
        defect = turn["fault"]
        return (
            F.when(defect.isNull(), initial)
            .when(defect == "truncated", F.upper(initial))
            .otherwise(MUST_GO)
        )

    return F.array_join(F.transform(turns_column, encode_turn), "")


def _group_short_conversations(df: DataFrame) -> DataFrame:
    """Aggregate each short conversation into one row, with its turns sorted and flagged for defects."""

    def with_defect(turn: Column, index: Column) -> Column:
        def is_duplicate(other: Column) -> Column:
            return (other["text"] == turn["text"]) & other["role"].eqNullSafe(
                turn["role"]
            )

        return turn.withField(
            "fault",
            _classify_defect(
                turn["text"], F.exists(F.slice("turns", 1, index), is_duplicate)
            ),
        )

    return (
        df.groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
                "turns"
            )
        )
        .withColumn("turns", F.transform("turns", with_defect))
        .withColumns(
            {
                "part": F.lit(0),
                "is_whole": F.lit(True),
                "entry": F.lit("start"),
                "exit": F.lit("end"),
            }
        )
        .withColumns(
            {"turn_before": F.lit(None).cast("long"), "initial_before": F.lit("")}
        )
    )


def _split_long_conversations(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Split long conversations into rows of up to `part_turns` sorted, flagged turns, so no task holds a whole one."""
    numbered = add_row_numbers(df, ["conv_id", "turn", "role", "text"], "position")
    first_seen = (
        numbered.groupBy("conv_id", "role", F.unhex(F.sha2("text", 256)))
        .agg(F.min("position").alias("position"))
        .select("position", F.lit(True).alias("is_first"))
    )
    turn = F.struct(
        "turn",
        "role",
        "text",
        _classify_defect(F.col("text"), F.col("is_first").isNull()).alias("fault"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", turn.alias("entry")))
    )["entry"]
    parts = checkpoint_step(
        numbered.join(first_seen, "position", "left")
        .groupBy("conv_id", F.col("position") - F.col("position") % F.col("part_turns"))
        .agg(F.min("position").alias("position"), sorted_turns.alias("turns"))
        .select("conv_id", "position", "turns")
    )

    @F.arrow_udf(from_arrow_type(TRANSITIONS_TYPE))
    def transition_costs_udf(turn_codes: pa.Array) -> pa.Array:
        return map_distinct(
            turn_codes,
            lambda codes: _compute_transition_costs(codes, costs),
            TRANSITIONS_TYPE,
        )

    part_states = (
        parts.select(
            "conv_id",
            "position",
            transition_costs_udf(_encode_turns("turns")).alias("crossings"),
        )
        .groupBy("conv_id")
        .applyInArrow(_find_min_cost_path, "position long, entry string, exit string")
    )
    last_turn = F.element_at("turns", -1)
    part_window = Window.partitionBy("conv_id").orderBy("position")
    boundaries = parts.select(
        "conv_id",
        "position",
        last_turn["turn"].alias("turn"),
        _role_code(last_turn["role"]).alias("initial"),
    )
    boundaries = boundaries.select(
        "position",
        (F.row_number().over(part_window) - 1).alias("part"),
        F.lag("turn").over(part_window).alias("turn_before"),
        F.lag("initial", default="").over(part_window).alias("initial_before"),
    )
    parts_with_states = parts.hint("merge").join(
        part_states.join(boundaries, "position"), "position"
    )
    return parts_with_states.drop("position").withColumn("is_whole", F.lit(False))


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = 1024
) -> DataFrame:
    """Repair conversations given as rows of conv_id, turn, role and text.

    Returns one row per conversation or, where `is_whole` is false, per `part` of at most `part_turns` turns:
    - messages: the repaired turns, each with turn, role, text and edit. Inserted turns have empty text.
    - cost, audit: the total cost and the edit script, using K(eep), R(erole), D(elete) and I(nsert). Cost ties
      are broken by the ASCII order of the audit string.
    - blank, duplicate, truncated: turn counts by first matching defect. Blank turns (only ASCII whitespace) and
      duplicates (same role and text as an earlier turn) are always deleted. Truncated text doesn't end in . ! or ?
    - gaps: the count of skipped turn numbers.
    - illegal: the count of adjacent turn pairs whose role initials aren't su, ua or au.

    Turns are sorted by turn number, role and text, nulls first, so a repeated row counts as a duplicate. Null or
    empty text is blank, and long text is compared in full. A null role is treated as unrecognized. Rows with a
    null conv_id form one conversation. Empty input returns no rows, and extra columns are ignored.
    """
    if min(costs) < 0 or costs.insert == 0 or part_turns < 1:
        raise ValueError(
            "No cost may be negative, and part_turns and the cost of inserting must be positive"
        )
    df = turns.select(
        "conv_id",
        F.col("turn").cast("long"),
        "role",
        "text",
        F.xxhash64("conv_id").alias("key"),
    )
    max_turns_by_size = F.floor(
        F.try_divide(F.lit(PART_BYTES), F.max(F.octet_length("text")))
    )
    oversized_keys = checkpoint_step(
        df.groupBy("key")
        .agg(
            F.count("*").alias("size"),
            F.greatest(F.least(max_turns_by_size, F.lit(part_turns)), F.lit(1)).alias(
                "part_turns"
            ),
        )
        .where(F.col("size") > F.col("part_turns"))
        .drop("size")
    )
    if oversized_keys.count():
        df = salted_join(df, oversized_keys, "key", how="left")
        is_long = F.col("part_turns").isNotNull()
        parts = _group_short_conversations(df.where(~is_long)).unionByName(
            _split_long_conversations(df.where(is_long), costs)
        )
    else:
        parts = _group_short_conversations(df)

    @F.arrow_udf(from_arrow_type(REPAIR_TYPE))
    def repair_udf(encoded_parts: pa.Array) -> pa.Array:
        return map_distinct(
            encoded_parts,
            lambda encoded_part: _repair_part(encoded_part, costs),
            REPAIR_TYPE,
        )

    def build_message(step: Column) -> Column:
        turn = F.get("turns", step["place"])
        role = F.coalesce(step["role"], turn["role"])
        text = F.coalesce(turn["text"], F.lit(""))
        return F.struct(
            turn["turn"].alias("turn"),
            role.alias("role"),
            text.alias("text"),
            step["edit"].alias("edit"),
        )

    def count_defects(defect_type: str) -> Column:
        return (
            F.array_size(F.filter("turns.fault", lambda defect: defect == defect_type))
            .cast("long")
            .alias(defect_type)
        )

    turn_numbers = F.array_distinct(
        F.array_compact(F.array_append("turns.turn", F.col("turn_before")))
    )
    gap_count = (
        F.array_max(turn_numbers)
        - F.array_min(turn_numbers)
        + 1
        - F.array_size(turn_numbers)
    )
    initials = F.concat_ws("", "initial_before", F.transform("turns.role", _role_code))
    illegal_count = (
        F.length(initials) - 1 - F.regexp_count(initials, F.lit("[sa](?=u)|u(?=a)"))
    )
    return parts.withColumn(
        "repair", repair_udf(F.concat_ws(",", "entry", "exit", _encode_turns("turns")))
    ).select(
        "conv_id",
        "part",
        "is_whole",
        F.coalesce(gap_count, F.lit(0)).alias("gaps"),
        *map(count_defects, DEFECT_TYPES),
        illegal_count.cast("long").alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform("repair.messages", build_message).alias("messages"),
    )


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Aggregate the output of `repair_conversations` to one row per conversation, with totals and the full audit.

    `repaired_sha256` is the hash of the messages formatted as `role:text` lines. It cannot be computed in
    parallel, so the parts of a long conversation are streamed through a single task, one batch at a time.
    """
    lines = F.transform(
        "messages", lambda message: F.concat_ws(":", message["role"], message["text"])
    )
    parts = parts.select(
        "conv_id",
        "part",
        "is_whole",
        *TOTAL_COLUMNS,
        "audit",
        F.array_join(lines, "\n").alias("lines"),
    )
    digest = F.sha2("lines", 256).alias("repaired_sha256")
    unsplit_report = parts.where(F.col("is_whole")).select(
        "conv_id", *TOTAL_COLUMNS, "audit", digest
    )

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_bytes(batches, "lines")
            for row in zip(batch["conv_id"], batch.to_pylist())
        )
        for conv_id, conv_parts in groupby(rows, key=lambda row: row[0]):
            totals = Counter()
            audits = []
            hasher = hashlib.sha256()
            separator = b""
            for _, part in conv_parts:
                totals.update({name: part[name] for name in TOTAL_COLUMNS})
                audits.append(part["audit"])
                if part["lines"]:
                    hasher.update(separator + part["lines"].encode())
                    separator = b"\n"
            summary = {
                **totals,
                "audit": "".join(audits),
                "repaired_sha256": hasher.hexdigest(),
            }
            yield pa.record_batch(
                {
                    "conv_id": pa.repeat(conv_id, 1),
                    **{name: [summary[name]] for name in summary},
                }
            )

    sorted_parts = (
        parts.where(~F.col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return unsplit_report.union(
        sorted_parts.mapInArrow(merge_parts, unsplit_report.schema)
    )


def repaired_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair each conversation and return its messages, applied edits and defect counts."""
    return repair_conversations(
        spark.read.parquet(f"{source_dir}/conversations.parquet")
    )
