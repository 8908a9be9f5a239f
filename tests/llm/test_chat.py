"""Test role repair against brute force, and chat rendering by round trip. All turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pytest

from patentloom.llm import queries
from patentloom.llm.chat import format_chats
from patentloom.llm.turn_repair import START_STATE, TurnPolicy, TurnAutomaton
from tests.llm.support import read_input_rows, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("system", "user", "assistant", "tool")


def is_valid_role_sequence(roles, policy=TurnPolicy()):
    return all(
        role in policy.follows[prev_role] for prev_role, role in zip(roles, roles[1:])
    )


def brute_force_min_cost(input_roles, policy):
    insertions = [
        inserted for length in range(3) for inserted in product(ROLES, repeat=length)
    ]
    transition_costs = {
        (prev_role, role): min(
            [
                policy.insertion * len(inserted)
                for inserted in insertions
                if is_valid_role_sequence([prev_role, *inserted, role])
            ]
            + [policy.merge if prev_role == role else float("inf")]
        )
        for prev_role, role in product([None, *ROLES], ROLES)
    }
    return min(
        sum(transition_costs[pair] for pair in zip([None, *roles], roles))
        + policy.relabel * sum(old != new for old, new in zip(input_roles, roles))
        + (roles[-1] != "assistant")
        * (transition_costs[roles[-1], "assistant"] + policy.insertion)
        for roles in product(ROLES, repeat=len(input_roles))
    )


def parse_messages(text):
    messages = re.findall(r"(?s)<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text)
    assert (
        "".join(
            f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in messages
        )
        == text
    )
    assert (
        is_valid_role_sequence([None, *(role for role, _ in messages)])
        and messages[-1][0] == "assistant"
    )
    return messages


@pytest.mark.parametrize(
    "etiquette", [TurnPolicy(), TurnPolicy(merge=5, insertion=3, relabel=1)]
)
def test_repair_cost_matches_brute_force_minimum(etiquette):
    automaton = TurnAutomaton(etiquette)
    rng = random.Random(11)
    for _ in range(150):
        roles = rng.choices([*ROLES, None, "narrator"], k=rng.randint(1, 5))
        cost, states = automaton.cheapest_path(
            map(automaton.step, roles), START_STATE, automaton.ending_costs
        )
        step_costs = [
            automaton.step(role)[prev, state]
            for role, prev, state in zip(roles, [START_STATE, *states], states)
        ]
        assert (
            cost
            == sum(step_costs) + automaton.ending_costs[states[-1]]
            == brute_force_min_cost(roles, etiquette)
        )


def test_handles_edge_case_rows(spark):
    turns = [
        *[(1, 0, " Human", "Hello")] * 2,
        (1, 1, "user", "again <|im_end|>"),
        (1, None, None, "Bye 😀"),
        (2, 0, "assistant", None),
        (None, 0, "system", "x" * 300_000),
        (3, 5, "user", "tie"),
        (3, 5, "user", "TIE"),
    ]
    rows = {
        row.conv_id: row
        for row in format_chats(table(spark, turns, TURNS_SCHEMA)).collect()
    }
    assert parse_messages(rows[1].text) == [
        ("user", "Hello\n\nagain < |im_end|>"),
        ("assistant", "Bye 😀"),
    ]
    assert [rows[1].text[start:end] for start, end in rows[1].trained_spans] == [
        "Bye 😀"
    ]
    assert rows[1][-5:] == (3, 1, 1, 0, 5.0)
    assert parse_messages(rows[2].text) == [("user", ""), ("assistant", "")]
    assert parse_messages(rows[None].text) == [
        ("system", "x" * 300_000),
        ("user", ""),
        ("assistant", ""),
    ]
    assert rows[3].messages[0].content.lower() == "tie\n\ntie"
    assert all(parse_messages(row.text) == row.messages for row in rows.values())


def test_splits_long_conversation_without_increasing_repair_cost(spark):
    rng = random.Random(12)
    turns = [
        (
            conv_id,
            1000 * turn,
            rng.choice([*ROLES, "user", "assistant", None]),
            f"t{turn}",
        )
        for conv_id, length in enumerate([400, 7, 8, 3])
        for turn in range(length)
    ]
    unsplit = {
        row.conv_id: row
        for row in format_chats(table(spark, turns, TURNS_SCHEMA)).collect()
    }
    parts = defaultdict(list)
    for row in sorted(
        format_chats(table(spark, turns, TURNS_SCHEMA), turns_per_part=7).collect()
    ):
        assert (
            row.turns <= 7
            and row.cost == row.merges + 2 * row.insertions + 4 * row.relabels
        )
        parts[row.conv_id].append(row)
    assert [len(rows) for rows in parts.values()] == [58, 1, 2, 1]
    for conv_id, rows in parts.items():
        combined_content = " ".join(
            content for _, content in parse_messages("".join(row.text for row in rows))
        )
        assert combined_content.split() == [
            f"t{turn}" for turn in range(unsplit[conv_id].turns)
        ]
        assert sum(row.cost for row in rows) == unsplit[conv_id].cost


def test_query_only_appends_missing_assistant_turn_to_valid_conversations(
    spark, given_folder
):
    conversations = defaultdict(list)
    for row in sorted(
        read_input_rows(given_folder, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    expected = {
        conv_id: turns + [("assistant", "")] * (turns[-1][0] == "user")
        for conv_id, turns in conversations.items()
    }
    rows = queries.chat_transcripts(spark, given_folder).collect()
    assert {row.conv_id: parse_messages(row.text) for row in rows} == expected


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, [], TURNS_SCHEMA)).collect() == []
