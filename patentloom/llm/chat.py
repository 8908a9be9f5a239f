"""Format conversations as training transcripts, repairing their role sequences at minimum cost.

Conversations are processed in parts with a bounded number of turns; nearly all have a single part. For longer
ones, each part is first reduced to a small cost matrix. The minimum-cost path through these matrices determines
the state at every part boundary, so each part can be repaired independently while the total cost stays minimal.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patentloom.llm.rows import sanitize_text
from patentloom.llm.turn_repair import START_STATE, TurnPolicy, TurnAutomaton
from patentloom.operators.joins import skew_join
from patentloom.operators.running import OrderedRows
from patentloom.scratch import keeps_only_result, materialize

TURNS_PER_PART = 1024
PARTS_PER_BATCH = 64

# Alternative role names used by chat datasets.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

_TRANSCRIPT_SCHEMA = (
    "text string, messages array<struct<role: string, content: string>>, "
    "trained_spans array<struct<start: long, end: long>>, "
    "turns int, merges int, relabels int, insertions int, cost double"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The message format, ChatML by default. ``reserved`` markers inside a turn are escaped by inserting a space."""

    header: str = "<|im_start|>{role}\n"
    footer: str = "<|im_end|>\n"
    separator: str = "\n\n"
    reserved: Sequence[str] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    policy: TurnPolicy = TurnPolicy(),
    template: ChatTemplate = ChatTemplate(),
    aliases: Mapping[str, str] = ROLE_ALIASES,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render the turns (``conv_id``, ``turn``, ``role``, ``text``); one row per ``conv_id`` and ``part``.

    Concatenating ``text`` in part order gives the full transcript. ``messages`` holds the repaired messages; one
    that crosses a boundary appears in both parts. ``trained_spans`` holds the code point ranges of ``text`` written
    by the trained role. ``turns``, ``merges``, ``relabels``, ``insertions`` and ``cost`` describe the repair.

    No text is dropped, and null text is treated as empty. Roles are trimmed and lowercased, and null or unknown
    roles are relabeled. Null turn numbers sort last, and ties are broken deterministically by a content hash.
    Rows are deduplicated. Rows with a null ``conv_id`` form one conversation. Empty input produces empty output.
    """
    role = F.lower(F.trim("role"))
    for alias, canonical_role in aliases.items():
        role = F.when(F.lower(F.trim("role")) == alias, canonical_role).otherwise(role)
    cleaned = turns.select(
        F.struct("conv_id").alias("conv"),
        "turn",
        role.alias("role"),
        sanitize_text("text"),
    )
    sort_key = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.xxhash64("role", "text").alias("content"),
    )
    keyed_turns = cleaned.select("conv", sort_key.alias("order"), "role", "text")

    automaton = TurnAutomaton(policy)
    part_assignments = _split_long_conversations(
        keyed_turns.drop("text"), automaton, turns_per_part
    )
    assigned_turns = skew_join(
        keyed_turns, part_assignments, ["order", "conv"], "left"
    ).fillna({"part": 0, "entry": START_STATE})
    parts = assigned_turns.groupBy(
        F.col("conv.conv_id").alias("conv_id"), "part", "entry", "exit"
    ).agg(F.sort_array(F.collect_set(F.struct("order", "role", "text"))).alias("turns"))
    schema = StructType(
        [
            parts.schema["conv_id"],
            *StructType.fromDDL(f"part long, {_TRANSCRIPT_SCHEMA}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PARTS_PER_BATCH):
                rows = batch[start : start + PARTS_PER_BATCH].to_pylist()
                rendered = [
                    row | _repair_and_render(row, automaton, template) for row in rows
                ]
                yield pa.RecordBatch.from_pylist(rendered, arrow_schema)

    return parts.mapInArrow(render_batches, schema)


@keeps_only_result
def _split_long_conversations(
    turns: DataFrame, automaton: TurnAutomaton, turns_per_part: int
) -> DataFrame:
    """Return (``conv``, ``order``, ``part``, ``entry``, ``exit``) for each turn of a multi-part conversation.

    ``entry`` and ``exit`` are the boundary states of the turn's part; ``exit`` is null for the last part.
    """
    long_convs = (
        turns.groupBy("conv")
        .count()
        .where(F.col("count") > turns_per_part)
        .select("conv")
    )
    long_conv_turns = skew_join(turns, long_convs, "conv").distinct()
    numbered = (
        OrderedRows.of(long_conv_turns, "conv", "order")
        .sum_before("place", F.lit(1))
        .rows
    )
    conv_offsets = numbered.groupBy("conv").agg(F.min("place").alias("first"))
    part = F.floor((F.col("place") - F.col("first")) / turns_per_part)
    assigned_turns = materialize(
        skew_join(numbered, conv_offsets, "conv").select(
            "conv", "order", "role", part.alias("part")
        )
    )

    def compute_cost_matrices(roles: pa.Array) -> pa.Array:
        return pa.array(
            [automaton.across(sequence.as_py()).tobytes() for sequence in roles],
            pa.binary(),
        )

    roles = F.sort_array(F.collect_list(F.struct("order", "role")))["role"]
    part_costs = assigned_turns.groupBy("conv", "part").agg(
        F.arrow_udf(compute_cost_matrices, "binary")(roles).alias("matrix")
    )
    schema = StructType(
        [
            assigned_turns.schema["conv"],
            *StructType.fromDDL("part long, entry int, exit int"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def resolve_boundary_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for conv, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("conv")
        ):
            cost_matrices = (
                np.frombuffer(row["matrix"]).reshape(len(automaton.roles), -1)
                for row in rows
            )
            boundary_states = automaton.cheapest_path(
                cost_matrices, START_STATE, automaton.ending_costs
            )[1][:-1]
            entry_states = [START_STATE, *boundary_states]
            columns = [
                [conv] * len(entry_states),
                range(len(entry_states)),
                entry_states,
                [*boundary_states, None],
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    states = (
        part_costs.repartition("conv")
        .sortWithinPartitions("conv", "part")
        .mapInArrow(resolve_boundary_states, schema)
    )
    return assigned_turns.drop("role").join(states, ["conv", "part"])


def _repair_and_render(
    part: dict, automaton: TurnAutomaton, template: ChatTemplate
) -> dict:
    turns = part["turns"]
    entry_state = part["entry"]
    exit_state = part["exit"]
    exit_costs = (
        automaton.ending_costs if exit_state is None else automaton.only(exit_state)
    )
    cost, states = automaton.cheapest_path(
        (automaton.step(turn["role"]) for turn in turns), entry_state, exit_costs
    )

    transcript = _Transcript(template, automaton.roles[entry_state])
    merges = 0
    for turn, prev_state, state in zip(turns, [entry_state, *states], states):
        filler_roles = automaton.fillers(prev_state, state)
        if filler_roles is None:
            merges += 1
            transcript.write(template.separator)
        else:
            transcript.open_messages([*filler_roles, automaton.roles[state]])
        transcript.write(turn["text"])
    if exit_state is None:
        transcript.open_messages(automaton.endings[states[-1]])
        transcript.close_message()

    relabels = sum(
        turn["role"] != automaton.roles[state] for turn, state in zip(turns, states)
    )
    insertions = transcript.opened - (len(turns) - merges)
    metrics = {
        "turns": len(turns),
        "merges": merges,
        "relabels": relabels,
        "insertions": insertions,
        "cost": cost,
    }
    text = "".join(transcript.pieces)
    return {
        "text": text,
        "messages": transcript.messages,
        "trained_spans": transcript.spans,
        **metrics,
    }


class _Transcript:
    """Transcript builder for one part. Continues an open message from ``role`` unless ``role`` is None."""

    def __init__(self, template: ChatTemplate, role: str | None):
        self._template = template
        self._role = role
        self._length = 0
        self.pieces: list[str] = []
        self.messages: list[dict] = []
        self.spans: list[dict] = []
        self.opened = 0

    def open_messages(self, roles: Sequence[str]) -> None:
        for role in roles:
            self.close_message()
            self._append(self._template.header.format(role=role))
            self.messages.append({"role": role, "content": ""})
            self._role = role
            self.opened += 1

    def write(self, content: str) -> None:
        for marker in self._template.reserved:
            content = content.replace(marker, f"{marker[0]} {marker[1:]}")
        if not self.messages:
            self.messages.append({"role": self._role, "content": ""})
        self.messages[-1]["content"] += content
        if content and self._role == self._template.trained_role:
            if not self.spans or self.spans[-1]["end"] < self._length:
                self.spans.append({"start": self._length})
            self.spans[-1]["end"] = self._length + len(content)
        self._append(content)

    def close_message(self) -> None:
        if self._role is not None:
            self._append(self._template.footer)

    def _append(self, text: str) -> None:
        self.pieces.append(text)
        self._length += len(text)
