"""Format conversations for training, using only built-in Spark functions.

A finite-state machine over roles validates turn order and emits the text segments. Each role is a
state transition function, and these functions compose. A long conversation can therefore be split
into parts that are processed in parallel, combining only one small transition table per part.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.llm.columns import let, null_to_empty, running

REJECTED = "rejected"

_LAST_PART = (1 << 63) - 1

_ALTERNATING_TRANSITIONS = {
    "start": {"system": "primed", "user": "asked"},
    "primed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "informed"},
    "informed": {"tool": "informed", "assistant": "answered"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Turn formatting, loss masking and turn order rules for a conversation.

    Attributes:
        turn_start, turn_end: The markers that delimit a turn. They must share a prefix of two
            distinct characters, which is escaped wherever it appears in the text.
        role_end: Separator between the role and the text.
        trained_roles: The roles whose text contributes to the loss.
        train_turn_end: Whether the end marker of those turns also contributes to the loss.
        transitions: Maps each state and role to the next state. The first state is the initial
            state, and an unlisted role leads to the absorbing `REJECTED` state.
        accepting: The states in which a conversation is complete.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_roles: Collection[str] = ("assistant",)
    train_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_ALTERNATING_TRANSITIONS.copy
    )
    accepting: Collection[str] = ("answered",)

    def __post_init__(self) -> None:
        prefix = self.turn_start[:2]
        if len(set(prefix) - {"\\"}) != 2 or not self.turn_end.startswith(prefix):
            raise ValueError(
                "turn_start and turn_end must open with the same two characters"
            )
        if not re.match(r"[^\w.*%+-]", self.role_end):
            raise ValueError(
                "role_end must open with a character that can't be part of a role"
            )
        targets = {
            state
            for next_by_role in self.transitions.values()
            for state in next_by_role.values()
        }
        if unknown := (targets | set(self.accepting)) - self.transitions.keys():
            raise ValueError(
                f"the states {sorted(unknown)} have no entry in transitions"
            )

    @property
    def states(self) -> list[str]:
        """All states, starting with the initial state."""
        return [*self.transitions, REJECTED]

    def move(self, role: Column) -> Column:
        """Return the role's transition table: an array mapping each state index to the next."""

        def build_table(name: str | None) -> Column:
            next_states = (
                self.transitions.get(state, {}).get(name, REJECTED)
                for state in self.states
            )
            return F.lit([self.states.index(state) for state in next_states])

        roles = sorted(
            {
                name
                for next_by_role in self.transitions.values()
                for name in next_by_role
            }
        )
        return F.coalesce(
            *(F.when(role == name, build_table(name)) for name in roles),
            build_table(None),
        )

    def escape(self, text: Column) -> Column:
        """Escape turn markers by inserting an extra backslash into their two-character prefix."""
        first, second = map(re.escape, self.turn_start[:2])
        return F.regexp_replace(text, rf"({first})(?=\\*+{second})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        first, second = map(re.escape, self.turn_start[:2])
        return F.regexp_replace(text, rf"({first})\\(?=\\*+{second})", "$1")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 256
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into segments with loss flags.

    Returns one row per block of ``turns_per_part`` turn numbers in a conversation: ``conv_id``,
    ``part`` (0-based), ``n_parts``, ``segments`` (turn, state, text, loss), and the
    conversation-level flags ``valid`` (no turn out of order) and ``complete`` (ends in an accepting
    state). Invalid conversations are also formatted, for the caller to filter. Other input columns
    are ignored.

    A null text or role is treated as empty, and texts are never truncated. Null turn numbers sort
    last, and null ids form one conversation. Rows that share a turn number, including duplicates,
    are kept as separate turns, ordered by role and text. Empty input produces empty output.
    """
    turn_no = F.col("turn").cast("long")
    block = F.coalesce(
        F.call_function("div", turn_no, F.lit(turns_per_part)), F.lit(_LAST_PART)
    )
    by_block = turns.select(
        F.struct(F.col("conv_id").alias("conv_id"), block.alias("block")).alias("key"),
        turn_no.alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).groupBy("key")

    def collect_sorted_turns(*fields: str) -> DataFrame:
        return by_block.agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias("turns")
        )

    transitions = running(
        F.transform("turns", lambda turn: template.move(turn["role"])),
        _compose_transitions,
    )
    block_transitions = collect_sorted_turns("turn", "role").select(
        "key", F.element_at(transitions, -1).alias("move")
    )
    states = F.lit(template.states)
    segments = F.zip_with(
        "turns",
        transitions,
        lambda turn, transition: _build_turn_segments(
            turn, states[transition[F.col("entry")]], template
        ),
    )
    return (
        collect_sorted_turns("turn", "role", "text")
        .join(_compute_entry_states(block_transitions), "key")
        .select(
            "key.conv_id",
            "part",
            "n_parts",
            F.flatten(segments).alias("segments"),
            (states[F.col("final")] != REJECTED).alias("valid"),
            states[F.col("final")].isin(list(template.accepting)).alias("complete"),
        )
    )


def merge_conversation_parts(parts: DataFrame) -> DataFrame:
    """Merge the parts from `format_conversations`. Each conversation must fit in a single row.

    Only multi-part conversations are shuffled.
    """
    group_cols = ("conv_id", "valid", "complete")
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "segments")))
    multipart_df = (
        parts.filter("n_parts > 1")
        .groupBy(*group_cols)
        .agg(sorted_parts.alias("parts"))
    )
    return (
        parts.filter("n_parts = 1")
        .select(*group_cols, "segments")
        .unionByName(
            multipart_df.select(
                *group_cols, F.flatten("parts.segments").alias("segments")
            )
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        body = F.substr(turn, F.lit(len(template.turn_start) + 1))
        return let(
            F.split(body, re.escape(template.role_end), 2),
            lambda fields: F.struct(
                F.url_decode(fields[0]).alias("role"),
                template.unescape(fields[1]).alias("text"),
            ),
        )

    formatted_turns = F.split(formatted, re.escape(template.turn_end))
    return F.transform(F.filter(formatted_turns, lambda turn: turn != ""), parse_turn)


def _compose_transitions(first: Column, then: Column) -> Column:
    return F.transform(first, lambda state: then[state])


def _compute_entry_states(block_transitions: DataFrame) -> DataFrame:
    """Compute each block's entry state and the final state of its conversation."""
    blocks = F.sort_array(F.collect_list(F.struct("key", "move"))).alias("blocks")
    exit_states = F.transform(
        running(F.col("blocks.move"), _compose_transitions),
        lambda transition: transition[0],
    )

    def build_block_metadata(states: Column) -> Column:
        return F.transform(
            "blocks",
            lambda block, i: F.struct(
                block["key"].alias("key"),
                i.alias("part"),
                F.size("blocks").alias("n_parts"),
                states[i].alias("entry"),
                F.element_at(states, -1).alias("final"),
            ),
        )

    block_metadata = let(F.concat(F.array(F.lit(0)), exit_states), build_block_metadata)
    return (
        block_transitions.groupBy("key.conv_id")
        .agg(blocks)
        .select(F.inline(block_metadata))
    )


def _build_turn_segments(turn: Column, state: Column, template: ChatTemplate) -> Column:
    """Build header, text and end segments, URL-encoding the role to prevent marker injection."""
    is_trained_role = turn["role"].isin(list(template.trained_roles))
    role = F.url_encode(turn["role"])
    header = F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))
    segments = (
        (header, F.lit(False)),
        (template.escape(turn["text"]), is_trained_role),
        (F.lit(template.turn_end), is_trained_role & F.lit(template.train_turn_end)),
    )
    common_fields = (turn["turn"].alias("turn"), state.alias("state"))
    return F.array(
        *(
            F.struct(*common_fields, text.alias("text"), loss.alias("loss"))
            for text, loss in segments
        )
    )
