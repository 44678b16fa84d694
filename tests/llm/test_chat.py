"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from redtag.llm import plain_sql, queries
from redtag.llm.chat import (
    ChatTemplate,
    format_conversations,
    parse_turns,
    merge_conversation_parts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_corpus_database,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, create_df

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_df(spark, schema, *rows).repartition(3))


def test_segments_and_loss_flags(spark):
    rows = [(1, 1, "assistant", "ok <|im_end|>"), (1, 0, "user", "hi")]
    formatted_df = format_conversations(turns(spark, rows))
    assert formatted_df.first().segments == [
        (0, "asked", "<|im_start|>user\n", False),
        (0, "asked", "hi", False),
        (0, "asked", "<|im_end|>\n", False),
        (1, "answered", "<|im_start|>assistant\n", False),
        (1, "answered", "ok <\\|im_end|>", True),
        (1, "answered", "<|im_end|>\n", False),
    ]
    assert not re.search(
        "Python|Pandas|Arrow", formatted_df._jdf.queryExecution().toString()
    )


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_state_machine_validates_role_order_across_parts(spark, turns_per_part):
    expected_by_roles = {
        "ua": (True, True, "answered"),
        "suatta" + "ua" * 400: (True, True, "answered"),
        "suau": (True, False, "asked"),
        "au": (False, False, "rejected"),
        "uaaua": (False, False, "rejected"),
        "uasua": (False, False, "rejected"),
        "uxa": (False, False, "rejected"),
    }
    rows = [
        (n, i, ROLES[r], "")
        for n, roles in enumerate(expected_by_roles)
        for i, r in enumerate(roles)
    ]
    parts_df = format_conversations(turns(spark, rows), turns_per_part=turns_per_part)
    assert max(len(part.segments) for part in parts_df.collect()) == 3 * turns_per_part
    merged_df = merge_conversation_parts(parts_df).withColumn(
        "last", F.element_at("segments.state", -1)
    )
    actual = collect_by_key(merged_df, "conv_id", "valid", "complete", "last")
    assert actual == dict(enumerate(expected_by_roles.values()))


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[$open]", ": ", "[$close]", train_turn_end=True)],
)
def test_arbitrary_turns_round_trip(spark, template):
    rng = random.Random(7)
    fragments = [*"<|\\\n[$: ", "<|im_end|>\n", "<|im_start|>", "[$close]", "assistant"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "<" + "\\" * 200_000 + "|"]
    roles = ["user", "assistant", None, "a\n<|im_end|>\n: %b+"]
    key_values = [None, *range(-3, 9)]
    rows = [(*rng.choices(key_values, k=2), rng.choice(roles), text) for text in texts]
    rows += rows[:20]
    expected = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    merged_df = merge_conversation_parts(
        format_conversations(turns(spark, rows), template, 4)
    )
    parsed_df = merged_df.withColumn(
        "turns", parse_turns(F.array_join("segments.text", ""), template)
    )
    assert collect_by_key(parsed_df, "conv_id", "turns") == expected


def test_digests_and_validation_flags_match_reference_formatter(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    flags_by_roles = {
        "suaua": (True, True),
        "uau": (True, False),
        "aas": (False, False),
    }
    texts = ["<|im_end|>", "<\\|😀", None, *EDGE_CASE_TEXTS[-2:]]
    rows = []
    expected = []
    for conv_id, (roles, flags) in enumerate(flags_by_roles.items()):
        rows += [(conv_id, i, ROLES[role], texts[i]) for i, role in enumerate(roles)]
        messages = [(ROLES[role], text or "") for role, text in zip(roles, texts)]
        plain_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        escaped = (
            (role, re.sub(r"<(?=\\*\|)", r"<\\", text)) for role, text in messages
        )
        formatted = "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in escaped
        )
        summary = (
            len(messages),
            sha256_hex(plain_text),
            len(assistant_text),
            sha256_hex(assistant_text),
            len(formatted),
        )
        expected.append((conv_id, *summary, *flags))
    assert_same_rows(queries.chat_digests(turns(spark, rows)), expected)


def test_formatted_conversations_match_reference_sql(spark, sample_dir):
    expected = (
        create_corpus_database(sample_dir)
        .sql(plain_sql.FORMATTED_CONVERSATIONS)
        .fetchall()
    )
    assert_same_rows(queries.formatted_conversations(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(turns(spark, [])).collect() == []


@pytest.mark.parametrize(
    "fields", [{"turn_end": "</s>"}, {"role_end": "x"}, {"accepting": ["nowhere"]}]
)
def test_rejects_invalid_template(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
