"""Tests for chat formatting. All conversations, including the injected turns, are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from spotgrid.llm.chat import Turn, format_conversations, render_incrementally
from spotgrid.llm.chatml import audit_chatml, chatml, parse_chatml, unescape
from tests.builders import make_df, read_records
from tests.comparison import assert_rows, collect_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ASSISTANT_ROLES = frozenset({"assistant"})
EDGE_CASE_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "\\n",
    "n",
    "\n",
    "a",
    "b",
    "😀",
    "assistant",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=6).map(
    "".join
)


def group_conversations(rows: list[tuple]) -> dict[int | None, list[Turn]]:
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        ),
    )
    groups = groupby(sorted_rows, lambda row: row[0])
    return {
        conv_id: [Turn(role or "", text or "") for *_, role, text in group]
        for conv_id, group in groups
    }


def expected_audit_row(conv_id: int | None, turns: list[Turn]) -> tuple:
    turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    return (
        conv_id,
        len(turns),
        turns_digest,
        len(loss_text),
        loss_digest,
        len(chatml(turns)),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.builds(Turn, edge_case_texts, edge_case_texts), min_size=1, max_size=4)
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    rendered = render_incrementally(chatml, [], turns, ASSISTANT_ROLES)
    assert parse_chatml(rendered["text"]) == turns and not rendered["rewrites_history"]
    assert rendered["text"].count("<|") == 2 * len(turns)
    for turn, (_, start, end, text_start, text_end, _) in zip(turns, rendered["turns"]):
        assert rendered["text"][start:end] == chatml([turn])
        assert unescape(rendered["text"][text_start:text_end]) == turn.text


def test_detects_template_that_drops_earlier_reasoning():
    def drop_prior_reasoning(turns):
        texts = [turn.text.rpartition("</think>")[2] for turn in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(f"[{turn.role}]{text}\n" for turn, text in zip(turns, texts))

    turns = [
        Turn("user", "2+2?"),
        Turn("assistant", "hm</think>4"),
        Turn("user", "3+3?"),
        Turn("assistant", "6"),
    ]
    rendered = render_incrementally(drop_prior_reasoning, [], turns, ASSISTANT_ROLES)
    assert rendered["rewrites_history"]
    assert [
        rendered["text"][start:end]
        for *_, start, end, has_loss in rendered["turns"]
        if has_loss
    ] == ["4", "6"]
    assert not render_incrementally(
        drop_prior_reasoning, [], turns[:2], ASSISTANT_ROLES
    )["rewrites_history"]


def test_long_conversation_splits_across_partitions_and_reassembles(spark):
    def render_with_preamble(turns):
        return "<s>" + " | ".join(f"{turn.role}: {turn.text}" for turn in turns)

    rows = [(1, turn, "user", f"text {turn}") for turn in range(-20, 200)]
    parts_df = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), render_with_preamble, turns_per_part=8
    )
    parts = sorted(
        collect_rows(
            parts_df.select(
                "segment", "part", "text", "rewrites_history", spark_partition_id()
            )
        )
    )
    assert "".join(part[2] for part in parts) == render_with_preamble(
        group_conversations(rows)[1]
    )
    assert not any(part[3] for part in parts) and len({part[4] for part in parts}) > 1


@pytest.mark.parametrize("turns_per_part", [2, 128])
def test_edge_case_rows_round_trip(spark, medium_dir, turns_per_part):
    rng = random.Random(6)
    choices = (
        [None, -1, -2],
        [None, 0, 1, 1, 7],
        [None, "user", "assistant"],
        [None, "", "x" * 20_000, *EDGE_CASE_FRAGMENTS],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(90)]
    rows += rows[:9] + [
        tuple(row.values()) for row in read_records(medium_dir, "conversations")
    ]
    df = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        {name: lit(0) for name in ("place", "segment", "is_own")}
    )
    audit_df = audit_chatml(
        format_conversations(df, chatml, turns_per_part=turns_per_part)
    )
    assert_rows(
        audit_df,
        [
            expected_audit_row(*conversation)
            for conversation in group_conversations(rows).items()
        ],
    )


def test_is_whole_flags_only_single_part_conversations_without_broadcast(
    spark, tiny_limits
):
    turns_by_conv = {
        1: [0],
        2: [4, 5],
        3: [0, 1, 2],
        4: [0, 0, 0],
        5: [1, 900],
        None: [0, 0, 1, 1, 1, None],
    }
    rows = [
        (conv_id, turn, "assistant", f"text {turn}")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    parts_df = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), chatml, turns_per_part=2
    )
    assert_rows(parts_df.filter("is_whole").select("conv_id"), [(1,), (2,)])
    assert_rows(
        audit_chatml(parts_df),
        [
            expected_audit_row(*conversation)
            for conversation in group_conversations(rows).items()
        ],
    )


def test_empty_input(spark):
    assert_rows(
        audit_chatml(format_conversations(make_df(spark, [], TURNS_SCHEMA), chatml)), []
    )
