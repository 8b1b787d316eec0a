"""Tests for chat formatting and parsing. All chat turns defined here are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import TABLE_SCHEMAS
from tests.support import row_multiset, listed, read_rows
from trialyard.llm.chat import format_conversations, summarize_formatted
from trialyard.llm.chat_template import MARKERS, ChatSyntaxError, parse, render_turn
from trialyard.llm.tables import read_table

SCHEMA = TABLE_SCHEMAS["conversations"]
CONTROL_STRINGS = [
    *(marker for pair in MARKERS.values() for marker in pair),
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
]
CONTROL_FRAGMENTS = [
    "<",
    "<<",
    "[",
    "/",
    "s>",
    "SYS>>",
    "INST]",
    "&",
    "&amp;",
    "&lt;",
    "&#91;",
    "lt;",
    "amp;",
    "\n",
    " ",
    "🙂",
]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(CONTROL_STRINGS + CONTROL_FRAGMENTS), max_size=8
).map("".join)


def expected_summaries(rows):
    """Yield the expected summary of each conversation. ``rows`` must already be in turn order."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in rows:
        conversations[conv_id].append((role or "", text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), digest(transcript), len(assistant_text), digest(
            assistant_text
        )


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(MARKERS)) | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS
        ),
        max_size=4,
    )
)
def test_turns_round_trip_with_control_strings_escaped(turns):
    rendered = "".join(render_turn(role, text)[0] for role, text in turns)
    parsed = parse(rendered)
    assert [(turn.role, turn.text) for turn in parsed] == turns
    assert not any(
        control in rendered[turn.start : turn.end]
        for turn in parsed
        for control in CONTROL_STRINGS
    )


def test_only_conflicts_are_escaped():
    assert render_turn("user", "a < b & c[0]")[0] == "[INST]a < b & c[0][/INST]"
    assert render_turn("user", "a < </s>")[0] == "[INST]a < &lt;/s>[/INST]"
    assert render_turn("user", "& &lt;")[0] == "[INST]& &amp;lt;[/INST]"


@pytest.mark.parametrize(
    "rendered",
    ["stray", "[INST]open", "[INST]a</s>", "</s>", "<s>a</s> ", "[ROLE]tool[/ROLE]"],
)
def test_parser_rejects_invalid_syntax(rendered):
    with pytest.raises(ChatSyntaxError):
        parse(rendered)


def test_formatted_text_and_loss_mask(spark):
    turns = spark.createDataFrame(
        [(1, 1, "assistant", "é<s>"), (1, 0, "user", "🙂")], SCHEMA
    )
    assert listed(format_conversations(turns)) == [
        (1, 0, 0, True, "[INST]🙂[/INST]<s>é&lt;s></s>", [(17, 24)])
    ]


EDGE_CASE_TURNS = [
    (1, 0, "system", None),
    (1, 1, "assistant", "twice"),
    (1, 1, "assistant", "twice"),
    (1, 1, "user", "</s>[INST] ok [/INST]"),
    (1, 7, None, "no role"),
    (1, None, "assistant", "&lt;no number"),
    (None, 0, "[TEXT]tool", ""),
    (None, 1, "assistant", "long " * 400_000),
    *(
        (2, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(3000)
    ),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_TURNS, []], ids=["odd", "empty"])
def test_split_conversations_round_trip_after_repartition(spark, rows):
    turns = spark.createDataFrame(rows[::-1], SCHEMA).selectExpr(
        "*", "0 AS part", "0 AS loss", "0 AS n_turns"
    )
    formatted_df = format_conversations(turns, part_chars=500)
    assert formatted_df.filter("conv_id = 2 AND length(text) > 550").isEmpty()
    assert row_multiset(
        summarize_formatted(formatted_df.repartition(5)).drop("formatted_chars")
    ) == row_multiset(list(expected_summaries(rows)))


def test_skewed_conversation_is_split_across_partitions(spark, as_if_large):
    rows = [*EDGE_CASE_TURNS, (2, None, "user", "last")]
    formatted_df = format_conversations(spark.createDataFrame(rows, SCHEMA))
    assert (
        formatted_df.filter("conv_id = 2")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
    assert row_multiset(
        summarize_formatted(formatted_df).drop("formatted_chars")
    ) == row_multiset(list(expected_summaries(rows)))


def test_round_trip_on_sample_data(spark, small_dir):
    rows = sorted(tuple(row.values()) for row in read_rows(small_dir, "conversations"))
    result = summarize_formatted(
        format_conversations(read_table(spark, small_dir, "conversations"))
    )
    assert row_multiset(result.drop("formatted_chars")) == row_multiset(
        list(expected_summaries(rows))
    )
