"""Tests for splitting chats into token-budgeted windows. All turns are synthetic."""

import hashlib
import os

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import stored, text
from tests.support.builders import create_df
from tests.support.by_hand import group_by_prefix
from tests.support.compare import assert_same_rows, collect_rows
from timepoint.llm.chat import (
    TokenBudget,
    audit_windows,
    format_windows,
    parse_turns,
    render_turn,
)
from timepoint.llm.queries import chat_windows
from timepoint.llm.tokenizing import DEFAULT_TOKENIZER

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, segment string, is_context string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "[ROLE]",
    "[/ROLE]",
    *"<>[]/\\lb\n",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
LONG_CONVERSATION = [(7, 0, "system", "be brief")] + [
    (7, n, "user" if n % 2 else "assistant", text(n, 3 + n % 7)) for n in range(1, 120)
]


def expected_digests(rows):
    for (conv_id,), conv_rows in group_by_prefix(
        (row for row in rows if row[0] is not None), 1
    ).items():
        turns = sorted(
            (turn is None, turn or 0, role or "", content or "")
            for turn, role, content in conv_rows
        )
        transcript = "".join(f"{role}\n{content}\n" for *_, role, content in turns)
        targets = "".join(content for *_, role, content in turns if role == "assistant")
        digests = [
            hashlib.sha256(part.encode()).hexdigest() for part in (transcript, targets)
        ]
        yield conv_id, len(turns), digests[0], len(targets), digests[1]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"])
            | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        )
    )
)
def test_render_and_parse_round_trip(turns):
    assert list(parse_turns("".join(render_turn(*turn) for turn in turns))) == turns


@pytest.mark.parametrize(
    "budget, segment_turns", [(TokenBudget(), 256), (TokenBudget(90, 3, 40), 5)]
)
def test_audit_recovers_each_turn_and_target_exactly_once(
    spark, folders, budget, segment_turns
):
    edge_case_rows = [
        (-1, 0, "assistant", "</s>[INST] 😀 [/INST]\\"),
        (-1, 0, "assistant", "</s>[INST] 😀 [/INST]\\"),
        (-1, 0, "user", None),
        (-1, None, None, "no turn, no role"),
        (-1, -9, "tool", ""),
        (-2, 1, "assistant", text("long", 20_000)),
        (-2, 2**50, "system", "late"),
        (None, 0, "user", "no conversation"),
    ]
    rows = [
        *edge_case_rows,
        *LONG_CONVERSATION,
        *stored(folders["small"], "conversations", "conv_id", "turn", "role", "text"),
    ]
    audit_df = audit_windows(
        format_windows(
            create_df(spark, TURNS_SCHEMA, rows), budget, segment_turns=segment_turns
        )
    )
    assert_same_rows(
        audit_df.drop("formatted_chars", "n_windows"), expected_digests(rows)
    )


def test_windows_fit_budget_and_include_system_turn_and_history(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    windows_df = format_windows(
        create_df(spark, TURNS_SCHEMA, LONG_CONVERSATION),
        TokenBudget(200, 2, 60),
        segment_turns=32,
    )
    all_turns = [turn[2:] for turn in LONG_CONVERSATION]
    offset = 0
    for window in windows_df.orderBy("segment", "window_no").collect():
        turns = list(parse_turns(window.text))
        history, new_turns = turns[1 : window.n_repeated], turns[window.n_repeated :]
        assert (
            window.n_tokens
            == len(tokenizer.encode(window.text, add_special_tokens=False))
            <= 200
        )
        assert (
            turns[0] == all_turns[0]
            and new_turns == all_turns[offset : offset + len(new_turns)]
        )
        assert (
            history == all_turns[offset - len(history) : offset]
            and bool(offset) <= len(history) <= 2
        )
        targets = [window.text[span.start : span.end] for span in window.loss_spans]
        assert targets == [
            content for role, content in new_turns if role == "assistant"
        ]
        offset += len(new_turns)
    assert offset == len(all_turns)


@pytest.mark.parametrize("segment_turns", [256, 32])
def test_renumbering_turns_does_not_change_windows(spark, segment_turns):
    renumbered_rows = [
        (conv_id, 1000 * turn - 5000, *rest)
        for conv_id, turn, *rest in LONG_CONVERSATION
    ]
    input_dfs = (
        create_df(spark, TURNS_SCHEMA, rows)
        for rows in (LONG_CONVERSATION, renumbered_rows)
    )
    original_df, renumbered_df = (
        format_windows(turns_df, segment_turns=segment_turns) for turns_df in input_dfs
    )
    assert_same_rows(
        original_df.drop("loss_spans"), collect_rows(renumbered_df.drop("loss_spans"))
    )


def test_query_matches_reference_on_sample_data(spark, folders):
    rows = stored(folders["medium"], "conversations", "conv_id", "turn", "role", "text")
    assert_same_rows(
        chat_windows(spark, folders["medium"]).drop("formatted_chars", "n_windows"),
        expected_digests(rows),
    )


def test_over_budget_turn_gets_its_own_window(spark):
    rows = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", text(0, 900)),
        (1, 2, "user", "bye"),
    ]
    windows_df = format_windows(create_df(spark, TURNS_SCHEMA, rows)).select(
        "window_no", "n_repeated", "over_budget"
    )
    assert_same_rows(windows_df, [(0, 0, False), (1, 0, True), (2, 0, False)])


def test_empty_input_returns_no_windows(spark):
    assert audit_windows(format_windows(create_df(spark, TURNS_SCHEMA, []))).isEmpty()
