"""Tests that chat formatting is lossless and each assistant turn is a loss target exactly once.

All turns are synthetic.
"""

import base64
import random
from hashlib import sha256
from itertools import compress, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from seismolake.llm import chat_template as template
from seismolake.llm.chat_windows import (
    WindowSettings,
    audit_windows,
    choose_spans,
    format_conversations,
)
from seismolake.llm.tables import TABLE_SCHEMAS
from tests.compare import rows
from tests.llm.corpus import make_documents_df, random_sentence

SETTINGS = WindowSettings(
    max_tokens=300, history_turns=2, history_tokens=120, segment_turns=8
)
EDGE_CASE_STRINGS = [
    *template.CONTROL_STRINGS,
    template.END,
    template.TURN,
    "\\",
    "<",
    "|",
    "\n",
    "😀",
]


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """Return a tokenizer with one token per byte."""
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(
        b"\n".join(b"%s %d" % (base64.b64encode(bytes([n])), n) for n in range(256))
    )
    return template.load_tokenizer(str(path))


@pytest.fixture(scope="module")
def conversations():
    """Map each conversation id to its (turn, role, text) rows in the expected order."""
    rng = random.Random(10)

    def make_turns(num_turns, *initial_roles):
        roles = [*initial_roles, *["user", "assistant"] * num_turns][:num_turns]
        return [
            (10 * n, role, random_sentence(rng) + rng.choice(EDGE_CASE_STRINGS))
            for n, role in enumerate(roles)
        ]

    return {
        1: make_turns(3),
        2: make_turns(8, "system"),
        3: make_turns(41, "system"),
        4: make_turns(16),
        5: make_turns(1, "system"),
        6: [(0, "user", None), (1, "assistant", "a b" * 20_000), (2, None, "who")],
        7: [*[(0, "assistant", "a")] * 2, (0, "user", ""), (None, "assistant", "z")],
        None: make_turns(9, template.TEXT),
    }


@pytest.fixture(scope="module")
def windows(spark, conversations, tokenizer):
    turn_rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = make_documents_df(spark, turn_rows[::-1], TABLE_SCHEMAS["conversations"])
    return spark.createDataFrame(
        format_conversations(turns, tokenizer, SETTINGS).toArrow()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join))
def test_escape_round_trips_and_leaves_no_control_strings(text):
    escaped = template.escape(text)
    assert template.unescape(escaped) == text
    assert not any(control in escaped for control in template.CONTROL_STRINGS)


def test_spans_fill_token_budget_and_truncate_history_to_fit():
    spans = choose_spans([50, 50, 50, 50, 90, 500, 10], 0, 200, SETTINGS)
    assert list(spans) == [(0, 0, 4), (2, 4, 5), (5, 5, 6), (6, 6, 7)]


def test_window_count_is_set_only_for_conversations_shorter_than_a_segment(
    windows, conversations
):
    for conv_id, total_windows, count in rows(
        windows.groupBy("conv_id", "out_of").count()
    ):
        assert total_windows == (
            count if len(conversations[conv_id]) < SETTINGS.segment_turns else None
        )


@pytest.mark.parametrize("order", ["conv_id, -first_turn", "first_turn, conv_id"])
def test_audit_is_independent_of_row_order(windows, order):
    sorted_df = windows.coalesce(1).sortWithinPartitions(*map(expr, order.split(", ")))
    assert rows(audit_windows(sorted_df)) == rows(audit_windows(windows))


def test_audit_matches_source_digests(windows, conversations):
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = (
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        )
        expected.append((conv_id, len(turns), len(assistant_text), *digests))
    columns = ("conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256")
    assert rows(audit_windows(windows), *columns) == expected


def test_windows_respect_token_budget_and_preserve_system_turn_and_history(
    windows, conversations, tokenizer
):
    histories = set()
    for conv_id, conv_windows in groupby(
        windows.orderBy("conv_id").collect(), lambda row: row.conv_id
    ):
        turns = [(role or "", text or "") for _, role, text in conversations[conv_id]]
        for window in conv_windows:
            parsed_turns = template.parse(window.text)
            first_turn = window.first_turn
            repeated_turns, new_turns = (
                parsed_turns[: window.repeated_turns],
                parsed_turns[window.repeated_turns :],
            )
            system_turns = turns[:1] if first_turn and turns[0][0] == "system" else []
            history_len = len(repeated_turns) - len(system_turns)
            histories.add(
                (
                    history_len,
                    first_turn > 0 and first_turn % SETTINGS.segment_turns == 0,
                )
            )
            assert (
                parsed_turns
                == system_turns
                + turns[first_turn - history_len : first_turn + len(new_turns)]
            )

            assert tokenizer.decode(window.input_ids) == window.text
            assert window.over_budget == (len(window.input_ids) > SETTINGS.max_tokens)
            assert window.over_budget == ((conv_id, first_turn) == (6, 1))
            targets = tokenizer.decode(
                list(compress(window.input_ids, window.loss_mask))
            )
            assistant_texts = (text for role, text in new_turns if role == "assistant")
            expected_targets = (
                template.escape(text) + template.END for text in assistant_texts
            )
            assert targets == "".join(expected_targets)
    assert max(histories)[0] == 2 and any(
        history_len and at_boundary for history_len, at_boundary in histories
    )
