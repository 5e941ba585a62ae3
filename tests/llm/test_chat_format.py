"""Test locating chat turns using only the template's output. All chats are synthetic."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundstop.llm.chat_format import (
    TemplateError,
    format_chats,
    locate_turns,
    digest_formatted_chats,
)
from groundstop.llm.chat_templates import Turn, parse_tagged, tagged
from tests.llm.corpora import to_multiset, create_df

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
CHAT = [
    Turn("user", " A? "),
    Turn("assistant", "hm|A"),
    Turn("user", ""),
    Turn("assistant", "B"),
]
MARKUP_FRAGMENTS = st.lists(
    st.sampled_from(["</turn>", "<turn user>", "&", "&lt;", "amp;", "\n", ">", "é"])
)


def compute_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_hash, loss_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return (
        conv_id,
        len(turns),
        transcript_hash,
        len(loss_text),
        loss_hash,
        len(tagged(turns)),
    )


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.builds(Turn, MARKUP_FRAGMENTS.map("".join), MARKUP_FRAGMENTS.map("".join))
    )
)
def test_escaping_prevents_turn_injection(turns):
    assert parse_tagged(tagged(turns)) == turns
    assert tagged(turns).count("</turn>") == len(turns)


def test_locates_spans_in_custom_template():
    def template(turns):
        lines = (
            f"[{i}] {role}: {text.strip()} A" for i, (role, text) in enumerate(turns)
        )
        return "<s>" + "".join(lines)

    text = template(CHAT)
    spans = locate_turns(template, [], CHAT)
    assert [text[start:end] for _, start, end, _ in spans] == ["A?", "hm|A", "", "B"]
    assert "".join(text[start:end] for start, *_, end in spans) == text


@pytest.mark.parametrize(
    ("template", "fault"),
    [
        (lambda turns: tagged(turns) + "<end>", "rewrites_history"),
        (
            lambda turns: tagged(turns[:-1]).replace("hm|", "") + tagged(turns[-1:]),
            "rewrites",
        ),
        (lambda turns: tagged(turns[-2:]), "rewrites_history"),
        (
            lambda turns: tagged([turn for turn in turns if turn.role != "user"]),
            "hides_text",
        ),
    ],
)
def test_rejects_templates_that_misalign_loss_mask(template, fault):
    with pytest.raises(TemplateError, match=fault):
        locate_turns(template, [], CHAT)


def test_long_and_edge_case_conversations_round_trip(spark):
    long_chat = [
        Turn(("user", "assistant")[i % 2], f"🙂 {i} </turn>") for i in range(24)
    ]
    edge_cases = [
        (0, "user", "b"),
        (0, "user", "a"),
        (None, "x", "y"),
        (5, None, None),
        (5, None, None),
    ]
    rows = [(1, i * 1000, *turn) for i, turn in enumerate(long_chat)][::-1]
    rows += [(None, i, *turn) for i, turn in enumerate(long_chat[:7])] + [
        (2, *row) for row in edge_cases
    ]
    rows.append((3, 0, "assistant", "<&>" * 400_000))
    parts_df = format_chats(create_df(spark, rows, TURNS_SCHEMA), part_turns=6)
    assert to_multiset(digest_formatted_chats(parts_df)) == to_multiset(
        [
            compute_digests(1, long_chat),
            compute_digests(None, long_chat[:7]),
            compute_digests(
                2, [("user", "a"), ("user", "b"), ("", ""), ("", ""), ("x", "y")]
            ),
            compute_digests(3, [("assistant", "<&>" * 400_000)]),
        ]
    )
    long_chat_parts = sorted(parts_df.where("conv_id = 1").collect())
    assert len(long_chat_parts) == 4 and "".join(
        row.text for row in long_chat_parts
    ) == tagged(long_chat)


def test_template_errors_are_reported_instead_of_spans(spark):
    def numbered_template(turns):
        text = "".join(f"{i}: {turn.text}\n" for i, turn in enumerate(turns))
        return text.upper() if turns[-1].text == "shout" else text

    rows = [(1, i, "user", "hi") for i in range(5)] + [
        (2, 0, "user", "a"),
        (2, 1, "x", "shout"),
    ]
    parts = sorted(
        format_chats(
            create_df(spark, rows, TURNS_SCHEMA), numbered_template, part_turns=2
        ).collect()
    )
    assert [(row.conv_id, row.fault, row.turns is None) for row in parts] == [
        (1, None, False),
        (1, None, False),
        (1, "needs_whole_history", True),
        (2, "rewrites_history", True),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        digest_formatted_chats(
            format_chats(create_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
