"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import json
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tests.helpers import read_pandas
from txrisk.llm.chat.formatting import audit_examples, format_conversations
from txrisk.llm.chat.spans import locate_turns
from txrisk.llm.chat.template import Turn, parse_tagged, render_tagged, unescape
from txrisk.llm.jobs import format_chats

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [
            "a",
            "b",
            "\n",
            "<turn>",
            "</turn>\n",
            "&",
            "&lt;",
            "&#10;",
            "\\",
            "\U0001f600",
        ]
    )
)
DIALOGUE = [
    Turn("user", "a"),
    Turn("assistant", "<think>hm</think>a"),
    Turn("user", ' "b" '),
    Turn("assistant", "<think>so</think>user"),
]


def extract_turn_texts(rendering):
    return [
        rendering.formatted[span.text_start : span.text_end] for span in rendering.spans
    ]


@given(
    turns=st.lists(
        st.builds(
            Turn,
            EDGE_CASE_TEXT_STRATEGY.map("".join),
            EDGE_CASE_TEXT_STRATEGY.map("".join),
        ),
        max_size=6,
    )
)
def test_default_template_round_trips_with_correct_spans(turns):
    rendering = locate_turns(turns, render_tagged)
    assert parse_tagged(rendering.formatted) == turns and rendering.rewritten_at is None
    assert list(map(unescape, extract_turn_texts(rendering))) == [
        turn.text for turn in turns
    ]
    tagged_turns = [
        rendering.formatted[span.start : span.end] for span in rendering.spans
    ]
    assert tagged_turns == [render_tagged([turn]) for turn in turns]


def test_prefix_trimming_and_suffix_are_not_flagged_as_rewrites():
    trimmed = locate_turns(
        DIALOGUE,
        lambda turns: "<s>"
        + "".join(f"#{r}: {t.strip()}\n" for r, t in turns)
        + "</s>",
    )
    assert trimmed.rewritten_at is None and extract_turn_texts(trimmed) == [
        turn.text.strip() for turn in DIALOGUE
    ]
    as_json = locate_turns(DIALOGUE, json.dumps)
    assert as_json.rewritten_at is None and extract_turn_texts(as_json) == [
        json.dumps(turn.text)[1:-1] for turn in DIALOGUE
    ]


def test_detects_history_rewrites_and_still_locates_turns():
    def render_without_prior_reasoning(turns):
        return "".join(
            f"[{role}]{re.sub('<think>.*</think>', '', text)}"
            for role, text in turns[:-1]
        ) + (f"[{turns[-1].role}]{turns[-1].text}")

    stripped = locate_turns(DIALOGUE, render_without_prior_reasoning)
    assert stripped.rewritten_at == 2 and extract_turn_texts(stripped) == [
        "a",
        "a",
        ' "b" ',
        "<think>so</think>user",
    ]
    count_prefixed = locate_turns(
        DIALOGUE,
        lambda turns: "I" * len(turns) + "|".join(["", *(text for _, text in turns)]),
    )
    assert count_prefixed.rewritten_at == 1 and extract_turn_texts(count_prefixed) == [
        turn.text for turn in DIALOGUE
    ]
    windowed = locate_turns(
        DIALOGUE, lambda turns: "".join(f"{role}={text};" for role, text in turns[-2:])
    )
    assert windowed.rewritten_at == 2 and extract_turn_texts(windowed) == [
        "",
        "",
        ' "b" ',
        "<think>so</think>user",
    ]


def test_edge_cases_and_large_conversation_round_trip(spark, as_if_huge):
    conversations = {
        1: [
            (-1, "system", None),
            (0, None, "x"),
            (1, "assistant", "</turn>"),
            (1, "user", ""),
            (None, "user", "é"),
        ],
        2: [
            (turn_no, ("user", "assistant")[turn_no % 2], f"say <{turn_no}>")
            for turn_no in range(300)
        ],
        3: [(0, "assistant", "again")] * 70,
        4: [(0, "user", "q"), (1, "assistant", "long & " * 200_000)],
        None: [(0, "user", "lost"), (None, None, None)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"stretch": lit(1), "formatted": lit("old")}
    )
    examples = format_conversations(df, turns_per_example=16)
    assert examples.agg(F.max(size("spans"))).first()[0] == 16
    expected = {}
    for conv_id, raw_turns in conversations.items():
        turns = [Turn(role or "", text or "") for _, role, text in raw_turns]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(t.encode()).hexdigest()
            for t in ("".join(f"{r}\n{t}\n" for r, t in turns), loss_text)
        ]
        expected[conv_id] = (
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
            len(render_tagged(turns)),
            False,
        )
    audits = audit_examples(examples).collect()
    assert {row.conv_id: row[1:] for row in audits} == expected and len(audits) == len(
        expected
    )


def test_custom_template_runs_on_executors(spark):
    df = spark.createDataFrame(
        [(1, turn_no, *turn) for turn_no, turn in enumerate(DIALOGUE)], TURNS_SCHEMA
    )
    row = format_conversations(
        df, lambda turns: f"{len(turns)}{[*map(tuple, turns)]}", loss_roles=["user"]
    ).first()
    assert row.rewritten_at == 1 and [
        row.formatted[start:end] for start, end in row.loss_spans
    ] == ["a", ' "b" ']


def test_empty_table(spark):
    assert audit_examples(
        format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    ).isEmpty()


def test_job_formats_every_conversation(spark, small_dir):
    table = read_pandas(small_dir, "conversations").sort_values("turn")
    expected = {
        conv_id: list(zip(group.role, group.text))
        for conv_id, group in table.groupby("conv_id")
    }
    assert {
        row.conv_id: parse_tagged(row.formatted)
        for row in format_chats(spark, small_dir).collect()
    } == expected
