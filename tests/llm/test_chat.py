"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm.chat_layouts import (
    LAYOUTS,
    Each,
    Layout,
    Turn,
    normalize_chats,
    count_by_fingerprint,
)
from reelhouse.llm.chat_template import (
    ChatTemplate,
    format_chats,
    parse_formatted_chats,
)
from tests.llm.support import create_df, records
from tests.support import assert_rows

TURNS = [("system", "Be brief."), ("user", "Add.\n\n1 2"), ("assistant", "3")]
SYSTEM, QUESTION, ANSWER = (text for _, text in TURNS)
MESSAGES = [{"role": role, "content": text} for role, text in TURNS]
CHAT_BY_FORMAT = {
    "messages": {"messages": MESSAGES},
    "preference": {"chosen": MESSAGES, "rejected": MESSAGES[:1], "prompt": QUESTION},
    "speakers": {
        "system": SYSTEM,
        "conversations": [
            {"from": "human", "value": QUESTION},
            {"from": "gpt", "value": ANSWER},
        ],
    },
    "contents": {
        "system_instruction": {"parts": [{"text": SYSTEM}]},
        "contents": [
            {
                "role": "user",
                "parts": [{"text": "Add."}, {"image": "x"}, {"text": "1 2"}],
            },
            {"role": "model", "parts": [{"text": ANSWER}]},
        ],
    },
    "instruction": {
        "system": SYSTEM,
        "instruction": "Add.",
        "input": "1 2",
        "output": 3,
    },
    "prompt_completion": {
        "system_prompt": SYSTEM,
        "prompt": QUESTION,
        "completion": ANSWER,
    },
}
TEMPLATES = [ChatTemplate(), ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")]
FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "</turn>",
    "<",
    "/turn>",
    "<|im_end|>",
    ":",
    "\n",
    "%41",
    "é🙂",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def convert_chats(spark, chats, **options):
    df = create_df(spark, "place int, record string", enumerate(map(json.dumps, chats)))
    return records(normalize_chats(df, **options).orderBy("place"))


def to_role_text_pairs(turns):
    return [(turn["role"], turn["text"]) for turn in turns]


def test_all_layouts_normalize_to_same_turns(spark):
    converted = convert_chats(spark, CHAT_BY_FORMAT.values())
    assert [row["layout"] for row in converted] == list(CHAT_BY_FORMAT)
    assert all(to_role_text_pairs(row["turns"]) == TURNS for row in converted)


def test_fingerprint_depends_only_on_nested_field_paths(spark):
    long_chat = {"id": 2, "messages": [{"content": None, "role": "tool"}] * 9}
    nested_chat = {"id": 1, "messages": [{"role": "user", "content": [{"text": "hi"}]}]}
    first, second, third = convert_chats(
        spark, [{"messages": MESSAGES, "id": 1}, long_chat, nested_chat]
    )
    assert first["fingerprint"] == second["fingerprint"] != third["fingerprint"]
    assert first["field_paths"] == [
        "id",
        "messages",
        "messages[].content",
        "messages[].role",
    ]
    assert to_role_text_pairs(second["turns"]) == [("tool", "")] * 9
    assert to_role_text_pairs(third["turns"]) == [("user", "hi")]


def test_custom_layout_can_be_pinned_by_fingerprint(spark):
    chat = {
        "prompt": "p",
        "response": "r",
        "history": [["a", "b"]],
        "log": {"lines": ["x", "y"]},
    }
    layouts = [
        *LAYOUTS,
        Layout("log", ["log.lines"], [Each("log.lines[]", [Turn([""], "user")])]),
    ]
    (detected,) = convert_chats(spark, [chat], layouts=layouts)
    assert [text for _, text in to_role_text_pairs(detected["turns"])] == [
        "a",
        "b",
        "p",
        "r",
    ]
    (pinned,) = convert_chats(
        spark, [chat], layouts=layouts, pinned={detected["fingerprint"]: "log"}
    )
    assert to_role_text_pairs(pinned["turns"]) == [("user", "x"), ("user", "y")]


def test_fingerprint_counts_include_unconvertible_records(spark):
    texts = [
        None,
        "",
        "[1]",
        '{"a":',
        "[" * 200_000,
        '{"a": 1}',
        '{"a": 1}',
        r'{"\ud800": 1}',
    ]
    texts += [r'{"prompt": "\ud800", "completion": null}']
    df = create_df(spark, "record string, turns int", [(text, 0) for text in texts])
    counts_df = count_by_fingerprint(normalize_chats(df)).select("problem", "records")
    assert_rows(
        counts_df,
        [("malformed", 5), ("unknown_layout", 2), ("unknown_layout", 1), (None, 1)],
    )


@pytest.mark.parametrize("template", TEMPLATES)
@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(template, turns):
    text, spans = template.render(turns, ["assistant"], loss_on_closing=False)
    assert template.parse(text) == turns
    assert (
        text.count(template.opening)
        == text.count(template.closing.strip())
        == len(turns)
    )
    loss_texts = [template.unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_render_returns_text_and_loss_spans():
    turns = [("user", "é"), ("assistant", "</turn>")]
    text = "### user:\né</turn>\n### assistant:\n<\\/turn></turn>\n"
    assert TEMPLATES[0].render(turns, ["assistant"], False) == (text, [(34, 42)])
    assert TEMPLATES[0].render(turns, ["assistant"], True) == (text, [(34, 50)])
    assert TEMPLATES[0].parse(f"{text}junk") is None


@pytest.mark.parametrize(
    "markers", [("#", ":", "</t>"), ("<t>", "x", "</t>"), ("<t>", ":", "==")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_round_trip_handles_null_empty_and_long_chats(spark):
    long_chat = [("assistant", "### 🙂 " * 100_000)]
    chats = [None, [], [None, (None, None)], long_chat, long_chat]
    schema = "place int, turns array<struct<role: string, text: string>>, formatted int"
    df = create_df(
        spark, schema, [(position, turns, 0) for position, turns in enumerate(chats)]
    )
    parsed = records(
        parse_formatted_chats(format_chats(df).drop("turns")).orderBy("place")
    )
    chats[2] = [("", "")] * 2
    assert [
        row["turns"] and to_role_text_pairs(row["turns"]) for row in parsed
    ] == chats
    assert [row["loss_text"] for row in parsed] == [
        None,
        "",
        "",
        long_chat[0][1],
        long_chat[0][1],
    ]


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        parse_formatted_chats(
            format_chats(normalize_chats(create_df(spark, "record string")))
        ),
        [],
    )
