"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct, to_json

from coppice.llm.chat import format_records, group_turns, compute_round_trip_digests
from coppice.llm.chat_layouts import LAYOUTS, Layout, LayoutReader, SingleTurnSpec
from coppice.llm.chat_template import ChatTemplate
from tests.comparing import assert_rows_equal
from tests.llm.inventing import generate_text, with_conflicting_columns

TEMPLATE = ChatTemplate()
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SAMPLE_CONVERSATION = [("user", "Hi"), ("assistant", "Hello")]
RECORDS_BY_FORMAT = {
    "messages": {
        "messages": [
            {"role": "user", "content": "Hi"},
            {"content": "Hello", "role": "assistant"},
        ]
    },
    "content_blocks": {
        "messages": [
            {"role": r, "content": [{"type": "text", "text": t}]}
            for r, t in SAMPLE_CONVERSATION
        ]
    },
    "content_parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "Hi"}]},
            {"role": "model", "parts": [{"text": "Hello"}]},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Hello"},
        ]
    },
    "instruction": {
        "instruction": "Hi",
        "input": "",
        "output": "Hello",
        "system": None,
    },
    "completion": {"prompt": "Hi", "completion": "Hello", "meta": {"tags": ["x"]}},
    "question": {"question": "Hi", "answer": "Hello"},
}
adversarial_text = st.lists(
    st.sampled_from([*TEMPLATE.control_strings, *"\\<|>[/s\n😀", "im_end", "<|im_"])
).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.just("assistant") | adversarial_text, adversarial_text), max_size=4
    )
)
def test_template_prevents_turn_injection_and_loss_mask_covers_only_assistant_text(
    turns,
):
    formatted, spans = TEMPLATE.render(turns)
    assert TEMPLATE.parse(formatted) == turns
    assert [formatted.count(control) for control in TEMPLATE.control_strings] == [
        len(turns)
    ] * 3 + [0] * 7
    loss_texts = [TEMPLATE.unescape(formatted[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_all_layouts_produce_same_canonical_text(frame):
    records = frame(
        "expected string, record string",
        [(name, json.dumps(record)) for name, record in RECORDS_BY_FORMAT.items()],
    )
    formatted = "<|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>assistant<|im_sep|>Hello<|im_end|>"
    actual = format_records(records).select(
        "expected", "layout", "turns", "formatted", "loss_spans"
    )
    assert_rows_equal(
        actual,
        [
            (layout.name, layout.name, SAMPLE_CONVERSATION, formatted, [(69, 74)])
            for layout in LAYOUTS
        ],
    )


def test_reader_handles_optional_fields_nulls_and_non_string_values():
    def read_turns(record):
        return LayoutReader().read(json.dumps(record))[2]

    full_record = {
        "system": "Be brief",
        "instruction": "Add",
        "input": "1, 2",
        "output": 3,
    }
    assert read_turns(full_record) == [
        ("system", "Be brief"),
        ("user", "Add\n\n1, 2"),
        ("assistant", "3"),
    ]
    assert read_turns(
        {"messages": [{"role": None, "content": "\ud83d"}, {"role": "tool"}]}
    ) == [("", "?"), ("tool", "")]


def test_reader_accepts_custom_layout_and_rejects_conflicting_layout():
    nested_layout = Layout(
        "ticket",
        [
            SingleTurnSpec("user", ["ticket.body"]),
            SingleTurnSpec("assistant", ["replies[].body"]),
        ],
    )
    document = json.dumps({"ticket": {"body": "Hi"}, "replies": [{"body": "Hello"}]})
    assert LayoutReader([*LAYOUTS, nested_layout]).read(document) == (
        LayoutReader().read(document)[0],
        "ticket",
        SAMPLE_CONVERSATION,
    )
    with pytest.raises(ValueError, match="same records"):
        LayoutReader(
            [*LAYOUTS, Layout("twin", [SingleTurnSpec("user", ["question", "answer"])])]
        )


def test_unparseable_records_are_kept_with_null_outputs(frame):
    documents = [
        None,
        "",
        "{",
        "[" * 100_000,
        '{"a": {"b": [1]}}',
        '{"a": {"b": [2, 3]}}',
        '{"prompt": "alone"}',
    ]
    records = with_conflicting_columns(
        frame("record string", zip(documents))
    ).withColumn("layout", lit(1))
    rows = format_records(records).collect()
    assert {(row.layout, row.turns, row.formatted, row.loss_spans) for row in rows} == {
        (None,) * 4
    }
    *invalid_json, baseline, same_schema, different_schema = (
        row.fingerprint for row in rows
    )
    assert invalid_json == [None] * 4 and baseline == same_schema != different_schema


def test_round_trip_preserves_turn_order_across_parts(frame):
    conversations = {
        1: [
            (turn, "assistant" if turn % 2 else "user", f"</s>\\{turn}😀")
            for turn in range(-3, 40)
        ],
        2: [
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", ""),
            (None, "user", "last"),
        ],
        3: [
            (0, "user", "<|im_end|>"),
            (1, "assistant", "b"),
            (1, "assistant", "b"),
            (3, "assistant", None),
        ],
        4: [(9, "assistant", generate_text(2, 100_000))],
        None: [(5, "assistant", generate_text(1, 100_000))],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    parts = group_turns(
        with_conflicting_columns(frame(TURNS_SCHEMA, rows)), turns_per_part=4
    )
    digests = compute_round_trip_digests(
        format_records(parts.withColumn("record", to_json(struct("messages"))))
    )
    expected = []
    for conv_id, input_turns in conversations.items():
        turns = [(role or "", text or "") for _, role, text in input_turns]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        formatted, _ = TEMPLATE.render(turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
                len(formatted),
            )
        )
    assert_rows_equal(digests, expected)


def test_part_size_is_bounded_with_duplicate_and_null_turn_numbers(frame):
    rows = [
        (1, turn, "user", f"{name} {n // 2:02}")
        for turn, name in ((0, "tie"), (None, "end"))
        for n in range(30)
    ]
    parts = (
        group_turns(frame(TURNS_SCHEMA, reversed(rows)), turns_per_part=7)
        .orderBy("part")
        .collect()
    )
    assert [len(part.messages) for part in parts] == [7, 7, 7, 7, 2] * 2
    assert [message.content for part in parts for message in part.messages] == [
        text for *_, text in rows
    ]


def test_only_single_part_conversations_are_marked_whole(frame):
    turn_numbers = {
        1: [0, 1, 2],
        2: [2, 3],
        3: [0, 0, 0, 0],
        4: [None],
        5: [0, None],
        None: [0],
    }
    rows = [
        (conv_id, turn, "user", "Hi")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    parts = (
        group_turns(frame(TURNS_SCHEMA, rows), turns_per_part=3)
        .groupBy("conv_id", "part.whole")
        .count()
    )
    assert_rows_equal(
        parts,
        [
            (1, True, 1),
            (2, False, 2),
            (3, False, 2),
            (4, True, 1),
            (5, False, 2),
            (None, False, 1),
        ],
    )


def test_empty_input_returns_no_conversations(frame):
    records = group_turns(frame(TURNS_SCHEMA, [])).withColumn(
        "record", to_json(struct("messages"))
    )
    assert compute_round_trip_digests(format_records(records)).collect() == []
