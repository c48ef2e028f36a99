"""Tests for chat layout normalization and formatting. All conversations are synthetic."""

import json
import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from quotelake.llm.chat import ChatTemplate, format_conversations
from quotelake.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    MessageListMapping,
    TurnMapping,
    to_canonical_turns,
    count_layouts,
    detect_layouts,
)
from quotelake.settings import SettingError
from tests.llm.texts import VERY_LONG_TEXT, bag, add_conflicting_columns, get_final_plan

EXCHANGE = [("user", "Q"), ("assistant", "A")]
HEADERS = ChatTemplate("<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>")


def make_records_df(spark, records):
    rows = [
        (conv_id, 0, json.dumps(record) if isinstance(record, dict) else record)
        for conv_id, record in enumerate(records)
    ]
    return spark.createDataFrame(rows, "conv_id long, position long, record string")


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, position long, step int, role string, text string"
    )


def turns_by_record(turns_df, n_records):
    rows = sorted(turns_df.collect())
    return [
        [(row.role, row.text) for row in rows if row.conv_id == conv_id]
        for conv_id in range(n_records)
    ]


def parse_formatted(formatted_df, template):
    parsed_cols = template.read_turns("formatted").alias("turns"), template.read_masked(
        "formatted", "loss_mask"
    ).alias("loss")
    return formatted_df.select("conv_id", "part", "section", *parsed_cols).collect()


def test_all_layouts_normalize_to_same_canonical_turns(spark):
    content_parts = [
        {"type": "text", "text": ""},
        {"type": "image"},
        {"type": "text", "text": "A"},
    ]
    records = [
        {"completion": "A", "prompt": "Q"},
        {"prompt": "Q", "response": "A", "system": None},
        {
            "question": "Q",
            "answer": "A",
            "meta": {"prompt": "other", "tags": [[{"deep": {"er": 1}}]]},
        },
        {"instruction": "Q", "input": "", "output": "A"},
        {
            "prompt": "Q",
            "messages": [
                {"role": "user", "content": "Q"},
                {"content": "A", "role": "assistant", "n": 1},
            ],
        },
        {
            "messages": [
                {"role": "user", "content": [{"text": "Q"}]},
                {"role": "assistant", "content": content_parts},
            ]
        },
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"role": "assistant", "content": content_parts},
            ]
        },
        '{"prompt": "repeated name", "prompt": "Q", "completion": "A"}',
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
    ]
    assert turns_by_record(
        to_canonical_turns(add_conflicting_columns(make_records_df(spark, records))),
        len(records),
    ) == [EXCHANGE] * len(records)


def test_handles_optional_null_and_mistyped_fields(spark):
    records = [
        {"system": "S", "instruction": "Q", "input": "I", "output": 42},
        {"prompt": "Q", "completion": None},
        {
            "conversations": [
                {"from": "tool", "value": None},
                {"from": None, "value": "V"},
                {"from": "gpt"},
            ]
        },
        {"role": "user", "text": VERY_LONG_TEXT},
    ]
    assert turns_by_record(to_canonical_turns(make_records_df(spark, records)), 4) == [
        [("system", "S"), ("user", "Q\n\nI"), ("assistant", "42")],
        [("user", "Q")],
        [("tool", ""), ("", "V"), ("assistant", "")],
        [("user", VERY_LONG_TEXT)],
    ]


def test_unmatched_records_produce_no_turns_and_are_counted(spark):
    mixed_layout_record = {"question": "Q", "output": "A", "extra": [{"x": 1}]}
    records_df = make_records_df(
        spark,
        [
            None,
            '{"prompt": "cut',
            "[1]",
            {},
            mixed_layout_record,
            {"prompt": "Q"},
            {"prompt": "R", "id": 1},
        ],
    )
    assert to_canonical_turns(records_df).count() == 2
    with pytest.raises(
        SparkRuntimeException, match="no layout fits a record of conversation 4"
    ):
        to_canonical_turns(records_df.where("conv_id >= 4"), strict=True).collect()
    layout_counts = count_layouts(records_df).collect()
    assert bag(
        (row.layout, row.n_records, *(row.example_paths or [])) for row in layout_counts
    ) == bag(
        [
            (None, 2),
            (None, 2),
            (None, 1, "extra[].x", "output", "question"),
            ("prompt", 2, "prompt"),
        ]
    )


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    message_mapping = MessageListMapping(
        "log", "author.kind", "body", {"agent": "assistant"}
    )
    layout = ChatLayout(
        "ticket", [TurnMapping("system", "head.topic"), message_mapping]
    )
    log = [
        {"author": {"kind": "user"}, "body": "Q"},
        {"author": {"kind": "agent"}, "body": "A"},
    ]
    records_df = make_records_df(spark, [{"head": {"topic": "S"}, "log": log}])
    assert turns_by_record(to_canonical_turns(records_df, [*LAYOUTS, layout]), 1) == [
        [("system", "S"), *EXCHANGE]
    ]
    with pytest.raises(SettingError, match="both fit"):
        detect_layouts(
            records_df, [*LAYOUTS, ChatLayout("again", [TurnMapping("user", "prompt")])]
        )


@pytest.mark.parametrize("template", [ChatTemplate(), HEADERS], ids=["tags", "headers"])
def test_formatting_round_trips_and_prevents_marker_injection(spark, template):
    markers = [template.opening, template.divider, template.closing]
    fragments = [
        *markers,
        *(marker[:4] for marker in markers),
        *(marker[4:] for marker in markers),
        *"\\\\<\n $😀é",
    ]
    rng = random.Random(0)

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    rows = [
        (conv_id, 0, step, *turn)
        for conv_id, conversation in enumerate(conversations)
        for step, turn in enumerate(conversation)
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows), template)
    assert all(
        row.formatted.count(marker) == 5
        for row in formatted_df.collect()
        for marker in markers
    )
    for row in parse_formatted(formatted_df, template):
        assert [tuple(turn) for turn in row.turns] == conversations[row.conv_id]
        assert row.loss == [
            text for role, text in conversations[row.conv_id] if role == "assistant"
        ]


def test_text_and_loss_mask_match_documented_format(spark):
    turns_df = make_turns_df(
        spark, [(1, 1, 0, "assistant", "é</turn>"), (1, 0, 0, "user", "Q")]
    )
    (row,) = format_conversations(turns_df).collect()
    assert (
        row.formatted
        == "<turn>user<text>Q</turn>\n<turn>assistant<text>é<\\/turn></turn>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_mask
    ] == ["é<\\/turn>"]


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    tied_turns = [
        (1, 0, 0, "user", "b"),
        (1, 0, 0, "user", "a"),
        (1, 0, 0, "user", "a"),
        (1, 0, 0, None, None),
    ]
    long_conversation = [
        (2, position, 0, "user", str(position)) for position in range(-2, 6)
    ]
    rows = [
        *tied_turns,
        (1, None, 0, "user", "last"),
        (None, 0, 0, "assistant", VERY_LONG_TEXT),
        *long_conversation,
    ]
    parsed_rows = parse_formatted(
        format_conversations(
            add_conflicting_columns(make_turns_df(spark, rows)), positions_per_part=4
        ),
        ChatTemplate(),
    )
    assert {
        (row.conv_id, row.part): [turn.text for turn in row.turns]
        for row in parsed_rows
    } == {
        (1, 0): ["", "a", "a", "b"],
        (1, None): ["last"],
        (None, 0): [VERY_LONG_TEXT],
        (2, -1): ["-2", "-1"],
        (2, 0): ["0", "1", "2", "3"],
        (2, 1): ["4", "5"],
    }


@pytest.mark.parametrize("position", [0, None])
def test_splits_turns_at_same_position_into_sections_with_separate_masks(
    spark, position
):
    texts = sorted(
        ["same"] * 6 + [f"é{'</turn>' * n_markers}" for n_markers in range(5)]
    )
    turns_df = make_turns_df(
        spark, [(None, position, 0, "assistant", text) for text in texts]
    )
    parsed_rows = parse_formatted(
        format_conversations(turns_df, turns_per_section=4), ChatTemplate()
    )
    assert {row.section: row.loss for row in parsed_rows} == {
        0: texts[:4],
        1: texts[4:8],
        2: texts[8:],
    }
    assert all([turn.text for turn in row.turns] == row.loss for row in parsed_rows)


def test_plan_has_one_shuffle_one_json_parse_and_no_python_udfs(spark):
    plan = get_final_plan(
        format_conversations(
            to_canonical_turns(make_records_df(spark, [{"prompt": "Q"}]))
        )
    )
    assert plan.count("Exchange") == plan.count("parseJson") == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )
    assert (
        format_conversations(to_canonical_turns(make_records_df(spark, []))).collect()
        == []
    )
