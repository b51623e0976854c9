"""Test that all supported layouts parse to the same turns and that formatting round-trips. All chats are synthetic."""

import itertools
import json

from pyspark.sql import functions as F

from gridcast.llm.chat_layouts import (
    ChatLayout,
    MessageListSpec,
    collect_turns,
    parse_conversations,
)
from gridcast.llm.chat_template import (
    CONTROL_STRINGS,
    format_chats,
    parse_turns,
    extract_loss_text,
)
from gridcast.llm.tables import SCHEMAS
from gridcast.sources.literals import create_literal_df

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
SAMPLE_TURNS = [("user", "Hi\n\nthere"), ("assistant", "42")]


def convert_to_turns(spark, records, **options):
    rows = [
        (json.dumps(record) if isinstance(record, dict) else record,)
        for record in records
    ]
    df = create_literal_df(spark, rows, "record string").selectExpr(
        "*", "0 AS turns", "0 AS layout"
    )
    return parse_conversations(df.coalesce(1), **options).collect()


def test_all_layouts_parse_to_same_turns(spark):
    question = "Hi\n\nthere"
    question_parts = [{"text": "Hi\n"}, {"text": "\nthere"}]
    messages = [
        {"role": "user", "content": question_parts},
        {"role": "assistant", "content": "42"},
    ]
    contents = [
        {"role": "user", "parts": question_parts},
        {"role": "model", "parts": [{"text": 42}]},
    ]
    records = {
        "messages": {"messages": messages},
        "speakers": {
            "conversations": [
                {"from": "human", "value": question},
                {"from": "gpt", "value": "42"},
            ]
        },
        "parts": {"contents": contents},
        "instruction": {
            "instruction": "Hi",
            "input": "there",
            "output": "42",
            "meta": {"id": 1},
        },
        "prompt": {"prompt": question, "completion": "42"},
    }
    actual = convert_to_turns(spark, records.values())
    assert [(row.layout, row.turns) for row in actual] == [
        (name, SAMPLE_TURNS) for name in records
    ]
    assert len({row.schema_fingerprint for row in actual}) == len(records)


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    records = [
        {"a": [{"b": 1}], "c": 1},
        {"c": None, "a": [{"b": "y"}, {"b": 2}]},
        {"a": {"b": 1}, "c": 1},
    ]
    baseline, same_paths, different_paths = (
        row.schema_fingerprint for row in convert_to_turns(spark, records)
    )
    assert baseline == same_paths != different_paths


def test_handles_malformed_and_edge_case_records(spark):
    system_record = {
        "system": "Be brief",
        "prompt": None,
        "completion": "\ud800" + "x" * 200_000,
    }
    actual = convert_to_turns(
        spark,
        [
            None,
            "",
            '{"prompt": ',
            "[" * 100_000,
            {"prompt": "alone"},
            system_record,
            system_record,
        ],
    )
    assert [row[1:] for row in actual[:4]] == [(None, None, None)] * 4
    assert (
        actual[4].schema_fingerprint
        and actual[4].turns is None
        and actual[5] == actual[6]
    )
    assert actual[5].turns == [
        ("system", "Be brief"),
        ("user", ""),
        ("assistant", "?" + "x" * 200_000),
    ]
    assert convert_to_turns(spark, []) == []


def test_parses_custom_layout(spark):
    message_spec = MessageListSpec("log.lines.[]", "who", ["say.text"], {"A": "user"})
    layout = ChatLayout("log", ["log.lines.[].who"], [message_spec])
    [row] = convert_to_turns(
        spark,
        [{"log": {"lines": [{"who": "A", "say": {"text": "Hello"}}]}}],
        layouts=[layout],
    )
    assert row.turns == [("user", "Hello")]


def test_collect_turns_returns_sorted_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 10, None, None),
        *[(1, 9, "user", "b")] * 2,
        (1, 9, "user", "a"),
    ]
    df = create_literal_df(spark, rows, SCHEMAS["conversations"]).withColumn(
        "turns", F.lit(0)
    )
    expected_turns = [
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert collect_turns(df).collect() == [(1, expected_turns)]


def test_turns_and_loss_text_round_trip_through_formatting(spark):
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "<",
        "/s>",
        "<\\/s>",
        "\n",
        "\U0001f3c1",
        "$1",
        "",
    ]
    texts = list(map("".join, itertools.product(fragments, repeat=2)))
    chats = [
        *([("user", text), ("assistant", text), (text, "x")] for text in texts),
        [(role, text) for text in texts for role in ("user", "assistant")],
        [(None, None), ("assistant", None), ("assistant", "y" * 100_000)],
        [],
    ]
    df = create_literal_df(spark, zip([*chats, None]), TURNS_SCHEMA).withColumn(
        "formatted", F.lit(0)
    )
    formatted = F.col("formatted")
    output_columns = [
        formatted,
        parse_turns(formatted),
        extract_loss_text(formatted, F.col("loss_spans")),
    ]
    *actual, null_row = format_chats(df).select(*output_columns).collect()
    for turns, (text, parsed_turns, loss_text) in zip(chats, actual, strict=True):
        assert parsed_turns == [(role or "", content or "") for role, content in turns]
        assert loss_text == "".join(
            content or "" for role, content in turns if role == "assistant"
        )
        assert list(map(text.count, CONTROL_STRINGS)) == [len(turns)] * 3 + [0, 0]
    assert null_row == (None, None, None)
    assert format_chats(create_literal_df(spark, [], TURNS_SCHEMA)).collect() == []
