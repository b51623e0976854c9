"""Render chat turns as a single training text with a loss mask, and parse both back.

Each turn is rendered as `<s>` role `<|text|>` text `</s>`. Roles and texts are escaped by doubling backslashes
and inserting a backslash after the first character of every control string, so content cannot inject a turn
boundary.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.columns import let, running_totals, substrings, with_struct_fields

TURN_START = "<s>"
TEXT_START = "<|text|>"
TURN_END = "</s>"
# The template delimiters, plus the instruction markers that many tokenizers treat as special tokens.
CONTROL_STRINGS = (TURN_START, TEXT_START, TURN_END, "[INST]", "[/INST]")
TRAINED_ROLE = "assistant"


def format_chats(chats: DataFrame) -> DataFrame:
    """Render `turns` into a `formatted` column and add `loss_spans` marking the assistant's text in it.

    Spans have a `start` and an exclusive `end`, in code points. Null roles and texts are treated as empty.
    An empty `turns` array produces an empty string, and null `turns` produces nulls. Rows are processed
    independently, with no deduplication. Existing columns are preserved unless an added column has the same
    name. Empty input produces empty output.
    """

    def render_turn(turn: Column) -> Column:
        return F.concat(
            F.lit(TURN_START),
            turn["role"],
            F.lit(TEXT_START),
            turn["text"],
            F.lit(TURN_END),
        )

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        span = F.struct((end - F.length(turn["text"])).alias("start"), end.alias("end"))
        return F.when(turn["role"] == TRAINED_ROLE, span)

    def build_fields(turns: Column) -> Column:
        ends = running_totals(
            F.transform(turns, lambda turn: F.length(render_turn(turn)))
        )
        return F.struct(
            F.array_join(F.transform(turns, render_turn), "").alias("formatted"),
            F.filter(
                F.zip_with(turns, ends, get_loss_span), lambda span: span.isNotNull()
            ).alias("loss_spans"),
        )

    escaped = F.transform(
        "turns", lambda turn: _turn_struct(escape(turn["role"]), escape(turn["text"]))
    )
    return with_struct_fields(chats, let(escaped, build_fields))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of turns."""

    def parse_turn(rendered: Column) -> Column:
        role = F.substr(
            F.substring_index(rendered, TEXT_START, 1), F.lit(len(TURN_START) + 1)
        )
        return _turn_struct(
            unescape(role), unescape(F.substring_index(rendered, TEXT_START, -1))
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by `loss_spans`, concatenated without a separator."""
    return unescape(F.array_join(substrings(formatted, loss_spans), ""))


def escape(text: Column) -> Column:
    """Escape backslashes and control strings. Null becomes an empty string."""
    control_start = "|".join(
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), rf"\\|{control_start}", r"$0\\"
    )


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
