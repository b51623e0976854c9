"""Normalize JSON records in different chat layouts to a common list of turns.

A record's schema fingerprint is a hash of its nested field paths. Each fingerprint is matched to the first
layout whose required paths are all present, and the match is cached. The layout specifies where to find roles
and text. Paths use dot notation, and `[]` selects every element of an array.
"""

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import apply_udf_with_setup
from gridcast.llm.columns import text_or_empty, with_struct_fields

ARRAY_WILDCARD = "[]"

_PARSED_CHAT_SCHEMA = "schema_fingerprint string, layout string, turns array<struct<role: string, text: string>>"
_MAX_CACHED_SCHEMAS = 100_000


class TurnSpec(NamedTuple):
    """Extracts one turn if the first `text` path exists, joining all `text` values with a blank line."""

    role: str
    text: Sequence[str]

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        if _get_values_at_path(record, self.text[0]):
            yield self.role, _text(record, self.text, "\n\n")


class MessageListSpec(NamedTuple):
    """Extracts one turn per message at `path`. `role` and `text` are relative paths; `aliases` renames roles."""

    path: str
    role: str
    text: Sequence[str]
    aliases: Mapping[str, str] = {}

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        for message in _get_values_at_path(record, self.path):
            role = _text(message, [self.role], "")
            yield self.aliases.get(role, role), _text(message, self.text, "")


class ChatLayout(NamedTuple):
    """Defines how to extract turns from records that contain all the `required` paths."""

    name: str
    required: Sequence[str]
    parts: Sequence[TurnSpec | MessageListSpec]


_SYSTEM_TURN = TurnSpec("system", ["system"])

LAYOUTS = (
    ChatLayout(
        "messages",
        ["messages.[].role", "messages.[].content"],
        [
            _SYSTEM_TURN,
            MessageListSpec("messages.[]", "role", ["content", "content.[].text"]),
        ],
    ),
    ChatLayout(
        "speakers",
        ["conversations.[].from", "conversations.[].value"],
        [
            _SYSTEM_TURN,
            MessageListSpec(
                "conversations.[]",
                "from",
                ["value"],
                {"human": "user", "gpt": "assistant"},
            ),
        ],
    ),
    ChatLayout(
        "parts",
        ["contents.[].role", "contents.[].parts.[].text"],
        [
            _SYSTEM_TURN,
            MessageListSpec(
                "contents.[]", "role", ["parts.[].text"], {"model": "assistant"}
            ),
        ],
    ),
    ChatLayout(
        "instruction",
        ["instruction", "output"],
        [
            _SYSTEM_TURN,
            TurnSpec("user", ["instruction", "input"]),
            TurnSpec("assistant", ["output"]),
        ],
    ),
    ChatLayout(
        "prompt",
        ["prompt", "completion"],
        [
            _SYSTEM_TURN,
            TurnSpec("user", ["prompt"]),
            TurnSpec("assistant", ["completion"]),
        ],
    ),
)


def parse_conversations(
    df: DataFrame, json_col: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse one JSON conversation per row, adding `schema_fingerprint`, `layout` and `turns` columns.

    Fields not referenced by the layout are ignored. Null roles and texts become empty strings, and text is
    never truncated. A record that matches no layout has null `layout` and `turns` but keeps its fingerprint,
    so unmatched records can be counted by schema. For null or malformed JSON, all three columns are null.
    Rows are processed independently, with no shuffle or deduplication. Existing columns are preserved unless
    an added column has the same name. Empty input produces empty output.
    """

    def make_parser() -> Callable[[str], tuple]:
        layout_cache: dict[str, ChatLayout | None] = {}

        def parse_record(text: str) -> tuple:
            try:
                record = json.loads(text, parse_int=str, parse_float=str)
                paths = set(_field_paths(record))
            except (ValueError, RecursionError):
                return None, None, None
            fingerprint = hashlib.sha256(
                json.dumps(sorted(paths)).encode()
            ).hexdigest()[:32]
            if fingerprint not in layout_cache:
                if len(layout_cache) >= _MAX_CACHED_SCHEMAS:
                    layout_cache.clear()
                matches = (
                    layout
                    for layout in layouts
                    if paths.issuperset(map(_split_path, layout.required))
                )
                layout_cache[fingerprint] = next(matches, None)
            layout = layout_cache[fingerprint]
            if layout is None:
                return fingerprint, None, None
            return (
                fingerprint,
                layout.name,
                [turn for spec in layout.parts for turn in spec.read(record)],
            )

        return parse_record

    return with_struct_fields(
        df,
        apply_udf_with_setup(make_parser, _PARSED_CHAT_SCHEMA, text_or_empty(json_col)),
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of `turn`, `role` and `text` into one `turns` array per `conv_id`.

    Each conversation becomes a single training text, so it must fit in one task's memory. Turns are sorted by
    `turn` (nulls last), then by role and text. Null roles and texts become empty strings, duplicates are
    kept, and other columns are dropped.
    """
    turn = F.struct(text_or_empty("role").alias("role"), text_or_empty().alias("text"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", turn.alias("said")))
    )
    return df.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))


def _field_paths(
    value: object, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    yield path
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _field_paths(child, (*path, name))
    elif isinstance(value, list):
        for child in value:
            yield from _field_paths(child, (*path, ARRAY_WILDCARD))


def _split_path(path: str) -> tuple[str, ...]:
    return tuple(path.split("."))


def _get_values_at_path(record: object, path: str) -> list:
    values = [record]
    for segment in _split_path(path):
        if segment == ARRAY_WILDCARD:
            values = [
                child for value in values if isinstance(value, list) for child in value
            ]
        else:
            values = [
                value[segment]
                for value in values
                if isinstance(value, dict) and segment in value
            ]
    return values


def _text(record: object, paths: Sequence[str], separator: str) -> str:
    """Join the non-empty strings at `paths`. Unpaired surrogates, which JSON allows, are replaced with `?`."""
    texts = [
        value
        for path in paths
        for value in _get_values_at_path(record, path)
        if value and isinstance(value, str)
    ]
    return separator.join(texts).encode(errors="replace").decode()
