"""Detect and mask credentials using only built-in Spark functions, with no Python UDFs or shuffles.

Known secret formats are matched by regex. Unknown formats are detected by entropy: a window slides over every
long run of one character class, and the run is reported if any window's Shannon entropy reaches the class's
threshold, unless the run matches the allow list.
"""

import math
import re
from collections.abc import Callable, Sequence
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.columns import (
    let,
    running_totals,
    substrings,
    text_or_empty,
    with_struct_fields,
)


class SecretPattern(NamedTuple):
    """A known secret format. A match is reported if capture `group` has at least `least_length` characters."""

    kind: str
    pattern: str
    least_length: int = 0
    group: int = 0


class CharacterClass(NamedTuple):
    """An alphabet used to encode secrets, with its window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    least_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least_length=8,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 24, 3.1),
    CharacterClass("entropy_base32", ascii_uppercase + "234567", 20, 3.45),
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 20, 3.75),
)

# Known false positives: numbers, UUIDs, words and identifiers, placeholders, alphabets, and integrity digests.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+|[+/_-]"
    r"|(?<![A-Za-z0-9])(?:[A-Z]++|[a-z]?[0-9]++|[a-z])(?=[+/_-])"
    r"|(?<=[+/_-])[A-Z]++$)++[0-9]*+$",
    r"(?i)example|sample|placeholder|dummy",
    r"(?i)abcdefghij|0123456789",
    r"^sha(?:256|384|512)-",
)

MASK = "[SECRET]"

_SPANS_SCHEMA = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"


def find_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a `secrets` array with the `kind`, `start` and `end` (in code points) of each match in the full text.

    Matches of the same kind do not overlap. They are sorted by start, then by their order in SECRET_PATTERNS
    and `char_classes`. The allow list suppresses entropy-based matches only; known formats are always
    reported. Null and empty texts have no matches, and duplicate rows get the same result. An existing
    `secrets` column is overwritten and other columns are preserved. Empty input returns an empty DataFrame.
    """

    def find_all_spans(text: Column) -> Column:
        detectors = [
            (
                secret_pattern.kind,
                secret_pattern.pattern,
                _min_length_predicate(secret_pattern),
            )
            for secret_pattern in SECRET_PATTERNS
        ]
        detectors += [
            (
                char_class.kind,
                _build_run_regex(char_class),
                _high_entropy_predicate(char_class, allow_list),
            )
            for char_class in char_classes
        ]
        sorted_spans = F.sort_array(
            F.concat(
                *(
                    _find_match_spans(text, rank, *detector)
                    for rank, detector in enumerate(detectors)
                )
            )
        )
        return F.transform(sorted_spans, lambda span: span.dropFields("rank"))

    return with_struct_fields(
        docs, F.struct(let(text_or_empty(), find_all_spans).alias("secrets"))
    )


def mask_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    mask: str = MASK,
) -> DataFrame:
    """Replace each match from `find_secrets` with `mask`, merging overlapping or adjacent matches.

    All rows and columns are preserved. If there is an `n_chars` column, it is recomputed for masked rows.
    Rows without matches, including those with null text, are unchanged.
    """
    scanned = find_secrets(
        docs.select("text", F.struct("*").alias("row")), char_classes, allow_list
    )

    def replace_text(masked_text: Column) -> Column:
        row = F.col("row").withField("text", masked_text)
        return (
            row.withField("n_chars", F.length(masked_text))
            if "n_chars" in docs.columns
            else row
        )

    masked_text = F.array_join(_complement_spans(F.col("text"), F.col("secrets")), mask)
    row = F.when(F.size("secrets") > 0, let(masked_text, replace_text)).otherwise(
        F.col("row")
    )
    return scanned.select(F.inline(F.array(row)))


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of a run of `char_class` characters; null if it is too short.

    For character counts c in a window of size w, the entropy is log2(w) - sum(c * log2(c)) / w. Each step
    updates the counts of the incoming and outgoing characters and adjusts the sum by their two terms. The
    window is initially filled with the padding symbol 0, and is only measured once no padding remains.
    """
    terms = [count * math.log2(count or 1) for count in range(char_class.window + 1)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(state: Column, position: Column) -> Column:
            incoming = symbols[position]
            counts = state["counts"]
            outgoing = F.coalesce(
                F.get(symbols, position - char_class.window), F.lit(0)
            )
            delta = F.when(
                incoming != outgoing,
                term_deltas[counts[incoming]] - term_deltas[counts[outgoing] - 1],
            )
            total = state["total"] + delta.otherwise(0.0)
            updated_counts = F.transform(
                counts,
                lambda count, index: count
                + (index == incoming).cast("int")
                - (index == outgoing).cast("int"),
            )
            return make_state(
                updated_counts,
                total,
                F.least(
                    state["least"], F.when(position >= char_class.window - 1, total)
                ),
            )

        initial_counts = F.lit([char_class.window] + [0] * len(char_class.alphabet))
        initial_state = make_state(
            initial_counts, F.lit(terms[-1]), F.lit(None).cast("double")
        )
        return F.aggregate(
            F.transform(symbols, lambda _, position: position),
            initial_state,
            slide_window,
        )["least"]

    symbols = F.transform(
        F.split(run, ""),
        lambda character: F.instr(F.lit(char_class.alphabet), character),
    )
    return (
        math.log2(char_class.window)
        - let(symbols, compute_min_total) / char_class.window
    )


def _build_run_regex(char_class: CharacterClass) -> str:
    char_pattern = f"[{re.escape(char_class.alphabet)}]"
    return f"(?<!{char_pattern}){char_pattern}{{{char_class.window},}}"


def _min_length_predicate(secret_pattern: SecretPattern) -> Callable[[Column], Column]:
    return (
        lambda match: F.length(
            F.regexp_extract(match, secret_pattern.pattern, secret_pattern.group)
        )
        >= secret_pattern.least_length
    )


def _high_entropy_predicate(
    char_class: CharacterClass, allow_list: Sequence[str]
) -> Callable[[Column], Column]:
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    return lambda run: ~run.rlike(allow_regex) & (
        max_window_entropy(run, char_class) >= char_class.least_entropy
    )


def _find_match_spans(
    text: Column,
    rank: int,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that satisfy `predicate`.

    Offsets are derived from the cumulative lengths of the matches and the gaps between them.
    """

    def make_span(match: Column, end: Column) -> Column:
        return F.when(
            predicate(match),
            F.struct(end - F.length(match), F.lit(rank), end, F.lit(kind)),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_offsets = running_totals(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.filter(
            F.zip_with(matches, end_offsets, make_span), lambda span: span.isNotNull()
        )
        return F.when(F.size(matches) > 0, spans.cast(_SPANS_SCHEMA)).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _complement_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after the spans.

    With starts and ends sorted independently, any positive gap between an end and the next start is not
    covered by a span, even when spans overlap.
    """
    gaps = F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.sort_array(spans["end"])).alias("start"),
        F.concat(spans["start"], F.array(F.length(text) + 1)).alias("end"),
    )
    return substrings(
        text,
        F.filter(gaps, lambda gap, index: (index == 0) | (gap["end"] > gap["start"])),
    )
