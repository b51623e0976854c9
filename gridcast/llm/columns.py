"""Column expressions shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, matching Python's `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CUMSUM_BLOCK_SIZE = 256
_TEXT_BLOCK_SIZE = 512


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Return a compact, non-null key that distinguishes documents even if `doc_id` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns with the same names.

    Uses `inline` to evaluate the struct once per row. With a plain projection, a filter on one of its fields
    would evaluate it again.
    """
    expanded = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(expanded).columns}
    return df.select(
        *(quoted_col(name) for name in df.columns if name.lower() not in field_names),
        expanded,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark does not eliminate common subexpressions inside higher-order functions.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, given its `start` and exclusive `end` in code points.

    Spark scans a string from the beginning to find an offset, so the text is split into fixed-size blocks
    to avoid rescanning it for every span.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first, last = (
            (span[name] / _TEXT_BLOCK_SIZE).cast("int") for name in ("start", "end")
        )
        block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(
            block_text,
            span["start"] % _TEXT_BLOCK_SIZE + 1,
            span["end"] - span["start"],
        )

    text_blocks = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{_TEXT_BLOCK_SIZE}}}+"), 0
    )
    return let(
        text_blocks,
        lambda blocks: F.transform(spans, lambda span: extract_span(blocks, span)),
    )


def running_totals(numbers: Column) -> Column:
    """Return the inclusive cumulative sum of an integer array.

    `aggregate` copies its accumulator at every step, so the array is processed in blocks to stay fast on
    long inputs.
    """

    def last_or_zero(totals: Column) -> Column:
        return F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0))

    def add_number(totals: Column, number: Column) -> Column:
        return F.concat(totals, F.array(last_or_zero(totals) + number))

    def add_block(totals: Column, block: Column) -> Column:
        block_totals = F.aggregate(block, empty_array, add_number)
        return F.concat(
            totals,
            F.transform(block_totals, lambda total: total + last_or_zero(totals)),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_CUMSUM_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(values, start, _CUMSUM_BLOCK_SIZE)
        )

    empty_array = F.array().cast("array<bigint>")
    return F.aggregate(let(numbers, split_into_blocks), empty_array, add_block)
