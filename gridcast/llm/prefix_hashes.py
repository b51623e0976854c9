"""Fingerprint and compare texts using polynomial prefix hashes.

For each position in a text, the prefix array stores the sum of the preceding code points multiplied by powers
of a base, modulo a prime. The difference between two entries is the hash of a span, so any two spans can be
compared in constant time, and a binary search finds the longest common extension from any pair of positions.
Three primes give a 93-bit hash. The bases are fixed, which guards against accidental collisions but not
adversarial input.

The public functions return column expressions, so they cause no column name conflicts or shuffles and need no
special handling for duplicate rows or empty DataFrames. Null texts are treated as empty. Positions are
zero-based code point offsets, and texts can be of any length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.llm.batches import apply_udf_with_setup
from gridcast.llm.columns import text_or_empty

# The three largest primes below 2**31, and an arbitrary base for each.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_540_483_477, 1_274_126_177, 1_911_520_717)

_MODULI = np.array(PRIMES, dtype=np.int64)
_COMPARISON_SCHEMA = (
    "fingerprint string, other_fingerprint string, common_prefix bigint, common_suffix bigint, "
    "likeness double"
)


class PrefixArray(NamedTuple):
    """The prefix sums of one text and the powers of the bases, with one row per prime."""

    sums: np.ndarray
    powers: np.ndarray

    @property
    def length(self) -> int:
        return self.sums.shape[1] - 1

    def fingerprint(self) -> str:
        """Return the length and hashes of the full text as 32 hexadecimal digits."""
        return "".join(
            f"{value:08x}"
            for value in [self.length, *(self.sums[:, -1] % _MODULI).tolist()]
        )

    def same_span(
        self, start: int, other: PrefixArray, other_start: int, length: int
    ) -> bool:
        """Return whether two spans are equal. Cross-multiplying by the base powers avoids a modular inverse."""
        for row, prime in enumerate(PRIMES):
            span_hash = self.sums.item(row, start + length) - self.sums.item(row, start)
            other_hash = other.sums.item(row, other_start + length) - other.sums.item(
                row, other_start
            )
            if (
                span_hash * other.powers.item(row, other_start)
                - other_hash * self.powers.item(row, start)
            ) % prime:
                return False
        return True

    def extension(self, start: int, other: PrefixArray, other_start: int) -> int:
        """Return the length of the longest common extension from the two positions, in code points."""
        max_length = min(self.length - start, other.length - other_start)
        return _find_longest_match(
            max_length, lambda length: self.same_span(start, other, other_start, length)
        )

    def common_suffix(self, other: PrefixArray, max_length: int) -> int:
        """Return the length of the longest common suffix in code points, capped at `max_length`."""
        return _find_longest_match(
            max_length,
            lambda n: self.same_span(self.length - n, other, other.length - n, n),
        )

    def holds(self, start: int | None, length: int | None = 0) -> bool:
        """Return whether a span is within the bounds of the text."""
        return (
            start is not None
            and length is not None
            and 0 <= start <= start + length <= self.length
        )


class PrefixHasher:
    """Builds prefix arrays from a shared table of powers that doubles in size as needed."""

    def __init__(self) -> None:
        self._powers = np.ones((len(PRIMES), 1), dtype=np.int64)

    def __call__(self, text: str) -> PrefixArray:
        while self._powers.shape[1] <= len(text):
            factors = self._powers[:, -1] * BASES % _MODULI
            self._powers = np.hstack(
                [self._powers, self._powers * factors[:, None] % _MODULI[:, None]]
            )
        symbols = np.frombuffer(text.encode("utf-32-le"), dtype="<u4") + np.int64(1)
        sums = np.zeros((len(PRIMES), len(text) + 1), dtype=np.int64)
        for row, prime in enumerate(PRIMES):
            terms = symbols * self._powers[row, : len(text)]
            np.cumsum(terms - terms // prime * prime, out=sums[row, 1:])
        return PrefixArray(sums, self._powers)


def fingerprint(text: Column | str) -> Column:
    """Return a fingerprint string that is the same for identical texts."""
    return _apply_prefix_array_udf(PrefixArray.fingerprint, "string", [text])


def compare_texts(text: Column | str, other: Column | str) -> Column:
    """Return a struct with both fingerprints, `common_prefix`, `common_suffix` and the similarity `likeness`.

    The suffix never overlaps the prefix. `likeness` is the fraction of the longer text that the two cover,
    and is 1 for identical texts, including empty ones.
    """

    def compare(left: PrefixArray, right: PrefixArray) -> tuple:
        min_length, max_length = sorted([left.length, right.length])
        prefix_length = left.extension(0, right, 0)
        suffix_length = left.common_suffix(right, min_length - prefix_length)
        similarity = (prefix_length + suffix_length) / max_length if max_length else 1.0
        return (
            left.fingerprint(),
            right.fingerprint(),
            prefix_length,
            suffix_length,
            similarity,
        )

    return _apply_prefix_array_udf(compare, _COMPARISON_SCHEMA, [text, other])


def spans_equal(text: Column | str, other: Column | str, spans: Column | str) -> Column:
    """Return whether the texts match at each `[start, other_start, length]` in `spans`; null if out of range."""

    def compare_span(
        left: PrefixArray, right: PrefixArray, start: int, other_start: int, length: int
    ) -> bool:
        in_range = left.holds(start, length) and right.holds(other_start, length)
        return left.same_span(start, right, other_start, length) if in_range else None

    return _map_span_queries(compare_span, "boolean", text, other, spans)


def longest_common_extensions(
    text: Column | str, other: Column | str, starts: Column | str
) -> Column:
    """Return the match length from each `[start, other_start]` in `starts`; null if out of range."""

    def compute_extension(
        left: PrefixArray, right: PrefixArray, start: int, other_start: int
    ) -> int:
        in_range = left.holds(start) and right.holds(other_start)
        return left.extension(start, right, other_start) if in_range else None

    return _map_span_queries(compute_extension, "bigint", text, other, starts)


def _map_span_queries(
    query_fn: Callable,
    element_type: str,
    text: Column | str,
    other: Column | str,
    queries: Column | str,
) -> Column:
    """Apply `query_fn` to each query in a row, reusing one pair of prefix arrays."""

    def run_queries(left: PrefixArray, right: PrefixArray, row_queries: list) -> list:
        return [
            query_fn(left, right, *query) if query else None for query in row_queries
        ]

    return _apply_prefix_array_udf(
        run_queries,
        f"array<{element_type}>",
        [text, other],
        F.coalesce(queries, F.array()),
    )


def _apply_prefix_array_udf(
    func: Callable, return_type: str, texts: list[Column | str], *extra_args: Column
) -> Column:
    """Apply `func` as a UDF, passing it the prefix arrays of `texts` followed by `extra_args`."""
    text_count = len(texts)

    def setup() -> Callable:
        hasher = PrefixHasher()
        return lambda *values: func(
            *map(hasher, values[:text_count]), *values[text_count:]
        )

    return apply_udf_with_setup(
        setup, return_type, *map(text_or_empty, texts), *extra_args
    )


def _find_longest_match(max_length: int, is_match: Callable[[int], bool]) -> int:
    return bisect_left(
        range(1, max_length + 1), True, key=lambda length: not is_match(length)
    )
