"""Test that prefix hash comparisons match direct string comparisons."""

import random
from os.path import commonprefix

from gridcast.llm.prefix_hashes import (
    BASES,
    PRIMES,
    PrefixHasher,
    longest_common_extensions,
    compare_texts,
    fingerprint,
    spans_equal,
)
from gridcast.sources.literals import create_literal_df
from tests.llm.odd_documents import EDGE_CASE_TEXTS, documents, generate_text

PAIRS_SCHEMA = "text string, other string"


def polynomial_fingerprint(text):
    hashes = [
        sum(
            (ord(char) + 1) * pow(base, position, prime)
            for position, char in enumerate(text)
        )
        % prime
        for base, prime in zip(BASES, PRIMES, strict=True)
    ]
    return "".join(f"{value:08x}" for value in [len(text), *hashes])


def test_fingerprints_and_similarity_match_reference_on_edge_cases(spark):
    long_text = generate_text(9, 20_000)
    edited_text = long_text[:70_000] + "\U0001f3c1" + long_text[70_500:]
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        (long_text, edited_text),
        ("aa", "aaa"),
    ]
    result_df = create_literal_df(spark, pairs, PAIRS_SCHEMA).select(
        compare_texts("text", "other"), fingerprint("other")
    )
    for pair, (actual, other_fingerprint) in zip(
        pairs, result_df.collect(), strict=True
    ):
        text, other = (value or "" for value in pair)
        prefix_length = len(commonprefix([text, other]))
        suffix_length = len(
            commonprefix([text[prefix_length:][::-1], other[prefix_length:][::-1]])
        )
        similarity = (
            1.0
            if text == other
            else (prefix_length + suffix_length) / max(len(text), len(other))
        )
        assert actual == (
            polynomial_fingerprint(text),
            other_fingerprint,
            prefix_length,
            suffix_length,
            similarity,
        )
        assert (actual.fingerprint == other_fingerprint) == (text == other)


def test_span_equality_and_common_extensions_match_string_comparison(spark):
    rng = random.Random(2)
    text, other = ("".join(rng.choices("a\U0001f3c1", [9, 1], k=200)) for _ in range(2))
    spans = [
        [rng.randrange(190), rng.randrange(190), rng.randrange(11)] for _ in range(500)
    ]
    invalid_spans = [[-1, 0, 1], [0, 201, 0], [None, 0, 0]]
    rows = [
        (
            text,
            other,
            spans + invalid_spans,
            [span[:2] for span in spans + invalid_spans],
        ),
        (None,) * 4,
    ]
    df = create_literal_df(
        spark,
        rows,
        f"{PAIRS_SCHEMA}, spans array<array<int>>, starts array<array<int>>",
    )
    result_df = df.select(
        spans_equal("text", "other", "spans"),
        longest_common_extensions("text", "other", "starts"),
    )
    (equality_flags, extensions), null_input_result = result_df.collect()
    assert (
        equality_flags
        == [text[i : i + n] == other[j : j + n] for i, j, n in spans] + [None] * 3
    )
    assert (
        extensions
        == [len(commonprefix([text[i:], other[j:]])) for i, j, _ in spans] + [None] * 3
    )
    assert null_input_result == ([], [])


def test_no_collisions_on_thue_morse_or_nul_strings():
    thue_morse = "".join(str(i.bit_count() % 2) for i in range(4096))
    texts = [
        thue_morse,
        thue_morse.translate(str.maketrans("01", "10")),
        "",
        "\0",
        "\0\0",
    ]
    assert len({PrefixHasher()(text).fingerprint() for text in texts}) == len(texts)


def test_empty_input_returns_no_rows(spark):
    assert (
        documents(spark, [], "fingerprint").select(fingerprint("text")).collect() == []
    )
