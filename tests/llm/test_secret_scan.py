"""Test secret detection against reference regex and entropy implementations. All credentials are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridcast.llm import jobs
from gridcast.llm.secret_scan import (
    CHARACTER_CLASSES,
    MASK,
    find_secrets,
    mask_secrets,
    max_window_entropy,
)
from tests.llm.odd_documents import EDGE_CASE_ROWS, documents, create_documents_df
from tests.support import Outcome, assert_same_rows

HEX_DIGEST = hashlib.sha1(b"made up").hexdigest()
AWS_ACCESS_KEY = "AKIA" + "Q7ZW3MXK5TJ2RB6N"
RANDOM_KEY = "q8Zr2LmX0vTb7Kp4WcY9sHd3NfJ6"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXTS = [
    f'\U0001f3c1é Token = "{HEX_DIGEST}" and {AWS_ACCESS_KEY}',
    f"{HEX_DIGEST}",
    f"{AWS_ACCESS_KEY}{HEX_DIGEST} {HEX_DIGEST[:31]} {AWS_ACCESS_KEY[:15]}",
    "token=token: abcdefghij, passwd:short, 'API_KEY':  '12345678', ſecret=12345678",
    " ".join(f"secret={number:08d}" for number in range(700)),
]


def find_expected_spans(text):
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    spans = [
        (match.start(), match.end(), kind)
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def entropy(window):
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def test_detects_known_patterns_without_python_udfs_or_shuffle(spark):
    rows = [*EDGE_CASE_ROWS, *((None, text, None, None, None) for text in TEXTS)]
    outcome = Outcome.of(find_secrets(documents(spark, rows, "secrets")))
    assert len(outcome.rows) == len(rows) and not re.search(
        "Python|Pandas|Arrow|Exchange", outcome.plan
    )
    for row in outcome.rows:
        assert [
            span for span in row.secrets if "entropy" not in span.kind
        ] == find_expected_spans(row.text)
    assert mask_secrets(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "of", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_max_window_entropy_matches_brute_force(spark, of):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(of.alphabet[: rng.randint(1, 66)], k=length))
        for length in range(15, 90, 3)
    ]
    result_df = (
        create_documents_df(spark, texts)
        .orderBy("doc_id")
        .select(max_window_entropy(F.col("text"), of))
    )
    for text, (max_entropy,) in zip(texts, result_df.collect(), strict=True):
        windows = [
            text[start : start + of.window]
            for start in range(len(text) - of.window + 1)
        ]
        assert max_entropy == (
            pytest.approx(max(map(entropy, windows)), abs=1e-9) if windows else None
        )


def test_flags_high_entropy_strings_unless_allow_listed(spark):
    secret_texts = [RANDOM_KEY, "A" * 300 + RANDOM_KEY + "A" * 300, HEX_DIGEST.upper()]
    allowed_texts = [
        "3f2b8c1e-9d47-4a60-b5e3-7c1a0f9d2e84",
        "docs/QuickBrownFoxJumps/v2/lazy-wizard_2024",
        f"{RANDOM_KEY}EXAMPLE",
        f"sha256-{RANDOM_KEY}",
        "314159265358979323846264338327950288419716939937510",
    ]
    docs_df = create_documents_df(
        spark, [*secret_texts, *allowed_texts, "ab12" * 5 + "z" * 40]
    )

    def get_flagged_texts(scanned_df):
        return {
            row.text
            for row in scanned_df.collect()
            for span in row.secrets
            if "entropy" in span.kind
        }

    assert get_flagged_texts(find_secrets(docs_df)) == set(secret_texts)
    assert get_flagged_texts(find_secrets(docs_df, allow_list=())) == {
        *secret_texts,
        *allowed_texts,
    }


def test_masks_exactly_the_detected_spans(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((None, text, None, None, None) for text in [*TEXTS, f"a {RANDOM_KEY} b"]),
    ]
    docs_df = documents(spark, rows, "secrets", "row")
    expected = []
    for row in find_secrets(docs_df).collect():
        secret_offsets = {
            offset for span in row.secrets for offset in range(span.start, span.end)
        }
        marked_text = "".join(
            "\uffff" if offset in secret_offsets else char
            for offset, char in enumerate(row.text or "")
        )
        text = re.sub("\uffff+", MASK, marked_text)
        expected.append(
            (row.doc_id, text, row.lang, row.source, len(text))
            if secret_offsets
            else row[:5]
        )
    masked_df = mask_secrets(docs_df)
    assert (
        masked_df.dtypes == docs_df.dtypes
        and (None, f"a {MASK} b", None, None, 12) in expected
    )
    assert_same_rows([row[:5] for row in masked_df.collect()], expected)


def test_job_matches_reference_on_realistic_documents(spark, larger_dir, sample_texts):
    rows = jobs.secret_findings(spark, larger_dir).collect()
    assert len(rows) == len(sample_texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = find_expected_spans(sample_texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        kinds = [span[2] for span in spans]
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert row[1:5] == (*map(kinds.count, ["assign", "access", "hex"]), digest)
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(serialized_spans)
