"""Test data mixture planning and sampling: weighted token budgets, epoch limits and config validation."""

import random
import struct
from collections import Counter
from dataclasses import replace

import pytest
import xxhash

from gridcast.llm import jobs
from gridcast.llm.mixing import WILDCARD, MixtureConfig, plan_mixture, sample_mixture
from gridcast.sources.literals import create_literal_df
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, lang string, source string, n_tokens bigint"
MIXTURE = MixtureConfig(
    domains={"crawl": "web", "forum": "web", "spam": "web", "novels": "books"},
    weights={
        ("web",): 3,
        (WILDCARD, "en"): 7,
        ("web", "en"): 2,
        (WILDCARD, WILDCARD, "spam"): 0,
    },
    tokens=6_440,
    max_epochs=2,
)
LEAF_TOKENS = {
    ("en", "crawl"): 20_000,
    ("en", "forum"): 300,
    ("en", "spam"): 500,
    ("de", "crawl"): 1_500,
    ("en", "novels"): 200,
    (None, None): 20,
}


@pytest.fixture(scope="module")
def rows():
    rng, doc_rows = random.Random(1), []
    for leaf, remaining_tokens in LEAF_TOKENS.items():
        while remaining_tokens:
            n_tokens = min(remaining_tokens, rng.randint(1, 40))
            doc_rows.append((len(doc_rows), *leaf, n_tokens))
            remaining_tokens -= n_tokens
    return doc_rows


def draw(epoch, doc_id):
    hash_value = 42
    for packed in (
        struct.pack("<i", MIXTURE.seed),
        struct.pack("<q", epoch),
        struct.pack("<q", doc_id),
    ):
        hash_value = xxhash.xxh64_intdigest(packed, hash_value)
    return hash_value - (hash_value >> 63 << 64)


def test_edge_case_rows_repeat_for_max_epochs_when_budget_exceeds_corpus(spark):
    rows = [
        (None, None, None, 5),
        (None, None, None, None),
        *[(1, "en", "crawl", 2**40)] * 2,
    ]
    sizes_df = create_literal_df(spark, [*rows, (2, "fr", "crawl", 0)], SCHEMA)
    sizes_df = sizes_df.selectExpr(
        "*", "'clash' AS epoch", "'clash' AS domain", "'kept' AS cut", "'kept' AS row"
    )
    config = replace(MIXTURE, tokens=None, share=5.0)
    sampled_rows = sample_mixture(
        sizes_df, plan_mixture(sizes_df, config), config
    ).collect()
    expected = [(*row, epoch, "kept", "kept") for row in rows for epoch in (0, 1)]
    assert_same_rows(
        [(*row[:4], row.epoch, row.cut, row.row) for row in sampled_rows], expected
    )


def test_empty_input_returns_no_rows(spark):
    sizes_df = create_literal_df(spark, [], SCHEMA)
    assert (
        sample_mixture(
            sizes_df, plan_mixture(sizes_df, MixtureConfig()), MixtureConfig()
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "settings", [{"max_epochs": 0}, {"share": -1}, {"weights": {("web",): -1}}]
)
def test_rejects_invalid_mixture_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)


def test_job_approximates_domain_weights(spark, larger_dir):
    tokens_by_domain = Counter()
    for row in jobs.mixed_documents(spark, larger_dir).collect():
        tokens_by_domain[row.domain] += row.n_tokens
    shares = {
        domain: count / tokens_by_domain.total()
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx({"web": 0.5, "news": 0.3, "books": 0.2}, abs=0.04)
