"""Test that token counts and IDs match the Hugging Face tokenizers library."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from gridcast.llm import jobs
from gridcast.llm.token_counts import count_tokens, find_single_token_strings
from gridcast.llm.vocabularies import BytePairTokenizer, BoundedCache, vocabulary_path
from tests.llm.odd_documents import EDGE_CASE_ROWS, documents
from tests.support import Outcome, assert_same_rows

FRAGMENTS = st.sampled_from(
    ["'s", "'ll", " ", "  ", "\n", "The", "12", "<|endoftext|>", "\u0301", "Σ"]
)


@pytest.fixture(
    scope="module", params=[jobs.COUNTING_VOCABULARY, jobs.TRAINING_VOCABULARY]
)
def path(request):
    return vocabulary_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def tokenizer(library):
    return BytePairTokenizer(library.to_str().encode())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=12).map("".join))
def test_token_ids_match_reference_on_arbitrary_text(tokenizer, library, text):
    token_ids = [
        token_id
        for pre_token in tokenizer.pre_tokens(text)
        for token_id in tokenizer.merge(pre_token)
    ]
    assert token_ids == library.encode(text, add_special_tokens=False).ids


def test_token_counts_match_reference_on_edge_cases(spark, path, library):
    outcome = Outcome.of(
        count_tokens(documents(spark, EDGE_CASE_ROWS, "N_TOKENS", "argument_0"), path)
    )
    expected = [
        (row[0], len(library.encode(row[1] or "", add_special_tokens=False)))
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in outcome.rows], expected)
    assert {row.argument_0 for row in outcome.rows} == {
        "clash"
    } and "Exchange" not in outcome.plan
    assert count_tokens(documents(spark, []), path).collect() == []


def test_single_token_strings_exclude_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    reference_tokenizer = Tokenizer(
        models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")])
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert find_single_token_strings(
        BytePairTokenizer(reference_tokenizer.to_str().encode())
    ) == {"a", "b", "c", "ab", "bc"}


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(
            json.dumps({"pre_tokenizer": None, "model": {"type": "Unigram"}}).encode()
        )


def test_cache_size_stays_bounded(monkeypatch):
    monkeypatch.setattr(BoundedCache, "MOST_ENTRIES", 3)
    cache = BoundedCache(len)
    assert [cache["x" * length] for length in (1, 2, 3, 4, 1, 1_000)] == [
        1,
        2,
        3,
        4,
        1,
        1_000,
    ]
    assert set(cache) == {"xxxx", "x"}


def test_job_matches_reference_on_realistic_documents(spark, larger_dir, sample_texts):
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(jobs.COUNTING_VOCABULARY))
    token_counts = {
        doc_id: len(reference_tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in token_counts.items()
    ]
    rows = jobs.document_token_counts(spark, larger_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert 0 < sum(row.n_whole_tokens for row in rows) < sum(token_counts.values())
