"""Test that scores match an exact-count reference model, up to the count filter's one-sided error."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridcast.llm import count_filter, jobs, ngram_model, unigram_model
from gridcast.llm.count_filter import CountFilter, pack_shard_payloads
from gridcast.llm.ngram_model import NgramModel
from tests.llm.odd_documents import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

SCORED_ROWS = [
    *EDGE_CASE_ROWS,
    (90, f"{generate_text(11)} unheard of words", "en", "src0", 0),
]


def reference_tokenize(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
        ),
        None,
    ]


class ReferenceNgramModel:
    """In-memory n-gram model with exact counts. None is the start-of-text and end-of-text token."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            self.counts.update(
                ngram for ngrams in self.ngrams(text) for ngram in ngrams
            )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def ngrams(self, text):
        tokens = (None, *reference_tokenize(text))
        for end in range(2, len(tokens) + 1):
            yield [tokens[end - n : end] for n in range(1, min(self.order, end) + 1)]

    def base(self, text):
        counts = [self.counts[(token,)] for token in reference_tokenize(text)]
        score = sum(math.log10((count + 0.1) / self.total) for count in counts)
        return len(counts), sum(count > 0 for count in counts), score

    def quantized(self, ngram):
        lower_bound = 2 ** self.counts[ngram].bit_length() // 2
        return lower_bound and (lower_bound + 2 * lower_bound - 1) / 2

    def score(self, text):
        log_probability = 0.0
        for unigram, *higher_order_ngrams in self.ngrams(text):
            probability = (self.quantized(unigram) + 0.1) / self.total
            for ngram in higher_order_ngrams:
                if self.counts[ngram[:-1]]:
                    probability = (
                        0.3 * self.quantized(ngram) / self.quantized(ngram[:-1])
                        + 0.7 * probability
                    )
            log_probability += math.log10(probability)
        return log_probability


def test_count_filter_never_underestimates_and_rarely_overestimates(spark):
    rng = np.random.default_rng(9)
    keys, absent_keys = np.sort(rng.integers(2**64, size=(2, 30_000), dtype=np.uint64))
    counts = np.minimum(rng.zipf(1.5, len(keys)), 2**31).astype(np.uint32)
    repeated_payloads = pa.Table.from_batches(
        [pack_shard_payloads(70, keys, counts=counts)] * 3
    )
    built_filter = CountFilter.build(spark.createDataFrame(repeated_payloads), 70)
    lookup_levels = built_filter.broadcast()
    expected_levels = np.array([(3 * int(count)).bit_length() for count in counts])
    assert (lookup_levels(keys) >= expected_levels).all() and (
        lookup_levels(keys) > expected_levels
    ).mean() < 0.02
    assert (lookup_levels(absent_keys) > 0).mean() < 0.02
    assert 8 * built_filter.size_bytes == pytest.approx(
        10 * expected_levels.sum(), rel=0.01
    )


def test_colliding_tags_share_count_only_within_shard(spark, monkeypatch):
    monkeypatch.setattr(count_filter, "BITS_PER_ENTRY", 1_000)
    keys = np.array([7, 7 + 2**32, 7 + 2**63], dtype=np.uint64)
    payloads = pack_shard_payloads(2, keys, counts=np.array([1, 3, 1], dtype=np.uint32))
    assert [len(tags) for tags in payloads["tags"].to_pylist()] == [8, 4]
    lookup_levels = CountFilter.build(
        spark.createDataFrame(pa.table(payloads)), 2
    ).broadcast()
    assert lookup_levels(keys).tolist() == [3, 3, 1]


@pytest.mark.parametrize("order", [2, 3])
def test_broadcast_and_sharded_scores_match_reference_on_edge_cases(
    spark, monkeypatch, order
):
    # Oversize the filter to avoid false positives, and lower the size limits to force many shards and batches.
    monkeypatch.setattr(count_filter, "BITS_PER_ENTRY", 1_000)
    monkeypatch.setattr(ngram_model, "_NGRAMS_PER_SHARD", 3_000)
    monkeypatch.setattr(ngram_model, "_TEXT_BYTES_AT_ONCE", 30_000)
    monkeypatch.setattr(ngram_model, "_TEXT_BYTES_BESIDE_FILTER", 1_000)
    monkeypatch.setattr(unigram_model, "_TEXT_BYTES_AT_ONCE", 1_000)
    model = NgramModel.train(documents(spark, EDGE_CASE_ROWS, "token"), order)
    reference = ReferenceNgramModel([row[1] for row in EDGE_CASE_ROWS], order)
    expected = [
        (doc_id, *reference.base(text), reference.score(text))
        for doc_id, text, *_ in SCORED_ROWS
    ]
    docs_df = documents(spark, SCORED_ROWS, "score", "document", "count", "bundle")
    assert_same_rows(model.score(docs_df).collect(), expected)
    assert_same_rows(model.score(docs_df, most_broadcast_bytes=0).collect(), expected)
    unigram_scores_df = model.unigrams.score(docs_df, frequent_tokens=5)
    mostly_shuffled_df = unigram_scores_df.select(
        "document.doc_id", "n_tokens", "n_known", "base_score"
    )
    assert_same_rows(mostly_shuffled_df.collect(), {row[:4] for row in expected})


def test_handles_empty_training_and_scoring_input(spark):
    model = NgramModel.train(documents(spark, []))
    for max_broadcast_bytes in (1, -1):
        assert model.score(
            documents(spark, EDGE_CASE_ROWS[3:4]), max_broadcast_bytes
        ).collect() == [(3, 2, 0, 0.0, 0.0)]
        assert model.score(documents(spark, []), max_broadcast_bytes).collect() == []


def test_job_matches_reference_on_realistic_documents(spark, larger_dir, sample_texts):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceNgramModel(
        [text for doc_id, text in sample_texts.items() if doc_id not in held_out_ids], 2
    )
    rows = jobs.language_model_scores(spark, larger_dir).collect()
    expected = [
        (doc_id, doc_id in held_out_ids, reference.tokens, *reference.base(text))
        for doc_id, text in sample_texts.items()
    ]
    actual = [
        (*row[:2], row.train_tokens, row.n_tokens, row.n_known, row.base_score)
        for row in rows
    ]
    assert_same_rows(actual, expected)
    held_out_rows = [row for row in rows if row.held_out]
    expected_total = sum(
        reference.score(sample_texts[row.doc_id]) for row in held_out_rows
    )
    assert sum(row.score for row in held_out_rows) == pytest.approx(
        expected_total, rel=0.01
    )
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
