"""Score texts with an interpolated n-gram model whose counts are stored in a log-frequency Bloom filter."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.llm import count_filter
from gridcast.llm.batches import split_text_batches
from gridcast.llm.columns import document_key, text_or_empty
from gridcast.llm.count_filter import (
    TAG_DTYPE,
    CountFilter,
    dequantize_counts,
    pack_shard_payloads,
    probe,
    mix64,
    unpack_payloads,
)
from gridcast.llm.unigram_model import SMOOTHING_PSEUDOCOUNT, END_TOKEN, UnigramModel
from gridcast.operators.joins import lookup_join_aggregated

MAX_BROADCAST_BYTES = 256 * 1024**2

_NGRAMS_PER_SHARD = 500_000
_TEXT_BYTES_AT_ONCE = 4 * 1024**2
_TEXT_BYTES_BESIDE_FILTER = 1024**2


class Smoothing(NamedTuple):
    """Interpolation parameters: each order gets `weight`, and the next lower order gets `1 - weight`."""

    order: int
    weight: float
    unigram_total: float


class HashedNgrams:
    """Hashed n-grams for a batch of texts: the sorted distinct `keys` and the positions where they occur.

    Tokens from all texts are concatenated, so the END_TOKEN of one text doubles as the start token of the
    next. N-grams never extend back past that boundary.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, order: int) -> None:
        tokenized_texts = (
            chain(text.as_py().lower().split(), [END_TOKEN.encode()]) for text in texts
        )
        token_hashes = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64)
            for tokens in tokenized_texts
        ]
        lengths = np.array([len(hashes) for hashes in token_hashes])
        self._starts = np.cumsum(lengths) - lengths
        hashes_by_order = [np.concatenate(token_hashes)]
        for _ in range(1, order):
            hashes_by_order.append(
                mix64(np.roll(hashes_by_order[-1], 1)) + hashes_by_order[0]
            )
        position = np.arange(lengths.sum()) - np.repeat(self._starts, lengths)
        self._exists = position + 1 >= np.arange(order)[:, None]
        valid_hashes = np.stack(hashes_by_order)[self._exists]
        self.keys, self._places = np.unique(valid_hashes, return_inverse=True)

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each key."""
        return np.bincount(self._places).astype(np.uint32)

    def scores(self, levels: np.ndarray, smoothing: Smoothing) -> np.ndarray:
        """Return the log10 probability of each text, given the quantized count (level) of each key."""
        counts = np.zeros(self._exists.shape)
        counts[self._exists] = dequantize_counts(levels)[self._places]
        probability = (counts[0] + SMOOTHING_PSEUDOCOUNT) / max(
            smoothing.unigram_total, SMOOTHING_PSEUDOCOUNT
        )
        probability = np.minimum(probability, 1.0)
        for n in range(1, smoothing.order):
            context_counts = np.roll(counts[n - 1], 1) * self._exists[n]
            # An n-gram cannot be more frequent than its prefix or suffix; this cap removes many false positives.
            counts[n] = np.minimum(counts[n], np.minimum(context_counts, counts[n - 1]))
            weight = smoothing.weight * (context_counts > 0)
            probability = (
                weight * counts[n] / np.maximum(context_counts, 1)
                + (1 - weight) * probability
            )
        return np.add.reduceat(np.log10(probability), self._starts)


@dataclass(frozen=True)
class NgramModel:
    """A language model with approximate n-gram counts in a Bloom filter, plus exact unigram counts."""

    counts: CountFilter
    unigrams: UnigramModel
    smoothing: Smoothing

    @classmethod
    def train(cls, docs: DataFrame, order: int = 2, weight: float = 0.3) -> NgramModel:
        """Train on the full text of every row, including duplicates. Rare n-grams are not pruned."""
        if order < 1 or not 0 <= weight < 1:
            raise ValueError(
                "The order must be at least 1, and the weight at least 0 and under 1"
            )
        unigrams = UnigramModel.train(docs)
        shard_count = 1 + order * unigrams.tokens // _NGRAMS_PER_SHARD

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, _TEXT_BYTES_AT_ONCE):
                ngrams = HashedNgrams(batch["text"], order)
                yield pack_shard_payloads(
                    shard_count, ngrams.keys, counts=ngrams.counts()
                )

        partial_counts = (
            _select_keyed_texts(docs)
            .select("text")
            .mapInArrow(count_ngrams, count_filter.SHARD_PAYLOAD_SCHEMA)
        )
        smoothing = Smoothing(order, weight, unigrams.smoothed_total)
        return cls(CountFilter.build(partial_counts, shard_count), unigrams, smoothing)

    def score(
        self, docs: DataFrame, most_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return `doc_id`, the unigram metrics and the log10 probability `score` for each input row.

        If the filter fits in `most_broadcast_bytes`, it is broadcast and probed map-side. Otherwise it stays
        sharded and the lookup keys are shuffled to it; both strategies give the same scores. Null and empty
        texts are scored as a single END_TOKEN, and long texts are not truncated. Rows with null or duplicate
        IDs are scored normally. Other columns are ignored. Empty input returns no rows, and a model trained
        on empty input scores every text as 0.
        """
        texts = _select_keyed_texts(docs)
        schema = StructType([texts.schema["document"]]).add("score", "double")
        can_broadcast = self.counts.size_bytes <= most_broadcast_bytes
        scores = (
            self._score_in_place(texts, schema)
            if can_broadcast
            else self._score_by_shard(texts, schema)
        )
        joined = lookup_join_aggregated(scores, self.unigrams.score(docs), ["document"])
        return joined.select(
            "document.doc_id", "n_tokens", "n_known", "base_score", "score"
        )

    def _score_in_place(self, texts: DataFrame, schema: StructType) -> DataFrame:
        lookup_levels = self.counts.broadcast()
        smoothing = self.smoothing

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, _TEXT_BYTES_BESIDE_FILTER):
                yield from _score_texts(batch, smoothing, lookup_levels).to_batches()

        return texts.mapInArrow(score_batches, schema)

    def _score_by_shard(self, texts: DataFrame, schema: StructType) -> DataFrame:
        """Bucket the texts by document hash, look up each bucket's keys in the filter shards, then score it."""
        smoothing = self.smoothing
        shard_count = self.counts.shard_count

        def build_requests(bucket: pa.Table) -> pa.Table:
            payloads = pack_shard_payloads(
                shard_count, HashedNgrams(bucket["text"], smoothing.order).keys
            )
            return pa.table(payloads).append_column(
                "asker", pa.repeat(bucket["bundle"][0], len(payloads))
            )

        def probe_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
            levels = probe(
                unpack_payloads(shard_requests["tags"], TAG_DTYPE),
                unpack_payloads(shard["words"], np.uint64),
            )
            end_offsets = (
                np.cumsum(pc.binary_length(shard_requests["tags"]).to_numpy())
                // TAG_DTYPE.itemsize
            )
            packed_levels = pa.array(
                [chunk.tobytes() for chunk in np.split(levels, end_offsets)[:-1]],
                pa.binary(),
            )
            return shard_requests.select(["asker", "shard"]).append_column(
                "levels", packed_levels
            )

        def score_bucket(bucket: pa.Table, bucket_responses: pa.Table) -> pa.Table:
            return _score_texts(
                bucket,
                smoothing,
                lambda _: unpack_payloads(
                    bucket_responses.sort_by("shard")["levels"], np.uint8
                ),
            )

        row_bytes = F.octet_length("text") + 64
        bucket_count = math.ceil(
            (texts.agg(F.sum(row_bytes)).first()[0] or 1) / _TEXT_BYTES_AT_ONCE
        )
        bucketed = texts.withColumn(
            "bundle", F.pmod(F.xxhash64("document"), F.lit(bucket_count))
        )
        requests = bucketed.groupBy("bundle").applyInArrow(
            build_requests, "shard bigint, tags binary, asker bigint"
        )
        by_shard = requests.groupBy("shard").cogroup(
            self.counts.shards.groupBy("shard")
        )
        responses = by_shard.applyInArrow(
            probe_shard, "asker bigint, shard bigint, levels binary"
        )
        return (
            bucketed.groupBy("bundle")
            .cogroup(responses.groupBy("asker"))
            .applyInArrow(score_bucket, schema)
        )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("document"), text_or_empty().cast("binary").alias("text")
    )


def _score_texts(
    texts: pa.RecordBatch | pa.Table,
    smoothing: Smoothing,
    lookup_levels: Callable[[np.ndarray], np.ndarray],
) -> pa.Table:
    ngrams = HashedNgrams(texts["text"], smoothing.order)
    scores = ngrams.scores(lookup_levels(ngrams.keys), smoothing)
    return pa.table({"document": texts["document"], "score": scores})
