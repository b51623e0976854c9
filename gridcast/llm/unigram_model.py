"""Baseline unigram language model with exact corpus token counts and additive smoothing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.llm.batches import split_text_batches
from gridcast.llm.columns import document_key, text_or_empty
from gridcast.scratch import materialize

# End-of-text marker. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
SMOOTHING_PSEUDOCOUNT = 0.1
MAX_FREQUENT_TOKENS = 100_000

_MAX_FREQUENT_TOKEN_LENGTH = 32
_TEXT_BYTES_AT_ONCE = 2 * 1024**2
_PARTIAL_SCORE_FIELDS = "token string, tokens bigint, ends bigint, score double"


@dataclass(frozen=True)
class UnigramModel:
    """Materialized (`token`, `count`) rows, with the total token count and the vocabulary size.

    Texts are ASCII-lowercased, split on whitespace and terminated with `END_TOKEN`. Null is treated as empty.
    """

    counts: DataFrame
    tokens: int
    vocabulary: int

    @classmethod
    def train(cls, docs: DataFrame) -> UnigramModel:
        """Count the tokens in all rows, including duplicate rows."""
        batch_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
            _count_batch_tokens, "token string, count bigint"
        )
        counts = materialize(
            batch_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        total_tokens, vocabulary_size = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, total_tokens or 0, vocabulary_size)

    @property
    def smoothed_total(self) -> float:
        """Total count after adding `SMOOTHING_PSEUDOCOUNT` for each vocabulary entry and the unknown token."""
        return self.tokens + SMOOTHING_PSEUDOCOUNT * (self.vocabulary + 1)

    def score(
        self, docs: DataFrame, frequent_tokens: int = MAX_FREQUENT_TOKENS
    ) -> DataFrame:
        """Return one row per distinct `document` key, with `n_tokens`, `n_known` and the log10 `base_score`.

        Scores for up to `frequent_tokens` of the most frequent short tokens are broadcast and summed map-side.
        Only the remaining tokens are shuffled to join with their counts, which avoids skew from hot keys.
        """
        short_tokens = self.counts.filter(
            F.octet_length("token") <= _MAX_FREQUENT_TOKEN_LENGTH
        )
        frequent = short_tokens.filter(
            F.col("count") >= self._least_frequent_count(short_tokens, frequent_tokens)
        )
        rare_token = F.when(F.isnull("count"), F.col("token"))
        scores = frequent.select(
            "token", self._log_probability().alias("score")
        ).toArrow()
        score_fn = partial(
            _compute_partial_scores,
            frequent=docs.sparkSession.sparkContext.broadcast(scores),
        )
        texts = docs.select(
            document_key().alias("document"), text_or_empty().alias("text")
        )
        schema = StructType(
            [texts.schema["document"], *StructType.fromDDL(_PARTIAL_SCORE_FIELDS)]
        )
        partial_scores = materialize(
            texts.mapInArrow(score_fn, schema).select("document.*", *schema.names[1:])
        )
        frequent_scores = partial_scores.filter("token IS NULL").withColumn(
            "known", F.col("tokens")
        )
        rare_scores = partial_scores.filter("token IS NOT NULL").join(
            self.counts, "token", "left"
        )
        rare_scores = rare_scores.withColumns(
            {
                "score": F.col("tokens") * self._log_probability(),
                "known": F.expr("if(count > 0, tokens, 0)"),
            }
        )
        # Each copy of a row contributes one end token, so dividing by `ends` cancels out duplicates.
        return (
            frequent_scores.unionByName(rare_scores.drop("count"))
            .groupBy("doc_id", "text_hash")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("tokens", "known", "score", "ends")
                )
            )
            .selectExpr(
                "struct(doc_id, text_hash) AS document",
                "tokens div ends AS n_tokens",
                "known div ends AS n_known",
                "score / ends AS base_score",
            )
        )

    def _log_probability(self) -> Column:
        return F.log10(
            (F.coalesce("count", F.lit(0)) + SMOOTHING_PSEUDOCOUNT)
            / self.smoothed_total
        )

    def _least_frequent_count(self, counts: DataFrame, max_tokens: int) -> int:
        """Return the lowest observed count that selects at most `max_tokens` tokens when used as a threshold."""
        histogram = (
            counts.groupBy("count")
            .agg(F.count("*"))
            .orderBy(F.desc("count"))
            .take(max_tokens)
        )
        threshold = self.tokens + 1
        for count, num_tokens in histogram:
            max_tokens -= num_tokens
            if max_tokens < 0:
                break
            threshold = count
        return threshold


def _tokenize(texts: pa.Array) -> pa.Table:
    """Return one record per `token` occurrence, with the `row` index of its source text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = pa.table({"row": pc.list_parent_indices(words), "token": words.flatten()})
    end_tokens = pa.table(
        [np.arange(len(texts)), [END_TOKEN] * len(texts)], schema=tokens.schema
    )
    return pa.concat_tables(
        [tokens.filter(pc.not_equal(tokens["token"], "")), end_tokens]
    )


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _TEXT_BYTES_AT_ONCE):
        yield pa.record_batch(
            pc.value_counts(_tokenize(batch["text"])["token"]).flatten(),
            ["token", "count"],
        )


def _compute_partial_scores(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Aggregate each text into one scored row for frequent tokens (null `token`) and one row per other token."""
    for batch in split_text_batches(batches, _TEXT_BYTES_AT_ONCE):
        row_indices, tokens = _tokenize(batch["text"]).columns
        frequent_indices = pc.index_in(tokens, frequent.value["token"].combine_chunks())
        occurrences = {
            "row": row_indices,
            "token": pc.if_else(pc.is_null(frequent_indices), tokens, None),
            "ends": pc.equal(tokens, END_TOKEN).cast(pa.int64()),
            "score": frequent.value["score"].combine_chunks().take(frequent_indices),
        }
        grouped = pa.table(occurrences).group_by(["row", "token"], use_threads=False)
        sums = grouped.aggregate([([], "count_all"), ("ends", "sum"), ("score", "sum")])
        partial_scores = {
            "document": batch["document"].take(sums["row"]),
            "token": sums["token"],
            "tokens": sums["count_all"],
            "ends": sums["ends_sum"],
            "score": sums["score_sum"],
        }
        yield from pa.table(partial_scores).to_batches()
