"""Pack tokenized documents into fixed-capacity sequences with little padding.

Chunks longer than a third of the capacity are paired greedily, at most two per sequence. The smaller chunks
are then packed using best-fit decreasing. Both steps depend only on chunk lengths, so they run on the length
histogram, whose size is bounded by the capacity. Spark ranks the chunks within each length and joins them to
the packing plan. The result is the same as packing the whole corpus on a single machine.
"""

import struct
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import apply_udf_with_setup
from gridcast.llm.columns import text_or_empty
from gridcast.llm.vocabularies import (
    BytePairTokenizer,
    BoundedCache,
    broadcast_vocabulary,
)
from gridcast.operators.ordered import OrderedGroups
from gridcast.scratch import materialize
from gridcast.sources.literals import create_literal_df

ID_BYTES = 4


class Run(NamedTuple):
    """Equal-length chunks with consecutive ranks, placed at the same offsets in consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_chunk(
    docs: DataFrame, vocabulary_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of `capacity` tokens plus any remainder.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian 32-bit integers); other columns are
    ignored. Null and empty texts produce only `end_id`. Rows with null or duplicate IDs are chunked normally.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)
    chunk_bytes = capacity * ID_BYTES

    def setup() -> Callable[[str], list[bytes]]:
        tokenizer = BytePairTokenizer(vocabulary.value)
        token_id_cache = BoundedCache(
            lambda pre_token: _ids_to_bytes(tokenizer.merge(pre_token))
        )

        def chunk_text(text: str) -> list[bytes]:
            ids = b"".join(
                map(token_id_cache.__getitem__, tokenizer.pre_tokens(text))
            ) + _ids_to_bytes([end_id])
            return [
                ids[start : start + chunk_bytes]
                for start in range(0, len(ids), chunk_bytes)
            ]

        return chunk_text

    chunks = apply_udf_with_setup(setup, "array<binary>", text_or_empty())
    return docs.select("doc_id", F.posexplode(chunks).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        F.expr(f"length(ids) div {ID_BYTES}").alias("length"),
        "ids",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk.

    `chunks` must have `doc_id`, `piece` and a `length` between 1 and `capacity`. Offsets are contiguous from
    0. Equal-length chunks are placed in order of `doc_id` (nulls first) and `piece`, and each duplicate row
    gets its own position. Other columns are carried through the shuffle, so drop `ids` if only the positions
    are needed. Existing `sequence_id` and `offset` columns are overwritten. Empty input returns an empty
    DataFrame.
    """
    tiebreaker = F.xxhash64(F.struct("*").cast("string")).alias("tie")
    materialized = materialize(
        chunks.select(
            "length", "doc_id", "piece", tiebreaker, F.struct("*").alias("row")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} piece(s) have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{name} bigint" for name in Run._fields)
    runs = create_literal_df(
        chunks.sparkSession, plan_packing(histogram, capacity), schema
    )

    by_length = OrderedGroups.of(materialized, ["length"], ["doc_id", "piece", "tie"])
    ranked = by_length.with_columns({"rank": F.lit(1)}).with_sums("rank").rows
    packed_chunks = (
        ranked.join(F.broadcast(runs), "length")
        .withColumn("place", F.expr("rank_so_far - 1 - first_rank"))
        .filter("place >= 0 AND place < pieces")
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.expr("first_sequence + place div per_sequence"))
        .withField("offset", F.expr("first_offset + place % per_sequence * length"))
    )
    return packed_chunks.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: `sequence_id`, `ids`, `doc_ids` and `offsets`.

    The input must still have its `ids` column. The offsets mark the boundaries where attention should reset.
    The number of chunks collected per sequence is bounded by the capacity.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Build a packing plan from a histogram of chunk lengths.

    Sequences with the same layout are handled as one block. Each length adds at most three blocks, and a
    block holds fewer than sqrt(2 * capacity) lengths, so the number of runs does not grow with the corpus.
    """
    remaining = Counter(histogram)
    runs = []
    next_sequence_id = 0
    blocks: list[tuple[int, int, int]] = (
        []
    )  # Sorted (free space, first sequence ID, sequence count) tuples

    def add_run(
        length: int,
        free_space: int,
        first_sequence: int,
        sequence_count: int,
        per_sequence: int,
    ) -> int:
        first_rank = histogram[length] - remaining[length]
        chunk_count = sequence_count * per_sequence
        runs.append(
            Run(
                length,
                first_rank,
                chunk_count,
                first_sequence,
                per_sequence,
                capacity - free_space,
            )
        )
        remaining[length] -= chunk_count
        return free_space - per_sequence * length

    large_lengths = sorted(length for length in remaining if 3 * length > capacity)
    for length in reversed(large_lengths):
        candidates = large_lengths[
            : bisect_left(large_lengths, min(length, capacity - length) + 1)
        ]
        while remaining[length]:
            pair = [length, candidates.pop()] if candidates else [length]
            sequence_count, free_space = (
                min(
                    remaining[chunk_length] // pair.count(chunk_length)
                    for chunk_length in pair
                ),
                capacity,
            )
            if sequence_count:
                for chunk_length in pair:
                    free_space = add_run(
                        chunk_length, free_space, next_sequence_id, sequence_count, 1
                    )
                insort(blocks, (free_space, next_sequence_id, sequence_count))
                next_sequence_id += sequence_count

    for length in sorted(+remaining, reverse=True):
        while remaining[length]:
            best_fit_index = bisect_left(blocks, (length,))
            if best_fit_index == len(blocks):
                needed_count = -(-remaining[length] // (capacity // length))
                blocks.append((capacity, next_sequence_id, needed_count))
                next_sequence_id += needed_count
            free_space, first_sequence, sequence_count = blocks.pop(best_fit_index)
            per_sequence = min(free_space // length, remaining[length])
            used_count = min(sequence_count, remaining[length] // per_sequence)
            insort(
                blocks,
                (
                    add_run(
                        length, free_space, first_sequence, used_count, per_sequence
                    ),
                    first_sequence,
                    used_count,
                ),
            )
            if used_count < sequence_count:
                insort(
                    blocks,
                    (
                        free_space,
                        first_sequence + used_count,
                        sequence_count - used_count,
                    ),
                )
    return runs


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
