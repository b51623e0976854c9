"""Test that sequence packing preserves every token and matches a chunk-by-chunk reference implementation."""

import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridcast.llm import jobs
from gridcast.llm.packing import plan_packing, tokenize_and_chunk, pack_chunks
from gridcast.llm.vocabularies import vocabulary_path
from tests.llm.odd_documents import documents
from tests.support import assert_same_rows


def reference_pack(lengths, capacity):
    """Return the chunk lengths per sequence, pairing large chunks greedily and packing the rest best-fit decreasing."""
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    sequences = []
    while large_lengths:
        sequences.append([large_lengths.pop(0)])
        candidates = [
            length for length in large_lengths if length + sequences[-1][0] <= capacity
        ]
        if candidates:
            large_lengths.remove(candidates[0])
            sequences[-1].append(candidates[0])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        candidates = [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]
        if candidates:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences


def get_contiguous_sequence_lengths(placements):
    """Return the chunk lengths per sequence from (sequence_id, offset, length) tuples, asserting contiguous offsets."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


def generate_reference_chunks(rows, capacity):
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(jobs.TRAINING_VOCABULARY))
    for doc_id, text, *_ in rows:
        token_ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([30, 31, 32]),
    st.dictionaries(st.integers(1, 30), st.integers(1, 9)),
)
def test_histogram_plan_matches_reference_packing(capacity, histogram):
    placements = [
        (
            run.first_sequence + n // run.per_sequence,
            run.first_offset + n % run.per_sequence * run[0],
            run[0],
        )
        for run in plan_packing(histogram, capacity)
        for n in range(run.pieces)
    ]
    assert get_contiguous_sequence_lengths(placements) == reference_pack(
        list(Counter(histogram).elements()), capacity
    )


def test_plan_size_stays_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    runs = plan_packing(histogram, 4096)
    assert len(runs) < 50_000 and sum(run.pieces for run in runs) == sum(
        histogram.values()
    )


def test_handles_empty_input_and_rejects_chunks_that_cannot_fit(spark):
    assert jobs.build_packing_manifest(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="2 piece"):
        pack_chunks(
            spark.range(12).selectExpr("id AS doc_id", "0 AS piece", "id AS length"), 10
        )


def test_job_matches_reference_on_realistic_documents(spark, larger_dir, sample_texts):
    rows = jobs.packed_documents(spark, larger_dir).collect()
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in generate_reference_chunks(
            sample_texts.items(), 4096
        )
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    sequence_sizes = list(
        map(
            sum,
            get_contiguous_sequence_lengths(
                (row.sequence_id, row.offset, row.length) for row in rows
            ),
        )
    )
    assert (
        max(sequence_sizes) <= 4096
        and len(sequence_sizes) <= 1.01 * sum(sequence_sizes) / 4096 + 1
    )
