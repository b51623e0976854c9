"""Test that SimHash near-duplicate clusters match a brute-force pairwise comparison of fingerprints."""

import random
import re

import pytest
import xxhash

from gridcast.llm import jobs
from gridcast.llm.simhash import group_near_duplicates, link_fingerprints
from gridcast.sources.literals import create_literal_df
from tests.llm.odd_documents import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

ROWS = [
    *EDGE_CASE_ROWS,
    (50, generate_text(2, 30_000).upper() + " and more", "en", "src1", 0),
    (None, generate_text(7), None, None, None),
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        (2 * bits.count("1") > len(bits)) << 63 - position
        for position, bits in enumerate(zip(*hashes))
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def cluster_by_hamming_distance(fingerprints, max_distance):
    fingerprints = set(fingerprints)
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def generate_expected_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    clusters = cluster_by_hamming_distance(
        [fingerprint for _, fingerprint in doc_fingerprints], 4
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in clusters[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize(
    ("distance", "key_bytes", "block_size"),
    [(4, None, 1024), (4, 3, 8), (4, 0, 100), (1, 2, 16), (7, None, 300)],
)
def test_clusters_match_brute_force_regardless_of_index_partitioning(
    spark, distance, key_bytes, block_size
):
    rng = random.Random(6)

    def flip_random_bits(value, num_flips):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))

    fingerprints = [flip_random_bits(2**64 - 1, rng.randrange(7)) for _ in range(200)]
    for num_flips in range(10):
        for _ in range(20):
            fingerprints += [
                value := rng.getrandbits(64),
                flip_random_bits(value, num_flips),
            ]
    fingerprints = [value - 2**63 for value in fingerprints]
    df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = link_fingerprints(df, distance, key_bytes, block_size).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, distance)
    assert all(root < value for value, root in edges)


def test_clusters_match_reference_on_edge_cases(spark):
    actual = group_near_duplicates(
        documents(spark, ROWS, "fingerprint", "member", "root")
    ).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, cluster_id)
            for doc_id, fingerprint, cluster_id in actual
        ],
        generate_expected_clusters(ROWS),
    )


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="up to a distance of 7"):
        link_fingerprints(spark.range(1).toDF("fingerprint"), 8)


def test_job_matches_reference_on_realistic_documents(spark, larger_dir, sample_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in generate_expected_clusters(
            sample_texts.items()
        )
    ]
    assert any(doc_id != cluster_id for doc_id, _, cluster_id in expected)
    assert_same_rows(jobs.near_duplicate_groups(spark, larger_dir).collect(), expected)
