"""SimHash near-duplicate detection using an inverted index on fingerprint bytes.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index maps
each (position, byte) to a posting list of fingerprints. Only pairs that co-occur in at least that many posting
lists become candidates for the exact Hamming distance check.

A flat index would have just 2,048 posting lists, each holding 1/256 of the corpus. The index is therefore
sharded by the first few bytes that a pair shares, and each shard indexes the remaining positions. Fingerprints
are deduplicated before indexing, oversized shards are split into tiles, and each tile emits a spanning forest
instead of all matching pairs. None of these optimizations changes the connected components.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import apply_udf_with_setup, split_batch_by_cost
from gridcast.llm.columns import document_key, text_or_empty
from gridcast.llm.components import connected_components
from gridcast.operators.joins import lookup_join_aggregated
from gridcast.operators.sizing import get_shuffle_partitions
from gridcast.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BLOCK_SIZE = 1024

_FINGERPRINT_BYTES = 8
_MAX_PAIRS_PER_BATCH = 1_000_000


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a bigint, by bitwise majority vote over XXH64 hashes of word shingles.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words forms a single shingle. Null
    texts and texts without words hash to 0.
    """

    def compute_fingerprint(text_bytes: bytes) -> int:
        words = text_bytes.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()

    return apply_udf_with_setup(
        lambda: compute_fingerprint, "bigint", text_or_empty(text).cast("binary")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the component's minimum id) for each row of `docs`.

    Null and empty texts have fingerprint 0 and are matched like any other text. Texts are never truncated.
    Duplicate rows are preserved. Rows with a null id are still linked, but a component with only null ids has
    a null `component_id`. Other columns are ignored, and empty input produces empty output.
    """
    members = _assign_components(docs, F.col("doc_id"), shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(F.min("member").alias("component_id"))
    joined = lookup_join_aggregated(members, component_ids, ["root"])
    return joined.select(F.col("member").alias("doc_id"), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each `group_near_duplicates` component.

    The row with the smallest id is kept (nulls last), with ties broken by text hash. Rows with the same id
    and text are treated as the same document, and any one of them may be kept.
    """
    members = _assign_components(docs, document_key(), shingle_words, max_distance)
    min_member = F.min(F.struct(F.isnull("member.doc_id"), "member"))["member"]
    representatives = members.groupBy("root").agg(min_member.alias("member"))
    # The join key types must match exactly, or the join shuffles the texts a second time.
    join_key = document_key().cast(representatives.schema["member"].dataType)
    unique_docs = docs.select(
        join_key.alias("member"), F.struct("*").alias("row")
    ).dropDuplicates(["member"])
    return unique_docs.join(representatives, "member", "left_semi").select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    key_bytes: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance` bits.

    `key_bytes` and `block_size` control sharding and tiling, and do not affect the components. By default the
    shard key is two bytes, or longer if needed for a shard of unrelated fingerprints to fit in half a block.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"A shared byte is guaranteed only up to a distance of {_FINGERPRINT_BYTES - 1} bits"
        )
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    if key_bytes is None:
        key_bytes = max(
            2, math.ceil(math.log(1 + 2 * distinct.count() / block_size, 256))
        )
    key_bytes = min(key_bytes, _FINGERPRINT_BYTES - max_distance - 1)

    # At most `max_distance` bytes differ, so the first `key_bytes` matching positions must be in this range.
    key_positions = combinations(range(max_distance + key_bytes), key_bytes)
    masks = F.lit(
        [
            sum(0xFF << 8 * position for position in positions)
            for positions in key_positions
        ]
    )
    # Repartition before exploding: a file holds millions of fingerprints, too many postings for one task.
    repartitioned = distinct.repartition(
        get_shuffle_partitions(distinct), "fingerprint"
    )
    postings = repartitioned.select(
        "fingerprint", F.explode(masks.cast("array<bigint>")).alias("mask")
    )
    tiles = _build_tiles(
        postings.withColumn("key", F.expr("fingerprint & mask")), block_size
    )
    search_fn = partial(_search_tiles, key_bytes=key_bytes, max_distance=max_distance)
    return tiles.select("mask", "fingerprints").mapInArrow(
        search_fn, "a bigint, b bigint"
    )


def _assign_components(
    docs: DataFrame, member_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `member` key, its `fingerprint`, and the `root` fingerprint of its component."""
    hashed = docs.select(
        member_key.alias("member"), simhash("text", shingle_words).alias("fingerprint")
    )
    hashed = materialize(hashed)
    roots = connected_components(link_fingerprints(hashed, max_distance))
    with_roots = hashed.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))


def _build_tiles(postings: DataFrame, block_size: int) -> DataFrame:
    """Collect each shard's fingerprints. Oversized shards are hashed into blocks, one tile per block pair.

    Tiles are sorted so that a retried task emits the same spanning forest, consistent with earlier output.
    """
    sizes = postings.groupBy("mask", "key").count().filter(F.col("count") > block_size)
    oversized = materialize(
        sizes.select("mask", "key", F.ceil(F.col("count") / block_size).alias("blocks"))
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    return (
        postings.join(oversized, ["mask", "key"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .groupBy(
            "mask", "key", F.least(block_id, "other"), F.greatest(block_id, "other")
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("fingerprints"))
        .filter(F.size("fingerprints") > 1)
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], key_bytes: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Generate and verify candidate pairs for batches of tiles, and yield their spanning forest edges."""
    for batch in batches:
        sizes = batch["fingerprints"].value_lengths().to_numpy().astype(np.int64)
        for tiles in split_batch_by_cost(
            batch, sizes * (sizes - 1) // 2, _MAX_PAIRS_PER_BATCH
        ):
            values = tiles["fingerprints"].flatten().to_numpy()
            tile_ids = np.repeat(
                np.arange(len(tiles)), tiles["fingerprints"].value_lengths()
            )
            pairs, shared = _count_shared_bytes(
                values, tile_ids, tiles["mask"].to_numpy()[tile_ids]
            )
            left, right = np.divmod(
                pairs[key_bytes + shared >= _FINGERPRINT_BYTES - max_distance],
                len(values),
            )
            is_match = (
                np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                <= max_distance
            )
            roots = values[
                _find_component_roots(left[is_match], right[is_match], len(values))
            ]
            yield pa.record_batch(
                {"a": values[roots != values], "b": roots[roots != values]}
            )


def _count_shared_bytes(
    values: np.ndarray, tile_ids: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Index the byte positions after each tile's key, and count the posting lists each index pair shares."""
    encoded_pairs = []
    for position in range(_FINGERPRINT_BYTES):
        indices = np.flatnonzero(masks >> 8 * position == 0)
        posting_keys = tile_ids[indices] << 8 | values[indices] >> 8 * position & 0xFF
        order = np.argsort(posting_keys, kind="stable")
        indices, posting_keys, offsets = (
            indices[order],
            posting_keys[order],
            np.arange(len(indices)),
        )
        num_after = (
            np.searchsorted(posting_keys, posting_keys, side="right") - offsets - 1
        )
        left = np.repeat(offsets, num_after)
        right = (
            left
            + 1
            + np.arange(len(left))
            - np.repeat(np.cumsum(num_after) - num_after, num_after)
        )
        encoded_pairs.append(indices[left] * len(values) + indices[right])
    return np.unique(np.concatenate(encoded_pairs), return_counts=True)


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum index in each node's connected component, using vectorized union-find."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
