"""A log-frequency Bloom filter: approximate counts of 64-bit keys using about ten bits per key and level.

A count c is quantized to level 1 + floor(log2(c)), and the key is inserted once for each level up to that one.
A lookup probes successive levels until the first miss, so it may overestimate a level but never underestimates
it. See Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007).

The filter is a table of shards, range-partitioned by key. Each shard is sized for its entries, so the false
positive rate stays constant as the corpus grows. All bits of an entry are in one 64-bit word, so a probe takes
a single memory read.

The upper 32 bits of a key select its shard, and only the lower 32 bits, the tag, are shuffled. Keys whose tags
collide within a shard share a count. With 500,000 keys per shard this affects about one key in 8,000, well
below the filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.scratch import materialize

# Together these keep the false positive rate per probe below 2%.
BITS_PER_ENTRY = 10
BITS_SET_PER_ENTRY = 5

SHARD_PAYLOAD_SCHEMA = "shard bigint, tags binary, counts binary"
TAG_DTYPE = np.dtype(np.uint32)

_MAX_LEVEL = 63
_SHARDS_PER_BROADCAST = 32


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, so each input bit affects all output bits."""
    keys = (keys ^ keys >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> 27) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> 31


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range, or 0 for level 0."""
    return np.append(0.0, (3 * 2.0 ** np.arange(_MAX_LEVEL) - 1) / 2)[levels]


def pack_shard_payloads(
    shard_count: int, keys: np.ndarray, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Serialize the tags of sorted keys, and any parallel arrays, into one row of binary columns per shard."""
    shards, starts = np.unique(_get_shard_ids(keys, shard_count), return_index=True)
    columns = {"tags": keys.astype(TAG_DTYPE), **extra_columns}
    packed = {
        name: [part.tobytes() for part in np.split(values, starts[1:])]
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shards, **packed})


def unpack_payloads(
    column: Iterable[pa.BinaryScalar], kind: np.dtype | type
) -> np.ndarray:
    """Deserialize a column of binary payloads into a single array of dtype `kind`."""
    return np.frombuffer(b"".join(value.as_buffer() for value in column), dtype=kind)


def probe(tags: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Look up the level of each tag in a single shard's bit array, `words`."""
    return _probe_shards(
        tags, np.zeros(len(tags), dtype=int), words, np.array([0, len(words)])
    )


@dataclass(frozen=True)
class CountFilter:
    """A filter materialized as rows of `shard`, `size` (in 64-bit words) and `words`. Empty shards have no row."""

    shards: DataFrame
    shard_count: int
    size_bytes: int

    @classmethod
    def build(cls, tallies: DataFrame, shard_count: int) -> CountFilter:
        """Build each shard from the exact sums of the 32-bit partial counts packed by `pack_shard_payloads`."""
        shards_df = tallies.groupBy("shard").applyInArrow(
            _build_shard, "shard bigint, size bigint, words binary"
        )
        shards = materialize(shards_df)
        return cls(shards, shard_count, 8 * (shards.agg(F.sum("size")).first()[0] or 0))

    def broadcast(self) -> Callable[[np.ndarray], np.ndarray]:
        """Broadcast the filter and return a function that looks up the levels of sorted keys in any task.

        Check `size_bytes` before calling. Shards are fetched and broadcast in small groups, so the Python
        driver process never holds them all at once.
        """
        sc = self.shards.sparkSession.sparkContext
        shard_count = self.shard_count
        broadcasts = {}
        sorted_shards = self.shards.orderBy("shard").toLocalIterator()
        for first_shard, rows in groupby(
            sorted_shards, lambda row: row.shard - row.shard % _SHARDS_PER_BROADCAST
        ):
            sizes = np.zeros(_SHARDS_PER_BROADCAST + 1, dtype=np.int64)
            words = bytearray()
            for row in rows:
                sizes[row.shard - first_shard + 1] = row.size
                words += row.words
            broadcasts[first_shard] = sc.broadcast(
                (np.frombuffer(words, dtype=np.uint64), np.cumsum(sizes))
            )

        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            shard = _get_shard_ids(keys, shard_count)
            levels = np.zeros(len(keys), dtype=np.uint8)
            for first_shard, group in broadcasts.items():
                span = slice(
                    *np.searchsorted(
                        shard, [first_shard, first_shard + _SHARDS_PER_BROADCAST]
                    )
                )
                levels[span] = _probe_shards(
                    keys[span].astype(TAG_DTYPE),
                    shard[span] - first_shard,
                    *group.value,
                )
            return levels

        return lookup_levels


def _build_shard(tallies: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one shard, merging partial counts batch by batch because every task emits one for a frequent key."""
    tags = np.empty(0, dtype=TAG_DTYPE)
    counts = np.empty(0)
    for batch in tallies:
        tags, inverse = np.unique(
            np.append(tags, unpack_payloads(batch["tags"], TAG_DTYPE)),
            return_inverse=True,
        )
        counts = np.bincount(
            inverse, np.append(counts, unpack_payloads(batch["counts"], np.uint32))
        )
    levels = np.frexp(counts)[1]
    words = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, dtype=np.uint64)
    for level in range(1, levels.max() + 1):
        np.bitwise_or.at(
            words,
            *_get_word_indices_and_masks(tags[levels >= level], level, len(words)),
        )
    yield pa.record_batch(
        {"shard": batch["shard"][:1], "size": [len(words)], "words": [words.tobytes()]}
    )


def _probe_shards(
    tags: np.ndarray, shard: np.ndarray, words: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Look up tag levels in multiple shards that are concatenated in `words` and delimited by `offsets`."""
    starts = offsets[shard]
    sizes = np.diff(offsets)[shard]
    levels = np.zeros(len(tags), dtype=np.uint8)
    active = np.flatnonzero(sizes)
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _get_word_indices_and_masks(
            tags[active], level, sizes[active]
        )
        active = active[words[starts[active] + word_indices] & masks == masks]
        if not len(active):
            break
        levels[active] = level
    return levels


def _get_shard_ids(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Range-partition keys into shards, so sorted keys produce sorted shard ids."""
    return (keys >> 32).view(np.int64) * shard_count >> 32


def _get_word_indices_and_masks(
    tags: np.ndarray, level: int, sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tag's word index within its shard and its bitmask for the given level."""
    hashes = mix64(tags.astype(np.uint64) | np.uint64(level << 32))
    masks = np.zeros_like(hashes)
    for index in range(BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << (hashes >> 6 * index & 63)
    return (hashes >> 32).view(np.int64) * sizes >> 32, masks
