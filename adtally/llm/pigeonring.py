"""Hamming distance similarity search over 64-bit fingerprints using the pigeonring principle.

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a
start position from which every chain of l consecutive segments has at most l * d / m differing bits
(Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).

A prefix of that chain defines the bucket keys: the thresholds allow only a few combinations of differing
segments, and in each the other segments must match. Within a bucket, the rest of the chain prunes
candidates before the full Hamming check. No matches are missed, but only a spanning forest is emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.graphs import merge_roots
from adtally.operators.joins import join_lookup
from adtally.sources.scratch import ScratchDir

ENTRY_SCHEMA = "start int, mask bigint, fingerprint bigint"
BUCKET_KEY = ["start", "mask", "key"]

# Sample one in this many fingerprints to estimate bucket sizes. Estimation error affects runtime, not correctness.
SIZE_SAMPLE = 32


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@dataclass(frozen=True)
class Ring:
    """Segment layout for a Hamming distance threshold. Distance 4 gives 7 segments and 35 keys of about 27 bits."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= 61:
            raise ValueError("max_distance must be from 0 to 61")

    @property
    def size(self) -> int:
        return self.max_distance + 3

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.size

    def segments(self, start: int, fixed_mask: int = 0) -> list[int]:
        """Split the bits outside ``fixed_mask`` into segment masks, in ring order from ``start``."""
        free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
        masks = [
            sum(1 << int(bit) for bit in segment)
            for segment in np.array_split(free_bits, self.size)
        ]
        return masks[start:] + masks[:start]

    def key_masks(self, fixed_mask: int = 0) -> Iterator[tuple[int, int]]:
        """Yield (start, mask) pairs such that similar fingerprints matching on ``fixed_mask`` match on at least one mask."""
        length = self.size - 2
        for differing in combinations(range(length), self.budget(length)):
            if all(
                num_differing <= self.budget(position + 1)
                for num_differing, position in enumerate(differing, 1)
            ):
                for start in range(self.size):
                    chain = self.segments(start, fixed_mask)[:length]
                    yield start, fixed_mask | _to_signed_int64(
                        sum(mask for i, mask in enumerate(chain) if i not in differing)
                    )

    def chain_masks(self) -> np.ndarray:
        """Return the bitmask of every chain, indexed by ``[length - 1, start]``."""
        return np.array(
            [list(accumulate(self.segments(start))) for start in range(self.size)],
            np.uint64,
        ).T


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (start, mask, key, fingerprint) rows so that no bucket is split across batches."""
    pending = np.empty((0, 4), np.int64)
    for batch in batches:
        entries = np.concatenate(
            [pending, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        in_last_bucket = (entries[:, :3] == entries[-1:, :3]).all(axis=1)
        yield entries[~in_last_bucket]
        pending = entries[in_last_bucket]
    yield pending


def _find_spanning_edges(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest that connects the similar fingerprints in each bucket."""
    chain_masks = ring.chain_masks()
    for entries in _iter_complete_buckets(batches):
        starts = entries[:, 0]
        fingerprints = entries[:, 3].copy()
        has_next_in_bucket = np.append(
            (entries[1:, :3] == entries[:-1, :3]).all(axis=1), False
        )
        roots = np.arange(len(entries))
        left_indices = np.flatnonzero(has_next_in_bucket)
        for offset in count(1):
            if not len(left_indices):
                break
            candidates = left_indices[
                roots[left_indices] != roots[left_indices + offset]
            ]
            diff_bits = (
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            ).view(np.uint64)
            for length in range(2, ring.size):
                within_budget = np.bitwise_count(
                    diff_bits & chain_masks[length - 1, starts[candidates]]
                ) <= ring.budget(length)
                candidates = candidates[within_budget]
                diff_bits = diff_bits[within_budget]
            matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
            roots = merge_roots(roots, matches, matches + offset)
            left_indices = left_indices[has_next_in_bucket[left_indices + offset]]
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )


def _subdivide_buckets(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend bucket keys by applying the ring to the bits outside each bucket's current mask."""
    for batch in batches:
        masks = batch["mask"].to_numpy()
        for fixed_mask in np.unique(masks).tolist():
            entries = batch.filter(masks == fixed_mask)
            for mask in {mask for _, mask in ring.key_masks(fixed_mask)}:
                yield entries.set_column(
                    1, "mask", pa.array(np.full(len(entries), mask, np.int64))
                )


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchDir,
    max_bucket: int = 8192,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct values in column ``fingerprint``. Buckets larger than roughly
    ``max_bucket``, such as those from large near-duplicate clusters, are split repeatedly until small enough.
    """
    ring = Ring(max_distance)
    key_masks = F.array(
        *(
            F.struct(
                F.lit(start).alias("start"), F.lit(mask).cast("bigint").alias("mask")
            )
            for start, mask in ring.key_masks()
        )
    )
    entries = (
        fingerprints.select("fingerprint")
        .hint("rebalance")
        .select(F.inline(key_masks), "fingerprint")
    )
    is_sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(SIZE_SAMPLE)) == 0
    is_splittable = 64 - F.bit_count("mask") >= max(ring.size, max_bucket.bit_length())
    completed_entries = []
    while True:
        entries = entries.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sample_counts = (
            entries.filter(is_sampled & is_splittable).groupBy(*BUCKET_KEY).count()
        )
        skewed_keys = scratch.save(
            sample_counts.filter(F.col("count") * SIZE_SAMPLE > max_bucket).select(
                *BUCKET_KEY
            )
        )
        if skewed_keys.isEmpty():
            break
        completed_entries.append(
            join_lookup(
                entries, skewed_keys, BUCKET_KEY, "left_anti", salt_by=["fingerprint"]
            )
        )
        skewed_entries = join_lookup(
            entries, skewed_keys, BUCKET_KEY, "left_semi", salt_by=["fingerprint"]
        ).drop("key")
        entries = scratch.save(
            skewed_entries.mapInArrow(partial(_subdivide_buckets, ring), ENTRY_SCHEMA)
        )
    buckets = reduce(DataFrame.unionByName, completed_entries, entries).select(
        *BUCKET_KEY, "fingerprint"
    )
    # Use a total ordering so that a retried task emits exactly the same edges.
    sorted_buckets = buckets.repartition(*BUCKET_KEY).sortWithinPartitions(
        "key", "mask", "start", "fingerprint"
    )
    return sorted_buckets.mapInArrow(
        partial(_find_spanning_edges, ring), "a bigint, b bigint"
    )
