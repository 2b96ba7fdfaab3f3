"""Link near-duplicate 64-bit fingerprints using a byte-position inverted index and a count filter.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 bytes. Fingerprints are
indexed by (position, byte), and the exact distance is computed only for candidate pairs that share at
least that many posting lists.

A single posting list holds 1/256 of all fingerprints, too many to compare pairwise. The index is therefore
built per *bucket*: the fingerprints that match under a three-byte mask. The masks are chosen so that every
near-duplicate pair shares a bucket, where the masked bytes count as known matches. Oversized buckets, such as
those for a text with many near duplicates, are split with longer masks until all fit the size limit. This
introduces no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit

from txrisk.llm.arrays import slices_by_weight, spans_to_indices
from txrisk.operators.components import contract_to_stars
from txrisk.operators.joins import lookup_join
from txrisk.operators.wide import union_all
from txrisk.sources.scratch import stage

_N_BYTES = 8
_MASKED_BYTES = 3
_BUCKET_KEYS = ["mask", "masked"]
_BUCKET_ROW_BYTES = 48
_PAIRS_PER_BATCH = 1 << 18


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_cell: int = 1_024
) -> DataFrame:
    """Return (node, other) edges spanning each near-duplicate cluster of distinct BIGINT ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance``. Each task reduces its
    verified pairs to a spanning forest, so a dense cluster yields few edges.
    """
    if max_cell <= 1 << max_distance:
        raise ValueError("max_cell must exceed 2 ** max_distance")

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket_ids, masks, values in _iter_complete_buckets(batches):
            yield contract_to_stars(
                values[find_close_pairs(bucket_ids, masks, values, max_distance)]
            )

    members = _build_bounded_buckets(fingerprints, max_distance, max_cell)
    return (
        members.repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
        .mapInArrow(find_partition_edges, "node bigint, other bigint")
    )


def covering_masks(max_distance: int) -> list[int]:
    """Return signed, byte-aligned masks such that any ``max_distance`` byte positions are disjoint from some mask.

    Positions are split into few enough groups that, by the pigeonhole principle, one group must have enough
    matching bytes to fill a mask.
    """
    n_matching = _N_BYTES - max_distance
    n_masked = min(_MASKED_BYTES, n_matching)
    n_groups = max(1, (n_matching - 1) // max(1, n_masked - 1))
    position_sets = (
        positions
        for group in range(n_groups)
        for positions in combinations(range(group, 8, n_groups), n_masked)
    )
    return [
        int.from_bytes(
            [0xFF * (byte in positions) for byte in range(_N_BYTES)], signed=True
        )
        for positions in position_sets
    ]


def _build_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Return (mask, masked, fingerprint) rows for buckets of at most ``max_cell`` members.

    Splitting terminates because fingerprints are distinct: a bucket with ``f`` unmasked bits has at most
    ``2 ** f`` members.
    """
    members = _assign_buckets(
        fingerprints, lit(covering_masks(max_distance)).cast("array<bigint>")
    )
    bounded_dfs = []
    while True:
        oversized = stage(
            members.groupBy(*_BUCKET_KEYS)
            .agg(count("*").alias("size"))
            .filter(col("size") > max_cell)
        )
        n_oversized = oversized.count()
        if not n_oversized:
            return union_all([*bounded_dfs, members]).select(
                *_BUCKET_KEYS, "fingerprint"
            )
        joined = lookup_join(
            members,
            oversized,
            _BUCKET_KEYS,
            "fingerprint",
            n_oversized * _BUCKET_ROW_BYTES,
        )
        bounded_dfs.append(joined.filter("size IS NULL").drop("size"))
        members = stage(
            _assign_buckets(
                joined.filter("size IS NOT NULL"), _extend_masks(max_distance + 1)
            ).distinct()
        )


def _assign_buckets(members: DataFrame, masks: Column) -> DataFrame:
    exploded = members.select("fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))


def _extend_masks(n_parts: int) -> Column:
    """Return ``n_parts`` masks, each extending ``mask`` with a disjoint subset of its unmasked bits.

    A pair that differs in fewer than ``n_parts`` bits must match on at least one subset.
    """
    unmasked_bits = "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> (mask & bit) = 0)"
    bit_subset = f"filter({unmasked_bits}, (bit, place) -> place % {n_parts} = part)"
    return expr(
        f"transform(sequence(0, {n_parts - 1}), part -> aggregate({bit_subset}, mask, (bits, bit) -> bits | bit))"
    )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rebatch sorted rows into (bucket id, mask, fingerprint) arrays of complete buckets with a bounded pair count."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        pending = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        in_last_bucket = (pending[:2] == pending[:2, -1:]).all(axis=0)
        yield from _batch_by_pair_count(pending[:, ~in_last_bucket])
        pending = pending[:, in_last_bucket]
    yield from _batch_by_pair_count(pending)


def _batch_by_pair_count(
    members: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    starts = np.flatnonzero(
        np.r_[True, (members[:2, 1:] != members[:2, :-1]).any(axis=0)]
    )
    sizes = np.diff(starts, append=members.shape[1])
    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    for bucket_slice in slices_by_weight(sizes**2 // 2, _PAIRS_PER_BATCH):
        bucket_ids, indices = spans_to_indices(
            starts[bucket_slice], sizes[bucket_slice]
        )
        yield bucket_ids, members[0, indices], members[2, indices]


def find_close_pairs(
    bucket_ids: np.ndarray, masks: np.ndarray, values: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a (2, n) index array of all same-bucket pairs within Hamming distance ``max_distance``."""
    value_bytes = values.view(np.uint8).reshape(-1, _N_BYTES)
    is_masked = masks.view(np.uint8).reshape(-1, _N_BYTES) == 0xFF
    # Masked bytes are known to match. Leave at least one match to the posting lists so they generate every pair.
    is_prematched = is_masked & (is_masked.cumsum(axis=1) < _N_BYTES - max_distance)

    encoded_pairs = []
    for position in range(_N_BYTES):
        indices = np.flatnonzero(~is_prematched[:, position])
        left, right = _find_equal_key_pairs(
            bucket_ids[indices] << 8 | value_bytes[indices, position]
        )
        encoded_pairs.append(indices[left] * len(values) + indices[right])
    pairs, match_counts = np.unique(np.concatenate(encoded_pairs), return_counts=True)
    pairs = np.stack(np.divmod(pairs, len(values)))

    pairs = pairs[
        :, match_counts + is_prematched.sum(axis=1)[pairs[0]] >= _N_BYTES - max_distance
    ]
    return pairs[
        :,
        np.bitwise_count((values[pairs[0]] ^ values[pairs[1]]).view(np.uint64))
        <= max_distance,
    ]


def _find_equal_key_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the (left, right) indices of all pairs of equal keys, with left < right."""
    order = np.argsort(keys, kind="stable")
    next_indices = np.arange(1, len(keys) + 1)
    left, right = spans_to_indices(
        next_indices,
        np.searchsorted(keys[order], keys[order], side="right") - next_indices,
    )
    return order[left], order[right]
