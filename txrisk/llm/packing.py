"""Pack document chunks into training sequences using best-fit-decreasing vector bin packing.

A sequence is a bin with three capacities: tokens, documents and attention cost, which is the sum of its
chunks' squared lengths when attention is restricted to each document. Chunks are placed longest first. Among
the bins with enough capacity in all three dimensions, one is chosen by weighted residual norm or dot product
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    crc32,
    greatest,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from txrisk.llm.rows import nest_row, quoted_col, row_key, add_row_numbers, unnest_row
from txrisk.operators.joins import salted_join
from txrisk.sources.scratch import stage

PACKING_RULES = ("norm", "dot")


@dataclass(frozen=True)
class PackingSettings:
    """Per-sequence capacities and the rule for choosing among feasible bins.

    Rule 'norm' minimizes the weighted norm of the residual capacity after placement, and 'dot' minimizes the
    weighted dot product of that residual with the chunk's demand. Each dimension is normalized by its
    capacity, and tokens have weight 1. ``max_attention`` defaults to the cost of one full-length chunk.
    """

    max_tokens: int = 1_024
    max_documents: int = 128
    max_attention: int | None = None
    rule: str = "norm"
    document_weight: float = 1e-4
    attention_weight: float = 1e-4

    def __post_init__(self):
        if self.rule not in PACKING_RULES or min(self.capacity) < 1:
            raise ValueError(
                f"capacities must be positive, and the rule one of {PACKING_RULES}"
            )

    @property
    def capacity(self) -> np.ndarray:
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention])


def pack_best_fit(
    lengths: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's bin index and token offset within that bin. ``lengths`` must be in descending order."""
    capacity = settings.capacity
    weights = (
        np.array([1.0, settings.document_weight, settings.attention_weight])
        / capacity.astype(float) ** 2
    )
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)[:, :, None]
    free_capacity = np.repeat(capacity[:, None], len(lengths), axis=1)
    bins = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)

    n_bins = n_full = int((lengths >= settings.max_tokens).sum())
    for chunk_idx, demand in enumerate(demands[n_full:], n_full):
        candidates = n_full + np.flatnonzero(
            free_capacity[0, n_full:n_bins] >= demand[0]
        )
        residual = free_capacity.take(candidates, axis=1) - demand
        feasible = np.flatnonzero(residual.min(axis=0) >= 0)
        if len(feasible):
            scores = weights @ np.multiply(
                residual, residual if settings.rule == "norm" else demand, dtype=float
            )
            bin_idx = candidates[feasible[scores[feasible].argmin()]]
        else:
            bin_idx, n_bins = n_bins, n_bins + 1
        bins[chunk_idx], offsets[chunk_idx] = (
            bin_idx,
            settings.max_tokens - free_capacity[0, bin_idx],
        )
        free_capacity[:, bin_idx] -= demand[:, 0]
    return bins, offsets


def pack_pieces(
    chunks: DataFrame,
    settings: PackingSettings = PackingSettings(),
    *,
    id_col: str = "doc_id",
    length_col: str = "length",
    pieces_per_pool: int = 32_768,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its token ``offset`` in that sequence, with no gaps between chunks.

    Chunks are ranked by length and assigned round-robin to pools of at most ``pieces_per_pool``, which are
    packed independently. All pools therefore have the same length distribution, and their size stays bounded
    regardless of data volume or duplicates. Pass only the columns you need, as every column is shuffled twice.

    Every row is packed, including duplicates. Ties are broken by id, then content, so results do not depend on
    partitioning. Null or negative lengths are treated as 0, and a chunk that alone exceeds a capacity gets its own
    sequence. Input columns that share a name with an output column are replaced. Empty input gives an empty result.
    """
    length = greatest(quoted_col(length_col).cast("bigint"), lit(0))
    ranked, n_chunks = add_row_numbers(
        nest_row(chunks, length=length, key=row_key(chunks, id_col)), ["length", "key"]
    )
    n_pools = max(1, math.ceil(n_chunks / pieces_per_pool))
    pools = ranked.select(
        "row", "length", "row_no", (col("row_no") % n_pools).alias("pool")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("row_no", "descending")])
        bins, offsets = pack_best_fit(pool["length"].to_numpy(), settings)
        sequence_ids = bins * n_pools + pool["pool"].to_numpy()
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = StructType(
        [pools.schema["row"], *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    # An explicit partition count stops AQE from coalescing pools, which are small but compute-heavy.
    n_tasks = min(
        4 * n_pools,
        max(
            n_pools // 16,
            int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
    )
    packed = (
        pools.repartition(n_tasks, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return unnest_row(packed, "sequence_id", "offset")


def plan_sequences(
    chunks: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Build a packing plan from the output of ``tokenize_documents``.

    Token ids are replaced by the checksum ``ids_crc32`` to avoid shuffling them.
    """
    metadata = chunks.select(
        "doc_id", "piece", "start", "length", crc32("token_ids").alias("ids_crc32")
    )
    return pack_pieces(stage(metadata), settings)


def build_sequences(chunks: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the planned sequences as (sequence_id, token_ids, doc_ids, lengths), in chunk order without padding."""
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    token_ids = (
        chunks.withColumn("ids_crc32", crc32("token_ids"))
        .select(join_key, "token_ids")
        .dropDuplicates(["key"])
    )
    joined = salted_join(
        plan.select(join_key, "sequence_id", "offset"),
        token_ids,
        ["key"],
        scatter_by="sequence_id",
    )
    sorted_chunks = array_sort(
        collect_list(struct("offset", "key.doc_id", "key.length", "token_ids"))
    )
    return (
        joined.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "token_ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
