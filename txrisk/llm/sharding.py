"""Deterministically shuffle rows into evenly sized shards.

Rows are numbered in id order, and a keyed Feistel network permutes the row numbers. Cycle walking (Black and
Rogaway, "Ciphers with Arbitrary Finite Domains", 2002) keeps the results below the row count. Shard and slot
are derived from the permuted number, and the inverse maps a slot back to its row without a lookup table.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from txrisk.functions.draws import SEED
from txrisk.llm.rows import nest_row, row_key, add_row_numbers, unnest_row


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers in ``[0, size)``."""

    size: int
    seed: int = SEED
    n_keys: int = 8

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._encrypt)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._decrypt)

    def _walk(
        self, indices: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk each value until it is back in range. The network's domain is at most four times ``size``."""
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie from 0 up to {self.size}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_idx in range(self.n_keys):
            left, right = right, left ^ self._scramble(right, round_idx)
        return left << self._half_bits | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_idx in reversed(range(self.n_keys)):
            left, right = right ^ self._scramble(left, round_idx), left
        return left << self._half_bits | right

    def _scramble(self, half_block: np.ndarray, round_idx: int) -> np.ndarray:
        mixed = half_block + int.from_bytes(
            hashlib.blake2b(f"{self.seed}:{round_idx}".encode(), digest_size=8).digest()
        )
        # Shifts and multipliers are taken from the SplitMix64 finaliser.
        mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
        mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
        return mixed >> (64 - self._half_bits)


def assign_shards(
    df: DataFrame, n_shards: int, *, id_col: str = "doc_id", seed: int = SEED
) -> DataFrame:
    """Add each row's ``position`` in the shuffled order, its ``shard`` and its consecutive ``slot`` in that shard.

    Shard sizes differ by at most one row. The result depends on the ids and the seed, not on the input
    partitioning. Every row gets a unique position: null ids are numbered last, ties on id are broken by row
    content, and duplicate rows are numbered consecutively. Other columns pass through, including null or very
    large values, unless they share a name with an output column. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    numbered_df, n_rows = add_row_numbers(
        nest_row(df, key=row_key(df, id_col)), ["key"]
    )
    permutation = FeistelPermutation(n_rows, seed)

    @arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    sharded_df = numbered_df.withColumn("position", permute("row_no")).withColumns(
        {
            "shard": expr(f"int(position % {n_shards})"),
            "slot": expr(f"position div {n_shards}"),
        }
    )
    return unnest_row(sharded_df, "position", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, with one ``shard=<number>`` partition per shard.

    Multiple tasks can write to a shard, each covering a range of slots, so sorting its files by name gives slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
