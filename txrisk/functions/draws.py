"""Deterministic pseudorandom values, generated by hashing a purpose string, a seed and a row key.

Unlike ``rand``, the values do not depend on partitioning or row order, and they stay the same
when a task is retried after executor loss.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

SEED = 42

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def random_key_sql(purpose: str, seed: int, key: str = "transaction_id") -> str:
    """Return SQL for a pseudorandom BIGINT. The hash is a bijection on 64-bit keys, so distinct keys never collide."""
    return f"xxhash64('{purpose}', {seed}L, bigint({key}))"


def random_key(purpose: str, seed: int, key: str = "transaction_id") -> Column:
    return expr(random_key_sql(purpose, seed, key))


def uniform_sql(purpose: str, seed: int, key: str) -> str:
    """Return SQL for a uniform pseudorandom double in [0, 1)."""
    return (
        f"(shiftrightunsigned({random_key_sql(purpose, seed, key)}, 11) / {1 << 53}D)"
    )


def uniform(purpose: str, seed: int, key: str) -> Column:
    return expr(uniform_sql(purpose, seed, key))


def uniform_array(salt: int, keys: np.ndarray) -> np.ndarray:
    """Compute ``uniform`` in NumPy, for use inside tasks. ``salt`` is Spark's ``xxhash64`` of the purpose and seed."""
    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    state = keys.astype(np.uint64) * prime2
    state = (state << 31 | state >> 33) * prime1 ^ (salt + prime5 + 8) % (1 << 64)
    state = (state << 27 | state >> 37) * prime1 + prime4
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return ((state ^ state >> 32) >> 11) / (1 << 53)
