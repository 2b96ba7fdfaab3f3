"""Joins between a skewed fact table and a lookup table with one row per join key.

Adaptive query execution (AQE) splits a skewed join only if both sides are shuffled solely for that join.
That is not true when one side is an aggregate on the join key, the usual case here, so keys are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from txrisk.functions.draws import SEED, uniform
from txrisk.limits import BROADCAST_BYTES, ROWS_PER_KEY

# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/100,000 of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 100_000

# Rows sampled per ROWS_PER_KEY rows to estimate key frequencies, which gives an error of about 3%.
_PROBES_PER_TASK = 1_000


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    scatter_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join with salting, limiting each task to roughly ``ROWS_PER_KEY`` fact rows per key.

    An initial column-pruned sample of ``fact_df`` detects hot keys, including null. Their fact rows are
    salted with a hash of the BIGINT column ``scatter_by``, and their ``lookup_df`` row is replicated per salt.
    """
    spark = fact_df.sparkSession
    max_rows_per_key = ROWS_PER_KEY.of(spark)
    key_hash = xxhash64(*join_keys).alias("_key_hash")
    hot_keys = (
        fact_df.filter(
            uniform("hot keys", SEED, scatter_by) * max_rows_per_key < _PROBES_PER_TASK
        )
        .groupBy(key_hash)
        .agg(ceil(count("*") / min(max_rows_per_key, _PROBES_PER_TASK)).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
        .toArrow()
    )
    if not hot_keys.num_rows:
        return fact_df.join(lookup_df, list(join_keys), how)

    hot_keys_df = broadcast(spark.createDataFrame(hot_keys))
    n_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys_df, "_key_hash", "left")
            .select(*df.columns, salt.alias("_salt"))
        )

    cast_lookup_df = lookup_df.withColumns(
        {key: col(key).cast(fact_df.schema[key].dataType) for key in join_keys}
    )
    salted_fact_df = with_salt(fact_df, pmod(xxhash64(scatter_by), n_salts))
    replicated_lookup_df = with_salt(
        cast_lookup_df, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_fact_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the broadcast threshold."""
    return broadcast(df) if size_bytes <= BROADCAST_BYTES.of(df.sparkSession) else df


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    scatter_by: str,
    lookup_bytes: int,
) -> DataFrame:
    """Left join a lookup table of known size, using a broadcast join if it is small enough and a salted join if not."""
    if lookup_bytes <= BROADCAST_BYTES.of(fact_df.sparkSession):
        return fact_df.join(broadcast(lookup_df), list(join_keys), "left")
    return salted_join(fact_df, lookup_df, join_keys, scatter_by, "left")
