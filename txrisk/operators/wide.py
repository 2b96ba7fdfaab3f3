"""Helpers for scanning tables with hundreds of columns.

Spark disables whole-stage code generation beyond 100 columns. These helpers scan a columnar table
in narrow groups of columns instead: the same bytes are read once, in compiled and parallel stages.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from txrisk.functions import sql
from txrisk.functions.missing import null_if_nan_sql

_COUNT_BATCH_COLUMNS = 80
_MELT_BATCH_COLUMNS = 36
_CORES_PER_TINY_SPLIT = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan by its first column if it would otherwise leave most cores idle.

    Spark plans so few splits only when each has a few megabytes, so a large scan is never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partition_key = df.columns[0]
    needs_repartition = (
        df.select(partition_key).rdd.getNumPartitions() * _CORES_PER_TINY_SPLIT
        <= parallelism
    )
    return df.repartition(parallelism, partition_key) if needs_repartition else df


def melt_in_groups(
    df: DataFrame,
    expressions: Sequence[str],
    keep: Sequence[str] = (),
    with_nulls: bool = False,
) -> list[DataFrame]:
    """Unpivot SQL expressions of the same type into one (series_no, value, *keep) DataFrame per column group."""
    return [
        df.selectExpr(
            *keep,
            f"posexplode({sql.array(expressions[start : start + _MELT_BATCH_COLUMNS])}) AS (place, value)",
        )
        .filter("true" if with_nulls else "value IS NOT NULL")
        .selectExpr(f"place + {start} AS series_no", "value", *keep)
        for start in range(0, len(expressions), _MELT_BATCH_COLUMNS)
    ]


def melt(
    df: DataFrame,
    expressions: Sequence[str],
    keep: Sequence[str] = (),
    with_nulls: bool = False,
) -> DataFrame:
    return union_all(melt_in_groups(df, expressions, keep, with_nulls))


def count_missing(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the number of null or NaN values in each column."""
    count_exprs = [
        f"count({null_if_nan_sql(name, dtype)})" for name, dtype in df.dtypes
    ]
    groups = union_all(
        df.selectExpr(
            f"{start} AS start",
            "count(*) AS n_rows",
            f"{sql.array(count_exprs[start : start + _COUNT_BATCH_COLUMNS])} AS filled",
        )
        for start in range(0, len(count_exprs), _COUNT_BATCH_COLUMNS)
    ).collect()
    n_rows = groups[0].n_rows
    non_missing_counts = [count for group in sorted(groups) for count in group.filled]
    return n_rows, {
        name: n_rows - count for name, count in zip(df.columns, non_missing_counts)
    }
