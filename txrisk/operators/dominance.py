"""2D dominance sums: for each row, sum over the rows in its group that precede it in both of two sort orders.

A window frame supports only one sort order. "Payments that were made before this one and also arrived
before it" needs two, and a self-join would be quadratic for a high-volume card. Instead, each order is
split into range buckets (strips) of bounded size, which together form a grid. A row's predecessors then lie

1. in the same bucket of the first order, or
2. in an earlier bucket of the first order and the same bucket of the second, or
3. in a grid cell that is earlier in both orders, for which only the cell total is needed.

The three parts are summed per bucket and per cell, so no task has to process an entire group.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from txrisk.limits import ROWS_PER_KEY
from txrisk.sources.scratch import checkpoint


def add_dominance_sums(
    df: DataFrame,
    group_col: str,
    first_order: Sequence[str],
    second_order: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add a ``<weight>_before`` dominance sum for each weight column.

    The group and weight columns must be non-null BIGINT, and neither sort order may have ties.
    """
    sum_cols = [f"{name}_before" for name in weight_cols]
    initial_sums = dict.fromkeys(sum_cols, lit(0).cast("bigint"))
    bucketed_df = _with_range_buckets(
        _with_range_buckets(df, [group_col, *first_order], "_x"),
        [group_col, *second_order],
        "_y",
    )

    def add_partition_sums(
        input_df: DataFrame,
        partition_col: str,
        x_order: Sequence[str],
        y_order: Sequence[str],
    ) -> DataFrame:
        return input_df.groupBy(partition_col).applyInArrow(
            lambda table: _add_local_sums(
                table, group_col, x_order, y_order, weight_cols
            ),
            input_df.schema,
        )

    # The second pass reverses the y order within each x bucket to avoid double counting rows from the first pass.
    local_sums = add_partition_sums(
        bucketed_df.withColumns(initial_sums), "_x_strip", ["_x"], ["_y"]
    )
    local_sums = add_partition_sums(local_sums, "_y_strip", ["_x_strip", "-_y"], ["_y"])

    cell_keys = [group_col, "_x_strip", "_y_strip"]
    cell_totals = (
        bucketed_df.groupBy(*cell_keys)
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
        .withColumns(
            {**initial_sums, "_cells": count("*").over(Window.partitionBy(group_col))}
        )
        .filter("_cells > 1")
    )
    prior_cell_sums = add_partition_sums(
        cell_totals, group_col, ["_x_strip", "-_y_strip"], ["_y_strip", "-_x_strip"]
    )
    prior_cell_sums = prior_cell_sums.select(
        *cell_keys, struct(*sum_cols).alias("_far")
    )
    totals = (
        (col(name) + coalesce(col("_far")[name], lit(0))).alias(name)
        for name in sum_cols
    )
    return local_sums.join(prior_cell_sums, cell_keys, "left").select(
        *df.columns, *totals
    )


def _with_range_buckets(
    df: DataFrame, order_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Add an ID that increases monotonically in sort order, and the range bucket it falls into."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed_df = checkpoint(
        sorted_df.withColumn(position_col, monotonically_increasing_id())
    )
    return indexed_df.withColumn(
        f"{position_col}_strip",
        expr(f"{position_col} div {ROWS_PER_KEY.of(df.sparkSession)}"),
    )


def _add_local_sums(
    table: pa.Table,
    group_col: str,
    first_order: Sequence[str],
    second_order: Sequence[str],
    weight_cols: Sequence[str],
) -> pa.Table:
    """Accumulate dominance sums within one Arrow table. A ``-`` prefix sorts a column in descending order."""

    def argsort_by(*order_cols: str) -> np.ndarray:
        keys = [
            (
                -table[name[1:]].to_numpy()
                if name.startswith("-")
                else table[name].to_numpy()
            )
            for name in order_cols
        ]
        return np.lexsort(keys[::-1])

    # Sort groups ascending in one order and descending in the other, so no row dominates a row of another group.
    sort_idx = argsort_by(group_col, *first_order)
    ranks = np.argsort(argsort_by(f"-{group_col}", *second_order))
    sums = np.empty((len(weight_cols), table.num_rows), np.int64)
    sums[:, sort_idx] = _sum_earlier_lower_ranks(
        ranks[sort_idx],
        np.stack([table[name].to_numpy()[sort_idx] for name in weight_cols]),
    )
    for name, increment in zip(weight_cols, sums):
        col_idx = table.schema.get_field_index(f"{name}_before")
        table = table.set_column(
            col_idx,
            table.field(col_idx),
            pa.array(table[col_idx].to_numpy() + increment),
        )
    return table


def _sum_earlier_lower_ranks(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each position in a permutation, sum the weights at earlier positions with a lower rank.

    Each pair is counted at the most significant bit where its ranks differ. Before each bit is processed,
    positions are stably sorted by the higher bits, so ranks sharing a prefix form a contiguous run whose
    start index is that prefix padded with zero bits.
    """
    sums = np.zeros_like(weights)
    order = np.arange(len(ranks))
    for bit in reversed(range(len(ranks).bit_length())):
        prefix = ranks[order] >> bit
        is_bit_set = prefix & 1
        zero_bit_weights = weights[:, order] * (1 - is_bit_set)
        exclusive_cumsum = zero_bit_weights.cumsum(axis=1) - zero_bit_weights
        sums[:, order] += (
            exclusive_cumsum - exclusive_cumsum[:, (prefix >> 1) << (bit + 1)]
        ) * is_bit_set
        order = order[np.argsort(prefix, kind="stable")]
    return sums
