"""Running totals, row numbers and top-N rows within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    min_by,
    spark_partition_id,
    struct,
)

from txrisk.sources.scratch import checkpoint


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_so_far`` (including the current row), ``<col>_total`` and ``<col>_next`` per group.

    A window over a group would sort the entire group in one task. Instead, rows are range-partitioned,
    and each partition's running total is offset by the sum of the preceding partitions. The checkpoint
    pins each row's partition ID, so both sides of the join agree even if tasks are retried.

    ``order_by`` must be ascending and unique within a group; ``group_by`` columns must not be null.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = [*group_by, "_range"]

    offset_window = Window.partitionBy(*group_by).orderBy("_range")
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    subtotal_cols = []
    offset_cols = []
    output_cols = []
    for name in value_cols:
        subtotal = col(f"_{name}_sum")
        first_value = col(f"_{name}_first")
        subtotal_cols += [
            F.sum(name).alias(f"_{name}_sum"),
            min_by(name, _sort_key(order_by)).alias(f"_{name}_first"),
        ]
        offset_cols += [
            (F.sum(subtotal).over(offset_window) - subtotal).alias(f"_{name}_before"),
            F.sum(subtotal).over(group_window).alias(f"{name}_total"),
            lead(first_value).over(offset_window).alias(f"_{name}_after"),
        ]
        output_cols += [
            (col(f"_{name}_before") + F.sum(name).over(running_window)).alias(
                f"{name}_so_far"
            ),
            col(f"{name}_total"),
            coalesce(lead(name).over(row_window), f"_{name}_after").alias(
                f"{name}_next"
            ),
        ]
    offsets_df = (
        partitioned_df.groupBy(*keys).agg(*subtotal_cols).select(*keys, *offset_cols)
    )
    # Every row has a match, but a left join can be optimised away when none of the added columns are used.
    return partitioned_df.join(offsets_df, keys, "left").select(
        *df.columns, *output_cols
    )


def add_group_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, using ``add_running_totals``."""
    numbered_df = add_running_totals(
        df.withColumn("_rows", lit(1)), group_by, order_by, ["_rows"]
    )
    return numbered_df.select(*df.columns, col("_rows_so_far").alias("place"))


def _sort_key(order_by: Sequence[Column | str]) -> Column | str:
    """Build a sort key. A single key is left unwrapped, since a struct forces sort instead of hash aggregation."""
    return order_by[0] if len(order_by) == 1 else struct(*order_by)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles at
    most ``n`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
