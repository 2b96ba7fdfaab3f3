"""Compute confusion counts at multiple thresholds in a single pass. A row is flagged if score >= threshold."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    max_by,
    struct,
    when,
)

from txrisk.functions import sql
from txrisk.functions.rates import confusion_rates, f_beta

LOWEST, HIGHEST = 0.01, 0.99
DEFAULT_THRESHOLD = 0.5
TUNING_STEPS = 100
CHART_STEPS = 150

COUNTS = ("tp", "fp", "fn", "tn")
RATES = ("precision", "recall", "f2", "accuracy")


@dataclass(frozen=True)
class ThresholdObjective:
    """Tuning criteria: the review threshold maximises F-``beta``; the block threshold must meet ``block_precision``."""

    beta: float = 2.0
    block_precision: float = 0.8


def make_threshold_grid(steps: int) -> list[float]:
    return np.linspace(LOWEST, HIGHEST, steps).tolist()


def confusion_counts(threshold: Column | float) -> list[Column]:
    """Return expressions that aggregate label counts into tp, fp, fn and tn."""
    flagged = col("score") >= threshold
    cells = (
        (flagged, "frauds"),
        (flagged, "legits"),
        (~flagged, "frauds"),
        (~flagged, "legits"),
    )
    return [
        _sum_where(condition, count_col).alias(name)
        for name, (condition, count_col) in zip(COUNTS, cells)
    ]


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def sweep_thresholds(
    label_counts: DataFrame,
    group_cols: Sequence[str],
    steps: int,
    also_at: Sequence[float] = (),
    sum_unflagged: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts and rates per group at each grid threshold.

    Thresholds in ``also_at`` are added with a null ``step_no``. Columns in ``sum_unflagged`` are summed
    over the rows below the threshold. Scores between adjacent thresholds are classified identically, so
    they are pre-aggregated into buckets, and only those few buckets are compared with every threshold.
    """
    thresholds = sql.array(
        map(sql.numeric_literal, [*make_threshold_grid(steps), *also_at])
    )
    grid_position = f"(score - {sql.numeric_literal(LOWEST)}) / {sql.numeric_literal((HIGHEST - LOWEST) / (steps - 1))}"
    nearest_idx = f"int(rint(least(greatest({grid_position}, 0), {steps - 1})))"
    bucket_keys = [
        expr(f"{nearest_idx} + int(score >= {thresholds}[{nearest_idx}])"),
        *(col("score") >= t for t in also_at),
    ]
    sum_aggs = (
        F.sum(name).alias(name) for name in ("frauds", "legits", *sum_unflagged)
    )
    unflagged_aggs = (
        _sum_where(col("score") < col("threshold"), name).alias(name)
        for name in sum_unflagged
    )
    return (
        label_counts.groupBy(*group_cols, *bucket_keys)
        .agg(F.min("score").alias("score"), *sum_aggs)
        .selectExpr("*", f"posexplode({thresholds}) AS (step_no, threshold)")
        .groupBy(
            *group_cols,
            when(col("step_no") < steps, col("step_no")).alias("step_no"),
            "threshold",
        )
        .agg(*confusion_counts(col("threshold")), *unflagged_aggs)
        .withColumns(confusion_rates())
    )


def sweep_tuning_thresholds(
    label_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return sweep_thresholds(
        label_counts, group_cols, TUNING_STEPS, also_at=[DEFAULT_THRESHOLD]
    )


def select_operating_points(
    sweep_df: DataFrame,
    group_cols: Sequence[str],
    *extra_aggs: Column,
    objective: ThresholdObjective = ThresholdObjective(),
) -> DataFrame:
    """Select operating points per group from the output of ``sweep_tuning_thresholds``.

    Returns any ``extra_aggs`` and four structs of threshold, counts and rates:

    * ``default``: the point at threshold 0.5.
    * ``tuned``: the grid point with the best F-beta, with ties broken by the lowest threshold.
      Falls back to ``default`` if F-beta is 0 across the grid.
    * ``highest_block``, ``lowest_block``: the highest and lowest grid thresholds that meet
      ``objective.block_precision``, or null if none does.
    """
    point = struct("threshold", *COUNTS, *RATES)
    on_grid = col("step_no").isNotNull()
    default_point = F.max(when(~on_grid, point))
    sort_key = when(
        on_grid & (col("tp") > 0), struct(f_beta(objective.beta), -col("threshold"))
    )
    block_candidate = when(
        on_grid & (col("precision") >= objective.block_precision), point
    )
    return sweep_df.groupBy(*group_cols).agg(
        default_point.alias("default"),
        coalesce(max_by(point, sort_key), default_point).alias("tuned"),
        F.max(block_candidate).alias("highest_block"),
        F.min(block_candidate).alias("lowest_block"),
        *extra_aggs,
    )


def f2_by_threshold() -> Column:
    """Aggregate a group's sweep into a threshold-to-F2 map, for evaluating a threshold tuned on other data."""
    return map_from_entries(collect_list(struct("threshold", "f2"))).alias(
        "f2_by_threshold"
    )


def block_threshold(point_col: str = "highest_block") -> Column:
    """Return the block threshold from ``point_col``, or the grid maximum if none meets the required precision."""
    return coalesce(col(point_col)["threshold"], lit(HIGHEST))
