"""Model comparison: per-model scorecards and the reports generated from them."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, row_number, try_divide, when

from txrisk.evaluation import thresholds
from txrisk.evaluation.curves import compute_curve_points, ranking_metrics
from txrisk.evaluation.scores import MODEL
from txrisk.evaluation.thresholds import ThresholdObjective
from txrisk.sources.tables import Folder

METRICS = (
    "tp",
    "fp",
    "tn",
    "fn",
    "pr_auc",
    "roc_auc",
    "f2",
    "recall",
    "precision",
    "accuracy",
)


def build_scorecards(
    points: DataFrame,
    model_col: str = MODEL,
    listed: Sequence[str] = (),
    objective: ThresholdObjective = ThresholdObjective(),
) -> DataFrame:
    """Build one scorecard row per model from the output of ``compute_curve_points``.

    Each row has ranking metrics, the review and block thresholds, and metrics at the tuned review threshold.
    ``is_best`` marks the highest average precision. Ties are broken by position in ``listed``, then by name.
    """
    operating_points = thresholds.select_operating_points(
        thresholds.sweep_tuning_thresholds(points, [model_col]),
        [model_col],
        objective=objective,
    )
    operating_points = operating_points.select(
        model_col, "tuned.*", thresholds.block_threshold().alias("hard_block_threshold")
    )
    list_position = array_position(
        lit(list(listed)).cast("array<string>"), col(model_col)
    )
    rank_window = Window.orderBy(
        col("pr_auc").desc_nulls_last(), list_position, model_col
    )
    scorecards = ranking_metrics(points, [model_col]).join(operating_points, model_col)
    return scorecards.withColumn("is_best", row_number().over(rank_window) == 1)


def over_all_models(aggregate: Column) -> Column:
    """Apply an aggregate over a global window on a table with one row per model."""
    return aggregate.over(Window.partitionBy())


def range_over_models(column: str) -> Column:
    return (over_all_models(F.max(column)) - over_all_models(F.min(column))).alias(
        f"{column}_range"
    )


def round_metrics(metrics: Mapping[str, Any]) -> dict[str, Any]:
    """Round float metrics to four decimal places for human-readable reports."""
    return {
        name: round(value, 4) if isinstance(value, float) else value
        for name, value in metrics.items()
    }


def write_model_report(
    label_counts: DataFrame,
    output: Folder,
    baseline: str,
    objective: ThresholdObjective = ThresholdObjective(),
) -> DataFrame:
    """Write and return ``model_comparison``, and write the best model's ``model_card``."""
    baseline_pr_auc = over_all_models(
        F.max(when(col(MODEL) == baseline, col("pr_auc")))
    )
    comparison = build_scorecards(
        compute_curve_points(label_counts, [MODEL]), objective=objective
    ).select(
        MODEL,
        col("threshold").alias("f2_threshold"),
        "hard_block_threshold",
        *METRICS,
        (100 * (try_divide("pr_auc", baseline_pr_auc) - 1)).alias("uplift_pct"),
        "is_best",
    )
    saved_comparison = output.write("model_comparison", comparison)
    best_row = saved_comparison.filter("is_best").drop("is_best").first()
    output.write_json(
        "model_card", {**best_row.asDict(), "baseline": baseline} if best_row else {}
    )
    return saved_comparison
