"""Weekly and monthly model performance. Window functions run over one row per model and period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lag, try_divide, when

from txrisk.evaluation import curves, thresholds
from txrisk.evaluation.scores import MODEL
from txrisk.functions.decisions import DecisionPolicy
from txrisk.functions.times import period_start

WEEK, MONTH = "week_start", "month_start"


def scoring_period(period: str) -> Column:
    return period_start("scored_at", period).alias(f"{period}_start")


def compute_weekly_quality(
    label_counts: DataFrame, policy: DecisionPolicy
) -> DataFrame:
    """Compute ranking metrics, confusion counts and rates at the review threshold, and alerts per model and week."""
    group_cols = [MODEL, WEEK]
    confusion_aggs = thresholds.confusion_counts(policy.review_threshold)
    return with_alerts(
        curves.ranking_metrics(
            curves.compute_curve_points(label_counts, group_cols),
            group_cols,
            *confusion_aggs,
        ),
        policy,
    )


def with_alerts(weekly_metrics: DataFrame, policy: DecisionPolicy) -> DataFrame:
    """Add recall, false positive rate and an alert flag to rows with confusion counts and ``pr_auc``."""
    tp, fp, fn, tn = map(col, thresholds.COUNTS)
    return weekly_metrics.withColumns(
        {
            "recall": try_divide(tp, tp + fn),
            "fpr": try_divide(fp, fp + tn),
            "alert": (col("pr_auc") < policy.alert_pr_auc).eqNullSafe(True),
        }
    )


def _previous_month_value(column: str, partition_cols: Sequence[str]) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(MONTH)
    return when(
        lag(MONTH).over(window) == add_months(MONTH, -1), lag(column).over(window)
    )


def compute_retrain_triggers(
    label_counts: DataFrame, policy: DecisionPolicy
) -> DataFrame:
    """For a single model, flag months where the fraud rate shift or average precision drop exceeds policy limits."""
    monthly_metrics = curves.ranking_metrics(
        curves.compute_curve_points(label_counts, [MONTH]), [MONTH]
    )
    min_pr_auc = policy.validation_pr_auc - policy.max_pr_auc_drop
    return (
        monthly_metrics.select(
            MONTH, "n_scored", col("base_rate").alias("fraud_rate"), "pr_auc"
        )
        .withColumn(
            "rate_shift", col("fraud_rate") - _previous_month_value("fraud_rate", [])
        )
        .withColumn(
            "rate_trigger",
            (F.abs("rate_shift") > policy.max_rate_shift).eqNullSafe(True),
        )
        .withColumn("quality_trigger", (col("pr_auc") < min_pr_auc).eqNullSafe(True))
        .withColumn("retrain", col("rate_trigger") | col("quality_trigger"))
    )


def compute_threshold_stability(label_counts: DataFrame) -> DataFrame:
    """Compute the best threshold and F2 per model and month, plus the F2 at the previous month's threshold."""
    group_cols = [MODEL, MONTH]
    return (
        thresholds.select_operating_points(
            thresholds.sweep_tuning_thresholds(label_counts, group_cols),
            group_cols,
            thresholds.f2_by_threshold(),
        )
        .withColumn(
            "carried_threshold", _previous_month_value("tuned.threshold", [MODEL])
        )
        .selectExpr(
            *group_cols,
            "tuned.threshold AS best_threshold",
            "tuned.f2 AS best_f2",
            "carried_threshold",
            "f2_by_threshold[carried_threshold] AS carried_f2",
        )
    )
