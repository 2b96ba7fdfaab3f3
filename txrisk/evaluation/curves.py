"""Precision-recall and ROC curves with a point at every distinct score, and their AUC metrics.

Spark's built-in evaluator interpolates the precision-recall curve, which overstates average precision on
rare classes, and handles one model at a time. These curves are exact and computed per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from txrisk.evaluation.scores import sum_counts_by_score
from txrisk.operators.joins import salted_join
from txrisk.operators.ordering import add_running_totals
from txrisk.sources.schemas import KEY
from txrisk.sources.scratch import checkpoint

# Bins have equal width in log-odds, giving higher resolution near 0 and 1, where scores are concentrated.
# There are at most 10,241 bins.
_BINS_PER_LOG_ODDS = 128
_MAX_LOG_ODDS = 40


def compute_curve_points(
    label_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return label counts per distinct score, with ``tp`` and ``fp`` at that threshold and the group's class totals."""
    points = add_running_totals(
        sum_counts_by_score(label_counts, group_cols),
        group_cols,
        [-col("score")],
        ["frauds", "legits"],
    )
    return points.withColumnsRenamed({"frauds_so_far": "tp", "legits_so_far": "fp"})


def _class_count_aggs() -> tuple[Column, Column]:
    return F.sum(col("frauds") + col("legits")).alias("n_scored"), F.sum(
        "frauds"
    ).alias("n_fraud")


def _fraud_weighted_mean(value: Column) -> Column:
    return try_divide(F.sum(col("frauds") * value), F.sum("frauds"))


def _precision() -> Column:
    return col("tp") / (col("tp") + col("fp"))


def _roc_auc(tie_weight: Column | float) -> Column:
    """Compute the fraction of fraud-legitimate pairs ranked correctly; pairs within one row count as ``tie_weight``."""
    negatives_below = col("legits_total") - col("fp") + tie_weight * col("legits")
    return _fraud_weighted_mean(try_divide(negatives_below, "legits_total"))


def ranking_metrics(
    points: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute counts, base rate, average precision, ROC-AUC and any ``extra_aggs`` per group."""
    n_scored, n_fraud = _class_count_aggs()
    return points.groupBy(*group_cols).agg(
        n_scored,
        n_fraud,
        (n_fraud / n_scored).alias("base_rate"),
        _fraud_weighted_mean(_precision()).alias("pr_auc"),
        _roc_auc(0.5).alias("roc_auc"),
        *extra_aggs,
    )


def _with_origin(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the points as (threshold, tp, fp), adding an origin per group at which nothing is flagged."""
    point = "struct(score AS threshold, tp, fp)"
    origin = "struct(double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    inline_expr = f"inline(if(tp + fp = frauds + legits, array({origin}, {point}), array({point})))"
    return points.selectExpr(*group_cols, "frauds_total", "legits_total", inline_expr)


def _when_origin(value: float, otherwise: Column) -> Column:
    return when(col("threshold").isNull(), value).otherwise(otherwise)


def pr_curve(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return precision and recall at every distinct score, plus the endpoint at which nothing is flagged."""
    return _with_origin(points, group_cols).select(
        *group_cols,
        (col("tp") + col("fp")).alias("n_flagged"),
        "threshold",
        "tp",
        _when_origin(1.0, _precision()).alias("precision"),
        _when_origin(0.0, try_divide("tp", "frauds_total")).alias("recall"),
    )


def roc_curve(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ROC curve, dropping intermediate points with the same tp and fp increments as the next point."""
    corners = points.filter(
        "tp + fp = frauds + legits OR NOT (frauds <=> frauds_next AND legits <=> legits_next)"
    )
    return _with_origin(corners, group_cols).select(
        *group_cols,
        "tp",
        "fp",
        "threshold",
        _when_origin(0.0, try_divide("tp", "frauds_total")).alias("tpr"),
        _when_origin(0.0, try_divide("fp", "legits_total")).alias("fpr"),
    )


def build_score_histogram(
    label_counts: DataFrame, group_cols: Sequence[str | Column]
) -> DataFrame:
    """Build a bounded-size histogram with label counts and the ``low`` and ``high`` score per group and ``bin``."""
    score = col("score")
    log_odds = coalesce(log(score) - log1p(-score), (score - 0.5) * 2 * _MAX_LOG_ODDS)
    bin_index = floor(greatest(log_odds, lit(-_MAX_LOG_ODDS)) * _BINS_PER_LOG_ODDS)
    return merge_histograms(
        label_counts.withColumns({"bin": bin_index, "low": score, "high": score}),
        group_cols,
    )


def merge_histograms(bins: DataFrame, group_cols: Sequence[str | Column]) -> DataFrame:
    """Merge histograms by summing label counts and combining score ranges per group and bin."""
    sum_aggs = (F.sum(name).alias(name) for name in ("frauds", "legits"))
    return bins.groupBy(*group_cols, "bin").agg(
        *sum_aggs, F.min("low").alias("low"), F.max("high").alias("high")
    )


def compute_ranking_bounds(
    label_counts: DataFrame,
    group_cols: Sequence[str],
    max_width: float,
    bins: DataFrame | None = None,
) -> DataFrame:
    """Compute lower and upper bounds on average precision and ROC-AUC from a score histogram.

    Only the order within a bin is unknown: the lower bound ranks its frauds last and the upper bound
    ranks them first. A bin with one distinct score is exact. Groups with bounds wider than ``max_width``
    fall back to exact computation. If a precomputed histogram is passed as ``bins``, ``label_counts``
    is read only for those groups.
    """
    frauds, legits, tp, fp = map(col, ("frauds", "legits", "tp", "fp"))
    cumulative_window = Window.partitionBy(*group_cols).orderBy(desc("bin"))
    bins = (
        build_score_histogram(label_counts, group_cols)
        if bins is None
        else merge_histograms(bins, group_cols)
    ).withColumns(
        {
            "mixed": col("low") < col("high"),
            "tp": F.sum(frauds).over(cumulative_window),
            "fp": F.sum(legits).over(cumulative_window),
            "legits_total": F.sum(legits).over(Window.partitionBy(*group_cols)),
        }
    )

    def bound_or_exact(bound: Column | float, exact: Column | float) -> Column:
        return when(col("mixed") & (frauds > 0), bound).otherwise(exact)

    # Precision is concave over consecutive frauds, so averaging the two endpoints gives a lower bound on its mean.
    first_tp = tp - frauds + 1
    precision_low = (first_tp / (first_tp + fp) + _precision()) / 2
    precision_high = tp / (tp + fp - legits)
    bounds = checkpoint(
        bins.groupBy(*group_cols).agg(
            *_class_count_aggs(),
            _fraud_weighted_mean(bound_or_exact(precision_low, _precision())).alias(
                "pr_auc_low"
            ),
            _fraud_weighted_mean(bound_or_exact(precision_high, _precision())).alias(
                "pr_auc_high"
            ),
            _roc_auc(bound_or_exact(0.0, 0.5)).alias("roc_auc_low"),
            _roc_auc(bound_or_exact(1.0, 0.5)).alias("roc_auc_high"),
        )
    )
    too_wide = (
        expr("greatest(pr_auc_high - pr_auc_low, roc_auc_high - roc_auc_low)")
        > max_width
    ).eqNullSafe(True)
    fallback_groups = bounds.filter(too_wide).select(*group_cols)
    if fallback_groups.isEmpty():
        return bounds
    exact = ranking_metrics(
        compute_curve_points(
            salted_join(label_counts, fallback_groups, group_cols, scatter_by=KEY),
            group_cols,
        ),
        group_cols,
    )
    exact_bounds = exact.select(
        *group_cols, "n_scored", "n_fraud", "pr_auc", "pr_auc", "roc_auc", "roc_auc"
    )
    return bounds.filter(~too_wide).union(exact_bounds)
