"""Evaluation jobs. Each joins ``score_log`` to the labels in ``card_transactions`` and reports per model."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from txrisk.evaluation import curves, report, thresholds
from txrisk.evaluation.scores import MODEL, read_labelled_scores
from txrisk.evaluation.thresholds import ThresholdObjective
from txrisk.features.splits import assign_stratified_folds
from txrisk.functions.decisions import LIVE_POLICY, DecisionPolicy
from txrisk.functions.draws import SEED
from txrisk.functions.missing import null_if_nan
from txrisk.functions.rates import confusion_rates
from txrisk.sources.schemas import AMOUNT, LABEL
from txrisk.sources.tables import output_folder, read_transactions

# Minimum metric values that the business requires of a production model.
QUALITY_GATES = {"recall": 0.8, "precision": 0.5, "f2": 0.7, "pr_auc": 0.75}

# Customer service cost in dollars per false positive, and the cost ratio of a false negative to a false positive.
FRICTION_LOW, FRICTION_HIGH = 8, 15
MISS_WEIGHT, HIGHEST_MISS_WEIGHT = 5, 20


def _load_curve_points(spark: SparkSession, input_dir: str) -> DataFrame:
    return curves.compute_curve_points(read_labelled_scores(spark, input_dir), [MODEL])


def _load_operating_points(
    spark: SparkSession, input_dir: str, objective: ThresholdObjective
) -> DataFrame:
    sweep_df = thresholds.sweep_tuning_thresholds(
        read_labelled_scores(spark, input_dir), [MODEL]
    )
    return thresholds.select_operating_points(sweep_df, [MODEL], objective=objective)


def model_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    baseline: str = "baseline",
) -> DataFrame:
    """Compare models on review and block thresholds, confusion counts, metrics and uplift over the baseline.

    Writes the ``model_comparison`` table and a ``model_card`` JSON document for the best model.
    """
    return report.write_model_report(
        read_labelled_scores(spark, input_dir),
        output_folder(spark, output_dir),
        baseline,
    )


def confusion_metrics(
    spark: SparkSession, input_dir: str, threshold: float = thresholds.DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, precision, recall, F2 and accuracy at the given threshold."""
    counts = (
        read_labelled_scores(spark, input_dir)
        .groupBy(MODEL)
        .agg(*thresholds.confusion_counts(threshold))
    )
    return counts.withColumns(confusion_rates())


def ranking_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact average precision and ROC-AUC, with the base rate as a random-classifier baseline."""
    return curves.ranking_metrics(_load_curve_points(spark, input_dir), [MODEL])


def ranking_metrics_approx(
    spark: SparkSession, input_dir: str, max_width: float = 0.01
) -> DataFrame:
    """Compute bounds on average precision and ROC-AUC from a histogram, without sorting the scores."""
    return curves.compute_ranking_bounds(
        read_labelled_scores(spark, input_dir), [MODEL], max_width
    )


def pr_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the precision-recall curve, with a point at every distinct score."""
    return curves.pr_curve(_load_curve_points(spark, input_dir), [MODEL])


def roc_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the ROC curve, dropping redundant intermediate points."""
    return curves.roc_curve(_load_curve_points(spark, input_dir), [MODEL])


def threshold_sweep(
    spark: SparkSession, input_dir: str, steps: int = thresholds.CHART_STEPS
) -> DataFrame:
    """Compute confusion counts, precision, recall and F2 at evenly spaced thresholds."""
    return thresholds.sweep_thresholds(
        read_labelled_scores(spark, input_dir), [MODEL], steps
    ).drop("accuracy")


def best_f2_threshold(
    spark: SparkSession,
    input_dir: str,
    objective: ThresholdObjective = ThresholdObjective(),
) -> DataFrame:
    """Tune the review threshold for F2 and compare its metrics with those at the default of 0.5."""
    return _load_operating_points(spark, input_dir, objective).select(
        MODEL,
        *(f"tuned.{name}" for name in ("threshold", "f2", "precision", "recall")),
        *(col("default")[name].alias(f"default_{name}") for name in ("f2", "recall")),
    )


def hard_block_threshold(
    spark: SparkSession,
    input_dir: str,
    objective: ThresholdObjective = ThresholdObjective(),
) -> DataFrame:
    """Find the highest and lowest thresholds that meet the precision required to block (0.8 by default)."""

    def recall_at(point_col: str) -> Column:
        return coalesce(col(point_col)["recall"], lit(0.0))

    return _load_operating_points(spark, input_dir, objective).select(
        MODEL,
        col("highest_block").isNotNull().alias("is_met"),
        thresholds.block_threshold("highest_block").alias("threshold"),
        recall_at("highest_block").alias("recall"),
        thresholds.block_threshold("lowest_block").alias("lowest_threshold"),
        recall_at("lowest_block").alias("lowest_recall"),
    )


def quality_gates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each model against the quality gates at its tuned threshold, returning one row per model and gate."""
    checks = {
        name: (col(name) >= minimum).eqNullSafe(True)
        for name, minimum in QUALITY_GATES.items()
    }
    stack_args = (
        arg
        for name, minimum in QUALITY_GATES.items()
        for arg in (lit(name), name, lit(minimum), checks[name])
    )
    return report.build_scorecards(_load_curve_points(spark, input_dir)).select(
        MODEL,
        stack(lit(len(checks)), *stack_args).alias(
            "gate", "observed", "minimum", "passed"
        ),
        least(*checks.values()).alias("all_passed"),
    )


def compare_accuracy_to_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each model's accuracy with its PR-AUC and with a baseline that flags nothing.

    Accuracy is misleading on imbalanced data: it barely differs between models or from the baseline.
    """
    return report.build_scorecards(_load_curve_points(spark, input_dir)).select(
        MODEL,
        "accuracy",
        "pr_auc",
        (1 - col("base_rate")).alias("all_legit_accuracy"),
        report.range_over_models("accuracy"),
        report.range_over_models("pr_auc"),
    )


def error_costs(
    spark: SparkSession, input_dir: str, policy: DecisionPolicy = LIVE_POLICY
) -> DataFrame:
    """Estimate false positive and false negative costs at the review threshold, and find the lowest-cost threshold."""
    fraud_amount = coalesce(when(col(LABEL) == 1, null_if_nan(AMOUNT)), lit(0.0))
    label_counts = read_labelled_scores(
        spark, input_dir, from_transactions=[AMOUNT]
    ).withColumn("missed_amount", fraud_amount)
    sweep_df = thresholds.sweep_thresholds(
        label_counts,
        [MODEL],
        thresholds.TUNING_STEPS,
        [policy.review_threshold],
        ["missed_amount"],
    )
    on_grid = col("step_no").isNotNull()
    return (
        sweep_df.withColumn("errors", MISS_WEIGHT * col("fn") + col("fp"))
        .groupBy(MODEL)
        .agg(
            F.max(when(~on_grid, struct("fp", "fn", "missed_amount", "errors"))).alias(
                "live"
            ),
            F.min(when(on_grid, struct("errors", "threshold"))).alias("cheapest"),
        )
        .selectExpr(
            MODEL,
            "live.fp",
            "live.fn",
            f"{FRICTION_LOW} * live.fp AS friction_low",
            f"{FRICTION_HIGH} * live.fp AS friction_high",
            "live.missed_amount",
            "live.errors AS weighted_errors",
            "cheapest.threshold AS cheapest_threshold",
            "cheapest.errors AS cheapest_errors",
        )
    )


def cost_ratio_thresholds(
    spark: SparkSession,
    input_dir: str,
    min_ratio: int = MISS_WEIGHT,
    max_ratio: int = HIGHEST_MISS_WEIGHT,
) -> DataFrame:
    """Find the lowest-cost threshold for each false negative to false positive cost ratio (5 to 20 by default)."""
    weighted_errors = col("miss_weight") * col("fn") + col("fp")
    return (
        thresholds.sweep_thresholds(
            read_labelled_scores(spark, input_dir), [MODEL], thresholds.TUNING_STEPS
        )
        .withColumn("miss_weight", explode(sequence(lit(min_ratio), lit(max_ratio))))
        .groupBy(MODEL, "miss_weight")
        .agg(
            F.min(
                struct(
                    weighted_errors.alias("weighted_errors"), "threshold", "fp", "fn"
                )
            ).alias("cheapest")
        )
        .select(MODEL, "miss_weight", "cheapest.*")
    )


def threshold_holdout(
    spark: SparkSession, input_dir: str, seed: int = SEED
) -> DataFrame:
    """Estimate the optimistic bias in F2 from tuning and evaluating the threshold on the same rows.

    Transactions are split into two stratified folds. Each fold is evaluated at its own best threshold
    and at the other fold's; ``optimism`` is the difference.
    """
    fold = assign_stratified_folds(read_transactions(spark, input_dir), 2, seed)
    group_cols = [MODEL, "half"]
    sweep_df = thresholds.sweep_tuning_thresholds(
        read_labelled_scores(spark, input_dir).withColumn("half", fold), group_cols
    )
    tuned_threshold = col("tuned.threshold")
    window = Window.partitionBy(MODEL).orderBy("half")
    return (
        thresholds.select_operating_points(
            sweep_df, group_cols, thresholds.f2_by_threshold()
        )
        .withColumn(
            "other_threshold",
            coalesce(
                lag(tuned_threshold).over(window), lead(tuned_threshold).over(window)
            ),
        )
        .selectExpr(
            *group_cols,
            "tuned.threshold AS own_threshold",
            "tuned.f2 AS own_f2",
            "other_threshold",
            "f2_by_threshold[other_threshold] AS held_out_f2",
        )
        .withColumn("optimism", col("own_f2") - col("held_out_f2"))
    )
