"""Monitoring jobs for live scores, features and chargebacks."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from txrisk.evaluation.scores import MODEL, read_labelled_scores
from txrisk.features.splits import TRAINING_ENDS
from txrisk.functions.decisions import (
    LEGITIMATE,
    LIVE_POLICY,
    DecisionPolicy,
    score_to_decision,
    classify_outcome,
)
from txrisk.functions.missing import null_if_nan
from txrisk.ingest.snapshot import load_snapshot
from txrisk.monitoring import chargebacks, drift, reviews, segments, stability
from txrisk.sources.schemas import AMOUNT, CARD, KEY, LABEL
from txrisk.sources.tables import read_table, read_transactions


def decision_outcomes(
    spark: SparkSession, input_dir: str, policy: DecisionPolicy = LIVE_POLICY
) -> DataFrame:
    """Map each live score to a decline, review or approve decision, and classify the outcome against its label."""
    live_log = read_table(spark, input_dir, "score_log").filter(
        col(MODEL) == policy.live_model
    )
    scores = live_log.select(KEY, CARD, null_if_nan("score").alias("score")).distinct()
    decision = score_to_decision(
        col("score"), policy.review_threshold, policy.block_threshold
    )
    return scores.join(
        read_transactions(spark, input_dir).select(KEY, LABEL), KEY, "left"
    ).select(
        *scores.columns,
        coalesce(decision, lit("unscored")).alias("decision"),
        LABEL,
        classify_outcome(decision != LEGITIMATE, col(LABEL)).alias("outcome"),
    )


def weekly_monitoring(
    spark: SparkSession, input_dir: str, policy: DecisionPolicy = LIVE_POLICY
) -> DataFrame:
    """Track each model's weekly recall, false positive rate and average precision (PR AUC); alert on low PR AUC."""
    weekly_metrics = drift.compute_weekly_quality(
        read_labelled_scores(spark, input_dir, [drift.scoring_period("week")]), policy
    )
    return weekly_metrics.select(
        MODEL, drift.WEEK, "n_scored", "n_fraud", "recall", "fpr", "pr_auc", "alert"
    )


def retrain_triggers(
    spark: SparkSession, input_dir: str, policy: DecisionPolicy = LIVE_POLICY
) -> DataFrame:
    """Flag months where a fraud rate shift or a drop in average precision should trigger retraining."""
    label_counts = read_labelled_scores(
        spark, input_dir, [drift.scoring_period("month")], model=policy.live_model
    )
    return drift.compute_retrain_triggers(label_counts, policy)


def threshold_stability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest each month's tuned threshold by measuring its F2 in the following month."""
    return drift.compute_threshold_stability(
        read_labelled_scores(spark, input_dir, [drift.scoring_period("month")])
    )


def segment_audit(
    spark: SparkSession, input_dir: str, policy: DecisionPolicy = LIVE_POLICY
) -> DataFrame:
    """Audit the live model's error rates by card type, product and amount bucket, individually and in combination."""
    columns = [*segments.SEGMENT_COLUMNS, AMOUNT]
    label_counts = read_labelled_scores(
        spark, input_dir, from_transactions=columns, model=policy.live_model
    )
    return segments.audit_segments(label_counts, policy.review_threshold)


def review_queue_sla(
    spark: SparkSession, input_dir: str, policy: DecisionPolicy = LIVE_POLICY
) -> DataFrame:
    """Report daily manual review volume and SLA compliance."""
    queue = reviews.select_queue_entries(
        read_table(spark, input_dir, "score_log"), policy
    )
    return reviews.compute_sla_metrics(
        queue,
        reviews.select_analyst_verdicts(read_table(spark, input_dir, "label_reports")),
        policy,
    )


def feature_drift(
    spark: SparkSession, input_dir: str, training_ends: datetime.date = TRAINING_ENDS
) -> DataFrame:
    """Measure each feature's weekly drift from its training distribution. Does not require labels."""
    return stability.compute_weekly_psi(load_snapshot(spark, input_dir), training_ends)


def chargeback_losses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report cumulative chargeback rates and losses, including fees, by payment month and weeks since payment."""
    reports = read_table(spark, input_dir, "label_reports")
    return chargebacks.compute_loss_development(
        read_transactions(spark, input_dir), reports
    )
