"""Score-to-decision mapping and the decision policy for the live model."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, when

BLOCKED = "blocked"
FLAGGED = "flagged"
LEGITIMATE = "legitimate"


@dataclass(frozen=True)
class DecisionPolicy:
    """Decision thresholds and monitoring alert settings for the live model."""

    live_model: str = "champion"
    review_threshold: float = 0.446
    block_threshold: float = 0.99
    review_hours: int = 24
    alert_pr_auc: float = 0.78
    validation_pr_auc: float = 0.824
    max_pr_auc_drop: float = 0.03
    max_rate_shift: float = 0.01


LIVE_POLICY = DecisionPolicy()


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + exp(-margin))


def score_to_decision(
    score: Column, review_threshold: float, block_threshold: float
) -> Column:
    """Map a score to blocked, flagged (for manual review) or legitimate; null if the score is null."""
    return (
        when(score >= block_threshold, BLOCKED)
        .when(score >= review_threshold, FLAGGED)
        .when(score.isNotNull(), LEGITIMATE)
    )


def classify_outcome(predicted_fraud: Column, label: Column) -> Column:
    """Return 'TP', 'FP', 'FN' or 'TN', or null if the prediction or label is missing."""
    is_fraud = label == 1
    return (
        when(predicted_fraud & is_fraud, "TP")
        .when(predicted_fraud & ~is_fraud, "FP")
        .when(~predicted_fraud & is_fraud, "FN")
        .when(~predicted_fraud & ~is_fraud, "TN")
    )
