"""Manual review queue, analyst verdicts and SLA metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, to_date

from txrisk.evaluation.scores import MODEL
from txrisk.functions.decisions import DecisionPolicy
from txrisk.functions.times import SECONDS_PER_HOUR, seconds_between
from txrisk.ingest.labels import verdicts
from txrisk.operators.joins import salted_join
from txrisk.sources.schemas import KEY, LABEL


def select_queue_entries(score_log: DataFrame, policy: DecisionPolicy) -> DataFrame:
    """Return the live model's scores that require manual review, without deduplicating."""
    needs_review = (col("score") >= policy.review_threshold) & (
        col("score") < policy.block_threshold
    )
    return score_log.filter((col(MODEL) == policy.live_model) & needs_review).select(
        KEY, "score", "scored_at"
    )


def select_analyst_verdicts(reports: DataFrame) -> DataFrame:
    return verdicts(reports.filter(col("channel") == "review"))


def with_first_verdict(queue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Deduplicate the queue and left join each transaction's earliest verdict reported at or after scoring."""
    queue = queue.distinct()
    first_verdicts = (
        salted_join(reviews.distinct(), queue, [KEY], scatter_by="report_id")
        .filter("reported_at >= scored_at")
        .groupBy(KEY)
        .agg(F.min(struct("reported_at", "report_id", LABEL)).alias("verdict"))
    )
    return queue.join(first_verdicts, KEY, "left").select(*queue.columns, "verdict.*")


def compute_sla_metrics(
    queue: DataFrame, reviews: DataFrame, policy: DecisionPolicy
) -> DataFrame:
    """Compute on-time, late, open and confirmed-fraud counts and the mean wait time per scoring date."""
    wait_seconds = seconds_between(col("scored_at"), col("reported_at"))
    return (
        with_first_verdict(queue, reviews)
        .groupBy(to_date("scored_at").alias("queue_date"))
        .agg(
            count("*").alias("n_queued"),
            count_if(wait_seconds <= policy.review_hours * SECONDS_PER_HOUR).alias(
                "n_in_time"
            ),
            count_if(wait_seconds > policy.review_hours * SECONDS_PER_HOUR).alias(
                "n_late"
            ),
            count_if(wait_seconds.isNull()).alias("n_open"),
            count_if(col(LABEL) == 1).alias("n_confirmed"),
            (avg(wait_seconds.cast("double")) / SECONDS_PER_HOUR).alias(
                "mean_wait_hours"
            ),
        )
    )
