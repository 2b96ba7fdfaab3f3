"""Monitoring tables, updated incrementally for the weeks or transactions affected by each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, expr, lit, unix_date, when

from txrisk.evaluation import curves
from txrisk.evaluation.scores import MODEL, with_label_counts, join_scores_with_labels
from txrisk.evaluation.thresholds import COUNTS, confusion_counts
from txrisk.functions.decisions import DecisionPolicy
from txrisk.functions.times import hours_interval
from txrisk.monitoring import reviews
from txrisk.monitoring.drift import WEEK, scoring_period, with_alerts
from txrisk.sources import parts
from txrisk.sources.schemas import KEY, LABEL
from txrisk.sources.tables import Folder, PartitionedTable
from txrisk.streaming.runner import BatchLog

MAX_PR_AUC_ERROR = 0.01


class WeeklyMonitor:
    """Logs each batch's new scores, merges them into the weekly histograms, and upserts ``weekly_quality``.

    Counts are exact. Average precision is estimated as the midpoint of the histogram's bounds. A week's scores
    are rescanned only if the bounds are too wide for ``max_error``, e.g. when it has very few fraud cases.

    Scores are deduplicated within the batch and then against the log. A streaming ``dropDuplicates`` would
    first shuffle all duplicates of a row to a single task.
    """

    def __init__(
        self,
        transactions: DataFrame,
        policy: DecisionPolicy,
        output: Folder,
        max_error: float = MAX_PR_AUC_ERROR,
    ):
        self._transactions = transactions
        self._policy = policy
        self._max_error = max_error
        key_ddl = f"{MODEL} string, {WEEK} date"
        bin_ddl = "is_flagged boolean, bin bigint, frauds bigint, legits bigint, low double, high double"
        metrics_ddl = ", ".join(
            [
                *(f"{name} bigint" for name in COUNTS),
                "recall double, fpr double, pr_auc double",
            ]
        )
        self._scores = BatchLog(
            output,
            "labelled_scores",
            f"{key_ddl}, {KEY} bigint, score double, {LABEL} int",
            KEY,
        )
        self._histograms = PartitionedTable(
            output, "score_histograms", f"{key_ddl}, {bin_ddl}", unix_date(WEEK)
        )
        self.weeks = PartitionedTable(
            output,
            "weekly_quality",
            f"{key_ddl}, {metrics_ddl}, alert boolean",
            unix_date(WEEK),
        )

    def __call__(self, batch: DataFrame, batch_no: int) -> None:
        candidates = self._transactions.filter(
            parts.within(KEY, parts.stretches_of(batch, KEY, parts.IDS_PER_BUCKET))
        )
        labelled = join_scores_with_labels(batch, candidates, [scoring_period("week")])
        new_scores = self._scores.append(
            batch_no, self._scores.unseen(labelled, [KEY, MODEL], batch_no, near=batch)
        )

        keys = [MODEL, WEEK]
        threshold = self._policy.review_threshold
        affected_weeks = parts.parts_of(new_scores, unix_date(WEEK))
        new_bins = curves.build_score_histogram(
            with_label_counts(new_scores),
            [*keys, (col("score") >= threshold).alias("is_flagged")],
        )
        self._histograms.merge(
            new_bins,
            lambda bins: curves.merge_histograms(bins, [*keys, "is_flagged"]),
            affected_weeks,
            batch_no,
        )

        bins = self._histograms.read(affected_weeks)
        in_affected_week = col(WEEK).isin(
            [date_from_unix_date(lit(day)) for day in affected_weeks]
        )
        history = with_label_counts(
            self._scores.read(before=batch_no + 1).filter(in_affected_week)
        )
        bounds = curves.compute_ranking_bounds(history, keys, 2 * self._max_error, bins)
        counts = (
            bins.withColumn("score", col("low"))
            .groupBy(*keys)
            .agg(*confusion_counts(threshold))
        )
        weekly_metrics = counts.join(bounds, keys).withColumn(
            "pr_auc", expr("(pr_auc_low + pr_auc_high) / 2")
        )
        self.weeks.replace(with_alerts(weekly_metrics, self._policy), affected_weeks)


def review_events(
    score_log: DataFrame, reports: DataFrame, policy: DecisionPolicy
) -> DataFrame:
    """Union review queue entries and analyst verdicts into one stream. ``report_id`` is null for queue entries."""
    entries = reviews.select_queue_entries(score_log, policy)
    verdicts = reviews.select_analyst_verdicts(reports)
    return entries.unionByName(verdicts, allowMissingColumns=True)


class ReviewTracker:
    """Logs each batch from ``review_events`` and recomputes the affected ID buckets in ``review_status``.

    A stream-stream join would need a watermark to emit unmatched entries, and would drop late rows.
    """

    def __init__(self, policy: DecisionPolicy, output: Folder):
        self._policy = policy
        entry_ddl = f"{KEY} bigint, score double, scored_at timestamp_ntz"
        verdict_ddl = "report_id bigint, reported_at timestamp_ntz"
        self._events = BatchLog(
            output, "review_events", f"{entry_ddl}, {verdict_ddl}, {LABEL} int", KEY
        )
        status_ddl = f"{entry_ddl}, status string, {verdict_ddl}"
        self.statuses = PartitionedTable(
            output, "review_status", status_ddl, parts.id_bucket(KEY)
        )

    def __call__(self, batch: DataFrame, batch_no: int) -> None:
        new_events = self._events.append(batch_no, batch.distinct())
        events = self._events.read(before=batch_no + 1, near=new_events)
        queue = (
            events.filter("report_id IS NULL")
            .select(KEY, "score", "scored_at")
            .distinct()
        )
        matched = reviews.with_first_verdict(
            queue, events.filter("report_id IS NOT NULL").drop("score", "scored_at")
        )

        is_on_time = col("reported_at") <= col("scored_at") + hours_interval(
            self._policy.review_hours
        )
        status = (
            when(is_on_time & (col(LABEL) == 1), "confirmed")
            .when(is_on_time, "cleared")
            .otherwise("overdue")
        )
        verdict_columns = {
            name: when(is_on_time, col(name)) for name in ("report_id", "reported_at")
        }
        affected_buckets = parts.parts_of(new_events, parts.id_bucket(KEY))
        self.statuses.replace(
            matched.withColumns({"status": status, **verdict_columns}), affected_buckets
        )
