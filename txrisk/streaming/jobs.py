"""Streaming jobs.

Each job processes the new files in its input table, updates the tables in its output folder and returns the
cumulative result. Rerun a job with the same output folder to resume from its checkpoint, including after a crash.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txrisk.functions.decisions import LIVE_POLICY, DecisionPolicy
from txrisk.models.scoring import REQUEST_ID, read_scoring_data, score_with_models
from txrisk.models.store import load_serving_model, save_models
from txrisk.sources.schemas import AMOUNT, CARD, KEY, LABEL, TIME
from txrisk.sources.tables import output_folder, read_transactions
from txrisk.streaming import correction, deliveries, monitors, requests
from txrisk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerSettings,
    read_stream,
    run_stream,
)


def stream_predict_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    model_name: str | None = None,
    policy: DecisionPolicy = LIVE_POLICY,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Score each payment request exactly once, in arrival order, and route it to decline, review or approval.

    Requests that are invalid or arrive more than a day after the payment are also written to a quarantine table.
    """
    output = output_folder(spark, output_dir)
    writer = requests.DecisionWriter(
        load_serving_model(spark, models_dir or input_dir, model_name), policy, output
    )
    run_stream(
        read_stream(spark, input_dir, "score_requests", pace),
        writer,
        output,
        "decisions",
        pace,
    )
    return writer.decisions.read()


def stream_card_velocity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Compute the card's payment count and spend over the last hour and day, as of each request's arrival."""
    output = output_folder(spark, output_dir)
    writer = requests.VelocityWriter(output)
    stream = read_stream(spark, input_dir, "score_requests", pace).select(
        *requests.VELOCITY_INPUTS
    )
    run_stream(stream, writer, output, "request_velocity", pace)
    return (
        writer.payments.read()
        .filter(col(CARD).isNotNull())
        .select(REQUEST_ID, CARD, *requests.VELOCITY_COLUMNS)
    )


def stream_weekly_monitoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: DecisionPolicy = LIVE_POLICY,
    pace: TriggerSettings = AVAILABLE_NOW,
    max_error: float = monitors.MAX_PR_AUC_ERROR,
) -> DataFrame:
    """Incrementally update each model's weekly confusion counts, rates, average precision and alert flag."""
    output = output_folder(spark, output_dir)
    monitor = monitors.WeeklyMonitor(
        read_transactions(spark, input_dir), policy, output, max_error
    )
    run_stream(
        read_stream(spark, input_dir, "score_log", pace),
        monitor,
        output,
        "weekly_quality",
        pace,
    )
    return monitor.weeks.read()


def stream_review_verdicts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: DecisionPolicy = LIVE_POLICY,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Join flagged transactions with analyst verdicts; an entry is 'overdue' until an on-time verdict is processed."""
    output = output_folder(spark, output_dir)
    tracker = monitors.ReviewTracker(policy, output)
    scores, reports = (
        read_stream(spark, input_dir, table, pace)
        for table in ("score_log", "label_reports")
    )
    run_stream(
        monitors.review_events(scores, reports, policy),
        tracker,
        output,
        "review_status",
        pace,
    )
    return tracker.statuses.read()


def stream_ingest_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest transaction and identity files as they arrive, keeping the latest joined row per transaction."""
    output = output_folder(spark, output_dir)
    writer = deliveries.DeliveryWriter(output)
    run_stream(
        read_stream(spark, input_dir, "csv_lines", pace),
        writer,
        output,
        "delivered_transactions",
        pace,
    )
    output_columns = (
        KEY,
        LABEL,
        TIME,
        AMOUNT,
        "tx_hour",
        "tx_day_of_week",
        "has_identity",
        "device_type",
        "device_info",
    )
    return writer.transactions.read().select(*output_columns)


def online_boosting_layer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    model_name: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Adapt the saved model to newly confirmed labels with a few boosted stumps, without retraining it.

    Saves the result as model 'corrected'. Returns each transaction's base score, corrected score and decision.
    """
    base_model = load_serving_model(spark, models_dir or input_dir, model_name)
    output = output_folder(spark, output_dir)
    transactions = read_scoring_data(spark, input_dir, base_model)
    booster = correction.OnlineBooster(base_model, transactions, output)
    run_stream(
        read_stream(spark, input_dir, "label_reports", pace).drop("note"),
        booster,
        output,
        "correction",
        pace,
    )
    models = [base_model, booster.corrected_model()]
    save_models(output, models)
    return score_with_models(transactions, models, [KEY, LABEL]).selectExpr(
        KEY,
        LABEL,
        "results[0].score AS base_score",
        "results[1].margin - results[0].margin AS correction",
        "results[1].score AS score",
        "results[1].decision AS decision",
    )
