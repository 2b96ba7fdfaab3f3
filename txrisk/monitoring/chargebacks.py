"""Chargeback loss development by monthly cohort and weeks since payment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from txrisk.functions.missing import null_if_nan
from txrisk.functions.times import (
    SECONDS_PER_DAY,
    EPOCH,
    period_start,
    seconds_between,
    transaction_date,
)
from txrisk.ingest.labels import latest_verdicts
from txrisk.monitoring.drift import MONTH
from txrisk.sources.schemas import AMOUNT, KEY, LABEL, TIME

# Minimum and maximum processor fee per chargeback, in dollars.
FEE_LOW, FEE_HIGH = 15, 100


def compute_loss_development(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute chargeback counts, amounts and running totals by payment month and lag in whole weeks.

    A transaction counts as charged back if its latest resolved chargeback report labels it as fraud. Once a
    month's ``cumulative_rate`` plateaus, its labels are mature enough to train on.
    """
    resolved_reports = latest_verdicts(reports.filter(col("channel") == "chargeback"))
    payments = transactions.select(
        KEY, TIME, AMOUNT, period_start(transaction_date(), "month").alias(MONTH)
    )
    lag_seconds = seconds_between(
        expr(f"TIMESTAMP_NTZ'{EPOCH}'"), col("reported_at")
    ) - col(TIME)
    weekly_losses = (
        payments.join(resolved_reports.filter(col(LABEL) == 1), KEY)
        .withColumn("waited", lag_seconds)
        .groupBy(
            MONTH,
            expr(f"int(greatest(waited, 0) div {7 * SECONDS_PER_DAY})").alias(
                "lag_weeks"
            ),
        )
        .agg(
            count("*").alias("n_chargebacks"),
            F.sum(coalesce(null_if_nan(AMOUNT), lit(0.0))).alias("lost_amount"),
        )
    )
    cumulative_window = Window.partitionBy(MONTH).orderBy("lag_weeks")
    running_count, running_amount = (
        F.sum(name).over(cumulative_window) for name in ("n_chargebacks", "lost_amount")
    )
    return weekly_losses.join(
        payments.groupBy(MONTH).agg(count("*").alias("n_transactions")), MONTH
    ).select(
        *(MONTH, "lag_weeks", "n_transactions", "n_chargebacks", "lost_amount"),
        (running_count / col("n_transactions")).alias("cumulative_rate"),
        (running_amount + FEE_LOW * running_count).alias("cumulative_loss_low"),
        (running_amount + FEE_HIGH * running_count).alias("cumulative_loss_high"),
    )
