"""Scoring decisions and point-in-time card velocity features for live payment requests."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import StructType

from txrisk.functions.decisions import BLOCKED, FLAGGED, DecisionPolicy
from txrisk.functions.money import PARTS, join_amount, split_amount
from txrisk.functions.times import SECONDS_PER_HOUR, epoch_micros, hours_interval
from txrisk.models.model import Model
from txrisk.models.scoring import (
    INVALID,
    REQUEST_ID,
    score_requests,
    deduplicate_requests,
    is_valid_request,
)
from txrisk.operators.dominance import add_dominance_sums
from txrisk.operators.joins import salted_join
from txrisk.session import run_concurrently
from txrisk.sources.schemas import AMOUNT, CARD, SCORE_REQUESTS
from txrisk.sources.scratch import checkpoint
from txrisk.sources.tables import Folder
from txrisk.streaming.runner import BatchLog

MAX_DELAY_HOURS = 24
VELOCITY_HOURS = (1, 24)
VELOCITY_INPUTS = (REQUEST_ID, CARD, AMOUNT, "requested_at", "received_at")
VELOCITY_COLUMNS = tuple(
    f"{measure}_{hours}h" for measure in ("n", "amount") for hours in VELOCITY_HOURS
)

_MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
_DECISION_SCHEMA = f"{REQUEST_ID} bigint, requested_at timestamp_ntz, score double, decision string, review_due timestamp_ntz"
_PAYMENT_SCHEMA = ", ".join(
    f"{name} bigint" for name in (REQUEST_ID, CARD, "paid_micros", *PARTS)
)


def _is_late() -> Column:
    return col("received_at") > col("requested_at") + hours_interval(MAX_DELAY_HOURS)


def _filter_new_requests(batch: DataFrame, batch_no: int, log: BatchLog) -> DataFrame:
    """Drop late requests, then deduplicate retries within the batch and against earlier batches.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch, and a watermark would evict old IDs from state.
    """
    return checkpoint(
        log.unseen(
            deduplicate_requests(batch.filter(~_is_late())),
            [REQUEST_ID],
            batch_no,
            near=batch,
        )
    )


class DecisionWriter:
    """Scores each batch and appends to ``decisions``, ``review_queue``, ``declines`` and ``request_quarantine``."""

    def __init__(self, model: Model, policy: DecisionPolicy, output: Folder):
        self._model = model
        self._policy = policy
        self._spark = output.spark
        self.decisions = BatchLog(output, "decisions", _DECISION_SCHEMA, REQUEST_ID)
        self.review_queue = BatchLog(output, "review_queue", _DECISION_SCHEMA)
        self.declines = BatchLog(output, "declines", _DECISION_SCHEMA)
        quarantine_schema = StructType([*SCORE_REQUESTS]).add("reason", "string")
        self.quarantine = BatchLog(
            output, "request_quarantine", quarantine_schema, REQUEST_ID
        )

    def __call__(self, batch: DataFrame, batch_no: int) -> None:
        requests = _filter_new_requests(batch, batch_no, self.decisions)
        review_due = when(
            col("decision") == FLAGGED,
            col("received_at") + hours_interval(self._policy.review_hours),
        )
        scored = score_requests(
            requests, self._model, ["requested_at", "received_at"]
        ).withColumn("review_due", review_due)
        decisions = self.decisions.append(batch_no, scored)

        late = batch.filter(_is_late()).distinct().withColumn("reason", lit("late"))
        late = self.quarantine.unseen(
            late, [REQUEST_ID, "received_at"], batch_no, near=batch
        )
        invalid = requests.filter(~is_valid_request()).withColumn(
            "reason", lit(INVALID)
        )
        run_concurrently(
            self._spark,
            partial(
                self.review_queue.append,
                batch_no,
                decisions.filter(col("decision") == FLAGGED),
            ),
            partial(
                self.declines.append,
                batch_no,
                decisions.filter(col("decision") == BLOCKED),
            ),
            partial(self.quarantine.append, batch_no, late.unionByName(invalid)),
        )


class VelocityWriter:
    """Appends each batch's requests and their features to ``request_velocity``, which also serves as its state."""

    def __init__(self, output: Folder):
        features_ddl = ", ".join(
            f"{name} {'bigint' if name.startswith('n_') else 'double'}"
            for name in VELOCITY_COLUMNS
        )
        self.payments = BatchLog(
            output, "request_velocity", f"{_PAYMENT_SCHEMA}, {features_ddl}", REQUEST_ID
        )

    def __call__(self, batch: DataFrame, batch_no: int) -> None:
        requests = _filter_new_requests(batch, batch_no, self.payments)
        paid_micros = epoch_micros(col("requested_at"))
        payments = requests.withColumns(
            {"paid_micros": paid_micros, **split_amount(col(AMOUNT))}
        )
        card_payments = payments.filter(col(CARD).isNotNull())

        lookback_start = (
            lit(card_payments.agg(F.min("paid_micros")).first()[0])
            - max(VELOCITY_HOURS) * _MICROS_PER_HOUR
        )
        recent = (
            self.payments.read(before=batch_no)
            .filter(col("paid_micros") >= lookback_start)
            .drop(*VELOCITY_COLUMNS)
        )
        history = salted_join(
            recent, card_payments.select(CARD).distinct(), [CARD], REQUEST_ID
        )
        self.payments.append(
            batch_no,
            payments.join(
                compute_velocity_on_arrival(card_payments, history), REQUEST_ID, "left"
            ),
        )


def compute_velocity_on_arrival(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the card's payment count and spend per lookback window, as of each new payment's arrival.

    A window total is the cumulative sum up to the payment minus the cumulative sum before the window start.
    Each new payment therefore gets one zero-weight marker row per window, and every row gets the sums of the rows
    that precede it in both arrival time and event time. ``history`` must have arrived before every new payment.
    """
    weight_columns = ("n", *PARTS)
    is_new = col("received_at").isNotNull()
    hours_back = col("hours_back")
    points = (
        payments.unionByName(history, allowMissingColumns=True)
        .withColumn("n", lit(1))
        .withColumn(
            "hours_back",
            explode(when(is_new, lit([0, *VELOCITY_HOURS])).otherwise(lit([0]))),
        )
        .select(
            CARD,
            REQUEST_ID,
            "received_at",
            hours_back,
            (-hours_back).alias("markers_first"),
            (col("paid_micros") - hours_back * _MICROS_PER_HOUR).alias("moment"),
            *(
                when(hours_back == 0, col(name)).otherwise(0).cast("bigint").alias(name)
                for name in weight_columns
            ),
        )
    )
    arrival_order = ["received_at", REQUEST_ID, "markers_first"]
    event_time_order = ["moment", "markers_first", "received_at", REQUEST_ID]
    cumulative_sums = add_dominance_sums(
        points, CARD, arrival_order, event_time_order, weight_columns
    )

    def sum_over_window(name: str, hours: int) -> Column:
        sign = when(hours_back == 0, 1).when(hours_back == hours, -1)
        return F.sum(sign * (col(f"{name}_before") + col(name)))

    counts = [sum_over_window("n", hours) for hours in VELOCITY_HOURS]
    amounts = [
        join_amount(*(sum_over_window(part, hours) for part in PARTS))
        for hours in VELOCITY_HOURS
    ]
    features = (
        total.alias(name) for name, total in zip(VELOCITY_COLUMNS, counts + amounts)
    )
    return cumulative_sums.filter(is_new).groupBy(REQUEST_ID).agg(*features)
