"""Online gradient boosting that corrects a saved tree model using streamed label reports (verdicts).

Each micro-batch fits a few decision stumps with Newton steps on the log loss. Candidate splits are limited
to those in the saved model, and stumps that share a split are merged, so the size of the correction is
bounded by the size of the model regardless of how long the stream runs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_date, when

from txrisk.functions.decisions import sigmoid
from txrisk.functions.matrices import to_matrix
from txrisk.functions.times import SECONDS_PER_DAY, transaction_date
from txrisk.ingest.labels import latest_verdicts
from txrisk.models.model import Model
from txrisk.models.scoring import build_model_inputs
from txrisk.models.trees import Node
from txrisk.sources import parts
from txrisk.sources.schemas import KEY, LABEL, TIME
from txrisk.sources.scratch import checkpoint
from txrisk.sources.tables import Folder, create_small_dataframe
from txrisk.streaming.runner import BatchLog

CORRECTED = "corrected"
STUMPS_PER_BATCH = 5
LEARNING_RATE = 0.3

# Added to each leaf's Hessian sum to shrink its value, so a small number of verdicts has little effect.
_LEAF_L2_PENALTY = 5.0

_SIDES = ("left", "right")
_SUM_COLUMNS = [
    f"{side}_{name}" for side in _SIDES for name in ("residual", "curvature", "cover")
]


class Stump(NamedTuple):
    """A decision tree with a single split."""

    feature_no: int
    split_at: float
    left_value: float
    right_value: float
    left_cover: float
    right_cover: float

    def margin(self) -> Column:
        return when(
            col("inputs")[self.feature_no] < self.split_at, self.left_value
        ).otherwise(self.right_value)

    def as_tree(self) -> Node:
        left = Node(self.left_cover, self.left_value)
        right = Node(self.right_cover, self.right_value)
        return Node(
            left.cover + right.cover, 0.0, self.feature_no, self.split_at, left, right
        )


_SPLIT_SCHEMA = "feature_no bigint, split_at double"
_LEAF_FIELDS = Stump._fields[2:]
_STUMP_SCHEMA = ", ".join([_SPLIT_SCHEMA, *(f"{name} double" for name in _LEAF_FIELDS)])
_VERDICT_SCHEMA = (
    f"{KEY} bigint, reported_at timestamp_ntz, report_id bigint, {LABEL} int"
)


class OnlineBooster:
    """Fits stumps on each batch of label reports and appends to ``applied_verdicts`` and ``correction_stumps``.

    Reports that were already applied or have been superseded are ignored. Stored labels are never read,
    since they are not available in production.
    """

    def __init__(self, model: Model, transactions: DataFrame, output: Folder):
        self._model = model
        self._transactions = transactions
        self._spark = output.spark
        split_nodes = (
            node
            for tree in model.trees
            for node in tree.breadth_first()
            if not node.is_leaf
        )
        self._splits = sorted(
            {(node.feature_no, node.split_at) for node in split_nodes}
        )
        self._stumps = BatchLog(output, "correction_stumps", _STUMP_SCHEMA)
        self._verdicts = BatchLog(output, "applied_verdicts", _VERDICT_SCHEMA, KEY)

    def corrected_model(self, before: int | None = None) -> Model:
        """Return the saved model plus the stumps from all batches, or from batches earlier than ``before``."""
        merged = (
            self._stumps.read(before)
            .groupBy("feature_no", "split_at")
            .sum(*_LEAF_FIELDS)
        )
        stumps = tuple(Stump(*row).as_tree() for row in sorted(merged.collect()))
        return replace(self._model, name=CORRECTED, trees=self._model.trees + stumps)

    def __call__(self, reports: DataFrame, batch_no: int) -> None:
        train_df = self._training_rows(
            self._verdicts.append(batch_no, self._news(reports, batch_no)), batch_no
        )
        is_fraud = col(LABEL) == 1
        score = sigmoid(col("margin"))
        fraud_error, legit_error = train_df.agg(
            F.sum(when(is_fraud, 1 - score)), F.sum(when(~is_fraud, score))
        ).first()
        stumps = []
        if self._splits and fraud_error and legit_error:
            # Weight the classes so the residuals sum to zero. The stumps then re-rank transactions
            # instead of raising all scores, which keeps the decision thresholds valid.
            train_df = train_df.withColumn(
                "weight", when(is_fraud, 1.0).otherwise(fraud_error / legit_error)
            )
            while len(stumps) < STUMPS_PER_BATCH and (
                stump := _find_best_stump(train_df, self._splits)
            ):
                train_df = train_df.withColumn("margin", col("margin") + stump.margin())
                stumps.append(stump)
        self._stumps.append(
            batch_no, create_small_dataframe(self._spark, stumps, _STUMP_SCHEMA)
        )

    def _news(self, reports: DataFrame, batch_no: int) -> DataFrame:
        """Return each transaction's latest verdict in the batch, if it is newer than all those already applied."""
        applied = latest_verdicts(self._verdicts.read(batch_no, near=reports))
        sort_key = struct("reported_at", "report_id")
        joined = latest_verdicts(reports).join(
            applied.select(KEY, sort_key.alias("applied")), KEY, "left"
        )
        return joined.filter(col("applied").isNull() | (sort_key > col("applied")))

    def _training_rows(self, new_verdicts: DataFrame, batch_no: int) -> DataFrame:
        """Build a training set from all transactions on the same dates as the newly labelled ones.

        Transactions without a verdict are treated as legitimate. Training on verdicts alone would introduce
        selection bias, because a low-scoring transaction is reported only if it was fraud.
        """
        candidates = self._transactions.filter(
            parts.within(
                KEY, parts.stretches_of(new_verdicts, KEY, parts.IDS_PER_BUCKET)
            )
        )
        labelled_times = checkpoint(
            candidates.join(new_verdicts, KEY, "left_semi").select(TIME)
        )
        day = unix_date(transaction_date())
        same_day_df = self._transactions.filter(
            parts.within(
                TIME, parts.stretches_of(labelled_times, TIME, SECONDS_PER_DAY)
            )
        )
        same_day_df = same_day_df.filter(day.isin(parts.parts_of(labelled_times, day)))
        labels = latest_verdicts(
            self._verdicts.read(batch_no + 1, near=same_day_df)
        ).select(KEY, LABEL)
        model = self.corrected_model(before=batch_no)
        labelled = (
            build_model_inputs(same_day_df, model, [KEY])
            .join(labels, KEY, "left")
            .fillna({LABEL: 0})
        )
        return checkpoint(
            labelled.select(LABEL, "inputs", model.margin().alias("margin"))
        )


def _find_best_stump(
    train_df: DataFrame, splits: Sequence[tuple[int, float]]
) -> Stump | None:
    """Return the stump whose Newton step reduces the loss most. Each task aggregates all splits in one pass."""
    feature_indices, thresholds = (np.array(values) for values in zip(*splits))

    def aggregate_split_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_SUM_COLUMNS), len(splits)))
        for batch in batches:
            left_mask = to_matrix(batch["inputs"])[:, feature_indices] < thresholds
            row_stats = np.stack(
                [
                    batch["residual"].to_numpy(),
                    batch["curvature"].to_numpy(),
                    np.ones(batch.num_rows),
                ]
            )
            sums += np.vstack([row_stats @ left_mask, row_stats @ ~left_mask])
        yield pa.record_batch(
            {
                "feature_no": feature_indices,
                "split_at": thresholds,
                **dict(zip(_SUM_COLUMNS, sums)),
            }
        )

    score = sigmoid(col("margin"))
    weight = col("weight")
    residual = weight * (col(LABEL) - score)
    hessian = weight * score * (1 - score)
    newton_steps = [
        col(f"{side}_residual") / (col(f"{side}_curvature") + _LEAF_L2_PENALTY)
        for side in _SIDES
    ]
    gain = sum(
        step * col(f"{side}_residual") for side, step in zip(_SIDES, newton_steps)
    )
    best_split = (
        train_df.select(
            "inputs", residual.alias("residual"), hessian.alias("curvature")
        )
        .mapInArrow(
            aggregate_split_stats,
            ", ".join([_SPLIT_SCHEMA, *(f"{name} double" for name in _SUM_COLUMNS)]),
        )
        .groupBy("feature_no", "split_at")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .filter("left_cover > 0 AND right_cover > 0")
        .orderBy(gain.desc(), "feature_no", "split_at")
        .select(
            "feature_no",
            "split_at",
            *(LEARNING_RATE * step for step in newton_steps),
            "left_cover",
            "right_cover",
        )
        .first()
    )
    return Stump(*best_split) if best_split else None
