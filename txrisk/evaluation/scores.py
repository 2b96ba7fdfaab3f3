"""Join model scores with transaction labels.

Metrics are computed from *label counts*: rows with a ``score`` and the number of ``frauds`` and ``legits``
with that score. A row can represent a single transaction or an aggregate of transactions with the same score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan

from txrisk.sources.schemas import KEY, LABEL
from txrisk.sources.tables import read_table, read_transactions

MODEL = "model_name"


def with_label_counts(scored_df: DataFrame) -> DataFrame:
    """Add the ``frauds`` and ``legits`` count columns to rows with a score and a label."""
    return scored_df.withColumns({"frauds": col(LABEL), "legits": 1 - col(LABEL)})


def sum_counts_by_score(
    label_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum label counts per group and distinct score."""
    return label_counts.groupBy(*group_cols, "score").agg(
        F.sum("frauds").alias("frauds"), F.sum("legits").alias("legits")
    )


def has_score() -> Column:
    return col("score").isNotNull() & ~isnan("score")


def join_scores_with_labels(
    score_log: DataFrame,
    transactions: DataFrame,
    from_log: Sequence[Column] = (),
    from_transactions: Sequence[str] = (),
) -> DataFrame:
    """Join valid scores to labels, returning label counts and any requested columns per model and transaction.

    Scores are deduplicated before the join, so partial aggregation reduces heavily duplicated rows within each task.
    """
    scores = (
        score_log.filter(has_score()).select(KEY, MODEL, "score", *from_log).distinct()
    )
    return with_label_counts(
        scores.join(transactions.select(KEY, LABEL, *from_transactions), KEY)
    )


def read_labelled_scores(
    spark: SparkSession,
    input_dir: str,
    from_log: Sequence[Column] = (),
    from_transactions: Sequence[str] = (),
    model: str | None = None,
) -> DataFrame:
    """Apply ``join_scores_with_labels`` to the tables in ``input_dir``, optionally filtering to one model."""
    score_log = read_table(spark, input_dir, "score_log")
    if model is not None:
        score_log = score_log.filter(col(MODEL) == model)
    return join_scores_with_labels(
        score_log, read_transactions(spark, input_dir), from_log, from_transactions
    )
