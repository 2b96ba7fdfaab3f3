"""Population stability index (PSI) per feature and week, relative to the training period.

Rows are aggregated map-side into counts per (feature, week, bin). Categorical bins stay in a
DataFrame, so there is no limit on a feature's cardinality.
"""

import datetime
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, isnull, lit, log, when

from txrisk.features import splits
from txrisk.features.preprocessor import cast_double_sql, cast_string_sql
from txrisk.functions import sql
from txrisk.functions.times import period_start, transaction_date
from txrisk.ingest.snapshot import feature_columns
from txrisk.monitoring.drift import WEEK
from txrisk.operators.quantiles import Distributions
from txrisk.operators.wide import melt, union_all
from txrisk.sources.scratch import checkpoint

# Lower bound on a bin's share of rows, which keeps the logarithm finite.
MIN_SHARE = 1e-4
N_BINS = 10

# Excluded from PSI because they vary with the calendar, not with behaviour.
_DATE_FEATURES = ("tx_day_of_week", "tx_day_of_month", "tx_month")


def compute_weekly_psi(snapshot: DataFrame, training_ends: datetime.date) -> DataFrame:
    """Return (feature, week_start, n_total, n_missing, psi); ``psi`` is null for a feature without training values."""
    numeric_cols, categorical_cols = feature_columns(snapshot.drop(*_DATE_FEATURES))
    bin_counts = checkpoint(
        _count_bins(
            snapshot, numeric_cols, categorical_cols, splits.is_before(training_ends)
        )
    )
    n_train = bin_counts.filter("feature_no = 0").agg(F.sum("n_train")).first()[0] or 1

    # Values unseen in training share one bin, separate from the missing-value bin.
    with_expected = bin_counts.withColumn(
        "n_expected", F.sum("n_train").over(Window.partitionBy("feature_no", "bin"))
    )
    training_bin = when(col("n_expected") > 0, col("bin"))
    merged_bins = with_expected.groupBy(
        "feature_no",
        WEEK,
        training_bin,
        isnull("bin").alias("is_missing"),
        "n_expected",
    ).agg(_sum("n"))
    weekly_totals = (
        bin_counts.filter("feature_no = 0")
        .groupBy(WEEK)
        .agg(F.sum("n").alias("n_total"))
    )

    # Start from the PSI of a week in which every training bin is empty, then correct for the non-empty bins.
    expected_share = col("n_expected") / n_train
    empty_bin_term = when(
        expected_share > 0, _psi_term(lit(0.0), expected_share)
    ).otherwise(0.0)
    baselines = (
        bin_counts.groupBy("feature_no", "bin")
        .agg(F.sum("n_train").alias("n_expected"))
        .groupBy("feature_no")
        .agg(when(F.count(training_bin) > 0, F.sum(empty_bin_term)).alias("baseline"))
    )
    correction = F.sum(
        _psi_term(col("n") / col("n_total"), expected_share) - empty_bin_term
    )
    weekly_stats = (
        merged_bins.join(broadcast(weekly_totals), WEEK)
        .groupBy("feature_no", WEEK, "n_total")
        .agg(
            F.sum(col("n") * col("is_missing").cast("int")).alias("n_missing"),
            correction.alias("correction"),
        )
    )
    feature_sql = f"{sql.array(map(sql.text, [*numeric_cols, *categorical_cols]))}[feature_no] AS feature"
    psi_sql = "abs(baseline + correction) AS psi"
    return weekly_stats.join(baselines, "feature_no").selectExpr(
        feature_sql, WEEK, "n_total", "n_missing", psi_sql
    )


def _sum(name: str) -> Column:
    return F.sum(name).alias(name)


def _psi_term(actual: Column, expected: Column) -> Column:
    actual, expected = (greatest(share, lit(MIN_SHARE)) for share in (actual, expected))
    return (actual - expected) * log(actual / expected)


def _count_bins(
    snapshot: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    is_train: Column,
) -> DataFrame:
    """Return bin counts as (feature_no, week_start, bin, n, n_train).

    ``bin`` is the category, the number of bin edges below a numeric value, or null for a missing value.
    """
    numeric_exprs = [*map(cast_double_sql, numeric_cols)]
    df = snapshot.withColumns(
        {WEEK: period_start(transaction_date(), "week"), "is_train": is_train}
    )
    partial_counts = []
    if numeric_exprs:
        count_partition = partial(
            _count_numeric_bins,
            edges=np.array(
                _compute_decile_edges(snapshot.filter(is_train), numeric_exprs)
            ),
        )
        numeric_df = df.selectExpr(
            WEEK,
            "is_train",
            *(f"{expr} AS number_{i}" for i, expr in enumerate(numeric_exprs)),
        )
        numeric_counts = numeric_df.mapInArrow(
            count_partition,
            f"feature_no bigint, {WEEK} date, is_train boolean, bin bigint, n bigint",
        )
        partial_counts.append(
            numeric_counts.withColumn("bin", col("bin").cast("string"))
        )
    if categorical_cols:
        melted_df = melt(
            df,
            [*map(cast_string_sql, categorical_cols)],
            keep=[WEEK, "is_train"],
            with_nulls=True,
        )
        feature_no_sql = f"series_no + {len(numeric_cols)} AS feature_no"
        partial_counts.append(
            melted_df.selectExpr(
                feature_no_sql, WEEK, "is_train", "value AS bin", "1L AS n"
            )
        )
    grouped = union_all(partial_counts).groupBy(
        col("feature_no").cast("int").alias("feature_no"), WEEK, "bin"
    )
    return grouped.agg(
        _sum("n"), F.sum(when(col("is_train"), col("n")).otherwise(0)).alias("n_train")
    )


def _count_numeric_bins(
    batches: Iterator[pa.RecordBatch], edges: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition of (week_start, is_train, *features) into (feature_no, week_start, is_train, bin, n)."""
    histograms = defaultdict(lambda: np.zeros((len(edges), N_BINS + 1), np.int64))
    for batch in batches:
        weeks = batch[WEEK].dictionary_encode(null_encoding="encode")
        is_train = batch["is_train"].fill_null(False).to_numpy(zero_copy_only=False)
        offsets = (2 * weeks.indices.to_numpy().astype(np.intp) + is_train) * (
            N_BINS + 1
        )
        counts = np.empty((len(edges), len(weeks.dictionary), 2, N_BINS + 1), np.int64)
        for feature_counts, feature_edges, column in zip(
            counts, edges, batch.columns[2:]
        ):
            values = column.to_numpy(zero_copy_only=False)
            bins = (values > feature_edges[:, None]).sum(
                axis=0, dtype=np.uint8
            ) + np.isnan(values) * np.uint8(N_BINS)
            feature_counts.flat = np.bincount(
                offsets + bins, minlength=feature_counts.size
            )
        for week_idx, week in enumerate(weeks.dictionary.to_pylist()):
            histograms[week, False] += counts[:, week_idx, 0]
            histograms[week, True] += counts[:, week_idx, 1]
    for (week, is_train), counts in histograms.items():
        features, bins = counts.nonzero()
        period_arrays = pa.array([week] * len(bins), pa.date32()), pa.array(
            [is_train] * len(bins), pa.bool_()
        )
        arrays = [
            pa.array(features),
            *period_arrays,
            pa.array(bins, mask=bins == N_BINS),
            pa.array(counts[features, bins]),
        ]
        yield pa.record_batch(arrays, ["feature_no", WEEK, "is_train", "bin", "n"])


def _compute_decile_edges(
    train_df: DataFrame, feature_exprs: Sequence[str]
) -> list[list[float]]:
    """Return the nine nearest-rank decile edges for each feature, or zeros for a feature with no values."""
    distributions = Distributions(train_df, feature_exprs)
    ranks = [
        [(i, (k * count - 1) // N_BINS) for k in range(1, N_BINS)]
        for i, count in enumerate(distributions.counts)
    ]
    quantiles = distributions.at_ranks(
        key for feature_ranks in ranks for key in feature_ranks if key[1] >= 0
    )
    return [
        [quantiles[key].value if key in quantiles else 0.0 for key in feature_ranks]
        for feature_ranks in ranks
    ]
