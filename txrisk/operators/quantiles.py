"""Exact order statistics of many columns without sorting or shuffling rows.

The first pass builds a logarithmic histogram of each series, tracking the min and max of each bucket.
If the bucket containing a target rank has a single distinct value, that value is the result. Otherwise,
the next pass subdivides only that bucket, reading only the columns with unresolved ranks. Each pass
narrows the range 4,096-fold and returns a number of buckets that does not depend on the row count.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, first, var_pop

from txrisk.functions import sql
from txrisk.functions.matrices import blocks, to_matrix
from txrisk.operators.wide import melt

_DIVISIONS = 4_096

# With at least this many series, the first pass aggregates column by column instead of unpivoting to rows.
_MANY_SERIES = 32
_COUNT_BATCH_ROWS = 30_000

# 128 buckets per factor of e up to the range of a 64-bit integer; infinities get separate buckets.
_MAGNITUDE = "abs(double(value))"
_LOG_BUCKET = f"int(signum(value) * 128 * if({_MAGNITUDE} = double('inf'), 45, least(log1p({_MAGNITUDE}), 44)))"


class _Bucket(NamedTuple):
    low: float
    high: float
    count: int
    mean: float
    variance: float


class RankedValue(NamedTuple):
    """The value at a rank and the number of ties preceding that rank."""

    value: float
    earlier_ties: int


def _histograms(
    values: DataFrame, n_series: int, bucket_sql: str
) -> list[list[_Bucket]]:
    buckets_df = values.groupBy("series_no", F.expr(bucket_sql).alias("bucket")).agg(
        F.min("value"), F.max("value"), F.count("*"), avg("value"), var_pop("value")
    )
    return _collect_histograms(buckets_df, n_series)


def _build_initial_histograms(
    df: DataFrame, series: Sequence[str], array_sql: str | None
) -> list[list[_Bucket]]:
    if len(series) < _MANY_SERIES:
        return _histograms(melt(df, series), len(series), _LOG_BUCKET) if series else []
    expressions = [array_sql] if array_sql else series
    series_df = df.selectExpr(
        *(f"{expr} AS series_{i}" for i, expr in enumerate(expressions))
    )
    dtype = "double" if array_sql else series_df.dtypes[0][1]
    schema = f"series_no bigint, bucket bigint, low {dtype}, high {dtype}, n bigint, mean double, variance double"
    bucket_window = Window.partitionBy("series_no", "bucket")
    n = col("n")
    variance = F.sum(
        n * (col("variance") + (col("mean") - col("whole_mean")) ** 2)
    ) / F.sum(n)
    buckets_df = (
        series_df.mapInArrow(_count_log_buckets, schema)
        .withColumn(
            "whole_mean",
            F.sum(n * col("mean")).over(bucket_window) / F.sum(n).over(bucket_window),
        )
        .groupBy("series_no", "bucket")
        .agg(F.min("low"), F.max("high"), F.sum(n), first("whole_mean"), variance)
    )
    return _collect_histograms(buckets_df, len(series))


def _count_log_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a logarithmic histogram for each series in one partition."""
    histograms: dict[int, list[np.ndarray]] = {}
    for table in blocks(batches, _COUNT_BATCH_ROWS):
        for series_no, column in enumerate(_non_null_values(table)):
            values, counts = np.unique(column, return_counts=True)
            if len(values):
                means = values.astype(float)
                log_magnitudes = np.where(
                    np.isinf(means), 45, np.minimum(np.log1p(np.abs(means)), 44)
                )
                batch_stats = (
                    (np.sign(means) * 128 * log_magnitudes).astype(int),
                    values,
                    values,
                    counts,
                    means,
                    np.zeros(len(values)),
                )
                combined_stats = (
                    map(np.concatenate, zip(histograms[series_no], batch_stats))
                    if series_no in histograms
                    else batch_stats
                )
                histograms[series_no] = _merge_buckets(*combined_stats)
    if histograms:
        series_stats = (
            (np.full(len(stats[0]), series_no), *stats)
            for series_no, stats in histograms.items()
        )
        names = ["series_no", "bucket", "low", "high", "n", "mean", "variance"]
        yield pa.record_batch(
            [np.concatenate(field) for field in zip(*series_stats)], names
        )


def _non_null_values(table: pa.Table) -> Iterator[np.ndarray]:
    """Yield the non-null values of each series, from one column per series or a single array column."""
    if not pa.types.is_list(table.schema[0].type):
        yield from (column.drop_null().to_numpy() for column in table.columns)
        return
    for series_chunks in zip(
        *(to_matrix(chunk).T for chunk in table.columns[0].chunks if len(chunk))
    ):
        values = np.concatenate(series_chunks)
        yield values[~np.isnan(values)]


def _merge_buckets(*fields: np.ndarray) -> list[np.ndarray]:
    """Merge (bucket, low, high, count, mean, variance) entries by bucket."""
    order = fields[0].argsort(kind="stable")
    buckets, lows, highs, counts, means, variances = (field[order] for field in fields)
    unique_buckets, starts, inverse = np.unique(
        buckets, return_index=True, return_inverse=True
    )
    total = np.add.reduceat(counts, starts)
    with np.errstate(invalid="ignore", over="ignore"):
        mean = np.add.reduceat(counts * means, starts) / total
        variance = (
            np.add.reduceat(counts * (variances + (means - mean[inverse]) ** 2), starts)
            / total
        )
    return [
        unique_buckets,
        np.minimum.reduceat(lows, starts),
        np.maximum.reduceat(highs, starts),
        total,
        mean,
        variance,
    ]


def _collect_histograms(buckets_df: DataFrame, n_series: int) -> list[list[_Bucket]]:
    histograms = [[] for _ in range(n_series)]
    for series_no, _, *fields in zip(*buckets_df.toArrow().to_pydict().values()):
        histograms[series_no].append(_Bucket(*fields))
    return [sorted(histogram) for histogram in histograms]


def _locate_rank(histogram: Sequence[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing a rank and the rank's offset within that bucket."""
    for bucket in histogram:
        if rank < bucket.count:
            return bucket, rank
        rank -= bucket.count
    raise IndexError("rank beyond the last value")


class Distributions:
    """Distributions of SQL expressions over a DataFrame, all DOUBLE or all BIGINT. Nulls are ignored.

    Series are identified by their list index. The DataFrame is scanned more than once, so it
    should be a materialised table or a cheap, deterministic view of one.

    ``array_sql`` optionally provides the same DOUBLE series as one array expression, with NaN for null.
    Tasks read one long array faster than hundreds of columns.
    """

    def __init__(
        self, df: DataFrame, series: Sequence[str], array_sql: str | None = None
    ):
        self._frame = df
        self._series = list(series)
        self._histograms = _build_initial_histograms(df, self._series, array_sql)
        self.counts = [
            sum(bucket.count for bucket in histogram) for histogram in self._histograms
        ]

    def moments(self, series_no: int) -> tuple[float | None, float | None]:
        """Return the mean and population variance. The variance of a constant series is exactly 0."""
        histogram = self._histograms[series_no]
        count = self.counts[series_no]
        if not histogram:
            return None, None
        if histogram[0].low == histogram[-1].high:
            return histogram[0].low, 0.0
        mean = sum(bucket.count * bucket.mean for bucket in histogram) / count
        deltas = (bucket.mean - mean for bucket in histogram)
        return (
            mean,
            sum(
                bucket.count * (bucket.variance + delta * delta)
                for bucket, delta in zip(histogram, deltas)
            )
            / count,
        )

    def at_ranks(
        self, targets: Iterable[tuple[int, int]]
    ) -> dict[tuple[int, int], RankedValue]:
        """Return the value at each (series_no, rank), where rank 0 is the series minimum."""
        locations = {
            (series_no, rank): _locate_rank(self._histograms[series_no], rank)
            for series_no, rank in targets
        }
        while unresolved := {
            (i, bucket)
            for (i, _), (bucket, _) in locations.items()
            if bucket.low != bucket.high
        }:
            refined = self._divide(sorted(unresolved))
            for target, (bucket, rank) in locations.items():
                if (target[0], bucket) in refined:
                    locations[target] = _locate_rank(refined[target[0], bucket], rank)
        return {
            target: RankedValue(bucket.low, rank)
            for target, (bucket, rank) in locations.items()
        }

    def quantiles(self, probabilities: Sequence[float]) -> list[list[float | None]]:
        """Return exact quantiles per series using linear interpolation. Quantiles of an empty series are None."""
        positions = {
            (series_no, probability): probability * (count - 1)
            for series_no, count in enumerate(self.counts)
            for probability in probabilities
            if count
        }
        ranked_values = self.at_ranks(
            (i, rank)
            for (i, _), pos in positions.items()
            for rank in (math.floor(pos), math.ceil(pos))
        )

        def interpolate_quantile(series_no: int, probability: float) -> float | None:
            position = positions.get((series_no, probability))
            if position is None:
                return None
            low = ranked_values[series_no, math.floor(position)].value
            high = ranked_values[series_no, math.ceil(position)].value
            return low if low == high else low + (high - low) * (position % 1)

        return [
            [interpolate_quantile(i, probability) for probability in probabilities]
            for i in range(len(self.counts))
        ]

    def _divide(
        self, mixed: Sequence[tuple[int, _Bucket]]
    ) -> dict[tuple[int, _Bucket], list[_Bucket]]:
        """Build a finer histogram for each (series_no, bucket) pair in a single pass."""
        filtered_exprs = [
            f"if({self._series[i]} >= {sql.numeric_literal(bucket.low)} AND {self._series[i]} <= {sql.numeric_literal(bucket.high)},"
            f" {self._series[i]}, NULL)"
            for i, bucket in mixed
        ]
        low = (
            sql.array(sql.numeric_literal(bucket.low) for _, bucket in mixed)
            + "[series_no]"
        )
        width = (
            sql.array(
                sql.numeric_literal(bucket.high - bucket.low) for _, bucket in mixed
            )
            + "[series_no]"
        )
        linear_bucket_sql = f"int((value - {low}) / {width} * {_DIVISIONS})"
        return dict(
            zip(
                mixed,
                _histograms(
                    melt(self._frame, filtered_exprs), len(mixed), linear_bucket_sql
                ),
            )
        )
