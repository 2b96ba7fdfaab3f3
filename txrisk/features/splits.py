"""Exact-size samples, splits and folds that are reproducible across jobs.

Each transaction gets a random key by hashing its id. A sample of n rows consists of the n smallest
keys, so it is defined by a single cutoff. Once the cutoff is known, membership is a row-level
predicate that needs no sort, shuffle or join, regardless of table width.
"""

import datetime
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from txrisk.functions import sql
from txrisk.functions.draws import SEED, random_key, random_key_sql
from txrisk.functions.times import date_to_offset
from txrisk.operators.quantiles import Distributions
from txrisk.sources.schemas import KEY, LABEL, TIME

TRAIN = "train"
VALIDATION = "validation"
UNUSED = "unused"
VALIDATION_SHARE = 0.2

# Exclusive end date of the training set for date-based splits.
TRAINING_ENDS = datetime.date(2018, 5, 1)


@dataclass(frozen=True)
class StratifiedSample:
    """A sample defined by one random key cutoff per class. The sequences are indexed by label."""

    purpose: str
    seed: int
    n_rows: Sequence[int]
    n_drawn: Sequence[int]
    last_tickets: Sequence[int | None]

    def holds(self) -> Column:
        """Return a predicate matching the transactions in this sample."""
        return (
            random_key(self.purpose, self.seed)
            <= lookup_by_class(self.last_tickets, "bigint")
        ).eqNullSafe(True)


class StratifiedSampler:
    """Samples the smallest random keys in each class, so smaller samples are subsets of larger ones."""

    def __init__(self, transactions: DataFrame, purpose: str, seed: int = SEED):
        self._purpose, self._seed = purpose, seed
        key_exprs = [
            f"if({LABEL} = {label}, {random_key_sql(purpose, seed)}, NULL)"
            for label in (0, 1)
        ]
        self._tickets = Distributions(transactions.select(KEY, LABEL), key_exprs)
        self.n_rows = self._tickets.counts

    def draw(self, *allocations: Sequence[int]) -> list[StratifiedSample]:
        """Return one sample for each allocation of (legitimate, fraudulent) row counts."""
        keys_by_rank = self._tickets.at_ranks(
            (label, n - 1)
            for counts in allocations
            for label, n in enumerate(counts)
            if n
        )

        def get_cutoffs(counts: Sequence[int]) -> list[int | None]:
            return [
                keys_by_rank[label, n - 1].value if n else None
                for label, n in enumerate(counts)
            ]

        return [
            StratifiedSample(
                self._purpose,
                self._seed,
                self.n_rows,
                list(counts),
                get_cutoffs(counts),
            )
            for counts in allocations
        ]

    def share(self, fraction: float) -> list[int]:
        """Return the per-class row counts for the given sampling fraction."""
        return [round_half_up(fraction * n) for n in self.n_rows]


def lookup_by_class(values: Sequence[float | None], dtype: str) -> Column:
    """Return the entry of ``values`` for each row's class label."""
    return when(col(LABEL) == 1, values[1]).otherwise(values[0]).cast(dtype)


def round_half_up(value: float) -> int:
    return math.floor(value + 0.5)


def allocate_stratified_counts(class_counts: Sequence[int], size: int) -> list[int]:
    """Allocate ``size`` rows (or all, if there are fewer) across classes, preserving the fraud rate."""
    total = sum(class_counts)
    if size >= total:
        return list(class_counts)
    n_fraud = round_half_up(size * class_counts[1] / total)
    return [size - n_fraud, n_fraud]


def split_name(is_validation: Column) -> Column:
    return when(is_validation, VALIDATION).otherwise(TRAIN).alias("split")


def sample_validation_rows(
    transactions: DataFrame, fraction: float = VALIDATION_SHARE, seed: int = SEED
) -> StratifiedSample:
    """Sample the stratified validation set: ``fraction`` of each class, rounded to the nearest row."""
    sampler = StratifiedSampler(transactions, VALIDATION, seed)
    return sampler.draw(sampler.share(fraction))[0]


def build_split_conditions(
    transactions: DataFrame, n_train: int, seed: int = SEED
) -> tuple[Column, Column]:
    """Return predicates for the ``sample_validation_rows`` set and a disjoint stratified sample of ``n_train`` rows."""
    sampler = StratifiedSampler(transactions, VALIDATION, seed)
    validation_counts = sampler.share(VALIDATION_SHARE)
    train_counts = allocate_stratified_counts(
        [n - n_val for n, n_val in zip(sampler.n_rows, validation_counts)], n_train
    )
    validation, combined = sampler.draw(
        validation_counts,
        [n_val + n for n_val, n in zip(validation_counts, train_counts)],
    )
    return validation.holds(), combined.holds() & ~validation.holds()


def assign_stratified_folds(
    transactions: DataFrame, n_folds: int, seed: int = SEED
) -> Column:
    """Return each row's 1-based fold number. Within each class, fold sizes differ by at most one."""
    sampler = StratifiedSampler(transactions, "folds", seed)
    cumulative_folds = sampler.draw(
        *([n * fold // n_folds for n in sampler.n_rows] for fold in range(1, n_folds))
    )
    return sum(((~subset.holds()).cast("int") for subset in cumulative_folds), lit(1))


def sample(transactions: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer."""
    key_distribution = Distributions(
        transactions.select(KEY), [random_key_sql("sample", seed)]
    )
    if size >= key_distribution.counts[0]:
        return transactions
    return transactions.filter(
        random_key("sample", seed)
        < key_distribution.at_ranks([(0, size)])[0, size].value
    )


def stratified_sample(
    transactions: DataFrame, size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows (or all, if there are fewer), preserving the fraud rate."""
    sampler = StratifiedSampler(transactions, "subsample", seed)
    if size >= sum(sampler.n_rows):
        return transactions
    return transactions.filter(
        sampler.draw(allocate_stratified_counts(sampler.n_rows, size))[0].holds()
    )


def is_before(cutoff_date: datetime.date) -> Column:
    """Return a predicate matching transactions made before the start of ``cutoff_date``."""
    return col(TIME) < date_to_offset(cutoff_date)


def is_in_latest_fraction(
    transactions: DataFrame, fraction: float = VALIDATION_SHARE
) -> Column:
    """Return a predicate matching the latest ``fraction`` of rows by time, with ties broken by id."""
    df = transactions.select(KEY, TIME)
    time_distribution = Distributions(df, [TIME])
    n_latest = round_half_up(fraction * time_distribution.counts[0])
    if not n_latest:
        return lit(False)
    (cutoff_time,) = time_distribution.at_ranks(
        [(0, time_distribution.counts[0] - n_latest)]
    ).values()
    id_distribution = Distributions(
        df.filter(f"{TIME} = {sql.numeric_literal(cutoff_time.value)}"), [KEY]
    )
    (cutoff_id,) = id_distribution.at_ranks([(0, cutoff_time.earlier_ties)]).values()
    return (col(TIME) > cutoff_time.value) | (
        (col(TIME) == cutoff_time.value) & (col(KEY) >= cutoff_id.value)
    )
