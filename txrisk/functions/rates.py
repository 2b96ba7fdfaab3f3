"""Ratios and classification metrics computed from counts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator * 100.0, denominator)


def fraction_exceeds(
    numerator: Column,
    denominator: Column,
    other_numerator: Column,
    other_denominator: Column,
) -> Column:
    """Check whether the first fraction exceeds the second, cross-multiplying decimals to avoid rounding or overflow."""
    return (
        numerator.cast("decimal(19,0)") * other_denominator
        > other_numerator.cast("decimal(19,0)") * denominator
    )


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Return an exact sort key for a fraction between 0 and 1: its first 36 decimal places, by long division."""
    scale = "1000000000000000000BD"
    scaled = f"CAST({numerator} AS DECIMAL(18,0)) * {scale}"
    return expr(
        f"array({scaled} div {denominator}, CAST({scaled} % {denominator} AS DECIMAL(18,0)) * {scale} div {denominator})"
    )


def f_beta(beta: float) -> Column:
    """Compute the F-beta score from columns tp, fp and fn, weighting recall ``beta`` times as much as precision."""
    weighted_tp = (1 + beta**2) * col("tp")
    return divide_or_zero(weighted_tp, weighted_tp + beta**2 * col("fn") + col("fp"))


def confusion_rates() -> dict[str, Column]:
    """Compute precision, recall, F2 and accuracy from columns tp, fp, fn and tn; undefined metrics are 0.

    F2 weights recall twice as much as precision because a false negative costs more than a false positive.
    """
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f2": f_beta(2),
        "accuracy": divide_or_zero(tp + tn, tp + fp + fn + tn),
    }
