"""Sample weights that give both classes the same total weight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from txrisk.features.splits import lookup_by_class
from txrisk.sources.schemas import LABEL


def count_classes(df: DataFrame) -> tuple[int, int]:
    """Return the (legitimate, fraud) row counts."""
    return tuple(df.agg(*(count_if(col(LABEL) == label) for label in (0, 1))).first())


def balanced_weight(class_counts: tuple[int, int]) -> Column:
    """Return weights that sum to the row count, with an equal total for each class present."""
    n_classes = sum(count > 0 for count in class_counts)
    return lookup_by_class(
        [
            sum(class_counts) / (n_classes * count) if count else None
            for count in class_counts
        ],
        "double",
    )


def fraud_ratio_weight(class_counts: tuple[int, int]) -> Column:
    """Return a weight of 1 for legitimate rows and the legitimate-to-fraud ratio for fraud rows."""
    n_legit, n_fraud = class_counts
    return lookup_by_class([1.0, n_legit / n_fraud if n_fraud else None], "double")
