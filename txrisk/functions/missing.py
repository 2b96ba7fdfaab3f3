"""Missing value handling. A value is missing if it is null, or NaN in a floating-point column."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from txrisk.functions.sql import balanced_sum, quote_identifier


def null_if_nan(name: str) -> Column:
    """Replace NaN with null in a floating-point column."""
    return expr(null_if_nan_sql(name, "double"))


def null_if_nan_sql(name: str, dtype: str) -> str:
    return (
        f"nanvl({quote_identifier(name)}, NULL)"
        if dtype in ("double", "float")
        else quote_identifier(name)
    )


def replace_nan_with_null(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` (all by default), replacing NaN with null."""
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            f"{null_if_nan_sql(name, dtypes[name])} AS {quote_identifier(name)}"
            for name in columns or dtypes
        )
    )


def count_non_missing(dtypes: Iterable[tuple[str, str]]) -> Column:
    """Count each row's non-missing values across the given (name, type) columns."""
    return expr(
        balanced_sum(
            [
                f"int({null_if_nan_sql(name, dtype)} IS NOT NULL)"
                for name, dtype in dtypes
            ]
        )
    )
