"""Build and load the snapshot: transactions with identity and calendar columns, excluding sparse columns."""

import datetime
from collections.abc import Collection, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit
from pyspark.sql.types import NumericType

from txrisk.errors import MissingInputError
from txrisk.functions import sql
from txrisk.functions.missing import replace_nan_with_null, null_if_nan_sql
from txrisk.functions.times import (
    CALENDAR_COLUMNS,
    date_to_offset,
    transaction_date,
    with_calendar,
)
from txrisk.ingest.checks import FULL_EXTRACT, Bounds, check_extracts, require_passed
from txrisk.ingest.identity import check_join
from txrisk.ingest.labels import LABELS, relabelled
from txrisk.operators.wide import count_missing, spread
from txrisk.session import run_concurrently
from txrisk.sources.parts import month_number, month_part
from txrisk.sources.schemas import AMOUNT, KEY, LABEL, TIME
from txrisk.sources.scratch import stage
from txrisk.sources.tables import (
    Folder,
    PartitionedTable,
    read_extracts,
    create_small_dataframe,
)

SNAPSHOT = "snapshot"
HEADLINES = "headline_columns"
MAX_MISSING_PCT = 50.0

# Exploratory analysis needs these columns even when sparse, so they are stored in a narrow table next to the snapshot.
SUMMARY_COLUMNS = (LABEL, AMOUNT, "product_cd", "card4", "card6", "p_emaildomain")

_ROLES = {KEY: "key", LABEL: "label", TIME: "time"}


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the (numeric, categorical) feature names, excluding the key, label and time columns."""
    numeric_cols = numeric_columns(df)
    features = [name for name in df.columns if name not in _ROLES]
    return [name for name in features if name in numeric_cols], [
        name for name in features if name not in numeric_cols
    ]


def is_sparse(
    n_missing: int, n_rows: int, max_missing_pct: float = MAX_MISSING_PCT
) -> bool:
    """Return whether the missing percentage, rounded half to even at two decimals, exceeds the threshold."""
    return n_rows > 0 and round(Fraction(100 * n_missing, n_rows), 2) > Fraction(
        str(max_missing_pct)
    )


def _count_missing_after_join(
    transactions: DataFrame, identity: DataFrame
) -> Mapping[str, int]:
    """Count missing values per identity column after a left join. Only keys and presence flags are joined."""
    identity_dtypes = (column for column in identity.dtypes if column[0] != KEY)
    flag_exprs = (
        f"if({null_if_nan_sql(name, dtype)} IS NULL, NULL, true) AS {sql.quote_identifier(name)}"
        for name, dtype in identity_dtypes
    )
    return count_missing(
        transactions.select(KEY).join(
            identity.selectExpr(KEY, *flag_exprs).distinct(), KEY, "left"
        )
    )[1]


def audit_missing_values(
    transactions: DataFrame,
    identity: DataFrame,
    max_missing_pct: float = MAX_MISSING_PCT,
) -> DataFrame:
    """Return one row per column of the joined data with its role, missing value stats and whether it is dropped."""
    spark = transactions.sparkSession
    (n_rows, transaction_missing), identity_missing = run_concurrently(
        spark,
        lambda: count_missing(transactions),
        lambda: _count_missing_after_join(transactions, identity),
    )
    categorical_cols = {
        *feature_columns(transactions)[1],
        *feature_columns(identity)[1],
    }
    rows = (
        (
            name,
            _ROLES.get(name, "categorical" if name in categorical_cols else "numeric"),
            n_missing,
            100 * n_missing / n_rows if n_rows else None,
            is_sparse(n_missing, n_rows, max_missing_pct),
        )
        for name, n_missing in {
            **transaction_missing,
            **identity_missing,
            **dict.fromkeys(CALENDAR_COLUMNS, 0),
        }.items()
    )
    return create_small_dataframe(
        spark,
        rows,
        "column_name string, column_role string, n_missing bigint, missing_pct double, dropped boolean",
    )


def _get_retained_columns(
    transactions: DataFrame,
    identity: DataFrame,
    max_missing_pct: float = MAX_MISSING_PCT,
) -> tuple[int, dict[str, int]]:
    """Return the transaction count and the missing counts of the raw columns retained in the snapshot."""
    (n_rows, missing_counts), n_identity_rows = run_concurrently(
        transactions.sparkSession, lambda: count_missing(transactions), identity.count
    )
    if not is_sparse(n_rows - n_identity_rows, n_rows, max_missing_pct):
        missing_counts |= _count_missing_after_join(transactions, identity)
    return n_rows, {
        name: count
        for name, count in missing_counts.items()
        if not is_sparse(count, n_rows, max_missing_pct)
    }


def _build_snapshot(
    transactions: DataFrame, identity: DataFrame, retained_cols: Collection[str]
) -> DataFrame:
    """Build the snapshot from the extracts without materializing it.

    Sparse columns are identified and pruned before the join. When few transactions have identity
    records, no identity column is retained and the wide table is not shuffled at all.
    """
    snapshot = replace_nan_with_null(
        transactions, [name for name in transactions.columns if name in retained_cols]
    )
    if identity_cols := [
        name for name in identity.columns if name in retained_cols and name != KEY
    ]:
        snapshot = snapshot.join(
            replace_nan_with_null(identity, [KEY, *identity_cols]).distinct(),
            KEY,
            "left",
        )
    return with_calendar(snapshot)


def describe_snapshot(snapshot: DataFrame) -> DataFrame:
    """Return a single-row summary of size, class counts, date range and column names."""
    return snapshot.agg(
        F.count("*").alias("n_rows"),
        lit(len(snapshot.columns)).alias("n_columns"),
        count_if(col(LABEL) == 1).alias("fraud_count"),
        count_if(col(LABEL) == 0).alias("legit_count"),
        avg(LABEL).alias("fraud_rate"),
        F.min(transaction_date()).alias("date_min"),
        F.max(transaction_date()).alias("date_max"),
        expr(sql.array(map(sql.text, snapshot.columns))).alias("column_names"),
    )


def write_snapshot(
    source: Folder,
    output: Folder,
    strict: bool = False,
    bounds: Bounds = FULL_EXTRACT,
    max_missing_pct: float = MAX_MISSING_PCT,
) -> DataFrame:
    """Validate the extracts, write the month-partitioned snapshot with check results and metadata, and read it back."""
    transactions, identity = read_extracts(source.spark, source.path)
    checks = check_extracts(transactions, identity, bounds)
    output.write_json("raw_checks", [check._asdict() for check in checks])
    require_passed(
        [
            check
            for check in checks
            if strict or check.check_name.endswith("missing_columns")
        ]
    )
    (_, retained_cols), _ = run_concurrently(
        source.spark,
        lambda: _get_retained_columns(transactions, identity, max_missing_pct),
        lambda: check_join(transactions, identity),
    )
    snapshot = _build_snapshot(spread(transactions), identity, retained_cols)
    summary_df = transactions.select(
        [name for name in SUMMARY_COLUMNS if name in transactions.columns]
    )
    run_concurrently(
        source.spark,
        lambda: PartitionedTable(
            output, SNAPSHOT, snapshot.schema, month_part(transaction_date())
        ).write(snapshot),
        lambda: output.write(HEADLINES, summary_df),
    )
    stored_snapshot = output.read(SNAPSHOT)
    output.write_json(
        "snapshot_metadata", describe_snapshot(stored_snapshot).first().asDict()
    )
    return stored_snapshot


def load_snapshot(
    spark: SparkSession, input_dir: str, text_only: bool = False
) -> DataFrame:
    """Load the snapshot stored in ``input_dir``, or build it from the raw extracts if there is none.

    With ``text_only``, numeric features are dropped from raw extracts before the missing value audit.
    """
    folder = Folder(spark, input_dir)
    if folder.has(SNAPSHOT):
        return folder.read(SNAPSHOT)
    transactions, identity = (
        table.drop(*feature_columns(table)[0]) if text_only else table
        for table in _read_raw_extracts(folder)
    )
    _, retained_cols = _get_retained_columns(transactions, identity)
    snapshot = _build_snapshot(transactions, identity, retained_cols)
    # Jobs scan the snapshot repeatedly, a few columns at a time, so materialize it to avoid recomputing the join.
    is_joined = not set(snapshot.columns) <= {*transactions.columns, *CALENDAR_COLUMNS}
    return stage(snapshot) if is_joined else snapshot


def load_period(
    spark: SparkSession,
    input_dir: str,
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Load stored snapshot rows in an inclusive date range, reading only the matching month partitions."""
    snapshot = Folder(spark, input_dir).read(
        SNAPSHOT, range(month_number(start_date), month_number(end_date) + 1)
    )
    return snapshot.filter(
        col(TIME).between(
            date_to_offset(start_date),
            date_to_offset(end_date + datetime.timedelta(days=1)) - 1,
        )
    )


def load_for_training(
    spark: SparkSession, input_dir: str, labels_dir: str | None
) -> DataFrame:
    """Load the snapshot, overriding its labels with the confirmed labels in ``labels_dir`` if provided."""
    snapshot = load_snapshot(spark, input_dir)
    return (
        relabelled(snapshot, Folder(spark, labels_dir).read(LABELS))
        if labels_dir
        else snapshot
    )


def load_summary_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load a table containing ``SUMMARY_COLUMNS`` for the same rows as ``load_snapshot``."""
    folder = Folder(spark, input_dir)
    return folder.read(
        next(filter(folder.has, (HEADLINES, SNAPSHOT)), "card_transactions")
    )


def count_missing_in_snapshot(
    spark: SparkSession, input_dir: str
) -> tuple[int, dict[str, int]]:
    """Return the snapshot's row count and missing counts. For raw extracts, the audit and counts share one scan."""
    folder = Folder(spark, input_dir)
    return (
        count_missing(folder.read(SNAPSHOT))
        if folder.has(SNAPSHOT)
        else _get_retained_columns(*_read_raw_extracts(folder))
    )


def _read_raw_extracts(folder: Folder) -> tuple[DataFrame, DataFrame]:
    if not folder.has("card_transactions"):
        raise MissingInputError(
            f"no snapshot and no raw extracts in {folder.path}: run ingest_snapshot first"
        )
    return read_extracts(folder.spark, folder.path)
