"""Ingestion jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from txrisk.functions.missing import count_non_missing, null_if_nan
from txrisk.functions.sql import balanced_sum
from txrisk.functions.times import CALENDAR_COLUMNS
from txrisk.ingest import checks, deliveries, identity, labels, snapshot
from txrisk.session import run_concurrently
from txrisk.sources.schemas import AMOUNT, KEY, LABEL, TIME
from txrisk.sources.scratch import checkpoint
from txrisk.sources.tables import (
    Folder,
    output_folder,
    read_extracts,
    read_table,
    read_transactions,
    create_small_dataframe,
)


def ingest_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate and join the raw extracts, add calendar columns, drop sparse columns and write the snapshot.

    The extracts may be Parquet tables or CSV files with a header. Writes ``snapshot``,
    ``snapshot_metadata`` and ``raw_checks``; in strict mode a failed check stops the job.
    Returns the calendar columns and non-missing value count of each stored transaction.
    """
    snapshot_df = snapshot.write_snapshot(
        Folder(spark, input_dir), output_folder(spark, output_dir), strict
    )
    return snapshot_df.select(
        KEY,
        LABEL,
        TIME,
        *CALENDAR_COLUMNS,
        lit(len(snapshot_df.columns)).alias("n_columns"),
        count_non_missing(snapshot_df.dtypes).alias("n_filled"),
    )


def validate_raw_tables(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Check the raw extracts for required columns, unique ids, size, fraud rate and join cardinality.

    Returns one row per check. In strict mode, failures raise an error that names the failed checks.
    """
    results = checks.check_extracts(*read_extracts(spark, input_dir))
    if strict:
        checks.require_passed(results)
    return create_small_dataframe(spark, results, checks.CHECKS_SCHEMA)


def join_identity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join the main identity features to each transaction; fail if the join would duplicate rows."""
    transactions, identity_df = read_extracts(spark, input_dir)
    identity.check_join(transactions, identity_df)
    return identity.with_headline_signals(transactions, identity_df)


def identity_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report identity coverage per product, and fraud rates for transactions with and without identity data."""
    return identity.coverage(*read_extracts(spark, input_dir))


def missing_value_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing values in every column of the joined extracts and flag the columns that are dropped."""
    return snapshot.audit_missing_values(*read_extracts(spark, input_dir))


def snapshot_metadata(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the snapshot in one row: size, class counts, date range and retained columns."""
    return snapshot.describe_snapshot(snapshot.load_snapshot(spark, input_dir))


def parse_transaction_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered transaction files into typed rows and quarantine invalid lines.

    Writes ``transaction_rows`` and ``transaction_quarantine``. Returns each line's status and, for valid
    lines, selected fields and two control totals: the non-missing field count and the sum of the v columns.
    """
    spec = deliveries.TRANSACTION_FILES
    v_sum = balanced_sum(
        [f"coalesce({name}, 0D)" for name in spec.schema.names if name.startswith("v")]
    )
    report_cols = [KEY, LABEL, TIME, AMOUNT, "card6", "p_emaildomain"]
    return _parse_files(
        spark, input_dir, output_dir, spec, report_cols, expr(v_sum).alias("v_sum")
    )


def parse_identity_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered identity files, preserving quoted device strings, and quarantine invalid lines.

    Writes ``identity_rows`` and ``identity_quarantine``. Returns each line's status and, for valid
    lines, selected fields and the non-missing field count.
    """
    report_cols = [KEY, "id_02", "id_31", "device_type", "device_info"]
    return _parse_files(
        spark, input_dir, output_dir, deliveries.IDENTITY_FILES, report_cols
    )


def _parse_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    spec: deliveries.FileSpec,
    report_cols: list[str],
    *control_totals: Column,
) -> DataFrame:
    """Write the parsed and quarantine tables for one file type, and return a per-line report of the stored data."""
    lines = read_table(spark, input_dir, "csv_lines").distinct()
    classified = checkpoint(deliveries.classify_lines(lines, spec))
    lineage_cols = ["file_name", "line_no"]
    parsed_df, quarantine_df = output_folder(spark, output_dir).write_all(
        {
            f"{spec.name}_rows": deliveries.parse_typed_rows(
                deliveries.get_accepted_lines(classified), spec.schema, lineage_cols
            ),
            f"{spec.name}_quarantine": deliveries.get_rejected_lines(classified),
        }
    )
    n_non_missing = count_non_missing(parsed_df.dtypes[len(lineage_cols) :]).alias(
        "n_filled"
    )
    valid_df = parsed_df.select(
        *lineage_cols,
        lit(deliveries.OK).alias("status"),
        *report_cols,
        n_non_missing,
        *control_totals,
    )
    return valid_df.unionByName(
        quarantine_df.select(*lineage_cols, "status"), allowMissingColumns=True
    )


def validate_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each delivered transaction file to catch problems before it is loaded."""
    return deliveries.validate_files(read_table(spark, input_dir, "csv_lines"))


def upsert_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered transaction files into the transaction table, keeping the latest valid line per id.

    Reads ``card_transactions`` from the output folder, or from the input folder on the first run, and atomically
    replaces the affected month partitions. Also writes ``transaction_changes`` and ``transaction_quarantine``.
    Returns every transaction in the merged table with its merge action and the source file of the change.
    """
    output = output_folder(spark, output_dir)
    lines = read_table(spark, input_dir, "csv_lines")
    classified = checkpoint(
        deliveries.classify_lines(lines, deliveries.TRANSACTION_FILES)
    )
    changes, _ = run_concurrently(
        spark,
        lambda: deliveries.upsert_transactions(
            classified, lambda: read_transactions(spark, input_dir), output
        ),
        lambda: deliveries.quarantine(classified, output, "transaction_quarantine"),
    )
    changes = output.write("transaction_changes", changes)
    merged = output.read("card_transactions")
    return (
        merged.select(
            KEY,
            LABEL,
            TIME,
            null_if_nan(AMOUNT).alias(AMOUNT),
            count_non_missing(merged.dtypes).alias("n_filled"),
        )
        .join(changes.select(KEY, "action", "file_name"), KEY, "left")
        .fillna({"action": deliveries.KEPT})
    )


def upsert_confirmed_labels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update labels from the latest analyst verdict or chargeback so that retraining uses confirmed fraud.

    Updates and returns ``labels``, using the input reports and those from all previous runs on the output folder.
    Reports with no matching transaction are held in ``orphan_reports``.
    """
    transactions = read_transactions(spark, input_dir)
    reports = read_table(spark, input_dir, "label_reports")
    return labels.upsert_labels(transactions, reports, output_folder(spark, output_dir))
