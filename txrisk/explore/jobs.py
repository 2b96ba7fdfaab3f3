"""Exploratory data analysis (EDA) jobs."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.explore import amounts, columns, fraud_rates
from txrisk.explore.report import write_report
from txrisk.ingest.snapshot import (
    load_summary_columns,
    load_snapshot,
    count_missing_in_snapshot,
)
from txrisk.sources.tables import output_folder, read_transactions


def eda_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run EDA on the snapshot, write each chart's source table and return one row of summary metrics."""
    tables = load_snapshot(spark, input_dir), load_summary_columns(spark, input_dir)
    return write_report(*tables, output_folder(spark, output_dir))


def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the counts, proportions and ratio of fraudulent and legitimate transactions."""
    return fraud_rates.class_balance(read_transactions(spark, input_dir))


def amount_stats_by_class(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each class's exact median, mean and 95th percentile of amounts clipped at 10,000."""
    return amounts.statistics(read_transactions(spark, input_dir))


def amount_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a density histogram of amounts per class, using 79 log-spaced bins from 0.5 to 10,001."""
    return amounts.histogram(read_transactions(spark, input_dir))


def fraud_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute volume and fraud rate by hour of day, and flag the hour with the highest rate."""
    return fraud_rates.by_hour(read_transactions(spark, input_dir))


def fraud_by_weekday(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute volume and fraud rate by day of week, and flag days above the overall rate."""
    return fraud_rates.by_weekday(read_transactions(spark, input_dir))


def fraud_by_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute volume and fraud rate by week (Monday to Sunday)."""
    return fraud_rates.by_week(read_transactions(spark, input_dir))


def category_fraud_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank products, card brands, card types and the 10 most frequent email domains by fraud rate."""
    return fraud_rates.by_category(read_transactions(spark, input_dir))


def top_missing_columns(
    spark: SparkSession, input_dir: str, count: int = columns.TOP_MISSING
) -> DataFrame:
    """List the snapshot columns with the most missing values, along with their column family."""
    return columns.most_missing(
        spark, *count_missing_in_snapshot(spark, input_dir), count
    )


def approx_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every double column in one pass: range, approximate percentiles and distinct count."""
    return columns.sketch_profile(read_transactions(spark, input_dir))


def label_correlations(
    spark: SparkSession, input_dir: str, top: int = columns.TOP_CORRELATED
) -> DataFrame:
    """Compute each numeric snapshot column's correlation with the fraud label and flag the strongest."""
    return columns.with_label(load_snapshot(spark, input_dir), top)


def correlation_matrix(
    spark: SparkSession, input_dir: str, top: int = columns.TOP_CORRELATED
) -> DataFrame:
    """Compute pairwise correlations among the label and its most correlated columns, listing each pair once."""
    return columns.matrix(load_snapshot(spark, input_dir), top)


def redundant_feature_pairs(
    spark: SparkSession, input_dir: str, limit: float = columns.REDUNDANT_ABOVE
) -> DataFrame:
    """Find redundant pairs of numeric features, using ``limit`` as the correlation threshold."""
    return columns.redundant_pairs(load_snapshot(spark, input_dir), limit)
