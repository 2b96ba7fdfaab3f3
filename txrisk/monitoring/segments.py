"""False positive rate parity across card types, products and amount buckets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from txrisk.evaluation.thresholds import COUNTS, confusion_counts
from txrisk.functions.missing import null_if_nan
from txrisk.ingest.identity import ALL, MISSING
from txrisk.sources.schemas import AMOUNT
from txrisk.sources.scratch import checkpoint

SEGMENT_COLUMNS = ("card6", "product_cd")

# Exclusive upper bound of each amount bucket, in dollars; all higher amounts fall into 'top'.
AMOUNT_BUCKETS = {"low": 50, "mid": 200, "high": 1_000}


def audit_segments(label_counts: DataFrame, threshold: float) -> DataFrame:
    """Compute flag rate, recall and false positive rate for every segment combination, including the grand total.

    Rows are pre-aggregated at the finest grain, so the cube expands the aggregates rather than the raw rows.
    """
    bucket = when(null_if_nan(AMOUNT).isNull(), MISSING)
    for name, upper_bound in AMOUNT_BUCKETS.items():
        bucket = bucket.when(col(AMOUNT) < upper_bound, name)
    dimensions = [*SEGMENT_COLUMNS, "amount_bucket"]
    segment_counts = checkpoint(
        label_counts.withColumn("amount_bucket", bucket.otherwise("top"))
        .fillna(MISSING, dimensions)
        .groupBy(*dimensions)
        .agg(*confusion_counts(threshold))
    )
    tp, fp, fn, tn = map(F.sum, COUNTS)
    fpr = try_divide(fp, fp + tn)
    overall_fpr = lit(segment_counts.agg(fpr).first()[0]).cast("double")
    return (
        segment_counts.cube(*dimensions)
        .agg(
            (tp + fp + fn + tn).alias("n_scored"),
            (tp + fn).alias("n_fraud"),
            (tp + fp).alias("n_flagged"),
            try_divide(tp + fp, tp + fp + fn + tn).alias("flag_rate"),
            try_divide(tp, tp + fn).alias("recall"),
            fpr.alias("fpr"),
            try_divide(fpr, overall_fpr).alias("fpr_ratio"),
        )
        .fillna(ALL, dimensions)
    )
