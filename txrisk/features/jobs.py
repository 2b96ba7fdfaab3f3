"""Dataset splitting and feature engineering jobs."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from txrisk.features import links, splits, velocity
from txrisk.features.defaults import write_defaults
from txrisk.features.preprocessor import Preprocessor
from txrisk.features.splits import TRAINING_ENDS, VALIDATION_SHARE
from txrisk.functions import sql
from txrisk.functions.draws import SEED
from txrisk.ingest.snapshot import feature_columns, load_snapshot
from txrisk.operators.wide import spread
from txrisk.sources.schemas import AMOUNT, CARD, KEY, LABEL, TIME
from txrisk.sources.tables import (
    output_folder,
    read_extracts,
    read_transactions,
    create_small_dataframe,
)


def uniform_sample(
    spark: SparkSession, input_dir: str, size: int = 1_000, seed: int = SEED
) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``size`` transactions for inspection."""
    return splits.sample(
        read_transactions(spark, input_dir).select(KEY, LABEL, TIME, AMOUNT, CARD),
        size,
        seed,
    )


def stratified_subsample(
    spark: SparkSession, input_dir: str, size: int = 50_000, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of exactly ``size`` transactions, stratified to preserve the fraud rate."""
    return splits.stratified_sample(
        read_transactions(spark, input_dir).select(KEY, LABEL, TIME), size, seed
    )


def stratified_split(
    spark: SparkSession,
    input_dir: str,
    share: float = VALIDATION_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Randomly hold out exactly ``share`` of each class (default 20%); the split is reproducible across jobs."""
    transactions = read_transactions(spark, input_dir)
    validation = splits.sample_validation_rows(transactions, share, seed)
    return transactions.select(
        KEY,
        LABEL,
        splits.split_name(validation.holds()),
        splits.lookup_by_class(validation.n_rows, "bigint").alias("n_class"),
        splits.lookup_by_class(validation.n_drawn, "bigint").alias(
            "n_class_validation"
        ),
    )


def time_split(
    spark: SparkSession, input_dir: str, share: float = VALIDATION_SHARE
) -> DataFrame:
    """Hold out exactly the latest ``share`` of transactions (default 20%) to prevent temporal leakage."""
    transactions = read_transactions(spark, input_dir)
    return transactions.select(
        KEY,
        LABEL,
        TIME,
        splits.split_name(splits.is_in_latest_fraction(transactions, share)),
    )


def fit_preprocessor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training_ends: datetime.date = TRAINING_ENDS,
) -> DataFrame:
    """Fit each feature's fill value, scaling and categories on the training set.

    Saves the result as ``preprocessor`` for ``Preprocessor.load`` and returns one row per feature.
    """
    preprocessor = Preprocessor.fit(
        load_snapshot(spark, input_dir).filter(splits.is_before(training_ends))
    )
    preprocessor.save(output_folder(spark, output_dir))
    rows = (
        (
            (
                feature.name,
                index,
                True,
                feature.fill_number,
                feature.center,
                feature.spread,
                None,
                None,
            )
            if feature.is_numeric
            else (
                feature.name,
                index,
                False,
                None,
                None,
                None,
                feature.fill_text,
                feature.n_categories,
            )
        )
        for index, feature in enumerate(preprocessor.features)
    )
    return create_small_dataframe(
        spark,
        rows,
        "feature string, feature_no int, is_numeric boolean, fill_number double, center double, spread double,"
        " fill_text string, n_categories bigint",
    )


def encode_categories(
    spark: SparkSession, input_dir: str, training_ends: datetime.date = TRAINING_ENDS
) -> DataFrame:
    """Impute and ordinal-encode categorical features, fitting on the training set; unseen values map to -1."""
    snapshot = load_snapshot(spark, input_dir, text_only=True)
    categorical_df = snapshot.select(KEY, TIME, *feature_columns(snapshot)[1])
    preprocessor = Preprocessor.fit(
        categorical_df.filter(splits.is_before(training_ends))
    )
    if not preprocessor.features:
        return create_small_dataframe(
            spark, [], f"{KEY} bigint, feature string, category string, code int"
        )
    stack_args = (
        f"{sql.text(f.name)}, {f.filled_sql()}, int({f.input_sql()})"
        for f in preprocessor.features
    )
    stack_expr = f"stack({len(preprocessor.features)}, {', '.join(stack_args)}) AS (feature, category, code)"
    return preprocessor.with_codes(categorical_df).selectExpr(KEY, stack_expr)


def feature_matrix(
    spark: SparkSession, input_dir: str, training_ends: datetime.date = TRAINING_ENDS
) -> DataFrame:
    """Build imputed feature vectors for each transaction: unscaled for trees, standardised for linear models."""
    snapshot = load_snapshot(spark, input_dir)
    preprocessor = Preprocessor.fit(snapshot.filter(splits.is_before(training_ends)))
    return (
        preprocessor.with_codes(spread(snapshot))
        .withColumn("is_train", splits.is_before(training_ends))
        .selectExpr(
            KEY,
            LABEL,
            "is_train",
            f"{preprocessor.unscaled().inputs_sql()} AS tree_inputs",
            f"{preprocessor.inputs_sql()} AS linear_inputs",
        )
    )


def feature_defaults(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Compute the validation set's medians and modes, used to impute features missing from live requests.

    Writes them to the ``feature_defaults`` document.
    """
    snapshot = load_snapshot(spark, input_dir)
    return write_defaults(
        snapshot,
        splits.sample_validation_rows(snapshot, seed=seed),
        output_folder(spark, output_dir),
    )


def card_velocity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each transaction's per-card count and spend over trailing 5-minute, 1-hour and 1-day windows."""
    return velocity.card_velocity(read_transactions(spark, input_dir))


def link_degrees(
    spark: SparkSession, input_dir: str, hub_cards: int = links.HUB_CARDS
) -> DataFrame:
    """Count each card's email domains and devices, and the other cards linked to it by a rare domain or device."""
    return links.link_degrees(*read_extracts(spark, input_dir), hub_cards)


def card_networks(
    spark: SparkSession, input_dir: str, hub_cards: int = links.HUB_CARDS
) -> DataFrame:
    """Find connected components of cards linked by rare devices and domains, with size and fraud statistics."""
    return links.card_networks(*read_extracts(spark, input_dir), hub_cards)
