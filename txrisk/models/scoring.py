"""Score stored transactions and live requests with saved models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from txrisk.functions import sql
from txrisk.functions.decisions import sigmoid
from txrisk.functions.missing import replace_nan_with_null, null_if_nan
from txrisk.functions.times import CALENDAR_COLUMNS, DAY_NAMES, with_calendar
from txrisk.ingest.snapshot import SNAPSHOT
from txrisk.models.model import Model
from txrisk.operators.ordering import top_n_per_group
from txrisk.operators.wide import spread
from txrisk.sources.schemas import AMOUNT, IDENTITY, KEY, LABEL, SCORE_REQUESTS, TIME
from txrisk.sources.tables import Folder

INVALID = "invalid"
REQUEST_ID = "request_id"
REQUEST_FEATURES = (*SCORE_REQUESTS.names, "tx_day_of_week")

# Valid ranges for request values (inclusive).
AMOUNT_RANGE = (0.01, 20_000.0)
HOUR_RANGE = (0, 23)


def read_scoring_data(spark: SparkSession, input_dir: str, *models: Model) -> DataFrame:
    """Read transactions with any identity columns the models use, or the snapshot if that table is missing."""
    folder = Folder(spark, input_dir)
    if folder.has(SNAPSHOT) and not folder.has("card_transactions"):
        return folder.read(SNAPSHOT)
    transactions = folder.read("card_transactions")
    feature_names = {name for model in models for name in model.preprocessor.names}
    if identity_cols := [
        name
        for name in IDENTITY.names
        if name in feature_names and name not in transactions.columns
    ]:
        return transactions.join(
            replace_nan_with_null(
                folder.read("tx_identity"), [KEY, *identity_cols]
            ).distinct(),
            KEY,
            "left",
        )
    return transactions


def _select_raw_features(
    transactions: DataFrame, models: Sequence[Model], keep_cols: Sequence[str]
) -> DataFrame:
    provided_cols = (
        feature.name
        for model in models
        for feature in model.preprocessor.features
        if feature.is_given
    )
    features = (name for name in provided_cols if name not in CALENDAR_COLUMNS)
    return with_calendar(
        spread(
            transactions.selectExpr(
                *map(sql.quote_identifier, dict.fromkeys([*keep_cols, TIME, *features]))
            )
        )
    )


def build_model_inputs(
    transactions: DataFrame, model: Model, keep_cols: Sequence[str] = (KEY, LABEL)
) -> DataFrame:
    """Return ``keep_cols`` and ``inputs`` for each transaction, reading only the columns the model needs."""
    return model.preprocessor.transform(
        _select_raw_features(transactions, [model], keep_cols), keep_cols
    )


def score_with_models(
    transactions: DataFrame, models: Sequence[Model], keep_cols: Sequence[str]
) -> DataFrame:
    """Score in one scan, returning ``keep_cols`` and ``results``: (model_name, margin, score, decision) per model."""
    df = _select_raw_features(transactions, models, keep_cols)
    results = []
    for i, model in enumerate(models):
        inputs_col = f"_inputs_{i}"
        margin_col = f"_margin_{i}"
        inputs_expr = f"{model.preprocessor.inputs_sql()} AS {inputs_col}"
        df = model.preprocessor.with_codes(df).selectExpr(
            *map(sql.quote_identifier, df.columns), inputs_expr
        )
        score = sigmoid(col(margin_col))
        results.append(
            struct(
                lit(model.name).alias("model_name"),
                col(margin_col).alias("margin"),
                score.alias("score"),
                model.decide(score).alias("decision"),
            )
        )
    margins = (
        model.margin(f"_inputs_{i}").alias(f"_margin_{i}")
        for i, model in enumerate(models)
    )
    return df.select(*keep_cols, *margins).select(
        *keep_cols, array(*results).alias("results")
    )


def compare_model_decisions(
    transactions: DataFrame, model_a: Model, model_b: Model
) -> DataFrame:
    """Cross-tabulate two models' decisions: transaction count and share, fraud count, and mean absolute score gap."""
    result_a = col("results")[0]
    result_b = col("results")[1]
    return (
        score_with_models(transactions, [model_a, model_b], [KEY, LABEL])
        .groupBy(
            result_a["decision"].alias(f"{model_a.name}_decision"),
            result_b["decision"].alias(f"{model_b.name}_decision"),
        )
        .agg(
            count("*").alias("n_total"),
            F.sum(LABEL).alias("n_fraud"),
            expr("count(*) / sum(count(*)) OVER ()").alias("share"),
            avg(F.abs(result_a["score"] - result_b["score"])).alias("mean_abs_gap"),
        )
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep the earliest received row for each request id."""
    return top_n_per_group(requests, [REQUEST_ID], ["received_at"], 1).drop("place")


def is_valid_request() -> Column:
    """Check that a request's amount, hour and day name are in range. Missing values count as valid."""
    in_range = (
        null_if_nan(AMOUNT).between(*AMOUNT_RANGE)
        & col("tx_hour").between(*HOUR_RANGE)
        & col("day_name").isin(*DAY_NAMES)
    )
    return coalesce(in_range, lit(True))


def score_requests(
    requests: DataFrame, model: Model, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each request's id, ``keep_cols``, ``inputs``, ``score`` and ``decision``. Missing features are imputed."""
    weekday = array_position(lit(list(DAY_NAMES)), col("day_name")) - 1
    enriched = requests.withColumns(
        {"tx_day_of_week": weekday, "is_valid": is_valid_request()}
    )
    inputs = model.preprocessor.given_only(enriched.columns).transform(
        enriched, [REQUEST_ID, *keep_cols, "is_valid"]
    )
    return model.score_inputs(inputs).select(
        REQUEST_ID,
        *keep_cols,
        "inputs",
        when(col("is_valid"), col("score")).alias("score"),
        when(col("is_valid"), col("decision")).otherwise(INVALID).alias("decision"),
    )
