"""Model explanation jobs. Models are loaded from ``models_dir``, which defaults to the input directory.

If ``model_name`` is not set, jobs use the directory's selected model, falling back to 'full' and then the surrogate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txrisk.explain import attributions, local
from txrisk.functions.decisions import BLOCKED, FLAGGED
from txrisk.models import scoring
from txrisk.models.model import Model
from txrisk.models.store import LINEAR, load_serving_model
from txrisk.sources.schemas import KEY, LABEL
from txrisk.sources.scratch import checkpoint
from txrisk.sources.tables import output_folder, read_table


def _load_inputs_and_model(
    spark: SparkSession, input_dir: str, models_dir: str | None, model_name: str | None
) -> tuple[DataFrame, Model]:
    model = load_serving_model(spark, models_dir or input_dir, model_name)
    transactions = scoring.read_scoring_data(spark, input_dir, model)
    passthrough_cols = [KEY, LABEL] if LABEL in transactions.columns else [KEY]
    return scoring.build_model_inputs(transactions, model, passthrough_cols), model


def explain_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Compute feature attributions for each transaction's margin and return the 20 most important features.

    Writes ``attributions``, ``feature_importance``, ``beeswarm_points`` and ``top_fraud_waterfall``.
    """
    inputs_df, model = _load_inputs_and_model(spark, input_dir, models_dir, model_name)
    return attributions.write_explanation(
        inputs_df, model, output_folder(spark, output_dir)
    )


def tree_attributions(
    spark: SparkSession,
    input_dir: str,
    models_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Decompose each transaction's tree-model margin into exact per-feature Shapley values."""
    inputs_df, model = _load_inputs_and_model(spark, input_dir, models_dir, model_name)
    return attributions.long_form(attributions.attribute(inputs_df, model), model)


def linear_attributions(
    spark: SparkSession,
    input_dir: str,
    models_dir: str | None = None,
    model_name: str = LINEAR,
) -> DataFrame:
    """Decompose each transaction's linear-model margin into contributions relative to the average transaction."""
    return tree_attributions(spark, input_dir, models_dir, model_name)


def attributions_by_outcome(
    spark: SparkSession,
    input_dir: str,
    models_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Average each feature's attribution by prediction outcome (TP, FN, FP and TN)."""
    inputs_df, model = _load_inputs_and_model(spark, input_dir, models_dir, model_name)
    return attributions.by_outcome(
        attributions.attribute(model.score_inputs(inputs_df), model), model
    )


def beeswarm_points(
    spark: SparkSession,
    input_dir: str,
    models_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Return beeswarm plot data for the top 20 features: each attribution and its relative feature value."""
    inputs_df, model = _load_inputs_and_model(spark, input_dir, models_dir, model_name)
    attributions_df = checkpoint(attributions.attribute(inputs_df, model))
    return attributions.beeswarm(
        attributions_df, model, attributions.importance(attributions_df, model)
    )


def top_fraud_waterfall(
    spark: SparkSession,
    input_dir: str,
    models_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Return the 15 largest feature contributions for the highest-scoring fraudulent transaction."""
    return attributions.waterfall(
        *_load_inputs_and_model(spark, input_dir, models_dir, model_name)
    )


def review_queue_reasons(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Return the top 12 reasons for each flagged or blocked transaction. Writes ``review_queue`` and ``declines``."""
    inputs_df, model = _load_inputs_and_model(spark, input_dir, models_dir, model_name)
    suspicious_df = model.score_inputs(inputs_df).filter(
        col("score") >= min(model.f2_threshold, model.hard_block_threshold)
    )
    top_features = attributions.strongest("phi", attributions.N_REASONS)
    reasons_df = attributions.by_feature(
        attributions.attribute(suspicious_df, model, inputs_df), model, top_features
    )
    reasons_df = checkpoint(
        reasons_df.select(
            KEY, "place", "score", "decision", "feature", "input_value", "phi"
        )
    )
    decision_by_table = {"review_queue": FLAGGED, "declines": BLOCKED}
    tables = {
        table: reasons_df.filter(col("decision") == decision)
        for table, decision in decision_by_table.items()
    }
    review_queue_df, declines_df = output_folder(spark, output_dir).write_all(tables)
    return review_queue_df.union(declines_df)


def predict_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Validate, impute from defaults and batch-score requests, returning decisions with their top 12 reasons.

    Writes ``decisions``.
    """
    model = load_serving_model(spark, models_dir or input_dir, model_name)
    decisions_df = attributions.explained_answers(
        read_table(spark, input_dir, "score_requests"), model
    )
    return output_folder(spark, output_dir).write("decisions", decisions_df)


def explain_false_positive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Select an illustrative false positive and return the 15 largest weights of its local surrogate model.

    Writes the weights, with each feature's input value and bin, to ``false_positive_explanation``.
    """
    inputs_df, model = _load_inputs_and_model(spark, input_dir, models_dir, model_name)
    explanation_df = local.write_instructive_case(
        checkpoint(inputs_df), model, output_folder(spark, output_dir)
    )
    return explanation_df.select("place", KEY, "score", "feature", "weight")


def explain_all_false_positives(
    spark: SparkSession,
    input_dir: str,
    models_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Return the 15 largest local surrogate weights for each false positive, for error analysis."""
    inputs_df, model = _load_inputs_and_model(spark, input_dir, models_dir, model_name)
    inputs_df = checkpoint(inputs_df)
    explanations_df = local.explain_cases(
        local.false_alarms(inputs_df, model), inputs_df, model
    )
    return explanations_df.select(KEY, "place", "score", "feature", "weight")
