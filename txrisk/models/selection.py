"""Model training, threshold tuning and model selection on a stratified train/validation split."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from txrisk.errors import DataQualityError
from txrisk.evaluation import curves, thresholds
from txrisk.evaluation.report import METRICS, round_metrics, build_scorecards
from txrisk.evaluation.scores import MODEL, with_label_counts
from txrisk.features.preprocessor import Preprocessor
from txrisk.features.splits import StratifiedSample
from txrisk.models import tuning
from txrisk.models.model import Model
from txrisk.models.store import save_models, select_model
from txrisk.models.training import TrainingSet, fit_logistic
from txrisk.operators.packed import repack
from txrisk.operators.wide import union_all
from txrisk.session import run_concurrently
from txrisk.sources.schemas import KEY, LABEL
from txrisk.sources.scratch import checkpoint
from txrisk.sources.tables import Folder

LOGISTIC = "logistic"
VALIDATION_SCORES = "validation_scores"


@dataclass(frozen=True)
class Holdout:
    """A training set and a validation set (transaction_id, is_fraud, inputs) with the same preprocessing."""

    training: TrainingSet
    validation: DataFrame

    @classmethod
    def prepare(
        cls, train_df: DataFrame, validation_df: DataFrame, preprocessor: Preprocessor
    ) -> "Holdout":
        return cls(
            *run_concurrently(
                train_df.sparkSession,
                lambda: TrainingSet.of_rows(train_df, preprocessor),
                lambda: checkpoint(preprocessor.transform(validation_df, [KEY, LABEL])),
            )
        )

    def standardised(self, preprocessor: Preprocessor) -> "Holdout":
        """Scale a holdout prepared with ``preprocessor.unscaled()`` without re-reading the source rows."""
        unscaled = self.training
        scaled_inputs = expr(preprocessor.scaled_sql("inputs"))
        blocks = checkpoint(repack(unscaled.blocks, preprocessor.completion().scaled))
        training = TrainingSet(
            unscaled.inputs.withColumn("inputs", scaled_inputs),
            blocks,
            preprocessor,
            unscaled.class_counts,
        )
        return Holdout(training, self.validation.withColumn("inputs", scaled_inputs))


def split_train_validation(
    snapshot: DataFrame, validation_sample: StratifiedSample
) -> tuple[DataFrame, DataFrame]:
    """Split the snapshot into training and validation DataFrames."""
    return snapshot.filter(~validation_sample.holds()), snapshot.filter(
        validation_sample.holds()
    )


def score_with_model_name(
    model: Model, inputs: DataFrame, name: str = MODEL
) -> DataFrame:
    return model.score_inputs(inputs).select(
        lit(model.name).alias(name), KEY, LABEL, "score"
    )


def evaluate_model(model: Model, validation_df: DataFrame) -> dict:
    """Return a model's tuned thresholds and validation metrics, or its default thresholds if there are no rows."""
    return evaluate_scores(model, model.score(validation_df, [KEY, LABEL]))


def evaluate_scores(model: Model, scores: DataFrame) -> dict:
    label_counts = with_label_counts(scores.withColumn(MODEL, lit(model.name)))
    scorecard = (
        build_scorecards(curves.compute_curve_points(label_counts, [MODEL]))
        .drop("is_best")
        .first()
    )
    defaults = {
        "threshold": model.f2_threshold,
        "hard_block_threshold": model.hard_block_threshold,
    }
    return scorecard.asDict() if scorecard else defaults


def with_thresholds(model: Model, scorecard: dict | Row) -> Model:
    return replace(
        model,
        f2_threshold=scorecard["threshold"],
        hard_block_threshold=scorecard["hard_block_threshold"],
    )


def train_and_select(
    snapshot: DataFrame,
    validation_sample: StratifiedSample,
    output: Folder,
    budget: tuning.Budget,
    objective: thresholds.ThresholdObjective,
) -> DataFrame:
    """Train the baseline and tune both tree families concurrently, then save all three and select the best."""
    if not sum(validation_sample.n_drawn):
        raise DataQualityError(
            f"{sum(validation_sample.n_rows)} transactions leave no validation rows to select a model on"
        )
    spark = snapshot.sparkSession
    splits = split_train_validation(snapshot, validation_sample)
    preprocessor = Preprocessor.fit(splits[0])
    unscaled = Holdout.prepare(*splits, preprocessor.unscaled())
    scaled = unscaled.standardised(preprocessor)

    def tune_family(family: tuning.Family) -> Model:
        trials = tuning.search(
            family,
            unscaled.training,
            unscaled.validation,
            budget.halved(),
            validation_sample.seed,
        )
        return tuning.best_trial(trials).model

    models = run_concurrently(
        spark,
        lambda: fit_logistic(scaled.training, LOGISTIC),
        lambda: tune_family(tuning.BOOSTED_FAMILY),
        lambda: tune_family(tuning.LEAF_LIMITED_FAMILY),
    )
    scores = union_all(
        map(
            score_with_model_name,
            models,
            (scaled.validation, unscaled.validation, unscaled.validation),
        )
    )
    curve_points = curves.compute_curve_points(
        with_label_counts(output.write(VALIDATION_SCORES, scores)), [MODEL]
    )
    comparison = build_scorecards(
        curve_points, listed=[model.name for model in models], objective=objective
    ).select(
        MODEL,
        lit(sum(scaled.training.class_counts)).cast("bigint").alias("n_train"),
        col("n_scored").alias("n_val"),
        col("n_fraud").alias("n_val_fraud"),
        "threshold",
        "hard_block_threshold",
        *METRICS,
        "is_best",
    )
    tables = {
        "model_metrics": comparison,
        "roc_curves": curves.roc_curve(curve_points, [MODEL]),
        "pr_curves": curves.pr_curve(curve_points, [MODEL]),
    }
    comparison, *_ = output.write_all(tables)
    _save_selection(
        models,
        {scorecard[MODEL]: scorecard for scorecard in comparison.collect()},
        curve_points,
        output,
    )
    return comparison


def _save_selection(
    models: Sequence[Model],
    scorecards: dict[str, Row],
    curve_points: DataFrame,
    output: Folder,
) -> None:
    """Save the models with their tuned thresholds and results, plus the best model's threshold sweep and metadata."""
    best_model = next(model for model in models if scorecards[model.name].is_best)
    best_scorecard = scorecards[best_model.name]
    sweep = thresholds.sweep_thresholds(
        curve_points.filter(col(MODEL) == best_model.name),
        [MODEL],
        thresholds.CHART_STEPS,
    )
    location, _ = run_concurrently(
        output.spark,
        lambda: save_models(
            output, [with_thresholds(model, scorecards[model.name]) for model in models]
        ),
        lambda: output.write("threshold_sweep", sweep),
    )
    output.write_json(
        "model_results",
        [round_metrics(scorecards[model.name].asDict()) for model in models],
    )
    metrics = round_metrics({name: best_scorecard[name] for name in METRICS})
    settings = {model.name: model.settings for model in models}
    select_model(
        output,
        with_thresholds(best_model, best_scorecard),
        location=location,
        metrics=metrics,
        settings=settings,
    )
