"""Retrain on a rolling one-year window, and promote the challenger only if it improves PR AUC on recent data."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from txrisk.evaluation.report import round_metrics
from txrisk.features import splits
from txrisk.features.preprocessor import Preprocessor
from txrisk.functions.times import SECONDS_PER_DAY
from txrisk.imbalance.weights import count_classes
from txrisk.models import selection, store
from txrisk.models.model import Model
from txrisk.models.scoring import build_model_inputs
from txrisk.models.training import TrainingSet, TreeSettings, fit_trees
from txrisk.session import run_concurrently
from txrisk.sources.schemas import KEY, LABEL, TIME
from txrisk.sources.scratch import stage
from txrisk.sources.tables import Folder

RETRAINED = "retrained"
TRAINING_DAYS = 365


def retrain(
    snapshot: DataFrame,
    transactions: DataFrame,
    champion: Model,
    settings: TreeSettings,
    seed: int,
    output: Folder,
) -> DataFrame:
    """Hold out the latest 20% of a relabelled snapshot, and train a challenger on the preceding 365 days.

    ``champion`` scores ``transactions``, since it may use columns that the snapshot has dropped. Both models are
    saved, and the better one is selected. No challenger is trained if a class is missing from the training data.
    """
    is_validation = splits.is_in_latest_fraction(snapshot)
    train_end = snapshot.filter(~is_validation).agg(F.max(TIME)).first()[0] or 0
    period = {
        "trained_from": train_end - TRAINING_DAYS * SECONDS_PER_DAY,
        "trained_until": train_end,
    }
    is_training = ~is_validation & (col(TIME) >= period["trained_from"])
    split = (
        when(is_validation, splits.VALIDATION)
        .when(is_training, splits.TRAIN)
        .otherwise(splits.UNUSED)
    )
    # A promoted model is the next run's champion, so its challenger needs a new name to avoid overwriting it.
    generation = champion.settings.get("generation", 0) + 1
    name = f"{RETRAINED}_{generation}"

    def evaluate_champion() -> tuple[DataFrame, dict]:
        scores = champion.score_inputs(
            build_model_inputs(transactions, champion, [KEY])
        ).select(KEY, "score")
        scores = stage(
            snapshot.select(KEY, LABEL, split.alias("split")).join(scores, KEY)
        )
        return scores, selection.evaluate_scores(
            champion, scores.filter(col("split") == splits.VALIDATION)
        )

    train = partial(
        _train_challenger,
        snapshot.filter(is_training),
        snapshot.filter(is_validation),
        name,
        settings,
        seed,
    )
    (old_scores, old_metrics), (challenger, new_metrics) = run_concurrently(
        output.spark, evaluate_champion, train
    )
    if challenger:
        challenger = replace(
            challenger,
            settings={**challenger.settings, **period, "generation": generation},
        )
        location = store.save_models(output, [champion, challenger])
        new_scores = store.load_model(output.spark, output.path, name).score(
            snapshot, [KEY]
        )
    else:
        location = store.save_models(output, [champion])
        new_scores = snapshot.selectExpr(KEY, "double(NULL)")

    promoted = (new_metrics.get("pr_auc") or 0.0) > (old_metrics.get("pr_auc") or 0.0)
    selected = challenger if promoted else champion
    output.write_json(
        "validation_metrics",
        {
            "old": round_metrics(old_metrics),
            "new": round_metrics(new_metrics),
            "promoted": promoted,
        },
    )
    store.select_model(output, selected, location=location)
    scores = old_scores.withColumnRenamed("score", "old_score").join(
        new_scores.toDF(KEY, "new_score"), KEY
    )
    return scores.withColumns(
        {
            key: lit(value)
            for key, value in {"promoted": promoted, **selected.thresholds}.items()
        }
    )


def _train_challenger(
    train_df: DataFrame,
    validation_df: DataFrame,
    name: str,
    settings: TreeSettings,
    seed: int,
) -> tuple[Model | None, dict]:
    if 0 in count_classes(train_df):
        return None, {}
    training_set = TrainingSet.of_rows(train_df, Preprocessor.fit(train_df).unscaled())
    model = fit_trees(training_set, name, settings, seed)
    metrics = selection.evaluate_model(model, validation_df)
    return selection.with_thresholds(model, metrics), metrics
