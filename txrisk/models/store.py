"""Model persistence in the ``model_configs``, ``model_features`` and ``model_nodes`` tables.

The tables are plain Parquet, and their size depends on the model rather than the data. Category lists
too large for a single row are stored in a fourth table, ``model_categories``, and never collected to the driver.
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from txrisk.errors import MissingInputError
from txrisk.features.preprocessor import FEATURE_SCHEMA, Preprocessor
from txrisk.models.model import Model
from txrisk.models.trees import Node
from txrisk.operators.wide import union_all
from txrisk.session import run_concurrently
from txrisk.sources.tables import Folder, create_small_dataframe

MODELS, BEST_MODEL = "models", "best_model"
FULL = "full"
SURROGATE = "surrogate"
LINEAR = "linear"

_SCHEMAS = {
    "model_configs": "model_name string, model_kind string, base_margin double, f2_threshold double,"
    " hard_block_threshold double, settings string",
    "model_features": f"model_name string, {FEATURE_SCHEMA}, weight double",
    "model_nodes": "model_name string, tree_no int, node_no int, feature string, split_at double,"
    " left_no int, right_no int, leaf_value double, cover double",
}

_log = logging.getLogger(__name__)


def save_models(output: Folder, models: Sequence[Model]) -> str:
    """Upsert models into a folder by name and return the path of the new version.

    All tables are committed atomically, so several training jobs can populate the same serving folder.
    """
    existing_models = (
        load_models(output.spark, output.path) if output.versions(MODELS) else {}
    )
    models = list((existing_models | {model.name: model for model in models}).values())
    rows_by_table = {
        "model_configs": map(_config_row, models),
        "model_features": [row for model in models for row in _feature_rows(model)],
        "model_nodes": [row for model in models for row in _node_rows(model)],
    }
    tables = {
        name: create_small_dataframe(output.spark, rows_by_table[name], schema)
        for name, schema in _SCHEMAS.items()
    }
    if models_with_codes := [
        model for model in models if model.preprocessor.codes is not None
    ]:
        category_codes = (
            model.preprocessor.codes.withColumn("model_name", lit(model.name))
            for model in models_with_codes
        )
        tables["model_categories"] = union_all(category_codes)
    with output.new_version(MODELS) as path:
        run_concurrently(
            output.spark,
            *(
                partial(tables[name].write.parquet, f"{path}/{name}.parquet")
                for name in tables
            ),
        )
    return path


def load_models(spark: SparkSession, models_dir: str) -> dict[str, Model]:
    """Load models from a directory of model tables, or from the latest version in a training job's output."""
    folder = Folder(spark, models_dir)
    if folder.versions(MODELS):
        folder = folder.latest(MODELS)

    # The nodes table is optional for linear models.
    has_nodes = folder.has("model_nodes")
    configs, features, nodes = run_concurrently(
        spark,
        lambda: folder.read("model_configs").collect(),
        lambda: folder.read("model_features").collect(),
        lambda: folder.read("model_nodes").collect() if has_nodes else [],
    )
    category_codes = (
        folder.read("model_categories") if folder.has("model_categories") else None
    )
    loadable_configs = (
        config for config in configs if has_nodes or config.model_kind == "linear"
    )
    return {
        config.model_name: _model_from_rows(config, features, nodes, category_codes)
        for config in loadable_configs
    }


def get_first_available_model(models: Mapping[str, Model], *names: str) -> Model:
    """Return the first of the named models that exists."""
    for name in names:
        if name in models:
            return models[name]
    raise MissingInputError(
        f"no saved model {' or '.join(map(repr, names))}; found {sorted(models)}"
    )


def load_model(spark: SparkSession, models_dir: str, *names: str) -> Model:
    return get_first_available_model(load_models(spark, models_dir), *names)


def select_model(output: Folder, model: Model, **metadata: Any) -> None:
    """Mark a saved model as the serving model by writing the ``best_model`` JSON document."""
    features = model.preprocessor.feature_lists()
    output.write_json(
        BEST_MODEL,
        {
            "model_name": model.name,
            **model.thresholds,
            "features": features,
            **metadata,
        },
    )


def load_serving_model(
    spark: SparkSession, models_dir: str, name: str | None = None
) -> Model:
    """Load the named model, defaulting to the selected model, then 'full', then 'surrogate', and log the choice."""
    folder = Folder(spark, models_dir)
    selected = (
        [folder.read_json(BEST_MODEL)["model_name"]] if folder.has(BEST_MODEL) else []
    )
    model = load_model(
        spark, models_dir, *([name] if name else [*selected, FULL, SURROGATE])
    )
    is_fallback = model.name == SURROGATE != name
    _log.log(
        logging.WARNING if is_fallback else logging.INFO,
        "using model '%s' of %s",
        model.name,
        models_dir,
    )
    return model


def _config_row(model: Model) -> tuple:
    thresholds = model.f2_threshold, model.hard_block_threshold
    return (
        model.name,
        model.kind,
        model.base_margin,
        *thresholds,
        json.dumps(model.settings),
    )


def _feature_rows(model: Model) -> Iterator[tuple]:
    for feature_no, row in enumerate(model.preprocessor.to_rows()):
        yield model.name, *row, model.weights[feature_no] if model.weights else 0.0


def _node_rows(model: Model) -> Iterator[tuple]:
    """Yield one row per tree node. Numbering is breadth-first, so children take the next two unused indices."""
    feature_names = model.preprocessor.names
    for tree_no, tree in enumerate(model.trees):
        child_indices = count(1)
        for node_no, node in enumerate(tree.breadth_first()):
            split = ("", 0.0, -1, -1)
            if not node.is_leaf:
                split = (
                    feature_names[node.feature_no],
                    node.split_at,
                    next(child_indices),
                    next(child_indices),
                )
            yield model.name, tree_no, node_no, *split, node.value, node.cover


def _model_from_rows(
    config: Row,
    all_features: Sequence[Row],
    all_nodes: Sequence[Row],
    all_codes: DataFrame | None,
) -> Model:
    """Deserialise one model from its rows in the model tables."""
    feature_rows = [row for row in all_features if row.model_name == config.model_name]
    model_codes = (
        None
        if all_codes is None
        else all_codes.filter(col("model_name") == config.model_name).drop("model_name")
    )
    preprocessor = Preprocessor.from_rows(feature_rows, model_codes)
    feature_indices = {
        name: feature_no for feature_no, name in enumerate(preprocessor.names)
    }
    nodes = {
        (row.tree_no, row.node_no): row
        for row in all_nodes
        if row.model_name == config.model_name
    }

    def build_subtree(tree_no: int, node_no: int) -> Node:
        row = nodes[tree_no, node_no]
        if row.left_no < 0:
            return Node(row.cover, row.leaf_value)
        children = build_subtree(tree_no, row.left_no), build_subtree(
            tree_no, row.right_no
        )
        return Node(
            row.cover, 0.0, feature_indices[row.feature], row.split_at, *children
        )

    return Model(
        config.model_name,
        preprocessor,
        config.base_margin,
        tuple(
            row.weight for row in sorted(feature_rows, key=lambda row: row.feature_no)
        ),
        tuple(
            build_subtree(*node_key) for node_key in sorted(nodes) if node_key[1] == 0
        ),
        config.f2_threshold,
        config.hard_block_threshold,
        json.loads(config.asDict().get("settings", "{}")),
    )
