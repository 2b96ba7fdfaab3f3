import itertools
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.helpers import to_pandas
from txrisk.errors import MissingInputError
from txrisk.explain import jobs
from txrisk.functions.times import DAY_NAMES
from txrisk.models.scoring import build_model_inputs
from txrisk.models.store import load_model, load_models, save_models
from txrisk.models.trees import Node
from txrisk.sources.tables import Folder, read_transactions

KEY = "transaction_id"


def compute_coalition_value(
    node: Node, inputs: np.ndarray, coalition: frozenset[int]
) -> np.ndarray | float:
    if node.is_leaf:
        return node.value
    left = compute_coalition_value(node.left, inputs, coalition)
    right = compute_coalition_value(node.right, inputs, coalition)
    if node.feature_no in coalition:
        return np.where(inputs[:, node.feature_no] < node.split_at, left, right)
    return (left * node.left.cover + right * node.right.cover) / node.cover


def brute_force_shapley(tree: Node, inputs: np.ndarray) -> np.ndarray:
    n, phi = inputs.shape[1], np.zeros_like(inputs)
    for feature_idx, size in itertools.product(range(n), repeat=2):
        for coalition in map(
            frozenset, itertools.combinations(set(range(n)) - {feature_idx}, size)
        ):
            contribution = compute_coalition_value(
                tree, inputs, coalition | {feature_idx}
            ) - compute_coalition_value(tree, inputs, coalition)
            phi[:, feature_idx] += contribution / (n * math.comb(n - 1, size))
    return phi


def make_random_tree(rng: np.random.Generator, depth: int) -> Node:
    """Build a random tree with features repeated along paths, thresholds equal to input values, and the last feature unused."""
    if depth == 0 or (depth < 5 and rng.random() < 0.2):
        return Node(float(rng.integers(1, 1_000)), rng.normal())
    left = make_random_tree(rng, depth - 1)
    right = make_random_tree(rng, depth - 1)
    return Node(
        left.cover + right.cover,
        0.0,
        int(rng.integers(5)),
        float(rng.integers(4)),
        left,
        right,
    )


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return load_model(spark, awkward_dir, "full")


@pytest.fixture(scope="module")
def attributed(spark, awkward_dir, model) -> pd.DataFrame:
    """Return all attributions, sorted by descending magnitude within each transaction."""
    attributions = to_pandas(jobs.tree_attributions(spark, awkward_dir))
    attributions["feature_no"] = attributions["feature"].map(
        model.preprocessor.names.index
    )
    attributions["weakness"] = -attributions["phi"].abs().round(9)
    return attributions.sort_values([KEY, "weakness", "feature_no"])


def test_beeswarm_shades(spark, awkward_dir, attributed):
    points = to_pandas(jobs.beeswarm_points(spark, awkward_dir)).merge(
        attributed, on=[KEY, "feature"]
    )
    np.testing.assert_allclose(points["phi_x"], points["phi_y"], atol=1e-12)
    assert points["phi_x"].abs().groupby(points["place"]).mean().is_monotonic_decreasing
    for _, rows in points.groupby("feature"):
        low, high = rows["input_value"].quantile([0.05, 0.95])
        expected = ((rows["input_value"] - low) / (high - low + 1e-9)).clip(0, 1)
        np.testing.assert_allclose(rows["shade"], expected, atol=1e-9)


def build_request_inputs(request: pd.Series, model) -> list[float] | None:
    payload = request.dropna().to_dict()
    amount = payload.get("transaction_amt", 1)
    hour = payload.get("tx_hour", 0)
    day = payload.get("day_name", "Monday")
    if not (0.01 <= amount <= 20_000 and 0 <= hour <= 23 and day in DAY_NAMES):
        return None
    if "day_name" in payload:
        payload["tx_day_of_week"] = DAY_NAMES.index(day)

    def encode_feature(feature) -> float:
        if feature.is_numeric:
            return payload.get(feature.name, feature.fill_number)
        category = payload.get(feature.name, feature.fill_text)
        return (
            feature.categories.index(category) if category in feature.categories else -1
        )

    return [encode_feature(feature) for feature in model.preprocessor.features]


def test_requests_fall_back_to_the_surrogate(spark, small_dir, tmp_path):
    models = load_models(spark, small_dir)
    folder = Folder(spark, tmp_path)
    save_models(folder, [models["linear"]])
    with pytest.raises(MissingInputError, match="'full' or 'surrogate'"):
        jobs.predict_requests(spark, small_dir, models_dir=folder.path)
    save_models(folder, [models["surrogate"]])
    fallback = jobs.predict_requests(spark, small_dir, models_dir=folder.path)
    expected = jobs.predict_requests(spark, small_dir, model_name="surrogate")
    assert sorted(fallback.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_local_weights_match_large_sample_simulation(spark, request, model, tables):
    data_dir = request.getfixturevalue(tables)
    rows = to_pandas(
        build_model_inputs(read_transactions(spark, data_dir), model)
    ).set_index(KEY)
    inputs = np.stack(rows["inputs"])
    rng = np.random.default_rng(1)
    samples = np.column_stack([rng.choice(column, 100_000) for column in inputs.T])
    quartiles = np.quantile(inputs, [0.25, 0.5, 0.75], axis=0)
    bins, sample_bins = (
        (values[:, None, :] > quartiles).sum(axis=1) for values in (inputs, samples)
    )
    sample_scores = model.score_matrix(samples)

    actual = to_pandas(jobs.explain_all_false_positives(spark, data_dir))
    false_positive_ids = rows.index[
        (rows["is_fraud"] == 0) & (model.score_matrix(inputs) >= model.f2_threshold)
    ]
    assert len(false_positive_ids) and actual.groupby(
        KEY
    ).size().to_dict() == dict.fromkeys(false_positive_ids, 15)
    for transaction_id in false_positive_ids[:40]:
        instance_bins = bins[rows.index.get_loc(transaction_id)]
        same_bin = sample_bins == instance_bins
        kernel = np.exp(-(~same_bin).sum(axis=1) / (1.125 * inputs.shape[1]))
        means = [
            (kernel * sample_scores) @ mask / np.maximum(kernel @ mask, 1e-300)
            for mask in (same_bin, ~same_bin)
        ]
        expected = pd.Series(
            np.where(same_bin.all(axis=0), 0, means[0] - means[1]),
            model.preprocessor.names,
        )
        balanced_features = expected.index[
            abs((bins == instance_bins).mean(axis=0) - 0.5) <= 0.4
        ]
        weights = (
            actual[actual[KEY] == transaction_id]
            .sort_values("place")
            .set_index("feature")["weight"]
        )
        assert weights.abs().is_monotonic_decreasing
        assert (weights - expected)[balanced_features].abs().max() < 0.03
        assert set(expected.index[expected.abs() > 0.1]) <= set(weights.index)
