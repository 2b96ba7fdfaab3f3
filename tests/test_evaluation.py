import numpy as np
import pytest

from tests.helpers import run_reference_query, read_pandas, to_pandas
from txrisk.evaluation import curves, jobs
from txrisk.evaluation.scores import with_label_counts
from txrisk.features.splits import assign_stratified_folds
from txrisk.sources.tables import Folder, read_transactions, create_small_dataframe


def test_average_precision_is_not_interpolated(spark):
    scored = create_small_dataframe(
        spark, [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "is_fraud int, score double"
    )
    metrics = curves.ranking_metrics(
        curves.compute_curve_points(with_label_counts(scored), []), []
    ).first()
    assert (metrics.pr_auc, metrics.roc_auc) == pytest.approx((5 / 6, 0.75))


@pytest.mark.parametrize(
    ("tables", "max_width"),
    [("medium_dir", 0.01), ("awkward_dir", 0.01), ("awkward_dir", 1.0)],
)
def test_approximate_bounds_contain_exact_metrics(spark, request, tables, max_width):
    data_dir = request.getfixturevalue(tables)
    exact = {
        row["model_name"]: row
        for row in run_reference_query("ranking_metrics", data_dir).to_pylist()
    }
    bounds = jobs.ranking_metrics_approx(spark, data_dir, max_width).collect()
    assert sorted(row[:3] for row in bounds) == sorted(
        tuple(row.values())[:3] for row in exact.values()
    )
    for row in bounds:
        for metric in ("pr_auc", "roc_auc"):
            low = row[f"{metric}_low"]
            value = exact[row.model_name][metric]
            high = row[f"{metric}_high"]
            if value is None:
                assert low is high is None
            else:
                assert 0 <= low <= value + 1e-12 and value - 1e-12 <= high <= min(
                    1, low + max_width
                )


def test_model_card_describes_the_best_model(spark, small_dir, tmp_path):
    best = (
        jobs.model_report(spark, small_dir, str(tmp_path))
        .where("is_best")
        .drop("is_best")
        .first()
    )
    assert Folder(spark, tmp_path).read_json("model_card") == {
        **best.asDict(),
        "baseline": "baseline",
    }


def test_each_fold_is_evaluated_at_threshold_tuned_on_other_fold(spark, awkward_dir):
    transactions = read_transactions(spark, awkward_dir)
    folds = to_pandas(
        transactions.select(
            "transaction_id",
            "is_fraud",
            assign_stratified_folds(transactions, 2).alias("half"),
        )
    )
    scores = (
        read_pandas(awkward_dir, "score_log")
        .dropna(subset="score")
        .drop_duplicates()
        .merge(folds)
    )
    groups = dict(list(scores.groupby(["model_name", "half"])))

    def f2(rows, threshold: float) -> float:
        flagged = rows["score"] >= threshold
        return (
            5
            * rows["is_fraud"][flagged].sum()
            / max(4 * rows["is_fraud"].sum() + flagged.sum(), 1)
        )

    def find_best_threshold(rows) -> float:
        best = max(
            np.linspace(0.01, 0.99, 100), key=lambda threshold: f2(rows, threshold)
        )
        return best if f2(rows, best) else 0.5

    actual = jobs.threshold_holdout(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for model_name, fold, *metrics in actual:
        rows = groups[model_name, fold]
        in_fold = find_best_threshold(rows)
        out_of_fold = find_best_threshold(groups[model_name, 3 - fold])
        assert metrics == pytest.approx(
            [
                in_fold,
                f2(rows, in_fold),
                out_of_fold,
                f2(rows, out_of_fold),
                f2(rows, in_fold) - f2(rows, out_of_fold),
            ]
        )
