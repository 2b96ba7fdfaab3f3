import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.helpers import assert_same_rows, read_pandas, to_pandas
from txrisk.features import jobs, splits
from txrisk.features.preprocessor import Preprocessor
from txrisk.ingest.snapshot import load_snapshot
from txrisk.sources.tables import Folder, read_transactions, create_small_dataframe


def assert_uniformly_sampled(population, sampled_ids):
    """Assert that sample counts per class and 30-day period are within five standard deviations of the expected count."""
    is_sampled = population["transaction_id"].isin(sampled_ids)
    groups = is_sampled.groupby(
        [population["is_fraud"], population["transaction_dt"] // (30 * 86_400)]
    )
    expected = groups.size() * is_sampled.mean()
    assert (abs(groups.sum() - expected) <= 5 * np.sqrt(expected) + 1).all()


def test_split_holds_out_exactly_a_fifth_of_each_class(spark, medium_dir):
    split = to_pandas(jobs.stratified_split(spark, medium_dir))
    for _, rows in split.groupby("is_fraud"):
        assert set(rows["n_class"]) == {len(rows)}
        assert (
            set(rows["n_class_validation"])
            == {round(len(rows) / 5)}
            == {(rows["split"] == "validation").sum()}
        )
    validation_df = split.query("split == 'validation'")
    assert_uniformly_sampled(
        read_pandas(medium_dir, "card_transactions"), validation_df["transaction_id"]
    )


def test_split_depends_on_seed_but_not_on_row_order_or_partitioning(spark, medium_dir):
    df = read_transactions(spark, medium_dir).select("transaction_id", "is_fraud")
    sample = splits.sample_validation_rows(df)
    assert sample == splits.sample_validation_rows(
        df.orderBy(desc("transaction_id")).repartition(7)
    )
    n_overlap = df.where(
        sample.holds() & splits.sample_validation_rows(df, seed=1).holds()
    ).count()
    assert n_overlap == pytest.approx(sum(sample.n_drawn) / 5, rel=0.3)


@pytest.mark.parametrize("n_rows", [0, 2, 3])
def test_splits_handle_small_single_class_input(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id AS transaction_id", "0 AS is_fraud", "5L AS transaction_dt"
    )
    assert df.where(splits.sample_validation_rows(df).holds()).count() == n_rows // 3
    assert [
        row.transaction_id
        for row in df.where(splits.is_in_latest_fraction(df)).collect()
    ] == [2] * (n_rows // 3)


def test_samples_have_exact_sizes(spark, small_dir, medium_dir):
    population = read_pandas(medium_dir, "card_transactions")
    uniform = to_pandas(jobs.uniform_sample(spark, medium_dir))
    stratified = to_pandas(jobs.stratified_subsample(spark, medium_dir, size=1_234))
    assert (
        uniform["transaction_id"].nunique(),
        stratified["transaction_id"].nunique(),
    ) == (1_000, 1_234)
    assert stratified["is_fraud"].sum() == round(1_234 * population["is_fraud"].mean())
    for sample in (uniform, stratified):
        assert_uniformly_sampled(population, sample["transaction_id"])
    n_small = read_transactions(spark, small_dir).count()
    assert jobs.uniform_sample(spark, small_dir).count() == n_small
    assert jobs.stratified_subsample(spark, small_dir).count() == n_small


@pytest.mark.usefixtures("as_if_huge")
def test_reloaded_preprocessor_produces_same_model_inputs(spark, awkward_dir, tmp_path):
    jobs.fit_preprocessor(spark, awkward_dir, str(tmp_path))
    loaded = Preprocessor.load(Folder(spark, tmp_path))
    assert loaded.codes is not None
    expected = jobs.feature_matrix(spark, awkward_dir).selectExpr(
        "transaction_id", "linear_inputs AS inputs"
    )
    assert_same_rows(
        loaded.transform(load_snapshot(spark, awkward_dir), ["transaction_id"]),
        expected,
    )


def test_features_without_training_values(spark):
    df = create_small_dataframe(
        spark,
        [(1, None, None), (2, 4.0, "new")],
        "transaction_id bigint, x double, t string",
    )

    def fit_and_transform(training_filter: str) -> list[list[float]]:
        fitted = Preprocessor.fit(df.where(training_filter))
        return [
            row.inputs for row in fitted.transform(df, ["transaction_id"]).collect()
        ]

    assert fit_and_transform("transaction_id = 1") == [[0.0, 0.0], [4.0, -1.0]]
    assert fit_and_transform("false") == [[0.0, -1.0], [4.0, -1.0]]


def test_defaults_match_validation_set_medians_and_modes(spark, awkward_dir, tmp_path):
    defaults = jobs.feature_defaults(spark, awkward_dir, str(tmp_path)).collect()
    validation_df = jobs.stratified_split(spark, awkward_dir).where(
        "split = 'validation'"
    )
    rows = to_pandas(
        load_snapshot(spark, awkward_dir).join(
            validation_df, "transaction_id", "left_semi"
        )
    )
    assert {row.feature for row in defaults} == set(rows.columns[3:])
    for feature, is_numeric, median, mode, n_rows in defaults:
        values = rows[feature].dropna()
        assert (median, mode) == (
            (pytest.approx(values.median()), None)
            if is_numeric
            else (None, min(values.mode()))
        )
        assert n_rows == len(rows)
    saved_defaults = Folder(spark, tmp_path).read_json("feature_defaults")
    assert saved_defaults["medians"] == {
        row.feature: row.median_value for row in defaults if row.is_numeric
    }
    assert list(saved_defaults["modes"]) == saved_defaults["features"]["categorical"]
