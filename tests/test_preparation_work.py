"""Test the compute and storage cost of preprocessing, and that optimizations leave model inputs unchanged."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from txrisk.features.preprocessor import Preprocessor
from txrisk.operators import quantiles
from txrisk.sources.scratch import get_checkpoint_root

PASSTHROUGH_COLUMNS = ["transaction_id", "is_fraud"]


@pytest.fixture
def rows(spark):
    # Synthetic transactions for testing.
    return spark.range(0, 240, 1, 2).selectExpr(
        "id AS transaction_id",
        "int(id % 5 = 0) AS is_fraud",
        "id * 70000 AS transaction_dt",
        "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE sqrt(id) END AS transaction_amt",
        "nullif(id % 11, 3) AS card1",
        "'shop ' || nullif(id % 23, 0) AS shop",
        "'brand ' || nullif(id % 3, 0) AS brand",
    )


@pytest.fixture
def sent_to_tasks(rows, monkeypatch) -> list[list[str]]:
    """Record the column types of each DataFrame passed to ``mapInArrow``."""
    recorded_dtypes = []
    map_in_arrow = type(rows).mapInArrow

    def spy_map_in_arrow(df, *args):
        recorded_dtypes.append([dtype for _, dtype in df.dtypes])
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(rows), "mapInArrow", spy_map_in_arrow)
    return recorded_dtypes


def list_staged_files(spark) -> set[Path]:
    return set(Path(urlparse(get_checkpoint_root(spark)).path).rglob("part-*"))


@pytest.mark.usefixtures("as_if_huge")
def test_wide_numeric_fit_uses_single_array_and_matches_per_column_fit(
    rows, sent_to_tasks, monkeypatch
):
    numeric_df = rows.selectExpr(
        *PASSTHROUGH_COLUMNS,
        "transaction_amt",
        "card1",
        "double(NULL) AS empty",
        "2.5D AS constant"
    )
    per_column_fit = Preprocessor.fit(numeric_df)
    monkeypatch.setattr(quantiles, "_MANY_SERIES", 2)
    array_fit = Preprocessor.fit(numeric_df)
    assert sent_to_tasks == [["array<double>"]]
    np.testing.assert_allclose(
        array_fit.completion(), per_column_fit.completion(), rtol=1e-12
    )
