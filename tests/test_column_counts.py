import numpy as np
import pyarrow as pa
import pytest

from txrisk.operators import quantiles


@pytest.mark.usefixtures("as_if_huge")
def test_wide_table_statistics_are_exact_without_unpivoting(spark, monkeypatch):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(500, 40)).round(2) + np.linspace(-3, 1e6, 40) * (
        np.arange(40) % 2
    )
    matrix[rng.random(matrix.shape) < 0.2] = np.nan
    columns = {
        f"x{idx}": pa.array(column, from_pandas=True)
        for idx, column in enumerate(matrix.T)
    }
    with monkeypatch.context() as patch:
        patch.setattr(
            quantiles, "melt", lambda *_: pytest.fail("a row was made of every value")
        )
        actual = quantiles.Distributions(
            spark.createDataFrame(pa.table(columns)), [*columns, "double(NULL)"]
        )
    assert actual.counts == [*np.isfinite(matrix).sum(axis=0), 0]
    moments = np.transpose([np.nanmean(matrix, axis=0), np.nanvar(matrix, axis=0)])
    np.testing.assert_allclose(
        [actual.moments(idx) for idx in range(40)], moments, rtol=1e-9, atol=1e-12
    )
    np.testing.assert_allclose(
        actual.quantiles([0.3])[:-1],
        np.nanquantile(matrix, [0.3], axis=0).T,
        rtol=1e-12,
    )
