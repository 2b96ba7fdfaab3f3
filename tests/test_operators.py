"""Test distributed operators against brute-force results on data with hot keys, ties and extreme values."""

import itertools
import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.helpers import assert_same_rows, to_pandas
from txrisk.functions.rates import fraction_exceeds, fraction_sort_key
from txrisk.operators.components import connected_components
from txrisk.operators.dominance import add_dominance_sums
from txrisk.operators.joins import salted_join
from txrisk.operators.ordering import add_running_totals
from txrisk.operators.quantiles import Distributions

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def rng() -> np.random.Generator:
    return np.random.default_rng(3)


def make_dataframe(spark, **columns):
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def test_quantiles_are_exact(spark, rng):
    columns = {
        "smooth": rng.normal(size=999),
        "hot": np.where(rng.random(999) < 0.4, 2.5, rng.exponential(3, 999)),
        "narrow": 1e15 + rng.integers(0, 50, 999) / 8,
        "vast": rng.choice([-1, 1], 999) * 10 ** rng.uniform(-30, 30, 999),
    }
    distributions = Distributions(
        make_dataframe(spark, **columns), [*columns, "double(NULL)"]
    )
    *actual, null_column_quantiles = distributions.quantiles([0, 0.05, 0.5, 1])
    expected = [np.quantile(values, [0, 0.05, 0.5, 1]) for values in columns.values()]
    np.testing.assert_allclose(actual, expected, rtol=1e-12)
    assert null_column_quantiles == [None] * 4
    assert distributions.moments(0) == pytest.approx(
        (columns["smooth"].mean(), columns["smooth"].var())
    )


def test_ranks_distinguish_adjacent_integers_and_infinities(spark):
    values = [-(2**63), -(2**63) + 1, 5, 5, 5, 2**63 - 2, 2**63 - 1]
    actual = Distributions(make_dataframe(spark, x=values), ["x"]).at_ranks(
        (0, rank) for rank in range(7)
    )
    assert list(actual.values()) == list(zip(values, [0, 0, 0, 1, 2, 0, 0]))
    extremes = [-math.inf, -1e308, 5e-324, 1e308, math.inf]
    assert Distributions(make_dataframe(spark, x=extremes), ["x"]).quantiles(
        [0, 0.25, 0.5, 0.75, 1]
    ) == [extremes]


def test_running_totals_span_range_partitions(spark, rng):
    rows = pd.DataFrame(
        {
            "g": rng.choice(list("aaabc"), 200),
            "k": rng.permutation(200),
            "x": rng.integers(0, 9, 200),
        }
    )
    actual = to_pandas(
        add_running_totals(make_dataframe(spark, **rows), ["g"], ["k"], ["x"])
    ).sort_values("k")
    groups = rows.sort_values("k").groupby("g")["x"]
    np.testing.assert_array_equal(actual["x_so_far"], groups.cumsum())
    np.testing.assert_array_equal(actual["x_total"], groups.transform("sum"))
    np.testing.assert_array_equal(actual["x_next"], groups.shift(-1))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, how):
    fact_df = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS k"
    )
    dim_df = spark.range(300).selectExpr("int(id) AS k", "id * 2 AS v")
    joined_df = salted_join(fact_df, dim_df, ["k"], "id", how)
    assert_same_rows(joined_df, fact_df.join(dim_df, "k", how))
    assert (
        to_pandas(joined_df.withColumn("task", spark_partition_id()))
        .query("k == 1")["task"]
        .nunique()
        > 2
    )


def test_connected_components_on_long_chain_large_star_and_loops(spark, rng):
    chain = rng.permutation(400) - 100
    star = [(2_000, leaf) for leaf in range(1_000, 1_300)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (5_000, 5_000),
        (6_001, 6_000),
        (6_000, 6_001),
    ]
    src, dst = np.array(edges).T
    actual = dict(
        connected_components(make_dataframe(spark, node=src, other=dst)).collect()
    )
    members = {
        -100: range(-99, 300),
        1_000: [*range(1_001, 1_300), 2_000],
        6_000: [6_001],
    }
    assert actual == {node: root for root, nodes in members.items() for node in nodes}


def test_dominance_sums_match_brute_force(spark, rng):
    g = rng.choice([-2, 0, 0, 0, 0, 5, 9], 400)
    a = rng.permutation(400)
    b = rng.permutation(400)
    w = rng.integers(-50, 50, 400)
    actual = to_pandas(
        add_dominance_sums(
            make_dataframe(spark, g=g, a=a, b=b, w=w), "g", ["a"], ["b"], ["w"]
        )
    ).set_index("a")
    expected = ((g == g[:, None]) & (a < a[:, None]) & (b < b[:, None])) @ w
    np.testing.assert_array_equal(actual.loc[a, "w_before"], expected)


def exact_correlation(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    valid_mask = ~np.isnan(x) & ~np.isnan(y)
    dx, dy = (
        np.array([Fraction(value) for value in column[valid_mask].tolist()])
        for column in (x, y)
    )
    if len(set(dx)) < 2 or len(set(dy)) < 2:
        return valid_mask.sum(), None
    dx = dx - dx.sum() / len(dx)
    dy = dy - dy.sum() / len(dy)
    return valid_mask.sum(), (dx @ dy) / math.sqrt((dx @ dx) * (dy @ dy))


def test_fractions_compare_beyond_double_precision(spark):
    n = 10**17
    df = spark.createDataFrame(
        [(n - 2, n - 1), (n, n), (n - 1, n), (0, n)], "part bigint, whole bigint"
    )
    exceeds_threshold = fraction_exceeds(
        col("part"), col("whole"), lit(n - 2), lit(n - 1)
    )
    ordered = (
        df.orderBy(fraction_sort_key("part", "whole"))
        .select("part", exceeds_threshold)
        .collect()
    )
    assert ordered == [(0, False), (n - 2, False), (n - 1, True), (n, True)]


@pytest.fixture
def points(rng) -> pd.Series:
    """Return clusters far from the origin, on a grid to force distance ties, with one-third duplicates and one outlier."""
    vectors = 1e6 + rng.integers(0, 4, (600, 6)) + 40.0 * rng.integers(0, 5, (600, 1))
    vectors[::3], vectors[4] = vectors[0], -1e6
    return pd.Series(list(vectors), rng.permutation(600))
