"""Test helpers for comparing results and computing brute-force reference metrics."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txrisk import definitions

DEFINITIONS = definitions.load_all()


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_reference_query(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(DEFINITIONS[job_name]).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a 1e-9 tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        actual_col = actual_col.combine_chunks()
        expected_col = expected_col.combine_chunks()
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(False),
                expected_col.to_numpy(False),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {actual_col.diff(expected_col)[:500]}"


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def average_precision(scored_df: pd.DataFrame, score_col: str = "score") -> float:
    labels = scored_df["is_fraud"].to_numpy()
    scores = scored_df[score_col].to_numpy()
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def roc_auc(scored_df: pd.DataFrame, score_col: str = "score") -> float:
    labels = scored_df["is_fraud"].to_numpy()
    scores = scored_df[score_col].to_numpy()
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def brute_force_knn(
    queries: pd.Series, candidates: pd.Series, k: int = 5
) -> pd.DataFrame:
    """Return each query's ``k`` nearest neighbours, excluding itself. Both series hold vectors indexed by id."""
    matrix = np.stack(candidates)
    ids = candidates.index.to_numpy()
    rows = []
    for query_id, vector in queries.items():
        distances = np.linalg.norm(matrix - vector, axis=1)
        nearest = [
            index
            for index in np.lexsort((ids, distances.round(9)))[: k + 1]
            if ids[index] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[index], distances[index])
            for rank, index in enumerate(nearest, 1)
        ]
    neighbours = pd.DataFrame(
        rows, columns=["id", "neighbour_no", "neighbour_id", "distance"]
    )
    return neighbours.astype({"neighbour_no": "int32"})
