import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    """``corpus.EDGE_CASE_DOCS`` in three Parquet files, plus columns that collide with the operators' internal ones."""
    path = str(tmp_path_factory.mktemp("odd_corpus") / "documents.parquet")
    corpus.with_conflicting_columns(
        spark.createDataFrame(corpus.EDGE_CASE_DOCS, corpus.DOCUMENTS_SCHEMA)
    ).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs: DataFrame) -> DataFrame:
    return odd_docs.filter("doc_id = 123456789")
