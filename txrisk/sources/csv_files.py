"""Reader for CSV extracts with a header row."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txrisk.errors import DataQualityError
from txrisk.sources.scratch import stage


def read_csv(spark: SparkSession, path: str, declared_schema: StructType) -> DataFrame:
    """Read the columns in the CSV header, using the names, types and order of the declared schema.

    Header matching ignores case and punctuation. An undeclared column or a malformed row raises an
    error. The CSV is parsed once and staged as Parquet, so downstream jobs benefit from column pruning.
    """
    fields_by_name = {
        _normalize_column_name(field.name): field for field in declared_schema
    }
    header = spark.read.csv(path, header=True).columns
    if undeclared_cols := [
        name for name in header if _normalize_column_name(name) not in fields_by_name
    ]:
        raise DataQualityError(
            f"{path} has undeclared columns: {', '.join(undeclared_cols)}"
        )
    file_schema = StructType(
        [fields_by_name[_normalize_column_name(name)] for name in header]
    )
    df = spark.read.csv(path, file_schema, header=True, escape='"', mode="FAILFAST")
    return stage(
        df.selectExpr(
            *(name for name in declared_schema.names if name in file_schema.names)
        )
    )


def _normalize_column_name(name: str) -> str:
    return re.sub("[^a-z0-9]", "", name.lower())
