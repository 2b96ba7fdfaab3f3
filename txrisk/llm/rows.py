"""Row-level DataFrame utilities shared by the corpus operators.

Operators that pass input columns through nest them in a single struct during processing, which avoids name
collisions with intermediate columns. An output column replaces an input column of the same name.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    create_map,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.errors import DataQualityError
from txrisk.functions import sql
from txrisk.operators.joins import salted_join
from txrisk.operators.ordering import top_n_per_group
from txrisk.sources.scratch import stage
from txrisk.sources.tables import create_small_dataframe

# monotonically_increasing_id stores the per-partition row counter in this many low bits, below the partition id.
_COUNTER_BITS = 33

_MAX_STRATA = 1_000

_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD = 256


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots."""
    return col(sql.quote_identifier(name))


def text_or_empty(name: str) -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return coalesce(quoted_col(name).cast("string"), lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once per row, even if downstream filters use them."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(
        *map(quoted_col, df.drop(*field_names).columns), inline(array(struct_col))
    )


def nest_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a struct named ``row`` and add ``extra_cols`` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unnest_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, followed by ``extra_cols``."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *extra_cols
    )


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through a generator, converting to and from Arrow a few megabytes at a time."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _rows_to_batches(
            transform(_batches_to_rows(batches)), arrow_schema
        ),
        schema,
    )


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        rows_per_slice = max(
            1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, _BATCH_BYTES)
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            yield from zip(
                *(
                    values.to_pylist()
                    for values in batch.slice(start, rows_per_slice).columns
                )
            )


def _rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += _ROW_OVERHEAD + sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if buffer_size >= _BATCH_BYTES:
            yield pa.record_batch(
                [list(values) for values in zip(*buffer)], schema=schema
            )
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch([list(values) for values in zip(*buffer)], schema=schema)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its code, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def row_key(df: DataFrame, id_col: str) -> Column:
    """Build a non-null struct key that sorts rows by id, nulls last, and is equal only for duplicate rows."""
    columns = [quoted_col(name) for name in df.columns]
    content_hash = xxhash64(
        *(column.cast("string") for column in columns),
        *(column.isNull() for column in columns),
    )
    return struct(
        quoted_col(id_col).isNull().alias("unnamed"),
        quoted_col(id_col).alias("id"),
        content_hash.alias("content"),
    )


def join_deduplicated(df: DataFrame, id_col: str, decisions_df: DataFrame) -> DataFrame:
    """Join each row of ``decisions_df`` to its nested input row, without fan-out from duplicate input rows.

    ``decisions_df`` must have a ``key`` from ``row_key`` and that row's occurrence count in ``n_rows``. Keys are
    materialised first, so adaptive query execution can split a join skewed by heavily duplicated rows.
    Only rows that have duplicates incur the cost of deduplication.
    """
    decisions_df = stage(
        decisions_df.withColumn("scatter", monotonically_increasing_id())
    )
    nested_df = nest_row(df, key=row_key(df, id_col))
    joined_df = nested_df.join(
        decisions_df.where("n_rows = 1").hint("shuffle_hash"), "key"
    )
    duplicates_df = decisions_df.where("n_rows > 1")
    if not duplicates_df.isEmpty():
        duplicate_keys_df = stage(duplicates_df.select("key").distinct())
        deduplicated_df = nested_df.join(
            duplicate_keys_df.hint("shuffle_hash"), "key"
        ).dropDuplicates(["key"])
        joined_df = joined_df.unionByName(
            salted_join(duplicates_df, deduplicated_df, ["key"], scatter_by="scatter")
        )
    return joined_df.drop("scatter")


def add_row_numbers(df: DataFrame, order_cols: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a consecutive zero-based ``row_no`` ordered by ``order_cols``, and return the result with its row count.

    A single range shuffle is materialised to keep the numbers stable, then each partition is offset by the number
    of preceding rows. Ties are broken by source partition id, so rows with equal keys spread across partitions.
    """
    partitioned_df = (
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(*order_cols, "origin")
        .drop("origin")
    )
    numbered_df = stage(
        partitioned_df.sortWithinPartitions(*order_cols).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    numbered_df = numbered_df.withColumn(
        "range_no", shiftright("row_no", _COUNTER_BITS)
    )

    partition_sizes = sorted(numbered_df.groupBy("range_no").count().collect())
    starts = list(accumulate((size for _, size in partition_sizes), initial=0))
    offsets = [
        (partition_id, start - (partition_id << _COUNTER_BITS))
        for (partition_id, _), start in zip(partition_sizes, starts)
    ]
    offsets_df = broadcast(
        create_small_dataframe(
            df.sparkSession, offsets, "range_no bigint, shift bigint"
        )
    )
    row_no = (col("row_no") + col("shift")).alias("row_no")
    return (
        numbered_df.join(offsets_df, "range_no").select(*df.columns, row_no),
        starts[-1],
    )


def bounded_sample(
    df: DataFrame, max_rows: int, seed: int, by: str | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, per value of the non-null string column ``by`` if given.

    Rows are selected by a hash of their content. A pre-filter reduces them to about twice the requested
    sample size before they are shuffled.
    """
    stratum = col(by) if by else lit("")
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), *df.columns), 11) / float(
        1 << 53
    )
    hashed_df = df.select("*", stratum.alias("stratum"), uniform_hash.alias("ticket"))
    stratum_counts = (
        hashed_df.groupBy("stratum")
        .agg(approx_count_distinct("ticket"))
        .limit(_MAX_STRATA + 1)
        .collect()
    )
    if len(stratum_counts) > _MAX_STRATA:
        raise DataQualityError(f"column '{by}' has more than {_MAX_STRATA} values")
    if not stratum_counts:
        return df.limit(0)
    fractions = create_map(
        *(
            lit(item)
            for name, n_rows in stratum_counts
            for item in (name, 2.0 * max_rows / n_rows)
        )
    )
    candidates_df = hashed_df.where(
        col("ticket") < fractions[col("stratum")]
    ).distinct()
    return top_n_per_group(candidates_df, ["stratum"], ["ticket"], max_rows).select(
        *df.columns
    )
