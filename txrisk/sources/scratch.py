"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame, SparkSession

from txrisk.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="txrisk-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_checkpoint_root(spark)}/txrisk/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitions and row order."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def cache_unbatched(rdd: RDD) -> RDD:
    """Cache a copy of an RDD of large items, pickled individually so ``zip`` does not rebatch them on every pass."""
    return (
        rdd.map(lambda item: item)
        ._reserialize(CPickleSerializer())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


@contextmanager
def rolling_checkpoints(spark: SparkSession) -> Iterator[Callable[[RDD], RDD]]:
    """Yield a function that checkpoints and caches the state of an iterative computation.

    Each call deletes the previous checkpoint. The final checkpoint is deleted when the context exits.
    """
    get_checkpoint_root(spark)
    active_checkpoints: list[RDD] = []

    def release_checkpoint(rdd: RDD) -> None:
        rdd.unpersist()
        files.delete(spark, rdd.getCheckpointFile())

    def checkpoint_state(state: RDD) -> RDD:
        rdd = cache_unbatched(state)
        rdd.checkpoint()
        rdd.count()
        active_checkpoints.append(rdd)
        if len(active_checkpoints) > 1:
            release_checkpoint(active_checkpoints.pop(0))
        return active_checkpoints[0]

    try:
        yield checkpoint_state
    finally:
        for remaining_rdd in active_checkpoints:
            release_checkpoint(remaining_rdd)


def stage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet so readers benefit from column pruning and predicate pushdown."""
    return stage_all([df])


def stage_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Sequentially stage one or more DataFrames with the same schema and read them back as one table."""
    paths = []
    for df in dfs:
        paths.append(new_scratch_path(df.sparkSession, "stage"))
        df.write.parquet(paths[-1])
    return df.sparkSession.read.schema(df.schema).parquet(*paths)


@contextmanager
def stage_temporarily(df: DataFrame, options: Mapping[str, str]) -> Iterator[DataFrame]:
    """Stage a DataFrame with the given writer options and delete the staging directory when the context exits."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.options(**options).parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        files.delete(spark, path)
