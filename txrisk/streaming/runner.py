"""Utilities for reading tables as streams and writing micro-batches exactly once."""

from bisect import bisect
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txrisk.errors import MissingInputError
from txrisk.sources import files, schemas
from txrisk.sources.parts import id_bucket, part_folders, parts_of, write_parts
from txrisk.sources.tables import Folder

_MERGED_TOGETHER = 32


@dataclass(frozen=True)
class TriggerSettings:
    """Streaming trigger settings. By default, a query processes all new files and then stops.

    With an ``interval`` such as '1 minute', it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerSettings()


def read_stream(
    spark: SparkSession, input_dir: str, table: str, settings: TriggerSettings
) -> DataFrame:
    """Read the file or folder ``<table>.parquet`` as a stream, using the table's declared schema."""
    if not files.exists(spark, f"{input_dir}/{table}.parquet"):
        raise MissingInputError(f"no table '{table}' in {input_dir}")
    reader = spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[table])
    if settings.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.files_per_batch)
    # The streaming file source accepts a single file only as a glob pattern.
    return reader.parquet(f"{input_dir}/{{{table}.parquet}}")


def run_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output: Folder,
    name: str,
    settings: TriggerSettings,
) -> None:
    """Pass each micro-batch to the handler, resuming from the checkpoint in the output folder."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.option(
            "checkpointLocation", f"{output.path}/checkpoints/{name}"
        )
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class BatchLog:
    """An append-only table that stores each micro-batch exactly once, as ``batch-<number>``.

    Spark replays the last batch after a crash, so appends are idempotent: a committed batch is not
    rewritten, and a partially written one is never read. Every 32 batches are also compacted into a
    ``merged`` copy, as are every 32 merged folders, to limit the folders opened when reading a long log.
    With an ``id_column``, rows are partitioned by ID bucket, so a batch reads only the buckets containing its IDs.
    """

    def __init__(
        self,
        output: Folder,
        name: str,
        schema: StructType | str,
        id_column: str | None = None,
    ):
        self.name = name
        self._folder = output.child(name)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._bucket = id_bucket(id_column) if id_column else None

    def append(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its committed rows."""
        self._write_once(batch_no, 1, df.selectExpr(*self._schema.names))
        end, size = batch_no + 1, _MERGED_TOGETHER
        while end % size == 0:
            self._write_once(
                end - size, size, self._scan(self._covering(end - size, size, end))
            )
            size *= _MERGED_TOGETHER
        return self._scan(self._covering(batch_no, 1, end))

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read all batches, or those earlier than ``before``. If ``near`` is given, prune to its ID buckets."""
        n_batches = self._count_batches() if before is None else before
        size = 1
        while size < n_batches:
            size *= _MERGED_TOGETHER
        buckets = (
            parts_of(near, self._bucket) if near is not None and n_batches else None
        )
        return self._scan(self._covering(0, size, n_batches), buckets)

    def unseen(
        self, df: DataFrame, join_keys: Sequence[str], batch_no: int, near: DataFrame
    ) -> DataFrame:
        """Anti-join ``df`` against earlier batches on ``join_keys``. ``near`` must contain every ID in ``df``."""
        return df.join(
            self.read(batch_no, near).select(*join_keys), list(join_keys), "left_anti"
        )

    def _count_batches(self) -> int:
        """Count committed batches. Batch numbers are contiguous, so a binary search avoids a directory listing."""
        return bisect(
            range(10**9),
            False,
            key=lambda batch_no: not self._folder.versions(_folder_name(batch_no, 1)),
        )

    def _covering(self, start: int, size: int, end: int) -> list[str]:
        """Return the fewest committed folders that cover the batch range ``[start, min(start + size, end))``."""
        versions = (
            self._folder.versions(_folder_name(start, size))
            if start + size <= end
            else []
        )
        if versions or size == 1:
            return versions[-1:]
        step = size // _MERGED_TOGETHER
        return [
            path
            for sub_start in range(start, min(start + size, end), step)
            for path in self._covering(sub_start, step, end)
        ]

    def _write_once(self, start: int, size: int, df: DataFrame) -> None:
        if self._folder.versions(_folder_name(start, size)):
            return
        with self._folder.new_version(_folder_name(start, size)) as path:
            if self._bucket is None:
                df.write.parquet(path)
            else:
                write_parts(df, self._bucket, path, gather=True)

    def _scan(
        self, paths: Sequence[str], buckets: Collection[int] | None = None
    ) -> DataFrame:
        spark = self._folder.spark
        if self._bucket is not None:
            paths = [
                folder
                for path in paths
                for folder in part_folders(spark, path, buckets).values()
            ]
        return spark.read.schema(self._schema).parquet(*paths)


def _folder_name(start: int, size: int) -> str:
    return (
        f"batch-{start:09d}"
        if size == 1
        else f"merged-{start:09d}-{start + size - 1:09d}"
    )
