"""Versioned storage for named tables and JSON documents.

Each write creates a new version, ``<folder>/<name>/v<number>-<tag>/``, and adds its commit marker
last. Readers use the latest committed version, so writes are atomic: an interrupted job leaves either
the old result or the new one. A job may overwrite the table it reads, and nothing is ever deleted.
"""

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, struct, xxhash64
from pyspark.sql.types import StructType

from txrisk.errors import MissingInputError
from txrisk.functions.sql import quote_identifier
from txrisk.session import configure_adaptive_broadcast, run_concurrently
from txrisk.sources import files, schemas
from txrisk.sources.csv_files import read_csv
from txrisk.sources.parts import part_folders, parts_of, write_parts
from txrisk.sources.scratch import new_scratch_path

COMMIT_MARKER = "_COMMITTED"
_MANIFEST_FILE = "_parts.json"
_VERSION_GLOB = "v[0-9]*-*"

_log = logging.getLogger(__name__)


class Folder:
    """Tables and documents stored under one path. ``written`` lists the versions committed by this instance."""

    def __init__(self, spark: SparkSession, path: str):
        configure_adaptive_broadcast(spark)
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.written: list[str] = []

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def versions(self, name: str) -> list[str]:
        """Return the committed version paths of the tables that match a name or glob, oldest first."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/{name}/{_VERSION_GLOB}/{COMMIT_MARKER}"
        )
        return [posixpath.dirname(marker) for marker in markers]

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def read(
        self, name: str, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table's latest version, falling back to ``<name>.parquet``, then ``<name>.csv`` with a header row.

        For a ``PartitionedTable``, read only the given ``partition_ids`` and exclude internal columns.
        """
        path = self._find(name)
        if path is None:
            raise MissingInputError(f"no table '{name}' in {self.path}")
        if path.endswith(".csv"):
            return read_csv(self.spark, path, schemas.SCHEMAS_BY_TABLE[name])
        if not path.endswith(".parquet") and files.exists(
            self.spark, f"{path}/{_MANIFEST_FILE}"
        ):
            manifest = _read_manifest(self.spark, path)
            public_fields = [
                field
                for field in StructType.fromJson(manifest["schema"])
                if not field.name.startswith("_")
            ]
            return _read_partitions(
                self.spark,
                f"{self.path}/{name}",
                manifest["parts"],
                StructType(public_fields),
                partition_ids,
            )
        return self.spark.read.parquet(path)

    def read_json(self, name: str) -> Any:
        return json.loads(
            files.read_text(self.spark, f"{self.latest(name).path}/{name}.json")
        )

    def latest(self, name: str) -> "Folder":
        """Return the latest committed version as a ``Folder``."""
        versions = self.versions(name)
        if not versions:
            raise MissingInputError(f"no '{name}' in {self.path}")
        return Folder(self.spark, versions[-1])

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield the path of a new version and commit its contents atomically if the context exits without error."""
        versions = self.versions(name)
        latest_version_no = (
            int(posixpath.basename(versions[-1])[1:].partition("-")[0])
            if versions
            else 0
        )
        version_path = (
            f"{self.path}/{name}/v{latest_version_no + 1:08d}-{uuid.uuid4().hex[:8]}"
        )
        yield version_path
        files.create_text(self.spark, f"{version_path}/{COMMIT_MARKER}", "")
        self.written.append(version_path)
        _log.info("wrote %s", version_path)

    def write(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the new version."""
        with self.new_version(name) as version_path:
            df.write.parquet(version_path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(version_path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently and return them in input order."""
        return run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )

    def write_json(self, name: str, document: Any) -> None:
        with self.new_version(name) as version_path:
            files.create_text(
                self.spark,
                f"{version_path}/{name}.json",
                json.dumps(document, indent=2, default=str) + "\n",
            )

    def _find(self, name: str) -> str | None:
        if versions := self.versions(name):
            return versions[-1]
        formats = (
            ("parquet", "csv") if name in schemas.SCHEMAS_BY_TABLE else ("parquet",)
        )
        candidate_paths = (f"{self.path}/{name}.{suffix}" for suffix in formats)
        return next(
            (path for path in candidate_paths if files.exists(self.spark, path)), None
        )


class PartitionedTable:
    """A table partitioned by an integer ``partition_expr``, so updates rewrite only the affected partitions.

    Each version's manifest lists every partition's directory; unchanged partitions point to earlier versions.
    Columns whose names start with an underscore are internal.
    """

    def __init__(
        self,
        folder: Folder,
        name: str,
        schema: StructType | str,
        partition_expr: Column,
    ):
        self.name = name
        self._folder = folder
        self._part = partition_expr
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        return bool(self._folder.versions(self.name))

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is empty before the first write."""
        root = f"{self._folder.path}/{self.name}"
        return _read_partitions(
            self._folder.spark,
            root,
            self._listing()["parts"],
            self._schema,
            partition_ids,
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite the whole table. Rows are not shuffled, so each input split should span few table partitions."""
        self._commit(df, kept={}, gather=False, batch_no=None)

    def replace(
        self, df: DataFrame, partition_ids: Collection[int], batch_no: int | None = None
    ) -> None:
        """Overwrite the given partitions, which must cover all of ``df``. A replay of the last ``batch_no`` is a no-op."""
        manifest = self._listing()
        if (partition_ids or not self.exists()) and (
            batch_no is None or batch_no != manifest["batch_no"]
        ):
            unchanged_paths = {
                partition_id: path
                for partition_id, path in manifest["parts"].items()
                if int(partition_id) not in partition_ids
            }
            self._commit(df, unchanged_paths, gather=True, batch_no=batch_no)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_ids: Collection[int] | None = None,
        batch_no: int | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn`` applied to the union of their existing rows and ``df``."""
        partition_ids = (
            parts_of(df, self._part) if partition_ids is None else partition_ids
        )
        self.replace(
            merge_fn(self.read(partition_ids).unionByName(df)), partition_ids, batch_no
        )

    def update_to(self, df: DataFrame) -> None:
        """Sync the table to ``df``, whose rows must be distinct, rewriting only partitions whose checksum differs."""
        row_hash = xxhash64(struct(*self._schema.names).cast("string"))
        old_checksums, new_checksums = (
            set(snapshot_df.groupBy(self._part).agg(bit_xor(row_hash)).collect())
            for snapshot_df in (self.read(), df)
        )
        changed_partitions = {
            partition_id for partition_id, _ in old_checksums ^ new_checksums
        }
        self.replace(df.filter(self._part.isin(changed_partitions)), changed_partitions)

    def _listing(self) -> dict[str, Any]:
        versions = self._folder.versions(self.name)
        return (
            _read_manifest(self._folder.spark, versions[-1])
            if versions
            else {"parts": {}, "batch_no": None}
        )

    def _commit(
        self, df: DataFrame, kept: Mapping[str, str], gather: bool, batch_no: int | None
    ) -> None:
        spark = self._folder.spark
        with self._folder.new_version(self.name) as version_path:
            write_parts(
                df.selectExpr(*map(quote_identifier, self._schema.names)),
                self._part,
                version_path,
                gather,
            )
            written_paths = {
                partition_id: "/".join(path.split("/")[-2:])
                for partition_id, path in part_folders(spark, version_path).items()
            }
            manifest = {
                "schema": self._schema.jsonValue(),
                "parts": {**kept, **written_paths},
                "batch_no": batch_no,
            }
            files.create_text(
                spark, f"{version_path}/{_MANIFEST_FILE}", json.dumps(manifest)
            )


def _read_manifest(spark: SparkSession, version_path: str) -> dict[str, Any]:
    return json.loads(files.read_text(spark, f"{version_path}/{_MANIFEST_FILE}"))


def _read_partitions(
    spark: SparkSession,
    root: str,
    partition_paths: Mapping[str, str],
    schema: StructType,
    partition_ids: Collection[int] | None,
) -> DataFrame:
    selected_paths = (
        f"{root}/{path}"
        for partition_id, path in partition_paths.items()
        if partition_ids is None or int(partition_id) in partition_ids
    )
    return spark.read.schema(schema).parquet(*selected_paths)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Folder(spark, folder).read(name)


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_transactions")


def read_extracts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the transaction and identity tables."""
    return read_transactions(spark, folder), read_table(spark, folder, "tx_identity")


def output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the ``Folder`` at ``path``, defaulting to a new one under the session's checkpoint directory."""
    return Folder(spark, path or new_scratch_path(spark, "output"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from in-memory rows, such as one row per column or per trial."""
    fields = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(fields)
    table = pa.table([pa.array(column) for column in columns], names=fields.names)
    return spark.createDataFrame(table, fields).coalesce(1)
