"""Compressed blocks of feature vectors for storage, shuffles and repeated scans.

In row format, a vector takes eight bytes per feature, although most features have low cardinality. A block
stores values in column-major order, which compresses losslessly to about the size of the raw table.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txrisk.functions.matrices import blocks, to_arrays, to_matrix
from txrisk.limits import VECTORS_PER_BLOCK
from txrisk.sources.scratch import checkpoint

_BLOCK_SCHEMA = "scalars binary, cells binary, width bigint"
_CODEC = "zstd"

# Blocks are large and already compressed, and a reader holds an entire row group in memory.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

# A row-wise transformation that a task applies to a matrix of vectors.
Conversion = Callable[[np.ndarray], np.ndarray]


class Block(NamedTuple):
    """Rows whose last column is a vector of doubles, split into scalar columns and a matrix of the vectors."""

    scalars: pa.Table
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        return cls(
            table.select(range(table.num_columns - 1)), to_matrix(table.columns[-1])
        )

    @classmethod
    def unpacked(cls, scalars: bytes, cells: bytes, width: int) -> "Block":
        table = pa.ipc.open_stream(scalars).read_all()
        values = np.frombuffer(pa.decompress(cells, 8 * width * table.num_rows, _CODEC))
        return cls(table, values.reshape(width, table.num_rows).T)

    def packed(self) -> tuple[bytes, bytes, int]:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.scalars.schema) as writer:
            writer.write_table(self.scalars.combine_chunks())
        cells = pa.compress(
            self.matrix.astype(float, copy=False).ravel("F"), _CODEC, asbytes=True
        )
        return sink.getvalue().to_pybytes(), cells, self.matrix.shape[1]

    def take(self, row_indices: np.ndarray) -> "Block":
        return Block(self.scalars.take(row_indices), self.matrix[row_indices])

    def converted(self, convert: Conversion) -> "Block":
        return Block(self.scalars, convert(self.matrix))

    def to_table(self, vector_col: str) -> pa.Table:
        return self.scalars.append_column(vector_col, to_arrays(self.matrix))


def pack(
    df: DataFrame,
    rows_per_block: int | None = None,
    group_by: Sequence[str] = (),
    convert: Conversion = np.asarray,
) -> DataFrame:
    """Pack each partition into one row per block: its BIGINT ``group_by`` keys and the ``Block.packed`` fields."""
    rows_per_block = rows_per_block or VECTORS_PER_BLOCK.of(df.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, rows_per_block):
            packed_rows = [
                (*key, *block.converted(convert).packed())
                for key, block in _split_by_key(table, list(group_by))
            ]
            yield pa.record_batch(
                [pa.array(column) for column in zip(*packed_rows)],
                [*group_by, "scalars", "cells", "width"],
            )
        # Workers are reused across tasks, and Arrow would otherwise retain each worker's peak allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        pack_partition,
        ", ".join([*(f"{name} bigint" for name in group_by), _BLOCK_SCHEMA]),
    )


def _split_by_key(
    table: pa.Table, group_by: list[str]
) -> Iterator[tuple[list[int], Block]]:
    vectors = np.vstack(
        [to_matrix(chunk) for chunk in table.columns[-1].chunks if len(chunk)]
    )
    block = Block(
        table.drop_columns([*group_by, table.column_names[-1]]).combine_chunks(),
        vectors,
    )
    if not group_by:
        yield [], block
        return
    keys = np.column_stack([table[name].to_numpy() for name in group_by])
    order = np.lexsort(keys.T)
    for row_indices in np.split(
        order, np.flatnonzero(np.diff(keys[order], axis=0).any(axis=1)) + 1
    ):
        yield keys[row_indices[0]].tolist(), block.take(row_indices)


def unpack(packed: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    """Lazily deserialize the blocks in a batch of ``pack`` output."""
    for fields in zip(packed["scalars"], packed["cells"], packed["width"]):
        yield Block.unpacked(*(field.as_py() for field in fields))


def repack(packed_df: DataFrame, convert: Conversion) -> DataFrame:
    """Apply ``convert`` to each block without expanding it into rows. The input must have no ``group_by`` columns."""
    return packed_df.rdd.map(
        lambda row: Block.unpacked(*row).converted(convert).packed()
    ).toDF(_BLOCK_SCHEMA)


def packed_checkpoint(df: DataFrame, convert: Conversion = np.asarray) -> DataFrame:
    """Checkpoint a DataFrame whose last column is a vector, using compressed blocks to save space."""
    vector_col = df.columns[-1]

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in unpack(batch):
                yield from block.to_table(vector_col).to_batches()

    schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in [*df.dtypes[:-1], (vector_col, "array<double>")]
    )
    return checkpoint(pack(df, convert=convert)).mapInArrow(unpack_partition, schema)
