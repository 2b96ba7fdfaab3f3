"""Moving feature vectors between Arrow batches and numpy matrices inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per array of a column of equally long arrays."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_arrays(matrix: np.ndarray) -> pa.Array:
    """One array per row of a matrix."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def blocks(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of ``n_rows`` rows; the last may be shorter."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while pending.num_rows >= n_rows:
            yield pending.slice(0, n_rows)
            pending = pending.slice(n_rows)
    if pending is not None and pending.num_rows:
        yield pending
