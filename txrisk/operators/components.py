"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter, and the number of
edges never grows. Before each iteration, every task contracts its partition's edges as a map-side combiner.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from txrisk.functions.matrices import blocks
from txrisk.limits import ROWS_PER_KEY
from txrisk.operators.joins import salted_join
from txrisk.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for BIGINT edges (node, other), where root is the smallest node in the component.

    Root nodes have no row of their own in the output.
    """
    edges = checkpoint(edges.select("node", "other"))
    # Coalesce into full blocks to maximise local contraction and reduce the number of iterations.
    n_blocks = math.ceil(edges.count() / ROWS_PER_KEY.of(edges.sparkSession))
    edges = _contract_partitions(edges.coalesce(max(1, n_blocks)))
    while not _is_star_forest(edges):
        edges = _contract_partitions(_small_star(checkpoint(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("centre")).agg(
        F.min("other").alias("lowest")
    )
    joined = salted_join(
        edges.toDF("node", "centre"),
        min_neighbours,
        ["centre"],
        scatter_by="node",
        how="left",
    )
    return joined.select("node", coalesce("lowest", "centre").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    joined = salted_join(edges, min_neighbours, ["node"], scatter_by="other")
    return joined.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node (one that points to a smaller node) has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_child") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each block of edges into stars with the same connectivity, directed from larger to smaller nodes."""
    block_size = ROWS_PER_KEY.of(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_size):
            yield contract_to_stars(
                np.stack([column.to_numpy() for column in block.columns])
            )

    return checkpoint(
        edges.select("node", "other")
        .mapInArrow(contract_partition, "node bigint, other bigint")
        .distinct()
    )


def contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract a (2, n) edge array to at most one edge (node, other) per node, preserving connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[_find_component_roots(len(nodes), endpoints.reshape(edges.shape))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
    )


def _find_component_roots(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while ((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
