"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing.

Implements Norouzi et al., "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014).
Each code is split into ``m`` 16-bit segments, with one hash table per segment. Step ``t`` probes table ``t mod m``
for segments exactly ``t div m`` bits from the query's. Any code not found by step ``t`` must be
more than ``t`` bits away, so a query terminates once its k-th verified distance is at most ``t``.

Codes and queries are hash-partitioned into blocks of bounded size, and each task indexes one code block for one
query block. Code blocks are searched in batches of increasing size. Each query's current k-th distance bounds
the next batch, which probes a smaller radius and returns only codes that can still enter the top k.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    isnan,
    lit,
    monotonically_increasing_id,
    pmod,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)

from txrisk.functions.matrices import to_matrix
from txrisk.llm.arrays import slices_by_weight, spans_to_indices
from txrisk.llm.rows import quoted_col
from txrisk.operators.ordering import top_n_per_group
from txrisk.sources.scratch import stage

_SEGMENT_BITS = 16
_PROBES_AT_ONCE = 1 << 19
_BATCH_GROWTH_FACTOR = 8
_HITS_SCHEMA = "query_no bigint, neighbour_id bigint, distance int"


def sign_code(vector: Column) -> Column:
    """Binarize a vector into an array of 64-bit words, where bit ``i`` is set if element ``i`` is positive.

    Null and NaN elements map to 0. Returns null for a null or empty vector.
    """

    def pack_word(word_index: Column) -> Column:
        def append_bit(acc: Column, element: Column) -> Column:
            return shiftleft(acc, 1).bitwiseOR(
                when((element > 0) & ~isnan(element), 1).otherwise(0)
            )

        return aggregate(
            reverse(F.slice(vector, word_index * 64 + 1, 64)),
            lit(0).cast("bigint"),
            append_bit,
        )

    return when(
        size(vector) > 0,
        transform(sequence(lit(0), shiftright(size(vector) - 1, 6)), pack_word),
    )


class MultiIndex:
    """Index with one hash table per segment, built from a code matrix whose rows are unsigned 64-bit words."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        segments = codes.view(np.uint16).T
        self.n_segments = len(segments)
        self.members = np.argsort(segments, axis=1, kind="stable")
        self.sizes = np.stack(
            [np.bincount(values, minlength=1 << _SEGMENT_BITS) for values in segments]
        )
        self.starts = self.sizes.cumsum(axis=1) - self.sizes

    def nearest(self, queries: np.ndarray, k: int, reach: np.ndarray) -> np.ndarray:
        """Return (query index, distance, code index) rows for each query's ``k`` nearest codes.

        ``reach`` is the maximum distance for each query. Ties are broken by code index.
        """
        reach = reach.astype(np.int64)
        popcounts = np.bitwise_count(np.arange(1 << _SEGMENT_BITS))
        top_k, step = np.empty((0, 3), np.int64), 0
        while len(active_queries := np.flatnonzero(reach >= step)):
            masks = np.flatnonzero(popcounts == step // self.n_segments)
            new_hits = [
                _top_k_per_query(hits, k)
                for hits in self._probe(queries, active_queries, masks, step, reach)
            ]
            top_k = _top_k_per_query(np.concatenate([top_k, *new_hits]), k)
            kth_hits = top_k[_rank_within_groups(top_k[:, 0]) == k - 1]
            reach[kth_hits[:, 0]] = kth_hits[:, 1]
            step += 1
        return top_k

    def _probe(
        self,
        queries: np.ndarray,
        active_queries: np.ndarray,
        masks: np.ndarray,
        step: int,
        reach: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the verified hits within distance ``reach`` that are first found at this step, in bounded chunks."""
        table = step % self.n_segments
        for query_slice in slices_by_weight(
            np.full(len(active_queries), len(masks)), _PROBES_AT_ONCE
        ):
            query_chunk = active_queries[query_slice]
            buckets = (
                queries.view(np.uint16)[query_chunk, table, None] ^ masks
            ).ravel()
            starts = self.starts[table, buckets]
            sizes = self.sizes[table, buckets]
            for probes in slices_by_weight(sizes, _PROBES_AT_ONCE):
                probe_idx, positions = spans_to_indices(starts[probes], sizes[probes])
                query_idx = query_chunk[(probes.start + probe_idx) // len(masks)]
                code_idx = self.members[table, positions]
                diff_bits = queries[query_idx] ^ self.codes[code_idx]
                distance = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
                in_radius = np.flatnonzero(distance <= reach[query_idx])
                radii = np.bitwise_count(diff_bits[in_radius].view(np.uint16)).astype(
                    np.int64
                )
                first_seen = in_radius[
                    (radii * self.n_segments + np.arange(self.n_segments)).min(axis=1)
                    == step
                ]
                yield np.stack(
                    [query_idx[first_seen], distance[first_seen], code_idx[first_seen]],
                    axis=1,
                )


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its run of equal values. ``groups`` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _top_k_per_query(hits: np.ndarray, k: int) -> np.ndarray:
    hits = hits[np.lexsort(hits.T[::-1])]
    return hits[_rank_within_groups(hits[:, 0]) < k]


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    code_col: str = "code",
    block_rows: int = 1 << 17,
) -> DataFrame:
    """Return each query's exact ``k`` nearest codes by Hamming distance, as (query_id, rank, neighbour_id, distance).

    Both inputs need an integer id and a code (an array of 64-bit words). Ranks start at 1, ties are broken by the
    smaller id, and a query present in ``codes`` matches itself. If there are fewer than ``k`` codes, all are
    returned. Rows with a null id or a null or empty code are dropped; null and missing words are treated as 0.
    Rows are deduplicated, and other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = codes.sparkSession
    codes = stage(_get_distinct_valid_codes(codes, id_col, code_col))
    queries = stage(
        _get_distinct_valid_codes(queries, id_col, code_col).withColumn(
            "query_no", monotonically_increasing_id()
        )
    )
    (n_codes, code_words), (n_queries, query_words) = (
        df.agg(count("*"), coalesce(F.max(size("code")), lit(1))).first()
        for df in (codes, queries)
    )
    n_words = max(code_words, query_words)
    n_query_blocks = max(1, math.ceil(n_queries / block_rows))
    batch_size = math.ceil(spark.sparkContext.defaultParallelism / n_query_blocks)
    n_code_blocks = max(batch_size, math.ceil(n_codes / block_rows))
    codes = _assign_blocks(codes, n_words, "code_block", n_code_blocks)
    queries = _assign_blocks(queries, n_words, "query_block", n_query_blocks)

    top_k = spark.createDataFrame([], f"{_HITS_SCHEMA}, place int").limit(0)
    n_searched = 0
    while n_searched < n_code_blocks:
        batch = range(n_searched, min(n_searched + batch_size, n_code_blocks))
        search_radii = top_k.filter(col("place") == k).select(
            "query_no", col("distance").alias("reach")
        )
        bounded_queries = queries.join(search_radii, "query_no", "left").fillna(
            {"reach": 64 * n_words}
        )
        hits = _search_block_batch(
            codes, bounded_queries, batch, n_query_blocks, k
        ).unionByName(top_k.drop("place"))
        top_k = stage(
            top_n_per_group(hits, ["query_no"], ["distance", "neighbour_id"], k)
        )
        n_searched = batch.stop
        batch_size = batch_size * _BATCH_GROWTH_FACTOR
    with_query_ids = top_k.join(
        queries.select("query_no", col("id").alias("query_id")), "query_no"
    )
    return with_query_ids.select(
        "query_id", col("place").alias("rank"), "neighbour_id", "distance"
    )


def _get_distinct_valid_codes(df: DataFrame, id_col: str, code_col: str) -> DataFrame:
    codes = df.select(
        quoted_col(id_col).cast("bigint").alias("id"),
        quoted_col(code_col).cast("array<bigint>").alias("code"),
    )
    return codes.filter(col("id").isNotNull() & (size("code") > 0)).distinct()


def _assign_blocks(df: DataFrame, n_words: int, name: str, n_blocks: int) -> DataFrame:
    padded = array(
        *(coalesce(get("code", word_index), lit(0)) for word_index in range(n_words))
    )
    return df.withColumns(
        {"code": padded, name: pmod(xxhash64("id", "code"), lit(n_blocks)).cast("int")}
    )


def _search_block_batch(
    codes: DataFrame, queries: DataFrame, batch: range, n_query_blocks: int, k: int
) -> DataFrame:
    def search_block_pair(code_block: pa.Table, query_block: pa.Table) -> pa.Table:
        code_block = code_block.sort_by("id")
        hits = np.empty((0, 3), np.int64)
        if code_block.num_rows and query_block.num_rows:
            code_block = code_block.take(
                _limit_duplicate_codes(to_matrix(code_block["code"]), k)
            )
            index = MultiIndex(to_matrix(code_block["code"]).view(np.uint64))
            hits = index.nearest(
                to_matrix(query_block["code"]).view(np.uint64),
                k,
                query_block["reach"].to_numpy(),
            )
        ids = {
            "query_no": query_block["query_no"].take(hits[:, 0]),
            "neighbour_id": code_block["id"].take(hits[:, 2]),
        }
        return pa.table({**ids, "distance": hits[:, 1].astype(np.int32)})

    def group_by_block_pair(df: DataFrame, name: str, blocks: range) -> GroupedData:
        replicated = df.withColumn(
            name, explode(sequence(lit(blocks[0]), lit(blocks[-1])))
        )
        # An explicit partition count stops AQE from coalescing block pairs, which are small but compute-heavy.
        return replicated.repartition(n_tasks, "code_block", "query_block").groupBy(
            "code_block", "query_block"
        )

    n_tasks = min(
        2 * len(batch) * n_query_blocks,
        int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    batch_codes = codes.filter(col("code_block").between(batch[0], batch[-1]))
    code_groups = group_by_block_pair(batch_codes, "query_block", range(n_query_blocks))
    return code_groups.cogroup(
        group_by_block_pair(queries, "code_block", batch)
    ).applyInArrow(search_block_pair, _HITS_SCHEMA)


def _limit_duplicate_codes(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first ``k`` rows per code. Later duplicates lose ties, so never enter the top k."""
    order = np.lexsort(codes.T)
    group_ids = np.r_[0, (codes[order[1:]] != codes[order[:-1]]).any(axis=1).cumsum()]
    return np.sort(order[_rank_within_groups(group_ids) < k])
