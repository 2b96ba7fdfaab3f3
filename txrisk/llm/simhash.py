"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques", 2002).

Texts are read once to compute their fingerprints. Fingerprints are then deduplicated, so the cost of the
similarity search and the subsequent grouping does not depend on how many copies of a text exist.
"""

import re
from collections.abc import Iterator
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lower,
    lpad,
    monotonically_increasing_id,
)

from txrisk.llm.byte_index import find_spanning_edges
from txrisk.llm.rows import join_deduplicated, row_key, text_or_empty, unnest_row
from txrisk.operators.components import connected_components
from txrisk.operators.joins import salted_join
from txrisk.sources.scratch import stage

HASH_SEED = 42

_WHITESPACE = re.compile(rb"\s")
_SLICE_BYTES = 1 << 18
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text by a bitwise majority vote over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each time, and ties
    give a 0 bit. Text shorter than a shingle is treated as one shingle, and text with no words has fingerprint 0.
    """
    words = chain.from_iterable(chunk.lower().split() for chunk in _iter_slices(text))
    head = list(islice(words, shingle_words))
    shifted = (
        islice(word_iter, shift, None)
        for shift, word_iter in enumerate(tee(chain(head, words), len(head)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))

    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _iter_slices(text: bytes) -> Iterator[bytes]:
    start = 0
    while boundary := _WHITESPACE.search(text, start + _SLICE_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Group near-duplicate documents, returning (doc_id, fingerprint, component_id) for each input row.

    ``fingerprint`` is 16 hex digits, and ``component_id`` is the smallest id in the group. Documents match if
    their fingerprints are within Hamming distance ``max_distance``, and groups are the connected components
    of those matches. Null, empty and whitespace-only texts have fingerprint 0 and match like any other. Long
    texts are not truncated. Duplicate rows and rows with a null id are preserved, and a group with only null
    ids has a null ``component_id``. Other columns are ignored, and empty input gives an empty result.
    """
    members = _assign_groups(docs, id_col, text_col, shingle_words, max_distance)
    return members.select(
        col("key.id").alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the row.
    """
    members = _assign_groups(docs, id_col, text_col, shingle_words, max_distance)
    canonical_keys = (
        members.filter("key = leader").groupBy("key").agg(count("*").alias("n_rows"))
    )
    return unnest_row(join_deduplicated(docs, id_col, canonical_keys))


def _assign_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (key, fingerprint, leader) for each row, where ``leader`` is the smallest key in the row's group."""
    if shingle_words < 1 or not 0 <= max_distance < 8:
        raise ValueError(
            "shingle_words must be positive, and max_distance lie between 0 and 7"
        )

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    rows = stage(
        docs.select(
            row_key(docs, id_col).alias("key"),
            text_or_empty(text_col).cast("binary").alias("text"),
        )
        .select("key", fingerprint("text").alias("fingerprint"))
        .withColumn("scatter", monotonically_increasing_id())
    )
    distinct = stage(
        rows.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("n_rows")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )

    with_roots = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = stage(with_roots.withColumn("root", coalesce("root", "fingerprint")))
    groups = (
        with_roots.groupBy("root")
        .agg(F.min("first").alias("leader"), F.sum("n_rows").alias("size"))
        .filter("size > 1")
    )
    leader_lookup = salted_join(
        with_roots, groups, ["root"], scatter_by="fingerprint"
    ).select("fingerprint", "leader")
    joined = salted_join(
        rows, leader_lookup, ["fingerprint"], scatter_by="scatter", how="left"
    )
    return joined.select(
        "key", "fingerprint", coalesce("leader", "key").alias("leader")
    )
