"""Compute code lengths under a static prediction by partial matching (PPM) model.

Uses escape method C with exclusion (Moffat, "Implementing the PPM Data Compression Scheme", 1990).
A context seen ``total`` times with ``distinct`` different bytes assigns a byte the probability
``count / (total + distinct)``, and escapes to the next shorter context with the remaining probability mass.
Bytes that a longer context could have predicted are excluded there. Escaping from the empty context falls
back to a uniform distribution.

A tree node is encoded as an integer id: a leading 1 followed by the node's bytes. Dropping the last byte
of an n-gram's id gives the id of its context.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_ORDER = 6

# Costs are fixed-point integers, so a text's total does not depend on chunk boundaries.
_UNITS_PER_BIT = 1 << 24

# A byte that never occurs in UTF-8, used to pad the context before the start of a text.
_START_SYMBOL = 0xFF
_PADDING = 7

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language: sorted node ids, the cost of each n-gram's last byte and each context's escape cost."""

    order: int
    grams: np.ndarray
    gram_costs: np.ndarray
    contexts: np.ndarray
    escape_costs: np.ndarray

    @classmethod
    def from_counts(
        cls, order: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> "ContextTree":
        """Build a tree from sorted n-gram node ids and their counts. Every n-gram's suffix must also be present."""
        contexts, context_starts, context_idx, n_distinct = np.unique(
            ngrams >> 8, True, True, True
        )
        denominators = np.add.reduceat(counts, context_starts) + n_distinct

        # Exclusion rescales all probabilities after an escape by the same factor, so fold it into the escape cost.
        n_bytes = np.searchsorted(
            1 << 8 * np.arange(1, order + 2), ngrams, side="right"
        )
        suffix_idx = np.searchsorted(ngrams, suffix_node_ids(ngrams, n_bytes - 1))
        lower_order_probs = np.where(
            n_bytes > 1,
            counts[suffix_idx] / denominators[context_idx[suffix_idx]],
            1 / 256,
        )
        escape_weights = (
            n_distinct
            / denominators
            / (1 - np.add.reduceat(lower_order_probs, context_starts))
        )
        return cls(
            order,
            ngrams,
            _fixed_point_code_length(counts / denominators[context_idx]),
            contexts,
            _fixed_point_code_length(escape_weights),
        )

    def costs(self, windows: np.ndarray) -> np.ndarray:
        """Return the cost of encoding each window's last byte, given the preceding bytes."""
        costs = np.zeros(len(windows), np.int64)
        pending = np.arange(len(windows))
        for n_bytes in range(self.order + 1, 0, -1):
            ngrams = suffix_node_ids(windows[pending], n_bytes)
            ngram_found, indices = _find(self.grams, ngrams)
            costs[pending[ngram_found]] += self.gram_costs[indices]
            pending = pending[~ngram_found]
            context_found, indices = _find(self.contexts, ngrams[~ngram_found] >> 8)
            costs[pending[context_found]] += self.escape_costs[indices]
        costs[pending] += 8 * _UNITS_PER_BIT
        return costs


def suffix_node_ids(windows: np.ndarray, n_bytes: int | np.ndarray) -> np.ndarray:
    """Return the node id for the last ``n_bytes`` bytes of each window."""
    sentinel_bit = 1 << 8 * n_bytes
    return windows & (sentinel_bit - 1) | sentinel_bit


def count_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial counts, as (node ids, counts), for the texts' n-grams of 1 to ``order + 1`` bytes."""
    for windows, _ in _iter_context_windows(texts, order):
        unique_windows, counts = np.unique(
            windows[windows & 0xFF != _START_SYMBOL], return_counts=True
        )
        for n_bytes in range(1, order + 2):
            ngrams, ngram_idx = np.unique(
                suffix_node_ids(unique_windows, n_bytes), return_inverse=True
            )
            yield ngrams, np.bincount(ngram_idx, counts).astype(np.int64)


def compute_code_lengths(texts: pa.Array, trees: Sequence[ContextTree]) -> np.ndarray:
    """Return the code length in bits of each full text (row) under each tree (column). Null texts have length zero."""
    totals = np.zeros((len(texts), len(trees)), np.int64)
    for windows, offsets in _iter_context_windows(
        texts, max(tree.order for tree in trees)
    ):
        encoded = pc.dictionary_encode(pa.array(windows))
        unique_windows = encoded.dictionary.to_numpy()
        window_idx = encoded.indices.to_numpy().astype(np.intp)
        non_padding_idx = np.flatnonzero(unique_windows & 0xFF != _START_SYMBOL)
        non_padding_idx = non_padding_idx[np.argsort(unique_windows[non_padding_idx])]
        texts_in_chunk = np.flatnonzero(np.diff(offsets))
        costs = np.zeros(len(unique_windows), np.int64)
        for tree_idx, tree in enumerate(trees):
            costs[non_padding_idx] = tree.costs(unique_windows[non_padding_idx])
            totals[texts_in_chunk, tree_idx] += np.add.reduceat(
                costs[window_idx], offsets[texts_in_chunk]
            )
    return totals / _UNITS_PER_BIT


def _iter_context_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (windows, text offsets) per chunk. Each window packs one byte with the ``order`` bytes before it."""
    padding, empty = (
        pa.scalar(value, pa.large_binary())
        for value in (bytes([_START_SYMBOL] * _PADDING), b"")
    )
    padded = pc.binary_join_element_wise(
        padding, texts.cast(pa.large_binary()).fill_null(empty), empty
    )
    offsets = (
        np.concatenate([[0], np.cumsum(pc.binary_length(padded).to_numpy())]) - _PADDING
    )
    for start in range(0, offsets[-1], _CHUNK_BYTES):
        size = min(_CHUNK_BYTES, offsets[-1] - start)
        sliding_windows = np.ndarray((size,), ">i8", padded.buffers()[2], start, (1,))
        yield sliding_windows & ((1 << 8 * (order + 1)) - 1), np.clip(
            offsets - start, 0, size
        )


def _find(
    sorted_nodes: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_nodes, queries), len(sorted_nodes) - 1)
    found = sorted_nodes[indices] == queries
    return found, indices[found]


def _fixed_point_code_length(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log2(probabilities) * _UNITS_PER_BIT).astype(np.int64)
