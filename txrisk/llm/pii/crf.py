"""A conditional random field over a token graph, with inference by loopy belief propagation.

With edges between adjacent tokens and between distant similar ones, this is the skip-chain CRF of
Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities" (2004). Edge potentials
are constrained to be associative: equal labels score zero and differing labels can only be penalised.
Repeated mentions therefore propagate existing evidence but never add any.

Arrays have one row per label, so operations are vectorised over the tokens or edges of many documents.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

NUM_BP_ITERATIONS = 6

_DISALLOWED_LABEL_SCORE = -1e9


@dataclass(frozen=True)
class Graph:
    """A graph of tokens connected by typed edges.

    ``features`` and ``values`` have shape (feature slots, tokens) and ``allowed`` has shape (labels, tokens).
    ``edges`` has three rows: source token, destination token and edge type.
    """

    features: np.ndarray
    values: np.ndarray
    allowed: np.ndarray
    edges: np.ndarray


@dataclass(frozen=True)
class Weights:
    """Log potentials: ``unary`` by (label, feature), ``pairwise`` by (edge type, source label, destination label)."""

    unary: np.ndarray
    pairwise: np.ndarray


def predict_labels(graph: Graph, weights: Weights) -> np.ndarray:
    """Predict each token's label with max-product message passing. Ties resolve to the first label."""
    return _propagate_beliefs(graph, weights, _max_product)[0].argmax(axis=0)


def compute_marginals(graph: Graph, weights: Weights) -> np.ndarray:
    """Compute each token's marginal label probabilities with sum-product message passing."""
    return _propagate_beliefs(graph, weights, np.matmul)[0]


def _max_product(factor: np.ndarray, beliefs: np.ndarray) -> np.ndarray:
    return (factor[:, :, None] * beliefs).max(axis=1)


def _propagate_beliefs(
    graph: Graph, weights: Weights, message_fn: Callable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token beliefs, and the cavity beliefs at both ends of each edge (excluding that edge's message).

    The iteration count is fixed, so documents batched into one graph never affect each other.
    """
    src, dst, edge_type = graph.edges
    unary_scores = np.where(
        graph.allowed,
        (weights.unary[:, graph.features] * graph.values).sum(axis=1),
        _DISALLOWED_LABEL_SCORE,
    )
    edge_groups = [
        (np.flatnonzero(edge_type == type_id), factor)
        for type_id, factor in enumerate(np.exp(weights.pairwise))
    ]

    beliefs = unary_scores
    n_tokens = unary_scores.shape[1]
    msg_to_src, msg_to_dst = np.zeros((2, len(unary_scores), len(src)))
    for _ in range(NUM_BP_ITERATIONS):
        src_cavity = _softmax(beliefs[:, src] - msg_to_src)
        dst_cavity = _softmax(beliefs[:, dst] - msg_to_dst)
        for edges, factor in edge_groups:
            msg_to_src[:, edges] = np.log(message_fn(factor, dst_cavity[:, edges]))
            msg_to_dst[:, edges] = np.log(message_fn(factor.T, src_cavity[:, edges]))
        beliefs = (
            unary_scores
            + _scatter_add(src, msg_to_src, n_tokens)
            + _scatter_add(dst, msg_to_dst, n_tokens)
        )
    return (
        _softmax(beliefs),
        _softmax(beliefs[:, src] - msg_to_src),
        _softmax(beliefs[:, dst] - msg_to_dst),
    )


def compute_gradient(graph: Graph, labels: np.ndarray, weights: Weights) -> Weights:
    """Compute the log-likelihood gradient: observed feature counts minus expected counts under the beliefs."""
    marginals, src_cavity, dst_cavity = _propagate_beliefs(graph, weights, np.matmul)
    one_hot = np.eye(len(marginals))[:, labels]
    n_features = weights.unary.shape[1]
    slots = zip(graph.features, graph.values)
    unary = sum(
        _scatter_add(features, (one_hot - marginals) * values, n_features)
        for features, values in slots
    )

    src, dst, edge_type = graph.edges
    pairwise = np.zeros_like(weights.pairwise)
    for type_id, factor in enumerate(np.exp(weights.pairwise)):
        edge_mask = edge_type == type_id
        src_probs = src_cavity[:, edge_mask]
        dst_probs = dst_cavity[:, edge_mask]
        expected = factor * (
            (src_probs / (src_probs * (factor @ dst_probs)).sum(axis=0)) @ dst_probs.T
        )
        pairwise[type_id] = (
            one_hot[:, src[edge_mask]] @ one_hot[:, dst[edge_mask]].T - expected
        )
    return Weights(unary, pairwise)


def train(
    graph: Graph,
    labels: np.ndarray,
    initial_weights: Weights,
    n_steps: int = 60,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.03,
) -> Weights:
    """Maximise the L2-regularised likelihood with Adam, projecting edge potentials to keep them associative."""
    weights = Weights(initial_weights.unary.copy(), initial_weights.pairwise.copy())
    params = (weights.unary, weights.pairwise)
    moments = [np.zeros((2, *param.shape)) for param in params]
    off_diagonal = 1 - np.eye(len(weights.unary))
    for step in range(1, n_steps + 1):
        grads = compute_gradient(graph, labels, weights)
        for param, grad, (first_moment, second_moment) in zip(
            params, (grads.unary, grads.pairwise), moments
        ):
            grad = grad - l2_penalty * param
            first_moment += 0.2 * (grad - first_moment)
            second_moment += 0.1 * (grad**2 - second_moment)
            param += (
                learning_rate
                * first_moment
                / (1 - 0.8**step)
                / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-6)
            )
        weights.pairwise[:] = np.minimum(weights.pairwise, 0) * off_diagonal
    return weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _scatter_add(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(indices, row, size) for row in rows])
