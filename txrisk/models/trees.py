"""Decision trees in the form that tasks evaluate on whole batches."""

import json
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A leaf with a value, or a split that sends a row left if its input is below ``split_at``.

    ``cover`` is the number of training rows that reached the node.
    """

    cover: float
    value: float = 0.0
    feature_no: int = -1
    split_at: float = 0.0
    left: "Node | None" = None
    right: "Node | None" = None

    @property
    def is_leaf(self) -> bool:
        return self.left is None

    @property
    def depth(self) -> int:
        return 0 if self.is_leaf else 1 + max(self.left.depth, self.right.depth)

    def expected_value(self) -> float:
        """The mean leaf value of the training rows."""
        if self.is_leaf:
            return self.value
        return (
            sum(
                child.cover * child.expected_value()
                for child in (self.left, self.right)
            )
            / self.cover
        )

    def breadth_first(self) -> list["Node"]:
        nodes = [self]
        for node in nodes:
            if not node.is_leaf:
                nodes += [node.left, node.right]
        return nodes


class _Flat(NamedTuple):
    """The nodes of several trees in arrays. A left child stands just before the right one; a leaf leads to itself."""

    roots: np.ndarray
    rights: np.ndarray
    feature_nos: np.ndarray
    splits_at: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Node]) -> "_Flat":
        roots, nodes = [], []
        for tree in trees:
            roots.append(len(nodes))
            rights = count(len(nodes) + 2, 2)
            for node in tree.breadth_first():
                step = (
                    (len(nodes), 0, -np.inf)
                    if node.is_leaf
                    else (next(rights), node.feature_no, node.split_at)
                )
                nodes.append((*step, node.value))
        return cls(np.array(roots), *map(np.array, zip(*nodes)))


def sum_leaf_values(trees: Sequence[Node], inputs: np.ndarray) -> np.ndarray:
    """For each row of a matrix of inputs, the sum of the leaves that it reaches. Rows descend a level at a time."""
    total = np.zeros(len(inputs))
    if not trees:
        return total
    flat = _Flat.of(trees)
    cells = inputs.T.ravel()
    rows = np.arange(len(inputs))
    columns = flat.feature_nos * len(inputs)
    for tree, root in zip(trees, flat.roots):
        reached = np.full(len(inputs), root)
        for _ in range(tree.depth):
            reached = flat.rights[reached] - (
                cells[columns[reached] + rows] < flat.splits_at[reached]
            )
        total += flat.values[reached]
    return total


def build_margin_sql(start: str, trees: Sequence[Node], inputs: str) -> str:
    """``start`` plus ``sum_of_leaves`` as an expression of one shape whatever the trees, which are only its data."""
    if not trees:
        return start
    roots, rights, feature_nos, splits_at, values = (
        f"from_json('{json.dumps(part.tolist())}', 'array<{'double' if part.dtype.kind == 'f' else 'int'}>')"
        for part in _Flat.of(trees)
    )
    descend = f"(node, level) -> {rights}[node] - int({inputs}[{feature_nos}[node]] < {splits_at}[node])"
    leaf = f"aggregate(array_repeat(0, {max(tree.depth for tree in trees)}), root, {descend})"
    return f"aggregate({roots}, {start}, (total, root) -> total + {values}[{leaf}])"
