"""A fraud model bundled with its preprocessor and decision thresholds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from txrisk.evaluation.thresholds import DEFAULT_THRESHOLD, HIGHEST
from txrisk.features.preprocessor import Preprocessor
from txrisk.functions.decisions import score_to_decision, sigmoid
from txrisk.functions.matrices import to_matrix
from txrisk.models.trees import Node, sum_leaf_values
from txrisk.operators.packed import Conversion


@dataclass(frozen=True)
class Model:
    """A fraud model whose margin (log-odds) is ``base_margin`` plus the weighted inputs plus one leaf value per tree.

    Scores at or above ``f2_threshold`` go to review, and those at or above ``hard_block_threshold`` are declined.
    """

    name: str
    preprocessor: Preprocessor
    base_margin: float = 0.0
    weights: tuple[float, ...] = ()
    trees: tuple[Node, ...] = ()
    f2_threshold: float = DEFAULT_THRESHOLD
    hard_block_threshold: float = HIGHEST
    settings: Mapping[str, Any] = field(default_factory=dict)

    @property
    def kind(self) -> str:
        return "trees" if self.trees else "linear"

    @property
    def thresholds(self) -> dict[str, float]:
        return {
            "f2_threshold": self.f2_threshold,
            "hard_block_threshold": self.hard_block_threshold,
        }

    def margin(
        self, inputs_col: str = "inputs", convert: Conversion = np.asarray
    ) -> Column:
        """Compute the margin from an array column of model inputs, or of values that ``convert`` turns into inputs.

        Runs on Arrow batches because, as a SQL expression, just 40 trees or 200 weights
        generate a method that is too large for the JVM to compile.
        """
        model_params = self.base_margin, self.weights, self.trees

        @arrow_udf("double")
        def model_margin(batch: pa.Array) -> pa.Array:
            return pa.array(_compute_margins(*model_params, convert(to_matrix(batch))))

        return model_margin(inputs_col)

    def score_matrix(self, inputs: np.ndarray) -> np.ndarray:
        """Score a small in-memory matrix of model inputs."""
        return (
            1
            + np.tanh(
                _compute_margins(self.base_margin, self.weights, self.trees, inputs) / 2
            )
        ) / 2

    def decide(self, score: Column) -> Column:
        return score_to_decision(score, self.f2_threshold, self.hard_block_threshold)

    def score_inputs(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``score`` and ``decision`` to a DataFrame with an ``inputs`` column."""
        scored = df.withColumn("margin", self.margin()).withColumn(
            "score", sigmoid(col("margin"))
        )
        return scored.withColumn("decision", self.decide(col("score")))

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score raw rows, returning ``keep_cols`` and ``score``. The first of ``keep_cols`` must be the row key."""
        margin = self.margin(convert=self.preprocessor.completion())
        with_margin = self.preprocessor.gather(df, keep_cols).withColumn(
            "margin", margin
        )
        return with_margin.select(*keep_cols, sigmoid(col("margin")).alias("score"))


def _compute_margins(
    base: float, weights: Sequence[float], trees: Sequence[Node], inputs: np.ndarray
) -> np.ndarray:
    # Unlike a matrix product, this sum has the same floating-point rounding regardless of a row's batch position.
    linear_term = (inputs * weights).sum(axis=1) if any(weights) else 0.0
    return base + linear_term + sum_leaf_values(trees, inputs)
