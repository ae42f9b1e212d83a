"""A random forest trained with Spark ML and scored in plain SQL, even inside array functions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are floats: the fraction of positive examples."""

    feature: str
    threshold: float
    at_most: SplitNode | float
    above: SplitNode | float


@dataclass(frozen=True)
class Forest:
    """An ensemble of decision trees over named numeric features."""

    trees: tuple[SplitNode | float, ...]

    @classmethod
    def fit(
        cls, examples: DataFrame, n_trees: int, max_depth: int, seed: int = 0
    ) -> Forest:
        """Train on a bounded number of examples with feature columns and a `label` of 0 or 1.

        With binary labels, regression tree splits are equivalent to Gini impurity splits, and the
        leaves are probabilities. Examples are sorted first so bootstrap sampling is deterministic.
        """
        feature_cols = [name for name in examples.columns if name != "label"]
        sorted_df = examples.repartition(1).sortWithinPartitions(*examples.columns)
        train_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(sorted_df)
        regressor = RandomForestRegressor(
            numTrees=n_trees, maxDepth=max_depth, seed=seed
        )
        tree_dumps = (
            tree.toDebugString.splitlines()[1:]
            for tree in regressor.fit(train_df).trees
        )
        return cls(
            tuple(
                _parse_node(map(str.strip, lines), feature_cols) for lines in tree_dumps
            )
        )

    def as_sql(self, features_col: str) -> str:
        """Return a SQL expression for the mean tree prediction over the `features_col` struct."""

        def node_to_sql(node: SplitNode | float) -> str:
            if not isinstance(node, SplitNode):
                return f"{node!r}D"
            condition = f"{features_col}.`{node.feature}` <= {node.threshold!r}D"
            return f"if({condition}, {node_to_sql(node.at_most)}, {node_to_sql(node.above)})"

        return f"({' + '.join(map(node_to_sql, self.trees))}) / {len(self.trees)}"


def _parse_node(lines: Iterator[str], feature_cols: list[str]) -> SplitNode | float:
    """Parse the next node from `toDebugString`, the only view of tree structure PySpark exposes."""
    line = next(line for line in lines if not line.startswith("Else"))
    if split := _SPLIT.fullmatch(line):
        branches = _parse_node(lines, feature_cols), _parse_node(lines, feature_cols)
        return SplitNode(feature_cols[int(split[1])], float(split[2]), *branches)
    return float(line.removeprefix("Predict: "))
