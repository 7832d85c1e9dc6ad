"""Random forests trained with MLlib and compiled to SQL expressions, so that they can score array elements."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are represented by their predicted class, 0 or 1."""

    feature: str
    threshold: float
    at_most: SplitNode | int
    above: SplitNode | int


@dataclass(frozen=True)
class Forest:
    trees: tuple[SplitNode | int, ...]

    def sql(self, struct_name: str) -> str:
        """Return a SQL expression for the fraction of trees that predict 1 for the feature struct `struct_name`."""
        return f"({' + '.join(_tree_to_sql(tree, struct_name) for tree in self.trees)}) / {len(self.trees)}"


def fit_forest(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    n_trees: int,
    max_depth: int,
) -> Forest:
    """Fit a random forest on non-null numeric feature columns and a binary (0 or 1) label."""
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="_vector"
    ).transform(train_df)
    classifier = RandomForestClassifier(
        featuresCol="_vector", labelCol=label_col, numTrees=n_trees, maxDepth=max_depth
    )
    debug_strings = [
        tree.toDebugString for tree in classifier.setSeed(0).fit(assembled_df).trees
    ]
    node_pattern = re.compile(
        r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<vote>\d)"
    )
    return Forest(
        tuple(
            _parse_tree(node_pattern.finditer(debug_string), feature_cols)
            for debug_string in debug_strings
        )
    )


def _parse_tree(
    nodes: Iterator[re.Match], feature_cols: Sequence[str]
) -> SplitNode | int:
    """Parse a tree from MLlib's debug string, which lists nodes in preorder (node, left subtree, right subtree)."""
    node = next(nodes)
    if node["vote"]:
        return int(node["vote"])
    left = _parse_tree(nodes, feature_cols)
    right = _parse_tree(nodes, feature_cols)
    return SplitNode(
        feature_cols[int(node["feature"])], float(node["threshold"]), left, right
    )


def _tree_to_sql(node: SplitNode | int, struct_name: str) -> str:
    if not isinstance(node, SplitNode):
        return str(node)
    left_sql = _tree_to_sql(node.at_most, struct_name)
    right_sql = _tree_to_sql(node.above, struct_name)
    return f"if({struct_name}.{node.feature} <= {node.threshold!r}D, {left_sql}, {right_sql})"
