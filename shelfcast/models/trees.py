"""Boosted regression trees, stored as a plain table that training writes and forecasting reads.

Trees are evaluated on Arrow batches rather than translated to Spark expressions: a hundred trees already
generate code that exceeds the JVM's method size limit, and the forecast would need twelve copies of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from shelfcast.errors import ModelError
from shelfcast.models.predictors import Features
from shelfcast.schemas import FEATURES, SAVED_MODEL
from shelfcast.sources.tables import read_parquet, write_table
from shelfcast.sources.versioned import CommitLog

# The model is serialized with every task, so tables with more trees than this are rejected.
MAX_TREES = 20_000


class Node(NamedTuple):
    """A split that routes to `low_child` when the feature is below `threshold`, or a leaf with only a value."""

    feature: str | None = None
    threshold: float | None = None
    low_child: int | None = None
    high_child: int | None = None
    leaf_value: float | None = None


Tree = tuple[Node, ...]


@dataclass(frozen=True)
class TreeEnsemble:
    """A predictor whose tree outputs sum to ln(1 + units). Node 0 is the root of each tree."""

    trees: tuple[Tree, ...]

    def __post_init__(self):
        unknown_features = {node.feature for tree in self.trees for node in tree} - {
            None,
            *FEATURES,
        }
        if unknown_features:
            raise ModelError(
                f"the model splits on unknown feature(s): {', '.join(sorted(unknown_features))}"
            )
        for tree in self.trees:
            topological_order(tree)

    def __call__(self, features: Features) -> np.ndarray:
        return np.expm1(sum(_leaf_values(tree, features) for tree in self.trees))

    def staged(self, features: Features) -> Iterator[np.ndarray]:
        """Yield the cumulative log-scale prediction after each tree."""
        return accumulate(_leaf_values(tree, features) for tree in self.trees)


def topological_order(tree: Tree) -> list[int]:
    """Return the node indices, with parents before their children."""
    order = [0]
    for node_idx in order:
        if node_idx not in range(len(tree)) or len(order) > len(tree):
            raise ModelError("the model holds a list of nodes that is not a tree")
        if tree[node_idx].feature is not None:
            order += (tree[node_idx].low_child, tree[node_idx].high_child)
    return order


def _leaf_values(tree: Tree, features: Features) -> np.ndarray:
    return np.array([node.leaf_value or 0.0 for node in tree]).take(
        predict_leaf_indices(tree, features)
    )


def predict_leaf_indices(tree: Tree, features: Features) -> np.ndarray:
    """Return the index of the leaf each row reaches, using branchless bottom-up evaluation."""
    index_type = np.min_scalar_type(-len(tree)).type
    leaf_by_node = {}
    for node_idx in reversed(topological_order(tree)):
        node = tree[node_idx]
        if node.feature is None:
            leaf_by_node[node_idx] = index_type(node_idx)
        else:
            low = leaf_by_node[node.low_child]
            high = leaf_by_node[node.high_child]
            leaf_by_node[node_idx] = high + (
                features[node.feature] < node.threshold
            ) * (low - high)
    return np.broadcast_to(leaf_by_node[0], len(features[FEATURES[0]]))


def load_model(spark: SparkSession, path: str) -> TreeEnsemble:
    """Read a tree table, refusing one that was made for other features. A `ModelShelf` gives its model in service."""
    path = ModelRegistry(spark, path).in_service() or path
    rows = read_parquet(spark, path, SAVED_MODEL).limit(MAX_TREES + 1).collect()
    if len(rows) > MAX_TREES:
        raise ModelError(f"the model at {path} has more than {MAX_TREES} trees")
    if any(row.feature_order not in (None, FEATURES) for row in rows):
        raise ModelError(
            f"the model at {path} was trained on other features than {', '.join(FEATURES)}"
        )
    rows.sort(key=lambda row: row.tree_id)
    return TreeEnsemble(tuple(tuple(Node(*node) for node in row.nodes) for row in rows))


def save_model(spark: SparkSession, model: TreeEnsemble, path: str) -> None:
    """Save a model with its feature order, overwriting any existing model at `path`."""
    rows = [
        (tree_id, list(tree), FEATURES) for tree_id, tree in enumerate(model.trees, 1)
    ]
    write_table(spark.createDataFrame(rows, SAVED_MODEL.ddl).repartition(1), path)


class ModelRegistry:
    """A directory of immutable models, with a commit log whose latest entry identifies the active model."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self.log = CommitLog(spark, f"{path}/_decisions")

    def in_service(self) -> str | None:
        name = self.log.latest().get("in_service")
        return name and f"{self._path}/{name}"

    def decide(
        self,
        previous_commit: dict,
        promoted: TreeEnsemble,
        archived: TreeEnsemble,
        **metadata: object,
    ) -> None:
        """Save both models, then activate `promoted` by committing the log entry that follows `previous_commit`."""
        names = {
            role: f"model-{uuid.uuid4().hex}" for role in ("in_service", "set_aside")
        }
        for name, model in zip(names.values(), (promoted, archived)):
            save_model(self._spark, model, f"{self._path}/{name}")
        self.log.commit(previous_commit, **names, **metadata)
