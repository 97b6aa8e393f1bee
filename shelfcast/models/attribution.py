"""Attribute tree model predictions to features using the change in expected output along each decision path."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, arrow_udf, col, inline, lit

from shelfcast.models.predictors import as_doubles, score
from shelfcast.models.trees import (
    Tree,
    TreeEnsemble,
    predict_leaf_indices,
    topological_order,
)
from shelfcast.schemas import FEATURES


def count_leaf_visits(training_df: DataFrame, model: TreeEnsemble) -> list[Counter]:
    """Count the rows that reach each leaf of each tree. Data collected to the driver is bounded by the model size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf_counts = [np.zeros(len(tree), np.int64) for tree in model.trees]
        for batch in batches:
            features = {name: as_doubles(batch[name]) for name in FEATURES}
            for tree, counts in zip(model.trees, leaf_counts):
                counts += np.bincount(
                    predict_leaf_indices(tree, features), minlength=len(tree)
                )
        for tree_id, counts in enumerate(leaf_counts):
            yield pa.record_batch(
                {
                    "tree": np.full(len(counts), tree_id),
                    "leaf": np.arange(len(counts)),
                    "rows": counts,
                }
            )

    partial_counts = training_df.select(*FEATURES).mapInArrow(
        count_partition, "tree long, leaf long, rows long"
    )
    leaf_counts = [Counter() for _ in model.trees]
    for tree_id, leaf_idx, row_count in (
        partial_counts.groupBy("tree", "leaf").sum("rows").collect()
    ):
        leaf_counts[tree_id][leaf_idx] = row_count
    return leaf_counts


def node_values(tree: Tree, leaf_counts: Counter) -> np.ndarray:
    """Return the mean leaf value of the rows reaching each node. Unvisited splits use the mean of their children."""
    values = np.array([node.leaf_value or 0.0 for node in tree])
    row_counts = leaf_counts.copy()
    for node_idx in reversed(topological_order(tree)):
        if tree[node_idx].feature is not None:
            children = [tree[node_idx].low_child, tree[node_idx].high_child]
            weights = [row_counts[child] for child in children]
            row_counts[node_idx] = sum(weights)
            values[node_idx] = np.average(
                values[children], weights=weights if row_counts[node_idx] else None
            )
    return values


def path_contributions(tree: Tree, values: np.ndarray) -> np.ndarray:
    """Sum the changes in value along the path from the root to each node, grouped by split feature."""
    contributions = np.zeros((len(tree), len(FEATURES)))
    for node_idx in topological_order(tree):
        if (node := tree[node_idx]).feature is not None:
            for child in (node.low_child, node.high_child):
                contributions[child] = contributions[node_idx]
                contributions[child, FEATURES.index(node.feature)] += (
                    values[child] - values[node_idx]
                )
    return contributions


def explain(df: DataFrame, model: TreeEnsemble, training_df: DataFrame) -> DataFrame:
    """Unpivot each row into one row per `feature`, with its value and its multiplicative contribution (`factor`).

    `(1 + base_units) * product(factors) = 1 + predicted`, where `base_units` is the model's mean log-scale output
    over `training_df`, converted back to units.
    """
    values_by_tree = [
        node_values(tree, counts)
        for tree, counts in zip(model.trees, count_leaf_visits(training_df, model))
    ]

    def compute_factors(*columns: pa.Array) -> pa.Array:
        features = dict(zip(FEATURES, map(as_doubles, columns)))
        totals = np.zeros((len(columns[0]), len(FEATURES)))
        for tree, values in zip(model.trees, values_by_tree):
            totals += path_contributions(tree, values).take(
                predict_leaf_indices(tree, features), axis=0
            )
        offsets = np.arange(len(totals) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(offsets, np.exp(totals).ravel())

    attributions = arrays_zip(
        lit(FEATURES).alias("feature"),
        array(*(col(name).cast("double") for name in FEATURES)).alias("feature_value"),
        "factor",
    )
    base_units = lit(math.expm1(sum(values[0] for values in values_by_tree))).alias(
        "base_units"
    )
    scored = score(df, model).withColumn(
        "factor", arrow_udf(compute_factors, "array<double>")(*FEATURES)
    )
    return scored.select(
        *df.drop(*FEATURES).columns, inline(attributions), base_units, "predicted"
    )
