"""Exact SHAP values for boosted trees: each feature's contribution to a row's log-odds.

When a feature is excluded, a row follows both branches of its splits, weighted by their cover
(Lundberg et al. 2020). If each feature is included with probability t, the probability of reaching
a leaf is a polynomial in t, and a Shapley value is the integral over t of the feature's marginal
contribution (Owen 1972). A few quadrature points give that integral exactly, so one tree traversal
explains a whole batch of rows, with no shuffle and no enumeration of feature subsets.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.operators.ensemble import Tree, feature_values, margin_to_probability
from cardsift.operators.scoring import FraudModel

_ROWS_PER_BATCH = 4096


class _PathConditions(NamedTuple):
    """The combined split conditions on one feature along a decision path.

    `share` is the cover fraction that satisfies them, and `is_met` masks the rows that do. `chance`
    is the probability of passing them at each quadrature point, and `gain` its relative derivative.
    """

    share: float = 1.0
    is_met: np.ndarray | bool = True
    chance: np.ndarray | float = 1.0
    gain: np.ndarray | float = 0.0


def explain(df: DataFrame, model: FraudModel, keep: Sequence[str]) -> DataFrame:
    """Return SHAP values in long format, with one row per input row and training feature.

    Output columns are `keep`, feature, feature_value, contribution, base_value, margin and
    prediction. `base_value` and an input row's contributions sum to its `margin`.
    """
    feature_names = list(dict.fromkeys(model.trained_on or model.features.names))
    feature_indices = {name: index for index, name in enumerate(feature_names)}
    trees = model.trees.trees

    @F.arrow_udf("array<double>")
    def shapley_values(vectors: pa.Array) -> pa.Array:
        values = np.asarray(vectors.flatten()).reshape(-1, len(feature_names))
        shap_matrix = np.empty_like(values)
        for start in range(0, len(values), _ROWS_PER_BATCH):
            batch_slice = slice(start, start + _ROWS_PER_BATCH)
            shap_matrix[batch_slice] = contributions(
                trees, feature_indices, values[batch_slice]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * len(feature_names), shap_matrix.ravel()
        )

    available = set(df.columns) - set(keep)
    base_value = model.trees.base_margin + sum(map(expected_leaf, trees))
    explained_df = df.select(
        *keep,
        feature_values(feature_names, available).alias("feature_values"),
        shapley_values(feature_values(feature_names, available)).alias("contributions"),
        model.trees.margin(available).alias("margin"),
    )
    # An inner explode would add a filter that evaluates the Python UDF a second time.
    return explained_df.select("*", F.posexplode_outer("contributions")).select(
        *keep,
        F.expr(f"{sql.array(map(sql.string, feature_names))}[pos] as feature"),
        F.expr("feature_values[pos] as feature_value"),
        F.col("col").alias("contribution"),
        F.lit(base_value).alias("base_value"),
        "margin",
        (margin_to_probability(F.col("margin")) >= model.threshold)
        .cast("int")
        .alias("prediction"),
    )


def expected_leaf(tree: Tree, position: int = 0) -> float:
    """Return the cover-weighted mean leaf value: the tree's output with all features excluded."""
    node = tree.nodes[position]
    if node["feature"] is None:
        return node["leaf"]
    return sum(
        fraction * expected_leaf(tree, child)
        for child, fraction in _child_cover_fractions(tree, node)
    )


def contributions(
    trees: Sequence[Tree], feature_indices: Mapping[str, int], values: np.ndarray
) -> np.ndarray:
    """Return a SHAP value per entry of `values`; `feature_indices` maps features to its columns."""
    values_by_feature = np.ascontiguousarray(values.T)
    shap_totals = np.zeros_like(values_by_feature)
    for tree in trees:
        _accumulate_tree_shap(tree, feature_indices, values_by_feature, shap_totals)
    return shap_totals.T


def _accumulate_tree_shap(
    tree: Tree,
    feature_indices: Mapping[str, int],
    values_by_feature: np.ndarray,
    shap_totals: np.ndarray,
) -> None:
    points, weights = np.polynomial.legendre.leggauss(max(1, (_depth(tree) + 1) // 2))
    inclusion_prob, weights = (points[:, None] + 1) / 2, weights / 2

    def traverse(
        position: int, reach_prob: np.ndarray, path: dict[int, _PathConditions]
    ) -> np.ndarray:
        """Accumulate a subtree's SHAP values and return its probability-weighted leaf sum."""
        node = tree.nodes[position]
        if node["feature"] is None:
            return node["leaf"] * reach_prob
        column = feature_indices[node["feature"]]
        total = 0.0
        previous = path.get(column, _PathConditions())
        goes_left = values_by_feature[column] < node["cut"]
        for (child, fraction), is_taken in zip(
            _child_cover_fractions(tree, node), (goes_left, ~goes_left)
        ):
            fraction = previous.share * fraction
            is_met = previous.is_met & is_taken
            pass_prob = fraction + (is_met - fraction) * inclusion_prob
            updated = _PathConditions(
                fraction, is_met, pass_prob, (is_met - fraction) / pass_prob
            )
            subtree_value = traverse(
                child,
                reach_prob * (pass_prob / previous.chance),
                path | {column: updated},
            )
            # For a repeated split on a feature, subtract the earlier split's contribution.
            shap_totals[column] += weights @ (
                subtree_value * (updated.gain - previous.gain)
            )
            total = total + subtree_value
        return total

    traverse(0, np.ones_like(inclusion_prob), {})


def _child_cover_fractions(tree: Tree, node: dict) -> list[tuple[int, float]]:
    """Return (child, cover fraction) pairs, splitting evenly unless both covers are positive."""
    children = (node["left_pos"], node["right_pos"])
    covers = [tree.nodes[child]["cover"] for child in children]
    if min(covers) <= 0:
        covers = [1, 1]
    return [(child, cover / sum(covers)) for child, cover in zip(children, covers)]


def _depth(tree: Tree, position: int = 0) -> int:
    node = tree.nodes[position]
    if node["feature"] is None:
        return 0
    return 1 + max(_depth(tree, node["left_pos"]), _depth(tree, node["right_pos"]))
