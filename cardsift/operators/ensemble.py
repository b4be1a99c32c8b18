"""Storage and scoring of boosted tree ensembles.

As CASE expressions, a hundred trees exceed the JVM's method size limit and take longer to
compile than a million rows take to score. Trees are instead evaluated by a vectorised traversal
over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.plans.staging import local_table

TREE_SCHEMA = """tree_no long, nodes array<struct<feature string, cut double, left_pos int,
    right_pos int, leaf double, gain double, cover double>>"""


class Tree(NamedTuple):
    """A row of `TREE_SCHEMA`. The root is node 0; values below a node's `cut` threshold go left."""

    tree_no: int
    nodes: list[dict]


class _FlatTree(NamedTuple):
    """A tree stored as arrays, with an extra NaN leaf for rows missing a split feature's value.

    Node i leads to `child[3i]` (missing value), `child[3i + 1]` (left) or `child[3i + 2]` (right).
    """

    column: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    leaf: np.ndarray
    depth: int

    @classmethod
    def of(cls, tree: Tree, feature_indices: dict[str, int]) -> _FlatTree:
        depths = [0] * len(tree.nodes)
        children = []
        nan_leaf_index = len(tree.nodes)
        for position, node in enumerate(tree.nodes):
            if node["feature"] is None:
                children += [position] * 3
            else:
                children += [nan_leaf_index, node["left_pos"], node["right_pos"]]
                for child in children[-2:]:
                    depths[child] = max(depths[child], depths[position] + 1)
        return cls(
            np.array(
                [*(feature_indices.get(node["feature"], 0) for node in tree.nodes), 0]
            ),
            np.array([*(node["cut"] or 0.0 for node in tree.nodes), 0.0]),
            np.array(children + [nan_leaf_index] * 3),
            np.array([*(node["leaf"] or 0.0 for node in tree.nodes), np.nan]),
            max(depths),
        )

    def leaves(self, values: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(row_offsets), dtype=np.intp)
        for _ in range(self.depth):
            value = values.take(row_offsets + self.column.take(nodes))
            threshold = self.cut.take(nodes)
            nodes = self.child.take(
                3 * nodes + ((value < threshold) + np.uint8(2) * (value >= threshold))
            )
        return self.leaf.take(nodes)


@dataclass(frozen=True)
class TreeEnsemble:
    """Boosted trees whose leaf values, plus `base_margin`, sum to the log-odds of fraud."""

    trees: Sequence[Tree]
    base_margin: float = 0.0

    @classmethod
    def from_table(cls, trees_df: DataFrame, base_margin: float = 0.0) -> TreeEnsemble:
        """Collect one model's trees. Their size depends on hyperparameters, not data volume."""
        rows = trees_df.select(*Tree._fields).toArrow().sort_by("tree_no").to_pylist()
        return cls([Tree(**row) for row in rows], base_margin)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return local_table(spark, self.trees, TREE_SCHEMA)

    @property
    def split_features(self) -> list[str]:
        """The features used in any split, sorted by name."""
        return sorted(
            {node["feature"] for tree in self.trees for node in tree.nodes} - {None}
        )

    def renamed(self, names: Mapping[str, str]) -> TreeEnsemble:
        """Return a copy with every feature renamed according to `names`."""
        trees = [
            Tree(
                tree_no,
                [node | {"feature": names.get(node["feature"])} for node in nodes],
            )
            for tree_no, nodes in self.trees
        ]
        return TreeEnsemble(trees, self.base_margin)

    def margins(self, available: Collection[str], tree_limits: Sequence[int]) -> Column:
        """Return an array of cumulative log-odds, one per tree number in `tree_limits`.

        The limits are inclusive and must be in ascending order. Features are matched to the
        `available` columns by exact name; unmatched features default to 0. Trees have no default
        branch, so a row that reaches a split on a null or NaN value gets a null margin.
        """
        used_features = self.split_features
        feature_indices = {name: index for index, name in enumerate(used_features)}
        flat_trees = [
            (tree.tree_no, _FlatTree.of(tree, feature_indices)) for tree in self.trees
        ]
        stages = [
            [flat_tree for tree_no, flat_tree in flat_trees if start < tree_no <= stop]
            for start, stop in zip([-np.inf, *tree_limits], tree_limits)
        ]
        base_margin = self.base_margin

        @F.arrow_udf("array<double>")
        def tree_margins(rows: pa.Array) -> pa.Array:
            values = np.asarray(rows.flatten())
            row_offsets = np.arange(len(rows)) * len(used_features)
            margin = np.full(len(rows), base_margin)
            staged_margins = np.empty((len(rows), len(stages)))
            for index, stage in enumerate(stages):
                for flat_tree in stage:
                    margin += flat_tree.leaves(values, row_offsets)
                staged_margins[:, index] = margin
            margins = pa.array(staged_margins.ravel(), from_pandas=True)
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * len(stages), margins
            )

        return tree_margins(feature_values(used_features, available))

    def margin(self, available: Collection[str]) -> Column:
        """Return the log-odds of fraud from the full ensemble."""
        last_tree_no = max((tree.tree_no for tree in self.trees), default=0)
        return self.margins(available, [last_tree_no])[0]

    def checkpoints(self, interval: int) -> list[int]:
        """Return the checkpoint tree numbers: 1, each multiple of `interval`, and the last."""
        tree_numbers = sorted({tree.tree_no for tree in self.trees})
        return [
            n for n in tree_numbers if n in (1, tree_numbers[-1]) or n % interval == 0
        ]


def feature_values(features: Sequence[str], available: Collection[str]) -> Column:
    """Assemble the features into an array of doubles, using 0 for any not in `available`."""
    array_expr = sql.array(
        sql.quote(name) if name in available else "0D" for name in features
    )
    return F.expr(f"cast({array_expr} as array<double>)")


def margin_to_probability(margin: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-margin))


def split_importance(trees_df: DataFrame, model_key: str, top_n: int = 20) -> DataFrame:
    """Return the split count, mean gain, mean cover and gain rank per `model_key` and feature."""
    gain_window = Window.partitionBy(model_key).orderBy(F.desc("mean_gain"), "feature")
    return (
        trees_df.select(model_key, F.inline("nodes"))
        .where("feature is not null")
        .groupBy(model_key, "feature")
        .agg(
            F.count("*").alias("n_splits"),
            F.avg("gain").alias("mean_gain"),
            F.avg("cover").alias("mean_cover"),
        )
        .withColumn("gain_rank", F.row_number().over(gain_window))
        .withColumn(f"in_top_{top_n}", F.col("gain_rank") <= top_n)
    )
