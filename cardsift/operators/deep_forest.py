"""Feature importance from a deep random forest on a large table.

The model matches MLlib's `RandomForestClassifier`: each tree uses a Poisson bootstrap of all
rows, and each node takes the best Gini split over 32 bins among sqrt(n) of the n features.
MLlib stores two ints per row and tree, sends the trees to every task, and shuffles one object per
node and partition. A deep forest's node count grows with the row count, so that cost is superlinear.

Here a row takes one byte per feature, and one aggregation grows all trees by a level: tasks build
histograms by node and bin, and Spark groups them by tree and node range to choose the splits.
Counts are integers and sampling is hash-based, so the result is independent of partitioning.

A node is open if it contains both classes. Open nodes are numbered from 1 per tree and level.
Node 0 is a sentinel for rows that are out-of-bag or have already reached a leaf.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import draws, sql
from cardsift.plans.sampling import draw_sample
from cardsift.plans.staging import checkpointed
from cardsift.schema import ID, LABEL
from cardsift.settings import DEFAULT_SEED

# As in MLlib, bin edges come from a sample, while the histograms count all rows.
_N_BINS = 32
_EDGE_SAMPLE_ROWS = 10_000

_BLOCK_ROWS = 20_000
_MAX_TASK_ROWS = 2_000_000
_NODES_PER_GROUP = 1_024

# Persisting each row's node ID costs about as much as re-evaluating a few splits.
_LEVELS_PER_CHECKPOINT = 4

_BLOCK_SCHEMA = "keys binary, labels binary, bins binary, nodes array<binary>"
_COUNT_SCHEMA = "tree long, first long, low binary, high binary"
_SPLIT_SCHEMA = "tree int, node int, feature int, cut byte, decrease double, left boolean, right boolean"

# Inverse CDF lookup table for Poisson(1), indexed by a uniform 16-bit integer.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class _Level(NamedTuple):
    """Per-node splits: the feature's block offset, the last bin that goes left, two child IDs."""

    start: np.ndarray
    cut: np.ndarray
    children: np.ndarray


class _Tree(NamedTuple):
    """Training state of one tree.

    `salt` seeds its bootstrap, `levels` holds the levels added since node IDs were last persisted,
    and `candidates` has one column per node listing its candidate split features.
    """

    salt: np.uint64
    levels: tuple[_Level, ...]
    candidates: np.ndarray

    @property
    def growing(self) -> bool:
        return self.candidates.shape[1] > 1


class _Block(NamedTuple):
    """Binned rows in column-major order, with their packed node IDs for each tree.

    Blocks are padded to `_BLOCK_ROWS` with rows in node 0, so feature offsets match across blocks.
    """

    keys: np.ndarray
    labels: np.ndarray
    bins: np.ndarray
    nodes: list[bytes]

    def locate(self, number: int, tree: _Tree) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and node IDs of the rows in a tree's open nodes."""
        stored_nodes = _unpack(self.nodes[number], _BLOCK_ROWS)
        rows = np.flatnonzero(stored_nodes != 0)
        nodes = _take_unchecked(stored_nodes, rows).astype(np.intp)
        for level in tree.levels:
            goes_right = _take_unchecked(
                self.bins, _take_unchecked(level.start, nodes) + rows
            ) > _take_unchecked(level.cut, nodes)
            nodes = _take_unchecked(level.children, (nodes << 1) + goes_right).astype(
                np.intp
            )
        still_open = nodes != 0
        return rows[still_open], nodes[still_open]

    def as_row(self) -> pa.RecordBatch:
        arrays = [[part.tobytes()] for part in (self.keys, self.labels, self.bins)]
        return pa.record_batch([*arrays, [self.nodes]], names=self._fields)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for row in batch.to_pylist():
            labels, bins = (
                np.frombuffer(row[name], np.uint8) for name in ("labels", "bins")
            )
            yield _Block(
                np.frombuffer(row["keys"], np.uint64), labels, bins, row["nodes"]
            )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]`, skipping bounds checks for speed. Indices must be in range."""
    return values.take(indices, mode="wrap")


def _pack(values: np.ndarray) -> bytes:
    """Downcast and compress non-negative integers, prefixed with a byte for their item size."""
    downcast = values.astype(np.min_scalar_type(values.max())).ravel()
    return bytes([downcast.itemsize]) + pa.compress(downcast, "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(packed[1:], size * packed[0], "zstd"), f"u{packed[0]}"
    )


def _random_odd_integers(rng: np.random.Generator, size: int) -> np.ndarray:
    return rng.integers(2**64, size=size, dtype=np.uint64) | np.uint64(1)


def _bootstrap_counts(keys: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Return how many times each row occurs in a tree's bootstrap sample."""
    return _take_unchecked(
        _POISSON_LOOKUP, ((keys * salt) >> np.uint64(48)).view(np.int64)
    )


def _draw_candidates(
    rng: np.random.Generator, n_open: int, n_features: int
) -> np.ndarray:
    """Select each node's candidate features by reservoir sampling.

    Ties between splits go to the first candidate, so they favour the same features as in MLlib.
    """
    reservoir = np.arange(
        math.ceil(math.sqrt(n_features)), dtype=np.min_scalar_type(n_features)
    )
    candidates = np.tile(reservoir[:, None], n_open + 1)
    for feature in range(len(reservoir), n_features):
        slots = rng.integers(feature + 1, size=n_open + 1)
        nodes = np.flatnonzero(slots < len(reservoir))
        candidates[slots[nodes], nodes] = feature
    return candidates


def _compute_bin_edges(
    rows: DataFrame, columns: Sequence[str], n_rows: int, seed: int
) -> list[np.ndarray]:
    """Compute bin edges from a sample: distinct values if cardinality is low, else quantiles."""
    # Hash the values to distinguish rows with the same ID. Casting to float masks rounding
    # differences from fitted scalers.
    keyed_df = rows.withColumn(
        "key", F.xxhash64("key", *[F.col(c).cast("float") for c in columns])
    )
    sample = draw_sample(
        keyed_df, n_rows, _EDGE_SAMPLE_ROWS, "forest bins", seed, "key"
    ).toArrow()
    edges = []
    for name in columns:
        values = np.asarray(sample[name])
        if len(np.unique(values)) > _N_BINS:
            values = np.quantile(
                values, np.arange(1, _N_BINS) / _N_BINS, method="lower"
            )
        edges.append(np.unique(values)[: _N_BINS - 1])
    return edges


def _rebatch_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        while len(rows) >= _BLOCK_ROWS:
            yield rows[:_BLOCK_ROWS]
            rows = rows[_BLOCK_ROWS:]
        buffered = rows.to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _pad_block(values: np.ndarray, kind: type = np.uint8) -> np.ndarray:
    padded = np.zeros(_BLOCK_ROWS, kind)
    padded[: len(values)] = values
    return padded


def _bin_rows(
    edges: Sequence[np.ndarray],
    mixers: np.ndarray,
    salts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin (key, label, features) rows into blocks, assigning in-bag rows to each tree's root."""
    for rows in _rebatch_into_blocks(batches):
        keys, labels, *columns = (column.to_numpy() for column in rows.columns)
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("Every label must be 0 or 1")
        if not all(np.isfinite(column).all() for column in columns):
            raise ValueError("No feature may be null, NaN or infinite")
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, columns)], np.uint64
        )
        # Hash the bins into the key so distinct rows with the same ID are sampled independently.
        keys = keys.view(np.uint64) + mixers @ binned
        roots = [_pack(_pad_block(_bootstrap_counts(keys, salt) > 0)) for salt in salts]
        bins = np.concatenate([_pad_block(column) for column in binned])
        yield _Block(
            _pad_block(keys, np.uint64), _pad_block(labels), bins, roots
        ).as_row()


def _advance_row_nodes(
    trees: Sequence[_Tree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Update each block's node IDs by routing its rows through the trees' latest levels."""
    for block in _blocks(batches):
        packed = []
        for tree_index, tree in enumerate(trees):
            rows, nodes = block.locate(tree_index, tree)
            node_by_row = np.zeros(_BLOCK_ROWS, np.uint32)
            node_by_row[rows] = nodes
            packed.append(_pack(node_by_row))
        yield block._replace(nodes=packed).as_row()


def _build_histograms(
    trees: Sequence[_Tree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts by candidate feature, node, label and bin.

    Only one tree's histograms are held in memory at a time.
    """
    blocks = list(_blocks(batches))
    for tree_index, tree in enumerate(trees):
        if not tree.growing:
            continue
        offsets = tree.candidates.astype(np.intp) * _BLOCK_ROWS
        counts = np.zeros((*offsets.shape, 2, _N_BINS), np.int32)
        for block in blocks:
            rows, nodes = block.locate(tree_index, tree)
            weights = _bootstrap_counts(
                _take_unchecked(block.keys, rows), tree.salt
            ).astype(np.int32)
            histogram_offsets = (
                (nodes << 1) + _take_unchecked(block.labels, rows)
            ) * _N_BINS
            for offset_by_node, histogram in zip(offsets, counts):
                bins = _take_unchecked(
                    block.bins, _take_unchecked(offset_by_node, nodes) + rows
                )
                np.add.at(histogram.reshape(-1), histogram_offsets + bins, weights)
        for first_node in range(1, offsets.shape[1], _NODES_PER_GROUP):
            group = counts[:, first_node : first_node + _NODES_PER_GROUP]
            if group.any():
                # Few counts exceed one byte, so the high bytes compress to almost nothing.
                parts = {
                    "low": [_pack(group.astype(np.uint8))],
                    "high": [_pack(group >> 8)],
                }
                yield pa.record_batch(
                    {"tree": [tree_index], "first": [first_node], **parts}
                )


def _find_best_splits(candidates: Sequence[np.ndarray], group: pa.Table) -> pa.Table:
    """Return each node's best split, if its gain is positive, and which children are open."""
    tree_index = group["tree"][0].as_py()
    first_node = group["first"][0].as_py()
    features = candidates[tree_index][:, first_node : first_node + _NODES_PER_GROUP]
    counts = np.zeros((*features.shape, 2, _N_BINS), np.int64)
    for part in ("high", "low"):
        counts <<= 8
        for packed in group[part]:
            counts += _unpack(packed.as_py(), counts.size).reshape(counts.shape)

    left = counts.transpose(2, 1, 0, 3).cumsum(axis=-1, dtype=float)
    right = left[..., -1:] - left
    n_left = left.sum(axis=0)
    n_right = right.sum(axis=0)
    # Gini impurity decrease weighted by node size, in a form that is exactly 0 for no gain.
    denominator = np.maximum(n_left * n_right * (n_left + n_right), 1)
    decrease = 2 * (left[1] * right[0] - left[0] * right[1]) ** 2 / denominator

    decrease_by_node = decrease.reshape(len(decrease), -1)
    nodes = np.flatnonzero(decrease_by_node.max(axis=1) > 0)
    best_candidates, split_bins = np.divmod(
        decrease_by_node.argmax(axis=1)[nodes], _N_BINS
    )
    return pa.table(
        {
            "tree": np.full(len(nodes), tree_index, np.int32),
            "node": (first_node + nodes).astype(np.int32),
            "feature": features[best_candidates, nodes].astype(np.int32),
            "cut": split_bins.astype(np.int8),
            "decrease": decrease[nodes, best_candidates, split_bins],
            "left": left[:, nodes, best_candidates, split_bins].all(axis=0),
            "right": right[:, nodes, best_candidates, split_bins].all(axis=0),
        }
    )


def _find_level_splits(
    blocks_df: DataFrame, trees: Sequence[_Tree]
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each tree's next splits, sorted by node, from a single aggregation over all rows."""
    candidates = [tree.candidates for tree in trees]
    splits = (
        blocks_df.mapInArrow(partial(_build_histograms, trees), _COUNT_SCHEMA)
        .groupBy("tree", "first")
        .applyInArrow(lambda group: _find_best_splits(candidates, group), _SPLIT_SCHEMA)
        .toArrow()
        .sort_by([("tree", "ascending"), ("node", "ascending")])
    )
    columns = {name: np.asarray(splits[name]) for name in splits.column_names}
    bounds = np.searchsorted(columns["tree"], np.arange(len(trees) + 1))
    for start, end in zip(bounds, bounds[1:]):
        yield {name: values[start:end] for name, values in columns.items()}


def _grow_tree(
    tree: _Tree,
    splits: dict[str, np.ndarray],
    n_features: int,
    rng: np.random.Generator,
) -> _Tree:
    """Return the tree extended by one level of splits."""
    n_nodes = tree.candidates.shape[1]
    nodes = splits["node"]
    split_features = np.zeros(n_nodes, np.intp)
    split_bins = np.zeros(n_nodes, np.uint8)
    split_features[nodes], split_bins[nodes] = splits["feature"], splits["cut"]
    is_open = np.zeros(2 * n_nodes, bool)
    is_open[2 * nodes], is_open[2 * nodes + 1] = splits["left"], splits["right"]
    level = _Level(
        split_features * _BLOCK_ROWS,
        split_bins,
        is_open.cumsum(dtype=np.int32) * is_open,
    )
    candidates = _draw_candidates(rng, is_open.sum(), n_features)
    return _Tree(tree.salt, (*tree.levels, level), candidates)


def _grow(
    blocks_df: DataFrame,
    trees: Sequence[_Tree],
    n_features: int,
    max_depth: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Grow the trees up to `max_depth` and return the impurity decrease by tree and feature.

    At most two versions of the blocks are persisted on executor disks; Spark recomputes lost ones.
    """
    decrease = np.zeros((len(trees), n_features))
    cached_dfs = [blocks_df.persist(StorageLevel.DISK_ONLY)]
    try:
        for _ in range(max_depth):
            if len(trees[0].levels) == _LEVELS_PER_CHECKPOINT:
                updated_df = cached_dfs[-1].mapInArrow(
                    partial(_advance_row_nodes, trees), _BLOCK_SCHEMA
                )
                cached_dfs.append(updated_df.persist(StorageLevel.DISK_ONLY))
                trees = [tree._replace(levels=()) for tree in trees]
            level_splits = list(_find_level_splits(cached_dfs[-1], trees))
            if len(cached_dfs) > 1:
                cached_dfs.pop(0).unpersist()
            for tree_decrease, splits in zip(decrease, level_splits):
                tree_decrease += np.bincount(
                    splits["feature"], splits["decrease"], n_features
                )
            trees = [
                _grow_tree(*pair, n_features, rng) for pair in zip(trees, level_splits)
            ]
            if not any(tree.growing for tree in trees):
                break
    finally:
        for cached_df in reversed(cached_dfs):
            cached_df.unpersist()
    return decrease


def _normalize(values: np.ndarray) -> np.ndarray:
    total = values.sum(axis=-1, keepdims=True)
    return values / np.where(total > 0, total, 1)


def deep_forest_importance(
    df: DataFrame,
    features: Sequence[str],
    n_rows: int,
    n_trees: int,
    max_depth: int,
    seed: int = DEFAULT_SEED,
    id_column: str = ID,
) -> dict[str, float]:
    """Return each feature's normalised Gini importance, weighting all trees that split equally.

    `df` must have `n_rows` rows, labels of 0 or 1, and finite feature values.
    """
    if n_rows == 0:
        raise ValueError("There are no training rows to fit on")
    columns = {f"x{index}": name for index, name in enumerate(features)}
    train_df = df.select(
        draws.shuffle_key("forest rows", seed, sql.quote(id_column)).alias("key"),
        F.col(LABEL).cast("double").alias("label"),
        *[
            F.col(sql.quote(name)).cast("double").alias(alias)
            for alias, name in columns.items()
        ],
    )
    rng = np.random.default_rng(seed % 2**64)
    hash_multipliers = _random_odd_integers(rng, len(features))
    salts = _random_odd_integers(rng, n_trees)
    bin_partition = partial(
        _bin_rows,
        _compute_bin_edges(train_df, list(columns), n_rows, seed),
        hash_multipliers,
        salts,
    )
    blocks_df = checkpointed(train_df.mapInArrow(bin_partition, _BLOCK_SCHEMA))

    # Each task shuffles histograms for the nodes it sees, so use few tasks, rounded up to a
    # multiple of the core count.
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(n_rows / (n_cores * _MAX_TASK_ROWS))
    trees = [_Tree(salt, (), _draw_candidates(rng, 1, len(features))) for salt in salts]
    decrease = _grow(
        blocks_df.repartition(n_tasks), trees, len(features), max_depth, rng
    )
    return dict(zip(features, _normalize(_normalize(decrease).sum(axis=0)).tolist()))
