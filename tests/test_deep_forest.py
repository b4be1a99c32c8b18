"""Test the large-table random forest against a recursive reference and MLlib on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from cardsift.operators import deep_forest, selection
from cardsift.operators.deep_forest import deep_forest_importance
from cardsift.operators.training import forest_importance

FEATURES = ["strong", "weak", "noise", "flag", "flat"]


def make_noisy_df(spark, n_rows):
    rng = np.random.default_rng(0)
    strong, weak, noise, latent = rng.standard_normal((4, n_rows))
    flag = (rng.random(n_rows) < 0.02).astype(int)
    fraud = (2 * strong + weak + 4 * flag + latent > 3).astype(int)
    columns = [np.arange(n_rows), fraud, strong, weak, noise, flag, np.ones(n_rows)]
    return spark.createDataFrame(pa.table(columns, ["txn_id", "fraud", *FEATURES]))


def reference_impurity_decrease(values, labels, depth):
    """Return the impurity decrease per feature for a tree that tries all features at every node."""
    decreases = np.zeros(values.shape[1])
    best_decrease = 0
    best_split = None
    for feature, column in enumerate(values.T if depth else ()):
        for threshold in np.unique(column)[:-1]:
            left = column <= threshold
            n = len(labels)
            n_left = int(left.sum())
            n_frauds = int(labels.sum())
            deviation = int(labels[left].sum()) * n - n_frauds * n_left
            if (
                decrease := 2 * deviation**2 / (n * n_left * (n - n_left))
            ) > best_decrease:
                best_decrease = decrease
                best_split = (feature, left)
    if best_split:
        feature, left = best_split
        node_labels = (labels, labels[left], labels[~left])
        parent_impurity, *child_impurities = (
            2 * len(y) * y.mean() * (1 - y.mean()) for y in node_labels
        )
        decreases[feature] = parent_impurity - sum(child_impurities)
        for mask in (left, ~left):
            decreases += reference_impurity_decrease(
                values[mask], labels[mask], depth - 1
            )
    return decreases


def test_distributed_trees_match_recursive_reference(spark, monkeypatch):
    def select_all_features(rng, n_open, n_features):
        return np.tile(np.arange(n_features)[:, None], n_open + 1)

    monkeypatch.setattr(deep_forest, "_draw_candidates", select_all_features)
    monkeypatch.setattr(deep_forest, "_NODES_PER_GROUP", 16)
    monkeypatch.setattr(deep_forest, "_BLOCK_ROWS", 700)
    rng = np.random.default_rng(1)
    values = rng.integers([32, 32, 9, 2], size=(6_000, 4))
    labels = (rng.random(6_000) < values[:, :2].sum(axis=1) / 62).astype(int)
    keys = rng.integers(2**63, size=6_000)
    salts = deep_forest._random_odd_integers(rng, 2)
    edges = [np.arange(31)] * 4
    hash_multipliers = np.zeros(4, np.uint64)

    df = spark.createDataFrame(
        pa.table([keys, labels, *values.T], list("klabcd"))
    ).repartition(3)
    blocks = df.mapInArrow(
        lambda batches: deep_forest._bin_rows(edges, hash_multipliers, salts, batches),
        deep_forest._BLOCK_SCHEMA,
    )
    trees = [
        deep_forest._Tree(salt, (), select_all_features(rng, 1, 4)) for salt in salts
    ]
    for salt, actual in zip(
        salts, deep_forest._grow(blocks, trees, 4, 14, rng), strict=True
    ):
        sample = np.repeat(
            np.arange(6_000), deep_forest._bootstrap_counts(keys.view(np.uint64), salt)
        )
        assert actual == pytest.approx(
            reference_impurity_decrease(values[sample], labels[sample], 14)
        )


def test_trees_draw_independent_poisson_bootstraps():
    rng = np.random.default_rng(2)
    keys = rng.integers(2**64, size=200_000, dtype=np.uint64)
    salts = deep_forest._random_odd_integers(rng, 5)
    counts = np.array([deep_forest._bootstrap_counts(keys, salt) for salt in salts])
    assert counts.mean(axis=1) == pytest.approx(1, abs=0.01)
    assert (counts == 0).mean(axis=1) == pytest.approx(np.exp(-1), abs=0.01)
    assert np.cov(counts) == pytest.approx(np.eye(5), abs=0.02)


def test_importances_match_mllib_within_sampling_error(spark):
    df = make_noisy_df(spark, 3_000)
    importances = deep_forest_importance(df, FEATURES, 3_000, n_trees=100, max_depth=30)
    assert importances == pytest.approx(
        forest_importance(df, FEATURES, 100, 30), abs=0.02
    )
    assert importances["flat"] == 0 and sum(importances.values()) == pytest.approx(1)


def test_feature_tie_breaking_matches_mllib(spark):
    duplicate_features = list("abcde")
    columns = [f"id % 2 as {name}" for name in ("fraud", *duplicate_features)]
    df = spark.range(40).selectExpr("id as txn_id", *columns)
    importances = deep_forest_importance(
        df, duplicate_features, 40, n_trees=500, max_depth=1
    )
    assert importances == pytest.approx(
        forest_importance(df, duplicate_features, 500, 1), abs=0.1
    )


def test_importances_depend_on_seed_not_partitioning_with_duplicate_and_null_ids(spark):
    train_df = make_noisy_df(spark, 15_000).selectExpr(
        "nullif(txn_id % 2, 0) as id", "fraud", *FEATURES
    )

    def fit(df, seed):
        return deep_forest_importance(df, FEATURES, 15_000, 10, 3, seed, id_column="id")

    importances = fit(train_df, 42)
    assert importances == fit(train_df.repartition(5, "noise"), 42) != fit(train_df, 43)
    assert max(importances, key=importances.get) == "strong"


def test_single_class_gives_zero_importances(spark):
    df = make_noisy_df(spark, 50).selectExpr("txn_id", "0 as fraud", *FEATURES)
    assert deep_forest_importance(df, FEATURES, 50, 3, 30) == dict.fromkeys(FEATURES, 0)


@pytest.mark.parametrize(
    "label, value, message",
    [
        (2, 1, "label"),
        ("null", 1, "label"),
        (1, "null", "null"),
        (1, "'inf'", "infinite"),
    ],
)
def test_rejects_invalid_rows(spark, label, value, message):
    df = spark.sql(f"select 1 as txn_id, int({label}) as fraud, double({value}) as x")
    with pytest.raises(PythonException, match=f"ValueError: .*{message}"):
        deep_forest_importance(df, ["x"], 1, 3, 30)


def test_large_table_is_ranked_without_mllib_or_leaked_cache(spark, monkeypatch):
    monkeypatch.delattr(selection, "forest_importance")
    df = spark.range(120_000).selectExpr(
        "id as txn_id",
        "id % 7 as a",
        "id % 11 as b",
        "1 as flat",
        "int(id % 77 = 0) as fraud",
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    results = selection.by_importance(df, ["flat", "a", "b"], n_features=2)
    assert (
        results["flat"] == (0, 3, False)
        and results["a"].selected
        and results["b"].selected
    )
    assert sum(result.importance for result in results.values()) == pytest.approx(1)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
