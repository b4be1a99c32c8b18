"""Tests for dataset splits, cross-validation folds, sampling and oversampling."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.operators import balancing
from cardsift.operators.balancing import (
    ClassSizes,
    Oversampler,
    required_synthetic_count,
)
from cardsift.operators.profiling import sample_rows
from cardsift.operators.splitting import (
    assign_folds,
    assign_splits,
    fold_sizes,
    split_sizes,
)
from cardsift.plans import lookup
from cardsift.schema import COMPONENTS
from cardsift.settings import BalanceSettings, SplitSettings
from tests import brute_force
from tests.frames import (
    make_df,
    df_from_rows,
    make_labelled_rows,
    physical_plan,
    read_pandas_table,
)

V = list(COMPONENTS)


def test_split_sizes_of_a_heavily_imbalanced_table():
    sizes = split_sizes({0: 284_315, 1: 492})
    assert [sum(counts) for counts in zip(*sizes.values())] == [42_722, 42_721, 199_364]
    assert sizes[1] == [74, 74, 344]


def test_split_remainder_tie_breaks_to_legitimate_class():
    assert split_sizes({0: 10, 1: 10}) == {0: [2, 1, 7], 1: [1, 2, 7]}


@settings(database=None)
@given(st.integers(0, 10**12), st.integers(0, 10**12), st.integers(2, 10))
def test_allocations_cover_all_rows_and_folds_are_balanced(n_legit, n_fraud, n_folds):
    sizes = {0: n_legit, 1: n_fraud}
    folds = fold_sizes(sizes, n_folds)
    for allocation in (folds, split_sizes(sizes)):
        assert all(
            sum(allocation[label]) == sizes[label] and min(allocation[label]) >= 0
            for label in sizes
        )
    assert all(
        np.ptp(counts) <= 1 for counts in (*folds.values(), np.add(*folds.values()))
    )


def test_sampling_depends_on_seed_not_partitioning(spark, capsys):
    df = spark.range(500).selectExpr("id as txn_id", "int(id % 9 = 0) as fraud")
    shuffled_df = df.repartition(7).sortWithinPartitions("fraud")
    for sampler in (
        assign_splits,
        assign_folds,
        lambda input_df, **kwargs: sample_rows(input_df, 50, **kwargs),
    ):
        assert sorted(sampler(df).collect()) == sorted(sampler(shuffled_df).collect())
        assert sorted(sampler(df).collect()) != sorted(sampler(df, seed=1).collect())
    assert "Exchange" not in physical_plan(assign_splits(df), capsys)


@pytest.mark.parametrize(
    ("labels", "names"), [([1], ["test"]), ([0, 1, 2, None], ["test", "val"])]
)
def test_tiny_tables_fill_test_split_first(spark, labels, names):
    split_df = assign_splits(make_df(spark, fraud=labels))
    assert sorted(row.split_name for row in split_df.collect()) == names


def test_unstratified_split_with_custom_fractions(spark):
    split_df = assign_splits(
        make_df(spark, fraud=[0, 1] * 50), SplitSettings(0.2, 0.1, stratify=False)
    )
    assert dict(split_df.groupBy("split_name").count().collect()) == {
        "test": 20,
        "val": 10,
        "train": 70,
    }


def read_finite_rows(data_dir: str) -> pd.DataFrame:
    rows = (
        read_pandas_table(data_dir, "card_txns")
        .set_index("txn_id")
        .query("fraud in (0, 1)")
    )
    return rows[np.isfinite(rows[V]).all(axis=1)]


def nearest_ids(rows: pd.DataFrame, txn_id: int) -> list[int]:
    candidates = rows.drop(txn_id)
    query = rows.loc[txn_id, V].to_numpy(float)
    return [
        neighbour_id
        for _, neighbour_id in brute_force.nearest_neighbours(
            query, candidates.index, candidates[V].to_numpy(), 5
        )
    ]


def assert_between_neighbouring_frauds(
    synthetic: pd.DataFrame, frauds: pd.DataFrame
) -> None:
    for base_id, samples in synthetic.groupby("base_id"):
        assert set(samples.neighbour_id) <= set(nearest_ids(frauds, base_id))
    start, end = (
        frauds.loc[synthetic[id_col], V].to_numpy()
        for id_col in ("base_id", "neighbour_id")
    )
    np.testing.assert_allclose(
        synthetic[V], start + synthetic[["u"]].to_numpy() * (end - start)
    )
    assert (
        synthetic.u.between(0, 1, "left").all() and abs(synthetic.u.mean() - 0.5) < 0.03
    )


@pytest.fixture(scope="module")
def rare_odd_dir(odd_dir, tmp_path_factory):
    """Add many legitimate rows to the edge-case history, where most fraud rows are duplicates."""
    edge_cases = read_pandas_table(odd_dir, "card_txns")
    folder = tmp_path_factory.mktemp("rare")
    legit = pd.DataFrame(make_labelled_rows(1500)).assign(fraud=0)
    legit = legit.assign(txn_id=legit.txn_id + 10_000, v6=legit.v6 + 1e6)
    pd.concat([edge_cases, legit]).astype({"fraud": "Int32"}).to_parquet(
        folder / "card_txns.parquet"
    )
    return str(folder)


def test_smote_does_not_depend_on_partitioning_or_join_strategy(spark, monkeypatch):
    df = make_df(
        spark, v1=[float(n * n % 37) for n in range(60)], fraud=[1] * 12 + [0] * 48
    )
    expected = sorted(Oversampler(df, ["v1"]).smote().collect())
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    assert sorted(Oversampler(df.repartition(5), ["v1"]).smote().collect()) == expected


def test_oversampling_with_approximate_neighbours_balances_classes(spark):
    df = df_from_rows(spark, make_labelled_rows(200))
    approx_settings = BalanceSettings(exact_neighbours=False)
    assert balancing.count_classes(Oversampler(df, V, approx_settings).balanced()) == (
        160,
        160,
    )


@pytest.mark.parametrize("strategy", ["smote", "adasyn", "none"])
def test_oversampling_is_skipped_with_too_few_fraud_rows(spark, strategy):
    df = make_df(spark, v1=[float(n) for n in range(20)], fraud=[1] * 5 + [0] * 15)
    assert Oversampler(df, ["v1"], BalanceSettings(strategy)).balanced().count() == 20


def test_required_synthetic_count_matches_target_ratio():
    assert (
        required_synthetic_count(ClassSizes(100, 10), BalanceSettings(ratio=0.29)) == 19
    )
    assert required_synthetic_count(ClassSizes(10, 100)) == 0
    with pytest.raises(ValueError, match="Unknown balancing strategy 'undersample'"):
        BalanceSettings("undersample")
