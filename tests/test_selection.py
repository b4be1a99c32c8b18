"""Tests for forest-based feature selection and ranking. In the sample data, v4 and v14 are informative."""

import numpy as np
import pyarrow as pa
import pytest

from cardsift.operators import information
from cardsift.operators.selection import select_features
from cardsift.queries import selection
from cardsift.queries.catalog import all_queries
from cardsift.settings import SelectionSettings
from cardsift.sources.folders import get_latest_run
from tests.background import run_in_background
from tests.frames import df_from_rows, make_labelled_rows

INFORMATIVE_FEATURES = {"v4", "v14"}


@pytest.fixture(scope="module")
def selected(spark, small_dir, tmp_path_factory):
    """Yield futures for the result and output run of each query that fits a random forest."""
    root = tmp_path_factory.mktemp("selected")

    def run_query(name):
        result = all_queries()[name](spark, small_dir, str(root / name)).toPandas()
        return result, get_latest_run(spark, root / name)

    query_names = (
        "prepare_selected_dataset",
        "select_recursive",
        "select_by_importance",
    )
    yield from run_in_background(run_query, query_names)


def test_recursive_elimination_drops_five_features_per_round_until_twenty_remain(
    selected,
):
    result, run = selected["select_recursive"].result()
    retained = result[result.selected]
    assert result.dropped_in_round.value_counts().sort_index().tolist() == [
        5,
        5,
        5,
        5,
        5,
        1,
    ]
    assert INFORMATIVE_FEATURES <= set(
        retained.feature
    ) and retained.importance.sum() == pytest.approx(1)
    assert (result.importance.notna() == result.selected).all()
    saved_features = run.read_document("selected_features.json")
    assert saved_features == retained.feature.tolist()


def test_forest_importance_ranks_informative_features_near_top(selected):
    result, run = selected["select_by_importance"].result()
    ranked = result.sort_values("rank_no")
    assert ranked.rank_no.tolist() == list(range(1, 47))
    assert ranked.importance.is_monotonic_decreasing
    assert INFORMATIVE_FEATURES <= set(
        ranked.feature[:6]
    ) and ranked.importance.sum() == pytest.approx(1)
    saved_features = run.read_document("selected_features.json")
    assert saved_features == ranked.feature[ranked.selected].tolist()


def test_ranking_distinguishes_engineered_from_original_features(spark, small_dir):
    ranked = (
        selection.feature_ranking(spark, small_dir).toPandas().sort_values("rank_no")
    )
    assert ranked.equals(
        ranked.sort_values(["mi", "feature_no"], ascending=[False, True])
    )
    assert ((ranked.kind == "Engineered") == (ranked.feature_no > 29)).all()
    assert (
        INFORMATIVE_FEATURES <= set(ranked.feature[ranked.in_top_20])
        and ranked.in_top_20.sum() == 20
    )


def test_split_sorted_runs_does_not_copy_whole_block():
    values = np.arange(200_000)
    block = pa.table({"position": (values % 20).astype("i4"), "value": values})
    baseline_bytes = pa.total_allocated_bytes()
    runs = []
    for run in information._split_sorted_runs(
        iter(block.to_batches(10_000)), len(block)
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < block.nbytes / 4
        runs.append(run["value"].to_pylist())
    assert runs == [values[position::20].tolist() for position in range(20)]


def test_large_rows_use_small_arrow_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_rows": [len(batch)]}) for batch in batches)

    df = spark.range(0, 24, 1, 1).selectExpr(
        f"repeat(string(id % 10), {2**20}) as points"
    )
    counts = [
        row.n_rows for row in df.mapInArrow(get_batch_sizes, "n_rows long").collect()
    ]
    assert sum(counts) == 24 and max(counts) <= 8


def test_filters_drop_constant_and_correlated_features(spark):
    df = df_from_rows(spark, make_labelled_rows(60)).selectExpr(
        "*", "1D as flat", "-2 * v4 as copy"
    )
    result = select_features(
        df, ["v4", "flat", "copy", "v1"], SelectionSettings("filters")
    )
    outcomes = [feature_result.outcome for feature_result in result.outcomes.values()]
    assert outcomes == ["selected", "low_variance", "correlated", "selected"]


def test_preparation_with_selection_gives_all_splits_the_same_columns(selected):
    result, run = selected["prepare_selected_dataset"].result()
    retained = result.query("outcome == 'selected'")
    assert len(result) == 46 and len(retained) == result.mi.count() == 20
    assert INFORMATIVE_FEATURES <= set(retained.feature) and not {
        "amount",
        "amount_zscore",
    } <= set(retained.feature)
    assert retained.importance.sum() == pytest.approx(1)

    assert run.read_document("feature_names.json") == retained.feature.tolist()
    assert run.read_table("features").columns == [
        "txn_id",
        "fraud",
        *retained.feature,
        "split_name",
    ]
    assert run.read_table("train_balanced").selectExpr("avg(fraud)").first()[0] == 0.5
