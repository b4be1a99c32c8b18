"""Checks across all queries: efficient physical plans and correct results on empty tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardsift.operators.column_profile import ColumnProfile
from cardsift.queries import evaluation, features, preparation, profiling, selection
from cardsift.queries.catalog import all_queries
from cardsift.schema import INPUTS
from cardsift.sources.models import load_model
from tests.background import run_in_background, get_selected_params
from tests.frames import physical_plan

QUERIES = all_queries()

# Row counts of reports that list their columns, rules, steps or buckets even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "validation_report": 34,
    "cleaning_report": 4,
    "outlier_fences": 58,
    "explore_dataset": 1,
    "dashboard_export": 530,
    "missing_profile": 34,
    "describe_columns": 31,
    "distinct_counts": 34,
    "distinct_counts_approx": 34,
    "quantiles_approx": 300,
    "shape_moments": 30,
    "correlation_matrix": 900,
    "select_by_variance": 46,
    "select_uncorrelated": 46,
    "mutual_information": 30,
    "feature_ranking": 46,
    "model_importance": 112,
    "backtest_bundles": 9,
    "psi_report": 29,
    "stream_prediction_totals": 3,
    "stream_bucket_histograms": 17,
}


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, small_dir, tmp_path_factory):
    """Yield the selected queries' results when all tables except the model tables are empty."""
    input_dir = tmp_path_factory.mktemp("empty")
    for path in Path(small_dir).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem.startswith("model_") else table[:0],
            input_dir / path.name,
        )

    def run_query(name):
        return QUERIES[name](spark, str(input_dir)).collect()

    yield from run_in_background(
        run_query, [case["name"] for case in get_selected_params(request)]
    )


def test_scoring_uses_no_shuffle_and_one_udf_call(spark, small_dir, capsys):
    df = spark.read.parquet(f"{small_dir}/new_txns.parquet")
    plan = physical_plan(load_model(spark, small_dir).score(df, ["txn_id"]), capsys)
    assert "Exchange" not in plan and plan.count("tree_margins(") == 1


def test_scans_prune_unused_columns(spark, small_dir, capsys):
    def get_scanned_columns(query):
        schema = re.search(
            r"ReadSchema: (.*)", physical_plan(query(spark, small_dir), capsys)
        )[1]
        return re.findall(r"(\w+):", schema)

    assert get_scanned_columns(features.time_features) == ["txn_id", "time_s"]
    assert get_scanned_columns(profiling.hourly_fraud_profile) == [
        "time_s",
        "amount",
        "fraud",
    ]


def test_ranking_windows_are_partitioned_by_score_range(spark, small_dir, capsys):
    plan = physical_plan(evaluation.ranking_metrics(spark, small_dir), capsys)
    partition_specs = re.findall(r"windowspecdefinition\(([^()]*)probability", plan)
    assert partition_specs and all("_range" in spec for spec in partition_specs)


def find_shuffles(plans: list[str]) -> list[str]:
    return re.findall(r"Exchange \w+partitioning\((.*)", "".join(plans))


def test_mutual_information_shuffles_values_once(
    spark, small_dir, stored_plans, capsys
):
    final_plan = physical_plan(selection.mutual_information(spark, small_dir), capsys)
    assert sum("noise" in keys for keys in find_shuffles(stored_plans)) == 1
    subplan_parts = final_plan.partition("MapInArrow")[2].partition("FileScan")
    assert (
        "points" in subplan_parts[2].splitlines()[0]
        and "Exchange" not in subplan_parts[0]
    )


def test_preparation_deduplicates_once(spark, small_dir, stored_plans, capsys):
    final_plan = physical_plan(preparation.prepare_dataset(spark, small_dir), capsys)
    assert (
        sum("v1#" in keys for keys in find_shuffles([*stored_plans, final_plan])) == 1
    )


def test_profiling_job_count_is_independent_of_column_count(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/card_txns.parquet")
    sc = spark.sparkContext

    def count_jobs(columns):
        sc.setLocalProperty("spark.jobGroup.id", group := f"profile of {len(columns)}")
        ColumnProfile(df, columns).box_stats().collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(group))

    assert count_jobs(INPUTS) == count_jobs(INPUTS[:3])
