"""Test sketch error bounds and the correctness of statistics computed across partitions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardsift.functions import draws
from cardsift.operators import information
from cardsift.operators.correlation import correlation_matrix
from cardsift.operators.ranking import ranking_metrics, ranking_metrics_approx
from cardsift.queries import evaluation, profiling, selection
from cardsift.schema import INPUTS
from tests import brute_force
from tests.frames import make_df, read_pandas_table


def test_approximate_quantiles_are_within_rank_error_bound(spark, data_dir):
    pdf = read_pandas_table(data_dir, "card_txns")
    estimates = profiling.quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == 300
    for feature, pct, n_values, estimate in estimates:
        values = np.sort(brute_force.finite_values(pdf[feature]))
        min_rank = max(math.floor((pct / 100 - 0.001) * len(values)), 1)
        max_rank = min(math.ceil((pct / 100 + 0.001) * len(values)) + 1, len(values))
        assert (
            n_values == len(values)
            and values[min_rank - 1] <= estimate <= values[max_rank - 1]
        )


def test_approximate_distinct_counts_are_within_five_percent(spark, data_dir):
    pdf = pd.read_parquet(
        f"{data_dir}/card_txns.parquet", dtype_backend="numpy_nullable"
    )
    pdf[list(INPUTS)] = pdf[list(INPUTS)].astype(float).where(np.isfinite)
    rows_by_day = dict(
        list(pdf.groupby(pdf.time_s.where(pdf.time_s >= 0) // 86400))
    ) | {-1: pdf}
    estimates = profiling.distinct_counts_approx(spark, data_dir).collect()
    assert len(estimates) == 34 * len(rows_by_day)
    for name, day_no, n_values, n_distinct in estimates:
        column = rows_by_day[day_no][name]
        assert n_values == column.count()
        assert abs(n_distinct - column.nunique()) <= max(2, 0.05 * column.nunique())


def test_correlations_are_pairwise_and_stable_with_large_offsets(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"a": rng.normal(size=400), "b": rng.normal(size=400), "c": 0.1})
    pdf["b"] += pdf.a
    pdf.loc[::4, ["a", "c"]] = [np.nan, 7.0]
    pdf.loc[0, "b"] = 1e12
    shifted_df = make_df(spark, **pdf.assign(a=pdf.a + 1e6)).repartition(7)
    actual = correlation_matrix(shifted_df, ["a", "b", "c"]).toPandas()
    matrix = actual.pivot(index="feature_a", columns="feature_b", values="correlation")
    assert np.isnan(matrix.loc["a", "c"])
    np.testing.assert_allclose(matrix, pdf.corr(), atol=1e-9)


@pytest.fixture
def short_runs(spark, many_partitions, monkeypatch):
    """Split each partition of sorted values into multiple blocks."""
    monkeypatch.setattr(information, "BLOCK_ROWS", 60)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("n_frauds", [3, 60])
def test_mutual_information_is_exact_across_blocks_and_ties(
    spark, short_runs, n_frauds
):
    rng = np.random.default_rng(3)
    labels = (np.arange(400) < n_frauds).astype(int)
    columns = {
        "v1": rng.normal(2.0 * labels),
        "v2": (rng.random(400) < 0.1 + 0.7 * labels).astype(float),
        "v3": rng.poisson(5 + 20 * labels).astype(float),
    }
    df = make_df(spark, **columns, fraud=labels.tolist())
    actual = information.mutual_information(df, list(columns)).collect()
    for row in actual:
        noise = df.withColumn("position", F.lit(row.position)).select(
            draws.normal("ties", 42, "txn_id", "position")
        )
        jittered = (
            columns[row.feature]
            + 1e-8 * noise.toPandas().to_numpy(np.longdouble).ravel()
        )
        assert row.mi == pytest.approx(
            brute_force.mutual_information(jittered, labels), abs=1e-9
        )
    assert len(actual) == 3 and max(row.mi for row in actual) > 0.01


def test_mutual_information_with_single_class(spark):
    one_fraud_df = make_df(spark, v1=[1.0, None, 3.0, 4.0, 5.0], fraud=[0, 0, 0, 0, 1])
    assert information.mutual_information(one_fraud_df, ["v1"]).first()[
        2:
    ] == pytest.approx((4, 0))
    assert information.mutual_information(one_fraud_df.limit(1), ["v1"]).first()[
        2:
    ] == (0, None)


def test_mutual_information_identifies_informative_features(spark, sample_dir):
    ranked = (
        selection.mutual_information(spark, sample_dir).orderBy(F.desc("mi")).collect()
    )
    assert len(ranked) == 30 and {"v4", "v14"} <= {row.feature for row in ranked[:6]}


def test_average_precision_is_not_interpolated(spark):
    metrics = ranking_metrics(
        make_df(spark, probability=[0.1, 0.4, 0.35, 0.8], fraud=[0, 0, 1, 1])
    )
    assert tuple(metrics.first()) == pytest.approx((4, 2, 5 / 6, 0.75))


def test_ranking_metrics_match_reference_for_clustered_and_tied_scores(
    spark, many_partitions
):
    rng = np.random.default_rng(4)
    labels = (rng.random(3000) < 0.05).astype(int)
    signal = 1 / (1 + np.exp(-rng.normal(2.0 * labels)))
    runs = {
        "tiny": signal**40,
        "tied": signal.round(1),
        "narrow": 0.5 + signal * 1e-9,
        "plain": signal,
    }
    pdf = (
        pd.DataFrame(runs)
        .assign(fraud=labels)
        .melt("fraud", var_name="run", value_name="probability")
    )
    scores_df = make_df(spark, **pdf)
    for compute_metrics, tolerances in (
        (ranking_metrics, (1e-12, 1e-12)),
        (ranking_metrics_approx, (0.01, 0.002)),
    ):
        actual = compute_metrics(scores_df, ["run"]).collect()
        assert len(actual) == len(runs)
        for row in actual:
            scores = runs[row.run]
            assert (
                abs(row.auprc - brute_force.average_precision(labels, scores))
                <= tolerances[0]
            )
            assert (
                abs(row.roc_auc - brute_force.roc_auc(labels, scores)) <= tolerances[1]
            )


def test_approximate_ranking_metrics_match_exact_including_nulls(spark, data_dir):
    exact, approx = (
        query(spark, data_dir)
        .toPandas()
        .set_index(["run_name", "split_name"])
        .sort_index()
        for query in (evaluation.ranking_metrics, evaluation.ranking_metrics_approx)
    )
    for name, tolerance in {
        "n_rows": 0,
        "n_fraud": 0,
        "auprc": 0.01,
        "roc_auc": 0.002,
    }.items():
        np.testing.assert_allclose(approx[name], exact[name], atol=tolerance)
