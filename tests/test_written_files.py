"""Test the output files that queries write when run on the edge-case tables."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from cardsift.operators.feature_set import STAGE_TYPES
from cardsift.operators.stage import load_stages
from cardsift.queries import (
    cleaning,
    evaluation,
    features,
    monitoring,
    scoring,
    selection,
)
from cardsift.schema import INPUTS
from cardsift.sources.folders import get_latest_run
from tests.frames import read_pandas_table


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Provide a function that runs a query and returns its result and output folder."""

    def run_query(query, **options):
        result = query(spark, odd_dir, str(tmp_path), **options).toPandas()
        return result, get_latest_run(spark, tmp_path)

    return run_query


def apply_saved_stages(folder, data_dir) -> pd.DataFrame:
    new_txns_df = folder.spark.read.parquet(f"{data_dir}/new_txns.parquet")
    pipeline = PipelineModel(load_stages(folder, STAGE_TYPES))
    return pipeline.transform(new_txns_df).toPandas().set_index("txn_id")


@pytest.mark.parametrize("end", ["first", "last"])
def test_deduplicate_writes_retained_rows_unchanged(run, odd_dir, end):
    groups, folder = run(cleaning.deduplicate, strategy=f"keep_{end}")
    rows_by_id = {
        row["txn_id"]: row
        for row in pq.read_table(f"{odd_dir}/card_txns.parquet").to_pylist()
    }
    written = pq.read_table(f"{folder.path}/retained").sort_by("txn_id").to_pylist()
    assert repr(written) == repr(
        [rows_by_id[txn_id] for txn_id in sorted(groups[f"{end}_txn_id"])]
    )


def test_valid_and_rejected_rows_are_written_to_separate_partitions(run):
    validation_results, folder = run(cleaning.validate_rows)
    for is_valid, rows in validation_results.groupby("valid"):
        written = pd.read_parquet(f"{folder.path}/rows/valid={str(is_valid).lower()}")
        assert sorted(written.txn_id) == sorted(rows.txn_id)
        in_range = (written.amount >= 0) & (written.time_s >= 0)
        assert set(np.isfinite(written[list(INPUTS)]).all(axis=1) & in_range) == {
            is_valid
        }


@pytest.mark.parametrize(
    ("query", "fill"),
    [(cleaning.impute_simple, "by_median"), (cleaning.impute_knn, "filled_value")],
)
def test_imputed_rows_differ_only_in_imputed_values(run, odd_dir, query, fill):
    imputations, folder = run(query)
    expected = read_pandas_table(odd_dir, "new_txns").set_index("txn_id")
    for txn_id, feature, value in imputations[["txn_id", "feature", fill]].values:
        expected.loc[txn_id, feature] = value
    written = pd.read_parquet(f"{folder.path}/filled").set_index("txn_id").sort_index()
    assert len(imputations) and written.equals(expected)


def test_saved_encoders_reproduce_encoding(run, odd_dir):
    encoded, folder = run(features.encode_categoricals)
    expected = encoded.pivot(index="txn_id", columns="feature", values="value")
    columns = ["channel", "merchant_id", "card_type_debit"]
    np.testing.assert_array_equal(
        apply_saved_stages(folder, odd_dir).sort_index()[columns], expected[columns]
    )

    frequencies, folder = run(features.encode_frequency)
    expected = (
        frequencies.query("origin == 'new_txns'").set_index("txn_id").merchant_share
    )
    assert (
        apply_saved_stages(folder, odd_dir).merchant_share.to_dict()
        == expected.to_dict()
    )


def test_saved_scalers_reproduce_scaling(run, odd_dir):
    scaled, folder = run(features.scale_amounts)
    for method in ("standard", "minmax", "robust"):
        expected = scaled.pivot(index="txn_id", columns="feature", values=method)
        actual = apply_saved_stages(folder / method, odd_dir)
        np.testing.assert_array_equal(
            actual.loc[expected.index, expected.columns], expected
        )


@pytest.mark.parametrize(
    ("query", "dropped"),
    [(selection.select_by_variance, "v2"), (selection.select_uncorrelated, "v3")],
)
def test_rows_are_written_with_only_selected_features(run, query, dropped):
    selection_results, folder = run(query)
    written_df = folder.read_table("selected")
    assert written_df.columns == [
        "txn_id",
        "fraud",
        *selection_results.query("kept").feature,
    ]
    assert dropped not in written_df.columns and written_df.count() > 100


def test_written_reports_match_query_results(run):
    importance, folder = run(scoring.model_importance)
    written = pd.concat(
        map(pd.read_csv, Path(folder.path).glob("feature_importance.csv/part-*"))
    )
    columns = ["bundle_id", "feature", "n_splits", "gain_rank"]
    assert sorted(written[columns].values.tolist()) == sorted(
        importance[columns].values.tolist()
    )

    report, folder = run(evaluation.psi_report)
    written = pd.read_json(*Path(folder.path).glob("psi.json/part-*"), lines=True)
    np.testing.assert_allclose(
        written.set_index("feature").psi[report.feature], report.psi
    )


def test_scoring_stream_records_quarantine_reasons(spark, odd_dir, tmp_path):
    log = monitoring.stream_score(spark, odd_dir, str(tmp_path)).toPandas()
    quarantined = pd.read_parquet(
        tmp_path / "prediction_log" / "destination=quarantine"
    )
    assert (
        len(quarantined) == (log.status != "scored").sum()
        and quarantined.reasons.map(len).min() > 0
    )
    reasons = quarantined.explode("reasons").groupby("status").reasons.agg(set)
    assert reasons["rejected"] == {
        "unknown_endpoint",
        "bad_body",
        "empty_batch",
        "batch_too_large",
    }
    assert {"amount:negative", "amount:missing"} <= reasons["invalid"]
