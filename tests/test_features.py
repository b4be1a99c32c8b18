"""Test the edge cases, options and persistence of fitted pipeline stages."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from cardsift.operators.cleaning import deduplicate
from cardsift.operators.coercion import TypeCoercion
from cardsift.operators.columns import align_features, text_columns
from cardsift.operators.distributions import compare_power_transform
from cardsift.operators.feature_set import FeatureSet
from cardsift.operators.features import AmountFeatures, TimeFeatures
from cardsift.operators.power import PowerTransform
from cardsift.operators.scaling import Scaler
from cardsift.operators.validation import validate_rows
from cardsift.queries import features, profiling
from cardsift.schema import MEASURES
from cardsift.settings import CleaningSettings, FeatureSettings, Settings
from cardsift.sources.folders import get_latest_run
from tests import brute_force
from tests.frames import make_df, df_from_rows, make_labelled_rows, read_pandas_table

AMOUNTS = [*map(float, range(1, 11)), 100.0]


def test_amount_on_bin_edge_falls_in_lower_bin(spark):
    df = make_df(spark, amount=AMOUNTS)
    result = AmountFeatures.fit(df).transform(df).toPandas()
    assert result.amount_bin.tolist() == [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    assert result.is_high_value.tolist() == [0] * 10 + [1]


def test_tied_amounts_merge_bins_and_all_null_fit_yields_nulls(spark):
    assert AmountFeatures.fit(
        make_df(spark, amount=[1.0] * 5 + [2.0] * 2 + [3.0] * 4)
    ).edges == [2.0]
    fitted_on_nulls = AmountFeatures.fit(make_df(spark, amount=[None]))
    row = fitted_on_nulls.transform(make_df(spark, amount=[4.0])).first()
    assert row.amount_sqrt == 2
    assert (row.amount_zscore, row.amount_bin, row.is_high_value) == (None, None, None)


def test_negative_time_wraps_to_last_hour_of_day_six(spark):
    row = TimeFeatures().transform(make_df(spark, time_s=[-1.0])).first()
    assert row[1:6] == (23, 6, 1, 1, 0)


@pytest.mark.parametrize("method", ["standard", "minmax", "robust"])
def test_constant_column_scales_to_zero(spark, method):
    df = make_df(spark, amount=[0.1] * 30)
    assert {
        row.amount for row in Scaler.fit(df, ["amount"], method).transform(df).collect()
    } == {0}


def test_align_features_reorders_fills_and_drops_columns(spark):
    aligned = align_features(
        make_df(spark, b=[2.0], a=[1.0], C=[9.0]), ["a", "c", "b"], ["txn_id"]
    )
    assert aligned.first().asDict() == {"txn_id": 0, "a": 1.0, "c": 0.0, "b": 2.0}


def test_validation_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="Missing required columns: v3, amount$"):
        validate_rows(df_from_rows(spark, make_labelled_rows(1)).drop("v3", "amount"))


def test_coercion_infers_narrowest_type(spark):
    df = make_df(
        spark,
        a=[" 1", "NA"],
        b=["1", "2e0"],
        c=["1", "x"],
        d=[1, 2**31],
        e=[1, 2],
        f=["", None],
    )
    coerced = TypeCoercion.fit(df, exclude=["txn_id"]).transform(df)
    dtypes = [dtype for _, dtype in coerced.dtypes]
    assert dtypes == ["bigint", "int", "double", "string", "bigint", "int", "string"]
    assert text_columns(coerced) == ["c", "f"]
    assert [(row.a, row.b) for row in coerced.collect()] == [(1, 1.0), (None, 2.0)]


@pytest.mark.parametrize(
    ("strategy", "kept"), [("drop", "ac"), ("keep_first", "ac"), ("keep_last", "bd")]
)
def test_deduplicate_preserves_non_key_columns(spark, strategy, kept):
    df = make_df(spark, v1=[0.0, -0.0, None, float("nan")], note=list("abcd"))
    assert sorted(
        row.note for row in deduplicate(df, ["v1"], strategy).collect()
    ) == list(kept)


def assert_maximises_likelihood(values: np.ndarray, power: float) -> None:
    """Assert that the power is within 0.0001 of the maximum likelihood estimate.

    The log-likelihood is concave, so it must decrease on both sides just beyond that tolerance.
    """
    for sign in (-1, 1):
        near, far = (
            brute_force.log_likelihood(values, power + sign * d) for d in (5e-5, 1.5e-4)
        )
        assert near > far


def test_fitted_powers_maximise_likelihood(spark, tmp_path, data_dir):
    pdf = read_pandas_table(data_dir, "card_txns")
    values = {name: brute_force.finite_values(pdf[name]) for name in MEASURES}
    report = features.power_transform(spark, data_dir, str(tmp_path)).collect()
    assert {row.feature for row in report} == {
        n for n in values if abs(pd.Series(values[n]).skew()) > 1
    }
    output_pdf = get_latest_run(spark, tmp_path).read_table("transformed").toPandas()
    for row in report:
        before = values[row.feature]
        assert_maximises_likelihood(before, row.fitted_power)
        assert row.log_likelihood == pytest.approx(
            float(brute_force.log_likelihood(before, row.fitted_power))
        )
        assert (row.n_values, row.skew_after) == pytest.approx(
            (len(before), brute_force.skew_after(before, row.fitted_power))
        )
        after = output_pdf[row.feature].dropna()
        assert after.skew() == pytest.approx(row.skew_after)
        if before.min() < 1e5:
            expected = brute_force.yeo_johnson(before, row.fitted_power)
            np.testing.assert_allclose(np.sort(after), np.sort(expected))


def test_finds_power_far_outside_initial_search_range(spark):
    values = np.random.default_rng(0).exponential(0.02, 200)
    powers = PowerTransform.fit(
        make_df(spark, v1=values, v2=-values), ["v1", "v2"]
    ).powers
    assert powers["v1"] < -10 < 10 < powers["v2"]
    assert_maximises_likelihood(values, powers["v1"])
    assert_maximises_likelihood(-values, powers["v2"])


def test_power_transform_is_optimal_and_monotonic_with_large_offsets(spark, caplog):
    tail = np.sort(np.random.default_rng(0).exponential(1, 100))
    columns = {"v1": 1000 + tail, "v2": tail - 1000, "v3": 3 + tail}
    columns |= {"v4": 100 + 10 * tail, "v5": 1000 + 100 * tail}
    df = make_df(spark, **columns)
    stage = PowerTransform.fit(df, list(columns))
    transformed = stage.transform(df).toPandas()
    assert transformed.diff()[1:].gt(0).all(axis=None)
    for name, values in columns.items():
        assert_maximises_likelihood(values, stage.powers[name])
        expected = brute_force.skew_after(values, stage.powers[name])
        assert transformed[name].skew() == pytest.approx(expected)
        assert (f"cannot hold {name}" in caplog.text) == (name != "v3")


def test_rescaled_column_histogram_reports_unscaled_bin_edges(spark):
    values = 100 + np.random.default_rng(0).exponential(10, 300)
    bins = compare_power_transform(make_df(spark, v1=values), ["v1"]).toPandas()
    bins = bins.query("stage == 'after'").sort_values("bin_no")
    power = bins.fitted_power.iloc[0]
    centred = brute_force.centred_yeo_johnson(values, power).astype(float)
    assert bins.n_rows.tolist() == np.histogram(centred, 50)[0].tolist()
    unscaled = brute_force.yeo_johnson(values, power)
    edges = [bins.bin_lo.iloc[0], bins.bin_hi.iloc[-1]]
    np.testing.assert_allclose(edges, [unscaled.min(), unscaled.max()], rtol=1e-15)


def test_comparisons_report_most_skewed_features(spark, small_dir):
    pdf = read_pandas_table(small_dir, "card_txns")[list(MEASURES)].replace(
        [np.inf, -np.inf], np.nan
    )
    skews = pdf.skew().abs().nlargest(15)
    ranked = profiling.skew_comparison(spark, small_dir).toPandas().set_index("feature")
    assert ranked.sort_values("rank_no").index.tolist() == skews.index.tolist()
    assert (
        ranked.transformed == (ranked.abs_skew_after != ranked.abs_skew_before)
    ).all()

    histograms = (
        profiling.transform_comparison(spark, small_dir)
        .toPandas()
        .sort_values("bin_no")
    )
    assert set(histograms.feature) == set(skews[skews > 1].index[:6])
    for (name, stage), bins in histograms.groupby(["feature", "stage"]):
        values = brute_force.finite_values(pdf[name])
        if stage == "after":
            values = brute_force.yeo_johnson(values, bins.fitted_power.iloc[0])
        assert bins.n_rows.tolist() == np.histogram(values, 50)[0].tolist()
        assert abs(bins.skewness.iloc[0]) == pytest.approx(
            ranked.loc[name, f"abs_skew_{stage}"]
        )


def test_linear_features_are_finite_and_match_after_reload(spark, odd_dir, tmp_path):
    pdf = features.engineer_features_all_options(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    loaded = FeatureSet.load(get_latest_run(spark, tmp_path))
    assert {"v1_x_v2", "channel", "card_type_debit", "merchant_id"} <= set(loaded.names)
    assert np.isfinite(pdf[list(loaded.names)].to_numpy(float)).all()
    expected = pdf.query("origin == 'new_txns'").set_index("txn_id")[list(loaded.names)]
    actual = loaded.transform(
        spark.read.parquet(f"{odd_dir}/new_txns.parquet"), ["txn_id"]
    )
    np.testing.assert_array_equal(
        actual.toPandas().set_index("txn_id").loc[expected.index], expected
    )


def test_feature_groups_can_be_disabled(spark):
    options = FeatureSettings(time=False, amount=False, drop_columns=["v1", "absent"])
    settings = Settings(cleaning=CleaningSettings(outliers="none"), features=options)
    fitted = FeatureSet.fit(df_from_rows(spark, make_labelled_rows(20)), settings)
    assert fitted.names == ["time_s", *MEASURES[1:]]


def test_settings_load_from_toml_and_reject_unknown_keys_and_values():
    loaded = Settings.from_toml("seed = 7\n[boost]\nn_trees = 20")
    assert loaded == replace(
        Settings(seed=7), boost=replace(Settings().boost, n_trees=20)
    )
    with pytest.raises(TypeError, match="reg_alpha"):
        Settings.from_toml("[boost]\nreg_alpha = 1.0")
    with pytest.raises(ValueError, match="Unknown scaler"):
        Settings.from_toml("[features]\nscaler = 'other'")
