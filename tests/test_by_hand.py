"""Small test cases with hand-computed expected results. All requests are synthetic."""

import json
import math
import random

import pytest

from cardsift.operators import alerts, monitoring, serving
from cardsift.operators.column_profile import ColumnProfile
from cardsift.operators.encoding import fit_encoder
from cardsift.schema import EXTERNAL_NAMES
from tests.frames import make_df, df_from_rows
from tests.odd_tables import BASE_TIMESTAMP, inputs, make_log_entry
from tests.test_scoring import MODEL


def test_alert_fires_after_pending_period_and_resets_after_gap(spark):
    # An error keeps the five-minute error rate above the threshold for the next ten checks.
    log = df_from_rows(
        spark, [make_log_entry(offset_s, 500) for offset_s in (0, 30, 360)]
    )
    states = alerts.compute_alert_states(
        alerts.find_breaches(monitoring.request_counters(log))
    )
    offset_expr = f"unix_seconds({{}}) - {int(BASE_TIMESTAMP.timestamp())}"
    actual = states.selectExpr(
        *map(offset_expr.format, ("check_at", "active_since")), "state"
    )
    assert sorted(actual.collect()) == [
        *[(offset_s, 30, "pending") for offset_s in range(30, 330, 30)],
        (330, 30, "firing"),
        *[(offset_s, 390, "pending") for offset_s in range(390, 690, 30)],
    ]


def test_rate_equal_to_threshold_is_not_a_breach(spark):
    log = df_from_rows(spark, [make_log_entry(0, 500), *[make_log_entry(1)] * 99])
    assert alerts.find_breaches(monitoring.request_counters(log)).collect() == []


def test_quantiles_are_interpolated_within_buckets(spark):
    latencies = [0.005] * 40 + [0.02] * 40 + [0.3] * 18 + [7.0] * 2
    log = df_from_rows(
        spark, [make_log_entry(0, latency_s=latency) for latency in latencies]
    )
    row = monitoring.window_quantiles(monitoring.request_counters(log)).first()
    expected = (0.01 + 0.015 * 10 / 40, 0.25 + 0.25 * 15 / 18, 1, None)
    assert row[1:5] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("seen", "codes"),
    [
        (["b", "a", None], [(0,), (1,), (None,), (None,)]),
        (["b", "a", "B"], [(1, 0), (0, 1), (0, 0), (0, 0)]),
        ([*"aaaaabcdefghijklmnop", None], [(0.25,), (0.05,), (0,), (0,)]),
    ],
    ids=["binary", "onehot", "frequency"],
)
def test_encodes_seen_unseen_and_null_values_and_missing_column(spark, seen, codes):
    encoder = fit_encoder(make_df(spark, kind=seen), "kind")
    new_df = make_df(spark, kind=[*"abz", None])
    assert [row[1:] for row in sorted(encoder.transform(new_df).collect())] == codes
    assert {row[1:] for row in encoder.transform(new_df.drop("kind")).collect()} == {
        codes[-1]
    }


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark):
    # The quartiles are 2 and 6, so the IQR fences are -4 and 12.
    df = make_df(spark, v1=[-4.5, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 50.0])
    box = ColumnProfile(df, ["v1"]).box_stats().first()
    assert (box.q25, box.q75, box.whisker_lo, box.whisker_hi, box.n_outliers) == (
        2,
        6,
        1,
        12,
        2,
    )


def test_invalid_record_or_batch_size_rejects_entire_request(spark):
    base_record = {
        EXTERNAL_NAMES[name]: value for name, value in inputs(random.Random(0)).items()
    }
    legit, fraud = (base_record | {"V14": v14, "Amount": 1} for v14 in (0, -5))
    rejected = (422, None, None)
    cases = [
        ("/predict", fraud, (200, 1, 1)),
        ("/predict", legit | {"Amount": -1}, rejected),
        ("/predict", {"V1": 1}, rejected),
        ("/predict/batch", {"transactions": [legit] * 999 + [fraud]}, (200, 1000, 1)),
        ("/predict/batch", {"transactions": [legit] * 1001}, rejected),
        ("/predict/batch", {"transactions": []}, rejected),
        ("/predict/batch", {"transactions": [legit, legit | {"V2": "x"}]}, rejected),
        ("/other", legit, (404, None, None)),
    ]
    endpoints, bodies, expected = zip(*cases)
    requests_df = make_df(
        spark,
        endpoint=endpoints,
        body=map(json.dumps, bodies),
        received_at=[BASE_TIMESTAMP] * 8,
    )
    log = serving.score_requests(
        requests_df.withColumnRenamed("txn_id", "request_id"), MODEL
    )
    assert (
        tuple(row[2:5] for row in sorted(serving.request_responses(log).collect()))
        == expected
    )
