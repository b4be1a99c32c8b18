"""Scoring service metrics, computed from the request log in batch or streaming mode.

Each request is mapped to a row of additive counters: counts, sums and cumulative histogram
buckets. Every metric is derived from sums of these counters, so windows, partial aggregates and
streaming state each need only a few dozen values.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql, statistics
from cardsift.plans.running_totals import running_totals
from cardsift.schema import BATCH_ENDPOINT, SINGLE_ENDPOINT

CHECK_INTERVAL_SECONDS = 30
RATE_WINDOW_SECONDS = 60
WINDOW_SECONDS = 300

LOG_COLUMNS = (
    "request_id",
    "ts",
    "endpoint",
    "status_code",
    "latency_s",
    "n_scored",
    "n_flagged",
)

_IS_SCORED_REQUEST = (
    f"(status_code = 200 and endpoint in ('{SINGLE_ENDPOINT}', '{BATCH_ENDPOINT}'))"
)


class Histogram(NamedTuple):
    """Cumulative histogram of the SQL expression `observed`; null means no observation."""

    metric: str
    observed: str
    bounds: Sequence[float]

    @property
    def buckets(self) -> list[str]:
        """Bucket counter names: one per upper bound, then the +Inf bucket for all observations."""
        return [f"{self.metric}_bucket_{i + 1}" for i in range(len(self.bounds) + 1)]

    def counters(self) -> dict[str, str]:
        bounds = map(sql.double, (*self.bounds, float("inf")))
        bucket_exprs = [f"if({self.observed} <= {bound}, 1, 0)" for bound in bounds]
        sum_counter = {f"{self.metric}_sum": f"coalesce({self.observed}, 0D)"}
        return dict(zip(self.buckets, bucket_exprs)) | sum_counter

    def rows(self) -> list[tuple[str, ...]]:
        """Return SQL per bucket for (metric, number, upper bound, count, sum of observations)."""
        numbered_buckets = enumerate(zip((*self.bounds, None), self.buckets), start=1)
        return [
            (
                sql.string(self.metric),
                str(number),
                sql.double(bound),
                bucket,
                f"{self.metric}_sum",
            )
            for number, (bound, bucket) in numbered_buckets
        ]

    def quantile(self, probability: float) -> str:
        return statistics.histogram_quantile(probability, self.bounds, self.buckets)


# The service's bucket bounds: seconds per scoring request, and records per batch request.
LATENCY = Histogram(
    "latency",
    f"if({_IS_SCORED_REQUEST}, {sql.finite('latency_s')}, null)",
    (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1),
)
BATCH_SIZE = Histogram(
    "batch_size",
    f"if({_IS_SCORED_REQUEST} and endpoint = '{BATCH_ENDPOINT}', double(n_scored), null)",
    (1, 5, 10, 50, 100, 500, 1000),
)

COUNTERS = {
    "n_requests": "1",
    "n_errors": "if(status_code >= 500 and status_code <= 599, 1, 0)",
    "n_scoring": f"if({_IS_SCORED_REQUEST}, 1, 0)",
    "n_scored": f"if({_IS_SCORED_REQUEST}, coalesce(n_scored, 0), 0)",
    "n_flagged": f"if({_IS_SCORED_REQUEST}, coalesce(n_flagged, 0), 0)",
    **LATENCY.counters(),
    **BATCH_SIZE.counters(),
}

ERROR_RATE = "n_errors / n_requests"
FLAGGED_SHARE = "try_divide(n_flagged, n_scored)"
QUANTILES = {
    "latency_p50": LATENCY.quantile(0.5),
    "latency_p95": LATENCY.quantile(0.95),
    "latency_p99": LATENCY.quantile(0.99),
    "batch_p50": BATCH_SIZE.quantile(0.5),
    "batch_p99": BATCH_SIZE.quantile(0.99),
}

_BY_LABEL = [("'fraud'", "n_flagged"), ("'legitimate'", "n_scored - n_flagged")]


def _sum_counters() -> list[Column]:
    return sql.to_aliased_columns(
        {name: f"coalesce(sum({name}), 0)" for name in COUNTERS}
    )


def request_counters(log_df: DataFrame) -> DataFrame:
    """Return `ts` and the `COUNTERS` for each request. The log must already be deduplicated."""
    return log_df.select("ts", *sql.to_aliased_columns(COUNTERS))


def panes(counters: DataFrame) -> DataFrame:
    """Sum counters into panes (tumbling windows of one check interval), each starting at `ts`.

    Every window spans a whole number of panes, so panes can replace per-request rows everywhere.
    """
    summed_df = counters.groupBy(
        F.window("ts", f"{CHECK_INTERVAL_SECONDS} seconds")
    ).agg(*_sum_counters())
    return summed_df.selectExpr("window.start as ts", *COUNTERS)


def sum_trailing_window(
    counters: DataFrame, seconds: int, *extra_aggs: Column
) -> DataFrame:
    """Sum counters over each non-empty sliding window [check_at - seconds, check_at)."""
    window = F.window("ts", f"{seconds} seconds", f"{CHECK_INTERVAL_SECONDS} seconds")
    summed_df = (
        counters.select("*", window)
        .groupBy("window")
        .agg(*_sum_counters(), *extra_aggs)
    )
    return summed_df.selectExpr("window.end as check_at", "*").drop("window")


def prediction_totals(counters: DataFrame) -> DataFrame:
    """Return total prediction counts for 'fraud', 'legitimate' and 'all'."""
    stack_expr = sql.stack(
        [*_BY_LABEL, ("'all'", "n_scored")], "prediction_label", "n_predictions"
    )
    return counters.agg(*_sum_counters()).selectExpr(stack_expr)


def prediction_rate(counters: DataFrame) -> DataFrame:
    """Return fraud and legitimate predictions per second over the trailing minute."""
    return (
        sum_trailing_window(counters.filter("n_scoring > 0"), RATE_WINDOW_SECONDS)
        .selectExpr(
            "check_at", sql.stack(_BY_LABEL, "prediction_label", "n_predictions")
        )
        .withColumn("per_second", F.col("n_predictions") / RATE_WINDOW_SECONDS)
    )


def flagged_share(counters: DataFrame) -> DataFrame:
    """Return the fraction of scored transactions flagged over the trailing five minutes."""
    return sum_trailing_window(
        counters.filter("n_scoring > 0"), WINDOW_SECONDS
    ).selectExpr(
        "check_at", "n_scored", "n_flagged", f"{FLAGGED_SHARE} as flagged_share"
    )


def error_rate(counters: DataFrame) -> DataFrame:
    """Return the fraction of requests with a 5xx status over the trailing five minutes."""
    return sum_trailing_window(counters, WINDOW_SECONDS).selectExpr(
        "check_at", "n_requests", "n_errors", f"{ERROR_RATE} as error_rate"
    )


def window_quantiles(counters: DataFrame) -> DataFrame:
    """Return latency and batch-size quantiles over the trailing five minutes."""
    observed_df = counters.filter(
        f"{LATENCY.buckets[-1]} + {BATCH_SIZE.buckets[-1]} > 0"
    )
    return sum_trailing_window(observed_df, WINDOW_SECONDS).select(
        "check_at", *sql.to_aliased_columns(QUANTILES)
    )


def bucket_histograms(counters: DataFrame) -> DataFrame:
    """Return both cumulative histograms, one row per bucket; the last bucket is unbounded."""
    names = ("metric", "bucket_no", "upper_bound", "cumulative_count", "value_sum")
    return counters.agg(*_sum_counters()).selectExpr(
        sql.stack(LATENCY.rows() + BATCH_SIZE.rows(), *names)
    )


def dashboard(
    panes_df: DataFrame, scored_before: int = 0, flagged_before: int = 0
) -> DataFrame:
    """Compute all dashboard metrics at each check time from a batch of panes and prior totals."""

    def trailing_sum(seconds: int, counter: str) -> str:
        return f"sum(if(ts >= window.end - interval {seconds} seconds, {counter}, 0))"

    recent_sums = {
        "new_scored": trailing_sum(CHECK_INTERVAL_SECONDS, "n_scored"),
        "new_flagged": trailing_sum(CHECK_INTERVAL_SECONDS, "n_flagged"),
        "minute_fraud": trailing_sum(RATE_WINDOW_SECONDS, "n_flagged"),
        "minute_legitimate": trailing_sum(RATE_WINDOW_SECONDS, "n_scored - n_flagged"),
    }
    windowed_df = sum_trailing_window(
        panes_df, WINDOW_SECONDS, *sql.to_aliased_columns(recent_sums)
    )
    totals = {"scored": "new_scored", "flagged": "new_flagged"}
    metrics = {
        "total_predictions": f"{scored_before}L + scored",
        "total_fraud": f"{flagged_before}L + flagged",
        "fraud_per_s": f"minute_fraud / {RATE_WINDOW_SECONDS}",
        "legitimate_per_s": f"minute_legitimate / {RATE_WINDOW_SECONDS}",
        "flagged_share": FLAGGED_SHARE,
        "error_rate": ERROR_RATE,
        **QUANTILES,
    }
    return running_totals(windowed_df, [], ["check_at"], totals).select(
        "check_at", *sql.to_aliased_columns(metrics)
    )
