"""Streaming queries for scoring and monitoring.

Each streaming query processes the files currently available in its source table and returns
its output table. Rerunning with the same `output` resumes and processes only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import alerts, monitoring
from cardsift.plans.staging import checkpointed
from cardsift.queries.shared import history, table
from cardsift.sources.folders import Folder, resolve_output_folder
from cardsift.sources.tables import TaskSize, read_table_stream
from cardsift.streaming import monitors
from cardsift.streaming.alerts import start_alerts
from cardsift.streaming.drift import start_drift_monitor
from cardsift.streaming.running import StreamHandle
from cardsift.streaming.scoring import start_scoring, start_scoring_with_counts


def _run_log_stream(
    start_stream: Callable[[DataFrame, Folder], StreamHandle],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
) -> DataFrame:
    log_df = read_table_stream(spark, data_dir, "request_log")
    return start_stream(log_df, resolve_output_folder(spark, output)).wait()


def stream_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score a stream of single and batch requests, rejecting invalid envelopes and records."""
    requests_df = read_table_stream(spark, data_dir, "score_requests")
    return (
        start_scoring(requests_df, data_dir, resolve_output_folder(spark, output))
        .wait()
        .drop("reasons")
    )


def stream_score_and_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the request stream and return rejected, scored and flagged counts per minute."""
    requests_df = read_table_stream(spark, data_dir, "score_requests")
    return start_scoring_with_counts(
        requests_df, data_dir, resolve_output_folder(spark, output)
    ).wait()


def stream_drift_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily drift of incoming transactions against the historical decile bins."""
    history_df = history(spark, data_dir, TaskSize.LIGHT)
    incoming_df = read_table_stream(spark, data_dir, "new_txns")
    return start_drift_monitor(
        incoming_df, history_df, resolve_output_folder(spark, output)
    ).wait()


def stream_prediction_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute running prediction totals, overall and by predicted label."""
    return _run_log_stream(monitors.PREDICTION_TOTALS.start, spark, data_dir, output)


def stream_prediction_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute fraud and legitimate predictions per second over a one-minute sliding window."""
    return _run_log_stream(monitors.PREDICTION_RATE.start, spark, data_dir, output)


def stream_flagged_share(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the fraud flag rate of scored transactions over a five-minute sliding window."""
    return _run_log_stream(monitors.FLAGGED_SHARE.start, spark, data_dir, output)


def stream_bucket_histograms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute cumulative histograms of prediction latency and batch size."""
    return _run_log_stream(monitors.BUCKET_HISTOGRAMS.start, spark, data_dir, output)


def stream_window_quantiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute latency and batch-size quantiles over a five-minute sliding window."""
    return _run_log_stream(monitors.WINDOW_QUANTILES.start, spark, data_dir, output)


def stream_error_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the server error (5xx) rate over a five-minute sliding window."""
    return _run_log_stream(monitors.ERROR_RATE.start, spark, data_dir, output)


def stream_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute all service dashboard metrics at 30-second intervals, including all late data."""
    return _run_log_stream(monitors.start_dashboard, spark, data_dir, output)


def stream_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return pending and firing alerts for latency, error rate and flag rate at each evaluation."""
    return _run_log_stream(start_alerts, spark, data_dir, output)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive rule breaches in the stored log into episodes, including late data."""
    log_df = (
        table(spark, data_dir, "request_log").select(*monitoring.LOG_COLUMNS).distinct()
    )
    panes_df = checkpointed(monitoring.panes(monitoring.request_counters(log_df)))
    return alerts.aggregate_alert_episodes(
        alerts.compute_alert_states(alerts.find_breaches(panes_df))
    )
