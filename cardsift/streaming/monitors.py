"""Streaming jobs that maintain the scoring service's metrics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsift.operators import monitoring
from cardsift.settings import StreamSettings
from cardsift.sources.folders import Folder
from cardsift.streaming.deliveries import get_distinct_requests, get_on_time_requests
from cardsift.streaming.keyed_table import KeyedTable
from cardsift.streaming.running import StreamHandle, start_upsert_stream, start

_DASHBOARD_SCHEMA = f"""check_at timestamp, total_predictions long, total_fraud long,
    fraud_per_s double, legitimate_per_s double, flagged_share double, error_rate double,
    {", ".join(f"{name} double" for name in monitoring.QUANTILES)}"""


@dataclass(frozen=True)
class Monitor:
    """A metric over request counters, its key columns, and whether it includes late requests."""

    metric: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    counts_late: bool = False

    def start(
        self,
        log: DataFrame,
        output: Folder,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamHandle:
        """Start a stream that upserts the metric into a table under `output`."""
        if self.counts_late:
            requests = get_distinct_requests(log, settings.forget_ids_after_s)
        else:
            requests = get_on_time_requests(log)
        metric_df = self.metric(monitoring.request_counters(requests))
        return start_upsert_stream(metric_df, self.keys, output, settings)


PREDICTION_TOTALS = Monitor(
    monitoring.prediction_totals, ["prediction_label"], counts_late=True
)
BUCKET_HISTOGRAMS = Monitor(
    monitoring.bucket_histograms, ["metric", "bucket_no"], counts_late=True
)
PREDICTION_RATE = Monitor(monitoring.prediction_rate, ["check_at", "prediction_label"])
FLAGGED_SHARE = Monitor(monitoring.flagged_share, ["check_at"])
ERROR_RATE = Monitor(monitoring.error_rate, ["check_at"])
WINDOW_QUANTILES = Monitor(monitoring.window_quantiles, ["check_at"])


def start_pane_stream(
    requests: DataFrame,
    output: Folder,
    settings: StreamSettings,
    after_batch: Callable[[KeyedTable, int], None],
) -> StreamHandle:
    """Upsert the panes of deduplicated requests, passing the table to `after_batch` each batch.

    Running totals and alert hold durations span many windows, which a streaming aggregation cannot
    express. They are derived from the stored panes, whose count is independent of traffic volume.
    """
    panes = monitoring.panes(monitoring.request_counters(requests))
    table = KeyedTable(
        output / "panes", panes.schema, ["ts"], settings.keep_replaced_batches
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id)
        after_batch(table, batch_id)

    writer = panes.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamHandle([start(writer, output / "checkpoint", settings)], table.read)


def start_dashboard(
    log: DataFrame, output: Folder, settings: StreamSettings = StreamSettings()
) -> StreamHandle:
    """Start a stream that maintains one row of dashboard metrics per check.

    A late request rewrites every check after it. A batch reads panes starting one window before its
    earliest change, and resumes the running totals from the last check before those panes.
    """
    schema = StructType.fromDDL(_DASHBOARD_SCHEMA)
    checks = KeyedTable(
        output / "table", schema, ["check_at"], settings.keep_replaced_batches
    )

    def refresh_dashboard(panes: KeyedTable, batch_id: int) -> None:
        earliest_s = (
            panes.changed_in(batch_id).agg(F.min(F.unix_seconds("ts"))).first()[0]
        )
        if earliest_s is None or checks.has_batch(batch_id):
            return
        start_s = (
            earliest_s + monitoring.CHECK_INTERVAL_SECONDS - monitoring.WINDOW_SECONDS
        )
        rows = monitoring.dashboard(
            panes.read(batch_id, start_s), *_get_totals_before(checks, start_s)
        )
        checks.upsert(rows.filter(F.unix_seconds("check_at") > earliest_s), batch_id)

    requests = get_distinct_requests(log, settings.forget_ids_after_s)
    return StreamHandle(
        start_pane_stream(requests, output, settings, refresh_dashboard).queries,
        checks.read,
    )


def _get_totals_before(checks: KeyedTable, cutoff_s: int) -> tuple[int, int]:
    """Return the cumulative prediction and fraud counts before `cutoff_s` (epoch seconds)."""
    if (since := checks.known_time(until=cutoff_s)) is None:
        return 0, 0
    prior_checks = checks.read(since=since).filter(
        F.unix_seconds("check_at") <= cutoff_s
    )
    last_check = prior_checks.orderBy(F.desc("check_at")).first()
    return last_check.total_predictions, last_check.total_fraud
