"""A stream that writes each alert state once, when no timely request can change it any more."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsift.operators import alerts
from cardsift.settings import StreamSettings
from cardsift.sources.folders import Folder
from cardsift.streaming.deliveries import MAX_DELAY_S, get_on_time_requests
from cardsift.streaming.keyed_table import KeyedTable
from cardsift.streaming.monitors import start_pane_stream
from cardsift.streaming.running import StreamHandle

_STATE_SCHEMA = """rule_name string, check_at timestamp, severity string, value double,
    active_since timestamp, state string"""


def _get_last_closed_check(panes: KeyedTable, as_of: int) -> int | None:
    """The last check that was closed after a batch, in epoch seconds.

    The log arrives in `logged_at` order and no request is logged before it happens, so a later
    row that counts is at most `MAX_DELAY_S` older than the newest pane.
    """
    newest = panes.known_time(as_of)
    return None if newest is None else newest - MAX_DELAY_S


def _timestamp_literal(seconds: int) -> Column:
    return F.timestamp_seconds(F.lit(seconds))


def _compute_states_after(
    check: int | None, panes: KeyedTable, closed: KeyedTable
) -> DataFrame:
    """The states of all later checks, continuing the runs that were active at `check`."""
    if check is None:
        return alerts.compute_alert_states(alerts.find_breaches(panes.read()))
    in_reach = panes.read(since=check - alerts.LONGEST_WINDOW_S)
    later = alerts.find_breaches(in_reach).filter(
        F.col("check_at") > _timestamp_literal(check)
    )
    held = closed.read(since=check).filter(
        F.col("check_at") == _timestamp_literal(check)
    )
    return alerts.compute_alert_states(later, held)


def start_alerts(
    log: DataFrame, output: Folder, settings: StreamSettings = StreamSettings()
) -> StreamHandle:
    """Write the states of closed checks. Running holds are read back, so they outlive a restart.

    A batch reads only the panes in reach of the checks that it closes. The result is read with
    `read_alerts`.
    """
    schema = StructType.fromDDL(_STATE_SCHEMA)
    keys = ["rule_name", "check_at"]
    closed = KeyedTable(output / "table", schema, keys, settings.keep_replaced_batches)

    def close_checks(panes: KeyedTable, batch_id: int) -> None:
        before = _get_last_closed_check(panes, batch_id - 1)
        now = _get_last_closed_check(panes, batch_id)
        if now != before and not closed.has_batch(batch_id):
            states = _compute_states_after(before, panes, closed)
            closed.upsert(
                states.filter(F.col("check_at") <= _timestamp_literal(now)), batch_id
            )

    following = start_pane_stream(
        get_on_time_requests(log), output, settings, close_checks
    )
    return StreamHandle(following.queries, lambda: read_alerts(output))


def read_alerts(output: Folder) -> DataFrame:
    """The closed checks, and those still open as they stand. Any application may call this."""
    closed = KeyedTable.open(output / "table")
    panes = KeyedTable.open(output / "panes")
    return closed.read().union(
        _compute_states_after(closed.known_time(), panes, closed)
    )
