"""Streaming job that measures daily transaction drift against a historical baseline."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from cardsift.operators.drift import DecileBaseline, with_day
from cardsift.schema import MEASURES
from cardsift.settings import StreamSettings
from cardsift.sources.folders import Folder
from cardsift.streaming.running import StreamHandle, start_upsert_stream


def _load_or_fit_baseline(history: DataFrame, output: Folder) -> DecileBaseline:
    """Load the saved baseline, fitting it on the first start only.

    The counts in the streaming state depend on its bins, so it must not be refitted on restart.
    """
    if not output.complete_parts("baseline"):
        baseline = DecileBaseline.fit(history, MEASURES)
        with output.new_part("baseline", 1) as part:
            part.write_document("bins.json", asdict(baseline))
            part.write_document("shares.json", baseline.shares)
    _, baseline_folder = output.complete_parts("baseline")[0]
    return DecileBaseline(**baseline_folder.read_document("bins.json"))


def start_drift_monitor(
    transactions: DataFrame,
    history: DataFrame,
    output: Folder,
    settings: StreamSettings = StreamSettings(),
) -> StreamHandle:
    """Start a stream that upserts the PSI per day and feature, with ten counts of state each."""
    report = _load_or_fit_baseline(history, output).psi_by_group(
        with_day(transactions), "day_no"
    )
    return start_upsert_stream(report, ["day_no", "feature"], output, settings)
