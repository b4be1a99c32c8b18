"""Run the jobs from a shell or through `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from cardsift.jobs import dashboard, explore, prepare, score, train
from cardsift.jobs.ingest import ingest_folder, read_transactions
from cardsift.queries.catalog import all_queries
from cardsift.session import get_session
from cardsift.settings import Settings, StreamSettings
from cardsift.sources.folders import Folder, new_run
from cardsift.sources.models import load_model
from cardsift.sources.tables import read_folder_stream
from cardsift.streaming import alerts, drift, monitors, scoring

logger = logging.getLogger(__name__)

_MONITOR_STARTERS = {
    "dashboard": monitors.start_dashboard,
    "alerts": alerts.start_alerts,
    "totals": monitors.PREDICTION_TOTALS.start,
    "rate": monitors.PREDICTION_RATE.start,
    "flagged-share": monitors.FLAGGED_SHARE.start,
    "errors": monitors.ERROR_RATE.start,
    "histograms": monitors.BUCKET_HISTOGRAMS.start,
    "quantiles": monitors.WINDOW_QUANTILES.start,
}

_CLI_OPTIONS = {
    "settings": {
        "type": lambda path: Settings.from_toml(Path(path).read_text()),
        "default": Settings(),
        "help": "TOML file that overrides the default settings",
    },
    "models": {
        "required": True,
        "help": "model store, or folder with the registry tables",
    },
    "version": {"help": "model version (default: the current one)"},
    "history": {
        "required": True,
        "help": "Parquet table that drift is measured against",
    },
    "name": {"required": True, "choices": sorted(all_queries()), "metavar": "QUERY"},
    "quick": {"action": "store_true", "help": "train with few trees and trials"},
    "override": {
        "type": lambda path: Path(path).read_text(),
        "help": "TOML file that overrides the query's own settings",
    },
    "metric": {"choices": _MONITOR_STARTERS, "default": "dashboard"},
    "every": {
        "type": int,
        "help": "seconds between batches (default: catch up and stop)",
    },
    "files-per-batch": {
        "type": int,
        "help": "most files in one batch (default: all new ones)",
    },
    "forget-ids-after": {
        "type": int,
        "help": "seconds to remember a request id (default: always)",
    },
    "no-smoke-test": {"action": "store_true"},
}


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of labelled CSV files into a typed snapshot."""
    ingest_folder(spark, args.input, args.output)


def _run_explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile a labelled table or snapshot."""
    explore.explore(read_transactions(spark, args.input), args.output).show(
        vertical=True
    )


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the data dashboard's files from a labelled table or snapshot."""
    dashboard.export_dashboard(
        read_transactions(spark, args.input), args.output, args.settings
    )


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build model-ready splits from a folder of labelled CSV files."""
    prepare.prepare_folder(spark, args.input, args.settings, args.output)


def _run_prepare_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build model-ready splits from a labelled table or snapshot."""
    prepare.prepare_table(
        read_transactions(spark, args.input), args.settings, args.output
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the data dashboard's files from the output of `prepare`."""
    dashboard.export_prepared_run(spark, args.input, args.output, args.settings)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on prepared splits, and release the model if it meets the minimum precision."""
    train.train_and_release(spark, args.input, args.settings, args.models, args.output)


def _run_train_from_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare, train, release and smoke-test from a folder of labelled CSV files."""
    smoke_test = not args.no_smoke_test
    result = train.train_from_folder(
        spark, args.input, args.settings, args.output, smoke_test
    )
    if result.training.model.version is None:
        raise train.ReleaseBlocked(result.training, args.settings.release.min_precision)
    if result.smoke and result.smoke.mismatches:
        raise RuntimeError(
            f"The stored model decides {result.smoke.mismatches} rows differently"
        )


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a Parquet table of raw transactions."""
    score.score_table(read_transactions(spark, args.input), args.models, args.output)


def _run_explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write per-feature score contributions for a Parquet table of raw transactions."""
    score.explain_table(read_transactions(spark, args.input), args.models, args.output)


def _run_score_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score CSV files of precomputed features."""
    model = load_model(spark, args.models, args.version)
    score.score_feature_csv(spark, args.input, model, args.output)


def _run_score_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a folder of uploaded CSV files, parsing each file with its own header."""
    score.score_upload_folder(spark, args.input, args.models, args.output)


def _run_stream(
    spark: SparkSession,
    args: argparse.Namespace,
    table: str,
    start: Callable,
    *inputs: object,
) -> None:
    stream_df = read_folder_stream(spark, args.input, table, args.files_per_batch)
    settings = StreamSettings(args.every, vars(args).get("forget_ids_after"))
    start(stream_df, *inputs, Folder(spark, args.output), settings).wait()


def _run_score_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score requests streamed from a Parquet folder, and count them per minute."""
    _run_stream(
        spark, args, "score_requests", scoring.start_scoring_with_counts, args.models
    )


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a metric, the dashboard or alerts from request logs streamed from a Parquet folder."""
    _run_stream(spark, args, "request_log", _MONITOR_STARTERS[args.metric])


def _run_watch_drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Monitor daily drift in transactions streamed from a Parquet folder."""
    baseline_df = read_transactions(spark, args.history)
    _run_stream(spark, args, "new_txns", drift.start_drift_monitor, baseline_df)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of tables, and show its result or write it as Parquet."""
    query = all_queries(args.quick)[args.name]
    options = {}
    if args.override is not None:
        settings_param = inspect.signature(query).parameters.get("settings")
        if settings_param is None:
            raise SystemExit(
                f"{args.name} takes no settings" + " with --quick" * args.quick
            )
        options["settings"] = settings_param.default.overridden(args.override)
    result_df = query(spark, args.input, **options)
    if args.output is None:
        result_df.show(50, truncate=False)
    else:
        with new_run(spark, args.output) as run:
            run.write_table(args.name, result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardsift", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str, needs_output: bool = True
    ) -> None:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument("input")
        command.add_argument("output", nargs=None if needs_output else "?")
        for option in options:
            command.add_argument(f"--{option}", **_CLI_OPTIONS[option])
        command.set_defaults(run=handler)

    add_command("ingest", _run_ingest)
    add_command("explore", _run_explore)
    add_command("dashboard", _run_dashboard, "settings")
    add_command("prepare", _run_prepare, "settings")
    add_command("prepare-table", _run_prepare_table, "settings")
    add_command("report", _run_report, "settings")
    add_command("train", _run_train, "settings", "models")
    add_command("train-from-csv", _run_train_from_csv, "settings", "no-smoke-test")
    add_command("score", _run_score, "models")
    add_command("explain", _run_explain, "models")
    add_command(
        "score-features", _run_score_features, "models", "version", needs_output=False
    )
    add_command("score-uploads", _run_score_uploads, "models")
    add_command(
        "score-requests",
        _run_score_requests,
        "models",
        "every",
        "files-per-batch",
        "forget-ids-after",
    )
    add_command(
        "monitor",
        _run_monitor,
        "metric",
        "every",
        "files-per-batch",
        "forget-ids-after",
    )
    add_command("watch-drift", _run_watch_drift, "history", "every", "files-per-batch")
    add_command("query", _run_query, "name", "quick", "override", needs_output=False)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if the release is blocked or the model is missing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardsift").setLevel(logging.INFO)
    try:
        args.run(get_session(), args)
    except (train.ReleaseBlocked, FileNotFoundError) as exc:
        logger.error("%s", exc)
        return 1
    return 0
