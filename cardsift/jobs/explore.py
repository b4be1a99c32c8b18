"""Profile a labelled table to produce the data for exploratory analysis charts."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from cardsift.operators import profiling
from cardsift.operators.column_profile import ALL_ROWS, CLASSES, ColumnProfile
from cardsift.operators.correlation import correlation_matrix
from cardsift.operators.distributions import amount_distribution
from cardsift.operators.validation import validation_report
from cardsift.plans.concurrency import map_concurrently, run_concurrently
from cardsift.schema import ID, INPUTS, LABEL
from cardsift.sources.folders import Folder, new_run


def explore(df: DataFrame, output_dir: str | None, id_column: str = ID) -> DataFrame:
    """Publish the full data profile and return its overview table."""
    with new_run(df.sparkSession, output_dir) as run:
        write_profile(df, run, id_column)
    return run.read_table("overview")


def write_profile(
    df: DataFrame, folder: Folder, id_column: str = ID, raw: bool = True
) -> None:
    """Write one Parquet table per report.

    Duplicate counts, distinct counts and validation rules check source data quality, so they only
    run when `raw` is true. Otherwise, `df` must already be deduplicated.
    """
    columns = profiling.data_columns(df, id_column)
    report_builders = {
        "overview": lambda: profiling.overview(df, id_column, is_distinct=not raw),
        "correlation_matrix": lambda: correlation_matrix(df, INPUTS),
        "hourly_profile": lambda: profiling.hourly_profile(df),
        "amount_distribution": lambda: amount_distribution(df),
        "missing_profile": lambda: profiling.missing_profile(df, columns),
        "class_distribution": lambda: profiling.class_distribution(df),
    }
    if raw:
        report_builders["distinct_counts"] = lambda: profiling.distinct_counts(
            df, columns
        )
        report_builders["validation_report"] = lambda: validation_report(df, id_column)
    run_concurrently(
        folder.spark,
        lambda: _write_input_profiles(df, folder),
        lambda: _write_reports(report_builders, folder),
    )


def _write_input_profiles(df: DataFrame, folder: Folder) -> None:
    """Write the input column reports, overall and by class, from shared summaries and quartiles."""
    input_profile = ColumnProfile(df, INPUTS, (ALL_ROWS, *CLASSES))
    _, label_stats_df = run_concurrently(
        folder.spark, input_profile.measure, ColumnProfile(df, [LABEL]).describe
    )
    report_builders = {
        "histograms": input_profile.histograms,
        "box_stats": input_profile.box_stats,
        "column_statistics": lambda: input_profile.describe().union(label_stats_df),
        "shape_moments": input_profile.shape_moments,
        "label_correlations": input_profile.label_correlations,
    }
    _write_reports(report_builders, folder)


def _write_reports(
    report_builders: Mapping[str, Callable[[], DataFrame]], folder: Folder
) -> None:
    """Build and write reports concurrently. Each has a fixed size, so coalesce it to one file."""

    def write_report(name: str) -> None:
        folder.write_table(name, report_builders[name]().coalesce(1))

    map_concurrently(folder.spark, write_report, report_builders)
