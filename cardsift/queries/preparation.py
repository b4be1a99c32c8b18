"""End-to-end data preparation from raw CSV lines or the typed history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.jobs.dashboard import export_prepared_run
from cardsift.jobs.prepare import prepare_lines, prepare_table
from cardsift.queries.shared import (
    RFE_SETTINGS,
    history,
    select_with_numbered_flags,
    table,
)
from cardsift.settings import Settings
from cardsift.sources.folders import resolve_output_folder
from cardsift.sources.tables import TaskSize


def prepare_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prepare CSV exports and return each labelled line's split, outcome and features (if kept)."""
    lines_df = table(spark, data_dir, "export_lines", TaskSize.HEAVY)
    result = prepare_lines(lines_df, Settings(), output)
    keys = [*result.prepared.keys, "outcome"]
    features = result.prepared.features
    outcomes_df = select_with_numbered_flags(
        result.outcomes(), keys, features.flags, features.names
    )
    return outcomes_df.withColumn(
        "outlier_columns", F.expr("if(outcome = 'kept', outlier_columns, null)")
    )


def prepare_selected_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prepare the history with its top 20 features and return selection results for all 46."""
    result = prepare_table(
        history(spark, data_dir, TaskSize.LIGHT), RFE_SETTINGS, output
    )
    return result.selection.table(spark)


def prepare_and_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prepare the CSV exports and publish the dashboard report for the same run."""
    root = resolve_output_folder(spark, output)
    prepared_path = (root / "prepared").path
    dashboard_path = (root / "dashboard").path
    prepare_lines(
        table(spark, data_dir, "export_lines", TaskSize.HEAVY),
        Settings(),
        prepared_path,
    )
    return export_prepared_run(spark, prepared_path, dashboard_path, RFE_SETTINGS)
