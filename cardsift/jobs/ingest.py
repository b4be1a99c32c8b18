"""Load labelled CSV exports into a typed snapshot and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.schema import ID, LABEL
from cardsift.sources.exports import EXPORT_FIELDS, parse_export_lines
from cardsift.sources.folders import Folder, get_latest_run, new_run
from cardsift.sources.lines import read_lines


def write_snapshot(lines_df: DataFrame, run: Folder) -> DataFrame:
    """Parse and write the lines in one pass, and return all written rows.

    The `raw/destination=snapshot` partition holds the ok and incomplete rows.
    `raw/destination=quarantine` holds the malformed ones with their file, line number and text.
    """
    is_malformed = F.col("status") == "malformed"
    routed_df = parse_export_lines(lines_df).withColumns(
        {
            "line_text": F.when(is_malformed, F.col("line_text")),
            "destination": F.when(is_malformed, "quarantine").otherwise("snapshot"),
        }
    )
    return run.write_table("raw", routed_df, partition_by=["destination"]).drop(
        "destination"
    )


def ingest_lines(lines_df: DataFrame, output_dir: str | None) -> DataFrame:
    """Publish a snapshot from numbered CSV lines."""
    with new_run(lines_df.sparkSession, output_dir) as run:
        return write_snapshot(lines_df, run)


def ingest_folder(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Publish a snapshot from a folder of CSV files with headers."""
    return ingest_lines(read_lines(spark, csv_dir), output_dir)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read transactions from a Parquet table or the latest snapshot in a job's output folder."""
    if not Folder(spark, str(path)).complete_parts("run"):
        return spark.read.parquet(str(path))
    return read_snapshot(get_latest_run(spark, path))


def read_snapshot(run: Folder) -> DataFrame:
    """Read the rows that `write_snapshot` did not quarantine, using line IDs as transaction IDs."""
    fields_ddl = ", ".join(
        f"{name} {'int' if name == LABEL else 'double'}" for name in EXPORT_FIELDS
    )
    raw_df = run.read_table("raw", f"line_id long, {fields_ddl}, destination string")
    snapshot_df = raw_df.filter("destination = 'snapshot'")
    return snapshot_df.select(F.col("line_id").alias(ID), *EXPORT_FIELDS)
