"""Ingestion queries that parse CSV lines and JSON requests into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.ingest import ingest_lines
from cardsift.operators.coercion import infer_file_types
from cardsift.operators.validation import is_valid
from cardsift.queries.shared import distinct_requests, table
from cardsift.schema import INPUTS
from cardsift.sources import uploads
from cardsift.sources.requests import flatten_requests
from cardsift.sources.tables import TaskSize


def ingest_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the labelled exports into a typed snapshot and return each line's status and values."""
    lines_df = table(spark, data_dir, "export_lines", TaskSize.HEAVY)
    return ingest_lines(lines_df, output).drop("line_text")


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten parseable requests into one typed row per record, with a validity flag."""
    records_df = flatten_requests(distinct_requests(spark, data_dir)).filter(
        "item_no >= 0"
    )
    return records_df.select(
        "request_id", "item_no", is_valid().alias("valid"), *INPUTS
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type for each column of each uploaded file."""
    headers_df = uploads.read_headers(table(spark, data_dir, "upload_lines"))
    records_df = uploads.read_records(
        table(spark, data_dir, "upload_lines", TaskSize.HEAVY)
    )
    return infer_file_types(headers_df, records_df)
