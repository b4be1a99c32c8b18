"""Batch and streaming readers for Parquet tables stored as `<name>.parquet` in a folder."""

from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession

from cardsift.schema import ID, INPUTS
from cardsift.sources.folders import Folder

STREAM_SCHEMAS = {
    "new_txns": (
        f"{ID} long, {', '.join(f'{name} double' for name in INPUTS)}, "
        "merchant_id long, channel string, card_type string"
    ),
    "score_requests": "request_id long, received_at timestamp, endpoint string, body string",
    "request_log": (
        "request_id long, ts timestamp, logged_at timestamp, pod string, endpoint string, "
        "status_code int, latency_s double, n_scored int, n_flagged int, model_version string"
    ),
}

_ROW_GROUP_BYTES = 128 * 2**20


class TaskSize(IntEnum):
    """Target input bytes per task, by per-row processing cost."""

    LIGHT = 4 * 2**20
    HEAVY = 256 * 2**10


def read_table(
    spark: SparkSession, data_dir: str, name: str, task_size: TaskSize | None = None
) -> DataFrame:
    """Read a Parquet table, optionally repartitioning it for parallelism.

    Parquet splits only at row group boundaries, so a single small file runs on one core. If
    `task_size` is given, such a file is repartitioned by its first (id) column. Larger tables
    are not shuffled.
    """
    location = Folder(spark, str(data_dir)) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    file_size = location.file_bytes() if task_size else None
    if file_size is None:
        return df
    n_partitions = min(spark.sparkContext.defaultParallelism, file_size // task_size)
    should_repartition = n_partitions > 1 + 2 * (file_size // _ROW_GROUP_BYTES)
    return df.repartition(n_partitions, df.columns[0]) if should_repartition else df


def read_folder_stream(
    spark: SparkSession, path: str, schema_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder's Parquet files as they arrive, oldest first, using the named schema."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[schema_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table. Existing files form one micro-batch, so their order does not matter."""
    # The file source requires a directory or a glob; this glob matches a file or a directory.
    return read_folder_stream(spark, f"{data_dir}/{{{name}.parquet}}", name)
