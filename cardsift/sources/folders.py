"""Output folders on any Hadoop file system, with atomic publication of job outputs.

Jobs never overwrite data. Each run writes a new `run-<number>-<id>` folder under its output path
and writes a completion marker last. Readers use the latest complete run, so a rerun supersedes
earlier outputs atomically and an interrupted run is never visible. Concurrent runs do not
conflict, but their relative order is arbitrary.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsift.functions import sql
from cardsift.plans.concurrency import map_concurrently
from cardsift.plans.staging import shared_folder

logger = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"

# RFC 4180 with a header, preserving leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Folder:
    """A folder of tables, reports and small JSON documents."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def is_local(self) -> bool:
        fs, _ = self._locate()
        return fs.getUri().getScheme() == "file"

    def file_bytes(self) -> int | None:
        """Return the file size in bytes, or None if this path is a directory."""
        fs, path = self._locate()
        status = fs.getFileStatus(path)
        return status.getLen() if status.isFile() else None

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write Parquet and return the written table, so later steps do not recompute `df`."""
        df.write.partitionBy(*partition_by).parquet((self / name).path)
        written_df = self.read_table(name, df.schema)
        return (
            written_df.selectExpr(*map(sql.quote, df.columns))
            if partition_by
            else written_df
        )

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet((self / name).path)

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Write reports concurrently, inferring each format from the file extension."""

        def write_report(name: str) -> None:
            file_format = name.rpartition(".")[2]
            options = (
                CSV_OPTIONS if file_format == "csv" else {"ignoreNullFields": False}
            )
            reports[name].write.save((self / name).path, file_format, **options)

        map_concurrently(self.spark, write_report, reports)

    def write_document(self, name: str, content: Any) -> None:
        """Write settings or fitted statistics as one JSON file, which must not exist yet."""
        fs, path = (self / name)._locate()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()

    def read_document(self, name: str) -> Any:
        fs, path = (self / name)._locate()
        if not fs.exists(path):
            raise FileNotFoundError(f"{self.path} has no {name}")
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def complete_parts(self, prefix: str) -> list[tuple[int, Folder]]:
        """Return (number, folder) for each complete subfolder with `prefix`, oldest first."""
        fs, pattern = (self / f"{prefix}-*" / COMPLETE_MARKER)._locate()
        names = [
            status.getPath().getParent().getName() for status in fs.globStatus(pattern)
        ]
        numbered_names = sorted((int(name.split("-")[1]), name) for name in names)
        return [(number, self / name) for number, name in numbered_names]

    @contextmanager
    def new_part(self, prefix: str, number: int) -> Iterator[Folder]:
        """Yield a new subfolder, marking it complete on success and deleting it on failure."""
        subfolder = self / f"{prefix}-{number:06d}-{uuid.uuid4().hex[:12]}"
        fs, path = subfolder._locate()
        fs.mkdirs(path)
        try:
            yield subfolder
        except BaseException:
            subfolder.remove()
            raise
        subfolder.write_document(COMPLETE_MARKER, {prefix: number})

    def remove(self) -> None:
        """Recursively delete a folder that this application created with `new_part`."""
        fs, path = self._locate()
        fs.delete(path, True)

    def _locate(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a temporary folder on the cluster's shared storage, deleted on application exit."""
    folder = Folder(spark, shared_folder(spark)) / f"cardsift-{uuid.uuid4().hex}"
    fs, path = folder._locate()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a wide table to temporary Parquet. Unlike a checkpoint, this allows column pruning."""
    return create_scratch_folder(df.sparkSession).write_table("rows", df)


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return the folder at `output`, or a new scratch folder if it is None."""
    return (
        create_scratch_folder(spark) if output is None else Folder(spark, str(output))
    )


@contextmanager
def new_run(spark: SparkSession, output: str | None) -> Iterator[Folder]:
    """Yield the output folder for a new run, and publish it when the block succeeds."""
    root = resolve_output_folder(spark, output)
    last_number = max((number for number, _ in root.complete_parts("run")), default=0)
    with root.new_part("run", last_number + 1) as run:
        yield run
    logger.info("Published %s", run.path)


def get_latest_run(spark: SparkSession, output: str) -> Folder:
    """Return the output folder of the latest complete run."""
    runs = Folder(spark, str(output)).complete_parts("run")
    if not runs:
        raise FileNotFoundError(f"{output} holds no complete run")
    return runs[-1][1]
