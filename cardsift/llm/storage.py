"""Storage helpers for executor-side file access, model serialization and large scratch tables."""

from typing import Any

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from cardsift.sources.folders import Folder, create_scratch_folder


def to_absolute_uri(folder: Folder) -> str:
    """Return the folder's fully qualified URI, which resolves consistently on every node."""
    path = folder.spark._jvm.org.apache.hadoop.fs.Path(folder.path)
    fs = path.getFileSystem(folder.spark._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().toASCIIString()


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def to_json_dict(model: Any) -> dict[str, Any]:
    """Convert a dataclass of numbers and arrays to a JSON-serializable dict."""
    return {name: np.asarray(value).tolist() for name, value in vars(model).items()}


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize large rows to scratch storage as Zstandard Parquet with small row groups."""
    folder = create_scratch_folder(df.sparkSession)
    writer = df.write.option("compression", "zstd").option(
        "parquet.block.size", 16 * 2**20
    )
    writer.parquet((folder / "rows").path)
    return folder.read_table("rows", df.schema)
