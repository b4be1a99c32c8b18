"""Checkpointing and caching of intermediate results, resilient to executor loss."""

import tempfile
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cardsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that plans can reuse it without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class SharedCache:
    """Reference-counted cache of `df`, held from the first read until all `n_readers` finish.

    Disk-only storage leaves executor memory free for the readers, and Spark recomputes any lost
    blocks. Caching is skipped if there is only one reader.
    """

    def __init__(self, df: DataFrame, n_readers: int) -> None:
        self._df = df
        self._unfinished = n_readers
        self._lock = threading.Lock()

    @contextmanager
    def reading(self) -> Iterator[None]:
        try:
            with self._lock:
                if self._unfinished > 1 and not self._df.is_cached:
                    # Cache eagerly, or each reader would compute the blocks on a different executor.
                    self._df.persist(StorageLevel.DISK_ONLY).count()
            yield
        finally:
            with self._lock:
                self._unfinished -= 1
                if not self._unfinished:
                    self._df.unpersist()


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as fitted statistics.

    Converting via Arrow produces a local relation of known size that needs no Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table([list(c) for c in columns], schema.names), schema
    )
