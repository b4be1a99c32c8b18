"""A small Parquet table with exactly-once upserts from micro-batches.

Each batch adds a folder of changed rows, and reads return the latest row per key. Periodically a
batch compacts earlier folders into a snapshot, which bounds how many a read opens. If a key is a
timestamp, a snapshot covers only the batches since the previous one, and each folder records its
time range, so that reads of recent rows can skip older folders.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from cardsift.plans.staging import local_table
from cardsift.sources.folders import Folder

BATCHES_PER_SNAPSHOT = 50


class _Part(NamedTuple):
    """The latest rows from a range of batches, with their min and max time in epoch seconds."""

    folder: Folder
    batches: range
    times: Sequence[int]


class KeyedTable:
    """A single-writer table of monitoring results with one row per value of `keys`.

    The writer deletes its own folders `keep_replaced` batches after a snapshot replaces them, or
    never if that is None. Folders written before a restart are retained.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        keep_replaced: int | None = None,
    ) -> None:
        self._folder = folder
        self._schema = schema
        self._keys = keys
        self._keep_replaced = keep_replaced
        self._own = set()
        timestamp_keys = (
            key for key in keys if isinstance(schema[key].dataType, TimestampType)
        )
        self._time = next(map(F.unix_seconds, timestamp_keys), None)
        self._parts = {
            batch_id: _read_part(part)
            for batch_id, part in folder.complete_parts("batch")
        }
        if not folder.complete_parts("layout"):
            with folder.new_part("layout", 0) as part:
                part.write_document(
                    "layout.json", {"schema": schema.toDDL(), "keys": list(keys)}
                )

    @classmethod
    def open(cls, folder: Folder) -> KeyedTable:
        """Open the current version of an existing table, for reading from another application."""
        layouts = folder.complete_parts("layout")
        if not layouts:
            raise FileNotFoundError(f"{folder.path} holds no table")
        layout = layouts[0][1].read_document("layout.json")
        return cls(folder, StructType.fromDDL(layout["schema"]), layout["keys"])

    def has_batch(self, batch_id: int) -> bool:
        return batch_id in self._parts

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. Replaying a batch after a restart is idempotent."""
        if self.has_batch(batch_id):
            # The query commits its state only if the batch is computed.
            rows.write.format("noop").mode("append").save()
            return
        versions = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        first_id = batch_id
        live_parts = self._live(batch_id)
        to_compact = [
            part for part in live_parts if self._time is None or len(part.batches) == 1
        ]
        if len(to_compact) >= BATCHES_PER_SNAPSHOT:
            versions = self._newest(versions.union(self._rows(to_compact)))
            first_id = to_compact[-1].batches[0]
        with self._folder.new_part("batch", batch_id) as part:
            written_df, times = part.write_table("rows", versions), []
            if self._time is not None:
                time_bounds = F.array_compact(
                    F.array(F.min(self._time), F.max(self._time))
                )
                times = written_df.agg(time_bounds).first()[0]
            part.write_document(
                "part.json", {"batches": [first_id, batch_id + 1], "times": times}
            )
        self._parts[batch_id] = _read_part(part)
        self._own.add(batch_id)
        if self._keep_replaced is not None:
            self._remove_replaced(batch_id - self._keep_replaced)

    def read(self, as_of: float = math.inf, since: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally as of batch `as_of`.

        With `since`, return only the rows at or after that time, in epoch seconds.
        """
        parts = self._live(as_of)
        if since is None:
            return self._newest(self._rows(parts)).drop("batch_id")
        recent_df = self._rows(
            [part for part in parts if part.times and part.times[-1] >= since]
        )
        return self._newest(recent_df.filter(self._time >= since)).drop("batch_id")

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        rows = self._rows([self._parts[batch_id]])
        return rows.filter(F.col("batch_id") == batch_id).drop("batch_id")

    def known_time(
        self, as_of: float = math.inf, until: float = math.inf
    ) -> int | None:
        """Return the latest min or max time of any live part up to `until`, in epoch seconds.

        Uses only part metadata; no rows are read.
        """
        times = (time for part in self._live(as_of) for time in part.times)
        return max((time for time in times if time <= until), default=None)

    def _live(self, as_of: float) -> list[_Part]:
        """Return the parts not replaced by a snapshot as of the given batch, newest first."""
        live_parts = []
        for batch_id, part in sorted(self._parts.copy().items(), reverse=True):
            if batch_id <= as_of:
                live_parts.append(part)
                as_of = part.batches[0] - 1
        return live_parts

    def _remove_replaced(self, as_of: int) -> None:
        live_ids = {part.batches[-1] for part in self._live(as_of)}
        for batch_id in [
            batch_id for batch_id in self._own - live_ids if batch_id <= as_of
        ]:
            self._own.remove(batch_id)
            self._parts.pop(batch_id).folder.remove()

    def _rows(self, parts: Sequence[_Part]) -> DataFrame:
        spark = self._folder.spark
        schema = f"{self._schema.toNullable().toDDL()}, batch_id long"
        if not parts:
            return local_table(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *[(part.folder / "rows").path for part in parts]
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct("*"), "batch_id").alias("row")
        return versions.groupBy(*self._keys).agg(latest_row).select("row.*")


def _read_part(folder: Folder) -> _Part:
    metadata = folder.read_document("part.json")
    return _Part(folder, range(*metadata["batches"]), metadata["times"])
