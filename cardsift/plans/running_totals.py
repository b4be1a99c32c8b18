"""Distributed running totals that avoid sorting a whole group in a single task."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.plans.staging import checkpointed


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
    native: bool = False,
) -> DataFrame:
    """Add an inclusive cumulative sum for each `totals` entry (output name: integer column).

    A plain window would process each `keys` group in a single task. Instead, rows are range
    partitioned in one shuffle, summed in one pass per partition, and offset by the group's totals
    from preceding partitions. `order_by` must be unique within a group. Nulls count as 0.

    If `native` is set, a window function sums each partition, which avoids Python workers at the
    cost of a second shuffle.
    """
    addends = {
        name: F.nvl(F.col(column), F.lit(0)).cast("long")
        for name, column in totals.items()
    }
    rows = df.repartitionByRange(*keys, *order_by)
    if not native:
        rows = rows.sortWithinPartitions(*keys, *order_by).withColumns(addends)
        rows = rows.mapInArrow(
            partial(_cumsum_batches, keys=list(keys), names=list(totals)), rows.schema
        )
    partition_cols = {
        "_group": F.struct(*keys) if keys else F.lit(0),
        "_range": F.spark_partition_id(),
    }
    # Range boundaries are sampled, so checkpoint to give both branches the same partitioning.
    partitioned_df = checkpointed(rows.withColumns(partition_cols))

    offset_window = Window.partitionBy("_group").orderBy("_range")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_totals = F.struct(
        *[F.sum(name).over(offset_window).alias(name) for name in totals]
    )
    # Only a partition's first group can span preceding partitions, so each has at most one offset row.
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(*[F.sum(addend).alias(name) for name, addend in addends.items()])
        .select(
            *partition_cols,
            F.when(F.count("*").over(offset_window) > 0, preceding_totals).alias(
                "_before"
            )
        )
        .filter("_before is not null")
    )
    local_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = {
        name: F.sum(addends[name]).over(local_window) if native else F.col(name)
        for name in totals
    }
    global_sums = {
        name: local_sums[name] + F.nvl(F.col("_before")[name], F.lit(0))
        for name in totals
    }
    joined_df = partitioned_df.join(
        F.broadcast(offsets_df), list(partition_cols), "left"
    )
    return joined_df.withColumns(global_sums).drop(*partition_cols, "_before")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. `order_by` must be unique."""
    return running_totals(
        df.withColumn("_one", F.lit(1)), [], order_by, {output_column: "_one"}
    ).drop("_one")


def _cumsum_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Replace the `names` columns with their cumulative sums, resetting when `keys` change.

    The last row of the previous batch is prepended to carry the sums across batch boundaries.
    """
    carryover = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*carryover, batch])
        group_starts = _group_start_indices(table, keys)
        for name in names:
            values = table[name].to_numpy()
            sums = values.cumsum()
            field_index = table.schema.get_field_index(name)
            table = table.set_column(
                field_index,
                table.field(field_index),
                pa.array(sums - (sums - values)[group_starts]),
            )
        yield from table.slice(len(carryover)).to_batches()
        carryover = table.slice(len(table) - 1).to_batches()


def _group_start_indices(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each row's group in a table sorted by `keys`."""
    is_group_start = np.zeros(len(table), bool)
    for key in keys:
        codes = (
            table[key]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices
        )
        is_group_start[1:] |= np.diff(codes) != 0
    return np.maximum.accumulate(np.arange(len(table)) * is_group_start)
