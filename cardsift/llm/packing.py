"""Pack documents into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups, and each group is packed with best-fit decreasing. Nearly
full bins are finalized. Underfull bins from every `fan_in` groups are repacked as items at the next
level, until one group remains. Packing uses only lengths; token ids stay in scratch storage.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.llm.rows import measure_and_join
from cardsift.llm.storage import materialize_compressed
from cardsift.llm.tokenization import ID_BYTES
from cardsift.sources.folders import materialize

GROUP_SIZE = 2**15
FAN_IN = 16
FULL_BIN_RATIO = 0.999

_PLACEMENT_SCHEMA = "group long, item long, bin long, offset long, open_length long"


def split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split the (doc_id, ids) output of `tokenize` into (doc_id, piece, start, length, ids) rows.

    Only documents longer than `capacity` tokens are split, into full pieces plus any remainder.
    Null document ids and duplicate rows get no special handling. Rows without tokens are dropped.
    """
    n_bytes = capacity * ID_BYTES
    # Bind the binary column to a variable, since Spark would otherwise copy it on every read.
    split_expr = f"transform(sequence(1, length(whole), {n_bytes}), at -> substring(whole, at, {n_bytes}))"
    pieces_expr = sql.let("whole", "ids", split_expr)
    return (
        tokens.selectExpr(
            "doc_id",
            f"posexplode(if(length(ids) > 0, {pieces_expr}, null)) as (piece, ids)",
        )
        .withColumn("start", F.col("piece").cast("long") * capacity)
        .selectExpr(
            "doc_id", "piece", "start", f"length(ids) div {ID_BYTES} as length", "ids"
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, group_size: int = GROUP_SIZE, fan_in: int = FAN_IN
) -> DataFrame:
    """Pack rows by `length`, adding or overwriting the `sequence_id` and `offset` columns.

    Each sequence holds at most `capacity` tokens, contiguous from offset 0. Every row is assigned,
    including duplicates. Equal lengths are packed in storage order, and a null length counts as 0.
    No task processes more than about `group_size` items.

    Raises ValueError if any length is negative or exceeds `capacity`.
    """
    if not 2 <= fan_in <= group_size:
        raise ValueError("fan_in must lie between 2 and group_size")
    indexed = materialize_compressed(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("item"),
            F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
            F.struct("*").alias("row"),
        )
    )
    is_invalid = ~F.col("length").between(0, capacity)
    n_items, n_invalid = indexed.agg(F.count("*"), F.count_if(is_invalid)).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have a length from 0 to {capacity}"
        )

    pack_level = partial(_pack_level, capacity=capacity, n_open=group_size // fan_in)
    n_groups = max(1, -(-n_items // group_size))
    group_id = F.pmod(F.xxhash64("item"), F.lit(n_groups)).alias("group")
    leaves = level = pack_level(indexed.select(group_id, "item", "length"))
    bin_moves = leaves.selectExpr("bin", "bin as target", "offset as shift").limit(0)
    while n_groups > 1:
        n_groups = -(-n_groups // fan_in)
        underfull_bins = level.filter("open_length is not null").selectExpr(
            f"group div {fan_in} as group", "bin as item", "open_length as length"
        )
        level = pack_level(underfull_bins)
        bin_moves = _compose_bin_moves(bin_moves, level.filter("item != bin"))

    placements = measure_and_join(leaves, bin_moves, ["bin"], "left").selectExpr(
        "item",
        "coalesce(target, bin) as sequence_id",
        "offset + coalesce(shift, 0) as offset",
    )
    return indexed.join(placements, "item").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build (sequence_id, doc_ids, offsets, ids) training rows from packed pieces with `ids`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "members.doc_id as doc_ids",
            "members.offset as offsets",
            "aggregate(members.ids, X'', (joined, ids) -> concat(joined, ids)) as ids",
        )
    )


def pack_best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in. Ties go to the oldest bin.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bins_by_free_space: list[tuple[int, int]] = []
    bin_ids, offsets = [], []
    for item_idx, length in enumerate(lengths):
        best_idx = bisect_left(bins_by_free_space, (length, 0))
        free_space, bin_id = (
            bins_by_free_space.pop(best_idx)
            if best_idx < len(bins_by_free_space)
            else (capacity, item_idx)
        )
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        insort(bins_by_free_space, (free_space - length, bin_id))
    return np.array(bin_ids), np.array(offsets)


def _pack_level(items: DataFrame, capacity: int, n_open: int) -> DataFrame:
    """Pack each group at one level of the hierarchy with best-fit decreasing.

    A bin takes the id of its first item, whose row has an `open_length` if the bin stays open.
    Best fit leaves at most one bin half empty, so a group's `n_open` emptiest bins provide all the
    free space the next level can use. Other bins are finalized even if they are not nearly full.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bin_ids, offsets = pack_best_fit(lengths.tolist(), capacity)
        bin_loads = np.bincount(bin_ids, lengths, len(item_ids)).astype(np.int64)
        bins = np.unique(bin_ids)
        emptiest_bins = bins[np.argsort(bin_loads[bins], kind="stable")[:n_open]]
        is_final = np.ones(len(item_ids), bool)
        is_final[emptiest_bins] = bin_loads[emptiest_bins] >= FULL_BIN_RATIO * capacity
        columns = {
            "group": group["group"],
            "item": item_ids,
            "bin": item_ids[bin_ids],
            "offset": offsets,
        }
        return pa.table(columns | {"open_length": pa.array(bin_loads, mask=is_final)})

    return materialize(
        items.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )


def _compose_bin_moves(bin_moves: DataFrame, merged_bins: DataFrame) -> DataFrame:
    """Apply one level of merges to the (bin, target, shift) mapping, accumulating offset shifts."""
    next_moves = merged_bins.selectExpr(
        "item as target", "bin as next_target", "offset as next_shift"
    )
    updated_moves = bin_moves.join(next_moves, "target", "left").selectExpr(
        "bin",
        "coalesce(next_target, target) as target",
        "shift + coalesce(next_shift, 0) as shift",
    )
    return updated_moves.union(next_moves)
