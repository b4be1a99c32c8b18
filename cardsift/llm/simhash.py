"""Near-duplicate detection using SimHash fingerprints and Golay-code bucket keys.

Each fingerprint is split into three segments. A Hamming distance of up to three leaves two cases:

* One segment matches exactly and the next differs by at most two bits. The fingerprints share a key
  built from the matching segment and the index of a Golay codeword near the next segment.
* Every segment differs by one bit. Half of each segment matches, and those halves form a shared key.

This yields about 24 keys of 31 to 34 bits per distinct fingerprint, with no false negatives. The
self-join on these keys runs per bucket. It verifies the Hamming distance and keeps only a spanning
forest of the matches, so a duplicate group is never expanded into all of its pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm import golay
from cardsift.llm.batches import map_texts, slice_by_size
from cardsift.llm.components import UnionFind, connected_components, build_forest_edges
from cardsift.llm.rows import measure_and_join, with_row_key, row_key
from cardsift.sources.folders import materialize

HASH_SEED = 42
MAX_DISTANCE = 3
TILE_SIZE = 512

# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_BLOCK_SIZE = 2**15


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text as a long column.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, counting repeated shingles. A text shorter than
    `shingle_words` is treated as one shingle. Null texts and texts without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(compute_fingerprints, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the connected component. Null and empty texts have fingerprint 0 and are matched
    like any other text. Duplicate rows are preserved. Rows with a null id are grouped normally, but
    `component_id` is null only if every id in the group is null. Empty input gives an empty result.
    """
    hashed_df = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    representatives_df = _find_group_representatives(
        hashed_df, F.col("doc_id"), max_distance
    )
    return measure_and_join(
        hashed_df, representatives_df, ["fingerprint"], "left"
    ).select(
        "doc_id", "fingerprint", F.coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last and ties broken by text digest.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    hashed_df = materialize(
        docs.select(row_key(), fingerprint("text", shingle_words).alias("fingerprint"))
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    winner_counts_df = (
        measure_and_join(
            hashed_df,
            _find_group_representatives(hashed_df, sort_key, max_distance),
            ["fingerprint"],
        )
        .groupBy("key")
        .agg(F.count_if(F.col("key") == F.col("leader.key")).alias("n_winners"))
    )
    duplicate_keys_df = materialize(winner_counts_df.filter("n_winners != 1"))
    deduped_df = measure_and_join(
        with_row_key(docs), duplicate_keys_df, ["key"], "left"
    ).filter("n_winners is null")
    tied_keys_df = duplicate_keys_df.filter("n_winners > 1")
    if not tied_keys_df.isEmpty():
        deduped_df = deduped_df.union(
            measure_and_join(with_row_key(docs), tied_keys_df, ["key"]).dropDuplicates(
                ["key"]
            )
        )
    return deduped_df.select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges over distinct `fingerprint` values that preserve the match graph's components.

    To handle skew, buckets larger than `tile_size` are split into tiles, and each pair of tiles is
    compared in its own cell. Every candidate pair is checked without any task having to hold an
    oversized bucket.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The keys cover distances from 0 to {MAX_DISTANCE} bits")
    schema = "bucket long, fingerprint long"
    bucketed_df = fingerprints.select("fingerprint").mapInArrow(_assign_buckets, schema)
    tile_counts_df = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    tiled_df = measure_and_join(
        bucketed_df, tile_counts_df.filter("n_tiles > 1"), ["bucket"], "left"
    ).selectExpr(
        "bucket",
        "fingerprint",
        "pmod(xxhash64(fingerprint), n_tiles) as tile",
        "explode_outer(sequence(0, n_tiles - 1)) as partner",
    )
    cell_key = F.xxhash64(
        "bucket", F.least("tile", "partner"), F.greatest("tile", "partner")
    )
    cells_df = (
        tiled_df.filter("tile is null or tile != partner")
        .select(cell_key.alias("cell"), "fingerprint")
        .repartition("cell")
        .groupBy("cell")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    return build_forest_edges(
        cells_df, "cell", partial(_verify_candidates, max_distance=max_distance)
    )


def generate_bucket_keys(
    fingerprints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (indices into `fingerprints`, bucket keys) for each key family."""
    segments = [
        (fingerprints >> offset) & (2**width - 1) for offset, width in _SEGMENTS
    ]
    for exact_segment, fuzzy_segment in zip(segments, [*segments[1:], segments[0]]):
        row_indices, codeword_indices = golay.find_nearby_codeword_indices(
            fuzzy_segment
        )
        yield row_indices, exact_segment[
            row_indices
        ] << golay.INDEX_BITS | codeword_indices
    for first, second, third in product(
        *[np.divmod(segment, 2**11) for segment in segments]
    ):
        yield np.arange(len(fingerprints)), first << 22 | second << 11 | third


def _find_group_representatives(
    df: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return (fingerprint, leader) for multi-row groups; `leader` is the group's minimum `sort_key`."""
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("own"), F.count("*").alias("n")
        )
    )
    roots_df = connected_components(find_spanning_edges(distinct_df, max_distance))
    roots_df = roots_df.union(roots_df.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    members_df = materialize(
        distinct_df.join(roots_df, "fingerprint", "left").filter(
            "n > 1 or root is not null"
        )
    )
    members_df = members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives_df = members_df.groupBy("root").agg(F.min("own").alias("leader"))
    return measure_and_join(members_df, representatives_df, ["root"]).select(
        "fingerprint", "leader"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for block_start in range(0, n_shingles, _BLOCK_SIZE):
        block = np.fromiter(hashes, "<u8", min(_BLOCK_SIZE, n_shingles - block_start))
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for family, (row_indices, keys) in enumerate(
            generate_bucket_keys(fingerprints)
        ):
            buckets = family << 40 | keys
            yield pa.record_batch(
                {"bucket": buckets, "fingerprint": fingerprints[row_indices]}
            )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_sizes = batch["members"].value_lengths().to_numpy()
        for chunk in slice_by_size(cell_sizes, _BLOCK_SIZE):
            members = batch["members"][chunk].flatten().to_numpy()
            cell_ends = np.repeat(np.cumsum(cell_sizes[chunk]), cell_sizes[chunk])
            forest = UnionFind(members)
            left = np.arange(len(members))
            for offset in range(1, cell_sizes[chunk].max()):
                left = left[left + offset < cell_ends[left]]
                distances = np.bitwise_count(
                    (members[left] ^ members[left + offset]).view(np.uint64)
                )
                matches = left[distances <= max_distance]
                forest.link(matches, matches + offset)
            yield forest.edges()
