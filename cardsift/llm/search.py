"""Exact top-k search over integer vectors, with a KD-tree for each shard.

Vectors are partitioned into shards and queries into blocks, both bounded in size regardless of data
skew. Each block searches the shards in waves that grow by a factor of `WAVE_GROWTH`. After each
wave, a query's current k-th best score becomes a lower bound that prunes later trees and limits
their output to a few rows per query. In high dimensions, bounding boxes prune little and the cost
approaches O(queries * vectors).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.llm.kdtree import (
    HIGHEST,
    INNER_PRODUCT,
    LOWEST,
    TopKResults,
    KDTree,
    Metric,
    cast_to_exact_dtype,
)
from cardsift.sources.folders import materialize

SHARD_SIZE = 2**14
BLOCK_SIZE = 2**13
WAVE_GROWTH = 8

_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return (vec_id, vector), quantizing each component x of `embedding` to floor(scale * x).

    Rows whose embedding is null or contains a null, NaN or infinite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x is not null and abs(double(x)) < double('inf'))"
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: Metric = INNER_PRODUCT,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top k vectors, or all if fewer exist.

    Both inputs have `vec_id` and an integer array `vector`. Ranks start at 1, ties go to the
    smaller id, and self-matches (same id) are excluded. Rows with a null id, vector or component
    are ignored, and shorter vectors are zero-padded. Duplicate candidates are ranked separately;
    queries are deduplicated by id, keeping the lexicographically smallest vector. Scores saturate
    at the limits of a long. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    queries, n_blocks = _dealt(queries, "block", block_size)
    vectors, n_shards = _dealt(_filter_valid_vectors(vectors), "shard", shard_size)
    queries = queries.withColumnRenamed("vec_id", "query_id")

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k = queries.selectExpr(
        "query_id", "0 as rank", "0L as vec_id", "0L as score"
    ).limit(0)
    start_step = 0
    while start_step < n_shards:
        end_step = min(n_shards, max(1, start_step * WAVE_GROWTH))
        # At step s a block searches shard (block + s) mod n_shards, which staggers the blocks.
        steps = F.explode(F.sequence(F.lit(start_step), F.lit(end_step - 1))).alias(
            "step"
        )
        lower_bounds = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id", "score as floor_score", "vec_id as floor_id"
        )
        wave_queries = (
            queries.join(lower_bounds, "query_id", "left")
            .select("*", steps)
            .withColumn("shard", F.expr(f"(block + step) % {n_shards}"))
        )
        replicate_expr = f"explode(sequence(0, {(n_blocks - 1) // n_shards})) as lap"
        wave_vectors = (
            vectors.select("*", steps)
            .selectExpr("*", replicate_expr)
            .withColumn(
                "block", F.expr(f"pmod(shard - step, {n_shards}) + lap * {n_shards}L")
            )
            .filter(F.col("block") < n_blocks)
        )
        cogrouped = wave_vectors.groupBy("shard", "block").cogroup(
            wave_queries.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(_make_cell_search(k, metric), _HIT_SCHEMA).union(
            top_k.drop("rank")
        )
        ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        top_k = materialize(ranked.filter(F.col("rank") <= k))
        start_step = end_step
    return top_k


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) as vec_id", "cast(vector as array<long>) as vector"
    )
    return typed.filter("vec_id is not null and forall(vector, x -> x is not null)")


def _dealt(df: DataFrame, bucket_col: str, bucket_size: int) -> tuple[DataFrame, int]:
    """Assign rows to buckets by hashing their position. Return the rows and the bucket count."""
    hashed = materialize(
        df.withColumn(bucket_col, F.xxhash64(F.monotonically_increasing_id()))
    )
    n_buckets = max(1, -(-hashed.count() // bucket_size))
    return (
        hashed.withColumn(bucket_col, F.pmod(bucket_col, F.lit(n_buckets))),
        n_buckets,
    )


def _make_cell_search(k: int, metric: Metric):
    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
            )
        columns = [table["vector"].combine_chunks() for table in (shard, block)]
        width = max(
            column.value_lengths().to_numpy().max(initial=1) for column in columns
        )
        points, queries = cast_to_exact_dtype(
            *map(partial(_pad_vectors, width=width), columns)
        )
        query_ids = block["query_id"].to_numpy()
        min_scores = block["floor_score"].fill_null(LOWEST).to_numpy()
        top_k = TopKResults(
            k, min_scores, block["floor_id"].fill_null(HIGHEST).to_numpy()
        )
        KDTree(shard["vec_id"].to_numpy(), points).search(
            query_ids, queries, top_k, metric
        )
        return pa.table(
            {
                "query_id": np.repeat(query_ids, top_k.is_found.sum(axis=1)),
                "vec_id": top_k.ids[top_k.is_found],
                "score": top_k.scores[top_k.is_found],
            }
        )

    return search_shard


def _pad_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix
