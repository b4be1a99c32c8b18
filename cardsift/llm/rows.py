"""Helpers for joining results back to their source rows without unnecessarily shuffling text."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.plans.lookup import join_lookup
from cardsift.sources.folders import materialize

HASHED_ROW_BYTES = 96
# Size estimate for a lookup table that grows with the corpus and is not worth measuring.
UNBOUNDED = math.inf


def row_key() -> Column:
    """Build a join key from the document id and text hash, as a struct named `key`.

    It distinguishes texts that share an id and, unlike the id alone, matches when the id is null.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("digest")).alias("key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add `key` and nest all input columns in `row` to avoid collisions with temporary columns."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def measure_and_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    payload_bytes: Column | int = 0,
) -> DataFrame:
    """Materialize `lookup`, estimate its size and join it using `broadcast_or_salted_join`.

    `payload_bytes` is the size of a lookup row's strings and arrays.
    """
    lookup = materialize(lookup)
    lookup_bytes = lookup.agg(F.sum(F.lit(HASHED_ROW_BYTES) + payload_bytes)).first()[0]
    return broadcast_or_salted_join(df, lookup, keys, lookup_bytes or 0, how)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_bytes: float,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup`, broadcasting a small lookup and otherwise salting hot keys in `df`.

    Using the partition id as the salt spreads out identical rows too and avoids hashing text.
    Hot `row_key` values are detected by document id alone, which avoids reading the text column.
    """
    hot_key_cols = ["key.doc_id" if name == "key" else name for name in keys]
    return join_lookup(
        df, lookup, keys, lookup_bytes, how, hot_key_cols, F.spark_partition_id()
    )


def resolve_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Deduplicate labels to one (doc_id, label) row per document.

    Null ids and labels other than 0 or 1 are ignored. Conflicting labels resolve to 1.
    """
    label = F.col(label_column).cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))
