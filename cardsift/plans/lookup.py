"""Broadcast and salted joins for lookup tables that may be small or grow with the data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 * 2**20
HOT_KEY_FRACTION = 0.001


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int,
    how: str = "inner",
    skew_keys: Sequence[str] = (),
    salt_by: Column | None = None,
    expected_share: str | None = None,
) -> DataFrame:
    """Join `rows` to `lookup` (inner or left), handling skewed join keys.

    `lookup_bytes` is the measured size of `lookup`. A small lookup is broadcast. Otherwise, keys
    (including null) that account for more than `HOT_KEY_FRACTION` of the rows are salted in
    proportion to their frequency, and only their lookup rows are replicated. `skew_keys` is a
    subset of the join keys that is cheaper to count. `salt_by` is an integer expression that varies
    between the rows of a hot key, and defaults to a hash of all columns.

    A stream cannot be counted, so it is salted only if `expected_share` names a column of `lookup`
    with each key's expected fraction of the rows. Keys that become hot unexpectedly are not salted.
    """
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    if rows.isStreaming and expected_share is None:
        return rows.join(lookup, list(keys), how)

    key_hash = F.xxhash64(*(skew_keys or keys))
    if rows.isStreaming:
        n_salts = _expected_salt_counts(lookup, keys, key_hash, expected_share)
    else:
        n_salts = _salt_counts(rows, key_hash)
    salt_source = F.hash("*") if salt_by is None else salt_by
    salted = rows.withColumn("_salt", F.pmod(salt_source, n_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _salt_counts(rows: DataFrame, key_hash: Column) -> Column:
    """Return each key's salt count: one per `HOT_KEY_FRACTION` of the rows it accounts for.

    `freqItems` returns many false positives, so its results are verified with exact counts.
    """
    hashes = rows.select(key_hash.alias("digest"))
    candidates = hashes.stat.freqItems(["digest"], HOT_KEY_FRACTION).first()[0]
    is_candidate = (
        f"digest in ({', '.join(['null', *(f'{key}L' for key in candidates)])})"
    )
    counts = dict(
        hashes.groupBy(F.expr(f"if({is_candidate}, digest, null)")).count().collect()
    )
    rows_per_salt = HOT_KEY_FRACTION * sum(counts.values())
    hot_keys = [key for key in candidates if counts.get(key, 0) > rows_per_salt]
    return _lookup_salt_count(
        key_hash, {key: math.ceil(counts[key] / rows_per_salt) for key in hot_keys}
    )


def _expected_salt_counts(
    lookup: DataFrame, keys: Sequence[str], key_hash: Column, share_col: str
) -> Column:
    """Like `_salt_counts`, but based on expected row fractions that sum to 1.

    Null keys have no expected fraction, so they get the maximum number of salts.
    """
    max_salts = round(1 / HOT_KEY_FRACTION)
    hot_keys = lookup.filter(F.col(share_col) > HOT_KEY_FRACTION).select(
        key_hash, F.ceil(F.col(share_col) / HOT_KEY_FRACTION)
    )
    is_null = F.array_contains(F.array(*map(F.isnull, keys)), True)
    return F.when(is_null, max_salts).otherwise(
        _lookup_salt_count(key_hash, dict(hot_keys.take(max_salts)))
    )


def _lookup_salt_count(key_hash: Column, salt_counts: Mapping[int, int]) -> Column:
    """Look up the salt count for a key hash, defaulting to 1."""
    if not salt_counts:
        return F.lit(1)
    entries = (f"{key}L, {count}" for key, count in salt_counts.items())
    return F.coalesce(
        F.try_element_at(F.expr(f"map({', '.join(entries)})"), key_hash), F.lit(1)
    )
