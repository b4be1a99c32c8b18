"""Deterministic pseudo-random values derived only from a salt, a seed and a row's key.

Unlike a hash, `rand()` depends on partitioning, so it changes with the file layout and can change
when a task is retried. Distinct salts keep splits, folds and samples independent.
"""

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def shuffle_key(salt: str, seed: int, *keys: str) -> Column:
    """Return a pseudo-random 64-bit sort key. Distinct values of one integer key never collide."""
    digest = hashlib.sha256(f"{salt}:{seed}".encode()).digest()
    return F.xxhash64(F.lit(int.from_bytes(digest[:8], signed=True)), *keys)


def random_uniform(salt: str, seed: int, *keys: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(shuffle_key(salt, seed, *keys), 11) / float(2**53)


def random_int(limit: int, salt: str, seed: int, *keys: str) -> Column:
    """Return a uniformly distributed integer in [0, limit)."""
    return F.pmod(shuffle_key(salt, seed, *keys), F.lit(limit))


def normal(salt: str, seed: int, *keys: str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(1.0 - random_uniform(f"{salt} radius", seed, *keys)))
    return radius * F.cos(2 * math.pi * random_uniform(f"{salt} angle", seed, *keys))
