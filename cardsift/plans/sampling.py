"""Exact-size uniform sampling that is independent of the file layout."""

import math

from pyspark.sql import DataFrame

from cardsift.functions import draws


def draw_sample(
    df: DataFrame,
    n_rows: int,
    sample_size: int,
    purpose: str,
    seed: int,
    id_column: str,
) -> DataFrame:
    """Return the first `sample_size` of `n_rows` rows, ordered by `draws.random_uniform`.

    A plain top-k would send `sample_size` rows from every partition to a single task, so the
    candidates are pre-filtered with a safety margin of ten standard deviations.
    """
    random_key = draws.random_uniform(purpose, seed, id_column)
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 100) / max(n_rows, 1)
    return (
        df.filter(random_key < fraction)
        .orderBy(random_key, id_column)
        .limit(sample_size)
    )
