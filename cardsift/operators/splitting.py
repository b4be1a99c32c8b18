"""Random train/validation/test splits and cross-validation folds with exact sizes.

`randomSplit` and `sampleBy` only approximate their fractions. Here each class is ordered by hash
and split at exact ranks. Finding the boundaries reads two columns and applying them is a
projection, so no rows are shuffled and a dominant class does not become a hot key.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import draws
from cardsift.operators.validation import is_labelled
from cardsift.plans.order_statistics import OrderStatistics
from cardsift.schema import FOLD, ID, LABEL, SPLIT
from cardsift.settings import DEFAULT_SEED, SplitSettings

SPLIT_ORDER = ("test", "val", "train")

ClassSizes = Mapping[int, int]
SplitSizes = dict[int, list[int]]


def _apportion(quota: int, sizes: ClassSizes) -> dict[int, int]:
    """Allocate `quota` by class size using the largest remainder method. Ties favour lower labels."""
    total = max(sum(sizes.values()), 1)
    allocations = {label: quota * size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(quota * sizes[label] % total), label)
    )
    for label in labels_by_remainder[: quota - sum(allocations.values())]:
        allocations[label] += 1
    return allocations


def split_sizes(
    sizes: ClassSizes, settings: SplitSettings = SplitSettings()
) -> SplitSizes:
    """Return each class's row count per split, in `SPLIT_ORDER`. Both holdout totals round up."""
    test_share = Fraction(str(settings.test_share))
    val_share = Fraction(str(settings.val_share))
    test_sizes = _apportion(math.ceil(sum(sizes.values()) * test_share), sizes)
    remaining = {label: size - test_sizes[label] for label, size in sizes.items()}
    val_sizes = _apportion(
        math.ceil(sum(remaining.values()) * val_share / (1 - test_share)), remaining
    )
    return {
        label: [
            test_sizes[label],
            val_sizes[label],
            remaining[label] - val_sizes[label],
        ]
        for label in sizes
    }


def fold_sizes(sizes: ClassSizes, n_folds: int) -> SplitSizes:
    """Return each class's row count per fold, as if rows were assigned round-robin in class order."""
    sizes_by_class, offset = {}, 0
    for label in sorted(sizes):
        base_size, remainder = divmod(sizes[label], n_folds)
        sizes_by_class[label] = [
            base_size + ((fold - offset) % n_folds < remainder)
            for fold in range(n_folds)
        ]
        offset += remainder
    return sizes_by_class


def _assign_split(
    df: DataFrame,
    stratum: Column,
    sort_key: Column,
    names: Sequence,
    size_fn: Callable[[ClassSizes], SplitSizes],
) -> Column:
    """Return each row's split name, dividing each stratum in `sort_key` order as sized by `size_fn`."""
    order_stats = OrderStatistics(
        df.select(stratum.cast("int").alias("position"), sort_key.alias("value"))
    )
    boundary_ranks = {
        label: {
            name: end - 1 for name, end in zip(names, accumulate(sizes[:-1])) if end
        }
        for label, sizes in size_fn(order_stats.sizes).items()
    }
    boundary_keys = order_stats.values_at(
        {label: ranks.values() for label, ranks in boundary_ranks.items()}
    )
    cases = [
        F.when((stratum == label) & (sort_key <= boundary_keys[label, rank]), name)
        for label, ranks in boundary_ranks.items()
        for name, rank in ranks.items()
    ]
    return F.coalesce(*cases, F.lit(names[-1]))


def assign_splits(
    df: DataFrame,
    settings: SplitSettings = SplitSettings(),
    seed: int = DEFAULT_SEED,
    id_column: str = ID,
) -> DataFrame:
    """Return the labelled rows with a `split_name` of 'train', 'val' or 'test'."""
    labelled_df = df.filter(is_labelled())
    stratum = F.col(LABEL) if settings.stratify else F.lit(0)
    sort_key = draws.shuffle_key("split", seed, id_column)
    size_fn = partial(split_sizes, settings=settings)
    return labelled_df.withColumn(
        SPLIT, _assign_split(labelled_df, stratum, sort_key, SPLIT_ORDER, size_fn)
    )


def assign_folds(
    df: DataFrame, n_folds: int = 5, seed: int = DEFAULT_SEED, id_column: str = ID
) -> DataFrame:
    """Return the labelled rows with a 1-based `fold_no`.

    Fold sizes differ by at most 1, both overall and within each class.
    """
    labelled_df = df.filter(is_labelled())
    sort_key = draws.shuffle_key("fold", seed, id_column)
    fold_numbers = range(1, n_folds + 1)
    size_fn = partial(fold_sizes, n_folds=n_folds)
    return labelled_df.withColumn(
        FOLD, _assign_split(labelled_df, F.col(LABEL), sort_key, fold_numbers, size_fn)
    )


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(F.col(SPLIT).isin(*splits))
