"""Job settings with production defaults."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, is_dataclass, replace

DEFAULT_SEED = 42
DEFAULT_THRESHOLD = 0.5


def validate_choice(setting: str, value: str, *choices: str) -> None:
    """Raise a ValueError naming the setting if `value` is not one of `choices`."""
    if value not in choices:
        raise ValueError(
            f"Unknown {setting} {value!r}; choose one of {', '.join(choices)}"
        )


@dataclass(frozen=True)
class SplitSettings:
    """Train/validation/test split settings. Shares are fractions of all labelled rows.

    With `clean_first`, rows are cleaned before splitting, so duplicates of training rows cannot
    leak into the holdout splits. Otherwise those splits keep duplicates, as live traffic would.
    """

    test_share: float = 0.15
    val_share: float = 0.15
    stratify: bool = True
    clean_first: bool = False

    def __post_init__(self) -> None:
        if (
            min(self.test_share, self.val_share) < 0
            or self.test_share + self.val_share >= 1
        ):
            raise ValueError(
                "Split shares must not be negative and must leave training rows"
            )


@dataclass(frozen=True)
class CleaningSettings:
    """Strategies for handling duplicates, missing values and outliers.

    `exact_neighbours` applies to the 'knn' imputation strategy.
    """

    duplicates: str = "keep_first"
    missing: str = "drop"
    outliers: str = "flag"
    fence_method: str = "zscore"
    zscore_limit: float = 3.0
    exact_neighbours: bool = True

    def __post_init__(self) -> None:
        validate_choice(
            "duplicate strategy", self.duplicates, "drop", "keep_first", "keep_last"
        )
        validate_choice(
            "missing strategy", self.missing, "drop", "mean", "median", "mode", "knn"
        )
        validate_choice(
            "outlier strategy", self.outliers, "flag", "clip", "remove", "none"
        )
        validate_choice("fence method", self.fence_method, "zscore", "iqr")


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering settings. The options that are off by default suit linear models."""

    time: bool = True
    amount: bool = True
    interactions: bool = False
    categories: Sequence[str] = ()
    power_transform: bool = False
    scaler: str = "standard"
    scale_columns: Sequence[str] = ("amount", "log_amount", "amount_zscore")
    drop_columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        validate_choice("scaler", self.scaler, "standard", "minmax", "robust")


@dataclass(frozen=True)
class SelectionSettings:
    """Feature selection settings.

    'filters' applies only the variance and correlation filters; 'none' disables selection.
    """

    method: str = "none"
    n_features: int = 20
    min_variance: float = 0.01
    max_correlation: float = 0.95

    def __post_init__(self) -> None:
        validate_choice(
            "selection method", self.method, "none", "filters", "rfe", "importance"
        )


@dataclass(frozen=True)
class BalanceSettings:
    """Class balancing settings. `ratio` is the target ratio of fraudulent to legitimate rows."""

    strategy: str = "smote"
    ratio: float = 1.0
    neighbours: int = 5
    exact_neighbours: bool = True

    def __post_init__(self) -> None:
        validate_choice("balancing strategy", self.strategy, "smote", "adasyn", "none")


@dataclass(frozen=True)
class BoostSettings:
    """Gradient-boosted tree hyperparameters.

    `min_leaf_weight` is a row count. Columns are sampled per node.
    """

    n_trees: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 1.0
    column_share: float = 1.0
    min_leaf_weight: int = 1
    min_gain: float = 0.0
    max_bins: int = 64
    class_weights: bool = True


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter search settings. `tree_divisor` scales down each trial's tree count."""

    enabled: bool = True
    n_trials: int = 50
    tree_divisor: int = 1
    prune: bool = True
    timeout_s: float | None = None


@dataclass(frozen=True)
class ReleaseSettings:
    """Model release settings. A `beta` below 1 favours precision in decision threshold tuning."""

    beta: float = 0.5
    min_precision: float = 0.3
    drift_warning: float = 0.2


@dataclass(frozen=True)
class StreamSettings:
    """Streaming trigger and retention settings.

    A stream triggers every `interval_s` seconds or, if None, processes available data and stops.
    Streams that count late requests keep every request id in their deduplication state, unless
    `forget_ids_after_s` bounds how late a duplicate can arrive. Files superseded by a snapshot
    are retained for `keep_replaced_batches` more batches, or indefinitely if that is None.
    """

    interval_s: int | None = None
    forget_ids_after_s: int | None = None
    keep_replaced_batches: int | None = 100

    def __post_init__(self) -> None:
        if self.keep_replaced_batches is not None and self.keep_replaced_batches < 1:
            raise ValueError(
                "A batch that is run again needs the files of the one before it"
            )


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for data preparation and training."""

    seed: int = DEFAULT_SEED
    n_folds: int = 5
    split: SplitSettings = SplitSettings()
    cleaning: CleaningSettings = CleaningSettings()
    features: FeatureSettings = FeatureSettings()
    selection: SelectionSettings = SelectionSettings()
    balance: BalanceSettings = BalanceSettings()
    boost: BoostSettings = BoostSettings()
    search: SearchSettings = SearchSettings()
    release: ReleaseSettings = ReleaseSettings()

    @classmethod
    def from_toml(cls, toml_text: str) -> Settings:
        """Override the defaults with a TOML document that has one table per settings group."""
        return cls().overridden(toml_text)

    def overridden(self, toml_text: str) -> Settings:
        """Return a copy of these settings with the TOML overrides applied."""
        overrides = {}
        for name, value in tomllib.loads(toml_text).items():
            group = getattr(self, name, None)
            overrides[name] = replace(group, **value) if is_dataclass(group) else value
        return replace(self, **overrides)
