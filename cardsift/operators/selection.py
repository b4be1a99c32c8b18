"""Feature selection by variance, correlation and random forest importance.

Each selector reports one row per feature, numbered from 1 in input order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.operators.columns import select_by_name
from cardsift.operators.correlation import compute_pairwise_correlations
from cardsift.operators.deep_forest import deep_forest_importance
from cardsift.operators.information import mutual_information
from cardsift.operators.training import forest_importance, prepare_training_rows
from cardsift.plans.long_form import rank_columns
from cardsift.plans.moments import column_moments
from cardsift.plans.staging import local_table
from cardsift.schema import ID, LABEL
from cardsift.settings import DEFAULT_SEED, SelectionSettings

ELIMINATION_STEP = 5
ELIMINATION_FOREST = {"n_trees": 50, "max_depth": 5}
DEEP_FOREST = {"n_trees": 100, "max_depth": 30}

# Above this size, a deep forest has so many nodes that transferring them dominates MLlib's runtime.
MAX_MLLIB_DEEP_ROWS = 100_000

# A feature whose name contains one of these counts as engineered.
ENGINEERED_NAME_PATTERNS = (
    "log_",
    "amount_",
    "hour",
    "is_",
    "day_",
    "sqrt",
    "bin",
    "zscore",
    "sin",
    "cos",
)


class VarianceResult(NamedTuple):
    variance: float | None
    kept: bool


class CorrelationResult(NamedTuple):
    max_abs_correlation: float | None
    kept: bool
    first_partner: str | None


class EliminationResult(NamedTuple):
    selected: bool
    dropped_in_round: int | None
    importance: float | None


class ImportanceResult(NamedTuple):
    importance: float
    rank_no: int
    selected: bool


class FeatureOutcome(NamedTuple):
    outcome: str
    importance: float | None = None
    mi: float | None = None


def feature_table(
    spark: SparkSession, verdicts: Mapping[str, tuple], schema: str
) -> DataFrame:
    """Convert selector results to a DataFrame of feature_no, feature and the fields in `schema`."""
    rows = [
        (feature_no, name, *verdicts[name])
        for feature_no, name in enumerate(verdicts, start=1)
    ]
    return local_table(spark, rows, f"feature_no int, feature string, {schema}")


def by_variance(
    df: DataFrame, features: Sequence[str], threshold: float
) -> dict[str, VarianceResult]:
    """Select the features whose population variance exceeds `threshold`."""
    return {
        name: VarianceResult(
            moments.variance, moments.n_values > 0 and moments.variance > threshold
        )
        for name, moments in column_moments(df, features).items()
    }


def select_by_correlation(
    df: DataFrame, features: Sequence[str], threshold: float
) -> dict[str, CorrelationResult]:
    """Drop features whose absolute correlation with any earlier feature exceeds `threshold`.

    Earlier features count even if they were dropped themselves.
    """
    earlier_correlations = {name: {} for name in features}
    pairs_df = compute_pairwise_correlations(df, features).filter(
        "a < b and correlation is not null"
    )
    for a, b, _, correlation in sorted(pairs_df.collect()):
        earlier_correlations[features[b]][features[a]] = abs(correlation)

    results = {}
    for name, correlations in earlier_correlations.items():
        first_correlated = next(
            (other for other in correlations if correlations[other] > threshold), None
        )
        results[name] = CorrelationResult(
            max(correlations.values(), default=None),
            first_correlated is None,
            first_correlated,
        )
    return results


def _prepare_forest_input(
    df: DataFrame, features: Sequence[str], id_column: str, n_rows: int, n_trees: int
) -> DataFrame:
    return prepare_training_rows(
        select_by_name(df, id_column, LABEL, *features), features, n_rows, n_trees
    )


def by_elimination(
    df: DataFrame,
    features: Sequence[str],
    n_features: int,
    seed: int = DEFAULT_SEED,
    id_column: str = ID,
) -> dict[str, EliminationResult]:
    """Select `n_features` by recursive feature elimination (RFE) with a random forest.

    On tied importance, the later feature is dropped first.
    """
    train_df = _prepare_forest_input(
        df, features, id_column, df.count(), ELIMINATION_FOREST["n_trees"]
    )
    importance = forest_importance(train_df, features, **ELIMINATION_FOREST, seed=seed)
    dropped_in_round, round_no = {}, 0
    while (n_excess := len(importance) - n_features) > 0:
        round_no += 1
        elimination_order = sorted(reversed(importance), key=importance.get)
        dropped_in_round |= dict.fromkeys(
            elimination_order[: min(ELIMINATION_STEP, n_excess)], round_no
        )
        remaining = [name for name in importance if name not in dropped_in_round]
        importance = forest_importance(
            train_df, remaining, **ELIMINATION_FOREST, seed=seed
        )
    return {
        name: EliminationResult(
            name in importance, dropped_in_round.get(name), importance.get(name)
        )
        for name in features
    }


def by_importance(
    df: DataFrame,
    features: Sequence[str],
    n_features: int,
    seed: int = DEFAULT_SEED,
    id_column: str = ID,
) -> dict[str, ImportanceResult]:
    """Select the top `n_features` by importance in one deep forest. Ties favour earlier features.

    Small and large inputs both fit the same kind of forest on all rows, but sample differently.
    """
    n_rows = df.count()
    if n_rows > MAX_MLLIB_DEEP_ROWS:
        importance = deep_forest_importance(
            df, features, n_rows, **DEEP_FOREST, seed=seed, id_column=id_column
        )
    else:
        train_df = _prepare_forest_input(
            df, features, id_column, n_rows, DEEP_FOREST["n_trees"]
        )
        importance = forest_importance(train_df, features, **DEEP_FOREST, seed=seed)
    ranked_features = sorted(features, key=lambda name: -importance[name])
    ranks = {name: rank for rank, name in enumerate(ranked_features, start=1)}
    return {
        name: ImportanceResult(importance[name], ranks[name], ranks[name] <= n_features)
        for name in features
    }


@dataclass(frozen=True)
class SelectionResult:
    """The outcome for each feature: 'low_variance', 'correlated', 'eliminated' or 'selected'."""

    outcomes: Mapping[str, FeatureOutcome]

    @property
    def names(self) -> list[str]:
        return [
            name
            for name, result in self.outcomes.items()
            if result.outcome == "selected"
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        return feature_table(
            spark, self.outcomes, "outcome string, importance double, mi double"
        )


def select_features(
    train: DataFrame,
    features: Sequence[str],
    settings: SelectionSettings,
    seed: int = DEFAULT_SEED,
    id_column: str = ID,
) -> SelectionResult:
    """Apply the variance filter, correlation filter and configured forest selector in sequence.

    Mutual information is reported for the selected features but does not affect the selection.
    """
    variance_results = by_variance(train, features, settings.min_variance)
    high_variance = [name for name in features if variance_results[name].kept]
    if not high_variance:
        raise ValueError("No feature varies enough to select from")
    correlation_results = select_by_correlation(
        train, high_variance, settings.max_correlation
    )
    non_redundant = [name for name in high_variance if correlation_results[name].kept]

    importance = dict.fromkeys(non_redundant)
    if settings.method in ("rfe", "importance"):
        selector = by_elimination if settings.method == "rfe" else by_importance
        results = selector(train, non_redundant, settings.n_features, seed, id_column)
        importance = {
            name: result.importance
            for name, result in results.items()
            if result.selected
        }

    mutual_info_df = mutual_information(train, list(importance), seed, id_column)
    outcomes = dict.fromkeys(features, FeatureOutcome("low_variance"))
    outcomes |= dict.fromkeys(high_variance, FeatureOutcome("correlated"))
    outcomes |= dict.fromkeys(non_redundant, FeatureOutcome("eliminated"))
    for row in mutual_info_df.collect():
        outcomes[row.feature] = FeatureOutcome(
            "selected", importance[row.feature], row.mi
        )
    return SelectionResult(outcomes)


def rank_by_mutual_information(
    df: DataFrame,
    features: Sequence[str],
    top_n: int = 20,
    seed: int = DEFAULT_SEED,
    id_column: str = ID,
) -> DataFrame:
    """Rank original and engineered features by their mutual information with the label."""
    is_engineered = F.col("feature").rlike("|".join(ENGINEERED_NAME_PATTERNS))
    return rank_columns(
        mutual_information(df, features, seed, id_column), F.col("mi")
    ).select(
        F.expr("position + 1 as feature_no"),
        "feature",
        F.when(is_engineered, "Engineered").otherwise("PCA / original").alias("kind"),
        "mi",
        "rank_no",
        (F.col("rank_no") <= top_n).alias(f"in_top_{top_n}"),
    )
