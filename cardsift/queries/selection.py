"""Feature selection and ranking queries over the 46 features of the cleaned history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import information, selection
from cardsift.operators.columns import select_by_name
from cardsift.queries.shared import engineered_history, history
from cardsift.schema import ID, INPUTS, LABEL
from cardsift.settings import SelectionSettings
from cardsift.sources.folders import new_run
from cardsift.sources.tables import TaskSize

_DEFAULT_SETTINGS = SelectionSettings()


def _write_selected_features(
    df: DataFrame, results: Mapping[str, tuple], output: str | None
) -> None:
    selected_names = [name for name, result in results.items() if result.kept]
    with new_run(df.sparkSession, output) as run:
        run.write_table("selected", select_by_name(df, ID, LABEL, *selected_names))


def _write_feature_names(
    spark: SparkSession, names: Sequence[str], output: str | None
) -> None:
    with new_run(spark, output) as run:
        run.write_document("selected_features.json", names)


def select_by_variance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Identify low-variance features and write the dataset without them."""
    df, features = engineered_history(spark, data_dir)
    results = selection.by_variance(df, features.names, _DEFAULT_SETTINGS.min_variance)
    _write_selected_features(df, results, output)
    return selection.feature_table(spark, results, "variance double, kept boolean")


def select_uncorrelated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Identify features highly correlated with an earlier one; write the dataset without them."""
    df, features = engineered_history(spark, data_dir)
    results = selection.select_by_correlation(
        df, features.names, _DEFAULT_SETTINGS.max_correlation
    )
    _write_selected_features(df, results, output)
    schema = "max_abs_correlation double, kept boolean, first_partner string"
    return selection.feature_table(spark, results, schema)


def select_recursive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select 20 features by random forest recursive feature elimination and save their names."""
    df, features = engineered_history(spark, data_dir)
    results = selection.by_elimination(df, features.names, _DEFAULT_SETTINGS.n_features)
    _write_feature_names(
        spark, [name for name in results if results[name].selected], output
    )
    schema = "selected boolean, dropped_in_round int, importance double"
    return selection.feature_table(spark, results, schema)


def select_by_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the top 20 features by deep random forest importance; save names in rank order."""
    df, features = engineered_history(spark, data_dir)
    results = selection.by_importance(df, features.names, _DEFAULT_SETTINGS.n_features)
    ranked_names = sorted(results, key=lambda name: results[name].rank_no)
    _write_feature_names(spark, ranked_names[: _DEFAULT_SETTINGS.n_features], output)
    schema = "importance double, rank_no int, selected boolean"
    return selection.feature_table(spark, results, schema)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between each raw input and the fraud label."""
    history_df = history(spark, data_dir, TaskSize.HEAVY)
    return information.mutual_information(history_df, INPUTS).drop("position")


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank original and engineered features to check whether feature engineering added signal."""
    df, features = engineered_history(spark, data_dir)
    return selection.rank_by_mutual_information(df, features.names)
