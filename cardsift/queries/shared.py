"""Input readers and output projections shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions import sql
from cardsift.operators.cleaning import clean_transactions
from cardsift.operators.feature_set import FeatureSet
from cardsift.operators.outliers import OutlierFlags
from cardsift.schema import ID, LABEL
from cardsift.session import SQL_DEFAULTS, set_defaults
from cardsift.settings import SelectionSettings, Settings
from cardsift.sources.folders import materialize
from cardsift.sources.tables import TaskSize, read_table

RFE_SETTINGS = Settings(selection=SelectionSettings(method="rfe"))


def table(
    spark: SparkSession, data_dir: str, name: str, task_size: TaskSize | None = None
) -> DataFrame:
    """Read an input table, first applying any `SQL_DEFAULTS` not already set on the session."""
    set_defaults(spark, SQL_DEFAULTS)
    return read_table(spark, data_dir, name, task_size)


def history(
    spark: SparkSession, data_dir: str, task_size: TaskSize | None = None
) -> DataFrame:
    """Read the labelled historical transactions."""
    return table(spark, data_dir, "card_txns", task_size)


def new_transactions(
    spark: SparkSession, data_dir: str, task_size: TaskSize | None = None
) -> DataFrame:
    """Read the new, unlabelled transactions."""
    return table(spark, data_dir, "new_txns", task_size)


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured requests, dropping duplicate deliveries."""
    return table(spark, data_dir, "score_requests").distinct()


def engineered_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureSet]:
    """Fit and apply the default feature set on the cleaned history, keeping the ID and label."""
    clean_df = materialize(clean_transactions(history(spark, data_dir, TaskSize.LIGHT)))
    features = FeatureSet.fit(clean_df)
    return features.transform(clean_df, keep=[ID, LABEL]), features


def select_with_numbered_flags(
    df: DataFrame,
    keys: Sequence[str],
    flags: OutlierFlags,
    feature_names: Sequence[str],
) -> DataFrame:
    """Select `keys`, `outlier_columns` and `feature_names`, aliasing flags as outlier_1, etc.

    Which columns are flagged depends on the data; numbering them keeps the schema fixed.
    """
    flag_aliases = {
        name: f"outlier_{number}" for number, name in enumerate(flags.names, start=1)
    }
    return df.selectExpr(
        *keys,
        f"{sql.string(','.join(flags.fences))} as outlier_columns",
        *[
            f"{sql.quote(name)} as {sql.quote(flag_aliases.get(name, name))}"
            for name in feature_names
        ],
    )
