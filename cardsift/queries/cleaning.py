"""Validation, deduplication, imputation and outlier queries.

Statistics are fitted on the labelled history, `card_txns`, and never on `new_txns`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.operators import cleaning, outliers, validation
from cardsift.operators.imputation import KNNImputer, SimpleImputer, missing_cells
from cardsift.operators.stage import save_stages
from cardsift.plans.concurrency import map_concurrently
from cardsift.plans.long_form import column_name_at
from cardsift.queries.shared import (
    history,
    new_transactions,
    select_with_numbered_flags,
)
from cardsift.schema import ID, INPUTS, LABEL, MEASURES
from cardsift.settings import validate_choice
from cardsift.sources.folders import new_run, materialize
from cardsift.sources.tables import TaskSize


def validate_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List each new transaction's validation errors and write the rows partitioned by validity."""
    validated_df = validation.validate_rows(
        new_transactions(spark, data_dir, TaskSize.LIGHT)
    )
    with new_run(spark, output) as run:
        written_df = run.write_table("rows", validated_df, partition_by=["valid"])
    return written_df.select(ID, "valid", "errors")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each input and label rule in the history."""
    return validation.validation_report(history(spark, data_dir))


def deduplicate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strategy: str = "keep_first",
) -> DataFrame:
    """List each group of identical transactions and write its first or last record unchanged."""
    groups_df = materialize(
        cleaning.deduplicate_with_counts(
            history(spark, data_dir, TaskSize.LIGHT), strategy
        )
    )
    with new_run(spark, output) as run:
        run.write_table("retained", groups_df.select("retained.*"))
    return groups_df.drop("retained")


def clean_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the deduplicated history, keeping complete, in-range, labelled rows."""
    clean_df = cleaning.clean_transactions(history(spark, data_dir, TaskSize.LIGHT))
    with new_run(spark, output) as run:
        return run.write_table("clean", clean_df)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and values that each cleaning step removes or flags."""
    return cleaning.cleaning_report(history(spark, data_dir, TaskSize.LIGHT))


def impute_simple(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strategy: str = "median",
) -> DataFrame:
    """Return the mean, median and mode for each missing input; write rows imputed by `strategy`."""
    strategies = ("mean", "median", "mode")
    validate_choice("imputation strategy", strategy, *strategies)
    history_df = history(spark, data_dir, TaskSize.LIGHT)
    new_df = new_transactions(spark, data_dir)
    imputers = map_concurrently(
        spark, lambda name: SimpleImputer.fit(history_df, INPUTS, name), strategies
    )
    with new_run(spark, output) as run:
        save_stages(imputers, run)
        run.write_table(
            "filled", imputers[strategies.index(strategy)].transform(new_df)
        )
    fill_columns = [
        F.expr(
            f"{sql.array(map(sql.double, imputer.fills.values()))}[position] as by_{name}"
        )
        for name, imputer in zip(strategies, imputers)
    ]
    return missing_cells(new_df, INPUTS).select(
        ID, column_name_at(INPUTS).alias("feature"), *fill_columns
    )


def impute_knn(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing measures from the five nearest historical neighbours and write the result."""
    return _impute_from_neighbours(spark, data_dir, output, exact=True).drop(
        "donor_ids"
    )


def impute_knn_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Approximate `impute_knn` by searching a subset of the history, and include the donor IDs."""
    return _impute_from_neighbours(spark, data_dir, output, exact=False)


def _impute_from_neighbours(
    spark: SparkSession, data_dir: str, output: str | None, exact: bool
) -> DataFrame:
    imputer = KNNImputer.fit(
        history(spark, data_dir, TaskSize.HEAVY), MEASURES, exact=exact
    )
    new_df = new_transactions(spark, data_dir)
    with new_run(spark, output) as run:
        fills_df = run.write_table("fills", imputer.fills(new_df))
        run.write_table("filled", imputer.apply_fills(new_df, fills_df))
    return fills_df


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the z-score and IQR fences of each measure, with outlier counts."""
    return outliers.fence_report(history(spark, data_dir, TaskSize.LIGHT), MEASURES)


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in new transactions for the five measures with the most historical outliers."""
    history_df = history(spark, data_dir, TaskSize.LIGHT)
    flags = outliers.OutlierFlags.fit(
        history_df, outliers.fit_fences(history_df, MEASURES)
    )
    flagged_df = flags.transform(new_transactions(spark, data_dir))
    return select_with_numbered_flags(flagged_df, [ID], flags, flags.names)


def outlier_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the measures of new transactions to the IQR fences fitted on the history."""
    fences = outliers.fit_fences(
        history(spark, data_dir, TaskSize.LIGHT), MEASURES, "iqr"
    )
    n_clipped = outliers.outliers_per_row(fences).alias("n_clipped")
    new_df = new_transactions(spark, data_dir).select(ID, *MEASURES, n_clipped)
    return outliers.OutlierClip(fences).transform(new_df)


def outlier_remove(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history, excluding rows with a z-score outlier in any measure."""
    history_df = history(spark, data_dir, TaskSize.LIGHT)
    inliers_df = outliers.remove_outliers(
        history_df, outliers.fit_fences(history_df, MEASURES)
    )
    with new_run(spark, output) as run:
        return run.write_table("remaining", inliers_df).select(ID, LABEL)
