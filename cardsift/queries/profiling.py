"""Profiling queries over the full labelled history, including duplicates."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.dashboard import export_dashboard
from cardsift.jobs.explore import explore
from cardsift.operators import correlation, distributions, profiling
from cardsift.operators.column_profile import ALL_ROWS, CLASSES, ColumnProfile
from cardsift.queries.shared import history
from cardsift.schema import INPUTS, LABEL, MEASURES
from cardsift.sources.tables import TaskSize

# Percentiles used for outlier bounds, bin edges and column profiles.
PERCENTILES = (1, 20, 25, 40, 50, 60, 75, 80, 95, 99)

_BIN_COLUMNS = ("bin_no", "bin_lo", "bin_hi", "n_rows")


def _profile_inputs(spark: SparkSession, data_dir: str, *groups: str) -> ColumnProfile:
    return ColumnProfile(history(spark, data_dir, TaskSize.LIGHT), INPUTS, groups)


def explore_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the source tables for all exploratory charts and return the one-row overview."""
    return explore(history(spark, data_dir, TaskSize.LIGHT), output)


def dashboard_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the data dashboard's summaries and samples, and return its metrics."""
    return export_dashboard(history(spark, data_dir, TaskSize.LIGHT), output)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of missing values per column."""
    history_df = history(spark, data_dir)
    return profiling.missing_profile(history_df, profiling.data_columns(history_df))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of columns with missing values."""
    history_df = history(spark, data_dir)
    return profiling.missing_patterns(history_df, profiling.data_columns(history_df))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the inputs and the label."""
    return ColumnProfile(
        history(spark, data_dir, TaskSize.LIGHT), (*INPUTS, LABEL)
    ).describe()


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each column."""
    history_df = history(spark, data_dir, TaskSize.HEAVY)
    return profiling.distinct_counts(history_df, profiling.data_columns(history_df))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column, per day and overall (reported as day -1)."""
    history_df = history(spark, data_dir, TaskSize.HEAVY)
    return profiling.distinct_counts_approx(
        history_df, profiling.data_columns(history_df)
    )


def quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each input in a single scan, within a rank error of 0.1%."""
    return profiling.quantiles_approx(
        history(spark, data_dir, TaskSize.HEAVY), INPUTS, PERCENTILES
    )


def shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias-corrected skewness and excess kurtosis of each input."""
    return _profile_inputs(spark, data_dir, ALL_ROWS).shape_moments()


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each input with 40 equal-width bins."""
    return (
        _profile_inputs(spark, data_dir, ALL_ROWS)
        .histograms()
        .select("feature", *_BIN_COLUMNS)
    )


def histograms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of each input for the fraud and legitimate classes."""
    bins_df = _profile_inputs(spark, data_dir, *CLASSES).histograms()
    return bins_df.selectExpr(
        "feature", f"int(row_group = 'fraud') as {LABEL}", *_BIN_COLUMNS, "density"
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics and outlier counts for each input, overall and by class."""
    return _profile_inputs(spark, data_dir, ALL_ROWS, *CLASSES).box_stats()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the inputs using pairwise-complete rows."""
    return correlation.correlation_matrix(
        history(spark, data_dir, TaskSize.LIGHT), INPUTS
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 inputs most strongly correlated with the fraud label."""
    return _profile_inputs(spark, data_dir, *CLASSES).label_correlations()


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of raw and log-transformed amounts."""
    return distributions.amount_distribution(history(spark, data_dir))


def hourly_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, fraudulent and high-value transactions by hour of day."""
    return profiling.hourly_profile(history(spark, data_dir))


def skew_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare skewness of the 15 most skewed measures before and after the power transform."""
    return distributions.skew_comparison(
        history(spark, data_dir, TaskSize.LIGHT), MEASURES
    )


def transform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare histograms of the six most skewed measures before and after the power transform."""
    return distributions.compare_power_transform(
        history(spark, data_dir, TaskSize.LIGHT), MEASURES
    )
