"""Compare the distributions of skewed columns before and after log and power transforms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.operators.column_profile import ColumnProfile, ColumnSummary
from cardsift.operators.features import log_amount
from cardsift.operators.power import PowerTransform
from cardsift.plans.staging import local_table
from cardsift.schema import AMOUNT

_BIN = ("bin_lo", "bin_hi", "n_rows")


def amount_distribution(df: DataFrame, n_bins: int = 60) -> DataFrame:
    """Return the histogram, mean and skewness of the amounts on the 'raw' and 'log' scales."""
    amounts_df = df.selectExpr(f"{AMOUNT} as raw", f"{log_amount()} as log")
    bins_df = ColumnProfile(amounts_df, amounts_df.columns).histograms(n_bins)
    return bins_df.selectExpr(
        "feature as scale_name", "bin_no", *_BIN, "mean", "skewness"
    )


def _find_most_skewed(
    df: DataFrame, columns: Sequence[str], top_n: int
) -> dict[str, ColumnSummary]:
    """Summarise the `top_n` columns by absolute skewness, breaking ties by column order."""
    summaries = ColumnProfile(df, columns).overall()
    valid_columns = [name for name in columns if summaries[name].skewness is not None]
    ranked = sorted(valid_columns, key=lambda name: -abs(summaries[name].skewness))
    return {name: summaries[name] for name in ranked[:top_n]}


def skew_comparison(
    df: DataFrame, columns: Sequence[str], top_n: int = 15
) -> DataFrame:
    """Compare absolute skewness before and after the power transform for the most skewed columns."""
    before = _find_most_skewed(df, columns, top_n)
    transformer = PowerTransform.from_summaries(df, before)
    after = (
        before
        | ColumnProfile(transformer.transform(df), list(transformer.powers)).overall()
    )
    rows = [
        (
            name,
            rank,
            abs(before[name].skewness),
            name in transformer.powers,
            abs(after[name].skewness),
        )
        for rank, name in enumerate(before, start=1)
    ]
    schema = """feature string, rank_no int, abs_skew_before double,
        transformed boolean, abs_skew_after double"""
    return local_table(df.sparkSession, rows, schema)


def compare_power_transform(
    df: DataFrame, columns: Sequence[str], top_n: int = 6, n_bins: int = 50
) -> DataFrame:
    """Return histograms of the most skewed columns 'before' and 'after' the power transform."""
    transformer = PowerTransform.from_summaries(
        df, _find_most_skewed(df, columns, top_n)
    )
    comparison_df = sql.with_sql_columns(
        df, {f"{name}_after": transformer.formula(name) for name in transformer.powers}
    )
    stage_rows = [
        (column, name, stage, power)
        for name, power in transformer.powers.items()
        for stage, column in (("before", name), ("after", f"{name}_after"))
    ]
    bins_df = ColumnProfile(
        comparison_df, [column for column, *_ in stage_rows]
    ).histograms(n_bins)
    for name in transformer.rescaled:
        matches_feature = f"feature = {sql.string(f'{name}_after')}"
        edge_exprs = {
            edge: f"if({matches_feature}, {transformer.unscaled(name, edge)}, {edge})"
            for edge in _BIN[:2]
        }
        bins_df = sql.with_sql_columns(bins_df, edge_exprs)
    schema = "feature string, original string, stage string, fitted_power double"
    joined_df = bins_df.join(
        F.broadcast(local_table(df.sparkSession, stage_rows, schema)), "feature"
    )
    return joined_df.selectExpr(
        "original as feature", "stage", "bin_no", "fitted_power", *_BIN, "skewness"
    )
