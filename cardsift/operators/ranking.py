"""Ranking metrics for fraud scores: average precision (AUPRC) and ROC AUC.

MLlib's evaluator bins the scores, interpolates the precision-recall curve and handles one group
at a time. This module computes step sums over distinct scores for any number of groups in one query.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.plans.running_totals import running_totals
from cardsift.plans.staging import checkpointed
from cardsift.schema import LABEL

CELLS_PER_LOG_ODDS = 256
CLASS_COUNTS = {"frauds": f"count_if({LABEL} = 1)", "legits": f"count_if({LABEL} = 0)"}

_TOTALS = ("sum(frauds + legits) as n_rows", "sum(frauds) as n_fraud")
_PAIRS = "(double(sum(frauds)) * sum(legits))"
_ROC_AREA = f"try_divide(sum(legits * (tp - frauds / 2)), {_PAIRS})"


def _average_precision_sql(precision: str) -> str:
    return f"try_divide(sum(frauds * ({precision})), sum(frauds))"


def _score_counts(scores: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    return scores.groupBy(*keys, score).agg(*sql.to_aliased_columns(CLASS_COUNTS))


def _exact_ranking_metrics(
    counts_df: DataFrame, keys: Sequence[str], score: str
) -> DataFrame:
    cumulative_columns = {"tp": "frauds", "fp": "legits"}
    curve_df = running_totals(
        counts_df, keys, [F.desc(score)], cumulative_columns, native=True
    )
    metrics = (
        f"{_average_precision_sql('tp / (tp + fp)')} as auprc",
        f"{_ROC_AREA} as roc_auc",
    )
    return curve_df.groupBy(*keys).agg(*map(F.expr, (*_TOTALS, *metrics)))


def ranking_metrics(
    scores: DataFrame, keys: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute exact n_rows, n_fraud, auprc and roc_auc per group.

    A metric is null if a class it needs is absent. Tied scores form a single point on the
    precision-recall curve, and tied pairs count as half for ROC AUC.
    """
    return _exact_ranking_metrics(_score_counts(scores, keys, score), keys, score)


def ranking_metrics_approx(
    scores: DataFrame,
    keys: Sequence[str],
    auprc_error: float = 0.01,
    roc_error: float = 0.002,
) -> DataFrame:
    """Approximate `ranking_metrics` within the given error tolerances, shuffling only a histogram.

    Probabilities are grouped into narrow log-odds bins. Only the order within a bin is lost, so
    ranking its frauds first or last bounds both metrics. Groups whose bounds are too wide fall
    back to the exact computation.
    """
    log_odds = "ln(probability) - log1p(-probability)"
    bin_index = F.expr(f"floor(({log_odds}) * {CELLS_PER_LOG_ODDS})")
    # The log-odds of a double span less than 800, which bounds the bins per window partition.
    score_window = Window.partitionBy(*keys).orderBy(F.desc("top"))
    histogram_df = (
        scores.groupBy(*keys, bin_index, F.expr("probability = 1"))
        .agg(
            *sql.to_aliased_columns(CLASS_COUNTS),
            F.max("probability").alias("top"),
            F.expr("min(probability) = max(probability) as tied"),
        )
        .withColumns(
            {
                "tp": F.sum("frauds").over(score_window),
                "fp": F.sum("legits").over(score_window),
            }
        )
    )
    auprc_upper = _average_precision_sql(
        "tp / (tp + fp - if(tied or frauds = 0, 0, legits))"
    )
    first_tp = "(tp - if(tied or frauds = 0, 0, frauds - 1))"
    auprc_lower = _average_precision_sql(f"{first_tp} / ({first_tp} + fp)")
    unordered_share = f"try_divide(sum(if(tied, 0, double(frauds) * legits)), {_PAIRS})"
    needs_exact = f"({auprc_upper} - {auprc_lower}) / 2 > {auprc_error} or {unordered_share} / 2 > {roc_error}"
    metrics = (
        f"({auprc_upper} + {auprc_lower}) / 2 as auprc",
        f"{_ROC_AREA} as roc_auc",
    )
    estimates_df = checkpointed(
        histogram_df.groupBy(*keys).agg(
            *map(F.expr, (*_TOTALS, *metrics, f"({needs_exact}) <=> true as loose"))
        )
    )

    accepted_df = estimates_df.filter("not loose").drop("loose")
    fallback_df = estimates_df.filter("loose")
    if fallback_df.isEmpty():
        return accepted_df
    counts_df = _score_counts(scores, keys, "probability").join(
        fallback_df, list(keys), "left_semi"
    )
    return accepted_df.unionByName(
        _exact_ranking_metrics(counts_df, keys, "probability")
    )
