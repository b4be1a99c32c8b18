"""Holdout evaluation of previous training runs and drift detection on new data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.jobs.evaluate import write_evaluation
from cardsift.operators import drift, ranking
from cardsift.operators.evaluation import RUN, Evaluation, usable_scores
from cardsift.plans.staging import checkpointed
from cardsift.queries.shared import history, new_transactions, table
from cardsift.schema import MEASURES, SPLIT
from cardsift.sources.folders import new_run
from cardsift.sources.tables import TaskSize


def _load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "holdout_scores")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F0.5 at 200 thresholds on each run's validation scores."""
    return Evaluation(_load_holdout_scores(spark, data_dir)).sweep()


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the decision threshold that maximizes validation F0.5 for each run."""
    return Evaluation(_load_holdout_scores(spark, data_dir)).best_thresholds()


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision and ROC AUC for each run and split."""
    return ranking.ranking_metrics(
        usable_scores(_load_holdout_scores(spark, data_dir)), [RUN, SPLIT]
    )


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision within 0.01 and ROC AUC within 0.002 without sorting the scores."""
    return ranking.ranking_metrics_approx(
        usable_scores(_load_holdout_scores(spark, data_dir)), [RUN, SPLIT]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and split at the default threshold."""
    return Evaluation(_load_holdout_scores(spark, data_dir)).confusion_matrix(
        tuned=False
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and averaged test precision, recall and F1 at each run's tuned threshold."""
    return Evaluation(_load_holdout_scores(spark, data_dir)).classification_report()


def evaluate_and_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune on validation, evaluate on test, approve or block each run, and write the reports."""
    with new_run(spark, output) as run:
        return write_evaluation(Evaluation(_load_holdout_scores(spark, data_dir)), run)


def psi_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each measure's PSI between the history and new transactions, and write it as JSON."""
    history_df = history(spark, data_dir, TaskSize.LIGHT)
    new_df = new_transactions(spark, data_dir, TaskSize.LIGHT)
    report_df = checkpointed(drift.psi_report(history_df, new_df, MEASURES))
    with new_run(spark, output) as run:
        run.write_reports({"psi.json": report_df.coalesce(1)})
    return report_df


def drifted_features_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measures whose PSI exceeds the warning threshold for each day of new transactions."""
    history_df = history(spark, data_dir, TaskSize.LIGHT)
    new_df = new_transactions(spark, data_dir, TaskSize.LIGHT)
    report_df = drift.psi_by_group(
        history_df, drift.with_day(new_df), MEASURES, "day_no"
    )
    return report_df.filter(F.col("psi") > drift.HIGH_DRIFT).drop("band")
