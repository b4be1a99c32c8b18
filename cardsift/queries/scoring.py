"""Scoring and model comparison queries using the model registry."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs import score
from cardsift.operators import experiments, serving
from cardsift.operators.cleaning import clean_transactions
from cardsift.operators.ensemble import split_importance
from cardsift.operators.scoring import DECISION_COLUMNS, MODEL_METADATA_COLUMNS
from cardsift.plans.concurrency import map_concurrently, run_concurrently
from cardsift.plans.staging import checkpointed
from cardsift.queries.shared import distinct_requests, history, new_transactions, table
from cardsift.schema import ID
from cardsift.sources.folders import new_run, materialize
from cardsift.sources.models import ModelRegistry, load_model
from cardsift.sources.tables import TaskSize


def score_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the new transactions with the current model; invalid ones are quarantined."""
    scored_df = score.score_table(
        new_transactions(spark, data_dir, TaskSize.HEAVY), data_dir, output
    )
    return scored_df.select(ID, "valid", *DECISION_COLUMNS, *MODEL_METADATA_COLUMNS)


def explain_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explain each valid new transaction's score with exact per-feature log-odds contributions."""
    contributions_df = score.explain_table(
        new_transactions(spark, data_dir, TaskSize.HEAVY), data_dir, output
    )
    return contributions_df.drop("model_version")


def _scored_uploads(spark: SparkSession, data_dir: str) -> score.ScoredUploads:
    lines_df = table(spark, data_dir, "upload_lines", TaskSize.HEAVY)
    return score.score_upload_lines(lines_df, load_model(spark, data_dir))


def score_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every line of the uploaded files, and write each file back with its predictions."""
    scored_uploads = _scored_uploads(spark, data_dir)
    score.publish_uploads(scored_uploads, output)
    return scored_uploads.lines.select(
        "line_id", "file_id", "line_no", "status", *DECISION_COLUMNS
    )


def upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's missing columns, or its scored and flagged line counts."""
    return _scored_uploads(spark, data_dir).file_summary()


def request_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured requests and return the outcome, status code and fraud count of each."""
    log_df = serving.score_requests(
        distinct_requests(spark, data_dir), load_model(spark, data_dir)
    )
    return serving.request_responses(log_df)


def model_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each stored model's feature importance (split count and gain) and write it as CSV."""
    registry = ModelRegistry(spark, data_dir)
    importance_df = split_importance(registry.trees, "bundle_id")
    versioned_df = importance_df.join(registry.bundles, "bundle_id").select(
        "bundle_id", "feature", "model_version", *importance_df.columns[2:]
    )
    report_df = checkpointed(versioned_df)
    with new_run(spark, output) as run:
        run.write_reports({"feature_importance.csv": report_df})
    return report_df


def backtest_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all stored models on the cleaned history at several tree counts."""
    registry = ModelRegistry(spark, data_dir)
    bundle_ids = registry.bundle_ids()
    clean_df, models = run_concurrently(
        spark,
        lambda: materialize(
            clean_transactions(history(spark, data_dir, TaskSize.LIGHT))
        ),
        lambda: map_concurrently(
            spark, lambda bundle_id: registry.load(bundle_id=bundle_id), bundle_ids
        ),
    )
    return experiments.backtest(clean_df, dict(zip(bundle_ids, models)))
