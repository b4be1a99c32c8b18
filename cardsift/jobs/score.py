"""Batch scoring jobs for raw tables, feature CSV files and uploaded CSV files."""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.operators.columns import require_columns
from cardsift.operators.explanation import explain
from cardsift.operators.scoring import (
    DECISION_COLUMNS,
    MODEL_METADATA_COLUMNS,
    FraudModel,
    scoring_summary,
)
from cardsift.operators.validation import is_valid
from cardsift.plans.concurrency import run_concurrently
from cardsift.schema import ID, INPUTS
from cardsift.sources import uploads
from cardsift.sources.feature_files import parse_feature_lines
from cardsift.sources.folders import new_run, materialize
from cardsift.sources.lines import read_lines
from cardsift.sources.models import load_model

logger = logging.getLogger(__name__)

_PREDICTION_COLUMNS = ("probability", "prediction")


def score_table(
    transactions: DataFrame,
    model_location: str,
    output: str | None,
    id_column: str = ID,
) -> DataFrame:
    """Score raw transactions with the current model in a single pass and return all results.

    Decisions are written to the `scores/destination=scored` partition. Invalid rows are written
    to `scores/destination=quarantine` as `rejected_row`, along with their `errors`.
    """
    spark = transactions.sparkSession
    model = load_model(spark, model_location)
    with_raw_row = transactions.withColumn("rejected_row", F.struct("*"))
    scored = model.score(
        with_raw_row, keep=[id_column, "rejected_row"], impute_by=id_column
    )
    routed = scored.withColumns(
        {
            "rejected_row": F.expr("if(valid, null, rejected_row)"),
            "destination": F.expr("if(valid, 'scored', 'quarantine')"),
        }
    )
    with new_run(spark, output) as run:
        return run.write_table("scores", routed, partition_by=["destination"]).drop(
            "destination"
        )


def score_feature_csv(
    spark: SparkSession,
    csv_path: str,
    model: FraudModel,
    output: str | None = None,
    id_column: str = ID,
) -> DataFrame:
    """Score CSV files of precomputed features, parsing each file with its own header.

    Returns every record with its source location, ID, `missing_features` and `status`. The status
    is 'scored', 'undecided' (the trees require a missing feature) or 'unreadable', and `reasons`
    explains the last two. If `output` is set, also writes the predictions as CSV, the quarantined
    records and a summary.
    """
    # Alias features by index because Spark resolves column names case-insensitively.
    features = dict.fromkeys([*model.features.names, *model.trees.split_features])
    feature_aliases = {name: f"feature_{index}" for index, name in enumerate(features)}
    records = parse_feature_lines(
        read_lines(spark, csv_path), feature_aliases, id_column
    )
    model = replace(model, trees=model.trees.renamed(feature_aliases))
    passthrough_columns = [
        "file_path",
        "line_no",
        "line_text",
        id_column,
        "missing_features",
        "errors",
    ]
    status = F.when(F.size("errors") > 0, "unreadable").when(
        F.isnull("probability"), "undecided"
    )
    scored = materialize(
        model.score_features(records, passthrough_columns)
        .withColumn("status", status.otherwise("scored"))
        .selectExpr(
            "file_path",
            "line_no",
            "if(status = 'scored', null, line_text) as line_text",
            id_column,
            "status",
            "missing_features",
            """if(status = 'undecided',
                transform(missing_features, name -> name || ':missing'), errors) as reasons""",
            *[
                f"if(status = 'scored', {name}, null) as {name}"
                for name in _PREDICTION_COLUMNS
            ],
            *MODEL_METADATA_COLUMNS,
        )
    )
    quarantined_count = F.expr("count_if(status != 'scored') as set_aside")
    summary = scoring_summary(scored, extra=[quarantined_count]).first().asDict()
    logger.info(
        "Scored %(total)d rows, flagged %(fraud_count)d, set aside %(set_aside)d",
        summary,
    )
    if output is not None:
        is_scored = F.col("status") == "scored"
        with new_run(spark, output) as run:
            run.write_reports(
                {
                    "predictions.csv": scored.filter(is_scored).select(
                        id_column, *_PREDICTION_COLUMNS
                    ),
                    "quarantine.parquet": scored.filter(~is_scored).drop(
                        *_PREDICTION_COLUMNS
                    ),
                }
            )
            run.write_document("summary.json", summary)
    return scored


def explain_table(
    transactions: DataFrame,
    model_location: str,
    output: str | None,
    id_column: str = ID,
) -> DataFrame:
    """Write the current model's feature contributions for each valid transaction."""
    spark = transactions.sparkSession
    model = load_model(spark, model_location)
    require_columns(transactions, (id_column, *INPUTS))
    features = model.features.keyed_by(None).transform(
        transactions.filter(is_valid()), [id_column]
    )
    explanations = explain(features, model, [id_column]).withColumn(
        "model_version", F.lit(model.version)
    )
    with new_run(spark, output) as run:
        return run.write_table("explanations", explanations)


class ScoredUploads(NamedTuple):
    """Uploaded records with their `status`, `reasons` and decision, plus each file's layout."""

    lines: DataFrame
    layouts: DataFrame

    def file_summary(self) -> DataFrame:
        """Return each file's missing required columns and its scored and flagged line counts."""
        files = self.layouts.select("file_id", "missing_columns")
        totals = files.join(scoring_summary(self.lines, ["file_id"]), "file_id", "left")
        return totals.fillna(0, ["total", "fraud_count"])


def score_upload_lines(lines: DataFrame, model: FraudModel) -> ScoredUploads:
    """Score records, marking each 'scored', 'invalid' or 'missing_columns' (file rejected)."""
    layouts = uploads.read_file_layouts(lines)
    scored = model.score(
        uploads.parse_upload_lines(lines, layouts), [*lines.columns, "problem"]
    )
    results = scored.selectExpr(
        *lines.columns,
        "if(problem = 'missing_columns', problem, if(valid, 'scored', 'invalid')) as status",
        "if(problem is null, errors, array(problem)) as reasons",
        *DECISION_COLUMNS,
    )
    return ScoredUploads(materialize(results), layouts)


def publish_uploads(scored: ScoredUploads, output: str | None) -> None:
    """Write each file with decision columns appended, plus quarantine and summary reports."""
    lines, layouts = scored
    valid, invalid = (
        lines.filter(F.col("status") == status) for status in ("scored", "invalid")
    )
    reports = {
        "quarantine.parquet": invalid.drop(*DECISION_COLUMNS),
        "files.json": scored.file_summary(),
    }
    if "file_path" in lines.columns:
        reports["file_paths.json"] = lines.select("file_id", "file_path").distinct()
    with new_run(lines.sparkSession, output) as run:
        scored_path = (run / "scored").path
        run_concurrently(
            run.spark,
            lambda: uploads.write_annotated_files(
                valid, layouts, DECISION_COLUMNS, scored_path
            ),
            lambda: run.write_reports(reports),
        )


def score_upload_folder(
    spark: SparkSession, csv_folder: str, model_location: str, output: str
) -> ScoredUploads:
    """Score and publish a folder of uploaded CSV files."""
    model = load_model(spark, model_location)
    scored = score_upload_lines(read_lines(spark, csv_folder), model)
    publish_uploads(scored, output)
    return scored
