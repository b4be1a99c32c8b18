"""Scoring of captured requests, per record or with the service's all-or-nothing semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.operators.scoring import (
    DECISION_COLUMNS,
    MODEL_METADATA_COLUMNS,
    FraudModel,
)
from cardsift.sources.requests import flatten_requests

MAX_BATCH_RECORDS = 1000


def score_requests(requests_df: DataFrame, model: FraudModel) -> DataFrame:
    """Score deduplicated requests and return the prediction log, in batch or streaming mode.

    Each record is marked 'scored' or 'invalid' independently of the others. An empty or
    oversized request produces a single 'rejected' row. `reasons` lists the errors.
    """
    records_df = flatten_requests(requests_df, MAX_BATCH_RECORDS)
    scored_df = model.score(
        records_df, keep=["request_id", "item_no", "received_at", "rejection"]
    )
    status = F.when(F.isnotnull("rejection"), "rejected").when(F.col("valid"), "scored")
    return scored_df.withColumn("status", status.otherwise("invalid")).selectExpr(
        "request_id",
        "item_no",
        "received_at",
        "status",
        *[
            f"if(status = 'scored', {name}, null) as {name}"
            for name in (*DECISION_COLUMNS, *MODEL_METADATA_COLUMNS)
        ],
        "if(status = 'rejected', array(rejection), errors) as reasons",
    )


def request_responses(prediction_log: DataFrame) -> DataFrame:
    """Build the service response for each request. One invalid record fails the whole request."""
    outcome_sql = """coalesce(
        max(if(status = 'rejected', get(reasons, 0), null)),
        if(any(status = 'invalid'), 'invalid_record', 'scored'))"""
    return (
        prediction_log.groupBy("request_id")
        .agg(
            F.expr(outcome_sql).alias("outcome"),
            F.count("*").alias("n_records"),
            F.sum("prediction").alias("n_flagged"),
        )
        .selectExpr(
            "request_id",
            "outcome",
            "case outcome when 'scored' then 200 when 'unknown_endpoint' then 404 else 422 end"
            " as status_code",
            "if(outcome = 'scored', int(n_records), null) as total",
            "if(outcome = 'scored', int(n_flagged), null) as fraud_count",
            "if(outcome = 'scored', n_flagged / n_records, null) as fraud_rate",
        )
    )


def counts_per_minute(prediction_log: DataFrame) -> DataFrame:
    """Count requests, rejections and record outcomes per minute, in batch or streaming mode."""
    count_exprs = (
        "count_if(item_no <= 0) as n_requests",
        "count_if(status = 'rejected') as n_rejected",
        "count_if(status = 'invalid') as n_invalid",
        "count_if(status = 'scored') as n_scored",
        "count_if(prediction = 1) as n_flagged",
    )
    return (
        prediction_log.groupBy(
            F.date_trunc("minute", "received_at").alias("minute_start")
        )
        .agg(*map(F.expr, count_exprs))
        .withColumn("flagged_share", F.try_divide("n_flagged", "n_scored"))
    )
