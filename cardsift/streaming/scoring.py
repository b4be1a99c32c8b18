"""Streaming jobs that score incoming requests and count their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.operators import serving
from cardsift.settings import StreamSettings
from cardsift.sources.folders import Folder
from cardsift.sources.models import load_model
from cardsift.streaming.deliveries import deduplicate_requests
from cardsift.streaming.running import StreamHandle, start_upsert_stream, start

PREDICTION_LOG = "prediction_log"


def start_scoring(
    requests: DataFrame,
    model_location: str,
    output: Folder,
    settings: StreamSettings = StreamSettings(),
) -> StreamHandle:
    """Deduplicate and score requests, including late ones, with the model loaded at startup.

    Spark's file sink writes the log exactly once. The `destination=scored` partition holds the
    predictions; `destination=quarantine` holds rejected requests and invalid records, with reasons.
    """
    spark = requests.sparkSession
    path = (output / PREDICTION_LOG).path
    model = load_model(spark, model_location)
    log = serving.score_requests(
        deduplicate_requests(requests, settings.forget_ids_after_s), model
    )
    routed = log.withColumn(
        "destination", F.expr("if(status = 'scored', status, 'quarantine')")
    )
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", path)
    )
    return StreamHandle(
        [start(writer, output / "checkpoint", settings)],
        lambda: spark.read.schema(log.schema).parquet(path).drop("destination"),
    )


def start_scoring_with_counts(
    requests: DataFrame,
    model_location: str,
    output: Folder,
    settings: StreamSettings = StreamSettings(),
) -> StreamHandle:
    """Score requests and stream per-minute counts from the prediction log, so the two agree."""
    score_stream = start_scoring(requests, model_location, output, settings)
    log = score_stream.wait() if settings.interval_s is None else score_stream.read()
    # A stream's schema is fixed at startup, when the partition folders may not exist yet.
    reader = output.spark.readStream.schema(log.schema).option(
        "recursiveFileLookup", True
    )
    counts = serving.counts_per_minute(reader.parquet((output / PREDICTION_LOG).path))
    count_stream = start_upsert_stream(
        counts, ["minute_start"], output / "minutes", settings
    )
    return StreamHandle(
        [*score_stream.queries, *count_stream.queries], count_stream.read
    )
