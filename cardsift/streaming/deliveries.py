"""Deduplicate streaming requests that may be delivered more than once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.operators.monitoring import LOG_COLUMNS

MAX_DELAY_S = 600


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["request_id"], return_index=True)[1])


def _deduplicate_locally(requests: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Unlike the batch version, streaming `dropDuplicates` has no partial aggregation, so a retry
    storm for one request would send every duplicate to the same task.
    """
    return requests.mapInArrow(_deduplicate_arrow_batches, requests.schema)


def deduplicate_requests(
    requests: DataFrame, state_ttl_s: int | None = None
) -> DataFrame:
    """Keep the first delivery of every request, however late it arrives.

    By default every id stays in state, so deduplication is exact. With `state_ttl_s`, an id
    expires that many seconds after it arrived. This bounds the state without losing requests, but
    a duplicate that arrives after expiry is counted again.
    """
    if state_ttl_s is None:
        return _deduplicate_locally(requests).dropDuplicates(["request_id"])
    return (
        _deduplicate_locally(requests)
        .withColumn("arrived_at", F.current_timestamp())
        .withWatermark("arrived_at", f"{state_ttl_s} seconds")
        .dropDuplicatesWithinWatermark(["request_id"])
        .drop("arrived_at")
    )


def get_distinct_requests(log: DataFrame, state_ttl_s: int | None = None) -> DataFrame:
    """Return the deduplicated requests in a log, including late ones."""
    return deduplicate_requests(log.select(*LOG_COLUMNS), state_ttl_s)


def get_on_time_requests(log: DataFrame) -> DataFrame:
    """Return the deduplicated requests that were logged within `MAX_DELAY_S` of their `ts`.

    The log must arrive in `logged_at` order. The watermark evicts older ids and windows from state.
    """
    delay = F.unix_micros("logged_at") - F.unix_micros("ts")
    return (
        _deduplicate_locally(
            log.filter(delay.between(0, MAX_DELAY_S * 1_000_000)).select(*LOG_COLUMNS)
        )
        # Spark also drops rows exactly at the watermark, so allow one extra second.
        .withWatermark("ts", f"{MAX_DELAY_S + 1} seconds").dropDuplicates(
            ["request_id", "ts"]
        )
    )
