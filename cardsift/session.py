"""Spark configuration tuned for these jobs. Results do not depend on it."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, which codegen for 46 columns can
    # exceed. Above this limit Spark falls back to shorter methods, which run several times faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One row can hold an entire sorted run, so a row limit does not bound the Arrow batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column slows the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Folds, trials and micro-batches reuse more plans than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session; `spark-submit` supplies the master if omitted."""
    settings = {**_STARTUP_DEFAULTS, **SQL_DEFAULTS, **(options or {})}
    builder = SparkSession.builder.appName("cardsift").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
