"""Spark session setup with the settings that the jobs are designed for."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

DUPLICATE_JSON_KEY_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

SETTINGS = {
    **DUPLICATE_JSON_KEY_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One club can have a third of the rows; splitting a skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A megabyte of compressed rows can still take seconds to parse, so coalesce less aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A refresh generates several hundred classes. Cache them and share them with streaming queries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Maps (session, settings) to a reference count and the ExitStack that restores the previous values.
_ACTIVE_OVERRIDES: dict[tuple, tuple[int, ExitStack]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(
    app_name: str = "matchlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` extends and overrides ``SETTINGS``."""
    merged_settings = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shared_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Share ``session_settings`` across threads, restoring values when the last context exits."""
    key = (spark._jsparkSession, *settings.items())
    with _OVERRIDES_LOCK:
        ref_count, exit_stack = _ACTIVE_OVERRIDES.get(key, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(session_settings(spark, settings))
        _ACTIVE_OVERRIDES[key] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            ref_count, exit_stack = _ACTIVE_OVERRIDES.pop(key)
            if ref_count > 1:
                _ACTIVE_OVERRIDES[key] = ref_count - 1, exit_stack
            else:
                exit_stack.close()
