"""Spark session creation and job-scoped configuration."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_BYTES_PER_TASK = 256 << 10

WRITE_DEFAULTS = {
    # With the 4 MB default, small files from sparse years take up most tasks and large files are packed into one.
    "spark.sql.files.openCostInBytes": str(MIN_BYTES_PER_TASK),
    # Keep one writer open per program year to avoid sorting each task's rows by year.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # Wide rows generate methods that exceed the JIT compilation limit and run several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Optimize skewed joins even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

SESSION_DEFAULTS = {**WRITE_DEFAULTS, "spark.sql.session.timeZone": "UTC"}

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column takes longer than query planning for the wide layouts.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-step jobs generate more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_REF_COUNTS_LOCK = threading.Lock()


def build_session(
    app_name: str = "ledgerwind", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the web UI disabled. `settings` and `spark-submit` options override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@contextmanager
def job_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, skipping keys that are already set on the session.

    Settings are session-wide, and a write fails if they change while it runs. Each setting is therefore
    reference-counted: when contexts overlap across threads, it is unset only after the last one exits.
    """
    with _REF_COUNTS_LOCK:
        acquired_keys = [
            key
            for key in settings
            if _REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            if not _REF_COUNTS[spark, key]:
                spark.conf.set(key, settings[key])
            _REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _REF_COUNTS_LOCK:
            for key in acquired_keys:
                _REF_COUNTS[spark, key] -= 1
                if not _REF_COUNTS[spark, key]:
                    del _REF_COUNTS[spark, key]
                    spark.conf.unset(key)
