"""SparkSession setup and configuration for these jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

# These settings only improve performance or reduce clutter; they do not affect results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat many small stages, and a single job can compile more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_previous_conf_values: WeakKeyDictionary[SparkSession, dict[str, list[str]]] = (
    WeakKeyDictionary()
)
_conf_override_lock = threading.Lock()


def build_session(
    app_name: str = "chalkreel",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create the SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM and share its disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override Spark settings for the actions in a block. The settings must not affect results.

    Settings are session-wide, so with concurrent overrides the last thread to exit restores the original values.
    """
    with _conf_override_lock:
        previous_values = _previous_conf_values.setdefault(spark, {})
        for key, value in settings.items():
            previous_values.setdefault(key, []).append(spark.conf.get(key))
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in settings:
                spark.conf.set(key, previous_values[key].pop())
