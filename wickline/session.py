"""Spark session setup and configuration helpers."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A live job's micro-batch generates more classes than the default 100-entry cache can retain for the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Maps (session ID, config key) to the original value, followed by the active overrides in the order applied.
_OVERRIDES: dict[tuple[int, str], dict[object, str | None]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("wickline").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block. Blocks in different threads may overlap."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, str(value)))
        yield


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _OVERRIDES_LOCK:
        values = _OVERRIDES.setdefault(
            (id(spark), key), {None: spark.conf.get(key, None)}
        )
        values[token] = value
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            del values[token]
            if (latest := next(reversed(values.values()))) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest)
            if len(values) == 1:
                del _OVERRIDES[id(spark), key]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for expensive stages with little data that AQE would otherwise coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
