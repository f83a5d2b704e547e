"""Spark session setup shared by the CLI and the tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The jobs generate more classes than the default codegen cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Active config overrides, each with its original value and reference count.
_conf_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_conf_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it.

    These settings only affect performance; the library returns the same results in any session.
    """
    builder = SparkSession.builder.appName("boursework").config(
        map=SETTINGS | dict(settings or {})
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def switched_on(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily enable a Spark config, restoring it when the last thread using it exits."""
    key = spark, name
    with _conf_lock:
        original_value, ref_count = _conf_overrides.get(key) or (
            spark.conf.get(name),
            0,
        )
        spark.conf.set(name, "true")
        _conf_overrides[key] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _conf_lock:
            original_value, ref_count = _conf_overrides.pop(key)
            if ref_count > 1:
                _conf_overrides[key] = original_value, ref_count - 1
            else:
                spark.conf.set(name, original_value)
