"""Spark session creation and parallelism settings."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_ROWS_PER_TASK = 250_000


def build_session(
    app_name: str = "kerbstream", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a UTC session with the web UI disabled. The master comes from spark-submit or ``settings``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every column doubles the JVM calls needed to plan a micro-batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def compute_task_count(spark: SparkSession, n_rows: int | None = None) -> int:
    """Return the number of shuffle tasks: at least one per core, scaling with ``n_rows`` up to the configured count."""
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(
        cores,
        (
            shuffle_partitions
            if n_rows is None
            else min(shuffle_partitions, n_rows // _ROWS_PER_TASK)
        ),
    )


def default_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count for a stream whose session doesn't set one.

    Spark can't adjust the count for a stateful query, and its default suits neither one machine nor a large cluster.
    """
    sc = spark.sparkContext
    return (
        sc.defaultParallelism
        if sc.master.startswith("local")
        else compute_task_count(spark)
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
