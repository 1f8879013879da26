"""Materialization of intermediate tables for corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from boursekit.session import materialize

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_release_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage and have Spark clean up its shuffle files immediately.

    The files are no longer needed, but would otherwise use disk space until the next JVM garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
